"""The two scoring ladders as ordered ``CASE`` chains.

A ladder is a list of (level, condition) rungs; the first true rung wins. A
condition on a null count or denominator is null, which ``CASE`` treats as
false, so missing requirements never pass a rung by accident. Half thresholds
are tested exactly as ``2 * count >= n``.
"""

from __future__ import annotations

from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from rungs.functions.scale import COMPLEMENTARY, CORE


def first_true(rungs: list[tuple[int, Column]], otherwise: int | None) -> Column:
    level, cond = rungs[0]
    expr = F.when(cond, F.lit(level))
    for level, cond in rungs[1:]:
        expr = expr.when(cond, F.lit(level))
    return expr.otherwise(F.lit(otherwise)).cast("int")


class Condition(NamedTuple):
    """``times`` the ratings of ``category`` at ``min_level`` or above reach ``needed``,
    a number or the column that holds the role's requirement."""

    category: str
    min_level: int
    needed: int | str
    times: int = 1

    def count(self) -> Column:
        return F.col(f"{'core' if self.category == CORE else 'comp'}_ge_{self.min_level}")

    def threshold(self, denominators: dict[str, str]) -> Column:
        return F.col(denominators[self.needed]) if isinstance(self.needed, str) else F.lit(self.needed)

    def holds(self, denominators: dict[str, str]) -> Column:
        return self.times * self.count() >= self.threshold(denominators)

    def missing(self, denominators: dict[str, str]) -> Column:
        """How many more such ratings make the condition hold; 0 if it does."""
        enough = F.ceil(self.threshold(denominators) / self.times)
        return F.greatest(enough - self.count(), F.lit(0)).cast("long")


#: Columns of the denominators that conditions name, where the role's catalog sets them.
REQUIRED = {"n_core": "n_core", "n_complementary": "n_complementary"}
#: The same where the person's rated rows do.
RATED = {"n_core": "rated_core", "n_complementary": "rated_complementary"}

#: Stage one: what each level takes.
DOMAIN_RUNGS: dict[int, list[Condition]] = {
    5: [Condition(CORE, 4, "n_core"), Condition(CORE, 5, 2), Condition(COMPLEMENTARY, 5, 2)],
    4: [Condition(CORE, 4, "n_core"), Condition(COMPLEMENTARY, 4, 2)],
    3: [Condition(CORE, 3, "n_core"), Condition(COMPLEMENTARY, 2, "n_complementary", times=2)],
    2: [Condition(CORE, 3, "n_core", times=2), Condition(CORE, 2, "n_core")],
    1: [Condition(CORE, 2, "n_core", times=2)],
}


def domain_level(denominators: dict[str, str] = REQUIRED) -> Column:
    """Domain level from counter columns ``core_ge_{2..5}``, ``comp_ge_{2,4,5}``."""
    return first_true([(level, reduce(and_, [c.holds(denominators) for c in conditions]))
                       for level, conditions in DOMAIN_RUNGS.items()], 0)


def missing_for_next_level() -> Column:
    """The conditions of the level after ``domain_level`` that don't hold, as an
    array of structs."""
    gaps = [F.struct(F.lit(level).alias("target_level"), F.lit(c.category).alias("category"),
                     F.lit(c.min_level).alias("min_level"), c.missing(REQUIRED).alias("missing"))
            for level, conditions in DOMAIN_RUNGS.items() for c in conditions]
    return F.filter(F.array(*gaps), lambda gap: (gap["target_level"] == F.col("domain_level") + 1)
                    & (gap["missing"] > 0))


def overall_rungs(quorum: Column) -> list[tuple[int, Column]]:
    """Stage two over ``ge_{0..3}``, ``domain_ge_{4,5}`` and ``other_ge_4``.

    ``quorum`` is how many rows must clear a rung: every rated row in the
    warehouse profile, a fixed four in the workbook profile.
    """
    g = {n: F.col(f"ge_{n}") for n in range(4)}
    return [
        (5, F.col("domain_ge_5") >= 1),
        (4, (F.col("domain_ge_4") >= 1) & (F.col("other_ge_4") >= 1)),
        (3, g[3] >= quorum),
        (2, g[2] >= quorum),
        (1, g[1] >= quorum),
        (0, g[0] >= quorum),
    ]


def overall_level_all_rows() -> Column:
    """Warehouse stage two: every rated row must clear the rung; else null."""
    return first_true(overall_rungs(F.col("rated_total")), None)


def overall_level_fixed_quorum(quorum: int = 4) -> Column:
    """Workbook stage two: a fixed number of rows must clear the rung; else 0."""
    return first_true(overall_rungs(F.lit(quorum)), 0)
