"""The six-step level scale and column expressions over it."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Descriptions of levels 0 to 5, in level order.
LEVEL_LABELS = [
    "No evidenciado",
    "Novato",
    "Principiante avanzado",
    "Competente",
    "Proficiente",
    "Master",
]
# Label of a computed (domain or overall) level 0; raw ratings keep LEVEL_LABELS[0].
COMPUTED_ZERO_LABEL = "Pre novato"

# Catalog category texts, matched exactly.
CORE = "Principal"
COMPLEMENTARY = "Complementaria"
WORKBOOK_CORE = "PRINCIPAL"
WORKBOOK_COMPLEMENTARY = "COMPLEMENTARIA"

# The reserved behaviour under which domain levels enter stage two.
DOMAIN_BEHAVIOUR_KEY = 4
DOMAIN_BEHAVIOUR = "Domain expertise"


def level_label(level: Column | str, zero_label: str = LEVEL_LABELS[0]) -> Column:
    """Label of a level; null for null or out-of-range levels.

    A ``CASE`` chain rather than a join to the scale keeps labelling inside
    whole-stage code generation.
    """
    level = F.col(level) if isinstance(level, str) else level
    expr = F.when(level == 0, F.lit(zero_label))
    for value, label in enumerate(LEVEL_LABELS[1:], start=1):
        expr = expr.when(level == value, F.lit(label))
    return expr


def computed_level_label(level: Column | str) -> Column:
    """Label of a computed level: 'Pre novato' for 0, the scale otherwise."""
    return level_label(level, COMPUTED_ZERO_LABEL)


def count_where(cond: Column) -> Column:
    """Number of rows where ``cond`` is true (null counts as false); never null."""
    return F.count_if(F.coalesce(cond, F.lit(False)))


def flag(cond: Column) -> Column:
    """1 where ``cond`` is true, else 0 (also for null)."""
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


def nan_to_null(c: Column | str) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)
