"""Bringing the versioned capability catalog up to date with a new sheet.

Requirements that the sheet no longer holds are closed, new ones are opened,
and everything else, history included, stays as it is. Applying the same
sheet again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rungs.functions.scale import COMPLEMENTARY, CORE, WORKBOOK_COMPLEMENTARY, WORKBOOK_CORE
from rungs.operators.lookups import resolve_key
from rungs.session import checked_broadcast

REQUIREMENT = ["chapter_key", "role", "capability_key", "category"]


def judged_sheet(sheet: DataFrame, chapter_dim: DataFrame, capability_dim: DataFrame) -> DataFrame:
    """Sheet rows with the keys of their names, the catalog's ``category`` text as
    ``new_category``, and the ``reason`` why a row can't be used, if any."""
    keyed = resolve_key(resolve_key(sheet, chapter_dim, "chapter", "chapter_key"),
                        capability_dim, "capability", "capability_key")
    category = F.when(F.col("category") == WORKBOOK_CORE, CORE).when(
        F.col("category") == WORKBOOK_COMPLEMENTARY, COMPLEMENTARY)
    reason = (F.when(F.col("role").isNull(), "no_role")
              .when(F.col("chapter_key").isNull(), "unknown_chapter")
              .when(F.col("capability_key").isNull(), "unknown_capability")
              .when(category.isNull(), "unknown_category"))
    return keyed.withColumns({"new_category": category, "reason": reason})


def updated_catalog(catalog: DataFrame, requirements: DataFrame, first_period: int, last_period: int) -> DataFrame:
    """The whole catalog once ``requirements`` are what it asks for.

    Current rows that are no requirement end with ``last_period``;
    requirements without a current row start with ``first_period``.
    """
    wanted = requirements.select(*REQUIREMENT).distinct()
    marked = catalog.join(checked_broadcast(wanted.withColumn("_wanted", F.lit(True))), REQUIREMENT, "left")
    ended = F.col("valid_to").isNull() & F.col("_wanted").isNull()
    kept = marked.withColumn("valid_to", F.when(ended, F.lit(last_period)).otherwise(F.col("valid_to"))).drop("_wanted")
    current = catalog.where(F.col("valid_to").isNull()).select(*REQUIREMENT).distinct()
    opened = wanted.join(current, REQUIREMENT, "left_anti").withColumns(
        {"valid_from": F.lit(first_period), "valid_to": F.lit(None).cast("int")})
    return kept.select(*catalog.columns).unionByName(opened)
