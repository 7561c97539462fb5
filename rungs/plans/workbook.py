"""The workbook profile: each rating workbook (``source``) scored on its own.

Denominators are the person's *rated* rows rather than the catalog's
requirements, the catalog is matched on one concatenated key, stage two needs
a fixed quorum of four rows, and a person with a null id gets level 0. Every
grouping key starts with ``source``, so workbooks never influence each other
and any number of them are scored in one job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rungs.functions.ladders import RATED, domain_level, overall_level_fixed_quorum
from rungs.functions.scale import (
    DOMAIN_BEHAVIOUR,
    WORKBOOK_COMPLEMENTARY,
    WORKBOOK_CORE,
    count_where,
    flag,
    nan_to_null,
)
from rungs.operators.lookups import categorize_by_concat_key
from rungs.operators.pooling import join_group_totals, pool_totals

GROUP = ["source", "person_id"]
IDENTITY = ["source", "person_id", "role", "rater_id", "rater_role", "chapter"]
CAPABILITY_COUNTERS = ["core_ge_2", "core_ge_3", "core_ge_4", "core_ge_5",
                       "comp_ge_2", "comp_ge_4", "comp_ge_5"]
BEHAVIOUR_COUNTERS = ["ge_0", "ge_1", "ge_2", "ge_3", "domain_ge_4", "domain_ge_5",
                      "other_ge_4"]


def with_clean_levels(sheet: DataFrame) -> DataFrame:
    """Cell levels with NaN turned into null (Spark orders NaN above every
    number, so ``NaN >= 4`` would otherwise be true)."""
    return sheet.withColumn("level", nan_to_null("level"))


def categorized_ratings(sheet_capabilities: DataFrame, sheet_catalog: DataFrame) -> DataFrame:
    """Every capability sheet row with ``key``, ``category`` and ``note`` of
    each catalog row sharing its concatenated key."""
    return categorize_by_concat_key(with_clean_levels(sheet_capabilities), sheet_catalog)


def _capability_conditions() -> dict[str, object]:
    core = F.col("category") == WORKBOOK_CORE
    comp = F.col("category") == WORKBOOK_COMPLEMENTARY
    level = F.col("level")
    conds = {f"core_ge_{n}": core & (level >= n) for n in (2, 3, 4, 5)}
    conds.update({f"comp_ge_{n}": comp & (level >= n) for n in (2, 4, 5)})
    return conds


def threshold_flags(categorized: DataFrame) -> DataFrame:
    """Per rating row, the 0/1 flags the domain counters add up."""
    return categorized.select(
        "source", "person_id", "capability", "level", "category",
        *[flag(c).alias(name) for name, c in _capability_conditions().items()],
    )


def person_domain_levels(categorized: DataFrame) -> DataFrame:
    """Per (source, person): the rated core and complementary rows (the
    denominators, null levels included), the counters and the domain level.
    A null person is scored 0 with zero denominators. ``_n`` counts rows."""
    per_person = categorized.groupBy(*GROUP).agg(
        count_where(F.col("category") == WORKBOOK_CORE).alias("rated_core"),
        count_where(F.col("category") == WORKBOOK_COMPLEMENTARY).alias("rated_complementary"),
        *[count_where(c).alias(name) for name, c in _capability_conditions().items()],
        F.count(F.lit(1)).alias("_n"),
    )
    null_person = F.col("person_id").isNull()
    level = domain_level(RATED)
    return per_person.select(
        *GROUP,
        F.when(null_person, F.lit(0)).otherwise(F.col("rated_core")).cast("long")
        .alias("rated_core"),
        F.when(null_person, F.lit(0)).otherwise(F.col("rated_complementary")).cast("long")
        .alias("rated_complementary"),
        F.when(null_person, F.lit(0)).otherwise(level).cast("int").alias("domain_level"),
        "_n",
    )


def observed_counts(categorized: DataFrame) -> DataFrame:
    """The workbook denominators per (source, person) with a person id."""
    return categorized.where(F.col("person_id").isNotNull()).groupBy(*GROUP).agg(
        count_where(F.col("category") == WORKBOOK_CORE).alias("n_core"),
        count_where(F.col("category") == WORKBOOK_COMPLEMENTARY).alias("n_complementary"),
    )


def capabilities_result(sheet_capabilities: DataFrame, sheet_catalog: DataFrame) -> DataFrame:
    """Every capability rating with its category, note and the person's domain
    level, repeats kept."""
    categorized = categorized_ratings(sheet_capabilities, sheet_catalog)
    levels = person_domain_levels(categorized).select(*GROUP, "domain_level", "_n")
    cols = list(sheet_capabilities.columns) + ["category", "note", "domain_level"]
    return join_group_totals(categorized, levels, GROUP).select(*cols)


def domain_rows(sheet_capabilities: DataFrame, sheet_catalog: DataFrame) -> DataFrame:
    """One 'Domain expertise' behaviour row per identity and domain level."""
    categorized = categorized_ratings(sheet_capabilities, sheet_catalog)
    levels = person_domain_levels(categorized).select(*GROUP, "domain_level", "_n")
    # The catalog join never changes identity columns: take identities from
    # the sheet itself, collapsed map-side before the shuffle.
    identities = sheet_capabilities.select(*IDENTITY).distinct()
    return join_group_totals(identities, levels, GROUP).select(
        *IDENTITY,
        F.lit(DOMAIN_BEHAVIOUR).alias("behaviour"),
        F.col("domain_level").cast("double").alias("level"),
    )


def domain_rows_from_capabilities(capabilities: DataFrame) -> DataFrame:
    """Domain rows from an already computed (or written) capability result."""
    return capabilities.select(*IDENTITY, "domain_level").distinct().select(
        *IDENTITY,
        F.lit(DOMAIN_BEHAVIOUR).alias("behaviour"),
        F.col("domain_level").cast("double").alias("level"),
    )


def with_behaviour_rows(domain: DataFrame, sheet_behaviours: DataFrame) -> DataFrame:
    """Domain rows plus every behaviour sheet row (NaN levels as null), with
    the sheet's columns; those a domain row lacks are null there."""
    rows = with_clean_levels(sheet_behaviours).unionByName(domain, allowMissingColumns=True)
    return rows.select(*sheet_behaviours.columns)


def behaviours_result(sheet_capabilities: DataFrame, sheet_behaviours: DataFrame,
                      sheet_catalog: DataFrame) -> DataFrame:
    """Domain rows plus every behaviour sheet row (NaN levels as null)."""
    return with_behaviour_rows(domain_rows(sheet_capabilities, sheet_catalog), sheet_behaviours)


def _behaviour_partials() -> list:
    level = F.col("level")
    is_domain = F.col("behaviour") == DOMAIN_BEHAVIOUR
    not_domain = ~F.col("behaviour").eqNullSafe(DOMAIN_BEHAVIOUR)
    return [
        *[count_where(level >= n).alias(f"ge_{n}") for n in range(4)],
        count_where(is_domain & (level >= 4)).alias("domain_ge_4"),
        count_where(is_domain & (level >= 5)).alias("domain_ge_5"),
        count_where(not_domain & (level >= 4)).alias("other_ge_4"),
    ]


def expertise_result(behaviours: DataFrame, quorum: int = 4) -> DataFrame:
    """Overall level per identity: a fixed quorum of rows must clear a rung;
    no rung, or a null person, gives 0."""
    ident = behaviours.groupBy(*IDENTITY).agg(*_behaviour_partials())
    pooled = pool_totals(ident, GROUP, BEHAVIOUR_COUNTERS)
    level = F.when(F.col("person_id").isNull(), F.lit(0)).otherwise(
        overall_level_fixed_quorum(quorum))
    return pooled.select(*IDENTITY, level.cast("int").alias("level"))


def level_cell_is_usable() -> F.Column:
    """A level cell that can become an int: empty, NaN, or a whole number in
    the int range (out-of-scale whole numbers are kept for later checks)."""
    level = F.col("level")
    whole = (level == F.floor(level)) & level.between(-2147483648.0, 2147483647.0)
    return level.isNull() | F.isnan(level) | whole


def typed_sheet(sheet: DataFrame) -> DataFrame:
    """Sheet rows with a usable level cell, the level as int (null for empty
    or NaN cells); every other column unchanged."""
    level = F.when(F.isnan("level"), F.lit(None)).otherwise(F.col("level")).cast("int")
    cols = [level.alias("level") if c == "level" else F.col(c) for c in sheet.columns]
    return sheet.where(level_cell_is_usable()).select(*cols)


def quarantined_cells(sheet: DataFrame) -> DataFrame:
    """Sheet rows whose level cell is fractional or beyond the int range."""
    return sheet.where(~level_cell_is_usable()).withColumn(
        "reason", F.when(F.col("level") == F.floor("level"), F.lit("beyond_int_range"))
        .otherwise(F.lit("fractional_level")))
