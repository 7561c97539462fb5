"""Data-quality checks on staged loads and the catalog, run before scoring.

Counts of distinct values are computed in two levels (first grouping by the
value, map-side, then counting groups), so a value held by a large share of
the rows is collapsed before any shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rungs.session import checked_broadcast, stored

STAGE_COLUMNS = ["load_id", "period", "person_id", "role", "rater_id", "rater_role", "chapter",
                 "capability", "level", "knowledge_flag", "rater_comment"]

#: Most row hashes, of eight bytes each, to send to every executor.
MAX_HASHES = 5_000_000


def known_names(dim: DataFrame) -> DataFrame:
    """Distinct descriptions of a dimension, flagged, as a broadcast lookup."""
    return checked_broadcast(
        dim.select(F.col("description").alias("_known")).distinct()
        .withColumn("_is_known", F.lit(True)))


def flag_known(df: DataFrame, col: str, dim: DataFrame, flag: str) -> DataFrame:
    """Add boolean ``flag``: ``col`` equals some description exactly."""
    lookup = known_names(dim)
    return df.join(lookup, df[col] == lookup["_known"], "left").select(
        *[df[c] for c in df.columns],
        F.coalesce(F.col("_is_known"), F.lit(False)).alias(flag),
    )


def unknown_names(df: DataFrame, table: str, col: str, dim: DataFrame) -> DataFrame:
    """Non-null values of ``col`` matching no description, with how often and
    in how many loads they occur."""
    values = df.where(F.col(col).isNotNull()).select(F.col(col).alias("value"), "load_id")
    per_load = values.groupBy("value", "load_id").agg(F.count(F.lit(1)).alias("n"))
    unknown = per_load.join(known_names(dim), per_load["value"] == F.col("_known"), "left_anti")
    return unknown.groupBy("value").agg(
        F.sum("n").cast("long").alias("rows"), F.count(F.lit(1)).alias("loads")
    ).select(F.lit(table).alias("table_name"), F.lit(col).alias("column_name"), "value",
             "rows", "loads")


def unknown_names_report(capability_stage: DataFrame, behaviour_stage: DataFrame,
                         chapter_dim: DataFrame, capability_dim: DataFrame,
                         behaviour_dim: DataFrame) -> DataFrame:
    checks = [
        unknown_names(capability_stage, "capability_stage", "chapter", chapter_dim),
        unknown_names(capability_stage, "capability_stage", "capability", capability_dim),
        unknown_names(behaviour_stage, "behaviour_stage", "chapter", chapter_dim),
        unknown_names(behaviour_stage, "behaviour_stage", "behaviour", behaviour_dim),
    ]
    return reduce(DataFrame.unionByName, checks)


def quarantine_reasons(capability_stage: DataFrame, chapter_dim: DataFrame,
                       capability_dim: DataFrame) -> DataFrame:
    """Every staged capability row failing a check, with the first failed check."""
    rows = flag_known(capability_stage, "chapter", chapter_dim, "_chapter_ok")
    rows = flag_known(rows, "capability", capability_dim, "_capability_ok")
    level = F.col("level")
    reason = (
        F.when(F.col("person_id").isNull(), F.lit("null_person"))
        .when(F.col("period").isNull(), F.lit("null_period"))
        .when(level.isNull(), F.lit("null_level"))
        .when((level < 0) | (level > 5), F.lit("level_range"))
        .when(~F.col("_chapter_ok"), F.lit("unknown_chapter"))
        .when(~F.col("_capability_ok"), F.lit("unknown_capability"))
    )
    return rows.select("load_id", "period", "person_id", "chapter", "capability", "level",
                       reason.alias("reason")).where(F.col("reason").isNotNull())


def duplicate_rows(capability_stage: DataFrame) -> DataFrame:
    """Staged rows present more than once (all columns equal, nulls equal).

    Rows are first counted by a hash, a few bytes each. Only those that share
    theirs with another row are compared in full.
    """
    hashed = capability_stage.withColumn("_hash", F.xxhash64(*STAGE_COLUMNS))
    shared = stored(hashed.groupBy("_hash").agg(F.count(F.lit(1)).alias("n")).where("n >= 2").select("_hash"),
                    "repeated-hashes")
    candidates = hashed.join(checked_broadcast(shared, max_rows=MAX_HASHES), "_hash", "left_semi")
    return candidates.groupBy(*STAGE_COLUMNS).agg(F.count(F.lit(1)).alias("copies")) \
        .where(F.col("copies") >= 2) \
        .select("load_id", "person_id", "rater_id", "capability", "level", "copies")


def catalog_conflicts(catalog: DataFrame) -> DataFrame:
    """Current requirements listed more than once, with the number of distinct
    categories among the copies."""
    current = catalog.where(F.col("valid_to").isNull())
    return current.groupBy("chapter_key", "role", "capability_key").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("category").alias("categories"),
    ).where(F.col("rows") >= 2)
