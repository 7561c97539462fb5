"""Workbook-profile queries over a folder of input tables.

The rating sheets of many workbooks arrive as tables with a ``source``
column (the workbook file name, the scoring unit); see
``rungs.sources.workbooks`` for reading the workbook files themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rungs.operators.lookups import concat_key_expr
from rungs.plans import versions
from rungs.plans import workbook as wb
from rungs.session import new_run_dir
from rungs.sources.tables import Tables
from rungs.sources.workbooks import RatingWorkbooks


def categorize_by_concat_key(spark: SparkSession, root: str) -> DataFrame:
    """Workbook ratings with the catalog category of their concatenated key."""
    t = Tables(spark, root)
    rows = wb.categorized_ratings(t.sheet_capabilities, t.sheet_catalog)
    return rows.select("source", "person_id", "role", "chapter", "capability", "level", "key",
                       "category")


def observed_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rated core and complementary rows per person and workbook."""
    t = Tables(spark, root)
    return wb.observed_counts(wb.categorized_ratings(t.sheet_capabilities, t.sheet_catalog))


def threshold_flags(spark: SparkSession, root: str) -> DataFrame:
    """The 0/1 threshold flags of every workbook rating."""
    t = Tables(spark, root)
    return wb.threshold_flags(wb.categorized_ratings(t.sheet_capabilities, t.sheet_catalog))


def workbook_capabilities(spark: SparkSession, root: str) -> DataFrame:
    """Every capability rating with category, note and the person's domain level."""
    t = Tables(spark, root)
    return wb.capabilities_result(t.sheet_capabilities, t.sheet_catalog)


def workbook_domain_levels(spark: SparkSession, root: str) -> DataFrame:
    """One domain level per person and workbook, with the denominators used."""
    t = Tables(spark, root)
    levels = wb.person_domain_levels(wb.categorized_ratings(t.sheet_capabilities,
                                                            t.sheet_catalog))
    return levels.select("source", "person_id", "rated_core", "rated_complementary",
                         "domain_level")


def workbook_behaviours(spark: SparkSession, root: str) -> DataFrame:
    """Behaviour sheet rows plus one domain-expertise row per identity."""
    t = Tables(spark, root)
    return wb.behaviours_result(t.sheet_capabilities, t.sheet_behaviours, t.sheet_catalog)


def workbook_expertise(spark: SparkSession, root: str) -> DataFrame:
    """Overall level per identity in each workbook (quorum of four rows)."""
    t = Tables(spark, root)
    return wb.expertise_result(
        wb.behaviours_result(t.sheet_capabilities, t.sheet_behaviours, t.sheet_catalog))


def concat_key_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Catalog keys shared by differently split role, chapter and capability names."""
    cat = Tables(spark, root).sheet_catalog
    keyed = cat.select(concat_key_expr().alias("key"), "role", "chapter", "capability") \
        .where(F.col("key").isNotNull())
    # Two-level aggregation: distinct triples per key, then per key.
    triples = keyed.groupBy("key", "role", "chapter", "capability").agg(
        F.count(F.lit(1)).alias("n"))
    return triples.groupBy("key").agg(
        F.count(F.lit(1)).alias("triples"), F.sum("n").cast("long").alias("rows")
    ).where(F.col("triples") >= 2)


def _sources(t: Tables) -> DataFrame:
    return t.sheet_capabilities.select("source").unionByName(
        t.sheet_behaviours.select("source")).distinct()


def scan_sources(spark: SparkSession, root: str) -> DataFrame:
    """Every workbook found, with its sheet row counts and rated persons."""
    t = Tables(spark, root)
    cap = t.sheet_capabilities.select("source", "person_id", F.lit(1).alias("_c"),
                                      F.lit(0).alias("_b"))
    beh = t.sheet_behaviours.select("source", "person_id", F.lit(0).alias("_c"),
                                    F.lit(1).alias("_b"))
    both = cap.unionByName(beh)
    # Pre-aggregate per (source, person) so the distinct count never sees raw rows.
    per_person = both.groupBy("source", "person_id").agg(
        F.sum("_c").alias("_c"), F.sum("_b").alias("_b"))
    return per_person.groupBy("source").agg(
        F.sum("_c").cast("long").alias("capability_rows"),
        F.sum("_b").cast("long").alias("behaviour_rows"),
        F.count("person_id").alias("persons"),
    )


def next_output_version(spark: SparkSession, root: str) -> DataFrame:
    """The first unused result number of each workbook in the results folder."""
    t = Tables(spark, root)
    return versions.next_versions(_sources(t), t.result_folder_files)


def _ingested(sheet: DataFrame, target: str) -> DataFrame:
    """Typed rows of ``sheet``; those with an unusable level cell (fractional
    or beyond the int range) are written to ``target`` with the reason."""
    wb.quarantined_cells(sheet).write.mode("overwrite").parquet(target)
    return wb.typed_sheet(sheet)


def workbook_ingest_capabilities(spark: SparkSession, root: str,
                                 target: str | None = None) -> DataFrame:
    """Capability sheet rows of every workbook, typed; unusable ones go to a
    quarantine table under ``target``."""
    target = target or new_run_dir(spark, "quarantine")
    return _ingested(Tables(spark, root).sheet_capabilities, f"{target}/sheet_capabilities")


def workbook_ingest_behaviours(spark: SparkSession, root: str,
                               target: str | None = None) -> DataFrame:
    """Behaviour sheet rows of every workbook, likewise."""
    target = target or new_run_dir(spark, "quarantine")
    return _ingested(Tables(spark, root).sheet_behaviours, f"{target}/sheet_behaviours")


def workbook_files_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Capability rows of the workbook files whose level is empty or a whole
    number, typed."""
    return wb.typed_sheet(RatingWorkbooks(Tables(spark, root).workbook_files).capabilities)
