"""Publishing workbook results under new version numbers.

Each workbook's three results are written to ``<out>/<result>`` partitioned
by ``(source, version)``, in append mode, under the first version number not
used by the results folder listing nor by anything already under ``<out>``
(a partly written version from a stopped run counts as used, so it is never
written into again). A manifest row per (source, result) is appended last:
readers see a version only once its manifest rows exist, so a stop leaves no
partly written version visible and a rerun publishes the next version.

Rating rows that can't be scored are written beside the results, under the
same version, and rejected workbooks are logged with the reason.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from rungs.plans import versions as ver
from rungs.plans import workbook as wb
from rungs.session import checked_broadcast, new_run_dir, stored
from rungs.sources.sinks import read_if_exists
from rungs.sources.tables import Tables
from rungs.sources.workbooks import RatingWorkbooks, catalog_sheet

MANIFEST = "_manifest"
SET_ASIDE = "set_aside_rows"
REJECTED = "rejected_workbooks"
# Partition columns are read with declared types, never inferred from folder
# names (a source named "007" must stay a string).
KEYS_SCHEMA = "source string, version int"
MANIFEST_SCHEMA = "source string, version int, file_name string, result string, rows long, attempt string"
EXPERTISE_OUTPUT = ["source", "version", "person_id", "role", "rater_id", "rater_role",
                    "chapter", "level"]

EXPERTISE_ROWS = StructType([StructField(name, IntegerType() if name == "level" else StringType())
                             for name in EXPERTISE_OUTPUT if name != "version"])


def _already_written(spark: SparkSession, out: str) -> DataFrame | None:
    """File-name-like entries for every (source, version) present under ``out``."""
    parts = []
    for name in [*ver.RESULT_NAMES, SET_ASIDE]:
        df = read_if_exists(spark, f"{out}/{name}", KEYS_SCHEMA)
        if df is not None:
            parts.append(df.select("source", F.col("version").cast("int").alias("version")))
    if not parts:
        return None
    used = reduce(DataFrame.unionByName, parts).distinct()
    return used.select(ver.result_file_name(F.col("version"), F.col("source")).alias("file_name"))


def batch_run(sheet_capabilities: DataFrame, sheet_behaviours: DataFrame,
              sheet_catalog: DataFrame, listing: DataFrame, out: str,
              sources: DataFrame | None = None, set_aside: DataFrame | None = None,
              attempt: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Score every workbook and publish its three results under its next
    version; returns the manifest rows of this publish (source, version,
    file_name, result, rows) and the published expertise rows.

    ``sources`` lists the workbooks where some may have no rows at all;
    ``set_aside`` holds rows to keep beside the results without scoring them.
    A run with an ``attempt`` may be repeated after a stop: only versions in the
    manifest count as used then, and what the stopped run left is overwritten.

    Each result is computed from the one written before it, read back, as the
    scoring stages follow each other; nothing upstream is recomputed.
    """
    spark = listing.sparkSession
    existing = committed_files(spark, out) if attempt else _already_written(spark, out)
    names = listing.select("file_name")
    if existing is not None:
        names = names.unionByName(existing)
    if sources is None:
        sources = sheet_capabilities.select("source").unionByName(
            sheet_behaviours.select("source")).distinct()
    chosen = checked_broadcast(stored(ver.next_versions(sources, names), "versions"))
    keys = chosen.select("source", "version")

    def write(name: str, df: DataFrame) -> DataFrame:
        # Rebalanced by workbook: few files each, and a large workbook is split.
        df.join(keys, "source").hint("rebalance", "source", "version").write.mode("overwrite" if attempt else "append") \
            .option("partitionOverwriteMode", "dynamic").partitionBy("source", "version").parquet(f"{out}/{name}")
        full = StructType(list(df.schema.fields) + [StructField("version", IntegerType())])
        back = spark.read.schema(full).parquet(f"{out}/{name}")
        return back.join(keys, ["source", "version"], "left_semi")

    if set_aside is not None:
        write(SET_ASIDE, set_aside)
    capabilities = write("f_resultado_capacidad",
                         wb.capabilities_result(sheet_capabilities, sheet_catalog))
    behaviours = write("f_resultado_comportamiento", wb.with_behaviour_rows(
        wb.domain_rows_from_capabilities(capabilities), sheet_behaviours))
    expertise = write("f_resultado_expertise", wb.expertise_result(behaviours.drop("version")))

    counts = [
        df.groupBy("source", "version").agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("result", F.lit(name))
        for name, df in (("f_resultado_capacidad", capabilities),
                         ("f_resultado_comportamiento", behaviours),
                         ("f_resultado_expertise", expertise))
    ]
    # Three rows for every workbook, also where a result has no rows.
    expected = chosen.withColumn("result", F.explode(F.array(*map(F.lit, ver.RESULT_NAMES))))
    manifest = expected.join(reduce(DataFrame.unionByName, counts).drop("version"),
                             ["source", "result"], "left").select(
        "source", F.col("version").cast("int").alias("version"), "file_name", "result",
        F.coalesce("rows", F.lit(0)).cast("long").alias("rows"), F.lit(attempt).cast("string").alias("attempt"))
    # The manifest is the commit: appended last and as one file, it makes the versions visible.
    manifest.coalesce(1).write.mode("append").parquet(f"{out}/{MANIFEST}")
    committed = spark.read.parquet(f"{out}/{MANIFEST}").join(keys, ["source", "version"],
                                                               "left_semi")
    return (committed.select("source", "version", "file_name", "result", "rows"),
            expertise.select(*EXPERTISE_OUTPUT))


def committed_files(spark: SparkSession, out: str, attempt: str | None = None) -> DataFrame | None:
    """(file_name) of all results in the manifest, or of one ``attempt``."""
    manifest = read_if_exists(spark, f"{out}/{MANIFEST}", MANIFEST_SCHEMA)
    if manifest is None:
        return None
    return manifest.where(F.col("attempt") == attempt if attempt else F.lit(True)).select("file_name").distinct()


def published(spark: SparkSession, out: str, result: str, schema: StructType) -> DataFrame:
    """Rows of one result (``schema`` without the version), restricted to
    versions listed in the manifest."""
    manifest = spark.read.parquet(f"{out}/{MANIFEST}").where(F.col("result") == result)
    full = StructType(list(schema.fields) + [StructField("version", IntegerType())])
    rows = spark.read.schema(full).parquet(f"{out}/{result}")
    return rows.join(manifest.select("source", "version").distinct(), ["source", "version"],
                     "left_semi")


def workbook_batch_run(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Score and publish every workbook; the expertise rows with their version."""
    t = Tables(spark, root)
    out = out or new_run_dir(spark, "workbook-results")
    _, expertise = batch_run(t.sheet_capabilities, t.sheet_behaviours, t.sheet_catalog,
                             t.result_folder_files, out)
    return expertise


def publish_workbooks(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Score and publish every workbook; what was written, with row counts."""
    t = Tables(spark, root)
    out = out or new_run_dir(spark, "workbook-results")
    manifest, _ = batch_run(t.sheet_capabilities, t.sheet_behaviours, t.sheet_catalog,
                            t.result_folder_files, out)
    return manifest


def log_rejected(ratings: RatingWorkbooks, out: str, once: bool = False) -> None:
    """Record rejected workbooks with the reason; with ``once``, only those not recorded yet."""
    log = f"{out}/{REJECTED}"
    known = read_if_exists(ratings.rejected.sparkSession, log, "source string") if once else None
    new = ratings.rejected if known is None else ratings.rejected.join(known, "source", "left_anti")
    new.withColumn("rejected_at", F.current_timestamp()).coalesce(1).write.mode("append").parquet(log)


def publish_arrived(files: DataFrame, catalog: DataFrame, listing: DataFrame, out: str, attempt: str) -> None:
    """Score and publish the rating workbooks among ``files``, exactly once
    however often the ``attempt`` is repeated."""
    done = committed_files(files.sparkSession, out, attempt)
    if done is None or done.isEmpty():
        ratings = RatingWorkbooks(files)
        log_rejected(ratings, out, once=True)
        if not ratings.sources.isEmpty():
            batch_run(ratings.capabilities, ratings.behaviours, catalog, listing, out, ratings.sources,
                      ratings.set_aside, attempt)


def publish_workbook_files(files: DataFrame, listing: DataFrame, out: str) -> DataFrame:
    """Score the rating workbooks among ``files`` (path, content) with their
    catalog workbook and publish under ``out``; the expertise rows with their
    version. ``listing`` names the result files that exist already."""
    ratings = RatingWorkbooks(files)
    catalog = catalog_sheet(files)
    log_rejected(ratings, out)
    _, expertise = batch_run(ratings.capabilities, ratings.behaviours, catalog, listing, out,
                             ratings.sources, ratings.set_aside)
    return expertise


def workbook_folder_run(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Score and publish the workbook files, each workbook on its own."""
    t = Tables(spark, root)
    return publish_workbook_files(t.workbook_files, t.result_folder_files,
                                  out or new_run_dir(spark, "workbook-results"))
