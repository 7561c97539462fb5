"""Choosing the next unused result number for each workbook.

Result files are named ``<prefix>_<n>_<source>.xlsx``. The number chosen for a
source is the smallest ``n >= 1`` no existing file uses, so gaps are reused
and nothing published earlier is overwritten. The listing is parsed with a
regular expression and the gap search is an anti-join; no file system is
probed row by row.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rungs.settings import setting

# The three results published per workbook.
RESULT_NAMES = ["f_resultado_capacidad", "f_resultado_comportamiento", "f_resultado_expertise"]


def result_file_name(version: F.Column, source: F.Column, prefix: str | None = None) -> F.Column:
    return F.concat(F.lit((prefix or setting("result_file_prefix")) + "_"), version.cast("string"), F.lit("_"), source,
                    F.lit(".xlsx"))


def used_versions(listing: DataFrame, prefix: str | None = None) -> DataFrame:
    """(source, version) of every listed result file, exact and case-sensitive;
    the number must be plain decimal (no sign, no leading zero)."""
    pattern = "^" + re.escape(prefix or setting("result_file_prefix")) + r"_([1-9][0-9]{0,8})_(.+)\.xlsx$"
    parsed = listing.select(
        F.regexp_extract("file_name", pattern, 2).alias("source"),
        F.regexp_extract("file_name", pattern, 1).alias("_n"),
    ).where(F.col("_n") != "")
    return parsed.select("source", F.col("_n").cast("int").alias("version")).distinct()


def next_versions(sources: DataFrame, listing: DataFrame, prefix: str | None = None) -> DataFrame:
    """Per distinct source: the first unused version and its file name."""
    used = used_versions(listing, prefix)
    srcs = sources.select("source").distinct()
    candidates = srcs.withColumn("version", F.lit(1)).unionByName(
        used.select("source", (F.col("version") + 1).alias("version"))
    )
    free = candidates.join(used, ["source", "version"], "left_anti")
    chosen = free.groupBy("source").agg(F.min("version").alias("version"))
    return srcs.join(chosen, "source", "left").select(
        "source", F.col("version").cast("int").alias("version"),
        result_file_name(F.col("version"), F.col("source"), prefix).alias("file_name"),
    )
