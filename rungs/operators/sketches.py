"""Approximate summaries for dashboards over very large loads.

Each is one aggregation with map-side partial state of bounded size per group
(a HyperLogLog++ sketch, a quantile summary), so a group of any size costs
the same memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# HyperLogLog++ relative standard deviation for distinct raters.
DISTINCT_RSD = 0.01
# Quantile summary accuracy: the rank error is at most n / MEDIAN_ACCURACY.
MEDIAN_ACCURACY = 10_000
# A rater holding at least this share of a period's ratings is reported.
TOP_RATER_SHARE = 0.01


def approx_distinct_raters(capability_stage: DataFrame) -> DataFrame:
    rows = capability_stage.where(F.col("period").isNotNull() & F.col("chapter").isNotNull()
                                  & F.col("rater_id").isNotNull())
    return rows.groupBy("period", "chapter").agg(
        F.approx_count_distinct("rater_id", rsd=DISTINCT_RSD).cast("double").alias("raters"))


def approx_level_median(capability_stage: DataFrame) -> DataFrame:
    rows = capability_stage.where(F.col("period").isNotNull() & F.col("capability").isNotNull()
                                  & F.col("level").between(0, 5))
    return rows.groupBy("period", "capability").agg(
        F.percentile_approx("level", 0.5, MEDIAN_ACCURACY).cast("int").alias("median_level"),
        F.count(F.lit(1)).alias("ratings"),
    )


def top_raters(capability_stage: DataFrame, share: float = TOP_RATER_SHARE) -> DataFrame:
    """Raters holding at least ``share`` of their period's ratings.

    Counts per (period, rater) are combined map-side, so the shuffle carries
    one row per rater and task, and the shares come out exact -- well inside
    any allowed error. The per-period totals are summed from the same counts.
    """
    rows = capability_stage.where(F.col("period").isNotNull() & F.col("rater_id").isNotNull())
    per_rater = rows.groupBy("period", "rater_id").agg(F.count(F.lit(1)).alias("n"))
    totals = per_rater.groupBy("period").agg(F.sum("n").alias("_total"))
    return per_rater.join(totals, "period").select(
        "period", "rater_id", (F.col("n") / F.col("_total")).cast("double").alias("share")
    ).where(F.col("share") >= share)
