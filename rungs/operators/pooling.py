"""Pooled counters: per-group totals brought back to finer-grained rows.

The scoring rules count rows over a whole person (all raters, roles and
chapters pooled) but emit one row per identity or per rating. Instead of a
window over the raw ratings -- which would hold every row of a person in one
task -- rows are first reduced to partial counts (partial aggregation runs
map-side, so a person with millions of ratings is collapsed before the
shuffle), the partials are summed per group, and the totals are joined back.

Joining totals back to rows would still send every row of a hot group (a
placeholder person can hold a large share of all ratings) to one task. Every
group above ``HOT_GROUP_ROWS`` rows is therefore salted: its rows are spread
over ``SALT_BUCKETS`` buckets by a hash of the row, the same in a retried
task, and its single total row is replicated to each.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rungs.session import checked_broadcast, shared_dir

HOT_GROUP_ROWS = 100_000
SALT_BUCKETS = 32


def null_safe_join_cond(left: DataFrame, right: DataFrame, pairs: list[tuple[str, str]]) -> Column:
    return reduce(lambda a, b: a & b, [left[lk].eqNullSafe(right[rk]) for lk, rk in pairs])


def join_group_totals(rows: DataFrame, totals: DataFrame, keys: list[str],
                      hot_rows: int = HOT_GROUP_ROWS, buckets: int = SALT_BUCKETS,
                      materialized: bool = False) -> DataFrame:
    """Left-join ``totals`` (one row per ``keys`` group, with ``_n`` = rows in
    the group) onto ``rows``, null-safely, salting hot groups. ``_n`` is
    dropped from the result.

    ``totals`` is read three times (hot list, replicated side, salt check); it
    is checkpointed to the shared folder first so it is computed once, unless
    the caller says it already is (``materialized``).
    """
    if not materialized:
        shared_dir(totals.sparkSession)
        totals = totals.checkpoint()
    hot = totals.where(F.col("_n") > hot_rows).select(*[F.col(k).alias(f"_h_{k}") for k in keys]) \
        .withColumn("_hot", F.lit(True))
    # Otherwise an overestimate would shuffle all rows on the very keys to be split.
    hot = checked_broadcast(hot)
    pairs = [(k, f"_h_{k}") for k in keys]
    flagged = rows.join(hot, null_safe_join_cond(rows, hot, pairs), "left").drop(
        *[f"_h_{k}" for k in keys])
    salted_rows = flagged.withColumn(
        "_salt",
        F.when(F.col("_hot"), F.pmod(F.xxhash64(*rows.columns), F.lit(buckets)).cast("int")).otherwise(F.lit(0)),
    ).drop("_hot")

    t = totals.join(hot, null_safe_join_cond(totals, hot, pairs), "left").drop(
        *[f"_h_{k}" for k in keys])
    t = t.withColumn(
        "_salt",
        F.explode(F.when(F.col("_hot"), F.sequence(F.lit(0), F.lit(buckets - 1)))
                  .otherwise(F.array(F.lit(0)))),
    ).drop("_hot", "_n")
    t = t.select(*[F.col(c).alias(f"_g_{c}") if c in keys or c == "_salt" else F.col(c)
                   for c in t.columns])

    cond = null_safe_join_cond(salted_rows, t, [(k, f"_g_{k}") for k in keys]) & (
        salted_rows["_salt"] == t["_g__salt"])
    return salted_rows.join(t, cond, "left").drop(
        "_salt", "_g__salt", *[f"_g_{k}" for k in keys])


def pool_totals(df: DataFrame, keys: list[str], counters: list[str]) -> DataFrame:
    """Replace each partial counter column with its sum over the ``keys``
    group. Null keys form their own group and match null-safely.

    ``df`` feeds both the totals and the join; column pruning would make the
    two reads different plans (no exchange reuse), so it is checkpointed once.
    """
    shared_dir(df.sparkSession)
    df = df.checkpoint()
    totals = df.groupBy(*keys).agg(
        *[F.sum(c).cast("long").alias(c) for c in counters], F.count(F.lit(1)).alias("_n"))
    return join_group_totals(df.drop(*counters), totals, keys)
