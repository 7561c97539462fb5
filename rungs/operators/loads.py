"""Load bookkeeping: which staged loads are valid, which define each period,
and which were requested.

Every summary here is one row per load or period. They are computed with a
two-level aggregation -- first per (load, period), which collapses each load
map-side, then per load -- so a load holding most of the staged rows never
lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


EXPERTISE_ACTION = "RESULTADO_EXPERTISE"


def _per_load_periods(stage: DataFrame, prefix: str) -> DataFrame:
    by_period = stage.groupBy("load_id", "period").agg(F.count(F.lit(1)).alias("n"))
    return by_period.groupBy("load_id").agg(
        F.sum("n").alias(f"{prefix}_rows"),
        F.count("period").alias(f"{prefix}_periods"),
        F.sum(F.when(F.col("period").isNull(), F.col("n")).otherwise(0)).alias(f"{prefix}_null"),
        F.min("period").alias(f"{prefix}_min"),
        F.max("period").alias(f"{prefix}_max"),
    )


def load_validation(capability_stage: DataFrame, behaviour_stage: DataFrame,
                    load_requests: DataFrame | None = None) -> DataFrame:
    """One row per load seen in either staging table or the requests.

    status is 'empty' without staged rows; 'valid' when the capability rows
    carry exactly one period, not null, and every behaviour row carries the
    same one; 'rejected' otherwise. ``period`` is set for valid loads only.
    """
    cap = _per_load_periods(capability_stage.select("load_id", "period"), "cap")
    beh = _per_load_periods(behaviour_stage.select("load_id", "period"), "beh")
    loads = cap.join(beh, "load_id", "full")
    if load_requests is not None:
        loads = loads.join(load_requests.select("load_id").distinct(), "load_id", "full")
    cap_rows = F.coalesce(F.col("cap_rows"), F.lit(0)).cast("long")
    beh_rows = F.coalesce(F.col("beh_rows"), F.lit(0)).cast("long")
    cap_single = (F.col("cap_periods") == 1) & (F.col("cap_null") == 0)
    beh_same = (beh_rows == 0) | (
        (F.col("beh_null") == 0)
        & (F.col("beh_min") == F.col("cap_min"))
        & (F.col("beh_max") == F.col("cap_min"))
    )
    valid = (cap_rows > 0) & cap_single & beh_same
    status = (
        F.when((cap_rows == 0) & (beh_rows == 0), F.lit("empty"))
        .when(F.coalesce(valid, F.lit(False)), F.lit("valid"))
        .otherwise(F.lit("rejected"))
    )
    return loads.select(
        "load_id",
        cap_rows.alias("cap_rows"),
        beh_rows.alias("beh_rows"),
        F.coalesce(F.col("cap_periods"), F.lit(0)).cast("long").alias("cap_periods"),
        (F.coalesce(F.col("cap_null"), F.lit(0)) + F.coalesce(F.col("beh_null"), F.lit(0)))
        .cast("long").alias("null_periods"),
        status.alias("status"),
        F.when(status == "valid", F.col("cap_min")).cast("int").alias("period"),
    )


def valid_loads(capability_stage: DataFrame, behaviour_stage: DataFrame) -> DataFrame:
    """(load_id, period) of every valid load."""
    return (
        load_validation(capability_stage, behaviour_stage)
        .where(F.col("status") == "valid")
        .select("load_id", "period")
    )


MAX_LISTED_LOADS = 10_000


def valid_load_ids(capability_stage: DataFrame, behaviour_stage: DataFrame,
                   max_loads: int = MAX_LISTED_LOADS) -> list[int] | None:
    """Ids of the valid loads, or None when there are more than ``max_loads``.

    Load ids are job parameters, not data: a bounded list lets the staging
    scans filter with ``load_id IN (...)``, which reaches the Parquet reader
    (and prunes partitions when staging is partitioned by load).
    """
    rows = valid_loads(capability_stage, behaviour_stage).select("load_id") \
        .limit(max_loads + 1).collect()
    if len(rows) > max_loads:
        return None
    return sorted(r["load_id"] for r in rows)


class StagedLoads:
    """The capability and behaviour staging rows of the loads to score.

    Which loads are valid is resolved once per job, on first use, and shared
    by every branch of the plan.
    """

    def __init__(self, capability_stage: DataFrame, behaviour_stage: DataFrame):
        self.capability_stage = capability_stage
        self.behaviour_stage = behaviour_stage
        self._ids: list[int] | None = None
        self._resolved = False

    def _restrict(self, stage: DataFrame) -> DataFrame:
        if not self._resolved:
            self._ids = valid_load_ids(self.capability_stage, self.behaviour_stage)
            self._resolved = True
        if self._ids is not None:
            return stage.where(F.col("load_id").isin(self._ids))
        loads = valid_loads(self.capability_stage, self.behaviour_stage).select("load_id")
        return stage.join(loads, "load_id", "left_semi")

    def capability(self) -> DataFrame:
        """Capability rows of valid loads."""
        return self._restrict(self.capability_stage)

    def behaviour(self) -> DataFrame:
        """Behaviour rows of valid loads."""
        return self._restrict(self.behaviour_stage)


def single_period(capability_stage: DataFrame) -> DataFrame:
    """Per load: number of distinct periods (null counting as one), the period
    when there is exactly one, and whether there are several."""
    by_period = capability_stage.select("load_id", "period").distinct()
    per_load = by_period.groupBy("load_id").agg(
        F.count(F.lit(1)).alias("values"),
        F.max("period").alias("_max"),
    )
    return per_load.select(
        "load_id",
        F.col("values").cast("long").alias("values"),
        F.when(F.col("values") == 1, F.col("_max")).cast("int").alias("period"),
        (F.col("values") > 1).alias("several"),
    )


def latest_load_per_period(capability_stage: DataFrame, behaviour_stage: DataFrame) -> DataFrame:
    """Per period with a valid load: the largest valid load id, which defines
    the period when loads are applied in load-id order, and how many there are."""
    return valid_loads(capability_stage, behaviour_stage).groupBy("period").agg(
        F.max("load_id").alias("load_id"),
        F.count(F.lit(1)).alias("valid_loads"),
    )


def expertise_requests(load_requests: DataFrame) -> DataFrame:
    """Requests to run the expertise branch, exact action text."""
    return load_requests.where(F.col("action") == EXPERTISE_ACTION)


def request_queue(load_requests: DataFrame, capability_stage: DataFrame,
                  behaviour_stage: DataFrame) -> DataFrame:
    """Per requested load: request count, first and last request, and whether
    any staged row exists."""
    queue = expertise_requests(load_requests).groupBy("load_id").agg(
        F.count(F.lit(1)).alias("requests"),
        F.min("requested_at").alias("first_requested_at"),
        F.max("requested_at").alias("last_requested_at"),
    )
    staged = (
        capability_stage.select("load_id").distinct()
        .unionByName(behaviour_stage.select("load_id").distinct())
        .distinct()
        .withColumn("_staged", F.lit(True))
    )
    return queue.join(staged, "load_id", "left").select(
        "load_id", "requests", "first_requested_at", "last_requested_at",
        F.coalesce(F.col("_staged"), F.lit(False)).alias("has_rows"),
    )


def distinct_identities(capability_stage: DataFrame) -> DataFrame:
    """Distinct rated identities per load and period, with their rating count."""
    return capability_stage.groupBy(
        "load_id", "period", "person_id", "role", "rater_id", "rater_role", "chapter"
    ).agg(F.count(F.lit(1)).alias("ratings"))

