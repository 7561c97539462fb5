"""Running the warehouse branch: scoring loads into the three fact tables.

``load_run`` is one requested load: validate it, replace its period in the
capability, behaviour and expertise fact tables, and return its expertise
rows. ``replay_requests`` applies a whole request log. Each run replaces its
entire period, so the tables after a sequence of runs depend only on the last
valid run of each period: the replay scores those loads together in one job,
and records the outcome of every request in a journal. A stop at any point
followed by a rerun leaves the same tables, because every write replaces whole
periods and the journal is appended only after the tables are written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType, TimestampType

from rungs.operators.loads import (
    StagedLoads,
    expertise_requests,
    latest_load_per_period,
    load_validation,
    valid_load_ids,
    valid_loads,
)
from rungs.plans import warehouse as wh
from rungs.session import checked_broadcast, new_run_dir
from rungs.sources import sinks
from rungs.sources.sinks import append_rows, read_fact, read_if_exists, replace_periods
from rungs.sources.tables import Tables, latest_load_id

_S, _I, _L = StringType(), IntegerType(), LongType()
_WHO = [StructField(n, _S) for n in ("person_id", "role", "rater_id", "rater_role")]

CAPABILITY_FACT = StructType([
    *_WHO, StructField("chapter_key", _L), StructField("capability_key", _L),
    StructField("level", _I), StructField("level_label", _S),
    StructField("knowledge_flag", _I), StructField("rater_comment", _S),
    StructField("period", _I),
])
BEHAVIOUR_FACT = StructType([
    *_WHO, StructField("chapter_key", _L), StructField("behaviour_key", _L),
    StructField("level", _I), StructField("level_label", _S), StructField("period", _I),
])
EXPERTISE_FACT = StructType([
    *_WHO, StructField("chapter_key", _L), StructField("level", _I),
    StructField("level_label", _S), StructField("period", _I),
])
JOURNAL = StructType([
    StructField("load_id", _L), StructField("requested_at", TimestampType()),
    StructField("outcome", _S), StructField("period", _I), StructField("run", _I),
])

#: Requests that are worked off together and then count as finished.
REQUESTS_PER_BATCH = 50

TABLE_NAMES = {"capability": "capability_fact", "behaviour": "behaviour_fact",
               "expertise": "expertise_fact"}
COLUMNS = {"capability": wh.CAPABILITY_FACT_COLUMNS, "behaviour": wh.BEHAVIOUR_FACT_COLUMNS,
           "expertise": wh.EXPERTISE_FACT_COLUMNS}
SCHEMAS = {"capability": CAPABILITY_FACT, "behaviour": BEHAVIOUR_FACT,
           "expertise": EXPERTISE_FACT}


def fact_table(spark: SparkSession, target: str, name: str) -> DataFrame:
    """One of the fact tables under ``target``, in its declared column order."""
    return read_fact(spark, f"{target}/{TABLE_NAMES[name]}", SCHEMAS[name], COLUMNS[name])


def load_run(capability_stage: DataFrame, behaviour_stage: DataFrame, chapter_dim: DataFrame,
             capability_dim: DataFrame, behaviour_dim: DataFrame, catalog: DataFrame,
             target: str, load_id: int) -> DataFrame:
    """Score one load and replace its period in the three fact tables under
    ``target``. An invalid load writes nothing. Returns the load's expertise
    rows as written."""
    spark = capability_stage.sparkSession
    sel = F.col("load_id") == F.lit(load_id)
    staged = StagedLoads(capability_stage.where(sel), behaviour_stage.where(sel))
    ids = valid_load_ids(staged.capability_stage, staged.behaviour_stage)
    if not ids:
        return spark.createDataFrame([], EXPERTISE_FACT).select(*wh.EXPERTISE_FACT_COLUMNS)
    period = (staged.capability().agg(F.min("period").alias("p")).first())["p"]
    in_period = F.col("period") == F.lit(period)

    def write(name: str, df: DataFrame) -> DataFrame:
        sinks.replace_period(df.select(*COLUMNS[name]), f"{target}/{TABLE_NAMES[name]}", period)
        return fact_table(spark, target, name).where(in_period).withColumn(
            "load_id", F.lit(load_id).cast("long"))

    written = write("capability", wh.capability_fact(staged, chapter_dim, capability_dim))
    domain = wh.domain_levels_from_fact(written, chapter_dim, capability_dim, catalog)
    written = write("behaviour", wh.behaviour_fact(staged, chapter_dim, capability_dim,
                                                   behaviour_dim, catalog, domain))
    return write("expertise", wh.expertise_levels(written)).select(*wh.EXPERTISE_FACT_COLUMNS)


def request_outcomes(load_requests: DataFrame, capability_stage: DataFrame,
                     behaviour_stage: DataFrame) -> DataFrame:
    """Every distinct expertise request with what replaying it does:
    'applied' (the last valid run of its period), 'superseded' (a later run
    replaces its period), 'rejected' or 'empty'. One row per request."""
    reqs = expertise_requests(load_requests).select("load_id", "requested_at").distinct()
    status = load_validation(capability_stage, behaviour_stage).select("load_id", "status",
                                                                        "period")
    runs = reqs.join(status, "load_id", "left").withColumn(
        "status", F.coalesce(F.col("status"), F.lit("empty")))
    valid = runs.where(F.col("status") == "valid")
    winners = valid.groupBy("period").agg(
        F.max(F.struct("requested_at", "load_id")).alias("_last")
    ).select("period", F.col("_last.requested_at").alias("_w_at"),
             F.col("_last.load_id").alias("_w_load"))
    out = runs.join(winners, "period", "left")
    outcome = (
        F.when(F.col("status") != "valid", F.col("status"))
        .when((F.col("load_id") == F.col("_w_load")) & (F.col("requested_at") == F.col("_w_at")),
              F.lit("applied"))
        .otherwise(F.lit("superseded"))
    )
    return out.select("load_id", "requested_at",
                      outcome.alias("outcome"), "period")


def replay_requests(load_requests: DataFrame, capability_stage: DataFrame,
                    behaviour_stage: DataFrame, chapter_dim: DataFrame,
                    capability_dim: DataFrame, behaviour_dim: DataFrame, catalog: DataFrame,
                    target: str, requests_per_batch: int = REQUESTS_PER_BATCH,
                    max_batches: int | None = None) -> DataFrame:
    """Apply every expertise request in request order to the fact tables under
    ``target``; returns the expertise fact table afterwards.

    Requests are worked off in batches. A batch writes the periods whose last
    valid request it holds, and then all its requests enter the journal with the
    number of the run, late ones for finished periods too. A run that stopped,
    or was told to after ``max_batches``, is resumed by the next one.
    """
    spark = capability_stage.sparkSession
    journal_path = f"{target}/request_journal"
    outcomes = request_outcomes(load_requests, capability_stage, behaviour_stage)
    done = read_if_exists(spark, journal_path, JOURNAL)
    run = 1 if done is None else done.agg(F.max("run")).first()[0] + 1
    pending = outcomes if done is None else outcomes.join(
        done.select("load_id", "requested_at"), ["load_id", "requested_at"], "left_anti")
    requests = pending.orderBy("requested_at", "load_id").toArrow()
    for first in range(0, len(requests), requests_per_batch)[:max_batches]:
        batch = spark.createDataFrame(requests.slice(first, requests_per_batch)).withColumn("run", F.lit(run))
        applied = batch.where(F.col("outcome") == "applied").select("period", "load_id")
        loads = applied.collect()
        if loads:
            _replace_loads(capability_stage, behaviour_stage, chapter_dim, capability_dim, behaviour_dim, catalog,
                           target, {r["load_id"]: r["period"] for r in loads})
        # The batch's requests are finished only now: a stopped run resumes here.
        append_rows(batch, journal_path, JOURNAL.fieldNames())
    return fact_table(spark, target, "expertise")


def _replace_loads(capability_stage: DataFrame, behaviour_stage: DataFrame, chapter_dim: DataFrame,
                   capability_dim: DataFrame, behaviour_dim: DataFrame, catalog: DataFrame,
                   target: str, loads: dict[int, int]) -> None:
    """Score ``loads``, each the only one of its period, and replace their periods."""
    spark, periods = capability_stage.sparkSession, [*loads.values()]
    wanted = F.col("load_id").isin([*loads])
    staged = StagedLoads(capability_stage.where(wanted), behaviour_stage.where(wanted))
    owners = spark.createDataFrame([*loads.items()], "load_id long, period int")

    def write(name: str, df: DataFrame) -> DataFrame:
        replace_periods(df.select(*COLUMNS[name]), f"{target}/{TABLE_NAMES[name]}", periods)
        # Each of these periods holds exactly one load: put its id back.
        return fact_table(spark, target, name).where(F.col("period").isin(periods)).join(F.broadcast(owners), "period")

    written = write("capability", wh.capability_fact(staged, chapter_dim, capability_dim))
    domain = wh.domain_levels_from_fact(written, chapter_dim, capability_dim, catalog)
    written = write("behaviour", wh.behaviour_fact(staged, chapter_dim, capability_dim,
                                                   behaviour_dim, catalog, domain))
    write("expertise", wh.expertise_levels(written))


def replace_period_all_loads(capability_stage: DataFrame, behaviour_stage: DataFrame,
                             chapter_dim: DataFrame, capability_dim: DataFrame,
                             target: str) -> DataFrame:
    """Apply every valid load in load-id order to a capability fact table
    (each replacing its period) and return the table with load ids. Only the
    largest valid load of each period survives such a sequence, so those
    loads are written in one job."""
    spark = capability_stage.sparkSession
    latest = checked_broadcast(latest_load_per_period(capability_stage, behaviour_stage)
                               .select("load_id"))
    staged = StagedLoads(capability_stage.join(latest, "load_id", "left_semi"),
                         behaviour_stage.join(latest, "load_id", "left_semi"))
    fact = wh.capability_fact(staged, chapter_dim, capability_dim)
    path = f"{target}/capability_fact_by_load"
    periods = [r["period"] for r in valid_loads(capability_stage, behaviour_stage)
               .select("period").distinct().collect()]
    replace_periods(fact.select("load_id", *wh.CAPABILITY_FACT_COLUMNS), path, periods)
    schema = StructType([StructField("load_id", _L), *CAPABILITY_FACT.fields])
    return read_fact(spark, path, schema, ["load_id", *wh.CAPABILITY_FACT_COLUMNS])


# --- queries over a folder of input tables -------------------------------------------


def warehouse_load_run(spark: SparkSession, root: str, load_id: int | None = None,
                       target: str | None = None) -> DataFrame:
    """Run the warehouse branch for one load (default: the latest staged load)
    into fact tables under ``target`` (default: a new folder in the shared
    work folder), returning the load's expertise rows."""
    t = Tables(spark, root)
    if load_id is None:
        load_id = latest_load_id(t.capability_stage)
    target = target or new_run_dir(spark, "warehouse")
    return load_run(t.capability_stage, t.behaviour_stage, t.chapter_dim, t.capability_dim,
                    t.behaviour_dim, t.capability_catalog, target, load_id).select(
        *wh.EXPERTISE_FACT_COLUMNS)


def warehouse_replay_requests(spark: SparkSession, root: str,
                              target: str | None = None) -> DataFrame:
    """Replay the request log into fact tables; the final expertise table."""
    t = Tables(spark, root)
    target = target or new_run_dir(spark, "warehouse")
    return replay_requests(t.load_requests, t.capability_stage, t.behaviour_stage,
                           t.chapter_dim, t.capability_dim, t.behaviour_dim,
                           t.capability_catalog, target)


def warehouse_resume(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Replay the request log up to its middle, resume, and return the journal:
    each request's status and the run that finished it."""
    t = Tables(spark, root)
    target = target or new_run_dir(spark, "warehouse")
    half = max(1, expertise_requests(t.load_requests).select("load_id", "requested_at").distinct().count() // 2)
    for max_batches in (1, None):
        replay_requests(t.load_requests, t.capability_stage, t.behaviour_stage, t.chapter_dim, t.capability_dim,
                        t.behaviour_dim, t.capability_catalog, target, half, max_batches)
    status = F.when(F.col("outcome").isin("applied", "superseded"), "valid").otherwise(F.col("outcome"))
    return read_fact(spark, f"{target}/request_journal", JOURNAL, JOURNAL.fieldNames()).select(
        "requested_at", "load_id", status.alias("status"), "period", "run")


def replace_period(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """The capability fact after every valid load replaced its period."""
    t = Tables(spark, root)
    target = target or new_run_dir(spark, "warehouse")
    return replace_period_all_loads(t.capability_stage, t.behaviour_stage, t.chapter_dim,
                                    t.capability_dim, target)


def append_fact(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Append every valid load's capability fact rows, in load order and with
    their load id, to an append-only table under a fixed column list; returns
    the table. A period staged by two loads appears twice."""
    t = Tables(spark, root)
    target = target or new_run_dir(spark, "warehouse")
    path = f"{target}/capability_fact_appended"
    columns = ["load_id", *wh.CAPABILITY_FACT_COLUMNS]
    fact = wh.capability_fact(StagedLoads(t.capability_stage, t.behaviour_stage),
                              t.chapter_dim, t.capability_dim)
    append_rows(fact, path, columns, partition_by=["period"])
    schema = StructType([StructField("load_id", _L), *CAPABILITY_FACT.fields])
    return read_fact(spark, path, schema, columns)
