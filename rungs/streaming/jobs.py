"""Structured Streaming jobs over staged rows and load requests.

Every job writes through ``foreachBatch`` into folders keyed by the
micro-batch id (``batch=N``), overwriting that folder. A batch replayed after
a restart rewrites the same folder, so progress kept in the checkpoint plus
these writes give exactly-once results: a restart neither loses nor repeats
rows. Readers take, per key, the row of the latest batch that touched it.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from rungs.functions.scale import count_where
from rungs.operators.loads import EXPERTISE_ACTION, StagedLoads
from rungs.plans import warehouse as wh
from rungs.plans.workbook_runs import publish_arrived
from rungs.schemas import BEHAVIOUR_STAGE, CAPABILITY_STAGE
from rungs.session import checked_broadcast, stored
from rungs.sources.sinks import read_if_exists


def _run(stream: DataFrame, write_batch, checkpoint: str, output_mode: str = "update",
         available_now: bool = True) -> None:
    writer = (stream.writeStream.outputMode(output_mode).foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    query = writer.start()
    if available_now:
        query.awaitTermination()


def _batch_writer(out: str):
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/batch={batch_id}")
    return write_batch


def latest_per_key(spark: SparkSession, out: str, schema, keys: list[str]) -> DataFrame:
    """The current value of each key: its row from the latest batch."""
    values = [c for c in schema.fieldNames() if c not in keys]
    rows = spark.read.schema(schema.add("batch", "long")).parquet(out)
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch").alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


# --- running counts per load and chapter ---------------------------------------------


def rating_counts(stream: DataFrame) -> DataFrame:
    """Rows, null levels and out-of-range levels per (load, chapter)."""
    level = F.col("level")
    return stream.groupBy("load_id", "chapter").agg(
        F.count(F.lit(1)).alias("rows"),
        count_where(level.isNull()).alias("null_levels"),
        count_where((level < 0) | (level > 5)).alias("out_of_range"),
    )


def run_rating_counts(stream: DataFrame, work: str) -> DataFrame:
    """Run the counts to the end of the available input; the current counts."""
    spark = stream.sparkSession
    counts = rating_counts(stream)
    _run(counts, _batch_writer(f"{work}/counts"), f"{work}/checkpoint")
    return latest_per_key(spark, f"{work}/counts", counts.schema, ["load_id", "chapter"])


# --- latest expertise request per load -----------------------------------------------


def request_dispatch(stream: DataFrame) -> DataFrame:
    """Per load: expertise requests so far and the latest one.

    The latest request is the minimum of (-time, requester is null,
    requester): latest time first, then a non-null requester, then the
    smallest. One aggregation, state bounded by the number of loads, and
    late rows simply update it.
    """
    reqs = stream.where(F.col("action") == EXPERTISE_ACTION)
    latest = F.min(F.struct(
        (-F.unix_micros("requested_at")).alias("k"),
        F.col("requested_by").isNull().alias("n"),
        F.col("requested_by").alias("by"),
        F.col("requested_at").alias("at"),
    ))
    return reqs.groupBy("load_id").agg(
        F.count(F.lit(1)).alias("requests"), latest.alias("_last")
    ).select("load_id", "requests", F.col("_last.at").alias("last_requested_at"),
             F.col("_last.by").alias("last_requested_by"))


def run_request_dispatch(stream: DataFrame, work: str) -> DataFrame:
    spark = stream.sparkSession
    dispatch = request_dispatch(stream)
    _run(dispatch, _batch_writer(f"{work}/dispatch"), f"{work}/checkpoint")
    return latest_per_key(spark, f"{work}/dispatch", dispatch.schema, ["load_id"])


# --- domain levels of each load once it is complete ----------------------------------

_STAGED = StructType([
    *CAPABILITY_STAGE.fields, StructField("behaviour", StringType()),
    StructField("kind", StringType()), StructField("batch", LongType()),
])


def staged_union(capability_stream: DataFrame, behaviour_stream: DataFrame,
                 completion_stream: DataFrame) -> DataFrame:
    """Staged rows and completion markers as one stream, told apart by ``kind``."""
    streams = {"capability": capability_stream, "behaviour": behaviour_stream,
               "completion": completion_stream.select("load_id")}
    tagged = [stream.withColumn("kind", F.lit(kind)) for kind, stream in streams.items()]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tagged)


def _due_loads(staged: DataFrame, scored: DataFrame | None) -> DataFrame:
    """(load_id, batch): complete loads with a row or marker newer than their last scoring."""
    loads = staged.groupBy("load_id").agg(
        F.max("batch").alias("batch"), F.bool_or(F.col("kind") == "completion").alias("complete")
    ).where("complete").select("load_id", "batch")
    return loads if scored is None else loads.join(scored, ["load_id", "batch"], "left_anti")


def run_domain_levels(staged: DataFrame, chapter_dim: DataFrame, capability_dim: DataFrame,
                      catalog: DataFrame, work: str) -> DataFrame:
    """Domain levels of every load whose completion marker has arrived.

    Micro-batches only append what arrives. When the available input ends,
    each complete load that changed is scored once, from all its rows, and a
    journal then records how far it was scored. A marker can come before some
    of its load's rows: these make the load due again. A run stopped at any
    point goes on from the journal, so no load is lost or repeated, and the
    result depends neither on arrival order nor on batch boundaries.
    """
    spark = staged.sparkSession
    arrived, journal = f"{work}/arrived", f"{work}/scored"
    _run(staged, _batch_writer(arrived), f"{work}/checkpoint", output_mode="append")
    rows = spark.read.schema(_STAGED).parquet(arrived)
    scored = read_if_exists(spark, journal, "load_id long, batch long, scoring string")
    due = stored(_due_loads(rows, None if scored is None else scored.drop("scoring")), "due-loads")
    if scored is None or not due.isEmpty():
        scoring = uuid.uuid4().hex
        ids = checked_broadcast(due.select("load_id"))
        loads = StagedLoads(*(
            rows.where(F.col("kind") == kind).join(ids, "load_id", "left_semi")
            .select(*schema.fieldNames())
            for kind, schema in (("capability", CAPABILITY_STAGE), ("behaviour", BEHAVIOUR_STAGE))))
        domain = wh.domain_levels(loads, chapter_dim, capability_dim, catalog)
        domain.select("load_id", *wh.DOMAIN_COLUMNS).write.parquet(f"{work}/domain/scoring={scoring}")
        # Only the journal makes a scoring count.
        due.withColumn("scoring", F.lit(scoring)).write.mode("append").parquet(journal)
    current = spark.read.schema("load_id long, batch long, scoring string").parquet(journal) \
        .groupBy("load_id").agg(F.max_by("scoring", "batch").alias("scoring"))
    return spark.read.parquet(f"{work}/domain").join(
        current, ["load_id", "scoring"], "left_semi").select("load_id", *wh.DOMAIN_COLUMNS)


# --- rating workbooks as they arrive -------------------------------------------------


def run_workbook_arrivals(files: DataFrame, catalog: DataFrame, listing: DataFrame, out: str, work: str) -> None:
    """Score each rating workbook of the stream ``files`` once it has arrived and
    publish its results under ``out``.

    A micro-batch is one attempt, named after the stream's own folder: repeated
    after a restart, it publishes nothing twice.
    """
    def publish(batch: DataFrame, batch_id: int) -> None:
        publish_arrived(batch, catalog, listing, out, f"{work}#{batch_id}")

    _run(files, publish, f"{work}/checkpoint", output_mode="append")
