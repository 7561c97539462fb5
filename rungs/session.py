"""Session-level helpers: the shared work folder and size-checked broadcasts."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest number of rows a lookup table may have to be shipped to every
# executor. Dimensions, catalogs and per-load summaries sit far below it.
BROADCAST_MAX_ROWS = 1_000_000
# Largest size of such a table, as the length of its rows written as JSON.
BROADCAST_MAX_BYTES = 256 * 1024 * 1024

# Size verdicts by plan and by the size Spark estimates for its files: the same
# lookup is checked once, and again when its files have changed size.
_small_plans: dict[tuple, bool] = {}


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Checkpoints, streaming progress and written tables go there, so that a
    lost executor never takes state with it. When the setting is absent and
    Spark runs in local mode (tests, a laptop), a fresh temporary folder is
    registered instead; on a cluster the setting is required.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="rungs-")
    sc.setCheckpointDir(folder)
    return (sc.getCheckpointDir() or folder).rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


# Folders written by ``stored`` in this process and not yet removed.
_stored_paths: list[str] = []


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared folder and read it back.

    Computes ``df`` exactly once and cuts its lineage: a lost executor later
    costs only a re-read. ``remove_stored`` deletes these folders once the
    results built on them have been consumed.
    """
    path = new_run_dir(df.sparkSession, name)
    _stored_paths.append(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def remove_stored(spark: SparkSession, first: int = 0, keep_last: bool = False) -> None:
    """Delete the folders that this process wrote with ``stored``, from the
    ``first`` one on."""
    kept = _stored_paths[-1:] if keep_last and len(_stored_paths) > first else []
    for name in _stored_paths[first:len(_stored_paths) - len(kept)]:
        path = spark._jvm.org.apache.hadoop.fs.Path(name)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
    _stored_paths[first:] = kept


@contextmanager
def last_stored_kept(spark: SparkSession) -> Iterator[None]:
    """Of all tables stored inside, only the last -- the result -- outlives the
    block; none does if it fails."""
    first, done = len(_stored_paths), False
    try:
        yield
        done = True
    finally:
        remove_stored(spark, first, keep_last=done)


@contextmanager
def fixed_partitions(spark: SparkSession, parts: int) -> Iterator[None]:
    """Inside, every shuffle has ``parts`` partitions, so that cached tables
    shuffled on the same key are joined where they are."""
    wanted = {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": str(parts)}
    before = {name: spark.conf.get(name) for name in wanted}
    try:
        for name, value in wanted.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def checked_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS,
                      max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Broadcast ``df`` only after checking that it holds at most ``max_rows``
    rows and ``max_bytes`` bytes.

    The check reads ``max_rows + 1`` rows at most. A larger table is returned
    unchanged, and the join falls back to a shuffle join (which adaptive
    execution may still turn into a broadcast at run time).
    """
    estimate = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    key = (df.semanticHash(), estimate, max_rows, max_bytes)
    if key not in _small_plans:
        size = df.limit(max_rows + 1).agg(
            F.count(F.lit(1)).alias("rows"),
            F.coalesce(F.sum(F.octet_length(F.to_json(F.struct("*")))), F.lit(0)).alias("bytes"),
        ).first()
        _small_plans[key] = size["rows"] <= max_rows and size["bytes"] <= max_bytes
    return F.broadcast(df) if _small_plans[key] else df
