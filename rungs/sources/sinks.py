"""Writing results: period-partitioned fact tables and versioned workbook results.

Fact tables are Parquet folders partitioned by ``period``. Replacing a period
overwrites exactly that partition, so reruns are idempotent and other periods
never change. Versioned results are partitioned by ``(source, version)``; a
version becomes visible only when its manifest row is appended, after all
three results are written.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rungs.session import stored


def read_if_exists(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing was written yet."""
    try:
        reader = spark.read.schema(schema) if schema is not None else spark.read
        df = reader.parquet(path)
        df.limit(0).collect()
        return df
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def append_rows(df: DataFrame, path: str, columns: list[str], partition_by: list[str] | None = None) -> None:
    """Append rows under a fixed column list."""
    writer = df.select(*columns).write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def replace_period(df: DataFrame, path: str, period: int) -> None:
    """Replace every row of one period with the rows of ``df`` for it.

    The period's partition folder is overwritten as a whole, so an empty
    ``df`` clears the period and a rerun leaves the same contents.
    """
    rows = df.where(F.col("period") == F.lit(period)).drop("period")
    rows.write.mode("overwrite").parquet(f"{path}/period={period}")


def replace_periods(df: DataFrame, path: str, periods: list[int]) -> None:
    """Replace every row of ``periods`` with the rows of ``df``, one job for all.

    Periods present in ``df`` are overwritten by dynamic partition overwrite;
    those of ``periods`` for which it has no rows are cleared. Others stay.
    """
    df = stored(df, "periods")
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("period").parquet(path))
    filled = {r["period"] for r in df.select("period").distinct().collect()}
    for period in set(periods) - filled:
        replace_period(df.limit(0), path, period)


def read_fact(spark: SparkSession, path: str, schema: StructType, columns: list[str]) -> DataFrame:
    """A fact table, empty (with ``schema``) when nothing was written yet."""
    df = read_if_exists(spark, path, schema)
    if df is None:
        return spark.createDataFrame([], schema).select(*columns)
    return df.select(*columns)
