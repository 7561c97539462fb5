"""Reading the input tables with their declared schemas.

Every table lives as ``<root>/<name>.parquet`` (a file or a folder of part
files). Reads are lazy: Catalyst prunes the columns a plan does not use and
pushes filters such as ``load_id = L`` down to the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rungs.schemas import TABLES


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table under its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(root, name))


class Tables:
    """Lazy accessors for the input tables under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLES:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)


def latest_load_id(capability_stage: DataFrame) -> int | None:
    """The largest staged load id: the default load to score.

    A single aggregate over one column; Parquet footers answer most of it.
    """
    row = capability_stage.agg(F.max("load_id").alias("m")).first()
    return None if row is None else row["m"]


def latest_load_period(capability_stage: DataFrame) -> int | None:
    """The smallest non-null period staged by the latest load."""
    latest = latest_load_id(capability_stage)
    row = (
        capability_stage.where(F.col("load_id") == F.lit(latest))
        .agg(F.min("period").alias("p"))
        .first()
    )
    return None if row is None else row["p"]
