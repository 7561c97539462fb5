"""Building small input folders for tests."""

from __future__ import annotations

from pyspark.sql import SparkSession

from rungs.schemas import TABLES


def write_tables(spark: SparkSession, root: str, rows: dict[str, list[tuple]]) -> str:
    """Write every input table under ``root``; tables not given are empty."""
    for name, schema in TABLES.items():
        spark.createDataFrame(rows.get(name, []), schema).coalesce(1).write.mode(
            "overwrite").parquet(f"{root}/{name}.parquet")
    return root
