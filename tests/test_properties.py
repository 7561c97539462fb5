"""Results do not depend on input order or on how the inputs are split into files."""

from __future__ import annotations

from pyspark.sql import functions as F

from rungs.plans import warehouse_queries as wq
from rungs.plans import workbook_queries as bq
from rungs.schemas import TABLES
from rungs.sources.tables import read_table
from tests.compare import data_root, spark_rows
from tests.conftest import new_folder


def test_order_and_file_split_do_not_matter(spark):
    src = data_root("sf0.01")
    root = new_folder("rungs-shuffled-")
    for name in TABLES:
        df = read_table(spark, src, name)
        df.orderBy(F.rand(11)).repartition(5).write.parquet(f"{root}/{name}.parquet")
    for query in (wq.warehouse_backfill_all_loads, bq.workbook_expertise,
                  bq.workbook_capabilities):
        assert spark_rows(query(spark, root)) == spark_rows(query(spark, src)), query.__name__


def test_loads_are_scored_alone(spark):
    """Loads 1 and 7 restage the same period for the same people."""
    root = data_root("sf0.01")
    together = wq.warehouse_backfill_all_loads(spark, root)
    for load in (1, 7):
        alone = wq.warehouse_expertise_fact(spark, root, load_id=load)
        part = together.where(F.col("load_id") == load).drop("load_id")
        assert spark_rows(part) == spark_rows(alone), load
