"""Lookup tables are broadcast only while they are small."""

from __future__ import annotations

from rungs.session import checked_broadcast
from tests.conftest import new_folder


def _is_broadcast(df) -> bool:
    return "strategy=broadcast" in df._jdf.queryExecution().analyzed().toString()


def test_a_lookup_that_grows_is_checked_again(spark):
    path = new_folder("rungs-lookup-") + "/lookup"

    def lookup(rows: int):
        spark.range(rows).coalesce(1).write.mode("overwrite").parquet(path)
        return checked_broadcast(spark.read.schema("id long").parquet(path), max_rows=100)

    assert _is_broadcast(lookup(100))
    assert not _is_broadcast(lookup(5000))


def test_few_long_rows_are_not_broadcast(spark):
    texts = spark.createDataFrame([("x" * 600,), ("y" * 600,), (None,)], "text string")
    assert _is_broadcast(checked_broadcast(texts, max_bytes=2000))
    assert not _is_broadcast(checked_broadcast(texts, max_bytes=1000))
    assert _is_broadcast(checked_broadcast(texts.where("false"), max_bytes=1000))
