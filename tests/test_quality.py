"""Checks on staged rows. All people, ratings and comments are made up for the test."""

from __future__ import annotations

from collections import Counter

from rungs.operators.quality import duplicate_rows
from rungs.schemas import CAPABILITY_STAGE
from tests.compare import spark_rows


def test_only_rows_with_a_repeated_hash_are_compared_in_full(spark):
    row = (1, 20240630, "P", "R", "r", "Lead", "CH", "c", 3, 1, "good")
    partly_null = (1, None, None, "R", "r", None, "CH", "c", None, 1, None)
    rows = [row] * 3 + [partly_null] * 2 + [(*row[:10], "Good"), (*row[:10], None), (2, *row[1:])]
    found = duplicate_rows(spark.createDataFrame(rows, CAPABILITY_STAGE))
    assert spark_rows(found) == Counter([(1, "P", "r", "c", 3, 3), (1, None, "r", "c", None, 2)])
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "Join LeftSemi, (_hash" in plan.partition("Aggregate")[2]
