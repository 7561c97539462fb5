"""Physical plans: lookups broadcast, filters reach the scan, no Python in scoring."""

from __future__ import annotations

from rungs.plans import warehouse_queries as wq
from rungs.plans import workbook_queries as bq
from tests.compare import data_root


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_load_filter_and_pruning_reach_the_scan(spark):
    plan = _plan(wq.warehouse_capability_fact(spark, data_root("sf0.01"), load_id=7))
    assert "PushedFilters: [IsNotNull(load_id), EqualTo(load_id,7)" in plan
    assert "BroadcastHashJoin" in plan


def test_scoring_stays_in_the_jvm(spark):
    for df in (wq.warehouse_expertise_fact(spark, data_root("sf0.01")),
               bq.workbook_expertise(spark, data_root("sf0.01"))):
        plan = _plan(df)
        assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan
        assert "BroadcastHashJoin" in plan


def test_label_scan_reads_only_needed_columns(spark):
    plan = _plan(wq.label_ratings(spark, data_root("sf0.01")))
    assert "rater_comment" not in plan.split("ReadSchema:")[1].split("\n")[0]
