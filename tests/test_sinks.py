"""Fact-table and versioned-result sinks: reruns, restarts and isolation."""

from __future__ import annotations

import glob

import pytest
from pyspark.sql import functions as F

from rungs.plans import warehouse_runs as wr
from rungs.plans import workbook_runs as br
from rungs.sources.sinks import replace_periods
from rungs.sources.tables import Tables
from tests.compare import data_root, spark_rows
from tests.conftest import new_folder


def _table(spark, target, name):
    return spark_rows(wr.fact_table(spark, target, name))


def test_load_run_rerun_is_idempotent_and_keeps_other_periods(spark):
    root = data_root("sf0.01")
    target = new_folder("rungs-wh-")
    wr.warehouse_load_run(spark, root, load_id=3, target=target).collect()
    first = {n: _table(spark, target, n) for n in ("capability", "behaviour", "expertise")}
    wr.warehouse_load_run(spark, root, load_id=6, target=target).collect()
    wr.warehouse_load_run(spark, root, load_id=6, target=target).collect()
    for name in ("capability", "behaviour", "expertise"):
        kept = wr.fact_table(spark, target, name).where(F.col("period") == 20240630)
        assert spark_rows(kept) == first[name]
    periods = {r["period"] for r in wr.fact_table(spark, target, "expertise")
               .select("period").distinct().collect()}
    assert periods == {20240630, 20251231}


def test_invalid_load_writes_nothing(spark):
    root = data_root("sf0.01")
    target = new_folder("rungs-wh-")
    # Load 2 carries a stray second period, load 5 mismatched behaviour periods.
    assert wr.warehouse_load_run(spark, root, load_id=2, target=target).count() == 0
    assert wr.warehouse_load_run(spark, root, load_id=5, target=target).count() == 0
    assert wr.fact_table(spark, target, "capability").count() == 0


def test_replay_resumes_without_changing_tables(spark):
    root = data_root("sf0.01")
    target = new_folder("rungs-wh-")
    first = spark_rows(wr.warehouse_replay_requests(spark, root, target=target))
    again = spark_rows(wr.warehouse_replay_requests(spark, root, target=target))
    assert first == again
    journal = spark.read.parquet(f"{target}/request_journal")
    outcomes = {r["outcome"] for r in journal.collect()}
    assert {"applied", "superseded", "rejected", "empty"} <= outcomes


def test_publish_never_overwrites_and_hides_partial_versions(spark):
    root = data_root("sf0.01")
    out = new_folder("rungs-pub-")
    v1 = {r["version"] for r in br.publish_workbooks(spark, root, out).collect()}
    # A stopped run: results written for the next version, manifest never appended.
    rows = spark.read.parquet(f"{out}/f_resultado_expertise").where(F.col("version") == 1)
    rows.withColumn("version", F.lit(2)).write.mode("append").partitionBy(
        "source", "version").parquet(f"{out}/f_resultado_expertise")
    visible = {r["version"] for r in br.published(
        spark, out, "f_resultado_expertise",
        spark.read.parquet(f"{out}/f_resultado_expertise").drop("source", "version").schema
        .add("source", "string")).select("version").distinct().collect()}
    assert visible == {1}
    v3 = {r["version"] for r in br.publish_workbooks(spark, root, out).collect()}
    assert v1 == {1} and v3 == {3}


def test_load_run_after_a_stopped_run_leaves_the_same_tables(spark):
    root = data_root("sf0.01")
    clean, stopped = new_folder("rungs-wh-"), new_folder("rungs-wh-")
    wr.warehouse_load_run(spark, root, load_id=3, target=clean).collect()
    # A run stopped after writing part of the behaviour table: stale rows for the period.
    partial = wr.fact_table(spark, clean, "behaviour").limit(5).withColumn("level", F.lit(9))
    partial.drop("period").write.parquet(f"{stopped}/behaviour_fact/period=20240630")
    wr.warehouse_load_run(spark, root, load_id=3, target=stopped).collect()
    for name in ("capability", "behaviour", "expertise"):
        assert _table(spark, stopped, name) == _table(spark, clean, name), name


def test_an_empty_result_clears_its_period(spark):
    path = new_folder("rungs-fact-")
    rows = spark.createDataFrame([(1, 20230630), (2, 20231231), (3, 20240630)], "v int, period int")
    replace_periods(rows, path, [20230630, 20231231, 20240630])
    replace_periods(rows.where("v = 2"), path, [20230630, 20231231])
    assert {r["v"] for r in spark.read.parquet(path).collect()} == {2, 3}


def test_a_stopped_replay_resumes_at_its_first_unfinished_batch(spark, monkeypatch):
    t, target = Tables(spark, data_root("sf0.01")), new_folder("rungs-wh-")
    tables = (t.load_requests, t.capability_stage, t.behaviour_stage, t.chapter_dim, t.capability_dim,
              t.behaviour_dim, t.capability_catalog)
    append, batches = wr.append_rows, []

    def stop_at_the_second(*args):
        batches.append(1)
        if len(batches) == 2:
            raise InterruptedError
        append(*args)

    monkeypatch.setattr(wr, "append_rows", stop_at_the_second)
    with pytest.raises(InterruptedError):
        wr.replay_requests(*tables, target, requests_per_batch=7)
    monkeypatch.undo()
    done = {r["period"] for r in spark.read.parquet(f"{target}/request_journal").where("outcome = 'applied'").collect()}
    files = lambda: {f for p in done for f in glob.glob(f"{target}/*_fact/period={p}/*.parquet")}
    before = files()
    resumed = spark_rows(wr.replay_requests(*tables, target))
    assert before and files() == before
    assert resumed == spark_rows(wr.replay_requests(*tables, new_folder("rungs-wh-")))


def test_the_journal_holds_every_request_and_its_run(spark):
    root, target = data_root("sf0.01"), new_folder("rungs-wh-")
    journal = sorted(map(tuple, wr.warehouse_resume(spark, root, target).collect()))
    requests = Tables(spark, root).load_requests.where(F.col("action") == "RESULTADO_EXPERTISE")
    assert [r[:2] for r in journal] == sorted({(r["requested_at"], r["load_id"]) for r in requests.collect()})
    runs = [r[4] for r in journal]
    assert runs == sorted(runs) and set(runs) == {1, 2}
    assert all((status == "valid") == (period is not None) for _, _, status, period, _ in journal)
    assert _table(spark, target, "expertise") == spark_rows(wr.warehouse_replay_requests(spark, root))


def test_a_late_request_for_a_finished_period_is_journaled(spark):
    t, target = Tables(spark, data_root("sf0.01")), new_folder("rungs-wh-")
    rest = (t.capability_stage, t.behaviour_stage, t.chapter_dim, t.capability_dim, t.behaviour_dim,
            t.capability_catalog, target)
    before = spark_rows(wr.replay_requests(t.load_requests, *rest))
    late = t.load_requests.where("load_id = 3").limit(1).withColumn("requested_at", F.lit("2001-01-01").cast("timestamp"))
    assert spark_rows(wr.replay_requests(t.load_requests.unionByName(late), *rest)) == before
    journal = spark.read.parquet(f"{target}/request_journal").where("run = 2").collect()
    assert [(r["load_id"], r["outcome"]) for r in journal] == [(3, "superseded")]
