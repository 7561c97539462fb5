"""Streaming jobs: results independent of arrival order, batch boundaries and restarts."""

from __future__ import annotations

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from rungs.operators.loads import StagedLoads
from rungs.plans import warehouse as wh
from rungs.plans import workbook_runs
from rungs.sources.tables import read_table
from rungs.streaming import jobs, queries
from rungs.streaming import streaming_sql as ssql
from rungs.sources.streams import stream_table
from tests.compare import assert_same_bag, spark_rows, data_root, duck
from tests.conftest import new_folder

FIXED = ["chapter_dim", "capability_dim", "behaviour_dim", "capability_catalog", "load_requests"]


def _split_copy(spark, parts: int) -> tuple[str, dict]:
    """A copy of sf0.01 whose staging tables are folders of ``parts`` part
    files, each holding a random slice of the rows (arrival order scrambled)."""
    src = data_root("sf0.01")
    root = new_folder("rungs-stream-in-")
    slices = {}
    for name in ("capability_stage", "behaviour_stage"):
        df = read_table(spark, src, name).withColumn("_slice", (F.rand(7) * parts).cast("int"))
        slices[name] = [df.where(F.col("_slice") == i).drop("_slice") for i in range(parts)]
    for name in FIXED:
        read_table(spark, src, name).write.parquet(f"{root}/{name}.parquet")
    return root, slices


def _add(slices, root, names, index):
    for name in names:
        slices[name][index].coalesce(1).write.mode("append").parquet(f"{root}/{name}.parquet")


def test_counts_survive_restart_without_double_counting(spark):
    root, slices = _split_copy(spark, 4)
    work = new_folder("rungs-stream-work-")
    _add(slices, root, ["capability_stage"], 0)
    _add(slices, root, ["capability_stage"], 1)
    jobs.run_rating_counts(stream_table(spark, root, "capability_stage", 1), work).collect()
    _add(slices, root, ["capability_stage"], 2)
    _add(slices, root, ["capability_stage"], 3)
    final = jobs.run_rating_counts(stream_table(spark, root, "capability_stage", 1), work)
    assert_same_bag(final, duck(data_root("sf0.01")), ssql.STREAM_RATING_COUNTS_SQL)


def test_domain_levels_wait_for_completion_and_survive_restarts(spark):
    src = data_root("sf0.01")
    root, slices = _split_copy(spark, 3)
    work = new_folder("rungs-stream-work-")
    t = {n: read_table(spark, src, n) for n in FIXED}
    completions = read_table(spark, src, "load_completions")
    first = completions.agg(F.min("load_id")).first()[0]
    # No marker at first; one before the last rows of its load; then all, twice.
    markers = [completions.where("false"), completions.where(F.col("load_id") == first),
               completions.unionByName(completions)]
    for i in range(3):
        _add(slices, root, ["capability_stage", "behaviour_stage"], i)
        markers[i].coalesce(1).write.mode("append").parquet(f"{root}/load_completions.parquet")
        staged = jobs.staged_union(*(stream_table(spark, root, n, 1) for n in (
            "capability_stage", "behaviour_stage", "load_completions")))
        result = jobs.run_domain_levels(staged, t["chapter_dim"], t["capability_dim"],
                                        t["capability_catalog"], work)
        loads = {r["load_id"] for r in result.select("load_id").distinct().collect()}
        assert loads <= {r["load_id"] for r in markers[i].collect()}

    done = completions.select("load_id").distinct()
    staged = StagedLoads(*(read_table(spark, src, n).join(done, "load_id", "left_semi")
                           for n in ("capability_stage", "behaviour_stage")))
    want = wh.domain_levels(staged, t["chapter_dim"], t["capability_dim"], t["capability_catalog"])
    assert spark_rows(result) == spark_rows(want.select(*result.columns)) and len(loads) > 1


def test_request_dispatch_handles_late_rows_across_restarts(spark):
    src = data_root("sf0.01")
    root = new_folder("rungs-stream-req-")
    reqs = read_table(spark, src, "load_requests")
    # Newest requests arrive first, the oldest ones late, in a second run.
    late = reqs.where(F.col("requested_at") < "2025-01-01")
    early = reqs.where(F.col("requested_at") >= "2025-01-01")
    work = new_folder("rungs-stream-work-")
    early.coalesce(1).write.parquet(f"{root}/load_requests.parquet")
    jobs.run_request_dispatch(stream_table(spark, root, "load_requests"), work).collect()
    late.coalesce(1).write.mode("append").parquet(f"{root}/load_requests.parquet")
    final = jobs.run_request_dispatch(stream_table(spark, root, "load_requests"), work)
    assert_same_bag(final, duck(src), ssql.STREAM_REQUEST_DISPATCH_SQL)


def test_arriving_workbooks_are_published_once(spark, monkeypatch):
    """In several batches, the first of which stops between its results and after its commit."""
    source, root = data_root("sf0.001"), new_folder("rungs-arrivals-")
    spark.read.parquet(f"{source}/workbook_files.parquet").repartition(3).write.parquet(f"{root}/workbook_files.parquet")
    spark.read.parquet(f"{source}/result_folder_files.parquet").write.parquet(f"{root}/result_folder_files.parquet")
    out, work = new_folder("rungs-arrivals-"), new_folder("rungs-arrivals-")
    publish = jobs.publish_arrived

    def stop(*_):
        raise InterruptedError

    def stop_afterwards(*args):
        publish(*args)
        raise InterruptedError

    for module, name, action in ((workbook_runs.wb, "expertise_result", stop), (jobs, "publish_arrived", stop_afterwards)):
        monkeypatch.setattr(module, name, action)
        with pytest.raises(StreamingQueryException):
            queries.workbook_arrival_stream(spark, root, out, work, 1)
        monkeypatch.undo()
    got = queries.workbook_arrival_stream(spark, root, out, work, 1)
    whole = new_folder("rungs-arrivals-")
    assert spark_rows(got) == spark_rows(workbook_runs.workbook_folder_run(spark, source, whole))
    reasons = [sorted((r["source"], r["reason"]) for r in spark.read.parquet(f"{folder}/rejected_workbooks").collect())
               for folder in (out, whole)]
    assert reasons[0] == reasons[1] != []
