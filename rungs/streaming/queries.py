"""Streaming queries over a folder of input tables.

Each runs its stream to the end of the available input (``availableNow``),
with progress in a new folder under the shared work folder, and returns the
final result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rungs.plans.workbook_runs import EXPERTISE_OUTPUT, EXPERTISE_ROWS, published
from rungs.session import new_run_dir
from rungs.sources.streams import stream_table
from rungs.sources.tables import Tables
from rungs.sources.workbooks import catalog_sheet
from rungs.streaming import jobs


def stream_rating_counts(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Running counts of staged capability ratings per load and chapter."""
    work = work or new_run_dir(spark, "stream-rating-counts")
    return jobs.run_rating_counts(stream_table(spark, root, "capability_stage"), work)


def stream_request_dispatch(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Per load, the latest expertise request and its request count."""
    work = work or new_run_dir(spark, "stream-requests")
    return jobs.run_request_dispatch(stream_table(spark, root, "load_requests"), work)


def stream_domain_levels(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Domain levels of every valid load, once its completion marker has arrived."""
    t = Tables(spark, root)
    work = work or new_run_dir(spark, "stream-domain")
    staged = jobs.staged_union(*(stream_table(spark, root, name) for name in
                                 ("capability_stage", "behaviour_stage", "load_completions")))
    return jobs.run_domain_levels(staged, t.chapter_dim, t.capability_dim,
                                  t.capability_catalog, work)


def workbook_arrival_stream(spark: SparkSession, root: str, out: str | None = None, work: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Score and publish rating workbooks as they arrive; the expertise rows of
    everything published under ``out``."""
    t, work = Tables(spark, root), work or new_run_dir(spark, "stream-workbooks")
    out = out or f"{work}/results"
    jobs.run_workbook_arrivals(stream_table(spark, root, "workbook_files", max_files_per_trigger),
                               catalog_sheet(t.workbook_files), t.result_folder_files, out, work)
    return published(spark, out, "f_resultado_expertise", EXPERTISE_ROWS).select(*EXPERTISE_OUTPUT)
