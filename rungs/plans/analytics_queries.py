"""Reports and checks over a folder of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rungs.operators import analytics, calibration, graph, quality, sketches
from rungs.operators.loads import StagedLoads
from rungs.operators.lookups import current_catalog
from rungs.plans import warehouse_queries, warehouse_runs
from rungs.session import new_run_dir, stored
from rungs.sources.tables import Tables


def chapter_capability_levels(spark: SparkSession, root: str) -> DataFrame:
    """Mean rated level per period, chapter and capability over the rows of
    the load that currently defines each period."""
    t = Tables(spark, root)
    return analytics.chapter_capability_levels(
        analytics.defining_rows(t.capability_stage, t.behaviour_stage))


def rater_workload(spark: SparkSession, root: str) -> DataFrame:
    """Ratings, persons and self-ratings per rater and period."""
    t = Tables(spark, root)
    return analytics.rater_workload(analytics.defining_rows(t.capability_stage,
                                                            t.behaviour_stage))


def self_vs_peer_gap(spark: SparkSession, root: str) -> DataFrame:
    """Self-rating against peers' mean per load, person and capability."""
    return analytics.self_vs_peer_gap(Tables(spark, root).capability_stage)


def rater_agreement(spark: SparkSession, root: str) -> DataFrame:
    """Spread of levels among several raters of the same person and capability."""
    return analytics.rater_agreement(Tables(spark, root).capability_stage)


def multi_role_people(spark: SparkSession, root: str) -> DataFrame:
    """People rated under several roles or chapters within a load."""
    return analytics.multi_role_people(Tables(spark, root).capability_stage)


def unrated_required_capabilities(spark: SparkSession, root: str) -> DataFrame:
    """Required capabilities nobody rated for a person in a load."""
    t = Tables(spark, root)
    named = current_catalog(t.capability_catalog, t.chapter_dim, t.capability_dim)
    return analytics.unrated_required(t.capability_stage, named)


def unknown_names_report(spark: SparkSession, root: str) -> DataFrame:
    """Staged names matching no dimension description."""
    t = Tables(spark, root)
    return quality.unknown_names_report(t.capability_stage, t.behaviour_stage, t.chapter_dim,
                                        t.capability_dim, t.behaviour_dim)


def catalog_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Current catalog requirements listed more than once."""
    return quality.catalog_conflicts(Tables(spark, root).capability_catalog)


def duplicate_stage_rows(spark: SparkSession, root: str) -> DataFrame:
    """Staged capability rows inserted more than once."""
    return quality.duplicate_rows(Tables(spark, root).capability_stage)


def stage_quarantine(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Write staged capability rows that cannot be scored cleanly, with the
    first failed check, to their own table; returns that table."""
    t = Tables(spark, root)
    target = target or new_run_dir(spark, "quarantine")
    rows = quality.quarantine_reasons(t.capability_stage, t.chapter_dim, t.capability_dim)
    cols = ["load_id", "period", "person_id", "chapter", "capability", "level", "reason"]
    rows.select(*cols).write.mode("overwrite").parquet(f"{target}/capability_quarantine")
    return spark.read.schema(rows.schema).parquet(f"{target}/capability_quarantine")


def _published_expertise(spark: SparkSession, root: str, target: str | None) -> DataFrame:
    """The expertise table under ``target``; without one, the requests are replayed first."""
    if target:
        return warehouse_runs.fact_table(spark, target, "expertise")
    return warehouse_runs.warehouse_replay_requests(spark, root)


def level_distribution(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """People reaching each overall level per period and chapter in the
    published expertise table."""
    return analytics.level_distribution(_published_expertise(spark, root, target))


def level_transitions(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Each person's overall level per period beside the previous period's."""
    return analytics.level_transitions(_published_expertise(spark, root, target))


def level_change_by_rater(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Mean level change of the people each rater rated, to spot drifting raters."""
    return analytics.level_change_by_rater(_published_expertise(spark, root, target))


def restage_impact(spark: SparkSession, root: str) -> DataFrame:
    """People whose period was staged again, with their level before and after."""
    return analytics.restage_impact(
        stored(warehouse_queries.warehouse_backfill_all_loads(spark, root), "expertise"))


def restage_rating_changes(spark: SparkSession, root: str) -> DataFrame:
    """Which single ratings a later load of the same period adds, drops or changes."""
    t = Tables(spark, root)
    staged = StagedLoads(t.capability_stage, t.behaviour_stage)
    return analytics.restage_rating_changes(staged.capability(), staged.behaviour())


def approx_distinct_raters(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct raters per period and chapter."""
    return sketches.approx_distinct_raters(Tables(spark, root).capability_stage)


def approx_level_median(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median rated level per period and capability."""
    return sketches.approx_level_median(Tables(spark, root).capability_stage)


def approx_top_raters(spark: SparkSession, root: str) -> DataFrame:
    """Raters holding at least one percent of a period's ratings."""
    return sketches.top_raters(Tables(spark, root).capability_stage)


def rater_network_components(spark: SparkSession, root: str) -> DataFrame:
    """Calibration groups: connected components of who rated whom across all
    staged ratings, each node with its component's smallest id and size."""
    t = Tables(spark, root)
    stages = (t.capability_stage, t.behaviour_stage)
    comps = graph.connected_components(graph.rating_pairs(*stages))
    return graph.with_component_sizes(comps)


def rater_component_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Raters, persons and chapters of each calibration group, to decide where
    leniency estimates are comparable."""
    t = Tables(spark, root)
    stages = (t.capability_stage, t.behaviour_stage)
    return analytics.component_coverage(
        graph.connected_components(graph.rating_pairs(*stages)), t.chapter_dim, *stages)


def rater_severity_calibration(spark: SparkSession, root: str) -> DataFrame:
    """Each rater's leniency (positive) or severity (negative), estimated
    jointly with person ability over the rows that currently define each
    period. A person's ability is estimated per period, since people grow."""
    t = Tables(spark, root)
    return calibration.fit_leniency(calibration.subjects(
        analytics.defining_rows(t.capability_stage, t.behaviour_stage)))
