"""Warehouse-profile queries over a folder of input tables.

Each function takes ``(spark, root)`` -- ``root`` holding one
``<table>.parquet`` per input -- plus optional parameters, and returns a lazy
DataFrame. A load-scoped query defaults to the latest staged load (the largest
load id); pass ``load_id`` to score another one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rungs.functions.scale import level_label
from rungs.operators import calibration
from rungs.operators import loads as load_ops
from rungs.operators.loads import StagedLoads
from rungs.operators import lookups
from rungs.plans import warehouse as wh
from rungs.session import stored
from rungs.sources.tables import Tables, latest_load_id, latest_load_period


def _stages_for(t: Tables, load_id: int | None) -> tuple[DataFrame, DataFrame, int | None]:
    cap = t.capability_stage
    if load_id is None:
        load_id = latest_load_id(cap)
    sel = F.col("load_id") == F.lit(load_id)
    return cap.where(sel), t.behaviour_stage.where(sel), load_id


def _load(t: Tables, load_id: int | None) -> StagedLoads:
    cap, beh, _ = _stages_for(t, load_id)
    return StagedLoads(cap, beh)


def _all_loads(t: Tables) -> StagedLoads:
    return StagedLoads(t.capability_stage, t.behaviour_stage)


def scan_load(spark: SparkSession, root: str, load_id: int | None = None) -> DataFrame:
    """One load's staged capability ratings, all declared columns, repeats kept."""
    cap, _, _ = _stages_for(Tables(spark, root), load_id)
    return cap


def scan_period(spark: SparkSession, root: str, period: int | None = None) -> DataFrame:
    """Every staged capability rating of one period, across all loads carrying
    it. Defaults to the period the latest load restages."""
    t = Tables(spark, root)
    cap = t.capability_stage
    if period is None:
        period = latest_load_period(cap)
    return cap.where(F.col("period") == F.lit(period)).select(
        "load_id", "period", "person_id", "chapter", "capability", "level"
    )


def single_period(spark: SparkSession, root: str) -> DataFrame:
    """Each load's one period; ``several`` flags a load carrying more."""
    return load_ops.single_period(Tables(spark, root).capability_stage)


def load_validation(spark: SparkSession, root: str) -> DataFrame:
    """Row counts, periods and valid / empty / rejected status of every load."""
    t = Tables(spark, root)
    return load_ops.load_validation(t.capability_stage, t.behaviour_stage, t.load_requests)


def latest_load_per_period(spark: SparkSession, root: str) -> DataFrame:
    """The valid load that currently defines each period."""
    t = Tables(spark, root)
    return load_ops.latest_load_per_period(t.capability_stage, t.behaviour_stage).select(
        "period", "load_id", "valid_loads"
    )


def request_queue(spark: SparkSession, root: str) -> DataFrame:
    """Requested expertise loads: request count, first and last request, and
    whether staged rows exist."""
    t = Tables(spark, root)
    return load_ops.request_queue(t.load_requests, t.capability_stage, t.behaviour_stage)


def distinct_identities(spark: SparkSession, root: str) -> DataFrame:
    """The distinct rated identities of each load with their rating counts."""
    return load_ops.distinct_identities(Tables(spark, root).capability_stage)


def label_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Every staged level with its scale description."""
    cap = Tables(spark, root).capability_stage
    return cap.select("load_id", "person_id", "capability", "level",
                      level_label("level").alias("level_label"))


def resolve_keys(spark: SparkSession, root: str) -> DataFrame:
    """Staged chapter and capability names turned into surrogate keys."""
    t = Tables(spark, root)
    rows = t.capability_stage.select("load_id", "person_id", "chapter", "capability")
    rows = lookups.resolve_key(rows, t.chapter_dim, "chapter", "chapter_key")
    return lookups.resolve_key(rows, t.capability_dim, "capability", "capability_key")


def resolve_names(spark: SparkSession, root: str) -> DataFrame:
    """Every catalog version with chapter and capability names."""
    t = Tables(spark, root)
    named = lookups.catalog_with_names(t.capability_catalog, t.chapter_dim, t.capability_dim)
    return named.select("chapter_key", "chapter", "capability_key", "capability", "valid_to")


def current_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Open-ended catalog rows with names resolved."""
    t = Tables(spark, root)
    return lookups.current_catalog(t.capability_catalog, t.chapter_dim, t.capability_dim)


def catalog_as_of_period(spark: SparkSession, root: str, period: int | None = None) -> DataFrame:
    """The catalog in force at ``period``; defaults to its first version."""
    t = Tables(spark, root)
    catalog = t.capability_catalog
    if period is None:
        period = catalog.agg(F.min("valid_from").alias("p")).first()["p"]
    return lookups.catalog_as_of(catalog, t.chapter_dim, t.capability_dim, period)


def required_counts(spark: SparkSession, root: str) -> DataFrame:
    """Core and complementary requirements per chapter and role."""
    t = Tables(spark, root)
    return lookups.required_counts(
        lookups.current_catalog(t.capability_catalog, t.chapter_dim, t.capability_dim)
    )


def attach_requirements(spark: SparkSession, root: str) -> DataFrame:
    """Each staged rating with its role's required counts."""
    t = Tables(spark, root)
    counts = lookups.required_counts(
        lookups.current_catalog(t.capability_catalog, t.chapter_dim, t.capability_dim)
    )
    rows = t.capability_stage.select("load_id", "person_id", "chapter", "role", "capability")
    return lookups.attach_requirements(rows, counts)


def categorize(spark: SparkSession, root: str) -> DataFrame:
    """Each staged rating with the current catalog category of its names."""
    t = Tables(spark, root)
    named = lookups.current_catalog(t.capability_catalog, t.chapter_dim, t.capability_dim)
    rows = t.capability_stage.select("load_id", "period", "person_id", "role", "chapter",
                                     "capability", "level")
    return lookups.categorize(rows, named)


def warehouse_capability_fact(spark: SparkSession, root: str,
                              load_id: int | None = None) -> DataFrame:
    """Keyed, labelled capability fact rows of one load (none if invalid)."""
    t = Tables(spark, root)
    return wh.capability_fact(_load(t, load_id), t.chapter_dim, t.capability_dim).select(
        *wh.CAPABILITY_FACT_COLUMNS
    )


def warehouse_domain_levels(spark: SparkSession, root: str,
                            load_id: int | None = None) -> DataFrame:
    """Domain level per rated identity of one load."""
    t = Tables(spark, root)
    return wh.domain_levels(_load(t, load_id), t.chapter_dim, t.capability_dim,
                            t.capability_catalog).select(*wh.DOMAIN_COLUMNS)


def warehouse_behaviour_fact(spark: SparkSession, root: str,
                             load_id: int | None = None) -> DataFrame:
    """Behaviour fact rows of one load, domain rows included."""
    t = Tables(spark, root)
    return wh.behaviour_fact(_load(t, load_id), t.chapter_dim, t.capability_dim, t.behaviour_dim,
                             t.capability_catalog).select(*wh.BEHAVIOUR_FACT_COLUMNS)


def warehouse_expertise_fact(spark: SparkSession, root: str,
                             load_id: int | None = None) -> DataFrame:
    """Overall expertise level per rated identity of one load."""
    t = Tables(spark, root)
    fact = wh.behaviour_fact(_load(t, load_id), t.chapter_dim, t.capability_dim, t.behaviour_dim,
                             t.capability_catalog)
    return wh.expertise_levels(fact).select(*wh.EXPERTISE_FACT_COLUMNS)


def capability_counters(spark: SparkSession, root: str, load_id: int | None = None) -> DataFrame:
    """The seven pooled capability counters per person of one load."""
    t = Tables(spark, root)
    rows = wh.categorized_fact(_load(t, load_id), t.chapter_dim, t.capability_dim, t.capability_catalog)
    return wh.capability_counters(rows).select("period", "person_id", *wh.CAPABILITY_COUNTERS)


def behaviour_counters(spark: SparkSession, root: str, load_id: int | None = None) -> DataFrame:
    """Stage-two counters and rated total per person of one load."""
    t = Tables(spark, root)
    fact = wh.behaviour_fact(_load(t, load_id), t.chapter_dim, t.capability_dim, t.behaviour_dim,
                             t.capability_catalog)
    return wh.behaviour_counters(fact).select("period", "person_id", *wh.BEHAVIOUR_COUNTERS)


def rated_total(spark: SparkSession, root: str, load_id: int | None = None) -> DataFrame:
    """Per person of one load: behaviour and domain rows with a level (the
    warehouse quorum) and all rows."""
    t = Tables(spark, root)
    fact = wh.behaviour_fact(_load(t, load_id), t.chapter_dim, t.capability_dim, t.behaviour_dim,
                             t.capability_catalog)
    return fact.groupBy("person_id").agg(
        F.count("level").alias("rated_total"), F.count(F.lit(1)).alias("rows")
    )


def warehouse_backfill_all_loads(spark: SparkSession, root: str) -> DataFrame:
    """Every valid staged load scored independently, in one job."""
    t = Tables(spark, root)
    fact = wh.behaviour_fact(_all_loads(t), t.chapter_dim, t.capability_dim, t.behaviour_dim, t.capability_catalog)
    return wh.expertise_levels(fact).select("load_id", *wh.EXPERTISE_FACT_COLUMNS)


def tag_domain_rows(spark: SparkSession, root: str) -> DataFrame:
    """Every valid load's domain levels as behaviour rows under the reserved
    domain-expertise key."""
    t = Tables(spark, root)
    domain = wh.domain_levels(_all_loads(t), t.chapter_dim, t.capability_dim,
                              t.capability_catalog)
    return domain.select(
        "load_id", "period", "person_id", "rater_id", "chapter_key",
        F.lit(4).cast("long").alias("behaviour_key"),
        F.col("domain_level").alias("level"),
    )


def profile_disagreement(spark: SparkSession, root: str) -> DataFrame:
    """Persons whose domain level differs between the two rule profiles on the
    same staged ratings, for every valid load."""
    t = Tables(spark, root)
    return wh.profile_disagreement(_all_loads(t), t.chapter_dim, t.capability_dim,
                                   t.capability_catalog)


def next_level_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Which ratings, at what level and how many, each person of every valid
    load lacks for the next domain level."""
    t = Tables(spark, root)
    fact = wh.capability_fact(_all_loads(t), t.chapter_dim, t.capability_dim, keep_names=True)
    return wh.next_level_gaps(fact, lookups.current_catalog(t.capability_catalog, t.chapter_dim, t.capability_dim))


def period_catalog_rescore(spark: SparkSession, root: str) -> DataFrame:
    """Each person's overall level by the current catalog and by the one in
    force in the load's period: whose level owes to later catalog changes."""
    t = Tables(spark, root)
    staged, dims = _all_loads(t), (t.chapter_dim, t.capability_dim)
    current = lookups.current_catalog(t.capability_catalog, *dims)
    periods = load_ops.valid_loads(t.capability_stage, t.behaviour_stage)
    then = stored(lookups.catalogs_in_force(t.capability_catalog, periods, *dims), "period-catalogs")
    levels, period_levels = (wh.person_levels(staged, *dims, t.behaviour_dim, catalog) for catalog in (current, then))
    return wh.compared_levels(levels, period_levels, "period_level", F.col("level") - F.col("period_level"))


def collation_rescore(spark: SparkSession, root: str) -> DataFrame:
    """Each person's overall level with names matched exactly and as a
    case-insensitive database matches them: whose level hangs on case or
    trailing spaces."""
    t = Tables(spark, root)
    names = ["capability_stage", "behaviour_stage", "chapter_dim", "capability_dim", "behaviour_dim",
             "capability_catalog"]
    exact = [getattr(t, name) for name in names]
    levels, collated = (
        wh.person_levels(StagedLoads(capabilities, behaviours), chapters, skills, behaviour_dim,
                         lookups.current_catalog(catalog, chapters, skills))
        for capabilities, behaviours, chapters, skills, behaviour_dim, catalog
        in (exact, [lookups.with_collation(table) for table in exact]))
    return wh.compared_levels(levels, collated, "collated_level", F.col("collated_level") - F.col("level"))


def calibrated_expertise_levels(spark: SparkSession, root: str) -> DataFrame:
    """Each person's overall level as rated and with every rater's leniency
    taken off: how far severity moves people across rungs."""
    t = Tables(spark, root)
    leniencies = calibration.fit_leniency(calibration.subjects(t.capability_stage))
    catalog = lookups.current_catalog(t.capability_catalog, t.chapter_dim, t.capability_dim)
    levels, calibrated = (
        wh.person_levels(staged, t.chapter_dim, t.capability_dim, t.behaviour_dim, catalog) for staged in (
            _all_loads(t), StagedLoads(*(calibration.adjusted(stage, leniencies)
                                         for stage in (t.capability_stage, t.behaviour_stage)))))
    return wh.compared_levels(levels, calibrated, "calibrated_level", F.col("calibrated_level") - F.col("level"))
