"""The warehouse profile: staged loads scored into three fact tables.

Every function scores *all* loads it is given at once, with ``load_id`` in
every grouping key, so one load never influences another. Scoring one load is
the same plan over staging tables filtered to that load; the filter reaches
the Parquet scan.

Plan shape: the catalog and dimensions are broadcast lookups; ratings are
reduced to partial counters per identity (map-side), shuffled once on the
identity, summed per (load, person), and the totals joined back to the
identities before the ladder is applied.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rungs.functions.ladders import RATED, domain_level, missing_for_next_level, overall_level_all_rows
from rungs.functions.scale import (
    COMPLEMENTARY,
    CORE,
    DOMAIN_BEHAVIOUR_KEY,
    computed_level_label,
    count_where,
    level_label,
)
from rungs.operators.loads import StagedLoads
from rungs.operators.lookups import (
    attach_requirements,
    categorize,
    current_catalog,
    required_counts,
    resolve_key,
    resolve_name,
)
from rungs.operators.pooling import pool_totals

IDENTITY = ["person_id", "role", "rater_id", "rater_role", "chapter_key"]

CAPABILITY_FACT_COLUMNS = [
    "period", "person_id", "role", "rater_id", "rater_role", "chapter_key",
    "capability_key", "level", "level_label", "knowledge_flag", "rater_comment",
]
BEHAVIOUR_FACT_COLUMNS = [
    "period", "person_id", "role", "rater_id", "rater_role", "chapter_key",
    "behaviour_key", "level", "level_label",
]
DOMAIN_COLUMNS = [
    "period", "person_id", "role", "rater_id", "rater_role", "chapter_key",
    "domain_level", "level_label",
]
EXPERTISE_FACT_COLUMNS = [
    "period", "person_id", "role", "rater_id", "rater_role", "chapter_key",
    "level", "level_label",
]
CAPABILITY_COUNTERS = ["core_ge_2", "core_ge_3", "core_ge_4", "core_ge_5",
                       "comp_ge_2", "comp_ge_4", "comp_ge_5"]
BEHAVIOUR_COUNTERS = ["ge_0", "ge_1", "ge_2", "ge_3", "domain_ge_4", "domain_ge_5",
                      "other_ge_4", "rated_total"]


def capability_fact(staged: StagedLoads, chapter_dim: DataFrame, capability_dim: DataFrame,
                    keep_names: bool = False) -> DataFrame:
    """Keyed, labelled capability fact rows of every valid load, with load_id.

    With ``keep_names`` the matched chapter and capability names are kept
    (null where no key matched): they equal the descriptions of the keys, so
    scoring need not join the dimensions a second time.
    """
    rows = staged.capability()
    rows = resolve_key(rows, chapter_dim, "chapter", "chapter_key")
    rows = resolve_key(rows, capability_dim, "capability", "capability_key")
    cols = [F.col("load_id")] + [
        level_label("level").alias("level_label") if c == "level_label" else F.col(c)
        for c in CAPABILITY_FACT_COLUMNS
    ]
    if keep_names:
        cols += [
            F.when(F.col("chapter_key").isNotNull(), F.col("chapter")).alias("chapter"),
            F.when(F.col("capability_key").isNotNull(), F.col("capability")).alias("capability"),
        ]
    return rows.select(*cols)


def categorized_fact(staged: StagedLoads, chapter_dim: DataFrame, capability_dim: DataFrame,
                     catalog: DataFrame) -> DataFrame:
    """Fact rows with the current catalog category attached by names."""
    fact = capability_fact(staged, chapter_dim, capability_dim, keep_names=True)
    return categorize(fact, current_catalog(catalog, chapter_dim, capability_dim))


def _capability_partials() -> list:
    core = F.col("category") == CORE
    comp = F.col("category") == COMPLEMENTARY
    level = F.col("level")
    return [
        *[count_where(core & (level >= n)).alias(f"core_ge_{n}") for n in (2, 3, 4, 5)],
        *[count_where(comp & (level >= n)).alias(f"comp_ge_{n}") for n in (2, 4, 5)],
    ]


def capability_counters(categorized: DataFrame) -> DataFrame:
    """The seven pooled counters per (load, person)."""
    return categorized.groupBy("load_id", "period", "person_id").agg(*_capability_partials())


def domain_levels(staged: StagedLoads, chapter_dim: DataFrame, capability_dim: DataFrame,
                  catalog: DataFrame) -> DataFrame:
    """Domain level per identity of every valid load, judged against every
    capability the role's current catalog requires. Columns: load_id plus
    ``DOMAIN_COLUMNS``; rows are distinct by construction."""
    fact = capability_fact(staged, chapter_dim, capability_dim, keep_names=True)
    return score_domain(fact, current_catalog(catalog, chapter_dim, capability_dim))


def domain_levels_from_fact(fact: DataFrame, chapter_dim: DataFrame, capability_dim: DataFrame,
                            catalog: DataFrame) -> DataFrame:
    """Domain levels from capability fact rows as written (keys only): names
    are resolved back from the dimensions first."""
    named = resolve_name(fact, chapter_dim, "chapter_key", "chapter")
    named = resolve_name(named, capability_dim, "capability_key", "capability")
    return score_domain(named, current_catalog(catalog, chapter_dim, capability_dim))


def counted_identities(fact: DataFrame, named_catalog: DataFrame) -> DataFrame:
    """Each rated identity with its person's counters, what its chapter and role
    require, and its ``domain_level``, from fact rows with names.

    A ``named_catalog`` with a ``period`` column gives each period its own rows.
    """
    rows = categorize(fact, named_catalog)
    # Partial counters per identity; the chapter name is a function of chapter_key.
    ident = rows.groupBy("load_id", "period", *IDENTITY, "chapter").agg(*_capability_partials())
    pooled = pool_totals(ident, ["load_id", "person_id"], CAPABILITY_COUNTERS)
    scored = attach_requirements(pooled, required_counts(named_catalog))
    return scored.withColumn("domain_level", domain_level())


def score_domain(fact: DataFrame, named_catalog: DataFrame) -> DataFrame:
    """The stage-one ladder over fact rows carrying chapter and capability names."""
    return counted_identities(fact, named_catalog).select(
        "load_id", "period", *IDENTITY, "domain_level",
        computed_level_label("domain_level").alias("level_label"),
    )


def behaviour_fact(staged: StagedLoads, chapter_dim: DataFrame, capability_dim: DataFrame,
                   behaviour_dim: DataFrame, catalog: DataFrame,
                   domain: DataFrame | None = None) -> DataFrame:
    """Behaviour fact rows of every valid load: the staged behaviour ratings,
    keyed and labelled, plus one domain-expertise row per identity."""
    if domain is None:
        domain = domain_levels(staged, chapter_dim, capability_dim, catalog)
    rows = staged.behaviour()
    rows = resolve_key(rows, chapter_dim, "chapter", "chapter_key")
    rows = resolve_key(rows, behaviour_dim, "behaviour", "behaviour_key")
    staged = rows.select(
        "load_id", "period", *IDENTITY, "behaviour_key", "level",
        level_label("level").alias("level_label"),
    )
    domain_rows = domain.select(
        "load_id", "period", *IDENTITY,
        F.lit(DOMAIN_BEHAVIOUR_KEY).cast("long").alias("behaviour_key"),
        F.col("domain_level").alias("level"),
        "level_label",
    )
    return staged.unionByName(domain_rows)


def _behaviour_partials() -> list:
    level = F.col("level")
    key = F.col("behaviour_key")
    is_domain = key == DOMAIN_BEHAVIOUR_KEY
    return [
        *[count_where(level >= n).alias(f"ge_{n}") for n in range(4)],
        count_where(is_domain & (level >= 4)).alias("domain_ge_4"),
        count_where(is_domain & (level >= 5)).alias("domain_ge_5"),
        count_where(key.isNotNull() & (key != DOMAIN_BEHAVIOUR_KEY) & (level >= 4))
        .alias("other_ge_4"),
        F.count("level").alias("rated_total"),
    ]


def behaviour_counters(fact: DataFrame) -> DataFrame:
    """Stage-two counters per (load, person) over behaviour fact rows."""
    return fact.groupBy("load_id", "period", "person_id").agg(
        *_behaviour_partials(), F.count(F.lit(1)).alias("rows")
    )


def expertise_levels(fact: DataFrame) -> DataFrame:
    """Overall level per identity from behaviour fact rows; every rated row
    must clear a rung. Columns: load_id plus ``EXPERTISE_FACT_COLUMNS``."""
    ident = fact.groupBy("load_id", "period", *IDENTITY).agg(*_behaviour_partials())
    pooled = pool_totals(ident, ["load_id", "person_id"], BEHAVIOUR_COUNTERS)
    level = overall_level_all_rows()
    return pooled.select(
        "load_id", "period", *IDENTITY,
        level.alias("level"),
        computed_level_label(level).alias("level_label"),
    )


def person_levels(staged: StagedLoads, chapter_dim: DataFrame, capability_dim: DataFrame,
                  behaviour_dim: DataFrame, named_catalog: DataFrame) -> DataFrame:
    """(load_id, period, person_id, level): each person's overall level in each
    valid load, judged by the rows of ``named_catalog``. A person's identities
    share one level."""
    fact = capability_fact(staged, chapter_dim, capability_dim, keep_names=True)
    domain = score_domain(fact, named_catalog)
    behaviours = behaviour_fact(staged, chapter_dim, capability_dim, behaviour_dim, named_catalog, domain)
    return expertise_levels(behaviours).where(F.col("person_id").isNotNull()) \
        .groupBy("load_id", "period", "person_id").agg(F.max("level").alias("level"))


def compared_levels(levels: DataFrame, others: DataFrame, other_name: str, change: Column) -> DataFrame:
    """Two scorings of the same loads side by side, with the ``change`` between them."""
    others = others.select("load_id", "person_id", F.col("level").alias(other_name))
    return levels.join(others, ["load_id", "person_id"]).select(
        "load_id", "period", "person_id", "level", other_name, change.alias("change"))


def next_level_gaps(fact: DataFrame, named_catalog: DataFrame) -> DataFrame:
    """What each person still lacks for the next domain level, for every role and
    chapter the catalog knows: one row per condition of that level that doesn't
    hold, with the number of ratings that would make it hold."""
    people = counted_identities(fact, named_catalog).where(
        F.col("person_id").isNotNull() & F.col("n_core").isNotNull() & (F.col("domain_level") < 5))
    keys = ["load_id", "period", "person_id", "role", "chapter_key", "domain_level"]
    return people.select(*keys, missing_for_next_level().alias("gaps")).distinct().select(*keys, F.inline("gaps"))


def profile_disagreement(staged: StagedLoads, chapter_dim: DataFrame, capability_dim: DataFrame,
                         catalog: DataFrame) -> DataFrame:
    """Persons of each valid load whose domain level under the workbook rules
    (denominators = the person's rated rows) differs from the level(s) under
    the warehouse rules (denominators = the role's catalog), on the same
    staged ratings and categories. The warehouse can give a person several
    levels (one per role and chapter), hence its minimum and maximum."""
    named = current_catalog(catalog, chapter_dim, capability_dim)
    fact = capability_fact(staged, chapter_dim, capability_dim, keep_names=True)
    rows = categorize(fact, named)
    rated = rows.groupBy("load_id", "period", "person_id").agg(
        count_where(F.col("category") == CORE).alias("rated_core"),
        count_where(F.col("category") == COMPLEMENTARY).alias("rated_complementary"),
        *_capability_partials(),
    )
    workbook_level = F.when(F.col("person_id").isNull(), F.lit(0)).otherwise(
        domain_level(RATED))
    workbook = rated.select("load_id", "period", "person_id", "rated_core",
                            "rated_complementary", workbook_level.alias("workbook_level"))
    warehouse = score_domain(fact, named).groupBy("load_id", "person_id").agg(
        F.min("domain_level").alias("warehouse_min_level"),
        F.max("domain_level").alias("warehouse_max_level"),
    ).withColumnRenamed("load_id", "_l").withColumnRenamed("person_id", "_p")
    both = workbook.join(warehouse, (workbook["load_id"] == warehouse["_l"])
                         & workbook["person_id"].eqNullSafe(warehouse["_p"]))
    differs = (F.col("warehouse_min_level") != F.col("workbook_level")) | (
        F.col("warehouse_max_level") != F.col("workbook_level"))
    return both.where(differs).select(
        "load_id", "period", "person_id", "workbook_level", "warehouse_min_level",
        "warehouse_max_level", "rated_core", "rated_complementary")
