"""Reports over staged ratings: rater behaviour, agreement and coverage.

All are aggregations keyed by exact text. Distinct counts are two-level
(group by the counted value first, map-side), so a placeholder person or an
overloaded rater is collapsed before the shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from rungs.operators.loads import latest_load_per_period
from rungs.session import checked_broadcast

def in_range() -> F.Column:
    """The level is on the 0-5 scale."""
    return F.col("level").between(0, 5)


def defining_rows(capability_stage: DataFrame, behaviour_stage: DataFrame) -> DataFrame:
    """Staged capability rows of the load that currently defines each period
    (the largest valid load of the period)."""
    latest = checked_broadcast(
        latest_load_per_period(capability_stage, behaviour_stage).select("period", "load_id"))
    return capability_stage.join(latest, ["period", "load_id"], "left_semi")


def chapter_capability_levels(rows: DataFrame) -> DataFrame:
    """Ratings, distinct persons and mean level per (period, chapter, capability)."""
    valid = rows.where(F.col("chapter").isNotNull() & F.col("capability").isNotNull() & in_range())
    per_person = valid.groupBy("period", "chapter", "capability", "person_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("level").alias("s"))
    return per_person.groupBy("period", "chapter", "capability").agg(
        F.sum("n").cast("long").alias("ratings"),
        F.count("person_id").alias("persons"),
        (F.sum("s") / F.sum("n")).cast("double").alias("mean_level"),
    )


def rater_workload(rows: DataFrame) -> DataFrame:
    """Ratings, distinct persons and self-ratings per (period, rater)."""
    valid = rows.where(F.col("chapter").isNotNull() & F.col("capability").isNotNull()
                       & F.col("rater_id").isNotNull())
    per_person = valid.groupBy("period", "rater_id", "person_id").agg(
        F.count(F.lit(1)).alias("n"))
    is_self = F.col("person_id") == F.col("rater_id")
    return per_person.groupBy("period", "rater_id").agg(
        F.sum("n").cast("long").alias("ratings"),
        F.count("person_id").alias("persons"),
        F.coalesce(F.sum(F.when(is_self, F.col("n"))), F.lit(0)).cast("long")
        .alias("self_ratings"),
    )


def self_vs_peer_gap(capability_stage: DataFrame) -> DataFrame:
    """Self-rating against the mean of other raters, per load, person and
    capability, where both exist."""
    valid = capability_stage.where(
        F.col("person_id").isNotNull() & F.col("rater_id").isNotNull()
        & F.col("capability").isNotNull() & in_range())
    is_self = F.col("rater_id") == F.col("person_id")
    agg = valid.groupBy("load_id", "person_id", "capability").agg(
        F.avg(F.when(is_self, F.col("level"))).alias("self_level"),
        F.avg(F.when(~is_self, F.col("level"))).alias("peer_mean"),
    ).where(F.col("self_level").isNotNull() & F.col("peer_mean").isNotNull())
    return agg.select("load_id", "person_id", "capability",
                      F.col("self_level").cast("double"), F.col("peer_mean").cast("double"),
                      (F.col("self_level") - F.col("peer_mean")).cast("double").alias("gap"))


def rater_agreement(capability_stage: DataFrame) -> DataFrame:
    """Spread of levels where several raters rated the same person and
    capability in a load."""
    valid = capability_stage.where(
        F.col("person_id").isNotNull() & F.col("rater_id").isNotNull()
        & F.col("capability").isNotNull() & in_range())
    per_rater = valid.groupBy("load_id", "person_id", "capability", "rater_id").agg(
        F.min("level").alias("lo"), F.max("level").alias("hi"))
    return per_rater.groupBy("load_id", "person_id", "capability").agg(
        F.count(F.lit(1)).alias("raters"),
        F.min("lo").alias("min_level"), F.max("hi").alias("max_level"),
    ).where(F.col("raters") >= 2).withColumn(
        "spread", (F.col("max_level") - F.col("min_level")).cast("int"))


def multi_role_people(capability_stage: DataFrame) -> DataFrame:
    """People rated under more than one (role, chapter) pair within a load."""
    pairs = capability_stage.where(
        F.col("person_id").isNotNull() & F.col("role").isNotNull() & F.col("chapter").isNotNull()
    ).select("load_id", "person_id", "role", "chapter").distinct()
    # At most roles x chapters rows per person remain: a bounded group.
    return pairs.groupBy("load_id", "person_id").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.count_distinct("role").alias("roles"),
        F.count_distinct("chapter").alias("chapters"),
    ).where(F.col("pairs") >= 2)


def unrated_required(capability_stage: DataFrame, named_catalog: DataFrame) -> DataFrame:
    """Per person, chapter and role of a load: the capabilities the current
    catalog requires that no staged row of theirs names."""
    people = capability_stage.where(
        F.col("load_id").isNotNull() & F.col("person_id").isNotNull()
        & F.col("chapter").isNotNull() & F.col("role").isNotNull()
    ).select("load_id", "person_id", "chapter", "role").distinct()
    required = checked_broadcast(
        named_catalog.where(F.col("capability").isNotNull())
        .groupBy("chapter", "role", "capability").agg(F.min("category").alias("category")))
    expected = people.join(required, ["chapter", "role"])
    rated = capability_stage.where(F.col("capability").isNotNull()).select(
        "load_id", "person_id", "chapter", "role", "capability").distinct()
    return expected.join(rated, ["load_id", "person_id", "chapter", "role", "capability"],
                         "left_anti").select(
        "load_id", "person_id", "chapter", "role", "capability", "category")


def level_distribution(expertise: DataFrame) -> DataFrame:
    """People and identities reaching each level per (period, chapter_key)."""
    per_person = expertise.groupBy("period", "chapter_key", "level", "person_id").agg(
        F.count(F.lit(1)).alias("n"))
    return per_person.groupBy("period", "chapter_key", "level").agg(
        F.count("person_id").alias("persons"), F.sum("n").cast("long").alias("identities"))


def level_transitions(expertise: DataFrame) -> DataFrame:
    """Each person's level per period beside the previous assessed period.

    The window holds one row per period of a person, a small bounded group.
    """
    per_period = expertise.where(F.col("person_id").isNotNull()).groupBy(
        "person_id", "period").agg(F.max("level").alias("level"))
    w = Window.partitionBy("person_id").orderBy("period")
    prev_period = F.lag("period").over(w)
    prev_level = F.lag("level").over(w)
    return per_period.select(
        "person_id", "period", F.col("level").cast("int").alias("level"),
        prev_period.cast("int").alias("prev_period"),
        prev_level.cast("int").alias("prev_level"),
    ).withColumn("change", (F.col("level") - F.col("prev_level")).cast("int"))


def restage_impact(expertise: DataFrame) -> DataFrame:
    """Where several loads hold a person in one period: the person's overall
    level in each later load beside the load before it.

    ``expertise`` holds the levels of all loads. The window spans the loads of
    one person and period, a small bounded group.
    """
    per_load = expertise.where(F.col("person_id").isNotNull()).groupBy(
        "load_id", "person_id", "period").agg(F.max("level").alias("level"))
    w = Window.partitionBy("person_id", "period").orderBy("load_id")
    return per_load.select(
        "load_id", "person_id", "period", F.lag("load_id").over(w).alias("prev_load_id"),
        F.lag("level").over(w).alias("prev_level"), "level",
    ).where(F.col("prev_load_id").isNotNull()).withColumn(
        "change", F.col("level") - F.col("prev_level"))


RATING = ["role", "rater_id", "rater_role", "chapter", "kind", "name"]


def restage_rating_changes(capability_ratings: DataFrame, behaviour_ratings: DataFrame) -> DataFrame:
    """Ratings that differ between a load and the one before it that holds the
    same person in the same period: all levels of the rating in both, repeats
    kept, none where the load lacks it.

    Each rating is counted by level first, then meets its counterpart in one
    shuffle: it stands for itself in its own load, and for what was before in
    the person's next one.
    """
    person = ["load_id", "period", "person_id"]
    ratings = capability_ratings.withColumnsRenamed({"capability": "name"}).withColumn("kind", F.lit("capability")).select(
        *person, *RATING, "level").unionByName(
        behaviour_ratings.withColumnsRenamed({"behaviour": "name"}).withColumn("kind", F.lit("behaviour")).select(
            *person, *RATING, "level")).where(F.col("person_id").isNotNull())
    counted = ratings.groupBy(*person, *RATING, "level").agg(F.count(F.lit(1)).cast("int").alias("n"))
    levels = F.flatten(F.transform(F.sort_array(F.collect_list(F.struct("level", "n"))),
                                   lambda x: F.array_repeat(x["level"], x["n"])))
    lists = counted.groupBy(*person, *RATING).agg(levels.alias("levels"))

    order = Window.partitionBy("person_id", "period").orderBy("load_id")
    loads = ratings.select(*person).distinct().select(
        *person, F.lag("load_id").over(order).alias("before"), F.lead("load_id").over(order).alias("after"))
    none = F.lit(None).cast("array<int>")
    sides = F.array(
        F.struct(F.when(F.col("before").isNotNull(), F.col("load_id")).alias("load_id"), F.col("before").alias("prev_load_id"),
                 none.alias("prev_levels"), F.col("levels").alias("levels")),
        F.struct(F.col("after").alias("load_id"), F.col("load_id").alias("prev_load_id"),
                 F.col("levels").alias("prev_levels"), none.alias("levels")))
    met = lists.join(loads, person).select("period", "person_id", *RATING, F.inline(sides)).where("load_id IS NOT NULL")
    empty = F.array().cast("array<int>")
    return met.groupBy("load_id", "prev_load_id", "period", "person_id", *RATING).agg(
        *(F.coalesce(F.first(c, ignorenulls=True), empty).alias(c) for c in ("prev_levels", "levels"))).where(
        F.col("prev_levels") != F.col("levels"))


def level_change_by_rater(expertise: DataFrame) -> DataFrame:
    """Per rater, the mean change since the previous assessed period of the
    people they rated; a person counts once a period."""
    pairs = expertise.where(F.col("rater_id").isNotNull()).select(
        "rater_id", "person_id", "period").distinct()
    changes = level_transitions(expertise).where(F.col("change").isNotNull()).select(
        "person_id", "period", "change")
    per_person = pairs.join(changes, ["person_id", "period"]).groupBy("rater_id", "person_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("change").alias("s"))
    return per_person.groupBy("rater_id").agg(
        F.sum("n").alias("changes"), F.count(F.lit(1)).alias("persons"),
        (F.sum("s") / F.sum("n")).alias("mean_change"))


def component_coverage(components: DataFrame, chapter_dim: DataFrame,
                       *stages: DataFrame) -> DataFrame:
    """Raters, persons and known chapters of each calibration group.

    Rows are first reduced to one per id and chapter, so neither a hub rater
    nor a giant component is ever gathered row by row.
    """
    rows = reduce(DataFrame.unionByName,
                  [stage.select("person_id", "rater_id", "chapter") for stage in stages])
    ids = F.explode(F.array(
        F.struct(F.col("rater_id").alias("node_id"), F.lit(True).alias("rates")),
        F.struct(F.col("person_id").alias("node_id"), F.lit(False).alias("rates"))))
    uses = rows.select("chapter", ids.alias("id")).select("chapter", "id.*") \
        .where(F.col("node_id").isNotNull()).groupBy("node_id", "chapter").agg(
        F.bool_or("rates").alias("rater"), F.bool_or(~F.col("rates")).alias("person"))
    placed = uses.join(components.select("node_id", "component"), "node_id")
    people = placed.groupBy("component", "node_id").agg(
        F.bool_or("rater").alias("rater"), F.bool_or("person").alias("person")
    ).groupBy("component").agg(F.count_if("rater").alias("raters"),
                               F.count_if("person").alias("persons"))
    known = checked_broadcast(chapter_dim.select(F.col("description").alias("chapter")))
    chapters = placed.select("component", "chapter").distinct().join(
        known, "chapter", "left_semi").groupBy("component").agg(F.count(F.lit(1)).alias("chapters"))
    return people.join(chapters, "component", "left").select(
        "component", "raters", "persons", F.coalesce("chapters", F.lit(0)).cast("long").alias("chapters")
    ).withColumn("several_chapters", F.col("chapters") > 1)
