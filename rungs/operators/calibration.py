"""Rater leniency estimated jointly with person ability.

Model: ``level = ability[person] + leniency[rater] + noise``, fitted by least
squares. A positive leniency means the rater rates higher than the same
people's other raters. Leniencies are only comparable among raters linked by
shared people, so each connected group is centred on its own (rating-weighted
mean of zero) and named in the result.

The fit never touches raw rows after the first step: ratings are reduced to
the sum and count of levels per (person, rater). Think of these pairs as wires
between persons and raters, as thick as their count: the estimates are the
potentials of that network. Persons and raters with few wires are taken out
first, exactly and many at a time, each replaced by wires between its
neighbours, so that long chains vanish in a few rounds. Conjugate gradients
solve the rest, which is small and closely knit, and those taken out follow
from their neighbours in reverse order.

A small residual does not mean a small error where effects travel far. The
leniencies of two raters of a group err by no more than half the summed
residuals times the resistance between them, which the wires on any way between
them bound. The fit ends when that bound, over the true residuals, is below
the tolerance; one that does not get there is an error, never a result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rungs.operators.graph import connected_components
from rungs.session import checked_broadcast, fixed_partitions, last_stored_kept, stored

MAX_ROUNDS = 1_000

#: Largest error of a leniency, in levels.
TOLERANCE = 1e-5

#: Nodes with more wires stay, as taking them out would leave more wires than before.
FEW_WIRES = 3

#: Nodes per wire that a round must take out to be worth its cost.
WORTHWHILE = 0.02

#: Wires in a partition while potentials are refined.
WIRES_PER_PART = 500_000

#: Rounds whose potentials are only cached before they are written again. Each
#: doubles the plan of the next.
ROUNDS_HELD = 3


def pair_statistics(ratings: DataFrame) -> DataFrame:
    """Sum and count of in-scale levels per (person, rater)."""
    valid = ratings.where(F.col("person_id").isNotNull() & F.col("rater_id").isNotNull()
                          & F.col("level").between(0, 5))
    return valid.groupBy("person_id", "rater_id").agg(
        F.sum("level").cast("double").alias("s"), F.count(F.lit(1)).alias("n"))


def _explained(pairs: DataFrame, values: DataFrame | None = None) -> DataFrame:
    """(rater_id, explained): the part of its ratings' sums that the persons'
    means explain; of the ratings themselves, or of ``values`` (rater_id, v).

    Joins merge, as a broadcast would pass through the driver in every round."""
    sums = pairs.withColumn("_v", F.col("s")) if values is None else pairs.join(
        values.hint("merge"), "rater_id").withColumn("_v", F.col("n") * F.col("v"))
    means = sums.groupBy("person_id").agg((F.sum("_v") / F.sum("n")).alias("_mean"))
    return pairs.join(means.hint("merge"), "person_id").groupBy("rater_id").agg(
        F.sum(F.col("n") * F.col("_mean")).alias("explained"))


def _applied(pairs: DataFrame, state: DataFrame, value: Column) -> DataFrame:
    """``state`` with ``w``: the system's matrix times ``value``."""
    by_rater = _explained(pairs, state.select("rater_id", value.alias("v")))
    return state.join(by_rater.hint("merge"), "rater_id").withColumn(
        "w", F.col("d") * value - F.col("explained")).drop("explained")


def _numbered(pairs: DataFrame) -> DataFrame:
    """``pairs`` with numbers for names: raters from 0 up, persons from -1 down."""
    pairs = stored(pairs, "shared-pairs")
    raters = stored(pairs.select("rater_id").distinct().withColumn("_rater", F.monotonically_increasing_id()), "raters")
    persons = stored(pairs.select("person_id").distinct().withColumn(
        "_person", -1 - F.monotonically_increasing_id()), "persons")
    return stored(pairs.join(raters, "rater_id").join(persons, "person_id").select(
        F.col("_person").alias("person_id"), F.col("_rater").alias("rater_id"), "s", "n", F.col("rater_id").alias("name")),
        "numbered-pairs")


def _both_ways(wires: DataFrame) -> DataFrame:
    return wires.unionByName(wires.select(F.col("b").alias("a"), F.col("a").alias("b"), "w"))


def _stars(wires: DataFrame, forces: DataFrame, turn: int) -> DataFrame:
    """(node, star, total, f): nodes of few wires, no two of them neighbours,
    each with its neighbours and the thickness of the wires to them.

    Persons, who only have raters as neighbours, go first; later a node goes if
    a hash puts it before its neighbours. No more wires of a node are looked at
    than show that it has too many."""
    def order(node: str) -> Column:
        return F.xxhash64(node, F.lit(turn)) if turn else F.col(node)

    few = _both_ways(wires).withColumn("_i", F.row_number().over(Window.partitionBy("a").orderBy("b"))) \
        .where(F.col("_i") <= FEW_WIRES + 1)
    stars = few.groupBy("a").agg(F.collect_list(F.struct("b", "w")).alias("star"), F.sum("w").alias("total"),
                                 F.min(order("b")).alias("_near")) \
        .where((F.size("star") <= FEW_WIRES) & (order("a") < F.col("_near")))
    return stars.withColumnRenamed("a", "node").join(forces.hint("merge"), "node").select("node", "star", "total", "f")


def _without(wires: DataFrame, forces: DataFrame, stars: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The network and its forces with the nodes of ``stars`` taken out."""
    gone = stars.select("node").hint("merge")
    kept = wires.join(gone, F.col("a") == F.col("node"), "left_anti").join(gone, F.col("b") == F.col("node"), "left_anti")
    ends = stars.select("star", "total", F.posexplode("star").alias("_i", "_end"))
    ends = ends.select("total", "_end", F.explode(F.expr("slice(star, _i + 2, size(star))")).alias("_other"))
    bridges = ends.select(F.least("_end.b", "_other.b").alias("a"), F.greatest("_end.b", "_other.b").alias("b"),
                          (F.col("_end.w") * F.col("_other.w") / F.col("total")).alias("w"))
    passed = stars.select("f", "total", F.explode("star").alias("_end")).select(
        F.col("_end.b").alias("node"), (F.col("f") * F.col("_end.w") / F.col("total")).alias("f"))
    return (stored(kept.unionByName(bridges).groupBy("a", "b").agg(F.sum("w").alias("w")), "wires"),
            stored(forces.join(gone, "node", "left_anti").unionByName(passed).groupBy("node").agg(
                F.sum("f").alias("f")), "forces"))


def _put_back(values: DataFrame, stars: DataFrame) -> DataFrame:
    """``values`` (node, x, root, reach) of the nodes of ``stars``, from those of their neighbours."""
    ends = stars.select("node", "total", "f", F.explode("star").alias("_end")).select(
        F.col("node").alias("_node"), "total", "f", F.col("_end.b").alias("node"), F.col("_end.w").alias("w"))
    return ends.join(values.hint("merge"), "node").groupBy(F.col("_node").alias("node")).agg(
        ((F.first("f") + F.sum(F.col("w") * F.col("x"))) / F.first("total")).alias("x"),
        F.first("root").alias("root"), F.min(F.col("reach") + 1 / F.col("w")).alias("reach"))


def _reached(wires: DataFrame, roots: DataFrame) -> DataFrame:
    """(node, root, reach): ``roots`` (node, root) with the resistance of some way to the root, or more."""
    reached = frontier = stored(roots.where(F.col("node") == F.col("root")).select(
        "node", F.lit(0.0).alias("reach")), "reached")
    while not frontier.isEmpty():
        found = wires.join(frontier.hint("merge"), F.col("b") == F.col("node")).groupBy("a").agg(
            F.min(F.col("reach") + 1 / F.col("w")).alias("reach")).withColumnRenamed("a", "node")
        # An anti join would be moved before the grouping, and all wires with it.
        frontier = stored(found.join(reached.select("node", F.lit(True).alias("_known")).hint("merge"), "node", "left")
                          .where(F.col("_known").isNull()).drop("_known"), "reached")
        reached = reached.unionByName(frontier)
    return stored(roots.join(reached, "node"), "reached")


def _balanced(wires: DataFrame, state: DataFrame, value: Column) -> DataFrame:
    """``state`` with ``w``: what flows off each node at the potentials ``value``."""
    sent = wires.join(state.select("node", value.alias("_v")).hint("merge"), F.col("b") == F.col("node")) \
        .groupBy("a").agg(F.sum(F.col("w") * F.col("_v")).alias("_sent")).withColumnRenamed("a", "node")
    return state.join(sent.hint("merge"), "node").withColumn("w", F.col("d") * value - F.col("_sent")).drop("_sent")


def _potentials(wires: DataFrame, forces: DataFrame, near: float, far: float, max_rounds: int,
                tolerance: float) -> DataFrame:
    """(node, x): potentials up to a constant per group. No node resists by more
    than ``near`` to its root, nor by more than ``far`` with those taken out."""
    thickness = wires.groupBy("a").agg(F.sum("w").alias("d")).withColumnRenamed("a", "node")
    wanted = stored(forces.join(thickness, "node").select("node", "d", "f", F.lit(0.0).alias("x")), "potentials")
    x, rounds, held = wanted.select("node", "x"), 0, []
    try:
        while rounds < max_rounds:
            # From the true residuals, as rounding makes those carried along drift.
            state = stored(_balanced(wires, wanted.drop("x").join(x, "node"), F.col("x")).select(
                "node", "d", "x", (F.col("f") - F.col("w")).alias("r"), F.lit(0.0).alias("p"), F.lit(0.0).alias("q")),
                "potentials")
            first, size, step, z = True, None, None, F.col("r") / F.col("d")
            while rounds < max_rounds:
                moved = _balanced(wires, state, z)
                if len(held) < ROUNDS_HELD:
                    held.append(moved.persist())
                else:
                    moved = stored(moved, "potentials")
                    _release(held)
                now = moved.agg(F.sum(F.abs("r")).alias("off"), F.sum(F.col("r") * z).alias("size"),
                                F.sum(F.col("w") * z).alias("bend")).first()
                if (near if first else 2 * far) * now["off"] < tolerance:
                    break
                rounds += 1
                turn = now["size"] / size if size else 0.0
                step = now["size"] / (now["bend"] - (turn * now["size"] / step if step else 0.0))
                first, size = False, now["size"]
                state = moved.withColumns({
                    "p": z + F.lit(turn) * F.col("p"), "q": F.col("w") + F.lit(turn) * F.col("q")}).select(
                    "node", "d", (F.col("x") + F.lit(step) * F.col("p")).alias("x"),
                    (F.col("r") - F.lit(step) * F.col("q")).alias("r"), "p", "q")
            x = stored(moved.select("node", "x"), "potentials")
            _release(held)
            if first:
                return x
    finally:
        _release(held)
    raise RuntimeError(f"leniencies did not settle within {max_rounds} rounds")


def _release(held: list[DataFrame]) -> None:
    while held:
        held.pop().unpersist()


def _settled(wires: DataFrame, forces: DataFrame, beyond: float, max_rounds: int, tolerance: float) -> DataFrame:
    """(node, x, root, reach) of a network from which no more nodes are taken
    out; those that were lie ``beyond`` it by that resistance at most."""
    alone = forces.select("node", F.lit(0.0).alias("x"), F.col("node").alias("root"), F.lit(0.0).alias("reach"))
    if wires.isEmpty():
        return alone
    roots = stored(connected_components(wires).select(
        F.col("node_id").alias("node"), F.col("component").alias("root")), "roots")
    spark = wires.sparkSession
    parts = max(spark.sparkContext.defaultParallelism, wires.count() // WIRES_PER_PART)
    with fixed_partitions(spark, parts):
        # Kept where they are needed, so that a round moves potentials only.
        kept = _both_ways(wires).repartition(parts, "b").sortWithinPartitions("b").persist()
        try:
            reached = _reached(kept, roots)
            near = reached.agg(F.max("reach")).first()[0]
            x = _potentials(kept, forces, near, near + beyond, max_rounds, tolerance)
        finally:
            kept.unpersist()
    return stored(reached.join(x, "node").select("node", "x", "root", "reach").unionByName(
        alone.join(reached, "node", "left_anti")), "settled")


def _solve(pairs: DataFrame, max_rounds: int, tolerance: float) -> DataFrame:
    """(rater_id, x, root): leniencies up to a constant per group of raters with the same root."""
    wires = pairs.select(F.col("person_id").alias("a"), F.col("rater_id").alias("b"), F.col("n").cast("double").alias("w"))
    forces = stored(pairs.select(F.explode(F.array(
        F.struct(F.col("rater_id").alias("node"), F.col("s").alias("f")),
        F.struct(F.col("person_id").alias("node"), (-F.col("s")).alias("f")))).alias("_e")).select("_e.*")
        .groupBy("node").agg(F.sum("f").alias("f")), "forces")
    taken, beyond = [], 0.0
    while True:
        stars = stored(_stars(wires, forces, len(taken)), "stars")
        size = stars.agg(F.count(F.lit(1)).alias("nodes"), F.max(1 / F.array_max("star.w")).alias("reach")).first()
        if size["nodes"] <= WORTHWHILE * wires.count():
            break
        wires, forces = _without(wires, forces, stars)
        taken.append(stars)
        beyond += size["reach"]
    values = _settled(wires, forces, beyond, max_rounds, tolerance)
    for stars in reversed(taken):
        values = values.unionByName(stored(_put_back(values, stars), "potentials"))
    return stored(values.where("node >= 0").withColumnRenamed("node", "rater_id"), "potentials")


def _checked(pairs: DataFrame, solved: DataFrame, tolerance: float) -> None:
    """Raise an error unless the potentials of ``solved`` meet the tolerance on all ``pairs``."""
    raters = pairs.groupBy("rater_id").agg(F.sum("n").cast("double").alias("d"), F.sum("s").alias("total"))
    state = raters.join(_explained(pairs), "rater_id").join(solved, "rater_id").select(
        "rater_id", "d", "x", "reach", (F.col("total") - F.col("explained")).alias("b"))
    left = _applied(pairs, stored(state, "checked"), F.col("x")).agg(
        F.sum(F.abs(F.col("b") - F.col("w"))).alias("off"), F.max("reach").alias("reach")).first()
    if left["off"] is not None and not left["reach"] * left["off"] < tolerance:
        raise RuntimeError(f"leniencies may be off by {left['reach'] * left['off']}")


def fit_leniency(ratings: DataFrame, max_rounds: int = MAX_ROUNDS,
                 tolerance: float = TOLERANCE) -> DataFrame:
    """Per rater: ratings, persons, raw mean level, estimated leniency, and the
    smallest rater id of the group in which leniencies are comparable."""
    with last_stored_kept(ratings.sparkSession):
        pairs = stored(pair_statistics(ratings), "rating-pairs")
        # A person with a single rater says nothing about that rater's leniency.
        several = pairs.groupBy("person_id").agg(F.count(F.lit(1)).alias("raters")).where("raters > 1")
        shared = _numbered(pairs.join(several, "person_id", "left_semi"))
        solved = _solve(shared.drop("name"), max_rounds, tolerance)
        _checked(shared, solved, tolerance)
        names = shared.select("rater_id", "name").distinct()
        named = solved.join(names, "rater_id").select(F.col("name").alias("rater_id"), "x", "root")
        per_rater = pairs.groupBy("rater_id").agg(
            F.sum("n").alias("ratings"), F.count(F.lit(1)).alias("persons"),
            (F.sum("s") / F.sum("n")).alias("mean_level"))
        fitted = stored(per_rater.join(named, "rater_id", "left"), "fitted")
        centres = fitted.where(F.col("root").isNotNull()).groupBy("root").agg(
            (F.sum(F.col("ratings") * F.col("x")) / F.sum("ratings")).alias("_centre"),
            F.min("rater_id").alias("_group"))
        return stored(fitted.join(centres, "root", "left").select(
            "rater_id", "ratings", "persons", "mean_level",
            F.coalesce(F.col("x") - F.col("_centre"), F.lit(0.0)).alias("leniency"),
            F.coalesce("_group", "rater_id").alias("rater_group")), "leniencies")


def subjects(ratings: DataFrame) -> DataFrame:
    """Ratings whose ``person_id`` stands for the person in that period, since
    people grow."""
    return ratings.where(F.col("person_id").isNotNull() & F.col("period").isNotNull()).withColumn(
        "person_id", F.concat_ws("/", F.col("person_id"), F.col("period").cast("string")))


def _lenient_less(level: Column, leniency: Column) -> Column:
    return F.least(F.greatest(F.floor(level - leniency + 0.501), F.lit(0)), F.lit(5)).cast("int")


def adjusted(ratings: DataFrame, leniencies: DataFrame) -> DataFrame:
    """Ratings with the rater's leniency taken off, rounded to the scale. Levels
    outside it, and those of raters without a leniency, stay."""
    # Most raters are too fair for any of their levels to change.
    telling = F.exists(F.sequence(F.lit(0), F.lit(5)), lambda level: _lenient_less(level, F.col("leniency")) != level)
    known = checked_broadcast(leniencies.select("rater_id", "leniency").where(telling))
    usable = F.col("level").between(0, 5) & F.col("leniency").isNotNull()
    return ratings.join(known, "rater_id", "left").withColumn(
        "level", F.when(usable, _lenient_less(F.col("level"), F.col("leniency"))).otherwise(F.col("level"))
    ).select(*ratings.columns)
