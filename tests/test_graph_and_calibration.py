"""Components against union-find, leniency against planted effects, and the
salted join against a plain join. Ids and ratings are made up for the test."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from rungs.operators import calibration, graph, pooling
from rungs.schemas import CAPABILITY_STAGE
from rungs.session import fixed_partitions


def _stage(spark, rows):
    full = [(1, 20240630, p, "R", r, "Lead", "CH", "c1", lvl, 1, None) for p, r, lvl in rows]
    return spark.createDataFrame(full, CAPABILITY_STAGE)


def _union_find(pairs, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    comps = {n: find(n) for n in nodes}
    members = {}
    for n, c in comps.items():
        members.setdefault(c, []).append(n)
    return {n: (min(members[c]), len(members[c])) for n, c in comps.items()}


def test_components_match_union_find(spark):
    rng = random.Random(3)
    ids = [f"P{i:03d}" for i in range(60)]
    rows = [(rng.choice(ids[:40]), rng.choice(ids[:40]), 3) for _ in range(45)]
    rows += [("P050", "P050", 2)]            # a self-rating only: its own component
    rows += [(None, "P051", 1), ("P052", None, 1)]   # a null end: a node, no link
    rows += [("P053", "P054", 4), ("P054", "P053", 4)]
    stage = _stage(spark, rows)
    got = {r["node_id"]: (r["component"], r["size"]) for r in graph.with_component_sizes(
        graph.connected_components(graph.rating_pairs(stage))
    ).collect()}
    nodes = {x for p, r, _ in rows for x in (p, r) if x is not None}
    pairs = [(p, r) for p, r, _ in rows if p is not None and r is not None]
    assert got == _union_find(pairs, nodes)


def test_leniency_recovers_planted_effects(spark):
    ability = {f"P{i}": i % 3 for i in range(12)}
    leniency = {"R0": -1, "R1": 0, "R2": 1, "R3": 0}
    rows = [(p, r, 2 + a + lv) for p, a in ability.items() for r, lv in leniency.items()]
    rows += [(None, "R0", 3), ("P0", "R1", 9), ("P1", "R2", None)]   # ignored rows
    got = {r["rater_id"]: r["leniency"]
           for r in calibration.fit_leniency(_stage(spark, rows)).collect()}
    assert set(got) == set(leniency)
    for rater, value in leniency.items():
        assert abs(got[rater] - value) < 1e-3, (rater, got)


def test_salted_join_equals_plain_join(spark):
    rows = spark.range(0, 5000).select(
        (F.col("id") % 7).cast("string").alias("k"), F.col("id").alias("v"))
    rows = rows.unionByName(spark.createDataFrame([(None, -1)], "k string, v long"))
    totals = rows.groupBy("k").agg(F.sum("v").alias("total"), F.count(F.lit(1)).alias("_n"))
    salted = pooling.join_group_totals(rows, totals, ["k"], hot_rows=0, buckets=8)
    right = totals.select(F.col("k").alias("k2"), "total")
    plain = rows.join(right, F.col("k").eqNullSafe(F.col("k2")), "left").select("k", "v", "total")
    from collections import Counter
    assert Counter(map(tuple, salted.collect())) == Counter(map(tuple, plain.collect()))


def test_leniency_along_a_chain_equals_least_squares(spark):
    """Each person links two raters only, so that effects travel far."""
    rng = random.Random(4)
    rows = [(f"P{i}", f"R{i + k}", rng.randint(0, 5)) for i in range(40) if i != 6 for k in (0, 1)]
    got = {r["rater_id"]: r for r in calibration.fit_leniency(_stage(spark, [*rows, (None, "R3", 5)])).collect()}
    people, raters = (sorted({r[k] for r in rows}) for k in (0, 1))
    design = np.array([[p == q for q in people] + [r == q for q in raters] for p, r, _ in rows], float)
    fitted = np.linalg.lstsq(design, np.array([r[2] for r in rows], float))[0][len(people):]
    for first, last in ((0, 6), (7, 40)):
        group = [f"R{i}" for i in range(first, last + 1)]
        values = np.array([fitted[raters.index(r)] for r in group])
        weights = np.array([got[r]["ratings"] for r in group])
        assert np.allclose([got[r]["leniency"] for r in group], values - np.average(values, weights=weights), atol=1e-5)
        assert {got[r]["rater_group"] for r in group} == {min(group)}


def test_a_long_chain_settles_without_rounds(spark):
    rows = [(f"P{i}", f"R{i + k}", 1 + k) for i in range(30) for k in (0, 1)]
    got = {r["rater_id"]: r["leniency"] for r in calibration.fit_leniency(_stage(spark, rows), max_rounds=1).collect()}
    assert all(abs(got[f"R{i}"] - (i - 15)) < 1e-5 for i in range(31))


def test_leniency_in_a_close_network_equals_least_squares(spark):
    """Persons and raters of many and of few ratings, and a pair of raters apart."""
    rng = random.Random(5)
    rows = [(f"P{i}", f"R{r}", rng.randint(0, 5)) for i in range(40) for r in rng.sample(range(25), 2 + i % 5)]
    rows += [("P0", f"R{r}", rng.randint(0, 5)) for r in range(25)] + [(f"P{i}", "R0", 3) for i in range(0, 40, 2)]
    rows += [("Q", "S0", 1), ("Q", "S1", 4), ("Q", "S1", 4), ("Q1", "S2", 4)]
    got = {r["rater_id"]: r for r in calibration.fit_leniency(_stage(spark, rows)).collect()}
    people, raters = (sorted({r[k] for r in rows}) for k in (0, 1))
    design = np.array([[p == q for q in people] + [r == q for q in raters] for p, r, _ in rows], float)
    fitted = np.linalg.lstsq(design, np.array([r[2] for r in rows], float))[0][len(people):]
    for group in ([f"R{i}" for i in range(25)], ["S0", "S1"], ["S2"]):
        values = np.array([fitted[raters.index(r)] for r in group])
        weights = np.array([got[r]["ratings"] for r in group])
        assert np.allclose([got[r]["leniency"] for r in group], values - np.average(values, weights=weights), atol=1e-5)
        assert {got[r]["rater_group"] for r in group} == {min(group)}


def test_rounds_of_the_fit_move_no_wires(spark):
    wires = spark.createDataFrame([(1, 2, 3.0), (2, 1, 3.0)], "a long, b long, w double")
    state = spark.createDataFrame([(1, 3.0, 2.0), (2, 3.0, 1.0)], "node long, d double, x double")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    with fixed_partitions(spark, 3):
        kept, held = wires.repartition(3, "b").persist(), state.repartition(3, "node").persist()
        flows = calibration._balanced(kept, held, F.col("x"))
        plan = flows._jdf.queryExecution().executedPlan()
        assert {r["node"]: r["w"] for r in flows.collect()} == {1: 3.0, 2: -3.0}
        outside = plan.toString().split("InMemoryRelation")
        assert sum(part.count("ENSURE_REQUIREMENTS") for part in outside) == 1
        kept.unpersist()
        held.unpersist()
    assert spark.conf.get("spark.sql.shuffle.partitions") == before


def test_rounds_of_the_fit_broadcast_nothing(spark):
    pairs = spark.createDataFrame([("P", "R0", 3.0, 1), ("P", "R1", 4.0, 2)], "person_id string, rater_id string, s double, n long")
    state = spark.createDataFrame([("R0", 1.0, 2.0), ("R1", 2.0, -1.0)], "rater_id string, d double, x double")
    applied = calibration._applied(pairs, state, F.col("x"))
    assert "Broadcast" not in applied._jdf.queryExecution().executedPlan().toString()
    assert {r["rater_id"]: round(r["w"], 9) for r in applied.collect()} == {"R0": 2.0, "R1": -2.0}


def test_levels_lose_their_raters_leniency(spark):
    ratings = _stage(spark, [("P", "R0", 3), ("P", "R0", 0), ("P", "R0", 9), ("P", "R1", 1), ("P", "R2", 2),
                             ("P", None, None)])
    leniencies = spark.createDataFrame([("R0", 0.6), ("R1", -0.499)], "rater_id string, leniency double")
    got = calibration.adjusted(ratings, leniencies)
    assert sorted((r["rater_id"] or "", r["level"]) for r in got.collect() if r["rater_id"]) == [
        ("R0", 0), ("R0", 2), ("R0", 9), ("R1", 2), ("R2", 2)]
