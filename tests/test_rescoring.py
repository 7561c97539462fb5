"""Gaps to the next level, and rescoring under another catalog or collation.

Uses the hand-worked people of the golden cases; all names are made up.
"""

from __future__ import annotations

import pytest

from rungs.functions.ladders import Condition
from rungs.functions.scale import CORE as CORE_CATEGORY
from rungs.plans import warehouse_queries as wq
from tests.conftest import new_folder
from tests.tables import write_tables
from tests.test_golden_cases import EXPECTED, PERIOD, _rows


def test_missing_is_the_smallest_number_that_makes_a_condition_hold(spark):
    rows = [(count, needed) for count in range(6) for needed in range(7)]
    df = spark.createDataFrame(rows, "core_ge_3 long, n_core long")
    for times in (1, 2):
        condition = Condition(CORE_CATEGORY, 3, "n_core", times)
        names = {"n_core": "n_core"}
        for r in df.select("*", condition.missing(names).alias("m"), condition.holds(names).alias("ok")).collect():
            holds = [times * (r["core_ge_3"] + m) >= r["n_core"] for m in range(8)]
            assert r["m"] == holds.index(True) and r["ok"] == (r["m"] == 0)


def test_next_level_gaps(spark):
    root = write_tables(spark, new_folder("rungs-gaps-"), _rows())
    got: dict[str, set] = {}
    for r in wq.next_level_gaps(spark, root).collect():
        assert r["target_level"] == r["domain_level"] + 1 and r["domain_level"] == EXPECTED[r["person_id"]][1]
        got.setdefault(r["person_id"], set()).add((r["category"], r["min_level"], r["missing"]))
    to_five = {("Principal", 5, 2), ("Complementaria", 5, 2)}
    to_four = {("Principal", 4, 3), ("Complementaria", 4, 2)}
    # A is at level 5, O has no ratings, I's role requires nothing.
    assert got == {
        "B": to_five, "C": to_five, "P": to_five, **dict.fromkeys("DJKLMN", to_four),
        "E": {("Principal", 3, 1), ("Complementaria", 2, 2)}, "F": {("Principal", 3, 2), ("Principal", 2, 1)},
        "G": {("Principal", 2, 1)}, "H": {("Principal", 2, 1)}}


@pytest.fixture(scope="module")
def catalog_versions(spark) -> str:
    """The same ratings in three periods: before any catalog, under one that
    required c1 alone, and under the current one."""
    rows = _rows()
    for name in ("capability_stage", "behaviour_stage"):
        rows[name] = [(load, period, *r[2:]) for load, period in ((1, PERIOD), (2, 20230630), (3, 20220630))
                      for r in rows[name]]
    rows["capability_catalog"] = [(*r[:4], 20240101, None) for r in rows["capability_catalog"]] + [
        (10, "R", 100, "Principal", 20230101, 20231231)]
    return write_tables(spark, new_folder("rungs-versions-"), rows)


def test_each_period_is_rescored_by_its_own_catalog(spark, catalog_versions):
    got = {(r["load_id"], r["person_id"]): (r["level"], r["period_level"], r["change"])
           for r in wq.period_catalog_rescore(spark, catalog_versions).collect()}
    assert len(got) == 3 * len(EXPECTED)
    for person, (*_, level) in EXPECTED.items():
        assert {got[load, person][0] for load in (1, 2, 3)} == {level}
        # Equal catalogs give equal levels.
        assert got[1, person] == (level, level, None if level is None else 0)
    # c1 alone: E has 3 there, G 2. Without a catalog the domain level is 0.
    assert got[2, "E"] == (2, 3, -1) and got[2, "G"] == (0, 1, -1)
    assert got[3, "E"] == (2, 0, 2) and got[3, "A"] == (5, 0, 5)


def test_names_match_by_case_and_end_spaces_only_under_the_collation(spark):
    rows = _rows()
    rows["capability_catalog"] = [(*r[:3], r[3].replace("Principal", "principal "), *r[4:])
                                  for r in rows["capability_catalog"]]
    rows["chapter_dim"] = [(10, "ch ")]
    rows["capability_dim"] = [(key, name.upper() if key % 2 else name) for key, name in rows["capability_dim"]]
    root = write_tables(spark, new_folder("rungs-collation-"), rows)
    got = {r["person_id"]: (r["level"], r["collated_level"]) for r in wq.collation_rescore(spark, root).collect()}
    assert {p: collated for p, (_, collated) in got.items()} == {p: e[3] for p, e in EXPECTED.items()}
    # Exactly, the chapter is unknown: every domain level is 0.
    assert got["A"] == (0, 5) and got["H"] == (0, 0)
    # Leading spaces count under both.
    rows["chapter_dim"] = [(10, " CH")]
    root = write_tables(spark, new_folder("rungs-collation-"), rows)
    assert {r["change"] for r in wq.collation_rescore(spark, root).collect()} <= {0, None}
