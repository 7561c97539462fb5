"""Reports on restaged periods, rater drift and calibration groups."""

from __future__ import annotations

from rungs.operators import analytics, graph

EXPERTISE = "load_id long, period int, person_id string, rater_id string, level int"


def _rows(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=repr)


def test_restaged_levels_stand_beside_the_load_before(spark):
    levels = spark.createDataFrame([
        (1, 10, "a", "r", 2), (1, 10, "a", "s", 2), (2, 10, "a", "r", 3), (5, 10, "a", "r", None),
        (6, 10, "a", "r", 1), (3, 20, "a", "r", 5), (1, 10, "b", "r", 1), (2, 10, None, "r", 1),
        (1, 10, None, "r", 1)], EXPERTISE)
    assert _rows(analytics.restage_impact(levels)) == [
        (2, "a", 10, 1, 2, 3, 1), (5, "a", 10, 2, 3, None, None), (6, "a", 10, 5, None, 1, None)]


def test_changed_ratings_list_their_levels_in_both_loads(spark):
    columns = "load_id long, period int, person_id string, role string, rater_id string, rater_role string, chapter string"
    who = ("R", "r", None, "CH")
    rows = [(1, 10, "a", *who, "x", 2), (1, 10, "a", *who, "x", None), (1, 10, "a", *who, "y", 3), (1, 10, "a", *who, "z", 1),
            (2, 10, "b", *who, "x", 1), (3, 10, "a", *who, "x", None), (3, 10, "a", *who, "x", 2), (3, 10, "a", *who, "y", 3),
            (3, 10, "a", *who, "y", 3), (4, 20, "a", *who, "y", 5), (5, 10, "a", *who, None, 4), (3, 10, None, *who, "x", 1)]
    capability = spark.createDataFrame(rows, f"{columns}, capability string, level int")
    behaviour = spark.createDataFrame([(1, 10, "a", *who, "x", 2), (5, 10, "a", *who, "x", 2)],
                                      f"{columns}, behaviour string, level int")
    got = analytics.restage_rating_changes(capability, behaviour).select(
        "load_id", "prev_load_id", "person_id", "kind", "name", "prev_levels", "levels")
    assert _rows(got) == [
        (3, 1, "a", "behaviour", "x", [2], []), (3, 1, "a", "capability", "y", [3], [3, 3]),
        (3, 1, "a", "capability", "z", [1], []), (5, 3, "a", "behaviour", "x", [], [2]),
        (5, 3, "a", "capability", "x", [None, 2], []), (5, 3, "a", "capability", "y", [3, 3], []),
        (5, 3, "a", "capability", None, [], [4])]


def test_rater_changes_count_each_person_once_a_period(spark):
    levels = spark.createDataFrame([
        (1, 10, "a", "r", 1), (2, 20, "a", "r", 3), (2, 20, "a", "r", 3), (2, 20, "a", None, 3),
        (3, 30, "a", "r", 4), (3, 30, "a", "s", 4), (1, 10, "b", "r", 2), (2, 20, "b", "r", 2),
        (2, 20, None, "t", 2)], EXPERTISE)
    assert _rows(analytics.level_change_by_rater(levels)) == [("r", 3, 2, 1.0), ("s", 1, 1, 1.0)]


def test_component_coverage_counts_known_chapters(spark):
    ratings = "person_id string, rater_id string, chapter string"
    capability = spark.createDataFrame([
        ("a", "r", "X"), ("a", "r", "X"), ("b", "r", "Y"), ("r", "r", "typo"), ("c", None, None)],
        ratings)
    behaviour = spark.createDataFrame([(None, "s", "X"), (None, None, "X"), ("d", "b", None)], ratings)
    dim = spark.createDataFrame([(1, "X"), (2, "Y"), (3, "Z")], "chapter_key long, description string")
    components = graph.connected_components(graph.rating_pairs(capability, behaviour))
    assert _rows(analytics.component_coverage(components, dim, capability, behaviour)) == [
        ("a", 2, 4, 2, True), ("c", 0, 1, 0, False), ("s", 1, 0, 1, False)]
