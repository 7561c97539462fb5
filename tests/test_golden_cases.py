"""Hand-derived cases for every rung of both ladders and the profile differences.

The role's catalog has three core (c1-c3) and three complementary (c4-c6)
capabilities. Each case is one person with one rater unless stated. Expected
levels are (workbook, warehouse); None means no row or a null level. All
people, raters and names here are made up for the test.
"""

from __future__ import annotations

import datetime as dt

import pytest

from rungs.plans import warehouse_queries as wq
from rungs.plans import workbook_queries as bq
from rungs.plans import workbook_runs as br
from tests.compare import spark_rows
from tests.conftest import new_folder
from tests.tables import write_tables

PERIOD = 20240630
CORE = ["c1", "c2", "c3"]
COMP = ["c4", "c5", "c6"]
BEHAVIOURS = ["b1", "b2", "b3"]

# case: (core levels, complementary levels, behaviour levels, raters, role)
CASES = {
    "A": ([5, 5, 4], [5, 5, 0], [0, 0, 0], 1, "R"),
    "B": ([4, 4, 4], [4, 4, 0], [4, 0, 0], 1, "R"),
    "C": ([4, 4, 4], [4, 4, 0], [3, 3, 3], 1, "R"),
    "D": ([3, 3, 3], [2, 2, 0], [3, 3, 2], 1, "R"),
    "E": ([3, 3, 2], [0, 0, 0], [5, 5, 5], 1, "R"),
    "F": ([2, 2, 0], [5, 5, 5], [1, 1, 1], 1, "R"),
    "G": ([2, 1, 1], [5, 5, 5], [5, 5, 5], 1, "R"),
    "H": ([3], [2], [3, 3, 3], 1, "R"),
    "I": ([0, 0, 0], [0, 0, 0], [3, 3, 3], 1, "X"),
    "J": ([3, 3, 3], [2, 2, 2], [3, 3], 1, "R"),
    "K": ([3, 3, 3], [2, 2, 2], [3, 3, 3, 0], 1, "R"),
    "L": ([3, 3, 3], [2, 2, 2], [3, 3, None], 1, "R"),
    "M": ([3, 3, 3], [2, 2, 2], [3, 3, -1], 1, "R"),
    "N": ([3, 3, 0], [2, 0, 0], [3, 3, 3], 2, "R"),
    "O": ([], [], [None, None, None], 1, "R"),
    "P": ([4, 4, 4], [4, 4, 0], [4, 0, 0], 1, "R"),
}
# case: (domain workbook, domain warehouse, overall workbook, overall warehouse)
EXPECTED = {
    "A": (5, 5, 5, 5), "B": (4, 4, 4, 4), "C": (4, 4, 3, 3), "D": (3, 3, 2, 2),
    "E": (2, 2, 2, 2), "F": (1, 1, 1, 1), "G": (0, 0, 0, 0), "H": (3, 0, 3, 0),
    "I": (3, 0, 3, 0), "J": (3, 3, 0, 3), "K": (3, 3, 3, 0), "L": (3, 3, 0, 3),
    "M": (3, 3, 0, None), "N": (1, 3, 3, 3), "O": (None, None, 0, 3), "P": (4, 4, 4, 0),
}


def _rows():
    cap_stage, beh_stage, sheet_cap, sheet_beh = [], [], [], []
    for person, (core, comp, behs, raters, role) in CASES.items():
        for r in range(raters):
            rater = f"{person}-rater{r}"
            who = (person, role, rater, "Lead")
            for cap, level in list(zip(CORE, core)) + list(zip(COMP, comp)):
                cap_stage.append((1, PERIOD, *who, "CH", cap, level, 1, None))
                sheet_cap.append(("wb1.xlsx", *who, "CH", cap, float(level), None))
            for i, level in enumerate(behs):
                name = BEHAVIOURS[i % 3]
                if person == "P" and level == 4:
                    name = None
                beh_stage.append((1, PERIOD, *who, "CH", name, level))
                sheet_beh.append(("wb1.xlsx", *who, "CH", name,
                                  None if level is None else float(level), None))
    catalog = [(10, "R", 100 + i, "Principal", 20230630, None) for i in range(3)]
    catalog += [(10, "R", 103 + i, "Complementaria", 20230630, None) for i in range(3)]
    sheet_catalog = [("R", "CH", c, "PRINCIPAL", None) for c in CORE]
    sheet_catalog += [("R", "CH", c, "COMPLEMENTARIA", None) for c in COMP]
    return {
        "capability_stage": cap_stage,
        "behaviour_stage": beh_stage,
        "chapter_dim": [(10, "CH")],
        "capability_dim": [(100 + i, c) for i, c in enumerate(CORE + COMP)],
        "behaviour_dim": [(1, "b1"), (2, "b2"), (3, "b3"), (4, "Domain expertise")],
        "capability_catalog": catalog,
        "sheet_catalog": sheet_catalog,
        "sheet_capabilities": sheet_cap,
        "sheet_behaviours": sheet_beh,
        "load_requests": [(1, "RESULTADO_EXPERTISE", dt.datetime(2024, 7, 1), "u1")],
    }


@pytest.fixture(scope="module")
def golden(spark) -> str:
    return write_tables(spark, new_folder("rungs-golden-"), _rows())


def _levels(df, col: str) -> dict[str, set]:
    out: dict[str, set] = {}
    for row in df.collect():
        out.setdefault(row["person_id"], set()).add(row[col])
    return out


def _single(levels: dict[str, set], person: str):
    values = levels.get(person)
    if values is None:
        return None
    assert len(values) == 1, (person, values)
    return next(iter(values))


def test_domain_levels(spark, golden):
    workbook = _levels(bq.workbook_domain_levels(spark, golden), "domain_level")
    warehouse = _levels(wq.warehouse_domain_levels(spark, golden, load_id=1), "domain_level")
    got = {p: (_single(workbook, p), _single(warehouse, p)) for p in CASES}
    want = {p: e[:2] for p, e in EXPECTED.items()}
    assert got == want


def test_overall_levels(spark, golden):
    workbook = _levels(bq.workbook_expertise(spark, golden), "level")
    warehouse = _levels(wq.warehouse_expertise_fact(spark, golden, load_id=1), "level")
    got = {p: (_single(workbook, p), _single(warehouse, p)) for p in CASES}
    want = {p: e[2:] for p, e in EXPECTED.items()}
    assert got == want


def test_workbook_results_keep_every_rating_and_add_domain_rows(spark, golden):
    capabilities = bq.workbook_capabilities(spark, golden).where("person_id = 'N'").collect()
    got = sorted((r["rater_id"], r["capability"], r["level"], r["category"], r["domain_level"])
                 for r in capabilities)
    levels = zip(CORE + COMP, [3.0, 3.0, 0.0, 2.0, 0.0, 0.0], ["PRINCIPAL"] * 3 + ["COMPLEMENTARIA"] * 3)
    rated = [(c, level, category, 1) for c, level, category in levels]
    assert got == [(f"N-rater{r}", *row) for r in range(2) for row in rated]
    behaviours = bq.workbook_behaviours(spark, golden).where("person_id = 'N'").collect()
    assert sorted((r["rater_id"], r["behaviour"], r["level"]) for r in behaviours) == [
        (f"N-rater{r}", *row) for r in range(2)
        for row in [("Domain expertise", 1.0), *((b, 3.0) for b in BEHAVIOURS)]]


def test_publishing_counts_the_rows_of_each_result(spark, golden):
    manifest = {r["result"]: (r["version"], r["rows"]) for r in br.publish_workbooks(spark, golden).collect()}
    ratings = len(_rows()["sheet_capabilities"])
    assert manifest == {
        "f_resultado_capacidad": (1, ratings),
        # Everyone but O has capability ratings; N has two raters.
        "f_resultado_comportamiento": (1, len(_rows()["sheet_behaviours"]) + len(CASES)),
        "f_resultado_expertise": (1, len(CASES) + 1)}


def test_several_raters_give_one_row_each(spark, golden):
    rows = wq.warehouse_expertise_fact(spark, golden, load_id=1).where("person_id = 'N'")
    assert rows.count() == 2


def test_labels_of_computed_levels(spark, golden):
    rows = wq.warehouse_domain_levels(spark, golden, load_id=1).collect()
    labels = {(r["domain_level"], r["level_label"]) for r in rows}
    assert (0, "Pre novato") in labels and (5, "Master") in labels


def _raised(rows):
    """Every rating one level higher (capped at 5); nulls stay null."""
    def up(v):
        return None if v is None else min(v + 1, 5)
    out = dict(rows)
    out["capability_stage"] = [r[:8] + (up(r[8]),) + r[9:] for r in rows["capability_stage"]]
    out["behaviour_stage"] = [r[:8] + (up(r[8]),) for r in rows["behaviour_stage"]]
    out["sheet_capabilities"] = [r[:7] + (None if r[7] is None else float(up(int(r[7]))),)
                                 + r[8:] for r in rows["sheet_capabilities"]]
    out["sheet_behaviours"] = [r[:7] + (None if r[7] is None else float(up(int(r[7]))),)
                               + r[8:] for r in rows["sheet_behaviours"]]
    return out


def test_raising_ratings_never_lowers_a_level(spark, golden):
    raised = write_tables(spark, new_folder("rungs-golden-up-"), _raised(_rows()))
    queries = [
        (lambda root: bq.workbook_domain_levels(spark, root), "domain_level"),
        (lambda root: wq.warehouse_domain_levels(spark, root, load_id=1), "domain_level"),
        (lambda root: bq.workbook_expertise(spark, root), "level"),
        (lambda root: wq.warehouse_expertise_fact(spark, root, load_id=1), "level"),
    ]
    for run, col in queries:
        before, after = _levels(run(golden), col), _levels(run(raised), col)
        for person, levels in before.items():
            low = min((v for v in levels if v is not None), default=None)
            if low is not None:
                assert min(v for v in after[person] if v is not None) >= low, (person, col)


def test_profile_disagreement_names_the_differing_people(spark, golden):
    rows = wq.profile_disagreement(spark, golden).collect()
    got = {r["person_id"]: (r["workbook_level"], r["warehouse_min_level"]) for r in rows}
    want = {p: (e[0], e[1]) for p, e in EXPECTED.items()
            if e[0] is not None and e[0] != e[1]}
    assert got == want


def test_workbooks_do_not_influence_each_other(spark, golden):
    rows = _rows()
    # The same (made-up) people rated again in a second workbook, all at level 5.
    rows["sheet_capabilities"] = rows["sheet_capabilities"] + [
        ("wb2.xlsx",) + r[1:7] + (5.0,) + r[8:] for r in rows["sheet_capabilities"]]
    rows["sheet_behaviours"] = rows["sheet_behaviours"] + [
        ("wb2.xlsx",) + r[1:7] + (5.0,) + r[8:] for r in rows["sheet_behaviours"]]
    both = write_tables(spark, new_folder("rungs-golden-two-"), rows)
    for query in (bq.workbook_domain_levels, bq.workbook_expertise):
        alone = spark_rows(query(spark, golden))
        mixed = spark_rows(query(spark, both).where("source = 'wb1.xlsx'"))
        assert mixed == alone, query.__name__
