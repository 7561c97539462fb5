"""Mended names, catalog updates and commits. All people and names are made up."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest

from rungs.operators.names import name_repairs, with_repaired_names
from rungs.plans import maintenance
from rungs.plans import warehouse_queries as wq
from rungs.plans.warehouse_runs import SCHEMAS, TABLE_NAMES
from rungs.sources.commits import CommittedTables
from rungs.sources.tables import Tables
from rungs.sources.workbooks import RatingWorkbooks
from tests.compare import data_root, spark_rows
from tests.conftest import new_folder
from tests.tables import write_tables
from tests.test_golden_cases import PERIOD, _rows


def test_names_are_mended_but_never_guessed(spark):
    known = spark.createDataFrame([("Análisis",), ("Café",), ("CAFÉ",), ("Datos",), ("Datos",), (None,)], "name string")
    mended = {"analisis": "Análisis", "  ANÁLISIS\t": "Análisis", "datos ": "Datos",
              "café": "café", "Análisi": "Análisi", "Análisis": "Análisis", "Dat os": "Dat os", "": "", None: None}
    stage = spark.createDataFrame([(i, name) for i, name in enumerate(mended)] * 2, "id int, chapter string")
    repairs = name_repairs(stage, {"chapter": known})
    got = with_repaired_names(stage, repairs)
    assert Counter(r["chapter"] for r in got.collect()) == Counter([*mended.values()] * 2)
    assert {(r["name"], r["replacement"], r["rows"]) for r in repairs.collect()} == {
        (name, right, 2) for name, right in mended.items() if name != right}
    assert name_repairs(got, {"chapter": known}).isEmpty()


def test_repair_writes_behaviours_and_replacements(spark):
    rows = _rows()
    rows["capability_stage"] = [(*r[:6], " ch", r[7].upper(), *r[8:]) for r in rows["capability_stage"]]
    rows["behaviour_stage"] = [(*r[:7], r[7] and f"{r[7]} ", r[8]) for r in rows["behaviour_stage"]]
    root, target = write_tables(spark, new_folder("rungs-names-"), rows), new_folder("rungs-names-")
    got = maintenance.stage_name_repair(spark, root, target)
    assert spark_rows(got) == Counter(_rows()["capability_stage"])
    assert spark_rows(spark.read.parquet(f"{target}/behaviour_stage.parquet")) == Counter(_rows()["behaviour_stage"])
    replaced = {(r["stage"], r["column"], r["name"]) for r in spark.read.parquet(f"{target}/replaced_names").collect()}
    assert ("capability_stage", "chapter", " ch") in replaced and ("behaviour_stage", "behaviour", "b1 ") in replaced


def test_names_are_listed_once_per_combination(spark):
    stage = spark.createDataFrame([(" ch", "A"), (" ch", "A"), ("CH", "a"), (None, "a")], "chapter string, capability string")
    repairs = name_repairs(stage, {"chapter": spark.createDataFrame([("CH",)], "d string"),
                                   "capability": spark.createDataFrame([("a",)], "d string")})
    assert spark_rows(repairs) == Counter([("chapter", " ch", "CH", 2), ("capability", "A", "a", 2)])
    plan = repairs._jdf.queryExecution().optimizedPlan().toString()
    # Rows are counted before their names are taken apart.
    assert "Aggregate [chapter" in plan.partition("Generate explode")[2]


def _catalog_tables(spark) -> str:
    return write_tables(spark, new_folder("rungs-catalog-"), {
        "chapter_dim": [(1, "CH")], "capability_dim": [(1, "a"), (2, "b"), (3, "b"), (4, "c")],
        "capability_catalog": [
            (1, "R", 1, "Principal", 20230630, None), (1, "R", 1, "Principal", 20240630, None),
            (1, "R", 2, "Principal", 20230630, None), (1, None, 1, "Principal", 20230630, None),
            (1, "R", 4, "Principal", 20230630, 20231231)],
        "sheet_catalog": [
            ("R", "CH", "a", "PRINCIPAL", "x"), ("R", "CH", "b", "COMPLEMENTARIA", None),
            ("R", "CH", "b", "COMPLEMENTARIA", "y"), ("R", "CH", "c", "PRINCIPAL", None),
            (None, "CH", "a", "PRINCIPAL", None), ("R", "ch", "a", "PRINCIPAL", None),
            ("R", "CH", "d", "PRINCIPAL", None), ("R", "CH", "a", "Principal", None)]})


def test_catalog_update_closes_and_opens_requirements(spark, monkeypatch):
    root, target = _catalog_tables(spark), new_folder("rungs-catalog-")
    new, old = maintenance.NEW_CATALOG_FROM, maintenance.OLD_CATALOG_TO
    want = Counter([
        (1, "R", 1, "Principal", 20230630, None), (1, "R", 1, "Principal", 20240630, None),
        (1, "R", 2, "Principal", 20230630, old), (1, None, 1, "Principal", 20230630, old),
        (1, "R", 4, "Principal", 20230630, 20231231), (1, "R", 4, "Principal", new, None),
        (1, "R", 2, "Complementaria", new, None), (1, "R", 3, "Complementaria", new, None)])
    assert spark_rows(maintenance.catalog_update(spark, root, target)) == want
    assert spark_rows(maintenance.catalog_update(spark, root, target)) == want
    tables = CommittedTables(spark, target)
    set_aside = spark.read.parquet(tables.commits()[-1].folders["set_aside_rows"]["all"])
    assert sorted(r["reason"] for r in set_aside.collect()) == [
        "no_role", "unknown_capability", "unknown_category", "unknown_chapter"]

    def stop(*_):
        raise InterruptedError

    # An update stopped before its commit leaves the catalog as it was.
    monkeypatch.setattr(CommittedTables, "commit", stop)
    with pytest.raises(InterruptedError):
        maintenance.catalog_update(spark, root, target, first_period=20270630)
    assert spark_rows(tables.read("capability_catalog", Tables(spark, root).capability_catalog.schema)) == want


@pytest.fixture(scope="module")
def requested(spark) -> str:
    """Loads 1 and 2 stage one period, load 3 another; load 1 is requested twice."""
    rows = _rows()
    for name in ("capability_stage", "behaviour_stage"):
        rows[name] = [(load, period, *r[2:]) for load, period, part in (
            (1, PERIOD, "ABCD"), (2, PERIOD, "EF"), (3, 20241231, "N")) for r in rows[name] if r[2] in part]
    rows["load_requests"] = [(load, "RESULTADO_EXPERTISE", dt.datetime(2025, 1, day), "u")
                             for day, load in enumerate([1, 3, 9, 2, 1], start=1)]
    return write_tables(spark, new_folder("rungs-requested-"), rows)


def test_each_request_is_one_commit_of_three_tables(spark, requested, monkeypatch):
    target = new_folder("rungs-published-")
    tables, commit = CommittedTables(spark, target), CommittedTables.commit

    def stop_at_the_third(self, *args):
        # Readers find whole tables between any two commits.
        for name, table in TABLE_NAMES.items():
            loads = {r["person_id"] for r in self.read(table, SCHEMAS[name]).select("person_id").distinct().collect()}
            assert loads == set("ABCDN"[:[0, 4, 5][len(self.commits())]])
        if len(self.commits()) == 2:
            raise InterruptedError
        return commit(self, *args)

    monkeypatch.setattr(CommittedTables, "commit", stop_at_the_third)
    with pytest.raises(InterruptedError):
        maintenance.warehouse_atomic_publish(spark, requested, target)
    monkeypatch.undo()
    assert len(tables.commits()) == 2
    resumed = spark_rows(maintenance.warehouse_atomic_publish(spark, requested, target))

    sizes = {load: tuple(query(spark, requested, load_id=load).count() for query in (
        wq.warehouse_capability_fact, wq.warehouse_behaviour_fact, wq.warehouse_expertise_fact)) for load in (1, 2, 3)}
    in_force = [{PERIOD: 1}, {PERIOD: 1, 20241231: 3}, {PERIOD: 2, 20241231: 3}, {PERIOD: 1, 20241231: 3}]
    assert resumed == Counter((n, period, load, *sizes[load]) for n, periods in enumerate(in_force, start=1)
                              for period, load in periods.items())
    assert len(tables.commits()) == 4


def test_rows_are_counted_by_file(spark):
    folder = new_folder("rungs-folders-")
    for part, rows in (("a/load_id=1", 5), ("a/load_id=2", 3), ("b/load_id=1", 2)):
        spark.range(rows).repartition(2).write.parquet(f"{folder}/{part}")
    counts = maintenance.folder_rows(spark.read.schema("id long").parquet(f"{folder}/a/load_id=1", f"{folder}/a/load_id=2",
                                                                         f"{folder}/b/load_id=1"))
    assert spark_rows(counts) == Counter([("a/load_id=1", 5), ("a/load_id=2", 3), ("b/load_id=1", 2)])
    # Paths are cut once a counted file, not once a row.
    plan = counts._jdf.queryExecution().optimizedPlan().toString()
    assert all("Aggregate" in step for step in plan.splitlines() if "regexp_extract" in step)


def test_workbooks_become_one_load(spark):
    root, target = data_root("sf0.001"), new_folder("rungs-workbook-load-")
    got = spark_rows(maintenance.workbook_warehouse_load(spark, root, target))
    files = RatingWorkbooks(Tables(spark, root).workbook_files)
    for name, sheet in (("capability", files.capabilities), ("behaviour", files.behaviours)):
        levels = [r["level"] for r in sheet.select("level").collect()]
        staged = spark.read.parquet(f"{target}/{name}_stage.parquet").select("level").collect()
        assert Counter(r["level"] for r in staged) == Counter(v for v in levels if v is None or v == int(v))
    aside = spark.read.parquet(f"{target}/set_aside_rows")
    assert aside.where("level_cell IS NULL").isEmpty() and not aside.isEmpty()
    assert spark.read.parquet(f"{target}/rejected_workbooks").count() == files.rejected.count() > 0
    # The staged rows score as any other load does.
    for name in ("chapter_dim", "capability_dim", "behaviour_dim", "capability_catalog"):
        spark.read.parquet(f"{root}/{name}.parquet").write.parquet(f"{target}/{name}.parquet")
    assert got and got == spark_rows(wq.warehouse_expertise_fact(spark, target, load_id=1))
