"""Rating workbooks (.xlsx): from a folder of files to published results."""

from __future__ import annotations

import math
import os
import zipfile

import pytest

from rungs.plans import versions as ver
from rungs.plans import workbook as wb
from rungs.plans import workbook_queries as bq
from rungs.plans import workbook_runs as runs
from rungs.sources import workbooks
from rungs.sources.tables import read_table
from tests.conftest import new_folder

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PKG = "http://schemas.openxmlformats.org/package/2006/relationships"


def _col(i: int) -> str:
    name = ""
    i += 1
    while i:
        i, r = divmod(i - 1, 26)
        name = chr(65 + r) + name
    return name


def _sheet_xml(rows, shared):
    out = [f'<worksheet xmlns="{MAIN}"><sheetData>']
    for r, row in enumerate(rows, start=1):
        out.append(f'<row r="{r}">')
        for c, v in enumerate(row):
            ref = f"{_col(c)}{r}"
            if v is None:
                continue
            if isinstance(v, str):
                if v.startswith("inline:"):
                    out.append(f'<c r="{ref}" t="inlineStr"><is><t>{v[7:]}</t></is></c>')
                else:
                    shared.append(v)
                    out.append(f'<c r="{ref}" t="s"><v>{len(shared) - 1}</v></c>')
            else:
                out.append(f'<c r="{ref}"><v>{v}</v></c>')
        out.append("</row>")
    out.append("</sheetData></worksheet>")
    return "".join(out)


def write_xlsx(path: str, sheets: dict[str, list[list]]) -> None:
    """A minimal workbook: shared and inline strings, numbers, sparse cells."""
    shared: list[str] = []
    parts = {f"xl/worksheets/sheet{i + 1}.xml": _sheet_xml(rows, shared)
             for i, rows in enumerate(sheets.values())}
    book = "".join(f'<sheet name="{n}" sheetId="{i + 1}" r:id="rId{i + 1}"/>'
                   for i, n in enumerate(sheets))
    rels = "".join(f'<Relationship Id="rId{i + 1}" Type="{REL}/worksheet" '
                   f'Target="worksheets/sheet{i + 1}.xml"/>' for i in range(len(sheets)))
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{MAIN}" xmlns:r="{REL}">'
                                      f"<sheets>{book}</sheets></workbook>")
        z.writestr("xl/_rels/workbook.xml.rels", f'<Relationships xmlns="{PKG}">{rels}'
                                                 "</Relationships>")
        z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{MAIN}">'
                   + "".join(f"<si><t>{s}</t></si>" for s in shared) + "</sst>")
        for name, xml in parts.items():
            z.writestr(name, xml)


WHO = ["MATRICULA", "ROL", "MATRICULA_CALIFICADOR", "ROL_CALIFICADOR", "CHAPTER"]
CAPABILITY_HEADER = [*WHO, "CAPACIDAD", "N_NIVEL", "EVIDENCIA"]
BEHAVIOUR_HEADER = ["N_NIVEL", "COMPETENCIA", *WHO]
ANN = ["P1", "R", "Q1", "Lead", "CH"]


def _rating_folder() -> str:
    """Made-up workbooks: one to score, two to reject, a lock file and a text file."""
    root = new_folder("rungs-xlsx-")
    os.makedirs(f"{root}/Excel_entrada/older")
    os.makedirs(f"{root}/CapacidadCategoria")
    write_xlsx(f"{root}/CapacidadCategoria/catalog.xlsx", {"CapacidadCategoria": [
        ["CHAPTER", "ROL", "CAPACIDAD", "SUBCATEGORIA_CAPACIDAD", "NOTA"],
        ["CH", "R", "c1", "PRINCIPAL", "first"], ["CH", "R", "c2", "COMPLEMENTARIA", None]]})
    # One core rating at 3 and one complementary at 2.5: domain level 3.
    capabilities = [CAPABILITY_HEADER, [*ANN, "c1", 3, "seen"], [*ANN, "inline:c2", 2.5, None],
                    [*ANN, "c1", "soon", None], [None] * 8]
    # With the domain row, four rows at 3 or above: overall level 3.
    behaviours = [BEHAVIOUR_HEADER, *[[level, "b", *ANN] for level in (3, 4, 3, None)]]
    good = {"Other": [["x"]], "ComportamientoV1": behaviours, "CapacidadesV1": capabilities}
    for name in ("a.xlsx", "older/a.xlsx", "~$a.xlsx"):
        write_xlsx(f"{root}/Excel_entrada/{name}", good)
    write_xlsx(f"{root}/Excel_entrada/no_sheet.xlsx", {"CapacidadesV1": capabilities})
    write_xlsx(f"{root}/Excel_entrada/no_level.xlsx", {
        "CapacidadesV1": capabilities, "ComportamientoV1": [["COMPETENCIA", *WHO], ["b", *ANN]]})
    write_xlsx(f"{root}/Excel_entrada/only_headers.xlsx", {
        "CapacidadesV1": [CAPABILITY_HEADER], "ComportamientoV1": [BEHAVIOUR_HEADER]})
    with open(f"{root}/Excel_entrada/a.xlsx", "rb") as whole, \
            open(f"{root}/Excel_entrada/cut.xlsx", "wb") as cut:
        cut.write(whole.read()[:700])
    with open(f"{root}/Excel_entrada/notes.txt", "w") as f:
        f.write("not a workbook")
    return root


def test_folder_of_workbooks_is_scored_and_published(spark):
    files = workbooks.folder_files(spark, _rating_folder())
    listing = spark.createDataFrame([(ver.setting("result_file_prefix") + "_1_a.xlsx.xlsx",)],
                                    "file_name string")
    out = new_folder("rungs-published-")
    rows = runs.publish_workbook_files(files, listing, out).collect()
    assert [tuple(r) for r in rows] == [("a.xlsx", 2, *ANN, 3)]

    rejected = {r["source"]: r["reason"] for r in spark.read.parquet(f"{out}/{runs.REJECTED}").collect()}
    assert set(rejected) == {"no_sheet.xlsx", "no_level.xlsx", "cut.xlsx"}
    assert "ComportamientoV1" in rejected["no_sheet.xlsx"]
    assert "N_NIVEL" in rejected["no_level.xlsx"]

    aside = spark.read.parquet(f"{out}/{runs.SET_ASIDE}").collect()
    assert [(r["source"], r["version"], r["capability"], r["level_cell"]) for r in aside] == [
        ("a.xlsx", 2, "c1", "soon")]
    capabilities = spark.read.parquet(f"{out}/f_resultado_capacidad").collect()
    assert sorted((r["capability"], r["level"], r["category"], r["extra_columns"], r["domain_level"])
                  for r in capabilities) == [
        ("c1", 3.0, "PRINCIPAL", '{"EVIDENCIA": "seen"}', 3), ("c2", 2.5, "COMPLEMENTARIA", None, 3)]
    manifest = spark.read.parquet(f"{out}/{runs.MANIFEST}").collect()
    assert sorted((r["source"], r["version"], r["rows"]) for r in manifest) == [
        ("a.xlsx", 2, 1), ("a.xlsx", 2, 2), ("a.xlsx", 2, 5),
        *[("only_headers.xlsx", 1, 0)] * 3]

    # A second run leaves the first one's version alone.
    again = runs.publish_workbook_files(files, listing, out).collect()
    assert [tuple(r) for r in again] == [("a.xlsx", 3, *ANN, 3)]


def test_a_missing_catalog_is_an_error(spark):
    files = workbooks.folder_files(spark, _rating_folder()).where("path not like 'Capacidad%'")
    with pytest.raises(ValueError, match="no catalog"):
        workbooks.catalog_sheet(files)


def test_ingest_sets_fractional_levels_aside(spark, odd):
    for query, name in ((bq.workbook_ingest_capabilities, "sheet_capabilities"),
                        (bq.workbook_ingest_behaviours, "sheet_behaviours")):
        target = new_folder("rungs-quarantine-")
        for _ in range(2):
            typed = query(spark, odd, target)
        aside = spark.read.parquet(f"{target}/{name}")
        assert set(aside.select("reason").distinct().toPandas()["reason"]) == {"fractional_level"}
        assert typed.count() + aside.count() == read_table(spark, odd, name).count()


def test_nan_cells_are_null_after_typing(spark):
    df = spark.createDataFrame([("s", float("nan")), ("s", 4.0)], "source string, level double")
    levels = sorted((r["level"] is None, r["level"]) for r in wb.typed_sheet(df).collect())
    assert levels == [(False, 4), (True, None)]
    assert not any(isinstance(v, float) and math.isnan(v) for _, v in levels)
