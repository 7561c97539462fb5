"""Reading rating workbooks (.xlsx files).

Files come as rows of ``(path, content)``: from a table, or from a folder
through ``folder_files``. Each file is decoded on an executor inside
``mapInPandas``; an .xlsx file is a zip of XML parts, of which only the named
sheets are read, row by row, so a long sheet never lies whole in memory. The
first row of a sheet names its columns, in any order. Columns beyond the named
ones are kept as one JSON object per row.

A workbook that can't be read, or lacks a sheet or a named column, is rejected
with the reason and gives no rows. Each file is a scoring unit, named by its
file name (``source``).
"""

from __future__ import annotations

import io
import json
import re
import xml.etree.ElementTree as ET
import zipfile
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rungs.session import checked_broadcast, stored


class Sheet(NamedTuple):
    """A sheet's name and what its column names stand for."""

    name: str
    columns: dict[str, str]


# Names of the workbooks' sheets and columns.
PERSON_COLUMNS = {
    "MATRICULA": "person_id",
    "ROL": "role",
    "MATRICULA_CALIFICADOR": "rater_id",
    "ROL_CALIFICADOR": "rater_role",
    "CHAPTER": "chapter",
}
CAPABILITIES = Sheet("CapacidadesV1", PERSON_COLUMNS | {"CAPACIDAD": "capability",
                                                        "N_NIVEL": "level"})
BEHAVIOURS = Sheet("ComportamientoV1", PERSON_COLUMNS | {"COMPETENCIA": "behaviour",
                                                         "N_NIVEL": "level"})
CATALOG = Sheet("CapacidadCategoria", {"ROL": "role", "CHAPTER": "chapter",
                                       "CAPACIDAD": "capability",
                                       "SUBCATEGORIA_CAPACIDAD": "category"})
RATING_FOLDER = "Excel_entrada"
CATALOG_FOLDER = "CapacidadCategoria"

LOCK_FILE_PREFIX = "~$"
ROWS_PER_FRAME = 10_000

TEXTS = ["person_id", "role", "rater_id", "rater_role", "chapter", "capability", "behaviour",
         "category"]
DECODED = ["source", "sheet", "rejected", *TEXTS, "level", "level_cell", "extra_columns"]
DECODED_SCHEMA = ", ".join(f"{c} {'double' if c == 'level' else 'string'}" for c in DECODED)

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"


class Rejected(Exception):
    """A workbook that can't be scored, and why."""


def _column_index(ref: str) -> int:
    index = 0
    for letter in re.match(r"[A-Z]+", ref).group(0):
        index = index * 26 + ord(letter) - ord("A") + 1
    return index - 1


def _text(node: ET.Element) -> str:
    return "".join(t.text or "" for t in node.iter(f"{_MAIN}t"))


def _sheet_parts(book: zipfile.ZipFile) -> dict[str, str]:
    """The zip entry of each sheet, by sheet name."""
    targets = {rel.get("Id"): rel.get("Target")
               for rel in ET.fromstring(book.read("xl/_rels/workbook.xml.rels"))}
    parts = {}
    for sheet in ET.fromstring(book.read("xl/workbook.xml")).iter(f"{_MAIN}sheet"):
        target = targets[sheet.get(f"{_REL}id")]
        parts[sheet.get("name")] = target[1:] if target.startswith("/") else f"xl/{target}"
    return parts


def _shared_strings(book: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in book.namelist():
        return []
    return [_text(item) for item in
            ET.fromstring(book.read("xl/sharedStrings.xml")).iter(f"{_MAIN}si")]


def _cell(cell: ET.Element, shared: list[str]) -> str | float | None:
    """Text exactly as it stands, a number, or None for an empty cell."""
    kind = cell.get("t", "n")
    if kind == "inlineStr":
        return _text(cell) or None
    value = cell.findtext(f"{_MAIN}v")
    if not value:
        return None
    if kind == "s":
        return shared[int(value)] or None
    return float(value) if kind == "n" else value


def _rows(book: zipfile.ZipFile, part: str, shared: list[str]) -> Iterator[dict[int, str | float]]:
    """Each row's filled cells by column position."""
    with book.open(part) as stream:
        for _, node in ET.iterparse(stream):
            if node.tag == f"{_MAIN}row":
                cells = {_column_index(c.get("r")) if c.get("r") else i: _cell(c, shared)
                         for i, c in enumerate(node.iter(f"{_MAIN}c"))}
                yield {i: value for i, value in cells.items() if value is not None}
                node.clear()


def _as_text(value: str | float | None) -> str | None:
    if isinstance(value, float):
        return str(int(value)) if value.is_integer() else str(value)
    return value


def _records(book: zipfile.ZipFile, source: str, sheet: Sheet, parts: dict[str, str],
             shared: list[str]) -> Iterator[dict]:
    if sheet.name not in parts:
        raise Rejected(f"no sheet {sheet.name}")
    rows = _rows(book, parts[sheet.name], shared)
    header = {i: _as_text(name) for i, name in next(rows, {}).items()}
    missing = sorted(set(sheet.columns) - set(header.values()))
    if missing:
        raise Rejected(f"sheet {sheet.name} has no column {', '.join(missing)}")
    for cells in rows:
        if not cells:
            continue
        record, extra = {"source": source, "sheet": sheet.name}, {}
        for i, value in cells.items():
            column = sheet.columns.get(header.get(i))
            if column == "level":
                record["level_cell"] = _as_text(value)
                record["level"] = value if isinstance(value, float) else None
            elif column:
                record[column] = _as_text(value)
            elif i in header:
                extra[header[i]] = value
        if extra:
            record["extra_columns"] = json.dumps(extra, ensure_ascii=False)
        yield record


def _workbook_records(source: str, content: bytes, sheets: list[Sheet]) -> Iterator[dict]:
    """The rows of all ``sheets``; a last row with the reason if the workbook is rejected."""
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as book:
            parts, shared = _sheet_parts(book), _shared_strings(book)
            for sheet in sheets:
                yield from _records(book, source, sheet, parts, shared)
    except Rejected as reason:
        yield {"source": source, "rejected": str(reason)}
    except (zipfile.BadZipFile, zlib.error, ET.ParseError, EOFError, LookupError,
            ValueError, AttributeError, RuntimeError) as error:
        yield {"source": source, "rejected": f"unreadable: {error}"}


def decoded(workbooks: DataFrame, sheets: list[Sheet]) -> DataFrame:
    """Every row of the named ``sheets`` of ``workbooks`` (source, content)."""
    def decode(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for source, content in zip(frame["source"], frame["content"]):
                block = []
                for record in _workbook_records(source, content, sheets):
                    block.append([record.get(c) for c in DECODED])
                    if len(block) == ROWS_PER_FRAME:
                        yield pd.DataFrame(block, columns=DECODED, dtype=object)
                        block = []
                yield pd.DataFrame(block, columns=DECODED, dtype=object)

    # Small files with much to parse: spread over the cluster first.
    return workbooks.repartition("source").mapInPandas(decode, DECODED_SCHEMA)


def folder_files(spark: SparkSession, root: str) -> DataFrame:
    """(path, content) of the files in the rating and catalog folders under
    ``root``, with paths relative to it."""
    folders = [f"{root.rstrip('/')}/{name}" for name in (RATING_FOLDER, CATALOG_FOLDER)]
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").load(folders)
    return files.select(F.regexp_extract("path", "[^/]+/[^/]+$", 0).alias("path"), "content")


def workbooks_in(files: DataFrame, folder: str) -> DataFrame:
    """(source, content) of the workbooks directly in ``folder``, lock files skipped."""
    source = F.substring_index("path", "/", -1)
    return files.where((F.col("path") == F.concat(F.lit(f"{folder}/"), source))
                       & source.endswith(".xlsx") & ~source.startswith(LOCK_FILE_PREFIX)
                       ).select(source.alias("source"), "content")


class RatingWorkbooks:
    """The rating workbooks among ``files``, each decoded once.

    ``rejected``: source and reason. ``sources``: the accepted ones.
    ``capabilities`` and ``behaviours``: the rows to score. ``set_aside``: rows
    whose level cell holds something other than a number, with that cell.
    """

    def __init__(self, files: DataFrame):
        workbooks = workbooks_in(files, RATING_FOLDER)
        rows = stored(decoded(workbooks, [CAPABILITIES, BEHAVIOURS]), "workbook-rows")
        self.rejected = rows.where(F.col("rejected").isNotNull()).select(
            "source", F.col("rejected").alias("reason"))
        rejected = checked_broadcast(self.rejected.select("source"))
        self.sources = workbooks.select("source").join(rejected, "source", "left_anti")
        accepted = rows.join(rejected, "source", "left_anti")
        unusable = F.col("level_cell").isNotNull() & F.col("level").isNull()
        self.set_aside = accepted.where(unusable).drop("rejected", "category", "level")
        scored = accepted.where(~unusable)
        self.capabilities = self._rows(scored, CAPABILITIES)
        self.behaviours = self._rows(scored, BEHAVIOURS)

    @staticmethod
    def _rows(rows: DataFrame, sheet: Sheet) -> DataFrame:
        return rows.where(F.col("sheet") == sheet.name).select(
            "source", *sheet.columns.values(), "extra_columns")


def catalog_sheet(files: DataFrame) -> DataFrame:
    """The catalog workbook's rows; its further columns become the ``note``.

    Nothing can be scored without a catalog, so one that is missing or
    rejected is an error."""
    rows = stored(decoded(workbooks_in(files, CATALOG_FOLDER), [CATALOG]), "workbook-catalog")
    problem = rows.where(F.col("rejected").isNotNull()).first()
    if problem:
        raise ValueError(f"catalog workbook {problem['source']}: {problem['rejected']}")
    if rows.isEmpty():
        raise ValueError(f"no catalog rows in folder {CATALOG_FOLDER}")
    return rows.select(*CATALOG.columns.values(), F.col("extra_columns").alias("note"))
