"""Several tables that change together, in one commit.

Rows are written to new folders, which no reader knows yet. A commit is one
small file that names, for every table and period, the folder in force. It is
written aside and then renamed, which shared file systems do in one step: at
any time readers find all tables as the last commit left them, and a writer
stopped anywhere leaves that commit in force. Earlier commits stay readable.
"""

from __future__ import annotations

import json
import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


class Commit(NamedTuple):
    """``folders``: by table and period, where the rows lie; ``reason``: what was committed."""

    number: int
    folders: dict[str, dict[str, str]]
    reason: dict


class CommittedTables:
    """The tables under ``root`` as its commits describe them."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def _path(self, name: str):
        return self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/_commits/{name}")

    def _files(self):
        return self._path("x").getFileSystem(self.spark._jsc.hadoopConfiguration())

    def commits(self) -> list[Commit]:
        """All commits, the first one first."""
        if not self._files().exists(self._path("x").getParent()):
            return []
        rows = self.spark.read.text(f"{self.root}/_commits", pathGlobFilter="*.json", wholetext=True).collect()
        return sorted((Commit(**json.loads(row["value"])) for row in rows), key=lambda c: c.number)

    def new_folder(self, table: str) -> str:
        """An unused folder for rows of ``table``; nobody reads it until it is committed."""
        return f"{self.root}/{table}/{uuid.uuid4().hex}"

    def commit(self, changes: dict[str, dict[str, str]], reason: dict) -> Commit:
        """Put the folders in ``changes`` in force, for the tables and periods they name."""
        last = max(self.commits(), default=Commit(0, {}, {}))
        folders = {table: last.folders.get(table, {}) | changes.get(table, {})
                   for table in {*last.folders, *changes}}
        commit = Commit(last.number + 1, folders, reason)
        files, aside = self._files(), self._path(f"{uuid.uuid4().hex}.tmp")
        out = files.create(aside, False)
        out.write(bytearray(json.dumps(commit._asdict()).encode()))
        out.close()
        if files.exists(self._path(f"{commit.number:08d}.json")) or not files.rename(
                aside, self._path(f"{commit.number:08d}.json")):
            raise RuntimeError(f"another writer made commit {commit.number} under {self.root}")
        return commit

    def read(self, table: str, schema: StructType, commit: Commit | None = None) -> DataFrame:
        """The rows of ``table`` after ``commit``, by default the last one."""
        commits = [commit] if commit else self.commits()
        folders = sorted(set(commits[-1].folders.get(table, {}).values())) if commits else []
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*folders)
