"""Mending staged names that differ from a known one in accents, case or
outer spaces only.

Names are compared by a canonical form: decomposed, without combining marks,
in lower case and stripped. Spark has no function for it, so it runs in
Python, but on distinct names alone; the rows themselves are mended by a join.
A name with another letter is never guessed.
"""

from __future__ import annotations

import unicodedata
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from rungs.session import checked_broadcast, stored


def _canonical(name: str) -> str:
    letters = (c for c in unicodedata.normalize("NFD", name) if not unicodedata.category(c).startswith("M"))
    return "".join(letters).lower().strip()


@F.pandas_udf(StringType())
def canonical_form(names: pd.Series) -> pd.Series:
    return names.map(_canonical, na_action="ignore")


def name_repairs(stage: DataFrame, known: dict[str, DataFrame]) -> DataFrame:
    """(column, name, replacement, rows) of every name in ``stage`` to replace.

    ``known`` holds, for each column to mend, a table with the right names as
    its only column. A name alike to several of them stays as it is.
    """
    right = reduce(DataFrame.unionByName, (
        names.select(F.lit(column).alias("column"), F.col(names.columns[0]).alias("name"))
        for column, names in known.items())).where("name IS NOT NULL").distinct()
    right = stored(right.withColumn("form", canonical_form("name")), "known-names")
    unique = right.groupBy("column", "form").agg(
        F.min("name").alias("replacement"), F.count(F.lit(1)).alias("n")).where("n = 1").drop("n")
    pairs = F.explode(F.array(*(F.struct(F.lit(column).alias("column"), F.col(column).alias("name"))
                                for column in known)))
    # Names that stand together are counted first: far fewer than rows.
    together = stage.groupBy(*known).agg(F.count(F.lit(1)).alias("rows"))
    staged = together.select(pairs.alias("of"), "rows").groupBy("of.column", "of.name").agg(F.sum("rows").alias("rows"))
    unknown = staged.where("name IS NOT NULL").join(checked_broadcast(right), ["column", "name"], "left_anti")
    return unknown.withColumn("form", canonical_form("name")).join(
        checked_broadcast(unique), ["column", "form"]).select("column", "name", "replacement", "rows")


def with_repaired_names(stage: DataFrame, repairs: DataFrame) -> DataFrame:
    """All rows of ``stage``, with the names that ``repairs`` lists replaced."""
    rows = stage
    for column in stage.columns:
        mine = repairs.where(F.col("column") == column).select(F.col("name").alias("_name"), "replacement")
        if not mine.isEmpty():
            rows = rows.join(checked_broadcast(mine), F.col(column) == F.col("_name"), "left").withColumn(
                column, F.coalesce("replacement", column)).drop("_name", "replacement")
    return rows.select(*stage.columns)
