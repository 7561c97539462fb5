"""Lookups against the dimensions and the capability catalog.

All are left equi-joins that keep every input row: an unknown name keeps its
row with a null key, and a name equal to k descriptions yields k rows. Names
are matched exactly (case, spaces and accent encoding count) unless the tables
went through ``with_collation``. The right-hand
sides are fixed-size tables, broadcast after a size check, so the rating rows
are never shuffled for a lookup.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rungs.functions.scale import COMPLEMENTARY, CORE, count_where
from rungs.session import checked_broadcast


#: Texts that a collation applies to; ids stay exact.
COLLATED_COLUMNS = ["role", "rater_role", "chapter", "capability", "behaviour", "category", "description"]
#: Case and spaces at the end don't count; accents and leading spaces do.
CASE_INSENSITIVE = "UTF8_LCASE_RTRIM"


def with_collation(df: DataFrame, collation: str = CASE_INSENSITIVE) -> DataFrame:
    """The table with its names under a collation, which every later comparison,
    join and grouping of them then follows."""
    return df.withColumns({c: F.collate(c, collation) for c in COLLATED_COLUMNS if c in df.columns})


def resolve_key(df: DataFrame, dim: DataFrame, name_col: str, key_col: str) -> DataFrame:
    """Add ``key_col`` = key of every ``dim`` row whose description equals
    ``name_col``. Nulls never match."""
    lookup = checked_broadcast(
        dim.select(F.col(key_col).alias(key_col), F.col("description").alias("_desc"))
    )
    return df.join(lookup, df[name_col] == lookup["_desc"], "left").drop("_desc")


def resolve_name(df: DataFrame, dim: DataFrame, key_col: str, name_col: str) -> DataFrame:
    """Add ``name_col`` = description of ``key_col`` (null when absent)."""
    lookup = checked_broadcast(
        dim.select(F.col(key_col).alias("_key"), F.col("description").alias(name_col))
    )
    return df.join(lookup, df[key_col] == lookup["_key"], "left").drop("_key")


def catalog_with_names(catalog: DataFrame, chapter_dim: DataFrame,
                       capability_dim: DataFrame) -> DataFrame:
    """Every catalog row with its chapter and capability names resolved."""
    named = resolve_name(catalog, chapter_dim, "chapter_key", "chapter")
    return resolve_name(named, capability_dim, "capability_key", "capability")


def current_catalog(catalog: DataFrame, chapter_dim: DataFrame,
                    capability_dim: DataFrame) -> DataFrame:
    """Open-ended catalog rows (null ``valid_to``) with names resolved."""
    return catalog_with_names(
        catalog.where(F.col("valid_to").isNull()), chapter_dim, capability_dim
    ).select("chapter_key", "chapter", "role", "capability_key", "capability", "category")


def catalog_as_of(catalog: DataFrame, chapter_dim: DataFrame, capability_dim: DataFrame,
                  period: int) -> DataFrame:
    """Catalog rows in force at ``period``; both validity bounds inclusive."""
    p = F.lit(period)
    in_force = (F.col("valid_from") <= p) & (F.col("valid_to").isNull() | (p <= F.col("valid_to")))
    return catalog_with_names(catalog.where(in_force), chapter_dim, capability_dim).select(
        "chapter_key", "chapter", "role", "capability_key", "capability", "category",
        "valid_from", "valid_to",
    )


def catalogs_in_force(catalog: DataFrame, periods: DataFrame, chapter_dim: DataFrame,
                      capability_dim: DataFrame) -> DataFrame:
    """The catalog rows in force in each of ``periods``, with names resolved and
    the ``period``; both validity bounds inclusive."""
    catalog = checked_broadcast(catalog)
    in_force = (catalog["valid_from"] <= periods["period"]) & (
        catalog["valid_to"].isNull() | (periods["period"] <= catalog["valid_to"]))
    rows = periods.select("period").distinct().join(catalog, in_force)
    return catalog_with_names(rows, chapter_dim, capability_dim).select(
        "period", "chapter_key", "chapter", "role", "capability_key", "capability", "category")


def _looked_up(df: DataFrame, table: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """Add ``values`` of every row of ``table`` equal on all ``keys``; nulls never match."""
    lookup = checked_broadcast(table.select(*[F.col(k).alias(f"_of_{k}") for k in keys], *values))
    equal = [df[k] == lookup[f"_of_{k}"] for k in keys]
    return df.join(lookup, equal, "left").drop(*[f"_of_{k}" for k in keys])


def _period_key(named_catalog: DataFrame) -> list[str]:
    """A catalog that holds several periods' rows is matched by period too."""
    return ["period"] if "period" in named_catalog.columns else []


def required_counts(named_catalog: DataFrame, core: str = CORE,
                    complementary: str = COMPLEMENTARY) -> DataFrame:
    """Core and complementary rows per (chapter, role); repeated rows count each
    time, other category texts count in neither. Null keys form groups."""
    return named_catalog.groupBy(*_period_key(named_catalog), "chapter", "role").agg(
        count_where(F.col("category") == core).alias("n_core"),
        count_where(F.col("category") == complementary).alias("n_complementary"),
    )


def attach_requirements(df: DataFrame, counts: DataFrame) -> DataFrame:
    """Add ``n_core`` / ``n_complementary`` of the row's (chapter, role);
    nulls never match and no match gives nulls."""
    return _looked_up(df, counts, [*_period_key(counts), "chapter", "role"], ["n_core", "n_complementary"])


def categorize(df: DataFrame, named_catalog: DataFrame) -> DataFrame:
    """Add ``category`` of every catalog row equal on (chapter, role,
    capability) names; m matches give m rows, none a null category."""
    return _looked_up(df, named_catalog, [*_period_key(named_catalog), "chapter", "role", "capability"], ["category"])


def concat_key_expr(role: str = "role", chapter: str = "chapter",
                    capability: str = "capability") -> Column:
    """Role, chapter and capability joined with no separator; null if any is."""
    return F.concat(F.col(role), F.col(chapter), F.col(capability))


def categorize_by_concat_key(df: DataFrame, sheet_catalog: DataFrame) -> DataFrame:
    """Add ``key``, ``category`` and ``note`` of every catalog row whose
    concatenated key equals the row's; null keys match each other."""
    lookup = checked_broadcast(sheet_catalog.select(
        concat_key_expr().alias("_ck"), "category", "note",
    ))
    keyed = df.withColumn("key", concat_key_expr())
    return keyed.join(lookup, keyed["key"].eqNullSafe(lookup["_ck"]), "left").drop("_ck")
