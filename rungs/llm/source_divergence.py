"""How far the sources of each language differ in the words they use.

Terms are runs of letters, A to Z in lower case. Arrow's compute functions
split and count them a slice of texts at a time, so what Spark shuffles are
counts per source and term, never words. The terms found in enough documents
of a language are kept; a table of them, written column by column with each
term's counts in all sources, is then read in blocks that add up the
divergences of all pairs of sources at once.

The share of a term with ``count`` of a source's ``N`` occurrences is
``p = 1 + floor(10**9 * (count + 2) / (N + 2 * V))`` for ``V`` kept terms, so
that a term never seen has a share too. Shares p and q differ by
``floor((p - q)**2 / (p + q))``. All arithmetic is in whole numbers.

Null texts, languages and sources count as empty. A source without terms
still takes part; where a language keeps no term, its sources differ by 0.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rungs.llm.texts import row_slices
from rungs.session import last_stored_kept, stored

#: Everything in ASCII but letters.
BETWEEN_TERMS = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"
MIN_DOCUMENTS = 10
TOP_TERMS = 10

#: Bytes of text whose terms are counted at a time, or one longer text.
SLICE_BYTES = 8 << 20
#: Cells of a block of terms by sources.
BLOCK_CELLS = 1 << 20

COUNTS = "lang string, source string, term string, n long, documents long"
DIVERGENCES = "lang string, source string, part string, item string, value long"


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each term by language and source, and one
    row without a term for each source seen."""
    for batch in batches:
        for part in row_slices(batch, 2, SLICE_BYTES):
            lang, source, text = (pc.fill_null(column, "") for column in part.columns)
            words = pc.split_pattern_regex(pc.ascii_lower(text), BETWEEN_TERMS)
            terms = words.flatten().dictionary_encode()
            found = pa.table({"row": pc.list_parent_indices(words), "term": terms.indices}).filter(
                pc.not_equal(words.flatten(), ""))
            by_text = found.group_by(["row", "term"]).aggregate([([], "count_all")])
            langs, sources = lang.dictionary_encode(), source.dictionary_encode()
            counts = pa.table({
                "lang": langs.indices.take(by_text["row"]), "source": sources.indices.take(by_text["row"]),
                "term": by_text["term"], "n": by_text["count_all"],
            }).group_by(["lang", "source", "term"]).aggregate([("n", "sum"), ([], "count_all")])
            seen = pa.table({"lang": langs.indices, "source": sources.indices}).group_by(
                ["lang", "source"]).aggregate([])
            for table, names, n, documents in (
                    (counts, terms.dictionary.take(counts["term"]), counts["n_sum"], counts["count_all"]),
                    (seen, pa.nulls(len(seen), pa.string()), pa.repeat(0, len(seen)), pa.repeat(0, len(seen)))):
                yield from pa.table({
                    "lang": langs.dictionary.take(table["lang"]), "source": sources.dictionary.take(table["source"]),
                    "term": names, "n": n, "documents": documents,
                }).cast(pa.schema([("lang", pa.string()), ("source", pa.string()), ("term", pa.string()),
                                   ("n", pa.int64()), ("documents", pa.int64())])).combine_chunks().to_batches()


def shares(counts: np.ndarray, totals: np.ndarray, kept: int) -> np.ndarray:
    """Shares of ``counts`` in parts of 10**9, by long division: no product
    leaves 64 bits."""
    whole = totals + 2 * kept
    share, rest = np.ones_like(counts), counts + 2
    for unit in (1_000_000, 1_000, 1):
        share += rest * 1_000 // whole * unit
        rest = rest * 1_000 % whole
    return share


def difference(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def _divergences(sources: dict[str, tuple[list[str], np.ndarray, int]], top_terms: int) -> Callable:
    """Divergences of a block of terms: summed for each pair of sources, and
    the terms by which each source exceeds its language most."""
    def block(lang: str, terms: pa.Array, by_source: pa.ListArray) -> Iterator[pa.RecordBatch]:
        names, totals, kept = sources[lang]
        pairs = by_source.flatten()
        counts = np.zeros((len(terms), len(names)), np.int64)
        column = pc.index_in(pairs.field("source"), pa.array(names, pa.string())).to_numpy()
        counts[pc.list_parent_indices(by_source).to_numpy(), column] = pairs.field("n").to_numpy()
        p = shares(counts, totals, kept)
        q = shares(counts.sum(axis=1), totals.sum(), kept)[:, None]
        above = np.where((counts > 0) & (p > q), difference(p, q), -1)
        place = np.empty(len(terms), np.int64)
        place[pc.sort_indices(terms.cast(pa.binary())).to_numpy()] = np.arange(len(terms))
        for i, name in enumerate(names):
            best = np.lexsort((place, -above[:, i]))[:top_terms]
            best = best[above[best, i] >= 0]
            others = np.delete(np.arange(len(names)), i)
            apart = difference(p[:, [i]], p).sum(axis=0)[others]
            for part, items, values in (("term", terms.take(pa.array(best)), above[best, i]),
                                        ("pair", pa.array(names, pa.string()).take(pa.array(others)), apart)):
                yield pa.RecordBatch.from_arrays(
                    [pa.repeat(lang, len(items)), pa.repeat(name, len(items)), pa.repeat(part, len(items)),
                     items, pa.array(values, pa.int64())], ["lang", "source", "part", "item", "value"])

    def divergences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in pc.unique(batch.column(0)).to_pylist():
                rows = batch.filter(pc.equal(batch.column(0), lang))
                step = max(1, BLOCK_CELLS // len(sources[lang][0]))
                for first in range(0, len(rows), step):
                    part = rows.slice(first, step)
                    yield from block(lang, part.column(1), part.column(2))
    return divergences


def source_divergences(documents: DataFrame, min_documents: int = MIN_DOCUMENTS,
                       top_terms: int = TOP_TERMS) -> DataFrame:
    """Per language and source: its divergence from every other source (part
    ``pair``), and the ``top_terms`` terms it uses most above its language's
    share (part ``term``), with their ranks.

    The result pairs all sources of a language. Their names and totals, the
    square root of that in size, are sent to every task.
    """
    with last_stored_kept(documents.sparkSession):
        counts = stored(documents.select("lang", "source", "text").mapInArrow(_count_terms, COUNTS)
                        .groupBy("lang", "source", "term")
                        .agg(F.sum("n").alias("n"), F.sum("documents").alias("documents")), "term-counts")
        kept = stored(counts.where("term IS NOT NULL").groupBy("lang", "term").agg(
            F.collect_list(F.struct("source", "n")).alias("by_source"), F.sum("documents").alias("documents"))
            .where(F.col("documents") >= min_documents).drop("documents"), "kept-terms")
        sizes = kept.groupBy("lang").agg(F.count(F.lit(1)).alias("kept"))
        totals = kept.select("lang", F.inline("by_source")).groupBy("lang", "source").agg(F.sum("n").alias("n"))
        found = counts.where("term IS NULL").select("lang", "source") \
            .join(totals, ["lang", "source"], "left").join(sizes, "lang", "left") \
            .select("lang", "source", F.coalesce("n", F.lit(0)).alias("n"), F.coalesce("kept", F.lit(0)).alias("kept"))
        sources = {lang: (rows["source"].tolist(), rows["n"].to_numpy(), int(rows["kept"].iloc[0]))
                   for lang, rows in found.toPandas().groupby("lang")}

        # Sources that share no kept term, or whose language has none, differ by 0.
        names = counts.where("term IS NULL").groupBy("lang").agg(F.collect_set("source").alias("names"))
        pairs = names.select("lang", "names", F.explode("names").alias("source")).select(
            "lang", "source", F.lit("pair").alias("part"),
            F.explode(F.array_remove("names", F.col("source"))).alias("item"), F.lit(0).cast("long").alias("value"))
        parts = kept.mapInArrow(_divergences(sources, top_terms), DIVERGENCES).unionByName(pairs)
        ranked = parts.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value")).withColumn(
            "rank", F.row_number().over(
                Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")))
        return stored(ranked.where((F.col("part") == "pair") | (F.col("rank") <= top_terms)), "divergences")
