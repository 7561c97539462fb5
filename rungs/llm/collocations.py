"""Phrases of two or three words that stand together more than chance explains.

Every word of a text starts a suffix, of which the first three words count;
no suffix crosses a punctuation mark or a line's end. Equal suffixes of a
slice of texts become one row with a count. Spark orders all rows by their
words and cuts that order into even ranges, so that a very frequent word or
phrase is spread over several tasks. In a task, pointers to the suffixes of
each leading word go through a three-way quicksort, one word at a time: the
size of each partition of equal words is how often that phrase occurs, and a
partition too small to matter is left alone at once. Only phrases at the edge
of a block may go on in another one; their partial counts are added up.

Null texts have no words, and a null language counts as ``und``. A-Z are
compared in lower case.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rungs.llm.texts import LOWER, text_slices, word_spans
from rungs.session import last_stored_kept, stored

MIN_COUNT = 10
TOP_PHRASES = 2000
#: A phrase goes if a longer one that holds it is at least this often as frequent, in percent.
SWALLOWED = 50

SUFFIX_WORDS = 3
SLICE_BYTES = 4 << 20
#: Suffixes sorted at a time in a task.
BLOCK_ROWS = 1 << 19
#: Parts of a language whose best phrases are found first.
RANKED_PARTS = 256

#: Bytes that end a piece of text, and bytes of words.
BREAKS = np.zeros(256, bool)
BREAKS[list(b".,;:!?\n\x0b\x0c\r")] = True
IN_WORD = ~BREAKS
IN_WORD[list(b" \t")] = False

SUFFIXES = "lang string, first string, second string, third string, n long"


def _suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct suffixes of each slice of texts, cut to three words."""
    for batch in batches:
        langs = pc.fill_null(batch.column(0), "und").dictionary_encode()
        for first_row, data, bounds in text_slices(batch.column(1), SLICE_BYTES):
            data = LOWER[data]
            starts, ends, rows = word_spans(data, bounds, IN_WORD)
            if not len(starts):
                continue
            offsets = np.append(0, np.cumsum(ends - starts)).astype(np.int32)
            words = pa.StringArray.from_buffers(
                len(starts), pa.py_buffer(offsets), pa.py_buffer(data[IN_WORD[data]])).dictionary_encode()
            number = words.indices.to_numpy().astype(np.int64) + 1
            breaks = np.cumsum(BREAKS[data])[starts]
            joined = np.append((rows[1:] == rows[:-1]) & (breaks[1:] == breaks[:-1]), False)
            second = np.where(joined, np.append(number[1:], 0), 0)
            third = np.where(joined, np.append(second[1:], 0), 0)
            suffixes = np.stack([number, second, third])
            # Three word numbers fit one key, but for a huge text of ever new words.
            fits = len(words.dictionary) < 1 << 21
            spoken = langs.indices.to_numpy()[first_row + rows]
            for lang in np.unique(spoken):
                places = suffixes[:, spoken == lang]
                counts = np.ones(places.shape[1], np.int64)
                if fits:
                    found, counts = np.unique(places[0] << 42 | places[1] << 21 | places[2], return_counts=True)
                    places = [found >> shift & (1 << 21) - 1 for shift in (42, 21, 0)]
                yield pa.RecordBatch.from_arrays(
                    [pa.repeat(langs.dictionary[int(lang)], len(counts)),
                     *[words.dictionary.take(pa.array(p - 1, mask=p == 0)) for p in places], pa.array(counts)],
                    ["lang", "first", "second", "third", "n"])


def _places(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The places of consecutive stretches, one after the other."""
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


def equal_partitions(keys: np.ndarray, sizes: np.ndarray, counts: np.ndarray, unfinished: np.ndarray,
                     least: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Three-way quicksort of pointers by several keys, all partitions at once.

    ``keys`` has a row for each depth; -1 says that nothing follows. The
    pointers start in partitions of ``sizes``. Yields, for partitions equal up
    to a depth, that depth, a member and the sum of its ``counts``. Partitions
    that sum up to less than ``least`` are abandoned unless a member is
    ``unfinished``.
    """
    pointers, depth = np.arange(keys.shape[1]), np.zeros(len(sizes), np.int64)
    equal = np.array([False, True, False])
    while len(pointers):
        values = keys[np.repeat(depth, sizes), pointers]
        pivots = values[np.cumsum(sizes) - sizes + sizes // 2]
        side = np.sign(values - np.repeat(pivots, sizes)) + 1
        group = np.repeat(np.arange(len(sizes)) * 3, sizes) + side
        sizes = np.bincount(group, minlength=3 * len(depth))
        starts = np.cumsum(sizes) - sizes
        ordered = np.empty_like(pointers)
        for s in range(3):
            ordered[_places(starts[s::3], sizes[s::3])] = pointers[side == s]
        totals = np.bincount(group, counts[pointers], len(sizes)).astype(np.int64)
        wanted = (totals >= least) | (np.bincount(group, unfinished[pointers], len(sizes)) > 0)
        same = np.tile(equal, len(depth))
        wanted &= ~same | (np.repeat(pivots, 3) >= 0)
        depth = np.repeat(depth, 3) + same
        found = wanted & same
        yield depth[found], ordered[starts[found]], totals[found]
        left = wanted & (sizes > 0) & (depth < len(keys))
        pointers, sizes, depth = ordered[_places(starts[left], sizes[left])], sizes[left], depth[left]


def _changes(*columns: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.append(True, np.any([c[1:] != c[:-1] for c in columns], axis=0)))


def _count_block(block: pa.Table, least: int) -> Iterator[pa.RecordBatch]:
    """How often the phrases of a block of ordered suffixes occur; a language's
    words are counted under an empty phrase."""
    block = block.combine_chunks()
    numbers = [pc.fill_null(pc.cast(c.combine_chunks().dictionary_encode().indices, pa.int64()), -1).to_numpy()
               for c in block.columns[:4]]
    counts = block["n"].to_numpy()
    n = len(counts)

    def rows(pointers: np.ndarray, words: int, totals: np.ndarray) -> pa.RecordBatch:
        part = block.take(pa.array(pointers))
        phrase = pc.binary_join_element_wise(*part.columns[1:1 + words], " ") if words else pa.repeat("", len(part))
        columns = [c.combine_chunks() if isinstance(c, pa.ChunkedArray) else c for c in (part["lang"], phrase)]
        return pa.RecordBatch.from_arrays([*columns, pa.array(totals)], ["lang", "phrase", "n"])

    _, langs, spoken = np.unique(numbers[0], return_index=True, return_inverse=True)
    yield rows(langs, 0, np.bincount(spoken, counts).astype(np.int64))
    leads = _changes(*numbers[:2])
    totals = np.add.reduceat(counts, leads)
    often = totals >= least
    often[[0, -1]] = True
    yield rows(leads[often], 1, totals[often])

    pairs = _changes(*numbers[:3])
    unfinished = np.zeros(n, bool)
    unfinished[pairs[-1]:] = True
    unfinished[:np.append(pairs, n)[1]] = True
    sizes = np.diff(np.append(leads, n))
    members = _places(leads[often], sizes[often])
    for depth, pointers, totals in equal_partitions(
            np.stack(numbers[2:])[:, members], sizes[often], counts[members], unfinished[members], least):
        for words in range(2, SUFFIX_WORDS + 1):
            chosen = depth == words - 1
            yield rows(members[pointers[chosen]], words, totals[chosen])


def _count_phrases(least: int) -> Callable:
    def phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0
        for batch in batches:
            waiting.append(batch)
            size += len(batch)
            if size >= BLOCK_ROWS:
                yield from _count_block(pa.Table.from_batches(waiting), least)
                waiting, size = [], 0
        if size:
            yield from _count_block(pa.Table.from_batches(waiting), least)
    return phrases


def phrase_counts(documents: DataFrame, least: int = MIN_COUNT) -> DataFrame:
    """(lang, phrase, n) of all phrases of one to three words that occur
    ``least`` times or more; an empty phrase counts a language's words."""
    # Spark sorts by the first bytes of the first column: words tell rows apart, languages don't.
    order = ["first", "lang", "second"]
    suffixes = documents.select("lang", "text").mapInArrow(_suffixes, SUFFIXES)
    return suffixes.repartitionByRange(*order, "third").sortWithinPartitions(*order) \
        .mapInArrow(_count_phrases(least), "lang string, phrase string, n long") \
        .groupBy("lang", "phrase").agg(F.sum("n").alias("n")).where((F.col("n") >= least) | (F.col("phrase") == ""))


def scored(counts: DataFrame) -> DataFrame:
    """Phrases of two words or more with the cut that scores lowest.

    A phrase that occurs ``a`` times, and its parts ``l`` and ``r`` times,
    scores 1,000,000 * a * a / (l * r) there, rounded down. Decimals keep the
    products exact. The parts occur at least as often as the phrase, so their
    counts are known.
    """
    words = F.split("phrase", " ")
    cuts = counts.where(F.size(words) > 1).select(
        "lang", "phrase", F.col("n").alias("a"), words.alias("words"),
        F.explode(F.sequence(F.lit(1), F.size(words) - 1)).alias("k")).select(
        "lang", "phrase", "a", "k", F.array_join(F.slice("words", F.lit(1), F.col("k")), " ").alias("left"),
        F.array_join(F.slice("words", F.col("k") + 1, F.size("words")), " ").alias("right"))
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(side), F.col("n").alias(name)), ["lang", side])
    score = F.expr("(cast(a AS decimal(16)) * cast(a AS decimal(16)) * 1000000BD) div "
                   "(cast(l AS decimal(19)) * cast(r AS decimal(19)))")
    return cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")) \
        .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")


def not_swallowed(phrases: DataFrame, percent: int = SWALLOWED) -> DataFrame:
    """The phrases that no longer one accounts for."""
    words = F.split("phrase", " ")
    parts = phrases.where(F.size(words) == SUFFIX_WORDS).select(
        "lang", F.explode(F.array(*(F.array_join(F.slice(words, start, SUFFIX_WORDS - 1), " ") for start in (1, 2))))
        .alias("phrase"), F.col("a").alias("longer")).groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    return phrases.join(parts, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (100 * F.col("longer") < percent * F.col("a"))).drop("longer")


def collocations(documents: DataFrame, least: int = MIN_COUNT, top: int = TOP_PHRASES) -> DataFrame:
    """Each language's ``top`` phrases: ``lang``, ``rank``, ``phrase``, its
    count ``a``, those of its parts ``l`` and ``r``, the language's words ``n``
    and the ``score``."""
    with last_stored_kept(documents.sparkSession):
        counts = stored(phrase_counts(documents, least), "phrase-counts")
        best = not_swallowed(stored(scored(counts), "phrases"))
        order = [F.desc("score"), F.desc("a"), "phrase"]
        # The best of each part first, so that no task holds all phrases of a language.
        part = F.pmod(F.xxhash64("phrase"), F.lit(RANKED_PARTS))
        for groups in (["lang", part], ["lang"]):
            best = best.withColumn("rank", F.row_number().over(Window.partitionBy(*groups).orderBy(*order))) \
                .where(F.col("rank") <= top)
        totals = counts.where("phrase = ''").select("lang", "n")
        return stored(best.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score"),
                      "collocations")
