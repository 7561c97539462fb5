"""Finding and removing benchmark passages with an FM-index per shard of text.

Every run of ten benchmark words counts as a passage, wherever it occurs; a
shorter item counts whole. Each task turns its documents into word numbers
and builds an FM-index over them: suffixes sorted by prefix doubling, ranks
over the preceding words in a wavelet matrix, and every eighth suffix
position kept. All passages are then searched at once, backwards, word by
word; what is left of their ranges is located by stepping back to a kept
position, and overlapping occurrences merge into the spans to remove.

Text between words that no benchmark item has cannot hold a passage, so only
runs of benchmark words enter an index. Benchmarks are handed to the tasks
in blocks of bounded size, however many there are.

Null and empty texts have no words; null items are skipped; repeated items
count once. An empty benchmark contaminates nothing.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rungs.llm.spans import merged_spans, without_spans
from rungs.llm.texts import LOWER, WORD_BYTES, span_hashes, text_slices, word_spans
from rungs.session import stored

WINDOW = 10

#: Benchmark text that the driver and the tasks hold at a time; each block is one pass.
BLOCK_BYTES = 4 << 20

#: Words in one index.
INDEX_WORDS = 1 << 20

_SAMPLE = 8
_SPANS = "array<struct<first_word: int, end_word: int, start: int, stop: int>>"
_HITS = f"doc_id long, n_words long, items array<string>, spans {_SPANS}"


def word_hashes(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
    starts, ends, rows = word_spans(data, bounds, WORD_BYTES)
    return span_hashes(LOWER[data], starts, ends), starts, ends, rows


class Passages:
    """The windows of a block of benchmark items, as numbers of a small vocabulary.

    Number 0 is no word: it separates runs of text in an index.
    """

    def __init__(self, items: list[tuple[str, str]], window: int = WINDOW):
        texts = pa.array([text for _, text in items], pa.string())
        words = []
        for _, data, bounds in text_slices(texts):
            hashes, _, _, rows = word_hashes(data, bounds)
            words += np.split(hashes, np.searchsorted(rows, np.arange(1, len(bounds) - 1)))
        self.vocabulary = np.unique(np.concatenate(words)) if words else np.zeros(0, np.uint64)
        owners: dict[tuple[int, ...], set[str]] = defaultdict(set)
        for (item, _), own in zip(items, words, strict=True):
            numbers = self.numbers(own).tolist()
            size = min(window, len(numbers))
            for i in range(len(numbers) - size + 1 if size else 0):
                owners[tuple(numbers[i:i + size])].add(item)
        self.by_length = {}
        for size in {len(w) for w in owners}:
            mine = [(w, sorted(o)) for w, o in owners.items() if len(w) == size]
            self.by_length[size] = (np.array([w for w, _ in mine]), [o for _, o in mine])
        self.shortest = min(self.by_length, default=0)

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        """1 and up for words of the vocabulary, 0 for others."""
        if not len(self.vocabulary):
            return np.zeros(len(hashes), np.int64)
        at = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        return np.where(self.vocabulary[at] == hashes, at + 1, 0)


def sorted_suffixes(text: np.ndarray) -> np.ndarray:
    """Starts of all suffixes in order; each 0 sorts before words, by its place.

    Prefix doubling: suffixes sorted by their first h words are sorted by 2h
    with the rank of what follows, and only those still tied are sorted again.
    """
    n = len(text)
    breaks = np.cumsum(text == 0)
    order = np.argsort(np.where(text == 0, breaks, text + breaks[-1]), kind="stable")
    keys = np.where(text == 0, breaks, text + breaks[-1])[order]
    rank, step = np.empty(n + 1, np.int64), 1
    rank[n] = -1
    slots = np.arange(n)
    while True:
        new = np.append(True, keys[1:] != keys[:-1])
        group = slots[np.flatnonzero(new)][np.cumsum(new) - 1]
        rank[order[slots]] = group
        tied = ~(new & np.append(new[1:], True))
        slots = slots[tied]
        if not len(slots):
            return order
        suffixes = order[slots]
        keys = rank[suffixes] * (n + 1) + rank[np.minimum(suffixes + step, n)] + 1
        by_key = np.argsort(keys, kind="stable")
        order[slots], keys = suffixes[by_key], keys[by_key]
        step *= 2


class FMIndex:
    """Counts and locates word sequences in a text of numbers ending in 0."""

    def __init__(self, text: np.ndarray):
        order = sorted_suffixes(text)
        before = text[order - 1]
        self.first = np.append(0, np.cumsum(np.bincount(text)))
        self.bits = max(1, int(text.max()).bit_length())
        self.size = len(text)
        self.before = before
        kept = (order % _SAMPLE == 0) | (before == 0)
        self.kept_rows = np.append(0, np.cumsum(kept, dtype=np.int32))
        self.kept = order[kept]
        self.ones = []
        level = before
        for bit in range(self.bits - 1, -1, -1):
            is_one = (level >> bit & 1).astype(bool)
            self.ones.append(np.append(0, np.cumsum(is_one, dtype=np.int32)))
            level = np.concatenate([level[~is_one], level[is_one]])

    def rank(self, words: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """How often each word precedes one of the first ``rows`` suffixes."""
        start, stop = np.zeros_like(rows), rows
        for level, ones in enumerate(self.ones):
            is_one = (words >> (self.bits - 1 - level) & 1).astype(bool)
            zeros = self.size - ones[-1]
            start = np.where(is_one, zeros + ones[start], start - ones[start])
            stop = np.where(is_one, zeros + ones[stop], stop - ones[stop])
        return stop - start

    def search(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every occurrence as (pattern, place)."""
        live = np.arange(len(patterns))
        low, high = np.zeros(len(patterns), np.int64), np.full(len(patterns), self.size)
        for k in range(patterns.shape[1] - 1, -1, -1):
            word = patterns[live, k]
            known = word < len(self.first) - 1
            live, word, low, high = live[known], word[known], low[known], high[known]
            low = self.first[word] + self.rank(word, low)
            high = self.first[word] + self.rank(word, high)
            found = low < high
            live, low, high = live[found], low[found], high[found]
        counts = high - low
        rows = np.repeat(low - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        return np.repeat(live, counts), self.locate(rows)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        places, pending = np.zeros(len(rows), np.int64), np.arange(len(rows))
        steps = 0
        while len(pending):
            at = self.kept_rows[rows]
            known = self.kept_rows[rows + 1] > at
            places[pending[known]] = self.kept[at[known]] + steps
            pending, rows = pending[~known], rows[~known]
            words = self.before[rows]
            rows = self.first[words] + self.rank(words, rows)
            steps += 1
        return places


def _runs(numbers: np.ndarray, rows: np.ndarray, shortest: int) -> np.ndarray:
    """Places of the words in runs of known words long enough for a passage."""
    known = numbers > 0
    new = np.append(True, (known[1:] != known[:-1]) | (rows[1:] != rows[:-1]))
    sizes = np.diff(np.append(np.flatnonzero(new), len(numbers)))
    return np.flatnonzero(known & np.repeat(sizes >= shortest, sizes))


def _index_hits(passages: Passages, held: list[tuple[np.ndarray, ...]]
                ) -> tuple[list[tuple], list[tuple]]:
    """Spans (row, first_word, end_word, start, stop) and (row, item) of an index."""
    words, rows, places, starts, ends = (np.concatenate(c) for c in zip(*held, strict=True))
    # A 0 after each run: where the next word isn't the next in the document.
    ends_run = np.append((rows[1:] != rows[:-1]) | (places[1:] != places[:-1] + 1), True)
    at = np.arange(len(words)) + np.cumsum(ends_run) - ends_run
    text = np.zeros(len(words) + int(ends_run.sum()), np.int64)
    text[at] = words
    origin = np.zeros(len(text), np.int64)
    origin[at] = np.arange(len(words))
    index = FMIndex(text)
    depth, pairs = np.zeros(len(text) + 1, np.int64), set()
    for size, (patterns, owners) in passages.by_length.items():
        found, where = index.search(patterns)
        np.add.at(depth, where, 1)
        np.add.at(depth, where + size, -1)
        for pattern, row in set(zip(found.tolist(), rows[origin[where]].tolist(), strict=True)):
            pairs.update((row, item) for item in owners[pattern])
    hit = np.append(np.cumsum(depth[:-1]) > 0, False)
    first = origin[np.flatnonzero(hit & ~np.append(False, hit[:-1]))]
    last = origin[np.flatnonzero(hit[:-1] & ~hit[1:])]
    spans = zip(rows[first].tolist(), places[first].tolist(), (places[last] + 1).tolist(),
                starts[first].tolist(), ends[last].tolist(), strict=True)
    return list(spans), list(pairs)


def _search(passages: Passages) -> Callable:
    def hits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words = np.zeros(len(batch), np.int64)
            spans, items = defaultdict(list), defaultdict(list)
            held, size = [], 0

            def flush() -> None:
                found, pairs = _index_hits(passages, held)
                for row, *span in found:
                    spans[row].append(dict(zip(("first_word", "end_word", "start", "stop"), span, strict=True)))
                for row, item in pairs:
                    items[row].append(item)
                held.clear()

            for first, data, bounds in text_slices(batch.column(1)):
                hashes, starts, ends, rows = word_hashes(data, bounds)
                n_words[first:first + len(bounds) - 1] = counts = np.bincount(rows, minlength=len(bounds) - 1)
                if not passages.shortest or not len(hashes):
                    continue
                numbers = passages.numbers(hashes)
                keep = _runs(numbers, rows, passages.shortest)
                before = np.append(0, np.cumsum(counts))[rows[keep]]
                offset = bounds[rows[keep]]
                if len(keep):
                    held.append((numbers[keep], first + rows[keep], keep - before,
                                 starts[keep] - offset, ends[keep] - offset))
                    size += len(keep)
                if size >= INDEX_WORDS:
                    flush()
                    size = 0
            if held:
                flush()
            every = range(len(batch))
            yield pa.RecordBatch.from_pylist([
                {"doc_id": None, "n_words": int(n_words[i]), "items": items.get(i, []), "spans": spans.get(i, [])}
                for i in every], schema=_hit_schema()).set_column(0, "doc_id", batch.column(0))
    return hits


def _hit_schema() -> pa.Schema:
    span = pa.struct([(c, pa.int32()) for c in ("first_word", "end_word", "start", "stop")])
    return pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()),
                      ("items", pa.list_(pa.string())), ("spans", pa.list_(span))])


def benchmark_hits(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Per document: ``n_words``, ``n_hit`` (words in passages), the ``items``
    found and the merged ``spans``, each in words and in bytes of the text."""
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    items = benchmark.where(F.col("text").isNotNull()).select(
        F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), "text").distinct()
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = total // BLOCK_BYTES + 1
    hits = None
    for block in range(blocks):
        mine = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        passages = Passages([(r["item_id"], r["text"]) for r in mine.toLocalIterator()], window)
        found = documents.mapInArrow(_search(passages), _HITS)
        if blocks > 1:
            # Written at once, so that no two blocks are held together.
            found = stored(found if block == 0 else found.where(F.size("spans") > 0), "hits")
        hits = found if hits is None else hits.unionByName(found)
    if blocks > 1:
        hits = hits.groupBy("doc_id").agg(
            F.max("n_words").alias("n_words"),
            F.array_distinct(F.flatten(F.collect_list("items"))).alias("items"),
            F.flatten(F.collect_list("spans")).alias("spans"))
        hits = hits.withColumn("spans", merged_spans("spans", _SPANS))
    return hits.select(
        "doc_id", "n_words", F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end_word"] - s["first_word"])
        .alias("n_hit"), F.sort_array("items").alias("items"), "spans")


def decontaminated(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """``documents`` with benchmark passages taken out of ``text``."""
    hits = benchmark_hits(documents, benchmark, window).where(F.size("spans") > 0).select("doc_id", "spans")
    text = F.when(hits["spans"].isNull(), documents["text"]).otherwise(without_spans(documents["text"], hits["spans"]))
    return documents.join(hits, documents["doc_id"] == hits["doc_id"], "left").select(
        *[text.alias(c) if c == "text" else documents[c] for c in documents.columns])
