"""Substring deduplication by content-defined chunks.

A gear hash rolls over each text's bytes; where it falls below a threshold at
the end of a word, a chunk ends. The hash sees only the last 16 bytes, so the
cuts inside a passage are the same wherever it stands, and text inserted
before it moves none of them. From each chunk on, as many neighbours as make
a passage and not a phrase are matched by one digest of theirs across
documents: what an earlier document holds in the same order is taken out. The
document with the smallest id keeps its copy.

Only digests are shuffled, aggregated before the shuffle; a passage that a
third of all documents share is one row per task. Null and empty texts, and
those shorter than a passage, come back as they were. Text repeated within
one document alone stays.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rungs.llm.spans import merged_spans, without_spans
from rungs.llm.texts import NOT_SPACE, sequence_hashes, span_hashes, text_slices, word_spans

#: One word end in this many ends a chunk.
WORDS_PER_CHUNK = 5

#: Words in neighbouring chunks that make them a passage. The chunks at
#: the ends of a repeated passage hold other text too, so a passage of 50
#: words shows as a run of about 40.
MIN_WORDS = 20

_GEAR = np.random.default_rng(11).integers(0, 1 << 16, 256, dtype=np.uint16)
_WINDOW = 16
_SPAN = "first_word int, end_word int, start int, stop int"


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """At each byte the 16-bit gear hash of the 16 bytes up to it.

    The recurrence ``h = 2 * h + gear[byte]`` forgets a byte after 16 steps,
    so four doublings of the window give what rolling byte by byte would.
    """
    h = _GEAR[data]
    for shift in (1, 2, 4, 8):
        later = h[shift:] + (h[:-shift] << np.uint16(shift))
        h = np.concatenate([h[:shift], later])
    return h


def chunks(data: np.ndarray, bounds: np.ndarray
           ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start, end, row and words of every chunk; a row's chunks cover its text
    from the first word to the end of the last one."""
    starts, ends, rows = word_spans(data, bounds, NOT_SPACE)
    if not len(starts):
        return starts, ends, rows, rows
    # Any 16 mixed bits will do; multiplying lets the high ones depend on all.
    hashes = gear_hashes(data)[ends - 1] * np.uint16(0x9E37)
    seen_whole = ends - bounds[rows] >= _WINDOW
    cut = (hashes < (1 << 16) // WORDS_PER_CHUNK) & seen_whole
    cut[np.append(rows[1:] != rows[:-1], True)] = True
    last = np.flatnonzero(cut)
    first = np.append(0, last[:-1] + 1)
    return starts[first], ends[last], rows[first], last - first + 1


def _passages(min_words: int) -> Callable:
    def passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for first_row, data, bounds in text_slices(batch.column(1)):
                starts, ends, rows, words = chunks(data, bounds)
                before = np.append(0, np.cumsum(words))
                # The chunk after the last one needed; a passage ends within its text.
                after = np.searchsorted(before, before[:-1] + min_words)
                first = np.flatnonzero(after <= np.searchsorted(rows, rows, "right"))
                after, row = after[first], rows[first]
                digests = sequence_hashes(span_hashes(data, starts, ends), first, after).view(np.int64)
                opening = before[np.searchsorted(rows, row)]
                columns = [before[first] - opening, before[after] - opening,
                           starts[first] - bounds[row], ends[after - 1] - bounds[row]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[first_row + row]), pa.array(digests), *(pa.array(c.astype(np.int32)) for c in columns)],
                    ["doc_id", "digest", "first_word", "end_word", "start", "stop"])
    return passages


def repeated_spans(documents: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """(doc_id, spans, n_repeated_words): byte spans that repeat earlier documents.

    One row for each document that has any; spans are in order.
    """
    found = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text") \
        .where(F.col("doc_id").isNotNull()).mapInArrow(_passages(min_words), f"doc_id long, digest long, {_SPAN}")
    shared = found.groupBy("digest").agg(
        F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc")) \
        .where(F.col("first_doc") < F.col("last_doc")).drop("last_doc")
    repeats = found.join(shared, "digest").where(F.col("doc_id") > F.col("first_doc"))
    # A document's own passages are bounded by its length.
    lists = repeats.groupBy("doc_id").agg(
        F.collect_list(F.struct("first_word", "end_word", "start", "stop")).alias("passages"))
    return lists.select("doc_id", merged_spans("passages", f"array<struct<{_SPAN}>>").alias("spans")).select(
        "doc_id", F.transform("spans", lambda s: F.struct(s["start"], s["stop"])).alias("spans"),
        F.aggregate("spans", F.lit(0), lambda n, s: n + s["end_word"] - s["first_word"]).alias("n_repeated_words"))


def deduplicated(documents: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``documents`` with repeated passages taken out of ``text``, and
    ``n_repeated_words``: how many words went (0 for untouched texts)."""
    kept = [documents[c] for c in documents.columns if c not in ("n_repeated_words", "text")]
    found = repeated_spans(documents, min_words)
    text = F.when(found["spans"].isNull(), documents["text"]).otherwise(
        without_spans(documents["text"], found["spans"]))
    return documents.join(found, documents["doc_id"] == found["doc_id"], "left").select(
        *kept, text.alias("text"), F.coalesce(found["n_repeated_words"], F.lit(0)).alias("n_repeated_words"))
