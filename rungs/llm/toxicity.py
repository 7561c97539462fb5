"""Toxicity scores that see through disguised words.

Insults are written as ``1d10t``, ``s t u p i d`` or ``looooser`` to slip past
word lists. Each such stretch is a noisy copy of ordinary text: a lattice
holds, for every character, the letters it may stand for, and a Viterbi
search takes the path that is most likely under a character trigram model of
the whole corpus together with the cost of each disguise. Text without a
disguise has one path only and stays as it is. The restored words then feed a
logistic regression.

The trigram model counts every text. The regression is fitted on at most
``MAX_LABELLED`` labelled documents, chosen by a hash of their id, and sees
the words alone. Null and empty texts get the score of a text without any
telling word. Without labels of both kinds every score is the share of toxic
ones, or 0 if there are none.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from rungs.llm.texts import LOWER, NOT_SPACE, WORD_BYTES, span_hashes, text_slices, word_spans
from rungs.session import stored

#: Labelled documents that the regression is fitted on, at most.
MAX_LABELLED = 15_000

#: Words that the regression weighs, and documents a word must occur in.
MAX_WORDS = 1_000
MIN_DOCUMENTS = 5

#: Letters that digits and signs are written for.
DISGUISES = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g",
             "@": "a", "$": "s", "!": "i", "|": "il", "+": "t"}
SEPARATORS = " .-_*"

#: Costs in nats: a sign for a letter, a repeated letter, a separator in a word.
SWAPPED, REPEATED, SEPARATED = 2.0, 3.0, 1.5

#: Single letters in a row that may be one word written apart.
SPACED_LETTERS = 4

# Classes of characters in the trigram model: 0 no letter, 1 to 26 a to z, 27 others.
_CLASSES = 28
_CLASS = np.zeros(256, np.int32)
_CLASS[0x61:0x7B] = np.arange(1, 27)
_CLASS[0xC0:] = 27
_LETTER = _CLASS > 0
_LETTER[0x80:] = True
_SIGN, _BETWEEN = np.zeros(256, bool), np.zeros(256, bool)
_SIGN[[ord(c) for c in DISGUISES]] = True
_LAST_SIGN = _SIGN.copy()
_LAST_SIGN[ord("!")] = False  # after a word it ends the sentence
_BETWEEN[[ord(c) for c in SEPARATORS[1:]]] = True


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(_CLASSES ** 3, np.int64)
    for batch in batches:
        for _, data, bounds in text_slices(batch.column(0)):
            whole = (data & 0xC0) != 0x80
            codes = _CLASS[LOWER[data[whole]]]
            trigrams = (codes[:-2] * _CLASSES + codes[1:-1]) * _CLASSES + codes[2:]
            counts += np.bincount(trigrams, minlength=len(counts))
            # Take back those that reach from one text into the next.
            ends = np.append(0, np.cumsum(whole))[np.unique(bounds[1:-1])]
            across = np.unique(np.concatenate([ends - 2, ends - 1]))
            across = across[(across >= 0) & (across < len(trigrams))]
            counts -= np.bincount(trigrams[across], minlength=len(counts))
    seen = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[seen])], ["trigram", "n"])


def character_model(documents: DataFrame) -> np.ndarray:
    """log P(c | a, b) of character classes, from all texts; 21,952 numbers."""
    counted = documents.select("text").mapInArrow(_count_trigrams, "trigram long, n long") \
        .groupBy("trigram").agg(F.sum("n").alias("n")).toArrow()
    counts = np.full(_CLASSES ** 3, 0.1)
    counts[counted["trigram"].to_numpy()] += counted["n"].to_numpy()
    counts = counts.reshape(_CLASSES, _CLASSES, _CLASSES)
    return np.log(counts / counts.sum(axis=2, keepdims=True))


def _class_of(character: str) -> int:
    if "a" <= character <= "z":
        return ord(character) - 96
    return 27 if character > "\x7f" and character.isalpha() else 0


class Restorer:
    """Viterbi decoding of disguised words; remembers what it has decoded."""

    def __init__(self, model: np.ndarray, most: int = 200_000):
        self.model, self.most, self.known = model.tolist(), most, {}

    def __call__(self, written: str) -> str:
        if written not in self.known:
            if len(self.known) >= self.most:
                self.known.clear()
            self.known[written] = self._decode(written)
        return self.known[written]

    def _readings(self, character: str, before: str) -> list[tuple[str, float]]:
        readings = [(character, 0.0)]
        if character in SEPARATORS:
            readings.append(("", SEPARATED))
        readings += [(letter, SWAPPED) for letter in DISGUISES.get(character, "")]
        if character == before and character not in SEPARATORS:
            readings.append(("", REPEATED))
        return readings

    def _decode(self, written: str) -> str:
        paths, before = {(0, 0): (0.0, None)}, ""
        for character in written:
            longer: dict[tuple[int, int], tuple[float, tuple | None]] = {}
            for letter, cost in self._readings(character, before):
                kind = _class_of(letter) if letter else -1
                for (a, b), (score, text) in paths.items():
                    score -= cost
                    state = (a, b)
                    if letter:
                        score += self.model[a][b][kind]
                        state, text = (b, kind), (text, letter)
                    if state not in longer or longer[state][0] < score:
                        longer[state] = score, text
            paths, before = longer, character
        _, text = max(((score + self.model[a][b][0], text) for (a, b), (score, text) in paths.items()),
                      key=lambda path: path[0])
        letters = []
        while text:
            text, letter = text
            letters.append(letter)
        return "".join(reversed(letters))


def disguised_spans(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and row of each stretch of lower-case text that may be disguised."""
    starts, ends, rows = word_spans(data, bounds, NOT_SPACE)
    letter = _LETTER[data]
    before, after = np.zeros(len(data), bool), np.zeros(len(data), bool)
    before[1:], after[:-1] = letter[:-1], letter[1:]
    edges = bounds[(bounds > 0) & (bounds < len(data))]  # texts are no neighbours
    before[edges] = after[edges - 1] = False
    same = letter & before & after & (data < 0x80)
    same[1:-1] &= (data[:-2] == data[1:-1]) & (data[1:-1] == data[2:])
    odd = same | (_SIGN[data] & after) | (_LAST_SIGN[data] & before) | (_BETWEEN[data] & before & after)
    odd = np.append(0, np.cumsum(odd))
    is_odd = odd[ends] > odd[starts]
    # Runs of words of one letter each, in one text.
    single = (ends - starts == 1) & (letter | _SIGN[data])[starts]
    new = np.append(True, (single[1:] != single[:-1]) | (rows[1:] != rows[:-1]))[:len(single)]
    firsts = np.flatnonzero(new)
    sizes = np.diff(np.append(firsts, len(single)))
    apart = (sizes >= SPACED_LETTERS) & single[firsts] if len(firsts) else np.zeros(0, bool)
    is_odd &= ~np.repeat(apart, sizes)
    lasts = firsts + sizes - 1
    all_starts = np.concatenate([starts[is_odd], starts[firsts[apart]]])
    order = np.argsort(all_starts, kind="stable")
    return (all_starts[order], np.concatenate([ends[is_odd], ends[lasts[apart]]])[order],
            np.concatenate([rows[is_odd], rows[firsts[apart]]])[order])


def restored_words(data: np.ndarray, bounds: np.ndarray, restore: Restorer
                   ) -> tuple[np.ndarray, np.ndarray]:
    """Hash and row of every word after disguised stretches are restored."""
    data = LOWER[data]
    starts, ends, rows = word_spans(data, bounds, WORD_BYTES)
    hashes = span_hashes(data, starts, ends)
    odd_starts, odd_ends, odd_rows = disguised_spans(data, bounds)
    if not len(odd_starts):
        return hashes, rows
    inside = np.searchsorted(odd_starts, starts, "right") - 1
    plain = (inside < 0) | (starts >= odd_ends[inside])
    whole = data.tobytes()
    decoded = [restore(whole[a:b].decode("utf-8", "replace").rstrip(".,;:!?*-_")).encode()
               for a, b in zip(odd_starts.tolist(), odd_ends.tolist(), strict=True)]
    own = np.frombuffer(b"".join(decoded), np.uint8)
    own_bounds = np.append(0, np.cumsum([len(d) for d in decoded]))
    own_starts, own_ends, own_rows = word_spans(own, own_bounds, WORD_BYTES)
    return (np.concatenate([hashes[plain], span_hashes(own, own_starts, own_ends)]),
            np.concatenate([rows[plain], odd_rows[own_rows]]))


def restored_text(text: str, restore: Restorer) -> str:
    """The text in lower case with every disguised stretch restored."""
    data = LOWER[np.frombuffer(text.encode(), np.uint8)]
    whole, parts, end = data.tobytes(), [], 0
    for a, b, _ in zip(*disguised_spans(data, np.array([0, len(data)])), strict=True):
        parts += [whole[end:a], restore(whole[a:b].decode()).encode()]
        end = b
    return b"".join([*parts, whole[end:]]).decode()


def _word_lists(model: np.ndarray) -> Callable:
    def lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        restore = Restorer(model)
        for batch in batches:
            for first, data, bounds in text_slices(batch.column(1)):
                hashes, rows = restored_words(data, bounds, restore)
                order = np.lexsort((hashes, rows))
                hashes, rows = hashes[order], rows[order]
                new = np.append(True, (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1]))[:len(rows)]
                hashes, rows = hashes[new], rows[new]
                edges = np.searchsorted(rows, np.arange(len(bounds))).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(bounds) - 1),
                     pa.ListArray.from_arrays(pa.array(edges), pa.array(hashes.view(np.int64)))],
                    ["toxic", "words"])
    return lists


class Regression:
    """Logistic regression on whether a text holds each of a few telling words.

    ``words`` are the telling words of all texts, ``rows`` the texts they are in.
    """

    def __init__(self, words: np.ndarray, rows: np.ndarray, toxic: np.ndarray):
        share = toxic.mean() if len(toxic) else 0.0
        self.words, self.weights = np.zeros(0, np.uint64), np.zeros(0)
        self.bias = math.log(max(share, 1e-9) / max(1 - share, 1e-9))
        if not 0 < share < 1:
            return
        known, at = np.unique(words, return_inverse=True)
        has = np.zeros((len(toxic), len(known) + 1), np.float32)
        has[rows, at] = 1
        has[:, -1] = 1
        weights = np.zeros(has.shape[1])
        weights[-1] = self.bias
        ridge = np.full(len(weights), 0.1)
        ridge[-1] = 1e-6
        for _ in range(12):  # Newton steps; the loss is convex and settles within ten
            p = 1 / (1 + np.exp(-np.clip(has @ weights, -30, 30)))
            slope = has.T @ (p - toxic) + ridge * weights
            scaled = has * np.sqrt(p * (1 - p)).astype(np.float32)[:, None]
            weights -= np.linalg.solve((scaled.T @ scaled).astype(float) + np.diag(ridge), slope)
        self.words, self.weights, self.bias = known, weights[:-1], weights[-1]

    def scores(self, words: np.ndarray, rows: np.ndarray, n: int) -> np.ndarray:
        total = np.full(n, self.bias)
        if len(self.words):
            at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
            hit = self.words[at] == words
            pairs = np.unique(rows[hit] * len(self.words) + at[hit])
            np.add.at(total, pairs // len(self.words), self.weights[pairs % len(self.words)])
        return 1 / (1 + np.exp(-np.clip(total, -500, 500)))


def telling_words(lists: DataFrame) -> list[int]:
    """The words whose texts are toxic most unlike the average text."""
    share = lists.agg(F.avg("toxic")).first()[0] or 0.0
    surprise = F.abs(F.col("n_toxic") - F.col("n") * share) / F.sqrt(F.col("n") * (share * (1 - share)) + 1)
    counts = lists.select("toxic", F.explode("words").alias("word")).groupBy("word").agg(
        F.count(F.lit(1)).alias("n"), F.sum("toxic").alias("n_toxic"))
    best = counts.where(F.col("n") >= MIN_DOCUMENTS).select("word", surprise.alias("surprise")) \
        .where("surprise > 0").orderBy(F.desc("surprise"), "word").limit(MAX_WORDS)
    return [r["word"] for r in best.collect()]


def fit(documents: DataFrame, labels: DataFrame, model: np.ndarray) -> Regression:
    """Fit on a bounded sample of ``labels`` (``doc_id``, ``toxic``)."""
    sample = labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull()) \
        .select("doc_id", F.col("toxic").cast("int").alias("toxic")) \
        .orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(MAX_LABELLED)
    lists = stored(documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
                   .select("toxic", "text").mapInArrow(_word_lists(model), "toxic int, words array<long>"), "words")
    telling = F.lit(telling_words(lists)).cast("array<long>")
    lists = lists.select("toxic", F.array_intersect("words", telling).alias("words")).toArrow()
    words = lists["words"].combine_chunks() if len(lists) else pa.array([], pa.list_(pa.int64()))
    sizes = np.diff(words.offsets.to_numpy()) if len(words) else np.zeros(0, int)
    return Regression(words.flatten().to_numpy().view(np.uint64), np.repeat(np.arange(len(sizes)), sizes),
                      lists["toxic"].to_numpy().astype(float))


def _score_batches(model: np.ndarray, regression: Regression) -> Callable:
    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        restore = Restorer(model)
        for batch in batches:
            found = np.zeros(len(batch))
            for first, data, bounds in text_slices(batch.column("text")):
                n = len(bounds) - 1
                found[first:first + n] = regression.scores(*restored_words(data, bounds, restore), n)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found)], [*batch.schema.names, "score"])
    return scores


def with_toxicity(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``documents`` with ``score``: how likely a reader would call it toxic.

    An earlier column of that name is replaced. No text is shuffled.
    """
    documents = documents.drop("score")
    model = character_model(documents)
    regression = fit(documents, labels, model)
    schema = StructType([*documents.schema.fields, StructField("score", DoubleType())])
    return documents.mapInArrow(_score_batches(model, regression), schema)
