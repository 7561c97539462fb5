"""Masked language-model scores: how well each word fits between its neighbours.

A small network sees the two words on either side of a masked one and
predicts it; a document's score is the sum of the log probabilities of all
its words, each predicted from both sides. Text that reads like the corpus
scores high, word salad and boilerplate from elsewhere low.

The vocabulary comes from the counts of all words in all documents, and
every document takes part in training: in each round the tasks start from
shared weights, learn from a share of the documents with one word in seven
masked, and their weights are averaged by the words they saw. The weights
have a fixed size, and partial averages are merged on the executors, so the
work of the driver doesn't grow with the corpus.

Rare words share hashed places in the vocabulary. The network predicts the
place, and the word's share of all that its place counts, joined from the
counts of all words, makes it the probability of the word itself: a misspelling
scores lower than a known word of the same place, in a corpus of any size.

Null and empty texts have no words, a score of 0 and no mean. Repeated rows are
scored each.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rungs.llm.texts import LOWER, WORD_BYTES, span_hashes, text_slices, word_spans
from rungs.session import stored

#: Words are predicted in two steps: one of 64 classes, then one of its 64 words.
CLASSES = 64
WORDS = CLASSES * CLASSES
SHARED = 512                    # places that rare words share, a power of two
SIDES = (-2, -1, 1, 2)          # where the words that predict stand
WIDTH, HIDDEN = 16, 32
ROUNDS = 3                      # each trains on another third of the documents
MASKED = 7                      # one word in so many is masked in training
BATCH, RATE = 2048, 0.05

_SHAPES = {"near": (WORDS + 1, WIDTH), "mix": (WIDTH * len(SIDES), HIDDEN), "shift": (HIDDEN,),
           "classes": (HIDDEN, CLASSES), "class_bias": (CLASSES,),
           "words": (CLASSES, HIDDEN, CLASSES), "word_bias": (CLASSES, CLASSES)}


def _hashed_words(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    for first, data, bounds in text_slices(column):
        starts, ends, rows = word_spans(data, bounds, WORD_BYTES)
        yield first, len(bounds) - 1, span_hashes(LOWER[data], starts, ends), rows


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, _, hashes, _ in _hashed_words(batch.column(0)):
            words, n = np.unique(hashes, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n)], ["word", "n"])


def word_counts(documents: DataFrame) -> DataFrame:
    """(word, n): the hash of every word, and how often it occurs."""
    return stored(documents.select("text").mapInArrow(_count_words, "word long, n long")
                  .groupBy("word").agg(F.sum("n").alias("n")), "word-counts")


class Vocabulary:
    """Numbers the most frequent words by frequency; the others share the rest."""

    def __init__(self, counts: DataFrame):
        own = WORDS - SHARED
        top = counts.orderBy(F.desc("n"), "word").limit(own).toArrow()
        words = top["word"].to_numpy().view(np.uint64)
        order = np.argsort(words)
        self.words, self.ids = words[order], order
        total = counts.agg(F.sum("n")).first()[0] or 0
        self.counts = np.ones(WORDS)
        self.counts[:len(words)] += top["n"].to_numpy()
        self.counts[own:] += (total - self.counts[:len(words)].sum() + len(words)) / SHARED
        #: The last word with a place of its own, if others are left.
        self.last = top.slice(own - 1).to_pylist()

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        shared = (WORDS - SHARED + hashes % np.uint64(SHARED)).astype(np.int64)
        if not len(self.words):
            return shared
        at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        return np.where(self.words[at] == hashes, self.ids[at], shared)


def log_shares(counts: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """(word, log_share): what part each rare word is of all that its place counts."""
    after = F.lit(False)
    for last in vocabulary.last:
        after = (F.col("n") < last["n"]) | ((F.col("n") == last["n"]) & (F.col("word") > last["word"]))
    rare = counts.where(after) \
        .withColumn("place", F.col("word").bitwiseAND(F.lit(SHARED - 1)))
    # One row per place, however many words there are.
    places = F.broadcast(rare.groupBy("place").agg(F.sum("n").alias("all")))
    return rare.join(places, "place").select("word", F.log(F.col("n") / F.col("all")).alias("log_share"))


class Network:
    """The window network; all weights are views into one vector."""

    def __init__(self, weights: np.ndarray):
        self.weights, at = weights, 0
        for name, shape in _SHAPES.items():
            size = math.prod(shape)
            setattr(self, name, weights[at:at + size].reshape(shape))
            at += size

    @classmethod
    def fresh(cls, counts: np.ndarray) -> Network:
        """Random but for the biases, which give every word its frequency."""
        size = sum(map(math.prod, _SHAPES.values()))
        network = cls(np.random.default_rng(1).normal(0, 0.1, size).astype(np.float32))
        by_class = counts.reshape(CLASSES, CLASSES)
        network.class_bias[:] = np.log(by_class.sum(axis=1) / counts.sum())
        network.word_bias[:] = np.log(by_class / by_class.sum(axis=1, keepdims=True))
        network.shift[:] = 0
        return network

    def hidden(self, context: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        seen = self.near[context].reshape(len(context), -1)
        return seen, np.tanh(seen @ self.mix + self.shift)

    def log_probabilities(self, context: np.ndarray, target: np.ndarray) -> np.ndarray:
        _, hidden = self.hidden(context)
        group, place = target // CLASSES, target % CLASSES
        found = _log_softmax(hidden @ self.classes + self.class_bias, group)
        for c, rows in _by_group(group):
            found[rows] += _log_softmax(hidden[rows] @ self.words[c] + self.word_bias[c], place[rows])
        return found

    def learn(self, context: np.ndarray, target: np.ndarray, squares: Network) -> None:
        """One step down the mean loss, each weight at a rate that its past slopes set."""
        n = np.float32(len(target))
        seen, hidden = self.hidden(context)
        group, place = target // CLASSES, target % CLASSES
        error = _softmax_error(hidden @ self.classes + self.class_bias, group) / n
        back = error @ self.classes.T
        slopes = {"classes": hidden.T @ error, "class_bias": error.sum(axis=0)}
        for c, rows in _by_group(group):
            error = _softmax_error(hidden[rows] @ self.words[c] + self.word_bias[c], place[rows]) / n
            back[rows] += error @ self.words[c].T
            _step(self.words[c], hidden[rows].T @ error, squares.words[c])
            _step(self.word_bias[c], error.sum(axis=0), squares.word_bias[c])
        back *= 1 - hidden * hidden
        slopes |= {"mix": seen.T @ back, "shift": back.sum(axis=0)}
        used, at = np.unique(context, return_inverse=True)
        near = np.zeros((len(used), WIDTH), np.float32)
        np.add.at(near, at.ravel(), (back @ self.mix.T).reshape(-1, WIDTH))
        squares.near[used] += near * near
        self.near[used] -= RATE * near / np.sqrt(squares.near[used])
        for name, slope in slopes.items():
            _step(getattr(self, name), slope, getattr(squares, name))


def _step(weights: np.ndarray, slope: np.ndarray, squares: np.ndarray) -> None:
    squares += slope * slope
    weights -= RATE * slope / np.sqrt(squares)


def _by_group(group: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    order = np.argsort(group.astype(np.uint8), kind="stable")
    edges = np.searchsorted(group[order], np.arange(CLASSES + 1))
    for c in np.flatnonzero(np.diff(edges)).tolist():
        yield c, order[edges[c]:edges[c + 1]]


def _log_softmax(logits: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    logits -= logits.max(axis=1, keepdims=True)
    picked = logits[np.arange(len(chosen)), chosen]
    return picked - np.log(np.exp(logits, out=logits).sum(axis=1))


def _softmax_error(logits: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    logits /= logits.sum(axis=1, keepdims=True)
    logits[np.arange(len(chosen)), chosen] -= 1
    return logits


def contexts(words: np.ndarray, rows: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The words around each place; WORDS stands for the end of the text."""
    near = np.full((len(at), len(SIDES)), WORDS)
    for k, side in enumerate(SIDES):
        there = np.clip(at + side, 0, len(words) - 1)
        same = (there == at + side) & (rows[there] == rows[at])
        near[same, k] = words[there[same]]
    return near


def _train(vocabulary: Vocabulary, weights: np.ndarray, turn: int) -> Callable:
    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network, seen = Network(weights.copy()), 0
        squares = Network(np.full(len(weights), 1e-6, np.float32))
        for batch in batches:
            for _, _, hashes, rows in _hashed_words(batch.column(0)):
                words = vocabulary.numbers(hashes)
                # Which words are masked follows from the text, so a retry learns the same.
                masked = np.flatnonzero((hashes >> np.uint64(40)) % np.uint64(MASKED)
                                        == (np.arange(len(words)) + turn).astype(np.uint64) % np.uint64(MASKED))
                near = contexts(words, rows, masked)
                for i in range(0, len(masked), BATCH):
                    network.learn(near[i:i + BATCH], words[masked[i:i + BATCH]], squares)
                seen += len(masked)
        if seen:
            yield _weighted(network.weights.astype(np.float64) * seen, seen)
    return train


def _weighted(total: np.ndarray, seen: int) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array([total.astype(np.float32).tobytes()], pa.binary()), pa.array([seen], pa.int64())], ["total", "seen"])


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total, seen = 0.0, 0
    for batch in batches:
        for one, n in zip(batch.column(0), batch.column(1).to_pylist(), strict=True):
            total, seen = total + np.frombuffer(one.as_py(), np.float32).astype(np.float64), seen + n
    if seen:
        yield _weighted(total, seen)


def train(documents: DataFrame, vocabulary: Vocabulary) -> np.ndarray:
    """Weights after every document has been learned from once."""
    schema = "total binary, seen long"
    weights = Network.fresh(vocabulary.counts).weights
    for turn in range(ROUNDS):
        share = documents.where(F.pmod(F.xxhash64("doc_id"), F.lit(ROUNDS)) == turn).select("text")
        learned = stored(share.mapInArrow(_train(vocabulary, weights, turn), schema), "weights")
        # Add up in two steps, so that the driver gets few of many vectors.
        groups = math.isqrt(learned.count()) + 1
        sums = learned.repartition(groups).mapInArrow(_add_up, schema).toLocalIterator()
        total, seen = np.zeros(len(weights)), 0
        for row in sums:
            total += np.frombuffer(row["total"], np.float32)
            seen += row["seen"]
        if seen:
            weights = (total / seen).astype(np.float32)
    return weights


def _score(vocabulary: Vocabulary, weights: np.ndarray) -> Callable:
    """Each row's sums, and how often it has each rare word.

    The row with the sums names no word that counts: it has it 0 times.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network = Network(weights.copy())
        for batch in batches:
            for first, n, hashes, rows in _hashed_words(batch.column(2)):
                words, total = vocabulary.numbers(hashes), np.zeros(n)
                for i in range(0, len(words), BATCH * 4):
                    at = np.arange(i, min(i + BATCH * 4, len(words)))
                    found = network.log_probabilities(contexts(words, rows, at), words[at])
                    total += np.bincount(rows[at], found, minlength=n)
                keys = batch.column(0).slice(first, n)
                yield _counted(keys, keys, 0, batch.column(1).slice(first, n), np.bincount(rows, minlength=n), total)
                shared = np.flatnonzero(words >= WORDS - SHARED)
                yield _counted(keys.take(pa.array(rows[shared])), pa.array(hashes[shared].view(np.int64)), 1)
    return score


def _counted(row: pa.Array, word: pa.Array, times: int, doc_id: pa.Array | None = None,
             n_words: np.ndarray | None = None, total: np.ndarray | None = None) -> pa.RecordBatch:
    none = lambda kind: pa.nulls(len(row), kind)
    return pa.RecordBatch.from_arrays(
        [row, word, pa.array(np.full(len(row), times)), none(pa.int64()) if doc_id is None else doc_id,
         none(pa.int64()) if n_words is None else pa.array(n_words),
         none(pa.float64()) if total is None else pa.array(total)],
        ["row", "word", "times", "doc_id", "n_words", "total"])


def scores(documents: DataFrame, counts: DataFrame, vocabulary: Vocabulary, weights: np.ndarray) -> DataFrame:
    """``masked_scores`` under given weights; ``counts`` has every word of ``documents``."""
    rows = documents.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    found = rows.mapInArrow(_score(vocabulary, weights),
                            "row long, word long, times long, doc_id long, n_words long, total double")
    share = F.when(F.col("times") > 0, F.col("log_share")).otherwise(0.0)
    scored = found.join(log_shares(counts, vocabulary), "word", "left").groupBy("row").agg(
        F.max("doc_id").alias("doc_id"), F.max("n_words").alias("n_words"),
        (F.sum("total") + F.sum(share)).alias("log_likelihood"))
    return scored.select("doc_id", "n_words", "log_likelihood",
                         F.when(F.col("n_words") > 0, F.col("log_likelihood") / F.col("n_words"))
                         .alias("mean_log_likelihood"))


def masked_scores(documents: DataFrame) -> DataFrame:
    """Per document: ``n_words``, ``log_likelihood`` and its mean per word."""
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    counts = word_counts(documents)
    vocabulary = Vocabulary(counts)
    return scores(documents, counts, vocabulary, train(documents, vocabulary))
