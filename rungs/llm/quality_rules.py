"""Quality rules learned from labels: an ordered list that people can read.

Statistics of whole texts -- how many words repeat, how many lines, how many
signs stand among the words -- are computed once for every document.
Sequential covering then learns, from labelled ones, conjunctions of
thresholds that pick out bad texts: a rule grows by the condition that gains
most information, is pruned on documents it wasn't grown on, and the next
rule starts from what is left. The list is a plain Spark ``CASE``
expression, so applying it needs no Python.

Null and empty texts have no words and all counts 0; ratios of nothing are 0.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rungs.llm.texts import NOT_SPACE, mix, span_hashes, text_slices, word_spans

#: Labelled documents that rules are learned from, at most.
MAX_LABELLED = 30_000

#: Thresholds tried for each ratio; conditions in a rule; share of the documents
#: it picks out that must be bad where it was not grown; bad documents it must find.
THRESHOLDS, MAX_CONDITIONS, MIN_PRECISION, MIN_COVERED = 64, 4, 0.8, 5

WINDOW = 8

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
          "n_lines", "n_upper", "n_digits", "n_marks", "n_same_words"]

#: What rules may test: each count as a share of words or characters.
RATIOS = {
    "words": "cast(n_words as double)",
    "chars_per_word": "word_chars / greatest(n_words, 1)",
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "repeated_lines": "n_dup_lines / greatest(n_lines, 1)",
    "repeated_words": "n_repeat_words / greatest(n_words, 1)",
    "words_like_the_last": "n_same_words / greatest(n_words, 1)",
    "words_per_line": "n_words / greatest(n_lines, 1)",
    "capitals": "n_upper / greatest(word_chars, 1)",
    "digits": "n_digits / greatest(word_chars, 1)",
    "marks_per_word": "n_marks / greatest(n_words, 1)",
}


def _marked(*ranges: tuple[int, int]) -> np.ndarray:
    table = np.zeros(256, bool)
    for first, last in ranges:
        table[first:last + 1] = True
    return table


_SYMBOLS = np.zeros(256, bool)
_SYMBOLS[[ord(c) for c in "#*$%&|<>"]] = True
_NOT_NEWLINE = ~_marked((0x0A, 0x0A))
_UPPER, _DIGITS = _marked((0x41, 0x5A)), _marked((0x30, 0x39))
_MARKS = _marked((0x21, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7E))


def _again(keys: np.ndarray, first_too: bool) -> np.ndarray:
    """Whether each key occurs earlier -- or, with ``first_too``, anywhere -- else."""
    order = np.argsort(keys, kind="stable")
    same = keys[order[1:]] == keys[order[:-1]]
    found = np.zeros(len(keys), bool)
    found[order[1:][same]] = True
    if first_too:
        found[order[:-1][same]] = True
    return found


def _in_row(hashes: np.ndarray, rows: np.ndarray) -> np.ndarray:
    return mix(hashes + rows.astype(np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F))


def statistics_of(data: np.ndarray, bounds: np.ndarray) -> list[np.ndarray]:
    """The columns of ``COUNTS`` for consecutive texts in one buffer."""
    n = len(bounds) - 1
    starts, ends, rows = word_spans(data, bounds, NOT_SPACE)
    hashes = span_hashes(data, starts, ends)
    per_row = lambda marks: np.diff(np.append(0, np.cumsum(marks))[bounds])
    words = np.bincount(rows, minlength=n)
    repeated = np.zeros(len(rows) + 1, np.int64)
    if len(rows) >= WINDOW:
        count = len(rows) - WINDOW + 1
        windows = np.zeros(count, np.uint64)
        for k in range(WINDOW):
            windows = windows * np.uint64(0x9E3779B97F4A7C15) + hashes[k:k + count]
        whole = np.flatnonzero(rows[:count] == rows[WINDOW - 1:])
        twice = whole[_again(_in_row(windows[whole], rows[whole]), first_too=True)]
        repeated[twice] += 1
        repeated[twice + WINDOW] -= 1
    line_starts, line_ends, line_rows = word_spans(data, bounds, _NOT_NEWLINE)
    written = np.append(0, np.cumsum(NOT_SPACE[data]))
    filled = written[line_ends] > written[line_starts]
    line_starts, line_ends, line_rows = line_starts[filled], line_ends[filled], line_rows[filled]
    lines = _in_row(span_hashes(data, line_starts, line_ends), line_rows)
    same = np.append(False, (hashes[1:] == hashes[:-1]) & (rows[1:] == rows[:-1]))[:len(rows)]
    return [
        words, per_row(NOT_SPACE[data] & ((data & 0xC0) != 0x80)), per_row(_SYMBOLS[data]),
        np.bincount(line_rows[_again(lines, first_too=False)], minlength=n),
        np.bincount(rows[np.cumsum(repeated[:-1]) > 0], minlength=n),
        np.bincount(line_rows, minlength=n), per_row(_UPPER[data]), per_row(_DIGITS[data]),
        per_row(_MARKS[data]), np.bincount(rows[same], minlength=n)]


def _statistics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, data, bounds in text_slices(batch.column(1)):
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(first, len(bounds) - 1),
                 *(pa.array(c.astype(np.int64)) for c in statistics_of(data, bounds))],
                ["doc_id", *COUNTS])


def text_statistics(documents: DataFrame) -> DataFrame:
    """``doc_id`` and the counts of its whole text."""
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _statistics, ", ".join(["doc_id long", *(f"{c} long" for c in COUNTS)]))


@dataclass(frozen=True)
class Condition:
    ratio: str
    above: bool
    threshold: float

    def holds(self, ratios: dict[str, np.ndarray]) -> np.ndarray:
        return (ratios[self.ratio] > self.threshold) == self.above

    def __str__(self) -> str:
        return f"{RATIOS[self.ratio]} {'>' if self.above else '<='} {self.threshold!r}D"


def _holds(rule: list[Condition], ratios: dict[str, np.ndarray]) -> np.ndarray:
    return np.logical_and.reduce([c.holds(ratios) for c in rule])


def _grow(ratios: dict[str, np.ndarray], bad: np.ndarray) -> list[Condition]:
    """Add the condition with the highest information gain until none adds any."""
    rule, inside = [], np.ones(len(bad), bool)
    while len(rule) < MAX_CONDITIONS and bad[inside].any() and not bad[inside].all():
        base, best = np.log2(bad[inside].mean()), (1e-9, None)
        for name, values in ratios.items():
            mine = values[inside]
            cuts = np.unique(np.quantile(mine, np.linspace(0, 1, THRESHOLDS + 1)[:-1], method="lower"))
            order = np.argsort(mine)
            hits = np.append(0, np.cumsum(bad[inside][order]))
            upto = np.searchsorted(mine[order], cuts, "right")
            for above in (True, False):
                n = len(mine) - upto if above else upto
                found = hits[-1] - hits[upto] if above else hits[upto]
                gain = found * (np.log2(np.maximum(found, 1e-9) / np.maximum(n, 1)) - base)
                k = int(np.argmax(gain))
                if gain[k] > best[0]:
                    best = gain[k], Condition(name, above, float(cuts[k]))
        if best[1] is None:
            break
        rule.append(best[1])
        inside &= best[1].holds(ratios)
    return rule


def learn_rules(ratios: dict[str, np.ndarray], bad: np.ndarray) -> list[list[Condition]]:
    """Rules that pick out bad texts, in the order in which they were learned.

    Every third document only prunes: the end of a rule goes while that makes
    it more precise there.
    """
    rules, left = [], np.ones(len(bad), bool)
    prunes = np.arange(len(bad)) % 3 == 2
    while True:
        of = lambda part: ({k: v[left & part] for k, v in ratios.items()}, bad[left & part])
        (grown, grown_bad), (held, held_bad) = of(~prunes), of(prunes)
        rule = _grow(grown, grown_bad)
        # One more of each kind, so that a rule that holds for nothing isn't perfect.
        worth = lambda r: (held_bad[_holds(r, held)].sum() + 1) / (_holds(r, held).sum() + 2)
        while len(rule) > 1 and worth(rule[:-1]) >= worth(rule):
            rule = rule[:-1]
        if not rule or worth(rule) < MIN_PRECISION:
            return rules
        picked = _holds(rule, ratios) & left
        if bad[picked].sum() < MIN_COVERED:
            return rules
        rules.append(rule)
        left &= ~picked


def fit_rules(statistics: DataFrame, labels: DataFrame) -> list[list[Condition]]:
    """Learn from a bounded sample of ``labels`` (``doc_id``, ``quality`` 0 or 1)."""
    sample = statistics.join(labels.where("quality is not null").select("doc_id", "quality"), "doc_id") \
        .orderBy(F.xxhash64("doc_id"), "doc_id", "quality", *COUNTS).limit(MAX_LABELLED) \
        .select("quality", *[F.expr(e).cast("double").alias(k) for k, e in RATIOS.items()]).toArrow()
    bad = sample["quality"].to_numpy() == 0
    return learn_rules({k: sample[k].to_numpy() for k in RATIOS}, bad)


def as_expression(rules: list[list[Condition]]) -> Column:
    """True for texts that no rule picks out."""
    verdict = "true" if not rules else "case " + " ".join(
        f"when {' and '.join(map(str, rule))} then false" for rule in rules) + " else true end"
    return F.expr(verdict)
