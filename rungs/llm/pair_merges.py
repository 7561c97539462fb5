"""Byte-pair encoding of lower-case words by an index of pair occurrences.

Reads a tokenizer file whose words end with a mark and whose text is first
composed, cut at white space and lower-cased. The words of many texts are
encoded together: every distinct word lies in one long row of symbols, an
index maps each mergeable pair to all its places there, and the merges that
have places are applied in ascending rank, each to all its places at once.
Only the neighbours of a merge get new entries in the index.

Decoding writes the tokens' names with a space between them. Special tokens
that a text spells out are kept whole. Null and empty texts have no tokens.
"""

from __future__ import annotations

import heapq
import json
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Regex, Tokenizer, normalizers

from rungs.llm.texts import mix, row_slices, sequence_hashes

#: Words of the tokenizer files that this module reads, as their pattern states them.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
#: What may follow an apostrophe that starts a word.
ENDINGS = ["s", "t", "m", "d", "re", "ve", "ll"]

#: Bytes of text whose words are looked up at a time, or one longer text.
SLICE_BYTES = 1 << 20
#: Bytes of text whose words are encoded together.
BLOCK_BYTES = 8 << 20

SPACE, LETTER, DIGIT, OTHER, SPECIAL = range(5)
#: Code points that stand for special tokens; no valid text holds them.
FIRST_SPECIAL = 0xD800
CODE_POINTS = 0x110000

#: Letters up to here are composed already, and lower-casing needs no tables.
BEYOND_LATIN = re.compile("[^\x00-ɏ]")


def byte_characters() -> list[str]:
    """The character that stands for each byte in token names: printable ones
    for themselves, the others for the next free code points from 256 on."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = iter(range(256, 512))
    return [chr(b if b in shown else next(hidden)) for b in range(256)]


class PairMerges:
    """The tables of a tokenizer file, and encoding and decoding with them."""

    def __init__(self, path: str):
        tokenizer = Tokenizer.from_file(path)
        described = json.loads(tokenizer.to_str())
        pattern = described["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        if pattern != WORDS or described["decoder"] is not None:
            raise ValueError(f"{path} cuts words by {pattern}")
        model, end = described["model"], described["model"]["end_of_word_suffix"]
        vocabulary = model["vocab"]
        self.normalizer = tokenizer.normalizer
        self.special = {token["content"]: token["id"] for token in described["added_tokens"]}
        names = {**vocabulary, **self.special}
        self.names = sorted(names, key=names.get)
        characters = byte_characters()
        self.inner = np.array([vocabulary[c] for c in characters], np.int64)
        self.last = np.array([vocabulary[c + end] for c in characters], np.int64)
        self.pairs = np.array([[vocabulary[a], vocabulary[b]] for a, b in model["merges"]], np.int64)
        self.results = np.array([vocabulary[a + b] for a, b in model["merges"]], np.int64)
        used = np.full(len(self.names), len(self.pairs))
        np.minimum.at(used, self.pairs, np.arange(len(self.pairs))[:, None])
        if (used[self.results] <= np.arange(len(self.pairs))).any():
            raise ValueError(f"{path} merges a token before it makes it")
        keys = self.pairs[:, 0] * len(self.names) + self.pairs[:, 1]
        self.by_key = np.argsort(keys)
        self.keys = keys[self.by_key]
        self.kinds = self._kinds()

    @staticmethod
    def _kinds() -> np.ndarray:
        """Each code point's kind, as the tokenizers library classes it."""
        valid = np.append(np.arange(FIRST_SPECIAL), np.arange(0xE000, CODE_POINTS))
        text = valid.astype("<u4").tobytes().decode("utf-32-le")
        kinds = np.full(CODE_POINTS, SPECIAL, np.uint8)
        kinds[valid] = OTHER
        for kind, pattern in ((SPACE, r"\s"), (LETTER, r"\p{L}"), (DIGIT, r"\p{N}")):
            marked = normalizers.Replace(Regex(pattern), "\U0010FFFF").normalize_str(text)
            found = np.frombuffer(marked.encode("utf-32-le"), "<u4") == CODE_POINTS - 1
            kinds[valid[found][:-1]] = kind
        return kinds

    def normalized(self, text: str) -> str:
        """The text as words are looked up in it, with special tokens marked."""
        if any(name in text for name in self.special):
            marks = {name: chr(FIRST_SPECIAL + k) for k, name in enumerate(self.special)}
            parts = re.split("(" + "|".join(map(re.escape, marks)) + ")", text)
            return "\n".join(marks[part] if part in marks else self.normalized(part) for part in parts)
        return self.normalizer.normalize_str(text) if BEYOND_LATIN.search(text) else text.lower()

    def words(self, texts: list[str]) -> tuple[str, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The normalized texts in one string, its code points, and each word's start, end and text."""
        parts = [self.normalized(text) for text in texts]
        joined = "\n".join([*parts, ""])
        points = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), "<u4")
        kinds = self.kinds[points]
        starts = np.ones(len(points), bool)
        starts[1:] = (kinds[1:] != kinds[:-1]) | (kinds[1:] == DIGIT)
        # A single apostrophe takes an ending with it.
        alone = np.flatnonzero((points[:-1] == ord("'")) & starts[:-1] & (kinds[1:] == LETTER))
        for ending in ENDINGS:
            fits = alone[alone + len(ending) < len(points)]
            for k, letter in enumerate(ending, start=1):
                fits = fits[points[fits + k] == ord(letter)]
            starts[fits + 1] = False
            starts[fits + len(ending) + 1] = True
        edges = np.flatnonzero(starts)
        full = kinds[edges] != SPACE
        first, last = edges[full], np.append(edges[1:], len(points))[full]
        ends = np.cumsum([len(part) + 1 for part in parts])
        return joined, points, first, last, np.searchsorted(ends, first, "right")

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair's merge, or -1."""
        wanted = left * len(self.names) + right
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where((self.keys[at] == wanted) & (left >= 0) & (right >= 0), self.by_key[at], -1)

    def merged(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The token ids of all words in a row, and how many each word has."""
        special = {chr(FIRST_SPECIAL + k): number for k, number in enumerate(self.special.values())}
        data = [b" " if word in special else word.encode() for word in words]
        ends = np.cumsum([len(word) for word in data])
        starts = np.append(0, ends[:-1])
        row = np.frombuffer(b"".join(data), np.uint8)
        none = len(row)
        # The place after the last one is no symbol's neighbour.
        symbols = np.append(self.inner[row], -1)
        symbols[ends - 1] = self.last[row[ends - 1]]
        for k, word in enumerate(words):
            if word in special:
                symbols[starts[k]] = special[word]
        after, before = np.arange(1, none + 2), np.arange(-1, none)
        after[[*ends - 1, none]] = none
        before[starts] = none
        index: dict[int, list[np.ndarray]] = {}
        active: list[int] = []

        def enter(places: np.ndarray) -> None:
            rank = self.ranks(symbols[places], symbols[after[places]])
            places, rank = places[rank >= 0], rank[rank >= 0]
            order = np.argsort(rank, kind="stable")
            places, rank = places[order], rank[order]
            firsts = np.flatnonzero(np.append(True, rank[1:] != rank[:-1])[:len(rank)]).tolist()
            for a, b in zip(firsts, [*firsts[1:], len(rank)]):
                r = int(rank[a])
                if r not in index:
                    index[r] = []
                    heapq.heappush(active, r)
                index[r].append(places[a:b])

        enter(np.arange(none))
        while active:
            rank = heapq.heappop(active)
            left, right = self.pairs[rank]
            at = np.concatenate(index.pop(rank))
            at = at[(symbols[at] == left) & (symbols[after[at]] == right)]
            if left == right:
                # Of a run of equal symbols, every other pair merges.
                at.sort()
                place = np.arange(len(at))
                follows = np.append(False, after[at[:-1]] == at[1:])[:len(at)]
                at = at[(place - np.maximum.accumulate(np.where(follows, 0, place))) % 2 == 0]
            taken = after[at]
            symbols[at], symbols[taken] = self.results[rank], -1
            after[at] = after[taken]
            before[after[at]] = at
            enter(np.unique(np.concatenate([at, before[at]])))
        kept = symbols[:none] >= 0
        return symbols[:none][kept], np.add.reduceat(kept, starts, dtype=np.int64) if none else ends

    def decoded(self, ids: np.ndarray) -> str:
        return " ".join(map(self.names.__getitem__, ids.tolist()))


def _encode(tokenizer: PairMerges) -> Callable:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values = mix(np.arange(1, CODE_POINTS + 1, dtype=np.uint64))
        for block in (block for batch in batches for block in row_slices(batch, 1, BLOCK_BYTES)):
            slices, texts, hashes = [], [], []
            for part in row_slices(block, 1, SLICE_BYTES):
                joined, points, first, last, rows = tokenizer.words([t or "" for t in part.column(1).to_pylist()])
                found, at, word = np.unique(sequence_hashes(values[points], first, last),
                                            return_index=True, return_inverse=True)
                texts += [joined[a:b] for a, b in zip(first[at].tolist(), last[at].tolist(), strict=True)]
                slices.append((part.column(0), np.bincount(rows, minlength=len(part)), word.astype(np.int32), len(found)))
                hashes.append(found)
            _, at, distinct = np.unique(np.concatenate(hashes), return_index=True, return_inverse=True)
            ids, sizes = tokenizer.merged([texts[k] for k in at.tolist()])
            starts = np.cumsum(sizes) - sizes
            offset = 0
            for doc_ids, n_words, word, n_found in slices:
                word = distinct[offset:offset + n_found][word]
                offset += n_found
                ends = np.cumsum(sizes[word])
                tokens = ids[np.arange(ends[-1] if len(ends) else 0)
                             + np.repeat(starts[word] - ends + sizes[word], sizes[word])].astype(np.int32)
                bounds = np.append(0, np.append(0, ends)[np.cumsum(n_words)])
                yield pa.RecordBatch.from_arrays(
                    [doc_ids, pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(tokens)),
                     pa.array([tokenizer.decoded(tokens[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)],
                              pa.string())],
                    ["doc_id", "ids", "decoded"])
    return encode


def with_tokens(documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """Each document's token ids and the text they decode to: ``doc_id``, ``ids``, ``decoded``."""
    rows = documents.selectExpr("cast(doc_id as long) as doc_id", "text")
    return rows.mapInArrow(_encode(PairMerges(tokenizer_file)), "doc_id long, ids array<int>, decoded string")
