"""Subword segmentation that varies from seed to seed and always decodes.

Encodes with the merge rules of a SentencePiece BPE model. The agenda holds
every possible merge of neighbouring pieces, best score first; with dropout,
a merge is skipped when a hash of the seed, the document, the word and its
place in it, and the new piece says so. Each occurrence of a word is thus cut
on its own, yet each seed is reproducible: a retried task cuts the same way.
Every distinct word is merged once without dropout; only the occurrences for
which one of those merges is skipped are merged again.

Characters without a piece, and the mark that stands for a space, are
written as bytes; decoding gives back every text exactly. An empty text has
no pieces, a null one null.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, StructField, StructType

from rungs.llm.texts import mix, sequence_hashes, text_slices

DROPOUT = 0.1

#: Words up to this many characters are merged together, longer ones alone.
SHORT_WORD = 48

#: Bytes of text encoded at a time: fewer take less memory and some more time.
SLICE_BYTES = 2 << 20

SPACE = "\u2581"
_NEVER = np.iinfo(np.int64).max
_SLOT_BITS = 20


def _drawn(key, place, piece):
    """A number below 2**32 that looks random but follows from its arguments."""
    x = (key ^ place * 0x9E3779B1 ^ piece * 0x85EBCA6B) & 0xFFFFFFFF
    x = (x ^ x >> 15) * 0x2C1B3C6D & 0xFFFFFFFF
    x = (x ^ x >> 12) * 0x297A2D39 & 0xFFFFFFFF
    return x ^ x >> 15


def _slots(pairs: np.ndarray) -> np.ndarray:
    """Places of pairs in the table by which merges are looked up."""
    return (pairs.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - _SLOT_BITS)).view(np.int64)


def _gather(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Places of consecutive stretches, one after the other."""
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


class MergeTable:
    """Pieces of a BPE model, the merges between them and their bytes.

    A character without a piece is numbered after all pieces, by its code.
    """

    def __init__(self, model: bytes):
        pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.size = pieces.vocab_size()
        self.symbols = np.arange(0x110000) + self.size
        self.bytes = np.zeros(256, np.int64)
        ids, scores, surfaces = {}, {}, []
        for i in range(self.size):
            piece = pieces.id_to_piece(i)
            if pieces.is_byte(i):
                value = int(piece[1:-1], 16)
                self.bytes[value] = i
                surfaces.append(bytes([value]))
            elif pieces.is_control(i) or pieces.is_unknown(i):
                surfaces.append(b"")
            else:
                ids[piece], scores[i] = i, pieces.get_score(i)
                surfaces.append(piece.replace(SPACE, " ").encode())
        self.symbols[:0x80] = self.bytes[:0x80]
        for piece, i in ids.items():
            if len(piece) == 1 and piece != SPACE:
                self.symbols[ord(piece)] = i
        self.symbols[ord(" ")] = ids[SPACE]
        rank = {i: n for n, i in enumerate(sorted(scores, key=lambda i: (-scores[i], i)))}
        self.merges = {}
        for piece, i in ids.items():
            for k in range(1, len(piece)):
                left, right = ids.get(piece[:k]), ids.get(piece[k:])
                if left is not None and right is not None:
                    self.merges[left * self.size + right] = rank[i] * self.size + i
        self.pairs = np.array(sorted(self.merges))
        self.merged = np.array([self.merges[p] for p in self.pairs.tolist()])
        # Where each pair stands in ``pairs``; -1 where several share a slot.
        slots = _slots(self.pairs)
        self.slots = np.zeros(1 << _SLOT_BITS, np.int32)
        self.slots[slots] = np.arange(len(slots))
        self.slots[np.bincount(slots, minlength=1 << _SLOT_BITS) > 1] = -1
        self.surface = np.frombuffer(b"".join(surfaces), np.uint8)
        self.lengths = np.array([len(s) for s in surfaces])
        self.starts = np.cumsum(self.lengths) - self.lengths

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """For each pair its merge, as rank * size + piece: better ones are smaller."""
        pair = np.where((left < self.size) & (right < self.size), left * self.size + right, -1)
        at = self.slots[_slots(pair)]
        shared = np.flatnonzero(at < 0)
        at[shared] = np.minimum(np.searchsorted(self.pairs, pair[shared]), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.merged[at], _NEVER)

    def merge_word(self, parts: list[int], key: int, limit: int) -> list[int]:
        """The pieces of one word, through an agenda of its own."""
        after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
        agenda = []

        def consider(i: int, j: int) -> None:
            if max(parts[i], parts[j]) < self.size:
                merge = self.merges.get(parts[i] * self.size + parts[j])
                if merge is not None:
                    heapq.heappush(agenda, (merge, i, j, parts[i], parts[j]))

        for i in range(len(parts) - 1):
            consider(i, i + 1)
        while agenda:
            merge, i, j, left, right = heapq.heappop(agenda)
            piece = merge % self.size
            if parts[i] != left or parts[j] != right or after[i] != j or _drawn(key, i, piece) < limit:
                continue  # one part has gone into another piece, or the merge is skipped
            parts[i], parts[j] = piece, -1
            after[i] = k = after[j]
            if k < len(parts):
                before[k] = i
                consider(i, k)
            if before[i] >= 0:
                consider(before[i], i)
        return [p for p in parts if p >= 0]

    def merge_words(self, parts: np.ndarray, sizes: np.ndarray, keys: np.ndarray, limit: int,
                    made: list | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Pieces of many short words: each round takes every word's best merge.

        The merges are added to ``made`` as arrays of word, place and piece.
        """
        word = np.repeat(np.arange(len(sizes)), sizes)
        place = _gather(np.zeros(len(sizes), np.int64), sizes)
        best = self._merges_after(parts, word)
        done_parts, done_words = [], []
        while len(parts):
            starts = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            sizes = np.diff(np.append(starts, len(parts)))
            least = np.minimum.reduceat(best, starts)
            going = np.repeat(least != _NEVER, sizes)
            done_parts.append(parts[~going])
            done_words.append(word[~going])
            least = np.repeat(least, sizes)[going]
            parts, word, place, best = parts[going], word[going], place[going], best[going]
            at = np.flatnonzero(best == least)
            at = at[np.append(True, word[at[1:]] != word[at[:-1]])[:len(at)]]
            piece = best[at] % self.size
            skipped = _drawn(keys[word[at]], place[at].astype(np.uint64), piece.astype(np.uint64)) < limit
            best[at[skipped]] = _NEVER
            at, piece = at[~skipped], piece[~skipped]
            if made is not None:
                made.append(np.stack([word[at], place[at], piece]))
            parts[at] = piece
            stays = np.ones(len(parts), bool)
            stays[at + 1] = False
            at = (np.cumsum(stays) - 1)[at]
            parts, word, place, best = parts[stays], word[stays], place[stays], best[stays]
            for near in (at, at[at > 0] - 1):
                best[near] = self._merges_after(parts, word, near)
        parts, word = np.concatenate([parts, *done_parts]), np.concatenate([word, *done_words])
        return parts[np.argsort(word, kind="stable")], word

    def _merges_after(self, parts: np.ndarray, word: np.ndarray, at: np.ndarray | None = None) -> np.ndarray:
        """The merge of each part with the next one of its word."""
        at = np.arange(len(parts)) if at is None else at
        following = np.minimum(at + 1, len(parts) - 1)
        together = (word[at] == word[following]) & (following > at)
        return np.where(together, self.find(parts[at], parts[following]), _NEVER)

    def as_pieces(self, parts: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Characters without a piece written as the pieces of their bytes."""
        unknown = np.flatnonzero(parts >= self.size)
        spelled = [self.bytes[list(chr(c).encode())] for c in (parts[unknown] - self.size).tolist()]
        times = np.ones(len(parts), np.int64)
        times[unknown] = [len(s) for s in spelled]
        places = (np.cumsum(times) - times)[unknown]
        parts, word = np.repeat(parts, times), np.repeat(word, times)
        for at, ids in zip(places.tolist(), spelled, strict=True):
            parts[at:at + len(ids)] = ids
        return parts, word

    def encode(self, texts: list[str], documents: np.ndarray, seed: int, dropout: float
               ) -> tuple[np.ndarray, np.ndarray]:
        """Pieces of all texts in a row, and how many each text has.

        ``documents`` holds a number for each text that its cuts follow from.
        """
        codes = np.frombuffer("".join(" " + t for t in texts if t).encode("utf-32-le"), np.uint32)
        lengths = np.array([len(t) + 1 if t else 0 for t in texts], np.int64)
        if not len(codes):
            return np.zeros(0, np.int64), lengths
        # A word takes the spaces before it along; a line break ends it.
        starts_here = (codes == 0x20) & np.append(True, codes[:-1] != 0x20) | np.append(False, codes[:-1] == 0x0A)
        text_starts = (np.cumsum(lengths) - lengths)[lengths > 0]
        starts_here[text_starts] = True
        starts = np.flatnonzero(starts_here)
        ends = np.append(starts[1:], len(codes))
        text_of = np.flatnonzero(lengths)[np.searchsorted(text_starts, starts, "right") - 1]
        hashes = sequence_hashes(mix(codes.astype(np.uint64) + np.uint64(1)), starts, ends)
        occurrence = np.arange(len(starts)) - np.searchsorted(text_of, text_of)
        own = mix(documents.astype(np.uint64) + np.uint64(seed))[text_of] + occurrence.astype(np.uint64)
        keys, limit = mix(hashes ^ mix(own)) & np.uint64(0xFFFFFFFF), int(dropout * (1 << 32))
        sizes = ends - starts

        # Short words without dropout, each distinct one once.
        short = np.flatnonzero(sizes <= SHORT_WORD)
        _, first, word_of = np.unique(hashes[short], return_index=True, return_inverse=True)
        made = [np.zeros((3, 0), np.int64)]
        parts, word = self.merge_words(self.symbols[codes[_gather(starts[short[first]], sizes[short[first]])]],
                                       sizes[short[first]], keys[short[first]], 0, made)
        all_parts, all_words = [parts], [np.sort(word)]

        # Occurrences for which one of these merges is skipped.
        made = np.concatenate(made, axis=1)
        made = made[:, np.argsort(made[0], kind="stable")]
        merges = np.bincount(made[0], minlength=len(first))
        at = _gather((np.cumsum(merges) - merges)[word_of], merges[word_of])
        which = np.repeat(np.arange(len(short)), merges[word_of])
        skipped = _drawn(keys[short[which]], made[1, at].astype(np.uint64), made[2, at].astype(np.uint64)) < limit
        varied = np.unique(which[skipped])
        again = short[varied]
        parts, word = self.merge_words(self.symbols[codes[_gather(starts[again], sizes[again])]],
                                       sizes[again], keys[again], limit)
        all_parts.append(parts)
        all_words.append(len(first) + np.sort(word))
        word_of[varied] = len(first) + np.arange(len(varied))

        long = np.flatnonzero(sizes > SHORT_WORD)
        for n, w in enumerate(long.tolist(), len(first) + len(varied)):
            a = starts[w]
            parts = self.merge_word(self.symbols[codes[a:a + sizes[w]]].tolist(), int(keys[w]), limit)
            all_parts.append(np.array(parts))
            all_words.append(np.full(len(parts), n))
        cut_of = np.zeros(len(starts), np.int64)
        cut_of[short], cut_of[long] = word_of, len(first) + len(varied) + np.arange(len(long))

        parts, word = self.as_pieces(np.concatenate(all_parts), np.concatenate(all_words))
        counts = np.bincount(word)
        pieces = parts[_gather((np.cumsum(counts) - counts)[cut_of], counts[cut_of])]
        return pieces, np.bincount(text_of, counts[cut_of], minlength=len(texts)).astype(np.int64)

    def decode(self, pieces: np.ndarray, counts: np.ndarray) -> list[str]:
        """The texts that were encoded."""
        sizes = self.lengths[pieces]
        whole = self.surface[_gather(self.starts[pieces], sizes)].tobytes()
        ends = np.append(0, np.cumsum(sizes))[np.append(0, np.cumsum(counts))].tolist()
        return [whole[a + 1:b].decode() for a, b in zip(ends[:-1], ends[1:], strict=True)]


def _encode_batches(model_file: str, seed: int, dropout: float, slice_bytes: int) -> Callable:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with open(SparkFiles.get(model_file), "rb") as file:
            table = MergeTable(file.read())
        for batch in batches:
            documents = batch.column(batch.num_columns - 1).to_numpy()
            for first, _, bounds in text_slices(batch.column("text"), slice_bytes):
                part = batch.slice(first, len(bounds) - 1)
                texts = part.column("text").to_pylist()
                pieces, counts = table.encode(texts, documents[first:first + len(texts)], seed, dropout)
                decodes = [a == (b or "") for a, b in zip(table.decode(pieces, counts), texts, strict=True)]
                lists = pa.ListArray.from_arrays(
                    pa.array(np.append(0, np.cumsum(counts)).astype(np.int32)), pa.array(pieces.astype(np.int32)),
                    mask=part.column("text").is_null())
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], lists, pa.array(decodes, pa.bool_())],
                                                 [*part.schema.names[:-1], "pieces", "decodes"])
    return encode


def with_pieces(documents: DataFrame, model_path: str, seed: int = 0, dropout: float = DROPOUT,
                slice_bytes: int = SLICE_BYTES) -> DataFrame:
    """``documents`` with the piece ids of ``text`` and whether they decode to it.

    Adds ``pieces`` and ``decodes``, replacing earlier columns of those names.
    Spark ships the model file to every executor.
    """
    documents = documents.drop("pieces", "decodes")
    context = documents.sparkSession.sparkContext
    context.addFile(model_path)
    schema = StructType([*documents.schema.fields, StructField("pieces", ArrayType(IntegerType())),
                         StructField("decodes", BooleanType())])
    name = model_path.rstrip("/").rpartition("/")[2]
    return documents.withColumn("_document", F.xxhash64("doc_id")).mapInArrow(
        _encode_batches(name, seed, dropout, slice_bytes), schema)
