"""Near-duplicate documents by a chosen-path similarity join.

A document's set is its distinct shingles, of five words unless told
otherwise; two documents are linked if their sets overlap by a Jaccard
similarity of 0.8 or more. Texts with the same set count once. The others are branched by trees: each node picks one
of 64 minwise tokens by a hash of the path that led to it, and documents go
to the child that bears their token. Similar documents tend to share every
choice; dissimilar ones part after a level or two. A node small enough is
compared exhaustively on the sketches of minwise tokens, and independent
trees are repeated until a link at the threshold is missed by all of them
with a chance below one in a thousand.

Sorting all documents by their path lays out a whole tree, so one range
shuffle serves every level and splits crowded nodes evenly. The first trees
compare a node that no choice can split -- a large group of near copies -- in
blocks, and all members of a node that is still crowded after three choices
with its most central document; this connects large groups cheaply. Stragglers,
alike to a few members but not to the central one, are then tried with the
members most alike to them, so that few are left to compare with a whole group.
What is still apart in a crowded node goes through an exact join: filled-in copies
of one template crowd together although few of them are alike. Two similar
sets share one of their rarest shingles, so only those are joined, and where
they stand among the others bounds how much the sets can have in common.

What is proposed is confirmed on full sets. Pairs already connected are not
proposed again, so no group is written out as all its pairs.

Null and empty texts have no set and link with nothing. A text shorter than a
shingle has all its words as its only one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rungs.llm.texts import LOWER, NOT_SPACE, mix, sequence_hashes, span_hashes, text_slices, word_spans
from rungs.operators.graph import connected_components
from rungs.session import last_stored_kept, stored

SHINGLE_WORDS = 5
SIMILARITY = 0.8
TOKENS = 64          # minwise tokens of a sketch
TREES = 12
FIRST_TREES = 3      # connect most groups before the other trees look for the rest
LEVELS = 6
SMALL_NODE = 64
CLOSEST = 16         # pairs by which a group is first tried to link with earlier ones
CROWDED_LEVEL = 3    # choices after which a node should be small
#: Equal tokens from which a pair is confirmed: 4 deviations below 0.8 * 64.
LIKELY = 38
#: Slots of the filter that spares sets nobody asks for; a full one spares none.
MAX_FILTER_SLOTS = 1 << 26
#: Slots in which shingles are counted to tell rare from common ones.
COUNT_SLOTS = 1 << 20
#: Holders of a shingle that are joined in one task, about.
HOLDERS = 10_000

_random = np.random.default_rng(7)
_FACTORS = _random.integers(0, 1 << 31, TOKENS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = _random.integers(0, 1 << 32, TOKENS, dtype=np.uint32)


def shingle_sets(data: np.ndarray, bounds: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each row's distinct shingles, sorted by row and hash, and their rows."""
    data = LOWER[data]
    starts, ends, rows = word_spans(data, bounds, NOT_SPACE)
    words = span_hashes(data, starts, ends)
    first = np.flatnonzero(rows[length - 1:] == rows[:max(len(rows) - length + 1, 0)])
    shingles = words[first]
    for k in range(1, length):
        shingles = shingles * np.uint64(0x9E3779B97F4A7C15) + words[first + k]
    n_words = np.bincount(rows, minlength=len(bounds) - 1)
    short = np.flatnonzero((n_words > 0) & (n_words < length))
    begins = np.searchsorted(rows, short)
    hashes = np.concatenate([mix(shingles), sequence_hashes(words, begins, begins + n_words[short])])
    rows = np.concatenate([rows[first], short])
    order = np.argsort(rows, kind="stable")
    hashes, rows = hashes[order], rows[order]
    edges = np.searchsorted(rows, np.arange(len(bounds)))
    for a, b in zip(edges[:-1], edges[1:], strict=True):
        hashes[a:b].sort()
    new = np.ones(len(hashes), dtype=bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1])
    return hashes[new], rows[new]


def _sketches(length: int) -> Callable:
    def sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, bounds in text_slices(batch.column(1)):
                n = len(bounds) - 1
                hashes, rows = shingle_sets(data, bounds, length)
                sizes = np.bincount(rows, minlength=n)
                full = np.flatnonzero(sizes)
                starts = np.searchsorted(rows, full)
                sketch = np.zeros((n, TOKENS), np.uint16)
                keys = np.zeros((2, n), np.uint64)
                if len(full):
                    low = hashes.astype(np.uint32)
                    for k in range(TOKENS):
                        sketch[full, k] = np.minimum.reduceat(low * _FACTORS[k] + _SHIFTS[k], starts)
                    keys[0, full] = np.add.reduceat(hashes, starts)
                    keys[1, full] = np.bitwise_xor.reduceat(mix(hashes), starts)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, n), pa.array(sizes.astype(np.int64)),
                     *[pa.array(k.view(np.int64)) for k in keys],
                     pa.array([r.tobytes() for r in sketch], pa.binary())],
                    ["doc_id", "n_shingles", "key_a", "key_b", "sketch"])
    return sketches


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Rows of a binary column whose values all have ``width`` bytes."""
    joined = b"".join(column.to_pylist())
    return np.frombuffer(joined, np.uint8).reshape(len(column), width)


def _branches(trees: int) -> Callable:
    def paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = _matrix(batch.column(2), TOKENS * 2).view(np.uint16)
            every = np.arange(len(tokens))
            for tree in range(trees):
                node = np.full(len(tokens), tree + 1, np.uint64)
                path = np.zeros((len(tokens), LEVELS + 1), ">u2")
                path[:, 0] = tree
                for level in range(1, LEVELS + 1):
                    node = mix(node * np.uint64(0x9E3779B97F4A7C15) + path[:, level - 1].astype(np.uint64))
                    path[:, level] = tokens[every, (node % np.uint64(TOKENS)).astype(np.int64)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([p.tobytes() for p in path], pa.binary()), *batch.columns],
                    ["path", "doc_id", "label", "sketch"])
    return paths


def small_nodes(path: np.ndarray, limit: int = SMALL_NODE) -> np.ndarray:
    """First row of each small node of paths in sorted order. A node that no
    choice could split is cut into blocks."""
    n = len(path)
    same = np.ones(n, dtype=bool)
    open_rows = np.ones(n, dtype=bool)
    first = np.zeros(n, dtype=bool)
    for level in range(path.shape[1]):
        same[1:] &= path[1:, level] == path[:-1, level]
        same[0] = False
        begins = np.flatnonzero(~same)
        if level:
            sizes = np.diff(np.append(begins, n))
            small = (sizes <= limit) & open_rows[begins]
            first[begins[small]] = True
            open_rows[np.repeat(small, sizes)] = False
    left = np.arange(n) - np.repeat(begins, np.diff(np.append(begins, n)))
    first |= open_rows & (left % limit == 0)
    return np.flatnonzero(first)


def _compare(all_pairs: bool) -> Callable:
    """Likely pairs within small nodes whose labels differ: each document's best
    earlier partner, or every one of them.

    Rows with a ``node`` are the members of crowded ones, with the most central
    document seen.
    """
    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            path = _matrix(batch.column(0), LEVELS * 2 + 2).view(np.uint16)
            ids, labels = (batch.column(k).to_numpy() for k in (1, 2))
            tokens = _matrix(batch.column(3), TOKENS * 2).view(np.uint16)
            firsts = small_nodes(path)
            sizes = np.diff(np.append(firsts, len(ids)))
            ahead = np.repeat(firsts + sizes, sizes) - np.arange(len(ids)) - 1
            best, partner = np.zeros(len(ids), int), np.zeros(len(ids), int)
            total = np.zeros(len(ids), int)
            found = []
            for step in range(1, SMALL_NODE):
                i = np.flatnonzero(ahead >= step)
                if not len(i):
                    break
                equal = np.count_nonzero(tokens[i] == tokens[i + step], axis=1)
                likely = equal >= LIKELY
                i, equal = i[likely], equal[likely]
                total[i] += equal
                total[i + step] += equal
                apart = labels[i] != labels[i + step]
                i, equal = i[apart], equal[apart]
                if all_pairs:
                    found.append(np.stack([i, i + step, equal]))
                better = equal > best[i + step]
                best[i[better] + step], partner[i[better] + step] = equal[better], i[better]
            if not all_pairs:
                i = np.flatnonzero(best)
                found = [np.stack([i, partner[i], best[i]])]
            a, b, equal = np.concatenate([np.zeros((3, 0), np.int64), *found], axis=1)
            upper = path[:, :CROWDED_LEVEL + 1]
            firsts = np.flatnonzero(np.append(True, (upper[1:] != upper[:-1]).any(axis=1)))
            sizes = np.diff(np.append(firsts, len(ids)))
            node = np.repeat(np.arange(len(sizes)), sizes)
            yield _pair_batch(ids, labels, a, b, equal, b"", (node[a] == node[b]) & (sizes[node[a]] > SMALL_NODE))
            for a, size in zip(firsts[sizes > SMALL_NODE], sizes[sizes > SMALL_NODE], strict=True):
                hub = np.full(size, a + int(np.argmax(total[a:a + size])))
                yield _pair_batch(ids, labels, np.arange(a, a + size), hub, total[hub], upper[a].tobytes(), np.ones(size, bool))
    return pairs


def _pair_batch(ids: np.ndarray, labels: np.ndarray, a: np.ndarray, b: np.ndarray, weight: np.ndarray,
                node: bytes, crowded: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [*map(pa.array, (ids[a], ids[b], labels[a], labels[b], weight)), pa.array([node] * len(a), pa.binary()),
         pa.array(crowded)],
        ["a", "b", "label_a", "label_b", "weight", "node", "crowded"])


def compared(sketches: DataFrame, trees: int, all_pairs: bool) -> DataFrame:
    """What the trees find among documents of different labels; see ``_compare``."""
    ordered = sketches.select("doc_id", "label", "sketch") \
        .mapInArrow(_branches(trees), "path binary, doc_id long, label long, sketch binary") \
        .withColumn("_spread", F.xxhash64("doc_id", "path"))
    ordered = ordered.repartitionByRange("path", "_spread").sortWithinPartitions("path", "_spread")
    return stored(ordered.drop("_spread").mapInArrow(
        _compare(all_pairs), "a long, b long, label_a long, label_b long, weight long, node binary, crowded boolean"),
        "pairs")


def with_central(found: DataFrame) -> DataFrame:
    """The pairs found, and each crowded node's members with its central document."""
    crowded = found.where(F.length("node") > 0)
    hubs = crowded.groupBy("node").agg(F.max(F.struct("weight", "b")).alias("hub"))
    central = crowded.join(hubs, "node").select("a", F.col("hub.b").alias("b"))
    return found.select("a", "b").unionByName(central)


def closest(found: DataFrame) -> DataFrame:
    """Each label's most alike pairs with documents of smaller labels."""
    later = F.col("label_a") > F.col("label_b")
    pairs = found.where(F.length("node") == 0).select(
        F.greatest("label_a", "label_b").alias("label"), "weight",
        F.when(later, F.col("a")).otherwise(F.col("b")).alias("a"),
        F.when(later, F.col("b")).otherwise(F.col("a")).alias("b")).distinct()
    order = Window.partitionBy("label").orderBy(F.desc("weight"), "a", "b")
    return pairs.withColumn("_n", F.row_number().over(order)).where(F.col("_n") <= CLOSEST).select("a", "b")


def _distinct(pairs: DataFrame) -> DataFrame:
    return pairs.where(F.col("a") != F.col("b")).select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _slots(shingles: np.ndarray) -> np.ndarray:
    return (shingles.view(np.uint64) % np.uint64(COUNT_SLOTS)).astype(np.int64)


def _count_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(COUNT_SLOTS, np.int64)
    for batch in batches:
        counts += np.bincount(_slots(batch.column(0).flatten().to_numpy()), minlength=COUNT_SLOTS)
    seen = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[seen])], ["slot", "n"])


def _rarest(counts: np.ndarray, similarity: float) -> Callable:
    """The rarest shingles of each set, one of which any similar set shares.

    ``place`` counts from the rarest on. Of the smaller set of a pair the
    ``leading`` ones are enough.
    """
    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shingles = batch.column(2).flatten().to_numpy()
            sizes = batch.column(2).value_lengths().to_numpy()
            rows = np.repeat(np.arange(len(sizes)), sizes)
            holders = counts[_slots(shingles)]
            order = np.lexsort((shingles, holders, rows))
            place = np.arange(len(rows)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            size = sizes[rows].astype(np.int64)
            first = place <= size - np.ceil(similarity * size - 1e-6)
            leading = place <= size - np.ceil(2 * similarity / (1 + similarity) * size - 1e-6)
            order, rows = order[first], rows[first]
            yield pa.RecordBatch.from_arrays(
                [pa.array(shingles[order]), batch.column(0).take(pa.array(rows)), batch.column(1).take(pa.array(rows)),
                 pa.array(size[first]), pa.array(place[first]), pa.array(leading[first]),
                 pa.array(1 + holders[order] // HOLDERS)],
                ["shingle", "doc_id", "label", "size", "place", "leading", "parts"])
    return rarest


def crowded_pairs(found: DataFrame, documents: DataFrame, similarity: float, length: int) -> DataFrame:
    """All pairs of different labels among the members of crowded nodes that may be similar enough.

    Exact: no similar pair is left out. A shingle's holders are first matched
    with the labels it occurs under, so that a large group that is already
    connected is not paired with itself.
    """
    crowded = found.where(F.length("node") > 0)
    mixed = crowded.groupBy("node").agg(F.min("label_a").alias("least"), F.max("label_a").alias("most")).where("least != most")
    members = stored(crowded.join(mixed, "node", "left_semi").select(
        F.col("a").alias("doc_id"), F.col("label_a").alias("label")).distinct(), "crowded")
    sets = stored(sets_of(members.select("doc_id"), documents, length).join(members, "doc_id")
                  .select("doc_id", "label", "shingles"), "crowded-sets")
    counted = sets.select("shingles").mapInArrow(_count_slots, "slot long, n long") \
        .groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(COUNT_SLOTS, np.int64)
    counts[counted["slot"].to_numpy()] = counted["n"].to_numpy()
    rarest = stored(sets.mapInArrow(
        _rarest(counts, similarity), "shingle long, doc_id long, label long, size long, place long, "
        "leading boolean, parts long"), "rarest")

    # Similar sets have at least this share of their summed sizes in common, and
    # no more than what stands from their first common shingle on.
    share = similarity / (1 + similarity) - 1e-9
    reach = (1 - share) * F.col("size") - F.col("place")
    labels = rarest.groupBy("shingle", F.col("label").alias("other")).agg(
        F.max(reach).alias("reach"), F.min("size").alias("least"), F.max("parts").alias("parts")) \
        .withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))).drop("parts")
    smaller = rarest.where("leading").select(
        "shingle", F.col("doc_id").alias("a"), "label", F.col("size").alias("size_a"),
        ((F.col("size") - F.col("place")) / share - F.col("size")).alias("most"),
        F.pmod(F.xxhash64("doc_id"), F.col("parts")).alias("part"))
    matched = smaller.join(labels, ["shingle", "part"]).where(
        (F.col("label") != F.col("other")) & (F.col("reach") >= share * F.col("size_a"))
        & (F.col("least") <= F.col("most"))).select("shingle", "other", "a", "size_a", "most")
    larger = rarest.select("shingle", F.col("label").alias("other"), F.col("doc_id").alias("b"), "size",
                           reach.alias("reach"))
    return matched.join(larger, ["shingle", "other"]).where(
        (F.col("size") >= F.col("size_a")) & (F.col("size") <= F.col("most"))
        & (F.col("reach") >= share * F.col("size_a"))).select("a", "b")


def _sets(wanted: np.ndarray, length: int) -> Callable:
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slot = batch.column(2).to_numpy()
            batch = batch.filter(pa.array((wanted[slot >> 5] >> (slot & 31).astype(np.uint32)) & 1 == 1))
            for first, data, bounds in text_slices(batch.column(1)):
                hashes, rows = shingle_sets(data, bounds, length)
                edges = np.searchsorted(rows, np.arange(len(bounds))).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(bounds) - 1),
                     pa.ListArray.from_arrays(pa.array(edges), pa.array(hashes.view(np.int64)))],
                    ["doc_id", "shingles"])
    return sets


def sets_of(ids: DataFrame, documents: DataFrame, length: int) -> DataFrame:
    """(doc_id, shingles) of the documents in ``ids``, and perhaps a few more.

    A bit map of fixed largest size tells whose sets to build: a document
    outside it is surely not asked for.
    """
    slots = min(MAX_FILTER_SLOTS, 1 << max(10, (4 * ids.count()).bit_length()))
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(slots))
    bits = ids.select(slot.alias("slot")).groupBy(F.expr("slot div 32").alias("word")) \
        .agg(F.bit_or(F.expr("shiftleft(1L, int(slot % 32))")).alias("bits")).toArrow()
    wanted = np.zeros(slots // 32, np.uint32)
    wanted[bits["word"].to_numpy()] = bits["bits"].to_numpy()
    return documents.select("doc_id", "text", slot.alias("slot")) \
        .mapInArrow(_sets(wanted, length), "doc_id long, shingles array<long>")


def confirmed(pairs: DataFrame, documents: DataFrame, similarity: float, length: int) -> DataFrame:
    """The pairs whose full sets are similar enough."""
    with last_stored_kept(documents.sparkSession):
        pairs = stored(pairs, "proposed")
        sets = stored(sets_of(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")), documents, length), "sets")
        side = lambda name: sets.select(F.col("doc_id").alias(name), F.col("shingles").alias(f"set_{name}"))
        both = F.size(F.array_intersect("set_a", "set_b"))
        similar = both >= similarity * (F.size("set_a") + F.size("set_b") - both)
        return stored(pairs.join(side("a"), "a").join(side("b"), "b").where(similar).select("a", "b"), "links")


def _labelled(sketches: DataFrame, links: DataFrame) -> DataFrame:
    """``sketches`` with the smallest document that ``links`` lead to as ``label``."""
    groups = connected_components(links)
    return sketches.join(groups, F.col("doc_id") == F.col("node_id"), "left").select(
        "doc_id", F.coalesce("component", "doc_id").alias("label"), "sketch")


def near_duplicates(documents: DataFrame, similarity: float = SIMILARITY, trees: int = TREES,
                    shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Each document's set size and group: ``doc_id``, ``n_shingles``, ``component_id``.

    ``component_id`` is the smallest ``doc_id`` that links lead to.
    """
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    with last_stored_kept(documents.sparkSession):
        sketches = stored(documents.mapInArrow(
            _sketches(shingle_words), "doc_id long, n_shingles long, key_a long, key_b long, sketch binary"), "sketches")
        keys = ["n_shingles", "key_a", "key_b"]
        classes = stored(sketches.where("n_shingles > 0").groupBy(*keys)
                         .agg(F.min("doc_id").alias("first_id")), "classes")
        distinct = sketches.join(classes.select(F.col("first_id").alias("doc_id")), "doc_id") \
            .select("doc_id", F.col("doc_id").alias("label"), "sketch")

        found = compared(distinct, min(trees, FIRST_TREES), False)
        links = confirmed(_distinct(with_central(found)), documents, similarity, shingle_words)
        # A large group's stragglers join it by one pair each, or else each of
        # them would be paired with all of its members below.
        found = compared(_labelled(distinct, links), trees, True)
        links = links.unionByName(confirmed(_distinct(closest(found)), documents, similarity, shingle_words))
        found = compared(_labelled(distinct, links), trees, True)
        pairs = found.where(~F.col("crowded")).select("a", "b") \
            .unionByName(crowded_pairs(found, documents, similarity, shingle_words))
        rest = confirmed(_distinct(pairs), documents, similarity, shingle_words)
        groups = connected_components(links.unionByName(rest))

        classes = classes.join(groups, F.col("first_id") == F.col("node_id"), "left").select(
            *keys, F.coalesce("component", "first_id").alias("component_id"))
        return stored(sketches.join(classes, keys, "left").select(
            "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")), "groups")
