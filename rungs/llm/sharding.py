"""Hilbert-curve ordering: shards whose files prune on several columns at once.

Each metadata dimension is quantised -- numbers by their quantiles over all
rows, texts by their rank among the distinct ones -- the quantised values are
the axes of a Hilbert curve, and rows are sorted by
their place on the curve. Neighbours on the curve are close in every
dimension, so each run of it covers a narrow range of all of them, and a
filter on any one skips most files.

Everything is DataFrame work: one aggregation for the cut points, one range
shuffle of the small metadata rows, and one join with a row per sorted
partition that turns local into global positions. A crowded curve cell is
spread by a hash of the id, so no task holds a whole cell.

Nulls in a dimension sort first; a null text has no bytes. Repeated rows
keep a place each. An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from rungs.session import stored

#: Bits of each axis: 64 steps, 262,144 cells for three dimensions.
AXIS_BITS = 6

#: Bytes that every stored row takes besides its text.
ROW_OVERHEAD = 8

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the partition above these


def text_cuts(df: DataFrame, axis: str, steps: int) -> list[str]:
    """Where to cut the distinct texts of ``axis`` into even runs: the last text
    of each run but the last run."""
    ranked = global_positions(df.select(axis).distinct(), [axis], "rank")
    total = ranked.count()
    last = {total * k // steps - 1 for k in range(1, steps)}
    return [r[0] for r in ranked.where(F.col("rank").isin(*last)).select(axis).collect() if r[0] is not None]


def quantised(df: DataFrame, axes: list[str], bits: int = AXIS_BITS) -> DataFrame:
    """Replace each axis by its step, 0 to ``2**bits - 1``; numbers and texts.

    An axis of few values spreads them over all steps, so that the curve parts
    them first and not last.
    """
    steps = 1 << bits
    shares = [k / steps for k in range(1, steps)]
    cuts = {a: text_cuts(df, a, steps) if df.schema[a].dataType == StringType()
            else df.agg(F.percentile_approx(a, shares, 1000)).first()[0] for a in axes}
    cuts = {a: sorted(set(found or [])) for a, found in cuts.items()}
    return df.withColumns({
        a: F.floor(sum((F.coalesce(F.col(a) > F.lit(c), F.lit(False)).cast("int") for c in cuts[a]), F.lit(0))
                   * (steps / (len(cuts[a]) + 1))).cast("int")
        for a in axes})


def with_hilbert_index(df: DataFrame, axes: list[str], bits: int, name: str) -> DataFrame:
    """Add the Hilbert-curve index of integer axes of ``bits`` bits each.

    Works on the axes' bits from high to low: each step undoes the reflection
    and exchange that the curve applied to the enclosing cube, then a Gray
    code gives the order of the cells. The axis columns are used up.
    """
    first, last = axes[0], axes[-1]
    for bit in range(bits - 1, 0, -1):
        low = F.lit((1 << bit) - 1)
        for a in axes:
            is_set = F.shiftright(a, bit).bitwiseAND(F.lit(1)) == 1
            swap = F.col(first).bitwiseXOR(F.col(a)).bitwiseAND(low)
            changed = {first: F.when(is_set, F.col(first).bitwiseXOR(low))
                       .otherwise(F.col(first).bitwiseXOR(swap))}
            if a != first:
                changed[a] = F.when(is_set, F.col(a)).otherwise(F.col(a).bitwiseXOR(swap))
            df = df.withColumns(changed)
    for before, a in zip(axes, axes[1:], strict=False):
        df = df.withColumn(a, F.col(a).bitwiseXOR(F.col(before)))
    flips = F.lit(0)
    for bit in range(bits - 1, 0, -1):
        flips = flips.bitwiseXOR(F.when(F.shiftright(last, bit).bitwiseAND(F.lit(1)) == 1,
                                        F.lit((1 << bit) - 1)).otherwise(F.lit(0)))
    df = df.withColumn(name, flips)
    index = F.lit(0).cast("long")
    for bit in range(bits - 1, -1, -1):
        for a in axes:
            digit = F.shiftright(F.col(a).bitwiseXOR(F.col(name)), bit).bitwiseAND(F.lit(1))
            index = index * 2 + digit
    return df.withColumn(name, index).drop(*axes)


def global_positions(df: DataFrame, order: list[str], name: str) -> DataFrame:
    """Number all rows gaplessly from 0 in ``order`` without one sorting task."""
    df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    df = stored(df.withColumn(name, F.monotonically_increasing_id()), "sorted")
    part = F.shiftright(name, _LOCAL_BITS)
    sizes = df.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_rows"))
    # One row per sorted partition, however many rows the table has.
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"))
    local = F.col(name).bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    return df.join(F.broadcast(offsets), part == F.col("_part")).withColumn(
        name, local + F.col("_before")).drop("_part", "_before")


def hilbert_shards(documents: DataFrame, shards: int = 24, bits: int = AXIS_BITS) -> DataFrame:
    """Place every document in one of ``shards`` equal runs of the curve.

    Reads ``doc_id``, ``text``, ``lang`` and ``source``; the dimensions are
    size, language and source. Returns ``doc_id``, ``size`` (bytes stored),
    ``text_crc32``, ``curve``, ``shard`` and ``slot`` (place in the shard).
    Shards differ by one row at most.
    """
    text = F.coalesce("text", F.lit(""))
    rows = documents.select(
        "doc_id", (F.octet_length(text) + ROW_OVERHEAD).cast("long").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
        (F.octet_length(text) + 0.0).alias("_size"),
        F.col("lang").cast("string").alias("_lang"), F.col("source").cast("string").alias("_source"))
    axes = ["_lang", "_source", "_size"]
    rows = with_hilbert_index(quantised(rows, axes, bits), axes, bits, "curve")
    rows = rows.withColumn("_spread", F.xxhash64("doc_id"))
    placed = global_positions(rows, ["curve", "_spread", "doc_id", "text_crc32"], "_place")
    total = placed.count()
    shard = F.expr(f"_place * {shards} div {max(total, 1)}").cast("int")
    first = F.expr(f"(shard * {total}L + {shards - 1}) div {shards}")
    return placed.withColumn("shard", shard).select(
        "doc_id", "size", "text_crc32", "curve", "shard",
        (F.col("_place") - first).cast("long").alias("slot"))


def write_shards(documents: DataFrame, placed: DataFrame, path: str) -> None:
    """Write whole documents, each shard in a folder of its own in curve order."""
    placed = placed.select("doc_id", "shard", "slot")
    rows = documents.drop("shard", "slot").join(placed, "doc_id")
    rows.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot") \
        .drop("slot").write.partitionBy("shard").parquet(path)
