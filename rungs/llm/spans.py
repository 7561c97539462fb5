"""Spans of texts as arrays of structs, handled by Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def without_spans(text: str | Column, spans: str | Column) -> Column:
    """The text with its byte spans taken out and the gaps closed by one space."""
    whole = F.encode(text, "UTF-8")
    starts = F.concat(F.array(F.lit(0)), F.transform(spans, lambda s: s["stop"]))
    stops = F.concat(F.transform(spans, lambda s: s["start"]), F.array(F.octet_length(text)))
    kept = F.zip_with(starts, stops, lambda a, b: F.trim(F.decode(F.substring(whole, a + 1, b - a), "UTF-8")))
    return F.array_join(F.filter(kept, lambda part: part != ""), " ")


def merged_spans(spans: str, kind: str) -> Column:
    """Overlapping and touching spans of words joined into one, in order.

    ``kind`` is the array's SQL type; its structs hold ``first_word``,
    ``end_word`` (exclusive) and the bytes ``start`` and ``stop``.
    """
    last = lambda merged: F.element_at(merged, -1)
    touches = lambda merged, s: F.coalesce(
        F.try_element_at(merged, F.lit(-1))["end_word"] >= s["first_word"], F.lit(False))
    grown = lambda merged, s: F.struct(
        last(merged)["first_word"].alias("first_word"),
        F.greatest(last(merged)["end_word"], s["end_word"]).alias("end_word"),
        last(merged)["start"].alias("start"), F.greatest(last(merged)["stop"], s["stop"]).alias("stop"))
    return F.aggregate(F.sort_array(spans), F.expr(f"cast(array() as {kind})"), lambda merged, s: F.when(
        touches(merged, s), F.concat(F.slice(merged, 1, F.greatest(F.size(merged) - 1, F.lit(0))),
                                     F.array(grown(merged, s))))
        .otherwise(F.concat(merged, F.array(s))))
