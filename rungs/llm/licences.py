"""Licence texts recognised by the digest of their canonical form.

Two copies of a licence differ in case, punctuation, line breaks, the names
in their copyright lines and a few spellings. All that is normalised away,
the words left are hashed to 128 bits, and the digest is looked up among
those of known texts: one hash join tells which documents are a licence, word
for word. A licence notice is usually one line of a longer document, so each
line is looked up in the same way.

The known licences are a small table that users can extend. Short texts are
kept as such, long ones by their digests alone, which the same code made. Null and empty texts, and texts of copyright lines alone,
have no digest and are no licence. Repeated documents are matched each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rungs.llm.licence_texts import DIGESTS, NOTICES, TEXTS
from rungs.llm.texts import LOWER, WORD_BYTES, mix, sequence_hashes, span_hashes, text_slices, word_spans
from rungs.session import checked_broadcast

#: Words that count as equal: each on the left is read as that on the right.
SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "analyse": "analyze",
    "artefact": "artifact",
    "authorisation": "authorization",
    "authorised": "authorized",
    "cancelled": "canceled",
    "favour": "favor",
    "fulfil": "fulfill",
    "holder": "owner",
    "holders": "owners",
    "https": "http",
    "initialise": "initialize",
    "judgement": "judgment",
    "labelled": "labeled",
    "labour": "labor",
    "licence": "license",
    "licenced": "licensed",
    "licences": "licenses",
    "modelled": "modeled",
    "organisation": "organization",
    "practise": "practice",
    "programme": "program",
    "realise": "realize",
    "recognise": "recognize",
    "signalling": "signaling",
    "sublicence": "sublicense",
    "utilisation": "utilization",
    "whilst": "while",
    "wilful": "willful",
}

_DIGESTS = "id string, is_whole boolean, digest string"


def _hashes(words: list[str]) -> np.ndarray:
    data = np.frombuffer("".join(words).encode(), np.uint8)
    ends = np.cumsum([len(w.encode()) for w in words])
    return span_hashes(data, np.append(0, ends[:-1]), ends)


_WRITTEN, _READ = _hashes(list(SPELLINGS)), _hashes(list(SPELLINGS.values()))
_READ, _WRITTEN = _READ[np.argsort(_WRITTEN)], np.sort(_WRITTEN)
_COPYRIGHT = _hashes(["copyright", "c", "©"])


def canonical_words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, row and line of every word that counts; lines are numbered on
    from text to text.

    A copyright line opens with ``copyright``, ``(c)`` or ``©``, and goes on
    with another of them or a year.
    """
    data = LOWER[data]
    starts, ends, rows = word_spans(data, bounds, WORD_BYTES)
    hashes = span_hashes(data, starts, ends)
    at = np.minimum(np.searchsorted(_WRITTEN, hashes), len(_WRITTEN) - 1)
    hashes = np.where(_WRITTEN[at] == hashes, _READ[at], hashes)
    lines = np.cumsum(data == 0x0A)[starts] + rows
    opens = np.append(True, lines[1:] != lines[:-1])[:len(lines)]
    sign = np.isin(hashes, _COPYRIGHT)
    year = (data[starts] >= 0x30) & (data[starts] <= 0x39)
    goes_on = np.append((sign | year)[1:] & ~opens[1:], False)[:len(lines)]
    owned = np.repeat((opens & sign & goes_on)[opens], np.diff(np.append(np.flatnonzero(opens), len(lines))))
    return hashes[~owned], rows[~owned], lines[~owned]


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, data, bounds in text_slices(batch.column(1)):
            words, rows, lines = canonical_words(data, bounds)
            for whole, groups in ((True, rows), (False, lines)):
                starts = np.flatnonzero(np.append(True, groups[1:] != groups[:-1])[:len(groups)])
                ends = np.append(starts[1:], len(groups)) if len(starts) else starts
                both = [sequence_hashes(v, starts, ends) for v in (words, mix(words + np.uint64(1)))]
                hexes = np.stack(both, axis=1).astype(">u8").tobytes().hex()
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(first + rows[starts])), pa.array([whole] * len(starts), pa.bool_()),
                     pa.array([hexes[i:i + 32] for i in range(0, len(hexes), 32)], pa.string())],
                    ["id", "is_whole", "digest"])


def digests(texts: DataFrame, key: str) -> DataFrame:
    """(id, is_whole, digest) of each whole text and of each of its lines."""
    return texts.select(F.col(key).cast("string").alias("id"), "text").mapInArrow(_digests, _DIGESTS)


def licence_digests(texts: DataFrame) -> DataFrame:
    """(licence, digest) of licences given by ``licence`` and ``text``."""
    return digests(texts, "licence").where("is_whole").select(F.col("id").alias("licence"), "digest")


def known_licences(spark: SparkSession) -> DataFrame:
    """(licence, digest) of the licences and notices that come with the library."""
    texts = spark.createDataFrame([*TEXTS, *NOTICES], "licence string, text string")
    return licence_digests(texts).unionByName(spark.createDataFrame(DIGESTS, "licence string, digest string"))


def matched_licences(documents: DataFrame, known: DataFrame) -> DataFrame:
    """Per document: the canonical ``digest``, the ``licence`` that the whole
    text is, and the ``notices`` that are lines of it, sorted.

    ``known`` (``licence``, ``digest``) may hold a text under several names; the
    first in order counts. ``licence_digests`` makes more of it from texts.
    """
    known = checked_broadcast(known.groupBy("digest").agg(F.min("licence").alias("licence")))
    found = digests(documents, "doc_id").join(known, "digest", "left") \
        .where("is_whole or licence is not null").groupBy("id").agg(
            F.max(F.when(F.col("is_whole"), F.col("digest"))).alias("digest"),
            F.max(F.when(F.col("is_whole"), F.col("licence"))).alias("licence"),
            F.sort_array(F.collect_set(F.when(~F.col("is_whole"), F.col("licence")))).alias("notices"))
    none = F.expr("cast(array() as array<string>)")
    return documents.select("doc_id").join(found, F.col("doc_id").cast("string") == F.col("id"), "left") \
        .select("doc_id", "digest", "licence", F.coalesce("notices", none).alias("notices"))
