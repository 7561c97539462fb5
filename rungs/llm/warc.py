"""WARC archives in which repeated payloads are stored once.

Pages with equal payloads are resolved by digest: only headers (id, digest,
length) are shuffled, the page with the smallest id becomes the response,
and every other page becomes a revisit record that refers to it and carries
no payload. Archives are written and committed by Spark's text writer --
each record is one "line" that ends as a WARC record does -- so a retried
task never leaves half an archive, and any store that Spark reaches works.

A null payload is empty, a null address becomes the record's own id. Pages
without an id, and repeated rows of the response itself, stay responses. An
empty table gives an archive without records.
"""

from __future__ import annotations

import gzip
import hashlib
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Shorter payloads are stored again: a revisit record would not save space.
MIN_REVISIT_BYTES = 100

#: Pages in one archive file; a reading task holds one compressed file.
RECORDS_PER_FILE = 2_000

_END = "\r\n\r\n"
_RECORDS = "record_id string, payload_bytes long, payload_digest string, " \
           "record_type string, refers_to string"


def revisits(headers: DataFrame, min_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """(id, digest, refers_to) of each page that repeats an earlier payload."""
    long_enough = headers.where((F.col("length") >= min_bytes) & F.col("id").isNotNull())
    originals = long_enough.groupBy("digest").agg(
        F.min("id").alias("refers_to"), F.max("id").alias("_last")) \
        .where(F.col("refers_to") < F.col("_last")).drop("_last")
    return long_enough.join(originals, "digest").where(F.col("id") > F.col("refers_to")) \
        .select("id", "digest", "refers_to").distinct()


def _record(written: Column) -> Column:
    """One whole record, without the blank lines that end it."""
    revisit = F.col("refers_to").isNotNull()
    urn = lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(c.cast("string"), F.lit("")), F.lit(">"))
    address = F.regexp_replace(F.coalesce("url", F.translate(urn(F.col("id")), "<>", "")),
                               r"[\x00-\x20<>]", "%20")
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
                          "Content-Length: "), F.col("length"), F.lit(_END))
    block = F.when(revisit, http).otherwise(F.concat(http, F.col("payload")))
    fields = [
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(revisit, F.lit("revisit")).otherwise(F.lit("response"))),
        F.concat(F.lit("WARC-Record-ID: "), urn(F.col("id"))),
        F.concat(F.lit("WARC-Date: "), written),
        F.concat(F.lit("WARC-Target-URI: "), address),
        F.concat(F.lit("WARC-Payload-Digest: sha256:"), F.col("digest")),
        F.when(revisit, F.concat(
            F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
                  "\r\nWARC-Refers-To: "), urn(F.col("refers_to")))),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length(block)),
    ]
    return F.concat(F.concat_ws("\r\n", *fields), F.lit(_END), block)


def write_archives(pages: DataFrame, path: str, min_bytes: int = MIN_REVISIT_BYTES,
                   records_per_file: int = RECORDS_PER_FILE) -> None:
    """Write one record per page (``page_id``, ``url``, ``html``) under ``path``."""
    payload = F.coalesce("html", F.lit(""))
    pages = pages.select(
        F.col("page_id").alias("id"), "url", payload.alias("payload"),
        F.sha2(F.encode(payload, "UTF-8"), 256).alias("digest"),
        F.octet_length(payload).cast("long").alias("length"))
    repeated = revisits(pages.select("id", "digest", "length"), min_bytes)
    written = F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()),
                            "yyyy-MM-dd'T'HH:mm:ss'Z'")
    pages.join(repeated, ["id", "digest"], "left").select(_record(written).alias("value")) \
        .write.option("lineSep", _END).option("compression", "gzip") \
        .option("maxRecordsPerFile", records_per_file).text(path)


def parse_records(archive: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields (lower-case names) and block of each record in turn."""
    while (line := archive.readline()):
        if not line.strip():
            continue
        fields = {}
        while (line := archive.readline().strip()):
            name, _, value = line.decode().partition(":")
            fields[name.lower()] = value.strip()
        yield fields, archive.read(int(fields["content-length"]))


def _read_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    name = lambda urn: urn.removeprefix("<urn:page:").removesuffix(">") or None
    for batch in batches:
        for content in batch.column(0):
            rows = []
            for fields, block in parse_records(gzip.open(io.BytesIO(content.as_py()))):
                head, _, payload = block.partition(_END.encode())
                kind = fields["warc-type"]
                digest = fields["warc-payload-digest"].removeprefix("sha256:")
                length = int(head.rpartition(b":")[2])
                if kind == "response" and (len(payload), hashlib.sha256(payload).hexdigest()) != (length, digest):
                    raise ValueError(f"damaged record {fields['warc-record-id']}")
                rows.append((name(fields["warc-record-id"]), length, digest, kind,
                             name(fields.get("warc-refers-to", ""))))
            columns = list(zip(*rows, strict=True)) or [()] * 5
            types = [pa.string(), pa.int64(), pa.string(), pa.string(), pa.string()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                ["record_id", "payload_bytes", "payload_digest", "record_type", "refers_to"])


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per record; payloads are checked against their digests.

    A revisit's length and digest are those of the payload it refers to.
    """
    files = spark.read.format("binaryFile").load(path).select("content")
    return files.mapInArrow(_read_batches, _RECORDS)
