"""The operators applied to whole tables, as jobs of ``(spark, folder)``."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rungs.llm import chunk_dedup, sharding, warc
from rungs.llm.collocations import collocations as best_phrases
from rungs.llm.decontamination import benchmark_hits
from rungs.llm.licences import known_licences, matched_licences
from rungs.llm.masked_lm import masked_scores
from rungs.llm.merge_dropout import with_pieces
from rungs.llm.near_duplicates import near_duplicates as near_duplicate_groups
from rungs.llm.pair_merges import with_tokens
from rungs.llm.quality_rules import as_expression, fit_rules, text_statistics
from rungs.llm.source_divergence import source_divergences as divergences
from rungs.llm.toxicity import with_toxicity
from rungs.session import new_run_dir, stored
from rungs.sources.tables import table_path


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def hilbert_shards(spark: SparkSession, root: str) -> DataFrame:
    """Every document's shard and place on the Hilbert curve."""
    placed = sharding.hilbert_shards(table(spark, root, "documents"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard",
                         "slot", F.lit(None).cast("int").alias("grown_shard"), "curve")


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """All pages written to archives without repeated payloads and read back."""
    path = new_run_dir(spark, "archives")
    warc.write_archives(table(spark, root, "pages"), path)
    records = warc.read_archives(spark, path)
    return records.select(
        F.col("record_id").cast("long").alias("page_id"), "payload_bytes", "payload_digest",
        "record_type", F.col("refers_to").cast("long").alias("refers_to"))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Every document's group of near copies by word pairs; the first of each group is kept."""
    groups = near_duplicate_groups(table(spark, root, "documents"), shingle_words=2)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the passages that earlier documents hold."""
    found = chunk_dedup.deduplicated(table(spark, root, "documents"))
    return found.select("doc_id", "n_repeated_words",
                        (F.col("n_repeated_words") > 0).alias("has_repeats"), "text")


def benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """Every document's words that stand in benchmark passages, and which items."""
    hits = benchmark_hits(table(spark, root, "documents"), table(spark, root, "benchmark"))
    return hits.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.encode(F.array_join("items", ","), "UTF-8"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"), "spans")


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every document's toxicity; a fifth of the labels is held out to judge it."""
    held_out = F.crc32(F.encode(F.col("doc_id").cast("string"), "UTF-8")) % 5 == 0
    scored = with_toxicity(table(spark, root, "documents").select("doc_id", "text"),
                           table(spark, root, "labels").where(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Every document's statistics and whether it is good enough to keep.

    Very short texts and texts that mostly repeat themselves fail outright;
    the learned rules judge the others.
    """
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    counts = stored(text_statistics(table(spark, root, "documents")), "statistics")
    rules = fit_rules(counts.where(~failed), table(spark, root, "labels"))
    return counts.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & as_expression(rules)).alias("kept"))


def licence_matches(spark: SparkSession, root: str) -> DataFrame:
    """Every document's canonical digest, and the licences it is or names."""
    return matched_licences(table(spark, root, "documents"), known_licences(spark))


def sampled_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Every document cut into subword pieces, with one merge in ten skipped."""
    documents = table(spark, root, "documents").select("doc_id", "text")
    return with_pieces(documents, piece_model()).select(
        "doc_id", F.size("pieces").alias("n_pieces"), "pieces", "decodes")


def piece_model() -> str:
    """The SentencePiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def masked_word_scores(spark: SparkSession, root: str) -> DataFrame:
    """How well every document's words fit between their neighbours."""
    return masked_scores(table(spark, root, "documents"))


def collocations(spark: SparkSession, root: str) -> DataFrame:
    """Each language's phrases that stand together most."""
    return best_phrases(table(spark, root, "documents"))


def source_divergences(spark: SparkSession, root: str) -> DataFrame:
    """How far the sources of each language differ, and by which terms."""
    return divergences(table(spark, root, "documents"))


def _id_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The SHA-256 of each row's ids as little-endian 32-bit integers."""
    for batch in batches:
        ids = batch.column(2)
        data = ids.flatten().to_numpy().astype("<u4")
        ends = ids.value_lengths().to_numpy().cumsum()
        digests = [hashlib.sha256(data[end - n:end]).hexdigest()
                   for end, n in zip(ends.tolist(), ids.value_lengths().to_pylist(), strict=True)]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array(digests, pa.string()), batch.column(3)],
            ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])


def word_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's tokens and of the text they decode to."""
    tokens = with_tokens(table(spark, root, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return tokens.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids",
        F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256")).mapInArrow(
        _id_digests, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
