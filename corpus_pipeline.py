"""From raw documents to training sequences, in five stages.

Toxic documents go, one of each group of near copies stays, passages that
repeat across documents are cut to one copy, benchmark passages are taken
out, and what is left is cut into subword pieces. Each stage reads what the
one before it wrote, so a stopped run loses one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rungs.llm.chunk_dedup import deduplicated
from rungs.llm.decontamination import decontaminated
from rungs.llm.merge_dropout import with_pieces
from rungs.llm.near_duplicates import near_duplicates
from rungs.llm.queries import piece_model, table
from rungs.llm.toxicity import with_toxicity
from rungs.session import stored


#: Text cut into pieces at a time. The workers of earlier stages still hold
#: memory then, so it is less than the operator takes by itself.
PIECE_BYTES = 512 << 10


def _recounted(documents: DataFrame, columns: list[str]) -> DataFrame:
    """``columns`` of documents whose texts were cut, with their new lengths."""
    length = F.coalesce(F.char_length("text").cast("long"), F.col("n_chars"))
    return documents.withColumn("n_chars", length).select(*columns)


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are more likely clean than toxic."""
    scored = with_toxicity(docs, table(spark, sf_dir, "labels"))
    return scored.where("score < 0.5").select(*docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near copies."""
    copies = near_duplicates(docs).where("doc_id != component_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def without_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that earlier ones hold."""
    return _recounted(deduplicated(docs), docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without benchmark passages."""
    return _recounted(decontaminated(docs, table(spark, sf_dir, "benchmark")), docs.columns)


def as_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document's subword pieces, and whether they decode to its text."""
    return with_pieces(docs, piece_model(), slice_bytes=PIECE_BYTES)


STAGES = [
    ("toxicity", without_toxic),
    ("near duplicates", one_of_each_group),
    ("repeated passages", without_repeats),
    ("benchmark passages", without_benchmarks),
    ("subword pieces", as_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``sf_dir``."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
