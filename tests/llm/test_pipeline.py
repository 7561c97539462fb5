"""The stages from raw documents to subword pieces, one after the other.

Adds made-up copies and a passage of the benchmark to a small corpus.
"""

from __future__ import annotations

import corpus_pipeline
from pyspark.sql import functions as F

from tests.compare import data_root
from tests.conftest import new_folder


def test_each_stage_keeps_the_columns_and_acts_on_its_documents(spark):
    source, root = data_root("sf0.001"), new_folder("rungs-pipeline-")
    documents = spark.read.parquet(f"{source}/documents.parquet")
    benchmark = spark.read.parquet(f"{source}/benchmark.parquet")
    item = benchmark.where(F.size(F.split("text", " ")) > 30).orderBy("item_id").first()["text"]
    words = [f"plain{i}" for i in range(200)]
    planted = {1_000_001: " ".join(words), 1_000_002: " ".join(words), 1_000_003: " ".join([*words[:199], "other"]),
               1_000_004: f"{' '.join(reversed(words))} {item}"}
    rows = spark.createDataFrame([(i, text, "en", "made-up", len(text)) for i, text in planted.items()],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    documents.unionByName(rows.select(*(F.col(f.name).cast(f.dataType) for f in documents.schema))).write.parquet(
        f"{root}/documents.parquet")
    benchmark.write.parquet(f"{root}/benchmark.parquet")
    spark.read.parquet(f"{source}/labels.parquet").write.parquet(f"{root}/labels.parquet")

    docs, kept = spark.read.parquet(f"{root}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        columns = docs.columns
        docs = stage(spark, docs, root)
        if name != "subword pieces":
            assert docs.columns == columns
            docs = spark.createDataFrame(docs.toArrow())
            kept[name] = {r["doc_id"]: r["text"] for r in docs.where("doc_id > 1000000").collect()}
    assert kept["toxicity"] == planted
    assert kept["near duplicates"] == {i: planted[i] for i in (1_000_001, 1_000_004)}
    assert kept["repeated passages"].keys() == kept["near duplicates"].keys()
    cleaned = kept["benchmark passages"]
    assert cleaned[1_000_001] == planted[1_000_001]
    assert item not in cleaned[1_000_004] and cleaned[1_000_004].startswith("plain199 plain198")
    assert docs.count() > 100 and docs.where("NOT decodes").isEmpty()
