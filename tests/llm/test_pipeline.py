"""The corpus pipeline over the smallest tables."""

from __future__ import annotations

import corpus_pipeline


def test_every_stage_takes_effect_and_keeps_the_columns(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    # Made up: a copy, a document that is too short, and one that quotes the benchmark.
    item = spark.read.parquet(f"{small_dir}/benchmark.parquet").first()["text"]
    own = " ".join(f"word{i}" for i in range(300))
    extra = [(9001, own, "en", "a", 1), (9002, own + "!", "en", "b", 1), (9003, "too short", "en", "b", 1), (9004, f"{own[:900]} {item}", "en", "c", 1)]
    docs = docs.unionByName(spark.createDataFrame(extra, "doc_id long, text string, lang string, source string, n_chars int").to(docs.schema))
    left = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.saved(stage(spark, docs, small_dir), "test-stage")
        left.append({r["doc_id"] for r in docs.select("doc_id").collect()})
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    assert 9003 not in left[0] and {9001, 9002, 9004} <= left[0]
    assert left[0] == left[1] > left[2] > left[3]
    assert 9001 in left[3] and 9004 in left[2] and 9004 not in left[3]
    encoded = corpus_pipeline.STAGES[-1][1](spark, docs, small_dir)
    assert {r["doc_id"] for r in encoded.select("doc_id").collect()} == left[3]
