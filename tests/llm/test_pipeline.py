"""Each stage of the pipeline acts on what the one before kept."""

from __future__ import annotations

import os

import pytest

import corpus_pipeline


def test_stages_keep_columns_and_drop_rows(spark, small_dir):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    table = docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, small_dir)
        assert kept.columns == table.columns
        kept = corpus_pipeline.materialize(kept, name)
        assert 0.5 * docs.count() < kept.count() < docs.count(), name
        docs = kept
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, small_dir)
    assert packed.select("doc_id").distinct().count() == docs.count()


def test_documents_without_id_are_judged_too(spark, data_root):
    """Null ids, here with made-up texts, give no way past a stage."""
    table = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    item = spark.read.parquet(f"{data_root}/sf0.01/benchmark.parquet").filter("text is not null").first().text
    texts = [f"Some words before. {item} Some words after.", "a clean text about boats and harbours", "a clean text about boats and harbours", None]
    extra = spark.createDataFrame([(None, t) for t in texts], "doc_id bigint, text string")
    docs = table.unionByName(extra, allowMissingColumns=True)
    kept = corpus_pipeline.drop_benchmark(spark, docs, f"{data_root}/sf0.01").filter("doc_id is null")
    assert sorted(r.text or "" for r in kept.select("text").collect()) == sorted(t or "" for t in texts[1:])
    assert corpus_pipeline.drop_copies(spark, extra, "").count() == 3
