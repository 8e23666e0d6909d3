"""The stages of the corpus pipeline on the smallest tables."""

from __future__ import annotations

import os

import pytest

import corpus_pipeline


def test_stages_keep_columns_and_take_effect(spark, data_dir):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    base = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{base}/documents.parquet")
    kept = docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, base)
        assert after.columns == docs.columns, name
        assert 0 < after.count() <= kept
    secrets = corpus_pipeline.redact_secrets(spark, docs, base)
    assert secrets.where("text like '%[assign]%' and n_chars <> length(text)").count() == 0
    assert corpus_pipeline.run(spark, base).columns == ["doc_id", "source", "token_ids"]
