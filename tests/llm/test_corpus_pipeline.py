"""The pipeline's stages on the small tables."""

from __future__ import annotations

import os

import pytest

import corpus_pipeline


def test_stages_keep_the_columns_and_only_drop_rows(spark, small_dir, odd_dir):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    for folder in (small_dir, odd_dir):
        docs = spark.read.parquet(f"{folder}/documents.parquet")
        columns, rows = docs.columns, docs.count()
        for name, stage in corpus_pipeline.STAGES[:-1]:
            docs = stage(spark, docs, folder)
            assert docs.columns == columns, name
            assert 0 < docs.count() <= rows, name
            rows = docs.count()
        assert corpus_pipeline.run(spark, folder).count() == rows
