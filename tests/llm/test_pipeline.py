"""The corpus pipeline: its stages, what they keep, and an empty table."""

from __future__ import annotations

import os

import pytest

import corpus_pipeline


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.001")


def test_stages_keep_columns_and_only_drop_documents(spark, tables):
    docs = spark.read.parquet(os.path.join(tables, "documents.parquet"))
    columns, ids = docs.columns, {r.doc_id for r in docs.select("doc_id").collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(spark, stage(spark, docs, tables), "test-stage")
        kept = [r.doc_id for r in docs.select("doc_id").collect()]
        assert docs.columns == columns, name
        assert kept and len(kept) == len(set(kept)) and set(kept) <= ids, name
        ids = set(kept)
    encoded = corpus_pipeline.STAGES[-1][1](spark, docs, tables).collect()
    assert {r.doc_id for r in encoded} == ids and all(r.lossless for r in encoded)


def test_empty_table(spark, tables):
    docs = spark.read.parquet(os.path.join(tables, "documents.parquet")).limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.stored(spark, stage(spark, docs, tables), "test-stage")
    assert docs.count() == 0
