"""The corpus pipeline over the odd and small tables."""

from __future__ import annotations

import corpus_pipeline
from tests.conftest import data_dir


def test_stages_keep_the_columns_and_take_effect(spark):
    folder = data_dir("sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    out = corpus_pipeline.run(spark, folder)
    assert set(docs.columns) <= set(out.columns)
    ids = {r.doc_id for r in out.select("doc_id").collect()}
    assert 0.5 * docs.count() < len(ids) < docs.count()


def test_empty_documents(spark):
    docs = spark.read.parquet(f"{data_dir('sf0.001')}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, data_dir("sf0.001"))
    assert docs.count() == 0
