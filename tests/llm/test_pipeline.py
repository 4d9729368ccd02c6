"""The corpus pipeline on the smallest tables: each stage keeps the columns and what it should."""

from __future__ import annotations

import os

import pytest

import corpus_pipeline
from pyspark.sql import functions as F


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names no tokenizer files")
def test_stages_keep_columns_and_order(spark, small_store_dir):
    docs = spark.read.parquet(f"{small_store_dir}/documents.parquet")
    before = docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, small_store_dir).checkpoint()
        assert kept.columns == docs.columns
        assert 0 < kept.count() <= before
        assert kept.join(docs, "doc_id", "left_anti").count() == 0
        docs, before = kept, kept.count()
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, small_store_dir)
    assert pieces.select("doc_id").distinct().count() == before


def test_clashing_columns_and_texts_in_no_known_language(spark, small_store_dir):
    docs = spark.read.parquet(f"{small_store_dir}/documents.parquet")
    odd = {-1: None, -2: "", -3: "Κανένα κείμενο της συλλογής δεν είναι γραμμένο έτσι", -4: "ok"}  # made up
    more = spark.createDataFrame(list(odd.items()), "doc_id long, text string").withColumn("n_chars", F.length("text").cast("long"))
    docs = docs.unionByName(more, allowMissingColumns=True)
    for name in ("_text", "_weight", "_length", "_key", "_whole", "_drops", "row", "score", "evidence", "lang_pred"):
        docs = docs.withColumn(name, F.lit("extra"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, small_store_dir).checkpoint()
        assert kept.columns == docs.columns and kept.filter("_text <> 'extra' or score <> 'extra' or _key <> 'extra'").isEmpty()
        if name == "language":
            assert {r.doc_id for r in docs.join(kept, "doc_id", "left_anti").collect()} == {-1, -2, -3}
        docs = kept
