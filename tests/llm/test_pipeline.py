"""The whole pipeline on small tables."""

from __future__ import annotations

import os

import corpus_pipeline
from sqlweave.llm.shared import stored
from sqlweave.sources.tables import read_table


def test_stages_keep_clean_documents(spark, data_dir):
    sf = os.path.join(data_dir, "sf0.01")
    docs = read_table(spark, sf, "documents")
    labels = {r.doc_id: r.quality for r in read_table(spark, sf, "labels").collect()}
    for _, stage in corpus_pipeline.STAGES[:-1]:
        before, docs = docs, stored(stage(spark, docs, sf), "test-stage")
        assert docs.columns == before.columns
        kept = {r.doc_id for r in docs.select("doc_id").collect()}
        if stage is corpus_pipeline.drop_bad_texts:
            good = [k for k, q in labels.items() if q == 1]
            bad = [k for k, q in labels.items() if q == 0]
            assert sum(k in kept for k in good) >= 0.97 * len(good) and sum(k in kept for k in bad) <= 0.2 * len(bad)
        else:
            assert len(kept) >= 0.85 * before.count()
    mixed = corpus_pipeline.mix(spark, docs, sf)
    assert mixed.columns == [*docs.columns, "copy"] and mixed.agg({"copy": "max"}).first()[0] <= 3


def test_odd_tables(spark, data_dir):
    assert corpus_pipeline.run(spark, os.path.join(data_dir, "odd")).count() > 0


def test_mix_repeats_equal_rows_alike_whatever_the_columns(spark):
    rows = [(1, "a b c", "x", 7, 8, 9), (1, "a b c", "x", 7, 8, 9), (None, "d e", None, 1, 2, 3), (3, None, "x", 1, 2, 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, copies int, copy int, size int")
    mixed = corpus_pipeline.mix(spark, docs, "")
    assert mixed.columns == ["doc_id", "text", "source", "copies", "size", "copy"]
    numbers = {}
    for r in mixed.collect():
        numbers.setdefault(r.doc_id, []).append(r["copy"])
    assert sorted(numbers.get(1, [])) == sorted([*range(1, max(numbers.get(1, [0])) + 1)] * 2)
    assert corpus_pipeline.mix(spark, docs.limit(0), "").count() == 0
