"""Held-out accuracy of the language and quality models, and their odd inputs."""

from __future__ import annotations

import os

import numpy as np
import pytest

from sqlweave.llm import language, quality, queries
from sqlweave.sources.tables import read_table


@pytest.fixture(scope="module")
def sf(data_dir):
    return os.path.join(data_dir, "sf0.1")


def test_held_out_languages(spark, sf):
    truth = read_table(spark, sf, "documents").where("lang is not null and length(text) > 40").select("doc_id", "lang")
    rows = queries.document_languages(spark, sf).where("held_out").join(truth, "doc_id").collect()
    assert len(rows) > 1000
    assert np.mean([r.lang == r.lang_pred for r in rows]) > 0.97


def test_held_out_quality(spark, sf):
    rows = queries.document_quality(spark, sf).where("held_out").join(read_table(spark, sf, "labels"), "doc_id").collect()
    good, bad = ([r.score for r in rows if r.quality == q] for q in (1, 0))
    assert np.mean([g > b for g in good for b in bad]) > 0.95
    assert np.mean([r.predicted == r.quality for r in rows]) > 0.93


def test_pair_sum_equals_the_sum_over_pairs():
    rng = np.random.default_rng(1)
    where, values = np.array([3, 9, 70000 % quality.SLOTS]), np.array([1.0, 0.5, 2.0], np.float32)
    vectors = rng.normal(size=(quality.SLOTS, 4)).astype(np.float32)
    machine = quality.FactorisationMachine(0.25, np.zeros(quality.SLOTS, np.float32), vectors)
    pairs = sum(
        values[i] * values[j] * vectors[where[i]] @ vectors[where[j]] for i in range(3) for j in range(i + 1, 3)
    )
    assert machine.margins(where, values, np.array([0]))[0][0] == pytest.approx(0.25 + pairs, rel=1e-4)


def test_odd_texts(spark):
    # Made-up texts: nothing, no letters, one endless word, and a clashing extra column.
    texts = [(1, None, "en"), (2, "", "en"), (3, "12 !? 3 ½ ² Ⅷ", None), (4, "q" * 300_000, "de"), (5, "the and of", "en"), (6, "der die das", "de")]
    docs = spark.createDataFrame(texts, "doc_id long, text string, lang string").withColumn("score", docs_one())
    found = {r.doc_id: r for r in language.predict_languages(docs, language.fit_languages(docs)).collect()}
    assert [found[k].lang_pred for k in (1, 2, 3, 5, 6)] == ["und", "und", "und", "en", "de"]
    assert all(0 <= r.score <= 1 for r in found.values())
    labels = spark.createDataFrame([(5, 1), (4, 0), (6, None)], "doc_id long, quality int")
    for some in (labels, labels.limit(0)):
        scores = quality.score_quality(docs, quality.fit_quality(docs, some)).collect()
        assert len(scores) == 6 and all(0 <= r.score <= 1 for r in scores)
    none = docs.limit(0)
    assert language.predict_languages(none, language.fit_languages(none)).collect() == []


def test_language_with_one_text_is_learned(spark):
    # Made-up words: one language has many frequent ones, the other a single text of words that occur once.
    rng = np.random.default_rng(4)
    common, rare = (["".join(rng.choice(list(letters), 6)) for _ in range(60)] for letters in ("abcdefg", "mnopqrs"))
    texts = [(i, " ".join(common), "xa") for i in range(20)] + [(99, " ".join(rare), "xb")]
    model = language.fit_languages(spark.createDataFrame(texts, "doc_id long, text string, lang string"), max_words=30)
    predict = model.predictor()
    assert model.languages == ["xa", "xb"]
    assert {predict(w)[0] for w in common} == {"xa"} and {predict(w)[0] for w in rare} == {"xb"}
    assert all(g in model.grams for w in common + rare for size in range(1, 5) for g in model._grams(w, size))


def docs_one():
    from pyspark.sql import functions as F

    return F.lit(1)
