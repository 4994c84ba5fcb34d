"""Repeated passages against a brute-force search of every window."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from sqlweave.llm import repeated_passages
from sqlweave.llm.repeated_passages import cut_repeats, joined_bytes, joined_text


def brute(texts: dict, width: int) -> dict:
    places = defaultdict(list)
    data = {k: (v or "").encode() for k, v in texts.items()}
    for k, b in data.items():
        for i in range(len(b) - width + 1):
            places[b[i : i + width]].append((k, i))
    cut = {k: bytearray(len(b)) for k, b in data.items()}
    for found in places.values():
        if len(found) > 1:
            for k, i in found:
                cut[k][i : i + width] = b"\x01" * width
    out = {}
    for k, b in data.items():
        spans = sum(1 for i, x in enumerate(cut[k]) if x and (i == 0 or not cut[k][i - 1]))
        out[k] = (len(b), sum(cut[k]), spans, bytes(c for c, x in zip(b, cut[k]) if not x))
    return out


@pytest.mark.parametrize("width, common", [(1, 10_000), (7, 10_000), (40, 10_000), (40, 10**9), (40, 100), (40, 1)])
def test_every_repeated_byte_is_cut(spark, monkeypatch, width, common):
    monkeypatch.setattr(repeated_passages, "_COMMON", common)
    rng = random.Random(width)
    # Made-up texts that share stretches, with runs, copies, nulls and non-ASCII letters.
    passage = "".join(rng.choice("abcdé ") for _ in range(90))
    texts = {1: None, 2: "", 3: "a" * 100, 4: "é" * 70, 5: passage, 6: passage, 7: passage[:39], 8: passage[3:44]}
    for k in range(9, 60):
        a, b = sorted(rng.sample(range(90), 2))
        own = "".join(rng.choice("abcdefghij") for _ in range(rng.randrange(60)))
        texts[k] = own + passage[a:b] + own[::-1] + (passage[:b] if k % 7 == 0 else "")
    rows = [(k, t, "x") for k, t in texts.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, first string").repartition(3)
    got = cut_repeats(docs, width=width).withColumn("kept", joined_bytes()).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got} == brute(texts, width)


def test_text_keeps_whole_characters(spark):
    # Made-up texts: the shared part begins inside the two bytes of a letter.
    docs = spark.createDataFrame([(1, "xéabcdefgh"), (2, "yĩabcdefgh"), (3, "plain�")], "doc_id long, text string")
    got = cut_repeats(docs, width=9).select("doc_id", joined_text().alias("t")).collect()
    assert {r.doc_id: r.t for r in got} == {1: "x", 2: "y", 3: "plain�"}


def test_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert cut_repeats(docs).select("doc_id", F.size("pieces")).collect() == []
