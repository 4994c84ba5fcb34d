"""Similar documents against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from sqlweave.llm import similar_documents as module
from sqlweave.llm.components import components


def brute(rows, width, percent):
    sets = {}
    for k, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[k] = {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()
    root = {k: k for k in sets}

    def find(k):
        while root[k] != k:
            k = root[k]
        return k

    keys = sorted(sets)
    for i, a in enumerate(keys):
        for b in keys[:i]:
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {k: (len(s), find(k)) for k, s in sets.items()}


@pytest.mark.parametrize(("tile", "often"), [(4096, 16), (7, 2)])
def test_groups_equal_those_of_all_pairs(spark, monkeypatch, tile, often):
    monkeypatch.setattr(module, "TILE", tile)
    monkeypatch.setattr(module, "OFTEN", often)
    rng = random.Random(8)
    # Made-up texts: families of near copies around the limit, chains, a shared passage, repeats and odd ones.
    texts = [None, "", " \n", "One two", "one TWO", "two one", "É é", "é é", "x" * 200_000, "x" * 200_000 + " "]
    line = " ".join(f"s{i}" for i in range(30))
    for family in range(12):
        words = [f"w{family}x{rng.randrange(400)}" for _ in range(rng.randrange(20, 150))]
        for _ in range(12):
            copy = list(words)
            for _ in range(rng.randrange(4)):
                copy[rng.randrange(len(copy))] = f"n{rng.random()}"
            if rng.random() < 0.3:
                words = copy
            texts.append(" ".join(copy) + (" " + line if family % 3 == 0 else ""))
    texts += [line + f" tail{i} " * (i % 9) for i in range(40)] + texts[20:30]
    rows = list(enumerate(texts))
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("node", F.lit("clash")).repartition(4)
    got = module.similar_documents(docs).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == brute(rows, 5, 80)


def test_no_rows(spark):
    assert module.similar_documents(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(0, 60)] + [(100, i) for i in range(101, 140)] + [(7, 7), (200, 199), (199, 200)]
    got = {r.node: r.root for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(1, 61)} | {i: 100 for i in range(101, 140)} | {200: 199}
