"""Benchmark overlap against a brute-force search of every window."""

from __future__ import annotations

import random

import pytest

from sqlweave.llm.benchmark_overlap import find_overlap, hit_words, remove_overlap, words_of


def brute(docs, items, window):
    out = {}
    for k, text in docs:
        words = words_of((text or "").encode())
        hit, found = set(), set()
        for item, body in items:
            target = words_of((body or "").encode())
            size = min(window, len(target))
            wanted = {tuple(target[i : i + size]) for i in range(len(target) - size + 1)} if size else set()
            for i in range(len(words) - size + 1):
                if tuple(words[i : i + size]) in wanted:
                    hit.update(range(i, i + size))
                    found.add(str(item))
        out[k] = (len(words), len(hit), sorted(found))
    return out


@pytest.mark.parametrize("block_bytes", [1 << 20, 120])
def test_every_hit_word_is_found(spark, block_bytes):
    rng = random.Random(5)
    # Made-up word sequences over a tiny vocabulary, so that runs of all lengths match.
    some = lambda n, v="abc": " ".join(rng.choice(v) for _ in range(n))
    items = [(i, some(rng.randrange(1, 14), "abcd")) for i in range(25)] + [(90, None), (91, "..."), (92, "Ünï x"), (92, "q")]
    docs = [(i, some(rng.randrange(0, 60), "abcde")) for i in range(120)] + [(200, None), (201, "ÜNÏ, x. ünï"), (202, "Ünï-X q")]
    got = find_overlap(
        spark.createDataFrame(docs, "doc_id long, text string").repartition(3),
        spark.createDataFrame(items, "item_id long, text string"),
        window=5, block_bytes=block_bytes,
    ).select("doc_id", "n_words", hit_words().alias("n"), "items").collect()
    assert {r.doc_id: (r.n_words, r.n, r["items"]) for r in got} == brute(docs, items, 5)


def test_removal_cuts_hits_and_drops_mostly_copied_texts(spark):
    item = "one two three four five six seven eight nine ten eleven"
    docs = [(1, "Été: " + item.upper() + "! and " + "more " * 20, 7), (2, item + " x", 8), (3, "clean  text\n", None), (4, None, 1)]
    frame = spark.createDataFrame(docs, "doc_id long, text string, spans int")
    got = remove_overlap(frame, spark.createDataFrame([(1, item)], "item_id long, text string"))
    assert {r.doc_id: r.text for r in got.collect()} == {1: "Été: ! and " + "more " * 20, 3: "clean  text\n", 4: None}
    assert got.columns == ["doc_id", "text", "spans"]


@pytest.mark.parametrize("block_bytes", [1 << 20, 40])
def test_repeated_ids_and_rows_stay_apart(spark, block_bytes):
    items = [(i, f"a{i} b c d e") for i in range(6)]
    docs = [(1, "a1 b c d e x"), (1, "a1 b c d e x"), (1, "x"), (None, "a2 b c d e"), (None, None)]
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    got = find_overlap(frame, spark.createDataFrame(items, "item_id long, text string"), window=5, block_bytes=block_bytes)
    found = [(r.doc_id, r.n_words, r.n) for r in got.select("doc_id", "n_words", hit_words().alias("n")).collect()]
    assert sorted(found, key=str) == sorted([(1, 6, 5), (1, 6, 5), (1, 1, 0), (None, 5, 5), (None, 0, 0)], key=str)


def test_removal_keeps_repeated_rows_and_clashing_columns(spark):
    item = "one two three four five six seven eight nine ten"
    docs = [(1, item + " more" * 12, 1, 2)] * 2 + [(1, "other", 3, 4), (None, item, 5, 6), (None, "", 7, 8)]
    frame = spark.createDataFrame(docs, "doc_id long, text string, n_words int, digest int")
    items = spark.createDataFrame([(1, item)], "item_id long, text string")
    want = [(1, " more" * 12, 1, 2)] * 2 + [(1, "other", 3, 4), (None, "", 7, 8)]
    assert sorted(map(tuple, remove_overlap(frame, items).collect()), key=str) == sorted(want, key=str)
    assert remove_overlap(frame.limit(0), items).collect() == []
    assert remove_overlap(frame, items.limit(0)).count() == 5
