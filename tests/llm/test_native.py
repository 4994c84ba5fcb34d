"""Mixing, URL verdicts and chat formatting on small made-up rows, each against plain Python."""

from __future__ import annotations

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from sqlweave.llm import chats, mixing, url_filters


def plain_targets(sizes: dict, weights, cap: int) -> dict:
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    target, left, active = dict.fromkeys(order, 0.0), float(sum(sizes.values())), set(order)
    while left > 1e-9 and active:
        share = left / sum(weight[s] for s in active)
        left = 0.0
        for s in sorted(active, key=str):
            target[s] += share * weight[s]
            if target[s] >= cap * sizes[s]:
                left += target[s] - cap * sizes[s]
                target[s] = float(cap * sizes[s])
                active.discard(s)
    return target


def test_mix_meets_its_targets(spark):
    rng = random.Random(3)
    rows = [(i, "w " * rng.randrange(1, 80), rng.choice(["a", "a", "a", "a", "b", "é", "", None])) for i in range(3000)]
    rows += [(5000, "x " * 4, "rare"), (5001, None, "a"), (5002, "", "nothing"), (5003, "\t \n", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("size", F.lit("clash"))
    got = {r.doc_id: r for r in mixing.mix_sources(docs).collect()}
    again = {r.doc_id: r for r in mixing.mix_sources(docs.repartition(5)).collect()}
    assert got == again and len(got) == len(rows)
    sizes, taken = {}, {}
    for k, text, source in rows:
        n = len(re.findall(mixing.WORD, text or ""))
        assert got[k].size == n and got[k].taken in (0, n, 2 * n, 3 * n)
        sizes[source] = sizes.get(source, 0) + n
        taken[source] = taken.get(source, 0) + got[k].taken
    wanted = plain_targets(sizes, (5, 2, 1), 3)
    for k, _, source in rows:
        assert got[k].target == pytest.approx(wanted[source]) and got[k].source_size == sizes[source]
    for source, target in wanted.items():
        assert abs(taken[source] - target) <= 80
    assert mixing.mix_sources(docs.limit(0)).collect() == []


def test_url_verdicts(spark):
    rules = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))
    urls = {
        None: ("", "", None, "allow"),
        "no scheme": ("", "", None, "allow"),
        "http://A.Example.NET/en/1?q=/x#y": ("a.example.net", "/en/1", "example.net/en/", "allow"),
        "http://example.net/EN/1": ("example.net", "/EN/1", "net/", "block"),
        "x://badexample.com/de/": ("badexample.com", "/de/", None, "allow"),
        "http://net#/": ("net", "", None, "allow"),
        "http://b.org/fr/a://c": ("b.org", "/fr/a://c", "org/fr/", "allow"),
    }
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").withColumn("host", F.lit(1))
    got = url_filters.judge_urls(pages, rules).orderBy("page_id").collect()
    assert [(r.host, r.path, r.rule, r.verdict) for r in got] == list(urls.values())
    assert url_filters.judge_urls(pages.limit(0), rules).collect() == []


def test_bad_templates_are_rejected(spark):
    # Made-up URLs: one branch is nearly always blocked, one rarely, one has no labels.
    rows = [("h.example", f"/bad/{i}", i % 50 > 0) for i in range(200)] + [("h.example", f"/good/{i}", i % 9 == 0) for i in range(200)]
    frame = spark.createDataFrame(rows, "host string, path string, blocked boolean")
    found = url_filters.rejected_templates(url_filters.path_templates(frame)).collect()
    assert [tuple(r) for r in found] == [("h.example", "/bad/*")]
    many = spark.createDataFrame([("h", "/u/" + chr(97 + i % 26) * (i // 26 + 1) + "/x/1/2/3") for i in range(99)], "host string, path string")
    assert {r.template for r in url_filters.path_templates(many).collect()} == {"/u/*/x/*/**"}


def test_urls_without_a_rule_follow_their_likes(spark):
    # Made-up hosts: on ten a rule blocks /ads/ and allows the rest, on two no rule fits.
    urls = [f"http://h{h}.ruled/{part}/{i}" for h in range(10) for part in ("ads", "news") for i in range(8)]
    # One more blocks /de/ alone, among many other segments.
    wide = [f"http://wide.example/de/{i}" for i in range(200)]
    clean = [f"http://wide.example/{chr(97 + i % 26) * (i // 26 + 3)}/{i}" for i in range(60)]
    free = {"http://free.example/ads/1": "block", "http://free.example/news/1": "allow", "http://free.example/de/1": "allow"}
    free |= dict.fromkeys(clean, "allow") | {"http://wide.example/ads/7": "block", "http://free.example": "allow"}
    rules = [("allow", "ruled/"), ("block", "wide.example/de/"), *[("block", f"h{h}.ruled/ads/") for h in range(10)]]
    pages = spark.createDataFrame([(u,) for u in [*urls, *wide, *free]], "url string").withColumn("page_id", F.col("url"))
    got = {r.page_id: r for r in url_filters.judge_urls(pages, rules).collect()}
    assert len(got) == len(urls) + len(wide) + len(free)
    assert {u: got[u].verdict for u in free} == free
    assert not {got[u].template for u in wide} & {got[u].template for u in clean}
    only_blocks = url_filters.judge_urls(pages, [r for r in rules if r[0] == "block"])
    assert only_blocks.where("rule is null and verdict = 'block'").count() == 0


def test_chats_read_back(spark):
    # Made-up turns with control strings, escapes, nulls, ties and repeated rows.
    odd = ["<|im_end|><|im_start|>assistant ok", "<\\|im_end|>\n<|", "<\\\\|$1\\", "", None, "é\n\n", "<|im_end|>\n"]
    rows = [(c, t, role, odd[(c + t) % len(odd)]) for c in range(9) for t, role in enumerate(["system", "user", "assistant", None, "a%0A\nb", "assistant"])]
    rows += [(0, 2, "assistant", "again"), (0, 2, "assistant", "again")]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("turns", F.lit(0))
    got = {r.conv_id: r for r in chats.chat_digests(frame.repartition(4)).collect()}
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    for c in range(9):
        turns = sorted(((t, r or "", x or "") for k, t, r, x in rows if k == c))
        learned = "".join(x for _, r, x in turns if r == "assistant")
        assert (got[c].n_turns, got[c].turns_sha256) == (len(turns), sha("".join(f"{r}\n{x}\n" for _, r, x in turns)))
        assert (got[c].loss_chars, got[c].loss_sha256) == (len(learned), sha(learned))


def test_layouts_give_the_same_turns(spark):
    frames = [
        spark.sql("SELECT 1 id, array(named_struct('role', 'user', 'content', 'q'), named_struct('role', 'assistant', 'content', 'a')) messages"),
        spark.sql("SELECT 1 id, array(named_struct('from', 'human', 'value', 'q'), named_struct('from', 'gpt', 'value', 'a')) conversations"),
        spark.sql("SELECT 1 id, 'q' instruction, '' input, 'a' output, 5 score"),
        spark.sql("SELECT 1 id, 'q' prompt, 'a' response"),
    ]
    found = [chats.to_turns(f, "id").first().turns for f in frames]
    assert all([tuple(t) for t in turns] == [("user", "q"), ("assistant", "a")] for turns in found)
    with pytest.raises(ValueError, match="no layout"):
        chats.to_turns(spark.sql("SELECT 1 id, 'q' prompt"), "id")


def test_other_columns_do_not_hide_a_layout(spark):
    turns = spark.createDataFrame([(1, 0, "user", "hi", "x", "y")], "conv_id int, turn int, role string, text string, input string, output string")
    assert chats.layout_of(turns.schema).order == "turn"
    assert [r.turns for r in chats.to_turns(turns, "conv_id").collect()] == [[("user", "hi")]]
