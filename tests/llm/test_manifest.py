"""Merkle roots and proofs against plain Python."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from sqlweave.llm import manifest


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(leaves: list[str], fanout: int) -> tuple[str, list[list[str]]]:
    """Root of a tree, and the siblings of every leaf from the bottom up."""
    siblings = [[] for _ in leaves]
    nodes = [(leaf, [i]) for i, leaf in enumerate(leaves)]
    while len(nodes) > 1:
        above = []
        for at in range(0, len(nodes), fanout):
            run = nodes[at : at + fanout]
            for k, (_, below) in enumerate(run):
                for i in below:
                    siblings[i] += [d for j, (d, _) in enumerate(run) if j != k]
            above.append((digest(*[d for d, _ in run]), [i for _, below in run for i in below]))
        nodes = above
    return nodes[0][0], siblings


@pytest.mark.parametrize("fanout, levels", [(2, 12), (2, 2), (3, 1), (2, 0)])
def test_proofs_equal_those_of_plain_trees(spark, fanout, levels):
    rng = random.Random(4)
    langs = ["en"] * 60 + ["é"] * 13 + ["", None, "zz"] + ["fr"] * 8
    rows = [(i * 7 % 1000, rng.choice(langs), rng.choice(["", "a:b", "-", "日本", None])) for i in range(300)]
    rows += [(5000, "alone", "x"), (5001, "pair", "x"), (5002, "pair", "x"), (5003, "en", None), (5003, "en", None)]
    frame = spark.createDataFrame(rows, "doc_id long, lang string, text string").withColumn("root", F.lit("clash"))
    frame = frame.withColumn("leaf", manifest.row_digest("doc_id", "text")).withColumnRenamed("root", "__root")
    encoded = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    groups: dict = {}
    for doc_id, lang, text in rows:
        groups.setdefault(lang, []).append((doc_id, digest(encoded(doc_id), encoded(text))))
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: plain_tree([d for _, d in sorted(groups[g])], fanout) for g in order}
    root, tops = plain_tree([trees[g][0] for g in order], fanout)
    want = sorted(
        (str(g), doc_id, leaf, trees[g][0], root, digest(*below, *top))
        for g, top in zip(order, tops, strict=True)
        for (doc_id, leaf), below in zip(sorted(groups[g]), trees[g][1], strict=True)
    )
    found = manifest.merkle_proofs(frame, fanout=fanout, levels=levels)
    changed = found.withColumn("other", F.sha2(F.lit(b"changed"), 256))
    got = changed.select(
        "lang", "doc_id", "leaf", "subroot", "root", manifest.proof_digest().alias("proof"),
        manifest.folded_root("leaf").alias("folded"), manifest.folded_root("other").alias("wrong"), "__root",
    ).collect()
    assert sorted((str(r.lang), *r[1:6]) for r in got) == want
    assert all(r.folded == root != r.wrong and r["__root"] == "clash" for r in got)


def test_no_rows_give_no_proofs(spark):
    none = spark.createDataFrame([], "doc_id long, lang string, leaf string")
    assert manifest.merkle_proofs(none).collect() == []
