"""Maps as of a row's time against plain Python, with one key spread over several slices."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from sqlweave.operators.as_of import maps_as_of


def plain(key, at, updates):
    held = {}
    order = lambda v: (0, 0) if v is None else (2, 0) if math.isnan(v) else (1, v)
    for k, seq, scores in sorted((u for u in updates if u[2]), key=lambda u: u[1]):
        if k == key and key is not None and at is not None and seq <= at:
            for name, value in scores.items():
                old = held.get(name)
                if old is None or seq > old[0] or order(value) > order(old[1]):
                    held[name] = (seq, value)
    return {name: "nan" if v is not None and math.isnan(v) else v for name, (_, v) in held.items()}


@pytest.mark.parametrize("coalesce", ["true", "false"])
def test_maps_equal_a_plain_merge(spark, coalesce):
    rng = random.Random(5)
    keys = ["hot"] * 30 + ["a", "b", "B", " b", "", "é", None]
    value = lambda: rng.choice([None, float("nan"), 1.0, 2.0, -1.0])
    scores = lambda: rng.choice([None, {}, *({n: value() for n in rng.sample("pqrs", rng.randrange(1, 4))} for _ in range(5))])
    updates = [(rng.choice(keys), rng.randrange(120), scores()) for _ in range(260)]
    updates += updates[:20] + [("rare", 5, {"only": 1.0})]
    rows = [(i, rng.choice(keys), rng.choice([None, *range(-5, 130)])) for i in range(700)] + [(9999, "rare", 5), (9999, "rare", 5), (9998, "rare", 4)]
    frame = spark.createDataFrame(rows, "id long, key string, at long").withColumn("merged", F.lit("clash"))
    changes = spark.createDataFrame(updates, "key string, seq long, scores map<string,double>")
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, coalesce)
    try:
        got = maps_as_of(frame, changes, "key", "at", "seq", "scores").collect()
    finally:
        spark.conf.set(setting, before)
    assert sorted((r.id, str(r.key), str(r["at"])) for r in got) == sorted((i, str(k), str(t)) for i, k, t in rows)
    for r in got:
        found = {n: "nan" if v is not None and math.isnan(v) else v for n, v in r.scores.items()}
        assert found == plain(r.key, r["at"], updates) and r.merged == "clash"


def test_no_updates_and_no_rows(spark):
    rows = spark.createDataFrame([("a", 1)], "key string, at long")
    none = spark.createDataFrame([], "key string, seq long, scores map<string,double>")
    assert [tuple(r) for r in maps_as_of(rows, none, "key", "at", "seq", "scores").collect()] == [("a", 1, {})]
    assert maps_as_of(rows.limit(0), none, "key", "at", "seq", "scores").collect() == []
