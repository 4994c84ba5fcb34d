"""Long series worked on in slices, against plain folds over all rows; the rows are made up."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from sqlweave.operators.key_filter import match_flag_large
from sqlweave.operators.slices import proportional_sample, sessions
from sqlweave.operators.volume_ranges import volume_ranges


def plain_ranges(times: list, threshold: int) -> list[tuple]:
    out, total, batch = {}, 0, 0
    for at, n in sorted(Counter(t for t in times if t is not None).items()):
        if total > threshold:
            batch, total = batch + 1, 0
        total += n
        first, _, rows = out.get(batch, (at, at, 0))
        out[batch] = (first, at, rows + n)
    return [(batch, *found) for batch, found in sorted(out.items())]


@pytest.mark.parametrize("threshold", [0, 1, 7, 60, 5000])
def test_ranges_equal_the_fold(spark, threshold):
    rng = random.Random(threshold)
    times = [rng.randrange(-300, 300) for _ in range(900)] + [5] * 200 + [None] * 3
    got = volume_ranges(spark.createDataFrame([(t,) for t in times], "t long"), "t", threshold).orderBy("batch").collect()
    assert [tuple(r) for r in got] == plain_ranges(times, threshold)


def test_ranges_of_the_example_and_of_nothing(spark):
    times = [t for t, n in enumerate((60, 50, 1, 200, 3)) for _ in range(n)]
    frame = spark.createDataFrame([(t,) for t in times], "t long")
    assert [r.n for r in volume_ranges(frame, "t", 100).orderBy("batch").collect()] == [110, 201, 3]
    assert volume_ranges(frame.limit(0), "t", 100).collect() == []


@pytest.mark.parametrize("n", [1, 3, 50, 399, 400])
def test_sample_has_one_row_of_every_stratum(spark, n):
    rng = random.Random(n)
    rows = [(rng.choice(["hot"] * 6 + ["a", "A", "é", "", None]), rng.randrange(200)) for _ in range(400)]
    frame = spark.createDataFrame(rows, "k string, i long")
    got = proportional_sample(frame, n, "k", "i").orderBy("stratum").collect()
    again = proportional_sample(frame.repartition(3), n, "k", "i").orderBy("stratum").collect()
    assert got == again and [r.stratum for r in got] == list(range(n))
    ordered = sorted(rows, key=lambda r: (r[0] is not None, (r[0] or "").encode(), r[1]))
    for r in got:
        assert (r.k, r.i) in [row for place, row in enumerate(ordered) if place * n // 400 == r.stratum]
    if n == 50:
        assert proportional_sample(frame, n, "k", "i", seed=1).orderBy("stratum").collect() != got


@pytest.mark.parametrize("gap", [10, 4000])
def test_sessions_go_on_from_slice_to_slice(spark, gap):
    rng = random.Random(4)
    rows = [(rng.choice(["hot"] * 8 + ["a", "A", None]), rng.choice([None, *range(0, 4000, 5)])) for _ in range(1200)]
    rows += [("long", t) for t in range(0, 3000, 10)] + [("edge", 0), ("edge", 10), ("edge", 21)]
    want, last = [], None
    for key, at in sorted(r for r in rows if None not in r):
        if last == key and at - want[-1][2] <= gap:
            want[-1][2:] = [at, want[-1][3] + 1]
        else:
            want.append([key, at, at, 1])
        last = key
    got = sessions(spark.createDataFrame(rows, "k string, t long"), "k", "t", gap).collect()
    assert sorted(map(list, got)) == want


def test_only_sessions_cut_by_slices_are_moved_again(spark):
    rows = spark.createDataFrame([("a", 1), ("a", 2), ("b", 50)], "k string, t long")
    plan = sessions(rows, "k", "t", 10)._jdf.queryExecution().executedPlan().toString()
    all_sessions = plan.partition("BroadcastExchange")[0]
    assert "Scan ExistingRDD" in all_sessions and "Exchange" not in all_sessions
    assert sessions(rows.limit(0), "k", "t", 10).collect() == []


@pytest.mark.parametrize(("max_rows", "max_bits"), [(1_000_000, 1 << 29), (0, 1 << 29), (0, 64)])
def test_flags_are_exact_however_few_bits_there_are(spark, max_rows, max_bits):
    rows = [(7, {"a": "1"})] * 400 + [(i, None) for i in range(300)] + [(None, {})] * 2
    a = spark.createDataFrame(rows, "k long, m map<string,string>").repartition(4)
    for listed in ([*range(0, 600, 2), 7, 7], [None, 3], []):
        b = spark.createDataFrame([(k,) for k in listed], "k long")
        got = match_flag_large(a, b, "k", max_rows=max_rows, max_bits=max_bits).collect()
        assert Counter((r.k, str(r.m), r.is_joined) for r in got) == Counter((k, str(m), int(k in listed)) for k, m in rows)
    with pytest.raises(ValueError, match="type"):
        match_flag_large(a, a.select(F.col("k").cast("string")), "k")
