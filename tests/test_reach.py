"""Visitors of ranges of days against exact counts."""

from __future__ import annotations

import os

import pytest

from sqlweave.jobs.visits import visitor_reach_by_range
from sqlweave.operators.reach import reach_by_range, store_daily_sketches
from sqlweave.session import work_dir
from sqlweave.sources.tables import read_table


def exact(rows) -> dict:
    days = sorted({dt for _, dt in rows})
    return {(a, b): len({v for v, dt in rows if v is not None and a <= dt <= b}) for a in days for b in days if a <= b}


def test_every_range_is_within_its_error(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    want = exact({tuple(r) for r in read_table(spark, root, "visits").select("visitor_id", "dt").distinct().collect()})
    got = visitor_reach_by_range(spark, root).collect()
    assert len(got) == len(want)
    for r in got:
        assert r.approx_visitors == pytest.approx(want[r.from_dt, r.to_dt], rel=0.05)


def test_days_can_be_replaced(spark):
    path = work_dir(spark, "test-sketches")
    frame = lambda rows: spark.createDataFrame(rows, "visitor_id long, dt string")
    store_daily_sketches(frame([(1, "a"), (1, "a"), (2, "a"), (2, "b"), (None, "c")]), path)
    store_daily_sketches(frame([(3, "b"), (1, "b")]), path)
    got = {(r.from_dt, r.to_dt): r.approx_visitors for r in reach_by_range(spark, path).collect()}
    assert got == {("a", "a"): 2, ("a", "b"): 3, ("a", "c"): 3, ("b", "b"): 2, ("b", "c"): 2, ("c", "c"): 0}
