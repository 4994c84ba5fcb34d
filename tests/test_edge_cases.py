"""Inputs at the edge: text that is nearly JSON, maps in skewed tables, NULL keys, days far away."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from sqlweave.jobs import reports
from sqlweave.operators.match_flag import match_flag
from sqlweave.operators.relational import except_distinct, intersect_distinct
from sqlweave.operators.sampling import spread_sample
from sqlweave.plans.templates import UnresolvedVariable, fill_template
from sqlweave.session import work_dir


def test_flag_beyond_the_broadcast_limit_takes_maps_and_repeats(spark):
    rows = [(7, {"a": 1})] * 500 + [(i, {"b": i}) for i in range(100, 140)]
    a = spark.createDataFrame(rows, "k long, m map<string,int>").repartition(4)
    b = spark.createDataFrame([(7,), (101,), (999,)], "k long")
    flagged, plan = match_flag(a, b, "k", max_rows=-1)
    assert {(r.k, r.is_joined): r["count"] for r in flagged.groupBy("k", "is_joined").count().collect()} == {
        (k, int(k in (7, 101))): (500 if k == 7 else 1) for k in [7, *range(100, 140)]
    }


def test_sample_with_null_keys_is_complete(spark):
    rows = spark.createDataFrame([(None if i < 30 else i,) for i in range(40)], "k long")
    assert spread_sample(rows, "k", n=8).count() == 8


def test_set_operations_drop_repeats_before_joining(spark):
    a = spark.createDataFrame([(1,), (1,), (None,), (2,)], "k long")
    b = spark.createDataFrame([(1,), (None,), (None,)], "k long")
    assert sorted(r.k or 0 for r in intersect_distinct(a, b).collect()) == [0, 1]
    assert [r.k for r in except_distinct(a, b).collect()] == [2]


def test_none_is_no_value():
    with pytest.raises(UnresolvedVariable):
        fill_template("dt = '${day}'", {"day": None})


def test_reports_read_all_days(spark, sf001):
    folder = work_dir(spark, "late-days")
    for name in ("click_log", "flagged_keys"):
        table = spark.read.parquet(os.path.join(sf001, f"{name}.parquet")).limit(50)
        table.withColumn("dt", F.lit("2031-01-01")).write.parquet(f"{folder}/{name}.parquet")
    for job in (reports.declared_tables_run, reports.shared_table_definitions, reports.custom_transform):
        assert job(spark, folder).count() > 0
