"""Jobs whose result has no SQL statement, checked by brute force or exact rules on the tables."""

from __future__ import annotations

import gzip
import io
import tarfile

import pytest
from pyspark.sql import functions as F

from sqlweave.jobs import clicks, scores, text
from sqlweave.sources.tables import read_table


def test_approx_key_counts_within_five_percent(spark, sf001):
    got = {r.dt: (r.n_rows, r.approx_keys) for r in clicks.approx_daily_key_counts(spark, sf001).collect()}
    exact = clicks.clicks(spark, sf001).groupBy("dt").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("join_key_").alias("k")
    ).collect()
    assert len(got) == len(exact)
    for r in exact:
        n_rows, approx = got[r.dt]
        assert n_rows == r.n
        assert abs(approx - r.k) <= 0.05 * r.k


def test_approx_key_counts_ignore_repeats_and_order(spark, sf001):
    log = clicks.clicks(spark, sf001)
    doubled = log.union(log).repartition(5)
    base = {r.dt: r.k for r in log.groupBy("dt").agg(F.approx_count_distinct("join_key_", 0.01).alias("k")).collect()}
    again = {r.dt: r.k for r in doubled.groupBy("dt").agg(F.approx_count_distinct("join_key_", 0.01).alias("k")).collect()}
    assert base == again


@pytest.mark.parametrize("method", ["select", "rank"])
def test_spread_sample_matches_brute_force(spark, sf001, method):
    got = {r.stratum: r.log_id for r in clicks.spread_sample(spark, sf001, method=method).collect()}
    rows = clicks.clicks(spark, sf001).select("log_id", F.xxhash64(F.lit(42), "log_id").alias("h")).collect()
    ordered = sorted((r.log_id, r.h) for r in rows)
    total, n = len(ordered), 20
    best = {}
    for place, (log_id, h) in enumerate(ordered):
        s = place * n // total
        if s not in best or (h, log_id) < best[s]:
            best[s] = (h, log_id)
    assert got == {s: k for s, (h, k) in best.items()}


def independent_members(content: bytes):
    """Read an archive with the standard library's one-call reader; None when anything is wrong."""
    try:
        raw = gzip.decompress(content)
        with tarfile.open(fileobj=io.BytesIO(raw), mode="r:") as tar:
            out = []
            for m in tar.getmembers():
                if m.isfile():
                    body = tar.extractfile(m).read()
                    if len(body) != m.size:
                        return None
                    out.append((m.name, body.decode("utf-8", errors="replace")))
            end = tar.offset
        tail = raw[end:]
        if len(tail) < 512 or tail.strip(b"\0"):
            return None
        return out
    except Exception:
        return None


def test_archive_ingest_matches_an_independent_reader(spark, sf001):
    got = sorted(tuple(r) for r in text.archive_ingest(spark, sf001).collect())
    want = []
    for r in read_table(spark, sf001, "archive_blobs").select("content").collect():
        members = independent_members(bytes(r.content))
        if members:
            want.extend(members)
    assert got == sorted(want)


def test_archive_token_count_follows_the_line_rules(spark, sf001):
    members = text.archive_ingest(spark, sf001).collect()
    counts = {}
    for m in members:
        lines = m.content_.split("\n")
        if lines and lines[-1] == "":
            lines = lines[:-1]
        for line in lines:
            if line == "":
                tokens = [""]
            else:
                tokens = line.split("\t")
                while tokens and tokens[-1] == "":
                    tokens.pop()
            for t in tokens:
                counts[t] = counts.get(t, 0) + 1
    got = text.archive_token_count(spark, sf001).collect()
    assert {r.token: r.n for r in got} == counts
    assert [(r.n, r.token) for r in got] == sorted(((n, t) for t, n in counts.items()), key=lambda x: (-x[0], x[1]))


def test_user_score_snapshot_days_only_grow(spark, sf001):
    snap = scores.user_score_snapshot(spark, sf001)
    per_day = {r.dt: r.n for r in snap.groupBy("dt").agg(F.count(F.lit(1)).alias("n")).collect()}
    days = sorted(per_day)
    assert all(per_day[a] <= per_day[b] for a, b in zip(days, days[1:]))


def test_day_filter_reaches_the_scan(spark, sf001, tmp_path):
    plan = clicks.catalog_day_slice(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(dt), EqualTo(dt,2024-03-07)]" in plan
    assert "ReadSchema: struct<log_id:bigint,dt:string,event_id:string,click_ts:bigint,join_key_:string>" in plan
    folder = str(tmp_path / "by_day")
    clicks.clicks(spark, sf001).write.partitionBy("dt").parquet(str(tmp_path / "by_day" / "click_log.parquet"))
    plan = clicks.catalog_day_slice(spark, folder)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(dt" in plan
    assert clicks.catalog_day_slice(spark, folder).count() == clicks.catalog_day_slice(spark, sf001).count()


def test_search_click_filters_reach_the_scan(spark, sf001):
    plan = clicks.packed_field_filter(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(page_param), IsNotNull(event_param), In(event_id" in plan


def test_command_line_runner_writes_a_job_result(spark, sf001):
    from sqlweave.__main__ import main
    from sqlweave.session import work_dir

    out = work_dir(spark, "cli-out")
    main(["clicks.top_keys", sf001, "--arg", "k=3", "--output", out, "--format", "parquet"])
    rows = spark.read.parquet(out).orderBy("rank").collect()
    assert [r.rank for r in rows] == [1, 2, 3]
    assert rows[0].n >= rows[1].n >= rows[2].n


def test_scale_settings_size_partitions_from_input():
    from sqlweave.session import scale_settings

    small = scale_settings(10 * 1024**2, cores=8)
    assert small["spark.sql.shuffle.partitions"] == "16"
    big = scale_settings(100 * 1024**4, cores=4000)
    assert big["spark.sql.shuffle.partitions"] == str(100 * 1024**4 // (128 * 1024**2))
    assert big["spark.sql.adaptive.skewJoin.enabled"] == "true"
