"""Property checks: column expressions against plain-Python statements of the same rules.

Each example is a batch of generated strings evaluated in one Spark job.
"""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from sqlweave.functions import packed
from sqlweave.functions.text import replace_blanks, tab_tokens
from sqlweave.jobs.clicks import frequency_definitions
from sqlweave.operators import timeseries
from sqlweave.plans.declared import DeclaredRun, output

LINES = st.lists(st.text(alphabet="ab \t\r\n_:é", max_size=12), min_size=1, max_size=40)
SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def py_tokens(line: str) -> list[str]:
    if line == "":
        return [""]
    parts = line.split("\t")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def py_clean(text: str, rep: str) -> str:
    import re

    out = re.sub("[\t\r\n]", lambda _: rep, text)
    out = re.sub(" {2,}", lambda _: rep, out)
    return out.strip(" ")


@SETTINGS
@given(lines=LINES)
def test_tab_tokens_follow_the_split_rule(spark, lines):
    df = spark.createDataFrame([(s,) for s in lines], "s string")
    got = [r.t for r in df.select(tab_tokens("s").alias("t")).collect()]
    assert got == [py_tokens(s) for s in lines]


@SETTINGS
@given(lines=LINES, rep=st.sampled_from([" ", "", ",", "$1", "\\"]))
def test_replace_blanks_follows_the_rule(spark, lines, rep):
    df = spark.createDataFrame([(s,) for s in lines], "s string")
    got = [r.c for r in df.select(replace_blanks("s", rep).alias("c")).collect()]
    assert got == [py_clean(s, rep) for s in lines]


@SETTINGS
@given(lines=LINES)
def test_packed_parts_follow_python_split(spark, lines):
    df = spark.createDataFrame([(s,) for s in lines], "s string")
    got = df.select(
        packed.before_first("s", ":").alias("prefix"),
        packed.part_count("s", "_").alias("n"),
        packed.part("s", "_", 4).alias("p4"),
    ).collect()
    for s, r in zip(lines, got):
        parts = s.split("_")
        assert r.prefix == s.split(":", 1)[0]
        assert r.n == len(parts)
        assert r.p4 == (parts[4] if len(parts) > 4 else None)


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_shared_table_is_read_from_memory(spark, sf001):
    from sqlweave.jobs.clicks import clicks

    run = DeclaredRun(spark, frequency_definitions(clicks(spark, sf001)), {"date": "2024-03-07"})
    frames = run.build([output("single", to="view"), output("multiple", to="view")])
    assert "InMemoryTableScan" in plan_of(frames["single"])
    run.release()


def test_aggregating_operators_stay_in_the_jvm(spark, sf001):
    from sqlweave.jobs import clicks, scores, spend, text

    for df in [
        scores.map_agg_ordered(spark, sf001),
        scores.map_agg_unordered(spark, sf001),
        spend.sum_product_by_group(spark, sf001),
        text.tab_token_count(spark, sf001),
        clicks.hourly_counts(spark, sf001),
        clicks.volume_batches_by_day(spark, sf001),
    ]:
        plan = plan_of(df)
        assert "Python" not in plan and "ArrowEval" not in plan
        assert "partial_" in plan


def test_hour_grid_has_one_row_per_bucket(spark):
    grid = timeseries.time_buckets(spark, 0, 5 * timeseries.HOUR_MS + 1)
    rows = grid.orderBy("bucket").collect()
    assert [r.bucket for r in rows] == list(range(6))
    assert rows[-1].end_ms == 5 * timeseries.HOUR_MS + 1


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(keys=st.lists(st.integers(min_value=-50, max_value=50), min_size=1, max_size=60),
       n=st.integers(min_value=1, max_value=12))
def test_sampling_methods_agree_on_repeated_keys(spark, keys, n):
    from sqlweave.operators import sampling

    df = spark.createDataFrame([(k,) for k in keys], "id bigint")
    picks = {}
    for method in ("select", "rank"):
        rows = sampling.spread_sample(df, "id", n=n, seed=3, method=method).collect()
        picks[method] = sorted((r.stratum, r.id) for r in rows)
    assert picks["select"] == picks["rank"]
    assert len(picks["rank"]) == min(n, len(keys))


MAP_ROWS = st.lists(
    st.tuples(
        st.integers(min_value=0, max_value=3),                    # group
        st.integers(min_value=0, max_value=4),                    # order value, ties likely
        st.one_of(st.none(), st.dictionaries(
            st.sampled_from(["a", "b", "c"]),
            st.one_of(st.none(), st.integers(min_value=-3, max_value=3).map(float)),
            max_size=3,
        )),
    ),
    min_size=1, max_size=25,
)


def py_merge(rows, ordered: bool):
    out = {}
    for g in {r[0] for r in rows}:
        best = {}
        for _, seq, m in (r for r in rows if r[0] == g):
            for name, value in (m or {}).items():
                rank = (seq if ordered else 0, value is not None, value if value is not None else 0.0)
                if name not in best or rank > best[name][0]:
                    best[name] = (rank, value)
        out[g] = {name: v for name, (_, v) in best.items()}
    return out


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=MAP_ROWS)
def test_map_merges_follow_their_rules(spark, rows):
    from sqlweave.functions.maps import merge_maps_ordered, merge_maps_unordered

    df = spark.createDataFrame(rows, "g int, seq int, m map<string,double>")
    ordered = {r.g: r.m for r in merge_maps_ordered(df, ["g"], "m", "seq").collect()}
    unordered = {r.g: r.m for r in merge_maps_unordered(df, ["g"], "m").collect()}
    assert ordered == py_merge(rows, ordered=True)
    assert unordered == py_merge(rows, ordered=False)


def py_batches(counts, threshold):
    total, batch, out = 0, 0, []
    for n in counts:
        if total > threshold:
            batch, total = batch + 1, 0
        total += n
        out.append(batch)
    return out


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(counts=st.lists(st.integers(min_value=0, max_value=20), min_size=1, max_size=24),
       threshold=st.integers(min_value=0, max_value=30))
def test_volume_batches_follow_the_fold(spark, counts, threshold):
    df = spark.createDataFrame([("d", h, n) for h, n in enumerate(counts)], "dt string, hour int, n bigint")
    got = [r.batch for r in timeseries.volume_batches(df, ["dt"], "hour", "n", threshold).orderBy("hour").collect()]
    assert got == py_batches(counts, threshold)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(a_keys=st.lists(st.one_of(st.none(), st.sampled_from(["x", "y", "z", "X", " x"])), min_size=1, max_size=30),
       b_keys=st.lists(st.one_of(st.none(), st.sampled_from(["x", "y", "w"])), max_size=6),
       shuffle_path=st.booleans())
def test_match_flag_is_null_safe_membership(spark, a_keys, b_keys, shuffle_path):
    from sqlweave.operators import match_flag as mf

    a = spark.createDataFrame(list(enumerate(a_keys)), "pos int, k string")
    b = spark.createDataFrame([(k,) for k in b_keys], "k string")
    out, _ = mf.match_flag(a, b, ["k"], max_rows=-1 if shuffle_path else 2_000_000, max_hot_keys=3)
    got = {r.pos: r.is_joined for r in out.collect()}
    assert got == {i: int(k in set(b_keys)) for i, k in enumerate(a_keys)}


DAY = 86_400_000
START = 1_709_251_200_000  # 2024-03-01 00:00 UTC in epoch milliseconds


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(
    st.tuples(
        st.sampled_from(["k1", "k2"]),
        st.integers(min_value=-1, max_value=4).map(lambda d: START + d * DAY),   # day of the update
        st.integers(min_value=0, max_value=2).map(lambda h: h * 3_600_000),      # hour within it
        st.one_of(st.none(), st.dictionaries(
            st.sampled_from(["a", "b"]),
            st.one_of(st.none(), st.integers(min_value=0, max_value=5).map(float)), max_size=2)),
    ),
    min_size=1, max_size=15,
))
def test_score_snapshot_matches_brute_force(spark, rows):
    from sqlweave.jobs import scores
    from sqlweave.session import work_dir

    folder = work_dir(spark, "snapshot-tables")
    data = [(k, day + hour, m) for k, day, hour, m in rows]
    spark.createDataFrame(data, "join_key_ string, seq bigint, scores map<string,double>") \
        .write.parquet(f"{folder}/score_maps.parquet")
    got = {(r.dt, r.join_key_): r.scores for r in
           scores.user_score_snapshot(spark, folder, "2024-03-01", "2024-03-03").collect()}
    want = {}
    for d, dt in enumerate(["2024-03-01", "2024-03-02", "2024-03-03"]):
        limit = START + (d + 1) * DAY
        for key in {k for k, _, _ in data}:
            seen = [(seq, m) for k, seq, m in data if k == key and seq < limit]
            if not seen:
                continue
            best = {}
            for seq, m in seen:
                for name, value in (m or {}).items():
                    rank = (seq, value is not None, value if value is not None else 0.0)
                    if name not in best or rank > best[name][0]:
                        best[name] = (rank, value)
            want[(dt, key)] = {name: v for name, (_, v) in best.items()}
    assert got == want


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(a_keys=st.lists(st.one_of(st.none(), st.sampled_from(["h", "h", "h", "x", "y"])), min_size=1, max_size=30),
       b_rows=st.lists(st.tuples(st.one_of(st.none(), st.sampled_from(["h", "x", "w"])),
                                 st.one_of(st.none(), st.sampled_from(["r1", "r2"]))), max_size=6),
       limit=st.sampled_from([2_000_000, 2, -1]))
def test_joins_against_key_sets_follow_plain_equality(spark, a_keys, b_rows, limit):
    from sqlweave.operators import relational

    a = spark.createDataFrame(list(enumerate(a_keys)), "pos int, k string")
    b = spark.createDataFrame(b_rows, "k string, reason string")
    b_keys = {k for k, _ in b_rows if k is not None}
    semi = sorted(r.pos for r in relational.semi_join(a, b, ["k"], max_rows=limit).collect())
    anti = sorted(r.pos for r in relational.anti_join(a, b, ["k"], max_rows=limit).collect())
    assert semi == [i for i, k in enumerate(a_keys) if k in b_keys]
    assert anti == [i for i, k in enumerate(a_keys) if k not in b_keys]
    left = relational.skew_left_join(a, b, ["k"], max_rows=limit, max_hot_keys=2)
    want = []
    for i, k in enumerate(a_keys):
        matches = [r for kk, r in b_rows if kk is not None and kk == k]
        want.extend((i, r) for r in matches) if matches else want.append((i, None))
    assert sorted(((r.pos, r.reason) for r in left.collect()), key=str) == sorted(want, key=str)


def _archive(members) -> bytes:
    import io
    import tarfile

    buf = io.BytesIO()
    with tarfile.open(fileobj=buf, mode="w:gz") as tar:
        for name, body in members:
            info = tarfile.TarInfo(name)
            info.size = len(body)
            tar.addfile(info, io.BytesIO(body))
    return buf.getvalue()


@settings(max_examples=200, deadline=None)
@given(members=st.lists(st.tuples(st.text(alphabet="abc/é", min_size=1, max_size=8).filter(lambda n: not n.endswith("/")),
                                  st.binary(max_size=300)), max_size=5),
       cut=st.integers(min_value=0, max_value=2000),
       flip=st.one_of(st.none(), st.integers(min_value=0, max_value=2000)))
def test_archives_give_all_members_or_nothing(members, cut, flip):
    from sqlweave.sources.archive import DamagedArchive, archive_members

    data = _archive(members)
    damaged = data[: min(cut, len(data))] if cut < len(data) else data
    if flip is not None and flip < len(damaged):
        damaged = damaged[:flip] + bytes([damaged[flip] ^ 0xFF]) + damaged[flip + 1:]
    whole = [(name, body.decode("utf-8", errors="replace")) for name, body in members]
    try:
        got = archive_members(damaged)
    except DamagedArchive:
        assert damaged != data
        return
    assert got == whole


@settings(max_examples=300, deadline=None)
@given(parts=st.lists(st.tuples(st.text(alphabet="ab {}$\\' \n", max_size=6),
                                st.sampled_from(["x", "y", "date"])), max_size=5),
       values=st.fixed_dictionaries({k: st.text(alphabet="$\\{}ab ${x}", max_size=6) for k in ["x", "y", "date"]}))
def test_templates_fill_each_name_once_literally(parts, values):
    from sqlweave.plans.templates import fill_template

    template = "".join(text.replace("${", "$ {") + "${" + name + "}" for text, name in parts)
    expected = "".join(text.replace("${", "$ {") + values[name] for text, name in parts)
    assert fill_template(template, values) == expected


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(st.tuples(st.one_of(st.none(), st.text(alphabet="ab é,", max_size=4)),
                               st.one_of(st.none(), st.integers(min_value=-5, max_value=10**12)),
                               st.one_of(st.none(), st.text(alphabet="xy ", max_size=3))),
                     min_size=1, max_size=12))
def test_delimited_text_round_trip_keeps_columns_in_place(spark, rows):
    from sqlweave.session import work_dir
    from sqlweave.sinks.writers import delimited_text_sink
    from sqlweave.sources.files import delimited_text_scan

    df = spark.createDataFrame(rows, "a string, b bigint, c string")
    path = work_dir(spark, "tsv-roundtrip")
    delimited_text_sink(df, path)
    back = delimited_text_scan(spark, path, "a, b, c").collect()
    want = [tuple("" if v is None else str(v) for v in row) for row in rows]
    assert sorted(tuple(r) for r in back) == sorted(want)
