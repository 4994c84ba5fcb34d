"""Operators on small hand-built rows, odd rows included."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sqlweave.functions.aggregates import (
    expand_aggregates,
    run_with_aggregates,
    sum_product_macro,
)
from sqlweave.functions.maps import merge_maps_ordered, merge_maps_unordered
from sqlweave.functions.packed import well_formed_click
from sqlweave.functions.text import replace_blanks, tab_tokens
from sqlweave.jobs.text import token_counts
from sqlweave.operators import match_flag as mf
from sqlweave.operators import relational, sampling, timeseries
from sqlweave.sources.files import split_fields

# -- match flag ---------------------------------------------------------------

A_KEYS = ["hot", "hot", "hot", "x", "y", None]
CASES = [
    (["hot", "hot", "z"], "matched", [1, 1, 1, 0, 0, 0]),
    (["hot", "x", None], "unmatched", [1, 1, 1, 1, 0, 1]),
    (["x", "y"], "unmatched", [0, 0, 0, 1, 1, 0]),
    ([], "unmatched", [0, 0, 0, 0, 0, 0]),
]


@pytest.mark.parametrize("b_keys,side,flags", CASES)
@pytest.mark.parametrize("max_rows,max_hot_keys", [(2_000_000, 10_000), (-1, 10_000), (-1, 2)])
def test_match_flag_both_branches(spark, b_keys, side, flags, max_rows, max_hot_keys):
    a = spark.createDataFrame([(i, k, f"payload{i}", "d") for i, k in enumerate(A_KEYS)],
                              "pos int, join_key_ string, payload string, dt string")
    b = spark.createDataFrame([(k, "d") for k in b_keys], "join_key_ string, dt string")
    out, plan = mf.match_flag(a, b, ["join_key_"], "fillIfJoined", max_rows=max_rows, max_hot_keys=max_hot_keys)
    rows = sorted(out.collect(), key=lambda r: r.pos)
    assert [r.fillIfJoined for r in rows] == flags
    assert [r.payload for r in rows] == [f"payload{i}" for i in range(len(A_KEYS))]
    if b_keys:
        assert plan.side == side
    assert plan.broadcast == (max_rows >= 0)


def test_match_flag_ships_keys_by_broadcast(spark):
    a = spark.createDataFrame([(k,) for k in A_KEYS], "join_key_ string")
    b = spark.createDataFrame([("hot",)], "join_key_ string")
    out, _ = mf.match_flag(a, b, ["join_key_"])
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_match_flag_shuffle_path_spreads_a_hot_key(spark):
    rows = [(i, "hot" if i % 3 else f"k{i}") for i in range(300)]
    a = spark.createDataFrame(rows, "pos int, join_key_ string")
    b = spark.createDataFrame([("hot",), ("k3",), (None,)], "join_key_ string")
    out, plan = mf.match_flag(a, b, ["join_key_"], max_rows=-1, max_hot_keys=4)
    assert not plan.broadcast
    got = {r.pos: r.is_joined for r in out.collect()}
    assert got == {i: int(k in ("hot", "k3")) for i, k in rows}
    executed = out._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in executed and "SortMergeJoin" in executed or "ShuffledHashJoin" in executed


@pytest.mark.parametrize("max_rows", [2_000_000, -1])
def test_semi_and_anti_split_rows_exactly(spark, max_rows):
    a = spark.createDataFrame([(1, "k", "d1"), (1, "k", "d1"), (2, None, "d1"), (3, "k", "d2")],
                              "log_id int, join_key_ string, dt string")
    b = spark.createDataFrame([("k", "d1"), ("k", "d1"), (None, "d1")], "join_key_ string, dt string")
    keys = ["dt", "join_key_"]
    semi = sorted(r.log_id for r in relational.semi_join(a, b, keys, max_rows=max_rows).collect())
    anti = sorted(r.log_id for r in relational.anti_join(a, b, keys, max_rows=max_rows).collect())
    assert semi == [1, 1]
    assert anti == [2, 3]


def test_set_operations_treat_null_as_equal(spark):
    a = spark.createDataFrame([("x",), (None,), ("y",)], "k string")
    b = spark.createDataFrame([(None,), ("y",), ("Y",)], "k string")
    assert sorted(map(str, (r.k for r in relational.intersect_distinct(a, b).collect()))) == ["None", "y"]
    assert [r.k for r in relational.except_distinct(a, b).collect()] == ["x"]


def test_union_by_position_rejects_different_widths(spark):
    a = spark.createDataFrame([(1, 2)], "a int, b int")
    with pytest.raises(ValueError):
        relational.union_by_position([a, a.select("a")])


def test_flag_side_sizes_counts_null_as_a_key(spark):
    a = spark.createDataFrame([("d", k) for k in A_KEYS], "dt string, join_key_ string")
    b = spark.createDataFrame([("d", "hot"), ("d", None), ("e", "x")], "dt string, join_key_ string")
    row = mf.flag_side_sizes(a, b, "dt", "join_key_").first()
    assert (row.n_keys, row.n_matched, row.n_unmatched, row.side) == (4, 2, 2, "unmatched")


# -- map merging ---------------------------------------------------------------

MAP_ROWS = [
    (1, 1, {"a": 5.0, "b": 2.0}), (1, 2, {"a": 3.0}), (1, 3, None),
    (2, 1, None),
    (3, 1, {"a": 1.0}), (3, 2, {"a": None}),
    (4, 1, {}),
    (5, 7, {"a": 1.0}), (5, 7, {"a": 4.0}), (5, 7, {"a": None}),
]


@pytest.fixture()
def maps_df(spark):
    return spark.createDataFrame(MAP_ROWS, "g int, seq int, m map<string,double>")


def as_dict(rows, col="m"):
    return {r.g: r[col] for r in rows}


def test_ordered_merge_takes_the_latest_value(maps_df):
    got = as_dict(merge_maps_ordered(maps_df, ["g"], "m", "seq").collect())
    assert got == {1: {"a": 3.0, "b": 2.0}, 2: {}, 3: {"a": None}, 4: {}, 5: {"a": 4.0}}


def test_unordered_merge_takes_the_largest_value(maps_df):
    got = as_dict(merge_maps_unordered(maps_df, ["g"], "m").collect())
    assert got == {1: {"a": 5.0, "b": 2.0}, 2: {}, 3: {"a": 1.0}, 4: {}, 5: {"a": 4.0}}


def test_unordered_merge_ignores_partitioning(maps_df):
    one = as_dict(merge_maps_unordered(maps_df.repartition(1), ["g"], "m").collect())
    many = as_dict(merge_maps_unordered(maps_df.repartition(7, "seq"), ["g"], "m").collect())
    assert one == many


BEST = """(SELECT {key}, name, max(value) AS value, count_if(coalesce(pos, 0) = 0) AS n
  FROM {table} LATERAL VIEW OUTER posexplode(m) AS pos, name, value GROUP BY {key}, name)"""


def test_map_agg_from_sql_next_to_count(spark, maps_df):
    maps_df.createOrReplaceTempView("maps_t")
    best = BEST.format(key="g", table="maps_t")
    rows = run_with_aggregates(
        spark, f"SELECT g, sum(n) AS n, map_agg(name, value) AS m -- don't stop here\nFROM {best} GROUP BY g"
    ).collect()
    assert as_dict(rows) == {1: {"a": 5.0, "b": 2.0}, 2: {}, 3: {"a": 1.0}, 4: {}, 5: {"a": 4.0}}
    assert {r.g: r.n for r in rows} == {1: 3, 2: 1, 3: 2, 4: 1, 5: 3}


def test_map_agg_takes_any_number_of_names(spark):
    rows = spark.range(10_000).selectExpr(
        "if(id % 2 = 0, 'even', null) AS k", "map(concat('n', id div 2), CAST(id AS DOUBLE)) AS m"
    )
    rows.createOrReplaceTempView("many_names")
    best = BEST.format(key="k", table="many_names")
    out = run_with_aggregates(spark, f"SELECT k, map_agg(name, value) AS m, sum(n) AS n FROM {best} GROUP BY k")
    got = {r.k: (r.m, r.n) for r in out.collect()}
    assert got["even"] == ({f"n{i}": 2.0 * i for i in range(5_000)}, 5_000)
    assert got[None] == ({f"n{i}": 2.0 * i + 1 for i in range(5_000)}, 5_000)


def test_map_agg_inside_expressions_and_clauses(spark, maps_df):
    maps_df.createOrReplaceTempView("maps_t")
    best = BEST.format(key="g", table="maps_t")
    out = run_with_aggregates(
        spark,
        f"WITH t AS {best} SELECT size(map_agg(name, value)) AS names, g + 1 AS h FROM t WHERE g < 5 "
        "GROUP BY 2 HAVING sum(n) > 1 ORDER BY h DESC LIMIT 5",
    )
    assert [tuple(r) for r in out.collect()] == [(1, 4), (2, 2)]
    whole = run_with_aggregates(spark, f"SELECT map_agg(name, value) AS m FROM {best} WHERE g > 9")
    assert [r.m for r in whole.collect()] == [{}]
    inner = run_with_aggregates(spark, f"SELECT * FROM (SELECT g, map_agg(name, value) AS m FROM {best} GROUP BY g) WHERE g = 1")
    assert [tuple(r) for r in inner.collect()] == [(1, {"a": 5.0, "b": 2.0})]


def test_sum_product_macro(spark):
    df = spark.createDataFrame([(1, 1, 3), (1, 2, 4), (2, None, 5), (3, 100000, 100000), (4, 5, -2)],
                               "id int, key int, value int")
    df.createOrReplaceTempView("sp_t")
    out = run_with_aggregates(spark, "SELECT id, sum_product(key, value) AS s FROM sp_t GROUP BY id",
                              {"sum_product": sum_product_macro()})
    assert {r.id: r.s for r in out.collect()} == {1: 11, 2: 0, 3: 10_000_000_000, 4: -10}


def test_macro_expansion_handles_nesting_and_quotes():
    macros = {"sum_product": sum_product_macro()}
    sql = expand_aggregates("SELECT sum_product(coalesce(a, 1), b), 'sum_product(x)' FROM t", macros)
    assert "CAST(coalesce(a, 1) AS BIGINT)" in sql
    with pytest.raises(ValueError):
        expand_aggregates("SELECT sum_product(a) FROM t", macros)


# -- text -----------------------------------------------------------------------

def test_tab_fields_and_tokens(spark):
    lines = spark.createDataFrame([("a\tb",), ("a",), ("a\t\tb\t",), ("",), ("\t\t",)], "value string")
    fields = [tuple(r) for r in split_fields(lines, "c1, c2").collect()]
    assert fields == [("a", "b"), ("a", None), ("a", ""), ("", None), ("", "")]
    tokens = [r.t for r in lines.select(tab_tokens("value").alias("t")).collect()]
    assert tokens == [["a", "b"], ["a"], ["a", "", "b"], [""], []]
    counts = [tuple(r) for r in token_counts(lines).collect()]
    assert counts == [("a", 3), ("", 2), ("b", 2)]


SAMPLE_TEXT = "hi  scala   hello   \n\r   \n  world"


@pytest.mark.parametrize(
    "replacement,collapse,expected",
    [(" ", False, "hi scala hello world"), ("", False, "hiscalahelloworld"),
     (",", False, "hi,scala,hello,,,,,,world"), (",", True, "hi,scala,hello,world"),
     ("$1\\", False, "hi$1\\scala$1\\hello$1\\$1\\$1\\$1\\$1\\$1\\world")],
)
def test_replace_blanks(spark, replacement, collapse, expected):
    df = spark.createDataFrame([(SAMPLE_TEXT,), (None,), ("　 a 　",)], "s string")
    got = [r.c for r in df.select(replace_blanks("s", replacement, collapse).alias("c")).collect()]
    assert got[0] == expected
    assert got[1] is None
    assert got[2] == "　 a 　"


def test_well_formed_click_predicate(spark):
    rows = [
        ("SearchList_ItemClick", "search:a_b_c_d", "1_2_3_4_5", True),
        ("SearchList_ItemClick", "search:a_b", "1_2_3_4_5", False),
        ("SearchList_ItemClick", "browse:a_b_c_d", "1_2_3_4_5", False),
        ("SearchList_ItemClick", "search:a_b_c_d", "_2_3_4_5", False),
        ("SearchList_ItemClick", "search_a_b_c_d", "1_2_3_4_5", False),
        ("searchlist_itemclick", "search:a_b_c_d", "1_2_3_4_5", False),
        ("SearchList_ItemClick", "search:0000_0000_none_0", "1_2_3_4_5", False),
        ("SearchList_ItemClick", "search:a_b_c_", "1_2_3_4_", True),
        (None, "search:a_b_c_d", "1_2_3_4_5", False),
        ("SearchList_ItemClick", None, "1_2_3_4_5", False),
    ]
    df = spark.createDataFrame(rows, "event_id string, page_param string, event_param string, want boolean")
    ok = F.coalesce(well_formed_click(), F.lit(False))
    got = [(r.want, r.ok) for r in df.select("want", ok.alias("ok")).collect()]
    assert all(w == o for w, o in got)


# -- hours, batches, sampling ------------------------------------------------------

def test_hourly_counts_give_zero_to_empty_hours(spark):
    df = spark.createDataFrame([(0,), (3599999,), (3600000 * 5,), (None,)], "ts bigint")
    out = timeseries.hourly_counts(spark, df, "ts", 0, 3 * 3600000).orderBy("bucket").collect()
    assert [(r.bucket, r.n) for r in out] == [(0, 2), (1, 0), (2, 0)]
    df = spark.createDataFrame([(0,), (3599999,), (3600000,)], "ts bigint")
    out = timeseries.hourly_counts(spark, df, "ts", 0, 3 * 3600000).orderBy("bucket").collect()
    assert [r.n for r in out] == [2, 1, 0]


def test_volume_batches_reset_after_passing_the_threshold(spark):
    counts = spark.createDataFrame([("d", h, n) for h, n in enumerate([6, 4, 1, 10, 1, 2])],
                                   "dt string, hour int, n bigint")
    out = timeseries.volume_batches(counts, ["dt"], "hour", "n", 10).orderBy("hour").collect()
    assert [r.batch for r in out] == [0, 0, 0, 1, 1, 2]


def brute_spread(ids: list[int], n: int, hashes: dict[int, int]) -> dict[int, int]:
    ordered = sorted(ids)
    total = len(ordered)
    best: dict[int, tuple[int, int]] = {}
    for r, key in enumerate(ordered):
        s = r * n // total
        cand = (hashes[key], key)
        if s not in best or cand < best[s]:
            best[s] = cand
    return {s: k for s, (h, k) in best.items()}


@pytest.mark.parametrize("total", [5, 20, 30, 31, 100])
@pytest.mark.parametrize("method", ["select", "rank"])
def test_spread_sample_one_row_per_stratum(spark, total, method):
    df = spark.range(total).select(F.col("id"), (F.col("id") % 3).alias("payload"))
    got = sampling.spread_sample(df, "id", n=20, seed=42, method=method)
    rows = {r.stratum: r.id for r in got.collect()}
    again = {r.stratum: r.id for r in sampling.spread_sample(df.repartition(5), "id", 20, 42, method=method).collect()}
    assert len(rows) == min(20, total)
    assert rows == again
    hashes = {r.id: r.h for r in df.select("id", F.xxhash64(F.lit(42), "id").alias("h")).collect()}
    assert rows == brute_spread(list(range(total)), 20, hashes)


@pytest.mark.parametrize("method", ["select", "rank"])
def test_spread_sample_with_copies(spark, method):
    data = [(1,)] * 7 + [(2,), (3,), (3,)]
    df = spark.createDataFrame(data, "id bigint")
    rows = sorted((r.stratum, r.id) for r in sampling.spread_sample(df, "id", n=4, seed=1, method=method).collect())
    hashes = {r.id: r.h for r in df.select("id", F.xxhash64(F.lit(1), "id").alias("h")).distinct().collect()}
    assert rows == sorted(brute_spread([d[0] for d in data], 4, hashes).items())


@pytest.mark.parametrize("n", [3, 20, 64])
def test_selection_and_ranking_agree(spark, n):
    # Keys with wide gaps, negative values and one key holding a third of the rows.
    keys = [i * 1_000_003 - 5_000_000 for i in range(200)] + [7] * 100 + [2**40 + i for i in range(20)]
    df = spark.createDataFrame([(k, f"p{k}") for k in keys], "id bigint, payload string")
    selected = {r.stratum: r.id for r in sampling.spread_sample(df, "id", n=n, seed=9, method="select").collect()}
    ranked = {r.stratum: r.id for r in
              sampling._join_back(df, "id", sampling._ranked_strata(df, "id", n, 9, None)).collect()}
    assert selected == ranked
    assert sorted(selected) == list(range(n))


@pytest.mark.parametrize("max_rows,max_hot_keys", [(2_000_000, 10_000), (-1, 10_000), (-1, 3), (3, 3)])
def test_skew_left_join_matches_a_plain_left_join(spark, max_rows, max_hot_keys):
    a_rows = [(i, "hot" if i % 2 else f"k{i % 7}") for i in range(60)] + [(100, None)]
    b_rows = [("hot", "r1", 1), ("hot", None, 2), ("k2", "r3", 3), ("k9", "r4", 4), (None, "r5", 5)]
    a = spark.createDataFrame(a_rows, "log_id int, join_key_ string")
    b = spark.createDataFrame(b_rows, "join_key_ string, reason string, listed_ms bigint")
    got = relational.skew_left_join(a, b, ["join_key_"], max_rows=max_rows, max_hot_keys=max_hot_keys)
    want = a.join(b, on=["join_key_"], how="left")
    cols = ["log_id", "join_key_", "reason", "listed_ms"]
    assert sorted(map(tuple, got.select(cols).collect()), key=str) == \
        sorted(map(tuple, want.select(cols).collect()), key=str)


@pytest.mark.parametrize("max_rows", [2_000_000, -1])
def test_match_flag_on_integer_and_composite_keys(spark, max_rows):
    a = spark.createDataFrame(
        [(1, 10, "x"), (2, 10, "y"), (3, None, "x"), (4, 20, None), (5, 10, "x")],
        "pos int, k bigint, d string",
    )
    b = spark.createDataFrame([(10, "x"), (None, "x"), (20, "z")], "k bigint, d string")
    one, _ = mf.match_flag(a, b, ["k"], max_rows=max_rows)
    assert {r.pos: r.is_joined for r in one.collect()} == {1: 1, 2: 1, 3: 1, 4: 1, 5: 1}
    two, _ = mf.match_flag(a, b, ["k", "d"], max_rows=max_rows)
    assert {r.pos: r.is_joined for r in two.collect()} == {1: 1, 2: 0, 3: 1, 4: 0, 5: 1}


def test_spread_sample_with_fewer_rows_than_strata_skips_empty_strata(spark):
    # Two copies of one row and n = 4: places 0 and 1 fall in strata 0 and 2.
    df = spark.createDataFrame([(0,), (0,)], "id bigint")
    got = sorted((r.stratum, r.id) for r in sampling.spread_sample(df, "id", n=4, seed=3).collect())
    assert got == [(0, 0), (2, 0)]
