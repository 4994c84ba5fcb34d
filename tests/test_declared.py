"""Declared tables: variables, column groups, unions, null fill, sharing, dry runs and errors."""

from __future__ import annotations

import os

import pandas as pd
import pytest
from pyspark.sql.functions import pandas_udf, udf

from sqlweave.plans.column_groups import ColumnGroups
from sqlweave.plans.declared import DeclarationError, DeclaredRun, Definitions, output
from sqlweave.plans.templates import UnresolvedVariable, fill_template
from sqlweave.session import work_dir


@pytest.fixture()
def daily_ids(spark):
    return spark.createDataFrame(
        [("a", "2024-01-01"), ("b", "2024-01-01"), ("b", "2024-01-01"), ("a", "2024-01-02"), (None, "2024-01-01")],
        "id string, dt string",
    )


def frequency_defs(df, missing_path: str) -> Definitions:
    defs = Definitions()
    defs.frame("ids", df)
    defs.sql("id_count", "SELECT id, count(*) AS n FROM ids WHERE dt = '${date}' GROUP BY id", inputs="ids")
    defs.sql("single", "SELECT id, n FROM id_count WHERE n = 1", inputs="id_count")
    defs.sql("multiple", "SELECT id, n FROM id_count WHERE n > 1", inputs="id_count")
    defs.files("unused", missing_path, "parquet")
    return defs


def test_frequency_split_shares_the_count_table(spark, daily_ids, tmp_path):
    run = DeclaredRun(spark, frequency_defs(daily_ids, str(tmp_path / "absent")), {"date": "2024-01-01"})
    out = run.run([output("single", to="view"), output("multiple", to="view")])
    assert sorted(map(tuple, out["single"].collect()), key=str) == [("a", 1), (None, 1)]
    assert [tuple(r) for r in out["multiple"].collect()] == [("b", 2)]
    assert run.frames.keys() == {"ids", "id_count", "single", "multiple"}
    assert run.persisted == []


def test_only_the_shared_table_is_cached(spark, daily_ids, tmp_path):
    run = DeclaredRun(spark, frequency_defs(daily_ids, str(tmp_path / "absent")), {"date": "2024-01-01"})
    run.build([output("single", to="view"), output("multiple", to="view")])
    assert run.persisted == ["id_count"]
    assert run.frames["id_count"].storageLevel.useMemory
    run.release()
    assert not run.frames["id_count"].storageLevel.useMemory


def test_missing_variable_unknown_input_and_cycle_raise_before_writing(spark, daily_ids, tmp_path):
    target = str(tmp_path / "out")
    defs = frequency_defs(daily_ids, str(tmp_path / "absent"))
    with pytest.raises(UnresolvedVariable):
        DeclaredRun(spark, defs).run([output("o", "single", to="files", path=target, fmt="parquet")])
    assert not os.path.exists(target)
    defs.sql("broken", "SELECT * FROM nowhere", inputs="nowhere")
    with pytest.raises(DeclarationError, match="unknown table 'nowhere'"):
        DeclaredRun(spark, defs, {"date": "x"}).run([output("broken", to="view")])
    defs.sql("c1", "SELECT * FROM c2", inputs="c2")
    defs.sql("c2", "SELECT * FROM c1", inputs="c1")
    with pytest.raises(DeclarationError, match="cycle"):
        DeclaredRun(spark, defs, {"date": "x"}).run([output("c1", to="view")])


def test_sql_that_does_not_analyze_names_the_table(spark, daily_ids):
    defs = Definitions().frame("ids", daily_ids)
    defs.sql("bad", "SELECT no_such_column FROM ids", inputs="ids")
    with pytest.raises(DeclarationError, match="'bad' does not analyze"):
        DeclaredRun(spark, defs).run([output("bad", to="view")])


def test_dry_run_writes_nothing(spark, daily_ids, tmp_path):
    target = str(tmp_path / "out")
    run = DeclaredRun(spark, frequency_defs(daily_ids, str(tmp_path / "absent")), {"date": "2024-01-01"})
    run.run([output("o", "single", to="files", path=target, fmt="parquet")], dry_run=True)
    assert not os.path.exists(target)
    assert run.persisted == []


def test_outputs_write_files_and_text(spark, daily_ids):
    target = work_dir(spark, "declared-out")
    run = DeclaredRun(spark, frequency_defs(daily_ids, "/nonexistent"), {"date": "2024-01-01", "dir": target})
    run.run([
        output("files", "multiple", to="files", path="${dir}/orc"),
        output("text", "single", to="text", path="${dir}/text", separator=","),
    ])
    assert [tuple(r) for r in spark.read.orc(f"{target}/orc").collect()] == [("b", 2)]
    assert sorted(r.value for r in spark.read.text(f"{target}/text").collect()) == [",1", "a,1"]


def test_column_groups_expand_transitively_without_repeats():
    groups = ColumnGroups()
    groups.define("g1", ["col_3", "col_4"])
    groups.define("g2", ["col_5", "col_3"], include=["g1"])
    groups.define("g3", ["col_6"], include=["g2"])
    assert groups.expand("g3") == ["col_6", "col_5", "col_3", "col_4"]
    groups.define("g4", ["a"], include=["g5"])
    groups.define("g5", ["b"], include=["g4"])
    with pytest.raises(ValueError, match="cycle"):
        groups.expand("g4")
    with pytest.raises(KeyError):
        groups.expand("nope")
    with pytest.raises(ValueError, match="twice"):
        groups.define("g1", ["col_4"])
    groups.define("g1", ["col_3", "col_4"])


def test_union_stacks_by_position_and_keeps_duplicates(spark):
    first = spark.createDataFrame([("x", "y"), ("x", "y")], "a string, b string")
    second = spark.createDataFrame([("p", "q")], "b string, a string")
    defs = Definitions().frame("first", first).frame("second", second)
    defs.sql("stacked", "SELECT * FROM both_inputs", inputs="first, second", union="both_inputs")
    out = DeclaredRun(spark, defs).run([output("stacked", to="view")])["stacked"]
    assert out.columns == ["a", "b"]
    assert sorted(tuple(r) for r in out.collect()) == [("p", "q"), ("x", "y"), ("x", "y")]


def test_null_fill_is_opt_in_and_only_touches_strings(spark):
    df = spark.createDataFrame([(1, None, None)], "id bigint, col_1 bigint, col_2 string")
    filled = Definitions().frame("t", df, null_fill="0")
    plain = Definitions().frame("t", df)
    got = DeclaredRun(spark, filled).run([output("t", to="view")])["t"].first()
    assert (got.col_1, got.col_2) == (None, "0")
    got = DeclaredRun(spark, plain).run([output("t", to="view")])["t"].first()
    assert (got.col_1, got.col_2) == (None, None)


def test_transform_receives_union_and_variables(spark):
    a = spark.createDataFrame([(1,)], "x int")
    b = spark.createDataFrame([(2,)], "x int")
    defs = Definitions().frame("a", a).frame("b", b)
    defs.transform("t", lambda ctx: ctx.input().selectExpr(f"x * {ctx.variables['k']} AS y"), inputs="a, b",
                   union="ab")
    out = DeclaredRun(spark, defs, {"k": "10"}).run([output("t", to="view")])["t"]
    assert sorted(r.y for r in out.collect()) == [10, 20]


def test_shared_definitions_merge_and_reject_clashes(spark):
    df = spark.createDataFrame([(1,)], "x int")
    shared = Definitions().frame("base", df).sql("plus", "SELECT x + 1 AS y FROM base", inputs="base")
    job = Definitions().include(shared).include(shared)
    job.sql("twice", "SELECT y * 2 AS z FROM plus", inputs="plus")
    assert DeclaredRun(spark, job).run([output("twice", to="view")])["twice"].first().z == 4
    other = Definitions().sql("plus", "SELECT x + 2 AS y FROM base", inputs="base")
    with pytest.raises(DeclarationError, match="twice"):
        job.include(other)


def test_templates_fill_literally_and_reject_unknown_names():
    assert fill_template("a ${x} b", {"x": "$1 \\n"}) == "a $1 \\n b"
    assert fill_template("x  =  '${d}'", {"d": "2024"}) == "x  =  '2024'"
    assert fill_template("SELECT ${COLUMN_GROUP.g}", {}, {"g": ["a", "b"]}) == "SELECT a, b"
    with pytest.raises(UnresolvedVariable):
        fill_template("${nope}", {})


def test_values_holding_dollar_braces_stay_literal(spark):
    from sqlweave.plans.templates import run_template

    row = run_template(spark, "SELECT '${v}' AS s", {"v": "${other}"}).first()
    assert row.s == "${other}"


def test_user_function_and_variable_in_the_same_sql(spark):
    df = spark.createDataFrame([(" ABC",), ("abc",), ("a B",), (None,)], "k string")
    defs = Definitions().frame("t", df)
    defs.sql("n", "SELECT concat('${p}', norm(k)) AS v FROM t", inputs="t")
    run = DeclaredRun(spark, defs, {"p": "#"}, functions={"norm": "(s STRING) RETURNS STRING RETURN lower(trim(s))"})
    got = [r.v for r in run.run([output("n", to="view")])["n"].collect()]
    assert got == ["#abc", "#abc", "#a b", None]


def test_file_text_and_catalog_sources_with_table_output(spark):
    base = work_dir(spark, "declared-sources")
    spark.createDataFrame([(1, "a"), (2, "b")], "id bigint, k string").write.orc(f"{base}/orc")
    spark.createDataFrame([("a\tx",), ("b",)], "value string").write.text(f"{base}/text")
    spark.createDataFrame([("a", 10)], "k string, w int").createOrReplaceTempView("weights_catalog")
    defs = Definitions()
    defs.files("ids", "${base}/orc")
    defs.text("labels", "${base}/text", "k, label")
    defs.catalog("weights", "SELECT k, w FROM weights_catalog")
    defs.sql(
        "joined",
        "SELECT i.id, i.k, l.label, w.w FROM ids i JOIN labels l ON i.k = l.k LEFT JOIN weights w ON w.k = i.k",
        inputs="ids, labels, weights",
    )
    run = DeclaredRun(spark, defs, {"base": base})
    spark.sql("DROP TABLE IF EXISTS declared_joined_check")
    run.run([output("joined", to="table", target="declared_joined_check", fmt="parquet", path="${base}/table",
                    staging_path="${base}/staged")])
    assert spark.read.parquet(f"{base}/staged").count() == 2
    got = sorted(tuple(r) for r in spark.table("declared_joined_check").collect())
    assert got == [(1, "a", "x", 10), (2, "b", None, None)]


def test_pandas_aggregate_registered_for_sql(spark):
    @pandas_udf("double")
    def spread(v: pd.Series) -> float:
        return float(v.max() - v.min())

    df = spark.createDataFrame([(1, 1.0), (1, 4.0), (2, 2.0)], "g int, v double")
    defs = Definitions().frame("t", df)
    defs.sql("s", "SELECT g, spread(v) AS r FROM t GROUP BY g", inputs="t")
    out = DeclaredRun(spark, defs, functions={"spread": spread}).run([output("s", to="view")])["s"]
    assert {r.g: r.r for r in out.collect()} == {1: 3.0, 2: 0.0}


def test_run_values_override_declared_defaults_everywhere(spark):
    df = spark.createDataFrame([(1,), (2,), (3,)], "x int")
    defs = Definitions().frame("t", df).variable("limit", "1")
    defs.sql("kept", "SELECT x FROM t WHERE x > ${limit}", inputs="t")
    defs.transform("seen", lambda ctx: ctx.input().selectExpr("x", f"'{ctx.variables['limit']}' AS lim"),
                   inputs="kept")
    default = DeclaredRun(spark, defs).run([output("seen", to="view")])["seen"]
    assert sorted((r.x, r.lim) for r in default.collect()) == [(2, "1"), (3, "1")]
    given = DeclaredRun(spark, defs, {"limit": "2"}).run([output("seen", to="view")])["seen"]
    assert sorted((r.x, r.lim) for r in given.collect()) == [(3, "2")]


def test_shared_table_can_be_cut_to_the_checkpoint_folder(spark, daily_ids, tmp_path):
    run = DeclaredRun(spark, frequency_defs(daily_ids, str(tmp_path / "absent")), {"date": "2024-01-01"},
                      share="checkpoint")
    out = run.run([output("single", to="view"), output("multiple", to="view")])
    assert run.persisted == []
    plan = out["multiple"]._jdf.queryExecution().executedPlan().toString()
    assert "Scan ExistingRDD" in plan or "LogicalRDD" in plan
    assert [tuple(r) for r in out["multiple"].collect()] == [("b", 2)]


def test_run_leaves_the_callers_views_and_checks_outputs_first(spark, tmp_path):
    spark.createDataFrame([("mine",)], "who string").createOrReplaceTempView("step")
    defs = Definitions().frame("source", spark.createDataFrame([(1,)], "x int"))
    defs.sql("step", "SELECT x + 1 AS y FROM source", inputs="source")
    run = DeclaredRun(spark, defs)
    assert run.run([output("result", "step", to="view")])["result"].first().y == 2
    assert spark.table("step").first().who == "mine"
    assert not spark.catalog.tableExists("source")
    target = tmp_path / "written"
    with pytest.raises(DeclarationError, match="unknown output kind"):
        run.run([output("step", to="files", path=str(target)), output("other", "step", to="nowhere")])
    assert not target.exists()


def test_returned_shared_table_is_computed_once(spark):
    seen = spark.sparkContext.accumulator(0)

    @udf("int")
    def counted(x):
        seen.add(1)
        return x

    defs = Definitions().frame("t", spark.range(100).select(counted("id").alias("x")))
    defs.sql("shared", "SELECT x, count(*) AS n FROM t GROUP BY x", inputs="t")
    run = DeclaredRun(spark, defs, share="checkpoint")
    out = run.run([output("one", "shared", show=1), output("two", "shared", to="view")])
    assert out["two"].count() == 100
    assert seen.value == 100
