"""Jobs merging per-key score maps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sqlweave.functions import maps
from sqlweave.operators.as_of import maps_as_of
from sqlweave.operators.timeseries import DAY_MS, epoch_ms
from sqlweave.plans.declared import DeclaredRun, Definitions, output
from sqlweave.sources.tables import read_table


def score_maps(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "score_maps")


def map_agg_ordered(spark: SparkSession, root: str) -> DataFrame:
    """Per key, the merged score map in update order: the latest value wins per score name."""
    return maps.merge_maps_ordered(score_maps(spark, root), ["join_key_"], "scores", "seq")


def map_agg_unordered(spark: SparkSession, root: str) -> DataFrame:
    """Per key, the merged score map with the largest value per score name."""
    return maps.merge_maps_unordered(score_maps(spark, root), ["join_key_"], "scores")


def map_agg_in_sql(spark: SparkSession, root: str) -> DataFrame:
    """``map_agg`` called by name from table SQL next to ordinary aggregates.

    The first table keeps the largest value of each key and score name, and counts
    every row once; the second gathers one entry per name. Both combine
    map-side, so neither rows nor names of a key are limited.
    """
    defs = Definitions()
    defs.frame("score_maps", score_maps(spark, root))
    defs.sql(
        "best",
        "SELECT join_key_, name, max(value) AS value, count_if(coalesce(pos, 0) = 0) AS n "
        "FROM score_maps LATERAL VIEW OUTER posexplode(scores) AS pos, name, value GROUP BY join_key_, name",
        inputs="score_maps",
    )
    defs.sql(
        "merged",
        "SELECT join_key_, sum(n) AS n, map_agg(name, value) AS scores FROM best GROUP BY join_key_",
        inputs="best",
    )
    return DeclaredRun(spark, defs).run([output("merged", to="view")])["merged"]


def user_score_snapshot(
    spark: SparkSession, root: str, first_day: str = "2024-03-01", last_day: str = "2024-03-14"
) -> DataFrame:
    """For each day, every key's merged score map as of that day's end (latest value per name).

    Rows are first reduced to one winner per (key, score name, day of
    update); a running maximum per (key, name) over days then carries each
    name's latest value forward, and each winner is spread over the days until
    the next update. Work grows with updates and output rows, never with
    days times rows.
    """
    start = epoch_ms(first_day)
    n_days = (epoch_ms(last_day) - start) // DAY_MS + 1
    # Updates after the last day never count; a plain bound lets the scan skip them.
    entries = score_maps(spark, root).where(F.col("seq") < F.lit(start + n_days * DAY_MS)).select(
        "join_key_", "seq", F.explode_outer("scores").alias(maps.NAME, maps.VALUE)
    )
    day_idx = F.greatest(F.floor((F.col("seq") - F.lit(start)) / F.lit(DAY_MS)), F.lit(0)).cast("int")
    per_day = (
        entries.withColumn("d", day_idx)
        .where(F.col("d") < n_days)
        .groupBy("join_key_", maps.NAME, "d")
        .agg(F.max(maps.latest_struct("seq")).alias("best"))
    )
    w = Window.partitionBy("join_key_", maps.NAME).orderBy("d")
    running = per_day.select(
        "join_key_",
        maps.NAME,
        "d",
        F.max("best").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("best"),
        F.coalesce(F.lead("d").over(w), F.lit(n_days)).alias("next_d"),
    )
    spread = running.select(
        "join_key_", maps.NAME, "best", F.explode(F.sequence("d", F.col("next_d") - 1)).alias("d")
    )
    entry = F.when(F.col(maps.NAME).isNotNull(), F.struct(F.col(maps.NAME), F.col("best")["v"]))
    merged = spread.groupBy("d", "join_key_").agg(F.map_from_entries(F.collect_list(entry)).alias("scores"))
    dt = F.date_format(F.date_add(F.to_date(F.lit(first_day)), F.col("d")), "yyyy-MM-dd")
    return merged.select(dt.alias("dt"), "join_key_", "scores")


def click_scores_at_time(spark: SparkSession, root: str) -> DataFrame:
    """Every click with the merged scores its key had at that moment; later updates never show."""
    clicks = read_table(spark, root, "click_log").select("log_id", "dt", "join_key_", "click_ts")
    return maps_as_of(clicks, score_maps(spark, root), "join_key_", "click_ts", "seq", "scores")
