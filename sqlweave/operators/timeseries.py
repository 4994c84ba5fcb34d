"""Hourly series over epoch-millisecond times, and volume batches of consecutive hours.

Counting is one grouped pass over the rows (never one query per hour).
Empty hours come from joining the counts to the generated hour grid, whose
size depends only on the requested range, never on the data volume.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

HOUR_MS = 3_600_000
DAY_MS = 24 * HOUR_MS


def epoch_ms(moment: str | datetime) -> int:
    """Epoch milliseconds of a UTC time given as ``YYYY-MM-DD[ HH:MM[:SS]]`` or datetime."""
    if isinstance(moment, str):
        moment = datetime.fromisoformat(moment)
    if moment.tzinfo is None:
        moment = moment.replace(tzinfo=timezone.utc)
    return int(moment.timestamp() * 1000)


def day_start_ms(dt: str | Column) -> Column:
    """Epoch milliseconds of ``yyyy-MM-dd`` 00:00 UTC, independent of the session time zone."""
    col = F.col(dt) if isinstance(dt, str) else dt
    return F.unix_date(F.to_date(col, "yyyy-MM-dd")).cast("long") * F.lit(DAY_MS)


def time_buckets(spark: SparkSession, start_ms: int, stop_ms: int, width_ms: int = HOUR_MS) -> DataFrame:
    """Numbered half-open ranges ``[start, end)`` covering ``[start_ms, stop_ms)``."""
    n = max(0, -(-(stop_ms - start_ms) // width_ms))
    return spark.range(n).select(
        F.col("id").cast("int").alias("bucket"),
        (F.lit(start_ms) + F.col("id") * width_ms).alias("start_ms"),
        F.least(F.lit(start_ms) + (F.col("id") + 1) * width_ms, F.lit(stop_ms)).alias("end_ms"),
    )


def hourly_counts(
    spark: SparkSession, df: DataFrame, ts: str, start_ms: int, stop_ms: int, width_ms: int = HOUR_MS
) -> DataFrame:
    """Rows per bucket of ``[start_ms, stop_ms)``; empty buckets give 0, NULL times are skipped."""
    t = F.col(ts)
    counts = (
        df.where((t >= start_ms) & (t < stop_ms))
        .select(F.floor((t - F.lit(start_ms)) / F.lit(width_ms)).cast("int").alias("bucket"))
        .groupBy("bucket")
        .count()
    )
    grid = time_buckets(spark, start_ms, stop_ms, width_ms)
    return (
        grid.join(counts, "bucket", "left")
        .select("bucket", "start_ms", "end_ms", F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("n"))
    )


def hours_of_day_counts(df: DataFrame, dt: str, ts: str) -> DataFrame:
    """Rows per (day partition, hour 0-23) whose time lies in that hour of that day.

    Sparse: hours without rows are absent (see ``fill_hours``). Rows of a day
    whose time falls on another day (late or early) are not counted.
    """
    start = day_start_ms(dt)
    offset = F.col(ts) - start
    return (
        df.where((offset >= 0) & (offset < DAY_MS))
        .select(dt, F.floor(offset / F.lit(HOUR_MS)).cast("int").alias("hour"))
        .groupBy(dt, "hour")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def fill_hours(days: DataFrame, counts: DataFrame, dt: str) -> DataFrame:
    """Counts on the full grid of 24 hours for every day in ``days``; empty hours give 0."""
    grid = days.select(dt).distinct().select(dt, F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour"))
    return grid.join(counts, [dt, "hour"], "left").select(
        dt, "hour", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n")
    )


def volume_batches(counts: DataFrame, group: list[str], order: str, n: str, threshold: int) -> DataFrame:
    """Number consecutive periods into batches by running volume.

    Per group, going up ``order``: batch starts at 0 with total 0; before a
    period is added, if the total is above ``threshold`` the batch rises by
    one and the total resets to 0; then the period's count is added. The
    running total resets, so a cumulative-sum window cannot express it; the
    fold runs over each group's sorted periods (24 per day for hours).
    """
    item = F.struct(F.col(order).alias("o"), F.col(n).alias("n"))
    per_group = counts.groupBy(*group).agg(F.sort_array(F.collect_list(item)).alias("items"))
    empty = F.array().cast("array<struct<o:int,n:bigint,batch:int>>")
    init = F.struct(F.lit(0).cast("long").alias("total"), F.lit(0).alias("batch"), empty.alias("out"))

    def step(acc: Column, x: Column) -> Column:
        close = acc["total"] > F.lit(threshold)
        batch = F.when(close, acc["batch"] + 1).otherwise(acc["batch"])
        total = F.when(close, F.lit(0).cast("long")).otherwise(acc["total"]) + x["n"]
        row = F.struct(x["o"].cast("int").alias("o"), x["n"].cast("long").alias("n"), batch.alias("batch"))
        return F.struct(total.alias("total"), batch.alias("batch"), F.concat(acc["out"], F.array(row)).alias("out"))

    folded = per_group.select(*group, F.aggregate("items", init, step, lambda acc: acc["out"]).alias("out"))
    return folded.select(*group, F.inline("out")).withColumnRenamed("o", order)
