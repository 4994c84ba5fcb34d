"""How many different visitors came in any range of days, from one stored summary per day.

A summary is a HyperLogLog sketch of a few KB, whatever the number of visitors.
Sketches of several days merge into that of their union, so a visitor who came on
several days counts once and no range needs the visits again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# 2 ** 14 registers: a standard error of about 0.8 percent.
REGISTERS_LOG2 = 14


def store_daily_sketches(visits: DataFrame, path: str, day: str = "dt", visitor: str = "visitor_id") -> None:
    """Write a sketch of each day's visitors below ``path``; days written before are replaced, others stay.

    NULL visitors do not count. Sketches are built map-side, so a busy day costs no more to shuffle.
    """
    sketch = F.hll_sketch_agg(visitor, F.lit(REGISTERS_LOG2)).alias("sketch")
    days = visits.groupBy(F.col(day).alias("day")).agg(sketch)
    days.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path)


def reach_by_range(spark: SparkSession, path: str) -> DataFrame:
    """Estimated visitors of every range of stored days: from_dt, to_dt and approx_visitors.

    Days compare as text. For each first day the sketches are merged day by day, so
    every range takes one merge.
    """
    days = spark.read.schema("sketch binary, day string").parquet(path)
    earlier = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)  # one row per day
    begun = days.select("day", "sketch", F.collect_list("day").over(earlier).alias("begins"))
    ranges = begun.select("day", "sketch", F.explode("begins").alias("from_dt"))
    so_far = Window.partitionBy("from_dt").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    merged = F.hll_sketch_estimate(F.hll_union_agg("sketch").over(so_far))
    return ranges.select("from_dt", F.col("day").alias("to_dt"), merged.cast("double").alias("approx_visitors"))
