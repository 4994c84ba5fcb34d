"""Jobs over the visit log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sqlweave.operators.broadcast import MAX_BROADCAST_ROWS
from sqlweave.operators.key_filter import match_flag_large
from sqlweave.operators.reach import reach_by_range, store_daily_sketches
from sqlweave.session import work_dir
from sqlweave.sources.tables import read_table


def visitor_reach_by_range(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Estimated number of different visitors in every range of days, from stored daily sketches alone."""
    path = path or work_dir(spark, "daily-visitors")
    store_daily_sketches(read_table(spark, root, "visits"), path)
    return reach_by_range(spark, path)


def match_flag_large_key_sets(spark: SparkSession, root: str, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Every visit with ``fillIfJoined`` = 1 if its visitor is known; at most ``max_rows`` keys go to every task."""
    visits, known = read_table(spark, root, "visits"), read_table(spark, root, "known_visitors")
    return match_flag_large(visits, known, "visitor_id", "fillIfJoined", max_rows=max_rows)
