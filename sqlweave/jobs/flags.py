"""Jobs matching the click log against the per-day flagged key list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sqlweave.jobs.clicks import CLICK_COLUMNS, DEFAULT_DAY, clicks
from sqlweave.operators import match_flag as mf
from sqlweave.operators import relational
from sqlweave.session import work_dir
from sqlweave.sinks.partitions import overwrite_partition
from sqlweave.sinks.writers import register_view
from sqlweave.sources.tables import read_table


def flagged(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "flagged_keys")


def day(df: DataFrame, date: str) -> DataFrame:
    return df.where(F.col("dt") == date)


def match_flag_all_days(spark: SparkSession, root: str) -> DataFrame:
    """Every click row with ``is_joined`` = 1 when its key is flagged on any day.

    Skew-safe: the click rows are flagged against the smaller of the matched
    and unmatched key sets shipped to every task, never shuffled by key.
    """
    out, _ = mf.match_flag(clicks(spark, root), flagged(spark, root), ["join_key_"], "is_joined")
    return out.select("log_id", "dt", "join_key_", "is_joined")


def skew_match_flag_partition(
    spark: SparkSession,
    root: str,
    date: str = DEFAULT_DAY,
    result_table: str = "click_match_flags",
    result_path: str | None = None,
    files: int | None = None,
) -> DataFrame:
    """Flag one day's click rows by the day's flagged keys and replace that day in a result table.

    Only partition ``dt = date`` of both inputs is read. The flagged rows are
    staged to a folder under the shared checkpoint folder, then replace
    partition ``dt = date`` of ``result_table`` (created on first use,
    partitioned by ``dt``); other days of the table stay as they were, and a
    rerun leaves the table the same. ``files`` asks for that many files in the partition. Returns that partition after the run.
    """
    a = day(clicks(spark, root), date)
    b = day(flagged(spark, root), date)
    flagged_rows, _ = mf.match_flag(a, b, ["join_key_"], "fillIfJoined")
    if not spark.catalog.tableExists(result_table):
        path = result_path or work_dir(spark, result_table)
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in flagged_rows.schema.fields)
        spark.sql(
            f"CREATE TABLE {result_table} ({columns}) USING parquet PARTITIONED BY (dt) LOCATION '{path}'"
        )
    overwrite_partition(spark, result_table, flagged_rows, {"dt": date}, "parquet", files)
    return spark.table(result_table).where(F.col("dt") == date).select(*CLICK_COLUMNS, "fillIfJoined")


def flag_side_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Per day: distinct click keys, how many are flagged that day, and the smaller side to ship."""
    return mf.flag_side_sizes(clicks(spark, root), flagged(spark, root), "dt", "join_key_")


def matched_share_by_event(spark: SparkSession, root: str) -> DataFrame:
    """Per day and event: rows, rows whose key is flagged that day (NULL matching NULL), and the share."""
    counts = clicks(spark, root).groupBy("dt", "event_id", "join_key_").agg(F.count(F.lit(1)).alias("rows"))
    hits, _ = mf.match_flag(counts, flagged(spark, root), ["dt", "join_key_"], "hit")
    out = hits.groupBy("dt", "event_id").agg(
        F.sum("rows").alias("n"), F.sum(F.col("rows") * F.col("hit")).alias("n_matched")
    )
    return out.withColumn("share", F.col("n_matched") / F.col("n"))


def flagged_clicks_semi(spark: SparkSession, root: str) -> DataFrame:
    """Click rows whose key is flagged the same day, each once; the key set is shipped."""
    keep = relational.semi_join(clicks(spark, root), flagged(spark, root), ["dt", "join_key_"])
    return keep.select("log_id", "dt", "join_key_")


def unflagged_clicks_anti(spark: SparkSession, root: str) -> DataFrame:
    """Click rows whose key is not flagged the same day; rows without a key stay."""
    keep = relational.anti_join(clicks(spark, root), flagged(spark, root), ["dt", "join_key_"])
    return keep.select("log_id", "dt", "join_key_")


def left_join_flags(spark: SparkSession, root: str, date: str = DEFAULT_DAY) -> DataFrame:
    """One day's clicks left-joined to that day's flagged rows; unmatched clicks kept once.

    The day's flagged rows are shipped to every task when their measured size
    fits, so the click rows (with a hot key) are not shuffled; otherwise the
    flagged rows of the hot click keys are shipped and the rest meet in a
    shuffle join with the hot rows salted (``skew_left_join``).
    """
    a = day(clicks(spark, root), date).select("log_id", "join_key_")
    b = day(flagged(spark, root), date).select("join_key_", "reason", "listed_ms").where(
        F.col("join_key_").isNotNull()
    )
    return relational.skew_left_join(a, b, ["join_key_"]).select("log_id", "join_key_", "reason", "listed_ms")


def intersect_keys(spark: SparkSession, root: str, date: str = DEFAULT_DAY) -> DataFrame:
    """Distinct keys clicked and flagged on one day (NULL equal to NULL)."""
    a = day(clicks(spark, root), date).select("join_key_")
    b = day(flagged(spark, root), date).select("join_key_")
    return relational.intersect_distinct(a, b)


def except_keys(spark: SparkSession, root: str, date: str = DEFAULT_DAY) -> DataFrame:
    """Distinct keys clicked on one day and not flagged that day (NULL equal to NULL)."""
    a = day(clicks(spark, root), date).select("join_key_")
    b = day(flagged(spark, root), date).select("join_key_")
    return relational.except_distinct(a, b)


def union_distinct(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (join key, day) pairs of the click log and the flagged keys."""
    return relational.union_distinct(
        [clicks(spark, root).select("join_key_", "dt"), flagged(spark, root).select("join_key_", "dt")]
    )


def register_view_job(spark: SparkSession, root: str) -> DataFrame:
    """Publish one day of flagged keys as ``v``, then another day under the same name."""
    keys = flagged(spark, root)
    register_view(day(keys, "2024-03-01"), "v")
    register_view(day(keys, "2024-03-02"), "v")
    return spark.sql("SELECT * FROM v")
