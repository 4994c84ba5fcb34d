"""Jobs over the date-partitioned click log.

Each job takes a session and the folder holding the tables and returns a
lazy DataFrame. Parameters have the defaults the reports are run with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sqlweave.functions import packed
from sqlweave.operators import sampling, slices, timeseries
from sqlweave.operators.volume_ranges import volume_ranges
from sqlweave.plans.column_groups import ColumnGroups
from sqlweave.plans.declared import DeclaredRun, Definitions, output
from sqlweave.plans.templates import run_template
from sqlweave.session import cut_lineage, work_dir
from sqlweave.sinks.writers import table_sink
from sqlweave.sources.tables import catalog_sql_source, read_table, table_scan

DEFAULT_DAY = "2024-03-07"
CLICK_COLUMNS = [
    "log_id", "dt", "event_id", "page_param", "event_param", "click_ts", "join_key_", "device", "ext",
]


def clicks(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "click_log")


# -- declared tables ---------------------------------------------------------

def frequency_definitions(click_log: DataFrame) -> Definitions:
    """Tables answering: on one day, which keys appear once and which several times.

    ``id_count`` is read by both outputs, so a run computes it once.
    """
    defs = Definitions()
    defs.frame("click_log", click_log)
    defs.sql(
        "id_count",
        "SELECT join_key_, count(*) AS n, IF(count(*) = 1, 'single', 'multiple') AS bucket "
        "FROM click_log WHERE dt = '${date}' GROUP BY join_key_",
        inputs="click_log",
    )
    defs.sql("single", "SELECT join_key_, n, bucket FROM id_count WHERE n = 1", inputs="id_count")
    defs.sql("multiple", "SELECT join_key_, n, bucket FROM id_count WHERE n > 1", inputs="id_count")
    return defs


def daily_id_frequency_split(
    spark: SparkSession, root: str, date: str = DEFAULT_DAY, dry_run: bool = False
) -> DataFrame:
    """Count one day's click rows per join key; show keys seen once and keys seen more often.

    Two console outputs (``single``, up to 100 rows; ``multiple``, up to 50)
    share the per-key count table, which is computed once and kept in the
    checkpoint folder. The two outputs split the count table without overlap, so the
    count table with its bucket is returned: the rows of both outputs, from
    one aggregation. Only the day's rows are read.
    """
    run = DeclaredRun(spark, frequency_definitions(clicks(spark, root)), {"date": date}, share="checkpoint")
    run.run([output("single", show=100), output("multiple", show=50)], dry_run=dry_run)
    return run.frames["id_count"]


def catalog_day_slice(spark: SparkSession, root: str, date: str = DEFAULT_DAY) -> DataFrame:
    """One day of the click log, named ``click_day`` for later SQL.

    The date is bound as a typed string parameter; the comparison on ``dt``
    is pushed to the scan (pruned to one folder when the table is
    partitioned on disk). A day with no partition gives no rows.
    """
    clicks(spark, root).createOrReplaceTempView("click_log")
    return catalog_sql_source(
        spark,
        "click_day",
        "SELECT log_id, join_key_, event_id, click_ts FROM click_log WHERE dt = :date",
        {"date": date},
    )


def parameterized_day_query(spark: SparkSession, root: str, date: str = DEFAULT_DAY) -> DataFrame:
    """Rows per event on one day, from a SQL template filled with run variables."""
    clicks(spark, root).createOrReplaceTempView("click_log")
    template = "SELECT event_id, count(*) AS n FROM click_log WHERE dt = '${date}' GROUP BY event_id"
    return run_template(spark, template, {"date": date})


# Column groups of the click log: g3 expands to ext, device, event_id, page_param.
def click_groups() -> ColumnGroups:
    groups = ColumnGroups()
    groups.define("g1", ["event_id", "page_param"])
    groups.define("g2", ["device", "event_id"], include=["g1"])
    groups.define("g3", ["ext"], include=["g2"])
    groups.define("day_device", ["dt", "device"])
    return groups


def column_group_select(spark: SparkSession, root: str, group: str = "g3") -> DataFrame:
    """Every click row projected onto a nested column group."""
    return clicks(spark, root).select(*click_groups().expand(group))


def column_group_aggregate(spark: SparkSession, root: str, group: str = "day_device") -> DataFrame:
    """One column group as both select list and grouping key: rows and distinct keys per group."""
    defs = Definitions()
    defs.frame("click_log", clicks(spark, root))
    defs.groups.merge(click_groups())
    defs.sql(
        "per_group",
        f"SELECT ${{COLUMN_GROUP.{group}}}, count(*) AS n, count(DISTINCT join_key_) AS n_keys "
        f"FROM click_log GROUP BY ${{COLUMN_GROUP.{group}}}",
        inputs="click_log",
    )
    return DeclaredRun(spark, defs).run([output("per_group", to="view")])["per_group"]


def project_filter(spark: SparkSession, root: str) -> DataFrame:
    """Three days of iOS and Android clicks with a key, banner views excluded; key renamed."""
    c = F.col
    return clicks(spark, root).where(
        c("dt").between("2024-03-03", "2024-03-05")
        & c("device").isin("ios", "android")
        & c("join_key_").isNotNull()
        & (c("event_id") != "Home_BannerView")
    ).select("log_id", "dt", c("join_key_").alias("device_key"), "click_ts")


def packed_field_filter(spark: SparkSession, root: str) -> DataFrame:
    """Search clicks with well-formed packed page and event fields, over all days."""
    return clicks(spark, root).where(packed.well_formed_click()).select(
        "log_id", "dt", "page_param", "event_param"
    )


def packed_field_extract(spark: SparkSession, root: str) -> DataFrame:
    """Parts of the packed fields: page prefix and part count, event parts 0 and 4."""
    first = packed.part("event_param", "_", 0)
    return clicks(spark, root).select(
        "log_id",
        packed.before_first("page_param", ":").alias("prefix"),
        packed.part_count("page_param", "_").cast("int").alias("page_parts"),
        first.alias("event_first"),
        F.length(first).cast("int").alias("event_first_len"),
        packed.part("event_param", "_", 4).alias("event_part4"),
    )


def null_fill(spark: SparkSession, root: str, value: str | None = "") -> DataFrame:
    """The click log with NULL strings replaced by ``value``; integers keep their NULLs."""
    df = clicks(spark, root)
    return df if value is None else df.na.fill(value)


def table_scan_job(spark: SparkSession, root: str, name: str = "click_log") -> DataFrame:
    """Read a catalog table by name, unchanged."""
    clicks(spark, root).createOrReplaceTempView("click_log")
    return table_scan(spark, name)


def console_preview(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """Print n click rows untruncated; returns exactly the rows printed.

    An unordered limit may pick other rows each time it runs, so the ``n``
    rows are written once to the checkpoint folder and both printed and
    returned from there.
    """
    head = cut_lineage(clicks(spark, root).limit(n))
    head.show(n, truncate=False)
    return head


def distinct_day_keys(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (dt, join key) pairs, keys compared exactly."""
    return clicks(spark, root).select("dt", "join_key_").distinct()


def global_max_click_ts(spark: SparkSession, root: str) -> DataFrame:
    """Largest click time over the whole log."""
    return clicks(spark, root).agg(F.max("click_ts").alias("max_click_ts"))


def top_keys(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """The k join keys with most clicks, ties by key; rank is 1-based.

    The sort and limit become a per-partition top-k, so only k rows per task
    reach the final merge; the rank window then sees at most k rows.
    """
    counts = clicks(spark, root).where(F.col("join_key_").isNotNull()).groupBy("join_key_").agg(
        F.count(F.lit(1)).alias("n")
    )
    top = counts.orderBy(F.col("n").desc(), F.col("join_key_").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("n").desc(), F.col("join_key_").asc()))
    return top.select(rank.cast("int").alias("rank"), "join_key_", "n")


def hot_key_report(spark: SparkSession, root: str) -> DataFrame:
    """Per day, the key with most rows (ties: smallest key) and its share of the day's rows."""
    per_key = clicks(spark, root).groupBy("dt", "join_key_").agg(F.count(F.lit(1)).alias("n"))
    best = F.min(F.when(F.col("join_key_").isNotNull(), F.struct((-F.col("n")).alias("neg"), "join_key_")))
    per_day = per_key.groupBy("dt").agg(F.sum("n").alias("day_rows"), best.alias("best"))
    n = -F.col("best")["neg"]
    return per_day.select(
        "dt",
        F.col("best")["join_key_"].alias("join_key_"),
        n.alias("n"),
        "day_rows",
        (n / F.col("day_rows")).alias("share"),
    )


def late_click_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per day partition: rows, rows timed before the day, at or after the next, or untimed."""
    start = timeseries.day_start_ms("dt")
    ts = F.col("click_ts")
    return clicks(spark, root).groupBy("dt").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(ts < start, 1)).alias("n_late"),
        F.count(F.when(ts >= start + F.lit(timeseries.DAY_MS), 1)).alias("n_ahead"),
        F.count(F.when(ts.isNull(), 1)).alias("n_null_ts"),
    )


def approx_daily_key_counts(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Per day: exact rows and a HyperLogLog++ estimate of distinct keys (1% standard error)."""
    return clicks(spark, root).groupBy("dt").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct("join_key_", rsd).cast("double").alias("approx_keys"),
    )


def hourly_counts(
    spark: SparkSession, root: str, start: str = "2024-03-01", stop: str = "2024-03-15"
) -> DataFrame:
    """Click rows per hour of [start, stop), whatever their day partition; empty hours give 0."""
    out = timeseries.hourly_counts(
        spark, clicks(spark, root), "click_ts", timeseries.epoch_ms(start), timeseries.epoch_ms(stop)
    )
    return out.select("bucket", "start_ms", "n")


def hourly_click_batches(
    spark: SparkSession, root: str, date: str = DEFAULT_DAY, threshold: int = 15_000_000
) -> DataFrame:
    """Well-formed search clicks of one day per hour, numbered into volume batches.

    One pass over the day's partition; hours come from the click time, so
    late rows count only within the day.
    """
    day = clicks(spark, root).where((F.col("dt") == date) & packed.well_formed_click())
    counts = timeseries.hours_of_day_counts(day, "dt", "click_ts")
    counts = timeseries.fill_hours(spark.range(1).select(F.lit(date).alias("dt")), counts, "dt")
    batched = timeseries.volume_batches(counts, ["dt"], "hour", "n", threshold)
    start = F.lit(timeseries.epoch_ms(date)) + F.col("hour") * F.lit(timeseries.HOUR_MS)
    return batched.select(
        F.col("hour").cast("int").alias("hour"),
        start.alias("start_ms"),
        (start + F.lit(timeseries.HOUR_MS)).alias("end_ms"),
        "n",
        F.col("batch").cast("int").alias("batch"),
    )


def volume_batches_by_day(spark: SparkSession, root: str, threshold: int = 100) -> DataFrame:
    """Per day, well-formed search clicks per hour numbered into volume batches."""
    log = clicks(spark, root)
    counts = timeseries.hours_of_day_counts(log.where(packed.well_formed_click()), "dt", "click_ts")
    counts = timeseries.fill_hours(log, counts, "dt")
    out = timeseries.volume_batches(counts, ["dt"], "hour", "n", threshold)
    return out.select("dt", F.col("hour").cast("int").alias("hour"), "n", F.col("batch").cast("int").alias("batch"))


def spread_sample(spark: SparkSession, root: str, n: int = 20, seed: int = 42, method: str = "select") -> DataFrame:
    """One seeded click row from each of n consecutive strata of the log ordered by log_id."""
    sample = sampling.spread_sample(clicks(spark, root), "log_id", n=n, seed=seed, method=method)
    return sample.select(F.col("stratum").cast("int").alias("stratum"), "log_id", "dt", "join_key_")


def click_replay_ranges(spark: SparkSession, root: str, threshold: int = 100) -> DataFrame:
    """The whole log cut into consecutive ranges of time that can be loaded again one by one."""
    return volume_ranges(clicks(spark, root), "click_ts", threshold)


def proportional_click_sample(spark: SparkSession, root: str, rows_per_draw: int = 50, seed: int = 42) -> DataFrame:
    """One click of every ``rows_per_draw``, each join key in proportion to its clicks."""
    log = clicks(spark, root).select("join_key_", "log_id", "dt")
    n = max(1, -(-log.count() // rows_per_draw))
    sample = slices.proportional_sample(log, n, "join_key_", "log_id", "dt", seed=seed)
    return sample.select("stratum", "log_id", "dt", "join_key_")


def click_sessions(spark: SparkSession, root: str, gap_minutes: int = 30) -> DataFrame:
    """Sessions of every join key; a longer pause than the gap starts a new one."""
    return slices.sessions(clicks(spark, root), "join_key_", "click_ts", gap_minutes * 60_000)


def late_click_repair(
    spark: SparkSession, root: str, result_table: str = "repaired_clicks", result_path: str | None = None
) -> DataFrame:
    """Every click once, in the partition of the UTC day on which it happened.

    Writes ``result_table``, parted by ``dt``, and returns it. Clicks without a
    time, or with one outside the years 1 to 9999, stay on their day. Of copies
    that differ, the one with the least values in column order is kept.
    """
    log = clicks(spark, root)
    kept = log.groupBy("log_id").agg(F.min(F.struct(*log.columns)).alias("click")).select("click.*")
    days = F.floor(F.col("click_ts") / timeseries.DAY_MS)
    first, last = (F.unix_date(F.lit(day).cast("date")) for day in ("0001-01-01", "9999-12-31"))
    known = F.when((days >= first) & (days <= last), days).cast("int")
    day = F.date_from_unix_date(known).cast("string")
    repaired = kept.withColumn("dt", F.coalesce(day, F.col("dt")))
    # Files follow the days, and a large day gets several.
    path = result_path or work_dir(spark, result_table)
    table = table_sink(spark, repaired.hint("rebalance", "dt"), result_table, path=path, partition_by=["dt"])
    return table.select(*log.columns)


# SQL function body: trim edge spaces, then lower-case by Unicode rules.
NORM_KEY = "(s STRING) RETURNS STRING RETURN lower(trim(s))"


def custom_scalar(spark: SparkSession, root: str, prefix: str = "") -> DataFrame:
    """A user function ``norm_key`` registered before the table SQL that calls it.

    The function is a SQL function, so it runs inside generated code; a run
    variable (``prefix``) is visible to the same SQL.
    """
    defs = Definitions()
    defs.frame("click_log", clicks(spark, root))
    defs.sql(
        "normalized",
        "SELECT log_id, concat('${prefix}', norm_key(join_key_)) AS key_norm FROM click_log",
        inputs="click_log",
    )
    run = DeclaredRun(spark, defs, {"prefix": prefix}, functions={"norm_key": NORM_KEY})
    return run.run([output("normalized", to="view")])["normalized"]
