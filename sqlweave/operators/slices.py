"""Work on one long order of rows, such as a series in time, without gathering it in one task.

Rows are dealt to tasks by ranges of their order. Such a slice is worked on by
itself; what it must know of the slices before it comes from a table with one
row for each slice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sqlweave.session import cut_lineage

SLICE = "slice"


def in_slices(df: DataFrame, *order: str) -> DataFrame:
    """``df`` with the number of its ``slice``: rows of a later slice come later in the order.

    There are as many slices as shuffle partitions. Equal rows share a slice,
    so the order should have enough columns to part those of a frequent key.
    """
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Written down, since another sample of the rows could move the bounds.
    return cut_lineage(df.repartitionByRange(parts, *order).withColumn(SLICE, F.spark_partition_id()))


def latest_before(sliced: DataFrame, value: str, *order: str) -> DataFrame:
    """For each slice, the latest ``value`` that is not NULL in all slices before it (``carried``)."""
    ends = sliced.groupBy(SLICE).agg(F.max_by(value, F.when(F.col(value).isNotNull(), F.struct(*order))).alias("end"))
    # One row for each slice.
    earlier = Window.orderBy(SLICE).rowsBetween(Window.unboundedPreceding, -1)
    return ends.select(SLICE, F.last("end", True).over(earlier).alias("carried"))


def with_latest(sliced: DataFrame, name: str, value: Column, *order: str, own: bool = True) -> DataFrame:
    """Add the latest ``value`` that is not NULL up to each row, in the order of ``in_slices``.

    Without ``own`` the row's own value doesn't count. ``order`` must tell
    all rows apart whose values differ.
    """
    rows = sliced.withColumn("__value", value)
    upto = Window.partitionBy(SLICE).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0 if own else -1)
    carried = latest_before(rows, "__value", *order).withColumnRenamed("carried", "__carried")
    found = F.coalesce(F.last("__value", True).over(upto), F.col("__carried"))
    return rows.join(F.broadcast(carried), SLICE).withColumn(name, found).drop("__value", "__carried")


def slice_starts(sliced: DataFrame, size: Column) -> DataFrame:
    """For each slice, the sum of ``size`` before it (``before``) and over all slices (``total``)."""
    sums = sliced.groupBy(SLICE).agg(F.sum(size).alias("size"))
    return sums.select(
        SLICE,
        (F.sum("size").over(Window.orderBy(SLICE)) - F.col("size")).alias("before"),
        F.sum("size").over(Window.partitionBy()).alias("total"),
    )


def proportional_sample(df: DataFrame, n: int, *order: str, seed: int = 42) -> DataFrame:
    """Draw ``n`` rows so that every stretch of the order gives its share of them; adds ``stratum``.

    With N rows, the row at place r (from 0) lies in stratum r * n div N. One
    place of each stratum is drawn by a hash of seed and stratum, so a value of
    the first order column with c rows is drawn c * n / N times, give or take
    less than 2. ``order`` must tell all rows apart that differ.
    """
    if n < 1:
        raise ValueError("n must be positive")
    sliced = in_slices(df, *order)
    starts = slice_starts(sliced, F.lit(1))
    within = F.row_number().over(Window.partitionBy(SLICE).orderBy(*order))
    placed = sliced.withColumn("__row", within).join(F.broadcast(starts), SLICE)
    placed = placed.withColumn("__place", F.col("before") + F.col("__row") - 1)
    # Decimals, since places times n can pass 64 bits.
    wide = "CAST({} AS DECIMAL(19, 0))".format
    first = f"({wide('{}')} * total + {n - 1}) div {n}".format
    strata = placed.withColumn("stratum", F.expr(f"{wide('__place')} * {wide(n)} div total"))
    low, high = F.expr(first("stratum")), F.expr(first("stratum + 1"))
    drawn = low + F.pmod(F.xxhash64(F.lit(seed), "stratum"), high - low)
    return strata.where(F.col("__place") == drawn).select("stratum", *df.columns)


def sessions(df: DataFrame, key: str, at: str, gap: int) -> DataFrame:
    """Rows of each key in sessions: a row more than ``gap`` after the one before it starts a new one.

    Returns the key, start_ms, end_ms and n, the number of rows. Rows without
    key or time are left out. A frequent key is spread over slices by time. Each
    slice finds its own sessions; only the first of them can go on from an earlier
    slice, so these few rows are added to the sessions that they belong to.
    """
    rows = df.where(F.col(key).isNotNull() & F.col(at).isNotNull())
    counts = rows.groupBy(F.col(key).alias("key"), F.col(at).alias("at")).agg(F.count(F.lit(1)).alias("n"))
    sliced = in_slices(counts, "key", "at")
    in_turn = Window.partitionBy(SLICE).orderBy("key", "at")
    upto = in_turn.rowsBetween(Window.unboundedPreceding, 0)
    seen = with_latest(sliced, "last", F.struct("key", "at"), "key", "at", own=False).withColumn("upto", F.sum("n").over(upto))
    goes_on = (F.col("last.key") == F.col("key")) & (F.col("at") - F.col("last.at") <= gap)
    begins = ~F.coalesce(goes_on, F.lit(False))
    marked = seen.select(
        SLICE, "key", "at", "upto", F.when(begins, F.col("at")).alias("start"), F.when(begins, F.col("upto") - F.col("n")).alias("before")
    )
    ends = marked.select(
        SLICE,
        "key",
        F.last("start", True).over(upto).alias("start_ms"),
        F.col("at").alias("end_ms"),
        (F.col("upto") - F.coalesce(F.last("before", True).over(upto), F.lit(0))).alias("n"),
        F.lead("start", 1, 0).over(in_turn).isNotNull().alias("ends"),
    )
    found = cut_lineage(ends.where("ends").drop("ends"))
    # At most one row for each slice.
    further = (
        found.where("start_ms IS NULL")
        .join(latest_before(found, "start_ms", "key", "end_ms"), SLICE)
        .groupBy("key", F.col("carried").alias("start_ms"))
        .agg(F.max("end_ms").alias("last_ms"), F.sum("n").alias("more"))
    )
    whole = found.where("start_ms IS NOT NULL").join(F.broadcast(further), ["key", "start_ms"], "left")
    return whole.select(
        F.col("key").alias(key),
        "start_ms",
        F.coalesce("last_ms", "end_ms").alias("end_ms"),
        (F.col("n") + F.coalesce("more", F.lit(0))).alias("n"),
    )
