"""Evenly spread, seeded sampling of an ordered table.

Rows ordered by a key are cut into ``n`` consecutive strata: with ``N``
rows and 0-based place ``r``, stratum = floor(r * n / N). One row is drawn
per stratum, the one with the smallest seeded hash of its key, so the draw
depends only on the seed and the data. With ``N <= n`` every row is returned.
Copies of a row share the key, so any one of them stands for the key.

Two exact methods, neither of which ranks the table in one partition:

*Selection* (integer keys, small ``n``). Only the keys at the ``n - 1``
stratum boundaries matter. Each is found by narrowing a key interval: one
pass histograms every open interval into at most 4096 equal-width
sub-intervals (a scan of the key column plus an aggregate whose result is
bounded by 4096 rows per interval) and keeps the sub-interval holding the
boundary place. A 64-bit range needs at most six passes. A row's stratum is
then the number of boundary keys below its key, computed map-side; the
smallest hash per stratum is a mergeable ``min``. No step shuffles the rows.

*Ranking* (any key). Rows are counted per key, the counts are
range-partitioned into order-preserving buckets and checkpointed (fixing
the bucket bounds), bucket totals give each bucket's first place, and a
window within each bucket gives each key's first place.

Either way the ``n`` drawn keys (a bound set) are joined back for their
columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sqlweave.session import cut_lineage

# Largest n sampled by selection; beyond it the per-row boundary test grows too long.
MAX_SELECTION_STRATA = 64
# Sub-intervals per narrowing pass.
SUB_INTERVALS = 4096
INTEGRAL = (T.LongType, T.IntegerType, T.ShortType, T.ByteType)


def spread_sample(
    df: DataFrame,
    order: str,
    n: int = 20,
    seed: int = 42,
    buckets: int | None = None,
    method: str = "select",
) -> DataFrame:
    """One seeded row per stratum of ``df`` ordered by ``order``; adds ``stratum``.

    ``method`` is ``select`` (selection for integer keys, ranking for
    others) or ``rank``. Both give the same rows.
    """
    if n <= 0:
        raise ValueError("n must be positive")
    if method not in ("select", "rank"):
        raise ValueError(f"unknown method {method!r}")
    eligible = n <= MAX_SELECTION_STRATA and isinstance(df.schema[order].dataType, INTEGRAL)
    if method != "rank" and eligible:
        stats = df.agg(
            F.count(F.lit(1)).alias("rows"),
            F.count(order).alias("keyed"),
            F.min(order).alias("lo"),
            F.max(order).alias("hi"),
        ).first()
        total, lo, hi = int(stats["rows"]), stats["lo"], stats["hi"]
        if total > n and stats["keyed"] == total and hi - lo < 2**62:
            strata = _selected_strata(df, order, n, seed, total, int(lo), int(hi))
            return _join_back(df, order, strata)
    return _join_back(df, order, _ranked_strata(df, order, n, seed, buckets))


def _join_back(df: DataFrame, order: str, strata: DataFrame) -> DataFrame:
    picked = strata.groupBy("stratum").agg(F.min_by(order, "h").alias("__key"))
    # At most n keys are picked; copies of a row share the key, so one copy stands for it.
    rows = df.join(F.broadcast(picked), F.col(order).eqNullSafe(F.col("__key"))).dropDuplicates([order, "stratum"])
    return rows.select("stratum", *df.columns)


def _boundaries(df: DataFrame, order: str, n: int, total: int, lo: int, hi: int) -> dict[int, tuple[int, int, int]]:
    """For s in 1..n-1: (key at place ceil(s*N/n), rows below that key, rows of that key)."""
    key = F.col(order).cast("long")
    places = {s: -(-(s * total) // n) for s in range(1, n)}
    open_ = {s: (lo, hi, 0) for s in places}
    found: dict[int, tuple[int, int, int]] = {}
    while open_:
        intervals = sorted({(a, b) for a, b, _ in open_.values()})
        steps = [max(1, -(-(b - a + 1) // SUB_INTERVALS)) for a, b in intervals]
        which: Column | None = None
        sub: Column | None = None
        cover: Column | None = None
        for i, ((a, b), step) in enumerate(zip(intervals, steps)):
            inside = (key >= F.lit(a)) & (key <= F.lit(b))
            index = F.expr(f"(CAST(`{order}` AS BIGINT) - {a}) div {step}")
            which = F.when(inside, F.lit(i)) if which is None else which.when(inside, F.lit(i))
            sub = F.when(inside, index) if sub is None else sub.when(inside, index)
            # The same ranges on the raw column reach the scan, which skips row groups outside them.
            span = (F.col(order) >= F.lit(a)) & (F.col(order) <= F.lit(b))
            cover = span if cover is None else cover | span
        counts: dict[int, list[tuple[int, int]]] = {}
        hist = (
            df.where(cover)
            .select(which.alias("i"), sub.alias("j"))
            .groupBy("i", "j")
            .count()
        )
        for row in hist.collect():
            counts.setdefault(int(row["i"]), []).append((int(row["j"]), int(row["count"])))
        still_open = {}
        for s, (a, b, before) in open_.items():
            i = intervals.index((a, b))
            target = places[s] - before
            cum = 0
            for j, c in sorted(counts[i]):
                if cum + c > target:
                    sub_a = a + j * steps[i]
                    sub_b = min(b, sub_a + steps[i] - 1)
                    if sub_a == sub_b:
                        found[s] = (sub_a, before + cum, c)
                    else:
                        still_open[s] = (sub_a, sub_b, before + cum)
                    break
                cum += c
            else:
                raise RuntimeError(f"place {places[s]} not found between {a} and {b}")
        open_ = still_open
    return found


def _selected_strata(df: DataFrame, order: str, n: int, seed: int, total: int, lo: int, hi: int) -> DataFrame:
    """Candidate (stratum, key, hash) rows, strata assigned map-side from the boundary keys.

    A key that is no boundary lies in one stratum: the number of boundaries
    whose key is below it. A boundary key's copies may span several strata, taken
    from its exact place range. Both are short CASE chains over the sorted
    boundary keys, so they compile into the scan's generated code.
    """
    found = list(_boundaries(df, order, n, total, lo, hi).values())
    bounds = sorted({k: (before, count) for k, before, count in found}.items())
    key = F.col(order).cast("long")
    # One edge per boundary: a key with many copies can sit at several boundaries.
    below = _count_below(key, sorted(k for k, _, _ in found))
    first: Column = below
    last: Column = below
    for k, (before, count) in bounds:
        first = F.when(key == F.lit(k), F.lit((before * n) // total)).otherwise(first)
        last = F.when(key == F.lit(k), F.lit(((before + count - 1) * n) // total)).otherwise(last)
    return df.select(
        order,
        F.explode(F.sequence(first.cast("int"), last.cast("int"))).alias("stratum"),
        F.xxhash64(F.lit(seed), F.col(order)).alias("h"),
    )


def _count_below(key: Column, edges: list[int]) -> Column:
    """Number of sorted ``edges`` (repeats counted) strictly below ``key``, as one CASE from the top down."""
    out: Column | None = None
    for rank in range(len(edges), 0, -1):
        cond = key > F.lit(edges[rank - 1])
        out = F.when(cond, F.lit(rank)) if out is None else out.when(cond, F.lit(rank))
    return F.lit(0) if out is None else out.otherwise(F.lit(0))


def _ranked_strata(df: DataFrame, order: str, n: int, seed: int, buckets: int | None) -> DataFrame:
    """Candidate (stratum, key, hash) rows from each key's exact first place."""
    spark = df.sparkSession
    per_key = df.groupBy(order).agg(F.count(F.lit(1)).alias("c"))
    parts = buckets or max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    ranged = per_key.repartitionByRange(parts, order).withColumn("bucket", F.spark_partition_id())
    placed = cut_lineage(ranged)
    totals = placed.groupBy("bucket").agg(F.sum("c").alias("bc"))
    # One row per bucket: a single-partition window here is bounded by the bucket count.
    offsets = totals.select(
        "bucket",
        (F.sum("bc").over(Window.orderBy("bucket")) - F.col("bc")).alias("offset"),
        F.sum("bc").over(Window.partitionBy()).alias("total"),
    )
    within = Window.partitionBy("bucket").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    keyed = placed.withColumn("upto", F.sum("c").over(within)).join(F.broadcast(offsets), "bucket")
    placed_keys = keyed.select(
        order,
        (F.col("offset") + F.col("upto") - F.col("c")).alias("first_place"),
        (F.col("offset") + F.col("upto") - 1).alias("last_place"),
        "total",
    )
    # Exact integer division: floating division could misplace a boundary on very large tables.
    lo = F.expr(f"CAST((first_place * {n}) div total AS INT)")
    hi = F.expr(f"CAST((last_place * {n}) div total AS INT)")
    # With at least n rows, consecutive places fall in the same or the next stratum, so a key's
    # strata are a range; with fewer, strata skip numbers and each place (fewer than n) is mapped.
    each_place = F.expr(
        f"transform(sequence(first_place, last_place), r -> CAST((r * {n}) div total AS INT))"
    )
    strata = F.when(F.col("total") >= n, F.sequence(lo, hi)).otherwise(each_place)
    return placed_keys.select(
        order, F.explode(strata).alias("stratum"), F.xxhash64(F.lit(seed), F.col(order)).alias("h")
    )
