"""Joins against shipped lookup sets, set operations and positional unions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sqlweave.operators.broadcast import MAX_BROADCAST_BYTES, MAX_BROADCAST_ROWS, measure
from sqlweave.operators.match_flag import match_flag
from sqlweave.session import cut_lineage

FLAG = "__in_b"


def _filter_join(a: DataFrame, b: DataFrame, keys: list[str], keep: int, how: str,
                 max_rows: int, max_bytes: int) -> DataFrame:
    """Semi (``keep`` = 1) or anti (``keep`` = 0) join of ``a`` against the keys of ``b``.

    The distinct keys of ``b`` are checkpointed and measured. When they fit,
    they are shipped to every task and ``a`` is filtered map-side in one
    pass. Otherwise ``a`` is flagged by the skew-safe match flag (hot keys
    shipped, their rows salted) and filtered on the flag, so a key holding a
    third of ``a`` never lands in one task. NULL keys never match.
    """
    small = cut_lineage(b.select(*keys).distinct())
    if measure(small).fits(max_rows, max_bytes):
        return a.join(F.broadcast(small), on=keys, how=how)
    flagged, _ = match_flag(a, small, keys, FLAG, max_rows, max_bytes, null_safe=False)
    return flagged.where(F.col(FLAG) == keep).drop(FLAG)


def semi_join(a: DataFrame, b: DataFrame, keys: list[str], max_rows: int = MAX_BROADCAST_ROWS,
              max_bytes: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """Rows of ``a`` whose keys occur in ``b``, each kept as often as it occurs; NULL keys never match."""
    return _filter_join(a, b, keys, 1, "left_semi", max_rows, max_bytes)


def anti_join(a: DataFrame, b: DataFrame, keys: list[str], max_rows: int = MAX_BROADCAST_ROWS,
              max_bytes: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """Rows of ``a`` whose keys do not occur in ``b``; NULL keys never match, so they stay."""
    return _filter_join(a, b, keys, 0, "left_anti", max_rows, max_bytes)


def union_by_position(frames: list[DataFrame], name: str | None = None) -> DataFrame:
    """Stack frames by column position, keeping duplicates; names come from the first.

    Frames with different column counts raise. With ``name`` the union is
    published as a temp view for a later step.
    """
    if not frames:
        raise ValueError("nothing to union")
    width = len(frames[0].columns)
    for df in frames[1:]:
        if len(df.columns) != width:
            raise ValueError(f"union inputs have {width} and {len(df.columns)} columns")
    out = reduce(DataFrame.union, frames)
    if name:
        out.createOrReplaceTempView(name)
    return out


def union_distinct(frames: list[DataFrame]) -> DataFrame:
    """Positional union without duplicate rows (NULLs compare equal)."""
    return union_by_position(frames).distinct()


def intersect_distinct(a: DataFrame, b: DataFrame) -> DataFrame:
    """Distinct rows found in both inputs (NULLs compare equal); repeats go before the join."""
    return a.distinct().intersect(b.distinct())


def except_distinct(a: DataFrame, b: DataFrame) -> DataFrame:
    """Distinct rows of ``a`` absent from ``b`` (NULLs compare equal)."""
    return a.distinct().subtract(b.distinct())


# Hot keys handled by shipping on the shuffle path of a left join: at most this many keys.
MAX_HOT_KEYS = 10_000
SALTS = 1024
# Parts into which a hot key is split when its matches are too many to ship; they are repeated for each.
SPLITS = 16


def _split_left_join(a: DataFrame, b: DataFrame, keys: list[str], hot_keys: DataFrame) -> DataFrame:
    """Shuffle left join in which every hot key of ``a`` is spread over ``SPLITS`` join keys."""
    hot = F.broadcast(hot_keys.withColumn("__is_hot", F.lit(True)))
    part = F.pmod(F.monotonically_increasing_id(), F.lit(SPLITS)).cast("int")
    no_key = reduce(lambda x, y: x | y, [F.col(k).isNull() for k in keys])  # matches nothing, so any part will do
    left = a.join(hot, on=keys, how="left").withColumn(
        "__part", F.when(F.col("__is_hot") | no_key, part).otherwise(F.lit(0))
    )
    parts = F.when(F.col("__is_hot"), F.sequence(F.lit(0), F.lit(SPLITS - 1))).otherwise(F.array(F.lit(0)))
    right = b.join(hot, on=keys, how="left").withColumn("__part", F.explode(parts)).drop("__is_hot")
    return left.join(right, on=[*keys, "__part"], how="left")


def skew_left_join(
    a: DataFrame,
    b: DataFrame,
    keys: list[str],
    max_rows: int = MAX_BROADCAST_ROWS,
    max_bytes: int = MAX_BROADCAST_BYTES,
    max_hot_keys: int = MAX_HOT_KEYS,
) -> DataFrame:
    """Left equi-join of ``a`` to ``b`` (one row per matching pair, unmatched ``a`` rows once).

    NULL keys never match. ``b`` is checkpointed and measured; when it fits,
    it is shipped to every task and ``a`` is never shuffled. Otherwise the
    hot keys of ``a`` (each holding at least 1/``max_hot_keys`` of its rows,
    so at most ``max_hot_keys`` of them) are found with a mergeable count;
    the ``b`` rows of those keys are shipped when they fit, rows of ``a``
    with hot keys take their matches map-side and are routed on salted join
    keys, and only the remaining keys meet in the shuffle join. Columns of
    ``b`` other than the keys must not clash with columns of ``a``.
    """
    b = cut_lineage(b)
    if measure(b).fits(max_rows, max_bytes):
        return a.join(F.broadcast(b), on=keys, how="left")
    counts = a.groupBy(*keys).agg(F.count(F.lit(1)).alias("__rows"))
    total = counts.agg(F.coalesce(F.sum("__rows"), F.lit(0))).first()[0]
    cut = max(1, -(-int(total) // max(1, max_hot_keys)))
    hot_keys = cut_lineage(counts.where(F.col("__rows") >= cut).select(*keys))
    b_hot = cut_lineage(b.join(F.broadcast(hot_keys), on=keys, how="left_semi"))
    extra = [c for c in b.columns if c not in keys]
    if not measure(b_hot).fits(max_rows, max_bytes):
        return _split_left_join(a, b, keys, hot_keys).select(*a.columns, *extra)
    hot_cols = [F.col(c).alias(f"__h_{c}") for c in extra]
    hot_side = b_hot.select(*keys, *hot_cols, F.lit(True).alias("__hot"))
    marked = F.broadcast(hot_keys.withColumn("__is_hot", F.lit(True)))
    step = a.join(marked, on=keys, how="left").join(F.broadcast(hot_side), on=keys, how="left")
    salt = F.pmod(F.monotonically_increasing_id(), F.lit(SALTS)).cast("int")
    routed = step.withColumn("__route", F.when(F.col("__is_hot"), -1 - salt).otherwise(F.lit(0)))
    cold_side = b.select(*keys, *[F.col(c).alias(f"__c_{c}") for c in extra], F.lit(0).alias("__route"))
    joined = routed.join(cold_side, on=[*keys, "__route"], how="left")
    return joined.select(
        *a.columns, *[F.coalesce(F.col(f"__h_{c}"), F.col(f"__c_{c}")).alias(c) for c in extra]
    )
