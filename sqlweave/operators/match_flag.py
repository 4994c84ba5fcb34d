"""Skew-safe 0/1 match flag for a wide table against a key list.

The wide table A may be terabytes with one key holding a third of its rows,
so its rows are never shuffled by key and never multiplied:

1. U = distinct keys of A (map-side partial aggregation; only keys move).
2. Each key of U is marked matched (it occurs in B) or unmatched. This joins
   two key sets, never A's rows. The marked set is checkpointed to the shared
   checkpoint folder, so the decision below and the final join read the same
   keys and a lost executor does not recompute A's scan.
3. The smaller of matched and unmatched is shipped to every task (a tie
   ships unmatched) when its size is proven under the broadcast limits; A is
   then flagged by a map-side broadcast join against distinct keys, which
   neither drops nor duplicates rows.
4. When even the smaller set is too large to ship, the hot keys (those with
   at least 1/``max_hot_keys`` of A's rows, so at most ``max_hot_keys`` of
   them) are shipped instead, and the other keys are joined with a shuffle
   join. Rows of hot keys are routed on salted join keys that match nothing,
   so they spread over all shuffle partitions instead of landing in one
   task. Keys are distinct on the right side, so rows are never multiplied.

Keys compare exactly and NULL equals NULL, as set operations do.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sqlweave.operators.broadcast import MAX_BROADCAST_BYTES, MAX_BROADCAST_ROWS
from sqlweave.session import cut_lineage

HIT = "__hit"
ROWS = "__rows"
# Hot keys shipped on the shuffle path: at most this many keys.
MAX_HOT_KEYS = 10_000
# Salt values that spread the rows of one hot key over the shuffle.
SALTS = 1024


@dataclass(frozen=True)
class MatchPlan:
    """How a flag was computed: key-set sizes and the side shipped (if any)."""

    n_keys: int
    n_matched: int
    n_unmatched: int
    side: str
    broadcast: bool


def _null_safe(left: DataFrame, right: DataFrame, keys: list[str], right_names: list[str]) -> Column:
    return reduce(
        lambda acc, cond: acc & cond,
        [left[k].eqNullSafe(right[r]) for k, r in zip(keys, right_names)],
    )


def mark_keys(a: DataFrame, b: DataFrame, keys: list[str], null_safe: bool = True) -> DataFrame:
    """Distinct keys of ``a`` with their row count ``__rows`` and ``__hit`` true when in ``b``.

    With ``null_safe`` a NULL key matches a NULL in ``b``; without it a NULL
    never matches. Counting is a mergeable aggregate, so a hot key is
    combined map-side.
    """
    u = a.groupBy(*keys).agg(F.count(F.lit(1)).alias(ROWS))
    names = [f"__b{i}" for i in range(len(keys))]
    bk = b.select(*[F.col(k).alias(n) for k, n in zip(keys, names)]).distinct().withColumn(HIT, F.lit(True))
    if null_safe:
        cond = _null_safe(u, bk, keys, names)
    else:
        cond = reduce(lambda acc, c: acc & c, [u[k] == bk[n] for k, n in zip(keys, names)])
    marked = u.join(bk, cond, "left")
    return marked.select(*[u[k] for k in keys], u[ROWS], F.coalesce(bk[HIT], F.lit(False)).alias(HIT))


def side_sizes(marked: DataFrame, keys: list[str]) -> tuple[int, int, int, int, int]:
    """Counts and approximate key bytes of the matched and unmatched sets, and A's row count."""
    width = reduce(
        lambda acc, c: acc + c,
        [F.coalesce(F.octet_length(F.col(k).cast("string")), F.lit(0)) + 8 for k in keys],
    )
    hit = F.col(HIT)
    row = marked.agg(
        F.count(F.when(hit, 1)).alias("m"),
        F.count(F.when(~hit, 1)).alias("u"),
        F.coalesce(F.sum(F.when(hit, width)), F.lit(0)).alias("mb"),
        F.coalesce(F.sum(F.when(~hit, width)), F.lit(0)).alias("ub"),
        F.coalesce(F.sum(ROWS), F.lit(0)).alias("rows"),
    ).first()
    return int(row["m"]), int(row["u"]), int(row["mb"]), int(row["ub"]), int(row["rows"])


def match_flag(
    a: DataFrame,
    b: DataFrame,
    keys: list[str] | str,
    flag: str = "is_joined",
    max_rows: int = MAX_BROADCAST_ROWS,
    max_bytes: int = MAX_BROADCAST_BYTES,
    max_hot_keys: int = MAX_HOT_KEYS,
    null_safe: bool = True,
) -> tuple[DataFrame, MatchPlan]:
    """Add ``flag`` = 1 to each row of ``a`` whose keys occur in ``b``, else 0.

    Returns the flagged frame (same rows as ``a``, in number and content)
    and the plan that was chosen. ``null_safe=False`` makes NULL keys never
    match, as in an equality join.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    marked = cut_lineage(mark_keys(a, b, keys, null_safe))
    n_matched, n_unmatched, matched_bytes, unmatched_bytes, total_rows = side_sizes(marked, keys)
    ship_matched = n_matched < n_unmatched
    side = "matched" if ship_matched else "unmatched"
    rows, size = (n_matched, matched_bytes) if ship_matched else (n_unmatched, unmatched_bytes)
    fits = rows <= max_rows and size <= max_bytes
    names = [f"__s{i}" for i in range(len(keys))]
    if fits:
        small = marked.filter(F.col(HIT) == F.lit(ship_matched)).select(
            *[F.col(k).alias(n) for k, n in zip(keys, names)], F.lit(True).alias("__in")
        )
        small = F.broadcast(small)
        joined = a.join(small, _null_safe(a, small, keys, names), "left")
        present = F.col("__in").isNotNull()
        is_hit = present if ship_matched else ~present
    else:
        joined, is_hit = _salted_join(a, marked, keys, names, total_rows, max_hot_keys)
    out = joined.select(*[a[c] for c in a.columns], F.when(is_hit, 1).otherwise(0).cast("int").alias(flag))
    plan = MatchPlan(n_matched + n_unmatched, n_matched, n_unmatched, side, fits)
    return out, plan


def _salted_join(
    a: DataFrame, marked: DataFrame, keys: list[str], names: list[str], total_rows: int, max_hot_keys: int
) -> tuple[DataFrame, Column]:
    """Shuffle-join path: ship the hot keys, salt their rows, shuffle-join the rest."""
    hot_cut = max(1, -(-total_rows // max(1, max_hot_keys)))
    hot_names = [f"__h{i}" for i in range(len(keys))]
    hot = F.broadcast(
        marked.where(F.col(ROWS) >= hot_cut).select(
            *[F.col(k).alias(n) for k, n in zip(keys, hot_names)], F.col(HIT).alias("__hot_hit")
        )
    )
    cold = marked.where(F.col(ROWS) < hot_cut).select(
        *[F.col(k).alias(n) for k, n in zip(keys, names)], F.col(HIT).alias("__cold_hit"),
        F.lit(0).alias("__cold_route"),
    )
    step = a.join(hot, _null_safe(a, hot, keys, hot_names), "left")
    is_hot = F.col("__hot_hit").isNotNull()
    salt = F.pmod(F.monotonically_increasing_id(), F.lit(SALTS)).cast("int")
    routed = step.withColumn("__route", F.when(is_hot, -1 - salt).otherwise(F.lit(0)))
    cond = _null_safe(routed, cold, keys, names) & (routed["__route"] == cold["__cold_route"])
    joined = routed.join(cold, cond, "left")
    return joined, F.coalesce(F.col("__hot_hit"), F.col("__cold_hit"), F.lit(False))


def flag_side_sizes(a: DataFrame, b: DataFrame, group: str, key: str) -> DataFrame:
    """Per value of ``group``: sizes of A's matched and unmatched key sets and the side to ship.

    Both inputs are reduced to distinct (group, key) pairs before the join,
    so only key sets move. NULL keys count as one value and match NULL.
    """
    u = a.select(group, key).distinct()
    bk = b.select(F.col(group).alias("__g"), F.col(key).alias("__k")).distinct().withColumn(HIT, F.lit(True))
    cond = (u[group] == bk["__g"]) & u[key].eqNullSafe(bk["__k"])
    marked = u.join(bk, cond, "left").select(u[group], F.coalesce(bk[HIT], F.lit(False)).alias(HIT))
    sized = marked.groupBy(group).agg(
        F.count(F.lit(1)).alias("n_keys"),
        F.count(F.when(F.col(HIT), 1)).alias("n_matched"),
    )
    return sized.select(
        group,
        "n_keys",
        "n_matched",
        (F.col("n_keys") - F.col("n_matched")).alias("n_unmatched"),
        F.when(F.col("n_matched") < F.col("n_keys") - F.col("n_matched"), "matched")
        .otherwise("unmatched")
        .alias("side"),
    )
