"""Merging a group's ``map<string,double>`` values.

A repeated map key is overwritten, never summed. Both forms below are
two-level aggregates built from mergeable built-ins: first per
(group, map key), then per group. The first level does map-side partial
aggregation, so a hot group costs no more than any other; the second level
sees one row per distinct map key of a group.

- unordered: per map key the largest non-NULL value (NULL if all are NULL),
  so results do not depend on row order or partitioning;
- ordered: per map key the value from the row with the largest order value
  holding that key, even if NULL; ties take the largest non-NULL value.

NULL maps are skipped and a group with only NULL or empty maps gives ``{}``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NAME = "__name"
VALUE = "__value"
BEST = "__best"


def _entries(df: DataFrame, keys: list[str], map_col: str, extra: list[str]) -> DataFrame:
    """One row per map entry; a NULL or empty map keeps its group with a NULL name."""
    return df.select(*keys, *extra, F.explode_outer(map_col).alias(NAME, VALUE))


def _collect(per_name: DataFrame, keys: list[str], value: Column, out: str) -> DataFrame:
    entry = F.when(F.col(NAME).isNotNull(), F.struct(F.col(NAME), value))
    return per_name.groupBy(*keys).agg(F.map_from_entries(F.collect_list(entry)).alias(out))


def merge_maps_unordered(df: DataFrame, keys: list[str], map_col: str, out: str | None = None) -> DataFrame:
    """Per group, every map key with its largest non-NULL value."""
    per_name = _entries(df, keys, map_col, []).groupBy(*keys, NAME).agg(F.max(VALUE).alias(BEST))
    return _collect(per_name, keys, F.col(BEST), out or map_col)


def latest_struct(order_col: str) -> Column:
    """Orders (order, non-NULL, value): latest first, then non-NULL, then largest."""
    return F.struct(
        F.col(order_col).alias("o"), F.col(VALUE).isNotNull().alias("p"), F.col(VALUE).alias("v")
    )


def merge_maps_ordered(
    df: DataFrame, keys: list[str], map_col: str, order_col: str, out: str | None = None
) -> DataFrame:
    """Per group, every map key with its value from the latest row holding it."""
    per_name = (
        _entries(df, keys, map_col, [order_col])
        .groupBy(*keys, NAME)
        .agg(F.max(latest_struct(order_col)).alias(BEST))
    )
    return _collect(per_name, keys, F.col(BEST)["v"], out or map_col)
