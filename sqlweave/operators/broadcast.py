"""Broadcast only what has a proven size bound.

``measure`` sizes a side (rows and approximate bytes) with one aggregate;
``checked_broadcast`` hints a broadcast only when both are under the limits.
Above them, the join operators switch to their shuffle paths, which ship
only the hot keys and salt those keys' rows (see ``match_flag`` and
``relational``).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Default limits for a shipped lookup set: 2 million rows or 64 MiB of key bytes.
MAX_BROADCAST_ROWS = 2_000_000
MAX_BROADCAST_BYTES = 64 * 1024 * 1024


@dataclass(frozen=True)
class SideSize:
    rows: int
    bytes: int

    def fits(self, max_rows: int = MAX_BROADCAST_ROWS, max_bytes: int = MAX_BROADCAST_BYTES) -> bool:
        return self.rows <= max_rows and self.bytes <= max_bytes


def measure(df: DataFrame) -> SideSize:
    """Row count and approximate byte size (UTF-8 lengths plus 8 bytes per value)."""
    sizes = [F.coalesce(F.octet_length(F.col(c).cast("string")), F.lit(0)) + 8 for c in df.columns]
    total = sum(sizes[1:], sizes[0]) if sizes else F.lit(0)
    row = df.agg(F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum(total), F.lit(0)).alias("bytes")).first()
    return SideSize(int(row["rows"]), int(row["bytes"]))


def checked_broadcast(
    df: DataFrame,
    max_rows: int = MAX_BROADCAST_ROWS,
    max_bytes: int = MAX_BROADCAST_BYTES,
) -> tuple[DataFrame, SideSize]:
    """``F.broadcast(df)`` when its measured size fits, else ``df`` unchanged."""
    size = measure(df)
    return (F.broadcast(df) if size.fits(max_rows, max_bytes) else df), size
