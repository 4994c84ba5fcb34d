"""Flag rows against a key list too large to hand to every task.

Hashes of the listed keys are marked in a bitmap of bounded size, built in
parts and merged by ordinary aggregation. Rows whose hash isn't marked are surely not
listed and are done without a shuffle. Of the others nearly all are listed, so
the few that aren't make a small set for the exact match.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sqlweave.operators.broadcast import MAX_BROADCAST_ROWS
from sqlweave.operators.match_flag import match_flag
from sqlweave.session import cut_lineage

# Bits for each listed key, and the most bits in all: 64 MiB.
BITS_PER_KEY = 16
MAX_BITS = 1 << 29


def _hashed(keys: list[str], bits: int) -> F.Column:
    return F.pmod(F.xxhash64(*keys), F.lit(bits)) + 1


def maybe_listed(a: DataFrame, listed: DataFrame, keys: list[str], max_bits: int = MAX_BITS) -> DataFrame:
    """``a`` with ``__maybe``: false only if the keys surely aren't among the different ``listed`` ones."""
    bits = min(max_bits, max(1 << 15, BITS_PER_KEY * listed.count()))
    marks = listed.select(_hashed(keys, bits).alias("h")).groupBy(F.bitmap_bucket_number("h").alias("__bucket"))
    marks = marks.agg(F.bitmap_construct_agg(F.bitmap_bit_position("h")).alias("__marks"))
    hashed = a.withColumn("__hash", _hashed(keys, bits)).withColumn("__bucket", F.bitmap_bucket_number("__hash"))
    place = "bitmap_bit_position(__hash)"
    byte = f"CAST(conv(hex(substring(__marks, CAST({place} div 8 AS INT) + 1, 1)), 16, 10) AS BIGINT)"
    marked = F.expr(f"getbit({byte}, CAST({place} % 8 AS INT)) = 1")
    joined = hashed.join(F.broadcast(marks), "__bucket", "left")
    return joined.select(*a.columns, F.coalesce(marked, F.lit(False)).alias("__maybe"))


def match_flag_large(
    a: DataFrame,
    b: DataFrame,
    keys: list[str] | str,
    flag: str = "is_joined",
    max_rows: int = MAX_BROADCAST_ROWS,
    max_bits: int = MAX_BITS,
) -> DataFrame:
    """The rows of ``match_flag`` for lists ``b`` of any length; NULL equals NULL.

    ``max_rows`` is the largest key set handed to every task. Keys must have the
    same types on both sides, since equal numbers of different types hash apart.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    if any(a.schema[k].dataType != b.schema[k].dataType for k in keys):
        raise ValueError(f"keys {keys} differ in type")
    listed = cut_lineage(b.select(*keys).distinct())
    tried = maybe_listed(a, listed, keys, max_bits)
    flagged, _ = match_flag(tried.where("__maybe").drop("__maybe"), listed, keys, flag, max_rows=max_rows)
    return flagged.union(tried.where("NOT __maybe").select(*a.columns, F.lit(0).alias(flag)))
