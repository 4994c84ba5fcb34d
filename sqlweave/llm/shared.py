"""Helpers of the corpus operations: stored intermediate tables, shipped sides, Arrow text access."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sqlweave.operators.broadcast import measure
from sqlweave.session import work_dir

# Largest side handed to every task, in bytes of its values; beyond it Spark shuffles both sides.
SHIP_BYTES = 24 * 1024 * 1024


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and read it back.

    Later steps start from the files, so a lost executor costs only the tasks
    it ran, and nothing upstream is computed twice.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def shipped(df: DataFrame, max_bytes: int = SHIP_BYTES) -> DataFrame:
    """``df`` marked for broadcast if its measured size allows it, else as it is. ``df`` should be stored."""
    return F.broadcast(df) if measure(df).fits(max_bytes=max_bytes) else df


def text_bytes(column: str) -> F.Column:
    """A text column as UTF-8 bytes, null as none."""
    return F.coalesce(F.col(column).cast("string").cast("binary"), F.lit(b""))


def byte_layout(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a binary Arrow column without nulls, and the offset of each value plus the end."""
    kind = np.int64 if pa.types.is_large_binary(column.type) else np.int32
    _, offsets, values = column.buffers()
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    edges = np.frombuffer(offsets, kind)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(values, np.uint8) if values is not None else np.zeros(0, np.uint8)
    return data, edges
