"""Take in message records once each, and set unusable ones apart.

Brokers deliver at least once: a record can come again at any later time, also
after a restart. A record is known by its topic, partition and offset. The
offsets taken in so far are kept as streaming state, merged into intervals, so
a partition without gaps costs two numbers for each stretch of offsets however
long the stream runs, and no copy is ever too late to be recognised.

Usable records and the quarantine are written by one query to one sink, which
commits both together with the offsets.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sqlweave.functions.payloads import json_fields

# Offsets that share one piece of state; a busy partition's records are dealt to tasks by these.
STRETCH = 1 << 16

RECORDS, QUARANTINE = "records", "quarantine"
TAKEN_SCHEMA = (
    "topic string, partition int, offset bigint, status string, key string, value string, payload binary, place string"
)


def merged_intervals(intervals: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Add ascending, different offsets to ascending intervals (rows of first and last) that hold none of them."""
    if not len(offsets):
        return intervals
    both = np.concatenate([intervals, np.stack([offsets, offsets], axis=1)])
    both = both[np.argsort(both[:, 0], kind="stable")]
    begins = np.append(True, both[1:, 0] > both[:-1, 1] + 1)
    return np.stack([both[begins, 0], both[np.append(begins[1:], True), 1]], axis=1)


def unseen(intervals: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Whether each offset lies outside all intervals and is the first of its kind."""
    at = np.searchsorted(intervals[:, 0], offsets, "right") - 1
    known = (at >= 0) & (offsets <= intervals[at, 1]) if len(intervals) else np.zeros(len(offsets), bool)
    first = np.zeros(len(offsets), bool)
    first[np.unique(offsets, return_index=True)[1]] = True
    return first & ~known


def _take_new(key: tuple, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
    intervals = np.frombuffer(state.get[0], np.int64).reshape(-1, 2) if state.exists else np.zeros((0, 2), np.int64)
    for rows in batches:
        offsets = rows["offset"].to_numpy(np.int64)
        new = unseen(intervals, offsets)
        intervals = merged_intervals(intervals, np.sort(offsets[new]))
        yield rows[new].drop(columns="stretch")
    state.update((intervals.tobytes(),))


def first_deliveries(records: DataFrame) -> DataFrame:
    """Each record of a stream once, whenever its copies come.

    Records are rows with topic, partition and offset, none of them NULL, and
    any other columns. Copies must equal each other; one of them is kept.
    """
    stretch = F.floor(F.col("offset") / STRETCH).alias("stretch")
    keyed = records.select("*", stretch).groupBy("topic", "partition", "stretch")
    return keyed.applyInPandasWithState(_take_new, records.schema, "seen binary", "append", "NoTimeout")


def taken_records(records: DataFrame) -> DataFrame:
    """Parse the JSON payload of each record and say what became of it.

    ``status`` is ok, no_value (NULL payload), unparsable (not exactly one JSON
    object) or no_key. Records that are not ok keep their bytes in ``payload``
    and have the quarantine as their ``place``.
    """
    once = first_deliveries(records.select("topic", "partition", "offset", "value"))
    parsed = once.withColumn("json", json_fields("value"))
    status = (
        F.when(F.col("value").isNull(), "no_value")
        .when(F.col("json").isNull(), "unparsable")
        .when(F.col("json.key").isNull(), "no_key")
        .otherwise("ok")
    )
    usable = F.col("status") == "ok"
    return parsed.withColumn("status", status).select(
        "topic",
        "partition",
        "offset",
        "status",
        "json.key",
        "json.value",
        F.when(~usable, F.col("value")).alias("payload"),
        F.when(usable, RECORDS).otherwise(QUARANTINE).alias("place"),
    )


def start_intake(
    records: DataFrame, path: str, checkpoint: str, trigger: Mapping[str, object] | None = None
) -> StreamingQuery:
    """Write the taken records below ``path``: usable ones and the quarantine in folders of their own.

    A restart with the same checkpoint goes on where the last committed batch
    ended and neither loses nor repeats records. Read the result with
    ``read_intake``, which heeds the sink's log of committed files.
    """
    writer = taken_records(records).writeStream.format("parquet").outputMode("append").partitionBy("place")
    writer = writer.option("path", path).option("checkpointLocation", checkpoint)
    return writer.trigger(**dict(trigger or {"processingTime": "10 seconds"})).start()


def read_intake(spark: SparkSession, path: str, place: str | None = None) -> DataFrame:
    """What an intake has written so far: ``RECORDS``, ``QUARANTINE`` or both."""
    rows = spark.read.schema(TAKEN_SCHEMA).parquet(path)
    return rows.where(F.col("place") == place) if place else rows
