"""Enrich messages from a lookup that changes while they arrive.

Messages and lookup updates are both read as streams and stored once each. A
message gets the update that held at its own time, worked out when the
result is read. An update or message that arrives late thus corrects the result, which a
join inside the stream could not do once it has let its state go.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sqlweave.functions.payloads import concat_values, json_fields
from sqlweave.operators.slices import in_slices, with_latest
from sqlweave.streaming.intake import first_deliveries

HISTORY_SCHEMA = "partition int, offset bigint, timestamp timestamp, key string, value string, topic string"


def start_history(
    records: DataFrame, path: str, checkpoint: str, trigger: Mapping[str, object] | None = None
) -> StreamingQuery:
    """Store every usable record of a stream once below ``path``, parted by topic.

    Usable are payloads of exactly one JSON object with a key. A restart with
    the same checkpoint neither loses nor repeats records.
    """
    once = first_deliveries(records.select("topic", "partition", "offset", "timestamp", "value"))
    parsed = once.withColumn("json", json_fields("value")).where("json.key IS NOT NULL")
    rows = parsed.select("partition", "offset", "timestamp", "json.key", "json.value", "topic")
    writer = rows.writeStream.format("parquet").outputMode("append").partitionBy("topic")
    writer = writer.option("path", path).option("checkpointLocation", checkpoint)
    return writer.trigger(**dict(trigger or {"processingTime": "10 seconds"})).start()


def enriched_messages(messages: DataFrame, updates: DataFrame) -> DataFrame:
    """Messages with the value of the latest update of their key up to their time.

    Both have partition, offset, timestamp, key and value. Of updates at the same
    time the one with the higher partition, then offset counts. Returns partition,
    offset, key and value, the message's value followed by the update's (NULLs are
    skipped); messages before the first update of their key are left out. Rows of a frequent
    key are spread over tasks by time.
    """
    order = ("key", "timestamp", "message", "partition", "offset")
    both = updates.select("*", F.lit(0).alias("message")).unionByName(messages.select("*", F.lit(1).alias("message")))
    update = F.when(F.col("message") == 0, F.struct("key", "value"))
    held = with_latest(in_slices(both, *order), "held", update, *order)
    met = held.where((F.col("message") == 1) & (F.col("held.key") == F.col("key")))
    return met.select("partition", "offset", "key", concat_values("value", "held.value").alias("value"))


def read_enriched(spark: SparkSession, path: str, messages: str, updates: str) -> DataFrame:
    """Enrich what a history holds of topic ``messages`` with its topic ``updates``."""
    rows = spark.read.schema(HISTORY_SCHEMA).parquet(path)
    topic = lambda name: rows.where(F.col("topic") == name).drop("topic")
    return enriched_messages(topic(messages), topic(updates))
