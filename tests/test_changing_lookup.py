"""Messages enriched from a lookup that changes, whatever the order of arrival; the records are made up."""

from __future__ import annotations

import json
import random
from collections import Counter
from datetime import datetime, timedelta

from sqlweave.session import work_dir
from sqlweave.streaming.changing_lookup import read_enriched, start_history

SCHEMA = "topic string, partition int, offset bigint, timestamp timestamp, value binary"


def test_late_updates_and_restarts_do_not_change_the_result(spark):
    rng = random.Random(8)
    start = datetime(2024, 3, 1)
    rows, plain = [], {"messages": [], "updates": []}
    for topic in plain:
        for place in range(400):
            at, key, value = rng.randrange(60), rng.choice(["hot"] * 5 + ["a", "A", None]), rng.choice([None, "", "x", "y", "z"])
            payload = json.dumps({"key": key, "value": value}) + rng.choice(["", "", "", "}"])
            rows.append((topic, place % 3, place, start + timedelta(seconds=at), payload.encode()))
            if key is not None and not payload.endswith("}}"):
                plain[topic].append((at, place % 3, place, key, value))
    want = Counter()
    for at, part, offset, key, value in plain["messages"]:
        if held := [u for u in plain["updates"] if u[3] == key and u[0] <= at]:
            want[part, offset, key, (value or "") + (max(held, key=lambda u: u[:3])[4] or "")] += 1
    folder = work_dir(spark, "lookup-test")
    rng.shuffle(rows)
    for part in (rows[:300], rows[250:]):
        spark.createDataFrame(part, SCHEMA).repartition(2).write.mode("append").parquet(f"{folder}/in")
        stream = spark.readStream.schema(SCHEMA).parquet(f"{folder}/in")
        start_history(stream, f"{folder}/out", f"{folder}/checkpoint", {"availableNow": True}).awaitTermination()
    got = read_enriched(spark, f"{folder}/out", "messages", "updates").collect()
    assert Counter(map(tuple, got)) == want
