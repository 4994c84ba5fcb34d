"""Message intake: every record once, whatever is delivered again and however often the stream restarts."""

from __future__ import annotations

import json
import random

import numpy as np
from hypothesis import given
from hypothesis import strategies as st
from sqlweave.session import work_dir
from sqlweave.streaming import intake

SCHEMA = "topic string, partition int, offset bigint, value binary"


@given(st.lists(st.lists(st.integers(0, 40), max_size=12), max_size=8))
def test_intervals_hold_exactly_the_seen_offsets(batches):
    intervals, seen = np.zeros((0, 2), np.int64), set()
    for batch in batches:
        offsets = np.array(batch, np.int64)
        new = intake.unseen(intervals, offsets)
        want = [o not in seen and o not in batch[:i] for i, o in enumerate(batch)]
        assert new.tolist() == want
        intervals = intake.merged_intervals(intervals, np.sort(offsets[new]))
        seen.update(batch)
        assert {o for a, b in intervals.tolist() for o in range(a, b + 1)} == seen
        assert (intervals[1:, 0] > intervals[:-1, 1] + 1).all()


def plain_status(value: bytes | None) -> tuple:
    if value is None:
        return "no_value", None, None
    try:
        found = json.loads(value.decode("utf-8", "replace"), parse_constant=lambda _: [][0])
    except (ValueError, IndexError):
        return "unparsable", None, None
    if not isinstance(found, dict):
        return "unparsable", None, None
    key, text = found.get("key"), found.get("value")
    return ("ok" if key is not None else "no_key"), key, text


# Made-up payloads: whole, broken, and with something hidden behind the object.
PAYLOADS = [
    None, b"", b"null", b"[]", b'{"key":"a","value":"b"}', b' {"value":"b","key":" a "}\n', b'{"key":"a"}] x', b'{"key":"a"}} x',
    b'{"key":"a"},{"key":"b"}', b'{"key":"a"}, "y": 1', b"{'key':'a'}", b'{"key":"a","x":NaN}', b'{"key":null,"value":"v"}',
    b'{"Key":"a"}', b'{"key":"]","x":[1]}', b'{"key":"\xff\xfe"}', b'{"key":"a"', b'{"key":"a"}]', b'{"value":"v"}', b'"x"',
]


def test_copies_and_restarts_change_nothing(spark, monkeypatch):
    monkeypatch.setattr(intake, "STRETCH", 64)
    rng = random.Random(9)
    rows = [(t, p, o * 3 - 50, rng.choice(PAYLOADS)) for t in ("a", "b") for p in (0, 1) for o in range(150)]
    folder = work_dir(spark, "intake-test")
    sent = list(rows)
    rng.shuffle(sent)
    for part in range(3):  # each start finds new records and copies of old ones
        batch = sent[part * 200 : part * 200 + 200] + rng.choices(sent[: part * 200 + 200], k=80)
        spark.createDataFrame(batch, SCHEMA).repartition(2).write.mode("append").parquet(f"{folder}/in")
        stream = spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).parquet(f"{folder}/in")
        query = intake.start_intake(stream, f"{folder}/out", f"{folder}/checkpoint", {"availableNow": True})
        query.awaitTermination()
    got = intake.read_intake(spark, f"{folder}/out").collect()
    want = {(t, p, o): (*plain_status(v), v) for t, p, o, v in rows}
    assert len(got) == len(want)
    for r in got:
        status, key, value, payload = want[r.topic, r.partition, r.offset]
        assert (r.status, r.key, r.value, r.payload) == (status, key, value, None if status == "ok" else payload)
        assert r.place == (intake.RECORDS if status == "ok" else intake.QUARANTINE)
    usable = intake.read_intake(spark, f"{folder}/out", intake.RECORDS)
    assert usable.count() == sum(v[0] == "ok" for v in want.values())
