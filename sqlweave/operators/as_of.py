"""Maps as they stood at the time of a row.

Updates and rows are sorted together by key and time over all tasks, so that a
key with a large part of all rows spreads over as many tasks as it needs. Each
task sweeps over its slice once and carries the last value of every name. What
a key held when a slice began is known to the slices before it; these pass it
on in a small table with an entry or two for each slice, which fills the gaps afterwards.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sqlweave.operators.broadcast import checked_broadcast
from sqlweave.session import cut_lineage

_MAP = pa.map_(pa.string(), pa.float64())
_ENTRIES = pa.list_(pa.struct([("name", pa.string()), ("at", pa.int64()), ("value", pa.float64())]))
_ENTRIES_TYPE = "array<struct<name:string,at:bigint,value:double>>"

Held = dict[str, tuple[int, float | None]]


def _rank(value: float | None) -> tuple[int, float]:
    """Order of values updated at the same time: NULL, numbers, NaN."""
    if value is None:
        return 0, 0.0
    return (2, 0.0) if math.isnan(value) else (1, value)


def _update(held: Held, at: int, entries: list[tuple[str, float | None]]) -> None:
    for name, value in entries:
        old = held.get(name)
        if old is None or at > old[0] or (at == old[0] and _rank(value) > _rank(old[1])):
            held[name] = (at, value)


class _Sweep:
    """Carries the values of the current key from batch to batch of one sorted slice."""

    def __init__(self):
        self.first: str | None = None
        self.key: str | None = None
        self.held: Held = {}

    def over(self, keys: pa.Array, times: pa.Array, maps: pa.Array) -> pa.Array:
        """The merged map of every row; rows with a map are updates."""
        size = len(keys)
        changes = pc.not_equal(keys[1:], keys[:-1]).to_numpy(zero_copy_only=False)
        fresh = np.append(keys[0].as_py() != self.key, changes.astype(bool))
        run = np.maximum.accumulate(np.where(fresh, np.arange(size), 0))
        updates = np.flatnonzero(pc.is_valid(maps).to_numpy(zero_copy_only=False))
        last = np.full(size, -1)
        last[updates] = updates
        last = np.maximum.accumulate(last)
        last[last < run] = -1  # an update of another key
        wanted = np.zeros(size, bool)
        wanted[last[last >= 0]] = True
        if fresh[0]:
            self.held = {}
        snapshot = lambda: [(name, value) for name, (_, value) in self.held.items()]
        versions, version = [[], snapshot()], np.zeros(size, np.int64)
        current = 0
        picked = pa.array(updates)
        for place, at, entries in zip(updates.tolist(), times.take(picked).to_pylist(), maps.take(picked).to_pylist(), strict=True):
            if run[place] != current:
                self.held, current = {}, run[place]
            _update(self.held, at, entries)
            if wanted[place]:
                version[place] = len(versions)
                versions.append(snapshot())
        if run[-1] != current:
            self.held = {}
        self.first = keys[0].as_py() if self.first is None else self.first
        self.key = keys[-1].as_py()
        before = np.where(run == 0, 1, 0)  # what the batch's first key held before it
        return pa.array(versions, _MAP).take(pa.array(np.where(last >= 0, version[last], before)))

    def ends(self) -> list[dict]:
        """The first key of the slice, and what its last key held in the end."""
        if self.first is None:
            return []
        closing = [{"name": name, "at": at, "value": value} for name, (at, value) in self.held.items()]
        if self.key == self.first:
            return [{"key": self.key, "opens": True, "closing": closing}]
        return [{"key": self.first, "opens": True, "closing": []}, {"key": self.key, "opens": False, "closing": closing}]


def _sweep(kind: pa.DataType):
    """Arrow task over one slice: rows with their maps, then the slice's ends."""
    names = ["slice", "opens", "key", "given", "merged", "closing"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, sweep = TaskContext.get().partitionId(), _Sweep()
        for batch in batches:
            if not batch.num_rows:
                continue
            keys, times, maps, given = batch.columns
            merged = sweep.over(keys, times, maps)
            rows = pa.record_batch([keys, given, merged, pc.equal(keys, sweep.first)], names=["key", "given", "merged", "opens"])
            rows = rows.filter(pc.is_null(maps))
            slices = pa.array(np.full(len(rows), number, np.int32))
            closing = pa.nulls(len(rows), _ENTRIES)
            yield pa.record_batch([slices, rows["opens"], rows["key"], rows["given"], rows["merged"], closing], names=names)
        if ends := sweep.ends():
            column = lambda name, kind: pa.array([end[name] for end in ends], kind)
            slices, none = pa.array([number] * len(ends), pa.int32()), pa.nulls(len(ends), _MAP)
            given = pa.nulls(len(ends), kind)
            yield pa.record_batch(
                [slices, column("opens", pa.bool_()), column("key", pa.string()), given, none, column("closing", _ENTRIES)], names=names
            )

    return run


def _carried(table: pa.Table) -> pa.Table:
    """Arrow group: what a key held at the beginning of each slice that opens with it."""
    held: Held = {}
    slices, maps = [], []
    for end in table.sort_by("slice").to_pylist():
        if end["opens"] and held:
            slices.append(end["slice"])
            maps.append([(name, value) for name, (_, value) in held.items()])
        for entry in end["closing"]:
            _update(held, entry["at"], [(entry["name"], entry["value"])])
    return pa.table({"slice": pa.array(slices, pa.int32()), "before": pa.array(maps, _MAP)})


def maps_as_of(
    rows: DataFrame, updates: DataFrame, key: str, at: str, updated_at: str, map_col: str, out: str | None = None
) -> DataFrame:
    """Give every row the merged maps of all updates of its key up to its time.

    ``updates`` holds ``key``, ``updated_at`` (bigint) and ``map_col``, a map from
    names to doubles. Of each name the latest value counts, even if it is NULL;
    of several updates at the same time the largest value, NaN being largest.
    NULL maps are skipped. Rows without such updates, key or time get an empty
    map. Repeated rows are kept. The map is named ``out``, ``map_col`` by default.
    """
    from pyspark.sql.pandas.types import to_arrow_type

    out = out or map_col
    given = F.struct(*[F.col(c) for c in rows.columns])
    kind = rows.select(given.alias("given")).schema["given"].dataType
    timed = F.col(key).isNotNull() & F.col(at).isNotNull()
    none = F.create_map().cast("map<string,double>")
    events = rows.where(timed).select(F.col(key).alias("key"), F.col(at).cast("bigint").alias("at"), F.lit(None).cast("map<string,double>").alias("map"), given.alias("given"))
    changes = updates.where(F.col(key).isNotNull() & (F.size(map_col) > 0)).select(
        F.col(key).alias("key"), F.col(updated_at).cast("bigint").alias("at"), F.col(map_col).alias("map"), F.lit(None).cast(kind).alias("given")
    )
    ordered = events.unionByName(changes).repartitionByRange("key", "at").sortWithinPartitions("key", "at", F.col("map").isNull())
    schema = T.StructType(
        [
            *T.StructType.fromDDL("slice int, opens boolean, key string").fields,
            T.StructField("given", kind),
            *T.StructType.fromDDL(f"merged map<string,double>, closing {_ENTRIES_TYPE}").fields,
        ]
    )
    swept = cut_lineage(ordered.mapInArrow(_sweep(to_arrow_type(kind)), schema))
    ends = swept.where("closing IS NOT NULL").select("slice", "opens", "key", "closing")
    before = cut_lineage(ends.groupBy("key").applyInArrow(_carried, "slice int, before map<string,double>"))
    before, _ = checked_broadcast(before.withColumn("opens", F.lit(True)))
    older = F.map_filter("before", lambda name, _: ~F.map_contains_key("merged", name))
    merged = F.when(F.col("before").isNull(), F.col("merged")).otherwise(F.map_concat("merged", older))
    found = swept.where("closing IS NULL").join(before, ["slice", "opens"], "left").select("given", merged.alias("found"))
    return found.select("given.*", F.col("found").alias(out)).unionByName(rows.where(~timed).select("*", none.alias(out)))
