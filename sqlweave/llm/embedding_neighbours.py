"""Link embeddings of the same label whose cosine is high, and group them.

Some of a label's different vectors are centres, one for each shard, and form a
small-world graph. Every vector is looked up in it and joins the shards of its
nearest centres; how many is found by a trial with pairs that are only just
linked. So linked vectors meet in a shard, and a vector is compared with few
others however many there are. Shards hold vectors rounded to 16 bits a
component; pairs that rounding leaves in doubt are checked in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sqlweave.llm.components import components
from sqlweave.llm.shared import shipped, stored
from sqlweave.llm.small_world import SmallWorld

_AUDITED = 256
_SLACK = 1e-4  # single precision may be off by this much
_STEPS = 32767  # steps to one of a rounded component
_CHUNK = 16384  # vectors looked up in one go
_SCANNED = 65536  # a shard with more vectors is searched through a graph of its own


def linked_pairs(
    graph: SmallWorld, queries: np.ndarray, least: float, recall: float, alone: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """Queries and the vectors of the graph whose cosine is about ``least`` or more.

    A beam as wide as the shard is a plain scan, so widening ends there. The
    sample looks for its links, or its nearest vector where it has none. With
    ``alone`` the queries are the graph's own vectors and do not count as found
    by themselves.
    """
    vectors = np.empty_like(graph.points)
    vectors[graph.order] = graph.points
    size, floor = len(vectors), least - _SLACK
    picked = np.random.default_rng(5).permutation(len(queries))[:_AUDITED]
    sample, rows = queries[picked], np.arange(len(picked))
    cosine = sample @ vectors.T
    if alone:
        cosine[rows, picked] = -np.inf
    wanted = (cosine >= np.minimum(floor, cosine.max(axis=1, keepdims=True))) & (cosine > -np.inf)
    width = 32
    while width < size:  # a beam can hold no more vectors than its width
        beam = graph.search(sample, width)[0]
        found = int((wanted[rows[:, None], beam] & (beam >= 0)).sum())
        if found >= recall * int(np.minimum(wanted.sum(axis=1), width - alone).sum()):
            break
        width *= 2
    rows, cols = [], []
    open_queries = np.arange(len(queries))
    while len(open_queries) and width < size:
        beam, score = graph.search(queries[open_queries], width)
        full = score[:, -1] >= floor
        r, c = np.nonzero((score >= floor) & ~full[:, None])
        rows.append(open_queries[r])
        cols.append(beam[r, c])
        open_queries = open_queries[full]
        width = 4 * width if width <= 32 else size
    for at in range(0, len(open_queries), 512):
        part = open_queries[at : at + 512]
        r, c = np.nonzero(queries[part] @ vectors.T >= floor)
        rows.append(part[r])
        cols.append(c)
    none = np.zeros(0, np.int64)
    return np.concatenate([none, *rows]), np.concatenate([none, *cols])


def _unit(vectors: np.ndarray) -> np.ndarray:
    """Vectors scaled to length one, safe for very large and very small components."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _local_roots(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Least member of each of ``size`` nodes' component."""
    root = np.arange(size)
    while True:
        least = np.minimum(root[a], root[b])
        before = root.copy()
        np.minimum.at(root, a, least)
        np.minimum.at(root, b, least)
        root = root[root]
        if (root == before).all():
            return root


def nearest_shards(graph: SmallWorld, vectors: np.ndarray, least: float, recall: float) -> np.ndarray:
    """Numbers of the shards that each vector joins, ascending.

    Sampled vectors get a made partner with a cosine of ``least``, off in the
    direction of a difference between two other vectors. Beams and the number of
    shards grow until a share of ``recall`` of them meets its partner.
    """
    rng = np.random.default_rng(7)
    one, two, three = (vectors[rng.integers(0, len(vectors), _AUDITED)] for _ in range(3))
    away = two - three
    away -= np.einsum("pd,pd->p", away, one)[:, None] * one
    away /= np.maximum(np.linalg.norm(away, axis=1, keepdims=True), 1e-6)
    partner = (least * one + np.sqrt(max(0.0, 1 - least * least)) * away).astype(np.float32)
    size, width = len(graph.points), 16
    while True:
        width = min(width, size)
        mine, other = graph.search(one, width)[0], graph.search(partner, width)[0]
        same = (mine[:, :, None] == other[:, None, :]) & (mine >= 0)[:, :, None]
        for count in range(1, (width if width == size else width // 4) + 1):
            if same[:, :count, :count].any(axis=(1, 2)).mean() >= recall:
                return np.sort(graph.search(vectors, width)[0][:, :count], axis=1)
        if width == size:
            return np.broadcast_to(np.arange(size), (len(vectors), size))
        width *= 2


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Vectors of equal length as rows."""
    return column.combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _build(centres: pa.Table) -> pa.Table:
    """The graph over the centres of one kind of vectors."""
    graph = SmallWorld.build(_unit(_matrix(centres["vector"]).astype(np.float64)).astype(np.float32))
    return pa.table(
        {
            "kind": centres["kind"][:1],
            "points": pa.array([graph.points.tobytes()], pa.binary()),
            "graph_order": pa.array([graph.order.astype(np.int64).tobytes()], pa.binary()),
            "layers": pa.array([[layer.astype(np.int32).tobytes() for layer in graph.layers]], pa.list_(pa.binary())),
        }
    )


def _load(row: dict) -> SmallWorld:
    order = np.frombuffer(row["graph_order"], np.int64)
    points = np.frombuffer(row["points"], np.float32).reshape(len(order), -1)
    sizes = [np.frombuffer(layer, np.int32) for layer in row["layers"]]
    degree = len(sizes[0]) // len(order)
    return SmallWorld(points, order, [layer.reshape(-1, degree).astype(np.int64) for layer in sizes])


def _deal(least: float, recall: float):
    """Arrow task: round vectors and look up their shards."""

    def run(rows: pa.Table, graphs: pa.Table) -> pa.Table:
        unit = _unit(_matrix(rows["vector"]).astype(np.float64))
        shards = nearest_shards(_load(graphs.to_pylist()[0]), unit.astype(np.float32), least, recall)
        ends = np.arange(len(shards) + 1, dtype=np.int32) * shards.shape[1]
        rounded = np.rint(unit * _STEPS).astype(np.int16)
        return pa.table(
            {
                "kind": rows["kind"],
                "key": rows["key"],
                "id": rows["first"],
                "copies": rows["copies"],
                "rounded": pa.array([v.tobytes() for v in rounded], pa.binary()),
                "shards": pa.ListArray.from_arrays(ends, shards.ravel().astype(np.int32)),
            }
        )

    return run


def _close_pairs(x: np.ndarray, floor: float, recall: float) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Pairs of a shard's vectors with a cosine of ``floor`` or more, and their cosines."""
    if len(x) > _SCANNED:
        i, j = linked_pairs(SmallWorld.build(x), x, floor + _SLACK, recall, alone=True)
        i, j = np.divmod(np.unique((np.minimum(i, j) * len(x) + np.maximum(i, j))[i != j]), len(x))
        for at in range(0, len(i), 65536):
            a, b = i[at : at + 65536], j[at : at + 65536]
            yield a, b, np.einsum("pd,pd->p", x[a], x[b])
        return
    for at in range(0, len(x), 256):
        cosine = x[at : at + 256] @ x[at:].T
        i, j = np.nonzero(cosine >= floor)
        i, j = i[i < j], j[i < j]
        yield i + at, j + at, cosine[i, j]


_LINKS = "id bigint, links bigint, root bigint, a bigint, b bigint"


def _link(least: float, recall: float):
    """Arrow task: links inside a shard, summed up per vector; pairs in doubt are given singly, with their keys."""

    def run(rows: pa.Table) -> pa.Table:
        shard = rows["shard"][0].as_py()
        key, ids, copies = (rows[c].to_numpy() for c in ("key", "id", "copies"))
        x = np.frombuffer(b"".join(rows["rounded"].to_pylist()), np.int16).reshape(len(ids), -1) / np.float32(_STEPS)
        doubt = np.sqrt(x.shape[1]) / _STEPS + 1e-7 * x.shape[1] + 1e-6
        lists = rows["shards"].to_pylist()
        earlier = np.full((len(ids), max(map(len, lists))), -1)  # shards before this one, where pairs count first
        for at, own in enumerate(lists):
            own = [s for s in own if s < shard]
            earlier[at, : len(own)] = own
        links, root, unsure = np.zeros(len(ids), np.int64), np.arange(len(ids)), []
        for i, j, cosine in _close_pairs(x, least - doubt, recall):
            new = np.ones(len(i), bool)
            for column in earlier.T:
                mine = column[i]
                new &= ~((mine[:, None] == earlier[j]).any(axis=1) & (mine >= 0))
            i, j, sure = i[new], j[new], cosine[new] >= least + doubt
            unsure.append(np.stack([i[~sure], j[~sure]]))
            i, j = i[sure], j[sure]
            np.add.at(links, i, copies[j])
            np.add.at(links, j, copies[i])
            if len(i):
                root = _local_roots(len(ids), np.concatenate([i, np.arange(len(ids))]), np.concatenate([j, root]))
        i, j = np.concatenate([np.zeros((2, 0), np.int64), *unsure], axis=1)
        some, both = np.flatnonzero(links), np.append(i, j)
        none = np.zeros(len(some), np.int64)
        known = np.append(none, np.ones(len(both), np.int64)) == 0
        return pa.table(
            {
                "id": np.append(ids[some], ids[both]),
                "links": np.append(links[some], copies[np.append(j, i)]),
                "root": np.append(ids[root[some]], ids[np.append(j, i)]),
                "a": pa.array(np.append(none, key[np.append(i, i)]), mask=known),
                "b": pa.array(np.append(none, key[np.append(j, j)]), mask=known),
            }
        )

    return run


def _certain(least: float):
    """Pandas task: keep pairs whose cosine in double precision is ``least`` or more."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                keep = [
                    float((_unit(np.array([x], np.float64)) * _unit(np.array([y], np.float64))).sum()) >= least
                    for x, y in zip(batch["x"], batch["y"], strict=True)
                ]
                yield batch.loc[keep, ["id", "links", "root"]]

    return run


def link_embeddings(
    vectors: DataFrame,
    least: float = 0.98,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    shard_size: int = 4096,
    recall: float = 0.99,
) -> DataFrame:
    """Links between vectors of one label with a cosine of ``least`` or more.

    Returns one row per vector: the id column (bigint), n_links (other vectors
    linked directly), component_id (least id reachable by links, its own if
    none) and kept (whether that is its own). Rows with a null label, and null,
    empty or zero vectors or ones with null or non-finite components, link with
    nothing, as do vectors of different length. Equal vectors are searched
    once and counted as often as they occur. A shard has one centre, chosen by
    hash: one for every ``shard_size`` vectors, or as many as the square root of
    their number if that is more. ``recall`` is the share of barely linked pairs
    that must meet in a shard.
    """
    finite = F.forall(
        vector_col, lambda v: F.coalesce(~F.isnan(v) & (F.abs(v) < float("inf")), F.lit(False))
    ) & F.exists(vector_col, lambda v: v != 0)
    usable = F.coalesce(F.col(label_col).isNotNull() & finite, F.lit(False))
    vector = F.when(usable, F.col(vector_col))
    kind = F.concat_ws(" ", F.size(vector_col).cast("string"), F.col(label_col).cast("string"))
    rows = vectors.select(F.col(id_col).alias("id"), kind.alias("kind"), vector.alias("vector"))
    different = rows.where("vector is not null AND id is not null").groupBy("kind", "vector").agg(F.min("id").alias("first"), F.count("id").alias("copies"))
    different = stored(different.withColumn("key", F.monotonically_increasing_id()), "different-vectors")
    kinds = different.groupBy("kind").agg(F.count(F.lit(1)).alias("size"), F.min("key").alias("lowest"))
    kinds = kinds.withColumn("chunks", F.ceil(F.col("size") / _CHUNK))
    dealt = different.join(kinds, "kind").withColumn("chunk", F.pmod(F.xxhash64("key"), "chunks"))
    share = F.greatest(1 / F.sqrt("size"), F.lit(1 / shard_size))
    centre = (F.pmod(F.xxhash64("key", F.lit("centre")), F.lit(1 << 30)) < share * (1 << 30)) | (F.col("key") == F.col("lowest"))
    graphs = dealt.where(centre).select("kind", "vector").groupBy("kind").applyInArrow(
        _build, "kind string, points binary, graph_order binary, layers array<binary>"
    )
    graphs = stored(graphs, "centre-graphs").join(kinds, "kind")
    graphs = graphs.select("kind", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("chunks") - 1)).alias("chunk"), "points", "graph_order", "layers")
    placed = dealt.select("kind", "chunk", "key", "first", "copies", "vector").groupBy("kind", "chunk").cogroup(graphs.groupBy("kind", "chunk"))
    placed = placed.applyInArrow(
        _deal(least, recall), "kind string, key bigint, id bigint, copies bigint, rounded binary, shards array<int>"
    )
    found = placed.withColumn("shard", F.explode("shards")).groupBy("kind", "shard").applyInArrow(_link(least, recall), _LINKS)
    found = stored(found, "vector-links")
    unsure, found = found.where("a is not null"), found.where("a is null").select("id", "links", "root")
    if not unsure.isEmpty():
        x, y = (different.select(F.col("key").alias(k), F.col("vector").alias(v)) for k, v in (("a", "x"), ("b", "y")))
        unsure = shipped(stored(x.join(shipped(unsure), "a"), "pairs-in-doubt")).join(y, "b")
        checked = unsure.select("id", "links", "root", "x", "y").mapInPandas(_certain(least), "id bigint, links bigint, root bigint")
        found = found.unionByName(stored(checked, "checked-pairs"))
    roots = components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("id").agg(F.sum("links").alias("links")).join(roots.toDF("id", "root"), "id", "left")
    classes = shipped(
        stored(
            different.join(links.withColumnRenamed("id", "first"), "first", "left")
            .where("copies > 1 OR links > 0")
            .select("kind", "vector", "copies", "links", F.coalesce("root", "first").alias("root")),
            "vector-classes",
        )
    )
    joined = rows.join(classes, ["kind", "vector"], "left")
    component = F.coalesce("root", "id")
    return joined.select(
        F.col("id").alias(id_col),
        (F.coalesce("links", F.lit(0)) + F.coalesce(F.col("copies") - 1, F.lit(0))).alias("n_links"),
        component.alias("component_id"),
        (F.col("id") == component).alias("kept"),
    )
