"""Join documents whose sets of word shingles are similar, exactly, and group them.

One minus the Jaccard similarity is a distance. Nearly all documents are at
distance one from each other, so regions around whole documents would not part
them. Regions here surround single shingles: a document enters the regions of
its rarest shingles, so many of them that no similar document can avoid all.
Inside a region, the others are first compared with one pivot document.
Documents found to belong together need no further comparison with each other.
What is left is joined again, each document with the nearest one of another
component in its largest region, as long as that links many; a last round takes
all pairs of all regions that may still be similar. Parity sketches give a lower bound of the distance,
which settles most comparisons without the sets; the others are counted exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sqlweave.llm.components import components
from sqlweave.llm.shared import byte_layout, shipped, stored, text_bytes
from sqlweave.llm.shingles import shingle_sets

# Shingles known as frequent: found in so many texts, and at most so many of them. They only set
# the order in which shingles are taken, which makes regions small; any order gives the same result.
OFTEN, MAX_FREQUENT = 16, 200_000
# Documents of a region compared in one task; larger regions are cut into tiles of two such parts.
TILE = 4096


def _name(own: np.ndarray) -> int:
    """One number for a whole set."""
    rotated = (own << np.uint64(17)) | (own >> np.uint64(47))
    return int((own * (rotated | np.uint64(1))).sum(dtype=np.uint64).view(np.int64))


def _sketch(own: np.ndarray) -> bytes:
    """Parity of the number of members in each slot, with two to four times as many slots as members."""
    slots = 1 << max(6, int(2 * len(own) - 1).bit_length())
    return np.packbits(np.bincount((own & np.uint64(slots - 1)).astype(np.int64), minlength=slots) & 1).tobytes()


def _summaries(width: int):
    """Arrow task: size, name and sketch of every text's set; the last row lists shingles met in several texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            sets = shingle_sets(*byte_layout(batch.column(1)), width)
            names = [_name(s) if len(s) else None for s in sets]
            different = {n: s for n, s in zip(names, sets, strict=True) if n is not None}
            met = np.sort(np.concatenate([*different.values(), np.zeros(0, np.uint64)]))
            edge = np.flatnonzero(np.append(True, met[1:] != met[:-1])) if len(met) else np.zeros(0, np.int64)
            count = np.diff(np.append(edge, len(met)))
            edge, count = edge[count > 1], count[count > 1]
            rows = [{"shingle": int(s), "n": int(n)} for s, n in zip(met[edge].view(np.int64), count, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array(names, pa.int64()),
                    pa.array([_sketch(s) if len(s) else None for s in sets], pa.binary()),
                    pa.array(
                        [None] * (len(sets) - 1) + [rows],
                        pa.list_(pa.struct([("shingle", pa.int64()), ("n", pa.int64())])),
                    ),
                ],
                names=["id", "n_shingles", "node", "sketch", "met"],
            )

    return run


def _entries(width: int, percent: int, frequent):
    """Arrow task: the shingles in whose regions each different set belongs, rare ones first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, rank = frequent.value
        seen: set[int] = set()
        for batch in batches:
            shingles, nodes, sizes = [np.zeros(0, np.uint64)], [], []
            for own in shingle_sets(*byte_layout(batch.column(0)), width) if len(batch) else []:
                if not len(own) or (name := _name(own)) in seen:
                    continue
                if len(seen) < 1_000_000:
                    seen.add(name)
                take = len(own) - -(-percent * len(own) // 100) + 1
                if len(known):
                    place = np.minimum(np.searchsorted(known, own), len(known) - 1)
                    order = np.where(known[place] == own, rank[place], 0)
                    own = own[np.argsort(order, kind="stable")]
                shingles.append(own[:take])
                nodes.append(np.full(take, name))
                sizes.append(np.full(take, len(own), np.int32))
            none = np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.concatenate(shingles).view(np.int64)),
                    pa.array(np.concatenate([none, *nodes])),
                    pa.array(np.concatenate([none.astype(np.int32), *sizes])),
                ],
                names=["shingle", "node", "size"],
            )

    return run


def _may_be_similar(percent: int):
    """Arrow task: drop pairs whose sketches differ in more places than similar sets can."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for n, m, x, y in zip(*(batch.column(i).to_pylist() for i in range(2, 6)), strict=True):
                x, y = np.frombuffer(x, np.uint8), np.frombuffer(y, np.uint8)
                while len(x) > len(y):
                    x = x[: len(x) // 2] ^ x[len(x) // 2 :]
                while len(y) > len(x):
                    y = y[: len(y) // 2] ^ y[len(y) // 2 :]
                keep.append((100 + percent) * int(np.bitwise_count(x ^ y).sum()) <= (100 - percent) * (n + m))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    return run


def _set_rows(width: int):
    """Arrow task: the sets themselves."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = shingle_sets(*byte_layout(batch.column(1)), width) if len(batch) else []
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([s.tobytes() for s in sets], pa.binary())], names=["node", "members"]
            )

    return run


def _similar(percent: int):
    """Arrow task: keep the pairs whose sets are similar."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column(2), batch.column(3), strict=True):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                both = np.sort(np.concatenate([x, y]), kind="stable")
                common = int((both[1:] == both[:-1]).sum())
                keep.append(100 * common >= percent * (len(x) + len(y) - common))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    return run


def _regions(texts: DataFrame, summaries: DataFrame, width: int, percent: int) -> DataFrame:
    """Documents of every shingle region with two or more: shingle, node, size, place (from 1) and first."""
    met = summaries.select(F.inline("met")).groupBy("shingle").agg(F.sum("n").alias("n")).where(F.col("n") >= OFTEN)
    rows = met.orderBy(F.desc("n"), "shingle").limit(MAX_FREQUENT).toArrow()
    known = rows["shingle"].to_numpy().view(np.uint64)
    order = np.argsort(known)
    frequent = texts.sparkSession.sparkContext.broadcast((known[order], rows["n"].to_numpy()[order]))
    entries = stored(
        texts.select("text").mapInArrow(_entries(width, percent, frequent), "shingle bigint, node bigint, size int"),
        "shingle-regions",
    )
    shared = entries.groupBy("shingle").agg(F.min("node").alias("a"), F.max("node").alias("b")).where("a < b")
    members = entries.join(shared.select("shingle"), "shingle", "left_semi").distinct()
    by_node = Window.partitionBy("shingle").orderBy("node")
    placed = members.withColumns(
        {"place": F.row_number().over(by_node), "first": F.first(F.struct("node", "size")).over(by_node)}
    )
    return stored(placed, "shared-regions")


def _close_pairs(rows: pa.Table, percent: int, nearest: bool) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a region's documents from different components that may be similar, by their sketches.

    With ``nearest``, only the nearest such partner of each document.
    """
    size, root, node = (rows[c].to_numpy() for c in ("size", "root", "node"))
    order = np.argsort(size, kind="stable")
    size, root, node = size[order], root[order], node[order]
    sketches = rows["sketch"].take(pa.array(order)).to_pylist()
    length = np.array([len(x) for x in sketches])
    full, half, start = {}, {}, {}
    for words in np.unique(length).tolist():
        own = np.flatnonzero(length == words)
        start[words] = int(own[0])
        full[words] = np.frombuffer(b"".join(sketches[own[0] : own[-1] + 1]), np.uint8).reshape(len(own), words)
        half[words] = full[words][:, : words // 2] ^ full[words][:, words // 2 :]
    upto = np.searchsorted(size, size * 100 // percent, "right")
    best, partner = np.full(len(size), np.inf), np.full(len(size), -1)
    firsts, seconds = [], []
    for i in range(len(size) - 1):
        if upto[i] <= i + 1 or (root[i + 1 : upto[i]] == root[i]).all():
            continue
        words, own = int(length[i]), full[int(length[i])][i - start[int(length[i])]]
        near = full[words][i + 1 - start[words] : upto[i] - start[words]]
        differ = [np.bitwise_count(near ^ own).sum(axis=1)]
        if i + 1 + len(near) < upto[i]:
            rest = half[2 * words][: upto[i] - start[2 * words]]
            differ.append(np.bitwise_count(rest ^ own).sum(axis=1))
        differ = np.concatenate(differ).astype(np.int64)
        total = size[i] + size[i + 1 : upto[i]].astype(np.int64)
        may = ((100 + percent) * differ <= (100 - percent) * total) & (root[i + 1 : upto[i]] != root[i])
        at = np.flatnonzero(may)
        if not nearest:
            firsts.append(np.full(len(at), i))
            seconds.append(at + i + 1)
        elif len(at):
            share = differ[at] / total[at]
            k = int(share.argmin())
            if share[k] < best[i]:
                best[i], partner[i] = share[k], at[k] + i + 1
            better = share < best[at + i + 1]
            best[at[better] + i + 1], partner[at[better] + i + 1] = share[better], i
    if nearest:
        firsts, seconds = [np.flatnonzero(partner >= 0)], [partner[partner >= 0]]
    none = np.zeros(0, np.int64)
    a, b = node[np.concatenate([none, *firsts])], node[np.concatenate([none, *seconds])]
    return np.minimum(a, b), np.maximum(a, b)


def _region_starts(table: pa.Table) -> np.ndarray:
    """First row of each region and tile."""
    shingle, tile = table["shingle"].to_numpy(), table["tile"].to_numpy()
    return np.flatnonzero(np.append(True, (shingle[1:] != shingle[:-1]) | (tile[1:] != tile[:-1])))


def _compared(percent: int, nearest: bool):
    """Arrow task over rows sorted by region and tile: the pairs of each that may be similar."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def pairs(table: pa.Table, ends: np.ndarray) -> pa.RecordBatch:
            found = [_close_pairs(table.slice(a, b - a), percent, nearest) for a, b in zip(ends, ends[1:], strict=False)]
            none = [(np.zeros(0, np.int64),) * 2]
            a, b = (np.concatenate(x) for x in zip(*(found or none), strict=True))
            return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

        held = None
        for batch in batches:
            if not len(batch):
                continue
            table = pa.Table.from_batches([batch])
            table = (table if held is None else pa.concat_tables([held, table])).combine_chunks()
            starts = _region_starts(table)  # the last region may go on in the next batch
            held = table.slice(int(starts[-1]))
            yield pairs(table, starts)
        if held is not None:
            yield pairs(held, np.array([0, len(held)]))

    return run


def _pairs(regions: DataFrame, roots: DataFrame | None, sketches: DataFrame, percent: int, nearest: bool) -> DataFrame:
    """Pairs to compare next: a and b. Members of one component are left out."""
    if roots is None:
        small, large = F.least("size", "first.size"), F.greatest("size", "first.size")
        rows = regions.where("place > 1").where(100 * small >= percent * large)
        return rows.select(F.col("first.node").alias("a"), F.col("node").alias("b")).distinct()
    labelled = regions.join(shipped(roots), "node", "left").withColumn("root", F.coalesce("root", "node"))
    still = labelled.groupBy("shingle").agg(
        F.min("root").alias("lo"), F.max("root").alias("hi"), F.max("place").alias("places")
    ).where("lo < hi AND places > 2")
    if nearest:  # one region for each document, the largest; the last round takes all of them
        sized = labelled.join(still.select("shingle", "places"), "shingle").groupBy("node")
        chosen = sized.agg(F.max(F.struct("places", "shingle")).alias("in")).select("node", "in.shingle")
        labelled = labelled.join(chosen, ["node", "shingle"])
    parts, part = F.ceil(F.col("places") / TILE), F.floor((F.col("place") - 1) / TILE)
    tiles = F.transform(F.sequence(F.lit(0), parts - 1), lambda c: F.least(part, c) * parts + F.greatest(part, c))
    rows = labelled.join(still.select("shingle", "places"), "shingle").withColumn("tile", F.explode(tiles))
    rows = rows.join(sketches.select("node", "sketch"), "node").select("shingle", "tile", "node", "size", "root", "sketch")
    rows = rows.repartition("shingle", "tile").sortWithinPartitions("shingle", "tile")
    return rows.mapInArrow(_compared(percent, nearest), "a bigint, b bigint").distinct()


def _links(pairs: DataFrame, texts: DataFrame, different: DataFrame, width: int, percent: int) -> DataFrame:
    """Those of the pairs that are similar."""
    sketches = different.select("node", "n_shingles", "sketch")
    a = sketches.select(F.col("node").alias("a"), F.col("n_shingles").alias("n"), F.col("sketch").alias("x"))
    b = sketches.select(F.col("node").alias("b"), F.col("n_shingles").alias("m"), F.col("sketch").alias("y"))
    sketched = pairs.join(a, "a").join(b, "b").select("a", "b", "n", "m", "x", "y")
    likely = stored(sketched.mapInArrow(_may_be_similar(percent), "a bigint, b bigint"), "likely-pairs")
    nodes = likely.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    wanted = stored(different.join(nodes, "node").select("id", "node"), "compared-sets")
    chosen = texts.join(shipped(wanted), "id").select("node", "text")
    sets = stored(chosen.mapInArrow(_set_rows(width), "node bigint, members binary"), "compared-sets")
    both = likely.join(sets.toDF("a", "x"), "a").join(sets.toDF("b", "y"), "b").select("a", "b", "x", "y")
    return both.mapInArrow(_similar(percent), "a bigint, b bigint")


def similar_documents(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5, percent: int = 80
) -> DataFrame:
    """Group documents that are linked by similar shingle sets.

    Words are parted by ASCII white space, A-Z lower-cased. Two documents link
    when their sets of ``width``-word shingles have at least ``percent`` percent
    of their union in common; a text with fewer words is one shingle. Returns
    one row per document: the id column, n_shingles and component_id, the least
    id reachable by links. Null texts and texts without words link with
    nothing. Ids must be unique.
    """
    texts = docs.select(F.col(id_col).alias("id"), text_bytes(text_col).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    summaries = stored(
        texts.mapInArrow(
            _summaries(width),
            f"id {kind}, n_shingles bigint, node bigint, sketch binary, met array<struct<shingle:bigint,n:bigint>>",
        ),
        "shingle-sets",
    )
    different = stored(
        summaries.where("node is not null").groupBy("node").agg(
            F.min("id").alias("id"), F.first("n_shingles").alias("n_shingles"), F.first("sketch").alias("sketch")
        ),
        "different-sets",
    )
    regions = _regions(texts, summaries, width, percent)
    roots, nearest = None, True
    while True:
        pairs = stored(_pairs(regions, roots, different, percent, nearest), "close-pairs")
        found = stored(_links(pairs, texts, different, width, percent), "similar-pairs")
        linked, first = found.count(), roots is None
        if linked or first:
            roots = components(found if first else found.unionByName(roots.toDF("a", "b")))
        if not nearest:
            break
        nearest = first or linked > pairs.count() / 4  # while that still joins many components
    named = summaries.select("id", "n_shingles", "node")
    grouped = named.join(shipped(roots), "node", "left").withColumn("root", F.coalesce("root", "node"))
    least = grouped.where("root is not null").groupBy("root").agg(F.min("id").alias("least"), F.count(F.lit(1)).alias("n"))
    least = shipped(stored(least.where("n > 1").drop("n"), "component-ids"))
    return grouped.join(least, "root", "left").select(
        F.col("id").alias(id_col), "n_shingles", F.coalesce("least", "id").alias("component_id")
    )
