"""Find and cut passages that occur more than once in a corpus, exactly, to the byte.

A suffix array built by prefix doubling ranks the text positions by ever longer
strings and stops looking at a position once its string is unique. This module
does the same over Spark: ranks are 64-bit names of strings, the strings grow
from half the wanted width to all of it, and after each step only positions
whose string occurs again, in other surroundings, go on. Two things keep the early
steps small. Of the strings inside a window only the one with the least name
stands for it, which equal windows share; neighbouring windows with the same
one form a group. And when whole groups are equal, all of them are known to be
repeated and a single one of them goes on to be compared with the rest.

Strings are counted before anything is joined. The few that stand in very many
places are then found inside the tasks that read the groups, so that their
places never meet in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sqlweave.llm.shared import byte_layout, shipped, stored, text_bytes
from sqlweave.llm.substrings import window_groups
from sqlweave.operators.relational import semi_join

# A string that covers more than one in so many window groups is common; tasks look for it themselves.
_COMMON = 10_000
_MIX = 0x9E3779B97F4A7C15


def _ranker(width: int, length: int):
    """Arrow task: name the groups of windows of each text, or of its given runs of windows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, edges = byte_layout(batch.column(1))
            if batch.num_columns == 2:
                sizes = np.diff(edges) - width + 1
                owners = np.flatnonzero(sizes > 0)
                starts, counts = edges[owners], sizes[owners]
            else:
                runs = batch.column(2)
                owners = np.repeat(np.arange(len(runs)), np.diff(runs.offsets.to_numpy()))
                first, size = (runs.flatten().field(i).to_numpy(zero_copy_only=False) for i in (0, 1))
                starts, counts = edges[owners] + first, size.astype(np.int64)
            names, texts, begins, sizes = window_groups(data, starts, counts, width, length)
            owner = np.searchsorted(edges, begins, "right") - 1
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(owner)),
                    pa.array(names.view(np.int64)),
                    pa.array(texts.view(np.int64)),
                    pa.array(begins - edges[owner]),
                    pa.array(sizes.astype(np.int32)),
                ],
                names=["id", "name", "whole", "first", "size"],
            )

    return run


def _common_runs(names: np.ndarray, texts: np.ndarray):
    """Arrow task: the window groups with one of the given strings, neighbours joined into runs."""
    tag = lambda name, text: name.astype(np.uint64) ^ (text.astype(np.uint64) * np.uint64(_MIX))
    wanted = np.sort(tag(names, texts))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            name, text, first, size = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(1, 5))
            kept = np.flatnonzero(np.isin(tag(name, text), wanted))
            owner = batch.column(0).take(pa.array(kept))
            first, size = first[kept], size[kept]
            fresh = np.ones(len(kept), bool)
            if len(kept) > 1:
                changes = pc.not_equal(owner[1:], owner[:-1]).to_numpy(zero_copy_only=False).astype(bool)
                fresh[1:] = changes | (first[1:] != first[:-1] + size[:-1])
            begin = np.flatnonzero(fresh)
            sizes = np.add.reduceat(size, begin) if len(begin) else size
            yield pa.RecordBatch.from_arrays(
                [owner.take(pa.array(begin)), pa.array(first[begin]), pa.array(sizes.astype(np.int32))], names=["id", "first", "size"]
            )

    return run


def _merger(width: int):
    """Arrow task: turn runs of repeated windows into the spans they cover and the gaps between those."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs = batch.column(1)
            first, size = (runs.flatten().field(i).to_numpy(zero_copy_only=False) for i in (0, 1))
            edges = runs.offsets.to_numpy() - runs.offsets[0].as_py()
            removed, spans, gaps = [], [], []
            for a, b in zip(edges[:-1], edges[1:], strict=True):
                order = np.argsort(first[a:b], kind="stable")
                begin = first[a:b][order]
                end = np.maximum.accumulate(begin + size[a:b][order] - 1 + width)
                fresh = np.append(True, begin[1:] > end[:-1])
                begin, end = begin[fresh], end[np.append(fresh[1:], True)]
                removed.append(int((end - begin).sum()))
                spans.append(len(begin))
                kept_from, kept_to = np.append(0, end), np.append(begin, np.int64(2**31 - 1))
                gaps.append([{"start": int(x), "size": int(y - x)} for x, y in zip(kept_from, kept_to, strict=True) if y > x])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(removed, pa.int64()),
                    pa.array(spans, pa.int64()),
                    pa.array(gaps, pa.list_(pa.struct([("start", pa.int32()), ("size", pa.int32())]))),
                ],
                names=["id", "n_removed", "n_spans", "gaps"],
            )

    return run


def repeated_windows(
    docs: DataFrame, id_col: str, text_col: str, width: int, first_length: int | None = None
) -> DataFrame:
    """Runs of window starts whose ``width`` bytes also start anywhere else.

    Returns rows of id, first (0-based byte offset) and size (windows in the
    run). ``first_length`` is the length of the strings ranked first, half the
    width by default. Each step then leaves a quarter of what lacks to the width.
    """
    texts = docs.select(F.col(id_col).alias("id"), text_bytes(text_col).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    schema = f"id {kind}, name bigint, whole bigint, first bigint, size int"
    length, source, found = min(first_length or -(-width // 2), width), texts, []
    while True:
        groups = stored(source.mapInArrow(_ranker(width, length), schema), "ranked-strings")
        kinds = stored(
            groups.groupBy("name", "whole").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("id", "first", "size")).alias("one")),
            "different-strings",
        )
        most = -(-groups.count() // _COMMON)
        common = kinds.where((F.col("n") > 1) & (F.col("n") > most)).select("name", "whole").toArrow()
        if common.num_rows:
            keys = (common[c].to_numpy() for c in ("name", "whole"))
            found.append(groups.mapInArrow(_common_runs(*keys), f"id {kind}, first bigint, size int"))
        again = semi_join(groups, kinds.where(F.col("n").between(2, F.lit(most))), ["name", "whole"])
        found.append(again.select("id", "first", "size"))
        if length == width:
            break
        shared = kinds.groupBy("name").agg(F.count(F.lit(1)).alias("kinds")).where("kinds > 1")
        kinds = semi_join(kinds, shared, ["name"])
        runs = kinds.select("one.*").groupBy("id").agg(F.array_sort(F.collect_list(F.struct("first", "size"))).alias("runs"))
        source = texts.join(shipped(stored(runs, "open-strings")), "id").select("id", "text", "runs")
        gap = width - length
        length = width if gap <= width // 32 else width - gap // 4
    out = found[0]
    for more in found[1:]:
        out = out.unionByName(more)
    return out


def cut_repeats(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 400, whole_rows: bool = False
) -> DataFrame:
    """Cut every byte that lies in a ``width``-byte string found at two or more places.

    Places may lie in one text or in two and may overlap; all of them are cut,
    judged on the input. Returns one row per document: the id column, n_bytes,
    n_removed, n_spans (stretches cut) and pieces, the remaining stretches as
    raw bytes in order. Null and empty texts have no bytes and one empty or no
    piece. Ids must be unique and not null; texts must be below 2 GiB. With
    ``whole_rows`` the column row holds all columns of the input.
    """
    windows = repeated_windows(docs, id_col, text_col, width)
    runs = windows.groupBy("id").agg(F.collect_list(F.struct("first", "size")).alias("runs"))
    kind = windows.schema["id"].dataType.simpleString()
    schema = f"id {kind}, n_removed bigint, n_spans bigint, gaps array<struct<start:int,size:int>>"
    spans = shipped(stored(runs.mapInArrow(_merger(width), schema), "repeated-spans"))
    row = [F.struct(*docs.columns).alias("row")] if whole_rows else []
    texts = docs.select(F.col(id_col).alias("id"), text_bytes(text_col).alias("bytes"), *row)
    joined = texts.join(spans, "id", "left")
    piece = F.transform("gaps", lambda g: F.substring(F.col("bytes"), g["start"] + 1, g["size"]))
    return joined.select(
        F.col("id").alias(id_col),
        F.octet_length("bytes").cast(T.LongType()).alias("n_bytes"),
        F.coalesce("n_removed", F.lit(0)).alias("n_removed"),
        F.coalesce("n_spans", F.lit(0)).alias("n_spans"),
        F.when(F.col("gaps").isNull(), F.array("bytes")).otherwise(piece).alias("pieces"),
        *(["row"] if whole_rows else []),
    )


def joined_bytes(pieces: str = "pieces") -> F.Column:
    """The pieces of ``cut_repeats`` put together, as raw bytes."""
    return F.array_join(F.transform(pieces, lambda p: p.cast("string")), "").cast("binary")


def joined_text(pieces: str = "pieces", n_spans: str = "n_spans") -> F.Column:
    """The pieces put together as text; a character that a cut split is left out."""
    whole = F.transform(pieces, lambda p: F.regexp_replace(F.make_valid_utf8(p.cast("string")), "^\ufffd+|\ufffd+$", ""))
    return F.when(F.col(n_spans) == 0, F.element_at(pieces, 1).cast("string")).otherwise(F.array_join(whole, ""))
