"""Cut one endless series into consecutive ranges of limited volume.

A range closes once its rows pass a threshold, so where one begins depends on
all ranges before it. The series is cut into slices. Each slice works out, for
every place at which a range could enter it, how many ranges follow and where
the last of them wants to end. These links lead from slice to slice; doubling
them (two steps, four, eight) finds the ones really taken in few rounds.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sqlweave.operators.slices import SLICE, in_slices, slice_starts
from sqlweave.session import cut_lineage


def _places(rows: pd.DataFrame) -> np.ndarray:
    """Number of rows of the whole series before each time of a sorted slice."""
    n = rows["n"].to_numpy()
    return rows["before"].iloc[0] + np.cumsum(n) - n


def _linker(threshold: int):
    """Pandas group: where the ranges go that could enter a slice.

    A range that began at place p ends before the first time whose place is
    above its goal, p + threshold.
    """

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        places = _places(rows.sort_values("at"))
        here = np.arange(len(places))
        after = np.searchsorted(places, places + threshold, "right")
        steps = (after < len(places)).astype(np.int64)
        last = np.where(steps > 0, after, here)
        while (last[last] != last).any():
            steps, last = steps + steps[last], last[last]
        begin = rows["last_place"].iloc[0]
        goals = np.arange(begin, min(begin + threshold + 1, places[-1]))
        entry = np.searchsorted(places, goals, "right")
        return pd.DataFrame(
            {"slice": rows["slice"].iloc[0], "goal": goals, "next": places[last[entry]] + threshold, "ranges": steps[entry] + 1}
        )

    return run


def _cutter(threshold: int):
    """Pandas group: the parts of ranges that lie in a slice."""

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("at")
        places, starts = _places(rows), []
        if not pd.isna(goal := rows["goal"].iloc[0]):
            at = np.searchsorted(places, int(goal), "right")
            while at < len(places):
                starts.append(at)
                at = np.searchsorted(places, places[at] + threshold, "right")
        number = rows["open"].iloc[0] + np.searchsorted(starts, np.arange(len(places)), "right")
        parts = rows.groupby(number).agg(first_ms=("at", "min"), last_ms=("at", "max"), n=("n", "sum"))
        return parts.rename_axis("batch").reset_index()

    return run


def _taken(links: DataFrame, slices: int) -> DataFrame:
    """The goals with which ranges really enter slices, and the number of the range that begins there."""
    taken = links.sparkSession.createDataFrame([(-1, 0)], "goal bigint, batch bigint")
    jumps, length = links.select("goal", "next", "ranges"), 1
    while length < slices:
        further = taken.join(jumps, "goal").select(F.col("next").alias("goal"), F.col("batch") + F.col("ranges"))
        taken = cut_lineage(taken.union(further))
        then = jumps.select(F.col("goal").alias("next"), F.col("next").alias("end"), F.col("ranges").alias("more"))
        jumps = cut_lineage(
            jumps.join(then, "next").select("goal", F.col("end").alias("next"), (F.col("ranges") + F.col("more")).alias("ranges"))
        )
        length *= 2
    return taken


def volume_ranges(df: DataFrame, at: str, threshold: int) -> DataFrame:
    """Consecutive ranges of times: batch (from 0), first_ms, last_ms and n, the number of rows.

    Going up the different times, a range takes in whole times until it has
    more than ``threshold`` rows; the next time begins a new one. Rows without a
    time are left out. A slice, one for each shuffle partition, has to
    fit into a task's memory with 16 bytes for each time and up to
    ``threshold`` links.
    """
    if threshold < 0:
        raise ValueError("threshold must not be negative")
    times = df.where(F.col(at).isNotNull()).groupBy(F.col(at).cast("bigint").alias("at"))
    sliced = in_slices(times.agg(F.count(F.lit(1)).alias("n")), "at")
    # One row for each slice, here and in the window below.
    ends = sliced.groupBy(SLICE).agg((F.sum("n") - F.max_by("n", "at")).alias("to_last"))
    in_turn = Window.orderBy(SLICE)
    last_place = F.lag(F.col("before") + F.col("to_last"), 1, -1).over(in_turn)
    bounds = cut_lineage(slice_starts(sliced, F.col("n")).join(ends, SLICE).select(SLICE, "before", last_place.alias("last_place")))
    links = cut_lineage(
        sliced.join(F.broadcast(bounds), SLICE)
        .groupBy(SLICE)
        .applyInPandas(_linker(threshold), "slice int, goal bigint, next bigint, ranges bigint")
    )
    entries = _taken(links, bounds.count()).join(links, "goal")
    done = F.max(F.col("batch") + F.col("ranges")).over(in_turn.rowsBetween(Window.unboundedPreceding, -1))
    entered = bounds.join(entries, SLICE, "left").select(SLICE, "before", "goal", (F.coalesce(done, F.lit(0)) - 1).alias("open"))
    parts = (
        sliced.join(F.broadcast(entered), SLICE)
        .groupBy(SLICE)
        .applyInPandas(_cutter(threshold), "batch bigint, first_ms bigint, last_ms bigint, n bigint")
    )
    return parts.groupBy("batch").agg(
        F.min("first_ms").alias("first_ms"), F.max("last_ms").alias("last_ms"), F.sum("n").alias("n")
    )
