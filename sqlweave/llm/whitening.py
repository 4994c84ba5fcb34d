"""Whiten embeddings: turn and scale them so that their leading components have variance one and no correlation.

The components are found in two steps. Every task keeps the spectrum of its vectors
up to date one vector at a time (see ``spectra``), and the spectra of all tasks are
merged in rounds, so no task holds more than a few of them. A last pass over
the vectors then measures their covariance along the found directions and turns
those to diagonal form, which takes away the rounding errors of the first step.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sqlweave.llm.shared import stored
from sqlweave.llm.spectra import Spectrum

# Partial results that one task merges.
_MERGED = 16
# Components whose variance is below this share of the largest count as constant.
_LEAST_SHARE = 1e-12


@dataclass(frozen=True)
class Whitening:
    """Mean, components (columns, by falling variance), their variances, and the variance of all directions."""

    count: int
    mean: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total: float

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        """Whitened components of some vectors."""
        return (vectors - self.mean) @ self.components / np.sqrt(self.variances)


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64, copy=False).reshape(len(column), size)


def _reduced(df: DataFrame, start: Callable, add: Callable, merge: Callable, pack: Callable, unpack: Callable):
    """Fold the vectors of every task into one state and merge the states in rounds; None without vectors.

    A state travels as one array of doubles.
    """
    schema = "task int, state array<double>"

    def row(task: int, state) -> pa.RecordBatch:
        return pa.record_batch([pa.array([task], pa.int32()), pa.array([pack(state)], pa.list_(pa.float64()))], names=["task", "state"])

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = start()
        for batch in batches:
            state = add(state, batch.column(0))
        yield row(TaskContext.get().partitionId(), state)

    def join(table: pa.Table) -> pa.Table:
        table = table.sort_by("task")
        states = (unpack(np.array(s)) for s in table["state"].to_pylist())
        state = next(states)
        for other in states:
            state = merge(state, other)
        return pa.Table.from_batches([row(table["task"][0].as_py() // _MERGED, state)])

    partial = stored(df.mapInArrow(fold, schema), "partial-states")
    while (last := partial.agg(F.max("task")).first()[0]) is not None and last > 0:
        partial = stored(partial.groupBy(F.floor(F.col("task") / _MERGED)).applyInArrow(join, schema), "merged-states")
    found = partial.first()
    return None if found is None else unpack(np.array(found["state"]))


def _spectrum(vectors: DataFrame, size: int) -> Spectrum | None:
    def add(state: Spectrum, column: pa.Array) -> Spectrum:
        for vector in _matrix(column, size):
            state.add(vector)
        return state

    def merge(state: Spectrum, other: Spectrum) -> Spectrum:
        state.merge(other)
        return state

    def pack(s: Spectrum) -> np.ndarray:
        return np.concatenate([[s.count], s.mean, s.values, s.vectors.ravel()])

    def unpack(x: np.ndarray) -> Spectrum:
        mean, values, rest = np.split(x[1:], [size, 2 * size])
        return Spectrum(int(x[0]), mean.copy(), values.copy(), rest.reshape(size, size).copy())

    return _reduced(vectors, lambda: Spectrum.empty(size), add, merge, pack, unpack)


def projected_covariance(vectors: DataFrame, centre: np.ndarray, directions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Mean of the vectors minus ``centre``, and their covariance along some directions (columns).

    Vectors are centred before they are multiplied. ``vectors`` has one column of arrays.
    """
    size, wide = directions.shape

    def add(state: np.ndarray, column: pa.Array) -> np.ndarray:
        gaps = _matrix(column, size) - centre
        along = gaps @ directions
        return state + np.concatenate([[len(gaps)], gaps.sum(axis=0), (along.T @ along).ravel()])

    start = lambda: np.zeros(1 + size + wide * wide)
    sums = _reduced(vectors, start, add, np.add, lambda s: s, lambda s: s)
    mean = sums[1 : 1 + size] / sums[0]
    shift = mean @ directions
    return mean, sums[1 + size :].reshape(wide, wide) / sums[0] - np.outer(shift, shift)


def fit_whitening(vectors: DataFrame, vector_col: str = "vector", components: int | None = None) -> Whitening | None:
    """Learn the components of all vectors, or the leading ones.

    Vectors must be of one length and hold finite numbers (``usable_vectors``
    picks them); each row counts, so repeated vectors weigh more. Components
    without variance are left out. Returns None if there are no vectors.
    """
    rows = stored(vectors.select(F.col(vector_col).alias("vector")), "fitted-vectors")
    first = rows.first()
    if first is None:
        return None
    size = len(first["vector"])
    rough = _spectrum(rows, size)
    directions = np.linalg.qr(rough.vectors[:, ::-1])[0]
    centre = np.round(rough.mean)  # whole numbers leave whole numbers exact
    gap, covariance = projected_covariance(rows, centre, directions)
    variances, turn = np.linalg.eigh(covariance)
    variances, turn = variances[::-1], turn[:, ::-1]
    kept = int((variances > _LEAST_SHARE * max(float(variances[0]), 1e-300)).sum()) if size else 0
    kept = min(kept, components or size)
    total = float(np.maximum(variances, 0).sum())
    return Whitening(rough.count, centre + gap, directions @ turn[:, :kept], variances[:kept], total)


def usable_vectors(rows: DataFrame, vector_col: str) -> DataFrame:
    """Rows whose vector is not null, holds finite numbers only and has the most frequent length (of several, the largest)."""
    finite = F.forall(vector_col, lambda v: F.coalesce(~F.isnan(v) & (F.abs(v) < float("inf")), F.lit(False)))
    good = rows.where(F.coalesce(finite, F.lit(False)))
    length = good.groupBy(F.size(vector_col).alias("k")).count().orderBy(F.desc("count"), F.desc("k")).first()
    return good.where(F.size(vector_col) == (length["k"] if length else 0))


def whiten(rows: DataFrame, model: Whitening, vector_col: str = "vector", out: str = "whitened") -> DataFrame:
    """Add the whitened components of every row's vector as an array of doubles. Vectors must fit the model."""
    at = rows.columns.index(vector_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = model.apply(_matrix(batch.column(at), len(model.mean)))
            ends = np.arange(len(found) + 1, dtype=np.int32) * found.shape[1]
            column = pa.ListArray.from_arrays(pa.array(ends), pa.array(found.ravel()))
            yield pa.record_batch([*batch.columns, column], names=[*batch.schema.names, out])

    return rows.mapInArrow(run, T.StructType([*rows.schema.fields, T.StructField(out, T.ArrayType(T.DoubleType()))]))


def identity_error(vectors: DataFrame, model: Whitening, vector_col: str = "vector") -> float:
    """Largest difference between the covariance of the whitened vectors and the identity matrix, measured on all rows."""
    rows = whiten(vectors.select(vector_col), model, vector_col).select("whitened")
    wide = len(model.variances)
    covariance = projected_covariance(rows, np.zeros(wide), np.eye(wide))[1]
    return float(np.abs(covariance - np.eye(wide)).max(initial=0.0))
