"""Judge the quality of texts with a factorisation machine.

Features are the hashed words of a text and steps of its structure statistics.
Besides a weight of its own, each feature has a short vector, and two features
that occur together add the product of their vectors. The sum over all pairs
equals half of (square of the sum minus sum of the squares), so scoring takes
time in proportion to the number of features, not of pairs.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sqlweave.llm.shared import text_bytes

WORD_SLOTS = 1 << 16
STEPS = 16
#: Statistics of a text, each cut into STEPS steps; see ``_statistics``.
N_STATISTICS = 12
SLOTS = WORD_SLOTS + STEPS * N_STATISTICS


def _statistics(text: bytes, words: list[bytes], distinct: dict[bytes, int]) -> list[float]:
    """Structure and size of a text, each from 0 to 1."""
    size, n = max(1, len(text)), max(1, len(words))
    kinds = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    upper, lower, digits = kinds[65:91].sum(), kinds[97:123].sum(), kinds[48:58].sum()
    marks = kinds[33:48].sum() + kinds[58:65].sum() + kinds[91:97].sum() + kinds[123:127].sum()
    repeats = sum(a == b for a, b in zip(words, words[1:], strict=False))
    return [
        upper / max(1, upper + lower),
        4 * marks / size,
        4 * digits / size,
        kinds[128:].sum() / size,
        16 * (kinds[44] + kinds[46]) / size,
        4 * kinds[124] / n,
        (kinds[33] + kinds[35] + kinds[36] + kinds[37] + kinds[38] + kinds[42]) / n,
        len(distinct) / n,
        repeats / n,
        max(distinct.values(), default=0) / n,
        size / n / 20,
        np.log2(n + 1) / 16,
    ]


def features(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of a text and their values."""
    words = text.split()
    distinct = Counter(words)
    slots = {zlib.crc32(w.lower()) % WORD_SLOTS for w in distinct}
    steps = [
        WORD_SLOTS + i * STEPS + min(STEPS - 1, int(x * STEPS))
        for i, x in enumerate(_statistics(text, words, distinct))
    ]
    where = np.fromiter((*slots, *steps), np.int32, len(slots) + N_STATISTICS)
    values = np.ones(len(where), np.float32)
    values[: len(slots)] = 1 / np.sqrt(max(1, len(slots)))
    return where, values


@dataclass
class FactorisationMachine:
    """Bias, weights and vectors of the features."""

    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def margins(self, where: np.ndarray, values: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Log odds of each text, and the summed vectors that its pairs come from."""
        scaled = self.vectors[where] * values[:, None]
        summed = np.add.reduceat(scaled, starts)
        squares = np.add.reduceat((scaled * scaled).sum(axis=1), starts)
        linear = np.add.reduceat(self.weights[where] * values, starts)
        return self.bias + linear + 0.5 * ((summed * summed).sum(axis=1) - squares), summed

    def probabilities(self, rows: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        """Chance of label 1 for texts given by their features."""
        if not rows:
            return np.zeros(0)
        starts = np.cumsum([0, *(len(r[0]) for r in rows[:-1])])
        margins, _ = self.margins(np.concatenate([r[0] for r in rows]), np.concatenate([r[1] for r in rows]), starts)
        return 1 / (1 + np.exp(-np.clip(margins.astype(np.float64), -30, 30)))


def fit_machine(
    rows: list[tuple[np.ndarray, np.ndarray]],
    labels: np.ndarray,
    factors: int = 8,
    steps: int = 600,
    batch: int = 128,
    rate: float = 0.1,
    decay: float = 1e-4,
) -> FactorisationMachine:
    """Fit by about ``steps`` gradient steps on the logistic loss; without two kinds of label the share of ones is all it knows."""
    rng = np.random.default_rng(7)
    share = float(labels.mean()) if len(labels) else 0.5
    start = float(np.log((share + 1e-3) / (1 - share + 1e-3)))
    model = FactorisationMachine(
        start, np.zeros(SLOTS, np.float32), rng.normal(0, 0.02, (SLOTS, factors)).astype(np.float32)
    )
    if share in (0.0, 1.0) or not len(labels):
        model.vectors[:] = 0
        return model
    seen_w, seen_v = np.full(SLOTS, 1e-2, np.float32), np.full((SLOTS, factors), 1e-2, np.float32)
    for _ in range(-(-steps * batch // len(rows))):
        order = rng.permutation(len(rows))
        for at in range(0, len(rows), batch):
            part = order[at : at + batch]
            sizes = np.array([len(rows[i][0]) for i in part])
            where = np.concatenate([rows[i][0] for i in part])
            values = np.concatenate([rows[i][1] for i in part])
            margins, summed = model.margins(where, values, np.cumsum(np.append(0, sizes[:-1])))
            slope = 1 / (1 + np.exp(-np.clip(margins, -30, 30))) - labels[part]
            slope = np.repeat((slope / len(part)).astype(np.float32), sizes)
            used, place = np.unique(where, return_inverse=True)
            grad_w = np.bincount(place, slope * values) + decay * model.weights[used]
            pull = np.repeat(summed, sizes, axis=0) - model.vectors[where] * values[:, None]
            pull *= (slope * values)[:, None]
            grad_v = np.stack([np.bincount(place, pull[:, f]) for f in range(factors)], axis=1)
            grad_v += decay * model.vectors[used]
            seen_w[used] += grad_w**2
            seen_v[used] += grad_v**2
            model.weights[used] -= rate * grad_w / np.sqrt(seen_w[used])
            model.vectors[used] -= 0.3 * rate * grad_v / np.sqrt(seen_v[used])
            model.bias -= rate * float(slope.sum() / max(1, sizes.mean()))
    return model


def _featured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [features(text.as_py()) for text in batch.column(1)]
        yield pa.RecordBatch.from_arrays(
            [
                batch.column(0),
                pa.array([r[0] for r in rows], pa.list_(pa.int32())),
                pa.array([r[1] for r in rows], pa.list_(pa.float32())),
            ],
            names=["label", "places", "amounts"],
        )


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    id_col: str = "doc_id",
    text_col: str = "text",
    max_texts: int = 12_000,
) -> FactorisationMachine:
    """Learn from labelled texts: at most ``max_texts`` of them, picked by a hash of the id.

    Rows with a null label teach nothing. The bound keeps training on the
    driver small whatever the number of labels.
    """
    picked = (
        labels.where(F.col(label_col).isNotNull())
        .select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
        .orderBy(F.xxhash64("id"), "id")
        .limit(max_texts)
    )
    texts = docs.select(F.col(id_col).alias("id"), text_bytes(text_col).alias("text"))
    found = texts.join(F.broadcast(picked), "id").select("label", "text")
    table = found.mapInArrow(_featured, "label int, places array<int>, amounts array<float>").toArrow()
    rows = [
        (where.values.to_numpy(), values.values.to_numpy())
        for where, values in zip(table["places"], table["amounts"], strict=True)
    ]
    return fit_machine(rows, table["label"].to_numpy().astype(np.float32))


def score_quality(
    docs: DataFrame, model: FactorisationMachine, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Chance of a good text, from 0 to 1, for every row: the id column and score.

    Nothing but the text is read; null counts as empty, and empty texts are
    scored by their statistics like any other.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine = shared.value
        for batch in batches:
            scores = []
            for at in range(0, len(batch), 256):
                scores.append(machine.probabilities([features(t.as_py()) for t in batch.column(1)[at : at + 256]]))
            out = np.concatenate(scores) if scores else np.zeros(0)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(out, pa.float64())], names=[id_col, "score"])

    rows = docs.select(id_col, text_bytes(text_col).alias("text"))
    return rows.mapInArrow(run, f"`{id_col}` {rows.schema[id_col].dataType.simpleString()}, score double")
