"""Embedding links against a comparison of all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from sqlweave.llm import embedding_neighbours
from sqlweave.llm.embedding_neighbours import _close_pairs, link_embeddings, linked_pairs, nearest_shards
from sqlweave.llm.small_world import SmallWorld


@pytest.mark.parametrize("shard_size", [4096, 150])
def test_links_equal_those_of_all_pairs(spark, shard_size):
    rng = np.random.default_rng(2)
    base = rng.normal(size=(500, 24))
    near = base[rng.integers(0, 60, 500)] + rng.normal(size=(500, 24)) * rng.choice([0.02, 0.15, 0.2], (500, 1))
    data = np.concatenate([base, near, np.repeat(near[:1], 80, axis=0), near[:50] * 3]).astype(np.float32)
    labels = [None if i % 41 == 0 else int(i % 7 == 0) for i in range(len(data))]
    rows = [(i, v.tolist(), label) for i, (v, label) in enumerate(zip(data, labels, strict=True))]
    # Made-up odd vectors: null, empty, zero, with a null, with NaN, infinite, and a short one.
    odd = [None, [], [0.0] * 24, [None] + [1.0] * 23, [float("nan")] * 24, [float("inf")] * 24, [1.0]]
    rows += [(5000 + i, v, 0) for i, v in enumerate(odd)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").repartition(3)
    got = {r.vec_id: r for r in link_embeddings(frame, shard_size=shard_size).collect()}
    assert len(got) == len(rows)
    unit = data.astype(np.float64)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    same = np.array([[a is not None and a == b for b in labels] for a in labels])
    links = (unit @ unit.T >= 0.98) & same
    np.fill_diagonal(links, False)
    root = np.arange(len(data))
    for _ in range(len(data)):
        least = np.minimum(root, np.where(links, root[None, :], len(data)).min(axis=1))
        if (least == root).all():
            break
        root = least
    found = np.array([got[i].n_links for i in range(len(data))])
    assert (found <= links.sum(axis=1)).all() and found.sum() >= 0.99 * links.sum()
    assert np.mean([got[i].component_id == root[i] for i in range(len(data))]) > 0.99
    assert all(got[5000 + i].n_links == 0 and got[5000 + i].kept for i in range(len(odd)))


class ShortSighted:
    """A graph whose narrow beams hold the query itself and far vectors only."""

    def __init__(self, points):
        self.points, self.order = points, np.arange(len(points))

    def search(self, queries, width):
        cosine = queries @ self.points.T
        order = np.argsort(-cosine, axis=1)
        if width < 512:
            itself = cosine.max(axis=1, keepdims=True) > 1 - 1e-5
            order = np.where(itself & (np.arange(width) == 0), order[:, :1], order[:, -width:])
        order = order[:, :width]
        return order, np.take_along_axis(cosine, order, 1)


@pytest.mark.parametrize("alone", [True, False])
def test_rare_links_are_not_missed(alone):
    points = np.random.default_rng(6).normal(size=(1600, 16))
    points[1] = points[0] + 0.02 * points[2]
    points = (points / np.linalg.norm(points, axis=1, keepdims=True)).astype(np.float32)
    graph = ShortSighted(points[:1000] if alone else points[1:1001])
    queries = points[:1000] if alone else np.roll(np.delete(points, range(1, 1001), 0), 5, axis=0)  # the linked one is not in the sample
    found = set(zip(*(x.tolist() for x in linked_pairs(graph, queries, 0.98, 0.99, alone)), strict=True))
    assert ((0, 1) if alone else (5, 0)) in found


def test_no_rows(spark):
    frame = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert link_embeddings(frame).collect() == []


def test_vectors_join_few_shards_and_meet_their_links_there():
    rng = np.random.default_rng(4)
    unit = [v / np.linalg.norm(v, axis=1, keepdims=True) for v in rng.normal(size=(3, 3000, 64))]
    near = unit[0] + 0.19 * unit[1]
    near /= np.linalg.norm(near, axis=1, keepdims=True)
    graph = SmallWorld.build(unit[2][:600].astype(np.float32))
    found = nearest_shards(graph, np.concatenate([unit[0], near]).astype(np.float32), 0.98, 0.99)
    assert found.shape[1] <= 8
    assert (found[:3000, :, None] == found[3000:, None, :]).any(axis=(1, 2)).mean() > 0.98


def test_large_shards_are_searched_through_a_graph(monkeypatch):
    points = np.random.default_rng(6).normal(size=(900, 16))
    points[450:] = points[:450] + 0.02 * points[450:]
    points = (points / np.linalg.norm(points, axis=1, keepdims=True)).astype(np.float32)
    scanned = {(int(a), int(b)) for i, j, _ in _close_pairs(points, 0.98, 0.99) for a, b in zip(i, j, strict=True)}
    monkeypatch.setattr(embedding_neighbours, "_SCANNED", 100)
    searched = {(int(a), int(b)) for i, j, _ in _close_pairs(points, 0.98, 0.99) for a, b in zip(i, j, strict=True)}
    assert len(scanned) >= 450 and len(searched & scanned) >= 0.99 * len(scanned)
