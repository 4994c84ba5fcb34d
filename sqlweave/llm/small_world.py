"""Hierarchical navigable small-world graph over unit vectors, searched for many queries at once.

Points are numbered so that each upper layer is a prefix of the ones below it.
A search walks down from the sparse top layer and keeps, for every query, a
beam of the nearest points met so far.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_BATCH = 128
_OPEN = 4  # beam members whose neighbours are looked at in one step


def _beam_search(
    points: np.ndarray, near: np.ndarray, queries: np.ndarray, entry: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """The ``width`` nearest points found for each query, nearest first, and their cosines; -1 fills up."""
    n, rows = len(queries), np.arange(len(queries))[:, None]
    stamp = np.full((n, len(near) + 1), -1, np.int32)
    stamp[:, -1] = 0  # the place of missing neighbours counts as seen
    beam = np.full((n, width), -1, np.int64)
    score = np.full((n, width), -np.inf, np.float32)
    fresh = np.zeros((n, width), bool)
    beam[:, 0], fresh[:, 0] = entry, True
    score[:, 0] = np.einsum("qd,qd->q", queries, points[entry])
    stamp[rows[:, 0], entry] = 0
    at = np.arange(n)
    opened = min(_OPEN, width)
    while len(at):
        waiting = np.where(fresh[at], score[at], -np.inf)
        pick = np.argpartition(-waiting, opened - 1, axis=1)[:, :opened]
        use = np.take_along_axis(waiting, pick, 1) > -np.inf
        at, pick, use = at[use.any(axis=1)], pick[use.any(axis=1)], use[use.any(axis=1)]
        if not len(at):
            break
        chosen = np.where(use, np.take_along_axis(beam[at], pick, 1), -1)
        fresh[at[:, None], pick] = False
        found = np.where(chosen[:, :, None] >= 0, near[chosen], -1).reshape(len(at), -1)
        own = at[:, None]
        new = stamp[own, found] < 0
        order = np.broadcast_to(np.arange(1, found.shape[1] + 1, dtype=np.int32), found.shape)
        r, c = np.nonzero(new)
        stamp[at[r], found[r, c]] = order[r, c]
        new[r, c] = stamp[at[r], found[r, c]] == order[r, c]  # one of several equal neighbours
        r, c = np.nonzero(new)
        cosine = np.full(found.shape, -np.inf, np.float32)
        cosine[r, c] = np.einsum("pd,pd->p", queries[at[r]], points[found[r, c]])
        both = np.concatenate([score[at], cosine], axis=1)
        best = np.argpartition(-both, width - 1, axis=1)[:, :width]
        score[at] = np.take_along_axis(both, best, 1)
        beam[at] = np.take_along_axis(np.concatenate([beam[at], np.where(new, found, -1)], axis=1), best, 1)
        fresh[at] = np.take_along_axis(np.concatenate([fresh[at], new], axis=1), best, 1)
    order = np.argsort(-score, axis=1, kind="stable")
    return np.take_along_axis(beam, order, 1), np.take_along_axis(score, order, 1)


def _spread_neighbours(points: np.ndarray, centres: np.ndarray, options: np.ndarray, size: int) -> np.ndarray:
    """Up to ``size`` of each point's options, nearest first, leaving out those nearer to a chosen one than to it."""
    missing = options < 0
    vectors = points[options]
    cosine = np.einsum("pd,pod->po", points[centres], vectors)
    cosine[missing | (options == centres[:, None])] = -np.inf
    order = np.argsort(-cosine, axis=1, kind="stable")[:, : 3 * size]
    options, cosine = np.take_along_axis(options, order, 1), np.take_along_axis(cosine, order, 1)
    vectors = np.take_along_axis(vectors, order[:, :, None], 1)
    between = np.einsum("pod,pqd->poq", vectors, vectors)
    covered = np.full(options.shape, -np.inf, np.float32)
    taken = np.zeros(len(options), np.int64)
    out = np.full((len(options), size), -1, np.int64)
    spare = np.zeros(options.shape, bool)
    for k in range(options.shape[1]):
        fits = (cosine[:, k] > -np.inf) & (taken < size)
        good = fits & (cosine[:, k] >= covered[:, k])
        out[good, taken[good]] = options[good, k]
        taken += good
        spare[:, k] = fits & ~good
        covered = np.where(good[:, None], np.maximum(covered, between[:, k]), covered)
    for k in range(options.shape[1]):  # fill free places with the nearest that were left out
        add = spare[:, k] & (taken < size)
        out[add, taken[add]] = options[add, k]
        taken += add
    return out


@dataclass
class SmallWorld:
    """Vectors in their own order, and per layer, lowest first, the neighbours of its points."""

    points: np.ndarray
    order: np.ndarray
    layers: list[np.ndarray]

    @classmethod
    def build(cls, vectors: np.ndarray, degree: int = 12, width: int = 32, seed: int = 11) -> SmallWorld:
        """Insert the vectors (unit length, float32) layer by layer, in batches."""
        rng = np.random.default_rng(seed)
        levels = np.floor(rng.exponential(1 / np.log(16), len(vectors))).astype(int)
        order = np.argsort(-levels, kind="stable")
        points, levels = vectors[order], levels[order]
        graph = cls(points, order, [])
        for level in range(int(levels[0]) if len(levels) else 0, -1, -1):
            size = int((levels >= level).sum())
            near = np.full((size, 2 * degree), -1, np.int64)
            done = min(size, 2 * degree)
            first = np.broadcast_to(np.arange(done), (done, done))
            near[:done] = _spread_neighbours(points, np.arange(done), first, 2 * degree)
            while done < size:
                upto = min(size, done + min(done, _BATCH))
                batch = np.arange(done, upto)
                entry = graph._descend(points[batch])
                entry = np.where(entry < done, entry, 0)
                beam, _ = _beam_search(points, near[:done], points[batch], entry, width)
                own = np.broadcast_to(batch, (len(batch), len(batch)))
                near[batch, :degree] = _spread_neighbours(points, batch, np.concatenate([beam, own], 1), degree)
                graph._link_back(near, batch)
                done = upto
            graph.layers.insert(0, near)
        return graph

    def _link_back(self, near: np.ndarray, batch: np.ndarray) -> None:
        """Give the neighbours of new points an edge back, choosing anew where there are too many."""
        source = np.repeat(batch, near.shape[1])
        target = near[batch].ravel()
        source, target = source[target >= 0], target[target >= 0]
        order = np.argsort(target, kind="stable")
        source, target = source[order], target[order]
        nodes, start, count = np.unique(target, return_index=True, return_counts=True)
        place = np.arange(len(target)) - np.repeat(start, count)
        fresh = np.full((len(nodes), int(count.max(initial=0))), -1, np.int64)
        fresh[np.repeat(np.arange(len(nodes)), count), place] = source
        mutual = (fresh[:, :, None] == near[nodes][:, None, :]).any(axis=2)
        options = np.concatenate([near[nodes], np.where(mutual, -1, fresh)], axis=1)
        near[nodes] = _spread_neighbours(self.points, nodes, options, near.shape[1])

    def _descend(self, queries: np.ndarray, lowest: int = 0) -> np.ndarray:
        """A near point of the lowest finished layer above ``lowest`` for each query."""
        entry = np.zeros(len(queries), np.int64)
        for near in reversed(self.layers[lowest:]):
            entry = _beam_search(self.points, near, queries, entry, 4)[0][:, 0]
        return entry

    def search(self, queries: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``width`` nearest vectors found for each query, by their original numbers, and their cosines."""
        beams, scores = [], []
        width = min(width, len(self.points))
        for at in range(0, len(queries), _BATCH):
            part = queries[at : at + _BATCH]
            entry = self._descend(part, 1)
            beam, score = _beam_search(self.points, self.layers[0], part, entry, width)
            beams.append(np.where(beam >= 0, self.order[beam], -1))
            scores.append(score)
        return np.concatenate(beams), np.concatenate(scores)
