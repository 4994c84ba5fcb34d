"""Eigenvalues and eigenvectors of a scatter matrix that grows by one vector at a time.

The matrix itself is never formed. Adding a multiple of ``v v^T`` moves the
eigenvalues to the roots of a secular equation, which lie between the old ones;
the new eigenvectors follow from the roots. Directions that the new vector does
not touch, and all but one direction of equal eigenvalues, stay as they are
(deflation).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_EPS = np.finfo(np.float64).eps


def secular_roots(poles: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Roots of ``1 + sum(weights / (poles - x)) = 0`` for ascending poles and positive weights.

    Each root is returned as the matrix of all ``poles - root`` (one row for each root),
    which keeps its distance to near poles exact, and as a plain number.
    """
    size = len(poles)
    upper = np.append(poles[1:], poles[-1] + weights.sum())
    half = (upper - poles) / 2
    at_half = 1 + (weights / (poles - (poles + half)[:, None])).sum(axis=1)
    low = at_half >= 0
    low_or_last = low.copy()
    low_or_last[-1] = True  # no pole lies above the last root
    origin = np.where(low_or_last, poles, upper)
    begin = np.where(low_or_last, np.where(low, 0.0, half), -half)
    end = np.where(low_or_last, np.where(low, half, 2 * half), 0.0)
    gaps = poles - origin[:, None]
    below = np.tri(size)
    own, after = np.arange(size), np.minimum(np.arange(size) + 1, size - 1)
    x, found = (begin + end) / 2, np.zeros(size, bool)
    with np.errstate(all="ignore"):
        for _ in range(80):
            inverse = 1 / (gaps - x[:, None])
            terms = weights * inverse
            value = 1 + terms.sum(axis=1)
            found |= np.abs(value) <= 4 * _EPS * size * (1 + np.abs(terms).sum(axis=1))
            if found.all():
                break
            begin, end = np.where(value < 0, x, begin), np.where(value > 0, x, end)
            slopes = terms * inverse
            left, all_slopes = (slopes * below).sum(axis=1), slopes.sum(axis=1)
            a, b = gaps[own, own] - x, gaps[own, after] - x
            # Fit a hyperbola through the two nearest poles and take its root.
            c2 = value - a * left - b * (all_slopes - left)
            c1 = (a + b) * value - a * b * all_slopes
            c0 = a * b * value
            root = np.sqrt(np.maximum(c1 * c1 - 4 * c0 * c2, 0))
            step = np.where(c1 <= 0, (c1 - root) / (2 * c2), 2 * c0 / (c1 + root))
            step[-1] = a[-1] + a[-1] ** 2 * left[-1] / (value[-1] - a[-1] * left[-1])
            found |= np.abs(step) <= 4 * _EPS * np.abs(x)
            new = x + step
            new = np.where((new > begin) & (new < end), new, (begin + end) / 2)
            x = np.where(found, x, new)
    return gaps - x[:, None], origin + x


@dataclass
class Spectrum:
    """Number, mean and scatter of some vectors, the scatter as ascending eigenvalues and eigenvector columns."""

    count: int
    mean: np.ndarray
    values: np.ndarray
    vectors: np.ndarray

    @classmethod
    def empty(cls, size: int) -> Spectrum:
        return cls(0, np.zeros(size), np.zeros(size), np.eye(size))

    def _grow(self, vector: np.ndarray, weight: float) -> None:
        """Add ``weight * vector vector^T`` to the scatter."""
        z = (vector @ self.vectors) * np.sqrt(weight)
        norm = float(z @ z)
        if not norm > 0:
            return
        close = 8 * _EPS * max(norm, float(self.values[-1]))
        touched = np.flatnonzero(np.abs(z) * np.sqrt(norm) > close)
        apart = np.append(True, np.diff(self.values[touched]) > close)
        if not apart.all():
            edges = np.append(np.flatnonzero(apart), len(touched))
            for begin, end in zip(edges[:-1], edges[1:], strict=True):
                if end - begin > 1:  # turn equal directions so that one of them takes all of the vector
                    group = touched[begin:end]
                    mirror = z[group].copy()
                    length = np.linalg.norm(mirror)
                    sign = -1.0 if mirror[0] > 0 else 1.0
                    mirror[0] -= sign * length
                    mirror /= np.linalg.norm(mirror)
                    self.vectors[:, group] -= 2 * np.outer(self.vectors[:, group] @ mirror, mirror)
                    z[group[0]] = sign * length
            touched = touched[apart]
        poles, z = self.values[touched], z[touched]
        gaps, roots = secular_roots(poles, z * z)
        # The vector for which these roots are exact, so that the new directions are at right angles.
        between = poles - poles[:, None]
        np.fill_diagonal(between, 1.0)
        exact = np.sqrt(np.abs(np.prod(gaps / between, axis=0))) * np.where(z < 0, -1.0, 1.0)
        turn = (exact / gaps).T
        turn /= np.sqrt((turn * turn).sum(axis=0))
        if len(touched) == len(self.values):
            self.values, self.vectors = roots, self.vectors @ turn
            return
        self.values[touched] = roots
        self.vectors[:, touched] = self.vectors[:, touched] @ turn
        order = np.argsort(self.values, kind="stable")
        self.values, self.vectors = self.values[order], self.vectors[:, order]

    def add(self, vector: np.ndarray) -> None:
        """Take in one more vector."""
        gap = vector - self.mean
        self._grow(gap, self.count / (self.count + 1))
        self.count += 1
        self.mean = self.mean + gap / self.count

    def merge(self, other: Spectrum) -> None:
        """Take in all vectors of another spectrum, one of its directions after the other."""
        if not other.count:
            return
        for value, vector in zip(other.values, other.vectors.T, strict=True):
            if value > 0:
                self._grow(vector, float(value))
        total, gap = self.count + other.count, other.mean - self.mean
        self._grow(gap, self.count * other.count / total)
        self.mean = self.mean + gap * (other.count / total)
        self.count = total
