"""Hashes of fixed-length byte strings, and the grouping of windows around their least hash.

The hash of a string is a polynomial over 64-bit words, so prefix sums give the
hash of any stretch of a buffer at once. ``window_groups`` sorts the windows of
a given width by the smallest hash of the shorter strings inside them: two equal
windows always hold the same smallest string at the same place, so equal windows
get equal keys wherever they stand.
"""

from __future__ import annotations

import numpy as np

BLOCK = 1 << 17
_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1
_ODD = np.uint64(0xD6E8FEB86659FD93)
_BYTE_VALUES = np.random.default_rng(20240301).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_POWERS: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``size`` powers of the base and of its inverse, modulo 2**64."""
    if size not in _POWERS:
        inverse = pow(_BASE, -1, 1 << 64)
        both = []
        for base in (_BASE, inverse):
            steps = np.full(size, np.uint64(base & _MASK))
            steps[0] = 1
            both.append(np.multiply.accumulate(steps))
        _POWERS.clear()
        _POWERS[size] = (both[0], both[1])
    return _POWERS[size]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes so that their order says nothing about the text."""
    x = (x ^ (x >> np.uint64(32))) * _ODD
    x = (x ^ (x >> np.uint64(29))) * _ODD
    return x ^ (x >> np.uint64(32))


def _sliding_min(x: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` neighbours."""
    if width == 1:
        return x
    out = len(x) - width + 1
    rows = -(-len(x) // width)
    padded = np.full(rows * width, np.uint64(_MASK))
    padded[: len(x)] = x
    padded = padded.reshape(rows, width)
    left = np.minimum.accumulate(padded, axis=1).ravel()
    right = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(right[:out], left[width - 1 : width - 1 + out])


def window_groups(
    data: np.ndarray, starts: np.ndarray, counts: np.ndarray, width: int, part: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Group neighbouring windows that share their least ``part``-byte string.

    ``starts`` and ``counts`` name runs of window starts in ``data``, in order
    and apart; a window covers ``width`` bytes from its start. Returns, for
    each group, the key (hash of the least string), a hash of all the text its
    windows cover, the first window start and the number of windows.
    """
    keys, texts, firsts, sizes = [], [], [], []
    power, inverse = _powers(BLOCK + width + 1)
    ends = starts + counts
    position, last = (int(starts[0]) if len(starts) else 0), (int(ends[-1]) if len(ends) else 0)
    while position < last:
        run = int(np.searchsorted(ends, position, "right"))
        position = max(position, int(starts[run]))
        stop = min(position + BLOCK, last)
        upto = int(np.searchsorted(starts, stop, "left"))
        stop = min(stop, int(ends[upto - 1]))
        block = data[position : stop + width - 1]
        sums = np.zeros(len(block) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[block] * power[: len(block)], out=sums[1:])
        grams = mixed((sums[part:] - sums[:-part]) * inverse[: len(sums) - part])
        least = _sliding_min(grams, width - part + 1)
        n = len(least)
        fresh = np.ones(n, bool)
        fresh[1:] = (least[1:] != least[:-1]) | (grams[: n - 1] == least[:-1])
        run_starts = np.maximum(starts[run:upto], position) - position
        run_ends = np.minimum(ends[run:upto], stop) - position
        fresh[run_starts] = True
        edge = np.zeros(n + 1, np.int8)
        np.add.at(edge, run_starts, 1)
        np.add.at(edge, run_ends, -1)
        inside = np.cumsum(edge[:-1], dtype=np.int8).astype(bool)
        fresh[run_ends[run_ends < n]] = True
        begin = np.flatnonzero(fresh)
        size = np.diff(np.append(begin, n))
        keep = inside[begin]
        begin, size = begin[keep], size[keep]
        covered = (sums[begin + size + width - 1] - sums[begin]) * inverse[begin]
        keys.append(least[begin])
        texts.append(mixed(covered + size.astype(np.uint64) * _ODD))
        firsts.append(begin + position)
        sizes.append(size)
        position = stop
    if not keys:
        none = np.zeros(0, np.int64)
        return none.astype(np.uint64), none.astype(np.uint64), none, none
    return np.concatenate(keys), np.concatenate(texts), np.concatenate(firsts), np.concatenate(sizes)
