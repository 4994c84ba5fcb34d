"""Sets of hashed word shingles for whole Arrow batches of texts."""

from __future__ import annotations

import numpy as np

from sqlweave.llm.substrings import BLOCK, _BYTE_VALUES, _powers, mixed

_SPACE = np.zeros(256, bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_STEP = np.uint64(0x9FB21C651E98DF25)


def word_hashes(data: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word, ASCII letters lower-cased, and the number of words before each text's start.

    ``edges`` are the byte offsets of the texts; a word never crosses them.
    """
    base, end = int(edges[0]), int(edges[-1])
    text = data[base:end]
    word = ~_SPACE[text]
    begin = word.copy()
    begin[1:] &= ~word[:-1]
    inner = edges[(edges > base) & (edges < end)] - base
    begin[inner] |= word[inner]
    starts = np.flatnonzero(begin)
    stop = word.copy()
    stop[:-1] &= ~word[1:]
    stop[inner - 1] |= word[inner - 1]
    stops = np.flatnonzero(stop) + 1
    out = np.zeros(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        first = int(starts[at])
        upto = max(at + 1, int(np.searchsorted(stops, first + BLOCK, "right")))
        part = _LOWER[text[first : int(stops[upto - 1])]]
        power, inverse = _powers(max(BLOCK, len(part)) + 1)
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[part] * power[: len(part)], out=sums[1:])
        a, b = starts[at:upto] - first, stops[at:upto] - first
        out[at:upto] = mixed((sums[b] - sums[a]) * inverse[a])
        at = upto
    return out, np.searchsorted(starts, edges - base)


def shingle_sets(data: np.ndarray, edges: np.ndarray, width: int) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's ``width``-word shingles; a shorter text is one shingle."""
    words, bounds = word_hashes(data, edges)
    sets = []
    rolled = np.zeros(max(0, len(words) - width + 1), np.uint64)
    for k in range(width):
        rolled = rolled * _STEP + words[k : k + len(rolled)]
    rolled = mixed(rolled)
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        if b - a >= width:
            own = np.sort(rolled[a : b - width + 1])
            fresh = np.ones(len(own), bool)
            np.not_equal(own[1:], own[:-1], out=fresh[1:])
            sets.append(own[fresh])
        elif b > a:
            value = np.full(1, b - a, np.uint64)
            for w in words[a:b]:
                value = value * _STEP + w
            sets.append(mixed(value))
        else:
            sets.append(rolled[:0])
    return sets
