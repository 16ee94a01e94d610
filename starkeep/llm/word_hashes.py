"""Vectorised 64-bit hashes of words and of runs of words.

Words are runs of characters other than ASCII white space. A word's hash sums
its bytes, mapped to random numbers and weighted by their place, so one pass of
prefix sums hashes all words of a text; the result does not depend on where the
word stands. Arithmetic is modulo 2^64 throughout.
"""

from __future__ import annotations

import numpy as np

_random = np.random.default_rng(20240229)
_BYTE_VALUES = _random.integers(1, 2**63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_STEP = np.uint64(0xD6E8FEB86659FD93)
#: Bytes hashed at once; longer texts are cut at a word's start.
_MOST = 1 << 16


def _powers(base: int) -> np.ndarray:
    factors = np.full(_MOST + 1, base, np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)


_WEIGHTS, _UNDO = _powers(_BASE), _powers(_INVERSE)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole number."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def hash_words(raw: bytes) -> np.ndarray:
    """One hash per word of a UTF-8 text, in order."""
    codes = np.frombuffer(raw, np.uint8)
    inside = np.ones(len(codes) + 2, bool)
    inside[[0, -1]] = False
    inside[1:-1] = (codes != 32) & ((codes < 9) | (codes > 13))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    out = np.empty(len(starts), np.uint64)
    first = 0
    while first < len(starts):
        origin = starts[first]
        last = int(np.searchsorted(ends, origin + _MOST, "right"))
        if last == first:  # a single word longer than a block
            out[first] = _hash_long_word(codes[origin : ends[first]])
            first += 1
            continue
        block = codes[origin : ends[last - 1]]
        sums = np.zeros(len(block) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[block] * _WEIGHTS[: len(block)], out=sums[1:])
        a, b = starts[first:last] - origin, ends[first:last] - origin
        out[first:last] = mix((sums[b] - sums[a]) * _UNDO[a] + (b - a).astype(np.uint64))
        first = last
    return out


def _hash_long_word(codes: np.ndarray) -> np.uint64:
    parts = [np.sum(_BYTE_VALUES[part] * _WEIGHTS[: len(part)]) for part in np.split(codes, range(_MOST, len(codes), _MOST))]
    return hash_runs(mix(np.array(parts, np.uint64)), len(parts))[0]


def hash_runs(words: np.ndarray, length: int) -> np.ndarray:
    """One hash per run of ``length`` consecutive words, in order of their first words."""
    count = len(words) - length + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    sums = words[:count].copy()
    for shift in range(1, length):
        sums = sums * _STEP + words[shift : shift + count]
    return mix(sums)
