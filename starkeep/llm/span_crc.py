"""CRC-32 of many spans of bytes at once.

Without its start value the checksum is linear: it is the XOR of one number for
every byte, which depends only on the byte and its distance from the span's
end. Those numbers are precomputed, so all spans are summed up with a single
XOR reduction, and a constant for the span's length adds the start value.
Spans longer than the table are folded one block after another.
"""

from __future__ import annotations

from zlib import crc32

import numpy as np

#: The greatest distance from a span's end, plus one, that the table covers.
BLOCK = 256
#: Bytes whose numbers are looked up together.
BYTES_AT_ONCE = 1 << 20
ALL_BITS = np.uint32(0xFFFFFFFF)


def _contributions() -> np.ndarray:
    """What each byte (column) adds at each distance from the end (row)."""
    one = np.array([crc32(bytes([byte])) ^ crc32(b"\0") for byte in range(256)], np.uint32)
    rows = [one]
    while len(rows) < BLOCK:
        rows.append(one[rows[-1] & 255] ^ (rows[-1] >> np.uint32(8)))
    return np.array(rows)


CONTRIBUTIONS = _contributions()
LENGTH_CONSTANTS = np.array([crc32(bytes(length)) for length in range(BLOCK + 1)], np.uint32)


def _crc_of_long_span(span: np.ndarray) -> np.uint32:
    """Fold a span of any length, block by block; only the first block may be shorter."""
    first = (len(span) - 1) % BLOCK + 1
    blocks = np.concatenate([np.zeros(BLOCK - first, np.uint8), span]).reshape(-1, BLOCK)
    state = LENGTH_CONSTANTS[first] ^ ALL_BITS
    for i in range(0, len(blocks), BYTES_AT_ONCE // BLOCK):
        part = blocks[i : i + BYTES_AT_ONCE // BLOCK]
        values = np.bitwise_xor.reduce(CONTRIBUTIONS[np.arange(BLOCK)[::-1], part], axis=1)
        for j, value in enumerate(values):
            if i + j:  # the state moves on by a block, as if it were that block's first four bytes
                parts = [CONTRIBUTIONS[BLOCK - 1 - k, (state >> np.uint32(8 * k)) & np.uint32(255)] for k in range(4)]
                state = parts[0] ^ parts[1] ^ parts[2] ^ parts[3]
            state = state ^ value
    return state ^ ALL_BITS


def crc_of_spans(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The unsigned CRC-32 of each non-empty span ``codes[start:end]``; spans may overlap."""
    lengths = ends - starts
    out = np.empty(len(starts), np.uint32)
    long = np.flatnonzero(lengths > BLOCK)
    for i in long:
        out[i] = _crc_of_long_span(codes[starts[i] : ends[i]])
    short = np.flatnonzero(lengths <= BLOCK) if len(long) else np.arange(len(starts))
    done = np.cumsum(lengths[short])
    first = 0
    while first < len(short):
        before = done[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(done, before + BYTES_AT_ONCE, "right")))
        chosen = short[first:last]
        sizes = lengths[chosen]
        offsets = np.cumsum(sizes) - sizes
        distance = np.repeat(offsets + sizes - 1, sizes) - np.arange(offsets[-1] + sizes[-1])
        values = CONTRIBUTIONS[distance, codes[np.repeat(ends[chosen] - 1, sizes) - distance]]
        out[chosen] = np.bitwise_xor.reduceat(values, offsets) ^ LENGTH_CONSTANTS[sizes]
        first = last
    return out
