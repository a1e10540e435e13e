"""Words of a whole Arrow text column as 64-bit hashes, computed in numpy.

The column's own byte buffer is hashed in place: no Python string is built per
word.  A word is a maximal run of bytes that are not separators; ASCII letters
are folded to lower case.  Buffers are walked in blocks that end between
words, so memory stays bounded for very long texts.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
WHITESPACE = bytes([32, *range(9, 14)])
# Every ASCII byte that is neither a digit nor a letter.
NOT_ALPHANUMERIC = bytes(b for b in range(128) if not chr(b).isalnum())

_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_BYTE_VALUES[65:91] = _BYTE_VALUES[97:123]


class WordHashes(NamedTuple):
    """``hashes[first[i]:first[i + 1]]`` are the words of row ``i`` in text order."""

    hashes: np.ndarray
    first: np.ndarray


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of each 64-bit value over all of its bits."""
    h = h ^ (h >> np.uint64(32))
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(29)
    h *= np.uint64(_MULTIPLIER)
    h ^= h >> np.uint64(32)
    return h


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


_POWERS = _powers(_MULTIPLIER, BLOCK_BYTES), _powers(_INVERSE, BLOCK_BYTES)


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and the n + 1 row offsets into them; NULL is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[at[0] : at[-1]], at - at[0]


def word_bounds(data: np.ndarray, rows: np.ndarray, separators: bytes) -> tuple[np.ndarray, np.ndarray]:
    """First byte and end of every word; words never cross a row's end."""
    table = np.zeros(256, bool)
    table[list(separators)] = True
    gap = table[data]
    before = np.empty(len(data) + 1, bool)
    before[0] = True
    before[1:] = gap
    before[rows] = True  # a row's first byte has no byte before it
    starts = np.flatnonzero(before[:-1] & ~gap)
    after = np.empty(len(data), bool)
    after[:-1] = gap[1:]
    after[rows[1:][rows[1:] > 0] - 1] = True
    return starts, np.flatnonzero(after & ~gap) + 1


def hash_words(column: pa.Array, separators: bytes = WHITESPACE) -> WordHashes:
    """Hash every word of every row of a string column."""
    data, rows = text_buffer(column)
    if not len(data):
        return WordHashes(np.zeros(0, np.uint64), np.zeros(len(rows), np.int64))
    starts, ends = word_bounds(data, rows, separators)
    hashes = np.empty(len(starts), np.uint64)
    done = 0
    while done < len(starts):
        base = starts[done]
        upto = max(int(np.searchsorted(ends, base + BLOCK_BYTES, "right")), done + 1)
        s, e = starts[done:upto] - base, ends[done:upto] - base
        power, inverse = _POWERS
        if e[-1] > BLOCK_BYTES:  # a single word longer than a block
            power, inverse = _powers(_MULTIPLIER, int(e[-1])), _POWERS[1]
        total = np.zeros(int(e[-1]) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[data[base : base + e[-1]]] * power[: e[-1]], out=total[1:])
        hashes[done:upto] = (total[e] - total[s]) * inverse[s]
        done = upto
    return WordHashes(mix(hashes), np.searchsorted(starts, rows))


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` consecutive words (none when there are fewer)."""
    n = len(words) - size + 1
    if n < 1:
        return np.zeros(0, np.uint64)
    out = words[:n].copy()
    for k in range(1, size):
        out *= np.uint64(_MULTIPLIER)
        out += words[k : k + n]
        out ^= out >> np.uint64(31)
    return mix(out)


def distinct(values: np.ndarray) -> np.ndarray:
    """Sorted distinct values; much faster than ``np.unique`` on 64-bit integers."""
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])] if len(values) else values
