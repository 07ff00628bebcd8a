"""Whole texts of an Arrow batch as flat numpy arrays: bytes, words and 64-bit hashes.

All hashes are functions of the content alone, so equal words, shingles and strings get
equal hashes in every task and on every executor.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Text handled at a time; working arrays take about fifty times as much memory.
BLOCK_BYTES = 1 << 19

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)

_SEPARATORS = np.zeros(256, bool)
_SEPARATORS[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20


def mix(x: np.ndarray) -> np.ndarray:
    """Bijective scrambling of unsigned 64-bit integers (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD1342543DE82EF95))


@lru_cache(maxsize=2)
def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """base**i and base**-i modulo 2**64 for i < n."""
    size = 1 << max(20, int(n).bit_length())
    return _powers(_BASE, size)[:n], _powers(_BASE_INVERSE, size)[:n]


def running_sums(data: np.ndarray) -> np.ndarray:
    """What :func:`span_hashes` needs to know of a block, for use in several calls."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * powers(len(data) + 1)[0][:-1], out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of the bytes from start to end for each span, from the block's running sums."""
    down = powers(len(sums))[1]
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def text_blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Slices of a string column as (first row, bytes, row offsets into them); null is empty.

    A slice holds up to ``block_bytes`` of text, or one longer text whole.
    """
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(column):
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + block_bytes, "right")) - 1)
        stop = min(stop, len(column))
        yield row, data[offsets[row] : offsets[stop]], offsets[row : stop + 1] - offsets[row]
        row = stop


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of each white-space separated word, and the word count before each row."""
    inside = ~_SEPARATORS[data]
    before = np.zeros(len(data), bool)
    before[1:] = inside[:-1]
    before[offsets[:-1][offsets[:-1] < len(data)]] = False
    starts = np.flatnonzero(inside & ~before)
    after = np.zeros(len(data), bool)
    after[:-1] = inside[1:]
    after[offsets[1:][offsets[1:] > 0] - 1] = False
    ends = np.flatnonzero(inside & ~after) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def lower_case(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z in lower case; all others as they are."""
    return _LOWER[data]


def fold_case(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and offsets of the rows with differences of case removed in all scripts; lengths may change."""
    if not len(data) or data.max() < 0x80:
        return lower_case(data), offsets
    raw = data.tobytes()
    rows = [raw[a:b].decode(errors="surrogateescape").casefold().encode(errors="surrogateescape") for a, b in zip(offsets[:-1], offsets[1:])]
    return np.frombuffer(b"".join(rows), np.uint8), np.cumsum([0, *map(len, rows)])


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of ``width`` neighbouring values."""
    n = len(values) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for j in range(width):
        total = total * np.uint64(_BASE) + values[j : j + n]
    return mix(total)


def shingle_sets(column: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Per text, the sorted distinct hashes of its ``width``-word shingles.

    A text with fewer words has its whole sequence as the only one; without words, none.
    """
    for _, data, offsets in text_blocks(column):
        data = lower_case(data)
        starts, ends, firsts = words(data, offsets)
        values = span_hashes(running_sums(data), starts, ends)
        runs = window_hashes(values, width)
        for a, b in zip(firsts[:-1], firsts[1:]):
            if b - a >= width:
                yield np.unique(runs[a : b - width + 1])
            elif b > a:
                yield window_hashes(values[a:b], int(b - a)) ^ np.uint64(b - a)
            else:
                yield np.zeros(0, np.uint64)
