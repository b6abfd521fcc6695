"""Words of whole texts as 64-bit hashes, computed for many texts at once.

The functions work on the byte buffers of an Arrow text column, so no Python
object is made for a word. Texts are taken in slices of bounded size; a slice
never cuts a text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2_000_000

# Multiplier of the polynomial word hash and its inverse modulo 2^64.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)


def folded_words() -> np.ndarray:
    """Byte table for words of digits, letters and all characters beyond ASCII.

    A-Z are folded to a-z; every other ASCII character separates words (0).
    """
    table = np.zeros(256, np.uint8)
    for kept in (range(ord("0"), ord("9") + 1), range(ord("a"), ord("z") + 1), range(0x80, 0x100)):
        table[list(kept)] = list(kept)
    table[ord("A"):ord("Z") + 1] = np.arange(ord("a"), ord("z") + 1)
    return table


def spaced_words() -> np.ndarray:
    """Byte table for unchanged words between spaces, tabs and line breaks."""
    table = np.arange(256).astype(np.uint8)
    table[0] = 1  # a NUL character belongs to its word
    table[[0x20, *range(0x09, 0x0E)]] = 0
    return table


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of splitmix64)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(n: int, base: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


def slices(column: pa.Array) -> Iterator[tuple[int, int]]:
    """Row ranges of a text column holding about SLICE_BYTES each."""
    ends = np.frombuffer(column.buffers()[1], _offset_type(column))[column.offset:][:len(column) + 1]
    start = 0
    while start < len(column):
        stop = int(np.searchsorted(ends, int(ends[start]) + SLICE_BYTES, "right")) - 1
        stop = min(max(stop, start + 1), len(column))
        yield start, stop
        start = stop


def _offset_type(column: pa.Array) -> type:
    return np.int64 if pa.types.is_large_string(column.type) else np.int32


def hash_words(column: pa.Array, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of all texts of a slice, and where each text's words begin.

    Text i has the words ``hashes[first[i]:first[i + 1]]``. A null text has none.
    """
    ends = np.frombuffer(column.buffers()[1], _offset_type(column))[column.offset:][:len(column) + 1].astype(np.int64)
    if ends[-1] == ends[0]:
        return np.zeros(0, np.uint64), np.zeros(len(column) + 1, np.int64)
    data = table[np.frombuffer(column.buffers()[2], np.uint8)[ends[0]:ends[-1]]]
    ends = ends - ends[0]
    inside = data > 0
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    stops = inside.copy()
    stops[:-1] &= ~inside[1:]
    edges = ends[(ends > 0) & (ends < len(data))]  # a word ends with its text
    begins[edges] = inside[edges]
    stops[edges - 1] = inside[edges - 1]
    begin, stop = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(data * _powers(len(data), BASE), out=sums[1:])
    hashes = mix((sums[stop] - sums[begin]) * _powers(len(data), INVERSE)[begin] + (stop - begin).astype(np.uint64))
    return hashes, np.searchsorted(begin, ends)


def hash_windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive words (across texts too)."""
    n = max(0, len(hashes) - size + 1)
    total = np.zeros(n, np.uint64)
    for k in range(size):
        total = total * np.uint64(BASE) + hashes[k:k + n]
    return mix(total)
