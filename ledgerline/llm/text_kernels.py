"""Word and shingle arithmetic over whole Arrow columns of text, in numpy.

A column's texts are handled as one array of UTF-8 bytes with offsets, so the cost is a few
vector operations per byte and no Python object per text. Words are runs of bytes other than
space and the control characters 9 to 13. Hashes have 64 bits; equal words always hash alike.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 21
BLOCK_TEXTS = 4096

SPACE = np.zeros(256, bool)
SPACE[[32, *range(9, 14)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15
_powers = np.ones(1, np.uint64), np.ones(1, np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every input bit affects every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_PLACE = mix(np.arange(300, 364, dtype=np.uint64) * np.uint64(_BASE)) | np.uint64(1)


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0..n of the hash base and of its inverse, modulo 2^64."""
    global _powers
    if len(_powers[0]) <= n:
        size = max(n, BLOCK_BYTES) + 1
        tables = []
        for base in (_BASE, pow(_BASE, -1, 1 << 64)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            tables.append(np.cumprod(steps))
        if size > 4 * BLOCK_BYTES:
            return tuple(tables)
        _powers = tuple(tables)
    return _powers


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts of a column, and where each text starts; nulls are empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[at[0]:at[-1]], at - at[0]


def blocks(at: np.ndarray, limit: int = BLOCK_BYTES, texts: int = BLOCK_TEXTS) -> Iterator[tuple[int, int]]:
    """Ranges of texts holding about ``limit`` bytes; a longer text is a range of its own."""
    start, n = 0, len(at) - 1
    while start < n:
        stop = int(np.searchsorted(at, at[start] + limit, "right")) - 1
        stop = min(max(stop, start + 1), start + texts, n)
        yield start, stop
        start = stop


def find_words(data: np.ndarray, at: np.ndarray, between: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and the number of the first word of each text (and the total).

    ``between`` says of each byte whether it parts words.
    """
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(at), np.int64)
    inside = ~between[data]
    first, last = np.ones(len(data), bool), np.ones(len(data), bool)
    first[1:], last[:-1] = ~inside[:-1], ~inside[1:]
    first[at[:-1][at[:-1] < len(data)]] = True
    last[at[1:] - 1] = True
    start = np.flatnonzero(inside & first)
    return start, np.flatnonzero(inside & last) + 1, np.searchsorted(start, at)


def hash_ranges(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each range."""
    powers, inverse = _power_tables(len(data))
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE[data] * powers[:len(data)], out=total[1:])
    return mix((total[end] - total[start]) * inverse[start] + (end - start).astype(np.uint64))


def shingles(words: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words of each text, and where each text's runs start.

    A text with fewer words has one run, its whole sequence; a text without words has none.
    """
    count = np.diff(first)
    runs = np.maximum(count - size + 1, np.minimum(count, 1))
    at = np.concatenate([[0], np.cumsum(runs)])
    place = np.arange(at[-1]) + np.repeat(first[:-1] - at[:-1], runs)
    padded = np.concatenate([words, np.zeros(size, np.uint64)])
    short = np.repeat(count < size, runs)
    left = np.repeat(count, runs)[short]
    out = np.zeros(at[-1], np.uint64)
    for j in range(size):
        term = padded[place + j] * _PLACE[j]
        if len(left):
            term[short] = np.where(left > j, term[short], np.uint64(0))
        out += term
    return mix(out), at


def shingle_sets(column: pa.Array | pa.ChunkedArray, size: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """The distinct shingles of every text, lower-cased A-Z, block by block.

    Yields (first text, last text + 1, values, where each text's values start). Values are sorted
    within a text and keep 52 bits of the hash, so two different shingles of one text of 20,000
    words are taken for one with a probability below one in ten million.
    """
    data, at = text_bytes(column)
    for a, b in blocks(at):
        part, where = LOWER[data[at[a]:at[b]]], at[a:b + 1] - at[a]
        start, end, first = find_words(part, where)
        found, runs = shingles(hash_ranges(part, start, end), first, size)
        owner = np.repeat(np.arange(b - a, dtype=np.uint64), np.diff(runs))
        keys = np.sort(owner << np.uint64(52) | found >> np.uint64(12))
        if len(keys):
            keys = keys[np.concatenate([[True], keys[1:] != keys[:-1]])]
        bounds = np.searchsorted(keys, np.arange(b - a, dtype=np.uint64) << np.uint64(52))
        yield a, b, keys & np.uint64((1 << 52) - 1), np.append(bounds, len(keys))


def sums(values: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Sum of the values of each range ``at[i]:at[i + 1]``, modulo 2^64."""
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values, out=total[1:])
    return total[at[1:]] - total[at[:-1]]
