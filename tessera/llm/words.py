"""Vectorised word and shingle hashes of whole texts, computed on UTF-8 bytes.

Words are runs of bytes other than space and the control characters 0x09-0x0D, compared after
lower-casing A-Z only. All functions take a block of texts laid end to end, so that NumPy handles
many documents at once; ``text_blocks`` cuts a column into blocks of a bounded number of bytes (a
longer text is a block of its own).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 19

_RNG = np.random.RandomState(20240229)
#: A random 64-bit value for each byte; upper-case letters share the value of their lower case.
_BYTE_VALUE = _RNG.randint(1, 2**63 - 1, 256).astype(np.uint64)
_BYTE_VALUE[65:91] = _BYTE_VALUE[97:123]
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))


def text_blocks(column: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield ``(first row, bytes, starts)`` blocks of a string column; nulls count as empty texts.

    ``starts`` has one entry more than the block has rows; row ``i`` is ``bytes[starts[i]:starts[i+1]]``.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    rows = len(column)
    if not rows:
        return
    _, offsets, data = column.buffers()
    starts = np.frombuffer(offsets, np.int64, rows + 1, column.offset * 8)
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < rows:
        end = max(row + 1, int(np.searchsorted(starts, starts[row] + limit, "right")) - 1)
        yield row, raw[starts[row]:starts[end]], starts[row:end + 1] - starts[row]
        row = end


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit affects every output bit."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    if n:
        out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


_POWERS = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    size = max(n, BLOCK_BYTES)
    if size > BLOCK_BYTES:  # a single text longer than a block: not kept
        return _powers(_BASE, size), _powers(_BASE_INVERSE, size)
    if not _POWERS:
        _POWERS["tables"] = (_powers(_BASE, size), _powers(_BASE_INVERSE, size))
    return _POWERS["tables"]


def word_hashes(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, row and byte length of every word of a block, in text order."""
    n = len(data)
    if n == 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    inside = ~_IS_SPACE[data]
    cut = np.zeros(n + 1, bool)
    cut[starts] = True
    first = inside.copy()
    first[1:] &= ~inside[:-1] | cut[1:n]
    last = inside.copy()
    last[:-1] &= ~inside[1:] | cut[1:n]
    begin, end = np.flatnonzero(first), np.flatnonzero(last)
    powers, inverse = _power_tables(n)
    value = _BYTE_VALUE[data] * powers[:n]
    total = np.cumsum(value, dtype=np.uint64)
    hashes = mix((total[end] - total[begin] + value[begin]) * inverse[begin])
    rows = np.searchsorted(starts, begin, "right") - 1
    return hashes, rows, end - begin + 1


def shingle_sets(data: np.ndarray, starts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct word shingles of every row of a block: hashes sorted within rows, and row limits.

    A text with fewer than ``width`` words has its whole word sequence as one shingle; a text
    without words has none.
    """
    hashes, rows, _ = word_hashes(data, starts)
    n_rows = len(starts) - 1
    counts = np.bincount(rows, minlength=n_rows)
    firsts = np.concatenate([[0], np.cumsum(counts)[:-1]])
    # Shingles start at every word that has width - 1 more behind it in its text; short texts start at their first.
    n_shingles = np.where(counts >= width, counts - width + 1, (counts > 0).astype(np.int64))
    total = int(n_shingles.sum())
    owner = np.repeat(np.arange(n_rows), n_shingles)
    before = np.concatenate([[0], np.cumsum(n_shingles)[:-1]])
    at = firsts[owner] + np.arange(total) - before[owner]
    used = np.minimum(counts[owner], width)
    value = used.astype(np.uint64)
    padded = np.concatenate([hashes, np.zeros(width, np.uint64)])
    for k in range(width):
        value = value * _BASE + np.where(k < used, padded[at + k], np.uint64(0))
    value = mix(value)
    order = np.lexsort((value, owner))
    value, owner = value[order], owner[order]
    fresh = np.ones(total, bool)
    fresh[1:] = (value[1:] != value[:-1]) | (owner[1:] != owner[:-1])
    value, owner = value[fresh], owner[fresh]
    return value, np.searchsorted(owner, np.arange(n_rows + 1))
