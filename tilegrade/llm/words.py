"""Words, word hashes and shingles of whole Arrow batches of text, computed with NumPy.

All functions work on the UTF-8 bytes of a batch at once. Words are maximal runs of bytes
outside a separator table; bytes of non-ASCII characters always belong to words. Hashes are
64-bit and the same on every machine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

U = np.uint64
_MIX_A, _MIX_B, _STEP = U(0xBF58476D1CE4E5B9), U(0x94D049BB133111EB), U(0x9E3779B97F4A7C15)

SHINGLE_WORDS = 5


def separators(*ranges: tuple[int, int]) -> np.ndarray:
    """A table of the 256 byte values, true for those inside any of the inclusive ranges."""
    table = np.zeros(256, dtype=bool)
    for low, high in ranges:
        table[low : high + 1] = True
    return table


#: Space, and tab to carriage return.
WHITE_SPACE = separators((0x20, 0x20), (0x09, 0x0D))


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values."""
    x = (x ^ (x >> U(30))) * _MIX_A
    x = (x ^ (x >> U(27))) * _MIX_B
    return x ^ (x >> U(31))


def text_bytes(column: pa.Array, lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column, A-Z lower-cased, and each row's start in them (nulls are empty)."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.fill_null("").cast(pa.large_string())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    if data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    data = np.frombuffer(data, dtype=np.uint8)[offsets[0] : offsets[-1]]
    if lower:
        data = data + (((data >= 65) & (data <= 90)).view(np.uint8) << 5)
    return data, offsets - offsets[0]


def word_spans(data: np.ndarray, offsets: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and each row's first word (one entry more than rows)."""
    inside = np.zeros(len(data) + 1, dtype=bool)
    np.logical_not(table[data], out=inside[:-1])
    edges = inside[:-1] & ~np.concatenate(([False], inside[:-2])) if len(data) else inside[:-1]
    stops = inside[:-1] & ~inside[1:]
    firsts = offsets[:-1][offsets[:-1] < offsets[1:]]
    edges[firsts] = inside[firsts]
    lasts = offsets[1:][offsets[:-1] < offsets[1:]] - 1
    stops[lasts] = inside[lasts]
    starts, ends = np.flatnonzero(edges), np.flatnonzero(stops) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span's bytes, eight bytes at a step."""
    lengths = ends - starts
    hashes = mix(lengths.astype(U) + _STEP)
    if not len(starts):
        return hashes
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    eights = np.ndarray(len(data) + 1, dtype="<u8", buffer=padded.data, strides=(1,))
    left, at, rows = lengths, starts, None
    while len(at):
        part = eights[at]
        short = left < 8
        part[short] &= (U(1) << (left[short].astype(U) << U(3))) - U(1)
        if rows is None:
            hashes = mix(hashes ^ part)
            rows = np.flatnonzero(left > 8)
            left, at = left[rows] - 8, at[rows] + 8
        else:
            hashes[rows] = mix(hashes[rows] + _STEP ^ part)
            more = left > 8
            rows, left, at = rows[more], left[more] - 8, at[more] + 8
    return hashes


def shingle_hashes(words: np.ndarray, first: np.ndarray, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words inside a row, in order, and each row's first one.

    A row with fewer words gives one hash of its whole sequence, a row without words none.
    """
    counts = np.diff(first)
    short = np.flatnonzero((counts > 0) & (counts < size))
    runs = np.where(counts >= size, counts - size + 1, (counts > 0).astype(np.int64))
    begin = np.concatenate(([0], np.cumsum(runs)))
    if not begin[-1]:
        return np.zeros(0, U), begin
    at = np.arange(begin[-1]) + np.repeat(first[:-1] - begin[:-1], runs)
    padded = np.concatenate((words, np.zeros(size, U)))
    total = np.full(len(at), size, U)
    for i in range(size):
        total = total * _STEP + padded[at + i]
    whole = counts[short].astype(U)
    for i in range(size - 1):
        more = counts[short] > i
        whole[more] = whole[more] * _STEP + words[first[short[more]] + i]
    total[begin[short]] = whole
    return mix(total), begin


def row_slices(offsets: np.ndarray, most: int = 4 << 20) -> list[tuple[int, int]]:
    """Consecutive row ranges of at most ``most`` bytes each (a longer single row stands alone)."""
    cuts, row, rows = [], 0, len(offsets) - 1
    while row < rows:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + most, "right")) - 1)
        cuts.append((row, min(end, rows)))
        row = end
    return cuts


def text_slices(batches: Iterator[pa.RecordBatch], most: int, column: str = "text") -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` with at most ``most`` bytes of text at a time (a longer single row stands alone)."""
    for batch in batches:
        sizes = pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
        for low, high in row_slices(np.append(0, np.cumsum(sizes, dtype=np.int64)), most):
            yield batch.slice(low, high - low)
