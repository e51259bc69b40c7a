"""Words of whole text columns as numpy arrays, taken straight from Arrow buffers.

A word is a run of bytes other than the six ASCII white-space characters, so
its text is exactly what the pattern ``[^\\x20\\x09-\\x0D]+`` finds.  Words are
known by 64-bit hashes; equal words have equal hashes in every process.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once; a longer text is handled alone.
CHUNK_BYTES = 1 << 19


def mix(x: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit integers one to one (finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64))
WORD_CODES = np.where(IS_SPACE, np.uint64(0), BYTE_CODES)
LOWER_CODES = WORD_CODES.copy()
LOWER_CODES[65:91] = WORD_CODES[97:123]

_BASE = np.uint64(0x9E3779B97F4A7C15)
_powers = np.multiply.accumulate(np.full(1 << 12, _BASE, dtype=np.uint64))


def powers(n: int) -> np.ndarray:
    """The first n powers of the hash base, modulo 2**64."""
    global _powers
    if n > len(_powers):
        _powers = np.multiply.accumulate(np.full(1 << int(n).bit_length(), _BASE, dtype=np.uint64))
    return _powers[:n]


class Chunk(NamedTuple):
    """A few rows' texts as one byte array; row i has bytes offsets[i] to offsets[i + 1]."""

    first: int
    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """Words of a chunk in order; row i has words bounds[i] to bounds[i + 1]."""

    hashes: np.ndarray
    start: np.ndarray
    bounds: np.ndarray


def chunks(column: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[Chunk]:
    """Slices of a text column of at most `limit` bytes each, or one row; a null counts as empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    if len(column) == 0:
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, side="right")) - 1)
        yield Chunk(row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row])
        row = end
    # Workers outlive their tasks: what earlier batches took goes back to the system.
    pa.default_memory_pool().release_unused()


def segment_hashes(codes: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Hashes of the byte segments that begin at `start` and end where the next begins; bytes coded 0 at a segment's end do not count."""
    if not len(start):
        return np.zeros(0, dtype=np.uint64)
    codes = codes[start[0] :]
    start = start - start[0]
    lengths = np.diff(start, append=len(codes))
    place = np.arange(len(codes)) - np.repeat(start, lengths)
    return mix(np.add.reduceat(codes * powers(int(lengths.max()))[place], start))


def words(chunk: Chunk, lower: bool = True) -> Words:
    """The words of every row; with `lower`, A-Z count as a-z."""
    ink = ~IS_SPACE[chunk.data]
    begin = ink.copy()
    begin[1:] &= ~ink[:-1]
    heads = chunk.offsets[:-1][np.diff(chunk.offsets) > 0]
    begin[heads] = ink[heads]
    start = np.flatnonzero(begin)
    hashes = segment_hashes((LOWER_CODES if lower else WORD_CODES)[chunk.data], start)
    return Words(hashes, start, np.searchsorted(start, chunk.offsets))


def runs(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of every `size` words in a row, by first word."""
    out = hashes[: max(0, len(hashes) - size + 1)]
    for k in range(1, size):
        out = mix(out * _BASE + hashes[k : k + len(out)])
    return out


def distinct(values: np.ndarray) -> np.ndarray:
    """Sorted distinct values."""
    values = np.sort(values)
    return values[np.concatenate(([True], values[1:] != values[:-1]))] if len(values) else values


def shingles(found: Words, row: int, size: int, all_runs: np.ndarray) -> np.ndarray:
    """Sorted distinct word runs of one row; a shorter text counts as one run, a text without words has none."""
    a, b = found.bounds[row], found.bounds[row + 1]
    if b - a >= size:
        return distinct(all_runs[a : b - size + 1])
    return runs(found.hashes[a:b], int(b - a)) if b > a else np.zeros(0, dtype=np.uint64)
