"""Words, lines and their hashes for many texts at once, on flat numpy arrays.

An Arrow string column is one byte buffer plus offsets.  Words are found by a
lookup table of separator bytes and hashed by a prefix polynomial modulo 2**64
over random byte codes, so a batch costs a handful of passes over its bytes and
no Python loop per text.  Equal byte strings get equal hashes in every process.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2 << 20
_BLOCK = 1 << 18
_BASE = 0x9E3779B97F4A7C15 | 1
_MASK = (1 << 64) - 1


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over their range (a bijection)."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_POWERS = _powers(_BASE, _BLOCK + 1)
_INVERSE = _powers(pow(_BASE, -1, 1 << 64), _BLOCK + 1)

BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
LOWER_CODES = BYTE_CODES.copy()
LOWER_CODES[65:91] = BYTE_CODES[97:123]

#: The separators of plain words: space and the control characters 9 to 13.
SPACES = np.zeros(256, bool)
SPACES[[32, 9, 10, 11, 12, 13]] = True
#: For comparing wording alone: everything in ASCII but letters and digits separates.
PUNCTUATION = np.zeros(256, bool)
PUNCTUATION[:128] = [not chr(c).isalnum() for c in range(128)]


def span_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of codes[start:end] for each span; spans come in order of their start."""
    out = np.zeros(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        low = int(starts[at])
        to = int(np.searchsorted(ends, low + _BLOCK, "right"))
        if to <= at:  # one span longer than a block: fold it block by block
            value = 0
            for left in range(low, int(ends[at]), _BLOCK):
                part = codes[left:min(left + _BLOCK, int(ends[at]))]
                piece = int((part * _POWERS[:len(part)]).sum(dtype=np.uint64))
                value = (value + piece * pow(_BASE, left - low, 1 << 64)) & _MASK
            out[at] = value
            at += 1
            continue
        high = int(ends[to - 1])
        sums = np.zeros(high - low + 1, np.uint64)
        np.cumsum(codes[low:high] * _POWERS[:high - low], out=sums[1:])
        left = starts[at:to] - low
        out[at:to] = (sums[ends[at:to] - low] - sums[left]) * _INVERSE[left]
        at = to
    return mix(out ^ mix((ends - starts).astype(np.uint64)))


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of each run of ``width`` neighbouring values, in order."""
    count = max(0, len(hashes) - width + 1)
    out = np.zeros(count, np.uint64)
    for k in range(width):
        out *= np.uint64(_BASE)
        out += hashes[k:k + count]
    return mix(out)


@dataclass
class Texts:
    """Some rows of a text column as flat bytes; row r holds data[bounds[r]:bounds[r+1]]."""

    data: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def per_row(self, flags: np.ndarray) -> np.ndarray:
        """How many bytes of each row are flagged."""
        sums = np.zeros(len(flags) + 1, np.int64)
        np.cumsum(flags, out=sums[1:])
        return np.diff(sums[self.bounds])

    def spans(self, separators: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Row, start and end of each longest run of bytes that are not separators."""
        inside = ~separators[self.data]
        edge = np.zeros(len(self.data) + 1, bool)
        edge[self.bounds] = True
        before = np.zeros(len(inside), bool)
        before[1:] = inside[:-1]
        after = np.zeros(len(inside), bool)
        after[:-1] = inside[1:]
        starts = np.flatnonzero(inside & (~before | edge[:-1]))
        ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
        return self.rows_of(starts), starts, ends

    def rows_of(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, positions, "right") - 1

    def words(self, separators: np.ndarray = SPACES, codes: np.ndarray = BYTE_CODES):
        """Row and hash of every word, in order."""
        rows, starts, ends = self.spans(separators)
        return rows, span_hashes(codes[self.data], starts, ends)


def slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, Texts]]:
    """The column in runs of rows of about ``limit`` bytes, one row at least; null is empty."""
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type)
    offsets = np.frombuffer(column.buffers()[1], np.int64 if wide else np.int32)
    offsets = offsets[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    at = 0
    while at < len(column):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, "right")) - 1)
        yield at, to, Texts(data[offsets[at]:offsets[to]], offsets[at:to + 1] - offsets[at])
        at = to
