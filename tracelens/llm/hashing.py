"""Polynomial prefix hashes over blocks of text bytes, in numpy."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Bytes of short documents that are hashed together.
TILE = 1 << 18
BASE = 0x9E3779B97F4A7C15
MIXER = np.uint64(0xD6E8FEB86659FD93)


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, modulo 2^64."""
    def powers(base: int) -> np.ndarray:
        factors = np.full(size, base, np.uint64)
        factors[0] = 1
        return np.cumprod(factors, dtype=np.uint64)

    return powers(BASE), powers(pow(BASE, -1, 1 << 64))


def mixed(values: np.ndarray) -> np.ndarray:
    """Spreads differences in any bit over all 64."""
    values = (values ^ (values >> np.uint64(32))) * MIXER
    return values ^ (values >> np.uint64(29))


class PrefixHashes:
    """Hash of any substring of ``data`` in constant time."""

    def __init__(self, data: np.ndarray):
        size = 1 << max(18, (len(data) + 1).bit_length())
        self.up, self.down = _powers(size)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * self.up[: len(data)], out=self.sums[1:])

    def of(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Hashes of the substrings at ``starts``."""
        return mixed((self.sums[starts + lengths] - self.sums[starts]) * self.down[starts])


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column one after another, and each row's
    offset in them (one more than rows); null texts are empty."""
    column = column.fill_null("").cast(pa.large_string())
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset: column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[offsets[0]: offsets[-1]]
    return data, offsets - offsets[0]


def tiles(offsets: np.ndarray, overlap: int) -> Iterator[tuple[int, int]]:
    """Byte ranges of about ``TILE`` bytes that hold whole rows; a longer row is
    cut into ranges that share ``overlap`` bytes."""
    row, rows = 0, len(offsets) - 1
    while row < rows:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + TILE, side="right")) - 1)
        start, stop = int(offsets[row]), int(offsets[end])
        while stop - start > TILE + overlap:
            yield start, start + TILE + overlap
            start += TILE
        if stop > start:
            yield start, stop
        row = end
