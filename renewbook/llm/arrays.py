"""Small numpy helpers that the text operators share inside their tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are worked on in slices of about this many bytes, so memory stays
# bounded however many rows an Arrow batch holds.
SLICE_BYTES = 1_000_000


def mix64(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection on uint64)."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class KeyIndex:
    """Position of each uint64 key in a fixed list, for whole arrays at once.

    Open addressing in a table eight times the key count, so nearly every
    lookup ends at its first or second slot.  Keys must be distinct.
    """

    def __init__(self, keys: np.ndarray) -> None:
        self.keys = keys.astype(np.uint64)
        size = 1 << max(4, int(8 * max(1, len(keys)) - 1).bit_length())
        self.mask = np.uint64(size - 1)
        self.slots = np.full(size, -1, np.int32)
        home = mix64(self.keys)
        left = np.arange(len(keys))
        self.depth = 0
        while len(left):
            at = ((home[left] + np.uint64(self.depth)) & self.mask).astype(np.int64)
            free = self.slots[at] < 0
            self.slots[at[free]] = left[free]
            left = left[self.slots[at] != left]
            self.depth += 1

    def find(self, wanted: np.ndarray) -> np.ndarray:
        """Index of every wanted key, or -1."""
        found = np.full(wanted.shape, -1, np.int32)
        if not len(self.keys) or not wanted.size:
            return found
        flat, out = wanted.reshape(-1), found.reshape(-1)
        home = mix64(flat)
        left = None
        for step in range(self.depth):
            at = ((home + np.uint64(step)) & self.mask).astype(np.int64)
            slot = self.slots[at]
            hit = (slot >= 0) & (self.keys[slot] == flat)
            if left is None:
                out[hit] = slot[hit]
                left = np.flatnonzero((slot >= 0) & ~hit)
            else:
                out[left[hit]] = slot[hit]
                left = left[(slot >= 0) & ~hit]
            if not len(left):
                break
            flat, home = wanted.reshape(-1)[left], mix64(wanted.reshape(-1)[left])
        return found


_BASE = np.uint64(0x9E3779B97F4A7C15)
_POWERS = np.ones(1, np.uint64)
_INVERSES = np.ones(1, np.uint64)


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """First n powers of an odd base and of its inverse modulo 2**64."""
    global _POWERS, _INVERSES
    if len(_POWERS) < n:
        size = max(n, 2 * SLICE_BYTES)
        _POWERS = np.cumprod(np.r_[np.uint64(1), np.full(size - 1, _BASE)], dtype=np.uint64)
        _INVERSES = np.cumprod(np.r_[np.uint64(1), np.full(size - 1, np.uint64(pow(int(_BASE), -1, 1 << 64)))], dtype=np.uint64)
    return _POWERS[:n], _INVERSES[:n]


def run_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of every byte run ``data[start:end]``; equal runs hash alike."""
    powers, inverses = _powers(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers[:-1], out=total[1:])
    return mix64((total[ends] - total[starts]) * inverses[starts])


def runs(inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the stretches where a mask is true."""
    edges = np.flatnonzero(np.diff(np.r_[False, inside, False].astype(np.int8)))
    return edges[::2], edges[1::2]


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """The array cut into runs of whole texts of about ``limit`` bytes each."""
    sizes = np.asarray(pc.binary_length(texts).fill_null(0), np.int64)
    group = np.cumsum(sizes) // limit
    starts = np.flatnonzero(np.r_[True, group[1:] != group[:-1]]) if len(texts) else []
    for start, end in zip(starts, [*starts[1:], len(texts)], strict=True):
        yield texts.slice(int(start), int(end - start))


def list_array(values: np.ndarray, lengths: list[int] | np.ndarray) -> pa.Array:
    """A list column whose rows take ``lengths`` consecutive values each."""
    offsets = np.zeros(len(lengths) + 1, np.int32)
    np.cumsum(lengths, out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))
