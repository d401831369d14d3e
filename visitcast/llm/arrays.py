"""Ragged arrays backed by flat numpy arrays, so that a task can process many texts in one vectorised call."""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last one."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    offsets[1:] = np.cumsum(lengths)
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def mix64(keys: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit keys with the bijective SplitMix64 finaliser."""
    keys = keys ^ (keys >> 30)
    keys *= 0xBF58476D1CE4E5B9
    keys ^= keys >> 27
    keys *= 0x94D049BB133111EB
    keys ^= keys >> 31
    return keys


def factorize(keys: np.ndarray) -> np.ndarray:
    """Dictionary-encode keys as zero-based codes, in order of first occurrence."""
    return pa.array(keys).dictionary_encode().indices.to_numpy().astype(keys.dtype)


class Ragged(NamedTuple):
    """A ragged array in which list i is `values[offsets[i] : offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_binary(cls, column: pa.Array, dtype: str = "u1") -> "Ragged":
        """View the bytes of a string or binary column as `dtype` values. The column must not contain nulls."""
        column = column.cast(pa.large_binary())
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8)
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    def to_binary(self) -> pa.Array:
        """Convert to an Arrow binary array with one value per list."""
        buffers = [
            None,
            pa.py_buffer(self.offsets * self.values.itemsize),
            pa.py_buffer(self.values),
        ]
        return pa.Array.from_buffers(pa.large_binary(), self.size, buffers).cast(
            pa.binary()
        )

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(self.offsets.astype(np.int32), self.values)

    @property
    def size(self) -> int:
        """The number of lists."""
        return len(self.offsets) - 1

    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the parent list index of each value."""
        return np.repeat(np.arange(self.size), self.lengths())

    def lists(self) -> Iterator[np.ndarray]:
        """Yield a view of each list."""
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    def take(self, indices: np.ndarray) -> "Ragged":
        """Return the lists at the given indices."""
        starts = self.offsets[indices]
        lengths = self.offsets[indices + 1] - starts
        return Ragged(
            self.values[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
        )

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter values by a boolean mask, preserving the number of lists."""
        positions = np.flatnonzero(mask)
        return Ragged(self.values[positions], np.searchsorted(positions, self.offsets))

    def merged(self, group_offsets: np.ndarray) -> "Ragged":
        """Concatenate groups of consecutive lists. `group_offsets` holds the group boundaries as list indices."""
        return Ragged(self.values, self.offsets[group_offsets])

    def extended(self, other: "Ragged") -> "Ragged":
        """Return a copy with the lists of `other` appended."""
        offsets = np.concatenate([self.offsets, other.offsets[1:] + self.offsets[-1]])
        return Ragged(np.concatenate([self.values, other.values]), offsets)

    def distinct(self) -> "Ragged":
        """Return a copy with each list sorted and deduplicated."""
        sorted_lists = Ragged(self.values.copy(), self.offsets)
        for values in sorted_lists.lists():
            values.sort()
        is_first = np.ones(len(self.values) + 1, bool)
        is_first[1:-1] = sorted_lists.values[1:] != sorted_lists.values[:-1]
        is_first[self.offsets] = True
        return sorted_lists.where(is_first[:-1])
