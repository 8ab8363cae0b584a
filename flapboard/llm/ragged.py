"""Ragged arrays: variable-length lists in flat arrays, for vectorized processing of many texts."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa


class Ragged(NamedTuple):
    """A ragged array in which row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_counts(cls, values: np.ndarray, counts: np.ndarray) -> "Ragged":
        """Split ``values`` into rows of the given lengths."""
        return cls(values, counts_to_offsets(counts))

    @classmethod
    def of_bytes(cls, texts: pa.Array) -> "Ragged":
        """Build rows of bytes from an Arrow string or binary array without nulls."""
        texts = texts.cast(pa.large_binary())
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        return cls(values, offsets - offsets[0])

    @classmethod
    def of_lists(cls, lists: pa.Array) -> "Ragged":
        """Build rows from a numeric Arrow list array without nulls."""
        return cls.of_counts(
            lists.flatten().to_numpy(), lists.value_lengths().to_numpy()
        )

    @property
    def counts(self) -> np.ndarray:
        """The length of each row."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts)

    def row(self, index: int) -> np.ndarray:
        """Return the row at ``index``."""
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    def rows(self) -> list[np.ndarray]:
        """Return all rows as a list of arrays."""
        return [self.row(index) for index in range(len(self.offsets) - 1)]

    def take(self, indices: np.ndarray) -> "Ragged":
        """Return the rows at ``indices``, in that order."""
        starts = self.offsets[indices]
        counts = self.offsets[indices + 1] - starts
        return Ragged.of_counts(self.values[concat_ranges(starts, counts)], counts)

    def to_lists(self) -> pa.Array:
        """Convert the rows to an Arrow list array."""
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def to_binaries(self) -> pa.Array:
        """Convert rows of bytes to an Arrow binary array."""
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.values)]
        return pa.Array.from_buffers(pa.large_binary(), len(self.offsets) - 1, buffers)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges of ``counts[i]`` consecutive integers starting at ``starts[i]``."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the start of each run of rows equal in all columns, plus the final end offset."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def count_occurrences(sorted_keys: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Count the occurrences of each query value in an array sorted in ascending order."""
    return np.searchsorted(sorted_keys, queries, "right") - np.searchsorted(
        sorted_keys, queries, "left"
    )


def find_positions(sorted_keys: np.ndarray, queries: np.ndarray) -> Ragged:
    """Return all positions of each query value in an array sorted in ascending order."""
    starts = np.searchsorted(sorted_keys, queries, "left")
    counts = np.searchsorted(sorted_keys, queries, "right") - starts
    return Ragged.of_counts(concat_ranges(starts, counts), counts)
