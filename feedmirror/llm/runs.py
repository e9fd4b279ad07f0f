"""Ragged arrays: variable-length sequences in one flat array, for vectorised processing of document batches."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers uniformly over 64 bits using the SplitMix64 mixing function."""
    values = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


@dataclass(frozen=True)
class RaggedArray:
    """Variable-length rows, where row ``i`` is ``values[bounds[i]:bounds[i + 1]]``. Every value belongs to a row."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def from_binary(
        cls, column: pa.BinaryArray | pa.StringArray, dtype: str
    ) -> RaggedArray:
        """Create a zero-copy view of an Arrow column as rows of ``dtype``. The column must not contain nulls."""
        column = column.cast(pa.large_binary())
        _, offsets, data = column.buffers()
        bounds = np.frombuffer(offsets, np.int64)[
            column.offset : column.offset + len(column) + 1
        ]
        values = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]].view(
            dtype
        )
        return cls(values, (bounds - bounds[0]) // values.itemsize)

    def to_binary(self) -> pa.BinaryArray:
        """Convert to an Arrow binary array containing the bytes of each row."""
        offsets = pa.array(self.bounds * self.values.itemsize, pa.int32()).buffers()[1]
        data = pa.py_buffer(np.ascontiguousarray(self.values))
        return pa.Array.from_buffers(pa.binary(), len(self), [None, offsets, data])

    def to_lists(self) -> pa.ListArray:
        """Convert to an Arrow list array. Spark has no unsigned integers, so uint64 is reinterpreted as int64."""
        values = (
            self.values.view(np.int64)
            if self.values.dtype == np.uint64
            else self.values
        )
        return pa.ListArray.from_arrays(pa.array(self.bounds, pa.int32()), values)

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        return (self.values[start:end] for start, end in pairwise(self.bounds))

    @property
    def lengths(self) -> np.ndarray:
        """The length of each row."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def sums(self) -> np.ndarray:
        """Return the sum of each row. Empty rows sum to zero."""
        totals = np.zeros(len(self))
        nonempty = self.lengths > 0
        totals[nonempty] = np.add.reduceat(
            self.values, self.bounds[:-1][nonempty], dtype=np.float64
        )
        return totals

    def window_hashes(self, width: int) -> RaggedArray:
        """Compute a 64-bit hash of each sliding window of ``width`` values per row. Shorter rows produce no hashes."""
        n_windows = max(len(self.values) - width + 1, 0)
        hashes = np.full(n_windows, width, np.uint64)
        for offset in range(width):
            hashes *= np.uint64(0x9E3779B97F4A7C15)
            hashes += self.values[offset : offset + n_windows]
        lengths = np.maximum(self.lengths - width + 1, 0)
        mask_run_lengths = np.column_stack([lengths, self.lengths - lengths]).ravel()
        within_row = np.repeat(np.tile([True, False], len(self)), mask_run_lengths)
        return RaggedArray(
            mix64(hashes[within_row[:n_windows]]), lengths_to_bounds(lengths)
        )
