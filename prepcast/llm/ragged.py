"""Ragged arrays: variable-length rows in one flat array, for vectorised NumPy operations across many texts."""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bounds task memory, since intermediate arrays are many times larger than the input text.
BLOCK_BYTES = 2**20


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given ranges."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


@dataclass(frozen=True)
class RaggedArray:
    """An array of variable-length rows, where row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_arrow(cls, column: pa.Array) -> Self:
        """Build rows of bytes from a string or binary column. The column must not contain nulls."""
        column = column.cast(pa.large_binary())
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    @classmethod
    def from_rows(cls, rows: Sequence[np.ndarray]) -> Self:
        return cls(np.concatenate(rows), lengths_to_offsets([len(row) for row in rows]))

    @classmethod
    def gather(cls, values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> Self:
        """Build a ragged array with one row for each slice of ``values``."""
        return cls(
            values[concat_ranges(starts, ends - starts)],
            lengths_to_offsets(ends - starts),
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def row_of(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, positions, "right") - 1

    def view(self, dtype: str) -> Self:
        """Reinterpret rows of bytes as the given NumPy dtype."""
        return type(self)(
            self.values.view(dtype), self.offsets // np.dtype(dtype).itemsize
        )

    def sum_by_row(self, weights: np.ndarray) -> np.ndarray:
        """Sum ``weights``, which has one entry per value, within each row."""
        return np.add.reduceat(np.append(weights, 0), self.offsets)[:-1] * (
            self.lengths > 0
        )

    def ended_with(self, value: int) -> Self:
        return type(self)(
            np.insert(self.values, self.offsets[1:], value),
            lengths_to_offsets(self.lengths + 1),
        )

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(
            pa.array(self.offsets, pa.int32()), pa.array(self.values)
        )

    def to_binary(self, dtype: str) -> pa.Array:
        """Cast the values to the given NumPy dtype and serialise each row as bytes."""
        values = np.ascontiguousarray(self.values, dtype)
        offsets = pa.array(self.offsets * values.itemsize, pa.int32())
        return pa.Array.from_buffers(
            pa.binary(), len(self), [None, offsets.buffers()[1], pa.py_buffer(values)]
        )


def slices_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split rows into consecutive slices, each no larger than ``limit`` plus the size of its last row."""
    slice_ids = lengths_to_offsets(sizes)[:-1] // limit
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1))
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(sizes)])
    )


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch], columns: Sequence[str] = ("text",)
) -> Iterator[tuple]:
    """Split batches into size-bounded blocks of whole rows, yielding each with the bytes of its text columns."""
    for batch in batches:
        sizes = sum(
            pc.binary_length(batch[name]).to_numpy().astype(np.int64)
            for name in columns
        )
        for row_slice in slices_by_size(sizes, BLOCK_BYTES):
            yield batch[row_slice], *(
                RaggedArray.from_arrow(batch[name][row_slice]) for name in columns
            )
