"""A tree's sampled orders at one node, in a CSR-style layout for shuffling and splitting."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa

from prepcast.models.tree_nodes import (
    LEAF,
    NODE_DTYPE,
    Splitter,
    pack_weighted_sums,
    apply_splits,
    get_code_dtype,
    make_leaves,
    packed,
    concat_ranges,
    run_starts,
    decode_arrays,
)

SCHEMA = "node long, weights binary, ticks binary, lengths binary, codes binary"

# Nodes with at most this many orders are split from sorted entries, which fit in the CPU cache at this size.
SORTED_ORDERS = 4096

_ORDER_BITS = 31
_SCAN_FRACTION = 0.25


@dataclass(frozen=True)
class Sample:
    """Per-order ``sums`` and bin ``codes``. ``firsts`` and ``lengths`` locate each order's slice of ``codes``."""

    sums: np.ndarray
    firsts: np.ndarray
    lengths: np.ndarray
    codes: np.ndarray

    @classmethod
    def of(cls, sums: np.ndarray, lengths: np.ndarray, codes: np.ndarray) -> Self:
        return cls(sums, np.cumsum(lengths) - lengths, lengths, codes)

    @classmethod
    def from_rows(cls, rows: pa.Table, sides: np.ndarray) -> Self:
        dtypes = {
            "weights": np.uint8,
            "ticks": np.int64,
            "lengths": get_code_dtype(sides),
            "codes": get_code_dtype(sides),
        }
        weights, ticks, lengths, codes = (
            np.concatenate(decode_arrays(rows[name], dtype))
            for name, dtype in dtypes.items()
        )
        return cls.of(
            np.stack([weights > 0, weights, ticks]), lengths.astype(np.intp), codes
        )

    def as_row(self, node: int) -> pa.RecordBatch:
        weights = self.sums[1].astype(np.uint8)
        lengths = self.lengths.astype(self.codes.dtype)
        return packed(
            node, weights=weights, ticks=self.sums[2], lengths=lengths, codes=self.codes
        )

    def take(self, rows: np.ndarray) -> Self:
        lengths = self.lengths.take(rows)
        return self.of(
            self.sums.take(rows, axis=1),
            lengths,
            self.codes.take(concat_ranges(self.firsts.take(rows), lengths)),
        )

    def sorted_entries(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index and bin code of each entry, sorted by code."""
        sort_indices = np.argsort(self.codes, kind="stable")
        return np.arange(len(self.lengths)).repeat(self.lengths).take(
            sort_indices
        ), self.codes.take(sort_indices)

    def parted(self, code: int, sides: np.ndarray) -> list[Self]:
        """Partition the orders into those that fail the split at ``code`` and those that pass it."""
        side_end = int(np.searchsorted(sides, sides[code], "right"))
        passes = np.zeros(len(self.lengths), bool)
        entries = np.flatnonzero((self.codes >= code) & (self.codes < side_end))
        passes[np.searchsorted(self.firsts, entries, "right") - 1] = True
        entry_mask = passes.repeat(self.lengths)
        return [
            self.of(
                self.sums.take(rows, axis=1), self.lengths.take(rows), self.codes[mask]
            )
            for rows, mask in (
                (np.flatnonzero(~passes), ~entry_mask),
                (np.flatnonzero(passes), entry_mask),
            )
        ]

    def add_to(self, histogram: np.ndarray) -> np.ndarray:
        """Accumulate this sample in place into a histogram created by ``empty_histogram``, and return it."""
        codes, (counts, weights, ticks) = self.codes.astype(np.intp), self.sums
        for totals, values in zip(
            histogram, (counts + (weights << _ORDER_BITS), ticks)
        ):
            np.add.at(totals, codes, values.repeat(self.lengths))
        return histogram


def empty_histogram(sides: np.ndarray) -> np.ndarray:
    """Allocate one task's per-bin sums. Order counts and weights are bit-packed together to save additions."""
    return np.zeros((2, len(sides)), np.int64)


def get_nonempty_bins(histogram: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the codes of the non-empty bins and their sums (count, weight and weighted label)."""
    codes = np.flatnonzero(histogram[0] != 0)
    packed_counts, ticks = histogram.take(codes, axis=1)
    return codes, np.stack(
        [packed_counts & (2**_ORDER_BITS - 1), packed_counts >> _ORDER_BITS, ticks]
    )


@dataclass(frozen=True)
class InvertedIndex:
    """An index from bin code to the rows of a batch, built once for all trees.

    ``owners`` holds the row indices, and ``starts`` holds the offset into it for each of the ``codes``.
    """

    codes: np.ndarray
    starts: np.ndarray
    owners: np.ndarray

    @classmethod
    def of(cls, sample: Sample) -> Self:
        row_indices, codes = sample.sorted_entries()
        starts = np.flatnonzero(run_starts(codes))
        return cls(codes.take(starts).astype(np.intp), starts, row_indices)

    def add_to(
        self, histogram: np.ndarray, sample: Sample, row_indices: np.ndarray
    ) -> None:
        """Add the selected rows to the histogram. For large selections, a full scan is faster than a gather."""
        if len(row_indices) < _SCAN_FRACTION * len(sample.lengths):
            sample.take(row_indices).add_to(histogram)
            return
        values, (counts, weights, ticks) = np.zeros(
            len(sample.lengths), np.int64
        ), sample.sums.take(row_indices, axis=1)
        for totals, selected_values in zip(
            histogram, (counts + (weights << _ORDER_BITS), ticks)
        ):
            values[row_indices] = selected_values
            np.add.at(
                totals,
                self.codes,
                np.add.reduceat(values.take(self.owners), self.starts),
            )


def find_best_split(
    splitter: Splitter, total: np.ndarray, codes: np.ndarray, sums: np.ndarray
) -> np.ndarray:
    """Return one node's best split from the output of ``get_nonempty_bins``, if any split reduces the error."""
    return splitter.best_splits(
        total.reshape(3, 1),
        np.array([len(codes)]),
        codes,
        pack_weighted_sums(sums),
        sums[0],
    )


def _drop_constant_codes(
    row_indices: np.ndarray, codes: np.ndarray, n_orders: int, sides: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Drop sorted entries whose threshold every order passes, since it cannot split any descendant node."""
    boundaries = np.append(np.flatnonzero(run_starts(codes)), len(codes))
    code_sides = sides.take(codes.take(boundaries[:-1]))
    n_passing = (
        boundaries.take(np.searchsorted(code_sides, code_sides, "right"))
        - boundaries[:-1]
    )
    keep_mask = (n_passing < n_orders).repeat(np.diff(boundaries))
    return row_indices[keep_mask], codes[keep_mask]


def grow_subtree(splitter: Splitter, sample: Sample, depth: int) -> np.ndarray:
    """Grow the full subtree of a node at ``depth`` and return its nodes in level order.

    Large nodes are split using histogram subtraction: only the smaller child's histogram is built, and its
    sibling's is derived from the parent's.
    """

    def build_histogram(node_sample: Sample) -> np.ndarray:
        return node_sample.add_to(empty_histogram(splitter.sides))

    chunks = [make_leaves(sample.sums.sum(axis=1, keepdims=True), depth)]
    n_nodes = 1
    stack = [(chunks[0], sample, build_histogram(sample))]
    while stack:
        node, sample, histogram = stack.pop()
        if not splitter.may_split(node)[0]:
            continue
        if len(sample.lengths) <= SORTED_ORDERS:
            entries = _drop_constant_codes(
                *sample.sorted_entries(), len(sample.lengths), splitter.sides
            )
            subtree = splitter.grow(sample.sums, *entries, node["depth"][0])
            for branch in ("no", "yes"):
                subtree[branch][subtree["code"] != LEAF] += n_nodes - 1
            node[:], descendants = subtree[:1], subtree[1:]
        else:
            total = sample.sums.sum(axis=1, keepdims=True)
            splits = find_best_split(splitter, total, *get_nonempty_bins(histogram))
            descendants = make_leaves(
                apply_splits(node, total, splits, n_nodes), node["depth"][0] + 1
            )
            if splitter.may_split(descendants).any():
                child_samples = sample.parted(int(node["code"][0]), splitter.sides)
                smaller = descendants["orders"].argmin()
                smaller_histogram = build_histogram(child_samples[smaller])
                for child, child_histogram in (
                    1 - smaller,
                    histogram - smaller_histogram,
                ), (smaller, smaller_histogram):
                    stack.append(
                        (
                            descendants[child : child + 1],
                            child_samples[child],
                            child_histogram,
                        )
                    )
        chunks.append(descendants)
        n_nodes += len(descendants)
    return splitter.prune(np.concatenate(chunks, dtype=NODE_DTYPE), 1).nodes
