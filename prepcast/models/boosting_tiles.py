"""Per-partition operations for training boosted trees.

Orders are stored in columnar tiles, so a split condition is evaluated for a whole tile without reading other
features. The results are bitmaps, so one bitwise operation routes 64 orders down a tree level.
"""

import gc
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import batched, groupby
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa

from prepcast.models.thresholds import Thresholds
from prepcast.models.tree_nodes import LEAF, TICKS_PER_SECOND, get_code_dtype, draws

TILE_SCHEMA = "keys binary, labels binary, bases binary, levels binary, edges binary, owners binary"

# Row indices within a tile must fit in a uint16.
TILE_ORDERS = 2**16

_FIELD_DTYPES = np.uint64, np.float64, np.int32, np.uint8, np.int32, np.uint16
_BATCHES_PER_GROUP = 6
# From this density up, a feature side is cheaper as one byte per order than as a list of row indices.
_DENSE_THRESHOLD = 0.3
# One add updates a bin's count (low bits) and tick sum (high bits). Limiting tiles per sum prevents overflow of both.
_COUNT_BITS, _TILES_PER_SUM = 19, 4
_MODULE_OBJECT_COUNT = 20_000


class BinnedEntries(NamedTuple):
    """Bin codes for a batch of orders, in a mixed dense and sparse layout.

    A dense feature side has its first code in ``bases`` and a row in ``levels`` counting the thresholds each order
    passes. Other codes use a CSC layout, with row indices in ``owners`` and per-code offsets in ``edges``.
    """

    bases: np.ndarray
    levels: np.ndarray
    edges: np.ndarray
    owners: np.ndarray


def bin_entries_by_feature(
    thresholds: Thresholds, positions: pa.Array, values: pa.Array
) -> BinnedEntries:
    sides, (row_ids, codes) = thresholds.sides, thresholds.encode_by_order(
        positions, values
    )
    _, bases, code_to_side, sizes = np.unique(
        sides, return_index=True, return_inverse=True, return_counts=True
    )
    entry_sides = code_to_side.take(codes)
    is_dense = (
        np.bincount(entry_sides, minlength=len(bases)) >= _DENSE_THRESHOLD * len(values)
    ) & (sizes < 256)
    is_dense_entry = is_dense.take(entry_sides)
    dense = np.flatnonzero(is_dense_entry)
    sparse = np.flatnonzero(~is_dense_entry)
    levels = np.zeros((is_dense.sum(), len(values)), np.uint8)
    entry_sides = entry_sides.take(dense)
    levels[np.cumsum(is_dense).take(entry_sides) - 1, row_ids.take(dense)] = (
        codes.take(dense) - bases[entry_sides] + 1
    )
    codes = codes.take(sparse).astype(get_code_dtype(sides))
    offsets = np.append(0, np.cumsum(np.bincount(codes, minlength=len(sides))))
    return BinnedEntries(
        bases[is_dense],
        levels,
        offsets,
        row_ids.take(sparse.take(np.argsort(codes, kind="stable"))),
    )


def cut_into_tiles(
    thresholds: Thresholds, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one serialised row per tile from orders with a ``key``, a ``label`` and sparse feature entries."""
    for group in batched(filter(len, batches), _BATCHES_PER_GROUP):
        for orders in (
            pa.Table.from_batches(group).combine_chunks().to_batches(TILE_ORDERS)
        ):
            entries = bin_entries_by_feature(
                thresholds, orders["positions"], orders["values"]
            )
            arrays = orders["key"].to_numpy(), orders["label"].to_numpy(), *entries
            row = [
                [array.astype(dtype).tobytes()]
                for array, dtype in zip(arrays, _FIELD_DTYPES)
            ]
            yield pa.record_batch(row, ["keys", "labels", *BinnedEntries._fields])


def opened(row: tuple) -> tuple:
    """Deserialise a row into a tile of random keys, residuals in seconds and binned entries."""
    keys, labels, bases, levels, offsets, row_ids = map(
        np.frombuffer, row, _FIELD_DTYPES
    )
    return (
        keys,
        labels,
        (bases, levels.reshape(len(bases), len(keys)), offsets, row_ids),
    )


def compute_split_bitmaps(
    entries: tuple, codes: np.ndarray, spans: np.ndarray
) -> np.ndarray:
    """Return a bitmap of matching orders per split condition. ``spans`` holds the code range of each split's side."""
    bases, levels, offsets, row_ids = entries
    dense_levels = dict(zip(bases.tolist(), levels))
    n_orders = levels.shape[1]
    bitmaps = np.zeros((len(codes), -(-n_orders // 64)), np.uint64)
    for row, code, (base, end) in zip(
        bitmaps.view(np.uint8)[:, : -(-n_orders // 8)], codes.tolist(), spans.tolist()
    ):
        if base in dense_levels:
            mask = dense_levels[base] > code - base
        else:
            mask = np.zeros(n_orders, bool)
            mask[row_ids[offsets[code] : offsets[end]].astype(np.intp)] = True
        row[:] = np.packbits(mask)
    return bitmaps


def get_code_spans(codes: np.ndarray, sides: np.ndarray) -> np.ndarray:
    return np.column_stack(
        [np.searchsorted(sides, sides[codes], bound) for bound in ("left", "right")]
    )


@dataclass(frozen=True)
class TreePaths:
    """Traversal plan for a tree that splits on ``codes``. ``steps`` holds each level's parents, splits and children."""

    n_nodes: int
    codes: np.ndarray
    spans: np.ndarray
    steps: list[np.ndarray]

    @classmethod
    def of(cls, nodes: np.ndarray, sides: np.ndarray) -> Self:
        splits = nodes.take(parents := np.flatnonzero(nodes["code"] != LEAF))
        codes, code_indices = np.unique(splits["code"], return_inverse=True)
        links = np.stack([parents, code_indices, splits["no"], splits["yes"]])
        depths = splits["depth"]
        return cls(
            len(nodes),
            codes,
            get_code_spans(codes, sides),
            [links[:, depths == d] for d in np.unique(depths)],
        )

    def reached(self, split_bitmaps: np.ndarray) -> np.ndarray:
        """Return a bitmap of the orders that reach each node."""
        bitmaps = np.empty((self.n_nodes, split_bitmaps.shape[1]), np.uint64)
        bitmaps[0] = 2**64 - 1
        for parents, code_indices, no_child, yes_child in self.steps:
            remaining = bitmaps.take(parents, axis=0)
            matching = split_bitmaps.take(code_indices, axis=0)
            matching &= remaining
            remaining ^= matching
            bitmaps[no_child], bitmaps[yes_child] = remaining, matching
        return bitmaps


def _union_bitmaps(bitmaps: np.ndarray, n_orders: int) -> np.ndarray:
    return np.unpackbits(np.bitwise_or.reduce(bitmaps).view(np.uint8), count=n_orders)


def bitmaps_to_row_indices(bitmaps: np.ndarray, n_orders: int) -> np.ndarray:
    """Return each order's row in disjoint ``bitmaps``. Each index bit ORs the odd rows, then row pairs are merged."""
    indices = np.zeros(n_orders, np.min_scalar_type(len(bitmaps)))
    for bit in range((len(bitmaps) - 1).bit_length()):
        odd_rows = bitmaps[1::2]
        bitmaps = bitmaps[::2].copy()
        indices += _union_bitmaps(odd_rows, n_orders) * indices.dtype.type(2**bit)
        bitmaps[: len(odd_rows)] |= odd_rows
    return indices


def after_tree(
    paths: TreePaths, leaves: np.ndarray, seconds: np.ndarray, tile: tuple
) -> tuple:
    keys, residuals, entries = tile
    bitmaps = paths.reached(
        compute_split_bitmaps(entries, paths.codes, paths.spans)
    ).take(leaves, axis=0)
    return (
        keys,
        residuals - seconds.take(bitmaps_to_row_indices(bitmaps, len(keys))),
        entries,
    )


class ResidualTarget(NamedTuple):
    """Training target for tree number ``tree``: the residuals of a ``row_share`` sample, scaled by ``slope``."""

    tree: int
    slope: float
    row_share: float


def _accumulate_tile(
    bins: np.ndarray,
    target: ResidualTarget,
    paths: TreePaths,
    wanted: np.ndarray,
    tile: tuple,
) -> None:
    keys, residuals, entries = tile
    bases, levels, offsets, row_ids = entries
    bitmaps = paths.reached(
        compute_split_bitmaps(entries, paths.codes, paths.spans)
    ).take(wanted, axis=0)
    rows = np.flatnonzero(_union_bitmaps(bitmaps, len(keys)).view(bool))
    if target.row_share < 1:
        rows = rows.compress(
            draws(keys.take(rows), target.tree) < np.uint64(target.row_share * 2**64)
        )
    ticks = np.rint(residuals.take(rows) * (target.slope * TICKS_PER_SECOND)).astype(
        np.int64
    )
    increments = (ticks << _COUNT_BITS) + 1
    leaf_indices = bitmaps_to_row_indices(bitmaps, len(keys))
    starts = leaf_indices.take(rows) * np.intp(len(offsets))
    np.add.at(bins[len(offsets) :], starts, increments)
    for base, side_levels in zip(bases.tolist(), levels):
        bin_indices = starts + (
            side_levels if len(rows) == len(keys) else side_levels.take(rows)
        )
        # Orders that pass no threshold are added to the bin preceding this side, so save and restore that bin.
        saved_bins = bins[base :: len(offsets)].copy()
        np.add.at(bins[base:], bin_indices, increments)
        bins[base :: len(offsets)] = saved_bins
    row_increments = np.zeros(len(keys), np.int64)
    row_increments[rows] = increments
    if len(wanted) == 1:
        codes = np.flatnonzero(np.diff(offsets))
        bins[codes + 1] += np.add.reduceat(
            row_increments.take(row_ids), offsets.take(codes)
        )
    else:
        sampled_entries = np.flatnonzero((row_increments != 0).take(row_ids))
        codes = np.arange(1, len(offsets)).repeat(
            np.diff(np.searchsorted(sampled_entries, offsets))
        )
        rows = row_ids.take(sampled_entries).astype(np.intp)
        np.add.at(
            bins,
            leaf_indices.take(rows) * np.intp(len(offsets)) + codes,
            row_increments.take(rows),
        )


def histograms(
    target: ResidualTarget,
    paths: TreePaths,
    wanted: np.ndarray,
    n_codes: int,
    tiles: Iterable[tuple],
) -> np.ndarray:
    """Return sampled order counts and tick sums by ``wanted`` leaf and code. An extra bin holds each leaf's totals."""
    sums = np.zeros((2, len(wanted) * (n_codes + 1)), np.int64)
    for _, group in groupby(
        enumerate(tiles), lambda indexed_tile: indexed_tile[0] // _TILES_PER_SUM
    ):
        # Add a padding bin because the first side has no preceding code.
        bins = np.zeros(1 + sums.shape[1], np.int64)
        for _, tile in group:
            _accumulate_tile(bins, target, paths, wanted, tile)
        sums[0] += bins[1:] & (2**_COUNT_BITS - 1)
        sums[1] += bins[1:] >> _COUNT_BITS
    return sums


def report(
    target: ResidualTarget,
    paths: TreePaths,
    wanted: np.ndarray,
    n_codes: int,
    tiles: Iterable[tuple],
) -> list[tuple]:
    """Compute a partition's compacted histograms. Training runs this in thousands of short tasks.

    Workers run garbage collection after each task, which takes as long as the task unless module objects are frozen.
    """
    if len(gc.get_objects()) > _MODULE_OBJECT_COUNT:
        gc.collect()
        gc.freeze()
    return [compact_histograms(histograms(target, paths, wanted, n_codes, tiles))]


def compact_histograms(sums: np.ndarray) -> tuple:
    """Drop empty histogram bins to reduce network transfer."""
    non_empty = sums[0] > 0
    counts, ticks = sums.compress(non_empty, axis=1)
    return (
        np.packbits(non_empty),
        counts.astype(np.min_scalar_type(counts.max(initial=0))),
        ticks,
    )


def merge_histograms(n_bins: int, partials: Iterable[tuple]) -> np.ndarray:
    sums = np.zeros((2, n_bins), np.int64)
    for non_empty, *partial_sums in partials:
        bin_indices = np.flatnonzero(np.unpackbits(non_empty).view(bool))
        for total, partial_sum in zip(sums, partial_sums):
            np.add.at(total, bin_indices, partial_sum.astype(np.int64))
    return sums
