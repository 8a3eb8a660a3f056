"""Task-local operations on array-backed trees: routing orders, choosing splits and growing small subtrees.

The ``sums`` of a set of orders are three integers: count, total weight and weighted label sum in fixed-point ticks.
Integer addition is order-independent, so a tree does not depend on how its data is partitioned.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa

TICKS_PER_SECOND = 1024
LEAF = -1

# Orders that pass the split at ``code`` go to the ``yes`` child. ``gain`` is the reduction in squared error.
_LINK_FIELDS = [("code", "<i4"), ("no", "<i4"), ("yes", "<i4")]
NODE_DTYPE = np.dtype(
    [
        *_LINK_FIELDS,
        ("depth", "<i4"),
        ("orders", "<i8"),
        ("seconds", "<f8"),
        ("gain", "<f4"),
    ]
)
# ``first`` is the index of the first entry that passes the split, and ``passing`` holds the sums of all that do.
SPLIT_DTYPE = np.dtype(
    [
        ("node", "<i8"),
        ("first", "<i8"),
        ("code", "<i4"),
        ("gain", "<f8"),
        ("passing", "<i8", 3),
    ]
)

_ROUTING_CELLS = 2**22
# Number of (order, tree) pairs traversed together, sized so that the arrays fit in the CPU cache.
_TRAVERSAL_BATCH_CELLS = 2**14
# The increment, shifts and multipliers of the SplitMix64 generator.
_MIX_INCREMENT = 0x9E3779B97F4A7C15
_MIX_STEPS = ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB))


class PrunedTrees(NamedTuple):
    """The nodes that remain after pruning, and their original indices."""

    nodes: np.ndarray
    kept: np.ndarray


def packed(node: int, **arrays: np.ndarray) -> pa.RecordBatch:
    """Serialise a node's arrays as the binary columns of a single-row record batch."""
    return pa.record_batch(
        {
            "node": [int(node)],
            **{name: [array.tobytes()] for name, array in arrays.items()},
        }
    )


def decode_arrays(
    column: Iterable[pa.Scalar], kind: np.dtype | type
) -> list[np.ndarray]:
    return [np.frombuffer(value.as_py(), kind) for value in column]


def get_code_dtype(sides: np.ndarray) -> np.dtype:
    """Return the smallest unsigned dtype that can hold the largest bin code plus one."""
    return np.min_scalar_type(len(sides))


def draws(keys: np.ndarray, tree_index: int) -> np.ndarray:
    """Return 64 pseudorandom bits per order, determined only by its key and the tree index."""
    state = keys.view(np.uint64) + np.uint64(
        (int(tree_index) + 1) * _MIX_INCREMENT % 2**64
    )
    for shift, multiplier in _MIX_STEPS:
        state = (state ^ (state >> np.uint64(shift))) * np.uint64(multiplier)
    return state


def run_starts(keys: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal keys."""
    is_start = np.ones(len(keys), bool)
    np.not_equal(keys[1:], keys[:-1], out=is_start[1:])
    return is_start


def pack_weighted_sums(sums: np.ndarray) -> np.ndarray:
    """Pack weights and weighted labels into complex numbers, so that one operation gathers or adds both."""
    return sums[1] + 1j * sums[2]


def _range_sums(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    prefix_sums = np.zeros(len(values) + 1, values.dtype)
    np.cumsum(values, out=prefix_sums[1:])
    return prefix_sums.take(ends) - prefix_sums.take(starts)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    return np.repeat(starts + lengths - np.cumsum(lengths), lengths) + np.arange(
        lengths.sum()
    )


def make_leaves(totals: np.ndarray, depth: int) -> np.ndarray:
    level = np.zeros(totals.shape[1], NODE_DTYPE)
    level["code"], level["depth"], level["orders"] = LEAF, depth, totals[0]
    level["seconds"] = totals[2] / totals[1] / TICKS_PER_SECOND
    return level


def link_children(level: np.ndarray, parents: np.ndarray, first_child: int) -> None:
    """Assign child indices: all ``no`` children in parent order, then all ``yes`` children."""
    level["no"][parents] = first_child + np.arange(len(parents))
    level["yes"][parents] = level["no"][parents] + len(parents)


def apply_splits(
    level: np.ndarray, totals: np.ndarray, splits: np.ndarray, first_child: int
) -> np.ndarray:
    """Apply the splits to a level of leaves in place, and return the sums of the next level."""
    parents = splits["node"]
    passing_sums = splits["passing"].T
    level["code"][parents], level["gain"][parents] = splits["code"], splits["gain"]
    link_children(level, parents, first_child)
    return np.hstack([totals[:, parents] - passing_sums, passing_sums])


def _descend(
    nodes: np.ndarray, roots: np.ndarray, dense_codes: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return the leaf index for each root and order.

    ``dense_codes`` holds the bin codes by side and order. ``offsets`` maps each split code to the flat offset of its
    side in that matrix.
    """
    n_orders = dense_codes.shape[1]
    split_codes = nodes["code"]
    no = nodes["no"]
    yes = nodes["yes"]
    current = np.repeat(roots, n_orders)
    rows = np.tile(np.arange(n_orders), len(roots))
    leaves = np.empty_like(current)
    active = np.arange(len(current))
    while len(current):
        codes = split_codes[current]
        if (is_leaf := codes == LEAF).any():
            leaves[active[is_leaf]], is_internal = current[is_leaf], ~is_leaf
            current = current[is_internal]
            codes = codes[is_internal]
            rows = rows[is_internal]
            active = active[is_internal]
        passes = dense_codes.take(offsets.take(codes) + rows) >= codes
        no_child = no[current]
        current = (no_child + passes * (yes[current] - no_child)).astype(np.intp)
    return leaves.reshape(len(roots), n_orders)


def route(
    nodes: np.ndarray,
    roots: Sequence[int],
    sides: np.ndarray,
    n_orders: int,
    owners: np.ndarray,
    codes: np.ndarray,
) -> Iterator[np.ndarray]:
    """Yield the leaf that each order reaches from each root, in blocks of orders to bound memory use."""
    side_ranks = np.cumsum(run_starts(sides))
    roots = np.asarray(roots, np.intp)
    width = side_ranks.max(initial=0) + 1
    block_size = max(1, _ROUTING_CELLS // max(width, len(roots)))
    for start in range(0, n_orders, block_size):
        n_rows = min(block_size, n_orders - start)
        in_block = (owners >= start) & (owners < start + block_size)
        dense_codes, offsets = (
            np.full((width, n_rows), LEAF, np.int32),
            side_ranks * n_rows,
        )
        dense_codes[side_ranks[codes[in_block]], owners[in_block] - start] = codes[
            in_block
        ]
        root_batches = np.array_split(
            roots, min(len(roots), 1 + len(roots) * n_rows // _TRAVERSAL_BATCH_CELLS)
        )
        yield np.vstack(
            [_descend(nodes, batch, dense_codes, offsets) for batch in root_batches]
        )


def group_by_node(
    node_indices: np.ndarray, rows: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Group ``rows`` by their assigned node, returning (node, row indices) pairs."""
    rows = rows[np.argsort(node_indices[rows], kind="stable")]
    starts = np.flatnonzero(run_starts(node_indices[rows]))
    return zip(node_indices[rows[starts]], np.split(rows, starts[1:]))


def gains_by_feature(
    nodes: np.ndarray, sides: np.ndarray, n_features: int
) -> np.ndarray:
    is_internal = nodes["code"] != LEAF
    return np.bincount(
        sides[nodes["code"][is_internal]] // 2, nodes["gain"][is_internal], n_features
    ).astype(float)


@dataclass(frozen=True)
class Splitter:
    """Split constraints and the feature side of each threshold. A ``max_depth`` of None means unlimited depth."""

    sides: np.ndarray
    max_depth: int | None
    min_split_orders: int
    min_leaf_orders: int

    def may_split(self, nodes: np.ndarray) -> np.ndarray:
        large_enough = nodes["orders"] >= max(
            self.min_split_orders, 2 * self.min_leaf_orders
        )
        return (
            large_enough
            if self.max_depth is None
            else large_enough & (nodes["depth"] < self.max_depth)
        )

    def _questions(
        self, codes: np.ndarray, node_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start and end of each candidate split's passing entries, and each node's first candidate."""
        is_new_code = run_starts(codes)
        is_new_code[node_offsets] = True
        starts = np.flatnonzero(is_new_code)
        first_candidates = np.searchsorted(starts, node_offsets)
        is_new_side = run_starts(self.sides.take(codes.take(starts)))
        is_new_side[first_candidates] = True
        side_boundaries = np.append(
            starts.take(np.flatnonzero(is_new_side)), len(codes)
        )
        return starts, side_boundaries.take(np.cumsum(is_new_side)), first_candidates

    def best_splits(
        self,
        totals: np.ndarray,
        entry_counts: np.ndarray,
        codes: np.ndarray,
        weighted_sums: np.ndarray,
        orders: np.ndarray | None,
    ) -> np.ndarray:
        """Return each node's highest-gain split, if its gain is positive. Ties go to the first candidate.

        Entries must be sorted by node and code, with ``entry_counts`` entries per node. Each entry has its
        ``weighted_sums`` and represents ``orders`` orders, or a single order if that is None.
        """
        nodes = np.flatnonzero(entry_counts)
        starts, ends, first_candidates = self._questions(
            codes, (np.cumsum(entry_counts) - entry_counts)[nodes]
        )
        per_candidate = partial(
            np.repeat, repeats=np.diff(first_candidates, append=len(starts))
        )
        n_orders, node_weights, ticks = totals[:, nodes].astype(float)
        passing_sums = _range_sums(weighted_sums, starts, ends)
        n_passing = (
            ends - starts if orders is None else _range_sums(orders, starts, ends)
        )
        parent_weights = per_candidate(node_weights)
        scores = (
            passing_sums.imag * parent_weights
            - passing_sums.real * per_candidate(ticks)
        ) ** 2
        scores /= np.maximum(
            passing_sums.real * (parent_weights - passing_sums.real), 1.0
        )
        scores *= (n_passing >= self.min_leaf_orders) & (
            n_passing <= per_candidate(n_orders - self.min_leaf_orders)
        )
        max_scores = np.maximum.reduceat(scores, first_candidates)
        best = np.flatnonzero(scores == per_candidate(max_scores))
        best = best[np.searchsorted(best, first_candidates)]
        splits = np.empty(len(best), SPLIT_DTYPE)
        splits["node"], splits["first"], splits["code"] = (
            nodes,
            starts[best],
            codes[starts[best]],
        )
        splits["gain"] = max_scores / node_weights / TICKS_PER_SECOND**2
        splits["passing"] = np.column_stack(
            [n_passing[best], passing_sums.real[best], passing_sums.imag[best]]
        )
        return splits[max_scores > 0]

    def grow(
        self, sums: np.ndarray, owners: np.ndarray, codes: np.ndarray, depth: int
    ) -> np.ndarray:
        """Grow the full subtree of a node at ``depth`` from its per-order sums and its entries sorted by code."""
        totals = sums.sum(axis=1, keepdims=True)
        levels = []
        n_nodes = 0
        weighted_sums = pack_weighted_sums(sums)
        row_lengths = np.bincount(owners, minlength=sums.shape[1])
        node_indices, passed = np.zeros(len(weighted_sums), np.intp), np.zeros(
            len(weighted_sums), bool
        )
        while totals.size:
            level = make_leaves(totals, depth + len(levels))
            levels.append(level)
            n_nodes += len(level)
            is_active = (node_indices != LEAF) & self.may_split(level)[node_indices]
            # Partition the entries in child order (no, then yes) to keep them sorted by node and code.
            active_entries = np.concatenate(
                [
                    np.flatnonzero((is_active & mask).take(owners))
                    for mask in (~passed, passed)
                ]
            )
            owners, codes = owners.take(active_entries), codes.take(active_entries)
            entry_counts = np.bincount(
                node_indices[is_active], row_lengths[is_active], len(level)
            ).astype(np.intp)
            splits = self.best_splits(
                totals, entry_counts, codes, weighted_sums.take(owners), orders=None
            )
            totals, passed = apply_splits(
                level, totals, splits, n_nodes
            ), np.zeros_like(passed)
            passed[
                owners.take(concat_ranges(splits["first"], splits["passing"][:, 0]))
            ] = True
            child = np.where(
                passed, level["yes"][node_indices], level["no"][node_indices]
            )
            node_indices = np.where(is_active & (child > 0), child - n_nodes, LEAF)
        return np.concatenate(levels, dtype=NODE_DTYPE)

    def pruned_seconds(self, nodes: np.ndarray, root_seconds: np.ndarray) -> np.ndarray:
        """Return each node's prediction as if the first ``len(root_seconds)`` trees were pruned to these constraints."""
        seconds = nodes["seconds"].copy()
        level = np.arange(len(root_seconds))
        seconds[level], is_pruned = root_seconds, ~self.may_split(nodes)
        while len(parents := level[nodes["code"][level] != LEAF]):
            level = np.concatenate([nodes["no"][parents], nodes["yes"][parents]])
            pruned = parents[is_pruned[parents]]
            seconds[nodes["no"][pruned]] = seconds[nodes["yes"][pruned]] = seconds[
                pruned
            ]
        return seconds

    def prune(self, nodes: np.ndarray, n_roots: int) -> PrunedTrees:
        """Return the first ``n_roots`` trees in level order, without the splits that violate these constraints."""
        kept_indices = [np.arange(n_roots)]
        levels = []
        n_nodes = 0
        while len(level := nodes.take(kept_indices[-1])):
            levels.append(level)
            n_nodes += len(level)
            is_leaf = (level["code"] == LEAF) | ~self.may_split(level)
            kept_indices.append(
                np.concatenate([level["no"][~is_leaf], level["yes"][~is_leaf]])
            )
            level[["code", "no", "yes", "gain"]][is_leaf] = (LEAF, 0, 0, 0.0)
            link_children(level, np.flatnonzero(~is_leaf), n_nodes)
        return PrunedTrees(np.concatenate(levels), np.concatenate(kept_indices))
