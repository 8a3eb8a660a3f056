"""Train all trees of a forest in shared passes over the orders (based on PLANET; Panda et al., 2009).

Large nodes are split level by level: each task builds histograms for its partition, and a shuffle merges them by
node. Deeper in the tree, a node's histograms would be larger than its orders, so each small node's orders are shuffled
once to a single task that grows the subtree locally. Both strategies choose the same splits. That shuffle holds a copy
of an order per tree, so trees are completed in batches, and each batch's shuffle is dropped before the next begins.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from prepcast.models import samples, subtrees
from prepcast.models.samples import (
    InvertedIndex,
    Sample,
    find_best_split,
    empty_histogram,
    grow_subtree,
    get_nonempty_bins,
)
from prepcast.models.subtrees import (
    PruningConfig,
    predict_tree_batch,
    plan_tree_batches,
)
from prepcast.models.thresholds import Thresholds
from prepcast.models.tree_nodes import (
    SPLIT_DTYPE,
    Splitter,
    apply_splits,
    group_by_node,
    get_code_dtype,
    draws,
    make_leaves,
    packed,
    route,
    decode_arrays,
)
from prepcast.session import shuffle_partitions
from prepcast.sources.scratch import (
    materialize_in_turn,
    sum_sequentially,
    temporary_table,
)

# Maximum number of orders in a subtree grown by a single task: about 10 MB of entries.
SMALL_NODE_ORDERS = 2**17

_SAMPLED_ORDERS_PER_TASK = 500_000
_HISTOGRAM_BYTES_PER_TASK = 128 * 2**20
_POISSON_CDF_THRESHOLDS = 2.0**64 * np.cumsum(
    [math.exp(-1) / math.factorial(k) for k in range(12)]
)


def resampled(orders: pa.RecordBatch, tree: int) -> np.ndarray:
    """Return per-order sums for a tree's Poisson bootstrap sample. Weights are deterministic per order key and tree."""
    weights = np.searchsorted(
        _POISSON_CDF_THRESHOLDS, draws(orders["key"].to_numpy(), tree)
    )
    return np.stack([weights > 0, weights, weights * orders["ticks"].to_numpy()])


def _encode_orders(orders: DataFrame, thresholds: Thresholds) -> DataFrame:
    """Encode each order's sparse entries into one binary ``codes`` value to avoid repeating the lookup on each pass."""
    code_dtype = get_code_dtype(thresholds.sides)

    def encode_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_indices, codes = thresholds.encode_by_order(
                batch["positions"], batch["values"]
            )
            offsets = code_dtype.itemsize * np.searchsorted(
                row_indices, np.arange(len(batch) + 1)
            )
            buffers = [
                None,
                pa.py_buffer(offsets.astype(np.int32)),
                pa.py_buffer(codes.astype(code_dtype)),
            ]
            column = pa.Array.from_buffers(pa.binary(), len(batch), buffers)
            yield batch.select(["key", "ticks"]).append_column("codes", column)

    encoded_df = orders.mapInArrow(
        encode_partition, "key long, ticks long, codes binary"
    )
    # Repartition evenly to avoid skew: the largest file determines the runtime of every pass.
    return encoded_df.repartition(shuffle_partitions(orders.sparkSession), "key")


@dataclass(frozen=True)
class _Frontier:
    """Broadcast state for one pass: the top nodes grown so far and the leaves to process, grouped by tree."""

    sides: np.ndarray
    shared: Broadcast

    def entries(self, orders: pa.RecordBatch) -> Sample:
        code_dtype = get_code_dtype(self.sides)
        rows = orders["codes"].to_numpy(zero_copy_only=False)
        lengths = np.fromiter(map(len, rows), np.intp) // code_dtype.itemsize
        codes = np.frombuffer(b"".join(rows), code_dtype)
        return Sample.of(np.empty(0), lengths, codes)

    def parts(
        self, orders: pa.RecordBatch, entries: Sample
    ) -> Iterator[tuple[int, Sample, np.ndarray]]:
        """Yield each frontier node, its tree's bootstrap sample, and the indices of the sampled orders routed to it."""
        (nodes, leaves_by_tree), entry_rows = self.shared.value, np.arange(
            len(orders)
        ).repeat(entries.lengths)
        leaf_blocks = route(
            nodes,
            list(leaves_by_tree),
            self.sides,
            len(orders),
            entry_rows,
            entries.codes,
        )
        for (tree, frontier_ids), leaf_ids in zip(
            leaves_by_tree.items(), np.hstack(list(leaf_blocks))
        ):
            sample = replace(entries, sums=resampled(orders, tree))
            for node, row_indices in group_by_node(
                leaf_ids,
                np.flatnonzero((sample.sums[0] > 0) & np.isin(leaf_ids, frontier_ids)),
            ):
                yield node, sample, row_indices


@contextmanager
def _broadcast_frontier(
    spark: SparkSession,
    sides: np.ndarray,
    nodes: np.ndarray,
    tree_of: np.ndarray,
    wanted: np.ndarray,
) -> Iterator[_Frontier]:
    leaves_by_tree = defaultdict(list)
    for node, tree in zip(wanted.tolist(), tree_of[wanted].tolist()):
        leaves_by_tree[tree].append(node)
    broadcast_state = spark.sparkContext.broadcast((nodes, leaves_by_tree))
    yield _Frontier(sides, broadcast_state)
    broadcast_state.destroy()


def _compute_root_sums(orders: DataFrame, n_trees: int) -> np.ndarray:
    def compute_partial_sums(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = np.stack(
                [resampled(batch, tree).sum(axis=1) for tree in range(n_trees)], axis=1
            )
            yield pa.record_batch(
                [np.arange(n_trees), *sums], ["tree", "orders", "weight", "ticks"]
            )

    partial_sums = orders.select("key", "ticks").mapInArrow(
        compute_partial_sums, "tree long, orders long, weight long, ticks long"
    )
    totals = np.array(
        sorted(partial_sums.groupBy("tree").sum("orders", "weight", "ticks").collect())
    )[:, 1:]
    if not totals[:, 0].all():
        # With very few orders, a tree's bootstrap sample may be empty. Fall back to the global mean label.
        totals[totals[:, 0] == 0] = (
            0,
            1,
            round(orders.groupBy().avg("ticks").first()[0]),
        )
    return totals.T


def _split_large_nodes(
    orders: DataFrame, frontier: _Frontier, splitter: Splitter
) -> list[np.ndarray]:
    shape = 3, len(splitter.sides)

    def build_histograms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        histograms = defaultdict(lambda: empty_histogram(splitter.sides))
        totals = defaultdict(int)
        for batch in batches:
            inverted_index = InvertedIndex.of(entries := frontier.entries(batch))
            for node, sample, row_indices in frontier.parts(batch, entries):
                inverted_index.add_to(histograms[node], sample, row_indices)
                totals[node] += sample.sums.take(row_indices, axis=1).sum(axis=1)
        for node, histogram in histograms.items():
            codes, sums = get_nonempty_bins(histogram)
            yield packed(
                node, total=totals[node], codes=codes.astype(np.int32), sums=sums
            )

    def select_split(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        histogram, total = np.zeros(shape, np.int64), 0
        for batch in batches:
            total += sum(decode_arrays(batch["total"], np.int64))
            for codes, sums in zip(
                decode_arrays(batch["codes"], np.int32),
                decode_arrays(batch["sums"], np.int64),
            ):
                histogram[:, codes] += sums.reshape(3, -1)
        codes = np.flatnonzero(histogram[0])
        splits = find_best_split(splitter, total, codes, histogram.take(codes, axis=1))
        splits["node"] = key[0].as_py()
        yield packed(key[0].as_py(), splits=splits)

    histograms = orders.mapInArrow(
        build_histograms, "node long, total binary, codes binary, sums binary"
    )
    best_splits = (
        histograms.groupBy("node")
        .applyInArrow(select_split, "node long, splits binary")
        .toArrow()
    )
    return decode_arrays(best_splits["splits"], SPLIT_DTYPE)


def _assign_nodes_to_tasks(sizes: np.ndarray, n_cores: int) -> np.ndarray:
    """Assign each node, largest first, to the least loaded task so that all cores finish at about the same time."""
    loads = np.zeros(
        n_cores * math.ceil(sizes.sum() / (n_cores * _SAMPLED_ORDERS_PER_TASK))
    )
    tasks = np.empty(len(sizes), np.int32)
    for i in np.argsort(-sizes):
        tasks[i] = loads.argmin()
        loads[tasks[i]] += sizes[i]
    return tasks


def _grow_small_nodes(
    orders: DataFrame, frontier: _Frontier, splitter: Splitter, node_ids: np.ndarray
) -> DataFrame:
    tasks = _assign_nodes_to_tasks(
        frontier.shared.value[0]["orders"][node_ids],
        orders.sparkSession.sparkContext.defaultParallelism,
    )

    def emit_node_samples(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for node, sample, row_indices in frontier.parts(
                batch, frontier.entries(batch)
            ):
                task = pa.array(tasks[np.searchsorted(node_ids, [node])])
                yield sample.take(row_indices).as_row(node).append_column("task", task)

    def build_subtree(sample_rows: pa.Table) -> pa.Table:
        node = sample_rows["node"][0].as_py()
        sample = Sample.from_rows(sample_rows, splitter.sides)
        return pa.table(
            packed(
                node,
                subtree=grow_subtree(
                    splitter, sample, frontier.shared.value[0]["depth"][node]
                ),
            )
        )

    return (
        orders.mapInArrow(emit_node_samples, f"{samples.SCHEMA}, task int")
        .repartitionById(int(tasks.max()) + 1, col("task"))
        .groupBy("task", "node")
        .applyInArrow(build_subtree, subtrees.SCHEMA)
    )


def _is_small_node(nodes: np.ndarray, splitter: Splitter) -> np.ndarray:
    return splitter.may_split(nodes) & (nodes["orders"] <= SMALL_NODE_ORDERS)


@contextmanager
def _grow_subtrees(
    orders: DataFrame,
    splitter: Splitter,
    top: np.ndarray,
    tree_of: np.ndarray,
    trees: range,
) -> Iterator[DataFrame | None]:
    """Yield the subtrees of a tree batch, or None. The DataFrame is lazy and must be evaluated inside the context."""
    small_node_ids = np.flatnonzero(
        _is_small_node(top, splitter) & np.isin(tree_of, trees)
    )
    with _broadcast_frontier(
        orders.sparkSession, splitter.sides, top, tree_of, small_node_ids
    ) as frontier:
        yield (
            _grow_small_nodes(orders, frontier, splitter, small_node_ids)
            if len(small_node_ids)
            else None
        )


def grow_forest(
    orders: DataFrame, thresholds: Thresholds, splitter: Splitter, n_trees: int
) -> tuple[np.ndarray, DataFrame | None]:
    """Train a forest and return its top nodes, roots first, and its subtree table (None if there are no subtrees).

    ``orders`` must have a random ``key``, the label in ``ticks``, and the sparse feature entries.
    """

    def iter_subtree_batches() -> Iterator[DataFrame]:
        for trees in plan_tree_batches(spark, range(n_trees), int(top["orders"].max())):
            with _grow_subtrees(
                encoded_df, splitter, top, tree_of, trees
            ) as subtrees_df:
                if subtrees_df is not None:
                    yield subtrees_df

    with temporary_table(
        spark := orders.sparkSession, _encode_orders(orders, thresholds)
    ) as encoded_df:
        top, tree_of = _grow_top_nodes(encoded_df, splitter, n_trees)
        return top, (
            materialize_in_turn(spark, iter_subtree_batches())
            if _is_small_node(top, splitter).any()
            else None
        )


def _least_restrictive_splitter(pruning_configs: Sequence[PruningConfig]) -> Splitter:
    depths, split_sizes = zip(
        *(
            (splitter.max_depth, splitter.min_split_orders)
            for _, splitter in pruning_configs
        )
    )
    return replace(
        pruning_configs[0].rules,
        max_depth=None if None in depths else max(depths),
        min_split_orders=min(split_sizes),
    )


def predict_pruning_trials(
    orders: DataFrame,
    holdout_df: DataFrame,
    thresholds: Thresholds,
    pruning_configs: Sequence[PruningConfig],
) -> DataFrame:
    """Train one forest and sum its tree predictions per holdout ``id``, in one ``seconds_<i>`` column per config.

    Each batch of subtrees scores the holdout orders and is then discarded, so the full forest is never materialized.
    Each tree grows only as deep as some config requires. All configs must have the same minimum leaf size.
    """

    def iter_batch_predictions() -> Iterator[DataFrame]:
        # Fully grown subtrees are also shuffled, and are about as large as their training orders.
        broadcast_nodes = spark.sparkContext.broadcast(top)
        rows_per_tree = 2 * int(top["orders"].max()) + holdout_df.count()
        for start, end in pairwise([0, *tree_counts]):
            splitter = _least_restrictive_splitter(
                [config for config in pruning_configs if config.n_trees >= end]
            )
            for trees in plan_tree_batches(spark, range(start, end), rows_per_tree):
                with _grow_subtrees(
                    encoded_df, splitter, top, tree_of, trees
                ) as subtrees_df:
                    yield predict_tree_batch(
                        holdout_df,
                        thresholds,
                        broadcast_nodes,
                        trees,
                        subtrees_df,
                        pruning_configs,
                    )

    spark = orders.sparkSession
    tree_counts = sorted({config.n_trees for config in pruning_configs})
    with temporary_table(spark, _encode_orders(orders, thresholds)) as encoded_df:
        top, tree_of = _grow_top_nodes(
            encoded_df, _least_restrictive_splitter(pruning_configs), tree_counts[-1]
        )
        return sum_sequentially(iter_batch_predictions(), "id")


def _grow_top_nodes(
    orders: DataFrame, splitter: Splitter, n_trees: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split the large nodes of all trees. Return them with their children, and the tree index of each node."""
    totals = _compute_root_sums(orders, n_trees)
    tree_of = np.arange(n_trees)
    nodes, depth = make_leaves(totals, 0), 0
    nodes_per_pass = max(
        1, _HISTOGRAM_BYTES_PER_TASK // (3 * 8 * max(1, len(splitter.sides)))
    )
    while totals.size:
        level_start = len(nodes) - totals.shape[1]
        split_arrays = [np.empty(0, SPLIT_DTYPE)]
        level = nodes[level_start:]
        large_node_ids = level_start + np.flatnonzero(
            splitter.may_split(level) & (level["orders"] > SMALL_NODE_ORDERS)
        )
        large_node_ids = large_node_ids[np.argsort(tree_of[large_node_ids])]
        for start in range(0, len(large_node_ids), nodes_per_pass):
            frontier_ids = large_node_ids[start : start + nodes_per_pass]
            with _broadcast_frontier(
                orders.sparkSession, splitter.sides, nodes, tree_of, frontier_ids
            ) as frontier:
                split_arrays += _split_large_nodes(orders, frontier, splitter)
        splits = np.concatenate(split_arrays)
        tree_of = np.concatenate([tree_of, np.tile(tree_of[splits["node"]], 2)])
        splits["node"] -= level_start
        totals = apply_splits(level, totals, splits, len(nodes))
        depth = depth + 1
        nodes = np.concatenate([nodes, make_leaves(totals, depth)])
    return nodes, tree_of
