"""Train gradient-boosted trees from sparse histograms.

Each tree level takes one pass: every task builds histograms for its partition, and splits are chosen from the merged
result. Only stored entries are counted, and only for the smaller of two siblings; the other's histogram is derived by
subtraction from the parent's. All sums are integers, so the trees do not depend on how the orders are partitioned.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
from numpy.random import Generator
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame

from prepcast.models import boosting_tiles
from prepcast.models.boosting_tiles import (
    TreePaths,
    ResidualTarget,
    merge_histograms,
    after_tree,
    compact_histograms,
    cut_into_tiles,
    histograms,
    opened,
)
from prepcast.models.thresholds import Thresholds
from prepcast.models.tree_nodes import (
    LEAF,
    NODE_DTYPE,
    SPLIT_DTYPE,
    Splitter,
    apply_splits,
    make_leaves,
)
from prepcast.sources.scratch import RollingCheckpoint

# Below this many orders per partition, task startup overhead exceeds the processing time.
PARTITION_ORDERS = 100_000

_MAX_PARTITION_ORDERS = 1_000_000
_CELLS_PER_PASS = 2**21
_PARTS_COLLECTED = 16
_TREES_PER_CHECKPOINT = 15

# Computes the histograms of selected leaves of a tree over all orders.
HistogramFn = Callable[[ResidualTarget, TreePaths, np.ndarray, int], np.ndarray]


@dataclass(frozen=True)
class Booster:
    """Gradient boosting trainer. The first tree fits the labels; the rest fit twice the residuals with weight ``step``."""

    splitter: Splitter
    n_features: int
    n_trees: int
    step: float
    row_share: float
    feature_share: float
    seed: int

    def weight(self, tree_id: int) -> float:
        return self.step if tree_id else 1.0

    def _splits(
        self, level: np.ndarray, totals: np.ndarray, bins: np.ndarray, rng: Generator
    ) -> np.ndarray:
        """Find the best split for each node among its randomly sampled features."""
        is_sampled = np.arange(self.n_features) < math.ceil(
            self.feature_share * self.n_features
        )
        eligible = (
            rng.permuted(np.tile(is_sampled, (len(level), 1)), axis=1)
            & self.splitter.may_split(level)[:, None]
        )
        features = (self.splitter.sides // 2).take(bins[1])
        nodes, codes, counts, ticks = bins.compress(
            eligible.take(bins[0] * self.n_features + features), axis=1
        )
        if not len(codes):
            return np.empty(0, SPLIT_DTYPE)
        bins_per_node = np.bincount(nodes, minlength=len(level))
        return self.splitter.best_splits(
            totals, bins_per_node, codes, counts + 1j * ticks, counts
        )

    def _parted(
        self,
        nodes: np.ndarray,
        splits: np.ndarray,
        bins: np.ndarray,
        histogram_fn: Callable,
    ) -> np.ndarray:
        """Compute the histogram bins of the last level of ``nodes`` from the parent level's ``bins`` and ``splits``."""
        n_codes = len(self.splitter.sides)
        n_splits = len(splits)
        paths = TreePaths.of(nodes, self.splitter.sides)
        no_child, yes_child = np.arange(len(nodes) - 2 * n_splits, len(nodes)).reshape(
            2, -1
        )
        smaller_child = np.where(
            nodes["orders"][no_child] <= nodes["orders"][yes_child], no_child, yes_child
        )
        node_to_split = np.full(len(nodes), -1)
        node_to_split[splits["node"]] = np.arange(n_splits)
        bins = bins.compress(node_to_split.take(bins[0]) >= 0, axis=1)
        parents = node_to_split.take(bins[0])
        codes = bins[1]
        smaller_sums = np.empty_like(bins[2:])
        for start in range(
            0, n_splits, batch_size := max(1, _CELLS_PER_PASS // n_codes)
        ):
            batch = slice(*np.searchsorted(parents, [start, start + batch_size]))
            sums = histogram_fn(
                paths, smaller_child[start : start + batch_size], n_codes
            )
            smaller_sums[:, batch] = sums.take(
                (parents[batch] - start) * (n_codes + 1) + codes[batch], axis=1
            )
        no_child_sums = np.where(
            (smaller_child == no_child).take(parents),
            smaller_sums,
            bins[2:] - smaller_sums,
        )
        child_bins = np.block(
            [
                [parents, parents + n_splits],
                [codes, codes],
                [no_child_sums, bins[2:] - no_child_sums],
            ]
        )
        return child_bins.compress(child_bins[2] > 0, axis=1)

    def grow(self, tree_id: int, histogram_fn: HistogramFn) -> np.ndarray:
        """Grow one tree by level. ``bins`` holds the node, code, order count and tick sum of each non-empty bin."""
        sides = self.splitter.sides
        rng = np.random.default_rng([self.seed % 2**64, tree_id])
        histogram_fn = partial(
            histogram_fn,
            ResidualTarget(tree_id, 2.0 if tree_id else 1.0, self.row_share),
        )
        sums = histogram_fn(
            TreePaths.of(make_leaves(np.ones((3, 1)), 0), sides),
            np.zeros(1, np.intp),
            len(sides),
        )
        if not sums[0, -1]:
            # With very few orders the row sample can be empty, in which case the tree predicts zero.
            return make_leaves(np.array([[0], [1], [0]]), 0)
        totals = sums[[0, 0, 1], -1:]
        codes = np.flatnonzero(sums[0, :-1])
        nodes = make_leaves(totals, 0)
        bins = np.vstack([np.zeros_like(codes), codes, sums[:, codes]])
        for depth in range(1, self.splitter.max_depth + 1):
            level = nodes[-totals.shape[1] :]
            splits = self._splits(level, totals, bins, rng)
            totals = apply_splits(level, totals, splits, len(nodes))
            nodes = np.concatenate(
                [nodes, children := make_leaves(totals, depth)], dtype=NODE_DTYPE
            )
            if not self.splitter.may_split(children).any():
                break
            bins = self._parted(nodes, splits, bins, histogram_fn)
        return nodes

    def update(self, tree_id: int, nodes: np.ndarray) -> Callable[[tuple], tuple]:
        """Return a function that subtracts a fitted tree's weighted predictions from a tile's residuals."""
        paths = TreePaths.of(nodes, self.splitter.sides)
        leaves = np.flatnonzero(nodes["code"] == LEAF)
        return partial(
            after_tree, paths, leaves, self.weight(tree_id) * nodes["seconds"][leaves]
        )


def _choose_partition_count(n_orders: int, cores: int) -> int:
    """Choose a partition count that fills whole task waves, so cores are not idle at the end of a pass."""
    waves = math.ceil(n_orders / (cores * _MAX_PARTITION_ORDERS))
    return min(math.ceil(n_orders / PARTITION_ORDERS), cores * waves)


def _aggregate_histograms(
    tiles: RDD,
    target: ResidualTarget,
    paths: TreePaths,
    wanted: np.ndarray,
    n_codes: int,
) -> np.ndarray:
    n_bins = len(wanted) * (n_codes + 1)
    partials = tiles.mapPartitions(
        partial(boosting_tiles.report, target, paths, wanted, n_codes)
    )
    while partials.getNumPartitions() > _PARTS_COLLECTED:
        repartitioned = partials.repartition(
            math.ceil(partials.getNumPartitions() / _PARTS_COLLECTED)
        )
        partials = repartitioned.mapPartitions(
            lambda part: [compact_histograms(merge_histograms(n_bins, part))]
        )
    return merge_histograms(n_bins, partials.collect())


def _grow_single_partition(
    booster: Booster, own: Iterable[tuple]
) -> Iterator[np.ndarray]:
    tiles = list(own)
    for tree_id in range(booster.n_trees):
        yield (nodes := booster.grow(tree_id, partial(histograms, tiles=tiles)))
        tiles = list(map(booster.update(tree_id, nodes), tiles))


def grow_trees(
    orders: DataFrame, n_orders: int, thresholds: Thresholds, booster: Booster
) -> Iterator[np.ndarray]:
    """Yield each tree's node array, training on orders with a random ``key``, a ``label`` and sparse feature entries.

    If the orders fit in one partition, its histograms are already global, so a single task trains all the trees.
    """
    spark = orders.sparkSession
    n_partitions = _choose_partition_count(
        n_orders, max(2, spark.sparkContext.defaultParallelism)
    )
    partitioned = orders.repartition(n_partitions, "key")
    serialised_tiles = partitioned.mapInArrow(
        partial(cut_into_tiles, thresholds), boosting_tiles.TILE_SCHEMA
    )
    tiles = prev_tiles = serialised_tiles.rdd.map(opened)
    if n_partitions == 1:
        yield from tiles.mapPartitions(
            partial(_grow_single_partition, booster)
        ).collect()
        return
    with RollingCheckpoint(spark) as checkpoint:
        try:
            for tree_id in range(booster.n_trees):
                # Serialised storage levels would compress the tiles, forcing every pass to decompress them.
                tiles.persist(StorageLevel.MEMORY_AND_DISK_DESER)
                if tree_id % _TREES_PER_CHECKPOINT == 0:
                    checkpoint.move_to(tiles)
                yield (
                    nodes := booster.grow(
                        tree_id, partial(_aggregate_histograms, tiles)
                    )
                )
                if tree_id:
                    prev_tiles.unpersist()
                prev_tiles, tiles = tiles, tiles.map(booster.update(tree_id, nodes))
        finally:
            prev_tiles.unpersist()
            tiles.unpersist()
