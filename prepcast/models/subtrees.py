"""The lower levels of a forest, stored as a DataFrame of the ``subtree`` that replaces each ``node`` of its top levels.

The size of a deep tree scales with the training data, so a forest too large to broadcast at once stays in this form.
It is either broadcast in a few groups of trees, or the orders are shuffled to their subtrees.
"""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, isnotnull

from prepcast.models.samples import Sample
from prepcast.models.thresholds import Thresholds
from prepcast.models.tree_nodes import (
    LEAF,
    NODE_DTYPE,
    Splitter,
    group_by_node,
    get_code_dtype,
    gains_by_feature,
    packed,
    route,
    decode_arrays,
)
from prepcast.session import shuffle_partitions
from prepcast.sources.scratch import sum_sequentially

SCHEMA = "node long, subtree binary"

# Each order is shuffled once per tree (about 60 bytes), so trees are batched to this many shuffled orders per core.
WAVE_ORDERS_PER_CORE = 2_000_000


class PruningConfig(NamedTuple):
    """Selects the first ``n_trees`` of a forest and prunes the splits that ``rules`` disallows."""

    n_trees: int
    rules: Splitter


def plan_tree_batches(
    spark: SparkSession, trees: range, orders_per_tree: int
) -> list[range]:
    """Split the trees into batches of similar size. A tree that exceeds the shuffle budget gets its own batch."""
    max_batch_size = max(
        1,
        WAVE_ORDERS_PER_CORE
        * spark.sparkContext.defaultParallelism
        // max(1, orders_per_tree),
    )
    n_batches = -(-len(trees) // max_batch_size)
    return [
        trees[start:end]
        for start, end in pairwise(
            len(trees) * i // n_batches for i in range(n_batches + 1)
        )
    ]


def _iter_subtrees(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, np.ndarray]]:
    for batch in batches:
        yield from zip(
            batch["node"].to_pylist(), decode_arrays(batch["subtree"], NODE_DTYPE)
        )


def assemble_forest(top: np.ndarray, subtrees: DataFrame) -> np.ndarray:
    """Assemble the full forest as one array. This collects ``subtrees`` to the driver, so check its size first."""
    chunks, n_nodes = [top.copy()], len(top)
    for node, stored_subtree in _iter_subtrees(subtrees.toArrow().to_batches()):
        subtree = stored_subtree.copy()
        for branch in ("no", "yes"):
            subtree[branch][subtree["code"] != LEAF] += n_nodes - 1
        chunks[0][node] = subtree[0]
        chunks.append(subtree[1:])
        n_nodes += len(subtree) - 1
    return np.concatenate(chunks)


def get_tree_indices(top: np.ndarray, n_trees: int) -> np.ndarray:
    """Return the tree index of each node in ``top``."""
    tree_indices = np.arange(len(top))
    level = np.arange(n_trees)
    while len(parents := level[top["code"][level] != LEAF]):
        level = np.concatenate([top["no"][parents], top["yes"][parents]])
        tree_indices[level] = np.tile(tree_indices[parents], 2)
    return tree_indices


def prune_subtrees(
    subtrees: DataFrame, kept: np.ndarray, splitter: Splitter
) -> DataFrame:
    """Prune and reindex the subtrees to match the pruned top levels, whose original node indices are ``kept``."""
    kept_broadcast = subtrees.sparkSession.sparkContext.broadcast(kept)

    def prune_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        new_indices = np.full(kept_broadcast.value.max() + 1, -1)
        new_indices[kept_broadcast.value] = np.arange(len(kept_broadcast.value))
        for node, subtree in _iter_subtrees(batches):
            if node < len(new_indices) and new_indices[node] >= 0:
                yield packed(
                    new_indices[node], subtree=splitter.prune(subtree, 1).nodes
                )

    return subtrees.mapInArrow(prune_partition, SCHEMA)


def subtree_gains(
    subtrees: DataFrame, sides: np.ndarray, n_features: int
) -> np.ndarray:
    """Return the total gain (reduction in squared error) per feature across all subtrees."""

    def sum_partition_gains(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gains = (
            gains_by_feature(subtree, sides, n_features)
            for _, subtree in _iter_subtrees(batches)
        )
        yield pa.record_batch(
            {
                "position": np.arange(n_features),
                "gain": sum(gains, np.zeros(n_features)),
            }
        )

    totals = dict(
        subtrees.mapInArrow(sum_partition_gains, "position long, gain double")
        .groupBy("position")
        .sum("gain")
        .collect()
    )
    return np.array([totals.get(position, 0.0) for position in range(n_features)])


def predict_tree_batch(
    orders: DataFrame,
    thresholds: Thresholds,
    top: Broadcast,
    trees: range,
    subtrees: DataFrame | None,
    pruning_configs: Sequence[PruningConfig],
) -> DataFrame:
    """Predict from the orders' sparse entries, returning one row per tree and order ``id``.

    Each pruning config gets a column (``seconds_0`` and so on). A config must include either all of ``trees`` or
    none of them, in which case its column is 0.
    """
    output_cols = [f"seconds_{i}" for i in range(len(pruning_configs))]
    code_dtype = get_code_dtype(thresholds.sides)
    splitters = {
        i: config.rules
        for i, config in enumerate(pruning_configs)
        if config.n_trees >= trees.stop
    }
    sides = thresholds.sides
    n_configs = len(pruning_configs)

    def route_to_subtrees(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            row_indices, codes = thresholds.encode_by_order(
                batch["positions"], batch["values"]
            )
            ids = batch["id"].to_numpy()
            lengths = np.bincount(row_indices, minlength=len(batch))
            sample = Sample.of(ids[None], lengths, codes.astype(code_dtype))
            for node_indices in np.hstack(
                list(route(top.value, trees, sides, len(ids), row_indices, codes))
            ):
                for node, rows in group_by_node(node_indices, np.arange(len(ids))):
                    node_sample = sample.take(rows)
                    yield packed(
                        node,
                        ids=ids[rows],
                        lengths=node_sample.lengths.astype(code_dtype),
                        codes=node_sample.codes,
                    )

    def predict_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        top_preds = {
            i: splitter.pruned_seconds(top.value, top.value["seconds"][: trees.stop])
            for i, splitter in splitters.items()
        }
        node = None
        for record in (
            batch[row : row + 1].to_pylist()[0]
            for batch in batches
            for row in range(len(batch))
        ):
            if record["node"] != node:
                node, subtree = record["node"], record.get("subtree")
                nodes = (
                    top.value[node : node + 1]
                    if subtree is None
                    else np.frombuffer(subtree, NODE_DTYPE)
                )
                node_preds = {
                    i: splitter.pruned_seconds(nodes, top_preds[i][node : node + 1])
                    for i, splitter in splitters.items()
                }
            if record["ids"] is None:
                continue
            ids, codes = np.frombuffer(record["ids"], np.int64), np.frombuffer(
                record["codes"], code_dtype
            )
            row_indices = np.arange(len(ids)).repeat(
                np.frombuffer(record["lengths"], code_dtype)
            )
            (leaves,) = np.hstack(
                list(route(nodes, [0], sides, len(ids), row_indices, codes))
            )
            seconds = (
                node_preds[i].take(leaves) if i in splitters else np.zeros(len(ids))
                for i in range(n_configs)
            )
            yield pa.record_batch([ids, *seconds], ["id", *output_cols])

    routed_df = orders.mapInArrow(
        route_to_subtrees, "node long, ids binary, lengths binary, codes binary"
    )
    # Sort each subtree directly before the orders routed to it, so they can be scored in one streaming pass.
    return (
        (
            routed_df
            if subtrees is None
            else routed_df.unionByName(subtrees, allowMissingColumns=True)
        )
        .repartition(shuffle_partitions(orders.sparkSession), "node")
        .sortWithinPartitions("node", isnotnull("ids"))
        .mapInArrow(
            predict_partition,
            ", ".join(["id long", *(f"{name} double" for name in output_cols)]),
        )
    )


def total_seconds(
    orders: DataFrame,
    thresholds: Thresholds,
    top: np.ndarray,
    n_trees: int,
    subtrees: DataFrame,
) -> DataFrame:
    """Predict from the orders' sparse entries and sum the ``seconds`` of all trees per order ``id``."""
    spark = orders.sparkSession
    tree_indices = get_tree_indices(top, n_trees)
    top_broadcast = spark.sparkContext.broadcast(top)
    no_pruning = PruningConfig(n_trees, Splitter(thresholds.sides, None, 2, 1))

    def predict_batch(trees: range) -> DataFrame:
        nodes_df = spark.createDataFrame(
            pa.table({"node": np.flatnonzero(np.isin(tree_indices, trees))})
        )
        return predict_tree_batch(
            orders,
            thresholds,
            top_broadcast,
            trees,
            subtrees.join(broadcast(nodes_df), "node"),
            [no_pruning],
        )

    return sum_sequentially(
        map(predict_batch, plan_tree_batches(spark, range(n_trees), orders.count())),
        "id",
    ).toDF("id", "seconds")
