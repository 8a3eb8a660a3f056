"""Random forest regression: the average of deep trees trained on bootstrap samples of the orders."""

from collections.abc import Hashable, Iterator, Sequence
from dataclasses import dataclass, replace
from typing import ClassVar, Self

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    greatest,
    least,
    length,
    lit,
    rint,
    xxhash64,
)

from prepcast.concurrency import shared_property
from prepcast.config import SEED
from prepcast.errors import ModelError
from prepcast.features.feature_set import FittedFeatures
from prepcast.models.examples import FeaturisedSplits
from prepcast.models.forest_growth import grow_forest, predict_pruning_trials
from prepcast.models.interfaces import Learner, Regressor
from prepcast.models.subtrees import (
    PruningConfig,
    assemble_forest,
    prune_subtrees,
    subtree_gains,
    total_seconds,
    get_tree_indices,
)
from prepcast.models.thresholds import Thresholds, fit_thresholds, sparse_entries
from prepcast.models.tree_nodes import (
    NODE_DTYPE,
    TICKS_PER_SECOND,
    Splitter,
    gains_by_feature,
    route,
)
from prepcast.sources.folders import Folder
from prepcast.sources.schemas import LABEL_COL
from prepcast.sources.scratch import materialize, materialize_with_id, temporary_table
from prepcast.sources.tables import create_small_df, repartition_small_scan

# Subtrees up to this total size are merged into the broadcast nodes. Above it, they stay in their table.
GRAFT_LIMIT_BYTES = 128 * 2**20

# A subtree table that fits in this many tree groups, each half of GRAFT_LIMIT_BYTES, is broadcast group by group.
_MAX_GROUPS = 8

_METADATA_FILE = "forest.json"
_NODES_PER_ROW = 2**13
_TYPICAL_FULL_DEPTH = 30


def _clipped_mean(total: Column, n_trees: int, label_range: Sequence[float]) -> Column:
    min_label, max_label = map(lit, label_range)
    return greatest(min_label, least(max_label, total / n_trees))


@dataclass(frozen=True)
class FittedForest(Regressor):
    """A fitted forest whose roots are the first ``n_trees`` of ``nodes``. Predictions are clipped to ``label_range``.

    A large forest stores its lower levels in the ``subtrees`` table. Scoring it takes several passes, so is batch-only.
    """

    thresholds: Thresholds
    nodes: np.ndarray
    n_trees: int
    n_features: int
    label_range: list[float]
    subtrees: DataFrame | None = None

    @shared_property
    def _groups(self) -> list[tuple[list[int], Broadcast]] | None:
        """The roots and broadcast nodes of each group of whole trees, or None if over the count or size limit."""
        spark = self.subtrees.sparkSession
        tree_of = get_tree_indices(self.nodes, self.n_trees)
        subtree_roots, subtree_bytes = (
            column.to_numpy()
            for column in self.subtrees.select("node", length("subtree")).toArrow()
        )
        tree_bytes = np.bincount(tree_of[subtree_roots], subtree_bytes, self.n_trees)
        bytes_per_group = GRAFT_LIMIT_BYTES // 2
        if (
            tree_bytes.max() >= bytes_per_group
            or tree_bytes.sum() >= _MAX_GROUPS * bytes_per_group
        ):
            return None
        group_of = np.cumsum(tree_bytes) // bytes_per_group
        groups = []
        for group in np.unique(group_of):
            roots_df = spark.createDataFrame(
                pa.table(
                    {"node": subtree_roots[group_of[tree_of[subtree_roots]] == group]}
                )
            )
            nodes = assemble_forest(
                self.nodes, self.subtrees.join(broadcast(roots_df), "node")
            )
            groups.append(
                (
                    np.flatnonzero(group_of == group).tolist(),
                    spark.sparkContext.broadcast(nodes),
                )
            )
        return groups

    def _total(
        self, roots: Sequence[int], broadcast_nodes: Broadcast, features: FittedFeatures
    ) -> Column:
        thresholds = self.thresholds

        @arrow_udf("double")
        def sum_tree_predictions(positions: pa.Array, values: pa.Array) -> pa.Array:
            nodes = broadcast_nodes.value
            entries = thresholds.encode_by_order(positions, values)
            leaf_blocks = route(nodes, roots, thresholds.sides, len(values), *entries)
            return pa.array(
                np.concatenate(
                    [sum(nodes["seconds"][leaf_ids]) for leaf_ids in leaf_blocks]
                )
            )

        return sum_tree_predictions(*sparse_entries(features.scaler))

    def _with_total(self, rows: DataFrame, features: FittedFeatures) -> DataFrame:
        if self.subtrees is None:
            broadcast_nodes = rows.sparkSession.sparkContext.broadcast(self.nodes)
            return rows.withColumn(
                "_total", self._total(range(self.n_trees), broadcast_nodes, features)
            )
        if self._groups:
            rows = rows.withColumn("_total", self._total(*self._groups[0], features))
            for group in self._groups[1:]:
                # Materialize between groups so that no task holds two groups in memory.
                rows = materialize(rows).withColumn(
                    "_total", col("_total") + self._total(*group, features)
                )
            return rows
        rows = materialize_with_id(rows, "_row")
        orders = rows.select(col("_row").alias("id"), *sparse_entries(features.scaler))
        totals = total_seconds(
            orders, self.thresholds, self.nodes, self.n_trees, self.subtrees
        ).toDF("_row", "_total")
        return rows.join(totals, "_row").drop("_row")

    def predict(
        self, rows: DataFrame, features: FittedFeatures, name: str
    ) -> DataFrame:
        mean = _clipped_mean(col("_total"), self.n_trees, self.label_range)
        return self._with_total(rows, features).withColumn(name, mean).drop("_total")

    def importances(self) -> list[float]:
        gains = gains_by_feature(self.nodes, self.thresholds.sides, self.n_features)
        if self.subtrees is not None:
            gains += subtree_gains(
                self.subtrees, self.thresholds.sides, self.n_features
            )
        return (gains / (gains.sum() or 1.0)).tolist()

    def save_to(self, folder: Folder) -> None:
        offsets = range(0, len(self.nodes), _NODES_PER_ROW)
        rows = [
            (offset, self.nodes[offset : offset + _NODES_PER_ROW].tobytes())
            for offset in offsets
        ]
        (folder / "nodes").write_table(
            create_small_df(folder.spark, rows, "first BIGINT, nodes BINARY")
        )
        if self.subtrees is not None:
            (folder / "subtrees").write_table(self.subtrees)
        threshold_metadata = {
            "sides": self.thresholds.sides.tolist(),
            "levels": self.thresholds.levels.tolist(),
        }
        forest_metadata = {
            "n_trees": self.n_trees,
            "n_features": self.n_features,
            "label_range": self.label_range,
        }
        folder.write_json(_METADATA_FILE, forest_metadata | threshold_metadata)


@dataclass(frozen=True)
class Forest(Learner):
    """Random forest learner with no feature subsampling. If ``max_depth`` is None, only node sizes limit depth."""

    model_type: ClassVar = "forest"
    grid: ClassVar = {
        "n_trees": (100, 200, 300),
        "max_depth": (10, 15, 20, None),
        "min_split_orders": (2, 5, 10),
        "min_leaf_orders": (1, 2, 4),
    }
    # One fit keeps all cores busy, and a second fills the gaps between its jobs. More would only increase disk usage.
    trials_at_once: ClassVar = 2

    n_trees: int = 200
    max_depth: int | None = 15
    min_split_orders: int = 2
    min_leaf_orders: int = 2
    seed: int = SEED

    def __post_init__(self) -> None:
        if min(self.n_trees, self.min_leaf_orders) < 1:
            raise ModelError(
                "a forest needs at least one tree, and at least one order per leaf"
            )

    @property
    def passes(self) -> int:
        return self.max_depth or _TYPICAL_FULL_DEPTH

    @property
    def family(self) -> Hashable:
        """Key for configurations sharing a fit: depth and split-size limits only prune, and trees are independent."""
        return self.min_leaf_orders, self.seed

    def covering(self, family: Sequence[Self]) -> Self:
        depths = [learner.max_depth for learner in family]
        return replace(
            self,
            n_trees=max(learner.n_trees for learner in family),
            max_depth=None if None in depths else max(depths),
            min_split_orders=min(learner.min_split_orders for learner in family),
        )

    def _splitter(self, thresholds: Thresholds) -> Splitter:
        return Splitter(
            thresholds.sides,
            self.max_depth,
            self.min_split_orders,
            self.min_leaf_orders,
        )

    def _training_input(
        self, splits: FeaturisedSplits
    ) -> tuple[DataFrame, Thresholds, list[float]]:
        """Return the training orders in ``grow_forest`` format, the candidate split thresholds and the label range."""
        train_df = splits.train
        scaler = splits.features.scaler
        thresholds = fit_thresholds(train_df, scaler)
        orders = repartition_small_scan(train_df).select(
            xxhash64("order_id", lit(self.seed)).alias("key"),
            rint(col(LABEL_COL) * TICKS_PER_SECOND).cast("long").alias("ticks"),
            *sparse_entries(scaler),
        )
        return (
            orders,
            thresholds,
            list(train_df.agg(F.min(LABEL_COL), F.max(LABEL_COL)).first()),
        )

    def fit(self, splits: FeaturisedSplits) -> FittedForest:
        orders, thresholds, label_range = self._training_input(splits)
        splitter = self._splitter(thresholds)
        scaler = splits.features.scaler
        nodes, subtrees = grow_forest(orders, thresholds, splitter, self.n_trees)
        if (
            subtrees is not None
            and subtrees.agg(F.sum(length("subtree"))).first()[0] <= GRAFT_LIMIT_BYTES
        ):
            nodes = splitter.prune(assemble_forest(nodes, subtrees), self.n_trees).nodes
            subtrees = None
        return FittedForest(
            thresholds, nodes, self.n_trees, scaler.width, label_range, subtrees
        )

    def trial_predictions(
        self, family: Sequence[Self], splits: FeaturisedSplits, rows: DataFrame
    ) -> Iterator[DataFrame]:
        """Score rows during training without storing the trees, as deep forests are far larger than their input."""
        (orders, thresholds, label_range), rows = self._training_input(
            splits
        ), materialize_with_id(rows, "_row")
        holdout_df = rows.select(
            col("_row").alias("id"), *sparse_entries(splits.features.scaler)
        )
        pruning_configs = [
            PruningConfig(learner.n_trees, learner._splitter(thresholds))
            for learner in family
        ]
        with temporary_table(
            rows.sparkSession, repartition_small_scan(holdout_df)
        ) as holdout_table:
            totals = predict_pruning_trials(
                orders, holdout_table, thresholds, pruning_configs
            )
        for i, learner in enumerate(family):
            mean = _clipped_mean(col(f"seconds_{i}"), learner.n_trees, label_range)
            yield rows.join(
                totals.select(col("id").alias("_row"), mean.alias("predicted")), "_row"
            ).drop("_row")

    def part_of(self, full_model: FittedForest) -> FittedForest:
        splitter = self._splitter(full_model.thresholds)
        nodes, retained = splitter.prune(full_model.nodes, self.n_trees)
        subtrees = (
            None
            if full_model.subtrees is None
            else prune_subtrees(full_model.subtrees, retained, splitter)
        )
        return replace(full_model, nodes=nodes, n_trees=self.n_trees, subtrees=subtrees)

    def load(self, folder: Folder) -> FittedForest:
        metadata = folder.read_json(_METADATA_FILE)
        thresholds = Thresholds(
            np.array(metadata.pop("sides"), np.int32), np.array(metadata.pop("levels"))
        )
        node_chunks = (
            (folder / "nodes")
            .read_table()
            .toArrow()
            .sort_by("first")["nodes"]
            .to_pylist()
        )
        subtrees = (
            (folder / "subtrees").read_table()
            if (folder / "subtrees").exists()
            else None
        )
        return FittedForest(
            thresholds,
            np.frombuffer(b"".join(node_chunks), NODE_DTYPE),
            subtrees=subtrees,
            **metadata,
        )
