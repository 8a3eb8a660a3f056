"""Gradient-boosted trees, as Spark ML models."""

import math
from collections.abc import Hashable, Iterable, Iterator
from contextlib import closing
from dataclasses import dataclass
from itertools import islice
from typing import ClassVar

from pyspark import SparkContext
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, xxhash64

from prepcast.config import SEED
from prepcast.errors import ModelError
from prepcast.features.feature_set import FittedFeatures
from prepcast.models.boosted_model import as_model
from prepcast.models.boosted_sums import TreeEnsemble
from prepcast.models.boosting import Booster, grow_trees
from prepcast.models.examples import FeaturisedSplits
from prepcast.models.interfaces import Learner, Regressor
from prepcast.models.thresholds import fit_thresholds, sparse_entries
from prepcast.models.tree_input import TREE_FEATURES, with_tree_features
from prepcast.models.tree_nodes import Splitter
from prepcast.sources.folders import Folder
from prepcast.sources.schemas import LABEL_COL

# Maximum orders for Spark ML's built-in fit, which scans every feature of every order at each level, including zeros.
DENSE_FIT_ORDERS = 100_000

_TREES_FOLDER = "trees"


@dataclass(frozen=True)
class BoostedTrees(Regressor):
    """A fitted GBT model. Sparse histogram fits also keep their native ensemble in ``grown``, which predicts much faster."""

    trees: GBTRegressionModel
    grown: TreeEnsemble | None = None

    def predict(
        self, rows: DataFrame, features: FittedFeatures, name: str
    ) -> DataFrame:
        if self.grown:
            return rows.drop(name).withColumn(name, self.grown.seconds(features.scaler))
        rows = with_tree_features(rows.drop(name), features.scaler)
        return (
            self.trees.transform(rows, {self.trees.predictionCol: name})
            .drop(TREE_FEATURES)
            .withMetadata(name, {})
        )

    def importances(self) -> list[float]:
        return self.trees.featureImportances.toArray().tolist()

    def save_to(self, folder: Folder) -> None:
        self.trees.save((folder / _TREES_FOLDER).path)


def _truncate_ensemble(model: GBTRegressionModel, count: int) -> GBTRegressionModel:
    """Return a model with only the first ``count`` trees. The required constructor exists only on the JVM."""
    gateway = SparkContext.getOrCreate()._gateway
    java_model = model._java_obj
    regression = gateway.jvm.org.apache.spark.ml.regression
    trees = gateway.new_array(regression.DecisionTreeRegressionModel, count)
    gateway.jvm.System.arraycopy(java_model.trees(), 0, trees, 0, count)
    weights = gateway.jvm.java.util.Arrays.copyOf(java_model.treeWeights(), count)
    truncated = regression.GBTRegressionModel(
        java_model.uid(), trees, weights, java_model.numFeatures()
    )
    return GBTRegressionModel(truncated).setFeaturesCol(TREE_FEATURES)


@dataclass(frozen=True)
class Boosted(Learner):
    """Gradient-boosted trees with squared error loss. This is the default model."""

    model_type: ClassVar = "boosted"
    grid: ClassVar = {
        "learning_rate": (0.01, 0.05, 0.1),
        "max_depth": (3, 5, 7, 10),
        "n_trees": (100, 300, 500),
        "min_leaf_orders": (1, 3, 5),
        "row_share": (0.7, 0.8, 0.9, 1.0),
        "feature_share": (0.7, 0.8, 0.9, 1.0),
    }

    learning_rate: float = 0.05
    max_depth: int = 7
    n_trees: int = 300
    min_leaf_orders: int = 3
    row_share: float = 0.8
    feature_share: float = 0.8
    seed: int = SEED

    @property
    def depth(self) -> int:
        return self.max_depth

    @property
    def passes(self) -> int:
        return self.n_trees * self.depth

    @property
    def family(self) -> Hashable:
        """The hyperparameters other than ``n_trees``. Boosting is additive, so smaller models are prefixes of larger ones."""
        return (
            self.learning_rate,
            self.depth,
            self.min_leaf_orders,
            self.row_share,
            self.feature_share,
            self.seed,
        )

    @property
    def identity(self) -> Hashable:
        return self.family, self.n_trees

    def estimator(self) -> GBTRegressor:
        return GBTRegressor(
            featuresCol=TREE_FEATURES,
            labelCol=LABEL_COL,
            maxIter=self.n_trees,
            maxDepth=self.depth,
            # Spark ML fits each tree to twice the residual, so halve the step size to match the learning rate.
            stepSize=self.learning_rate / 2,
            minInstancesPerNode=self.min_leaf_orders,
            subsamplingRate=self.row_share,
            featureSubsetStrategy=str(float(self.feature_share)),
            seed=self.seed,
        )

    def fit(self, examples: FeaturisedSplits) -> BoostedTrees:
        (model,) = self.fits(examples, [self.n_trees])
        return model

    def fits(
        self, examples: FeaturisedSplits, tree_counts: Iterable[int]
    ) -> Iterator[BoostedTrees]:
        """Yield a model for each of the increasing ``tree_counts``. Spark ML has no warm start, so it refits each time."""
        if examples.features.scaler.n_rows > DENSE_FIT_ORDERS:
            return self._sparse_fits(examples, tree_counts)
        return (
            BoostedTrees(self.estimator().setMaxIter(n_trees).fit(examples.for_trees))
            for n_trees in tree_counts
        )

    def trial_fit(self, examples: FeaturisedSplits) -> BoostedTrees:
        """Fit a tuning trial using sparse histograms.

        Spark ML runs one job per tree level regardless of data size, which is too many for a hyperparameter search.
        """
        (model,) = self._sparse_fits(examples, [self.n_trees])
        return model

    def _sparse_fits(
        self, examples: FeaturisedSplits, tree_counts: Iterable[int]
    ) -> Iterator[BoostedTrees]:
        """Run one incremental fit using sparse histograms, yielding a model at each of the ``tree_counts``."""
        train_df = examples.train
        scaler = examples.features.scaler
        estimator = self.estimator()
        rates = estimator.getStepSize(), self.row_share, self.feature_share
        if (
            not all(0 < rate <= 1 for rate in rates)
            or min(self.n_trees, self.min_leaf_orders, self.depth + 1) < 1
        ):
            raise ModelError(f"a setting is out of range in {self}")
        thresholds = fit_thresholds(train_df, scaler, estimator.getMaxBins())
        splitter = Splitter(thresholds.sides, self.depth, 2, self.min_leaf_orders)
        booster = Booster(splitter, scaler.width, self.n_trees, *rates, self.seed)
        trees = []
        key = xxhash64("order_id", lit(self.seed))
        orders_df = train_df.select(
            key.alias("key"),
            col(LABEL_COL).cast("double").alias("label"),
            *sparse_entries(scaler),
        )
        with closing(
            grow_trees(orders_df, scaler.n_rows, thresholds, booster)
        ) as tree_iter:
            for n_trees in tree_counts:
                trees += islice(tree_iter, n_trees - len(trees))
                weights = [booster.weight(tree_index) for tree_index in range(n_trees)]
                model = as_model(
                    train_df.sparkSession,
                    estimator,
                    trees,
                    weights,
                    thresholds,
                    scaler.width,
                )
                yield BoostedTrees(
                    model, TreeEnsemble(thresholds, tuple(trees), weights)
                )

    def part_of(self, full_model: BoostedTrees) -> BoostedTrees:
        ensemble = full_model.grown and full_model.grown.first(self.n_trees)
        return BoostedTrees(
            _truncate_ensemble(full_model.trees, self.n_trees), ensemble
        )

    def load(self, folder: Folder) -> BoostedTrees:
        return BoostedTrees(GBTRegressionModel.load((folder / _TREES_FOLDER).path))


@dataclass(frozen=True)
class Leafwise(Boosted):
    """A faster boosted model that uses small trees with large leaves.

    Spark ML grows trees level-wise, so ``max_leaves`` is converted to a depth limit. This effectively rounds it up
    to the next power of two.
    """

    model_type: ClassVar = "leafwise"
    grid: ClassVar = {
        "learning_rate": (0.01, 0.05, 0.1),
        "max_depth": (3, 5, 7, 10),
        "n_trees": (100, 300, 500),
        "max_leaves": (15, 31, 63),
        "min_leaf_orders": (10, 20, 30),
    }

    max_leaves: int = 31
    min_leaf_orders: int = 20
    row_share: float = 1.0

    @property
    def depth(self) -> int:
        return min(self.max_depth, math.ceil(math.log2(self.max_leaves)))
