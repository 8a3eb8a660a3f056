"""Tests for random forests and boosted trees using small models; ``test_default_models`` evaluates full-size ones."""

import math
from dataclasses import asdict, replace
from itertools import combinations

import numpy as np
import pytest
from pyspark.ml.linalg import SparseVector

from prepcast.errors import ModelError
from prepcast.features.scaling import RAW_FEATURES_COL
from prepcast.models.catalog import get_learner
from prepcast.models.forest import Forest
from prepcast.models.model import PrepTimeModel
from prepcast.models.tree_input import TREE_FEATURES
from prepcast.models.trees import Boosted, Leafwise
from prepcast.operators.accuracy import mean_metrics
from prepcast.operators.splits import only
from prepcast.plans.inputs import load_history_examples
from tests.made_up import order

FOREST = Forest(n_trees=9, max_depth=4)
BOOSTED = Boosted(n_trees=4, max_depth=3, learning_rate=0.3)
LEAFWISE = Leafwise(n_trees=3, max_leaves=4, learning_rate=0.3)


@pytest.fixture(scope="module")
def examples(spark, odd_dir):
    return load_history_examples(spark, odd_dir)


def validation_error(model, examples, metric="mae"):
    return (
        model.outcomes(only(examples.rows, "val")).agg(*mean_metrics(metric)).first()[0]
    )


def test_default_hyperparameters(spark):
    boosted = Boosted().estimator()
    leafwise = Leafwise().estimator()
    assert (
        boosted.getMaxIter(),
        boosted.getMaxDepth(),
        boosted.getMinInstancesPerNode(),
    ) == (300, 7, 3)
    assert (
        boosted.getSubsamplingRate(),
        boosted.getFeatureSubsetStrategy(),
        boosted.getSeed(),
    ) == (0.8, "0.8", 42)
    assert (
        leafwise.getMaxDepth(),
        leafwise.getMinInstancesPerNode(),
        leafwise.getSubsamplingRate(),
    ) == (5, 20, 1.0)
    assert asdict(Forest()) == {
        "n_trees": 200,
        "max_depth": 15,
        "min_split_orders": 2,
        "min_leaf_orders": 2,
        "seed": 42,
    }


def test_rejects_unknown_model_types_and_hyperparameters():
    with pytest.raises(ModelError, match="unknown model type 'magic'"):
        get_learner("magic")
    with pytest.raises(ModelError, match="unknown settings for a ridge model: n_trees"):
        get_learner("ridge", n_trees=3)


def test_boosting_step_scales_mean_residual_by_learning_rate(examples):
    def fit_and_predict(n_trees):
        learner = Boosted(
            learning_rate=0.25,
            n_trees=n_trees,
            max_depth=1,
            row_share=1.0,
            feature_share=1.0,
        )
        outcomes_df = (
            PrepTimeModel.fit(examples, learner)
            .outcomes(examples.train)
            .orderBy("order_id")
        )
        return np.array(outcomes_df.select("actual", "predicted").collect()).T

    (actual, one_tree_preds), (_, two_tree_preds) = fit_and_predict(1), fit_and_predict(
        2
    )
    increased = two_tree_preds > one_tree_preds
    assert (two_tree_preds - one_tree_preds)[increased] == pytest.approx(
        0.25 * (actual - one_tree_preds)[increased].mean()
    )


def test_tree_features_are_unrounded_and_sparse(examples):
    vectors = [row[TREE_FEATURES] for row in examples.for_trees.collect()]
    raw_features = np.array(
        [row[RAW_FEATURES_COL].toArray() for row in examples.train.collect()]
    )
    expected = -np.where(
        np.isnan(raw_features), examples.features.scaler.means, raw_features
    )
    assert sorted(vector.toArray().tolist() for vector in vectors) == sorted(
        expected.tolist()
    )
    assert np.mean([isinstance(vector, SparseVector) for vector in vectors]) > 0.9


def expected_tree_prediction(nodes, node_id, values, known_features):
    """Return the tree's expected prediction conditioned only on ``known_features``."""
    node = nodes[node_id]
    if node["leftChild"] < 0:
        return node["prediction"]
    feature, (threshold,) = (
        node["split"]["featureIndex"],
        node["split"]["leftCategoriesOrThreshold"],
    )
    children = node["leftChild"], node["rightChild"]
    if feature in known_features:
        return expected_tree_prediction(
            nodes, children[values[feature] > threshold], values, known_features
        )
    weighted_sum = sum(
        nodes[child]["rawCount"]
        * expected_tree_prediction(nodes, child, values, known_features)
        for child in children
    )
    return weighted_sum / node["rawCount"]


def reference_shapley_values(nodes, values):
    features = {node["split"]["featureIndex"] for node in nodes.values()} - {-1}
    shapley_values = np.zeros(len(values))
    for feature in features:
        for size in range(len(features)):
            for subset in combinations(features - {feature}, size):
                contribution = expected_tree_prediction(
                    nodes, 0, values, {*subset, feature}
                ) - expected_tree_prediction(nodes, 0, values, subset)
                shapley_values[feature] += contribution / (
                    len(features) * math.comb(len(features) - 1, size)
                )
    return shapley_values
