"""Tests comparing boosted trees trained on sparse histograms with Spark ML's implementation, using synthetic orders."""

from dataclasses import replace
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest

from prepcast.errors import ModelError
from prepcast.models import boosting, trees
from prepcast.models.trees import Boosted
from tests.tree_examples import make_numeric_examples, predict_by_order_id, sparse_fits

BOOSTED_NO_SUBSAMPLING = Boosted(
    n_trees=3,
    max_depth=3,
    min_leaf_orders=15,
    learning_rate=0.4,
    row_share=1.0,
    feature_share=1.0,
)


@pytest.fixture(scope="module")
def examples(spark):
    return make_numeric_examples(spark)


def test_matches_spark_ml_without_subsampling(examples, folder):
    spark_ml_model = BOOSTED_NO_SUBSAMPLING.fit(examples)
    with sparse_fits(partition_orders=200):
        BOOSTED_NO_SUBSAMPLING.fit(examples).save_to(folder)
    sparse_model = BOOSTED_NO_SUBSAMPLING.load(folder)
    assert predict_by_order_id(sparse_model, examples) == pytest.approx(
        predict_by_order_id(spark_ml_model, examples), abs=1e-3
    )


def test_subsampled_fit_is_independent_of_partitions_and_passes_and_leaks_no_rdds(
    spark, examples, monkeypatch
):
    def get_checkpoints_and_cached_rdds():
        checkpoint_dir = Path(urlparse(spark.sparkContext.getCheckpointDir()).path)
        return {
            *checkpoint_dir.glob("rdd-*"),
            *spark.sparkContext._jsc.getPersistentRDDs(),
        }

    learner = Boosted(n_trees=3, max_depth=3, row_share=0.5, feature_share=0.5)
    with sparse_fits():
        baseline_model = learner.fit(examples)
    rdds_before = get_checkpoints_and_cached_rdds()
    for name, value in {
        "_PARTS_COLLECTED": 2,
        "_CELLS_PER_PASS": 1,
        "_TREES_PER_CHECKPOINT": 2,
    }.items():
        monkeypatch.setattr(boosting, name, value)
    with sparse_fits(partition_orders=200):
        assert predict_by_order_id(
            learner.fit(examples), examples
        ) == predict_by_order_id(baseline_model, examples)
    assert get_checkpoints_and_cached_rdds() <= rdds_before


def test_subsamples_rows_per_tree_and_features_per_node(examples, monkeypatch):
    fitted_trees = []
    monkeypatch.setattr(
        trees,
        "as_model",
        lambda spark, estimator, nodes, *args: fitted_trees.extend(nodes),
    )
    with sparse_fits():
        Boosted(
            n_trees=40,
            max_depth=1,
            learning_rate=0.001,
            row_share=0.7,
            feature_share=0.1,
        ).fit(examples)
    sample_fractions = [
        nodes["orders"][0] / examples.features.scaler.n_rows for nodes in fitted_trees
    ]
    assert (
        np.mean(sample_fractions) == pytest.approx(0.7, abs=0.02)
        and len(set(sample_fractions)) > 10
    )
    assert len({nodes["code"][0] for nodes in fitted_trees}) > 5


def test_rejects_out_of_range_hyperparameter(examples):
    with sparse_fits(), pytest.raises(ModelError, match="out of range"):
        replace(BOOSTED_NO_SUBSAMPLING, row_share=1.5).fit(examples)


def test_importances_match_spark_ml_and_are_zero_for_constant_feature(examples):
    expected = BOOSTED_NO_SUBSAMPLING.fit(examples).importances()
    with sparse_fits():
        actual = BOOSTED_NO_SUBSAMPLING.fit(examples).importances()
    assert (
        actual == pytest.approx(expected, abs=1e-5)
        and actual[-1] == 0
        and sum(actual) == pytest.approx(1)
    )


def test_leafwise_trees_use_all_rows_and_respect_leaf_limits(examples, monkeypatch):
    fitted_trees = []
    monkeypatch.setattr(
        trees,
        "as_model",
        lambda spark, estimator, nodes, *args: fitted_trees.extend(nodes),
    )
    with sparse_fits():
        trees.Leafwise().fit(examples)
    leaf_sizes = [nodes["orders"][nodes["code"] < 0] for nodes in fitted_trees]
    assert len(leaf_sizes) == 300 and {sizes.sum() for sizes in leaf_sizes} == {
        examples.features.scaler.n_rows
    }
    assert 8 < max(map(len, leaf_sizes)) <= 32 and min(map(min, leaf_sizes)) == 20
