"""Tests evaluating the full-size tree models on held-out orders. Each takes minutes to run.

The default model and the random forest are always tested; ``pytest -m slow`` runs the others.
"""

import numpy as np
import pytest

from prepcast.plans.catalog import QUERIES
from prepcast.plans.training_sql import BASELINE_BACKTEST
from tests.brute_force import ReferenceHistory, get_labels
from tests.support import collect_column_by_key, collect_rows, run_sql

slow = pytest.mark.slow


@pytest.fixture(scope="module")
def history(medium_dir):
    return ReferenceHistory(medium_dir)


@pytest.fixture
def answer(spark, medium_dir):
    return lambda query_name: collect_rows(QUERIES[query_name](spark, medium_dir))


def kitchen_mean_baseline_mae(history, *splits):
    orders = history.only(*splits)
    features = history.features
    kitchen_means = [
        features.kitchens.get(order["kitchen_id"], features.overall) for order in orders
    ]
    return np.abs(get_labels(orders) - kitchen_means).mean()


@pytest.mark.parametrize(
    "name",
    [
        "train_boosted_trees",
        pytest.param("train_leafwise_boosting", marks=slow),
        "train_random_forest",
        pytest.param("ensemble_predictions", marks=slow),
    ],
)
def test_tree_models_beat_kitchen_mean_baseline_by_ten_percent(answer, history, name):
    errors = [
        abs(row["predicted"] - row["actual"])
        for row in answer(name)
        if row["split"] != "train"
    ]
    assert len(errors) == len(history.only("val", "test"))
    assert np.mean(errors) <= 0.9 * kitchen_mean_baseline_mae(history, "val", "test")


@slow
def test_all_compared_models_beat_kitchen_mean_baseline(answer, history):
    assert max(
        row["mae"] for row in answer("compare_models")
    ) < kitchen_mean_baseline_mae(history, "val")


@slow
def test_kitchen_feature_ranks_in_top_ten_by_importance(answer):
    assert (
        collect_column_by_key(
            answer("feature_importance"), "feature", "importance_rank"
        )["kitchen_id_encoded"]
        <= 10
    )


@slow
def test_validation_rmse_improves_before_early_stopping(answer, history):
    val_rmses = [row["val_rmse"] for row in answer("boosting_early_stopping")]
    baseline_rmse = np.sqrt(
        np.mean((get_labels(history.only("val")) - history.features.overall) ** 2)
    )
    assert min(val_rmses) < min(val_rmses[0], baseline_rmse)


@slow
@pytest.mark.parametrize("name", ["tune_random_forest", "tune_boosted_trees"])
def test_tuned_model_beats_kitchen_mean_baseline_in_cross_validation(
    answer, medium_dir, name
):
    baseline_mae = np.mean(
        [row["mae"] for row in run_sql(medium_dir, BASELINE_BACKTEST)]
    )
    assert min(row["cv_mae"] for row in answer(name)) < baseline_mae
