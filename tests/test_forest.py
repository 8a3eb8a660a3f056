"""Tests for the random forest, checked against a brute-force reference decision tree."""

import subprocess
import sys
from dataclasses import replace
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from pyspark import cloudpickle

from prepcast.errors import ModelError
from prepcast.models import forest, forest_growth, tree_nodes
from prepcast.models.forest import Forest
from prepcast.models.forest_growth import resampled
from prepcast.models.thresholds import Thresholds
from prepcast.models.tree_nodes import LEAF, TICKS_PER_SECOND, Splitter, route
from prepcast.plans.inputs import load_history_examples
from tests.support import collect_column_by_key

N_FEATURES, LEVELS = 4, [1.0, 2.0, 3.5]
SPLIT_THRESHOLDS = Thresholds(
    np.repeat(np.arange(2 * N_FEATURES), len(LEVELS)), np.tile(LEVELS, 2 * N_FEATURES)
)
FULL_DEPTH_FOREST = Forest(n_trees=4, max_depth=None, min_leaf_orders=2)


def encode_entries(values):
    indices = pa.array([np.flatnonzero(row) for row in values])
    return SPLIT_THRESHOLDS.encode(indices, pa.array([row[row != 0] for row in values]))


def reference_tree_predictions(values, weights, ticks, splitter, depth=0):
    """Return each order's prediction from a greedy tree that scores every split in exact arithmetic."""

    def score(mask):
        return Fraction(int(weights[mask] @ ticks[mask]) ** 2, int(weights[mask].sum()))

    best_mask, best_score = None, score(slice(None))
    if len(values) >= splitter.min_split_orders and depth != splitter.max_depth:
        for side, threshold in zip(SPLIT_THRESHOLDS.sides, SPLIT_THRESHOLDS.levels):
            mask = values[:, side // 2] * (-1) ** side >= threshold
            if (
                min(mask.sum(), (~mask).sum()) >= splitter.min_leaf_orders
                and score(mask) + score(~mask) > best_score
            ):
                best_mask = mask
                best_score = score(mask) + score(~mask)
    predictions = np.full(
        len(values), np.average(ticks, weights=weights) / TICKS_PER_SECOND
    )
    for child in () if best_mask is None else (best_mask, ~best_mask):
        predictions[child] = reference_tree_predictions(
            values[child], weights[child], ticks[child], splitter, depth + 1
        )
    return predictions


@pytest.mark.parametrize(
    "limits", [(None, 2, 1), (3, 2, 1), (None, 10, 2), (6, 5, 4), (0, 2, 1)]
)
@pytest.mark.parametrize("n_orders", [1, 7, 120])
def test_subtree_matches_greedy_reference_tree(limits, n_orders, monkeypatch):
    monkeypatch.setattr(tree_nodes, "_ROUTING_CELLS", 200)
    rng = np.random.default_rng(n_orders)
    splitter = Splitter(SPLIT_THRESHOLDS.sides, *limits)
    values = rng.choice([-4, -2, -0.5, 0, 0, 0, 1, 1.5, 2, 9], (n_orders, N_FEATURES))
    weights = rng.integers(1, 4, n_orders)
    ticks = rng.integers(60_000, 7_000_000, n_orders)
    nodes = splitter.grow(
        np.stack([weights > 0, weights, weights * ticks]),
        *encode_entries(values),
        depth=0,
    )
    (leaf_ids,) = np.hstack(
        list(
            route(nodes, [0], SPLIT_THRESHOLDS.sides, n_orders, *encode_entries(values))
        )
    )
    assert nodes["seconds"][leaf_ids] == pytest.approx(
        reference_tree_predictions(values, weights, ticks, splitter)
    )
    seconds = ticks / TICKS_PER_SECOND
    root_sse, leaf_sse = (
        weights @ (seconds - pred) ** 2
        for pred in (nodes["seconds"][0], nodes["seconds"][leaf_ids])
    )
    assert nodes["gain"].sum() == pytest.approx(root_sse - leaf_sse, rel=1e-5, abs=1e-6)


def test_all_zero_features_produce_single_leaf():
    sums = np.array([[1, 1], [1, 3], [100 * TICKS_PER_SECOND, 900 * TICKS_PER_SECOND]])
    (root,) = Splitter(SPLIT_THRESHOLDS.sides, None, 2, 1).grow(
        sums, *encode_entries(np.zeros((2, N_FEATURES))), depth=0
    )
    assert (root["code"], root["seconds"]) == (LEAF, 250)


def test_each_tree_draws_independent_bootstrap_sample():
    orders = pa.record_batch(
        {"key": np.arange(50_000), "ticks": np.ones(50_000, np.int64)}
    )
    (in_bag, weights_0, _), (_, weights_1, _) = resampled(orders, 0), resampled(
        orders, 1
    )
    actual = (
        in_bag.mean(),
        weights_0.mean(),
        weights_0.var(),
        np.corrcoef(weights_0, weights_1)[0, 1],
    )
    assert actual == pytest.approx((1 - np.exp(-1), 1, 1, 0), abs=0.02)


def test_executor_code_unpickles_without_package_installed(tmp_path):
    payload = cloudpickle.dumps(
        (
            SPLIT_THRESHOLDS,
            Splitter(SPLIT_THRESHOLDS.sides, None, 2, 1),
            route,
            resampled,
        )
    )
    script = "import pickle, sys; sys.modules['prepcast'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", script], input=payload, cwd=tmp_path, check=True
    )


def test_forest_rejects_zero_trees():
    with pytest.raises(ModelError, match="at least one tree"):
        Forest(n_trees=0)


@pytest.fixture(scope="module")
def examples(spark, odd_dir):
    return load_history_examples(spark, odd_dir)


@pytest.fixture(scope="module")
def full(examples):
    return FULL_DEPTH_FOREST.fit(examples)


def test_merged_histograms_match_single_task_splits(examples, full, monkeypatch):
    monkeypatch.setattr(
        forest_growth, "SMALL_NODE_ORDERS", full.nodes["orders"][0] // 4
    )
    shallow = replace(FULL_DEPTH_FOREST, max_depth=3)
    assert np.array_equal(shallow.fit(examples).nodes, shallow.part_of(full).nodes)


def test_pruned_forest_matches_fit_with_stricter_hyperparameters(examples, full):
    estimator = replace(FULL_DEPTH_FOREST, n_trees=3, max_depth=6, min_split_orders=10)
    assert estimator.covering([estimator, FULL_DEPTH_FOREST]) == FULL_DEPTH_FOREST
    nodes = estimator.fit(examples).nodes
    assert np.array_equal(nodes, estimator.part_of(full).nodes)
    assert nodes["depth"].max() == 6 < full.nodes["depth"].max()
    assert (
        nodes["orders"].min() >= 2
        and nodes["orders"][nodes["code"] != LEAF].min() >= 10
    )


def test_forest_over_broadcast_limit_matches_in_memory_after_prune_and_reload(
    examples, full, folder, monkeypatch
):
    monkeypatch.setattr(forest, "GRAFT_LIMIT_BYTES", 0)
    monkeypatch.setattr(forest_growth, "SMALL_NODE_ORDERS", full.nodes["orders"][0] - 1)
    estimator = replace(FULL_DEPTH_FOREST, n_trees=3, max_depth=4)
    estimator.part_of(replace(FULL_DEPTH_FOREST, max_depth=5).fit(examples)).save_to(
        folder
    )
    stored = estimator.load(folder)
    in_memory = estimator.part_of(full)
    assert (
        stored.subtrees is not None
        and in_memory.subtrees is None
        and 3 < len(stored.nodes) < len(in_memory.nodes)
    )
    actual_df, expected_df = (
        model.predict(examples.rows, examples.features, "seconds")
        for model in (stored, in_memory)
    )
    assert collect_column_by_key(actual_df, "order_id", "seconds") == pytest.approx(
        collect_column_by_key(expected_df, "order_id", "seconds")
    )
    assert stored.importances() == pytest.approx(in_memory.importances())


def test_tree_with_empty_bootstrap_sample_predicts_mean(examples):
    single_example = replace(
        examples, train=examples.train.orderBy("order_id").limit(1)
    )
    model = Forest(n_trees=12).fit(single_example)
    assert set(model.nodes["orders"]) == {0, 1}
    assert model.nodes["seconds"] == pytest.approx(
        [model.label_range[0]] * 12, abs=1e-3
    )
