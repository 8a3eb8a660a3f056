"""Tests for training and scoring forests in batches of trees, which limits the disk used by shuffle files."""

from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest

from prepcast.models import forest, forest_growth, subtrees
from prepcast.models.forest import Forest
from tests.support import collect_column_by_key
from tests.tree_examples import make_numeric_examples, predict_by_order_id

FULL_DEPTH_FOREST = Forest(n_trees=3, max_depth=None, min_leaf_orders=1)


@pytest.fixture(scope="module")
def examples(spark):
    return make_numeric_examples(spark)


@pytest.fixture(scope="module")
def whole(examples):
    return FULL_DEPTH_FOREST.fit(examples)


@pytest.fixture
def single_trees(whole, monkeypatch):
    monkeypatch.setattr(subtrees, "WAVE_ORDERS_PER_CORE", 0)
    monkeypatch.setattr(forest_growth, "SMALL_NODE_ORDERS", 200)


def test_batches_cover_each_tree_once_and_shrink_as_order_count_grows(spark):
    capacity = subtrees.WAVE_ORDERS_PER_CORE * spark.sparkContext.defaultParallelism
    for n_orders, max_size in (0, 200), (capacity // 7, 7), (3 * capacity, 1):
        batches = subtrees.plan_tree_batches(spark, range(100, 300), n_orders)
        assert [tree for batch in batches for tree in batch] == list(
            range(100, 300)
        ) and max(map(len, batches)) == max_size


def test_batched_fit_matches_unbatched_and_removes_shuffle_files(
    spark, examples, whole, single_trees, monkeypatch
):
    def list_shuffle_files():
        local_dirs = (
            spark._jvm.org.apache.spark.SparkEnv.get()
            .blockManager()
            .diskBlockManager()
            .localDirs()
        )
        return {
            file
            for local_dir in local_dirs
            for file in Path(local_dir.getPath()).rglob("shuffle_*.data")
        }

    def track_leaks(batches):
        for batch in batches:
            files_before = list_shuffle_files()
            yield batch
            leaked_files.append(list_shuffle_files() - files_before)

    leaked_files = []
    materialize = forest_growth.materialize_in_turn
    monkeypatch.setattr(
        forest_growth,
        "materialize_in_turn",
        lambda session, batches: materialize(session, track_leaks(batches)),
    )
    assert np.array_equal(FULL_DEPTH_FOREST.fit(examples).nodes, whole.nodes)
    assert leaked_files == [set()] * FULL_DEPTH_FOREST.n_trees


@pytest.mark.parametrize(
    "changes",
    [
        [
            {"n_trees": 2},
            {"max_depth": 5, "min_split_orders": 30},
            {"n_trees": 1, "max_depth": 1},
        ],
        [{"max_depth": 0}],
    ],
)
def test_trial_predictions_match_pruned_forests_without_storing_them(
    examples, whole, single_trees, changes, monkeypatch
):
    monkeypatch.setattr(forest, "grow_forest", None)
    candidates = [replace(FULL_DEPTH_FOREST, **overrides) for overrides in changes]
    for candidate, predictions_df in zip(
        candidates,
        FULL_DEPTH_FOREST.trial_predictions(candidates, examples, examples.rows),
        strict=True,
    ):
        expected = predict_by_order_id(candidate.part_of(whole), examples)
        assert collect_column_by_key(
            predictions_df, "order_id", "predicted"
        ) == pytest.approx(expected, rel=1e-12)


def test_stored_forest_batched_predictions_match_in_memory(
    examples, whole, single_trees, monkeypatch
):
    monkeypatch.setattr(forest, "GRAFT_LIMIT_BYTES", 0)
    assert predict_by_order_id(
        FULL_DEPTH_FOREST.fit(examples), examples
    ) == pytest.approx(predict_by_order_id(whole, examples), rel=1e-12)
