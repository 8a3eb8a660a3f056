"""Tests for a forest that exceeds the broadcast limit but can be broadcast in a few groups of trees."""

import pytest

from prepcast.models import forest, forest_growth
from tests.support import get_executed_plan
from tests.tree_examples import make_numeric_examples, predict_by_order_id


def test_tree_groups_match_in_memory_predictions_without_shuffle(spark, monkeypatch):
    examples = make_numeric_examples(spark)
    estimator = forest.Forest(n_trees=8, max_depth=4)
    in_memory = estimator.fit(examples)
    monkeypatch.setattr(forest, "GRAFT_LIMIT_BYTES", in_memory.nodes.nbytes * 2 // 3)
    monkeypatch.setattr(forest_growth, "SMALL_NODE_ORDERS", 300)
    monkeypatch.setattr(forest, "total_seconds", None)
    stored = estimator.fit(examples)
    assert stored.subtrees is not None
    assert predict_by_order_id(stored, examples) == pytest.approx(
        predict_by_order_id(in_memory, examples), rel=1e-12
    )
    assert "Exchange" not in get_executed_plan(
        stored.predict(examples.rows, examples.features, "seconds")
    )
