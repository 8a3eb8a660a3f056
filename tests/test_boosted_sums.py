"""Tests comparing batch inference for boosted trees with the equivalent Spark ML model."""

from dataclasses import replace

import pytest
from pyspark.ml.regression import GBTRegressionModel

from prepcast.models import boosted_sums
from prepcast.models.trees import BoostedTrees, Leafwise
from tests.tree_examples import make_numeric_examples, predict_by_order_id, sparse_fits


@pytest.mark.parametrize(
    "learner", [Leafwise(n_trees=30), Leafwise(n_trees=5, max_depth=0)]
)
def test_batch_predictions_match_spark_ml_without_row_wise_transform(
    spark, learner, monkeypatch
):
    examples = make_numeric_examples(spark)
    with sparse_fits():
        full_model = learner.fit(examples)
    models = full_model, replace(learner, n_trees=3).part_of(full_model)
    expected = [
        predict_by_order_id(BoostedTrees(model.trees), examples) for model in models
    ]
    monkeypatch.setattr(GBTRegressionModel, "transform", None)
    monkeypatch.setattr(boosted_sums, "TILE_ORDERS", 150)
    assert [predict_by_order_id(model, examples) for model in models] == [
        pytest.approx(predictions, rel=1e-12) for predictions in expected
    ]
