"""Synthetic numeric features and helpers for tree model tests."""

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import SparkSession

from prepcast.features.feature_set import FittedFeatures
from prepcast.features.scaling import RAW_FEATURES_COL, Scaler
from prepcast.models import boosting, trees
from prepcast.models.examples import FeaturisedSplits
from prepcast.models.interfaces import Regressor
from prepcast.operators.splits import only
from prepcast.sources.schemas import LABEL_COL
from prepcast.sources.scratch import materialize
from prepcast.sources.tables import create_small_df
from tests.support import collect_column_by_key


def make_numeric_examples(spark: SparkSession) -> FeaturisedSplits:
    """Build 600 training and 200 validation orders.

    The features include negative values and many zeros. The last feature is constant.
    """
    rng = np.random.default_rng(7)
    features = np.column_stack(
        [rng.choice([-3, -1, 0, 0, 0, 0.5, 2, 7], (800, 5)), np.ones(800)]
    )
    labels = (
        900
        + features @ [30, -20, 10, 0, 5, 0]
        + 250 * (features[:, 3] < 0)
        + rng.normal(0, 40, 800)
    )
    rows = [
        (str(i), "k", "train" if i < 600 else "val", labels[i], features[i].tolist())
        for i in range(800)
    ]
    schema = f"order_id STRING, kitchen_id STRING, split STRING, {LABEL_COL} DOUBLE, {RAW_FEATURES_COL} ARRAY<DOUBLE>"
    orders_df = materialize(
        create_small_df(spark, rows, schema)
        .withColumn(RAW_FEATURES_COL, array_to_vector(RAW_FEATURES_COL))
        .coalesce(2)
    )
    train_df = only(orders_df, "train")
    return FeaturisedSplits(
        FittedFeatures([], Scaler.fit(train_df, features.shape[1])), orders_df, train_df
    )


def predict_by_order_id(
    regressor: Regressor, examples: FeaturisedSplits
) -> dict[str, float]:
    predictions_df = regressor.predict(examples.rows, examples.features, "seconds")
    return collect_column_by_key(
        predictions_df.select("order_id", "seconds"), "order_id", "seconds"
    )


@contextmanager
def sparse_fits(partition_orders: int = boosting.PARTITION_ORDERS) -> Iterator[None]:
    """Force the sparse training path used for large datasets, which must not call ``GBTRegressor.fit``."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(trees, "DENSE_FIT_ORDERS", 0)
        patch.setattr(boosting, "PARTITION_ORDERS", partition_orders)
        patch.setattr(GBTRegressor, "fit", None)
        yield
