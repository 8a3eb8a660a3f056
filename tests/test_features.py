"""End-to-end tests for the feature set: feature values, persistence and custom extractors."""

from dataclasses import dataclass, replace

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from prepcast.errors import ModelError
from prepcast.features.basket import BasketComplexity, KeywordFeatures
from prepcast.features.categories import KitchenTargetEncoder, ModalItem, OneHot
from prepcast.features.extractor import Extractor
from prepcast.features.feature_set import FeatureSet
from prepcast.features.subtotal import OrderValue
from prepcast.features.temporal import TimeOfOrder
from prepcast.features.text import ItemTfidf
from prepcast.operators.cleaning import parse_orders
from prepcast.sources.tables import create_small_df
from tests.made_up import order, make_raw_orders_df
from tests.support import collect_column_by_key, run_queries_concurrently


@dataclass(frozen=True)
class ShareOfLargest(Extractor):
    """Custom extractor that requires fitting: divides the subtotal by the largest training subtotal."""

    largest: float | None = None

    def fit(self, train_df):
        return replace(self, largest=train_df.agg(F.max("subtotal")).first()[0])

    def columns(self):
        return {"share_of_largest": col("subtotal") / self.learnt(self.largest)}


@pytest.fixture(scope="module")
def answers(spark, odd_dir):
    return run_queries_concurrently(
        spark, odd_dir, ["feature_scaler", "feature_matrix", "feature_drift"]
    )


@pytest.fixture(scope="module")
def three_orders(spark):
    orders = [
        order("a", subtotal=25.0, prep_time_seconds=600.0),
        order(
            "b",
            subtotal=50.0,
            prep_time_seconds=900.0,
            kitchen_id="south",
            import_source="app",
        ),
        order("c", subtotal=None, prep_time_seconds=450.0),
    ]
    return parse_orders(make_raw_orders_df(spark, orders))


def collect_by_position(rows, column):
    return [
        value
        for _, value in sorted(collect_column_by_key(rows, "position", column).items())
    ]


def test_scaler_lists_all_features_in_order(answers, plain):
    rows = answers["feature_scaler"].result()
    features = plain.features
    names = collect_by_position(rows, "feature")
    assert (names[0], names[8], names[13]) == (
        "activated_at_local_hour",
        "num_items",
        "avg_words_per_item",
    )
    assert names[14:] == [
        *(f"tfidf_{term}" for term in features.idf),
        *(
            f"subtotal{suffix}"
            for suffix in (
                "",
                "_log",
                "_per_item",
                "_bin_low",
                "_bin_medium",
                "_bin_high",
            )
        ),
        "kitchen_id_encoded",
        *(f"import_source_{source}" for source in features.sources),
    ]
    assert collect_by_position(rows, "n_present") == list(
        (~np.isnan(features.raw(plain.train))).sum(axis=0)
    )
    assert collect_by_position(rows, "mean") == pytest.approx(features.means, rel=1e-10)
    assert collect_by_position(rows, "scale") == pytest.approx(
        features.scales, rel=1e-10
    )


def test_feature_matrix_contains_standardized_features(answers, plain):
    rows = answers["feature_matrix"].result()
    assert collect_column_by_key(rows, "order_id", "split") == collect_column_by_key(
        plain.orders, "order_id", "split"
    )
    features_by_id = collect_column_by_key(rows, "order_id", "features")
    matrix = np.array([features_by_id[record["order_id"]] for record in plain.orders])
    expected = plain.features.scaled(plain.orders)
    np.testing.assert_allclose(matrix, expected, atol=1e-9)
    assert not matrix[np.abs(expected) < 1e-9].any()


def test_drift_is_measured_in_training_standard_deviations(answers, plain):
    rows = answers["feature_drift"].result()
    raw_features = plain.features.raw(plain.new)
    expected_shifts = (
        np.nanmean(raw_features, axis=0) - plain.features.means
    ) / plain.features.scales
    assert collect_by_position(rows, "new_mean") == pytest.approx(
        np.nanmean(raw_features, axis=0)
    )
    assert collect_by_position(rows, "n_missing") == list(
        np.isnan(raw_features).sum(axis=0)
    )
    assert collect_by_position(rows, "shift") == pytest.approx(expected_shifts)


def test_time_and_basket_features_match_expected_values(spark):
    expected_by_input = {
        ("2025-03-07 00:00:00", "[]"): (0, 4, 0, 0, 0, 0, 0, 1, 0, 0, 0, 0, 0, 0),
        ("2025-03-08 14:15:00.9", '["Hot Wings", "Hot Wings"]'): (
            14,
            5,
            1,
            0,
            1,
            0,
            51300,
            2,
            2,
            18,
            9,
            1,
            0.5,
            2,
        ),
        ("2025-03-31 20:59:59", '["🔥", " "]'): (
            20,
            0,
            0,
            1,
            0,
            1,
            75599,
            5,
            2,
            2,
            1,
            2,
            1,
            0.5,
        ),
        ("soon", "[null]"): (None, None, 0, 0, 0, 0, None, None, 1, 4, 4, 1, 1, 1),
    }
    orders = [
        order(activated_at_local=timestamp, obfuscated_item_names=items)
        for timestamp, items in expected_by_input
    ]
    columns = TimeOfOrder().columns() | BasketComplexity().columns()
    actual = (
        parse_orders(make_raw_orders_df(spark, orders))
        .orderBy("ingest_seq")
        .select(*columns.values())
        .collect()
    )
    assert actual == list(expected_by_input.values())


def test_unseen_kitchen_falls_back_to_global_mean(spark, three_orders):
    orders_df = parse_orders(
        make_raw_orders_df(
            spark, [order(name, kitchen_id=name) for name in ("north", "south", "new")]
        )
    )
    encoded_df = KitchenTargetEncoder().fit(three_orders).transform(orders_df)
    assert collect_column_by_key(encoded_df, "kitchen_id", "kitchen_id_encoded") == {
        "north": 525,
        "south": 900,
        "new": 650,
    }
    encoded_without_labels_df = (
        KitchenTargetEncoder()
        .fit(three_orders.drop("prep_time_seconds"))
        .transform(orders_df)
    )
    assert set(
        collect_column_by_key(
            encoded_without_labels_df, "kitchen_id", "kitchen_id_encoded"
        ).values()
    ) == {0}


def test_subtotal_division_by_item_count_is_optional(three_orders):
    features_df = (
        OrderValue(divide_by_items=False)
        .fit(three_orders)
        .transform(three_orders.drop("items"))
    )
    assert collect_column_by_key(features_df, "order_id", "subtotal_per_item") == {
        "a": 25.0,
        "b": 50.0,
        "c": None,
    }


@pytest.mark.parametrize(
    "unfitted",
    [
        FeatureSet(),
        ItemTfidf(),
        OrderValue(),
        KitchenTargetEncoder(),
        OneHot(),
        ModalItem(),
    ],
)
def test_transform_before_fit_raises(three_orders, unfitted):
    with pytest.raises(ModelError, match="must be fitted"):
        unfitted.transform(three_orders)


def test_one_hot_encoding_stays_sparse_at_high_cardinality(spark):
    categories = ["", *(f"{i:05}" for i in range(10_050)), None]
    encoder = OneHot().fit(
        create_small_df(spark, zip(categories), "import_source STRING")
    )
    orders_df = create_small_df(
        spark, zip(["", "10049", None, "new"]), "import_source STRING"
    )
    vectors = [
        row.import_source_flags for row in encoder.transform(orders_df).collect()
    ]
    assert encoder.categories == categories
    assert [vector.indices.tolist() for vector in vectors] == [
        [0],
        [10_050],
        [10_051],
        [],
    ]


def test_added_extractors_are_fitted_scaled_and_saved_with_feature_set(
    three_orders, folder
):
    feature_set = FeatureSet().plus(
        KeywordFeatures(["gluten.free"]), ModalItem(top=1), ShareOfLargest()
    )
    (fitted,) = Pipeline(stages=[feature_set]).fit(three_orders).stages
    # Every term occurs in all three orders, so the vocabulary is empty.
    assert len(fitted.names) == 8 + 6 + 0 + 6 + 1 + 2 + 4
    assert fitted.names[-4:] == [
        "has_gluten.free",
        "n_gluten.free",
        "modal_item_Chicken Wings",
        "share_of_largest",
    ]
    vectors = collect_column_by_key(
        fitted.transform(three_orders), "order_id", "features"
    )
    assert {order_id: vector[-1] for order_id, vector in vectors.items()} == {
        "a": -1,
        "b": 1,
        "c": 0,
    }
    assert all(vector[:14] == [0] * 14 for vector in vectors.values())
    PipelineModel([fitted]).save((folder / "saved").path)
    single_order_df = PipelineModel.load((folder / "saved").path).transform(
        three_orders.filter(col("order_id") == "b")
    )
    assert collect_column_by_key(single_order_df, "order_id", "features") == {
        "b": vectors["b"]
    }
