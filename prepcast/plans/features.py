"""Queries for individual feature groups and the full feature set. Features are fitted on the train split only."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from prepcast.config import KEYWORDS
from prepcast.features.basket import BasketComplexity, KeywordFeatures
from prepcast.features.categories import KitchenTargetEncoder, ModalItem, OneHot
from prepcast.features.drift import find_unseen_values, measure_drift
from prepcast.features.feature_set import FeatureSet
from prepcast.features.subtotal import OrderValue
from prepcast.features.temporal import time_features
from prepcast.features.text import ItemTfidf
from prepcast.functions.values import alias_columns
from prepcast.operators.splits import only
from prepcast.plans.inputs import new_orders, load_parsed_history, load_split_history
from prepcast.sources.schemas import INGEST_SEQ_COL, LABEL_COL, PLACED_AT_LOCAL_COL
from prepcast.sources.scratch import new_scratch_dir


def temporal_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hour, weekday and meal-time flags for each history row, in the kitchen's local time."""
    return load_parsed_history(spark, data_dir).select(
        INGEST_SEQ_COL, *alias_columns(time_features(PLACED_AT_LOCAL_COL))
    )


def complexity_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return basket size and item diversity features for each history row."""
    return load_parsed_history(spark, data_dir).select(
        INGEST_SEQ_COL, *alias_columns(BasketComplexity().columns())
    )


def keyword_features(
    spark: SparkSession, data_dir: str, keywords: Sequence[str] = KEYWORDS
) -> DataFrame:
    """Return a presence flag and matching item count per keyword for each history row."""
    return load_parsed_history(spark, data_dir).select(
        INGEST_SEQ_COL, *alias_columns(KeywordFeatures(keywords).columns())
    )


def tfidf_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent unigrams and bigrams in item names, with their inverse document frequencies."""
    return (
        ItemTfidf()
        .fit(only(load_split_history(spark, data_dir, "items"), "train"))
        .vocabulary_table(spark)
    )


def tfidf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the TF-IDF weight of each vocabulary term in each clean order that contains it."""
    orders_df = load_split_history(spark, data_dir, "items")
    return ItemTfidf().fit(only(orders_df, "train")).weights(orders_df)


def subtotal_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the subtotal features for each clean order."""
    orders_df = load_split_history(spark, data_dir, "items", "subtotal")
    return orders_df.select(
        "order_id", *alias_columns(OrderValue().fit(only(orders_df, "train")).columns())
    )


def kitchen_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target-encode each clean order's kitchen using its mean preparation time."""
    orders_df = load_split_history(spark, data_dir, "kitchen_id", LABEL_COL)
    encoded_df = (
        KitchenTargetEncoder().fit(only(orders_df, "train")).transform(orders_df)
    )
    return encoded_df.select(
        "order_id", "split", "kitchen_id", "kitchen_id_encoded", "is_unseen"
    )


def source_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode each clean order's import source and include the name of the active feature."""
    orders_df = load_split_history(spark, data_dir, "import_source")
    encoder = OneHot().fit(only(orders_df, "train"))
    encoded_cols = {"flags": encoder.flags(), "feature": encoder.flagged_name()}
    return orders_df.select("order_id", "import_source", *alias_columns(encoded_cols))


def modal_item_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each clean order's most frequent item and its one-hot encoding over the most ordered items."""
    orders_df = load_split_history(spark, data_dir, "items")
    encoder = ModalItem().fit(only(orders_df, "train"))
    return encoder.prepare(orders_df).select(
        "order_id", "modal_item", "modal_count", encoder.flags().alias("flags")
    )


def feature_scaler(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the feature set, then return each feature's position, mean and scale."""
    feature_set = FeatureSet().fit(only(load_split_history(spark, data_dir), "train"))
    feature_set.save_to(new_scratch_dir(spark, "features"))
    return feature_set.describe(spark)


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the standardised feature vector for each clean order."""
    passthrough_cols = ["order_id", "split"]
    feature_set, features_df = FeatureSet().fit_and_store(
        load_split_history(spark, data_dir), col("split") == "train", passthrough_cols
    )
    return features_df.select(
        *passthrough_cols, feature_set.scaler.standardised().alias("features")
    )


def unseen_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find kitchens, sources and items in new orders that were not seen in training, signalling a need to retrain."""
    train_df = only(
        load_split_history(spark, data_dir, "kitchen_id", "import_source", "items"),
        "train",
    )
    return find_unseen_values(train_df, new_orders(spark, data_dir))


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the shift in each feature's mean between the training data and the new orders."""
    feature_set = FeatureSet().fit(only(load_split_history(spark, data_dir), "train"))
    return measure_drift(feature_set, new_orders(spark, data_dir))
