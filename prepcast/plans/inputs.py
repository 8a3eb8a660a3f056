"""Shared input loaders for the named queries."""

from pyspark.sql import DataFrame, SparkSession

from prepcast.models.examples import FeaturisedSplits
from prepcast.models.interfaces import Learner
from prepcast.models.linear import Ridge
from prepcast.models.model import PrepTimeModel
from prepcast.models.registry import ModelRegistry
from prepcast.operators.accuracy import join_predictions_to_actuals
from prepcast.operators.cleaning import clean_orders, parse_orders, clean_new_orders
from prepcast.operators.splits import Timeline, only
from prepcast.sources.folders import Folder
from prepcast.sources.schemas import PARSED_FIELDS, PLACED_AT_COL
from prepcast.sources.scratch import new_scratch_dir
from prepcast.sources.tables import read_table, repartition_small_scan


def load_raw_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "kitchen_orders")


def load_parsed_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the order history with typed columns, including duplicate and invalid rows."""
    return parse_orders(repartition_small_scan(load_raw_history(spark, data_dir)))


def load_clean_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_orders(load_raw_history(spark, data_dir))


def load_history_timeline(spark: SparkSession, data_dir: str, *fields: str) -> Timeline:
    """Build a timeline of clean orders, reading and materialising only the order ID, timestamp and ``fields``."""
    return Timeline(
        load_clean_history(spark, data_dir).select(
            *dict.fromkeys(["order_id", PLACED_AT_COL, *fields])
        )
    )


def load_split_history(spark: SparkSession, data_dir: str, *fields: str) -> DataFrame:
    """Load clean orders with a ``split`` column and the given ``fields`` (all parsed fields by default)."""
    return load_history_timeline(spark, data_dir, *(fields or PARSED_FIELDS)).split()


def load_history_examples(spark: SparkSession, data_dir: str) -> FeaturisedSplits:
    return FeaturisedSplits.of(load_split_history(spark, data_dir))


def fit_model_on_history(
    spark: SparkSession, data_dir: str, learner: Learner
) -> PrepTimeModel:
    """Fit a model on the history's train split without computing features for the other splits."""
    return PrepTimeModel.fit(
        FeaturisedSplits.of(only(load_split_history(spark, data_dir), "train")), learner
    )


def fit_and_save_ridge(spark: SparkSession, data_dir: str) -> Folder:
    return (
        ModelRegistry(new_scratch_dir(spark, "models"))
        .save(fit_model_on_history(spark, data_dir, Ridge()))
        .folder
    )


def load_raw_new_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "new_orders")


def new_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_new_orders(load_raw_new_orders(spark, data_dir))


def load_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(read_table(spark, data_dir, "order_files"))


def prediction_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "prediction_log")


def load_matched_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return join_predictions_to_actuals(
        prediction_log(spark, data_dir), load_clean_history(spark, data_dir)
    )
