"""Queries that evaluate the logged predictions of earlier models against actual preparation times."""

import logging

from pyspark.sql import DataFrame, SparkSession

from prepcast.operators import accuracy, predictions
from prepcast.plans.inputs import load_matched_predictions, prediction_log
from prepcast.sources.schemas import PREDICTION_COL
from prepcast.sources.scratch import materialize
from prepcast.sources.tables import read_table

log = logging.getLogger(__name__)


def metrics_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ten accuracy metrics and the mean over- and under-prediction error per model version."""
    return accuracy.compute_metrics_with_bias(
        load_matched_predictions(spark, data_dir), ["model_version"]
    )


def metrics_by_kitchen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy metrics per model version and kitchen."""
    return accuracy.compute_metrics(
        load_matched_predictions(spark, data_dir), ["model_version", "kitchen_id"]
    )


def metrics_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy metrics per model version and local hour."""
    return accuracy.compute_metrics(
        load_matched_predictions(spark, data_dir), ["model_version", "hour"]
    )


def metrics_by_order_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy metrics per model version and item count."""
    return accuracy.compute_metrics(
        load_matched_predictions(spark, data_dir), ["model_version", "num_items"]
    )


def residual_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return residual plot data per model version, as counts in one-minute bins."""
    return accuracy.bin_residuals(
        load_matched_predictions(spark, data_dir), ["model_version"]
    )


def worst_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predictions with the largest absolute errors per model version and kitchen, for error analysis."""
    keys = ["model_version", "kitchen_id"]
    largest_errors_df = accuracy.get_largest_errors(
        load_matched_predictions(spark, data_dir), keys
    )
    return largest_errors_df.select(
        *keys, "position", "order_id", "num_items", "actual", "predicted", "residual"
    )


def ab_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each pair of model versions on the orders that both scored."""
    return accuracy.compare_versions(load_matched_predictions(spark, data_dir))


def daily_accuracy_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model version's daily MAE with its saved validation MAE, and flag days that miss the MAE target."""
    return accuracy.daily_alerts(
        load_matched_predictions(spark, data_dir),
        read_table(spark, data_dir, "saved_models"),
    )


def clip_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clip the logged predictions to the valid range and flag those that changed."""
    clipped_df = materialize(
        predictions.clip_prediction_log(prediction_log(spark, data_dir))
    )
    log.info("clipped %d predictions", clipped_df.filter("was_clipped").count())
    return clipped_df


def prediction_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the quoted predictions per model version: count, mean, median, stddev and range after clipping."""
    quotes_df = predictions.quotes(prediction_log(spark, data_dir))
    return predictions.summarise_predictions(
        quotes_df, ["model_version"], PREDICTION_COL
    )
