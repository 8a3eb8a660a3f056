"""Queries that measure kitchen workload at the time each order was placed."""

from pyspark.sql import DataFrame, SparkSession

from prepcast.operators import history
from prepcast.plans.inputs import load_clean_history


def kitchen_rolling_prep(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each order, compute the mean prep time of orders its kitchen completed in the preceding 24 hours."""
    return history.compute_past_day_mean(load_clean_history(spark, data_dir))


def orders_in_past_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each order, count the other orders its kitchen received in the preceding hour."""
    return history.count_past_hour(load_clean_history(spark, data_dir))


def kitchen_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each order, count the other orders in progress at its kitchen when it was placed."""
    return history.count_in_progress(load_clean_history(spark, data_dir))


def prep_by_kitchen_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute prep time relative to the kitchen's mean, grouped by queue length."""
    return history.slowdown_by_load(load_clean_history(spark, data_dir))
