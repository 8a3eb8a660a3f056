"""Exploratory queries on the cleaned orders and the factors that affect preparation time."""

from pyspark.sql import DataFrame, SparkSession

from prepcast.jobs.explore import FINDINGS_SCHEMA, explore_orders
from prepcast.operators import audits, distributions, relations, sketches, summaries
from prepcast.plans.inputs import (
    load_clean_history,
    load_parsed_history,
    load_raw_history,
)
from prepcast.sources.schemas import LABEL_COL
from prepcast.sources.scratch import new_scratch_dir
from prepcast.sources.tables import create_small_df


def exploration_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the key findings in one row: dataset size, preparation times, peak hours, kitchen extremes and correlations."""
    exploration = explore_orders(
        load_raw_history(spark, data_dir), new_scratch_dir(spark, "exploration")
    )
    return create_small_df(spark, [exploration.findings], FINDINGS_SCHEMA)


def describe_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for preparation time, subtotal, item count and distinct item count."""
    return distributions.describe(load_clean_history(spark, data_dir))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing and distinct values in each column after cleaning."""
    return audits.profile_columns(load_clean_history(spark, data_dir))


def prep_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of preparation time, in minutes and on a log scale."""
    return distributions.compute_histograms(
        load_clean_history(spark, data_dir), LABEL_COL, linear_unit=60
    )


def subtotal_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of subtotal, in dollars and on a log scale that excludes values <= -1."""
    return distributions.compute_histograms(
        load_clean_history(spark, data_dir), "subtotal"
    )


def subtotal_prep_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return binned counts for a scatter plot of preparation time against subtotal."""
    return distributions.bin_by_subtotal_and_prep_time(
        load_clean_history(spark, data_dir)
    )


def prep_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute volume and mean preparation time by local hour."""
    return summaries.summarise_by_hour(load_clean_history(spark, data_dir))


def prep_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute volume and mean preparation time by local day of the week."""
    return summaries.summarise_by_weekday(load_clean_history(spark, data_dir))


def prep_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute volume and mean preparation time by local date."""
    return summaries.summarise_by_date(load_clean_history(spark, data_dir))


def kitchen_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute preparation time statistics per kitchen, with ranks by volume and by mean preparation time."""
    return summaries.summarise_by_kitchen(load_clean_history(spark, data_dir))


def kitchen_time_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute volume and mean preparation time per kitchen by hour and by weekend flag, with rollup totals."""
    return summaries.summarise_time_patterns(load_clean_history(spark, data_dir))


def source_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute volume and mean preparation time by import source, without normalising source names."""
    return summaries.summarise_by_source(load_clean_history(spark, data_dir))


def source_t_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether mean preparation time differs significantly between web and app orders."""
    return relations.compare_sources(load_clean_history(spark, data_dir))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute correlations between preparation time, subtotal, item count, distinct item count, hour and weekday."""
    return relations.compute_correlations(load_clean_history(spark, data_dir))


def prep_box_plots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics of preparation time, overall and by weekday, kitchen and source."""
    return distributions.box_plots(load_clean_history(spark, data_dir))


def prep_by_item_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders by item count, with box plot statistics of preparation time for the common order sizes."""
    return distributions.box_plots_by_item_count(load_clean_history(spark, data_dir))


def prep_by_subtotal_quartile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics of preparation time for each subtotal quartile."""
    return distributions.box_plots_by_subtotal(load_clean_history(spark, data_dir))


def prep_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders whose preparation time is an outlier for their kitchen."""
    return distributions.find_kitchen_outliers(load_clean_history(spark, data_dir))


def approx_prep_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and 95th percentile of preparation time per kitchen, without sorting."""
    return sketches.estimate_quantiles(load_clean_history(spark, data_dir))


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct orders, kitchens and items per day and overall, in one scan of the raw history."""
    return sketches.estimate_distinct(load_parsed_history(spark, data_dir))
