"""Deduplication, clipping and summary statistics for predictions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, count, count_if, lit, stddev_pop, when

from prepcast.config import MAX_PREP_SECONDS, MIN_PREP_SECONDS
from prepcast.functions.values import finite_or_null, alias_columns
from prepcast.operators.ordering import first_per_key
from prepcast.operators.quantiles import Distribution
from prepcast.sources.schemas import PREDICTION_COL


def clip_prediction(seconds: Column | str) -> Column:
    """Clip a prediction to the valid range. Non-finite values become null rather than being clipped to a bound."""
    value = finite_or_null(seconds)
    lower_clipped = when(value < MIN_PREP_SECONDS, MIN_PREP_SECONDS)
    return lower_clipped.when(value > MAX_PREP_SECONDS, MAX_PREP_SECONDS).otherwise(
        value
    )


def is_out_of_range(seconds: Column | str) -> Column:
    return coalesce(
        ~finite_or_null(seconds).between(MIN_PREP_SECONDS, MAX_PREP_SECONDS), lit(False)
    )


def quotes(log_df: DataFrame) -> DataFrame:
    """Return the predictions quoted to customers: the first finite prediction per order and model version."""
    return first_per_key(
        log_df.filter(finite_or_null(PREDICTION_COL).isNotNull()),
        ["order_id", "model_version"],
        ["log_seq"],
    )


def clip_prediction_log(log_df: DataFrame) -> DataFrame:
    """Deduplicate the prediction log by ``log_seq`` and return the raw and clipped values."""
    return log_df.dropDuplicates(["log_seq"]).select(
        "log_seq",
        "order_id",
        "model_version",
        finite_or_null(PREDICTION_COL).alias("raw_seconds"),
        clip_prediction(PREDICTION_COL).alias("clipped_seconds"),
        is_out_of_range(PREDICTION_COL).alias("was_clipped"),
    )


def summarise_predictions(
    df: DataFrame, keys: Sequence[str], raw_col: str, clip: bool = True
) -> DataFrame:
    """Compute the count, mean, exact median, population stddev and range of ``raw_col`` per group, clipped by default."""
    flagged_df = df.withColumn("was_clipped", is_out_of_range(raw_col) & lit(clip))
    distribution = Distribution.listed(
        flagged_df,
        keys,
        clip_prediction(raw_col) if clip else finite_or_null(raw_col),
        carry=["was_clipped"],
    )
    base_aggs = {
        "n_orders": count("*"),
        "n_clipped": count_if("was_clipped"),
        "mean_seconds": avg("value"),
    }
    spread_aggs = {
        "std_seconds": stddev_pop("value"),
        "min_seconds": F.min("value"),
        "max_seconds": F.max("value"),
    }
    return (
        distribution.rows.groupBy(*keys)
        .agg(*alias_columns(base_aggs | spread_aggs))
        .join(distribution.quantiles({"median_seconds": 0.5}), list(keys))
        .select(*keys, *base_aggs, "median_seconds", *spread_aggs)
    )
