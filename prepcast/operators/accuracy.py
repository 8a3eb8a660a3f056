"""Prediction accuracy metrics. Inputs have ``order_id`` and the ``actual`` and ``predicted`` times in seconds."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    floor,
    hour,
    inline,
    lit,
    row_number,
    size,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from prepcast.config import TARGET_MAE_SECONDS
from prepcast.functions.statistics import is_non_constant
from prepcast.functions.values import (
    finite_or_null,
    alias_columns,
    percent,
    build_struct,
    reused,
)
from prepcast.operators.predictions import quotes
from prepcast.operators.quantiles import Distribution
from prepcast.sources.schemas import LABEL_COL, PLACED_AT_LOCAL_COL, PREDICTION_COL
from prepcast.sources.scratch import materialize

METRICS = (
    "mae",
    "rmse",
    "r2",
    "median_ae",
    "mape",
    "percentile_95_ae",
    "within_2_min_pct",
    "within_5_min_pct",
    "over_prediction_pct",
    "under_prediction_pct",
)

# Maximum absolute error in seconds (inclusive) for each tolerance metric.
TOLERANCES = {"within_2_min_pct": 120, "within_5_min_pct": 300}

WORST_PER_KITCHEN = 5

_ERROR_QUANTILES = {"median_ae": 0.5, "percentile_95_ae": 0.95}


@reused
def residual() -> Column:
    """Return actual minus predicted, which is positive when an order took longer than predicted."""
    return col("actual") - col("predicted")


@reused
def error() -> Column:
    return F.abs(residual())


def _percent_where(condition: Column) -> Column:
    return percent(count_if(condition), count("*"))


@reused
def mean_metrics(*names: str) -> tuple[Column, ...]:
    """Return aggregates for the named metrics that need no sorting, or all of them if none is named."""
    mse = avg(residual() * residual())
    r2 = when(
        is_non_constant("actual"), 1 - try_divide(mse, var_pop("actual"))
    ).otherwise((F.max(error()) == 0).cast("double"))
    metrics = {
        "mae": avg(error()),
        "rmse": sqrt(mse),
        "r2": when(count("*") > 1, r2),
        # Orders with an actual of zero are excluded because their relative error is undefined.
        "mape": avg(percent(error(), F.abs("actual"))),
        **{
            name: _percent_where(error() <= seconds)
            for name, seconds in TOLERANCES.items()
        },
        "over_prediction_pct": _percent_where(residual() < 0),
        "under_prediction_pct": _percent_where(residual() > 0),
    }
    return tuple(finite_or_null(metrics[name]).alias(name) for name in names or metrics)


def compute_metrics(
    df: DataFrame,
    keys: Sequence[str],
    extra_aggs: Mapping[str, Column] | None = None,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Compute ``n_orders`` and all ``METRICS`` per group, excluding rows with a null key or prediction.

    ``extra_aggs`` are additional aggregates; list any other columns they need in ``carry``.
    """
    extra_aggs = extra_aggs or {}
    errors = Distribution.listed(
        df, keys, error(), carry=["actual", "predicted", *carry]
    )
    means = errors.rows.groupBy(*keys).agg(
        count("*").alias("n_orders"), *mean_metrics(), *alias_columns(extra_aggs)
    )
    return means.join(errors.quantiles(_ERROR_QUANTILES), list(keys)).select(
        *keys, "n_orders", *METRICS, *extra_aggs
    )


def compute_metrics_with_bias(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute all metrics, plus the mean absolute error of over-predictions and of under-predictions."""
    bias_aggs = {
        "mean_over_seconds": finite_or_null(avg(when(residual() < 0, error()))),
        "mean_under_seconds": finite_or_null(avg(when(residual() > 0, error()))),
    }
    return compute_metrics(df, keys, bias_aggs)


def compute_metrics_by_dimension(
    df: DataFrame, keys: Sequence[str], dimensions: Mapping[str, str]
) -> DataFrame:
    """Compute metrics per ``keys`` group, both overall (``all``) and by each dimension, in a single pass.

    ``n_zero_labels`` counts the orders excluded from ``mape``.
    """
    dimension_cols = {"all": lit("all")} | {
        name: col(column).cast("string") for name, column in dimensions.items()
    }
    groups = array(
        *(
            build_struct(dimension=lit(dimension), group_name=column)
            for dimension, column in dimension_cols.items()
        )
    )
    exploded = df.select(*keys, "order_id", "actual", "predicted", inline(groups))
    extra_aggs = {"n_zero_labels": count_if(col("actual") == 0)}
    return compute_metrics(exploded, [*keys, "dimension", "group_name"], extra_aggs)


def with_actuals(orders: DataFrame) -> DataFrame:
    """Add ``actual`` to clean orders, along with the breakdown dimensions ``hour`` (local) and ``num_items``."""
    return orders.withColumns(
        {
            "actual": col(LABEL_COL),
            "hour": hour(PLACED_AT_LOCAL_COL),
            "num_items": size("items"),
        }
    )


def join_predictions_to_actuals(
    prediction_log: DataFrame, orders: DataFrame
) -> DataFrame:
    """Join quoted predictions to the actuals of the given clean orders."""
    actuals = with_actuals(orders).select(
        "order_id", "kitchen_id", "hour", "num_items", "actual"
    )
    return (
        quotes(prediction_log)
        .withColumnRenamed(PREDICTION_COL, "predicted")
        .join(actuals, "order_id")
    )


def bin_residuals(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count orders in one-minute bins of prediction and residual, for a scatter plot that scales to any data size."""
    bin_cols = {
        "predicted_minute": floor(col("predicted") / 60),
        "residual_minute": floor(residual() / 60),
    }
    aggs = {"n_orders": count("*"), "mean_actual_seconds": avg("actual")}
    return df.groupBy(*keys, *alias_columns(bin_cols)).agg(*alias_columns(aggs))


def get_largest_errors(
    df: DataFrame, keys: Sequence[str], top_n: int = WORST_PER_KITCHEN
) -> DataFrame:
    """Return each group's ``top_n`` rows by absolute error, with ``position`` and ``residual``.

    Each task shuffles only its local top rows.
    """
    position = row_number().over(
        Window.partitionBy(*keys).orderBy(error().desc(), "order_id")
    )
    return (
        df.withColumn("position", position)
        .filter(col("position") <= top_n)
        .withColumn("residual", residual())
    )


def compare_versions(matched: DataFrame) -> DataFrame:
    """Compare model versions pairwise on the orders both quoted, returning metrics and win and tie rates.

    An order has at most one quote per version, however often it was logged, so the self-join fan-out is small.
    """
    predictions = materialize(
        matched.select("order_id", "model_version", "actual", "predicted")
    )
    rival_errors = predictions.select(
        "order_id",
        col("model_version").alias("rival_version"),
        error().alias("rival_error"),
    )
    pairs = predictions.join(rival_errors, "order_id").filter(
        col("model_version") != col("rival_version")
    )
    outcome_aggs = {
        "win_pct": _percent_where(error() < col("rival_error")),
        "tie_pct": _percent_where(error() == col("rival_error")),
    }
    return compute_metrics(
        pairs, ["model_version", "rival_version"], outcome_aggs, carry=["rival_error"]
    )


def daily_alerts(
    matched: DataFrame, saved_models: DataFrame, target_mae: float = TARGET_MAE_SECONDS
) -> DataFrame:
    """Compare MAE per version and UTC day with the saved validation MAE, and alert if it reaches ``target_mae``."""
    daily_metrics = matched.groupBy(
        "model_version", col("predicted_at").cast("date").alias("utc_date")
    ).agg(count("*").alias("n_orders"), *mean_metrics("mae"))
    mae = col("mae")
    saved_mae = finite_or_null("val_metrics.mae")
    return daily_metrics.join(saved_models, "model_version", "left").select(
        "model_version",
        "utc_date",
        "model_type",
        "n_orders",
        mae,
        saved_mae.alias("saved_mae"),
        finite_or_null(when(saved_mae > 0, mae / saved_mae)).alias("mae_ratio"),
        # MAE is null only on overflow, so treat null as an alert.
        coalesce(mae >= target_mae, lit(True)).alias("is_alert"),
    )
