"""Hourly accuracy metrics computed from the streaming prediction log."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, lit, sqrt

from prepcast.functions.times import start_of_hour
from prepcast.functions.values import finite_or_null, flag, alias_columns, percent
from prepcast.operators.accuracy import TOLERANCES, error
from prepcast.sources.buckets import prune_buckets
from prepcast.sources.folders import Folder
from prepcast.sources.keyed_table import KeyedTable
from prepcast.sources.schemas import LABEL_COL, PREDICTION_COL
from prepcast.sources.scratch import temporary_table
from prepcast.streaming.outcomes import bucket_history_by_order
from prepcast.streaming.running import StreamingJob, start_update_query
from prepcast.streaming.totals import new_totals

_GROUP_KEYS = ("model_version", "hour_start")
_METRICS = ("mae", "rmse", *TOLERANCES)
_HIT_COUNT_COLS = {name: f"n_within_{seconds}" for name, seconds in TOLERANCES.items()}


def hourly_accuracy_table(output: Folder) -> KeyedTable:
    """Return the table of hourly metrics and the running totals used to update them incrementally."""
    columns = [
        "model_version STRING, hour_start TIMESTAMP_NTZ",
        *(f"{name} BIGINT" for name in ("n_predictions", *_HIT_COUNT_COLS.values())),
        *(
            f"{name} DOUBLE"
            for name in ("total_error", "total_squared_error", *_METRICS)
        ),
    ]
    return KeyedTable(output / "hourly-accuracy", _GROUP_KEYS, ", ".join(columns))


def monitor_accuracy(
    prediction_log: DataFrame,
    orders: DataFrame,
    output: Folder,
    every: str | None = None,
) -> StreamingJob[DataFrame]:
    """Track the error of all logged predictions for the given clean orders, per model version and UTC hour.

    Stateful queries cannot re-plan joins adaptively, so labels are joined to each materialized micro-batch
    instead. There Spark knows the batch size and can split skewed partitions from frequently scored orders.
    """
    labels = bucket_history_by_order(orders, col(LABEL_COL).alias("actual"))
    table = hourly_accuracy_table(output)
    delta_exprs = {
        "n_predictions": lit(1),
        "total_error": error(),
        "total_squared_error": error() * error(),
        **{
            _HIT_COUNT_COLS[name]: flag(error() <= seconds)
            for name, seconds in TOLERANCES.items()
        },
    }
    n = col("n_predictions")
    metrics = {
        "mae": finite_or_null(col("total_error") / n),
        "rmse": finite_or_null(sqrt(col("total_squared_error") / n)),
        **{
            name: percent(col(hit_count_col), n)
            for name, hit_count_col in _HIT_COUNT_COLS.items()
        },
    }

    def process_batch(predictions: DataFrame, version: int) -> None:
        with temporary_table(output.spark, predictions) as staged:
            labelled = staged.join(
                prune_buckets(labels, staged, ["order_id"]), "order_id"
            )
            with new_totals(
                table,
                labelled.select(*_GROUP_KEYS, *alias_columns(delta_exprs)),
                version,
            ) as totals:
                table.upsert(totals.withColumns(metrics), version)

    valid_predictions = prediction_log.withColumn(
        "predicted", finite_or_null(PREDICTION_COL)
    ).filter(isnotnull("predicted"))
    deduplicated = valid_predictions.dropDuplicates(["log_seq"]).withColumn(
        "hour_start", start_of_hour("predicted_at")
    )
    query = start_update_query(
        deduplicated.select(*_GROUP_KEYS, "order_id", "predicted"),
        process_batch,
        output,
        every,
    )
    return StreamingJob(
        [query], lambda: table.read().select(*_GROUP_KEYS, n, *_METRICS)
    )
