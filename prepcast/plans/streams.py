"""Queries that run a streaming job over all available input and return its stored output.

Passing the ``output`` folder of an earlier run resumes that job, which then reads only new files.
"""

from pyspark.sql import DataFrame, SparkSession

from prepcast.models.examples import FeaturisedSplits
from prepcast.models.linear import Ridge
from prepcast.models.registry import ModelRegistry, load_model
from prepcast.operators.splits import only
from prepcast.plans.inputs import (
    load_clean_history,
    fit_model_on_history,
    new_orders,
    load_split_history,
)
from prepcast.sources.folders import Folder
from prepcast.sources.schemas import (
    ORDER_FEED_SCHEMA,
    PREDICTION_COL,
    PREDICTION_LOG_SCHEMA,
)
from prepcast.sources.scratch import new_scratch_dir
from prepcast.sources.tables import read_table_stream
from prepcast.streaming.accuracy import monitor_accuracy
from prepcast.streaming.kitchens import track_kitchen_means, track_queues, track_volume
from prepcast.streaming.learning import start_online_training, initialize_online_model
from prepcast.streaming.orders import keep_orders_current, score_live_orders


def _read_order_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table_stream(spark, data_dir, "order_feed", ORDER_FEED_SCHEMA)


def _resolve_output_folder(spark: SparkSession, output: str | None) -> Folder:
    return Folder(spark, output) if output else new_scratch_dir(spark, "stream")


def stream_order_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the order feed into one row per order, adding completion details once available."""
    return keep_orders_current(
        _read_order_feed(spark, data_dir), _resolve_output_folder(spark, output)
    ).wait()


def stream_score_orders(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    models: str | None = None,
) -> DataFrame:
    """Score live orders with the model saved at ``models``, defaulting to a ridge model fitted on the history.

    The job saves a copy of the model alongside its output and reuses that copy whenever it is resumed.
    """
    output_folder = _resolve_output_folder(spark, output)
    job_registry = ModelRegistry(output_folder / "model")
    if not job_registry.latest():
        job_registry.save(
            load_model(Folder(spark, models))
            if models
            else fit_model_on_history(spark, data_dir, Ridge())
        )
    return score_live_orders(
        _read_order_feed(spark, data_dir), job_registry.folder, output_folder
    ).wait()


def stream_accuracy_monitor(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute hourly accuracy metrics per model version from the prediction log stream."""
    predictions_df = read_table_stream(
        spark, data_dir, "prediction_log", PREDICTION_LOG_SCHEMA
    )
    return monitor_accuracy(
        predictions_df,
        load_clean_history(spark, data_dir),
        _resolve_output_folder(spark, output),
    ).wait()


def stream_kitchen_volume(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count live orders per kitchen in one-hour windows that slide every 15 minutes."""
    return track_volume(
        _read_order_feed(spark, data_dir), _resolve_output_folder(spark, output)
    ).wait()


def stream_open_orders(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Track each kitchen's queue of open orders."""
    return track_queues(
        _read_order_feed(spark, data_dir), _resolve_output_folder(spark, output)
    ).wait()


def stream_kitchen_means(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Track each kitchen's mean preparation time across historical and completed live orders."""
    return track_kitchen_means(
        _read_order_feed(spark, data_dir),
        load_clean_history(spark, data_dir),
        _resolve_output_folder(spark, output),
    ).wait()


def stream_model_update(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally train a ridge model on completed live orders, then score the new orders."""
    history_df = load_split_history(spark, data_dir)
    models_folder = _resolve_output_folder(spark, output)
    if not ModelRegistry(models_folder).latest():
        initialize_online_model(
            FeaturisedSplits.of(only(history_df, "train")), models_folder
        )
    model = start_online_training(
        _read_order_feed(spark, data_dir), history_df, models_folder
    ).wait()
    return model.quote(new_orders(spark, data_dir)).select("order_id", PREDICTION_COL)
