"""Maintain the current state and prediction for each live order."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, isnotnull, isnull

from prepcast.models.registry import load_model
from prepcast.sources.folders import Folder
from prepcast.sources.keyed_table import KeyedTable
from prepcast.sources.schemas import (
    COMPLETED_AT_COL,
    LABEL_COL,
    ORDER_FEED_SCHEMA,
    PARSED_SCHEMA,
    PLACEMENT_FIELDS,
    PREDICTION_COL,
)
from prepcast.sources.scratch import temporary_table
from prepcast.streaming.feed import first_message_agg, aggregate_orders_with_rejects
from prepcast.streaming.running import StreamingJob, start_update_query


def order_table(output: Folder) -> KeyedTable:
    return KeyedTable(
        output / "orders", ["order_id"], f"{PARSED_SCHEMA}, n_messages BIGINT"
    )


def prediction_table(output: Folder) -> KeyedTable:
    schema = f"order_id STRING, message_seq BIGINT, kitchen_id STRING, {PREDICTION_COL} DOUBLE"
    return KeyedTable(output / "predictions", ["order_id"], schema)


def rejected_table(output: Folder) -> KeyedTable:
    return KeyedTable(
        output / "rejected", ["message_seq"], f"{ORDER_FEED_SCHEMA}, reason STRING"
    )


def _upsert_orders_and_rejects(
    stream: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    table: KeyedTable,
    output: Folder,
    every: str | None,
) -> StreamingJob[DataFrame]:
    """Transform and upsert orders from each ``aggregate_orders_with_rejects`` micro-batch, and quarantine invalid messages."""

    def process_batch(batch_df: DataFrame, version: int) -> None:
        with temporary_table(output.spark, batch_df) as staged:
            orders = staged.filter(isnull("rejected"))
            rejects = staged.filter(isnotnull("rejected"))
            table.upsert(transform(orders), version)
            rejected_table(output).upsert(rejects.select("rejected.*"), version)

    return StreamingJob(
        [start_update_query(stream, process_batch, output, every)], table.read
    )


def keep_orders_current(
    feed: DataFrame, output: Folder, every: str | None = None
) -> StreamingJob[DataFrame]:
    """Upsert each order with placement fields from its first message and completion fields from its first labelled one."""

    def flatten(orders: DataFrame) -> DataFrame:
        return orders.select("order_id", "placed.*", "finished.*", "n_messages")

    stream = aggregate_orders_with_rejects(
        feed,
        first_message_agg(PLACEMENT_FIELDS).alias("placed"),
        first_message_agg(
            [COMPLETED_AT_COL, LABEL_COL], among=isnotnull(LABEL_COL)
        ).alias("finished"),
        count("*").alias("n_messages"),
        count_once=True,
    )
    return _upsert_orders_and_rejects(
        stream, flatten, order_table(output), output, every
    )


def score_live_orders(
    feed: DataFrame, model_dir: Folder, output: Folder, every: str | None = None
) -> StreamingJob[DataFrame]:
    """Score each order from its first message, exactly as batch scoring would.

    If a message with a lower ``message_seq`` arrives late, its prediction replaces the stored one.
    """
    model = load_model(model_dir)

    def score(orders: DataFrame) -> DataFrame:
        return model.quote(orders.select("order_id", "first.*"))

    stream = aggregate_orders_with_rejects(
        feed, first_message_agg(["message_seq", *PLACEMENT_FIELDS]).alias("first")
    )
    return _upsert_orders_and_rejects(
        stream, score, prediction_table(output), output, every
    )
