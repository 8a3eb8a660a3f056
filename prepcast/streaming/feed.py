"""Parse and aggregate the live order feed, which emits each order on placement and again on completion.

Messages can be late, duplicated or out of order, so every job orders them by ``message_seq`` rather than
arrival time. No job sets a watermark, since that would drop late messages.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, first, isnotnull, isnull, min_by, struct, when

from prepcast.functions.values import with_pushdown_barrier
from prepcast.operators.cleaning import has_keys, parse_orders
from prepcast.sources.order_json import parse_order, raw_order_columns


def _with_parsed_order(feed: DataFrame) -> DataFrame:
    return feed.withColumn("order", with_pushdown_barrier(parse_order(col("payload"))))


def parse_valid_messages(feed: DataFrame) -> DataFrame:
    """Return ``message_seq`` and the parsed order for each JSON object payload with both ids. Duplicates are kept."""
    return parse_orders(
        _with_parsed_order(feed)
        .select("message_seq", *raw_order_columns(col("order")))
        .filter(has_keys())
    )


def aggregate_orders_with_rejects(
    feed: DataFrame, *aggregates: Column, count_once: bool = False
) -> DataFrame:
    """Compute ``aggregates`` over each order's valid messages and emit a row per invalid message, parsing only once.

    The ``rejected`` struct is null for orders; otherwise it holds the message and the rejection ``reason``.
    If ``count_once`` is set, messages are deduplicated by ``message_seq`` before aggregation.
    """
    reason = (
        when(isnull("payload") | ~col("payload").rlike(r"\S"), "empty")
        .when(isnull("order"), "malformed")
        .when(isnull("order.order_id"), "missing_order_id")
        .when(isnull("order.kitchen_id"), "missing_kitchen_id")
    )
    rejected = when(
        isnotnull("reason"), struct("message_seq", "received_at", "payload", "reason")
    )
    messages = parse_orders(
        _with_parsed_order(feed)
        .withColumn("reason", reason)
        .select(
            "message_seq", rejected.alias("rejected"), *raw_order_columns(col("order"))
        )
    )
    if count_once:
        messages = messages.dropDuplicates(["message_seq"])
    grouped = messages.groupBy(
        "order_id", col("rejected.message_seq").alias("rejected_seq")
    )
    return grouped.agg(*aggregates, first("rejected").alias("rejected")).drop(
        "rejected_seq"
    )


def first_message_agg(fields: Sequence[str], among: Column | None = None) -> Column:
    """Aggregate to a struct of ``fields`` from the row with the lowest ``message_seq``, optionally filtered by ``among``.

    Partial aggregation means that even an order with many messages shuffles only one row per task.
    """
    message_seq = (
        col("message_seq") if among is None else when(among, col("message_seq"))
    )
    return min_by(struct(*fields), message_seq)


def get_first_messages(messages: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return ``fields`` from the earliest message seen so far for each order."""
    return (
        messages.groupBy("order_id")
        .agg(first_message_agg(fields).alias("first"))
        .select("order_id", "first.*")
    )
