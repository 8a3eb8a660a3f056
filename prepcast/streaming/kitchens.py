"""Streaming per-kitchen metrics: order volume, queue length and mean preparation time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    inline,
    isnull,
    lit,
    try_divide,
    window,
)

from prepcast.sources.folders import Folder
from prepcast.sources.keyed_table import KeyedTable
from prepcast.sources.schemas import COMPLETED_AT_COL, LABEL_COL, PLACED_AT_COL
from prepcast.streaming.feed import first_message_agg, parse_valid_messages
from prepcast.streaming.outcomes import (
    get_first_outcomes,
    record_training_updates,
    bucket_history_by_order,
)
from prepcast.streaming.running import StreamingJob, start_update_query
from prepcast.streaming.totals import new_totals

VOLUME_WINDOW = "1 hour"
VOLUME_SLIDE = "15 minutes"


def volume_table(output: Folder) -> KeyedTable:
    schema = "kitchen_id STRING, window_start TIMESTAMP_NTZ, window_end TIMESTAMP_NTZ, n_orders BIGINT"
    return KeyedTable(
        output / "volume", ["kitchen_id", "window_start", "window_end"], schema
    )


def queue_table(output: Folder) -> KeyedTable:
    schema = "kitchen_id STRING, n_orders BIGINT, n_open BIGINT, oldest_open_at TIMESTAMP_NTZ"
    return KeyedTable(output / "queues", ["kitchen_id"], schema, exists="n_orders > 0")


def mean_table(output: Folder) -> KeyedTable:
    schema = "kitchen_id STRING, n_history BIGINT, n_live BIGINT, mean_seconds DOUBLE, total_seconds DOUBLE"
    return KeyedTable(
        output / "means", ["kitchen_id"], schema, exists="n_history + n_live > 0"
    )


def track_volume(
    feed: DataFrame, output: Folder, every: str | None = None
) -> StreamingJob[DataFrame]:
    """Count distinct orders per kitchen in sliding windows over placement time.

    Each order's windows are collected with partial aggregation, so an order with many messages shuffles one row
    per task and has one state row. Counts are then incremented only for that order's new windows.
    """
    order_windows = (
        parse_valid_messages(feed)
        .select(
            "kitchen_id", "order_id", window(PLACED_AT_COL, VOLUME_WINDOW, VOLUME_SLIDE)
        )
        .groupBy("kitchen_id", "order_id")
        .agg(collect_set("window").alias("windows"))
    )
    schema = "kitchen_id STRING, order_id STRING, windows ARRAY<STRUCT<start: TIMESTAMP_NTZ, end: TIMESTAMP_NTZ>>"
    counted_orders = KeyedTable(output / "orders", ["kitchen_id", "order_id"], schema)
    table = volume_table(output)

    def process_batch(batch_df: DataFrame, version: int) -> None:
        deltas = counted_orders.upsert_and_diff(batch_df, version).select(
            "kitchen_id",
            inline("windows").alias("window_start", "window_end"),
            col("sign").alias("n_orders"),
        )
        with new_totals(table, deltas, version) as totals:
            table.upsert(totals, version)

    return StreamingJob(
        [start_update_query(order_windows, process_batch, output, every)], table.read
    )


def track_queues(
    feed: DataFrame, output: Folder, every: str | None = None
) -> StreamingJob[DataFrame]:
    """Track each kitchen's total and open order counts, and the placement time of its oldest open order.

    Any message with a completion time or a label closes an order permanently. Open orders are stored in
    a separate table so queue metrics can be computed without scanning completed orders.
    """
    order_states = (
        parse_valid_messages(feed)
        .groupBy("order_id")
        .agg(
            first_message_agg(["kitchen_id", PLACED_AT_COL]).alias("first"),
            F.every(isnull(COMPLETED_AT_COL) & isnull(LABEL_COL)).alias("is_open"),
        )
        .select("order_id", "first.*", "is_open")
    )
    schema = f"order_id STRING, kitchen_id STRING, {PLACED_AT_COL} TIMESTAMP_NTZ, is_open BOOLEAN"
    all_orders = KeyedTable(output / "orders", ["order_id"], schema)
    open_orders = KeyedTable(
        output / "open-orders", ["order_id"], schema, exists="is_open"
    )
    queues = queue_table(output)

    def process_batch(batch_df: DataFrame, version: int) -> None:
        changes = all_orders.upsert_and_diff(batch_df, version)
        open_orders.upsert(changes.filter(col("sign") > 0), version)
        open_order_stats = (
            open_orders.read()
            .groupBy("kitchen_id")
            .agg(
                count("*").alias("n_open"), F.min(PLACED_AT_COL).alias("oldest_open_at")
            )
        )
        with new_totals(
            queues, changes.select("kitchen_id", col("sign").alias("n_orders")), version
        ) as totals:
            queues.upsert(
                totals.join(open_order_stats, "kitchen_id", "left").fillna(
                    {"n_open": 0}
                ),
                version,
            )

    return StreamingJob(
        [start_update_query(order_states, process_batch, output, every)], queues.read
    )


def track_kitchen_means(
    feed: DataFrame, history: DataFrame, output: Folder, every: str | None = None
) -> StreamingJob[DataFrame]:
    """Seed each kitchen's mean preparation time from the clean ``history`` and update it as live orders complete."""
    history, means = bucket_history_by_order(
        history, "kitchen_id", LABEL_COL
    ), mean_table(output)

    def apply_deltas(deltas: DataFrame, version: int) -> None:
        mean = try_divide("total_seconds", col("n_history") + col("n_live"))
        with new_totals(
            means,
            deltas.toDF("kitchen_id", "n_history", "n_live", "total_seconds"),
            version,
        ) as totals:
            means.upsert(totals.withColumn("mean_seconds", mean), version)

    def process_batch(outcomes: DataFrame, version: int) -> None:
        changes = record_training_updates(outcomes, version, history, output)
        sign = col("sign")
        apply_deltas(
            changes.select("kitchen_id", lit(0), sign, sign * col(LABEL_COL)), version
        )

    if not means.is_started():
        apply_deltas(history.select("kitchen_id", lit(1), lit(0), LABEL_COL), version=0)
    query = start_update_query(get_first_outcomes(feed), process_batch, output, every)
    return StreamingJob([query], lambda: means.read().drop("total_seconds"))
