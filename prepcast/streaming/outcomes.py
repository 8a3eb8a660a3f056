"""Select completed live orders for incremental training."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import isnotnull

from prepcast.operators.cleaning import has_usable_label
from prepcast.operators.lookups import anti_join_large_table
from prepcast.sources.buckets import prune_buckets, write_bucketed
from prepcast.sources.folders import Folder
from prepcast.sources.keyed_table import KeyedTable
from prepcast.sources.schemas import (
    COMPLETED_AT_COL,
    LABEL_COL,
    PARSED_SCHEMA,
    PLACEMENT_FIELDS,
)
from prepcast.sources.scratch import new_scratch_dir
from prepcast.streaming.feed import get_first_messages, parse_valid_messages


def bucket_history_by_order(history: DataFrame, *columns: Column | str) -> DataFrame:
    """Write history columns bucketed by ``order_id`` so each micro-batch reads only the buckets it needs."""
    df = history.select("order_id", *columns)
    return write_bucketed(
        new_scratch_dir(history.sparkSession, "history"),
        df,
        ["order_id"],
        regroup=False,
    )


def get_first_outcomes(feed: DataFrame) -> DataFrame:
    """Return the first labelled message for each order, whether or not the label is usable."""
    return get_first_messages(
        parse_valid_messages(feed).filter(isnotnull(LABEL_COL)),
        [*PLACEMENT_FIELDS, COMPLETED_AT_COL, LABEL_COL],
    )


def record_training_updates(
    outcomes: DataFrame, version: int, history: DataFrame, output: Folder
) -> DataFrame:
    """Upsert a ``get_first_outcomes`` micro-batch and return the training rows to add (``sign`` 1) or retract (-1).

    A row is retracted when an earlier message for its order arrives late. Orders already in ``history`` are excluded.
    """
    changes = KeyedTable(
        output / "outcomes", ["order_id"], PARSED_SCHEMA
    ).upsert_and_diff(outcomes, version)
    return anti_join_large_table(
        changes.filter(has_usable_label()),
        prune_buckets(history, changes, ["order_id"]),
        "order_id",
    )
