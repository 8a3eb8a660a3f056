"""Parse and deduplicate raw orders, and filter out invalid labels."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit

from prepcast.config import MAX_PREP_SECONDS, MIN_PREP_SECONDS
from prepcast.functions.items import items_from_array, items_from_text
from prepcast.functions.times import parse_time
from prepcast.functions.values import finite_or_null, reused
from prepcast.operators.ordering import first_per_key
from prepcast.sources.orders import require_columns
from prepcast.sources.schemas import (
    INGEST_SEQ_COL,
    COMPLETED_AT_COL,
    LABEL_COL,
    NUMERIC_FIELDS,
    ORDER_FIELDS,
    PLACED_AT_COL,
    RAW_ITEMS_COL,
    SCORING_FIELDS,
    TIMESTAMP_FIELDS,
)


@reused
def has_keys() -> Column:
    """Check that ``order_id`` and ``kitchen_id`` are both non-null. An empty string is a valid id."""
    return col("order_id").isNotNull() & col("kitchen_id").isNotNull()


def label_in_range() -> Column:
    return col(LABEL_COL).between(MIN_PREP_SECONDS, MAX_PREP_SECONDS)


def completed_before_placed() -> Column:
    """Check whether completion precedes placement. Return false, not null, if either timestamp is null."""
    return coalesce(col(COMPLETED_AT_COL) < col(PLACED_AT_COL), lit(False))


@reused
def has_usable_label() -> Column:
    """Check whether a parsed order's label is usable for training."""
    return label_in_range() & ~completed_before_placed()


@reused
def _parse_field(name: str, data_type: str) -> Column:
    column = col(name)
    if name in TIMESTAMP_FIELDS:
        return (
            column.cast("timestamp_ntz")
            if data_type.startswith("timestamp")
            else parse_time(column.cast("string"))
        )
    if name == RAW_ITEMS_COL:
        return (
            items_from_array(column)
            if data_type.startswith("array")
            else items_from_text(column.cast("string"))
        )
    return finite_or_null(column) if name in NUMERIC_FIELDS else column.cast("string")


def parse_orders(raw: DataFrame) -> DataFrame:
    """Cast the order fields that are present to their types. Unparseable values become null, or an empty item list.

    Times may be strings or timestamps, and items a JSON string or an array. Other columns pass through.
    """
    parsed_cols = {
        name: _parse_field(name, data_type)
        for name, data_type in raw.dtypes
        if name in ORDER_FIELDS
    }
    return raw.withColumns(parsed_cols).withColumnRenamed(RAW_ITEMS_COL, "items")


def valid_orders(raw: DataFrame, required: tuple[str, ...] = ORDER_FIELDS) -> DataFrame:
    """Drop rows missing either id, keep the first ingested row of each order, and parse it.

    Deduplication runs first to avoid parsing rows that would be discarded.
    """
    require_columns(raw.columns, (INGEST_SEQ_COL, *required))
    return parse_orders(
        first_per_key(raw.filter(has_keys()), ["order_id"], [INGEST_SEQ_COL])
    )


def clean_new_orders(raw: DataFrame) -> DataFrame:
    """Return valid orders for scoring, which requires neither a label nor a completion time."""
    if COMPLETED_AT_COL not in raw.columns:
        raw = raw.withColumn(COMPLETED_AT_COL, lit(None).cast("timestamp_ntz"))
    return valid_orders(raw, SCORING_FIELDS)


def clean_orders(raw: DataFrame) -> DataFrame:
    """Return valid orders with a usable label. A later duplicate never replaces a first row that is filtered out."""
    return valid_orders(raw).filter(has_usable_label())
