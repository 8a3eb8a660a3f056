"""Cross-field consistency checks on clean orders."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, lit, struct, when

from prepcast.functions.times import whole_seconds
from prepcast.functions.values import alias_columns
from prepcast.operators.lookups import LookupTable
from prepcast.sources.schemas import (
    COMPLETED_AT_COL,
    LABEL_COL,
    PLACED_AT_COL,
    PLACED_AT_LOCAL_COL,
)
from prepcast.sources.scratch import materialize

# Allow one second for timestamp truncation, and one hour for daylight saving time changes.
LABEL_TOLERANCE_SECONDS = 1
CLOCK_TOLERANCE_SECONDS = 3600


def _exceeds_tolerance(gap_col: str, tolerance: int) -> Column:
    return coalesce(F.abs(gap_col) > tolerance, lit(False))


def find_inconsistent_orders(orders: DataFrame) -> DataFrame:
    """Find orders whose label differs from their elapsed time, or whose UTC offset differs from their kitchen's.

    Elapsed time runs from placement to completion. A kitchen's offset is its most frequent one, the lowest on ties.
    A gap that depends on a missing timestamp is null and is not flagged.
    """
    placed_seconds = whole_seconds(PLACED_AT_COL)
    gap_cols = {
        "label_gap_seconds": col(LABEL_COL)
        - (whole_seconds(COMPLETED_AT_COL) - placed_seconds),
        "offset": whole_seconds(PLACED_AT_LOCAL_COL) - placed_seconds,
    }
    order_gaps = materialize(
        orders.select("order_id", "kitchen_id", *alias_columns(gap_cols))
    )
    offset_sort_key = when(isnotnull("offset"), struct(-col("count"), "offset"))
    kitchen_offsets = (
        order_gaps.groupBy("kitchen_id", "offset")
        .count()
        .groupBy("kitchen_id")
        .agg(
            F.min(offset_sort_key)["offset"].alias("usual"),
            F.sum("count").alias("n_orders"),
        )
    )
    flags = {
        "bad_label": _exceeds_tolerance("label_gap_seconds", LABEL_TOLERANCE_SECONDS),
        "bad_clock": _exceeds_tolerance("clock_gap_seconds", CLOCK_TOLERANCE_SECONDS),
    }
    clock_gap = (col("offset") - col("usual")).alias("clock_gap_seconds")
    return (
        LookupTable(materialize(kitchen_offsets), ["kitchen_id"], "n_orders")
        .attach(order_gaps)
        .select("order_id", "kitchen_id", "label_gap_seconds", clock_gap)
        .withColumns(flags)
        .filter(col("bad_label") | col("bad_clock"))
    )
