"""Point-in-time features of kitchen activity, as of the time each order was placed.

Each measure aggregates the orders whose interval contains that time. A range join is quadratic in a
busy kitchen, and a window partitioned by kitchen puts that kitchen into one task. This module uses a
sweep line instead: each interval adds its amount at its start and subtracts it at its end, and each order
reads the running total at its placement time. A kitchen's deltas sum to zero, so one running total sorted
by kitchen and time serves all kitchens, and it can be partitioned anywhere, even within one kitchen or timestamp.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from enum import Enum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    expr,
    inline,
    isnotnull,
    lit,
    try_divide,
    when,
)

from prepcast.functions.values import alias_columns, build_struct
from prepcast.operators.lookups import LookupTable
from prepcast.operators.ordering import running_totals
from prepcast.sources.schemas import COMPLETED_AT_COL, LABEL_COL, PLACED_AT_COL
from prepcast.sources.scratch import materialize

# Tie-break order for events with the same timestamp: pre-read updates, reads by order id, post-read updates.
_BEFORE, _READ, _AFTER = range(3)

# Use decimals so that adding and subtracting seconds leaves no floating-point error.
_SECONDS_DECIMAL_TYPE = "decimal(18, 10)"


class SweepEvent(Enum):
    """An order lifecycle event, defined as (timestamp column, offset in hours, tie-break priority)."""

    PLACING = (PLACED_AT_COL, 0, _BEFORE)
    READING = (PLACED_AT_COL, 0, _READ)
    HOUR_AFTER_PLACING = (PLACED_AT_COL, 1, _AFTER)
    COMPLETION = (COMPLETED_AT_COL, 0, _BEFORE)
    DAY_AFTER_COMPLETION = (COMPLETED_AT_COL, 24, _AFTER)


@dataclass(frozen=True)
class SweepInterval:
    """The interval between two events during which an order contributes ``amount`` to the running total ``name``."""

    name: str
    opens: SweepEvent
    closes: SweepEvent
    amount: Column

    def change_at(self, event: SweepEvent) -> Column:
        return {self.opens: self.amount, self.closes: -self.amount}.get(event, lit(0))


@dataclass(frozen=True)
class Measure:
    """Intervals to accumulate, and the ``results`` derived from their totals for orders matching ``covers``."""

    spans: Sequence[SweepInterval]
    results: dict[str, Column]
    covers: Column


def _past_hour_measure() -> Measure:
    interval = SweepInterval(
        "recent", SweepEvent.PLACING, SweepEvent.HOUR_AFTER_PLACING, lit(1)
    )
    return Measure([interval], {"n_past_hour": col("recent") - 1}, covers=lit(True))


def _in_progress_measure() -> Measure:
    # An order's interval opens at its own read event, so it is counted by higher ids placed at the same timestamp.
    has_duration = (col("timed") & ~col("instant")).cast("int")
    interval = SweepInterval(
        "cooking", SweepEvent.READING, SweepEvent.COMPLETION, has_duration
    )
    return Measure(
        [interval],
        {"orders_in_progress": col("cooking") - has_duration},
        covers=col("timed"),
    )


def _past_day_measure() -> Measure:
    bounds = (SweepEvent.COMPLETION, SweepEvent.DAY_AFTER_COMPLETION)
    # An order completed at its placement time is included in its own totals, so subtract it.
    includes_self = col("instant")
    count = col("done") - includes_self.cast("int")
    total_seconds = col("done_seconds") - when(includes_self, col("seconds")).otherwise(
        0
    )
    return Measure(
        [
            SweepInterval("done", *bounds, lit(1)),
            SweepInterval("done_seconds", *bounds, col("seconds")),
        ],
        {
            "n_completed": count,
            "rolling_mean_seconds": try_divide(total_seconds.cast("double"), count),
        },
        covers=col("timed"),
    )


def _compute_measures(orders: DataFrame, measures: Sequence[Measure]) -> DataFrame:
    """Return the ids, label and measure results of each order with a placement time. Inapplicable results are null."""
    intervals = [interval for measure in measures for interval in measure.spans]
    required_events = {
        SweepEvent.READING,
        *(interval.opens for interval in intervals),
        *(interval.closes for interval in intervals),
    }

    def build_event_struct(event: SweepEvent) -> Column:
        timestamp_col, offset_hours, priority = event.value
        deltas = {interval.name: interval.change_at(event) for interval in intervals}
        return build_struct(
            at=col(timestamp_col) + expr(f"INTERVAL {offset_hours} HOURS"),
            turn=lit(priority),
            **deltas,
        )

    derived_cols = {
        "timed": isnotnull(COMPLETED_AT_COL),
        "instant": col(COMPLETED_AT_COL).eqNullSafe(col(PLACED_AT_COL)),
        "seconds": col(LABEL_COL).cast(_SECONDS_DECIMAL_TYPE),
    }
    event_structs = array(
        *(build_event_struct(event) for event in SweepEvent if event in required_events)
    )
    events = (
        materialize(
            orders.filter(isnotnull(PLACED_AT_COL)).select(
                "order_id", "kitchen_id", LABEL_COL, PLACED_AT_COL, COMPLETED_AT_COL
            )
        )
        .withColumns(derived_cols)
        .select(
            "order_id", "kitchen_id", LABEL_COL, *derived_cols, inline(event_structs)
        )
        .filter(isnotnull("at"))
    )
    order_by = ["kitchen_id", "at", "turn", "order_id"]
    read_events = running_totals(
        events,
        order_by,
        [interval.name for interval in intervals],
        keep=col("turn") == _READ,
    )
    results = {
        name: when(measure.covers, result)
        for measure in measures
        for name, result in measure.results.items()
    }
    return read_events.select(
        "order_id", "kitchen_id", LABEL_COL, *alias_columns(results)
    )


def count_past_hour(orders: DataFrame) -> DataFrame:
    """Compute ``n_past_hour``: the kitchen's other orders placed in the hour up to each order, both bounds inclusive."""
    return _compute_measures(orders, [_past_hour_measure()]).drop(LABEL_COL)


def count_in_progress(orders: DataFrame) -> DataFrame:
    """Compute ``orders_in_progress``: the kitchen's earlier orders completed strictly after each order was placed."""
    return _compute_measures(
        orders.filter(isnotnull(COMPLETED_AT_COL)), [_in_progress_measure()]
    ).drop(LABEL_COL)


def compute_past_day_mean(orders: DataFrame) -> DataFrame:
    """Compute the count and mean label of the kitchen's other orders completed in the 24 hours up to each order.

    Windowing on completion time avoids leakage: only labels known when the order was placed are used.
    """
    return _compute_measures(
        orders.filter(isnotnull(COMPLETED_AT_COL)), [_past_day_measure()]
    ).drop(LABEL_COL)


def with_history_features(orders: DataFrame) -> DataFrame:
    """Add all three measures to every order in a single sweep. A measure is null if a timestamp it needs is missing."""
    history = _compute_measures(
        orders, [_past_day_measure(), _past_hour_measure(), _in_progress_measure()]
    )
    return orders.join(history.drop("kitchen_id", LABEL_COL), "order_id", "left")


def slowdown_by_load(orders: DataFrame) -> DataFrame:
    """Compute the mean preparation time per queue length, and the mean ratio to each kitchen's overall mean."""
    load_totals = materialize(
        _compute_measures(
            orders.filter(isnotnull(COMPLETED_AT_COL)), [_in_progress_measure()]
        )
        .groupBy("kitchen_id", "orders_in_progress")
        .agg(F.count("*").alias("n"), F.sum(LABEL_COL).alias("seconds"))
    )
    kitchen_means = load_totals.groupBy("kitchen_id").agg(
        F.count("*").alias("n_cells"), (F.sum("seconds") / F.sum("n")).alias("usual")
    )
    aggs = {
        "n_orders": F.sum("n"),
        "n_kitchens": F.count("*"),
        "mean_seconds": F.sum("seconds") / F.sum("n"),
        "mean_ratio": F.sum(col("seconds") / col("usual")) / F.sum("n"),
    }
    joined = LookupTable(kitchen_means, ["kitchen_id"], "n_cells").attach(
        load_totals, salt_by=["orders_in_progress"]
    )
    return joined.groupBy("orders_in_progress").agg(*alias_columns(aggs))
