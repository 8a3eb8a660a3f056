"""Boundary condition tests with hand-computed expected results."""

from datetime import date, datetime, timedelta

import pytest

from prepcast.operators import accuracy, baskets, history
from prepcast.operators.consistency import find_inconsistent_orders
from prepcast.operators.quantiles import Distribution
from prepcast.sources.schemas import (
    COMPLETED_AT_COL,
    LABEL_COL,
    PLACED_AT_COL,
    PLACED_AT_LOCAL_COL,
)
from prepcast.sources.tables import create_small_df
from tests.support import collect_column_by_key

OUTCOME_SCHEMA = "actual DOUBLE, predicted DOUBLE"
NOON = datetime(2025, 3, 4, 12)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
TICK = timedelta(microseconds=1)


def make_timed_orders_df(spark, *rows):
    """Build orders from (order ID, placement offset, completion offset, label) tuples.

    Offsets are relative to ``NOON``. The first character of the order ID is used as the kitchen ID.
    """
    schema = f"order_id STRING, kitchen_id STRING, {PLACED_AT_COL} TIMESTAMP_NTZ, {COMPLETED_AT_COL} TIMESTAMP_NTZ, {LABEL_COL} DOUBLE"
    return create_small_df(
        spark,
        [
            (order_id, order_id[0], NOON + start, NOON + end, label)
            for order_id, start, end, label in rows
        ],
        schema,
    )


def make_orders_from_items(spark, *item_lists):
    rows = [
        (list(items), 100.0 * index) for index, items in enumerate(item_lists, start=1)
    ]
    return create_small_df(spark, rows, f"items ARRAY<STRING>, {LABEL_COL} DOUBLE")


def test_past_hour_window_bounds_are_inclusive(spark):
    start_offsets = {
        "k1": 0 * HOUR,
        "k2": HOUR,
        "k3": HOUR,
        "k4": HOUR + TICK,
        "other": HOUR,
    }
    orders_df = make_timed_orders_df(
        spark,
        *((order_id, start, DAY, 60) for order_id, start in start_offsets.items()),
    )
    result = collect_column_by_key(
        history.count_past_hour(orders_df), "order_id", "n_past_hour"
    )
    assert result == {"k1": 0, "k2": 2, "k3": 2, "k4": 2, "other": 0}


def test_in_progress_count_breaks_ties_by_completions_first_then_order_id(spark):
    intervals = {
        "k1": (0, 10),
        "k2": (10, 30),
        "k3": (10, 10),
        "k4": (10, 20),
        "k5": (20, 21),
    }
    orders_df = make_timed_orders_df(
        spark,
        *(
            (order_id, start * MINUTE, end * MINUTE, 60)
            for order_id, (start, end) in intervals.items()
        ),
    )
    result = collect_column_by_key(
        history.count_in_progress(orders_df), "order_id", "orders_in_progress"
    )
    assert result == {"k1": 0, "k2": 0, "k3": 1, "k4": 1, "k5": 1}


def test_rolling_mean_spans_exactly_one_day_and_excludes_current_order(spark):
    rows = (
        ("k1", -HOUR, 0 * HOUR, 100),
        ("k2", HOUR, DAY, 300),
        ("k3", DAY, DAY, 800),
        ("k4", DAY + TICK, 2 * DAY, 60),
    )
    result = collect_column_by_key(
        history.compute_past_day_mean(make_timed_orders_df(spark, *rows)),
        "order_id",
        "rolling_mean_seconds",
    )
    assert result == {"k1": None, "k2": 100, "k3": 200, "k4": 550}


def test_lift_deduplicates_items_per_order_and_includes_empty_orders(spark):
    pairs_df = baskets.count_pairs(
        make_orders_from_items(spark, "aab", "ab", "ac", "d", "")
    )
    assert sorted(map(tuple, pairs_df.collect())) == [
        ("a", "b", 2, 2 * 5 / (3 * 2)),
        ("a", "c", 1, 5 / 3),
    ]


def test_itemset_at_support_threshold_is_frequent(spark):
    itemsets = baskets.find_frequent_itemsets(
        make_orders_from_items(spark, "abc", "ab", "ac", "d", "e"),
        min_orders=1,
        one_in=4,
    ).collect()
    expected = {
        "a": (3, 200),
        "b": (2, 150),
        "c": (2, 200),
        "ab": (2, 150),
        "ac": (2, 200),
    }
    assert {
        "".join(row.items): (row.n_orders, row.mean_seconds) for row in itemsets
    } == expected


def test_compare_versions_ties_on_equal_absolute_error_and_ignores_unshared_orders(
    spark,
):
    predictions = {
        "old": {"a": 90, "b": 130, "c": 150, "d": 100, "e": 9000},
        "new": {"a": 110, "b": 110, "c": 99, "d": 101},
    }
    rows = [
        (order_id, version, 100, predicted)
        for version, by_order in predictions.items()
        for order_id, predicted in by_order.items()
    ]
    matched_df = create_small_df(
        spark, rows, f"order_id STRING, model_version STRING, {OUTCOME_SCHEMA}"
    )
    result_df = accuracy.compare_versions(matched_df).select(
        "model_version", "n_orders", "mae", "win_pct", "tie_pct"
    )
    assert sorted(map(tuple, result_df.collect())) == [
        ("new", 4, 5.5, 50, 25),
        ("old", 4, 22.5, 25, 25),
    ]


def test_daily_mae_at_threshold_triggers_alert(spark):
    midnight = datetime(2025, 3, 5)
    rows = [
        ("v", midnight - TICK, 600, 779.5),
        ("v", midnight, 600, 500),
        ("v", midnight + DAY - TICK, 600, 860),
    ]
    matched_df = create_small_df(
        spark,
        rows,
        f"model_version STRING, predicted_at TIMESTAMP_NTZ, {OUTCOME_SCHEMA}",
    )
    models_df = spark.sql(
        "SELECT 'v' AS model_version, 'ridge' AS model_type, named_struct('mae', 90D) AS val_metrics"
    )
    alerts_df = accuracy.daily_alerts(matched_df, models_df).select(
        "utc_date", "mae_ratio", "is_alert"
    )
    assert sorted(map(tuple, alerts_df.collect())) == [
        (date(2025, 3, 4), 179.5 / 90, False),
        (date(2025, 3, 5), 2, True),
    ]


def test_residual_bins_floor_positive_and_negative_values_to_whole_minutes(spark):
    outcomes_df = create_small_df(
        spark,
        [(120, 120), (179, 120), (119, 120), (60, 120), (60, -0.5)],
        OUTCOME_SCHEMA,
    )
    bins_df = accuracy.bin_residuals(outcomes_df, [])
    assert sorted(map(tuple, bins_df.collect())) == [
        (-1, 1, 1, 60),
        (2, -1, 2, 89.5),
        (2, 0, 2, 149.5),
    ]


@pytest.mark.parametrize(
    ("highest", "whisker", "outliers"), [(70, 70, 0), (70.5, 40, 1)]
)
def test_value_on_iqr_fence_is_not_an_outlier(spark, highest, whisker, outliers):
    values_df = create_small_df(
        spark,
        [("k", value) for value in (-10, 20, 30, 40, highest)],
        "key STRING, x DOUBLE",
    )
    box = Distribution.counted(values_df, ["key"], "x").box_plots().first()
    assert (box.q1, box.q3, box.whisker_low, box.whisker_high, box.n_outliers) == (
        20,
        40,
        -10,
        whisker,
        outliers,
    )


def test_consistency_tolerances_are_inclusive_and_lower_utc_offset_wins_ties(spark):
    placed_at = NOON + timedelta(seconds=0.9)
    # Order ID -> (UTC offset in seconds, label). Every order takes 600 seconds with timestamps truncated to the second.
    cases = {
        "a": (0, 601),
        "b": (0, 598.5),
        "c": (3601, 600),
        "d": (3601, 600),
        "e": (-3600, 600),
        "f": (None, 700),
    }
    rows = [
        (
            order_id,
            "k",
            placed_at,
            None if utc_offset is None else NOON + timedelta(seconds=utc_offset),
            NOON + 10 * MINUTE,
            label,
        )
        for order_id, (utc_offset, label) in cases.items()
    ]
    timestamp_ddl = ", ".join(
        f"{name} TIMESTAMP_NTZ"
        for name in (PLACED_AT_COL, PLACED_AT_LOCAL_COL, COMPLETED_AT_COL)
    )
    inconsistent_df = find_inconsistent_orders(
        create_small_df(
            spark,
            rows,
            f"order_id STRING, kitchen_id STRING, {timestamp_ddl}, {LABEL_COL} DOUBLE",
        )
    )
    assert {row.order_id: row[2:] for row in inconsistent_df.collect()} == {
        "b": (-1.5, 0, True, False),
        "c": (0, 3601, False, True),
        "d": (0, 3601, False, True),
        "f": (100, None, True, False),
    }
