"""Tests for chronological splits, random splits and time-series cross-validation folds."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, format_string, lit, timestamp_add, when

from prepcast.errors import InputError
from prepcast.operators import splits as splitting
from prepcast.operators.splits import Timeline, split_at_random
from prepcast.plans.intake import random_split
from tests.support import collect_column_by_key, collect_rows


def make_orders_with_tied_times(spark, count):
    """Build two orders per timestamp, with null timestamps for the last three. IDs follow the expected sort order."""
    timestamp = timestamp_add(
        "minute",
        (col("id") / 2).cast("int"),
        lit("2025-03-09 01:40:00").cast("timestamp_ntz"),
    )
    activated_at = when(col("id") < count - 3, timestamp).alias("activated_at")
    return (
        spark.range(count)
        .select(format_string("%04d", "id").alias("order_id"), activated_at)
        .repartition(5)
    )


@pytest.mark.parametrize(
    ("count", "sizes"),
    [(1, (0, 0, 1)), (4, (2, 1, 1)), (90, (62, 14, 14)), (170, (118, 26, 26))],
)
def test_time_split_is_chronological_and_sized_with_double_arithmetic(
    spark, count, sizes
):
    timeline = Timeline(make_orders_with_tied_times(spark, count))
    splits = collect_column_by_key(timeline.split(), "order_id", "split")
    assert [splits[key] for key in sorted(splits)] == ["train"] * sizes[0] + [
        "val"
    ] * sizes[1] + ["test"] * sizes[2]
    assert tuple(timeline.split_sizes.values()) == sizes


@pytest.mark.parametrize("few_keys", [0, 100_000])
def test_split_boundaries_are_exact_on_large_input_with_tied_timestamps(
    spark, monkeypatch, few_keys
):
    monkeypatch.setattr(splitting, "FEW_KEYS", few_keys)
    offset_seconds = when(col("id").between(30_000, 45_000), 30_000).otherwise(
        col("id")
    )
    activated_at = timestamp_add(
        "second", offset_seconds, lit("2025-03-01").cast("timestamp_ntz")
    ).alias("activated_at")
    orders_df = (
        spark.range(60_000)
        .select(format_string("%05d", "id").alias("order_id"), activated_at)
        .repartition(7)
    )
    boundaries = (
        Timeline(orders_df)
        .split()
        .groupBy("split")
        .agg(F.min("order_id"), F.max("order_id"))
        .collect()
    )
    assert sorted(row[1:] for row in boundaries) == [
        ("00000", "41999"),
        ("42000", "50999"),
        ("51000", "59999"),
    ]


def test_fold_count_is_configurable(spark):
    timeline = Timeline(make_orders_with_tied_times(spark, 20))
    folds = collect_column_by_key(timeline.in_folds(3), "order_id", "fold")
    assert [folds[key] for key in sorted(folds)] == [0] * 5 + [1] * 3 + [2] * 3 + [
        3
    ] * 3
    member_counts = Counter(
        (row["fold"], row["role"]) for row in collect_rows(timeline.fold_members(2))
    )
    assert member_counts == {
        (1, "train"): 6,
        (1, "val"): 4,
        (2, "train"): 10,
        (2, "val"): 4,
    }
    assert timeline.fold_members(14).isEmpty()
    with pytest.raises(InputError, match="at least 1"):
        timeline.in_folds(0)


def test_random_split_has_exact_sizes_and_no_time_or_kitchen_bias(
    spark, odd_dir, plain
):
    splits = collect_column_by_key(random_split(spark, odd_dir), "order_id", "split")
    n_test = math.ceil(0.15 * len(plain.orders))
    n_val = math.ceil((len(plain.orders) - n_test) * (0.15 / 0.85))
    assert Counter(splits.values()) == {
        "train": len(plain.orders) - n_val - n_test,
        "val": n_val,
        "test": n_test,
    }
    for group in (
        plain.only("test"),
        [order for order in plain.orders if order["kitchen_id"] == "hot"],
    ):
        n_train = sum(splits[order["order_id"]] == "train" for order in group)
        assert abs(n_train - 0.7 * len(group)) < 1.5 * math.sqrt(len(group))


def test_random_split_depends_on_seed_but_not_row_order(spark):
    orders_df = make_orders_with_tied_times(spark, 200)
    baseline = collect_column_by_key(split_at_random(orders_df), "order_id", "split")
    assert (
        collect_column_by_key(
            split_at_random(orders_df.orderBy(desc("order_id"))), "order_id", "split"
        )
        == baseline
    )
    assert (
        collect_column_by_key(split_at_random(orders_df, seed=1), "order_id", "split")
        != baseline
    )
