"""Tests for accuracy metrics, the t-test and sketch-based approximations."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import array, col, floor, format_string, lit, sqrt

from prepcast.errors import InputError
from prepcast.functions.statistics import two_sided_p_value
from prepcast.operators.accuracy import compute_metrics_with_bias
from prepcast.operators.distributions import box_plots_by_subtotal, compute_histograms
from prepcast.operators.relations import compare_sources
from prepcast.operators.sketches import estimate_frequent_items
from prepcast.plans import exploration, items
from prepcast.plans.inputs_sql import CLEAN_CTE, PARSED_CTE
from prepcast.sources.tables import create_small_df
from tests.support import collect_column_by_key, collect_rows, run_sql


def test_metrics_for_small_and_degenerate_groups(spark):
    groups = {
        "near": [(100, 110), (200, 190), (300, 310), (400, 390), (500, 510)],
        "perfect": [(100, 100), (200, 200)],
        "single": [(100, 220)],
        "constant hit": [(0.1, 0.1)] * 3,
        "constant miss": [(0.1, 0.1), (0.1, 5), (0.1, 0.1)],
        "with zero": [(0, 50), (100, 150)],
    }
    rows = [
        ("same", name, float(actual), float(predicted))
        for name, pairs in groups.items()
        for actual, predicted in pairs
    ]
    outcomes_df = create_small_df(
        spark, rows, "order_id STRING, name STRING, actual DOUBLE, predicted DOUBLE"
    )
    result = {
        row["name"]: row
        for row in collect_rows(compute_metrics_with_bias(outcomes_df, ["name"]))
    }
    expected = {
        "near": {
            "mae": 10,
            "rmse": 10,
            "r2": 0.995,
            "over_prediction_pct": 60,
            "mean_under_seconds": 10,
        },
        "perfect": {
            "mae": 0,
            "r2": 1,
            "over_prediction_pct": 0,
            "under_prediction_pct": 0,
            "mean_over_seconds": None,
        },
        "single": {
            "r2": None,
            "median_ae": 120,
            "percentile_95_ae": 120,
            "within_2_min_pct": 100,
        },
        "constant hit": {"r2": 1},
        "constant miss": {"r2": 0},
        "with zero": {"mape": 50, "n_orders": 2},
    }
    for name, metrics in expected.items():
        assert {metric: result[name][metric] for metric in metrics} == pytest.approx(
            metrics
        )


@pytest.mark.parametrize(
    ("t", "freedom", "expected"),
    [
        (0.0, 5, 1.0),
        (3.0, 1, 1 - 2 * math.atan(3) / math.pi),
        (-1.5, 2, 1 - 1.5 / math.sqrt(1.5**2 + 2)),
        (2.228138851986274, 10, 0.05),
        (6.0, 10**13, math.erfc(6 / math.sqrt(2))),
    ],
)
def test_p_values_match_closed_forms(spark, t, freedom, expected):
    (p_value,) = spark.range(1).select(two_sided_p_value(lit(t), lit(freedom))).first()
    assert p_value == pytest.approx(expected, 1e-9)


def test_t_test_matches_pooled_variance_formula(spark, odd_dir, plain):
    web, app = (
        np.array(
            [
                order["prep_time_seconds"]
                for order in plain.orders
                if order["import_source"] == source
            ]
        )
        for source in ("web", "app")
    )
    dof = len(web) + len(app) - 2
    pooled_variance = (web.var() * len(web) + app.var() * len(app)) / dof
    t_stat = (web.mean() - app.mean()) / math.sqrt(
        pooled_variance / len(web) + pooled_variance / len(app)
    )
    grid = np.linspace(0, abs(t_stat), 200_001)
    norm_constant = math.exp(
        math.lgamma((dof + 1) / 2) - math.lgamma(dof / 2)
    ) / math.sqrt(dof * math.pi)
    p_value = 1 - 2 * norm_constant * np.trapezoid(
        (1 + grid**2 / dof) ** (-(dof + 1) / 2), grid
    )
    expected = [
        len(web),
        len(app),
        web.mean(),
        app.mean(),
        t_stat,
        dof,
        p_value,
        bool(p_value < 0.05),
    ]
    assert list(exploration.source_t_test(spark, odd_dir).first()) == pytest.approx(
        expected
    )


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [("web", 100.0), ("web", 200.0), ("web", 300.0)],
        [("web", 100.1), ("app", 200.1)] * 3,
    ],
)
def test_t_test_is_undefined_for_missing_group_or_zero_variance(spark, rows):
    result = compare_sources(
        create_small_df(spark, rows, "import_source STRING, prep_time_seconds DOUBLE")
    ).first()
    assert result[4:] == (None, None, None, False)


def test_constant_column_has_one_histogram_bin_and_fails_quartile_binning(spark):
    orders_df = create_small_df(
        spark, [(10.0, 120.0)] * 4, "subtotal DOUBLE, prep_time_seconds DOUBLE"
    )
    assert collect_column_by_key(
        compute_histograms(orders_df, "prep_time_seconds"), "scale", "n_orders"
    ) == {"linear": 4, "log": 4}
    with pytest.raises(InputError, match="not all different"):
        box_plots_by_subtotal(orders_df)


@pytest.mark.parametrize("tables", ["medium_dir", "odd_dir"])
def test_approx_quantiles_are_within_one_percent_rank_error(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    statement = f"WITH {CLEAN_CTE} SELECT kitchen_id, list(prep_time_seconds) AS seconds FROM clean GROUP BY ALL"
    seconds_by_kitchen = collect_column_by_key(
        run_sql(data_dir, statement), "kitchen_id", "seconds"
    )
    estimates = collect_rows(exploration.approx_prep_quantiles(spark, data_dir))
    assert collect_column_by_key(estimates, "kitchen_id", "n_orders") == {
        kitchen: len(seconds) for kitchen, seconds in seconds_by_kitchen.items()
    }
    for row in estimates:
        seconds = np.array(seconds_by_kitchen[row["kitchen_id"]])
        for percentile in (25, 50, 75, 95):
            assert (seconds < row[f"p{percentile}"]).sum() <= (
                percentile + 1
            ) / 100 * len(seconds) + 1
            assert (seconds <= row[f"p{percentile}"]).sum() >= (
                percentile - 1
            ) / 100 * len(seconds) - 1


@pytest.mark.parametrize("tables", ["medium_dir", "odd_dir", "empty_dir"])
def test_approx_distinct_counts_are_within_five_percent(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    rows_by_period = defaultdict(list, all=[])
    for row in run_sql(
        data_dir,
        f"WITH {PARSED_CTE} SELECT *, activated_at_local::DATE::VARCHAR AS day FROM parsed",
    ):
        for period in filter(None, ("all", row["day"])):
            rows_by_period[period].append(row)
    estimates = collect_rows(exploration.approx_distinct_counts(spark, data_dir))
    assert collect_column_by_key(estimates, "period", "n_rows") == {
        period: len(rows) for period, rows in rows_by_period.items()
    }
    for estimate in estimates:
        rows = rows_by_period[estimate["period"]]
        distinct_values = {
            "n_orders": {row["order_id"] for row in rows},
            "n_kitchens": {row["kitchen_id"] for row in rows},
            "n_items": {item for row in rows for item in row["items"]},
        }
        for name, values in distinct_values.items():
            assert estimate[name] == pytest.approx(len(values - {None}), rel=0.05)


def assert_popular_items(rows, exact_counts):
    total = exact_counts.total()
    estimates = collect_column_by_key(rows, "item", "n_occurrences")
    assert all(row["n_all"] == total for row in rows)
    assert {
        item for item in exact_counts if exact_counts[item] >= 0.005 * total
    } <= estimates.keys()
    assert all(exact_counts[item] >= 0.004 * total for item in estimates)
    assert all(
        abs(estimate - exact_counts[item]) <= 0.001 * total
        for item, estimate in estimates.items()
    )


@pytest.mark.parametrize("tables", ["odd_dir", "empty_dir"])
def test_approx_top_items_finds_all_frequent_items(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    exact_counts = Counter(
        row["item"]
        for row in run_sql(
            data_dir, f"WITH {CLEAN_CTE} SELECT unnest(items) AS item FROM clean"
        )
    )
    assert_popular_items(
        collect_rows(items.approx_top_items(spark, data_dir)), exact_counts
    )


def test_frequent_items_are_found_when_cardinality_exceeds_sketch_capacity(spark):
    item_names = array(
        format_string("rare %d", "id"),
        format_string("dish %d", floor(sqrt(col("id") % 9000))),
    )
    orders_df = spark.range(0, 150_000, numPartitions=3).select(
        item_names.alias("items")
    )
    exact_counts = Counter(
        item for row in collect_rows(orders_df) for item in row["items"]
    )
    assert_popular_items(collect_rows(estimate_frequent_items(orders_df)), exact_counts)
