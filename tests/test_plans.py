"""Tests for physical plan properties that affect performance on large tables."""

import re

import pytest

from prepcast.plans.catalog import QUERIES
from tests.support import get_executed_plan


def test_report_prunes_columns_and_deduplicates_before_shuffle(spark, small_dir):
    plan = get_executed_plan(QUERIES["prep_by_hour"](spark, small_dir))
    assert "obfuscated_item_names" not in plan
    assert "PushedFilters: [IsNotNull(order_id), IsNotNull(kitchen_id)]" in plan
    assert re.search(r"WindowGroupLimit .* Partial", plan)


@pytest.mark.parametrize(
    "name",
    ["complexity_features", "top_items", "prep_by_item", "approx_distinct_counts"],
)
def test_item_lists_are_parsed_once_without_python_udfs(spark, small_dir, name):
    plan = get_executed_plan(QUERIES[name](spark, small_dir))
    assert plan.count("from_json") == 1
    assert "Python" not in plan


def test_worst_predictions_applies_partial_top_k_before_shuffle(spark, small_dir):
    assert re.search(
        r"WindowGroupLimit .*, 5, Partial",
        get_executed_plan(QUERIES["worst_predictions"](spark, small_dir)),
    )
