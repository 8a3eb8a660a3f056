"""Tests that queries match their reference SQL on typical, edge-case and empty tables."""

import pytest

from prepcast.errors import InputError
from prepcast.plans import (
    accuracy_sql,
    exploration_sql,
    features_sql,
    intake_sql,
    items_sql,
    streams_sql,
    training_sql,
    workload_sql,
)
from tests.support import assert_same_rows, run_sql, run_queries_concurrently

REFERENCE_SQL = {
    "load_order_files": intake_sql.LOAD_ORDER_FILES,
    "order_file_audit": intake_sql.ORDER_FILE_AUDIT,
    "merge_order_files": intake_sql.MERGE_ORDER_FILES,
    "prepare_training_data": intake_sql.PREPARE_TRAINING_DATA,
    "validate_new_orders": intake_sql.VALIDATE_NEW_ORDERS,
    "null_audit": intake_sql.NULL_AUDIT,
    "duplicate_orders": intake_sql.DUPLICATE_ORDERS,
    "quality_report": intake_sql.QUALITY_REPORT,
    "cleaning_report": intake_sql.CLEANING_REPORT,
    "inconsistent_orders": intake_sql.INCONSISTENT_ORDERS,
    "first_orders": intake_sql.FIRST_ORDERS,
    "time_series_folds": intake_sql.TIME_SERIES_FOLDS,
    "temporal_features": features_sql.TEMPORAL_FEATURES,
    "complexity_features": features_sql.COMPLEXITY_FEATURES,
    "keyword_features": features_sql.KEYWORD_FEATURES,
    "tfidf_vocabulary": features_sql.TFIDF_VOCABULARY,
    "tfidf_weights": features_sql.TFIDF_WEIGHTS,
    "subtotal_features": features_sql.SUBTOTAL_FEATURES,
    "kitchen_encoding": features_sql.KITCHEN_ENCODING,
    "source_one_hot": features_sql.SOURCE_ONE_HOT,
    "modal_item_one_hot": features_sql.MODAL_ITEM_ONE_HOT,
    "unseen_values": features_sql.UNSEEN_VALUES,
    "exploration_report": exploration_sql.EXPLORATION_REPORT,
    "describe_orders": exploration_sql.DESCRIBE_ORDERS,
    "column_profile": exploration_sql.COLUMN_PROFILE,
    "prep_histograms": exploration_sql.PREP_HISTOGRAMS,
    "subtotal_histograms": exploration_sql.SUBTOTAL_HISTOGRAMS,
    "subtotal_prep_grid": exploration_sql.SUBTOTAL_PREP_GRID,
    "prep_by_hour": exploration_sql.PREP_BY_HOUR,
    "prep_by_weekday": exploration_sql.PREP_BY_WEEKDAY,
    "prep_by_date": exploration_sql.PREP_BY_DATE,
    "kitchen_stats": exploration_sql.KITCHEN_STATS,
    "kitchen_time_patterns": exploration_sql.KITCHEN_TIME_PATTERNS,
    "source_summary": exploration_sql.SOURCE_SUMMARY,
    "correlation_matrix": exploration_sql.CORRELATION_MATRIX,
    "prep_box_plots": exploration_sql.PREP_BOX_PLOTS,
    "prep_by_item_count": exploration_sql.PREP_BY_ITEM_COUNT,
    "prep_by_subtotal_quartile": exploration_sql.PREP_BY_SUBTOTAL_QUARTILE,
    "prep_outliers": exploration_sql.PREP_OUTLIERS,
    "kitchen_rolling_prep": workload_sql.KITCHEN_ROLLING_PREP,
    "orders_in_past_hour": workload_sql.ORDERS_IN_PAST_HOUR,
    "kitchen_load": workload_sql.KITCHEN_LOAD,
    "prep_by_kitchen_load": workload_sql.PREP_BY_KITCHEN_LOAD,
    "top_items": items_sql.TOP_ITEMS,
    "prep_by_item": items_sql.PREP_BY_ITEM,
    "item_pairs": items_sql.ITEM_PAIRS,
    "frequent_item_sets": items_sql.FREQUENT_ITEM_SETS,
    "metrics_overall": accuracy_sql.METRICS_OVERALL,
    "metrics_by_kitchen": accuracy_sql.METRICS_BY_KITCHEN,
    "metrics_by_hour": accuracy_sql.METRICS_BY_HOUR,
    "metrics_by_order_size": accuracy_sql.METRICS_BY_ORDER_SIZE,
    "residual_grid": accuracy_sql.RESIDUAL_GRID,
    "worst_predictions": accuracy_sql.WORST_PREDICTIONS,
    "ab_compare": accuracy_sql.AB_COMPARE,
    "daily_accuracy_alerts": accuracy_sql.DAILY_ACCURACY_ALERTS,
    "clip_predictions": accuracy_sql.CLIP_PREDICTIONS,
    "prediction_summary": accuracy_sql.PREDICTION_SUMMARY,
    "stream_order_upsert": streams_sql.STREAM_ORDER_UPSERT,
    "stream_accuracy_monitor": streams_sql.STREAM_ACCURACY_MONITOR,
    "stream_kitchen_volume": streams_sql.STREAM_KITCHEN_VOLUME,
    "stream_open_orders": streams_sql.STREAM_OPEN_ORDERS,
    "stream_kitchen_means": streams_sql.STREAM_KITCHEN_MEANS,
    "baseline_backtest": training_sql.BASELINE_BACKTEST,
}


@pytest.fixture(scope="module", params=["small_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def answers(spark, data_dir):
    return run_queries_concurrently(spark, data_dir, REFERENCE_SQL)


@pytest.fixture(scope="module")
def answers_without_rows(spark, empty_dir):
    return run_queries_concurrently(spark, empty_dir, REFERENCE_SQL)


@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_query_matches_reference_sql(answers, data_dir, name):
    assert_same_rows(answers[name].result(), run_sql(data_dir, REFERENCE_SQL[name]))


@pytest.mark.parametrize(
    "name", sorted(REFERENCE_SQL.keys() - {"prepare_training_data"})
)
def test_query_matches_reference_sql_on_empty_tables(
    answers_without_rows, empty_dir, name
):
    assert_same_rows(
        answers_without_rows[name].result(), run_sql(empty_dir, REFERENCE_SQL[name])
    )


def test_prepare_training_data_raises_on_empty_history(answers_without_rows):
    with pytest.raises(InputError, match="holds no orders"):
        answers_without_rows["prepare_training_data"].result()
