"""DuckDB SQL reference implementations of the ``accuracy`` queries."""

from prepcast.plans.inputs_sql import CLEAN_CTE, finite_or_null_sql

_PREDICTIONS_CTE = """quotes AS (
    SELECT *, predicted_prep_time_seconds AS p FROM prediction_log WHERE isfinite(predicted_prep_time_seconds)
    QUALIFY row_number() OVER (PARTITION BY order_id, model_version ORDER BY log_seq) = 1
)"""

_MATCHED_CTE = f"""{CLEAN_CTE}, {_PREDICTIONS_CTE},
matched AS (
    SELECT order_id, model_version, predicted_at, kitchen_id, hour(activated_at_local)::INT AS hour,
           len(items)::INT AS num_items, prep_time_seconds AS y, p, abs(y - p) AS e
    FROM quotes JOIN clean USING (order_id)
)"""

_METRIC_AGGREGATES = """
    count(*) AS n_orders, avg(e) AS mae, sqrt(avg(e * e)) AS rmse,
    CASE WHEN count(*) = 1 THEN NULL WHEN min(y) = max(y) THEN (max(e) = 0)::DOUBLE
         ELSE 1 - sum(e * e) / (var_pop(y) * count(*)) END AS r2,
    quantile_cont(e, 0.5) AS median_ae, avg(100 * e / y) AS mape, quantile_cont(e, 0.95) AS percentile_95_ae,
    100 * avg((e <= 120)::INT) AS within_2_min_pct, 100 * avg((e <= 300)::INT) AS within_5_min_pct,
    100 * avg((p > y)::INT) AS over_prediction_pct, 100 * avg((p < y)::INT) AS under_prediction_pct
"""


def _build_metrics_sql(key: str) -> str:
    return f"""
    WITH {_MATCHED_CTE}
    SELECT model_version, {key}, {_METRIC_AGGREGATES} FROM matched WHERE {key} IS NOT NULL GROUP BY model_version, {key}
    """


METRICS_OVERALL = f"""
WITH {_MATCHED_CTE}
SELECT model_version, {_METRIC_AGGREGATES},
       avg(e) FILTER (p > y) AS mean_over_seconds, avg(e) FILTER (p < y) AS mean_under_seconds
FROM matched GROUP BY model_version
"""

METRICS_BY_KITCHEN = _build_metrics_sql("kitchen_id")

METRICS_BY_HOUR = _build_metrics_sql("hour")

METRICS_BY_ORDER_SIZE = _build_metrics_sql("num_items")

RESIDUAL_GRID = f"""
WITH {_MATCHED_CTE}
SELECT model_version, floor(p / 60)::BIGINT AS predicted_minute, floor((y - p) / 60)::BIGINT AS residual_minute,
       count(*) AS n_orders, avg(y) AS mean_actual_seconds
FROM matched GROUP BY ALL
"""

WORST_PREDICTIONS = f"""
WITH {_MATCHED_CTE}
SELECT model_version, kitchen_id,
       (row_number() OVER (PARTITION BY model_version, kitchen_id ORDER BY e DESC, order_id))::INT AS position,
       order_id, num_items, y AS actual, p AS predicted, y - p AS residual
FROM matched QUALIFY position <= 5
"""

AB_COMPARE = f"""
WITH {_MATCHED_CTE}, rivals AS (SELECT order_id, model_version AS rival_version, e AS rival_e FROM matched)
SELECT model_version, rival_version, {_METRIC_AGGREGATES},
       100 * avg((e < rival_e)::INT) AS win_pct, 100 * avg((e = rival_e)::INT) AS tie_pct
FROM matched JOIN rivals USING (order_id) WHERE model_version <> rival_version
GROUP BY model_version, rival_version
"""

DAILY_ACCURACY_ALERTS = f"""
WITH {_MATCHED_CTE},
days AS (SELECT model_version, predicted_at::DATE AS utc_date, count(*) AS n, avg(e) AS mae FROM matched GROUP BY ALL)
SELECT model_version, utc_date, model_type, n AS n_orders, mae, {finite_or_null_sql("val_metrics.mae")} AS saved_mae,
       CASE WHEN saved_mae > 0 THEN mae / saved_mae END AS mae_ratio, mae >= 180 AS is_alert
FROM days LEFT JOIN saved_models USING (model_version)
"""

CLIP_PREDICTIONS = f"""
SELECT DISTINCT log_seq, order_id, model_version, {finite_or_null_sql("predicted_prep_time_seconds")} AS raw_seconds,
       CASE WHEN raw_seconds IS NOT NULL THEN least(greatest(raw_seconds, 60), 7200) END AS clipped_seconds,
       raw_seconds IS DISTINCT FROM clipped_seconds AS was_clipped
FROM prediction_log
"""

PREDICTION_SUMMARY = f"""
WITH {_PREDICTIONS_CTE}, clipped AS (SELECT *, least(greatest(p, 60), 7200) AS c FROM quotes)
SELECT model_version, count(*) AS n_orders, count(*) FILTER (c <> p) AS n_clipped, avg(c) AS mean_seconds,
       median(c) AS median_seconds, stddev_pop(c) AS std_seconds, min(c) AS min_seconds, max(c) AS max_seconds
FROM clipped GROUP BY model_version
"""
