"""DuckDB SQL for the expected output of the streaming queries once all input has been processed."""

from prepcast.plans.inputs_sql import (
    CLEAN_CTE,
    HAS_KEYS,
    HAS_VALID_LABEL,
    TYPED_FIELDS,
    json_type_sql,
    extract_raw_fields_sql,
)

_IS_FIRST_MESSAGE = "row_number() OVER (PARTITION BY order_id ORDER BY message_seq) = 1"

MESSAGES_CTE = f"""
objects AS (
    SELECT DISTINCT message_seq, CASE WHEN {json_type_sql("payload")} = 'OBJECT' THEN payload END AS body FROM order_feed
),
messages AS (
    SELECT message_seq, {TYPED_FIELDS} FROM (SELECT message_seq, {extract_raw_fields_sql("body")} FROM objects) WHERE {HAS_KEYS}
),
placings AS (SELECT * FROM messages QUALIFY {_IS_FIRST_MESSAGE}),
endings AS (SELECT * FROM messages WHERE prep_time_seconds IS NOT NULL QUALIFY {_IS_FIRST_MESSAGE})
"""

LIVE_CTE = f"""{CLEAN_CTE}, {MESSAGES_CTE},
live AS (SELECT * FROM endings WHERE {HAS_VALID_LABEL} AND order_id NOT IN (SELECT order_id FROM clean))
"""

STREAM_ORDER_UPSERT = f"""
WITH {MESSAGES_CTE}, counts AS (SELECT order_id, count(*) AS n_messages FROM messages GROUP BY order_id)
SELECT order_id, p.activated_at, p.activated_at_local, e.cooking_or_pick_completed_at, p.import_source, p.kitchen_id,
       p.items, p.subtotal, e.prep_time_seconds, n_messages
FROM placings AS p JOIN counts USING (order_id) LEFT JOIN endings AS e USING (order_id)
"""

STREAM_ACCURACY_MONITOR = f"""
WITH {CLEAN_CTE},
errors AS (
    SELECT DISTINCT log_seq, model_version, predicted_at, abs(prep_time_seconds - predicted_prep_time_seconds) AS e
    FROM prediction_log JOIN clean USING (order_id) WHERE isfinite(predicted_prep_time_seconds)
)
SELECT model_version, date_trunc('hour', predicted_at) AS hour_start, count(*) AS n_predictions, avg(e) AS mae,
       sqrt(avg(e * e)) AS rmse, 100 * avg((e <= 120)::INT) AS within_2_min_pct,
       100 * avg((e <= 300)::INT) AS within_5_min_pct
FROM errors GROUP BY ALL
"""

STREAM_KITCHEN_VOLUME = f"""
WITH {MESSAGES_CTE},
windows AS (
    SELECT kitchen_id, order_id,
           time_bucket(INTERVAL 15 MINUTE, activated_at) - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM messages WHERE activated_at IS NOT NULL
)
SELECT kitchen_id, window_start, window_start + INTERVAL 1 HOUR AS window_end, count(DISTINCT order_id) AS n_orders
FROM windows GROUP BY ALL
"""

STREAM_OPEN_ORDERS = f"""
WITH {MESSAGES_CTE},
finished AS (
    SELECT order_id FROM messages WHERE cooking_or_pick_completed_at IS NOT NULL OR prep_time_seconds IS NOT NULL
),
states AS (SELECT *, order_id NOT IN (SELECT order_id FROM finished) AS is_open FROM placings)
SELECT kitchen_id, count(*) AS n_orders, count(*) FILTER (is_open) AS n_open,
       min(activated_at) FILTER (is_open) AS oldest_open_at
FROM states GROUP BY kitchen_id
"""

STREAM_KITCHEN_MEANS = f"""
WITH {LIVE_CTE}
SELECT kitchen_id, count(ingest_seq) AS n_history, count(message_seq) AS n_live, avg(prep_time_seconds) AS mean_seconds
FROM (SELECT * FROM clean UNION ALL BY NAME SELECT * FROM live) GROUP BY kitchen_id
"""
