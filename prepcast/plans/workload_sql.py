"""DuckDB SQL for the ``workload`` queries, implemented as self-joins on ``kitchen_id``."""

from prepcast.plans.inputs_sql import CLEAN_CTE

_TIMED_CTE = f"""{CLEAN_CTE},
timed AS (
    SELECT order_id, kitchen_id, activated_at AS placed, cooking_or_pick_completed_at AS done, prep_time_seconds
    FROM clean WHERE placed IS NOT NULL AND done IS NOT NULL
)"""

_KITCHEN_LOAD_CTE = f"""{_TIMED_CTE},
loads AS (
    SELECT own.order_id, own.kitchen_id, own.prep_time_seconds, count(other.order_id) AS orders_in_progress
    FROM timed AS own LEFT JOIN timed AS other
      ON other.kitchen_id = own.kitchen_id AND other.done > own.placed
     AND (other.placed < own.placed OR other.placed = own.placed AND other.order_id < own.order_id)
    GROUP BY ALL
)"""

KITCHEN_ROLLING_PREP = f"""
WITH {_TIMED_CTE}
SELECT own.order_id, own.kitchen_id, count(other.order_id) AS n_completed,
       avg(other.prep_time_seconds) AS rolling_mean_seconds
FROM timed AS own LEFT JOIN timed AS other
  ON other.kitchen_id = own.kitchen_id AND other.order_id <> own.order_id
 AND other.done BETWEEN own.placed - INTERVAL 24 HOUR AND own.placed
GROUP BY ALL
"""

ORDERS_IN_PAST_HOUR = f"""
WITH {CLEAN_CTE}
SELECT own.order_id, kitchen_id, count(*) - 1 AS n_past_hour
FROM clean AS own JOIN clean AS other USING (kitchen_id)
WHERE other.activated_at BETWEEN own.activated_at - INTERVAL 1 HOUR AND own.activated_at
GROUP BY ALL
"""

KITCHEN_LOAD = f"WITH {_KITCHEN_LOAD_CTE} SELECT order_id, kitchen_id, orders_in_progress FROM loads"

PREP_BY_KITCHEN_LOAD = f"""
WITH {_KITCHEN_LOAD_CTE},
compared AS (SELECT *, prep_time_seconds / avg(prep_time_seconds) OVER (PARTITION BY kitchen_id) AS ratio FROM loads)
SELECT orders_in_progress, count(*) AS n_orders, count(DISTINCT kitchen_id) AS n_kitchens,
       avg(prep_time_seconds) AS mean_seconds, avg(ratio) AS mean_ratio
FROM compared GROUP BY orders_in_progress
"""
