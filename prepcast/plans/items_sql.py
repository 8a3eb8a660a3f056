"""DuckDB SQL equivalents of the exact (non-approximate) queries in ``items``."""

from prepcast.plans.inputs_sql import CLEAN_CTE

_ORDER_ITEMS_CTE = f"""{CLEAN_CTE},
lines AS (SELECT order_id, prep_time_seconds, unnest(items) AS item FROM clean),
members AS (SELECT DISTINCT * FROM lines)
"""

TOP_ITEMS = f"""
WITH {_ORDER_ITEMS_CTE}
SELECT (row_number() OVER (ORDER BY count(*) DESC, item))::INT AS position, item, count(*) AS n_occurrences,
       count(DISTINCT order_id) AS n_orders
FROM lines GROUP BY item ORDER BY position LIMIT 20
"""

PREP_BY_ITEM = f"""
WITH {_ORDER_ITEMS_CTE}
SELECT item, count(*) AS n_orders, avg(prep_time_seconds) AS mean_seconds FROM members GROUP BY item
"""

ITEM_PAIRS = f"""
WITH {_ORDER_ITEMS_CTE}, counted AS (SELECT *, count(*) OVER (PARTITION BY item) AS n FROM members)
SELECT a.item AS item_a, b.item AS item_b, count(*) AS n_orders,
       count(*) * (SELECT count(*) FROM clean) / (a.n * b.n) AS lift
FROM counted AS a JOIN counted AS b ON a.order_id = b.order_id AND a.item < b.item
GROUP BY a.item, b.item, a.n, b.n
"""

FREQUENT_ITEM_SETS = f"""
WITH RECURSIVE {_ORDER_ITEMS_CTE},
holders AS (
    SELECT order_id, prep_time_seconds, []::VARCHAR[] AS items, count(*) OVER () AS n_clean FROM clean
    UNION ALL
    SELECT order_id, holders.prep_time_seconds, list_append(holders.items, item), n_clean
    FROM holders JOIN members USING (order_id) WHERE len(holders.items) = 0 OR item > holders.items[-1]
    QUALIFY count(*) OVER (PARTITION BY holders.items, item) >= greatest(5, n_clean / 1000)
)
SELECT items, len(items)::INT AS set_size, count(*) AS n_orders, avg(prep_time_seconds) AS mean_seconds
FROM holders WHERE len(items) > 0 GROUP BY items
"""
