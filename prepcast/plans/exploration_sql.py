"""DuckDB SQL equivalents of the exact (non-approximate) queries in ``exploration``."""

from prepcast.plans.inputs_sql import CLEAN_CTE, FIELDS, RAW_FIELDS

_MEASURES_CTE = f"""{CLEAN_CTE},
measures AS (
    SELECT order_id,
           unnest(['prep_time_seconds', 'subtotal', 'num_items', 'unique_items', 'hour', 'day_of_week']) AS measure,
           unnest([prep_time_seconds, subtotal, len(items), list_unique(items),
                   hour(activated_at_local), isodow(activated_at_local) - 1]) AS x
    FROM clean
)"""

_DATED_CTE = (
    f"{CLEAN_CTE}, dated AS (SELECT * FROM clean WHERE activated_at_local IS NOT NULL)"
)


def _build_correlation_sql(x: str, y: str) -> str:
    non_null_filter = f"FILTER ({x} IS NOT NULL AND {y} IS NOT NULL)"
    return f"CASE WHEN count(DISTINCT {x}) {non_null_filter} > 1 AND count(DISTINCT {y}) {non_null_filter} > 1 THEN corr({x}, {y}) END"


def _build_outlier_bounds_cte(group_keys: str) -> str:
    """Build a CTE that adds per-group quartiles and 1.5 * IQR outlier bounds to each row of ``grouped``."""
    return f"""fenced AS (
        SELECT *, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence,
               prep_time_seconds BETWEEN lower_fence AND upper_fence AS inside
        FROM grouped JOIN (
            SELECT {group_keys}, quantile_cont(prep_time_seconds, 0.25) AS q1, quantile_cont(prep_time_seconds, 0.5) AS q2,
                   quantile_cont(prep_time_seconds, 0.75) AS q3
            FROM grouped GROUP BY ALL
        ) USING ({group_keys})
    )"""


def _build_box_plot_cte(group_keys: str) -> str:
    return f"""{_build_outlier_bounds_cte(group_keys)},
    boxes AS (
        SELECT {group_keys}, count(*) AS n_orders, avg(prep_time_seconds) AS mean_seconds, q1, q2 AS median, q3,
               min(prep_time_seconds) FILTER (inside) AS whisker_low,
               max(prep_time_seconds) FILTER (inside) AS whisker_high, count(*) FILTER (NOT inside) AS n_outliers
        FROM fenced GROUP BY {group_keys}, q1, q2, q3
    )"""


def _build_histogram_sql(column: str, unit: int) -> str:
    return f"""
    WITH {CLEAN_CTE},
    scaled AS (
        SELECT 'linear' AS scale, {unit} AS unit, {column} AS x FROM clean WHERE {column} IS NOT NULL
        UNION ALL SELECT 'log', 1, ln(1 + {column}) FROM clean WHERE {column} > -1
    ),
    ranges AS (SELECT scale, unit, min(x) AS lo, max(x) AS hi FROM scaled GROUP BY ALL),
    bins AS (SELECT *, unnest(range(1, CASE WHEN lo = hi THEN 2 ELSE 51 END))::INT AS bin FROM ranges),
    counts AS (
        SELECT scale, CASE WHEN lo = hi THEN 1 ELSE least(floor((x - lo) * 50 / (hi - lo)) + 1, 50) END AS bin,
               count(*) AS n
        FROM scaled JOIN ranges USING (scale) GROUP BY ALL
    )
    SELECT scale, bins.bin, (lo + (bins.bin - 1) * (hi - lo) / 50) / unit AS lower_edge,
           (lo + bins.bin * (hi - lo) / 50) / unit AS upper_edge, coalesce(n, 0) AS n_orders
    FROM bins LEFT JOIN counts USING (scale, bin)
    """


EXPLORATION_REPORT = f"""
WITH {_DATED_CTE},
hours AS (SELECT hour(activated_at_local)::INT AS h, count(*) AS n, avg(prep_time_seconds) AS m FROM dated GROUP BY h),
kitchens AS (SELECT kitchen_id, avg(prep_time_seconds) AS m FROM clean GROUP BY kitchen_id)
SELECT count(*) AS n_orders, count(DISTINCT kitchen_id) AS n_kitchens,
       min(activated_at_local)::DATE AS first_date, max(activated_at_local)::DATE AS last_date,
       avg(prep_time_seconds / 60) AS mean_minutes, median(prep_time_seconds / 60) AS median_minutes,
       stddev_samp(prep_time_seconds / 60) AS std_minutes,
       min(prep_time_seconds / 60) AS min_minutes, max(prep_time_seconds / 60) AS max_minutes,
       (SELECT h FROM hours ORDER BY m DESC, h LIMIT 1) AS peak_hour,
       (SELECT h FROM hours ORDER BY n DESC, h LIMIT 1) AS busiest_hour,
       (SELECT max(n) FROM hours) AS busiest_hour_orders,
       (SELECT kitchen_id FROM kitchens ORDER BY m, kitchen_id LIMIT 1) AS fastest_kitchen,
       (SELECT min(m) / 60 FROM kitchens) AS fastest_minutes,
       (SELECT kitchen_id FROM kitchens ORDER BY m DESC, kitchen_id LIMIT 1) AS slowest_kitchen,
       (SELECT max(m) / 60 FROM kitchens) AS slowest_minutes,
       avg(len(items)) AS mean_items, max(len(items))::INT AS max_items, avg(subtotal) AS mean_subtotal,
       {_build_correlation_sql("len(items)", "prep_time_seconds")} AS corr_items,
       {_build_correlation_sql("subtotal", "prep_time_seconds")} AS corr_subtotal
FROM clean
"""

DESCRIBE_ORDERS = f"""
WITH {_MEASURES_CTE}
SELECT measure, count(x) AS n_values, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min,
       quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3, max(x) AS max
FROM (SELECT unnest(['prep_time_seconds', 'subtotal', 'num_items', 'unique_items']) AS measure)
LEFT JOIN measures USING (measure) GROUP BY measure
"""

COLUMN_PROFILE = f"WITH {CLEAN_CTE}" + " UNION ALL ".join(f"""
    SELECT '{raw_column}' AS column_name, count(*) - count({column}) AS n_null,
           100 * n_null / nullif(count(*), 0) AS null_pct, count(DISTINCT {column}) AS n_distinct
    FROM clean
    """ for raw_column, column in zip(RAW_FIELDS.split(", "), FIELDS.split(", ")))

PREP_HISTOGRAMS = _build_histogram_sql("prep_time_seconds", unit=60)

SUBTOTAL_HISTOGRAMS = _build_histogram_sql("subtotal", unit=1)

SUBTOTAL_PREP_GRID = f"""
WITH {CLEAN_CTE}
SELECT floor(subtotal / 5) * 5 AS subtotal_from, floor(prep_time_seconds / 60)::BIGINT AS prep_minute,
       count(*) AS n_orders
FROM clean WHERE subtotal IS NOT NULL GROUP BY ALL
"""

PREP_BY_HOUR = f"""
WITH {_DATED_CTE}
SELECT hour(activated_at_local)::INT AS hour, count(*) AS n_orders, avg(prep_time_seconds) / 60 AS mean_minutes
FROM dated GROUP BY ALL
"""

PREP_BY_WEEKDAY = f"""
WITH {_DATED_CTE}
SELECT (isodow(activated_at_local) - 1)::INT AS day_of_week, dayname(activated_at_local) AS day_name,
       isodow(activated_at_local) >= 6 AS is_weekend, count(*) AS n_orders, avg(prep_time_seconds) / 60 AS mean_minutes
FROM dated GROUP BY ALL
"""

PREP_BY_DATE = f"""
WITH {_DATED_CTE}
SELECT activated_at_local::DATE AS local_date, count(*) AS n_orders, avg(prep_time_seconds) AS mean_seconds,
       avg(prep_time_seconds) / 60 AS mean_minutes
FROM dated GROUP BY ALL
"""

KITCHEN_STATS = f"""
WITH {CLEAN_CTE}
SELECT kitchen_id, count(*) AS n_orders, avg(prep_time_seconds) AS mean_seconds,
       stddev_samp(prep_time_seconds) AS std_seconds,
       min(prep_time_seconds) AS min_seconds, max(prep_time_seconds) AS max_seconds,
       row_number() OVER (ORDER BY n_orders DESC, kitchen_id) AS volume_rank,
       row_number() OVER (ORDER BY mean_seconds DESC, kitchen_id) AS slowness_rank
FROM clean GROUP BY kitchen_id
"""

KITCHEN_TIME_PATTERNS = f"""
WITH {_DATED_CTE},
timed AS (SELECT *, hour(activated_at_local)::INT AS hour, isodow(activated_at_local) >= 6 AS is_weekend FROM dated),
levels AS (
    SELECT 'kitchen_hour' AS level, kitchen_id, hour, NULL AS is_weekend, prep_time_seconds FROM timed
    UNION ALL SELECT 'kitchen_weekend', kitchen_id, NULL, is_weekend, prep_time_seconds FROM timed
    UNION ALL SELECT 'kitchen', kitchen_id, NULL, NULL, prep_time_seconds FROM timed
    UNION ALL SELECT 'weekend', NULL, NULL, is_weekend, prep_time_seconds FROM timed
    UNION ALL SELECT 'total', NULL, NULL, NULL, prep_time_seconds FROM timed
)
SELECT level, kitchen_id, hour, is_weekend, count(*) AS n_orders, avg(prep_time_seconds) AS mean_seconds
FROM levels GROUP BY ALL
"""

SOURCE_SUMMARY = f"""
WITH {CLEAN_CTE}
SELECT import_source, count(*) AS n_orders, avg(prep_time_seconds) / 60 AS mean_minutes FROM clean GROUP BY ALL
"""

CORRELATION_MATRIX = f"""
WITH {_MEASURES_CTE},
names AS (SELECT ['prep_time_seconds', 'subtotal', 'num_items', 'unique_items', 'hour', 'day_of_week'] AS listed),
cells AS (SELECT measure_a, unnest(listed) AS measure_b FROM (SELECT unnest(listed) AS measure_a, listed FROM names)),
paired AS (
    SELECT a.measure AS measure_a, b.measure AS measure_b, a.x, b.x AS y
    FROM measures AS a JOIN measures AS b USING (order_id)
)
SELECT measure_a, measure_b, count(x + y) AS n_orders, {_build_correlation_sql("x", "y")} AS correlation
FROM cells LEFT JOIN paired USING (measure_a, measure_b) GROUP BY measure_a, measure_b
"""

PREP_BOX_PLOTS = f"""
WITH {CLEAN_CTE},
grouped AS (
    SELECT unnest(['all', 'weekday', 'kitchen', 'source']) AS dimension,
           unnest(['all', dayname(activated_at_local), kitchen_id, import_source]) AS group_name, prep_time_seconds
    FROM clean
),
{_build_box_plot_cte("dimension, group_name")}
SELECT * EXCLUDE mean_seconds FROM boxes
"""

PREP_BY_ITEM_COUNT = f"""
WITH {CLEAN_CTE}, grouped AS (SELECT len(items)::INT AS num_items, prep_time_seconds FROM clean), {_build_box_plot_cte("num_items")}
SELECT * FROM boxes WHERE num_items <= 10
UNION ALL BY NAME SELECT num_items, n_orders, mean_seconds FROM boxes WHERE num_items > 10
"""

PREP_BY_SUBTOTAL_QUARTILE = f"""
WITH {CLEAN_CTE},
priced AS (
    SELECT *, (SELECT quantile_cont(subtotal, [0, 0.25, 0.5, 0.75, 1]) FROM clean) AS edges
    FROM clean WHERE subtotal IS NOT NULL
),
grouped AS (
    SELECT CASE WHEN subtotal <= edges[2] THEN 1 WHEN subtotal <= edges[3] THEN 2
                WHEN subtotal <= edges[4] THEN 3 ELSE 4 END AS bin,
           ['Low', 'Medium-Low', 'Medium-High', 'High'][bin] AS subtotal_bin,
           edges[bin] AS lower_edge, edges[bin + 1] AS upper_edge, prep_time_seconds
    FROM priced
),
{_build_box_plot_cte("subtotal_bin, lower_edge, upper_edge")}
SELECT * EXCLUDE mean_seconds FROM boxes
"""

PREP_OUTLIERS = f"""
WITH {CLEAN_CTE}, grouped AS (SELECT * FROM clean), {_build_outlier_bounds_cte("kitchen_id")}
SELECT order_id, kitchen_id, prep_time_seconds, lower_fence, upper_fence,
       CASE WHEN prep_time_seconds < lower_fence THEN 'low' ELSE 'high' END AS side
FROM fenced WHERE NOT inside
"""
