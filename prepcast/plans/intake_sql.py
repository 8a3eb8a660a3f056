"""DuckDB SQL equivalents of the queries in ``intake``."""

from prepcast.plans.inputs_sql import (
    CLEAN_CTE,
    FIELDS,
    FOLDS_CTE,
    HAS_KEYS,
    PARSED_CTE,
    RAW_FIELDS,
    SPLIT_CTE,
    TYPED_FIELDS,
    VALID_CTE,
    VALID_NEW_CTE,
    json_type_sql,
    finite_or_null_sql,
    extract_raw_fields_sql,
)

_AUDITED_CTE = rf"""
cut AS (
    SELECT file_id, file_name, {json_type_sql("body")} AS kind,
           CASE kind
               WHEN 'OBJECT' THEN [body]
               WHEN 'ARRAY' THEN list_transform(json_extract(body, '$[*]'), lambda part: part::VARCHAR)
               ELSE list_filter(string_split(coalesce(body, ''), chr(10)), lambda l: regexp_matches(l, '[^ \t\r]'))
           END AS parts
    FROM order_files
),
keyed AS (
    SELECT *, list_filter(parts, lambda part: {json_type_sql("part")} = 'OBJECT') AS objects,
           flatten(list_transform(objects, lambda part: json_keys(part))) AS names,
           list_filter({sorted(RAW_FIELDS.split(", "))}, lambda name: NOT list_contains(names, name)) AS absent
    FROM cut
),
audited AS (
    SELECT *, CASE WHEN len(objects) < len(parts) THEN 'malformed'
                   WHEN len(parts) = 0 OR kind = 'OBJECT' AND len(names) = 0 THEN 'empty'
                   WHEN len(absent) > 0 THEN 'missing_fields' ELSE 'ok' END AS status
    FROM keyed
)"""

_LOADED_CTE = f"""{_AUDITED_CTE},
records AS (
    SELECT file_id, generate_subscripts(objects, 1)::INT AS record_no, unnest(objects) AS record
    FROM audited WHERE status = 'ok'
),
loaded AS (
    SELECT file_id, record_no, {TYPED_FIELDS} FROM (SELECT file_id, record_no, {extract_raw_fields_sql("record")} FROM records)
)"""

LOAD_ORDER_FILES = f"WITH {_LOADED_CTE} SELECT * FROM loaded"

ORDER_FILE_AUDIT = f"""
WITH {_AUDITED_CTE}
SELECT file_id, file_name, status,
       CASE WHEN status IN ('empty', 'malformed') THEN 0 ELSE len(objects) END AS n_records,
       CASE WHEN status = 'missing_fields' THEN absent ELSE [] END AS missing_fields
FROM audited
"""

MERGE_ORDER_FILES = f"""
WITH {VALID_CTE}, {_LOADED_CTE}
SELECT {FIELDS}, file_id FROM (SELECT * FROM valid UNION ALL BY NAME SELECT * FROM loaded) WHERE {HAS_KEYS}
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY file_id NULLS FIRST, record_no) = 1
"""

PREPARE_TRAINING_DATA = f"WITH {SPLIT_CTE} SELECT {FIELDS}, split FROM divided"

VALIDATE_NEW_ORDERS = f"WITH {VALID_NEW_CTE} SELECT * FROM valid_new"


def _build_null_count_sql(table: str, column: str) -> str:
    value_expr = (
        finite_or_null_sql(column)
        if column in ("subtotal", "prep_time_seconds")
        else column
    )
    return f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS n_rows,
           count(*) - count({value_expr}) AS n_null, 100 * n_null / nullif(n_rows, 0) AS null_pct
    FROM {table}
    """


NULL_AUDIT = " UNION ALL ".join(
    _build_null_count_sql(table, column)
    for table in ("kitchen_orders", "new_orders")
    for column in RAW_FIELDS.split(", ")
    if (table, column) != ("new_orders", "prep_time_seconds")
)

DUPLICATE_ORDERS = f"""
WITH copies AS (
    SELECT * REPLACE ({finite_or_null_sql("subtotal")} AS subtotal, {finite_or_null_sql("prep_time_seconds")} AS prep_time_seconds)
    FROM kitchen_orders WHERE {HAS_KEYS}
)
SELECT order_id, arg_min(kitchen_id, ingest_seq) AS kitchen_id, count(*) AS n_rows, min(ingest_seq) AS kept_seq,
       max(ingest_seq) AS last_seq, count(DISTINCT row({RAW_FIELDS})) AS n_variants
FROM copies GROUP BY order_id HAVING count(*) > 1
"""

QUALITY_REPORT = f"""
WITH {VALID_CTE}
SELECT count(*) AS n_orders,
       count(*) FILTER (len(items) = 0) AS n_empty_items,
       count(*) FILTER (subtotal <= 0) AS n_nonpositive_subtotal,
       count(*) - count(activated_at) AS n_bad_activated_at,
       count(*) - count(activated_at_local) AS n_bad_activated_at_local,
       count(*) - count(cooking_or_pick_completed_at) AS n_bad_completed_at
FROM valid
"""

CLEANING_REPORT = f"""
WITH {PARSED_CTE},
judged AS (
    SELECT CASE WHEN NOT ({HAS_KEYS}) THEN 1
                WHEN row_number() OVER (PARTITION BY order_id, kitchen_id IS NULL ORDER BY ingest_seq) > 1 THEN 2
                WHEN coalesce(prep_time_seconds, 0) <= 0 THEN 3
                WHEN prep_time_seconds NOT BETWEEN 60 AND 7200 THEN 4
                WHEN cooking_or_pick_completed_at < activated_at THEN 5 ELSE 6 END AS verdict
    FROM parsed
)
SELECT step, rule,
       (SELECT count(*) FROM judged WHERE verdict = step) AS n_rows,
       (SELECT count(*) FROM judged WHERE verdict > step OR verdict = 6) AS n_left
FROM (VALUES (1, 'null_key'), (2, 'duplicate'), (3, 'nonpositive_prep'), (4, 'prep_out_of_range'),
             (5, 'completed_before_activated'), (6, 'kept')) AS rules(step, rule)
"""

FIRST_ORDERS = f"""
WITH {CLEAN_CTE}
SELECT (row_number() OVER (ORDER BY ingest_seq))::INT AS position, ingest_seq, {FIELDS}
FROM clean ORDER BY ingest_seq LIMIT 10
"""

TIME_SERIES_FOLDS = (
    f"WITH {FOLDS_CTE} SELECT fold, order_id, time_rank, role FROM folds"
)

INCONSISTENT_ORDERS = f"""WITH {CLEAN_CTE},
gaps AS (
    SELECT order_id, kitchen_id, date_diff('second', activated_at, activated_at_local) AS shift,
           prep_time_seconds - date_diff('second', activated_at, cooking_or_pick_completed_at) AS label_gap_seconds
    FROM clean
),
clocks AS (
    SELECT DISTINCT ON (kitchen_id) kitchen_id, shift AS usual
    FROM gaps WHERE shift IS NOT NULL GROUP BY kitchen_id, shift ORDER BY count(*) DESC, shift
)
SELECT order_id, kitchen_id, label_gap_seconds, shift - usual AS clock_gap_seconds,
       abs(label_gap_seconds) > 1 IS TRUE AS bad_label, abs(clock_gap_seconds) > 3600 IS TRUE AS bad_clock
FROM gaps LEFT JOIN clocks USING (kitchen_id) WHERE bad_label OR bad_clock"""
