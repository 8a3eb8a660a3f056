"""Shared expressions and CTEs for the DuckDB SQL queries."""

FIELDS = (
    "order_id, activated_at, activated_at_local, cooking_or_pick_completed_at, "
    "import_source, kitchen_id, items, subtotal, prep_time_seconds"
)
RAW_FIELDS = FIELDS.replace("items", "obfuscated_item_names")


def parse_timestamp_sql(expr: str) -> str:
    pattern = r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?"
    has_valid_format = f"regexp_full_match({expr}, '{pattern}') AND {expr} > '0001'"
    return f"CASE WHEN {has_valid_format} THEN try_cast({expr} AS TIMESTAMP) END"


def finite_or_null_sql(expr: str) -> str:
    return f"CASE WHEN isfinite({expr}) THEN {expr} END"


def json_type_sql(expr: str) -> str:
    return f"json_type(CASE WHEN json_valid({expr}) THEN {expr} END)"


def fill_null_items_sql(expr: str) -> str:
    return f"coalesce(list_transform({expr}, lambda name: coalesce(name, 'None')), [])"


def parse_items_sql(expr: str) -> str:
    return fill_null_items_sql(
        f"json_extract_string(CASE WHEN {json_type_sql(expr)} = 'ARRAY' THEN {expr} END, '$[*]')"
    )


def extract_raw_fields_sql(json_expr: str) -> str:
    """Build a SELECT list that extracts the nine raw order columns from a JSON object."""

    def extract_field(name: str) -> str:
        value_expr = f"json_extract_string({json_expr}, '{name}')"
        if name not in ("subtotal", "prep_time_seconds"):
            return value_expr
        return f"CASE WHEN json_type({json_expr}, '{name}') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN {value_expr}::DOUBLE END"

    return ", ".join(
        f"{extract_field(name)} AS {name}" for name in RAW_FIELDS.split(", ")
    )


TYPED_IDS_AND_TIMES = f"""
    order_id,
    {parse_timestamp_sql("activated_at")} AS activated_at,
    {parse_timestamp_sql("activated_at_local")} AS activated_at_local,
    {parse_timestamp_sql("cooking_or_pick_completed_at")} AS cooking_or_pick_completed_at,
    import_source, kitchen_id
"""

TYPED_FIELDS = f"""
    {TYPED_IDS_AND_TIMES},
    {parse_items_sql("obfuscated_item_names")} AS items,
    {finite_or_null_sql("subtotal")} AS subtotal,
    {finite_or_null_sql("prep_time_seconds")} AS prep_time_seconds
"""

HAS_KEYS = "order_id IS NOT NULL AND kitchen_id IS NOT NULL"
IS_FIRST_OCCURRENCE = (
    "row_number() OVER (PARTITION BY order_id ORDER BY ingest_seq) = 1"
)
HAS_VALID_LABEL = "prep_time_seconds BETWEEN 60 AND 7200 AND (cooking_or_pick_completed_at < activated_at) IS NOT TRUE"

PARSED_CTE = f"parsed AS (SELECT ingest_seq, {TYPED_FIELDS} FROM kitchen_orders)"

VALID_CTE = f"{PARSED_CTE}, valid AS (SELECT * FROM parsed WHERE {HAS_KEYS} QUALIFY {IS_FIRST_OCCURRENCE})"

CLEAN_CTE = f"{VALID_CTE}, clean AS (SELECT * FROM valid WHERE {HAS_VALID_LABEL})"

SPLIT_CTE = f"""{CLEAN_CTE},
ranked AS (
    SELECT *, row_number() OVER (ORDER BY activated_at NULLS LAST, order_id) AS time_rank, count(*) OVER () AS n_clean
    FROM clean
),
divided AS (
    SELECT *, CASE WHEN time_rank <= floor(0.7::DOUBLE * n_clean) THEN 'train'
                   WHEN time_rank <= floor(0.85::DOUBLE * n_clean) THEN 'val' ELSE 'test' END AS split
    FROM ranked
),
train AS (SELECT * FROM divided WHERE split = 'train')
"""

FOLDS_CTE = f"""{SPLIT_CTE},
in_folds AS (SELECT *, unnest([1, 2, 3, 4, 5]) AS fold, (SELECT count(*) FROM train) AS m FROM train),
folds AS (
    SELECT *, CASE WHEN time_rank > m - (6 - fold) * (m // 6) THEN 'val' ELSE 'train' END AS role
    FROM in_folds WHERE m >= 6 AND time_rank <= m - (5 - fold) * (m // 6)
)
"""

VALID_NEW_CTE = f"""valid_new AS (
    SELECT {TYPED_IDS_AND_TIMES}, {fill_null_items_sql("obfuscated_item_names")} AS items,
           {finite_or_null_sql("subtotal")} AS subtotal, ingest_seq
    FROM new_orders WHERE {HAS_KEYS} QUALIFY {IS_FIRST_OCCURRENCE}
)"""
