"""Order column names and input schemas."""

PLACED_AT_COL = "activated_at"
PLACED_AT_LOCAL_COL = "activated_at_local"
COMPLETED_AT_COL = "cooking_or_pick_completed_at"
RAW_ITEMS_COL = "obfuscated_item_names"
LABEL_COL = "prep_time_seconds"
PREDICTION_COL = "predicted_prep_time_seconds"

# Position of a raw row in its export; lower values are earlier.
INGEST_SEQ_COL = "ingest_seq"

# The nine fields of a labelled order, as exported.
ORDER_FIELDS = (
    "order_id",
    PLACED_AT_COL,
    PLACED_AT_LOCAL_COL,
    COMPLETED_AT_COL,
    "import_source",
    "kitchen_id",
    RAW_ITEMS_COL,
    "subtotal",
    LABEL_COL,
)
TIMESTAMP_FIELDS = (PLACED_AT_COL, PLACED_AT_LOCAL_COL, COMPLETED_AT_COL)
NUMERIC_FIELDS = ("subtotal", LABEL_COL)
UNLABELLED_FIELDS = tuple(name for name in ORDER_FIELDS if name != LABEL_COL)

# Fields available when an order is placed. Scoring requires only these.
SCORING_FIELDS = tuple(name for name in UNLABELLED_FIELDS if name != COMPLETED_AT_COL)

# Parsed orders have the same fields, with the item list renamed to "items".
PARSED_FIELDS = tuple(
    "items" if name == RAW_ITEMS_COL else name for name in ORDER_FIELDS
)

# Parsed fields available when an order is placed, excluding the order id.
PLACEMENT_FIELDS = tuple(
    name
    for name in PARSED_FIELDS
    if name not in ("order_id", COMPLETED_AT_COL, LABEL_COL)
)

ORDER_FEED_SCHEMA = "message_seq BIGINT, received_at TIMESTAMP_NTZ, payload STRING"
PREDICTION_LOG_SCHEMA = f"log_seq BIGINT, order_id STRING, model_version STRING, predicted_at TIMESTAMP_NTZ, {PREDICTION_COL} DOUBLE"
PARSED_SCHEMA = (
    f"order_id STRING, {PLACED_AT_COL} TIMESTAMP_NTZ, {PLACED_AT_LOCAL_COL} TIMESTAMP_NTZ, {COMPLETED_AT_COL} TIMESTAMP_NTZ, "
    f"import_source STRING, kitchen_id STRING, items ARRAY<STRING>, subtotal DOUBLE, {LABEL_COL} DOUBLE"
)
