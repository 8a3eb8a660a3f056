"""Parse JSON orders using the declared schema."""

from pyspark.sql import Column
from pyspark.sql.functions import from_json, regexp_replace, to_json, when

from prepcast.functions.strict_json import STRICT_JSON_OPTIONS, is_object
from prepcast.sources.schemas import NUMERIC_FIELDS, ORDER_FIELDS

# Numeric fields are parsed as variants to distinguish 12.5 from "12.5". String fields receive non-string
# values as JSON text, so a native item array and a JSON-encoded one are indistinguishable.
_FIELDS = ", ".join(
    f"{name}: {'variant' if name in NUMERIC_FIELDS else 'string'}"
    for name in ORDER_FIELDS
)

# Spark normalises unquoted floats in string fields, so the ids 1.10 and 1.1, or 12345e67 and 1.2345E71, would collide.
_TEXT_FIELDS = "|".join(name for name in ORDER_FIELDS if name not in NUMERIC_FIELDS)
_NUMERIC_TEXT_FIELD_PATTERN = rf'("(?:{_TEXT_FIELDS})"[ \t\r\n]*+:[ \t\r\n]*+)(-?[0-9]++[.eE][-+.eE0-9]++|-0(?![0-9]))'


def _quote_numeric_text_fields(json_col: Column) -> Column:
    """Quote float and negative-zero literals in string fields. Assumes valid JSON."""
    return regexp_replace(json_col, _NUMERIC_TEXT_FIELD_PATTERN, '$1"$2"')


def parse_order(json_col: Column) -> Column:
    """Parse a single JSON object into an order struct, returning null for any other input."""
    return when(
        is_object(json_col),
        from_json(
            _quote_numeric_text_fields(json_col),
            f"struct<{_FIELDS}>",
            STRICT_JSON_OPTIONS,
        ),
    )


def parse_order_array(json_col: Column) -> Column:
    """Parse a JSON array of orders. The input must already be validated as an array of objects."""
    return from_json(
        _quote_numeric_text_fields(json_col),
        f"array<struct<{_FIELDS}>>",
        STRICT_JSON_OPTIONS,
    )


def raw_order_columns(order: Column) -> list[Column]:
    """Extract the nine raw columns from an order struct. Numeric fields accept only JSON numbers."""
    return [
        (
            to_json(order[name]).try_cast("double")
            if name in NUMERIC_FIELDS
            else order[name]
        ).alias(name)
        for name in ORDER_FIELDS
    ]
