"""Arrow fast path for parsing batches of JSON orders whose fields match the declared types."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyarrow.json import ParseOptions, ReadOptions, read_json

from prepcast.sources.schemas import NUMERIC_FIELDS, ORDER_FIELDS

PLAIN_ORDER_TYPE = pa.struct(
    {
        name: pa.float64() if name in NUMERIC_FIELDS else pa.string()
        for name in ORDER_FIELDS
    }
)


def read_plain_orders(required: Sequence[str], texts: Sequence[bytes]) -> pa.Array:
    """Parse the raw fields of each record, returning null for records that must fall back to ``parse_order``.

    The whole batch falls back if any record has a syntax error, a duplicate or unknown key, or a type mismatch.
    A single record falls back if a ``required`` field is null, or a number is non-finite or negative zero.
    """
    json_lines = b"\n".join(texts)
    all_nulls = pa.nulls(len(texts), PLAIN_ORDER_TYPE)
    parse_options = ParseOptions(
        pa.schema(PLAIN_ORDER_TYPE),
        newlines_in_values=True,
        unexpected_field_behavior="error",
    )
    try:
        orders = read_json(
            pa.BufferReader(json_lines),
            ReadOptions(use_threads=False, block_size=len(json_lines) + 1),
            parse_options,
        )
        orders.validate(full=True)
    except pa.ArrowInvalid:
        return all_nulls
    if len(orders) != len(texts):
        return all_nulls
    numbers = np.array(
        [orders[name].fill_null(0).to_numpy() for name in NUMERIC_FIELDS]
    )
    needs_fallback = (
        ~np.isfinite(numbers) | ((numbers == 0) & np.signbit(numbers))
    ).any(axis=0)
    for name in required:
        needs_fallback |= orders[name].is_null().to_numpy()
    arrays = [column.combine_chunks() for column in orders.columns]
    return pa.StructArray.from_arrays(
        arrays, fields=list(PLAIN_ORDER_TYPE), mask=pa.array(needs_fallback)
    )
