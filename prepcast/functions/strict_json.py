"""Strict JSON parsing built on ``from_json``.

Parser options disable single quotes and NaN, but ``from_json`` always stops after the first value and
ignores trailing content. To detect this, the input is parsed as ``[<text>, <sentinel>]``. The sentinel is
a hash of the input, so the input cannot contain it. The input is exactly one JSON value if and only if
the result has two elements and the second is the sentinel.

``from_json`` also continues after a syntax error inside a field that it converts. Objects are therefore
validated first, using a schema that skips all of their fields.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    concat,
    flatten,
    forall,
    from_json,
    get,
    isnotnull,
    lit,
    map_keys,
    size,
    split,
    transform,
    when,
    xxhash64,
)

from prepcast.functions.values import let

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_NON_BLANK_PATTERN = r"[^ \t\r\n]"
_ARRAY_START_PATTERN = r"\A[ \t\r\n]*\["


def _parse_with_sentinel(
    text: Column, data_type: str, wrapper: tuple[str, str], unwrap: Callable
) -> Column:
    """Parse ``text`` as ``data_type``. ``wrapper`` encodes the sentinel as that type and ``unwrap`` extracts it."""
    sentinel = xxhash64(text).cast("string")
    payload = concat(
        lit("["), text, lit("," + wrapper[0]), sentinel, lit(wrapper[1] + "]")
    )
    return let(
        from_json(payload, f"array<{data_type}>", STRICT_JSON_OPTIONS),
        lambda parsed: when(
            (size(parsed) == 2) & (unwrap(get(parsed, 1)) == sentinel), get(parsed, 0)
        ),
    )


def parse_string_array(text: Column) -> Column:
    """Parse a JSON array, serialising non-string elements as compact JSON. Return null for any other input."""
    return _parse_with_sentinel(
        text, "array<string>", ('["', '"]'), lambda sentinel: get(sentinel, 0)
    )


def is_object(text: Column) -> Column:
    return _parse_with_sentinel(
        text,
        "struct<_seal: string>",
        ('{"_seal":"', '"}'),
        lambda sentinel: sentinel["_seal"],
    ).isNotNull()


def _is_array_of_objects(text: Column) -> Column:
    objects = _parse_with_sentinel(
        text,
        "array<struct<_seal: string>>",
        ('[{"_seal":"', '"}]'),
        lambda sentinel: get(sentinel, 0)["_seal"],
    )
    return forall(objects, isnotnull)


def as_array_of_objects(content: Column) -> Column:
    """Normalise a JSON object, array of objects or JSON Lines to a JSON array string. Return null for other input."""

    def wrap_in_array(text: Column) -> Column:
        return concat(lit("["), text, lit("]"))

    joined_lines = let(
        F.filter(split(content, "\n"), lambda line: line.rlike(_NON_BLANK_PATTERN)),
        lambda lines: when(
            forall(lines, is_object), wrap_in_array(array_join(lines, ","))
        ),
    )
    return (
        when(
            content.rlike(_ARRAY_START_PATTERN),
            when(_is_array_of_objects(content), content),
        )
        .when(is_object(content), wrap_in_array(content))
        .otherwise(joined_lines)
    )


def field_names(text: Column) -> Column:
    """Return the field names of all objects in a JSON array, including duplicates."""
    return flatten(
        transform(
            from_json(text, "array<map<string, string>>"), lambda obj: map_keys(obj)
        )
    )
