"""Tests for batch parsing of plain JSON objects. The edge-case and malformed inputs are synthetic."""

import json

import pytest

from prepcast.sources.order_json import parse_order, raw_order_columns
from prepcast.sources.plain_objects import read_plain_orders
from prepcast.sources.tables import create_small_df
from tests.support import collect_rows

REQUIRED_FIELDS = ("order_id",)


def test_plain_objects_match_spark_parser(spark):
    order_ids = ["", "é🔥", '"}\\\n\0', "2025-01-01 10:00:00", '"order_id": 1.10']
    subtotals = [
        "0",
        "12.50",
        "-1E-3",
        "9007199254740993",
        "0.1234567890123456789012345678901234567890123",
        "null",
    ]
    texts = [
        f'{{"subtotal": {subtotal},\n"order_id": {json.dumps(order_id)}}}'
        for order_id in order_ids
        for subtotal in subtotals
    ]
    json_df = create_small_df(spark, [(text,) for text in texts], "text STRING")
    expected = collect_rows(
        json_df.select(*raw_order_columns(parse_order(json_df.text)))
    )
    assert (
        read_plain_orders(
            REQUIRED_FIELDS, [text.encode() for text in texts]
        ).to_pylist()
        == expected
    )


@pytest.mark.parametrize(
    "rest",
    [
        *(
            b'"a", "subtotal": ' + number
            for number in (
                b"NaN",
                b"-Infinity",
                b"1e999",
                b"-0",
                b'"1.5"',
                b"01",
                b"1.",
            )
        ),
        *(
            b"1.10",
            b"true",
            b"null",
            b'["a"]',
            b'"\xff"',
            b'"\\udc00"',
            b'"\t"',
            b"'a'",
        ),
        *(
            b'"a",',
            b'"a", "order_id": "b"',
            b'"a", "note": NaN',
            b'"a"\0',
            b'"a" /* note */',
        ),
    ],
)
def test_unsupported_object_returns_null(rest):
    assert (
        read_plain_orders(
            REQUIRED_FIELDS, [b'{"order_id": "b"}', b'{"order_id": ' + rest + b"}"]
        )[1].as_py()
        is None
    )
