"""Tests for parsing timestamps, item lists and JSON orders. The malformed inputs are synthetic."""

import json
import random
from datetime import datetime

import pytest
from pyspark.sql.functions import col, size

from prepcast.functions.items import item_terms, items_from_text, modal_item
from prepcast.functions.times import parse_time
from prepcast.operators.cleaning import parse_orders
from prepcast.sources.order_files import audit_files
from prepcast.sources.order_json import parse_order, raw_order_columns
from prepcast.sources.tables import create_small_df
from tests.made_up import order
from tests.support import collect_column_by_key, collect_rows


def evaluate(spark, column_fn, texts):
    df = create_small_df(spark, zip(texts), "text STRING")
    return collect_column_by_key(
        df.withColumn("result", column_fn(col("text"))), "text", "result"
    )


def test_parse_time_accepts_only_valid_timestamps_in_exact_format(spark):
    valid = {
        "2024-02-29 23:59:59": datetime(2024, 2, 29, 23, 59, 59),
        "2025-03-09 02:30:00.5": datetime(2025, 3, 9, 2, 30, 0, 500_000),
        "0001-01-01 00:00:00.000001": datetime(1, 1, 1, 0, 0, 0, 1),
    }
    invalid = [
        *(
            None,
            "",
            "2025-02-29 10:00:00",
            "2025-03-01 24:00:00",
            "2025-03-01 10:00:60",
            "2025-3-1 10:00:00",
        ),
        *(
            "2025-03-01T10:00:00",
            "2025-03-01 10:00:00Z",
            "2025-03-01 10:00:00.",
            "2025-03-01 10:00:00.1234567",
        ),
        *(
            " 2025-03-01 10:00:00",
            "2025-03-01 10:00:00\n",
            "2025-03-01",
            "0000-01-01 00:00:00",
            "٢٠٢٥-03-01 10:00:00",
        ),
    ]
    expected = valid | dict.fromkeys(invalid)
    assert evaluate(spark, parse_time, expected) == expected


def test_items_are_parsed_only_from_strict_json_arrays(spark):
    valid = {
        '["a", "a", " b"]': ["a", "a", " b"],
        ' \n["caf\\u00e9", "\\ud83d\\udd25", "12\\"", "a\\", \\"b"]\t': [
            "café",
            "🔥",
            '12"',
            'a", "b',
        ],
        '[1, 2.5, null, true, "c", ""]': ["1", "2.5", "None", "true", "c", ""],
        '[["a", 1], {"b" : [ ]}]': ['["a",1]', '{"b":[]}'],
        '["x]", "[y"]': ["x]", "[y"],
    }
    empty_or_invalid = [
        *(
            None,
            "",
            "[]",
            "null",
            "7",
            '"a"',
            '{"a": 1}',
            '["a"',
            "['a']",
            '["a",]',
            "[NaN]",
            "[01]",
            '["a\tb"]',
        ),
        *(
            '["a"] junk',
            '["a"]]',
            '["a"],["b"]',
            '["a"] ["b"]',
            '["a"], ["b"]] x',
            '["a"] // note',
            '["\\x"]',
        ),
    ]
    expected = valid | dict.fromkeys(empty_or_invalid, [])
    assert evaluate(spark, items_from_text, expected) == expected


def test_very_long_item_list_is_not_truncated(spark):
    names = [f'dish "{number}"' for number in range(30_000)] + ["é\\" * 100_000]
    assert list(evaluate(spark, items_from_text, [json.dumps(names)]).values()) == [
        names
    ]


@pytest.mark.parametrize(
    ("text", "field", "expected"),
    [
        ('{"subtotal": 12}', "subtotal", 12.0),
        ('{"subtotal": 1.25e1}', "subtotal", 12.5),
        ('{"subtotal": "12.5", "order_id": "a"}', "subtotal", None),
        ('{"subtotal": 1e999}', "subtotal", None),
        ('{"subtotal": true}', "subtotal", None),
        ('{"subtotal": [1]}', "subtotal", None),
        ('{"subtotal": {"a": 1, "a": 2}, "order_id": "a"}', "order_id", "a"),
        ('{"subtotal": 1, "subtotal": 2}', "subtotal", 2.0),
        ('{"order_id": "a", "order_id": null}', "order_id", None),
        ('{"ORDER_ID": "a"}', "order_id", None),
        ('{"order\\u005fid": "a"}', "order_id", "a"),
        ('{"order_id": 17}', "order_id", "17"),
        ('{"order_id": 12345e67}', "order_id", "12345e67"),
        ('{"order_id": -0, "kitchen_id" :\n1.10}', "kitchen_id", "1.10"),
        ('{"order_id": -0, "kitchen_id": 1.10}', "order_id", "-0"),
        ('{"order_id": "\\"kitchen_id\\": 1.50"}', "order_id", '"kitchen_id": 1.50'),
        ('{"order_id": 1.e5}', "order_id", None),
        ('{"import_source": {"a": [1, 2]}}', "import_source", '{"a":[1,2]}'),
        ('{"obfuscated_item_names": ["a", null, 3]}', "items", ["a", "None", "3"]),
        ('{"obfuscated_item_names": "[\\"a\\"]"}', "items", ["a"]),
        ('{"order_id": "a"} {"order_id": "b"}', "order_id", None),
        ('[{"order_id": "a"}]', "order_id", None),
        ('{"order_id": "a", "subtotal": NaN}', "order_id", None),
        ('{"order_id": "a", "note": [1,]}', "order_id", None),
    ],
)
def test_parses_json_order_fields(spark, text, field, expected):
    raw_df = create_small_df(spark, [(text,)], "text STRING").select(
        parse_order(col("text")).alias("order")
    )
    assert (
        parse_orders(raw_df.select(*raw_order_columns(col("order")))).first()[field]
        == expected
    )


def test_audit_assigns_expected_status_to_each_file_layout(spark):
    record = json.dumps(order())
    bodies_by_status = {
        "ok": [
            record,
            f"[{record}, {{}}]",
            f"{record}\r\n \n{record}\n",
            json.dumps(dict.fromkeys(order()), indent=2),
        ],
        "empty": [None, "", " \n\t", "[ ]", "{}"],
        "missing_fields": [
            '{"a": 1}',
            "{}\n{}",
            "[{}]",
            record.replace("subtotal", "Subtotal"),
        ],
        "malformed": [
            *(
                record + record,
                f"{record},\n{record}",
                f"{record}\n[{record}]",
                f"[{record}]\n[{record}]",
                f"[{record}, null]",
                f"[{record}, 1]",
            ),
            *(
                f"[[{record}]]",
                f"{record}\n{record[:-1]}",
                json.dumps([record]),
                "null",
                "\u00a0",
                f'[{record}, ""]',
            ),
        ],
    }
    files = [
        (status, body) for status, bodies in bodies_by_status.items() for body in bodies
    ]
    rows = [(file_id, *file) for file_id, file in enumerate(files)]
    audit_df = audit_files(
        create_small_df(spark, rows, "file_id BIGINT, file_name STRING, body STRING")
    )
    assert [
        files[row["file_id"]]
        for row in collect_rows(audit_df)
        if row["status"] != row["file_name"]
    ] == []


def test_terms_are_unigrams_and_bigrams_across_items(spark):
    expected = {
        '["GN87 Stir-Fry! a", "Crème"]': [
            "gn87",
            "stir",
            "fry",
            "crème",
            "gn87 stir",
            "stir fry",
            "fry crème",
        ],
        '["Tea"]': ["tea"],
        '["a", "🔥"]': [],
        "[]": [],
    }
    orders_df = create_small_df(spark, zip(expected), "text STRING").withColumn(
        "items", items_from_text(col("text"))
    )
    assert (
        collect_column_by_key(
            orders_df.withColumn("terms", item_terms("items")), "text", "terms"
        )
        == expected
    )


def test_modal_item_breaks_ties_lexicographically(spark):
    expected = {
        '["c", "b", "a", "c", "b"]': {"item": "b", "count": 2},
        "[]": {"item": None, "count": 0},
    }
    assert (
        evaluate(spark, lambda text: modal_item(items_from_text(text)), expected)
        == expected
    )


def generate_mutations(text, count):
    """Return distinct fuzzed variants of valid JSON, each with up to two edits using JSON-significant characters."""
    rng, mutations = random.Random(3), set()
    while len(mutations) < count:
        mutated = text
        for _ in range(rng.randrange(1, 3)):
            pos = rng.randrange(len(mutated) + 1)
            mutated = (
                mutated[:pos]
                + rng.choice(["", *"[]{},:\"\\ \n1'"])
                + mutated[pos + rng.randrange(2) :]
            )
        mutations.add(mutated)
    return sorted(mutations)


def loads_or_none(text):
    try:
        return json.loads(text)
    except ValueError:
        return None


def test_fuzzed_item_lists_match_python_json_parser(spark):
    texts = generate_mutations('["a", "b\\"", 10, [2], {"c": null}]', 3000)
    actual = evaluate(spark, lambda text: size(items_from_text(text)), texts)
    assert actual == {
        text: len(value) if isinstance(value := loads_or_none(text), list) else 0
        for text in texts
    }


@pytest.mark.parametrize("layout", ["{0}", "[{0}, {0}]", "{0}\n{0}\n"])
def test_fuzzed_files_match_python_json_parser(spark, layout):
    def parse_objects(body):
        document = loads_or_none(body)
        lines = [loads_or_none(line) for line in body.split("\n") if line.strip()]
        records = (
            document
            if isinstance(document, list)
            else lines if document is None else [document]
        )
        return records if all(isinstance(record, dict) for record in records) else []

    bodies = generate_mutations(
        layout.format('{"subtotal": 1, "order_id": ["a"], "x": {"y": "z"}}'), 2000
    )
    rows = [(file_id, body, body) for file_id, body in enumerate(bodies)]
    files_df = create_small_df(
        spark, rows, "file_id BIGINT, file_name STRING, body STRING"
    )
    for row in collect_rows(audit_files(files_df, required=("order_id", "subtotal"))):
        objects = parse_objects(row["file_name"])
        missing_fields = (
            sorted({"order_id", "subtotal"}.difference(*objects)) if objects else []
        )
        assert (row["n_records"], row["missing_fields"]) == (
            len(objects),
            missing_fields,
        ), row["file_name"]


def test_fuzzed_messages_match_python_json_parser(spark):
    texts = generate_mutations(
        '{"subtotal": [1, 2], "order_id": "a\\n", "obfuscated_item_names": ["a", 1, "b"]}',
        4000,
    )
    actual = evaluate(spark, lambda text: parse_order(text).isNotNull(), texts)
    assert actual == {text: isinstance(loads_or_none(text), dict) for text in texts}
