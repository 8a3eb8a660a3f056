"""Tests for tool call linking and argument validation, using synthetic conversations and tools."""

import pytest
from pyspark.sql.functions import lit

from prepcast.errors import InputError
from prepcast.llm.argument_schemas import (
    MAX_DEPTH,
    canonical_json,
    read_json,
    validate_schema,
    find_violations,
)
from prepcast.llm.tool_calls import TOOL_CALLS_TYPE, link_tool_calls, toposort_calls
from prepcast.sources.tables import create_small_df

MESSAGE_SCHEMA = f"conv_id long, turn long, role string, text string, tool_calls {TOOL_CALLS_TYPE}, tool_call_id string"
TOOL_SCHEMAS = {
    "clock": True,
    "cook": {
        "type": "object",
        "properties": {
            "dish": {"type": "string"},
            "servings": {"type": "integer", "minimum": 1},
        },
        "required": ["dish"],
        "additionalProperties": False,
    },
}


def make_tool_call(call_id, *depends_on, name="clock", arguments=None):
    return {
        "id": call_id,
        "name": name,
        "arguments": arguments,
        "depends_on": list(depends_on) or None,
    }


def make_tool_call_message(conv_id, turn, *calls):
    return conv_id, turn, "assistant", None, list(calls), None


def result(conv_id, turn, call_id, text="done"):
    return conv_id, turn, "tool", text, None, call_id


MESSAGES = [
    (1, 0, "user", 'Two "crêpes"\n\x1f', None, None),
    make_tool_call_message(
        1,
        1,
        make_tool_call(
            "b",
            "a",
            name="cook",
            arguments='{ "servings": 2.0, "dish": "cr\\u00eape" }',
        ),
        make_tool_call("a"),
    ),
    result(1, 2, "b"),
    result(1, 3, "a", "noon"),
    make_tool_call_message(1, 4, make_tool_call("c", "b")),
    result(1, 5, "c"),
    make_tool_call_message(
        2,
        1,
        make_tool_call("x", "y"),
        make_tool_call("y", "x"),
        make_tool_call("z", "y"),
        make_tool_call("late", "next"),
        make_tool_call("a", "gone", None),
        None,
    ),
    make_tool_call_message(
        2,
        2,
        make_tool_call("next", name="fly"),
        make_tool_call("cut", arguments='{"a":'),
        make_tool_call("bad", name="cook", arguments="{}"),
    ),
    *(
        result(2, 3, call_id)
        for call_id in ("x", "y", "z", "late", "next", "cut", "bad", "bad", "b")
    ),
    *[make_tool_call_message(3, 1, make_tool_call("hot")), result(3, 2, "hot")] * 200,
    make_tool_call_message(4, 1, make_tool_call(None, name=None)),
    result(4, 2, None, None),
    (4, None, None, "long " * 100_000, [], None),
    make_tool_call_message(None, 1, make_tool_call("a", "gone")),
    result(None, 2, "a"),
]


@pytest.fixture(scope="module")
def events(spark):
    messages_df = create_small_df(spark, MESSAGES, MESSAGE_SCHEMA).repartition(3)
    conflicting_columns = dict.fromkeys(
        ["step", "kind", "json", "event", "call_id"], lit("mine")
    )
    rows = (
        link_tool_calls(messages_df.withColumns(conflicting_columns), TOOL_SCHEMAS)
        .orderBy("turn", "step")
        .collect()
    )
    return {
        conv_id: [row for row in rows if row.conv_id == conv_id]
        for conv_id in (1, 2, 3, 4, None)
    }


def test_emits_canonical_json_in_dependency_order(events):
    assert all(row.valid for row in events[1])
    assert [row.json for row in events[1]] == [
        '{"content":"Two \\"crêpes\\"\\n\\u001f","role":"user","type":"message"}',
        '{"content":"","role":"assistant","type":"message"}',
        '{"arguments":{},"depends_on":[],"id":"a","name":"clock","role":"assistant","type":"call"}',
        '{"content":"noon","id":"a","role":"tool","type":"result"}',
        '{"arguments":{"dish":"crêpe","servings":2},"depends_on":["a"],"id":"b","name":"cook","role":"assistant",'
        '"type":"call"}',
        '{"content":"done","id":"b","role":"tool","type":"result"}',
        '{"content":"","role":"assistant","type":"message"}',
        '{"arguments":{},"depends_on":["b"],"id":"c","name":"clock","role":"assistant","type":"call"}',
        '{"content":"done","id":"c","role":"tool","type":"result"}',
    ]


def test_reports_all_errors_and_scopes_call_ids_to_conversation(events):
    assert [(row.call_id, row.problems) for row in events[2] if not row.valid] == [
        ("late", ["unknown_dependency"]),
        ("a", ["missing_result", "unknown_dependency"]),
        *((call_id, ["dependency_cycle"]) for call_id in "xyz"),
        ("next", ["unknown_tool"]),
        ("cut", ["malformed_arguments"]),
        ("bad", ["invalid_argument $.dish: required"]),
        *[("bad", ["duplicate_result"])] * 2,
        ("b", ["orphan_result"]),
    ]


def test_duplicate_call_ids_do_not_cause_join_fanout(events):
    assert [row.problems for row in events[3]] == [[]] * 200 + [
        ["duplicate_call"]
    ] * 200 + [["duplicate_result"]] * 200


def test_null_keys_do_not_match_or_drop_rows(events):
    assert [row.problems for row in events[4]] == [
        [],
        [],
        ["unknown_tool", "missing_result"],
        ["orphan_result"],
    ]
    assert read_json(events[4][0].json) == {
        "content": "long " * 100_000,
        "role": None,
        "type": "message",
    }
    assert [row.problems for row in events[None]] == [
        [],
        ["missing_result", "unknown_dependency"],
        ["orphan_result"],
    ]


def test_handles_missing_tool_columns_and_empty_input(spark):
    text_only_df = create_small_df(spark, MESSAGES[:1], MESSAGE_SCHEMA).drop(
        "tool_calls", "tool_call_id"
    )
    assert [row.kind for row in link_tool_calls(text_only_df, {}).collect()] == [
        "message"
    ]
    assert (
        link_tool_calls(
            create_small_df(spark, [], MESSAGE_SCHEMA), TOOL_SCHEMAS
        ).collect()
        == []
    )


def test_toposort_handles_long_chain_and_detects_self_dependency():
    chain = [{"id": i, "depends_on": [i + 1]} for i in range(5000)]
    assert toposort_calls([*chain, {"id": "self", "depends_on": ["self"]}]) == (
        list(range(4999, -1, -1)),
        [5000],
    )


@pytest.mark.parametrize(
    "text",
    [
        "NaN",
        "1e999",
        "{'a': 1}",
        "[1] 2",
        '"\\ud800"',
        "[" * 200 + "]" * 200,
        "[" * 10**5,
    ],
)
def test_rejects_json_without_canonical_form(text):
    with pytest.raises(ValueError):
        read_json(text)


def test_canonical_json_normalizes_equivalent_values():
    assert (
        canonical_json(read_json('{"b": [1e2, -0.0, 1.50], "a": 1, "a": "\\/"}'))
        == '{"a":"/","b":[100,0,1.5]}'
    )


@pytest.mark.parametrize(
    ("schema", "good", "bad", "expected"),
    [
        ({"type": "integer"}, 1, True, "$: type"),
        ({"type": ["number", "null"]}, 1, "1", "$: type"),
        ({"enum": [1, "a"]}, 1, True, "$: enum"),
        ({"const": None}, None, 0, "$: const"),
        ({"exclusiveMaximum": 3}, "text", 3, "$: exclusiveMaximum"),
        ({"maxLength": 1}, "é", "ab", "$: maxLength"),
        ({"minItems": 1}, [0], [], "$: minItems"),
        ({"pattern": "^a"}, "ab", "ba", "$: pattern"),
        ({"anyOf": [{"type": "string"}, {"minimum": 1}]}, 1, 0, "$: anyOf"),
        ({"oneOf": [{"type": "integer"}, {"minimum": 1}]}, 0, 1, "$: oneOf"),
        ({"allOf": [{"type": "integer"}, {"minimum": 1}]}, 1, 0, "$: minimum"),
        ({"not": {"type": "null"}}, 0, None, "$: not"),
        (
            {"uniqueItems": True},
            [1, True],
            [{"a": 1, "b": 2}, {"b": 2, "a": 1}],
            "$: uniqueItems",
        ),
        (
            {"$defs": {"size": {"maximum": 9}}, "items": {"$ref": "#/$defs/size"}},
            [9],
            [1, 10],
            "$[1]: maximum",
        ),
        ({"type": "array", "items": {"$ref": "#"}}, [[], [[]]], [[1]], "$[0][0]: type"),
        (
            {"items": TOOL_SCHEMAS["cook"]},
            [],
            [{"dish": "a", "servings": 0}],
            "$[0].servings: minimum",
        ),
        (
            TOOL_SCHEMAS["cook"],
            {"dish": ""},
            {"dish": "", "salt": 1},
            "$.salt: not allowed",
        ),
    ],
)
def test_enforces_schema_keywords(schema, good, bad, expected):
    assert (
        list(find_violations(good, schema)),
        list(find_violations(bad, schema)),
    ) == ([], [expected])


def test_recursive_schema_validates_arguments_at_max_depth():
    schema = {"anyOf": [{"type": "integer"}, {"type": "array", "items": {"$ref": "#"}}]}
    validate_schema(schema)
    valid, invalid = (
        read_json("[" * (MAX_DEPTH - 1) + leaf + "]" * (MAX_DEPTH - 1))
        for leaf in ("1", "1.5")
    )
    assert (
        list(find_violations(valid, schema)),
        list(find_violations(invalid, schema)),
    ) == ([], ["$: anyOf"])


@pytest.mark.parametrize(
    ("inner", "complaint"),
    [
        ({"patternProperties": {}}, "patternProperties"),
        ({"type": "float"}, "float"),
        ({"$ref": "#/$defs/absent"}, "absent"),
        ({"$ref": "#/$defs/circle"}, "defined by itself"),
    ],
)
def test_rejects_unsupported_or_invalid_schema(inner, complaint):
    with pytest.raises(InputError, match=complaint):
        validate_schema(
            {
                "properties": {"a": {"items": inner}},
                "$defs": {"circle": {"allOf": [inner]}},
            }
        )
