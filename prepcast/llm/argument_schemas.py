"""Parsing, JSON Schema validation and canonical JSON serialisation of tool arguments."""

import json
import math
import operator
import re
from collections.abc import Iterator, Mapping

from prepcast.errors import InputError

Schema = Mapping | bool

MAX_DEPTH = 100

_JSON_TYPES = {
    "null": type(None),
    "boolean": bool,
    "integer": int,
    "string": str,
    "array": list,
    "object": dict,
}
# Maps each numeric or length constraint to the types it applies to and the comparison that must hold.
_BOUNDS = {
    "minimum": ((int, float), operator.ge),
    "maximum": ((int, float), operator.le),
    "exclusiveMinimum": ((int, float), operator.gt),
    "exclusiveMaximum": ((int, float), operator.lt),
    "minLength": ((str,), operator.ge),
    "maxLength": ((str,), operator.le),
    "minItems": ((list,), operator.ge),
    "maxItems": ((list,), operator.le),
}
# Keywords whose value is a single subschema, a list of subschemas, or a mapping of names to subschemas.
_ONE = ("items", "additionalProperties", "not")
_LISTED = ("allOf", "anyOf", "oneOf")
_NAMED = ("properties", "$defs")
_SUPPORTED_KEYWORDS = {
    "type",
    "enum",
    "const",
    "pattern",
    "required",
    "uniqueItems",
    "$ref",
    *_ONE,
    *_LISTED,
    *_NAMED,
}
_ANNOTATIONS = {
    "$schema",
    "$comment",
    "title",
    "description",
    "default",
    "examples",
    "format",
    "deprecated",
}


def canonical_json(value: object) -> str:
    """Serialise a value as compact JSON with sorted keys and minimal escaping."""
    return json.dumps(
        value,
        sort_keys=True,
        separators=(",", ":"),
        ensure_ascii=False,
        allow_nan=False,
    )


def _parse_number(text: str) -> int | float:
    number = float(text)
    if not math.isfinite(number):
        raise ValueError(f"{text} is not a finite number")
    return int(number) if number.is_integer() and abs(number) <= 2**53 else number


def _nesting_depth(value: object) -> int:
    children = (
        value.values()
        if isinstance(value, dict)
        else value if isinstance(value, list) else ()
    )
    return 1 + max(map(_nesting_depth, children), default=0)


def read_json(text: str) -> object:
    """Parse strict JSON, normalising 1.0 and 1e0 to 1. Raise ValueError if the input has no canonical form."""
    try:
        value = json.loads(
            text, parse_float=_parse_number, parse_constant=_parse_number
        )
        depth = _nesting_depth(value)
    except RecursionError:
        depth = math.inf
    if depth > MAX_DEPTH:
        raise ValueError("nested too deeply")
    # Reject lone surrogates, which JSON escapes can represent but UTF-8 cannot encode.
    canonical_json(value).encode()
    return value


def _type_names(schema: Mapping) -> list[str]:
    return (
        [schema["type"]]
        if isinstance(schema.get("type"), str)
        else schema.get("type", [])
    )


def _resolve_ref(reference: str, root: Mapping) -> Schema:
    targets = {
        "#": root,
        **{
            f"#/$defs/{name}": subschema
            for name, subschema in root.get("$defs", {}).items()
        },
    }
    if reference not in targets:
        raise InputError(
            f"{reference} is neither the schema itself nor one of its $defs"
        )
    return targets[reference]


def _reject_circular_refs(
    schema: Schema, root: Mapping, visited_refs: tuple[str, ...] = ()
) -> None:
    """Reject ``$ref`` cycles that revalidate the same value. Recursion into nested values is allowed."""
    if isinstance(schema, bool):
        return
    if (reference := schema.get("$ref")) in visited_refs:
        raise InputError(f"{reference} is defined by itself")
    if reference is not None:
        _reject_circular_refs(
            _resolve_ref(reference, root), root, (*visited_refs, reference)
        )
    for subschema in (
        schema.get("not", True),
        *(child for keyword in _LISTED for child in schema.get(keyword, ())),
    ):
        _reject_circular_refs(subschema, root, visited_refs)


def validate_schema(schema: Schema, root: Mapping | None = None) -> None:
    """Raise InputError if the schema has a keyword that ``find_violations`` would ignore or fail on."""
    if isinstance(schema, bool):
        return
    if unknown := schema.keys() - _SUPPORTED_KEYWORDS - _BOUNDS.keys() - _ANNOTATIONS:
        raise InputError(f"unsupported schema keywords: {', '.join(sorted(unknown))}")
    if unknown := set(_type_names(schema)) - {"number", *_JSON_TYPES}:
        raise InputError(f"unknown types: {', '.join(sorted(unknown))}")
    _reject_circular_refs(schema, root or schema)
    for subschema in (
        *(schema.get(keyword, True) for keyword in _ONE),
        *(child for keyword in _LISTED for child in schema.get(keyword, ())),
        *(child for keyword in _NAMED for child in schema.get(keyword, {}).values()),
    ):
        validate_schema(subschema, root or schema)


def _failed_keywords(value: object, schema: Mapping, root: Mapping) -> Iterator[str]:
    def matches_schema(subschema: Schema) -> bool:
        return not any(find_violations(value, subschema, root=root))

    type_names = _type_names(schema)
    if type_names and not any(
        type(value) in ((int, float) if name == "number" else (_JSON_TYPES[name],))
        for name in type_names
    ):
        yield "type"
    for keyword, allowed in (
        ("enum", schema.get("enum")),
        ("const", [schema.get("const")]),
    ):
        is_bool = isinstance(value, bool)
        if keyword in schema and not any(
            value == other and is_bool == isinstance(other, bool) for other in allowed
        ):
            yield keyword
    for keyword, (types, compare) in _BOUNDS.items():
        if keyword in schema and type(value) in types:
            if not compare(
                len(value) if isinstance(value, str | list) else value, schema[keyword]
            ):
                yield keyword
    if (
        "pattern" in schema
        and isinstance(value, str)
        and not re.search(schema["pattern"], value)
    ):
        yield "pattern"
    if (
        schema.get("uniqueItems")
        and isinstance(value, list)
        and len(set(map(canonical_json, value))) < len(value)
    ):
        yield "uniqueItems"
    if "anyOf" in schema and not any(map(matches_schema, schema["anyOf"])):
        yield "anyOf"
    if "oneOf" in schema and sum(map(matches_schema, schema["oneOf"])) != 1:
        yield "oneOf"
    if "not" in schema and matches_schema(schema["not"]):
        yield "not"


def find_violations(
    value: object, schema: Schema, path: str = "$", root: Mapping | None = None
) -> Iterator[str]:
    """Yield the path and failed keyword of each schema violation. References are resolved against ``root``."""
    if schema is False:
        yield f"{path}: not allowed"
    if isinstance(schema, bool):
        return
    root = root or schema
    yield from (
        f"{path}: {keyword}" for keyword in _failed_keywords(value, schema, root)
    )
    if "$ref" in schema:
        yield from find_violations(
            value, _resolve_ref(schema["$ref"], root), path, root
        )
    for subschema in schema.get("allOf", ()):
        yield from find_violations(value, subschema, path, root)
    if isinstance(value, list):
        for index, item in enumerate(value):
            yield from find_violations(
                item, schema.get("items", True), f"{path}[{index}]", root
            )
    if isinstance(value, dict):
        yield from (
            f"{path}.{name}: required"
            for name in schema.get("required", ())
            if name not in value
        )
        additional_schema = schema.get("additionalProperties", True)
        for name in sorted(value):
            yield from find_violations(
                value[name],
                schema.get("properties", {}).get(name, additional_schema),
                f"{path}.{name}",
                root,
            )
