"""Convert chat logs with tool use to training text: link calls to results, order, validate and emit canonical JSON.

A message has ``conv_id``, ``turn``, ``role`` and ``text``. It may contain ``tool_calls``, and if its role is ``tool``
it is the result of the call referenced by ``tool_call_id``. A call can depend on calls in the same message or in
earlier turns. Turns already order the latter, so sorting the calls within each message gives a topological order of
the whole conversation without collecting it in a single task.
"""

from collections.abc import Iterable, Iterator, Mapping
from contextlib import suppress
from graphlib import CycleError, TopologicalSorter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_prepend,
    array_size,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    greatest,
    lit,
    posexplode,
    size,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from prepcast.llm.argument_schemas import (
    Schema,
    canonical_json,
    read_json,
    validate_schema,
    find_violations,
)
from prepcast.operators.lookups import LookupTable
from prepcast.sources.scratch import materialize, materialize_with_id

TOOL_CALLS_TYPE = "array<struct<id: string, name: string, arguments: string, depends_on: array<string>>>"

_MESSAGES_PER_BATCH = 512
_CALL_JOIN_KEYS = ["conv_id", "call_id"]
_EVENT_SCHEMA = (
    "conv_id long, turn long, step int, kind string, call_id string, problems array<string>, json string, "
    "needs array<string>"
)


def toposort_calls(calls: list[dict]) -> tuple[list[int], list[int]]:
    """Return the indices of a message's calls in topological order, and the indices of calls blocked by a cycle.

    Calls that become ready together keep their input order. A dependency resolves to the first call with that id.
    """
    index_by_id = {
        call["id"]: index for index, call in reversed(list(enumerate(calls)))
    }
    graph = {
        i: [index_by_id[dep] for dep in call["depends_on"] if dep in index_by_id]
        for i, call in enumerate(calls)
    }
    sorter, ordered = TopologicalSorter(graph), []
    with suppress(CycleError):
        sorter.prepare()
    while ready := sorted(sorter.get_ready()):
        ordered += ready
        sorter.done(*ready)
    return ordered, sorted(graph.keys() - set(ordered))


def _validate_arguments(
    call: dict, schemas: Mapping[str, Schema]
) -> tuple[object, list[str]]:
    problems = [] if call["name"] in schemas else ["unknown_tool"]
    try:
        arguments = read_json(call["arguments"] or "{}")
    except ValueError:
        return call["arguments"], [*problems, "malformed_arguments"]
    violations = find_violations(arguments, schemas.get(call["name"], True))
    return arguments, [
        *problems,
        *(f"invalid_argument {violation}" for violation in violations),
    ]


def _iter_message_events(
    message: dict, schemas: Mapping[str, Schema]
) -> Iterator[dict]:
    """Yield an event for the message, then one per call. Calls use odd steps so each result can follow its call."""

    def make_event(
        step: int,
        kind: str,
        call_id: str | None,
        problems: list[str],
        **payload: object,
    ) -> dict:
        position = {
            "conv_id": message["conv_id"],
            "turn": message["turn"],
            "step": step,
        }
        json = canonical_json({"role": message["role"], "type": kind, **payload})
        return {
            **position,
            "kind": kind,
            "call_id": call_id,
            "problems": problems,
            "json": json,
        }

    text = message["text"] or ""
    tool_call_id = message["tool_call_id"]
    if message["role"] == "tool":
        yield make_event(0, "result", tool_call_id, [], id=tool_call_id, content=text)
    else:
        yield make_event(0, "message", None, [], content=text)
    calls = [
        {**call, "depends_on": sorted(set(call["depends_on"] or ()) - {None})}
        for call in message["tool_calls"] or ()
        if call is not None
    ]
    local_ids, (ordered, blocked) = {call["id"] for call in calls}, toposort_calls(
        calls
    )
    for i, call in enumerate(calls[index] for index in ordered + blocked):
        arguments, problems = _validate_arguments(call, schemas)
        problems += ["dependency_cycle"] if i >= len(ordered) else []
        deps = [dep for dep in call["depends_on"] if dep not in local_ids]
        yield {
            **make_event(
                2 * i + 1,
                "call",
                call["id"],
                problems,
                **call | {"arguments": arguments},
            ),
            "needs": deps,
        }


def _explode_events(messages: DataFrame, schemas: Mapping[str, Schema]) -> DataFrame:
    schema = to_arrow_schema(StructType.fromDDL(_EVENT_SCHEMA))

    def explode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _MESSAGES_PER_BATCH):
                rows = batch.slice(start, _MESSAGES_PER_BATCH).to_pylist()
                yield pa.RecordBatch.from_pylist(
                    [
                        event
                        for row in rows
                        for event in _iter_message_events(row, schemas)
                    ],
                    schema,
                )

    return messages.mapInArrow(explode_batches, _EVENT_SCHEMA)


def _build_call_lookup(events: DataFrame) -> LookupTable:
    """Build a lookup of each call ID's first call position, call count and result count.

    Both sides are aggregated to one row per key before the hash join, so a hot key causes no fan-out.
    """
    keyed = events.dropna(subset=_CALL_JOIN_KEYS)
    first_call = F.min(struct("turn", "step")).alias("first_call")
    calls = (
        keyed.where(col("kind") == "call")
        .groupBy(*_CALL_JOIN_KEYS)
        .agg(first_call, count("*").alias("calls"))
    )
    results = (
        keyed.where(col("kind") == "result")
        .groupBy(*_CALL_JOIN_KEYS)
        .agg(count("*").alias("results"))
    )
    links = calls.join(results.hint("shuffle_hash"), _CALL_JOIN_KEYS, "full").fillna(
        0, ["calls", "results"]
    )
    return LookupTable(
        materialize(links.withColumn("uses", col("calls") + col("results"))),
        _CALL_JOIN_KEYS,
        "uses",
    )


def _resolve_call_references(events: DataFrame) -> DataFrame:
    """Return referential integrity problems per event and, for results, the position of the matching call.

    An event references its own call ID and those of its dependencies. Only these IDs are joined, not the text.
    """
    call_ids = array_prepend(coalesce("needs", array()), col("call_id"))
    references = events.select(
        "event", "conv_id", "turn", "kind", posexplode(call_ids).alias("nth", "call_id")
    )
    has_join_keys = col("conv_id").isNotNull() & col("call_id").isNotNull()
    is_dependency = col("nth") > 0
    is_result = col("kind") == "result"
    is_call = ~is_dependency & ~is_result
    checks = {
        "duplicate_call": is_call & (col("calls") > 1),
        "missing_result": is_call & (col("results") == 0),
        "unknown_dependency": is_dependency
        & ~coalesce(col("first_call.turn") < col("turn"), lit(False)),
        "duplicate_result": is_result & (col("results") > 1),
        "orphan_result": is_result & (col("calls") == 0),
    }
    problems = array_compact(
        array(*(when(bool_or(condition), name) for name, condition in checks.items()))
    )
    position = (
        F.max(when(is_result, col(f"first_call.{name}"))).alias(f"call_{name}")
        for name in ("turn", "step")
    )
    return (
        _build_call_lookup(events)
        .attach(references.where(has_join_keys), salt_by=["event"])
        .unionByName(references.where(~has_join_keys), allowMissingColumns=True)
        .fillna(0, ["calls", "results"])
        .where(greatest(is_result, *checks.values()))
        .groupBy("event")
        .agg(problems.alias("link_problems"), *position)
    )


def _link_events(events: DataFrame) -> DataFrame:
    """Position each result after its call and append link problems. Only calls and results are shuffled, once."""
    is_message = col("kind") == "message"
    is_matched_result = col("call_step").isNotNull()
    updates = {
        "turn": when(is_matched_result, col("call_turn")).otherwise(col("turn")),
        "step": when(is_matched_result, col("call_step") + 1).otherwise(col("step")),
        "problems": concat("problems", coalesce("link_problems", array())),
    }
    tool_events = events.where(~is_message)
    linked = tool_events.join(
        _resolve_call_references(tool_events), "event", "left"
    ).withColumns(updates)
    return linked.select(*events.columns).union(events.where(is_message))


def link_tool_calls(messages: DataFrame, schemas: Mapping[str, Schema]) -> DataFrame:
    """Return one row per message, call and result. Sort a conversation by ``turn`` and ``step`` for its transcript.

    ``schemas`` maps each tool to the JSON Schema of its arguments. ``kind`` is message, call or result, and ``json``
    is the canonical form. No rows are dropped: a row is ``valid`` unless it has one of these ``problems``:

    - calls: unknown_tool, malformed_arguments (kept as text), invalid_argument with its path and keyword,
      dependency_cycle (ordered last), unknown_dependency (includes later turns), duplicate_call, missing_result
    - results: duplicate_result (all follow the first call), orphan_result (stays at its own turn)

    Null text is treated as empty, and null or empty arguments as no arguments. Null calls and dependencies are skipped.
    A null ``conv_id`` or call ID never matches, and a null turn or role stays null. Duplicate rows are kept, and are
    flagged if they are calls or results. Messages in the same turn share step numbers. The two tool columns are
    optional, extra columns are ignored, and empty input gives an empty result.
    """
    for schema in schemas.values():
        validate_schema(schema)
    required = {"conv_id": "long", "turn": "long", "role": "string", "text": "string"}
    optional = {"tool_calls": TOOL_CALLS_TYPE, "tool_call_id": "string"}
    messages = messages.withColumns(
        {name: lit(None) for name in optional if name not in messages.columns}
    )
    messages = messages.select(
        *(col(name).cast(dtype) for name, dtype in (required | optional).items())
    )
    uses_tools = col("role").eqNullSafe("tool") | coalesce(
        array_size("tool_calls") > 0, lit(False)
    )
    linked = _link_events(
        materialize_with_id(
            _explode_events(messages.where(uses_tools), schemas), "event"
        )
    )
    columns = ["conv_id", "turn", "step", "kind", "call_id", "problems", "json"]
    all_events = linked.select(*columns).union(
        _explode_events(messages.where(~uses_tools), schemas).select(*columns)
    )
    return all_events.withColumn("valid", size("problems") == 0)
