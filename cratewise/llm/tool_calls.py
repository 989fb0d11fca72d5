"""Format chat logs for training, placing every tool result after the call it answers.

A message has ``conv_id``, ``turn``, ``role`` and ``text``. It may have ``tool_calls``, an array of
``id``, ``name`` and JSON ``arguments``, or a ``tool_call_id`` if it is a tool result. Inside
arguments, ``{"$result": id}`` references the result of another call.

Logs record results in arrival order. Calls and results are hash-joined by identifier and sorted
topologically: a call precedes its result, and a result precedes the calls that use it. Turn order is
preserved, so only the calls within a message need sorting, and no step buffers an entire conversation.
"""

import json
from collections.abc import Iterator, Mapping
from contextlib import suppress
from graphlib import CycleError, TopologicalSorter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_join,
    array_size,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    explode,
    flatten,
    floor,
    inline,
    lit,
    make_valid_utf8,
    sort_array,
    struct,
    transform,
    when,
)

from cratewise.llm.batches import annotate, slice_batches
from cratewise.llm.json_values import (
    Schema,
    canonical_json,
    parse_json,
    references,
    check_schema_supported,
    violations,
)
from cratewise.operators.joins import lookup_join
from cratewise.operators.ordering import number_within_groups
from cratewise.sources.folders import materialize

_CALL_FIELDS = ("id", "name", "arguments")
_PLANNED_SCHEMA = (
    "planned array<struct<call_id: string, name: string, index: int, wave: int, call: string,"
    " problems: array<string>, needs: array<string>>>"
)


def format_conversations(
    messages: DataFrame, schemas: Mapping[str, Schema], *, messages_per_part: int = 256
) -> DataFrame:
    """Format each conversation as canonical ``json``, with its ``n_messages``, ``n_calls`` and ``problems``.

    ``schemas`` maps each tool to the JSON Schema of its arguments. A message whose calls depend on each
    other is split into one message per wave (a set of calls that can run in parallel). A conversation with
    more than ``messages_per_part`` messages spans several rows, numbered from 0 in ``part``; a result is
    always in the same part as its call.

    Nothing is dropped. The first call with a given id is matched to the first result with that id; other
    results stay at their original turns. Errors are listed as ``<call id>: <problem>``: ``unknown_tool``,
    ``malformed_arguments``, a schema violation, ``cyclic_reference``, ``unknown_reference`` (including
    references to a later turn), ``missing_call_id``, ``duplicate_call_id``, ``unanswered_call``,
    ``orphan_result`` and ``duplicate_result``.

    Null roles and texts become JSON nulls, and texts are never truncated. Null turns sort last,
    ties are broken by role and text, and duplicate rows produce duplicate messages. Rows with a null
    ``conv_id`` form one conversation. An empty table gives an empty result.
    """
    for schema in schemas.values():
        check_schema_supported(schema)
    sort_keys = [asc_nulls_last("turn"), "role", "text", "tool_call_id", "tool_calls"]
    numbered = number_within_groups(
        _standardise_messages(messages), "conv_id", sort_keys, "place", "message"
    )
    annotations = _build_message_annotations(
        materialize(_extract_call_mentions(numbered, schemas))
    )
    answered_call = col("answered")
    entries = numbered.join(annotations, "message", "left").select(
        "conv_id",
        struct(
            coalesce(answered_call["place"], "place").alias("place"),
            coalesce(answered_call["wave"], "wave", lit(0)).alias("wave"),
            coalesce(answered_call["index"], lit(-1)).alias("index"),
        ).alias("order"),
        coalesce("problems", array()).alias("problems"),
        coalesce("calls", array()).alias("calls"),
        "role",
        "tool_call_id",
        answered_call["name"].alias("name"),
        when(coalesce("wave", lit(0)) == 0, col("text")).alias("content"),
    )
    part = floor((col("order.place") - 1) / messages_per_part).alias("part")
    sorted_entries = sort_array(collect_list(struct("order", "json", "problems")))
    return (
        _serialise_entries(entries)
        .groupBy("conv_id", part)
        .agg(
            count("*").alias("n_messages"),
            F.sum("n_calls").alias("n_calls"),
            flatten(sorted_entries["problems"]).alias("problems"),
            concat(
                lit('{"messages":['), array_join(sorted_entries["json"], ","), lit("]}")
            ).alias("json"),
        )
    )


def plan_calls(calls: list[dict], schemas: Mapping[str, Schema]) -> list[dict]:
    """Validate the calls in one message and topologically sort them into waves using Kahn's algorithm.

    ``needs`` lists references to calls outside the message. Calls in or downstream of a cycle come last.
    """
    planned = [
        _validate_call(call, schemas) | {"index": index}
        for index, call in enumerate(calls)
    ]
    index_by_id = {call["call_id"]: call["index"] for call in reversed(planned)}
    sorter = TopologicalSorter(
        {
            c["index"]: [index_by_id[i] for i in c["needs"] if i in index_by_id]
            for c in planned
        }
    )
    with suppress(CycleError):
        sorter.prepare()
    wave = 0
    while ready := sorter.get_ready():
        for index in ready:
            planned[index]["wave"] = wave
        sorter.done(*ready)
        wave += 1
    for call in planned:
        call["needs"] = sorted(call["needs"] - index_by_id.keys())
        if call.setdefault("wave", wave) == wave:
            call["problems"].append("cyclic_reference")
    return planned


def _validate_call(call: dict, schemas: Mapping[str, Schema]) -> dict:
    problems = [] if call["name"] in schemas else ["unknown_tool"]
    try:
        arguments = parse_json(call["arguments"] or "")
        problems += sorted(violations(arguments, schemas.get(call["name"], True)))
    except ValueError:
        arguments, problems = call["arguments"], [*problems, "malformed_arguments"]
    return {
        "call_id": call["id"],
        "name": call["name"],
        "call": canonical_json(call | {"arguments": arguments}),
        "problems": problems,
        "needs": references(arguments),
    }


def _standardise_messages(messages: DataFrame) -> DataFrame:
    """Select the known columns, adding missing optional ones. Clear ``tool_call_id`` on messages with calls."""

    def to_valid_utf8(column: Column) -> Column:
        return make_valid_utf8(column.cast("string"))

    def select_call_fields(call: Column) -> Column:
        return struct(
            *(to_valid_utf8(call[field]).alias(field) for field in _CALL_FIELDS)
        )

    null_calls = lit(None).cast(
        "array<struct<id: string, name: string, arguments: string>>"
    )
    calls = col("tool_calls") if "tool_calls" in messages.columns else null_calls
    tool_call_id = (
        col("tool_call_id") if "tool_call_id" in messages.columns else lit(None)
    )
    return messages.select(
        "conv_id",
        "turn",
        *(to_valid_utf8(col(name)).alias(name) for name in ("role", "text")),
        when(
            coalesce(array_size(calls), lit(0)) == 0, to_valid_utf8(tool_call_id)
        ).alias("tool_call_id"),
        transform(calls, select_call_fields).alias("tool_calls"),
    )


def _extract_call_mentions(
    numbered: DataFrame, schemas: Mapping[str, Schema]
) -> DataFrame:
    """Return one narrow row per call, reference or result, keyed by the call's ``identifier``."""

    def plan_batch(call_lists: pa.Array) -> list:
        return [[plan_calls(calls, schemas) for calls in call_lists.to_pylist()]]

    key_cols = ["conv_id", "message", "place"]
    call_messages = numbered.filter(array_size("tool_calls") > 0)
    planned = annotate(
        call_messages, col("tool_calls"), plan_batch, _PLANNED_SCHEMA, key_cols
    )
    calls = materialize(planned.select(*key_cols, inline("planned")))
    call_refs = calls.select(
        *key_cols,
        "wave",
        explode("needs").alias("call_id"),
        lit("reference").alias("kind"),
    )
    results = numbered.select(
        *key_cols, col("tool_call_id").alias("call_id"), lit("result").alias("kind")
    )
    return (
        calls.drop("needs")
        .withColumn("kind", lit("call"))
        .unionByName(call_refs, allowMissingColumns=True)
        .unionByName(results.filter("call_id IS NOT NULL"), allowMissingColumns=True)
        .withColumn("identifier", struct("conv_id", "call_id"))
    )


def _build_message_annotations(mentions: DataFrame) -> DataFrame:
    """Aggregate the ``calls``, ``problems`` and ``answered`` call for each ``message`` and ``wave``."""
    kind = col("kind")
    first_call = col("owner")
    message = col("message")
    first_calls = (
        mentions.filter((kind == "call") & col("call_id").isNotNull())
        .groupBy("identifier")
        .agg(F.min(struct("message", "index", "place", "wave", "name")).alias("owner"))
    )
    first_results = (
        mentions.filter(kind == "result")
        .groupBy("identifier")
        .agg(F.min("message").alias("answer"))
    )
    call_lookup = first_calls.join(
        first_results.hint("shuffle_hash"), "identifier", "left"
    )
    joined = lookup_join(
        mentions, call_lookup, ["identifier"], "left", spread_by=["message"]
    )

    is_first_call = (first_call["message"] == message) & (
        first_call["index"] == col("index")
    )
    call_problem = (
        when(first_call.isNull(), "missing_call_id")
        .when(~is_first_call, "duplicate_call_id")
        .when(col("answer").isNull(), "unanswered_call")
    )
    result_problem = when(first_call.isNull(), "orphan_result").when(
        col("answer") != message, "duplicate_result"
    )
    reference_problem = when(
        first_call.isNull() | (first_call["message"] > message), "unknown_reference"
    )
    problem = (
        when(kind == "call", call_problem)
        .when(kind == "result", result_problem)
        .otherwise(reference_problem)
    )
    problems = array_compact(array_append(coalesce("problems", array()), problem))
    prefixed_problems = transform(
        problems, lambda text: concat_ws(": ", "call_id", text)
    )
    return joined.groupBy("message", "wave").agg(
        sort_array(collect_list(when(kind == "call", struct("index", "call"))))[
            "call"
        ].alias("calls"),
        sort_array(flatten(collect_list(prefixed_problems))).alias("problems"),
        F.max(when((kind == "result") & problem.isNull(), first_call)).alias(
            "answered"
        ),
    )


def _serialise_entries(entries: DataFrame) -> DataFrame:
    def to_json(entry: dict) -> str:
        calls = [json.loads(call) for call in entry.pop("calls")]
        fields = entry | {"tool_calls": calls or None}
        return canonical_json(
            {
                k: v
                for k, v in fields.items()
                if v is not None or k in ("role", "content")
            }
        )

    def serialise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            json_strings = pa.array(
                map(to_json, batch.drop_columns(keep).to_pylist()), batch["role"].type
            )
            with_counts = batch.select(keep).append_column(
                "n_calls", batch["calls"].value_lengths()
            )
            yield with_counts.append_column("json", json_strings)

    keep = ["conv_id", "order", "problems"]
    return entries.mapInArrow(
        serialise,
        entries.select(keep).schema.add("n_calls", "integer").add("json", "string"),
    )
