"""Tests for linking and formatting tool calls. All chat turns are synthetic test data."""

import json

import pytest

from cratewise.llm.json_values import (
    canonical_json,
    parse_json,
    check_schema_supported,
    violations,
)
from cratewise.llm.queries import read_corpus_table
from cratewise.llm.tool_calls import format_conversations, plan_calls
from tests.llm.corpora import with_conflicting_columns
from tests.support import NO_BROADCASTS, settings

MESSAGES_SCHEMA = (
    "conv_id long, turn long, role string, text string,"
    " tool_calls array<struct<id: string, name: string, arguments: string>>, tool_call_id string"
)
TOOLS = {
    "add": {
        "type": "object",
        "properties": {"n": {"type": "integer", "minimum": 0}},
        "required": ["n"],
    }
}


def make_message(conv_id, turn, text, role="user"):
    return conv_id, turn, role, text, None, None


def calls(conv_id, turn, *tool_calls):
    return conv_id, turn, "assistant", "working", list(tool_calls), None


def result(conv_id, turn, call_id, text="done"):
    return conv_id, turn, "tool", text, None, call_id


def add(call_id, n):
    return (
        call_id,
        "add",
        json.dumps({"n": {"$result": n} if isinstance(n, str) else n}),
    )


def format_and_collect(spark, rows, **options):
    messages = with_conflicting_columns(
        spark.createDataFrame(rows, MESSAGES_SCHEMA), "message", "place", "json", "name"
    )
    return {
        (row.conv_id, row.part): row
        for row in format_conversations(messages, TOOLS, **options).collect()
    }


@pytest.mark.parametrize(
    ("text", "canonical"),
    [
        (' {"b": [1.0, -0.0, 1E3, 4.50], "a": null}', '{"a":null,"b":[1,0,1000,4.5]}'),
        ("[1e21, 1e20, 1e-7, 0.000001]", "[1e+21,100000000000000000000,1e-7,0.000001]"),
        ("12345678901234567890123", "12345678901234567890123"),
        (r'{"דּ": "é\/\u001F\n", "😀": true}', '{"😀":true,"דּ":"é/\\u001f\\n"}'),
    ],
)
def test_canonical_json(text, canonical):
    assert canonical_json(parse_json(text)) == canonical


def test_rejects_invalid_ambiguous_or_deeply_nested_json():
    for text in [
        "",
        "{",
        "NaN",
        "1e999",
        '{"a":1,"a":2}',
        r'"\ud800"',
        "[" * 200 + "]" * 200,
        "[" * 100_000,
    ]:
        with pytest.raises(ValueError):
            parse_json(text)


def test_schema_violations_include_json_path():
    schema = {
        "required": ["must"],
        "additionalProperties": False,
        "properties": {
            "list": {
                "maxItems": 2,
                "items": {"type": ["integer", "null"], "exclusiveMaximum": 5},
            },
            "name": {"pattern": "^a", "minLength": 2},
            "mode": {"anyOf": [{"enum": [1, "x"]}, {"const": None}]},
        },
    }
    assert sorted(
        violations(
            {"list": [2.0, None, True, 5], "name": "b", "mode": True, "more": 1}, schema
        )
    ) == [
        "$.list maxItems",
        "$.list[2] type",
        "$.list[3] exclusiveMaximum",
        "$.mode anyOf",
        "$.more unexpected",
        "$.must required",
        "$.name minLength",
        "$.name pattern",
    ]
    with pytest.raises(ValueError):
        check_schema_supported({"properties": {"n": {"multipleOf": 2}}})


def test_assigns_topological_levels_with_cyclic_calls_last():
    tool_calls = [
        add("c", "b"),
        add("b", "a"),
        add("a", 1),
        add("x", "y"),
        add("y", "x"),
        add("far", "earlier"),
    ]
    planned = plan_calls(
        [dict(zip(("id", "name", "arguments"), call)) for call in tool_calls], TOOLS
    )
    assert [call["wave"] for call in planned] == [2, 1, 0, 3, 3, 0]
    assert [
        call["call_id"] for call in planned if call["problems"] == ["cyclic_reference"]
    ] == ["x", "y"]
    assert [call["needs"] for call in planned] == [[]] * 5 + [["earlier"]]


def test_orders_results_after_their_calls_and_before_dependent_calls(spark):
    rows = [
        result(1, 0, "b", "second"),
        make_message(1, 1, "hi"),
        calls(1, 2, add("b", "a"), add("a", 1)),
        make_message(1, 3, "bye"),
    ]
    formatted = format_and_collect(
        spark, [*rows, result(1, 9, "a", "first"), result(2, 0, "a")]
    )
    assert formatted[1, 0].json == (
        '{"messages":[{"content":"hi","role":"user"},'
        '{"content":"working","role":"assistant","tool_calls":[{"arguments":{"n":1},"id":"a","name":"add"}]},'
        '{"content":"first","name":"add","role":"tool","tool_call_id":"a"},'
        '{"content":null,"role":"assistant","tool_calls":[{"arguments":{"n":{"$result":"a"}},"id":"b","name":"add"}]},'
        '{"content":"second","name":"add","role":"tool","tool_call_id":"b"},'
        '{"content":"bye","role":"user"}]}'
    )
    assert (
        formatted[1, 0].n_messages,
        formatted[1, 0].n_calls,
        formatted[1, 0].problems,
    ) == (6, 2, [])
    assert formatted[2, 0].problems == ["a: orphan_result"]


def test_reports_validation_errors_without_dropping_messages(spark):
    long_text = "é" * 2_000_000
    rows = [
        calls(1, 0, add("a", -1), ("b", "other", "{"), add("c", "later"), None),
        *[result(1, 1, call_id) for call_id in "aabc"],
        calls(1, 2, add("later", "a"), add("a", 1)),
        *[
            make_message(None, None, None, None),
            make_message(None, 5, "b"),
            make_message(None, 5, ""),
            make_message(None, 5, "b"),
        ],
        make_message(None, 6, long_text),
    ]
    formatted = format_and_collect(spark, rows)
    assert sorted(formatted[1, 0].problems) == [
        "a: $.n minimum",
        "a: duplicate_call_id",
        "a: duplicate_result",
        "b: malformed_arguments",
        "b: unknown_tool",
        "later: unanswered_call",
        "later: unknown_reference",
        "malformed_arguments",
        "missing_call_id",
        "unknown_tool",
    ]
    # Six input rows produce seven messages because the last row's calls span two dependency levels.
    assert (formatted[1, 0].n_messages, formatted[1, 0].n_calls) == (7, 6)
    assert [m["content"] for m in json.loads(formatted[None, 0].json)["messages"]] == [
        "",
        "b",
        "b",
        long_text,
        None,
    ]


def test_splits_long_conversation_without_separating_results_from_calls(spark):
    rows = [calls(1, n, add(f"c{n}", n)) for n in range(50)] + [
        result(1, 200 - n, f"c{n}", str(n)) for n in range(50)
    ]
    with settings(spark, NO_BROADCASTS):
        formatted = format_and_collect(spark, rows, messages_per_part=10)
    contents = [
        [m["content"] for m in json.loads(formatted[key].json)["messages"]]
        for key in sorted(formatted)
    ]
    expected = [text for n in range(50) for text in ("working", str(n))]
    assert contents == [expected[start : start + 20] for start in range(0, 100, 20)]


def test_handles_missing_tool_columns_and_empty_table(spark, sample_dir):
    turns = read_corpus_table(spark, sample_dir, "conversations")
    parts = sorted(format_conversations(turns, {}).collect())
    expected = [
        {"content": turn.text, "role": turn.role}
        for turn in turns.orderBy("conv_id", "turn").collect()
    ]
    assert [
        message for part in parts for message in json.loads(part.json)["messages"]
    ] == expected
    assert format_and_collect(spark, []) == {}
