"""Test tool call linking, ordering, validation and serialization. All conversations are synthetic."""

from __future__ import annotations

import json
import random
import re
from collections.abc import Iterable

import pytest
from pyspark.sql.functions import parse_json

from parcelmart.llm.tool_calls import TOOL_CALLS_TYPE, format_conversations
from parcelmart.llm.tool_schemas import schema_violations
from tests.llm.corpus import with_conflicting_columns
from tests.records import create_df, values

MESSAGES_SCHEMA = f"conv_id long, turn long, role string, text string, tool_calls {TOOL_CALLS_TYPE}, tool_call_id string"
TOOLS = {"look": {"type": "object", "properties": {"limit": {"type": "integer"}}}}


def make_tool_call(
    call_id: str | None,
    *dependencies: str,
    name: str | None = "look",
    arguments: str | None = None,
) -> dict:
    return {
        "id": call_id,
        "name": name,
        "arguments": arguments,
        "depends_on": list(dependencies) or None,
    }


def make_text_message(
    conv_id: int | None, turn: int | None, text: str | None, role: str | None = "user"
) -> tuple:
    return conv_id, turn, role, text, None, None


def make_tool_call_message(
    conv_id: int | None, turn: int, *tool_calls: dict | None
) -> tuple:
    return conv_id, turn, "assistant", None, list(tool_calls), None


def result(
    conv_id: int | None, turn: int, call_id: str | None, text: str = "done"
) -> tuple:
    return conv_id, turn, "tool", text, None, call_id


def format_messages(spark, rows: list[tuple], **options):
    return format_conversations(
        with_conflicting_columns(create_df(spark, MESSAGES_SCHEMA, rows)),
        TOOLS,
        **options,
    )


def test_results_follow_their_calls_in_canonical_json(spark):
    arguments = ' {"z": [1.50, {"b": null, "a": "\\u00e9"}],\n "limit": 2.0} '
    rows = [
        result(1, 9, "first", "one"),
        make_text_message(1, 3, "Still there?"),
        result(1, 2, "second", "two"),
        make_tool_call_message(
            1,
            1,
            make_tool_call("second", "first"),
            make_tool_call("first", arguments=arguments),
        ),
        make_text_message(1, 0, 'Say "hi"\n😀'),
    ]
    first_call = {
        "id": "first",
        "name": "look",
        "arguments": {"z": [1.5, {"b": None, "a": "é"}], "limit": 2},
    }
    messages = [
        {"role": "user", "content": 'Say "hi"\n😀'},
        {
            "role": "assistant",
            "tool_calls": [
                first_call,
                {"id": "second", "name": "look", "arguments": {}},
            ],
        },
        {"role": "tool", "tool_call_id": "first", "content": "one"},
        {"role": "tool", "tool_call_id": "second", "content": "two"},
        {"role": "user", "content": "Still there?"},
    ]
    expected_json = json.dumps(
        {"messages": messages},
        sort_keys=True,
        separators=(",", ":"),
        ensure_ascii=False,
    )
    assert values(format_messages(spark, rows * 2)) == [
        (1, 0, 0, expected_json, 5, 2, [], True)
    ]


def test_sorts_calls_topologically_for_random_dependencies(spark):
    rng, rows, dependencies = random.Random(1), [], {}
    for conv_id in range(30):
        dependencies[conv_id] = {
            str(n): [str(m) for m in range(n) if rng.random() < 0.3]
            for n in range(conv_id + 1)
        }
        rows.append(
            make_tool_call_message(
                conv_id,
                0,
                *(
                    make_tool_call(id, *dependencies[conv_id][id])
                    for id in rng.sample(list(dependencies[conv_id]), conv_id + 1)
                ),
            )
        )
        rows += [result(conv_id, rng.randrange(99), id) for id in dependencies[conv_id]]
    for row in format_messages(spark, rows).collect():
        call_message, *results = json.loads(row.json)["messages"]
        call_order = [call["id"] for call in call_message["tool_calls"]]
        assert (
            row.valid and [message["tool_call_id"] for message in results] == call_order
        )
        assert all(
            call_order.index(dep) < call_order.index(id)
            for id, deps in dependencies[row.conv_id].items()
            for dep in deps
        )


def test_reports_all_validation_errors_without_dropping_messages(spark):
    rows = [
        make_tool_call_message(1, 0, make_tool_call("a")),
        result(2, 0, "a"),
        result(2, 1, None),
        make_tool_call_message(3, 0, make_tool_call("a"), make_tool_call("a")),
        result(3, 1, "a"),
        result(3, 2, "a"),
        make_tool_call_message(
            4,
            0,
            make_tool_call("a", "b"),
            make_tool_call("b", "a"),
            make_tool_call("c"),
        ),
        *(result(4, 1, id) for id in "abc"),
        make_tool_call_message(5, 0, make_tool_call("a", "b", "x")),
        make_tool_call_message(5, 1, make_tool_call("b", "a")),
        *(result(5, 2, id) for id in "ab"),
        make_tool_call_message(
            6,
            0,
            make_tool_call("a", arguments="{"),
            make_tool_call("b", name=None),
            make_tool_call("c", arguments='{"limit": "1"}'),
            None,
        ),
        *(result(6, 1, id) for id in "abc"),
        make_tool_call_message(7, 0, make_tool_call(None)),
    ]
    formatted_df = format_messages(spark, rows)
    assert values(formatted_df, "conv_id", "n_messages", "problems") == [
        (1, 1, ["a: no result"]),
        (2, 2, ["?: result without a call", "a: result without a call"]),
        (3, 3, ["a: repeated id", "a: several results"]),
        (4, 4, ["a: cyclic dependency", "b: cyclic dependency"]),
        (5, 4, ["a: dependency on a later turn", "a: unknown dependency"]),
        (6, 4, ["a: arguments are not JSON", "b: unknown tool", "c: $.limit: type"]),
        (7, 1, ["?: no id"]),
    ]
    assert '"raw_arguments":"{"' in formatted_df.where("conv_id = 6").first().json


def test_handles_edge_case_messages_and_long_conversations(spark):
    rows = [
        make_text_message(None, None, None, role=None),
        make_tool_call_message(None, 0, make_tool_call("a")),
        result(None, 1, "a"),
        make_text_message(1, 0, "tie"),
        make_text_message(1, 0, ""),
        make_text_message(1, 1, "x" * 1_000_000),
        make_tool_call_message(2, 0, make_tool_call("a")),
        *(make_text_message(2, turn, "more") for turn in range(1, 250)),
        result(2, 250, "a"),
    ]
    assert values(
        format_messages(spark, rows, part_turns=100),
        "conv_id",
        "part",
        "n_messages",
        "valid",
    ) == [
        (None, 0, 3, True),
        (1, 0, 3, True),
        (2, 0, 101, True),
        (2, 1, 100, True),
        (2, 2, 50, True),
    ]


def test_splits_conversation_with_duplicate_turn_numbers_into_ordered_pieces(spark):
    def collect_pieces(**options) -> list[list[dict]]:
        return [
            json.loads(text)["messages"]
            for _, text in values(
                format_messages(spark, rows, **options), "piece", "json"
            )
        ]

    rows = [
        make_text_message(1, turn, str(number))
        for number in range(200)
        for turn in (None, 0)
    ]
    for id in map(str, range(200)):
        rows += [
            make_tool_call_message(1, 1, make_tool_call(id)),
            result(1, 2, id),
            result(1, 3, "0", id),
        ]
    pieces = collect_pieces(part_turns=50)
    assert max(map(len, pieces)) <= 50
    assert [[message for piece in pieces for message in piece]] == collect_pieces()


@pytest.mark.usefixtures("as_at_scale")
def test_tool_columns_are_optional_and_plan_has_no_python_udfs(spark, capsys):
    chat_df = format_conversations(
        create_df(spark, MESSAGES_SCHEMA, [make_text_message(1, 0, "Hi")]).drop(
            "tool_calls", "tool_call_id"
        ),
        {},
    )
    assert values(chat_df, "json") == ['{"messages":[{"content":"Hi","role":"user"}]}']
    format_messages(
        spark, [make_tool_call_message(1, 0, make_tool_call("a")), result(1, 1, "a")]
    ).explain()
    plan = capsys.readouterr().out
    assert "ShuffledHashJoin" in plan and not re.search(
        "Python|Arrow|Cartesian|NestedLoop", plan
    )


def test_empty_input_returns_no_rows(spark):
    assert format_messages(spark, []).isEmpty()


def collect_violations(
    spark, texts: Iterable[str], schema: dict
) -> dict[str, list[str]]:
    df = create_df(spark, "text string", zip(texts))
    return dict(
        df.select("text", schema_violations(parse_json("text"), schema)).collect()
    )


def test_validates_nested_schemas(spark):
    stop_schema = {
        "type": "object",
        "required": ["city"],
        "properties": {"city": {"minLength": 2, "pattern": "^[A-Z]"}},
    }
    schema = {
        "type": "object",
        "additionalProperties": False,
        "properties": {
            "stops": {"type": "array", "items": stop_schema, "maxItems": 2},
            "seats": {"type": ["integer", "null"], "minimum": 1},
            "fare": {"enum": ["flex", 1, None]},
        },
    }
    cases = {
        '{"stops": [{"city": "Ulm"}], "seats": 1e1, "fare": 1.0}': [],
        '{"seats": null, "fare": null}': [],
        "[]": ["$: type"],
        "null": ["$: type"],
        '{"Seats": 1}': ["$: additionalProperties"],
        '{"seats": 0.5, "fare": "1"}': [
            "$.seats: type",
            "$.seats: minimum",
            "$.fare: enum",
        ],
        '{"stops": "[]"}': ["$.stops: type"],
        '{"stops": [{}, null, {"city": "u"}]}': [
            "$.stops: maxItems",
            "$.stops[].city: required",
            "$.stops[]: type",
            "$.stops[].city: pattern",
            "$.stops[].city: minLength",
        ],
    }
    assert collect_violations(spark, cases, schema) == cases


def test_validates_schema_composition_refs_and_additional_properties(spark):
    schema = {
        "$defs": {
            "share": {"type": "number", "exclusiveMinimum": 0, "exclusiveMaximum": 1}
        },
        "properties": {
            "discount": {"anyOf": [{"$ref": "#/$defs/share"}, {"type": "null"}]},
            "seats": {"oneOf": [{"type": "integer"}, {"type": "number", "minimum": 5}]},
            "fare": {"allOf": [{"type": "string"}, {"not": {"const": "free"}}]},
            "stops": {"uniqueItems": True},
            "version": {"const": {"major": 1}},
        },
        "additionalProperties": {"$ref": "#/$defs/share"},
    }
    cases = {
        "{}": [],
        '{"discount": null, "seats": 2, "fare": "flex", "stops": [1, "1"], "version": {"major": 1.0}}': [],
        '{"discount": 0.5, "seats": 5.5, "tax": 0.2}': [],
        '{"discount": 1, "seats": 6}': ["$.discount: anyOf", "$.seats: oneOf"],
        '{"seats": null, "version": null}': ["$.seats: oneOf", "$.version: const"],
        '{"fare": "free"}': ["$.fare: not"],
        '{"fare": 1}': ["$.fare: type"],
        '{"stops": [{"a": 1, "b": 2}, {"b": 2.0, "a": 1}]}': ["$.stops: uniqueItems"],
        '{"tax": 0, "tip": 1, "toll": 1}': [
            "$.*: exclusiveMinimum",
            "$.*: exclusiveMaximum",
        ],
    }
    assert collect_violations(spark, cases, schema) == cases


@pytest.mark.parametrize(
    ("schema", "reason"),
    [
        ({"anyOf": [{"patternProperties": {}}]}, "patternProperties"),
        ({"$ref": "https://example.org/schema"}, "reference"),
        (
            {
                "$defs": {"tree": {"items": {"$ref": "#/$defs/tree"}}},
                "$ref": "#/$defs/tree",
            },
            "reference",
        ),
    ],
)
def test_rejects_unsupported_schema(spark, schema, reason):
    with pytest.raises(ValueError, match=reason):
        collect_violations(spark, ["{}"], schema)
