"""Format chat logs as canonical JSON, with tool calls in dependency order and each result after its call.

The input has one row per message:

    conv_id, turn, role, text
    tool_calls      in an assistant message: array of (id, name, arguments as JSON text, depends_on ids)
    tool_call_id    in a message with the role 'tool': the id of the call that it responds to

Uses only DataFrame and SQL functions, with no UDFs.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    lit,
    size,
    struct,
    to_json,
    transform,
    try_parse_json,
    when,
)

from parcelmart.functions.columns import aliased_columns, union_all
from parcelmart.llm.tool_schemas import validate_arguments
from parcelmart.operators.lookup import lookup
from parcelmart.storage.scratch import materialized

TOOL_CALLS_TYPE = "array<struct<id: string, name: string, arguments: string, depends_on: array<string>>>"

# Kahn's algorithm over the calls in one message: each step emits the calls that have no pending dependencies.
_IS_READY = "NOT coalesce(arrays_overlap(c.depends_on, s.waiting.id), false)"
_TOPOLOGICAL_SORT_EXPR = f"""aggregate(
    calls,
    struct(slice(calls, 1, 0) AS done, calls AS waiting),
    (s, step) -> if(size(s.waiting) = 0, s, struct(
        concat(s.done, filter(s.waiting, c -> {_IS_READY})) AS done,
        filter(s.waiting, c -> NOT ({_IS_READY})) AS waiting)),
    s -> struct(concat(s.done, s.waiting) AS calls, size(s.done) AS acyclic))"""


def format_conversations(
    messages: DataFrame, tools: Mapping[str, Mapping], part_turns: int = 1_024
) -> DataFrame:
    """Return each conversation's canonical `json`, message and call counts, `problems` and `valid` flag.

    `tools` maps each tool name to the JSON Schema of its arguments. The output JSON is compact, omits null fields
    and has sorted keys, including within arguments. To bound task memory, a conversation is split into one row per
    `part` of `part_turns` turn numbers, and a part with more messages than that is split into ordered `piece`s.
    Calls, results and dependencies are still matched across these splits.

    Invalid data is kept. The first result for an id follows the first call with that id, and other results stay
    at their own turn. Calls in or downstream of a cycle come last in their message, and arguments that are not JSON
    are kept as `raw_arguments`. These cases are reported in `problems`. Null arguments become an empty object.
    Identical rows are deduplicated. Messages with a null turn sort first in part 0, ties are broken by content hash,
    and rows with a null `conv_id` form one conversation. The two tool columns are optional; extra columns are ignored.
    """
    messages = _normalize_messages(messages)
    chat_messages = (
        messages.where("NOT is_result")
        .selectExpr("*", f"{_TOPOLOGICAL_SORT_EXPR} AS ordered")
        .drop("calls")
    )
    results = messages.where("is_result").select(
        "conv_id", "place", "role", "text", "answers", _call_join_key("answers")
    )
    calls = materialized(_explode_calls(chat_messages, tools))
    call_summaries = materialized(_summarize_call_ids(calls, results))

    follows_call = "caller IS NOT NULL AND place = first_result"
    entries = [
        chat_messages.select(
            "conv_id",
            "place",
            _message_json(),
            *aliased_columns(rank="-1", calls="size(ordered.calls)"),
        ),
        _join_call_summaries(results, call_summaries).select(
            "conv_id",
            _to_canonical_json(
                content=col("text"), role=col("role"), tool_call_id=col("answers")
            ),
            *aliased_columns(
                rank=f"if({follows_call}, caller.rank, -1)",
                place=f"if({follows_call}, caller.place, place)",
                problem=f"if(caller IS NULL, {_format_problem('answers', repr('result without a call'))}, NULL)",
            ),
        ),
        calls.selectExpr("conv_id", "place", "explode(problems) AS problem"),
        _cardinality_problems(call_summaries),
        _dependency_problems(calls, call_summaries),
    ]
    return _assemble_conversations(
        _split_into_parts(union_all(entries), messages, part_turns)
    )


def _normalize_messages(messages: DataFrame) -> DataFrame:
    def column_or_null(name: str, data_type: str) -> Column:
        return (col(name) if name in messages.columns else lit(None)).cast(data_type)

    normalized = messages.select(
        "conv_id",
        col("turn").cast("long"),
        col("role").cast("string"),
        col("text").cast("string"),
        array_compact(
            coalesce(column_or_null("tool_calls", TOOL_CALLS_TYPE), array())
        ).alias("calls"),
        column_or_null("tool_call_id", "string").alias("answers"),
    )
    return normalized.selectExpr(
        "*",
        "struct(turn, xxhash64(role, 0, text, 1, calls, 2, answers) AS tie) AS place",
        "role <=> 'tool' AND size(calls) = 0 AS is_result",
    )


def _call_join_key(id_column: str) -> Column:
    """Build the join key for a call and its results. A null call id gives a null key, which matches nothing."""
    return when(
        col(id_column).isNotNull(), struct("conv_id", col(id_column).alias("id"))
    ).alias("link")


def _format_problem(id_column: str, problem_expr: str) -> str:
    return f"concat(coalesce({id_column}, '?'), ': ', {problem_expr})"


def _parse_arguments(arguments: Column) -> Column:
    """Parse arguments into a variant, whose sorted keys serialize as canonical JSON. Duplicate keys are invalid."""
    return try_parse_json(coalesce(arguments, lit("{}")))


def _sorted_struct(**fields: Column) -> Column:
    return struct(*(fields[name].alias(name) for name in sorted(fields)))


def _to_canonical_json(**fields: Column) -> Column:
    return to_json(_sorted_struct(**fields), {"ignoreNullFields": "true"}).alias("json")


def _message_json() -> Column:
    def to_call_struct(call: Column) -> Column:
        arguments = _parse_arguments(call["arguments"])
        raw_arguments = when(arguments.isNull(), call["arguments"])
        return _sorted_struct(
            arguments=arguments,
            id=call["id"],
            name=call["name"],
            raw_arguments=raw_arguments,
        )

    calls = when(size("ordered.calls") > 0, transform("ordered.calls", to_call_struct))
    return _to_canonical_json(content=col("text"), role=col("role"), tool_calls=calls)


def _explode_calls(chat_messages: DataFrame, tools: Mapping[str, Mapping]) -> DataFrame:
    """Return one row per call, with its `rank` within the message and its call-level validation `problems`."""
    calls = chat_messages.selectExpr(
        "conv_id",
        "place",
        "ordered.acyclic",
        "posexplode(ordered.calls) AS (rank, call)",
    )
    calls = calls.select(
        "*", "call.*", _parse_arguments(col("call.arguments")).alias("parsed")
    )
    calls = calls.withColumn(
        "faults", validate_arguments(col("name"), col("parsed"), tools)
    )
    problems_expr = "concat(faults, array(if(id IS NULL, 'no id', NULL), if(rank >= acyclic, 'cyclic dependency', NULL)))"
    problems = aliased_columns(
        problems=f"transform(array_compact({problems_expr}), fault -> {_format_problem('id', 'fault')})"
    )
    return calls.select(
        "conv_id", "place", "rank", "id", "depends_on", _call_join_key("id"), *problems
    ).distinct()


def _summarize_call_ids(calls: DataFrame, results: DataFrame) -> DataFrame:
    """Return one row per call id with its first call (`caller`), call count (`calls`), and first and last result."""
    occurrences = [
        calls.selectExpr("link", "struct(place, rank) AS caller"),
        results.select("link", "place"),
    ]
    aggs = aliased_columns(
        caller="min(caller)",
        calls="count(caller)",
        first_result="min(place)",
        last_result="max(place)",
    )
    return (
        union_all(occurrences)
        .where("link IS NOT NULL")
        .groupBy("link")
        .agg(*aggs)
        .where("calls > 0")
    )


def _join_call_summaries(df: DataFrame, call_summaries: DataFrame) -> DataFrame:
    first_positions = call_summaries.select("link", "caller", "first_result")
    return lookup(
        df,
        first_positions,
        ["link"],
        spread_by=["conv_id", "place"],
        strategy="shuffle_hash",
    )


def _cardinality_problems(call_summaries: DataFrame) -> DataFrame:
    """Report call ids that do not have exactly one call and one result."""
    problems_expr = """array(
        CASE WHEN calls > 1 THEN 'repeated id' END,
        CASE WHEN first_result IS NULL THEN 'no result' WHEN first_result < last_result THEN 'several results' END)"""
    problems = call_summaries.selectExpr(
        "link", "caller.place", f"explode(array_compact({problems_expr})) AS fault"
    )
    return problems.selectExpr(
        "link.conv_id", "place", f"{_format_problem('link.id', 'fault')} AS problem"
    )


def _dependency_problems(calls: DataFrame, call_summaries: DataFrame) -> DataFrame:
    """Report dependencies on unknown calls or calls in later messages, which sorting within a message cannot resolve."""
    dependencies = calls.selectExpr(
        "conv_id", "place", "id", "explode(depends_on) AS needed"
    ).select("*", _call_join_key("needed"))
    unresolved = _join_call_summaries(dependencies, call_summaries).where(
        "caller IS NULL OR caller.place > place"
    )
    problem_expr = (
        "if(caller IS NULL, 'unknown dependency', 'dependency on a later turn')"
    )
    return unresolved.selectExpr(
        "conv_id", "place", f"{_format_problem('id', problem_expr)} AS problem"
    )


def _split_into_parts(
    entries: DataFrame, messages: DataFrame, part_turns: int
) -> DataFrame:
    """Add `part` and `piece`. Oversized parts, caused only by duplicate turn numbers, are split by turn and hash range."""
    part_key = (
        f"struct(conv_id, coalesce(floor(place.turn / {part_turns}), 0) AS part) AS key"
    )
    part_sizes = (
        messages.selectExpr(part_key, "place")
        .distinct()
        .groupBy("key")
        .count()
        .where(f"count > {part_turns}")
    )
    oversized_parts = materialized(
        part_sizes.selectExpr("key", f"ceil(count / {part_turns}) AS ranges")
    )
    turn_in_part = f"coalesce(pmod(place.turn, {part_turns}) + 1, 0)"
    hash_range = f"shiftright((shiftright(place.tie, 32) + {2**31}) * ranges, 32)"
    with_ranges = lookup(
        entries.selectExpr("*", part_key), oversized_parts, ["key"], spread_by=["place"]
    )
    return with_ranges.selectExpr(
        "*", "key.part", f"coalesce({turn_in_part} * ranges + {hash_range}, 0) AS piece"
    )


def _assemble_conversations(entries: DataFrame) -> DataFrame:
    parts = entries.groupBy("conv_id", "part", "piece").agg(
        *aliased_columns(
            messages="sort_array(collect_set(if(json IS NULL, NULL, struct(place, rank, json, calls))))",
            problems="sort_array(collect_set(problem))",
        )
    )
    return parts.selectExpr(
        "conv_id",
        "part",
        "piece",
        """concat('{"messages":[', array_join(messages.json, ','), ']}') AS json""",
        "size(messages) AS n_messages",
        "aggregate(messages.calls, 0, (total, calls) -> total + coalesce(calls, 0)) AS n_calls",
        "problems",
        "size(problems) = 0 AS valid",
    )
