"""Linking tool calls with their results, as canonical JSON messages. Built-in functions only.

An assistant turn calls tools with blocks in its text, and a turn of the role ``tool`` answers::

    <tool_call>{"id": "a", "name": "search", "arguments": {"query": "tides"}}</tool_call>
    <tool_response>{"id": "a", "content": "High water at six."}</tool_response>

An argument ``"${a}"`` stands for the result of call ``a``, and makes its call depend on that one.
A conversation is never gathered in one place, so it may have any length.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyweave.llm.corpus import settled
from tallyweave.llm.json_schema import Schema, find_violations
from tallyweave.operators.ordered import (
    excluding_current_row,
    running_count,
    with_window_measures,
)
from tallyweave.operators.skew import null_safe_join
from tallyweave.workspace import materialize

_CALL_PATTERN = r"(?s)<tool_call>(.*?)(?:</tool_call>|\z)"
_RESPONSE_PATTERN = r"(?s)<tool_response>(.*?)(?:</tool_response>|\z)"
_REFERENCE_PATTERN = r'(?<!\\)"\$\{([^"\\}]+)\}"(?!:)'
_TEXT = "text"
_CALLED = "call"
_ANSWERED = "result"


def link_tool_calls(turns: DataFrame, tools: Mapping[str, Schema]) -> DataFrame:
    """One row per message: a turn's text, a call or a result, at its ``position`` from 0.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``, and ``tools`` the JSON Schema of
    each tool's arguments. A turn's text comes first. Its calls follow in waves, each call after all
    that it depends on, and each wave is followed by its results, wherever they were logged. If an
    id is used again, its second call gets its second result, and so on.

    ``message`` is JSON with sorted keys, no spaces and plain numbers. Nothing faulty is dropped:
    ``problems`` lists the schema violations of a call and any of ``malformed``, ``unknown_tool``,
    ``unanswered``, ``unknown_dependency``, ``cyclic_dependency`` and, for a result, ``orphan``.

    Rows equal in all four columns are one turn. Turns with the same number are ordered by a hash of
    their content, and a null number comes first. A null text is empty, a null role stays null in
    the message, and the rows without a ``conv_id`` form one conversation.
    """
    messages = settled(turns, lambda: _build_messages(turns, tools), "messages")
    earlier = {"position": excluding_current_row(running_count(F.lit(True)))}
    placed = with_window_measures(
        messages, ["conv_id"], ["slot"], earlier, ["conv_id", "slot"]
    )
    described = ("kind", "role", "call_id", "tool", "problems", "message")
    return placed.select(
        "conv_id", F.col("position").cast("long"), "slot.said.turn", *described
    )


def build_transcripts(messages: DataFrame, part_messages: int = 256) -> DataFrame:
    """Join linked messages into one JSON ``transcript`` per conversation.

    It ``is_clean`` if no message has a problem. A conversation of more than ``part_messages``
    messages continues in further rows, by ``part``.
    """
    in_order = F.sort_array(F.collect_list(F.struct("position", "message")))["message"]
    transcript = F.concat(
        F.lit('{"messages":['), F.array_join(in_order, ","), F.lit("]}")
    )
    part = F.floor(F.col("position") / part_messages).alias("part")
    return messages.groupBy("conv_id", part).agg(
        transcript.alias("transcript"),
        F.every(F.size("problems") == 0).alias("is_clean"),
    )


def _build_messages(turns: DataFrame, tools: Mapping[str, Schema]) -> DataFrame:
    """All messages, each with the ``slot`` that orders it within its conversation."""
    role, text = F.col("role"), F.col("text")
    turns = turns.select(
        "conv_id", "turn", "role", F.coalesce(text, F.lit("")).alias("text")
    )
    said = F.struct(
        "turn", F.xxhash64(role.isNull(), role, text).alias("content")
    ).alias("said")
    turns = materialize(turns.distinct().select("conv_id", said, role, text), "turns")

    calls = _number_id_occurrences(
        materialize(_extract_calls(turns.filter(role == "assistant")), "calls")
    )
    calls = _flag_unknown_dependencies(materialize(calls, "calls"))
    results = _number_id_occurrences(
        materialize(_extract_results(turns.filter(role == "tool")), "results")
    )
    key = F.struct("conv_id", "call_id", "use").alias("key")
    linked = calls.select(key, F.struct("*").alias("call")).join(
        results.select(key, F.struct("*").alias("result")).hint("shuffle_hash"),
        "key",
        "full",
    )
    linked = materialize(linked, "linked-calls")
    return (
        _build_text_messages(turns.filter(~role.eqNullSafe("tool")))
        .unionByName(_build_call_messages(linked, tools), allowMissingColumns=True)
        .unionByName(_build_result_messages(linked))
    )


def _extract_calls(turns: DataFrame) -> DataFrame:
    """Each call with its ``index`` and ``wave`` in its turn. ``earlier`` are its other needs."""

    def parse(block: Column) -> Column:
        payload = F.try_parse_json(block)
        given = F.try_variant_get(payload, "$.arguments", "variant")
        # Some logs hold the arguments as a JSON text within the JSON.
        arguments = F.to_json(
            F.coalesce(F.try_parse_json(given.try_cast("string")), given)
        )
        arguments = F.coalesce(arguments, F.lit("{}"))
        return F.struct(
            F.try_variant_get(payload, "$.id", "string").alias("call_id"),
            F.try_variant_get(payload, "$.name", "string").alias("tool"),
            arguments.alias("arguments"),
            F.regexp_extract_all(arguments, F.lit(_REFERENCE_PATTERN), 1).alias(
                "needs"
            ),
            block.alias("block"),
        )

    calls = F.transform(F.regexp_extract_all("text", F.lit(_CALL_PATTERN), 1), parse)
    parsed = turns.filter(F.col("text").contains("<tool_call>")).withColumn(
        "calls", calls
    )
    waves = _topological_levels(F.col("calls"))
    earlier = F.transform(
        "calls", lambda call: F.array_except(call["needs"], "calls.call_id")
    )
    planned = F.arrays_zip(
        F.col("calls"), waves.alias("wave"), earlier.alias("earlier")
    )
    exploded = parsed.select(
        "conv_id", "said", F.posexplode(planned).alias("index", "plan")
    )
    return exploded.select(
        "conv_id", "said", "index", "plan.calls.*", "plan.wave", "plan.earlier"
    )


def _topological_levels(calls: Column) -> Column:
    """Kahn's ordering of a turn's calls. Those in or behind a cycle get no wave.

    A call can only depend on its own turn or on earlier ones, so this orders a whole conversation.
    """

    def advance(state: Column, wave: Column) -> Column:
        def release(pending: Column) -> Column:
            waves = F.zip_with(
                calls,
                state["waves"],
                lambda call, known: F.coalesce(
                    known, F.when(~F.arrays_overlap(call["needs"], pending), wave)
                ),
            )
            return F.struct(
                waves.alias("waves"), F.array_contains(waves, wave).alias("moved")
            )

        waiting = F.zip_with(
            calls, state["waves"], lambda c, known: F.when(known.isNull(), c["call_id"])
        )
        # Passing the pending ids through a one-element array computes them once per wave.
        released = F.transform(F.array(F.array_compact(waiting)), release)[0]
        return F.when(state["moved"], released).otherwise(state)

    unplaced = F.array_repeat(F.lit(None).cast("int"), F.size(calls))
    start = F.struct(unplaced.alias("waves"), F.lit(True).alias("moved"))
    return F.aggregate(F.sequence(F.lit(1), F.size(calls)), start, advance)["waves"]


def _extract_results(turns: DataFrame) -> DataFrame:
    """Each result with its ``index`` in its turn. Text outside the blocks is one without an id."""
    blocks = F.regexp_extract_all("text", F.lit(_RESPONSE_PATTERN), 1)
    rest = _strip_whitespace(F.regexp_replace("text", _RESPONSE_PATTERN, ""))
    has_rest = (rest != "") | ~F.col("text").contains("<tool_response>")
    parts = F.when(has_rest, F.array_append(blocks, rest)).otherwise(blocks)
    payload = F.try_parse_json("block")
    content = F.try_variant_get(payload, "$.content", "variant")
    return turns.select(
        "conv_id", "said", F.posexplode(parts).alias("index", "block")
    ).select(
        "conv_id",
        "said",
        "index",
        F.try_variant_get(payload, "$.id", "string").alias("call_id"),
        F.to_json(F.coalesce(content, F.col("block").cast("variant"))).alias("content"),
    )


def _number_id_occurrences(blocks: DataFrame) -> DataFrame:
    """Count the ``use`` of each id. Blocks without an id get numbers that pair with nothing."""
    place = ["conv_id", "said", "index"]
    counted = {"use": running_count(F.lit(True))}
    numbered = with_window_measures(
        blocks, ["conv_id", "call_id"], place[1:], counted, place
    )
    unpaired = F.when(F.isnull("call_id"), F.xxhash64(*blocks.columns))
    return numbered.withColumn("use", F.coalesce(unpaired, F.col("use").cast("long")))


def _flag_unknown_dependencies(calls: DataFrame) -> DataFrame:
    """Flag the calls that need an id which neither their own turn nor an earlier one has called."""
    place = ["conv_id", "said", "index"]
    needs = calls.select(*place, F.explode("earlier").alias("call_id"))
    firsts = calls.filter("use = 1").select(
        "conv_id", "call_id", F.col("said").alias("first_said")
    )
    unknown = (
        null_safe_join(needs, firsts, ["conv_id", "call_id"], "left")
        .filter(F.coalesce(F.col("first_said") > F.col("said"), F.lit(True)))
        .select(*place, F.lit(True).alias("needs_unknown"))
        .distinct()
    )
    return null_safe_join(calls, unknown, place, "left")


def _build_text_messages(turns: DataFrame) -> DataFrame:
    has_calls = F.col("role").eqNullSafe("assistant") & F.col("text").contains(
        "<tool_call>"
    )
    content = F.when(
        has_calls, _strip_whitespace(F.regexp_replace("text", _CALL_PATTERN, ""))
    ).otherwise(F.col("text"))
    return turns.filter(~has_calls | (content != "")).select(
        "conv_id",
        _message_sort_key(F.col("said"), F.lit(0), False, F.lit(0)),
        F.lit(_TEXT).alias("kind"),
        "role",
        _build_problem_array({}).alias("problems"),
        _to_canonical_json(role=F.col("role"), content=content),
    )


def _build_call_messages(linked: DataFrame, tools: Mapping[str, Schema]) -> DataFrame:
    calls = linked.filter(F.isnotnull("call")).select(
        "call.*", F.isnull("result").alias("unanswered")
    )
    tool, arguments = F.col("tool"), F.col("parsed")
    is_malformed = F.isnull("call_id") | tool.isNull()
    problems = {
        "malformed": is_malformed,
        "unknown_tool": ~tool.isin(list(tools)),
        "unanswered": F.col("unanswered"),
        "unknown_dependency": F.col("needs_unknown"),
        "cyclic_dependency": F.isnull("wave"),
    }
    broken = (
        F.when(tool == name, find_violations(arguments, schema, _REFERENCE_PATTERN))
        for name, schema in tools.items()
    )
    call = F.struct(
        arguments.alias("arguments"), F.col("call_id").alias("id"), tool.alias("name")
    )
    shown = F.when(is_malformed, F.col("block").cast("variant")).otherwise(
        F.to_variant_object(call)
    )
    return calls.withColumn("parsed", F.try_parse_json("arguments")).select(
        "conv_id",
        _message_sort_key(F.col("said"), F.col("wave"), False, F.col("index")),
        F.lit(_CALLED).alias("kind"),
        F.lit("assistant").alias("role"),
        "call_id",
        "tool",
        F.concat(
            _build_problem_array(problems),
            F.coalesce(*broken, _build_problem_array({})),
        ).alias("problems"),
        _to_canonical_json(role=F.lit("assistant"), tool_call=shown),
    )


def _build_result_messages(linked: DataFrame) -> DataFrame:
    call = F.col("call")
    result = F.col("result")
    call_id = F.col("result.call_id")
    after_call = _message_sort_key(call["said"], call["wave"], True, call["index"])
    as_logged = _message_sort_key(result["said"], F.lit(0), True, result["index"])
    return linked.filter(result.isNotNull()).select(
        "result.conv_id",
        F.when(call.isNull(), as_logged).otherwise(after_call).alias("slot"),
        F.lit(_ANSWERED).alias("kind"),
        F.lit("tool").alias("role"),
        call_id,
        "call.tool",
        _build_problem_array(
            {"malformed": call_id.isNull(), "orphan": call.isNull()}
        ).alias("problems"),
        _to_canonical_json(
            role=F.lit("tool"),
            content=F.try_parse_json("result.content"),
            tool_call_id=call_id,
        ),
    )


def _message_sort_key(
    said: Column, wave: Column, is_result: bool, index: Column
) -> Column:
    last_wave = 2**31 - 1
    return F.struct(
        said.alias("said"),
        F.coalesce(wave, F.lit(last_wave)).alias("wave"),
        F.lit(is_result).alias("is_result"),
        index.alias("index"),
    ).alias("slot")


def _build_problem_array(conditions: Mapping[str, Column]) -> Column:
    found = (F.when(condition, name) for name, condition in conditions.items())
    return F.array_compact(F.array(*found).cast("array<string>"))


def _to_canonical_json(**fields: Column) -> Column:
    """Variants keep their keys sorted, so only the outermost object needs ordering."""
    ordered = F.struct(*(fields[name].alias(name) for name in sorted(fields)))
    return F.to_json(ordered, {"ignoreNullFields": "false"}).alias("message")


def _strip_whitespace(text: Column) -> Column:
    return F.btrim(text, F.lit(" \t\r\n"))
