"""Test tool-call linking on hand-written chats. All turns, tools and results are synthetic."""

import json
import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallyweave.llm.json_schema import find_violations
from tallyweave.llm.tool_calls import link_tool_calls, build_transcripts
from tests.llm.support import table
from tests.support.results import rows

TRIP = {
    "type": "object",
    "properties": {
        "city": {"type": "string", "minLength": 2, "pattern": "^[A-Z]"},
        "days": {"type": "integer", "minimum": 1, "exclusiveMaximum": 30},
        "mode": {"enum": ["rail", 2, None]},
        "stops": {
            "type": ["array", "null"],
            "maxItems": 2,
            "items": {"required": ["a.b"]},
        },
    },
    "required": ["city"],
    "additionalProperties": False,
}
TOOLS = {"trip": TRIP, "any": {}}


def make_tool_call(call_id, *dependency_ids, name="any", **arguments):
    arguments |= (
        {"after": [f"${{{dependency_id}}}" for dependency_id in dependency_ids]}
        if dependency_ids
        else {}
    )
    payload = json.dumps({"name": name, "id": call_id, "arguments": arguments})
    return f"<tool_call>{payload}</tool_call>"


def make_tool_responses(*call_ids, content="ok"):
    return "\n".join(
        f"<tool_response>{json.dumps({'id': call_id, 'content': content})}</tool_response>"
        for call_id in call_ids
    )


def make_chat_df(spark, turns):
    return table(
        spark,
        turns,
        conv_id=pa.int64(),
        turn=pa.int64(),
        role=pa.string(),
        text=pa.string(),
    )


@pytest.fixture(scope="module")
def linked(spark):
    arguments = '{"z": 1.50, "a": {"y": [1e2, null], "b": "\\u00e9\\n"}}'
    non_canonical_call = '{"id":"a","name":"any","arguments":' + arguments + "}"
    double_encoded_call = json.dumps(
        {"id": "b", "name": "any", "arguments": '{"k": 1, "j": true}'}
    )
    conversations = {
        1: [
            ("user", "Plan it."),
            (
                "assistant",
                "Sure. "
                + make_tool_call("c", "a", "b")
                + make_tool_call("b", "a")
                + make_tool_call("a")
                + make_tool_call("d"),
            ),
            ("tool", make_tool_responses("d", "c")),
            ("assistant", "Still waiting."),
            ("tool", make_tool_responses("b", "a")),
        ],
        2: [
            (
                "assistant",
                make_tool_call("a", "b")
                + make_tool_call("b", "a")
                + make_tool_call("c", "later")
                + make_tool_call("d", name="fly"),
            ),
            ("tool", make_tool_responses("a", "b", "c", "z") + " timeout"),
            (
                "assistant",
                make_tool_call("later", "c")
                + make_tool_call("e", name="trip", days=0)
                + "<tool_call>{oops",
            ),
            ("tool", make_tool_responses("later", "e")),
        ],
        3: [
            ("assistant", make_tool_call("a")),
            ("tool", make_tool_responses("a", content="first")),
            ("assistant", make_tool_call("a")),
            ("tool", make_tool_responses("a", content="second")),
        ],
        4: [
            (
                "assistant",
                f"<tool_call>\n{non_canonical_call}\n</tool_call><tool_call>{double_encoded_call}</tool_call>",
            ),
            (
                "tool",
                make_tool_responses("a", content={"y": None, "x": 'a "b"'})
                + make_tool_responses("b", content=None),
            ),
        ],
    }
    turns = [
        (conv_id, n, *turn)
        for conv_id, conv_turns in conversations.items()
        for n, turn in enumerate(conv_turns)
    ]
    turns += turns[:3] + [
        (5, 0, "user", make_tool_call("quoted")),
        (5, 0, "user", "x" * 10**6),
    ]
    turns += [
        (None, None, None, None),
        (None, 1, "assistant", make_tool_call("a")),
        (None, 2, "tool", make_tool_responses("a")),
    ]
    turns += [(6, 0, "tool", None), (6, 1, "assistant", "")]
    return link_tool_calls(make_chat_df(spark, turns), TOOLS)


def of(linked_df, conv_id, *columns):
    return rows(
        linked_df.filter(F.col("conv_id").eqNullSafe(conv_id)).orderBy("position"),
        *columns,
    )


def test_orders_calls_after_dependencies_and_results_after_calls(linked):
    order = [
        f"{kind} {call_id or ''}".strip()
        for kind, call_id in of(linked, 1, "kind", "call_id")
    ]
    assert ", ".join(order) == (
        "text, text, call a, call d, result a, result d, call b, result b, call c, result c, text"
    )
    assert of(linked, 1, "position", "problems") == [
        (position, []) for position in range(11)
    ]


def test_reports_all_problems_without_dropping_messages(linked):
    assert of(linked, 2, "kind", "call_id", "problems") == [
        ("call", "c", ["unknown_dependency"]),
        ("call", "d", ["unknown_tool", "unanswered"]),
        ("result", "c", []),
        ("call", "a", ["cyclic_dependency"]),
        ("call", "b", ["cyclic_dependency"]),
        ("result", "a", []),
        ("result", "b", []),
        ("result", "z", ["orphan"]),
        ("result", None, ["malformed", "orphan"]),
        ("call", "later", []),
        ("call", "e", ["$.city: required", "$.days: minimum"]),
        ("call", None, ["malformed", "unanswered"]),
        ("result", "later", []),
        ("result", "e", []),
    ]


def test_reused_call_ids_are_paired_in_order(linked):
    contents = [
        json.loads(message).get("content") for (message,) in of(linked, 3, "message")
    ]
    assert contents == [None, "first", None, "second"]


def test_messages_are_canonical_json(linked):
    assert [message for (message,) in of(linked, 4, "message")] == [
        '{"role":"assistant","tool_call":{"arguments":{"a":{"b":"é\\n","y":[100,null]},"z":1.5},'
        '"id":"a","name":"any"}}',
        '{"role":"assistant","tool_call":{"arguments":{"j":true,"k":1},"id":"b","name":"any"}}',
        '{"content":{"x":"a \\"b\\"","y":null},"role":"tool","tool_call_id":"a"}',
        '{"content":null,"role":"tool","tool_call_id":"b"}',
    ]
    for (message,) in rows(linked, "message"):
        canonical_json = json.dumps(
            json.loads(message), sort_keys=True, separators=",:", ensure_ascii=False
        )
        assert message == canonical_json


def test_handles_nulls_ties_and_long_texts(linked):
    assert of(linked, None, "kind", "problems") == [
        ("text", []),
        ("call", []),
        ("result", []),
    ]
    assert of(linked, None, "message")[0] == ('{"content":"","role":null}',)
    assert of(linked, 5, "position", "kind") == [(0, "text"), (1, "text")]
    assert of(linked, 6, "kind", "problems") == [
        ("result", ["malformed", "orphan"]),
        ("text", []),
    ]


def test_transcript_parts_preserve_all_messages(linked):
    parts = rows(
        build_transcripts(linked, part_messages=4).filter("conv_id = 1").orderBy("part")
    )
    messages = [
        message
        for *_, transcript, _ in parts
        for message in json.loads(transcript)["messages"]
    ]
    assert messages == [json.loads(message) for (message,) in of(linked, 1, "message")]
    assert [(part, is_clean) for _, part, _, is_clean in parts] == [
        (0, True),
        (1, True),
        (2, True),
    ]


def test_long_conversation_with_random_dependencies_is_topologically_sorted(
    spark, tiny_slices
):
    rng = random.Random(1)
    turns = []
    dependencies = {}
    for turn in range(0, 200, 2):
        call_ids = [f"{turn}.{n}" for n in range(rng.randrange(1, 8))]
        for call_id in call_ids:
            dependencies[call_id] = rng.sample(
                list(dependencies)[-6:], min(len(dependencies), rng.randrange(3))
            )
        calls = "".join(
            make_tool_call(shuffled_id, *dependencies[shuffled_id])
            for shuffled_id in rng.sample(call_ids, len(call_ids))
        )
        turns += [
            (7, turn, "assistant", calls),
            (7, rng.randrange(1, 200, 2), "tool", make_tool_responses(*call_ids)),
        ]
    messages = link_tool_calls(make_chat_df(spark, turns), TOOLS).collect()
    positions = {
        (message.kind, message.call_id): message.position for message in messages
    }
    assert sorted(positions.values()) == list(range(2 * len(dependencies)))
    assert not any(message.problems for message in messages)
    for call_id, dependency_ids in dependencies.items():
        assert all(
            positions["result", dependency_id] < positions["call", call_id]
            for dependency_id in dependency_ids
        )
        assert positions["call", call_id] < positions["result", call_id]


def test_schema_violations(spark):
    cases = {
        '{"city": "Oslo", "days": 3.0, "mode": null, "stops": [{"a.b": 1}, 5]}': [],
        '{"city": "Oslo", "days": "later", "mode": 2.0, "stops": null}': [],
        '{"city": 12, "days": 1.5, "mode": "2"}': [
            "$.city: type",
            "$.days: type",
            "$.mode: enum",
        ],
        '{"city": "o", "days": 30}': [
            "$.city: pattern",
            "$.city: minLength",
            "$.days: exclusiveMaximum",
        ],
        '{"city": null, "days": "3"}': ["$.city: type", "$.days: type"],
        '{"city": "Rome", "stops": [{}, {}, {}]}': [
            "$.stops: maxItems",
            "$.stops[].a.b: required",
        ],
        '{"town": "Oslo"}': ["$.city: required", "$: additionalProperties"],
        "[]": ["$: type"],
    }
    df = spark.createDataFrame([(text,) for text in cases], "text string")
    assert (
        dict(
            rows(
                df.select(
                    "text", find_violations(F.parse_json("text"), TRIP, '^"later"$')
                )
            )
        )
        == cases
    )
    with pytest.raises(ValueError, match="contains"):
        find_violations(F.parse_json("text"), {"properties": {"a": {"contains": {}}}})


def test_empty_table(spark):
    assert rows(link_tool_calls(make_chat_df(spark, []), {})) == []
