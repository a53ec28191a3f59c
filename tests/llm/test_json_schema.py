"""Test JSON Schema composition and references on synthetic values with hand-computed violations."""

import pytest
from pyspark.sql import functions as F

from tallyweave.llm.json_schema import find_violations
from tests.support.results import rows

PLACEHOLDER = r'"\$\{\w+\}"'
SEAT = {
    "type": "object",
    "properties": {"row": {"type": "integer"}},
    "required": ["row"],
}
CASES = {
    "optional_reference": (
        {
            "$defs": {"a/seat": SEAT},
            "properties": {
                "out": {"$ref": "#/$defs/a~1seat"},
                "back": {"anyOf": [{"$ref": "#/$defs/a~1seat"}, {"type": "null"}]},
            },
        },
        {
            '{"out": {"row": 1}, "back": null}': [],
            '{"back": {"row": 2}}': [],
            '{"out": {"row": "1"}, "back": {}}': ["$.out.row: type", "$.back: anyOf"],
            '{"out": null, "back": "${a}"}': ["$.out: type"],
            None: [],
        },
    ),
    "exactly_one": (
        {
            "oneOf": [
                {"properties": {"n": {"multipleOf": divisor}}} for divisor in (2, 3)
            ]
        },
        {
            '{"n": 4}': [],
            '{"n": 5}': ["$: oneOf"],
            '{"n": 6}': ["$: oneOf"],
            '{"n": "${a}"}': [],
        },
    ),
    "all_and_not": (
        {"allOf": [{"minItems": 1}, {"maxItems": 2}], "not": {"items": {"const": 0}}},
        {
            "[0, 1]": [],
            "[0.0]": ["$: not"],
            "[]": ["$: not", "$: minItems"],
            "[1, 2, 3]": ["$: maxItems"],
            '[0, "${a}"]': [],
        },
    ),
    "cents": (
        {"multipleOf": 0.01},
        {
            "0.07": [],
            "1234567890.12": [],
            "-3": [],
            "0.075": ["$: multipleOf"],
            '"0.075"': [],
        },
    ),
    "closed_tuple": (
        {"prefixItems": [{"type": "string"}, True], "items": False},
        {
            '["a", 1]': [],
            "[]": [],
            "[null]": ["$[0]: type"],
            '["a", 1, 2]': ["$[]: not"],
            "7": [],
        },
    ),
    "set": (
        {"uniqueItems": True},
        {
            '[1, "1", null]': [],
            '[{"a": 1, "b": 2}, {"b": 2.0, "a": 1}]': ["$: uniqueItems"],
            "[null, null]": ["$: uniqueItems"],
            '"aa"': [],
        },
    ),
    "dictionary": (
        {
            "properties": {"id": {}},
            "additionalProperties": {"minimum": 0},
            "maxProperties": 2,
        },
        {
            '{"id": -1, "a": 1}': [],
            '{"a": -1, "b": -2}': ["$.*: minimum"],
            '{"a": 1, "b": 2, "c": 3}': ["$: maxProperties"],
            "[1, 2, 3]": [],
        },
    ),
}


@pytest.mark.parametrize("case", CASES)
def test_reports_expected_violations(spark, case):
    schema, expected = CASES[case]
    json_df = spark.range(1).select(F.explode(F.lit(list(expected))).alias("text"))
    result_df = json_df.select(
        "text", find_violations(F.parse_json("text"), schema, PLACEHOLDER)
    )
    assert {text: list(violations) for text, violations in rows(result_df)} == expected


@pytest.mark.parametrize(
    ("schema", "complaint"),
    [
        ({"items": {"$ref": "#"}}, "is recursive"),
        ({"$ref": "#/$defs/absent"}, "not within the schema"),
        ({"$ref": "other.json#/a", "$defs": {}}, "not within the schema"),
        ({"anyOf": [{"contains": {}}]}, "Unsupported keywords"),
    ],
)
def test_rejects_unsupported_schemas(spark, schema, complaint):
    with pytest.raises(ValueError, match=complaint):
        find_violations(F.col("value"), schema)
