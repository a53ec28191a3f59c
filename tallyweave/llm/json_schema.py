"""Validating JSON values against a JSON Schema, by compiling it into a column expression."""

from __future__ import annotations

import json
import operator
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace
from decimal import Decimal
from functools import reduce
from typing import Any
from urllib.parse import unquote

from pyspark.sql import Column
from pyspark.sql import functions as F

Schema = Mapping[str, Any] | bool

_TYPES_BY_FIRST_CHARACTER = {
    "{": "object",
    "[": "array",
    '"': "string",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
}
# For each bound: the type that it applies to, and the comparison that breaks it.
_BOUNDS = {
    "minimum": ("number", operator.lt),
    "maximum": ("number", operator.gt),
    "exclusiveMinimum": ("number", operator.le),
    "exclusiveMaximum": ("number", operator.ge),
    "minLength": ("string", operator.lt),
    "maxLength": ("string", operator.gt),
    "minItems": ("array", operator.lt),
    "maxItems": ("array", operator.gt),
    "minProperties": ("object", operator.lt),
    "maxProperties": ("object", operator.gt),
}
_SUPPORTED_KEYWORDS = {
    *_BOUNDS,
    *("type", "enum", "const", "pattern", "multipleOf"),
    *(
        "items",
        "prefixItems",
        "uniqueItems",
        "properties",
        "required",
        "additionalProperties",
    ),
    *("allOf", "anyOf", "oneOf", "not", "$ref", "$defs", "definitions"),
    *("$schema", "$comment", "title", "description", "default", "examples", "format"),
    *("deprecated", "readOnly", "writeOnly"),
}


def find_violations(
    value: Column, schema: Schema, placeholder: str | None = None
) -> Column:
    """The ways in which a variant breaks ``schema``, as texts such as ``$.days: maximum``.

    A missing value breaks nothing. Neither does one whose whole JSON text matches ``placeholder``,
    which stands for a value not known yet. ``$ref`` may point anywhere within ``schema``. Raises
    for any other reference, for a recursive one, and for a keyword that is not supported.
    """
    return F.array_distinct(
        _validate_value(value, schema, _ValidationContext(schema, placeholder))
    )


@dataclass(frozen=True)
class _ValidationContext:
    """The ``path`` of a value, and the references that were ``followed`` to its schema."""

    root: Schema
    placeholder: str | None
    path: str = "$"
    followed: tuple[str, ...] = ()

    def below(self, step: str) -> _ValidationContext:
        return replace(self, path=self.path + step)

    def follow(self, reference: str) -> tuple[Schema, _ValidationContext]:
        problem = f"Unsupported $ref at {self.path}: {reference}"
        if reference in self.followed:
            raise ValueError(f"{problem} is recursive.")
        target = {"#": self.root}
        try:
            for step in unquote(reference).split("/"):
                name = step.replace("~1", "/").replace("~0", "~")
                target = target[int(name) if isinstance(target, list) else name]
        except (LookupError, TypeError, ValueError):
            raise ValueError(f"{problem} is not within the schema.") from None
        return target, replace(self, followed=(*self.followed, reference))


def _validate_value(value: Column, schema: Schema, scope: _ValidationContext) -> Column:
    if isinstance(schema, bool):
        schema = {} if schema else {"not": {}}
    if unknown := schema.keys() - _SUPPORTED_KEYWORDS:
        raise ValueError(
            f"Unsupported keywords at {scope.path}: {', '.join(sorted(unknown))}."
        )
    checks = (
        *_iter_keyword_checks(value, schema),
        *_iter_combinator_checks(value, schema, scope),
    )
    own = (F.when(broken, f"{scope.path}{where}") for where, broken in checks)
    found = F.array_compact(F.array(F.lit(None).cast("string"), *own))
    is_known = value.isNotNull()
    if scope.placeholder:
        is_known = ~F.to_json(value).rlike(f"^(?:{scope.placeholder})$")
    return F.when(
        is_known, F.concat(found, *_iter_subschema_violations(value, schema, scope))
    ).otherwise(_string_array_literal([]))


def _iter_keyword_checks(value: Column, schema: Schema) -> Iterator[tuple[str, Column]]:
    """Each test of the value itself: how to name it, and whether it fails."""
    text = F.to_json(value)
    fields = _fields(value)
    elements = _get_array_elements(value)
    kind = _json_type(text)
    number = text.try_cast("double")
    string = F.try_variant_get(value, "$", "string")
    if "type" in schema:
        names = [schema["type"]] if isinstance(schema["type"], str) else schema["type"]
        fits = (
            (
                (kind == "number") & (number == F.rint(number))
                if name == "integer"
                else kind == name
            )
            for name in names
        )
        yield ": type", ~reduce(operator.or_, fits)
    if "enum" in schema:
        yield ": enum", ~text.isin(list(map(_to_canonical_json, schema["enum"])))
    if "const" in schema:
        yield ": const", text != _to_canonical_json(schema["const"])
    if "pattern" in schema:
        yield ": pattern", (kind == "string") & ~string.rlike(schema["pattern"])
    if step := schema.get("multipleOf"):
        # In binary fractions 0.07 would not be a multiple of 0.01.
        exact = text.try_cast("decimal(38, 18)") % F.lit(Decimal(str(step)))
        yield ": multipleOf", (kind == "number") & F.coalesce(
            exact != 0, number % step != 0
        )
    sizes = {
        "number": number,
        "string": F.length(string),
        "array": F.size(elements),
        "object": F.size(fields),
    }
    for keyword, (bounded, breaks) in _BOUNDS.items():
        if keyword in schema:
            yield f": {keyword}", (kind == bounded) & breaks(
                sizes[bounded], schema[keyword]
            )
    if schema.get("uniqueItems"):
        distinct = F.array_distinct(F.transform(elements, lambda item: F.to_json(item)))
        yield ": uniqueItems", F.size(distinct) < F.size(elements)
    for name in schema.get("required", ()):
        yield f".{name}: required", ~F.map_contains_key(fields, name)
    if schema.get("additionalProperties") is False:
        yield ": additionalProperties", F.size(
            _get_additional_properties(value, schema)
        ) > 0


def _iter_combinator_checks(
    value: Column, schema: Schema, scope: _ValidationContext
) -> Iterator[tuple[str, Column]]:
    """The tests of how many other schemas fit. A value with a placeholder never fits too many."""

    def fitting(options: list[Schema]) -> Column:
        fits = (
            F.size(_validate_value(value, option, scope)) == 0 for option in options
        )
        return sum((fit.cast("int") for fit in fits), F.lit(0))

    is_whole = (
        ~F.to_json(value).rlike(scope.placeholder) if scope.placeholder else F.lit(True)
    )
    if "anyOf" in schema:
        yield ": anyOf", fitting(schema["anyOf"]) == 0
    if "oneOf" in schema:
        yield ": oneOf", F.least(fitting(schema["oneOf"]), F.when(~is_whole, 1)) != 1
    if "not" in schema:
        yield ": not", is_whole & (fitting([schema["not"]]) == 1)


def _iter_subschema_violations(
    value: Column, schema: Schema, scope: _ValidationContext
) -> Iterator[Column]:
    """The violations of each further schema that the value, or something in it, must meet."""
    if "$ref" in schema:
        yield _validate_value(value, *scope.follow(schema["$ref"]))
    for part in schema.get("allOf", ()):
        yield _validate_value(value, part, scope)
    for name, part in schema.get("properties", {}).items():
        field = F.try_element_at(_fields(value), F.lit(name))
        yield _validate_value(field, part, scope.below(f".{name}"))
    if isinstance(part := schema.get("additionalProperties"), Mapping):
        yield _validate_elements(
            _get_additional_properties(value, schema), part, scope.below(".*")
        )
    leading = schema.get("prefixItems", ())
    for place, part in enumerate(leading):
        yield _validate_value(
            F.get(_get_array_elements(value), place), part, scope.below(f"[{place}]")
        )
    if "items" in schema:
        others = F.filter(
            _get_array_elements(value), lambda _, place: place >= len(leading)
        )
        yield _validate_elements(others, schema["items"], scope.below("[]"))


def _validate_elements(
    values: Column, schema: Schema, scope: _ValidationContext
) -> Column:
    each = F.transform(values, lambda value: _validate_value(value, schema, scope))
    return F.coalesce(F.flatten(each), _string_array_literal([]))


def _json_type(text: Column) -> Column:
    """The type of a value in compact JSON. Integers are numbers."""
    first = F.substring(text, 1, 1)
    named = (
        F.when(first == mark, name) for mark, name in _TYPES_BY_FIRST_CHARACTER.items()
    )
    return F.coalesce(*named, F.when(text.isNotNull(), "number"))


def _get_additional_properties(value: Column, schema: Schema) -> Column:
    declared = _string_array_literal(list(schema.get("properties", {})))
    others = F.map_filter(
        _fields(value), lambda name, _: ~F.array_contains(declared, name)
    )
    return F.map_values(others)


def _fields(value: Column) -> Column:
    return F.try_variant_get(value, "$", "map<string, variant>")


def _get_array_elements(value: Column) -> Column:
    return F.try_variant_get(value, "$", "array<variant>")


def _to_canonical_json(constant: object) -> Column:
    return F.to_json(F.parse_json(F.lit(json.dumps(constant))))


def _string_array_literal(texts: list[str]) -> Column:
    return F.lit(texts).cast("array<string>")
