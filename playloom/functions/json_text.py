"""Strict JSON parsing, and decoding of the relations field in sessions and playlists."""

from __future__ import annotations

import secrets

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    from_json,
    get,
    is_variant_null,
    lit,
    replace,
    schema_of_variant,
    when,
)

from playloom.functions.columns import bind_once

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_PYTHON_LITERAL_OPTIONS = {
    "allowSingleQuotes": "true",
    "allowNonNumericNumbers": "false",
    "allowBackslashEscapingAnyCharacter": "true",
}
_PYTHON_CONSTANTS = {"None": "null", "True": "true", "False": "false"}

# Randomly generated per process so that it can't collide with input data.
_SENTINEL = f"m{secrets.token_hex(8)}"


def _parse_with_sentinel(
    text: Column, schema: str, sentinel_json: str, options: dict[str, str]
) -> Column:
    """Parse the text with an appended sentinel to detect trailing content.

    ``from_json`` ignores anything after the first value, so the text is wrapped in a two-element array. Finding the
    sentinel in second position proves there was no trailing content. The input can neither forge the sentinel nor
    reopen the array.

    The parser also continues past fields it can't parse, in which case the corrupt record column ``flawed`` is set.
    """
    wrapped = concat(lit(f'{{"{_SENTINEL}":['), text, lit(f",{sentinel_json}]}}"))
    options = {**options, "columnNameOfCorruptRecord": "flawed"}
    return from_json(
        wrapped, f"struct<{_SENTINEL}:array<{schema}>,flawed:string>", options
    )


def is_json(text: Column, options: dict[str, str] = _STRICT_JSON_OPTIONS) -> Column:
    """Check whether the text is exactly one JSON value of any type."""
    return bind_once(
        _parse_with_sentinel(text, "string", f'"{_SENTINEL}"', options),
        lambda parsed: parsed["flawed"].isNull()
        & get(parsed[_SENTINEL], 1).eqNullSafe(_SENTINEL),
    )


def parse_json_object(
    text: Column,
    schema: str = "map<string,string>",
    options: dict[str, str] = _STRICT_JSON_OPTIONS,
) -> Column:
    """Parse the text as a map or struct, returning null unless it is exactly one JSON object.

    Fields with a mismatched type become null. Only records flagged as corrupt are parsed a second time, to distinguish
    type mismatches from syntax errors.
    """
    is_struct = schema.startswith("struct<")
    schema_with_sentinel = (
        schema.replace("<", f"<{_SENTINEL}:string,", 1) if is_struct else schema
    )

    def extract_if_valid(parsed: Column) -> Column:
        value = get(parsed[_SENTINEL], 0)
        sentinel = get(parsed[_SENTINEL], 1)[_SENTINEL]
        well_formed = sentinel.isNotNull() & (
            parsed["flawed"].isNull() | is_json(text, options)
        )
        return when(well_formed, value.dropFields(_SENTINEL) if is_struct else value)

    return bind_once(
        _parse_with_sentinel(
            text, schema_with_sentinel, f'{{"{_SENTINEL}":"end"}}', options
        ),
        extract_if_valid,
    )


def is_json_string(value: Column) -> Column:
    """Check whether a variant holds a JSON string. Null input returns null."""
    return schema_of_variant(value) == "STRING"


def is_json_missing(value: Column) -> Column:
    """Check whether a field parsed as a variant is absent or an explicit JSON null."""
    return value.isNull() | is_variant_null(value)


def decode_relations(text: Column, element_type: str) -> Column:
    """Parse relations from JSON or a Python literal into a struct of ``subjects`` and ``objects`` arrays.

    The first quote character determines the format, and text that mixes the two can't be parsed. An array is null if
    it is missing or has a non-null element that doesn't match ``element_type``. For Python literals, constants are also
    rewritten inside quoted strings, so use the result for types, ids and numbers, not for labels.
    """
    schema = f"struct<subjects:array<{element_type}>,objects:array<{element_type}>>"
    normalized = text
    for python_constant, json_constant in _PYTHON_CONSTANTS.items():
        invalidated = replace(normalized, lit(json_constant), lit(f"{json_constant}_"))
        normalized = replace(invalidated, lit(python_constant), lit(json_constant))
    parsed_literal = parse_json_object(normalized, schema, _PYTHON_LITERAL_OPTIONS)
    return when(text.rlike(r"\A\s*\{\s*'"), parsed_literal).otherwise(
        parse_json_object(text, schema)
    )
