"""Lossless, type-aware extraction of JSON values.

Spark's parser can read any value as a string, but it normalizes numbers (``1.50`` to ``1.5``) and
loses whether ``7`` or ``[1]`` was quoted. Its variant type depends on session settings and the
system locale. Documents are therefore preprocessed: each number and boolean becomes a string with
a marker prefix, and strings that look like arrays or objects get the same prefix. In this module,
a *value* is the string Spark reads for any node of a marked document. Its prefix gives its type.
"""

import secrets
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import from_json, lit, regexp_replace, substr, when

# The marker is random so that input strings cannot spoof it and be read as numbers.
_MARKER = f"~{secrets.token_hex(4)}~"

_STRING_CONTENT = r'(?:[^"\\]++|\\.)*+'
_BRACKET = r"[\[{]|\\u00[57][bB]"
_SCALAR = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][-+]?[0-9]++)?+|true|false"
_UNMARKED_TOKEN = (
    rf'[^"\-0-9tf]++|"(?!{_BRACKET}){_STRING_CONTENT}"|"{_STRING_CONTENT}"(?=\s*+:)'
)
_NEXT_VALUE_TO_MARK = (
    rf'\G((?:{_UNMARKED_TOKEN})*+)(?:({_SCALAR})|"({_STRING_CONTENT})")(?=\s*+[,\]}}])'
)


def mark_json_values(document: Column) -> Column:
    """Add the type markers this module relies on, without changing whether the JSON is valid."""
    return regexp_replace(document, _NEXT_VALUE_TO_MARK, f'$1"{_MARKER}$2$3"')


def json_type(value: Column) -> Column:
    """Return the value's type name, or null for a null value.

    The name is one of ``struct``, ``array``, ``boolean``, ``bigint``, ``double`` or ``string``.
    """
    return (
        when(value.startswith("{"), "struct")
        .when(value.startswith("["), "array")
        .when(json_boolean(value).isNotNull(), "boolean")
        .when(
            _extract_marked_token(value, r"-?[0-9]+\z").try_cast("bigint").isNotNull(),
            "bigint",
        )
        .when(json_number(value).isNotNull(), "double")
        .when(value.isNotNull(), "string")
    )


def json_text(value: Column) -> Column:
    """Return strings as is and other values as compact JSON, preserving number formatting."""
    unmarked = regexp_replace(value, rf'"{_MARKER}([^"\[{{]++)"|{_MARKER}', "$1")
    return when(value.contains(_MARKER), unmarked).otherwise(value)


def json_string(value: Column) -> Column:
    """Extract a JSON string; null for other types."""
    is_plain = ~(
        value.startswith(_MARKER) | value.startswith("[") | value.startswith("{")
    )
    return when(is_plain, value).otherwise(_extract_marked_token(value, r"[\[{]"))


def json_boolean(value: Column) -> Column:
    """Extract a JSON boolean; null for other types."""
    return _extract_marked_token(value, "[tf]") == "true"


def json_integer(value: Column) -> Column:
    """Extract a 32-bit integer written without a decimal point or exponent; null otherwise."""
    return _extract_marked_token(value, r"-?[0-9]+\z").try_cast("int")


def json_number(value: Column) -> Column:
    """Extract a JSON number as a double; null for other types."""
    return _extract_marked_token(value, "[-0-9]").try_cast("double")


def json_list_text(value: Column) -> Column:
    """Return a JSON array as a compact JSON string; null for other types."""
    return when(value.startswith("["), json_text(value))


def json_elements(value: Column) -> Column:
    """Extract the elements of a JSON array; null for other types."""
    return from_json(when(value.startswith("["), value), "array<string>")


def json_members(value: Column, names: Sequence[str] | None = None) -> Column:
    """Extract the members of a JSON object by key; null for other types.

    If ``names`` is given, return a struct that keeps the last value of each duplicate key.
    Otherwise return a map that retains all entries, including duplicate keys.
    """
    schema = (
        ", ".join(f"{name} string" for name in names)
        if names
        else "map<string, string>"
    )
    return from_json(when(value.startswith("{"), value), schema)


def _extract_marked_token(value: Column, prefix_pattern: str) -> Column:
    """Return the token after the marker if it starts with ``prefix_pattern``; null otherwise."""
    is_match = value.startswith(_MARKER) & value.rlike(rf"\A{_MARKER}{prefix_pattern}")
    return when(is_match, substr(value, lit(len(_MARKER) + 1)))
