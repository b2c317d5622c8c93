"""Strict parsing of JSON objects stored in a column."""

import secrets
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, from_json, get, lit, struct, when

from millrace.functions.json_values import mark_json_values
from millrace.functions.text import strict_utf8_text
from millrace.operators.columns import with_column_once

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}

# Use an unguessable field name so that input text cannot close or reopen the wrapper object.
_MARKER = f"_{secrets.token_hex(4)}"
_WRAPPER_PREFIX = f'{{"{_MARKER}":['
_WRAPPER_SUFFIX = f',{{"{_MARKER}":1}}]}}'


def with_json_object(
    df: DataFrame,
    output_col: str,
    source: Column,
    parsers: Mapping[str, Callable[[Column], Column]],
) -> DataFrame:
    """Add a struct column ``output_col`` with selected fields of the JSON object in ``source``.

    ``source`` is a string or UTF-8 bytes. The struct is null unless ``source`` contains exactly one
    valid object. ``parsers`` maps each field to a function from
    :mod:`millrace.functions.json_values`. Field names are matched exactly, and the last value is
    used for duplicate keys.
    """
    fields_ddl = ", ".join(f"{field} string" for field in [*parsers, _MARKER])
    parsed, json_object, is_valid = _parse_json_object(
        df, output_col, source, f"struct<{fields_ddl}>"
    )
    fields = struct(
        *(parse(json_object[field]).alias(field) for field, parse in parsers.items())
    )
    return parsed.withColumn(output_col, when(is_valid, fields))


def with_json_members(df: DataFrame, output_col: str, source: Column) -> DataFrame:
    """Like :func:`with_json_object`, but add all fields as a map of unparsed values."""
    parsed, json_object, is_valid = _parse_json_object(
        df, output_col, source, "map<string, string>"
    )
    return parsed.withColumn(output_col, when(is_valid, json_object))


def _parse_json_object(
    df: DataFrame, output_col: str, source: Column, object_type: str
) -> tuple[DataFrame, Column, Column]:
    # Spark's parser stops after the first value. Wrapping the input in an array that ends with a
    # sentinel forces it to keep reading, so trailing garbage is also an error.
    wrapped = concat(
        lit(_WRAPPER_PREFIX),
        mark_json_values(strict_utf8_text(source)),
        lit(_WRAPPER_SUFFIX),
    )
    schema = f"{_MARKER} array<{object_type}>, corrupt string"
    parsed = with_column_once(
        df, output_col, from_json(wrapped, schema, _STRICT_JSON_OPTIONS)
    )
    json_object = get(col(output_col)[_MARKER], 0)
    sentinel = get(col(output_col)[_MARKER], 1)
    is_valid = (
        col(output_col)["corrupt"].isNull()
        & json_object.isNotNull()
        & sentinel[_MARKER].isNotNull()
    )
    return parsed, json_object, is_valid
