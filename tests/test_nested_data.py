"""Flattening, strict JSON parsing and schema inference."""

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, format_string, struct, to_json

from millrace.functions.json_values import json_string, json_text, json_type
from millrace.operators.flatten import flatten
from millrace.operators.json_objects import with_json_object
from millrace.operators.json_schema import infer_schema, member_types
from tests.odd_tables import INVALID_JSON_OBJECTS
from tests.support import get_physical_plan, collect_rows, collect_values

optional_lists = st.none() | st.lists(st.none() | st.integers(0, 3), max_size=4)


def test_flatten_expands_nested_structs_and_arrays(table):
    schema = "a struct<b: array<array<struct<c: int>>>, `d.e`: string>, m map<string, int>, id int"
    rows = [({"b": [[{"c": 1}, None], [], None], "d.e": "x"}, None, 1), (None, None, 2)]
    flat_df = flatten(table(rows, schema))
    assert flat_df.columns == ["m", "id", "a_d.e", "a_b_c"]
    assert collect_rows(flat_df.drop("m")) == [
        (1, "x", 1),
        *[(1, "x", None)] * 3,
        (2, None, None),
    ]


@given(st.lists(st.tuples(optional_lists, optional_lists), min_size=10))
def test_sibling_arrays_explode_to_cartesian_product_without_dropping_rows(table, rows):
    flat_df = flatten(table(rows, "a array<int>, b array<int>"))
    assert flat_df.count() == sum(len(a or [None]) * len(b or [None]) for a, b in rows)


def test_flatten_explodes_only_selected_arrays(table):
    df = table([([1, 2], {"c": [3, 4]})], "a array<int>, b struct<c: array<int>>")
    assert collect_rows(flatten(df, arrays=["b_c"])) == [([1, 2], 3), ([1, 2], 4)]


def test_flatten_rejects_column_name_collisions(table):
    with pytest.raises(ValueError, match="a_b"):
        flatten(table([], "A_b int, a array<struct<b: int>>"))


def test_parser_accepts_only_single_valid_json_object(table):
    # Synthetic, deliberately malformed JSON.
    malformed = [
        '{"a": 1},',
        '{"a": 1}, {"a": 2}',
        '{"a": NaN}',
        '{"a": 01}',
        '{"a": 1, "b": [}',
    ]
    malformed += [
        '{"a": 1}, null]}',
        '{"a": 1}, null], "more": [1',
        '], "values": [{"a": 1}',
    ]
    malformed += ["{1: 2}", '{"a": 1.}', '{"a": -}', '{"a": truer}', '{"a": 1 2}']
    texts = [' {"a": 1}\n', *INVALID_JSON_OBJECTS, *malformed, None]
    df = table([(text,) for text in texts], "text string")
    parsed = with_json_object(df, "parsed", col("text"), {"a": json_text})
    assert (
        collect_values(parsed.filter("parsed IS NOT NULL").select("text")) == texts[:1]
    )


def test_json_fields_preserve_types_and_number_formatting(table):
    numbers = "[10.50,1e2,-0.0001,1e400,0.12345678901234567890123]"
    expected = {
        numbers: (numbers, "array", None),
        "1.50": ("1.50", "double", None),
        "12345678.0": ("12345678.0", "double", None),
        str(2**63): (str(2**63), "double", None),
        "-7": ("-7", "bigint", None),
        '"-7"': ("-7", "string", "-7"),
        "true": ("true", "boolean", None),
        '"true"': ("true", "string", "true"),
        '"[1.50, \\"2.50\\"]"': ('[1.50, "2.50"]', "string", '[1.50, "2.50"]'),
        '"\\u007b}"': ("{}", "string", "{}"),
        '{"[k]" : "{v}", "a":1.0, "a":false}': (
            '{"[k]":"{v}","a":1.0,"a":false}',
            "struct",
            None,
        ),
        "null": (None, None, None),
    }
    df = table([(value,) for value in expected], "value string")
    document = format_string('{"text": %1$s, "type": %1$s , "string":%1$s}', "value")
    extractors = {"text": json_text, "type": json_type, "string": json_string}
    parsed = with_json_object(df, "parsed", document, extractors).select(
        "value", "parsed.*"
    )
    assert {value: tuple(fields) for value, *fields in collect_rows(parsed)} == expected


def test_filter_does_not_reparse_json(spark):
    df = spark.range(3).select(to_json(struct("id")).alias("text"))
    parsed = with_json_object(df, "parsed", col("text"), {"id": json_text})
    assert (
        get_physical_plan(parsed.filter("parsed.id > '0'").select("parsed.id")).count(
            "from_json"
        )
        == 1
    )


def test_infer_schema_merges_types_regardless_of_row_order(table):
    lines = [
        '{"n": 1, "wide": 1, "mixed": {"x": 1}, "deep": {"er": {"flag": true}}, "nothing": null}',
        '{"n": null, "wide": 1e0, "mixed": 2, "deep": {"list": [{"y": 1}]}, "N": ""}',
        '{"cut": ',
    ]
    expected = {
        "N": "string",
        "deep": "struct",
        "deep.er": "struct",
        "deep.er.flag": "boolean",
        "deep.list": "array",
        "mixed": "string",
        "n": "bigint",
        "nothing": "string",
        "wide": "double",
    }
    for ordered_lines in (lines, lines[::-1]):
        df = table([(line,) for line in ordered_lines], "line string")
        assert member_types(infer_schema(df, "line")) == expected
