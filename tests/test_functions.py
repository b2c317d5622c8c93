"""Tests that column expressions return null instead of raising on unparseable values."""

import re
from datetime import date, datetime
from decimal import Decimal

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from millrace.functions import dates, numbers, text
from tests.support import settings, utc, collect_values


@pytest.fixture(scope="module")
def apply(table):
    def evaluate(column_fn, values, data_type="string"):
        df = table([(value,) for value in values], f"value {data_type}")
        return collect_values(df.select(column_fn(F.col("value"))))

    return evaluate


@pytest.fixture(scope="module")
def check(apply):
    def assert_cases(column_fn, cases, data_type="string"):
        assert dict(zip(cases, apply(column_fn, cases, data_type))) == cases

    return assert_cases


def test_parses_statement_dates(check):
    valid_cases = {
        "5-Jan-15": date(2015, 1, 5),
        " 05-JAN-15 ": date(2015, 1, 5),
        "29-feb-16": date(2016, 2, 29),
        "31-Dec-99": date(2099, 12, 31),
    }
    invalid_inputs = [
        "29-Feb-15",
        "005-Jan-15",
        "5-January-15",
        "5-Jan-2015",
        "\t5-Jan-15",
        "",
        None,
    ]
    check(dates.statement_date, valid_cases | dict.fromkeys(invalid_inputs))


def test_parses_date_prefixes(check):
    valid_cases = {
        "2021-01-03 10:00:00": date(2021, 1, 3),
        "2020-02-29junk": date(2020, 2, 29),
    }
    invalid_inputs = [
        "2019-02-29",
        "2019-1-1",
        " 2019-01-01",
        "2019",
        "+2019-01-01",
        None,
    ]
    check(dates.leading_date, valid_cases | dict.fromkeys(invalid_inputs))


def test_order_times_truncate_to_microseconds_regardless_of_time_zone(spark, check):
    cases = {
        "04-FEB-2018 13.20.22.999999999": datetime(2018, 2, 4, 13, 20, 22, 999999),
        "10-mar-2024 02.30.00": datetime(2024, 3, 10, 2, 30),
        "04-XXX-2018 13.20.22.1": None,
        "04-FEB-2018 25.00.00": None,
    }
    with settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        check(dates.order_time, cases)


def test_pre_epoch_timestamps_are_floored(check):
    timestamp = utc("1969-12-31T23:59:58.5")
    floor_cases = {timestamp: datetime(1969, 12, 31, 23, 59, 55)}
    check(lambda col: dates.floor_time(col, 5), floor_cases, "timestamp")
    check(dates.hour_number, {timestamp: -1}, "timestamp")
    check(dates.utc_text, {timestamp: "1969-12-31 23:59:58"}, "timestamp")


def test_parses_money_amounts(check):
    valid_cases = {
        " -1,000.5 ": Decimal("-1000.50"),
        "9" * 15 + ".99": Decimal("9" * 15 + ".99"),
    }
    invalid_inputs = [
        "1.234",
        "1.",
        ".5",
        "+1",
        "1e3",
        "NaN",
        "1 000",
        "9" * 16,
        "\u0663",
        "",
        None,
    ]
    check(numbers.money_amount, valid_cases | dict.fromkeys(invalid_inputs))


def test_parses_unsigned_integers(check):
    invalid_inputs = ["-1", "1.0", "20l5", "7\n", "9" * 19, "", None]
    check(
        numbers.whole_number,
        {" 007 ": 7, "9" * 18: 10**18 - 1} | dict.fromkeys(invalid_inputs),
    )


def test_converts_decimals_to_shortest_string_and_integer_part(check):
    string_cases = {
        "100.0": "100",
        "100.5": "100.5",
        "0.5": ".5",
        "-0.5": "-.5",
        "0.0": "0",
    }
    integer_cases = {"12.9": 12, "-12.9": -12, "0.5": None, "-0.5": None, "0.0": 0}
    for column_fn, cases in (
        (numbers.shortest_text, string_cases),
        (numbers.whole_part, integer_cases),
    ):
        check(
            column_fn,
            {Decimal(key): value for key, value in cases.items()},
            "decimal(14,1)",
        )


def test_splits_text_on_first_separator_only(apply):
    names = ["Ana de Sousa", "Cher", " Lead", "Trail ", "", None]
    first_names = apply(lambda name: text.before_first(name, " "), names)
    last_names = apply(lambda name: text.after_first(name, " "), names)
    assert first_names == ["Ana", None, None, "Trail", None, None]
    assert last_names == ["de Sousa", "Cher", "Lead", None, None, None]


def test_only_empty_and_all_space_strings_are_blank(check):
    check(
        text.blank_to_null,
        {"  ": None, "": None, " a ": " a ", "\t": "\t", "\u00a0": "\u00a0"},
    )


@given(st.lists(st.text(" \r\n\tab\u00a0"), min_size=30))
def test_splits_words_on_spaces_and_line_breaks(apply, texts):
    assert apply(text.split_words, texts) == [
        re.split(r"\r\n|[ \r\n]", value) for value in texts
    ]


@given(st.lists(st.binary(max_size=12), min_size=30))
def test_utf8_decoding_matches_python(apply, values):
    expected = [value.decode(errors="replace") for value in values]
    assert apply(text.utf8_text, values, "binary") == expected
