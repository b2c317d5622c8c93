"""Tests for the file-based exchange-rate and bank jobs. All transactions are synthetic."""

import datetime
import json
from datetime import date
from decimal import Decimal

import pytest
from pyspark.errors import AnalysisException

from millrace.plans import bank, fx
from millrace.sources.tables import stream_parquet
from millrace.streaming.ledger import keep_daily_totals, read_daily_totals
from tests.support import (
    list_data_files,
    remove_last_commit,
    write_text_file,
    collect_rows,
    collect_values,
)

STATEMENT_SCHEMA = (
    "value_date string, withdrawal_currency string, withdrawal_amt string, "
    "deposit_currency string, deposit_amt string"
)


def make_snapshot_json(run_date: str, hour: int, **rates) -> str:
    body = {"rates": rates} if rates else {"error": True, "status": 400 + hour}
    fetched_at = f"{run_date}T{hour:02}:00:00Z"
    return json.dumps(
        {"run_date": run_date, "fetched_at": fetched_at, "body": json.dumps(body)}
    )


def read_stored_rates(spark, path) -> list[tuple]:
    rates_df = fx.read_rates(spark, path)
    return collect_rows(
        rates_df.select("run_date", "target_currency", "rates_base_sgd")
    )


@pytest.fixture
def rates(spark, at):
    write_text_file(
        at("landing/1.json"), make_snapshot_json("2015-01-05", 1, SGD=2, USD=1, NIL=0)
    )
    fx.backfill_rates(spark, at("landing"), at("rates"))
    return fx.read_rates(spark, at("rates"))


def test_backfill_overwrites_only_requested_dates(spark, at):
    run_dates = ["2015-01-01", "2015-01-02"]
    write_text_file(
        at("landing/1.json"),
        *(make_snapshot_json(day, 1, SGD=2, USD=1) for day in run_dates),
        "no JSON",
    )
    fx.backfill_rates(spark, at("landing"), at("rates"))
    write_text_file(
        at("landing/2.json"),
        *(make_snapshot_json(day, 2, SGD=4, EUR=1) for day in run_dates),
    )
    for _ in range(2):
        fx.backfill_rates(spark, at("landing"), at("rates"), [date(2015, 1, 2)])
    assert read_stored_rates(spark, at("rates")) == [
        ("2015-01-01", "SGD", 1.0),
        ("2015-01-01", "USD", 0.5),
        ("2015-01-02", "EUR", 0.25),
        ("2015-01-02", "SGD", 1.0),
    ]
    assert [path.parent.name for path in list_data_files(at("rates"))] == [
        f"run_date={day}" for day in run_dates
    ]


def test_daily_load_defaults_to_today_and_keeps_rates_after_failed_fetch(spark, at):
    today = datetime.datetime.now(datetime.UTC).date()
    run_dates = [str(today), str(today + datetime.timedelta(1))]
    write_text_file(
        at("first/1.json"),
        *(make_snapshot_json(day, 1, SGD=2, USD=1) for day in run_dates),
    )
    initial_report = fx.load_day(spark, at("first"), at("rates"), at("errors"))
    run_date = initial_report["run_date"]
    assert initial_report["record_count"] == 2

    for hour in (2, 3):
        write_text_file(at(f"later/{hour}.json"), make_snapshot_json(run_date, hour))
        rerun_report = fx.load_day(
            spark, at("later"), at("rates"), at("errors"), date.fromisoformat(run_date)
        )
        assert rerun_report["record_count"] == 0
    assert read_stored_rates(spark, at("rates")) == [
        (run_date, "SGD", 1.0),
        (run_date, "USD", 0.5),
    ]
    errors_df = fx.read_errors(spark, at("errors")).select(
        "run_date", "reason", "status"
    )
    assert collect_rows(errors_df) == [(run_date, "service_error", 403)]


def test_statement_and_ledger_never_overwrite_their_output(spark, rates, at):
    header = (
        "value_date,withdrawal_currency,withdrawal_amt,deposit_currency,deposit_amt"
    )
    write_text_file(
        at("csv/1.csv"), header, '5-JAN-15, USD ,"1,000.50",SGD,007', ",,,,"
    )
    jobs = {
        "statement": lambda: bank.ingest_statement(spark, at("csv"), at("statement")),
        "ledger": lambda: bank.build_ledger(
            spark, at("statement"), at("rates"), at("ledger")
        ),
    }
    for output_dir, job in jobs.items():
        job()
        original_files = list_data_files(at(output_dir))
        with pytest.raises(AnalysisException, match="already exists"):
            job()
        assert list_data_files(at(output_dir)) == original_files
    assert collect_rows(spark.read.parquet(at("ledger"))) == [
        ("2015-01-05", " USD ", "1,000.50", "SGD", "007", 0.5, 1.0, 7.0, 500.25),
        (None,) * 9,
    ]


def test_ledger_can_multiply_in_single_precision(table, rates):
    statement_df = table(
        [("5-Jan-15", "SGD", "16777217", None, None)], STATEMENT_SCHEMA
    )
    double_df, float_df = (
        bank.ledger(statement_df, rates, single_precision)
        for single_precision in (False, True)
    )
    assert collect_values(double_df.select("withdrawal_sgd_amt")) == [16_777_217]
    assert collect_values(float_df.select("withdrawal_sgd_amt")) == [16_777_216]


def test_splits_rows_with_and_without_currency(table):
    rows = [(None, currency, None, None, None) for currency in (" usd", "  ", "", None)]
    split_dfs = bank.split_by_currency(table(rows, STATEMENT_SCHEMA))
    currencies = [collect_values(df.select("withdrawal_currency")) for df in split_dfs]
    assert currencies == [[" usd"], [None] * 3]


def test_validation_quarantines_invalid_rows_and_counts_by_reason(
    spark, table, rates, at
):
    valid_row = ("5-Jan-15", "USD", "1", "XXX", " ")
    invalid_rows_by_reason = {
        "bad_date": ("32-Jan-15", None, None, None, None),
        "no_amount": ("5-Jan-15", "USD", " ", None, None),
        "bad_amount": ("5-Jan-15", None, "1", "USD", "n/a"),
        "no_currency": ("5-Jan-15", " ", "1", "XXX", "1"),
        "no_rate": ("5-Jan-15", "USD", "1", "NIL", "1"),
    }
    statement_df = table(
        [valid_row, valid_row, *invalid_rows_by_reason.values()], STATEMENT_SCHEMA
    )
    counts = bank.validate_statement(statement_df, rates, at("out"))
    assert counts == {"rows_read": 7, **dict.fromkeys(invalid_rows_by_reason, 1)}
    valid_df = spark.read.parquet(at(f"out/{bank.PASSED_FOLDER}"))
    quarantined_df = spark.read.parquet(at(f"out/{bank.QUARANTINE_FOLDER}"))
    assert collect_rows(valid_df.drop("reason")) == [valid_row, valid_row]
    assert {
        reason: tuple(row) for reason, *row in collect_rows(quarantined_df)
    } == invalid_rows_by_reason


def test_running_totals_resume_without_double_counting(spark, table, rates, at):
    def append_rows(*rows):
        table(rows, STATEMENT_SCHEMA).write.parquet(at("statement"), mode="append")

    def run_stream():
        stream_df = stream_parquet(spark, at("statement"))
        keep_daily_totals(
            stream_df, rates, at("totals"), at("progress")
        ).awaitTermination()
        return collect_rows(read_daily_totals(spark, at("totals")))

    append_rows(
        ("5-Jan-15", "USD", "1.10", "USD", "5"), ("9-Jan-15", None, None, "USD", "1")
    )
    missing_rate_row = (date(2015, 1, 9), "USD", 1, Decimal("1.00"), None)
    assert run_stream() == [
        (date(2015, 1, 5), "USD", 2, Decimal("3.90"), 7.8),
        missing_rate_row,
    ]
    remove_last_commit(at("progress"))
    append_rows(("05-JAN-15", "USD", "0.90", None, None))
    assert run_stream() == [
        (date(2015, 1, 5), "USD", 3, Decimal("3.00"), 6.0),
        missing_rate_row,
    ]
