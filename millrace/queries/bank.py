"""Bank jobs on the ``bank_txns`` and ``fx_snapshots`` tables."""

from pyspark.sql import DataFrame, SparkSession

from millrace.plans import bank, fx
from millrace.sources.csv_files import build_string_schema, write_csv
from millrace.sources.tables import read_table, stream_table, table_path
from millrace.streaming.ledger import keep_daily_totals, read_daily_totals
from millrace.workspace import materialize, new_scratch_path


def bank_statement_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the bank statement from CSV into Parquet and return the result."""
    scratch_dir = new_scratch_path(spark, "statement")
    write_csv(_read_bank_statement(spark, data_dir), f"{scratch_dir}/csv")
    bank.ingest_statement(spark, f"{scratch_dir}/csv", f"{scratch_dir}/parquet")
    return spark.read.parquet(f"{scratch_dir}/parquet")


def bank_ledger_sgd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the ledger of transactions with daily SGD-based rates and amounts."""
    rates_path = new_scratch_path(spark, "fx-rates")
    output_path = new_scratch_path(spark, "ledger")
    fx.store_rates(_read_rebased_rates(spark, data_dir), rates_path)
    bank.build_ledger(spark, table_path(data_dir, "bank_txns"), rates_path, output_path)
    return spark.read.parquet(output_path)


def bank_currency_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each transaction by whether it has a withdrawal currency."""
    return bank.with_currency_side(_read_bank_statement(spark, data_dir))


def bank_statement_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarantined transactions with their validation failure reasons."""
    output_path = new_scratch_path(spark, "validation")
    statement = _read_bank_statement(spark, data_dir)
    bank.validate_statement(
        statement, _read_rebased_rates(spark, data_dir), output_path
    )
    schema = build_string_schema(["reason", *statement.columns])
    return spark.read.schema(schema).parquet(f"{output_path}/{bank.QUARANTINE_FOLDER}")


def fx_backfill_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the statement dates for which no usable FX rates have been ingested."""
    snapshots = read_table(spark, data_dir, "fx_snapshots")
    return bank.dates_to_backfill(_read_bank_statement(spark, data_dir), snapshots)


def bank_monthly_sgd_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly withdrawal and deposit totals per account, converted to SGD."""
    return bank.monthly_totals(
        _read_bank_statement(spark, data_dir), _read_rebased_rates(spark, data_dir)
    )


def bank_account_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily running balance per account and currency."""
    return bank.account_balances(_read_bank_statement(spark, data_dir))


def bank_last_known_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last known FX rate for each date and currency in the statement."""
    return bank.last_known_rates(
        _read_bank_statement(spark, data_dir), _read_rebased_rates(spark, data_dir)
    )


def stream_ledger_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the full statement and return the daily totals per currency."""
    scratch_dir = new_scratch_path(spark, "ledger-totals")
    rates = materialize(_read_rebased_rates(spark, data_dir), "rates")
    stream = stream_table(spark, data_dir, "bank_txns")
    keep_daily_totals(
        stream, rates, f"{scratch_dir}/totals", f"{scratch_dir}/progress"
    ).awaitTermination()
    return read_daily_totals(spark, f"{scratch_dir}/totals")


def _read_bank_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "bank_txns")


def _read_rebased_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return fx.rebase_rates(read_table(spark, data_dir, "fx_snapshots"))
