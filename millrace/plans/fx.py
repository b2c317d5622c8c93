"""Build a daily exchange rate table from raw API responses in the landing zone.

The API quotes units per USD. The bank's reporting currency is SGD, so every rate is also rebased
to units per SGD. A response is valid only if it is a JSON object whose ``rates`` contain a
positive number for SGD; any other response is a failed fetch.
"""

import datetime
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    map_entries,
    posexplode,
    struct,
    substring,
    transform,
    try_divide,
    try_element_at,
    when,
)

from millrace.functions.dates import utc_text
from millrace.functions.json_values import (
    json_boolean,
    json_integer,
    json_members,
    json_number,
    json_string,
)
from millrace.operators.columns import with_column_once
from millrace.operators.json_objects import with_json_object
from millrace.operators.ranking import latest_per_key
from millrace.reporting import Report, report_metrics
from millrace.sources.folders import (
    create_append_writer,
    read_partitioned,
    overwrite_partitions,
)
from millrace.sources.text_files import read_json_lines
from millrace.workspace import materialize

BASE_CURRENCY = "SGD"

# Schemas for raw snapshots, stored rates, failed fetches and the run log.
SNAPSHOT_SCHEMA = "run_date date, fetched_at timestamp, body string"
RATE_SCHEMA = (
    "run_date string, target_currency string, rates_base_sgd double, rates_base_usd double, "
    "updated_at string, year string, month string"
)
ERROR_SCHEMA = (
    "run_date string, reason string, error boolean, status int, message string, "
    "description string, updated_at string, year string, month string"
)
RUN_LOG_SCHEMA = "run_no int, run_date string, record_count bigint"


def read_snapshots(
    spark: SparkSession, landing: str, dates: Sequence[datetime.date] | None = None
) -> DataFrame:
    """Read raw snapshots (one JSON line per fetch), optionally filtered to the given dates."""
    snapshots = read_json_lines(spark, landing, SNAPSHOT_SCHEMA)
    run_date = col("run_date")
    return snapshots.filter(
        run_date.isNotNull() if dates is None else run_date.isin(list(dates))
    )


def write_snapshots(snapshots: DataFrame, landing: str) -> None:
    """Append snapshots to a landing directory in the format :func:`read_snapshots` expects."""
    create_append_writer(snapshots).json(
        landing, timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX"
    )


def rebase_rates(snapshots: DataFrame) -> DataFrame:
    """Rebase each date's latest valid snapshot to SGD, returning one row per date and currency."""
    valid_df = _with_quotes(snapshots).filter(_is_usable()).drop("body")
    latest_df = latest_per_key(valid_df, keys=["run_date"], order=["fetched_at"])
    exploded_df = latest_df.select("*", posexplode("quotes").alias("place", "member"))
    quotes_df = exploded_df.select(
        "run_date", "fetched_at", "sgd_per_usd", "place", "member.*"
    )
    # A JSON object may contain duplicate keys; keep the last occurrence.
    quotes_df = latest_per_key(
        quotes_df, keys=["run_date", "target_currency"], order=["place"]
    )
    return _select_with_snapshot_metadata(
        quotes_df.filter(col("quote").isNotNull()),
        col("target_currency"),
        try_divide("quote", "sgd_per_usd").alias("rates_base_sgd"),
        col("quote").alias("rates_base_usd"),
    )


def get_latest_failed_fetches(snapshots: DataFrame) -> DataFrame:
    """Return the latest failed fetch for each date, even if another fetch that day succeeded."""
    parsers = {
        "error": json_boolean,
        "status": json_integer,
        "message": json_string,
        "description": json_string,
    }
    response = col("answer")
    reason = (
        when(response.isNull(), "unreadable")
        .when(response["error"], "service_error")
        .otherwise("no_sgd_rate")
    )
    error_cols = {"reason": reason, **{field: response[field] for field in parsers}}
    failed_df = _with_quotes(snapshots).filter(~_is_usable())
    failed_df = with_json_object(failed_df, "answer", col("body"), parsers)
    errors_df = failed_df.withColumns(error_cols).select(
        "run_date", "fetched_at", *error_cols
    )
    latest_df = latest_per_key(errors_df, keys=["run_date"], order=["fetched_at"])
    return _select_with_snapshot_metadata(latest_df, *map(col, error_cols))


def count_fetches(snapshots: DataFrame) -> DataFrame:
    """Count ``usable_fetches`` and ``failed_fetches`` per date."""
    by_date = _with_quotes(snapshots).groupBy("run_date")
    return by_date.agg(
        count_if(_is_usable()).alias("usable_fetches"),
        count_if(~_is_usable()).alias("failed_fetches"),
    )


def store_rates(rates: DataFrame, rates_path: str) -> None:
    """Write rebased rates to Parquet, overwriting only the affected date partitions."""
    overwrite_partitions(rates, rates_path, ["run_date"])


def backfill_rates(
    spark: SparkSession,
    landing: str,
    rates_path: str,
    dates: Sequence[datetime.date] | None = None,
) -> None:
    """Backfill rates for the given dates (default: all) as Parquet partitioned by date.

    Only the affected partitions are overwritten, so an interrupted backfill is safe to rerun.
    """
    store_rates(rebase_rates(read_snapshots(spark, landing, dates)), rates_path)


def log_failed_fetches(snapshots: DataFrame, errors_path: str) -> None:
    """Write each date's latest failed fetch to Parquet, overwriting that date's partition."""
    overwrite_partitions(
        get_latest_failed_fetches(snapshots), errors_path, ["run_date"]
    )


def load_snapshots(
    snapshots: DataFrame, rates_path: str, errors_path: str
) -> DataFrame:
    """Update the stored rates from new snapshots and return the record count per date.

    If all new fetches for a date failed, its existing rates are kept and an error is recorded.
    """
    rates = materialize(rebase_rates(snapshots), "rates")
    store_rates(rates, rates_path)
    log_failed_fetches(snapshots, errors_path)
    return rates.groupBy("run_date").agg(count("*").alias("record_count"))


def load_day(
    spark: SparkSession,
    landing: str,
    rates_path: str,
    errors_path: str,
    run_date: datetime.date | None = None,
) -> Report:
    """Run the daily load, overwriting one date's rates and error record (default: today in UTC)."""
    run_date = run_date or datetime.datetime.now(datetime.UTC).date()
    counts_df = load_snapshots(
        read_snapshots(spark, landing, [run_date]), rates_path, errors_path
    )
    record_count = row.record_count if (row := counts_df.first()) else 0
    return report_metrics(
        "fx.load_day", run_date=str(run_date), record_count=record_count
    )


def log_run(record_counts: DataFrame, run_log_path: str, run_number: int) -> None:
    """Record the dates written by a run. Logging the same run again overwrites its partition."""
    overwrite_partitions(
        record_counts.withColumn("run_no", lit(run_number)), run_log_path, ["run_no"]
    )


def summarize_rate_history(rates: DataFrame, run_log: DataFrame) -> DataFrame:
    """Summarize each date's currency count, SGD rate, and the first and last runs that wrote it."""
    is_base_currency = col("target_currency") == BASE_CURRENCY
    daily_df = rates.groupBy("run_date").agg(
        count("*").alias("currency_count"),
        F.max(when(is_base_currency, col("rates_base_usd"))).alias("sgd_per_usd"),
        F.max("updated_at").alias("updated_at"),
    )
    runs_df = run_log.groupBy("run_date").agg(
        F.min("run_no").alias("first_run"), F.max("run_no").alias("last_run")
    )
    return daily_df.join(runs_df, "run_date", "left")


def read_rates(spark: SparkSession, rates_path: str) -> DataFrame:
    """Read the stored rates for all dates."""
    return read_partitioned(spark, rates_path, RATE_SCHEMA)


def read_errors(spark: SparkSession, errors_path: str) -> DataFrame:
    """Read the stored records of failed fetches."""
    return read_partitioned(spark, errors_path, ERROR_SCHEMA)


def read_run_log(spark: SparkSession, run_log_path: str) -> DataFrame:
    """Read the run log written by :func:`log_run`."""
    return read_partitioned(spark, run_log_path, RUN_LOG_SCHEMA)


def _with_quotes(snapshots: DataFrame) -> DataFrame:
    """Parse each response's rates into a ``quotes`` array and extract ``sgd_per_usd``."""

    def parse_quote(entry: Column) -> Column:
        rate = json_number(entry["value"])
        return struct(entry["key"].alias("target_currency"), rate.alias("quote"))

    parsed_df = with_json_object(
        snapshots, "quotes", col("body"), {"rates": json_members}
    )
    quotes_df = with_column_once(
        parsed_df, "quotes", transform(map_entries("quotes.rates"), parse_quote)
    )
    base_quotes = F.filter(
        "quotes", lambda quote: quote["target_currency"] == BASE_CURRENCY
    )
    return quotes_df.withColumn(
        "sgd_per_usd", try_element_at(base_quotes, lit(-1))["quote"]
    )


def _is_usable() -> Column:
    return coalesce(col("sgd_per_usd") > 0, lit(False))


def _select_with_snapshot_metadata(df: DataFrame, *columns: Column) -> DataFrame:
    """Select ``columns`` plus the snapshot's run date, fetch time, year and month as strings."""
    return df.select(
        col("run_date").cast("string"),
        *columns,
        utc_text(col("fetched_at")).alias("updated_at"),
    ).withColumns(
        {"year": substring("run_date", 1, 4), "month": substring("run_date", 6, 2)}
    )
