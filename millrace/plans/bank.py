"""Bank statement processing and currency conversion using rates from :mod:`millrace.plans.fx`.

All statement columns are strings. Each transaction has a ``value_date`` and two sides, withdrawal
and deposit, each with a currency and an amount. Currencies are trimmed and matched
case-sensitively.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    date_format,
    datediff,
    explode,
    inline,
    last,
    lit,
    struct,
    trunc,
    try_divide,
    when,
)

from millrace.functions.dates import statement_date
from millrace.functions.numbers import money_amount
from millrace.functions.text import blank_to_null, trimmed_or_null
from millrace.operators.columns import with_column_once
from millrace.operators.joins import balanced_join
from millrace.plans import fx
from millrace.reporting import Report, Tally, report_metrics
from millrace.sources import filesystem
from millrace.sources.csv_files import read_csv
from millrace.sources.folders import write_partitioned
from millrace.workspace import materialize, short_lived_folders

SIDES = ("withdrawal", "deposit")
PASSED_FOLDER = "outcome=passed"
QUARANTINE_FOLDER = "outcome=quarantined"

_MONEY_TOTAL_TYPE = "decimal(28,2)"


def ingest_statement(
    spark: SparkSession, input_path: str, output_path: str, single_line: bool = False
) -> None:
    """Convert statement CSV files to Parquet, preserving raw values. Fails if the output exists.

    ``single_line`` splits large files across tasks, but fails if a value contains a line break.
    """
    read_csv(spark, input_path, single_line).write.parquet(
        output_path, mode="errorifexists"
    )


def with_currency_side(statement: DataFrame) -> DataFrame:
    """Null out blank withdrawal currencies and add ``side``, indicating whether one is present."""
    side = when(col("withdrawal_currency").isNull(), "without_currency")
    return _clean_withdrawal_currency(statement).select(
        side.otherwise("with_currency").alias("side"), "*"
    )


def split_by_currency(statement: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the transactions with a withdrawal currency, and those without one."""
    cleaned = _clean_withdrawal_currency(statement)
    currency = col("withdrawal_currency")
    return cleaned.filter(currency.isNotNull()), cleaned.filter(currency.isNull())


def store_currency_sides(statement: DataFrame, output_path: str) -> None:
    """Write transactions in one pass, partitioned by whether they have a withdrawal currency.

    The partitions are ``side=with_currency`` and ``side=without_currency``. Fails if the output
    exists.
    """
    labelled = with_currency_side(statement)
    write_partitioned(
        labelled, output_path, ["side"], mode="errorifexists", gather=False
    )


def ledger(
    statement: DataFrame, rates: DataFrame, single_precision: bool = False
) -> DataFrame:
    """Normalize dates to ISO format and add each side's daily rate and rate times amount.

    Rates are quoted in currency units per SGD, so the ``*_sgd_amt`` columns are not SGD values.
    Converting to SGD requires dividing the amount by the rate, as in :func:`monthly_totals`.
    ``single_precision`` multiplies in 32-bit floats, to reconcile with ledgers computed that way.
    """
    numeric_type = "float" if single_precision else "double"
    enriched = _with_rates(_with_day(_clean_withdrawal_currency(statement)), rates)
    return enriched.withColumn("value_date", col("day").cast("string")).select(
        *statement.columns,
        *(_rate(side) for side in SIDES),
        *(
            (_rate(side).cast(numeric_type) * _amount(side).cast(numeric_type)).alias(
                f"{side}_sgd_amt"
            )
            for side in reversed(SIDES)
        ),
    )


def build_ledger(
    spark: SparkSession,
    statement_path: str,
    rates_path: str,
    output_path: str,
    single_precision: bool = False,
) -> None:
    """Write the ledger of a stored statement as Parquet. Fails if the output exists."""
    statement = spark.read.parquet(statement_path)
    rates = fx.read_rates(spark, rates_path)
    with short_lived_folders(spark):
        ledger(statement, rates, single_precision).write.parquet(
            output_path, mode="errorifexists"
        )


def with_rejection_reason(statement: DataFrame, rates: DataFrame) -> DataFrame:
    """Add ``reason``: the first validation rule a transaction fails, or null if it is valid."""
    reason = coalesce(
        *(when(condition, name) for name, condition in _rejection_rules().items())
    )
    enriched = _with_rates(_with_day(statement), _filter_positive_rates(rates))
    return enriched.select(reason.alias("reason"), *statement.columns)


def validate_statement(
    statement: DataFrame, rates: DataFrame, output_path: str
) -> Report:
    """Quarantine transactions that cannot be converted to SGD and report counts per reason.

    Valid and rejected rows are written in one pass to ``PASSED_FOLDER`` and ``QUARANTINE_FOLDER``
    under ``output_path``. Fails if the output exists.
    """
    reason, counter = col("reason"), Tally()
    observed = counter.watch(
        with_rejection_reason(statement, rates),
        "rows_read",
        **{name: reason == name for name in _rejection_rules()},
    )
    outcome = when(reason.isNull(), "passed").otherwise("quarantined")
    labelled = observed.withColumn("outcome", outcome)
    write_partitioned(
        labelled, output_path, ["outcome"], mode="errorifexists", gather=False
    )
    for folder in (PASSED_FOLDER, QUARANTINE_FOLDER):
        filesystem.make_folder(statement.sparkSession, f"{output_path}/{folder}")
    return report_metrics("bank.validate_statement", **counter.counts())


def monthly_totals(statement: DataFrame, rates: DataFrame) -> DataFrame:
    """Sum withdrawals and deposits per account and month, converted to SGD.

    Amounts without a rate are counted in ``unconverted_count``. Rows without a valid date are
    dropped.
    """
    sgd_amounts = {side: try_divide(col(side), _rate(side)) for side in SIDES}
    unconverted_counts = [
        count_if(_rate(side).isNull() & col(side).isNotNull()) for side in SIDES
    ]
    return (
        _with_rates(_filter_valid_dates(statement), _filter_positive_rates(rates))
        .withColumns({side: _amount(side).cast("double") for side in SIDES})
        .groupBy("account_no", trunc("day", "month").alias("month"))
        .agg(
            count("*").alias("txn_count"),
            *(
                coalesce(F.sum(sgd_amounts[side]), lit(0.0)).alias(f"{side}s_sgd")
                for side in SIDES
            ),
            sum(unconverted_counts).alias("unconverted_count"),
        )
        .withColumn("month", date_format("month", "yyyy-MM"))
    )


def dates_to_backfill(statement: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Return the statement dates that have no usable snapshot, with their failed fetch counts."""
    return (
        _filter_valid_dates(statement)
        .groupBy(col("day").alias("run_date"))
        .agg(count("*").alias("txn_count"))
        .join(fx.count_fetches(snapshots), "run_date", "left")
        .fillna(0, ["usable_fetches", "failed_fetches"])
        .filter(col("usable_fetches") == 0)
        .select("run_date", "txn_count", "failed_fetches")
    )


def last_known_rates(statement: DataFrame, rates: DataFrame) -> DataFrame:
    """Return the latest rate as of each date and currency used in the statement.

    This as-of join unions usage with rates and forward-fills the rate per currency. Usage is
    aggregated per day first, so a window partition has at most two rows per calendar day.
    """
    currencies = explode(array(*map(_currency, SIDES))).alias("currency")
    daily_usage = (
        _filter_valid_dates(statement)
        .select("day", currencies)
        .filter(col("currency").isNotNull())
        .groupBy("day", "currency")
        .agg(count("*").alias("use_count"))
    )
    daily_rates = _prepare_rates_for_join(_filter_positive_rates(rates)).withColumn(
        "rate_date", col("day")
    )
    as_of_window = Window.partitionBy("currency").orderBy("day")
    forward_filled_cols = {
        name: last(name, ignorenulls=True).over(as_of_window)
        for name in ("rate_date", "rates_base_sgd")
    }
    return (
        daily_usage.unionByName(daily_rates, allowMissingColumns=True)
        .withColumns(forward_filled_cols)
        .filter(col("use_count").isNotNull())
        .select(
            col("day").alias("value_date"),
            "currency",
            "use_count",
            *forward_filled_cols,
            datediff("day", "rate_date").alias("rate_age_days"),
        )
    )


def daily_net_amounts(statement: DataFrame) -> DataFrame:
    """Compute exact deposits minus withdrawals per date and currency. Also supports streaming."""
    grouped = _explode_entries(statement).groupBy("day", "currency")
    return grouped.agg(count("*").alias("entry_count"), _sum_net_amount())


def account_balances(statement: DataFrame) -> DataFrame:
    """Compute each account's exact net amount and running balance per currency and date.

    Entries are aggregated per day first, so even the busiest account has only one row per day in
    each window partition. There is no opening balance.
    """
    account_keys = ["account_no", "currency"]
    grouped = _explode_entries(statement, "account_no").groupBy(
        *account_keys, col("day").alias("value_date")
    )
    balance = F.sum("net_amount").over(
        Window.partitionBy(*account_keys).orderBy("value_date")
    )
    return grouped.agg(_sum_net_amount()).withColumn(
        "balance", balance.cast(_MONEY_TOTAL_TYPE)
    )


def with_net_value_sgd(net_amounts: DataFrame, rates: DataFrame) -> DataFrame:
    """Add the SGD value to the output of :func:`daily_net_amounts`; null without a positive rate."""
    return net_amounts.join(
        _prepare_rates_for_join(_filter_positive_rates(rates)),
        ["day", "currency"],
        "left",
    ).select(
        col("day").alias("value_date"),
        "currency",
        "entry_count",
        "net_amount",
        try_divide(col("net_amount").cast("double"), "rates_base_sgd").alias("net_sgd"),
    )


def _explode_entries(statement: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return one row per side that has a ``day``, ``currency`` and amount (signed, in ``net``)."""
    signed_amounts = {
        "withdrawal": -_amount("withdrawal"),
        "deposit": _amount("deposit"),
    }
    side_structs = (
        struct(_currency(side).alias("currency"), signed_amounts[side].alias("net"))
        for side in SIDES
    )
    entries = _filter_valid_dates(statement).select(
        *passthrough_cols, "day", inline(array(*side_structs))
    )
    return entries.dropna(subset=["currency", "net"])


def _sum_net_amount() -> Column:
    return F.sum("net").cast(_MONEY_TOTAL_TYPE).alias("net_amount")


def _rejection_rules() -> dict[str, Column]:
    """Map each rejection reason to its failure condition, in evaluation order."""
    has_amount = {side: blank_to_null(col(f"{side}_amt")).isNotNull() for side in SIDES}

    def is_missing(get_column) -> Column:
        withdrawal, deposit = (
            has_amount[side] & get_column(side).isNull() for side in SIDES
        )
        return withdrawal | deposit

    return {
        "bad_date": col("day").isNull(),
        "no_amount": ~has_amount["withdrawal"] & ~has_amount["deposit"],
        "bad_amount": is_missing(_amount),
        "no_currency": is_missing(_currency),
        "no_rate": is_missing(_rate),
    }


def _with_rates(transactions: DataFrame, rates: DataFrame) -> DataFrame:
    """Add the exchange rate for each side of a transaction, joining on ``day`` and currency."""
    enriched = transactions
    rates = materialize(_prepare_rates_for_join(rates), "rates")
    for side in SIDES:
        enriched = balanced_join(
            enriched.withColumn("currency", _currency(side)),
            rates.withColumnRenamed("rates_base_sgd", f"{side}_sgd"),
            keys=["day", "currency"],
            how="left",
            key_source=transactions.withColumn("currency", _currency(side)),
        ).drop("currency")
    return enriched


def _prepare_rates_for_join(rates: DataFrame) -> DataFrame:
    return rates.select(
        col("run_date").try_cast("date").alias("day"),
        col("target_currency").alias("currency"),
        "rates_base_sgd",
    )


def _filter_positive_rates(rates: DataFrame) -> DataFrame:
    return rates.filter(col("rates_base_sgd") > 0)


def _clean_withdrawal_currency(statement: DataFrame) -> DataFrame:
    return statement.withColumn(
        "withdrawal_currency", blank_to_null(col("withdrawal_currency"))
    )


def _with_day(statement: DataFrame) -> DataFrame:
    return with_column_once(statement, "day", statement_date(col("value_date")))


def _filter_valid_dates(statement: DataFrame) -> DataFrame:
    return _with_day(statement).filter(col("day").isNotNull())


def _currency(side: str) -> Column:
    return trimmed_or_null(col(f"{side}_currency"))


def _amount(side: str) -> Column:
    return money_amount(col(f"{side}_amt"))


def _rate(side: str) -> Column:
    return col(f"{side}_sgd")
