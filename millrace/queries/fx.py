"""Exchange-rate jobs on the ``fx_snapshots`` table."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from millrace.plans import fx
from millrace.sources.tables import read_table
from millrace.workspace import new_scratch_path

# Inclusive lower bounds on fetched_at for the second and third replayed runs.
_RUN_STARTS = (
    datetime.datetime(2016, 1, 1, tzinfo=datetime.UTC),
    datetime.datetime(2016, 10, 1, tzinfo=datetime.UTC),
)


def fx_rates_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill and return all daily rates, rebased from USD to SGD."""
    landing_path = new_scratch_path(spark, "fx-landing")
    rates_path = new_scratch_path(spark, "fx-rates")
    fx.write_snapshots(read_table(spark, data_dir, "fx_snapshots"), landing_path)
    fx.backfill_rates(spark, landing_path, rates_path)
    return fx.read_rates(spark, rates_path)


def fx_daily_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the snapshots in three runs, split by fetch time, and summarize each stored date."""
    base_path = new_scratch_path(spark, "fx")
    rates_path = f"{base_path}/rates"
    errors_path = f"{base_path}/errors"
    run_log_path = f"{base_path}/runs"
    snapshots_df = read_table(spark, data_dir, "fx_snapshots")
    run_no_col = 1 + sum(
        (col("fetched_at") >= start).cast("int") for start in _RUN_STARTS
    )
    for run_no in range(1, len(_RUN_STARTS) + 2):
        record_counts = fx.load_snapshots(
            snapshots_df.filter(run_no_col == run_no), rates_path, errors_path
        )
        fx.log_run(record_counts, run_log_path, run_no)
    return fx.summarize_rate_history(
        fx.read_rates(spark, rates_path), fx.read_run_log(spark, run_log_path)
    )


def fx_error_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the error log, which holds the latest failed fetch for each day."""
    errors_path = new_scratch_path(spark, "fx-errors")
    fx.log_failed_fetches(read_table(spark, data_dir, "fx_snapshots"), errors_path)
    return fx.read_errors(spark, errors_path)
