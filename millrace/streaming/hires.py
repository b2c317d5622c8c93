"""Streaming detection of departments that hire multiple employees at the same time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from millrace.plans.staff import find_large_teams
from millrace.sources.csv_files import WRITE_OPTIONS, read_typed_csv, stream_csv
from millrace.streaming.sinks import StreamingAggregateTable, write_to_sink
from millrace.streaming.watermarks import (
    SHIFTED_EVENT_TIME,
    restore_event_time,
    with_shifted_watermark,
)

# Schemas of the input hire files and the output files of finalized groups.
HIRE_SCHEMA = (
    "employee_id bigint, department_name string, name string, last_name string, "
    "hire_timestamp timestamp"
)
TEAM_SCHEMA = (
    "department_name string, hire_timestamp timestamp, employee_count bigint, "
    "max_hire_timestamp timestamp"
)
# Allowed lateness for hire events.
WATERMARK_DELAY = "10 minutes"


def keep_large_teams(
    spark: SparkSession,
    input_path: str,
    table_path: str,
    progress: str,
    every: str | None = None,
    files_per_batch: int = 1,
) -> StreamingQuery:
    """Maintain a table of departments with more than one hire at the same timestamp.

    There is no watermark, so late rows are included and file order does not matter.
    """
    teams = _build_large_teams_stream(spark, input_path, files_per_batch)
    return _open_teams_table(spark, table_path).follow(teams, progress, every)


def read_large_teams(spark: SparkSession, table_path: str) -> DataFrame:
    """Read the groups of simultaneous hires as of the latest micro-batch."""
    return _open_teams_table(spark, table_path).read()


def show_large_teams(
    spark: SparkSession,
    input_path: str,
    progress: str,
    every: str | None = None,
    files_per_batch: int = 1,
) -> StreamingQuery:
    """Print all groups of simultaneous hires after each micro-batch. For small streams only."""
    teams = _build_large_teams_stream(spark, input_path, files_per_batch)
    return write_to_sink(
        teams, "console", progress, every, mode="complete", truncate="false"
    )


def append_large_teams(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    progress: str,
    every: str | None = None,
    window: str | None = None,
) -> StreamingQuery:
    """Append each group of simultaneous hires to a CSV sink once the watermark passes it.

    With a ``window`` such as ``"10 minutes"``, hires are grouped by tumbling window and the window
    start is used as the hire timestamp. A group's state is evicted as soon as it is written.
    """
    hires = stream_csv(spark, input_path, HIRE_SCHEMA)
    watermarked = with_shifted_watermark(hires, col("hire_timestamp"), WATERMARK_DELAY)
    teams = find_large_teams(
        watermarked,
        F.window(SHIFTED_EVENT_TIME, window) if window else col(SHIFTED_EVENT_TIME),
    )
    hired_at = restore_event_time(col("window.start" if window else SHIFTED_EVENT_TIME))
    teams = teams.select(
        "department_name",
        hired_at.alias("hire_timestamp"),
        "employee_count",
        "max_hire_timestamp",
    )
    return write_to_sink(
        teams, "csv", progress, every, path=output_path, **WRITE_OPTIONS
    )


def read_appended_teams(spark: SparkSession, output_path: str) -> DataFrame:
    """Read the CSV files written by :func:`append_large_teams`."""
    return read_typed_csv(spark, output_path, TEAM_SCHEMA)


def _build_large_teams_stream(
    spark: SparkSession, input_path: str, files_per_batch: int
) -> DataFrame:
    hires = stream_csv(spark, input_path, HIRE_SCHEMA, files_per_batch)
    return find_large_teams(hires, col("hire_timestamp"))


def _open_teams_table(spark: SparkSession, table_path: str) -> StreamingAggregateTable:
    return StreamingAggregateTable(
        spark, table_path, ["department_name", "hire_timestamp"]
    )
