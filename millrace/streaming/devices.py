"""Reading counts and average temperatures per device over five-second tumbling windows.

Windows are aligned to the Unix epoch and are end-exclusive. Readings with a null timestamp
are excluded. The transforms also work on batch DataFrames.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    timestamp_seconds,
    try_divide,
    unix_seconds,
    window,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from millrace.functions.dates import floor_time
from millrace.sources import filesystem
from millrace.sources.csv_files import stream_csv
from millrace.streaming.sinks import StreamingAggregateTable, write_to_sink
from millrace.streaming.watermarks import (
    SHIFTED_EVENT_TIME,
    restore_event_time,
    with_shifted_watermark,
)

# Schema of the device CSV files.
READING_SCHEMA = (
    "device_id string, device_model_id string, building_area_id string, "
    "temperature decimal(10,2), ts timestamp"
)
# Window duration, and how long after a window ends late readings are still accepted.
WINDOW_SECONDS = 5
WATERMARK_DELAY = "5 seconds"

_WINDOW_DURATION = f"{WINDOW_SECONDS} seconds"
_SUMMARY_SCHEMA = (
    "device_id string, window_start timestamp, window_end timestamp, reading_count bigint, "
    "avg_temperature double"
)


def stream_readings(
    spark: SparkSession, input_path: str, has_temperature: bool = True
) -> DataFrame:
    """Stream device CSV files from a directory, with or without a temperature column."""
    schema = StructType.fromDDL(READING_SCHEMA)
    fields = [
        field for field in schema if has_temperature or field.name != "temperature"
    ]
    return stream_csv(spark, input_path, StructType(fields))


def count_by_window(readings: DataFrame) -> DataFrame:
    """Count readings per device and window. There is no watermark, so late rows are included."""
    counts = readings.groupBy("device_id", window("ts", _WINDOW_DURATION)).agg(
        _reading_count()
    )
    return _with_window_bounds(counts, col("window.start"))


def aggregate_windows_with_watermark(
    readings: DataFrame, *aggregates: Column
) -> DataFrame:
    """Aggregate per device and window, finalizing each window ``WATERMARK_DELAY`` after its end."""
    watermarked = with_shifted_watermark(readings, col("ts"), WATERMARK_DELAY)
    per_window = watermarked.groupBy(
        "device_id", window(SHIFTED_EVENT_TIME, _WINDOW_DURATION)
    ).agg(*aggregates)
    return _with_window_bounds(per_window, restore_event_time(col("window.start")))


def aggregate_seconds_with_watermark(
    readings: DataFrame, *aggregates: Column
) -> DataFrame:
    """Aggregate per device and second, labelling each row with its enclosing window.

    A window yields up to five partial aggregates. Each is emitted once event time is
    ``WATERMARK_DELAY`` past the start of its second.
    """
    watermarked = with_shifted_watermark(
        readings, floor_time(col("ts"), 1), WATERMARK_DELAY
    )
    per_second = watermarked.groupBy("device_id", SHIFTED_EVENT_TIME).agg(*aggregates)
    return _with_window_bounds(
        per_second,
        floor_time(restore_event_time(col(SHIFTED_EVENT_TIME)), WINDOW_SECONDS),
    )


def compute_partial_counts(readings: DataFrame) -> DataFrame:
    """Count readings per device and window, emitting one finalized partial count per second."""
    return aggregate_seconds_with_watermark(readings, _reading_count())


def compute_temperature_averages(
    readings: DataFrame, coarse_pieces: bool = False
) -> DataFrame:
    """Average the temperature per device and window.

    With ``coarse_pieces``, round readings to whole degrees and emit one row per second.
    """
    if coarse_pieces:
        rounded = readings.withColumn("temperature", F.round("temperature"))
        return aggregate_seconds_with_watermark(rounded, _mean_temperature())
    return aggregate_windows_with_watermark(readings, _mean_temperature())


def summarize_windows(readings: DataFrame) -> DataFrame:
    """Compute the reading count and average temperature per device and window."""
    return aggregate_windows_with_watermark(
        readings, _reading_count(), _mean_temperature()
    )


def keep_window_counts(
    spark: SparkSession,
    input_path: str,
    table_path: str,
    progress: str,
    every: str | None = None,
    has_temperature: bool = True,
) -> StreamingQuery:
    """Upsert running counts of readings per device and window into a table."""
    counts = count_by_window(stream_readings(spark, input_path, has_temperature))
    return _open_counts_table(spark, table_path).follow(counts, progress, every)


def read_window_counts(spark: SparkSession, table_path: str) -> DataFrame:
    """Read the running counts as of the latest micro-batch, sorted by window and device."""
    return _sort_by_window_and_device(_open_counts_table(spark, table_path).read())


def show_window_counts(
    spark: SparkSession,
    input_path: str,
    progress: str,
    every: str | None = None,
    has_temperature: bool = True,
) -> StreamingQuery:
    """Print sorted counts per device and window after each micro-batch. For small streams only."""
    counts = _sort_by_window_and_device(
        count_by_window(stream_readings(spark, input_path, has_temperature))
    )
    return write_to_sink(
        counts, "console", progress, every, mode="complete", truncate="false"
    )


def append_count_pieces(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    progress: str,
    every: str | None = None,
    has_temperature: bool = True,
) -> StreamingQuery:
    """Append finalized counts per device and second to a Parquet sink, exactly once."""
    partial_counts = compute_partial_counts(
        stream_readings(spark, input_path, has_temperature)
    )
    return write_to_sink(partial_counts, "parquet", progress, every, path=output_path)


def show_count_pieces(
    spark: SparkSession,
    input_path: str,
    progress: str,
    every: str | None = None,
    has_temperature: bool = True,
) -> StreamingQuery:
    """Print finalized counts per device and second. For small streams only."""
    partial_counts = compute_partial_counts(
        stream_readings(spark, input_path, has_temperature)
    )
    return write_to_sink(partial_counts, "console", progress, every, truncate="false")


def append_temperature_averages(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    progress: str,
    every: str | None = None,
    coarse_pieces: bool = False,
) -> StreamingQuery:
    """Append each device's average temperature to a Parquet sink as windows are finalized."""
    averages = compute_temperature_averages(
        stream_readings(spark, input_path), coarse_pieces
    )
    return write_to_sink(averages, "parquet", progress, every, path=output_path)


def append_window_summaries(
    stream: DataFrame, output_path: str, progress: str, every: str | None = None
) -> StreamingQuery:
    """Append each finalized window's count and average to a Parquet sink, exactly once.

    Run after each delivery. Open windows are checkpointed until the next run. Late readings for
    finalized windows are dropped; :mod:`millrace.streaming.late_data` counts them.
    """
    return write_to_sink(
        summarize_windows(stream), "parquet", progress, every, path=output_path
    )


def read_window_summaries(spark: SparkSession, output_path: str) -> DataFrame:
    """Read the finalized windows written by :func:`append_window_summaries`."""
    return spark.read.schema(_SUMMARY_SCHEMA).parquet(
        *filesystem.glob_paths(spark, output_path)
    )


def _reading_count() -> Column:
    return count("*").alias("reading_count")


def _mean_temperature() -> Column:
    # avg() on this decimal column would keep only six decimal places; the decimal sum is exact.
    mean = try_divide(F.sum("temperature").cast("double"), count("temperature"))
    return mean.alias("avg_temperature")


def _with_window_bounds(aggregated: DataFrame, start: Column) -> DataFrame:
    """Replace the time grouping key, which must be the second column, with the window bounds."""
    _, _, *aggregate_columns = aggregated.columns
    end = timestamp_seconds(unix_seconds(start) + WINDOW_SECONDS)
    return aggregated.select(
        "device_id",
        start.alias("window_start"),
        end.alias("window_end"),
        *aggregate_columns,
    )


def _sort_by_window_and_device(counts: DataFrame) -> DataFrame:
    return counts.orderBy("window_start", "device_id")


def _open_counts_table(spark: SparkSession, table_path: str) -> StreamingAggregateTable:
    return StreamingAggregateTable(spark, table_path, ["device_id", "window_start"])
