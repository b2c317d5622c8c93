"""Late-data report: counts of accepted, late and null-timestamp device readings per delivery.

Deliveries arrive complete and in ascending order. A reading is late if its window was finalized
before its delivery began, matching the summaries in :mod:`millrace.streaming.devices` when they
run once per delivery. Spark's built-in metric counts dropped windows rather than readings.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, when
from pyspark.sql.streaming import StreamingQuery

from millrace.functions.dates import floor_time
from millrace.sources.tables import as_table
from millrace.sources.versioned import MergedTable
from millrace.streaming.devices import (
    WATERMARK_DELAY,
    WINDOW_SECONDS,
    append_window_summaries,
)
from millrace.streaming.sinks import merge_into_table

_COUNT_COLUMNS = ("rows_read", "rows_without_time", "rows_late")
_STORED_SCHEMA = "delivery int, rows_read bigint, rows_without_time bigint, rows_late bigint, newest timestamp"


def keep_report(
    stream: DataFrame, report_path: str, progress: str, every: str | None = None
) -> StreamingQuery:
    """Maintain a table of accepted, late and null-timestamp reading counts per ``delivery``."""
    table = MergedTable(stream.sparkSession, report_path, _aggregate_by_delivery)

    def compute_counts(batch: DataFrame, _batch_id: int) -> DataFrame:
        return _count_batch(batch, _read_stored_counts(batch.sparkSession, report_path))

    return merge_into_table(
        stream.select("delivery", "ts"), table, compute_counts, progress, every
    )


def read_report(spark: SparkSession, report_path: str) -> DataFrame:
    """Read the counts for all deliveries processed so far."""
    accepted_count = col("rows_read") - col("rows_without_time") - col("rows_late")
    counts = _read_stored_counts(spark, report_path).select(
        "delivery", *_COUNT_COLUMNS, accepted_count.alias("rows_kept")
    )
    return counts.orderBy("delivery")


def take_delivery(
    stream: DataFrame, output_path: str, report_path: str, progress: str
) -> DataFrame:
    """Append the windows finalized by a new delivery and return the updated late-data report."""
    queries = [
        append_window_summaries(stream, output_path, f"{progress}/summaries"),
        keep_report(stream, report_path, f"{progress}/report"),
    ]
    for query in queries:
        query.awaitTermination()
    return read_report(stream.sparkSession, report_path)


def _read_stored_counts(spark: SparkSession, report_path: str) -> DataFrame:
    table = MergedTable(spark, report_path, _aggregate_by_delivery)
    return table.read() if table.exists() else as_table(spark, [], _STORED_SCHEMA)


def _count_batch(readings: DataFrame, stored_counts: DataFrame) -> DataFrame:
    """Compute the counts for a micro-batch, which may contain several deliveries or part of one.

    Readings are pre-aggregated per window, so the global sort handles only a few rows per second
    of event time.
    """
    per_window = readings.groupBy(
        "delivery", floor_time(col("ts"), WINDOW_SECONDS).alias("start")
    )
    per_window = per_window.agg(
        count("*").alias("rows_read"), F.max("ts").alias("newest")
    )
    combined = per_window.unionByName(
        stored_counts.select("delivery", "newest"), allowMissingColumns=True
    )
    by_delivery = Window.orderBy(col("delivery").cast("bigint"))
    prior_max_event_time = F.max("newest").over(
        by_delivery.rangeBetween(Window.unboundedPreceding, -1)
    )
    finalized_at = expr(
        f"start + INTERVAL {WINDOW_SECONDS} seconds + INTERVAL {WATERMARK_DELAY}"
    )
    conditions = {
        "rows_without_time": col("start").isNull(),
        "rows_late": finalized_at <= prior_max_event_time,
    }
    classified = combined.withColumns(
        {
            name: when(condition, col("rows_read")).otherwise(0)
            for name, condition in conditions.items()
        }
    )
    return _aggregate_by_delivery(classified.filter(col("rows_read").isNotNull()))


def _aggregate_by_delivery(parts: DataFrame) -> DataFrame:
    return parts.groupBy("delivery").agg(
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS),
        F.max("newest").alias("newest"),
    )
