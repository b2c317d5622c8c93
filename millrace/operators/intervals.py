"""Merging of overlapping or nearby time intervals."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, unix_micros

from millrace.functions.dates import MICROS_PER_SECOND


def merge_intervals(
    intervals: DataFrame,
    key_col: str,
    start_col: str,
    end_col: str,
    max_gap_seconds: int,
    aggregates: Sequence[Column],
) -> DataFrame:
    """Merge each key's intervals that overlap or are at most ``max_gap_seconds`` apart.

    A key's intervals are sorted in a single task. Pass pre-aggregated intervals, such as one per
    time bucket, so that their number scales with the time span rather than the event count.
    """
    window = Window.partitionBy(key_col).orderBy(start_col, end_col)
    prev_max_end = F.max(end_col).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap_micros = unix_micros(start_col) - unix_micros(prev_max_end)
    return (
        intervals.withColumn(
            "_after_gap", gap_micros > max_gap_seconds * MICROS_PER_SECOND
        )
        .withColumn("_gaps_before", count_if("_after_gap").over(window))
        .groupBy(key_col, "_gaps_before")
        .agg(
            F.min(start_col).alias(start_col),
            F.max(end_col).alias(end_col),
            *aggregates
        )
        .drop("_gaps_before")
    )
