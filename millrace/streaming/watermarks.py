"""Watermarks that support event times at or before the Unix epoch.

Spark initializes every watermark to the epoch, so it drops old hire dates or readings from a
device with a reset clock as late, even in the first batch. To avoid this, the watermark is set on
a copy of the event time shifted forward by a fixed offset. Progress reports show the shifted time.
"""

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import timestamp_micros, unix_micros

SHIFTED_EVENT_TIME = "event_clock"

# Exactly 2,000 Gregorian years, a whole number of weeks, so window boundaries stay aligned.
_SHIFT_MICROS = datetime.timedelta(days=730_485) // datetime.timedelta(microseconds=1)


def with_shifted_watermark(df: DataFrame, event_time: Column, delay: str) -> DataFrame:
    """Drop rows with a null event time and add the watermarked ``SHIFTED_EVENT_TIME`` column."""
    shifted_time = timestamp_micros(unix_micros(event_time) + _SHIFT_MICROS)
    shifted_df = df.filter(event_time.isNotNull()).withColumn(
        SHIFTED_EVENT_TIME, shifted_time
    )
    return shifted_df.withWatermark(SHIFTED_EVENT_TIME, delay)


def restore_event_time(shifted_time: Column) -> Column:
    """Convert a shifted timestamp or window boundary back to the original event time."""
    return timestamp_micros(unix_micros(shifted_time) - _SHIFT_MICROS)
