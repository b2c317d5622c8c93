"""Batch reports on device temperatures.

The dashboard queries read the window averages written by :mod:`millrace.streaming.devices`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, percentile_approx

from millrace.functions.dates import utc_text

AVERAGES_SCHEMA = "device_id string, window_start timestamp, window_end timestamp, avg_temperature double"

_QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}


def read_averages(spark: SparkSession, path: str) -> DataFrame:
    """Read the committed window averages. Safe to call while the stream is running."""
    return spark.read.schema(AVERAGES_SCHEMA).parquet(path)


def dashboard(averages: DataFrame) -> DataFrame:
    """Return all devices' window averages sorted by time, with window bounds as UTC strings."""
    end_time = utc_text(col("window_end")).alias("end_time")
    sorted_df = averages.orderBy("window_start", "device_id")
    return sorted_df.select("device_id", _start_time(), end_time, "avg_temperature")


def device_series(averages: DataFrame, device: str) -> DataFrame:
    """Return the average temperature time series for one device."""
    sorted_df = averages.filter(col("device_id") == device).orderBy("window_start")
    return sorted_df.select(_start_time(), "avg_temperature")


def device_pivot(averages: DataFrame, devices: Sequence[str]) -> DataFrame:
    """Pivot averages to one row per window and one column per given device, sorted by time."""
    devices = list(devices)
    return (
        averages.filter(col("device_id").isin(devices))
        .groupBy(_start_time())
        .pivot("device_id", devices)
        .avg("avg_temperature")
        .orderBy("start_time")
    )


def area_quantiles(readings: DataFrame, rank_error: float = 0.0025) -> DataFrame:
    """Estimate the 5th, 50th and 95th temperature percentiles for each building area.

    Unlike the minimum, mean and maximum, these are robust to outliers from faulty sensors.
    Each estimate is an observed reading with a relative rank error of at most ``rank_error``.
    """
    percentiles = percentile_approx(
        "temperature", list(_QUANTILES.values()), round(1 / rank_error)
    )
    return (
        readings.filter(col("temperature").isNotNull())
        .groupBy("building_area_id")
        .agg(
            count("*").alias("reading_count"),
            *(percentiles[index].alias(name) for index, name in enumerate(_QUANTILES)),
        )
    )


def _start_time() -> Column:
    return utc_text(col("window_start")).alias("start_time")
