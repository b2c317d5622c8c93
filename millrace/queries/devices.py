"""Device streaming jobs and temperature reports on the ``iot_readings`` table."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from millrace.plans import temperature
from millrace.sources.csv_files import write_csv
from millrace.sources.tables import read_table, stream_table
from millrace.streaming import device_history, devices, late_data
from millrace.streaming.replay import replay_deliveries
from millrace.streaming.sinks import write_to_sink
from millrace.workspace import new_scratch_path

_TABLE = "iot_readings"


def stream_device_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all device files and return the sorted counts per device and window."""
    output_path = new_scratch_path(spark, "counts")
    checkpoint = new_scratch_path(spark, "progress")
    input_path = _write_device_files(spark, data_dir)
    devices.keep_window_counts(
        spark, input_path, output_path, checkpoint
    ).awaitTermination()
    return devices.read_window_counts(spark, output_path)


def stream_device_counts_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts per device and finalized one-second bucket, with the enclosing window."""
    output_path = new_scratch_path(spark, "pieces")
    checkpoint = new_scratch_path(spark, "progress")
    input_path = _write_device_files(spark, data_dir)
    devices.append_count_pieces(
        spark, input_path, output_path, checkpoint
    ).awaitTermination()
    return spark.read.parquet(output_path)


def stream_temperature_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored average temperature per device and finalized window."""
    return _stream_averages_from_csv(spark, data_dir, coarse_pieces=False)


def stream_temperature_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average of rounded temperatures per device and finalized one-second bucket."""
    return _stream_averages_from_csv(spark, data_dir, coarse_pieces=True)


def temperature_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all devices' stored averages sorted by time, with formatted window bounds."""
    return temperature.dashboard(_stream_averages_from_table(spark, data_dir))


def temperature_device_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the temperature time series for ``device_3``."""
    return temperature.device_series(
        _stream_averages_from_table(spark, data_dir), "device_3"
    )


def temperature_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the stored averages of the first four devices to one column per device."""
    device_ids = [f"device_{number}" for number in range(1, 5)]
    return temperature.device_pivot(
        _stream_averages_from_table(spark, data_dir), device_ids
    )


def temperature_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 5th, 50th and 95th temperature percentiles for each building area."""
    return temperature.area_quantiles(read_table(spark, data_dir, _TABLE))


def stream_late_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the job once per delivery and return the finalized windows, excluding late readings."""
    paths = {
        name: new_scratch_path(spark, name)
        for name in ("output_path", "report_path", "progress")
    }
    process_delivery = partial(late_data.take_delivery, **paths)
    replay_deliveries(read_table(spark, data_dir, _TABLE), "delivery", process_delivery)
    return devices.read_window_summaries(spark, paths["output_path"])


def stream_late_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the counts of on-time, late and null-timestamp readings per delivery."""
    report_path = new_scratch_path(spark, "late-data")
    checkpoint = new_scratch_path(spark, "progress")
    stream = stream_table(spark, data_dir, _TABLE)
    late_data.keep_report(stream, report_path, checkpoint).awaitTermination()
    return late_data.read_report(spark, report_path)


def stream_readings_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all deliveries and return the archive of deduplicated readings."""
    scratch_dir = new_scratch_path(spark, "archive")
    archive_path = f"{scratch_dir}/readings"
    quarantine_path = f"{scratch_dir}/quarantine"
    stream = stream_table(spark, data_dir, _TABLE)
    query = device_history.archive_readings(
        stream, archive_path, quarantine_path, f"{scratch_dir}/progress"
    )
    query.awaitTermination()
    return device_history.read_archive(spark, archive_path)


def stream_device_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all readings and return each device's activity sessions."""
    output_path = new_scratch_path(spark, "sessions")
    checkpoint = new_scratch_path(spark, "progress")
    stream = stream_table(spark, data_dir, _TABLE)
    device_history.keep_sessions(stream, output_path, checkpoint).awaitTermination()
    return device_history.read_sessions(spark, output_path)


def _write_device_files(spark: SparkSession, data_dir: str) -> str:
    path = new_scratch_path(spark, "device-files")
    readings = read_table(spark, data_dir, _TABLE).select(
        *device_history.READING_COLUMNS
    )
    write_csv(readings, path)
    return path


def _stream_averages_from_csv(
    spark: SparkSession, data_dir: str, coarse_pieces: bool
) -> DataFrame:
    output_path = new_scratch_path(spark, "averages")
    checkpoint = new_scratch_path(spark, "progress")
    devices.append_temperature_averages(
        spark,
        _write_device_files(spark, data_dir),
        output_path,
        checkpoint,
        coarse_pieces=coarse_pieces,
    ).awaitTermination()
    return temperature.read_averages(spark, output_path)


def _stream_averages_from_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute window averages by streaming directly from the table instead of CSV files."""
    output_path = new_scratch_path(spark, "averages")
    checkpoint = new_scratch_path(spark, "progress")
    averages = devices.compute_temperature_averages(
        stream_table(spark, data_dir, _TABLE)
    )
    write_to_sink(averages, "parquet", checkpoint, path=output_path).awaitTermination()
    return temperature.read_averages(spark, output_path)
