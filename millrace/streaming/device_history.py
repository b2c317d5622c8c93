"""Full device history: a deduplicated archive of readings, and activity sessions.

Both jobs must accept arbitrarily late readings, so a state store would have to retain the entire
history. They keep that state in their Parquet output instead.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    collect_set,
    count,
    lit,
    unix_micros,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from millrace.functions.dates import floor_time, hour_number
from millrace.operators.intervals import merge_intervals
from millrace.sources import filesystem
from millrace.sources.folders import (
    MAX_DIRECT_WRITE_PARTITIONS,
    read_partitioned,
    write_partitioned,
)
from millrace.sources.versioned import MergedTable
from millrace.streaming.devices import READING_SCHEMA
from millrace.streaming.sinks import write_foreach_batch, merge_into_table

READING_COLUMNS = (
    "device_id",
    "device_model_id",
    "building_area_id",
    "temperature",
    "ts",
)
SESSION_GAP_SECONDS = 60

_ARCHIVE_SCHEMA = f"{READING_SCHEMA}, first_delivery int, hour bigint"
# At eight bytes per hash, this many fit comfortably in each executor's memory.
_MOST_FINGERPRINTS_TO_BROADCAST = 2_000_000


def archive_readings(
    stream: DataFrame,
    archive_path: str,
    quarantine_path: str,
    progress: str,
    every: str | None = None,
) -> StreamingQuery:
    """Deduplicate and archive readings, recording the first ``delivery`` of each.

    Rows without a device ID or timestamp are quarantined. The archive is partitioned by hours
    since the Unix epoch, and each batch is deduplicated only against the partitions it affects.
    Replaying a batch is idempotent because its readings are already archived.
    """

    def archive_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            invalid_df = batch_df.filter(~_has_device_and_timestamp())
            invalid_df.write.parquet(
                f"{quarantine_path}/batch_id={batch_id}", mode="overwrite"
            )
            _append_new_readings(
                batch_df.filter(_has_device_and_timestamp()), archive_path
            )
        finally:
            batch_df.unpersist()

    return write_foreach_batch(stream, archive_batch, progress, every)


def read_archive(spark: SparkSession, archive_path: str) -> DataFrame:
    """Read all archived readings."""
    partition_paths = list(_list_hour_partitions(spark, archive_path).values())
    return read_partitioned(
        spark, archive_path, _ARCHIVE_SCHEMA, only=partition_paths
    ).drop("hour")


def sessions(readings_df: DataFrame) -> DataFrame:
    """Sessionize readings by device; a gap of more than one minute ends a session.

    Readings in the same clock minute always share a session, so they are pre-aggregated. This
    limits skew: even the busiest device sends only one row per minute to the task that sorts it.
    """
    per_minute_df = (
        readings_df.filter(_has_device_and_timestamp())
        .groupBy(
            "device_id", floor_time(col("ts"), SESSION_GAP_SECONDS).alias("minute")
        )
        .agg(
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            count("*").alias("reading_count"),
            F.min("temperature").alias("min_temperature"),
            F.max("temperature").alias("max_temperature"),
        )
    )
    return _merge_sessions(per_minute_df)


def keep_sessions(
    stream: DataFrame, table_path: str, progress: str, every: str | None = None
) -> StreamingQuery:
    """Incrementally update the device sessions table. A late reading may merge two sessions."""
    table = MergedTable(stream.sparkSession, table_path, _merge_sessions)
    readings_df = stream.select("device_id", "ts", "temperature")
    return merge_into_table(
        readings_df, table, lambda batch_df, _: sessions(batch_df), progress, every
    )


def read_sessions(spark: SparkSession, table_path: str) -> DataFrame:
    """Read all device sessions as of the latest batch, including open sessions."""
    return MergedTable(spark, table_path, _merge_sessions).read()


def _has_device_and_timestamp() -> Column:
    return col("device_id").isNotNull() & col("ts").isNotNull()


def _merge_sessions(parts: DataFrame) -> DataFrame:
    aggregations = [
        F.sum("reading_count").alias("reading_count"),
        F.min("min_temperature").alias("min_temperature"),
        F.max("max_temperature").alias("max_temperature"),
    ]
    return merge_intervals(
        parts, "device_id", "first_ts", "last_ts", SESSION_GAP_SECONDS, aggregations
    )


def _list_hour_partitions(spark: SparkSession, archive_path: str) -> dict[int, str]:
    partition_paths = filesystem.glob_paths(spark, f"{archive_path}/hour=*")
    return {int(path.rpartition("=")[2]): path for path in partition_paths}


def _append_new_readings(readings_df: DataFrame, archive_path: str) -> None:
    """Append new readings. One aggregation deduplicates in-batch and against the archive."""
    spark = readings_df.sparkSession
    hour_col = hour_number(col("ts"))
    (batch_hours,) = readings_df.agg(collect_set(hour_col)).first()
    paths_by_hour = _list_hour_partitions(spark, archive_path)
    combined_df = readings_df.select(
        *READING_COLUMNS, "delivery", lit(False).alias("is_archived")
    )
    if affected_paths := [
        paths_by_hour[hour] for hour in batch_hours if hour in paths_by_hour
    ]:
        archived_df = read_partitioned(
            spark, archive_path, _ARCHIVE_SCHEMA, only=affected_paths
        )
        archived_df = _find_duplicate_candidates(archived_df, readings_df)
        combined_df = combined_df.union(
            archived_df.select(*READING_COLUMNS, "first_delivery", lit(True))
        )
    new_df = (
        combined_df.groupBy(*READING_COLUMNS)
        .agg(
            F.min("delivery").alias("first_delivery"),
            bool_or("is_archived").alias("is_old"),
        )
        .filter(~col("is_old"))
        .select(*READING_COLUMNS, "first_delivery", hour_col.alias("hour"))
    )
    write_partitioned(
        new_df,
        archive_path,
        ["hour"],
        mode="append",
        gather=len(batch_hours) > MAX_DIRECT_WRITE_PARTITIONS,
    )


def _find_duplicate_candidates(
    archived_df: DataFrame, readings_df: DataFrame
) -> DataFrame:
    """Filter archived readings to those that may have duplicates in the batch.

    Only late readings can duplicate archived ones. If there are few, a broadcast semi-join filters
    the archive without shuffling it.
    """
    (max_archived_micros,) = archived_df.agg(unix_micros(F.max("ts"))).first()
    fingerprint = xxhash64("device_id", "ts")
    late_df = readings_df.filter(unix_micros("ts") <= max_archived_micros).select(
        fingerprint.alias("late")
    )
    if late_df.count() > _MOST_FINGERPRINTS_TO_BROADCAST:
        return archived_df
    return archived_df.join(broadcast(late_df), fingerprint == col("late"), "left_semi")
