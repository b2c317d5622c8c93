"""Maintain the latest state of each flight from a keyed topic of updates and tombstones."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import StreamingQuery

from millrace.functions.text import strict_utf8_text
from millrace.operators.ranking import latest_per_key
from millrace.plans.airline import with_flight
from millrace.sources.topics import Topic
from millrace.sources.versioned import MergedTable
from millrace.streaming.sinks import write_foreach_batch


def keep_latest_flights(
    spark: SparkSession,
    topic: Topic,
    table_path: str,
    quarantine_path: str,
    progress: str,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert the highest-offset message for each key of a topic into a table.

    A message with a null value is a tombstone that deletes its flight. Tombstones are retained
    so that an older, out-of-order message cannot restore the flight. Messages with a null or
    undecodable key, or a value that is not a JSON object, are quarantined.
    """
    table = _table(spark, table_path)

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        validated = _with_rejection_reason(batch).persist()
        try:
            rejected = validated.filter(col("reason").isNotNull()).drop("flight")
            rejected.write.parquet(
                f"{quarantine_path}/batch_id={batch_id}", mode="overwrite"
            )
            table.merge(
                _get_latest_changes(
                    _extract_changes(validated.filter(col("reason").isNull()))
                )
            )
        finally:
            validated.unpersist()

    return write_foreach_batch(topic.follow(spark), upsert_batch, progress, every)


def read_latest_flights(spark: SparkSession, table_path: str) -> DataFrame:
    """Read the flights as of the latest micro-batch, excluding deleted ones."""
    return (
        _table(spark, table_path).read().filter(~col("is_deletion")).drop("is_deletion")
    )


def _with_rejection_reason(messages: DataFrame) -> DataFrame:
    is_malformed = col("msg_value").isNotNull() & col("flight").isNull()
    reason = when(strict_utf8_text(col("msg_key")).isNull(), "no_key")
    return with_flight(messages).withColumn(
        "reason", reason.when(is_malformed, "malformed_value")
    )


def _extract_changes(messages: DataFrame) -> DataFrame:
    return messages.select(
        col("msg_key").cast("string"),
        col("flight.Year").alias("flight_year"),
        col("flight.Reporting_Airline").alias("carrier"),
        "partition_no",
        "msg_offset",
        col("msg_value").isNull().alias("is_deletion"),
    )


def _get_latest_changes(changes: DataFrame) -> DataFrame:
    return latest_per_key(changes, ["msg_key"], order=["msg_offset", "partition_no"])


def _table(spark: SparkSession, table_path: str) -> MergedTable:
    return MergedTable(spark, table_path, _get_latest_changes)
