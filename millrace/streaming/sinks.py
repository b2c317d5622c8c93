"""Sinks, triggers and checkpointing for streaming queries."""

import json
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from millrace.operators.ranking import latest_per_key
from millrace.session import default_settings, is_single_machine, local_shuffle_settings
from millrace.sources import filesystem
from millrace.sources.versioned import MergedTable

# RocksDB keeps state on executor disks instead of the heap, and each batch checkpoints only its
# changelog. Row count tracking is disabled because it costs a lookup on every write.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# On a local disk, the default checkpoint file manager spawns several processes per rename.
_LOCAL_DISK_DEFAULTS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing."
        "FileSystemBasedCheckpointFileManager"
    ),
}


def write_to_sink(
    rows: DataFrame,
    sink_format: str,
    progress: str,
    every: str | None = None,
    mode: str = "append",
    **options: str,
) -> StreamingQuery:
    """Write a stream to a built-in Spark sink, such as ``parquet``, ``csv`` or ``console``.

    ``progress`` is the checkpoint location and ``every`` is the trigger interval. File sinks
    take a ``path`` option and guarantee exactly-once output across restarts.
    """
    writer = rows.writeStream.format(sink_format).options(**options)
    return _start(rows.sparkSession, writer.outputMode(mode), progress, every)


def write_foreach_batch(
    rows: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    progress: str,
    every: str | None = None,
    mode: str = "append",
) -> StreamingQuery:
    """Call ``process_batch`` with each micro-batch and its ID.

    If the function fails, the query stops and replays the same batch on restart, so the
    function must be idempotent.
    """
    writer = rows.writeStream.foreachBatch(process_batch)
    return _start(rows.sparkSession, writer.outputMode(mode), progress, every)


def merge_into_table(
    rows: DataFrame,
    table: MergedTable,
    compute_changes: Callable[[DataFrame, int], DataFrame],
    progress: str,
    every: str | None = None,
    mode: str = "append",
) -> StreamingQuery:
    """Merge the output of ``compute_changes`` for each micro-batch into a table, exactly once.

    The table is bound to one checkpoint: a query that uses any other checkpoint fails.
    """

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        metadata = filesystem.read_small_file(rows.sparkSession, f"{progress}/metadata")
        table.claim(json.loads(metadata)["id"])
        if not table.merge(compute_changes(batch, batch_id), batch_id):
            # A replayed batch must still be evaluated for the state store to advance.
            batch.write.save(format="noop", mode="append")

    return write_foreach_batch(rows, merge_batch, progress, every, mode)


class StreamingAggregateTable:
    """A table that materializes the full current result of a streaming aggregation.

    Complete mode would rewrite every group after each micro-batch. This uses update mode
    instead and upserts only the groups that changed.
    """

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str]) -> None:
        self._table = MergedTable(
            spark, path, partial(latest_per_key, keys=keys, order=["_batch"])
        )

    def follow(
        self, aggregated: DataFrame, progress: str, every: str | None
    ) -> StreamingQuery:
        """Start a streaming query that upserts changed groups into the table."""

        def with_batch_id(updates: DataFrame, batch_id: int) -> DataFrame:
            return updates.withColumn("_batch", lit(batch_id).cast("bigint"))

        return merge_into_table(
            aggregated, self._table, with_batch_id, progress, every, mode="update"
        )

    def read(self) -> DataFrame:
        """Read the result as of the latest completed micro-batch."""
        return self._table.read().drop("_batch")


def _start(
    spark: SparkSession, writer: DataStreamWriter, progress: str, every: str | None
) -> StreamingQuery:
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    defaults = _STATE_STORE_DEFAULTS | local_shuffle_settings(spark)
    if is_single_machine(spark) and filesystem.is_local(spark, progress):
        defaults |= _LOCAL_DISK_DEFAULTS
    # The query copies the session configuration when it starts.
    with default_settings(spark, defaults):
        return writer.option("checkpointLocation", progress).start()
