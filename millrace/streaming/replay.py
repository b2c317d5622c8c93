"""Replay historical data through a streaming job in its original arrival order."""

from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from millrace.sources import filesystem
from millrace.sources.folders import write_partitioned
from millrace.sources.tables import create_file_stream_reader
from millrace.workspace import new_scratch_path


def replay_deliveries(
    history: DataFrame,
    delivery_column: str,
    start_job: Callable[[DataFrame], StreamingQuery | DataFrame],
) -> list[int]:
    """Replay one full delivery at a time, in ascending order of the integer ``delivery_column``.

    ``start_job`` either starts a query on the given stream or runs the job to completion. It is
    called once per delivery, so the job resumes from its checkpoint each time. Returns the
    delivery IDs in replay order.
    """
    spark = history.sparkSession
    staging_dir = new_scratch_path(spark, "replay")
    stream = (
        create_file_stream_reader(spark)
        .schema(history.schema)
        .parquet(f"{staging_dir}/inbox/*")
    )
    replayed_ids = []
    for delivery_id in _stage_deliveries(history, delivery_column, staging_dir):
        if isinstance(result := start_job(stream), StreamingQuery):
            result.awaitTermination()
        replayed_ids.append(delivery_id)
    return replayed_ids


def _stage_deliveries(
    history: DataFrame, delivery_column: str, staging_dir: str
) -> Iterator[int]:
    """Partition by delivery in one pass, then move one partition to the inbox per iteration."""
    spark = history.sparkSession
    keyed_history = history.withColumn("due", col(delivery_column))
    write_partitioned(keyed_history, f"{staging_dir}/waiting", ["due"], gather=False)
    filesystem.make_folder(spark, f"{staging_dir}/inbox")
    partition_paths = filesystem.glob_paths(spark, f"{staging_dir}/waiting/due=*")
    for delivery_id, path in sorted(
        (int(path.rpartition("=")[2]), path) for path in partition_paths
    ):
        filesystem.move(spark, path, f"{staging_dir}/inbox/{delivery_id}")
        yield delivery_id
