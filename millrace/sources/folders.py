"""Tables with Hive-style ``column=value`` partition directories."""

import secrets
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from millrace.session import default_settings
from millrace.sources import filesystem

# A task can keep writers open for this many partitions, which avoids sorting its rows.
MAX_DIRECT_WRITE_PARTITIONS = 32
_DIRECT_WRITE_SETTINGS = {
    "spark.sql.maxConcurrentOutputFileWriters": str(MAX_DIRECT_WRITE_PARTITIONS + 1)
}

# With many partitions, opening files dominates the cost, so even small data should use every core.
_SHUFFLED_WRITE_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1b"
}

_LISTING_PARALLELISM_SETTING = (
    "spark.sql.sources.parallelPartitionDiscovery.parallelism"
)
_PARTITION_TYPE_INFERENCE_SETTING = (
    "spark.sql.sources.partitionColumnTypeInference.enabled"
)


def create_append_writer(df: DataFrame) -> DataFrameWriter:
    """Create an append-mode writer that commits only its own files.

    By default, jobs share one staging directory, so an append would also commit files left by
    the completed tasks of a killed job. A random attempt ID isolates its staging directory.
    """
    attempt_id = 1 + secrets.randbelow(2**31 - 1)
    return df.write.mode("append").option(
        "mapreduce.job.application.attempt.id", attempt_id
    )


def write_partitioned(
    df: DataFrame,
    path: str,
    partition_columns: Sequence[str],
    file_format: str = "parquet",
    mode: str = "overwrite",
    gather: bool = True,
    **options: str | int,
) -> None:
    """Write data partitioned by ``partition_columns``. Null and empty values share a partition.

    With ``gather``, rows are rebalanced on the partition columns: a small partition gets one file,
    and a large one is split across tasks as needed. Without it, there is no shuffle and every task
    writes its own file to each partition, which is cheaper when there are few partitions.
    """
    output_df = df.hint("rebalance", *partition_columns) if gather else df
    writer = create_append_writer(output_df) if mode == "append" else output_df.write
    options = {"partitionOverwriteMode": "static", **options}
    with default_settings(
        df.sparkSession, _SHUFFLED_WRITE_SETTINGS if gather else _DIRECT_WRITE_SETTINGS
    ):
        writer.save(path, file_format, mode, list(partition_columns), **options)


def overwrite_partitions(
    df: DataFrame, path: str, partition_columns: Sequence[str]
) -> None:
    """Overwrite only the Parquet partitions present in the DataFrame. This is idempotent."""
    write_partitioned(df, path, partition_columns, partitionOverwriteMode="dynamic")


def read_partitioned(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None,
    file_format: str = "parquet",
    only: Sequence[str] | None = None,
    **options: str | bool,
) -> DataFrame:
    """Read a partitioned table using ``schema``, which includes the partition columns.

    Without a schema, data columns come first, followed by partition columns as strings.
    Filtering on partition columns prunes the files Spark opens. ``only`` takes directories or
    globs under ``path`` and also avoids listing the other partitions.
    """
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    if only:
        options["basePath"] = path
    # By default each directory is listed in its own task, whose overhead exceeds the listing cost.
    parallelism = str(spark.sparkContext.defaultParallelism)
    with default_settings(
        spark,
        {
            _LISTING_PARALLELISM_SETTING: parallelism,
            _PARTITION_TYPE_INFERENCE_SETTING: "false",
        },
    ):
        df = spark.read.load(
            path if only is None else list(only), file_format, schema, **options
        )
    if schema is None:
        return df
    return df.select(*("`" + name.replace("`", "``") + "`" for name in schema.names))


def list_partition_paths(
    spark: SparkSession, path: str, column: str, value: str
) -> list[str]:
    """List the top-level partition path, if any, where ``column`` exactly equals ``value``."""
    partition_dirs = filesystem.glob_paths(spark, f"{path}/{column}=*")
    return [
        directory
        for directory in partition_dirs
        if unquote(directory.rpartition("=")[2]) == value
    ]
