"""Intermediate tables written to the cluster's shared storage so they survive executor loss."""

import uuid

from pyspark.sql import DataFrame

from millrace.session import default_settings
from millrace.workspace import materialize, new_scratch_path

_WRITE_SETTINGS = {
    # Shuffle files are never read again once a table is materialized. Cleaning them up eagerly
    # limits peak disk usage to that of the largest step rather than the sum of all steps.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


def store(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to scratch storage, clean up its shuffle files and read it back."""
    with default_settings(df.sparkSession, _WRITE_SETTINGS):
        return materialize(df, label)


def store_bucketed(df: DataFrame, key: str, label: str) -> DataFrame:
    """Store ``df`` with one bucket per shuffle partition, so joins on ``key`` do not shuffle it."""
    spark = df.sparkSession
    num_buckets = min(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets")),
    )
    table_name = f"millrace_{uuid.uuid4().hex}"
    with default_settings(spark, _WRITE_SETTINGS):
        writer = df.repartition(num_buckets, key).write.bucketBy(num_buckets, key)
        writer.saveAsTable(
            table_name, format="parquet", path=new_scratch_path(spark, label)
        )
    bucketed = spark.table(table_name)
    # The resolved plan retains the file listing and bucket spec, so drop the catalog entry.
    spark.sql(f"DROP TABLE {table_name}")
    return bucketed
