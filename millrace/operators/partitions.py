"""Helpers for partitioning, salting and size estimation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, pmod, spark_partition_id, xxhash64


def partition_count(df: DataFrame) -> int:
    """Return the number of partitions in a scan."""
    return df.rdd.getNumPartitions()


def salt(df: DataFrame, num_buckets: Column | int) -> Column:
    """Return a salt in ``[0, num_buckets)`` that distributes a key's rows evenly.

    The salt depends on a row's values and partition id, not its position in the partition, so it
    is stable across task retries. Duplicate rows in different partitions are still spread out.
    """
    return pmod(xxhash64(spark_partition_id(), *df.columns), lit(num_buckets)).cast(
        "int"
    )


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for ``df`` without triggering a Spark job."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether ``df`` is within the session's broadcast join threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimated_bytes(df) <= threshold
