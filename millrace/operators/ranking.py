"""Deduplication, top-N and row numbering without shuffling an entire group to one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    max_by,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
)

from millrace.workspace import materialize


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row with the greatest values in the ``order`` columns.

    Partial aggregation leaves one row per key and task before the shuffle, even for hot keys.
    """
    value_cols = [name for name in rows.columns if name not in keys]
    latest = rows.groupBy(*keys).agg(
        max_by(struct(*value_cols), struct(*order)).alias("_row")
    )
    return latest.select(*keys, "_row.*").select(*rows.columns)


def top_per_group(
    rows: DataFrame, group_cols: Sequence[str], order: Sequence[Column], limit: int
) -> DataFrame:
    """Return the top ``limit`` rows of each group, with a 1-based rank in ``position``.

    Spark applies the limit within each task before the shuffle, so a hot group shuffles only
    ``limit`` rows per task.
    """
    position = row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    return rows.withColumn("position", position).filter(col("position") <= limit)


def top_rows(rows: DataFrame, order: Sequence[Column], limit: int) -> DataFrame:
    """Return the top ``limit`` rows overall, with a 1-based rank in ``position``."""
    top = rows.orderBy(*order).limit(limit)
    return top.select(row_number().over(Window.orderBy(*order)).alias("position"), "*")


def with_dense_ids(
    rows: DataFrame, id_col: str, order: Sequence[str], first: int = 1
) -> DataFrame:
    """Assign consecutive ids starting at ``first``, sorted by ``order``, which must be a unique key.

    Rows are range-partitioned, sorted in parallel and materialized with their position in the
    partition. Each id is that position offset by the row counts of all preceding partitions.
    Computing the offsets takes only one row per partition.
    """
    indexed = materialize(
        rows.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumns(
            {"_range": spark_partition_id(), "_place": monotonically_increasing_id()}
        ),
        "ranges",
    )
    partition_stats = indexed.groupBy("_range").agg(
        count("*").alias("size"), F.min("_place").alias("first_place")
    )
    preceding_count = F.sum("size").over(Window.orderBy("_range")) - col("size")
    offsets = partition_stats.select(
        "_range", (first + preceding_count - col("first_place")).alias("_shift")
    )
    return indexed.join(broadcast(offsets), "_range").select(
        (col("_place") + col("_shift")).alias(id_col), *rows.columns
    )
