"""Approximate frequent values (heavy hitters) of a high-cardinality column."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    inline,
    lit,
    spark_partition_id,
)

# A frequent-items sketch with m slots has a count error of at most 3.5 / m of the total count.
_SLOTS_PER_ERROR = 3.5
_MERGE_GROUPS = 512


def find_frequent_values(df: DataFrame, column: str, min_support: float) -> DataFrame:
    """Return every value whose relative frequency among non-nulls is at least ``min_support``.

    Each row has the value, its ``estimated_count`` and the exact non-null ``total``. The count
    error is at most ``min_support / 2`` of the total, and no value rarer than that is returned.

    Only fixed-size sketches are shuffled. They are merged in two stages so that no single task
    receives a sketch from every input split.
    """
    max_results = math.ceil(2 / min_support)
    num_slots = lit(math.ceil(_SLOTS_PER_ERROR * max_results))
    sketches = (
        df.filter(col(column).isNotNull())
        .select(column, (spark_partition_id() % _MERGE_GROUPS).alias("_group"))
        .groupBy("_group")
        .agg(
            call_function("approx_top_k_accumulate", col(column), num_slots).alias(
                "sketch"
            ),
            count("*").alias("total"),
        )
    )
    # Group by a constant so empty input yields no row; a global aggregate would emit a null sketch.
    merged = sketches.groupBy(lit(True)).agg(
        call_function("approx_top_k_combine", col("sketch"), num_slots).alias("sketch"),
        F.sum("total").alias("total"),
    )
    top_k = call_function("approx_top_k_estimate", col("sketch"), lit(max_results))
    # The sketch never underestimates a count, so this filter cannot drop a frequent value.
    return merged.select(
        inline(top_k).alias(column, "estimated_count"), "total"
    ).filter(col("estimated_count") / col("total") >= min_support)
