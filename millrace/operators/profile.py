"""Column profiling for tables of string data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, get, lit, posexplode, when

from millrace.functions.text import empty_to_null


def column_profile(records: DataFrame) -> DataFrame:
    """Compute each column's row count, missing count, distinct count and top value frequency.

    Nulls and empty strings count as missing. All metrics are exact and computed in a single scan.
    Values are pre-aggregated within each task, so frequent values do not inflate the shuffle.
    """
    column_names = lit(records.columns)
    values = array(
        *(empty_to_null(records[name].cast("string")) for name in records.columns)
    )
    grouped = records.select(posexplode(values).alias("place", "value")).groupBy(
        "place", "value"
    )
    # Add a zero-count group per column so that an empty table still gets a profile.
    zero_counts = records.sparkSession.range(
        len(records.columns), numPartitions=1
    ).select(col("id").cast("int"), lit(None), lit(0))
    is_missing = col("value").isNull()
    frequency = col("count")
    return (
        grouped.count()
        .union(zero_counts)
        .groupBy(
            get(column_names, col("place")).alias("column_name"),
            (col("place") + 1).alias("position"),
        )
        .agg(
            F.sum(frequency).alias("row_count"),
            F.sum(when(is_missing, frequency).otherwise(0)).alias("missing_count"),
            count("value").alias("distinct_count"),
            F.max(when(is_missing, 0).otherwise(frequency)).alias("largest_group"),
        )
    )
