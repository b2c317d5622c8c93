"""Helpers for adding columns that are expensive to compute."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode


def with_column_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column whose expression is evaluated only once per row.

    The optimizer inlines a regular column's expression into every downstream filter on it, but
    does not push those filters through a generator.
    """
    return df.withColumn(name, explode(array(expr)))
