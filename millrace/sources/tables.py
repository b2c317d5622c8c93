"""Read ``<name>.parquet`` tables from a data directory, or build DataFrames from literal rows."""

from collections.abc import Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from millrace.sources import filesystem

Rows = Sequence[Sequence[Any]]


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table's Parquet file or directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from a data directory."""
    return read_parquet(spark, table_path(data_dir, name))


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read Parquet files."""
    return spark.read.parquet(path)


def create_file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Create a file stream reader that processes every file regardless of age.

    By default Spark skips files a week older than the newest it has seen, which can drop moved or
    backfilled files. The trade-off is that the stream has to track every file name.
    """
    return spark.readStream.option("maxFileAge", "36500d")


def stream_parquet(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read a Parquet file, or a directory that receives new files, as a stream."""
    schema = spark.read.parquet(path).schema if schema is None else schema
    if filesystem.is_file(spark, path):
        # The file source rejects a single file path, but accepts a glob matching only that file.
        parent, separator, file_name = path.rpartition("/")
        path = f"{parent}{separator}{{{file_name}}}"
    return create_file_stream_reader(spark).schema(schema).parquet(path)


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from a data directory as a stream."""
    return stream_parquet(spark, table_path(data_dir, name))


def as_table(spark: SparkSession, rows: DataFrame | Rows, schema: str) -> DataFrame:
    """Return a DataFrame unchanged, or build one from literal rows in DDL schema column order."""
    if isinstance(rows, DataFrame):
        return rows
    struct_type = StructType.fromDDL(schema)
    # Arrow passes the rows directly to the JVM as a relation of known size.
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
