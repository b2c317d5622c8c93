"""Readers and writers for plain text and JSON files.

JSON values that do not match their column's type become null. Malformed JSON produces no row: it
is appended to ``quarantine_path`` if one is given, and otherwise fails the job.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_agg,
    array_join,
    assert_true,
    col,
    concat,
    expr,
    json_array_length,
    json_object_keys,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import StructType

from millrace.reporting import Tally
from millrace.sources.folders import create_append_writer

_log = logging.getLogger("millrace")

_CORRUPT_RECORD_COLUMN = "_broken_json"
_BYTE_ORDER_MARK = "\ufeff"

# monotonically_increasing_id() stores the row number within a partition in its lower 33 bits.
_ROWS_PER_PARTITION = 1 << 33


def read_lines(spark: SparkSession, path: str, name: str = "value") -> DataFrame:
    """Read text files as one row per line, in the column ``name``."""
    return spark.read.text(path).withColumnRenamed("value", name)


def write_lines(df: DataFrame, column: str, path: str) -> None:
    """Write a column's non-null strings so their lines round-trip through :func:`read_lines`."""
    text = col(column)
    # Readers strip one byte order mark from the start of a file.
    is_first_row = monotonically_increasing_id() % _ROWS_PER_PARTITION == 0
    escaped_text = when(
        is_first_row & text.startswith(_BYTE_ORDER_MARK),
        concat(lit(_BYTE_ORDER_MARK), text),
    ).otherwise(text)
    # A bare LF separator would combine with a value's trailing CR into a single line break.
    df.filter(text.isNotNull()).select(escaped_text).write.text(path, lineSep="\r\n")


def write_json_texts(df: DataFrame, column: str, path: str) -> None:
    """Write raw JSON strings as JSON Lines files, one string per line.

    Line breaks are replaced with tabs, which are valid in exactly the same positions in JSON.
    """
    single_line_json = regexp_replace(column, r"[\r\n]", "\t").alias(column)
    write_lines(df.select(single_line_json), column, path)


def read_json_lines(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    quarantine_path: str | None = None,
) -> DataFrame:
    """Read JSON Lines files. Without a schema, one is inferred in an extra pass over all files."""
    return _read_json(spark, path, schema, quarantine_path, multi_line=False)


def read_json_arrays(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    quarantine_path: str | None = None,
) -> DataFrame:
    """Read JSON files that each contain one array of objects, which may span multiple lines."""
    return _read_json(spark, path, schema, quarantine_path, multi_line=True)


def write_json_arrays(df: DataFrame, path: str, rows_per_file: int = 10_000) -> None:
    """Write JSON files that each contain one array of at most ``rows_per_file`` objects.

    Each file must be parsed as a whole, so the limit also bounds reader memory usage.
    The input must have a deterministic row order, as a file scan does.
    """
    objects_df = df.select(
        expr(f"monotonically_increasing_id() div {int(rows_per_file)}").alias(
            "file_no"
        ),
        to_json(struct("*")).alias("object"),
    )
    files_df = objects_df.groupBy("file_no").agg(
        array_join(array_agg("object"), ",\n").alias("body")
    )
    arrays_df = files_df.select(concat(lit("[\n"), "body", lit("\n]")))
    arrays_df.write.option("maxRecordsPerFile", 1).text(path)


def _read_json(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None,
    quarantine_path: str | None,
    multi_line: bool,
) -> DataFrame:
    reader = spark.read.options(
        multiLine=multi_line, columnNameOfCorruptRecord=_CORRUPT_RECORD_COLUMN
    )
    if schema is None:
        schema = reader.json(path).drop(_CORRUPT_RECORD_COLUMN).schema
    elif isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    if not schema.fields:
        return reader.json(path, mode="FAILFAST")
    df = reader.json(
        path, StructType(list(schema)).add(_CORRUPT_RECORD_COLUMN, "string")
    )
    # Spark rejects scans of only the corrupt record column, so also reference a data column.
    first_column = col("`" + schema[0].name.replace("`", "``") + "`")
    raw_record = when(first_column.isNull(), col(_CORRUPT_RECORD_COLUMN))
    file_path = col("_metadata.file_path")
    is_valid_json = json_object_keys(raw_record).isNotNull()
    if multi_line:
        is_valid_json |= json_array_length(raw_record).isNotNull()
    is_malformed = raw_record.isNotNull() & ~is_valid_json

    if quarantine_path is None:
        error_message = concat(
            lit("Broken JSON in "), file_path, lit(": "), raw_record.substr(1, 100)
        )
        return df.filter(assert_true(~is_malformed, error_message).isNull()).drop(
            _CORRUPT_RECORD_COLUMN
        )
    counter = Tally()
    malformed_df = df.filter(is_malformed).select(
        file_path.alias("file"), raw_record.alias("text")
    )
    create_append_writer(counter.watch(malformed_df, "records")).parquet(
        quarantine_path
    )
    if malformed_count := counter.counts()["records"]:
        _log.warning(
            "%d broken JSON records of %s are in %s",
            malformed_count,
            path,
            quarantine_path,
        )
    return df.filter(~is_malformed).drop(_CORRUPT_RECORD_COLUMN)
