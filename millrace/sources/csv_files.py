"""CSV readers and writers that preserve values exactly.

By default, Spark trims values on write, treats backslashes and NUL as escapes and splits records at
quoted newlines. These readers and writers follow RFC 4180 instead. Since a record may span lines,
each file is read by a single task unless the caller sets ``single_line``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    from_csv,
    lower,
    min_by,
    monotonically_increasing_id,
)
from pyspark.sql.types import StringType, StructField, StructType

from millrace.sources.folders import create_append_writer, read_partitioned
from millrace.sources.tables import create_file_stream_reader

_COMMON_OPTIONS = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "timeZone": "UTC",
}
READ_OPTIONS = {**_COMMON_OPTIONS, "multiLine": "true"}
WRITE_OPTIONS = {
    **_COMMON_OPTIONS,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}
# Quoting prevents readers from mistaking the start of a file's first value for a byte order mark.
HEADERLESS_WRITE_OPTIONS = {**WRITE_OPTIONS, "header": "false", "quoteAll": "true"}

# A null sentinel that never occurs in the data distinguishes "" from a missing value.
_KEEP_EMPTY_OPTIONS = {"nullValue": "\ufdd0null\ufdd0"}
# Matches a line that ends inside a quoted value.
_UNCLOSED_QUOTE_PATTERN = (
    r'\A(?:(?:"(?:[^"]++|"")*+"|[^",][^,]*+)?+,)*+"(?:[^"]++|"")*+\z'
)


def build_string_schema(columns: Sequence[str]) -> StructType:
    """Build a schema in which every column is a string."""
    return StructType([StructField(name, StringType()) for name in columns])


def read_csv(spark: SparkSession, path: str, single_line: bool = False) -> DataFrame:
    """Read CSV files with a header, with all columns as strings. Empty strings become null.

    Mismatched headers across files fail the job rather than misaligning columns.
    Unnamed columns are called ``_c<index>``. With ``single_line``, large files are split
    across tasks, after a first pass validates that no value contains a line break.
    """
    if single_line:
        _validate_no_multiline_values(spark, path)
    options = {**READ_OPTIONS, "multiLine": not single_line}
    df = read_partitioned(spark, path, None, "csv", enforceSchema=False, **options)
    unnamed_columns = [
        name for index, name in enumerate(df.columns) if name == f"_c{index}"
    ]
    if not unnamed_columns:
        return df

    def read_with_columns(columns: Sequence[str], **extra_options: bool) -> DataFrame:
        return spark.read.options(**options | extra_options).csv(
            path, build_string_schema(columns)
        )

    header = read_with_columns(df.columns, header=False).first()
    header_names = [
        "" if name in unnamed_columns and not header[name] else name
        for name in df.columns
    ]
    if header_names.count("") <= 1:
        return read_with_columns(header_names, enforceSchema=False).toDF(*df.columns)
    # A schema cannot have duplicate empty names, so Spark cannot validate these headers on read.
    _validate_headers_match(spark, path, len(header_names))
    return read_with_columns(df.columns)


def read_headerless_csv(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read CSV files written without a header. Empty strings become null."""
    # Without a header line, the parser might auto-detect a quoted CRLF as the line separator.
    options = {**READ_OPTIONS, "header": "false", "lineSep": "\n"}
    return spark.read.schema(schema).options(**options).csv(path)


def read_typed_csv(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read CSV files with a header using an explicit schema.

    Missing values and values that do not match the schema become null; quoted empty strings do not.
    """
    return (
        spark.read.schema(schema)
        .options(**READ_OPTIONS, **_KEEP_EMPTY_OPTIONS)
        .csv(path)
    )


def stream_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream a directory of CSV files, parsing each as :func:`read_typed_csv` does."""
    reader = (
        create_file_stream_reader(spark)
        .schema(schema)
        .options(**READ_OPTIONS, **_KEEP_EMPTY_OPTIONS)
    )
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.csv(path)


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write one CSV file with a header for each partition of the DataFrame."""
    df.write.mode(mode).options(**WRITE_OPTIONS).csv(path)


def append_headerless_csv(df: DataFrame, path: str) -> None:
    """Append headerless CSV files to a directory."""
    create_append_writer(df).options(**HEADERLESS_WRITE_OPTIONS).csv(path)


def _validate_headers_match(spark: SparkSession, path: str, num_columns: int) -> None:
    lines_df = spark.read.text(path).filter(
        "_metadata.file_block_start = 0 AND value <> ''"
    )
    line_id = monotonically_increasing_id().alias("place")
    indexed_df = lines_df.select("_metadata.file_path", "value", line_id)
    headers_df = indexed_df.groupBy("file_path").agg(
        min_by("value", "place").alias("line")
    )
    parsed_header = from_csv(
        lower("line"), ", ".join(f"c{i} string" for i in range(num_columns + 1))
    )
    if len(headers_df.select(parsed_header).distinct().take(2)) > 1:
        raise ValueError(f"A file's header does not conform to the others in {path}.")


def _validate_no_multiline_values(spark: SparkSession, path: str) -> None:
    unclosed_quotes_df = spark.read.text(path).filter(
        col("value").rlike(_UNCLOSED_QUOTE_PATTERN)
    )
    if invalid_row := unclosed_quotes_df.select("_metadata.file_path").first():
        raise ValueError(
            f"A value in {invalid_row.file_path} spans lines, so it cannot be split."
        )
