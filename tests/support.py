"""Helpers for comparing results."""

import datetime
import io
import math
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import assert_true, spark_partition_id

INJECTED_FAILURE_MESSAGE = "stopped midway"

_SQL_TYPES = {"string": "VARCHAR", "int": "INTEGER", "timestamp_ntz": "TIMESTAMP"}


def utc(text: str) -> datetime.datetime:
    """Parse an ISO 8601 string as a UTC datetime."""
    return datetime.datetime.fromisoformat(text).replace(tzinfo=datetime.UTC)


def collect_rows(df: DataFrame, ordered: bool = False) -> list[tuple]:
    """Collect rows as tuples with naive UTC timestamps, sorting them unless ``ordered`` is set."""
    columns = [
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in df.toArrow().columns
    ]
    rows = list(zip(*(column.to_pylist() for column in columns)))
    return rows if ordered else sorted(rows, key=_sort_key)


def fetch_sql_rows(sql: str, data_dir: str) -> list[tuple]:
    """Run a DuckDB query over the tables in ``data_dir`` and return the sorted rows."""
    with _connect_duckdb(data_dir) as conn:
        return sorted(conn.sql(sql).fetchall(), key=_sort_key)


def assert_matches_sql(
    df: DataFrame, sql: str, data_dir: str, ordered: bool = False
) -> None:
    """Assert that column names, types and rows match a DuckDB query over ``data_dir``."""
    with _connect_duckdb(data_dir) as conn:
        relation = conn.sql(sql)
        expected_schema = list(zip(relation.columns, map(str, relation.types)))
        expected_rows = relation.fetchall()
    actual_schema = [
        (name, _SQL_TYPES.get(dtype, dtype.upper())) for name, dtype in df.dtypes
    ]
    assert actual_schema == expected_schema, f"{actual_schema} != {expected_schema}"
    assert_same_rows(collect_rows(df, ordered), expected_rows, ordered)


def assert_same_rows(
    actual: list[tuple], expected: list[tuple], ordered: bool = False
) -> None:
    """Assert that rows are equal, allowing a small tolerance for floats."""
    if not ordered:
        actual = sorted(actual, key=_sort_key)
        expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        rows_match = len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        )
        assert rows_match, f"{actual_row!r} != {expected_row!r}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def list_data_files(directory: str) -> list[Path]:
    """Recursively list the part files in a directory."""
    return sorted(Path(directory).rglob("part-*"))


def write_text_file(path: str, *lines: str) -> None:
    """Write lines to a text file, creating parent directories as needed."""
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    Path(path).write_bytes("".join(f"{line}\n" for line in lines).encode())


def remove_last_commit(checkpoint_dir: str) -> None:
    """Delete the latest checkpoint commit to simulate a crash just after a batch wrote its output."""
    commits = [
        path
        for path in Path(checkpoint_dir, "commits").iterdir()
        if path.name.isdigit()
    ]
    max(commits, key=lambda path: int(path.name)).unlink()


def collect_values(df: DataFrame) -> list:
    """Collect the values of a single-column DataFrame in row order."""
    return [value for (value,) in collect_rows(df, ordered=True)]


def largest_task_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition."""
    partition_sizes = collect_values(
        df.groupBy(spark_partition_id()).count().select("count")
    )
    return max(partition_sizes) / sum(partition_sizes)


def inject_task_failure(df: DataFrame) -> DataFrame:
    """Split rows into two partitions, one of which fails with ``INJECTED_FAILURE_MESSAGE``."""
    return df.repartition(2).filter(
        assert_true(spark_partition_id() == 0, INJECTED_FAILURE_MESSAGE).isNull()
    )


@contextmanager
def settings(spark, changes: dict[str, str]):
    """Temporarily override Spark session configuration, restoring it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in changes}
    for key, value in changes.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    conn = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        file_pattern = path / "*.parquet" if path.is_dir() else path
        conn.read_parquet(str(file_pattern)).create_view(path.stem)
    return conn


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted


def _sort_key(row: tuple) -> list:
    """Sort by non-float values first, so floating-point error does not reorder rows."""
    non_floats = [repr(value) if not isinstance(value, float) else "" for value in row]
    floats = [(math.isnan(value), value) for value in row if isinstance(value, float)]
    return [non_floats, floats]
