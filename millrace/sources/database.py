"""JDBC reads and writes for relational databases.

Spark commits a JDBC write per task, so a failed job leaves a partial write, and a task retried
after its commit inserts duplicates. Writes here are loaded into a staging table first, validated,
and then published to the target table in a single statement.
"""

import math
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field

from py4j.java_gateway import JavaObject, JavaPackage
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, monotonically_increasing_id, pmod

from millrace.reporting import Tally
from millrace.session import get_settings_by_prefix

_JDBC_CONFIG_PREFIX = "spark.millrace.jdbc."

# Synthetic partition column for tables without a key. It distributes rows evenly regardless of
# their values, so that multiple connections can read the table in parallel.
PARTITION_COLUMN = "load_slice"
_NUM_PARTITION_BUCKETS = 1024
_MAX_LOAD_ATTEMPTS = 3

# Dialect-specific table rename syntax, keyed by the subprotocol in the JDBC URL.
_RENAME_STATEMENTS = {
    "derby": "RENAME TABLE {} TO {}",
    "db2": "RENAME TABLE {} TO {}",
    "sqlserver": "EXEC sp_rename '{}', '{}'",
}
_RENAME_NEEDS_SCHEMA = ("mysql", "mariadb")


class TableExistsError(RuntimeError):
    """Raised when creating a table that already exists."""


@dataclass(frozen=True)
class Database:
    """A JDBC database with a limit on the concurrent connections that Spark may open.

    ``options`` are Spark's JDBC options, such as ``user`` and ``password``.
    """

    spark: SparkSession
    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    def query(self, sql: str) -> DataFrame:
        """Push a query down to the database and fetch only its result."""
        return self.spark.read.load(format="jdbc", query=sql, **self._options())

    def read_table(self, table: str, split_by: str = PARTITION_COLUMN) -> DataFrame:
        """Read a table in parallel over all connections, range-partitioned on ``split_by``.

        The column must be a numeric, date or timestamp type. :meth:`create_table` adds one.
        """
        column = self._quoted(split_by)
        bounds_query = f"SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}"
        lower, upper = self.query(bounds_query).first()
        reader = self.spark.read.format("jdbc").options(
            dbtable=table, **self._options()
        )
        if lower is not None:
            reader = reader.options(
                partitionColumn=split_by,
                lowerBound=lower,
                upperBound=upper,
                numPartitions=self.connections,
            )
        return reader.load().drop(PARTITION_COLUMN)

    def read_in_ranges(self, table: str, group: str, order: str) -> DataFrame:
        """Read a table by ranges of ``order`` within each ``group``, such as a log's partitions.

        Both columns must be non-null integers, and ``group`` should have low cardinality.
        Connections are allocated to each group in proportion to its row count.
        """
        group, order = self._quoted(group), self._quoted(order)
        group_stats = self.query(
            f"SELECT {group}, MIN({order}) AS lo, MAX({order}) AS hi, COUNT(*) AS n "
            f"FROM {table} GROUP BY {group}"
        )
        group_stats = [tuple(map(int, row)) for row in group_stats.toLocalIterator()]
        total_rows, ranges = sum(row_count for *_, row_count in group_stats), []
        for group_id, lower, upper, row_count in group_stats:
            stride = (upper - lower) // math.ceil(
                self.connections * row_count / total_rows
            ) + 1
            ranges += [
                f"({group} = {group_id} AND {order} BETWEEN {start} AND {min(start + stride - 1, upper)})"
                for start in range(lower, upper + 1, stride)
            ]
        connection_predicates = [
            " OR ".join(ranges[i :: self.connections]) for i in range(self.connections)
        ]
        predicates = list(filter(None, connection_predicates)) or None
        return self.spark.read.jdbc(
            self.url, table, predicates=predicates, properties=self._options()
        )

    def has_table(self, table: str) -> bool:
        """Return whether a table exists."""
        with self._connect(table) as (connection, options):
            return self._jdbc_package().JdbcUtils.tableExists(connection, options)

    def create_table(self, df: DataFrame, table: str) -> None:
        """Create and populate a table atomically. Fails if it already exists."""
        if self.has_table(table):
            raise TableExistsError(f"The database already has a table {table}.")
        bucket_id = pmod(
            F.hash(monotonically_increasing_id()), lit(_NUM_PARTITION_BUCKETS)
        )
        bucketed_df = self._per_connection(df).withColumn(PARTITION_COLUMN, bucket_id)
        with self._staged(bucketed_df, table) as staging_table:
            self._rename(staging_table, table)

    def insert_missing(self, df: DataFrame, table: str, keys: Sequence[str]) -> None:
        """Atomically insert rows whose ``keys`` are not in the table, creating it if needed.

        The input must be unique on ``keys``.
        """
        columns = ", ".join(map(self._quoted, df.columns))
        keys = [self._quoted(key) for key in keys]
        with self._staged(self._per_connection(df), table) as staging_table:
            if self.has_table(table):
                join_condition = " AND ".join(f"t.{key} = s.{key}" for key in keys)
                self._execute(
                    table,
                    f"INSERT INTO {table} ({columns}) SELECT {columns} FROM {staging_table} s "
                    f"WHERE NOT EXISTS (SELECT 1 FROM {table} t WHERE {join_condition})",
                )
            else:
                self._execute(
                    table, f"ALTER TABLE {staging_table} ADD UNIQUE ({', '.join(keys)})"
                )
                self._rename(staging_table, table)

    def _per_connection(self, df: DataFrame) -> DataFrame:
        # Unlike coalesce, repartition limits connections without reducing upstream parallelism.
        return df.repartition(self.connections)

    @contextmanager
    def _staged(self, df: DataFrame, table: str) -> Iterator[str]:
        """Yield a staging table that contains each input row exactly once, and drop it on exit."""
        for _ in range(_MAX_LOAD_ATTEMPTS):
            staging_table = f"{table}_{uuid.uuid4().hex[:12]}"
            try:
                if self._load(df, staging_table) == self._row_count(staging_table):
                    yield staging_table
                    return
            finally:
                if self.has_table(staging_table):
                    self._execute(staging_table, f"DROP TABLE {staging_table}")
        raise RuntimeError(
            f"Repeated tasks doubled rows in {_MAX_LOAD_ATTEMPTS} loads of {table}."
        )

    def _load(self, df: DataFrame, table: str) -> int:
        counter = Tally()
        counter.watch(df, "rows_sent").write.save(
            format="jdbc", dbtable=table, **self._options()
        )
        return counter.counts()["rows_sent"]

    def _rename(self, table: str, new_name: str) -> None:
        subprotocol = self.url.split(":")[1]
        if subprotocol not in _RENAME_NEEDS_SCHEMA:
            new_name = new_name.rpartition(".")[2]
        statement = _RENAME_STATEMENTS.get(subprotocol, "ALTER TABLE {} RENAME TO {}")
        self._execute(table, statement.format(table, new_name))

    def _row_count(self, table: str) -> int:
        return int(self.query(f"SELECT COUNT(*) AS row_count FROM {table}").first()[0])

    def _options(self) -> dict[str, str]:
        return {
            "url": self.url,
            "batchsize": "10000",
            "fetchsize": "10000",
            **self.options,
        }

    def _execute(self, table: str, sql: str) -> None:
        with self._connect(table) as (connection, _):
            connection.createStatement().executeUpdate(sql)

    @contextmanager
    def _connect(self, table: str) -> Iterator[tuple[JavaObject, JavaObject]]:
        """Open a connection with the same classpath and credentials as Spark's JDBC source."""
        scala_options = self.spark._jvm.PythonUtils.toScalaMap(
            {**self._options(), "dbtable": table}
        )
        options = self._jdbc_package().JdbcOptionsInWrite(scala_options)
        connection = self._dialect().createConnectionFactory(options).apply(-1)
        try:
            yield connection, options
        finally:
            connection.close()

    def _quoted(self, column: str) -> str:
        return self._dialect().quoteIdentifier(column)

    def _dialect(self) -> JavaObject:
        return self.spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url)

    def _jdbc_package(self) -> JavaPackage:
        return self.spark._jvm.org.apache.spark.sql.execution.datasources.jdbc


def configured_database(spark: SparkSession) -> Database:
    """The database at ``spark.millrace.jdbc.url``, with the settings beside it as JDBC options."""
    options = get_settings_by_prefix(spark, _JDBC_CONFIG_PREFIX)
    if "url" not in options:
        raise RuntimeError(
            f"Set {_JDBC_CONFIG_PREFIX}url to a database that all executors can reach."
        )
    return Database(spark, options.pop("url"), options)


def get_or_create_database(spark: SparkSession) -> Database:
    """Return the configured database, falling back to a new in-memory one in local mode.

    The fallback is an embedded Derby database that lasts as long as the Spark process. It opens
    no port, so executors in other processes cannot connect to it.
    """
    is_local_mode = spark.sparkContext.master.partition("[")[0] == "local"
    if "url" in get_settings_by_prefix(spark, _JDBC_CONFIG_PREFIX) or not is_local_mode:
        return configured_database(spark)
    # Prevent Derby from writing its log file to the working directory.
    null_stream_method = "java.io.OutputStream.nullOutputStream"
    spark._jvm.System.getProperties().putIfAbsent(
        "derby.stream.error.method", null_stream_method
    )
    return Database(spark, f"jdbc:derby:memory:{uuid.uuid4().hex};create=true")
