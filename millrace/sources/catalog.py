"""Tables registered in the session catalog so they can be queried by name in SQL."""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from millrace.sources import filesystem
from millrace.sources.versioned import VersionedTable
from millrace.workspace import new_scratch_path


def qualified_name(database: str, table: str) -> str:
    """Return the quoted, fully qualified table name, which a temporary view cannot shadow."""
    return f"{_quote_identifier(database)}.{_quote_identifier(table)}"


def create_database(
    spark: SparkSession, database: str, location: str | None = None
) -> None:
    """Create a database if it does not exist, by default in the session's warehouse directory."""
    location_clause = f"LOCATION {_quote_literal(location)}" if location else ""
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)} {location_clause}"
    )


def create_scratch_database(spark: SparkSession, prefix: str) -> str:
    """Create a uniquely named database in the shared workspace and return its name."""
    database = f"{prefix}_{uuid.uuid4().hex[:12]}"
    create_database(spark, database, new_scratch_path(spark, prefix))
    return database


def save_table(df: DataFrame, database: str, table: str) -> DataFrame:
    """Save a DataFrame as a Parquet table, overwriting any existing one, and return the table."""
    spark = df.sparkSession
    name = qualified_name(database, table)
    # Without an explicit path, a rerun fails if an interrupted job left files but no catalog entry.
    df.write.saveAsTable(
        name,
        "parquet",
        "overwrite",
        path=f"{_ensure_database_location(spark, database)}/{table}",
    )
    return spark.table(name)


class CatalogTable:
    """A versioned table whose catalog entry always points to a committed version.

    The entry is a view over that version's files, because only a view can change both data and
    schema in one catalog operation. Updates, deletes and schema changes all go through
    :meth:`replace`, which preserves comments. A table missing from the catalog is registered on
    construction: at its latest stored version, if any, and otherwise empty with ``schema``.
    """

    def __init__(
        self,
        spark: SparkSession,
        database: str,
        table: str,
        schema: StructType,
        comment: str,
    ) -> None:
        self.name = qualified_name(database, table)
        self._spark = spark
        self._documented = schema
        self._versions = VersionedTable(
            spark, f"{_ensure_database_location(spark, database)}/{table}-versions"
        )
        if not spark.catalog.tableExists(self.name):
            filesystem.make_folder(spark, self._versions.path)
            self._list(comment)
        elif not filesystem.exists(spark, self._versions.path):
            raise ValueError(f"{self.name} exists and is not a versioned table.")

    def read(self) -> DataFrame:
        """Read the version that the catalog currently points to."""
        return self._spark.table(self.name)

    def replace(self, df: DataFrame) -> None:
        """Write the DataFrame as the next version, then point the catalog view at it."""
        # The view inherits its column comments from the Parquet files.
        self._versions.replace(
            _with_comments(df, [*self._documented, *self.read().schema])
        )
        self._spark.sql(f"ALTER VIEW {self.name} AS {self._latest_rows()}")

    def truncate(self) -> None:
        """Remove all rows from the table."""
        self.replace(self.read().limit(0))

    def _latest_rows(self) -> str:
        return f"SELECT * FROM parquet.{_quote_identifier(self._versions.location())}"

    def _list(self, comment: str) -> None:
        if self._versions.exists():
            columns, query = "", self._latest_rows()
        else:
            columns = f"({', '.join(map(_column_name_with_comment, self._documented))})"
            query = (
                f"SELECT {', '.join(map(_typed_null, self._documented))} WHERE false"
            )
        self._spark.sql(
            f"CREATE VIEW {self.name} {columns} COMMENT {_quote_literal(comment)} AS {query}"
        )


def _ensure_database_location(spark: SparkSession, database: str) -> str:
    """Return the database location, creating the database if needed."""
    create_database(spark, database)
    return spark.catalog.getDatabase(_quote_identifier(database)).locationUri


def _with_comments(
    df: DataFrame, documented_fields: Sequence[StructField]
) -> DataFrame:
    metadata_by_name = {
        field.name: field.metadata
        for field in [*df.schema, *documented_fields]
        if field.metadata
    }
    return df.select(
        *(
            df[_quote_identifier(name)].alias(name, metadata=metadata_by_name.get(name))
            for name in df.columns
        )
    )


def _column_name_with_comment(field: StructField) -> str:
    comment = field.metadata.get("comment")
    return _quote_identifier(field.name) + (
        f" COMMENT {_quote_literal(comment)}" if comment else ""
    )


def _typed_null(field: StructField) -> str:
    return f"CAST(NULL AS {field.dataType.simpleString()}) AS {_quote_identifier(field.name)}"


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
