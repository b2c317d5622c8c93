"""Create, load and validate the shop's catalog tables."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    current_timestamp,
    greatest,
    lit,
    struct,
    when,
)
from pyspark.sql.types import StringType, StructField, TimestampNTZType

from millrace.functions.dates import order_time
from millrace.functions.text import empty_to_null
from millrace.operators.columns import with_column_once
from millrace.operators.ranking import with_dense_ids
from millrace.plans.shop_schema import ORDER_STATUSES, SHIPMENT_STATUSES, SHOP_TABLES
from millrace.reporting import Report, Tally, report_metrics
from millrace.sources.catalog import CatalogTable, qualified_name
from millrace.sources.folders import create_append_writer
from millrace.workspace import short_lived_folders

# Optional source column that records the ingestion order of rows.
LOAD_ORDER_COLUMN = "load_seq"


def create_tables(spark: SparkSession, database: str) -> None:
    """Create the shop database and its seven tables, with comments, if they do not exist."""
    for name in SHOP_TABLES:
        get_or_create_shop_table(spark, database, name)


def get_or_create_shop_table(
    spark: SparkSession, database: str, name: str
) -> CatalogTable:
    """Return a shop table, creating it with its comments if it does not exist."""
    if name not in SHOP_TABLES:
        raise ValueError(
            f"The shop has no table {name}, only {', '.join(SHOP_TABLES)}."
        )
    spec = SHOP_TABLES[name]
    return CatalogTable(spark, database, name, spec.schema(), spec.comment)


def empty_table(spark: SparkSession, database: str, name: str) -> None:
    """Truncate a shop table, preserving its schema and comments."""
    get_or_create_shop_table(spark, database, name).truncate()


def load_table(
    source: DataFrame,
    database: str,
    name: str,
    quarantine_path: str,
    generate_keys: bool = False,
) -> Report:
    """Overwrite a shop table with the source's valid rows in a single step.

    Source columns are matched by name and may be raw strings. A row is rejected if a required
    value is null or empty, or if any value cannot be cast to its column's type. Rejected rows
    are appended unchanged to ``quarantine_path``, with a reason and a timestamp.

    If the key column is missing or ``generate_keys`` is set, valid rows without a key get
    sequential surrogate keys above the source's maximum, ordered by ``load_seq`` or else by value.
    """
    table = get_or_create_shop_table(source.sparkSession, database, name)
    key_col = SHOP_TABLES[name].identity
    surrogate_key_col = (
        key_col if generate_keys or key_col not in source.columns else None
    )
    validated_df = _validate_rows(source, name, optional=surrogate_key_col)
    is_rejected = col("_reason").isNotNull()
    counter = Tally()
    observed_df = counter.watch(
        validated_df, "rows_read", rows_loaded=~is_rejected, rows_rejected=is_rejected
    )
    accepted_df = observed_df.filter(~is_rejected).select("_typed.*")
    with short_lived_folders(source.sparkSession):
        if surrogate_key_col:
            keyed_df = accepted_df.filter(col(surrogate_key_col).isNotNull())
            accepted_df = keyed_df.unionByName(
                _generate_missing_keys(validated_df, surrogate_key_col)
            )
        table.replace(accepted_df)
    counts = counter.counts()
    if counts["rows_rejected"]:
        reason = col("_reason").alias("reason")
        _quarantine_rows(
            validated_df.filter(is_rejected).select(reason, *source.columns),
            quarantine_path,
        )
    return report_metrics("shop.load_table", table_name=name, **counts)


def load_tables(
    spark: SparkSession,
    sources: Mapping[str, DataFrame],
    database: str,
    quarantine_path: str,
) -> DataFrame:
    """Create all shop tables, load those with a source, and return row counts for reconciliation.

    ``rows_loaded`` is counted from the catalog table after the load.
    """
    create_tables(spark, database)
    load_summaries = []
    for name, source in sources.items():
        counts = load_table(source, database, name, f"{quarantine_path}/{name}")
        load_summaries.append(
            spark.table(qualified_name(database, name)).agg(
                lit(name).alias("table_name"),
                lit(counts["rows_read"]).cast("bigint").alias("rows_read"),
                count("*").alias("rows_loaded"),
                lit(counts["rows_rejected"]).cast("bigint").alias("rows_rejected"),
            )
        )
    return reduce(DataFrame.unionByName, load_summaries)


def unshipped_items(order_items: DataFrame) -> DataFrame:
    """Return the order items that have no shipment, which a purge would delete."""
    return order_items.filter(col("shipment_id").isNull())


def purge_unshipped_items(
    spark: SparkSession, database: str, deleted_path: str
) -> Report:
    """Count, archive and delete the order items that have no shipment.

    The rows are appended to ``deleted_path`` with a timestamp before deletion. If there are none,
    neither the archive nor the table is modified.
    """
    table = get_or_create_shop_table(spark, database, "order_items")
    items_df = table.read()
    is_shipped = col("shipment_id").isNotNull()
    counts_df = items_df.agg(
        count("*").alias("rows"), count_if(~is_shipped).alias("unshipped_rows")
    )
    metrics = report_metrics("shop.purge_unshipped_items", **counts_df.first().asDict())
    if metrics["unshipped_rows"]:
        _quarantine_rows(unshipped_items(items_df), deleted_path)
        table.replace(items_df.filter(is_shipped))
    return metrics


def check_statuses(orders: DataFrame, shipments: DataFrame) -> DataFrame:
    """Count orders and shipments by status and flag whether each status is an allowed value."""
    return _count_by_status("orders", orders, "order_status", ORDER_STATUSES).union(
        _count_by_status("shipments", shipments, "shipment_status", SHIPMENT_STATUSES)
    )


def _quarantine_rows(df: DataFrame, path: str) -> None:
    create_append_writer(df.withColumn("set_aside_at", current_timestamp())).parquet(
        path
    )


def _count_by_status(
    name: str, df: DataFrame, status_col: str, valid_statuses: Sequence[str]
) -> DataFrame:
    by_status = df.groupBy(
        lit(name).alias("table_name"), col(status_col).alias("status")
    )
    is_valid = coalesce(col("status").isin(*valid_statuses), lit(False))
    return by_status.agg(count("*").alias("row_count")).withColumn("is_valid", is_valid)


def _generate_missing_keys(validated_df: DataFrame, key_col: str) -> DataFrame:
    """Return valid rows that lack a key, assigning sequential keys above the source's maximum."""
    source_key = col("_typed")[key_col]
    (max_key,) = validated_df.agg(greatest(F.max(source_key), lit(0))).first()
    missing_key_df = validated_df.filter(col("_reason").isNull() & source_key.isNull())
    order_cols = (
        [LOAD_ORDER_COLUMN] if LOAD_ORDER_COLUMN in validated_df.columns else []
    )
    typed_df = missing_key_df.select(*order_cols, "_typed.*").drop(key_col)
    return with_dense_ids(typed_df, key_col, typed_df.columns, first=max_key + 1).drop(
        LOAD_ORDER_COLUMN
    )


def _validate_rows(source: DataFrame, name: str, optional: str | None) -> DataFrame:
    """Add ``_typed`` (values cast to the table schema) and ``_reason`` (any rejection reason)."""
    typed_cols, reasons = [], []
    for field in SHOP_TABLES[name].schema():
        is_required = not field.nullable and field.name != optional
        if field.name in source.columns:
            raw_value, cast_value = _raw_and_cast_values(source, field)
        elif not is_required:
            raw_value = lit(None)
            cast_value = lit(None).cast(field.dataType)
        else:
            raise ValueError(
                f"The source of {name} lacks the required column {field.name}."
            )
        typed_cols.append(cast_value.alias(field.name))
        if is_required:
            reasons.append(when(raw_value.isNull(), f"missing {field.name}"))
        cast_failed = raw_value.isNotNull() & col("_typed")[field.name].isNull()
        reasons.append(when(cast_failed, f"unreadable {field.name}"))
    typed_df = with_column_once(source, "_typed", struct(*typed_cols))
    return typed_df.withColumn("_reason", coalesce(*reasons))


def _raw_and_cast_values(
    source: DataFrame, field: StructField
) -> tuple[Column, Column]:
    value = col(field.name)
    if source.schema[field.name].dataType != StringType():
        return value, value.try_cast(field.dataType)
    if field.dataType == TimestampNTZType():
        return empty_to_null(value), order_time(value)
    return empty_to_null(value), value.try_cast(field.dataType)
