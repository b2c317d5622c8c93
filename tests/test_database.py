"""Tests for atomic JDBC loads, using an embedded database that opens no network port."""

from unittest.mock import patch

import pytest
from pyspark.sql.readwriter import DataFrameWriter

from millrace.operators.partitions import partition_count
from millrace.sources.database import configured_database, get_or_create_database
from tests.support import (
    INJECTED_FAILURE_MESSAGE,
    inject_task_failure,
    largest_task_share,
    collect_rows,
    settings,
    collect_values,
)


@pytest.fixture
def database(spark):
    return get_or_create_database(spark)


def list_table_names(db) -> list[str]:
    return collect_values(
        db.query("SELECT tablename FROM sys.systables WHERE tabletype = 'T'")
    )


def test_failed_load_leaves_no_table(spark, database):
    with pytest.raises(Exception, match=INJECTED_FAILURE_MESSAGE):
        database.create_table(inject_task_failure(spark.range(10)), "numbers")
    assert list_table_names(database) == []


def test_duplicates_from_task_retry_do_not_reach_target_table(spark, database):
    original_save = DataFrameWriter.save
    staging_tables = []

    def save_with_duplicates_once(writer, **options):
        original_save(writer, **options)
        staging_tables.append(options["dbtable"])
        if len(staging_tables) == 1:
            duplicates_df = spark.createDataFrame(
                spark.read.load(**options).limit(3).toArrow()
            )
            original_save(duplicates_df.write.mode("append"), **options)

    with patch.object(DataFrameWriter, "save", save_with_duplicates_once):
        database.create_table(spark.range(10), "numbers")
    assert len(staging_tables) == 2
    assert collect_rows(database.read_table("numbers")) == collect_rows(spark.range(10))
    assert list_table_names(database) == ["NUMBERS"]


def test_load_fails_and_leaves_no_table_when_every_attempt_has_duplicates(
    spark, database
):
    original_save = DataFrameWriter.save

    def save_twice(writer, **options):
        original_save(writer, **options)
        original_save(writer, mode="append", **options)

    with patch.object(DataFrameWriter, "save", save_twice):
        with pytest.raises(RuntimeError, match="doubled"):
            database.create_table(spark.range(10), "numbers")
    assert list_table_names(database) == []


@pytest.mark.parametrize("made_elsewhere", [False, True])
def test_insert_missing_adds_each_key_once(spark, database, made_elsewhere):
    if made_elsewhere:
        spark.range(2).write.jdbc(database.url, "numbers")
    for start in (0, 0, 3):
        database.insert_missing(spark.range(start, start + 5), "numbers", ["id"])
    assert collect_rows(database.read_table("numbers", split_by="id")) == collect_rows(
        spark.range(8)
    )


def test_parallel_read_balances_partitions_despite_duplicate_values(spark, database):
    database.create_table(spark.range(4000).selectExpr("7 AS same", "id"), "copies")
    for df in (
        database.read_table("copies"),
        database.read_table("copies", split_by="id"),
    ):
        assert df.columns == ["same", "id"]
        assert partition_count(df) == database.connections
        assert largest_task_share(df) < 0.2


def test_connection_uses_session_config_and_repr_hides_password(spark):
    with pytest.raises(RuntimeError, match="spark.millrace.jdbc.url"):
        configured_database(spark)
    # The URL and password are dummy values and are never used to connect.
    jdbc_config = {"url": "jdbc:postgresql://db.invalid/shop", "password": "made-up"}
    with settings(
        spark,
        {f"spark.millrace.jdbc.{key}": value for key, value in jdbc_config.items()},
    ):
        database = get_or_create_database(spark)
    assert (database.url, database.options) == (
        jdbc_config["url"],
        {"password": "made-up"},
    )
    assert "made-up" not in repr(database)
