"""Versioned, merged and catalog tables are updated atomically."""

import uuid
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from millrace.sources.catalog import (
    CatalogTable,
    create_database,
    create_scratch_database,
    save_table,
)
from millrace.sources.versioned import MergedTable, VersionedTable, superseded_folders
from tests.support import (
    INJECTED_FAILURE_MESSAGE,
    inject_task_failure,
    collect_rows,
    collect_values,
)


def make_notes_table(spark, database) -> CatalogTable:
    schema = StructType.fromDDL(
        "id bigint COMMENT 'The key', note string COMMENT 'Free text'"
    )
    return CatalogTable(spark, database, "notes", schema, "It's a test")


def summed(rows):
    return rows.groupBy("key").agg(F.sum("total").alias("total"))


def test_failed_replace_preserves_previous_version(spark, at):
    versioned_table = VersionedTable(spark, at("table"))
    assert not versioned_table.exists()
    versioned_table.replace(spark.range(3))
    with pytest.raises(Exception, match=INJECTED_FAILURE_MESSAGE):
        versioned_table.replace(inject_task_failure(spark.range(9)))
    assert versioned_table.read().count() == 3
    versioned_table.replace(
        versioned_table.read().filter("id > 1").withColumnRenamed("id", "kept")
    )
    assert collect_values(versioned_table.read().select("kept")) == [2]


def test_retention_removes_only_versions_from_current_run(spark, at):
    VersionedTable(spark, at("table")).replace(spark.range(1))
    versioned_table = VersionedTable(spark, at("table"), retain_seconds=0)
    for row_count in (2, 3, 4):
        versioned_table.replace(spark.range(row_count))
    retained_counts = [
        spark.read.parquet(path).count()
        for path in superseded_folders(spark, at("table"))
    ]
    assert (retained_counts, versioned_table.read().count()) == ([1, 3], 4)
    assert len(list(Path(at("table")).iterdir())) == 3


def test_merge_is_idempotent_for_replayed_batches(spark, table, at):
    for batch_id in (0, 1, 1, 2, 3, 3, 4):
        batch = table([("all", 1), (str(batch_id), 1)], "key string, total bigint")
        MergedTable(spark, at("table"), summed).merge(batch, batch_id)
    merged_table = MergedTable(spark, at("table"), summed)
    assert dict(collect_rows(merged_table.read())) == {
        "all": 5,
        **dict.fromkeys("01234", 1),
    }
    assert (
        len({path.rpartition("/")[0] for path in merged_table.read().inputFiles()}) == 2
    )
    with pytest.raises(ValueError, match="another stream"):
        merged_table.merge(batch, 0)


def test_catalog_table_preserves_comments_on_schema_change(spark, table):
    notes_table = make_notes_table(spark, create_scratch_database(spark, "test"))
    assert notes_table.read().isEmpty()
    notes_table.replace(table([(1, "a")], "id bigint, note string"))
    notes_table.replace(notes_table.read().drop("note").withColumn("extra", lit(5)))
    comments = {
        col.name: col.description for col in spark.catalog.listColumns(notes_table.name)
    }
    assert comments == {"id": "The key", "extra": None}
    assert spark.catalog.getTable(notes_table.name).description == "It's a test"
    assert collect_rows(spark.sql(f"SELECT * FROM {notes_table.name}")) == [(1, 5)]
    notes_table.truncate()
    assert notes_table.read().isEmpty()


def test_catalog_table_is_reregistered_after_view_is_dropped(spark):
    database = create_scratch_database(spark, "test")
    notes_table = make_notes_table(spark, database)
    notes_table.replace(spark.range(2))
    spark.sql(f"DROP VIEW {notes_table.name}")
    assert collect_rows(make_notes_table(spark, database).read()) == [(0,), (1,)]


def test_catalog_table_replace_is_atomic_for_sql_readers(spark, table):
    notes_table = make_notes_table(spark, create_scratch_database(spark, "test"))
    notes_table.replace(table([(1, "a")], "id bigint, note string"))
    original_sql, snapshots = spark.sql, []

    def run_sql_with_snapshots(statement):
        snapshots.append(collect_rows(spark.table(notes_table.name)))
        original_sql(statement)
        snapshots.append(collect_rows(spark.table(notes_table.name)))

    with patch.object(spark, "sql", run_sql_with_snapshots):
        notes_table.replace(notes_table.read().drop("note"))
    assert snapshots == [[(1, "a")], [(1,)]]


def test_save_table_overwrites_orphaned_files(spark, at):
    database = f"test_{uuid.uuid4().hex}"
    create_database(spark, database, at("warehouse"))
    spark.range(9).write.parquet(at("warehouse/numbers"))
    for row_count in (2, 3):
        assert (
            save_table(spark.range(row_count), database, "numbers").count() == row_count
        )


def test_catalog_table_rejects_existing_managed_table(spark):
    database = create_scratch_database(spark, "test")
    spark.range(2).write.saveAsTable(f"{database}.notes")
    with pytest.raises(ValueError, match="not a versioned table"):
        make_notes_table(spark, database)
