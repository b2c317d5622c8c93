"""Tests for lossless file reads and writes, and for scratch space in the shared directory."""

import os
import time
from unittest.mock import patch

import pytest

from millrace import workspace
from millrace.operators.partitions import partition_count
from millrace.session import default_settings
from millrace.sources import csv_files, filesystem, text_files
from millrace.sources.folders import (
    read_partitioned,
    overwrite_partitions,
    write_partitioned,
)
from tests.odd_tables import EDGE_CASE_TEXTS
from tests.support import (
    assert_same_rows,
    list_data_files,
    write_text_file,
    collect_rows,
    settings,
    collect_values,
)

KAFKA_SCHEMA = (
    "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, "
    "timestampType int"
)


@pytest.mark.parametrize("first", EDGE_CASE_TEXTS[:1] + ["dos\r\nlines", "ends\r"])
def test_csv_round_trip_preserves_characters_regardless_of_first_row(
    spark, table, at, first
):
    texts = [first, *EDGE_CASE_TEXTS]
    df = table([(text, text) for text in texts], "a string, b string").coalesce(1)
    csv_files.write_csv(df, at("headed"))
    csv_files.append_headerless_csv(df, at("bare"))
    string_rows = collect_rows(csv_files.read_csv(spark, at("headed")))
    assert_same_rows(string_rows, [(text or None, text or None) for text in texts])
    assert (
        collect_rows(csv_files.read_headerless_csv(spark, at("bare"), df.schema))
        == string_rows
    )
    assert collect_rows(
        csv_files.read_typed_csv(spark, at("headed"), df.schema)
    ) == collect_rows(df)


def test_single_line_mode_splits_large_csv_into_partitions(spark, at):
    write_text_file(
        at("in.csv"), "a,b", *(f'{number}" wide,"x,""y"' for number in range(1000))
    )
    expected_rows = collect_rows(csv_files.read_csv(spark, at("in.csv")))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "2k"}):
        df = csv_files.read_csv(spark, at("in.csv"), single_line=True)
        assert partition_count(df) > 1 and collect_rows(df) == expected_rows


def test_single_line_mode_rejects_multiline_records(spark, at):
    write_text_file(at("in.csv"), "a,b", '"1,","two ""quoted""', 'lines"')
    with pytest.raises(ValueError, match="in.csv spans lines"):
        csv_files.read_csv(spark, at("in.csv"), single_line=True)


@pytest.mark.parametrize("start", ["", ",", ",,", "_c0,"])
def test_csv_read_fails_on_header_mismatch(spark, at, start):
    write_text_file(at("in/1.csv"), f"{start}a,b", f"{start}1,2")
    assert collect_rows(csv_files.read_csv(spark, at("in")))[0][-2:] == ("1", "2")
    write_text_file(at("in/2.csv"), f"{start}b,a", f"{start}2,1")
    with pytest.raises(Exception, match="header does not conform"):
        csv_files.read_csv(spark, at("in")).collect()


@pytest.mark.parametrize(
    ("read", "whole", "cut"),
    [
        (text_files.read_json_lines, '{"a": 1}\n{"a": "text"}', '{"a": 3, "b": '),
        (
            text_files.read_json_arrays,
            '[{"a": 1},\n{"a": "text"}]',
            '[{"a": 3},\n{"a": 4}, {"a',
        ),
    ],
    ids=["lines", "arrays"],
)
def test_malformed_json_is_quarantined_or_fails_job(
    spark, at, caplog, read, whole, cut
):
    # The truncated file is synthetic test data.
    write_text_file(at("in/whole.json"), whole)
    write_text_file(at("in/cut.json"), cut)
    with pytest.raises(Exception, match="Broken JSON in .*cut.json"):
        read(spark, at("in"), "a int").count()
    assert collect_rows(read(spark, at("in"), "a int", at("bad"))) == [(1,), (None,)]
    ((source_file, corrupt_record),) = collect_rows(spark.read.parquet(at("bad")))
    assert source_file.endswith("cut.json") and corrupt_record.startswith(cut)
    assert "1 broken JSON records" in caplog.text


def test_json_array_writer_respects_rows_per_file(spark, table, at):
    df = table(
        [(text, [text]) for text in EDGE_CASE_TEXTS], "a string, b array<string>"
    ).coalesce(1)
    text_files.write_json_arrays(df, at("json"), rows_per_file=10)
    assert len(list_data_files(at("json"))) == 3
    assert collect_rows(
        text_files.read_json_arrays(spark, at("json"), df.schema)
    ) == collect_rows(df)


def test_json_schemas_can_be_inferred(spark, at):
    write_text_file(at("array.json"), "[", '  {"a": {"b": 1}},', '  {"a": null}', "]")
    write_text_file(at("lines.json"), '{"a": {"b": 1}}', '{"a": null}')
    array_df = text_files.read_json_arrays(spark, at("array.json"))
    lines_df = text_files.read_json_lines(spark, at("lines.json"))
    assert (
        collect_values(array_df.select("a.b"))
        == collect_values(lines_df.select("a.b"))
        == [1, None]
    )


@pytest.mark.parametrize("session_mode", ["static", "dynamic"])
def test_partition_and_full_overwrites_ignore_session_overwrite_mode(
    spark, table, at, session_mode
):
    schema = "key string, value int"
    with settings(spark, {"spark.sql.sources.partitionOverwriteMode": session_mode}):
        write_partitioned(table([("007", 1), ("a/b", 2)], schema), at("out"), ["key"])
        overwrite_partitions(table([("007", 3)], schema), at("out"), ["key"])
        assert collect_rows(read_partitioned(spark, at("out"), schema)) == [
            ("007", 3),
            ("a/b", 2),
        ]
        write_partitioned(table([("x", 4)], schema), at("out"), ["key"])
        assert collect_rows(read_partitioned(spark, at("out"), schema)) == [("x", 4)]


def test_scratch_tables_are_written_under_checkpoint_dir(spark):
    numbers_df = workspace.materialize(spark.range(3), "numbers")
    scratch_prefix = f"{spark.conf.get('spark.checkpoint.dir')}/millrace-"
    assert numbers_df.count() == 3
    assert all(scratch_prefix in path for path in numbers_df.inputFiles())


def test_context_manager_deletes_only_its_own_scratch_tables(spark):
    outer_df = workspace.materialize(spark.range(3), "lasting")
    with workspace.short_lived_folders(spark):
        scoped_files = workspace.materialize(outer_df, "passing").inputFiles()
    assert outer_df.count() == 3 and not any(
        filesystem.exists(spark, path) for path in scoped_files
    )


def test_scratch_path_requires_checkpoint_dir_on_cluster(spark):
    with (
        patch.object(type(spark.conf), "get", return_value=None),
        patch.object(spark.sparkContext, "getCheckpointDir", return_value=None),
        patch.object(spark.sparkContext, "master", "yarn"),
        pytest.raises(RuntimeError, match="spark.checkpoint.dir"),
    ):
        workspace.new_scratch_path(spark, "numbers")


def test_default_settings_apply_only_to_unset_keys_and_revert_on_exit(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxRecordsPerFile"
    with default_settings(spark, {configured_key: "1", unset_key: "5"}):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == ("8", "5")
    assert (spark.conf.get(configured_key), spark.conf.get(unset_key, None)) == (
        "8",
        None,
    )
