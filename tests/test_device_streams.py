"""Tests for device streams that restart between deliveries. All readings are synthetic."""

import random
from datetime import timedelta
from decimal import Decimal
from functools import partial
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException

from millrace.plans import temperature
from millrace.queries.devices_sql import (
    DELIVERY_COUNTS_SQL,
    DEVICE_SESSIONS_SQL,
    DISTINCT_READINGS_SQL,
)
from millrace.sources.tables import read_table, stream_parquet
from millrace.streaming import device_history, devices, late_data
from millrace.streaming.replay import replay_deliveries
from tests.support import (
    assert_matches_sql,
    remove_last_commit,
    write_text_file,
    collect_rows,
    utc,
)

START = utc("2024-03-11T23:00:00")
DELIVERY_SCHEMA = f"{devices.READING_SCHEMA}, delivery int"


def make_reading_row(device_id, offset_seconds, degrees="1.00", delivery=1) -> tuple:
    return (
        device_id,
        "m",
        "hall",
        Decimal(degrees),
        START + timedelta(seconds=offset_seconds),
        delivery,
    )


def collect_window_rows(windows_df, *metric_columns) -> list[tuple]:
    selected_df = windows_df.selectExpr(
        "device_id", "second(window_start)", *metric_columns
    )
    return collect_rows(selected_df, ordered=True)


@pytest.fixture
def deliver(at):
    """Return a function that writes (device ID, second, temperature) tuples to a new CSV file."""
    file_numbers = iter(range(100))

    def write_readings(*readings):
        lines = (
            f"{device_id},m,hall,{degrees},2024-03-11 23:00:{second}"
            for device_id, second, degrees in readings
        )
        write_text_file(
            at(f"in/{next(file_numbers)}.csv"),
            ",".join(device_history.READING_COLUMNS),
            *lines,
        )

    return write_readings


def test_running_counts_are_complete_and_sorted_after_each_batch(spark, deliver, at):
    deliver(("b", "01", 1), ("a", "59.5", 1))
    query = devices.keep_window_counts(
        spark, at("in"), at("table"), at("progress"), "1 second"
    )
    try:
        query.processAllAvailable()
        counts_df = devices.read_window_counts(spark, at("table"))
        assert collect_window_rows(counts_df, "reading_count") == [
            ("b", 0, 1),
            ("a", 55, 1),
        ]
        deliver(("b", "04.999", ""), ("a", "00", 1), ("a", "never", 1))
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    counts_df = devices.read_window_counts(spark, at("table"))
    assert collect_window_rows(counts_df, "reading_count") == [
        ("a", 0, 1),
        ("b", 0, 2),
        ("a", 55, 1),
    ]
    assert query.exception() is None


def test_console_counts_support_files_without_temperature(spark, at):
    write_text_file(
        at("in/1.csv"),
        "device_id,device_model_id,building_area_id,ts",
        "a,m,hall,2024-03-11",
    )
    query = devices.show_window_counts(
        spark, at("in"), at("progress"), has_temperature=False
    )
    query.awaitTermination()
    assert query.lastProgress.sink.numOutputRows == 1


def test_emitted_partial_counts_are_final_and_evicted_from_state(spark, deliver, at):
    def run_stream():
        devices.append_count_pieces(
            spark, at("in"), at("out"), at("progress")
        ).awaitTermination()
        return sorted(
            collect_window_rows(spark.read.parquet(at("out")), "reading_count")
        )

    deliver(("a", "01.1", 1), ("a", "01.9", 1), ("a", "02", 1), ("a", "06.9", 1))
    assert run_stream() == [("a", 0, 2)]
    deliver(("a", "01.5", 1), ("a", "02.5", 1), ("a", "07", 1))
    assert run_stream() == [("a", 0, 2), ("a", 0, 2)]
    assert spark.read.format("statestore").load(at("progress")).count() == 2


def test_averages_resume_open_windows_without_duplicates(spark, deliver, at):
    def run_stream():
        query = devices.append_temperature_averages(
            spark, at("in"), at("out"), at("progress")
        )
        query.awaitTermination()
        return sorted(
            collect_window_rows(
                temperature.read_averages(spark, at("out")), "avg_temperature"
            )
        )

    deliver(("a", "00", "0.01"), ("a", "04", "0.02"), ("a", "10", "1"))
    assert run_stream() == [("a", 0, 0.015)]
    remove_last_commit(at("progress"))
    deliver(("a", "03", "85"), ("a", "11", "2"), ("b", "20", "0"))
    assert run_stream() == [("a", 0, 0.015), ("a", 10, 1.5)]
    assert spark.read.format("statestore").load(at("progress")).count() == 1


def test_late_readings_are_dropped_and_reported_per_delivery(spark, table, at):
    rows = [
        make_reading_row("a", 1),
        make_reading_row("a", 10),
        make_reading_row("a", 2, delivery=2),
    ]
    rows += [
        make_reading_row("a", 3, delivery=2),
        make_reading_row("b", 4.9, delivery=2),
    ]
    rows += [
        make_reading_row("b", 5, delivery=2),
        make_reading_row("b", 30, delivery=3),
    ]
    rows += [make_reading_row("a", 0, delivery=3)] * 50
    paths = {
        "output_path": at("out"),
        "report_path": at("report"),
        "progress": at("progress"),
    }
    process_delivery = partial(late_data.take_delivery, **paths)
    replay_deliveries(
        table(rows, DELIVERY_SCHEMA).coalesce(1), "delivery", process_delivery
    )
    report_rows = collect_rows(late_data.read_report(spark, at("report")))
    assert report_rows == [(1, 2, 0, 0, 2), (2, 4, 0, 3, 1), (3, 51, 0, 50, 1)]
    window_rows = collect_window_rows(
        devices.read_window_summaries(spark, at("out")), "reading_count"
    )
    assert sorted(window_rows) == [("a", 0, 1), ("a", 10, 1), ("b", 5, 1)]


def test_late_data_report_is_unchanged_by_batch_replay(spark, odd_tables, at):
    def run_and_remove_commit(stream_df):
        query = late_data.keep_report(stream_df, at("report"), at("progress"))
        query.awaitTermination()
        remove_last_commit(at("progress"))
        return query

    replay_deliveries(
        read_table(spark, odd_tables, "iot_readings"), "delivery", run_and_remove_commit
    )
    assert_matches_sql(
        late_data.read_report(spark, at("report")), DELIVERY_COUNTS_SQL, odd_tables
    )


def test_single_batch_table_rejects_stream_with_new_checkpoint(spark, deliver, at):
    deliver(("a", "01", 1))
    devices.keep_window_counts(
        spark, at("in"), at("table"), at("progress")
    ).awaitTermination()
    deliver(("b", "01", 1))
    with pytest.raises(StreamingQueryException, match="another stream"):
        devices.keep_window_counts(
            spark, at("in"), at("table"), at("afresh")
        ).awaitTermination()
    devices.keep_window_counts(
        spark, at("in"), at("table"), at("progress")
    ).awaitTermination()
    assert collect_window_rows(devices.read_window_counts(spark, at("table"))) == [
        ("a", 0),
        ("b", 0),
    ]


def test_coarse_mode_averages_rounded_temperatures_per_second(spark, deliver, at):
    deliver(
        ("a", "01.1", "0.5"),
        ("a", "01.9", "-3.47"),
        ("a", "02", "2.5"),
        ("a", "07", "9"),
    )
    paths = at("in"), at("out"), at("progress")
    devices.append_temperature_averages(
        spark, *paths, coarse_pieces=True
    ).awaitTermination()
    partial_averages = collect_window_rows(
        temperature.read_averages(spark, at("out")), "avg_temperature"
    )
    assert sorted(partial_averages) == [("a", 0, -1.0), ("a", 0, 3.0)]
    console_query = devices.show_count_pieces(spark, at("in"), at("console"))
    console_query.awaitTermination()
    assert console_query.lastProgress.sink.numOutputRows == 2


def test_archive_reads_each_batch_once(spark, table, at):
    for rows in (
        [make_reading_row("a", 1), make_reading_row("a", 9)],
        [make_reading_row("a", 1), make_reading_row(None, 2)],
    ):
        table(rows, DELIVERY_SCHEMA).write.parquet(at("in"), mode="append")
        stream_df = stream_parquet(spark, at("in"))
        query = device_history.archive_readings(
            stream_df, at("out"), at("bad"), at("progress")
        )
        query.awaitTermination()
        assert query.lastProgress.numInputRows == 2


@pytest.mark.parametrize("late_limit", [0, 1000])
def test_incremental_archive_matches_reference_sql(spark, odd_tables, at, late_limit):
    def start_query(stream_df):
        return device_history.archive_readings(
            stream_df, at("archive"), at("bad"), at("progress")
        )

    with patch.object(device_history, "_MOST_FINGERPRINTS_TO_BROADCAST", late_limit):
        replay_deliveries(
            read_table(spark, odd_tables, "iot_readings"), "delivery", start_query
        )
    archive_df = device_history.read_archive(spark, at("archive"))
    assert_matches_sql(archive_df, DISTINCT_READINGS_SQL, odd_tables)
    invalid_readings_sql = "SELECT device_id, delivery FROM iot_readings WHERE device_id IS NULL OR ts IS NULL"
    quarantined_df = spark.read.parquet(at("bad")).select("device_id", "delivery")
    assert_matches_sql(quarantined_df, invalid_readings_sql, odd_tables)


def test_archive_deduplicates_even_after_checkpoint_loss(spark, table, at):
    rows = [
        make_reading_row("a", 1),
        make_reading_row("a", 1),
        make_reading_row("a", 1, "2.00"),
        make_reading_row("a", 7200),
    ]
    table(rows, DELIVERY_SCHEMA).write.parquet(at("in"))
    for checkpoint_path in (at("first"), at("first"), at("second")):
        stream_df = stream_parquet(spark, at("in"))
        device_history.archive_readings(
            stream_df, at("out"), at("bad"), checkpoint_path
        ).awaitTermination()
        remove_last_commit(checkpoint_path)
        assert device_history.read_archive(spark, at("out")).count() == 3


def test_sessions_are_independent_of_delivery_order_and_batch_replay(spark, table, at):
    rng = random.Random(7)
    rows = [
        make_reading_row(
            rng.choice("abc"), rng.randrange(0, 3000, 20), delivery=rng.randrange(4)
        )
        for _ in range(200)
    ]
    table(rows, DELIVERY_SCHEMA).write.parquet(at("tables/iot_readings.parquet"))

    def run_and_remove_commit(stream_df):
        query = device_history.keep_sessions(stream_df, at("table"), at("progress"))
        query.awaitTermination()
        remove_last_commit(at("progress"))
        return query

    replay_deliveries(
        read_table(spark, at("tables"), "iot_readings"),
        "delivery",
        run_and_remove_commit,
    )
    sessions_df = device_history.read_sessions(spark, at("table"))
    assert_matches_sql(sessions_df, DEVICE_SESSIONS_SQL, at("tables"))
