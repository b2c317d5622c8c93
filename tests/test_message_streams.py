"""Message and hire streams resume without data loss or duplicates. All test data is synthetic."""

from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException
from millrace.streaming import hires
from tests.support import remove_last_commit, write_text_file, collect_rows


def write_hires_file(path, *hire_times):
    header = "employee_id,department_name,name,last_name,hire_timestamp"
    write_text_file(
        path, header, *(f"1,Ops,Ann,Lee,2024-01-08 {time}" for time in hire_times)
    )


def test_large_teams_stream_reads_one_file_per_batch_and_counts_late_rows(spark, at):
    for file_index, time in enumerate(["08:00:00", "17:00:00", "08:00:00"]):
        write_hires_file(at(f"in/{file_index}.csv"), time)
    query = hires.keep_large_teams(spark, at("in"), at("table"), at("progress"))
    query.awaitTermination()
    assert [batch.numInputRows for batch in query.recentProgress] == [1, 1, 1]
    hire_time = datetime(2024, 1, 8, 8)
    with pytest.raises(StreamingQueryException, match="another stream"):
        hires.keep_large_teams(
            spark, at("in"), at("table"), at("afresh")
        ).awaitTermination()
    assert collect_rows(hires.read_large_teams(spark, at("table"))) == [
        ("Ops", hire_time, 2, hire_time)
    ]


def test_finalized_teams_are_appended_once_and_evicted_from_state(spark, at):
    def run_stream():
        hires.append_large_teams(
            spark, at("in"), at("out"), at("progress")
        ).awaitTermination()
        teams = hires.read_appended_teams(spark, at("out"))
        return collect_rows(
            teams.selectExpr("minute(hire_timestamp)", "employee_count")
        )

    write_hires_file(at("in/1.csv"), "08:00:00", "08:00:00", "08:01:00", "08:10:00")
    assert run_stream() == [(0, 2)]
    remove_last_commit(at("progress"))
    write_hires_file(at("in/2.csv"), "08:00:00", "08:01:00", "08:01:00", "08:30:00")
    assert run_stream() == [(0, 2), (1, 3)]
    assert spark.read.format("statestore").load(at("progress")).count() == 1


def test_hires_in_same_finalized_window_are_grouped_into_one_team(spark, at):
    write_hires_file(at("in/1.csv"), "08:00:00", "08:09:59", "08:10:00")
    write_hires_file(at("in/2.csv"), "08:21:00", "08:22:00", "08:30:00")
    paths = at("in"), at("out"), at("progress")
    hires.append_large_teams(spark, *paths, window="10 minutes").awaitTermination()
    assert collect_rows(hires.read_appended_teams(spark, at("out"))) == [
        ("Ops", datetime(2024, 1, 8, 8), 2, datetime(2024, 1, 8, 8, 9, 59))
    ]
