"""File-based tests for the wiki, taxi and staff jobs. All personal data is synthetic."""

import json
from datetime import datetime

from millrace.plans import staff, taxi, wiki
from tests.support import list_data_files, write_text_file, collect_rows


def test_wiki_jobs_report_row_counts_and_overwrite_output(spark, at):
    edit = {"channel": "#en", "isRobot": False, "countryName": "United States"}
    edits = [edit, edit, edit | {"isRobot": True}, {"channel": "#de"}]
    write_text_file(at("in/1.json"), *map(json.dumps, edits))
    for _ in range(2):
        edit_metrics = wiki.store_human_edits(spark, at("in"), at("human"))
        channel_metrics = wiki.store_channel_counts(spark, at("in"), at("counts"))
    assert edit_metrics == {"rows_read": 4, "rows_kept": 2}
    assert channel_metrics == {"rows_read": 4, "rows_written": 2}
    assert spark.read.parquet(at("human")).count() == 2
    assert collect_rows(spark.read.parquet(at("counts"))) == [("#de", 1), ("#en", 3)]


def test_taxi_report_excludes_boundary_values_and_returns_output_summary(
    spark, table, at
):
    time = datetime(2024, 1, 1)
    rows = [(1, time, 3, 1.5), (2, time, 2, 9), (3, time, 3, 1), (4, time, None, 9)]
    schema = "tpep_pickup_datetime timestamp_ntz, passenger_count double"
    table(rows, f"VendorID bigint, {schema}, total_amount double").write.parquet(
        at("in")
    )
    for _ in range(2):
        summary = taxi.report_multi_passenger_trips(spark, at("in"), at("out"))
    expected = table([(1, time, 3)], f"vendor_id bigint, {schema}")
    assert summary == {"schema": expected.schema.simpleString(), "row_count": 1}
    assert collect_rows(spark.read.parquet(at("out"))) == collect_rows(expected)
    assert collect_rows(taxi.paid_fares(taxi.read_trips(spark, at("in")))) == [
        (1, 1.5),
        (2, 9),
        (4, 9),
    ]


def test_adult_export_appends_from_lists_or_dataframes_and_registers_view(
    spark, table, at
):
    employees = [(1, "Ann", 18), (1, "Bo", 17), (2, "Cy", 40)]
    departments = [(1, "Ops")]
    staff.export_adult_employees(spark, employees, departments, at("out"))
    staff.export_adult_employees(
        spark,
        table([(1, "Di", 30)], staff.EMPLOYEE_SCHEMA),
        departments,
        at("out"),
        view="adults",
    )
    lines = [
        line
        for path in list_data_files(at("out"))
        for line in path.read_text().splitlines()
    ]
    assert sorted(lines) == ['"Ann","18","1","Ops"', '"Di","30","1","Ops"']
    assert collect_rows(spark.sql("SELECT employee_name FROM adults")) == [("Di",)]
