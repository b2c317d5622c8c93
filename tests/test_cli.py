"""Tests for mapping CLI options to job arguments."""

import json
import os
import subprocess
import sys

import pytest

from millrace.cli import build_parser, main
from millrace.jobs import JOBS
from millrace.sources.catalog import create_scratch_database
from millrace.sources.database import get_or_create_database
from tests.support import write_text_file, collect_rows, settings


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Return a function that runs a command and returns its stdout. ``~`` expands to tmp_path."""

    def run_command(command: str) -> str:
        main(command.replace("~", str(tmp_path)).split())
        return capsys.readouterr().out

    return run_command


def test_every_job_prints_help(capsys):
    parser = build_parser()
    for job_name in JOBS:
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([job_name, "--help"])
        assert f"usage: millrace {job_name}" in capsys.readouterr().out


def test_reports_missing_required_option(capsys):
    with pytest.raises(SystemExit, match="2"):
        main(["bank-ingest", "--input-path", "somewhere"])
    assert "required: --output-path" in capsys.readouterr().err


def test_results_are_shown_or_saved(spark, run, at):
    write_text_file(at("texts/1.txt"), "to be or", "not to be")
    assert "|to  |2         |" in run("words-count --path ~/texts")
    run("words-count --path ~/texts --save ~/counts")
    assert dict(collect_rows(spark.read.parquet(at("counts")))) == {
        "to": 2,
        "be": 2,
        "or": 1,
        "not": 1,
    }


def test_parses_date_options_and_prints_report(run, at):
    body = '{"rates": {"SGD": 2, "USD": 1}}'
    snapshot = {
        "run_date": "2015-01-05",
        "fetched_at": "2015-01-05T00:10:00Z",
        "body": body,
    }
    write_text_file(at("landing/1.json"), json.dumps(snapshot))
    path_options = "--landing ~/landing --rates-path ~/rates"
    run(f"fx-backfill {path_options} --dates 2015-01-04 2015-01-05")
    stdout = run(
        f"fx-daily {path_options} --errors-path ~/errors --run-date 2015-01-05"
    )
    assert json.loads(stdout) == {"run_date": "2015-01-05", "record_count": 2}


def test_reads_inputs_in_default_format_and_awaits_streams(run, at):
    write_text_file(
        at("flights/1.csv"), ",Year,UniqueCarrier", "7,2015,Q1A", "8,2003,Q1A"
    )
    assert "|UniqueCarrier|3 " in run("flights-profile --records ~/flights")
    run("airline-publish --input-path ~/flights --topic ~/log#flights")
    assert "|Q1A    |2 " in run("airline-count-carriers --topic ~/log#flights")
    assert "|Q1A    |1 " in run("flights-carrier-totals --flights ~/flights")
    options = "--topic ~/log#flights --output-path ~/csv --progress ~/progress"
    run(f"messages-to-csv {options} --keyword 2003")
    assert "2003" in run("words-count --path ~/csv")


def test_layout_accepts_any_columns_and_reads_partition_values_as_strings(
    spark, run, at
):
    write_text_file(
        at("flights/1.csv"), "Year,Tail.Num,UniqueCarrier", "2015,N1,007", "2003,N2,007"
    )
    run(
        "flights-layout --flights ~/flights --output-path ~/layout --by flight_year carrier"
    )
    run("flights-read-layout --path ~/layout --year 2015 --save ~/2015")
    assert collect_rows(spark.read.parquet(at("2015"))) == [("N1", "2015", "007")]
    assert "|007    |1 " in run("flights-carrier-totals --flights ~/layout")


def test_late_readings_are_counted_individually(spark, run, at):
    path_options = "--output-path ~/out --report-path ~/report --progress ~/progress"
    for delivery, row_count, epoch_seconds in ((1, 1, 60), (2, 50, 1)):
        spark.range(row_count).selectExpr(
            "'a' AS device_id",
            "1.0 AS temperature",
            f"timestamp_seconds({epoch_seconds}) AS ts",
            f"{delivery} AS delivery",
        ).write.parquet(at("in"), mode="append")
        stdout = run(f"devices-take-delivery --stream ~/in {path_options}")
    assert "|2|50|0|50|0|" in stdout.replace(" ", "")


def test_partitions_rows_with_and_without_currency(spark, run, at):
    write_text_file(at("in/1.csv"), "txn_ref,withdrawal_currency", "1,USD", "2, ")
    run("bank-store-sides --statement csv-lines:~/in --output-path ~/sides")
    assert collect_rows(spark.read.parquet(at("sides/side=with_currency"))) == [
        ("1", "USD")
    ]
    assert collect_rows(spark.read.parquet(at("sides/side=without_currency"))) == [
        ("2", None)
    ]


def test_flattens_arbitrary_json(run, at):
    write_text_file(at("in.json"), '{"a": {"b": [1, 2]}}')
    assert "|a_b|\n+---+\n|1  |\n|2  |" in run("tables-flatten --rows json:~/in.json")


def test_uses_jdbc_url_from_session_config(spark, run, at):
    write_text_file(at("flights/1.csv"), "Year,UniqueCarrier", "2015,Q1A", "2003,Q1A")
    with settings(
        spark, {"spark.millrace.jdbc.url": get_or_create_database(spark).url}
    ):
        run("airline-warehouse-load --input-path ~/flights")
        assert "|2        |" in run("airline-warehouse-count")


def test_input_prefix_selects_file_format_or_catalog_table(spark, run, at):
    # The customer record is synthetic test data.
    write_text_file(
        at("landed/1.csv"), "customer_id,email_address,contact_number", "1,a@shop,123.5"
    )
    database = create_scratch_database(spark, "shop")
    options = f"--database {database} --name customers --quarantine-path ~/rejected"
    assert (
        json.loads(run(f"shop-load --source csv:~/landed {options}"))["rows_loaded"]
        == 1
    )
    assert "|a@shop.com" in run(
        f"customers-email-preview --customers table:{database}.customers"
    )


@pytest.mark.parametrize(
    "job",
    [
        "categories-dimension --input-path lines --database test",
        "products-ratings --products documents --database test",
        "businesses-schema --input-path names --schema-path schema.json",
    ],
)
def test_preserves_non_ascii_json_without_utf8_locale(spark, table, tmp_path, at, job):
    document = '{"categories": "Café", "reviews": [{"review": "Café"}]}'
    write_text_file(at("lines/1.json"), document)
    write_text_file(at("names/1.json"), '{"Café": 1}')
    table([(1, document)], "product_id int, product_details string").write.parquet(
        at("documents")
    )
    command = f"-m millrace --master local[2] {job} --save result"
    environment = {
        **os.environ,
        "LC_ALL": "POSIX",
        "PYTHONPATH": os.pathsep.join(sys.path),
    }
    subprocess.run(
        [sys.executable, *command.split()], cwd=tmp_path, env=environment, check=True
    )
    assert "Café" in tuple(spark.read.parquet(at("result")).first())
