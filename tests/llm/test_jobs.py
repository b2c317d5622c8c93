"""CLI tests for the corpus jobs."""

import pytest

from millrace.cli import build_parser, main
from millrace.llm.jobs import JOBS
from tests.support import collect_rows


def test_every_job_prints_help(capsys):
    parser = build_parser(JOBS, "corpus")
    for name in JOBS:
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([name, "--help"])
        assert f"usage: corpus {name}" in capsys.readouterr().out


def test_token_write_read_round_trip(spark, table, token_ids, at):
    table([(7, "Hello there")], "doc_id int, text string").write.parquet(at("in"))
    main(["write-tokens", "--documents", at("in"), "--path", at("store")], JOBS)
    main(["read-tokens", "--path", at("store"), "--save", at("out")], JOBS)
    assert collect_rows(spark.read.parquet(at("out"))) == [
        (7, 0, 3, token_ids("Hello there"))
    ]
