"""The ``millrace`` CLI, with one subcommand per job.

Each job's options are generated from its function signature, and its help text from its docstring.
"""

import argparse
import datetime
import inspect
import json
from collections.abc import Callable, Mapping, Sequence
from functools import partial
from types import UnionType
from typing import Any, get_args, get_origin

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from millrace.jobs import JOBS, READERS
from millrace.session import build_session
from millrace.sources.csv_files import read_csv
from millrace.sources.database import Database, configured_database
from millrace.sources.tables import read_parquet
from millrace.sources.text_files import read_json_lines
from millrace.sources.topics import Topic, topic_at

_SESSION_PROVIDERS = {SparkSession: lambda spark: spark, Database: configured_database}
_TEXT_PARSERS = {datetime.date: datetime.date.fromisoformat}
_READERS_BY_PREFIX = {
    "parquet": read_parquet,
    "csv": read_csv,
    "csv-lines": partial(read_csv, single_line=True),
    "json": read_json_lines,
    "table": SparkSession.table,
}

_DESCRIPTION = (
    "Run a data job on Apache Spark. Rows that are not in the format that an option expects can be "
    "given as parquet:PATH, csv:PATH, json:PATH or table:DATABASE.NAME. With csv-lines:PATH, large "
    "CSV files without line breaks in their values are split over many tasks."
)


def main(
    argv: Sequence[str] | None = None,
    jobs: Mapping[str, Callable] = JOBS,
    name: str = "millrace",
) -> None:
    """Parse the command-line arguments and run the selected job."""
    options = vars(build_parser(jobs, name).parse_args(argv))
    job = jobs[options["job"]]
    spark = build_session(
        f"{name} {options['job']}", options["master"], dict(options["conf"])
    )
    job_kwargs = {
        parameter.name: _resolve_argument(spark, parameter, options.get(parameter.name))
        for parameter in inspect.signature(job).parameters.values()
    }
    match result := job(**job_kwargs):
        case StreamingQuery():
            result.awaitTermination()
        case DataFrame() if options["save"]:
            result.write.parquet(options["save"], mode="errorifexists")
        case DataFrame():
            result.show(options["show"], truncate=False)
        case dict() | list():
            print(json.dumps(result))


def build_parser(
    jobs: Mapping[str, Callable] = JOBS, program: str = "millrace"
) -> argparse.ArgumentParser:
    """Build the argument parser, with one subparser per job."""
    parser = argparse.ArgumentParser(program, description=_DESCRIPTION)
    parser.add_argument("--master", help="Spark master, unless spark-submit names it")
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        type=_parse_setting,
        help="a Spark setting, as KEY=VALUE",
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs.items():
        subparser = subparsers.add_parser(
            name,
            help=_get_docstring_summary(job),
            description=inspect.getdoc(job),
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        signature = inspect.signature(job)
        for parameter in signature.parameters.values():
            if _get_parameter_type(parameter) not in _SESSION_PROVIDERS:
                subparser.add_argument(
                    f"--{parameter.name.replace('_', '-')}",
                    **_build_option_kwargs(parameter),
                )
        if signature.return_annotation is DataFrame:
            subparser.add_argument(
                "--save", metavar="PATH", help="new Parquet folder for the result"
            )
            subparser.add_argument(
                "--show", type=int, default=20, help="rows to print otherwise"
            )
    return parser


def _build_option_kwargs(parameter: inspect.Parameter) -> dict[str, Any]:
    """Build the ``add_argument`` keyword arguments for a job parameter."""
    parameter_type = _get_parameter_type(parameter)
    if parameter.default is parameter.empty:
        kwargs = {"required": True}
    else:
        kwargs = {"default": parameter.default, "help": "default: %(default)s"}
    if opener := _get_opener(parameter):
        return kwargs | {"metavar": "LOCATION", "help": _get_docstring_summary(opener)}
    if parameter_type is bool:
        return kwargs | {"action": argparse.BooleanOptionalAction}
    if get_origin(parameter_type) is Sequence:
        (parameter_type,) = get_args(parameter_type)
        kwargs["nargs"] = "*"
    return kwargs | {"type": _TEXT_PARSERS.get(parameter_type, parameter_type)}


def _resolve_argument(
    spark: SparkSession, parameter: inspect.Parameter, cli_value: Any
) -> Any:
    if provider := _SESSION_PROVIDERS.get(_get_parameter_type(parameter)):
        return provider(spark)
    if _get_parameter_type(parameter) is DataFrame:
        prefix, _, location = cli_value.partition(":")
        if location and prefix in _READERS_BY_PREFIX:
            return _READERS_BY_PREFIX[prefix](spark, location)
    opener = _get_opener(parameter)
    return opener(spark, cli_value) if opener else cli_value


def _get_opener(
    parameter: inspect.Parameter,
) -> Callable[[SparkSession, str], Any] | None:
    """Return the function that opens a location for a DataFrame or Topic parameter, else None."""
    if _get_parameter_type(parameter) is DataFrame:
        return READERS.get(parameter.name, read_parquet)
    return topic_at if _get_parameter_type(parameter) is Topic else None


def _get_parameter_type(parameter: inspect.Parameter) -> Any:
    """Return a parameter's annotated type, or the first member if it is a union."""
    annotation = parameter.annotation
    return get_args(annotation)[0] if isinstance(annotation, UnionType) else annotation


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0].replace("``", "")


def _parse_setting(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value
