"""Schema export and business table upserts for the business directory's JSON Lines dumps.

Dumps are read as raw lines so that malformed records can be skipped or preserved unchanged.
"""

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, struct, when

from millrace.functions.json_values import json_number, json_string
from millrace.operators.json_objects import with_json_object
from millrace.operators.json_schema import infer_schema, member_types
from millrace.reporting import Report, Tally, report_metrics
from millrace.sources import filesystem
from millrace.sources.tables import as_table
from millrace.sources.text_files import read_lines
from millrace.sources.versioned import MergedTable
from millrace.workspace import short_lived_folders

BUSINESS_SCHEMA = (
    "business_id string, business_name string, city string, categories string, latitude double, "
    "longitude double, first_dump_no int, last_dump_no int"
)

_ATTRIBUTE_COLUMNS = ("business_name", "city", "categories", "latitude", "longitude")


def read_business_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read dump files as one ``json_line`` per row."""
    return read_lines(spark, path, "json_line")


def export_schema(spark: SparkSession, input_path: str, schema_path: str) -> DataFrame:
    """Infer the nested schema, write it as indented JSON and return its field paths and types.

    The schema can be loaded with ``StructType.fromJson``. Fails if the file exists.
    """
    if filesystem.exists(spark, schema_path):
        raise FileExistsError(schema_path)
    with short_lived_folders(spark):
        schema = infer_schema(read_business_lines(spark, input_path), "json_line")
    filesystem.write_new_file(
        spark, schema_path, json.dumps(schema.jsonValue(), indent=2) + "\n"
    )
    return as_table(
        spark, list(member_types(schema).items()), "path string, data_type string"
    )


def read_businesses(spark: SparkSession, table_path: str) -> DataFrame:
    """Read the latest version of every business. The result is empty before the first dump."""
    table = MergedTable(spark, table_path, _get_latest_versions)
    return table.read() if table.exists() else as_table(spark, [], BUSINESS_SCHEMA)


def merge_dump(
    lines: DataFrame, dump_no: int, table_path: str, quarantine_path: str
) -> Report:
    """Upsert one dump into the business table and quarantine invalid lines.

    All attributes of a business come from its latest dump; duplicates within a dump resolve to the
    line that sorts last. Merges are idempotent and order-independent. Re-merging a dump overwrites
    its quarantined lines.
    """
    parsed = _parse_business_lines(lines).persist()
    is_valid = col("business_id").isNotNull()
    counter = Tally()
    try:
        reason = when(col("is_object"), "no_business_id").otherwise("no_json_object")
        observed = counter.watch(parsed, "lines_read", lines_rejected=~is_valid)
        rejected = observed.filter(~is_valid).select(
            reason.alias("reason"), "json_line"
        )
        rejected.write.parquet(f"{quarantine_path}/dump_no={dump_no}", mode="overwrite")
        table = MergedTable(lines.sparkSession, table_path, _get_latest_versions)
        table.merge(_deduplicate_dump(parsed.filter(is_valid), dump_no))
    finally:
        parsed.unpersist()
    return report_metrics("businesses.merge_dump", dump_no=dump_no, **counter.counts())


def _parse_business_lines(lines: DataFrame) -> DataFrame:
    parsers = dict.fromkeys(["business_id", "name", "city", "categories"], json_string)
    parsers |= dict.fromkeys(["latitude", "longitude"], json_number)
    return (
        with_json_object(lines, "business", col("json_line"), parsers)
        .select(
            "business.*", col("business").isNotNull().alias("is_object"), "json_line"
        )
        .withColumnRenamed("name", "business_name")
    )


def _deduplicate_dump(valid_records: DataFrame, dump_no: int) -> DataFrame:
    last_record = max_by(struct(*_ATTRIBUTE_COLUMNS), "json_line").alias("last")
    deduplicated = (
        valid_records.groupBy("business_id")
        .agg(last_record)
        .select("business_id", "last.*")
    )
    return deduplicated.withColumns(
        {"first_dump_no": lit(dump_no), "last_dump_no": lit(dump_no)}
    )


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    merged = versions.groupBy("business_id").agg(
        max_by(struct(*_ATTRIBUTE_COLUMNS), "last_dump_no").alias("latest"),
        F.min("first_dump_no").alias("first_dump_no"),
        F.max("last_dump_no").alias("last_dump_no"),
    )
    return merged.select("business_id", "latest.*", "first_dump_no", "last_dump_no")
