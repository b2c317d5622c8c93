"""Filters, aggregations and activity reports for wiki edit events."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count_if,
    desc,
    lit,
    theta_sketch_agg,
    theta_sketch_estimate,
    when,
    xxhash64,
)

from millrace.functions.dates import floor_time, parse_utc_timestamp
from millrace.operators.ranking import top_rows
from millrace.reporting import Report, Tally, report_metrics
from millrace.sources.text_files import read_json_lines

# Edit schema as (column name, JSON field name, data type).
EDIT_FIELDS = (
    ("edit_time", "time", "string"),
    ("channel", "channel", "string"),
    ("user_name", "user", "string"),
    ("page", "page", "string"),
    ("page_namespace", "namespace", "string"),
    ("edit_comment", "comment", "string"),
    ("added", "added", "bigint"),
    ("deleted", "deleted", "bigint"),
    ("delta", "delta", "bigint"),
    ("is_anonymous", "isAnonymous", "boolean"),
    ("is_minor", "isMinor", "boolean"),
    ("is_new", "isNew", "boolean"),
    ("is_robot", "isRobot", "boolean"),
    ("is_unpatrolled", "isUnpatrolled", "boolean"),
    ("country_name", "countryName", "string"),
    ("country_iso_code", "countryIsoCode", "string"),
    ("region_name", "regionName", "string"),
    ("region_iso_code", "regionIsoCode", "string"),
    ("city_name", "cityName", "string"),
    ("metro_code", "metroCode", "bigint"),
)
UNITED_STATES = "United States"

# A sketch of 2^14 hashes is exact up to that many values and has a standard error of 0.8% beyond.
_SKETCH_LG_NOM_ENTRIES = 14


def read_edits(
    spark: SparkSession, path: str, quarantine_path: str | None = None
) -> DataFrame:
    """Read edits from JSON Lines files using the declared schema."""
    schema = ", ".join(f"`{field}` {data_type}" for _, field, data_type in EDIT_FIELDS)
    edits = read_json_lines(spark, path, schema, quarantine_path)
    return edits.toDF(*(name for name, _, _ in EDIT_FIELDS))


def write_edits(edits: DataFrame, path: str) -> None:
    """Write edits as JSON Lines files readable by :func:`read_edits`."""
    edits.select(
        *(col(name).alias(field) for name, field, _ in EDIT_FIELDS)
    ).write.json(path)


def filter_human_edits(edits: DataFrame, country: str = UNITED_STATES) -> DataFrame:
    """Return edits from the given country that are explicitly flagged as non-bot."""
    return edits.filter(_is_human_edit_from(country))


def count_edits_by_channel(edits: DataFrame) -> DataFrame:
    """Count edits per channel."""
    return edits.groupBy("channel").agg(F.count("*").alias("edit_count"))


def top_channels(edits: DataFrame, count: int = 10) -> DataFrame:
    """Rank the top channels by edit count, breaking ties by name with nulls last."""
    sort_order = [desc("edit_count"), asc_nulls_last("channel")]
    return top_rows(count_edits_by_channel(edits), sort_order, count)


def hourly_activity(edits: DataFrame) -> DataFrame:
    """Count human and bot edits and characters added and deleted, per channel and UTC hour."""
    hour = floor_time(parse_utc_timestamp(col("edit_time")), 3600)
    return edits.groupBy("channel", hour.alias("edit_hour")).agg(
        F.count("*").alias("edit_count"),
        count_if(col("is_robot")).alias("robot_edits"),
        count_if(~col("is_robot")).alias("human_edits"),
        count_if(_is_human_edit_from(UNITED_STATES)).alias("human_us_edits"),
        coalesce(F.sum("added"), lit(0)).alias("added"),
        coalesce(F.sum("deleted"), lit(0)).alias("deleted"),
    )


def channel_reach(edits: DataFrame) -> DataFrame:
    """Estimate distinct editor and page counts per channel, shuffling only sketches."""
    return edits.groupBy("channel").agg(
        F.count("*").alias("edit_count"),
        _estimate_distinct_count("user_name").alias("editors"),
        _estimate_distinct_count("page").alias("pages"),
    )


def store_human_edits(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    country: str = UNITED_STATES,
    quarantine_path: str | None = None,
) -> Report:
    """Write human edits from the given country to Parquet, overwriting existing output.

    Malformed JSON lines are appended to ``quarantine_path``, or fail the job if it is not set.
    """
    counter = Tally()
    edits = counter.watch(read_edits(spark, input_path, quarantine_path), "rows_read")
    human_edits = counter.watch(filter_human_edits(edits, country), "rows_kept")
    human_edits.write.parquet(output_path, mode="overwrite")
    return report_metrics("wiki.store_human_edits", **counter.counts())


def store_channel_counts(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    quarantine_path: str | None = None,
) -> Report:
    """Write edit counts per channel to Parquet, overwriting existing output.

    Malformed JSON lines are appended to ``quarantine_path``, or fail the job if it is not set.
    """
    counter = Tally()
    counts = count_edits_by_channel(read_edits(spark, input_path, quarantine_path))
    counts = counter.watch(counts, "rows_written", rows_read=col("edit_count"))
    counts.write.parquet(output_path, mode="overwrite")
    return report_metrics("wiki.store_channel_counts", **counter.counts())


def _is_human_edit_from(country: str) -> Column:
    return ~col("is_robot") & (col("country_name") == country)


def _estimate_distinct_count(column: str) -> Column:
    # Theta sketches are insensitive to row order and duplicates. They skip empty strings, so
    # hash the values first.
    hashed = when(col(column).isNotNull(), xxhash64(column))
    return F.round(
        theta_sketch_estimate(theta_sketch_agg(hashed, _SKETCH_LG_NOM_ENTRIES))
    ).cast("bigint")
