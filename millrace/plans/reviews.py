"""Load business reviews and enrich them with calendar attributes."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    extract,
    lit,
    weekday,
    weekofyear,
    when,
)

from millrace.functions.dates import calendar_columns, leading_date
from millrace.operators.columns import with_column_once
from millrace.sources.catalog import save_table
from millrace.sources.text_files import read_json_lines

# Schema of a review record in the JSON Lines source files.
REVIEW_FILE_SCHEMA = (
    "review_id string, user_id string, business_id string, stars double, text string, "
    "date string, cool bigint, funny bigint, useful bigint"
)
WEEKDAYS = (
    "monday",
    "tuesday",
    "wednesday",
    "thursday",
    "friday",
    "saturday",
    "sunday",
)

_COLUMN_RENAMES = {"text": "review_text", "date": "review_date"}


def read_reviews(spark: SparkSession, path: str) -> DataFrame:
    """Read reviews from JSON Lines files using an explicit schema."""
    return read_json_lines(spark, path, REVIEW_FILE_SCHEMA).withColumnsRenamed(
        _COLUMN_RENAMES
    )


def write_reviews(reviews: DataFrame, path: str) -> None:
    """Write reviews as JSON Lines files in the format :func:`read_reviews` expects."""
    inverse_renames = {column: field for field, column in _COLUMN_RENAMES.items()}
    reviews.withColumnsRenamed(inverse_renames).write.json(path)


def review_day() -> Column:
    """Parse ``review_date`` as a date, returning null if it does not start with a valid date."""
    return leading_date(col("review_date"))


def filter_dated_reviews(reviews: DataFrame) -> DataFrame:
    """Filter to reviews with a valid date and add the parsed date as ``day``."""
    return with_column_once(reviews, "day", review_day()).filter(col("day").isNotNull())


def valid_stars() -> Column:
    """Return the star rating if it is between 1 and 5 inclusive, otherwise null."""
    return when(col("stars").between(1, 5), col("stars"))


def with_calendar(reviews: DataFrame) -> DataFrame:
    """Add the year, month, day, month name, weekday and ISO week of each review."""
    return reviews.withColumns(calendar_columns(review_day()))


def save_calendar_table(
    spark: SparkSession, input_path: str, database: str, files: int = 5
) -> DataFrame:
    """Read review files, add calendar columns and overwrite the ``reviews`` catalog table.

    The output is repartitioned into ``files`` evenly sized files. Pass 0 to keep the input
    partitioning and avoid a shuffle, which suits large inputs.
    """
    enriched_df = with_calendar(read_reviews(spark, input_path))
    return save_table(
        enriched_df.repartition(files) if files else enriched_df, database, "reviews"
    )


def weekday_counts(reviews: DataFrame) -> DataFrame:
    """Count reviews per ISO week, with one column for each day of the week."""
    day = col("day")
    by_week = filter_dated_reviews(reviews).groupBy(
        extract(lit("YEAROFWEEK"), day).alias("week_year"),
        weekofyear(day).alias("weekofyear"),
    )
    return by_week.agg(
        *(
            count_if(weekday(day) == index).alias(name)
            for index, name in enumerate(WEEKDAYS)
        ),
        count("*").alias("review_count"),
    )
