"""Business directory jobs on the ``business_lines`` and ``reviews`` tables."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set

from millrace.plans import businesses, categories, reviews, star_model
from millrace.plans.adjusted_ratings import adjusted_ratings
from millrace.sources.catalog import create_scratch_database
from millrace.sources.tables import read_table
from millrace.sources.text_files import write_json_texts
from millrace.workspace import new_scratch_path


def business_schema_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the schema of the business files and return its field names and types."""
    schema_path = f"{new_scratch_path(spark, 'schema')}/businesses.json"
    return businesses.export_schema(
        spark, _write_business_files(spark, data_dir), schema_path
    )


def businesses_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each dump in order and return the current businesses table."""
    output_path = new_scratch_path(spark, "businesses")
    quarantine_path = new_scratch_path(spark, "quarantine")
    for dump_no, lines in _iter_dumps(spark, data_dir):
        businesses.merge_dump(lines, dump_no, output_path, quarantine_path)
    return businesses.read_businesses(spark, output_path)


def category_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the category dimension to the catalog and return it, with ids in name order."""
    database = create_scratch_database(spark, "directory")
    return categories.save_dimension(
        spark, _write_business_files(spark, data_dir), database
    )


def business_category_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the business-to-category bridge table to the catalog and return it."""
    database = create_scratch_database(spark, "directory")
    return categories.save_bridge(
        spark, _write_business_files(spark, data_dir), database
    )


def category_dimension_untrimmed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the bridge table without trimming categories and return it with category names."""
    database = create_scratch_database(spark, "directory")
    categories.save_bridge(
        spark, _write_business_files(spark, data_dir), database, trim=False
    )
    return categories.named_bridge(spark, database)


def category_dimension_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally load each dump into the category dimension and return the result."""
    output_path = new_scratch_path(spark, "categories")
    for dump_no, lines in _iter_dumps(spark, data_dir):
        categories.extend_dimension(lines, dump_no, output_path)
    return categories.read_extended_dimension(spark, output_path)


def category_monthly_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the review count and average rating per category and month."""
    return categories.monthly_ratings(
        _read_business_lines(spark, data_dir), _read_reviews(spark, data_dir)
    )


def category_top_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most reviewed businesses in each category."""
    return categories.top_businesses(
        _read_business_lines(spark, data_dir), _read_reviews(spark, data_dir)
    )


def category_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each category to a cluster of frequently co-occurring categories."""
    return categories.families(_read_business_lines(spark, data_dir))


def reviews_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save reviews with calendar columns as a catalog table and return it."""
    input_path = new_scratch_path(spark, "review-files")
    reviews.write_reviews(_read_reviews(spark, data_dir), input_path)
    return reviews.save_calendar_table(
        spark, input_path, create_scratch_database(spark, "directory"), files=0
    )


def reviews_weekday_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reviews per ISO week and day of the week."""
    return reviews.weekday_counts(_read_reviews(spark, data_dir))


def business_adjusted_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each business's rating adjusted for user bias."""
    return adjusted_ratings(_read_reviews(spark, data_dir))


def review_stars_from_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict star ratings from the text of unrated and held-out reviews."""
    output_path = new_scratch_path(spark, "predicted-stars")
    star_model.rate_reviews(_read_reviews(spark, data_dir), output_path)
    return spark.read.parquet(output_path).select("review_id", "predicted_stars")


def _read_business_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "business_lines")


def _read_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "reviews")


def _write_business_files(spark: SparkSession, data_dir: str) -> str:
    path = new_scratch_path(spark, "business-files")
    write_json_texts(_read_business_lines(spark, data_dir), "json_line", path)
    return path


def _iter_dumps(spark: SparkSession, data_dir: str) -> Iterator[tuple[int, DataFrame]]:
    lines = _read_business_lines(spark, data_dir)
    (dump_numbers,) = lines.agg(collect_set("dump_no")).first()
    for dump_no in sorted(dump_numbers):
        yield dump_no, lines.filter(col("dump_no") == dump_no)
