"""Business categories: the dimension table, the business bridge table and per-category reports.

A business lists its categories in one comma-separated string. All functions take the raw
``json_line`` rows from :func:`millrace.plans.businesses.read_business_lines`.
"""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    coalesce,
    col,
    desc,
    explode,
    lit,
    month,
    split,
    try_divide,
    year,
)

from millrace.functions.json_values import json_string
from millrace.operators.components import connected_components
from millrace.operators.cooccurrence import find_cooccurrence_links
from millrace.operators.joins import balanced_join
from millrace.operators.json_objects import with_json_object
from millrace.operators.ranking import top_per_group, with_dense_ids
from millrace.plans.businesses import read_business_lines
from millrace.plans.reviews import filter_dated_reviews, valid_stars
from millrace.sources.catalog import qualified_name, save_table
from millrace.sources.tables import as_table
from millrace.sources.versioned import VersionedTable
from millrace.workspace import materialize, short_lived_folders


def explode_categories(lines: DataFrame, trim: bool = True) -> DataFrame:
    """Explode each line's category list into (``business_id``, ``category``) rows.

    With ``trim``, categories are trimmed and empty ones are dropped. Otherwise all are kept as is.
    """
    parsers = dict.fromkeys(["business_id", "categories"], json_string)
    businesses = with_json_object(lines, "business", col("json_line"), parsers)
    exploded = businesses.select(
        "business.business_id",
        explode(split("business.categories", ",")).alias("category"),
    )
    if not trim:
        return exploded
    return exploded.withColumn("category", F.trim("category")).filter(
        col("category") != ""
    )


def extract_memberships(lines: DataFrame) -> DataFrame:
    """Return the distinct (business, category) pairs across all lines."""
    return explode_categories(lines).filter(col("business_id").isNotNull()).distinct()


def build_category_dimension(categories: DataFrame, first_id: int = 1) -> DataFrame:
    """Assign consecutive ids to the distinct ``category`` values, in code point order."""
    dimension = with_dense_ids(
        categories.select("category").distinct(), "category_id", ["category"], first_id
    )
    return dimension.withColumn("category_id", col("category_id").cast("int"))


def save_dimension(
    spark: SparkSession, input_path: str, database: str, trim: bool = True
) -> DataFrame:
    """Overwrite the ``categories`` catalog table with the categories in the business files."""
    exploded = explode_categories(read_business_lines(spark, input_path), trim)
    return save_table(build_category_dimension(exploded), database, "categories")


def save_bridge(
    spark: SparkSession, input_path: str, database: str, trim: bool = True
) -> DataFrame:
    """Overwrite ``categories`` and the ``business_category`` bridge (one row per list entry)."""
    with short_lived_folders(spark):
        exploded = materialize(
            explode_categories(read_business_lines(spark, input_path), trim), "listings"
        )
        dimension = save_table(
            build_category_dimension(exploded), database, "categories"
        )
        bridge = balanced_join(exploded, dimension, ["category"]).select(
            "business_id", "category_id"
        )
        return save_table(bridge, database, "business_category")


def named_bridge(spark: SparkSession, database: str) -> DataFrame:
    """Read the bridge table joined with the category names from the dimension table."""
    bridge = spark.table(qualified_name(database, "business_category"))
    joined = balanced_join(
        bridge, spark.table(qualified_name(database, "categories")), ["category_id"]
    )
    return joined.select("business_id", "category_id", "category")


def extend_dimension(lines: DataFrame, dump_no: int, table_path: str) -> None:
    """Add a dump's new categories to the stored dimension, preserving existing ids.

    The merge is idempotent, and an interrupted merge leaves the dimension unchanged.
    """
    spark = lines.sparkSession
    existing = read_extended_dimension(spark, table_path)
    incoming = explode_categories(lines).select("category").distinct()
    new_categories = build_category_dimension(
        incoming.join(existing, "category", "left_anti"), first_id=existing.count() + 1
    )
    extended = existing.unionByName(
        new_categories.withColumn("first_dump_no", lit(dump_no))
    )
    VersionedTable(spark, table_path).replace(extended)


def read_extended_dimension(spark: SparkSession, table_path: str) -> DataFrame:
    """Read the dimension maintained by :func:`extend_dimension`; empty before the first dump."""
    table = VersionedTable(spark, table_path)
    if table.exists():
        return table.read()
    return as_table(spark, [], "category_id int, category string, first_dump_no int")


def monthly_ratings(lines: DataFrame, reviews: DataFrame) -> DataFrame:
    """Compute the review count, reviewed business count and average stars per category and month.

    Reviews are pre-aggregated per business and month to avoid skew from popular businesses.
    """
    monthly_totals = (
        filter_dated_reviews(reviews)
        .groupBy("business_id", year("day").alias("year"), month("day").alias("month"))
        .agg(
            F.count("*").alias("reviews"),
            F.count(valid_stars()).alias("rated"),
            F.sum(valid_stars()).alias("stars"),
        )
    )
    return (
        balanced_join(_materialize_memberships(lines), monthly_totals, ["business_id"])
        .groupBy("category", "year", "month")
        .agg(
            F.sum("reviews").alias("review_count"),
            F.count("*").alias("business_count"),
            try_divide(F.sum("stars"), F.sum("rated")).alias("avg_stars"),
        )
    )


def top_businesses(lines: DataFrame, reviews: DataFrame, count: int = 5) -> DataFrame:
    """Return the most reviewed businesses in each category, breaking ties by business id."""
    review_stats = reviews.groupBy("business_id").agg(
        F.count("*").alias("review_count"), avg(valid_stars()).alias("avg_stars")
    )
    joined = balanced_join(
        _materialize_memberships(lines), review_stats, ["business_id"]
    )
    top = top_per_group(
        joined, ["category"], [desc("review_count"), asc("business_id")], count
    )
    return top.select(
        "category", "position", "business_id", "review_count", "avg_stars"
    )


def families(lines: DataFrame, min_jaccard: Fraction = Fraction(1, 20)) -> DataFrame:
    """Cluster frequently co-occurring categories into families.

    Two categories are linked if at least two businesses list both and their Jaccard similarity is
    at least ``min_jaccard``. A family is a connected component of the resulting graph, named after
    the category that sorts first.
    """
    memberships = _materialize_memberships(lines).toDF("basket", "item")
    edges = find_cooccurrence_links(memberships, min_jaccard)
    components = connected_components(edges, "item", "partner").toDF(
        "category", "family"
    )
    family_sizes = components.groupBy("family").agg(
        (F.count("*") + 1).alias("family_size")
    )
    categories = (
        memberships.groupBy(col("item").alias("category"))
        .agg(F.count("*").alias("business_count"))
        .join(components, "category", "left")
        .withColumn("family", coalesce("family", "category"))
    )
    joined = balanced_join(
        categories, family_sizes, ["family"], "left", key_source=components
    )
    return joined.fillna(1, "family_size").select(
        "category", "family", "family_size", "business_count"
    )


def _materialize_memberships(lines: DataFrame) -> DataFrame:
    """Materialize the memberships so that jobs that reuse them parse the JSON only once."""
    return materialize(extract_memberships(lines), "memberships")
