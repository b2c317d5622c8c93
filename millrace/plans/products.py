"""Tables derived from each product's JSON document, stored as a string or UTF-8 bytes.

A document that is not a valid JSON object is treated as having no fields; the product row is kept.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    posexplode_outer,
    size,
    transform,
    try_divide,
)

from millrace.functions.json_values import (
    json_elements,
    json_list_text,
    json_members,
    json_number,
    json_text,
)
from millrace.operators.columns import with_column_once
from millrace.operators.json_objects import with_json_object
from millrace.sources.catalog import save_table

# Maps columns of the details table to their source JSON fields.
_ATTRIBUTES = {
    "colour_name": "colour",
    "gender_type": "gender",
    "brand": "brand",
    "description": "description",
}


def extract_details(products: DataFrame) -> DataFrame:
    """Extract each product's attributes as strings and its sizes as a compact JSON array."""
    parsers = dict.fromkeys(_ATTRIBUTES.values(), json_text)
    return _with_parsed_details(products, **parsers, sizes=json_list_text).select(
        "product_id",
        "product_name",
        "unit_price",
        *(
            _get_detail_field(field).alias(column)
            for column, field in _ATTRIBUTES.items()
        ),
        _get_detail_field("sizes").alias("sizes"),
    )


def extract_ratings(products: DataFrame) -> DataFrame:
    """Return one row per product review. Ratings that are not JSON numbers become null."""
    exploded_df = _with_parsed_details(products, reviews=json_elements).select(
        "product_id", explode(_get_detail_field("reviews")).alias("element")
    )
    review = json_members(col("element"), ["rating", "review"])
    return with_column_once(exploded_df, "review", review).select(
        "product_id",
        json_number(col("review.rating")).alias("rating"),
        json_text(col("review.review")).alias("reviews"),
    )


def sizes(products: DataFrame) -> DataFrame:
    """Explode sizes into one string per row. A product without sizes gets one null-size row."""
    exploded_df = _with_parsed_details(products, sizes=json_elements).select(
        "product_id",
        posexplode_outer(_get_detail_field("sizes")).alias("position", "size_label"),
    )
    return exploded_df.withColumns(
        {"position": col("position") + 1, "size_label": json_text(col("size_label"))}
    )


def brand_summary(products: DataFrame) -> DataFrame:
    """Count each brand's products, unrated products and ratings, and average the ratings.

    Ratings are pre-aggregated within each product row to avoid exploding the reviews array.
    """
    parsed_df = _with_parsed_details(products, brand=json_text, reviews=json_elements)
    ratings = transform(
        transform(_get_detail_field("reviews"), _extract_rating), json_number
    )
    ratings_df = with_column_once(
        parsed_df, "ratings", coalesce(array_compact(ratings), array())
    )
    rating_count = size("ratings")
    rating_sum = aggregate("ratings", lit(0.0), lambda acc, rating: acc + rating)
    return ratings_df.groupBy(_get_detail_field("brand").alias("brand")).agg(
        count("*").alias("product_count"),
        count_if(rating_count == 0).alias("unrated_products"),
        F.sum(rating_count).alias("rating_count"),
        try_divide(F.sum(rating_sum), F.sum(rating_count)).alias("avg_rating"),
    )


def save_details(products: DataFrame, database: str) -> DataFrame:
    """Overwrite the ``product_details`` catalog table with the products' attributes."""
    return save_table(extract_details(products), database, "product_details")


def save_ratings(products: DataFrame, database: str) -> DataFrame:
    """Overwrite the ``product_rating`` catalog table with the products' reviews."""
    return save_table(extract_ratings(products), database, "product_rating")


def details_with_ratings(products: DataFrame, database: str) -> DataFrame:
    """Overwrite both product tables and return the details left-joined to the reviews.

    All of a product's reviews come from one document, so each join key's rows fit in one task.
    """
    details_df = save_details(products, database)
    return details_df.join(save_ratings(products, database), "product_id", "left")


def _with_parsed_details(
    products: DataFrame, **parsers: Callable[[Column], Column]
) -> DataFrame:
    return with_json_object(products, "document", col("product_details"), parsers)


def _get_detail_field(name: str) -> Column:
    return col("document").getField(name)


def _extract_rating(review: Column) -> Column:
    return json_members(review, ["rating"])["rating"]
