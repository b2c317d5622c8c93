"""Business ratings adjusted for per-user rating bias.

A rating is modelled as the global mean plus a business bias and a user bias. The biases are fitted
by alternating least squares and regularized towards 0 when there are few reviews.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, try_divide

from millrace.operators.joins import repeated_join
from millrace.plans.reviews import valid_stars
from millrace.session import default_settings, local_shuffle_settings
from millrace.workspace import materialize

_ITERATIONS_PER_CHECKPOINT = 3


def adjusted_ratings(
    reviews: DataFrame, sweeps: int = 10, shrinkage: float = 5
) -> DataFrame:
    """Compute each business's review count, average rating and bias-adjusted rating.

    A bias is the sum of residuals after subtracting the global mean and the other bias, divided by
    the review count plus ``shrinkage``. ``sweeps`` is the number of iterations, each of which fits
    the business biases and then the user biases.

    Reviews are pre-aggregated per user and business, then cached twice, once partitioned by each
    key, with hot keys salted. An iteration therefore shuffles only biases and partial sums, never
    the reviews.
    """
    if sweeps < 1:
        raise ValueError("At least one sweep is needed.")
    pair_totals = materialize(
        reviews.select("business_id", "user_id", valid_stars().alias("stars"))
        .dropna()
        .groupBy("business_id", "user_id")
        .agg(count("*").alias("reviews"), F.sum("stars").alias("stars")),
        "review-pairs",
    )
    avg_stars = try_divide(F.sum("stars"), F.sum("reviews"))
    global_mean = pair_totals.agg(avg_stars).first()[0] or 0.0
    residual = col("stars") - col("reviews") * (global_mean + col("offset"))
    bias = (F.sum(residual) / (F.sum("reviews") + shrinkage)).alias("offset")

    with (
        default_settings(
            reviews.sparkSession, local_shuffle_settings(reviews.sparkSession)
        ),
        repeated_join(pair_totals, ["business_id"]) as join_business_biases,
        repeated_join(pair_totals, ["user_id"]) as join_user_biases,
    ):
        by_business = pair_totals.withColumn("offset", lit(0.0)).groupBy("business_id")
        for iteration in range(1, sweeps):
            user_biases = (
                join_business_biases(by_business.agg(bias)).groupBy("user_id").agg(bias)
            )
            if iteration % _ITERATIONS_PER_CHECKPOINT == 0:
                user_biases = materialize(user_biases, "user-offsets")
            by_business = join_user_biases(user_biases).groupBy("business_id")
        ratings = by_business.agg(
            F.sum("reviews").alias("review_count"),
            avg_stars.alias("avg_stars"),
            (global_mean + bias).alias("adjusted_stars"),
        )
        return materialize(ratings, "adjusted-ratings")
