"""Predict star ratings from review text to impute ratings for unrated reviews.

The model is multinomial naive Bayes over hashed tokens. It is fitted from counts in a single pass
and predicts the expected star rating. Each token's counts are smoothed towards the overall class
distribution; uniform additive smoothing would let rare and unseen tokens bias predictions towards
the rarest rating.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count_if,
    exp,
    explode_outer,
    greatest,
    lit,
    log,
    pmod,
    regexp_extract_all,
    sqrt,
)

from millrace.plans.reviews import valid_stars
from millrace.reporting import Report, report_metrics
from millrace.workspace import materialize

HELD_OUT_YEAR = "2021"

_STAR_RATINGS = range(1, 6)
_NEUTRAL_RATING = 3.0
# The model has at most this many rows of a few integers, so it is always safe to broadcast.
_NUM_HASH_BUCKETS = 1 << 19
_PRIOR_OCCURRENCES = 20
# Log odds are stored as fixed-point integers so that their sums do not depend on row order.
_LOG_ODDS_UNIT = 1e-6


@dataclass(frozen=True)
class StarModel:
    """Naive Bayes model: log-likelihood ratios per hash bucket and rating, plus class counts."""

    evidence: DataFrame
    review_counts: dict[int, int]
    mean_stars: float

    def predict(self, reviews: DataFrame) -> DataFrame:
        """Replace ``review_text`` with ``predicted_stars``; other columns must form a unique key."""
        key_cols = [name for name in reviews.columns if name != "review_text"]
        if len(self.review_counts) < 2:
            return reviews.select(
                *key_cols, lit(self.mean_stars).alias("predicted_stars")
            )
        tokens = _tokenize_and_hash(reviews, *key_cols).join(
            broadcast(self.evidence), "_bucket", "left"
        )
        scored = tokens.groupBy(*key_cols).agg(*map(self._score, self.review_counts))
        scores = {stars: col(f"score_{stars}") for stars in self.review_counts}
        max_score = greatest(*scores.values())
        odds = {stars: exp(score - max_score) for stars, score in scores.items()}
        expected_stars = sum(stars * weight for stars, weight in odds.items()) / sum(
            odds.values()
        )
        return scored.select(
            *key_cols, F.round(expected_stars, 9).alias("predicted_stars")
        )

    def _score(self, stars: int) -> Column:
        """Return a rating's unnormalized log posterior, aggregated over a review's tokens."""
        log_ratio_sum = coalesce(F.sum(f"for_{stars}"), lit(0)) * _LOG_ODDS_UNIT
        return (log_ratio_sum + math.log(self.review_counts[stars])).alias(
            f"score_{stars}"
        )


def train(reviews: DataFrame) -> StarModel:
    """Fit the model on reviews with a valid rating (1 to 5 stars)."""
    labeled = reviews.filter(valid_stars().isNotNull())
    labeled = labeled.withColumn("whole_stars", F.round("stars").cast("int"))
    class_stats = (
        labeled.groupBy("whole_stars")
        .agg(F.count("*"), F.sum("stars"))
        .take(len(_STAR_RATINGS))
    )
    review_counts = {stars: count for stars, count, _ in sorted(class_stats)}
    star_sum = math.fsum(total for _, _, total in class_stats)
    mean_stars = (
        star_sum / sum(review_counts.values()) if class_stats else _NEUTRAL_RATING
    )

    bucket_counts = materialize(
        _tokenize_and_hash(labeled, "whole_stars")
        .groupBy("_bucket")
        .agg(
            *(
                count_if(col("whole_stars") == stars).alias(f"in_{stars}")
                for stars in _STAR_RATINGS
            )
        ),
        "word-counts",
    )
    totals = bucket_counts.agg(
        *(F.sum(f"in_{stars}") for stars in _STAR_RATINGS)
    ).first()
    token_counts = {
        stars: (total or 0) + 1 for stars, total in zip(_STAR_RATINGS, totals)
    }
    log_ratios = (
        _log_likelihood_ratio(stars, token_counts[stars] / sum(token_counts.values()))
        for stars in _STAR_RATINGS
    )
    return StarModel(
        bucket_counts.select("_bucket", *log_ratios), review_counts, mean_stars
    )


def rate_reviews(
    reviews: DataFrame, output_path: str, held_out_year: str = HELD_OUT_YEAR
) -> Report:
    """Write predicted ratings for unrated reviews and for reviews from the held-out year.

    Reports the RMSE on the held-out year for the model and for a training-mean baseline.
    Fails if the output already exists.
    """
    is_held_out = coalesce(col("review_date").startswith(held_out_year), lit(False))
    model = train(reviews.filter(~is_held_out))
    to_score = reviews.filter(is_held_out | valid_stars().isNull())
    to_score = to_score.select("review_id", valid_stars().alias("stars"), "review_text")
    model.predict(to_score).write.parquet(output_path, mode="errorifexists")

    metrics = reviews.sparkSession.read.parquet(output_path).agg(
        F.count("stars").alias("held_out_reviews"),
        _root_mean_square(col("predicted_stars") - col("stars")).alias("rmse"),
        _root_mean_square(model.mean_stars - col("stars")).alias("training_mean_rmse"),
    )
    return report_metrics("star_model.rate_reviews", **metrics.first().asDict())


def _tokenize_and_hash(reviews: DataFrame, *keep_cols: str) -> DataFrame:
    """Return one hashed row per alphanumeric token. A review without tokens gets a null token."""
    tokens = regexp_extract_all("review_text", lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    bucket = pmod(F.hash("_word"), lit(_NUM_HASH_BUCKETS)).alias("_bucket")
    return reviews.select(*keep_cols, explode_outer(tokens).alias("_word")).select(
        *keep_cols, bucket
    )


def _log_likelihood_ratio(stars: int, prior: float) -> Column:
    """Return the fixed-point log ratio of the smoothed P(rating | token) to the rating's prior."""
    occurrences = sum(col(f"in_{rating}") for rating in _STAR_RATINGS)
    posterior = (col(f"in_{stars}") + _PRIOR_OCCURRENCES * prior) / (
        occurrences + _PRIOR_OCCURRENCES
    )
    return (
        (log(posterior / prior) / _LOG_ODDS_UNIT).cast("bigint").alias(f"for_{stars}")
    )


def _root_mean_square(error: Column) -> Column:
    return sqrt(avg(error * error))
