"""Trained models are accurate on holdout data, which does not leak into training."""

import math
import statistics

import pytest
from pyspark.sql.functions import col, lit, when

from millrace.plans import robot_model, star_model
from millrace.queries.directory import review_stars_from_text
from millrace.queries.wiki import wiki_robot_scores
from millrace.sources.tables import read_table
from tests.support import assert_same_rows, collect_rows, fetch_sql_rows

UNSEEN_REVIEWS_SQL = "FROM reviews WHERE review_date LIKE '2021%' OR NOT coalesce(stars BETWEEN 1 AND 5, false)"


def root_mean_square(errors) -> float:
    return math.sqrt(statistics.fmean(error**2 for error in errors))


def test_predicts_stars_for_all_unseen_reviews_from_text_only(spark, any_tables):
    texts = dict(
        fetch_sql_rows(
            f"SELECT review_id, review_text {UNSEEN_REVIEWS_SQL}", any_tables
        )
    )
    predictions = collect_rows(review_stars_from_text(spark, any_tables))
    assert [review_id for review_id, _ in predictions] == list(texts)
    assert all(1 <= stars <= 5 for _, stars in predictions)
    assert len({(texts[review_id], stars) for review_id, stars in predictions}) == len(
        set(texts.values())
    )


def test_star_model_beats_mean_baseline_without_holdout_leakage(
    spark, medium_tables, at
):
    reviews = read_table(spark, medium_tables, "reviews")
    flipped_label = when(col("review_date").startswith("2021"), 6 - col("stars"))
    altered = reviews.withColumn(
        "stars", flipped_label.otherwise(col("stars"))
    ).repartition(3)
    metrics = star_model.rate_reviews(reviews, at("true"))
    star_model.rate_reviews(altered, at("altered"))
    predictions, altered_predictions = (
        spark.read.parquet(at(name)) for name in ("true", "altered")
    )
    assert collect_rows(predictions.drop("stars")) == collect_rows(
        altered_predictions.drop("stars")
    )

    errors = [
        prediction - stars
        for _, stars, prediction in collect_rows(predictions.dropna())
    ]
    assert metrics["rmse"] == pytest.approx(root_mean_square(errors))
    assert metrics["rmse"] < 0.7 * metrics["training_mean_rmse"]


def test_star_model_does_not_truncate_long_text(table):
    train_df = table(
        [("fine", 5), ("awful", 1)] * 50, "review_text string, stars double"
    )
    test_rows = [(word, "filler " * 20_000 + word) for word in ("awful", "fine")]
    predictions = star_model.train(train_df).predict(
        table(test_rows, "word string, review_text string")
    )
    (_, awful_stars), (_, fine_stars) = collect_rows(predictions)
    assert awful_stars < 2 < 4 < fine_stars


def test_scores_all_unseen_edits(spark, any_tables):
    unseen_edits = fetch_sql_rows(
        "SELECT edit_time, channel, user_name, page, is_robot FROM wiki_edits "
        "WHERE edit_time LIKE '2022-05-15%' OR is_robot IS NULL",
        any_tables,
    )
    predictions = collect_rows(wiki_robot_scores(spark, any_tables))
    assert_same_rows([row[:-1] for row in predictions], unseen_edits)
    assert all(0 <= row[-1] <= 1 for row in predictions)


def test_classifies_robots_without_user_names_or_holdout_labels(
    spark, medium_tables, at
):
    edits = read_table(spark, medium_tables, "wiki_edits")
    flipped_label = when(col("edit_time").startswith("2022-05-15"), ~col("is_robot"))
    altered = edits.withColumns(
        {
            "is_robot": flipped_label.otherwise(col("is_robot")),
            "user_name": lit("someone"),
        }
    )
    metrics = robot_model.score_edits(edits, at("true"))
    robot_model.score_edits(altered, at("altered"))
    predictions, altered_predictions = (
        spark.read.parquet(at(name)) for name in ("true", "altered")
    )
    columns = ["edit_time", "page", "robot_score"]
    assert collect_rows(predictions.select(columns)) == collect_rows(
        altered_predictions.select(columns)
    )

    scores = collect_rows(predictions.select("is_robot", "robot_score"))
    positives, negatives = (
        [score for label, score in scores if label is target]
        for target in (True, False)
    )
    auc = statistics.fmean(
        (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
    )
    assert auc > 0.9
    assert metrics["area_under_roc"] == pytest.approx(auc, abs=0.002)
