"""Tests that approximate results stay within their stated error bounds of the exact results."""

import re
from bisect import bisect_left, bisect_right
from collections import Counter

from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, concat_ws, floor, lit, sqrt

from millrace.plans import temperature, wiki, words
from millrace.queries.devices import temperature_quantiles_approx
from millrace.queries.wiki import wiki_editors_approx
from millrace.queries.words import frequent_words_approx
from tests.support import collect_rows, fetch_sql_rows, collect_values


def assert_word_counts_within_tolerance(estimated_rows, texts):
    exact_counts = Counter(
        word for text in texts if text for word in re.findall(r"[^ \r\n]+", text)
    )
    total = exact_counts.total()
    estimates = {word: estimate for word, estimate, _ in estimated_rows}
    assert len(estimates) == len(estimated_rows)
    assert all(total_words == total for _, _, total_words in estimated_rows)
    assert {
        word for word, count in exact_counts.items() if count >= total / 1000
    } <= set(estimates)
    for word, estimate in estimates.items():
        assert exact_counts[word] >= total / 2000
        assert abs(estimate - exact_counts[word]) <= total / 2000


def assert_quantiles_within_tolerance(estimates, readings):
    readings = sorted(readings)
    assert list(estimates) == sorted(estimates) and set(estimates) <= set(readings)
    for probability, estimate in zip((0.05, 0.5, 0.95), estimates, strict=True):
        assert bisect_left(readings, estimate) <= (probability + 0.01) * len(readings)
        assert bisect_right(readings, estimate) >= (probability - 0.01) * len(readings)


def test_frequent_review_words_are_within_tolerance(spark, any_tables):
    texts = [
        text
        for (text,) in fetch_sql_rows("SELECT review_text FROM reviews", any_tables)
    ]
    assert_word_counts_within_tolerance(
        collect_rows(frequent_words_approx(spark, any_tables)), texts
    )


def test_frequent_words_are_within_tolerance_when_vocabulary_exceeds_sketch_size(spark):
    near_threshold_word_id = floor(sqrt(col("id") / 2))
    text_col = concat_ws(
        " ", lit("the"), F.hex("id"), concat(lit("w"), near_threshold_word_id)
    )
    texts_df = spark.range(200_000, numPartitions=7).select(text_col.alias("value"))
    assert_word_counts_within_tolerance(
        collect_rows(words.frequent_words(texts_df)), collect_values(texts_df)
    )


def test_editor_and_page_estimates_match_exact_counts_per_channel(spark, any_tables):
    exact_rows = fetch_sql_rows(
        "SELECT channel, count(*), count(DISTINCT user_name), count(DISTINCT page) "
        "FROM wiki_edits GROUP BY channel",
        any_tables,
    )
    assert collect_rows(wiki_editors_approx(spark, any_tables)) == exact_rows


def test_high_cardinality_estimates_are_within_tolerance_and_ignore_duplicates(spark):
    edits_df = spark.range(300_000, numPartitions=3).selectExpr(
        "'#big' AS channel", "string(id) AS user_name", "string(id % 20000) AS page"
    )
    baseline = wiki.channel_reach(edits_df).first()
    with_duplicates = wiki.channel_reach(
        edits_df.union(edits_df).repartition(5)
    ).first()
    assert (
        abs(baseline.editors / 300_000 - 1) < 0.05
        and abs(baseline.pages / 20_000 - 1) < 0.05
    )
    assert (with_duplicates.editors, with_duplicates.pages) == (
        baseline.editors,
        baseline.pages,
    )


def test_quantiles_per_building_area_are_within_tolerance(spark, any_tables):
    readings_by_area = dict(
        fetch_sql_rows(
            "SELECT building_area_id, list(temperature) FROM iot_readings "
            "WHERE temperature IS NOT NULL GROUP BY building_area_id",
            any_tables,
        )
    )
    estimated_rows = collect_rows(temperature_quantiles_approx(spark, any_tables))
    assert len(estimated_rows) == len(readings_by_area)
    for area, count, *estimates in estimated_rows:
        assert count == len(readings_by_area[area])
        assert_quantiles_within_tolerance(estimates, readings_by_area[area])


def test_quantiles_are_within_tolerance_when_area_spans_many_partitions(spark):
    readings_df = spark.range(200_000, numPartitions=20).selectExpr(
        "'hall' AS building_area_id",
        "CAST(id * id / 1000 AS decimal(10,2)) AS temperature",
    )
    _, _, *estimates = temperature.area_quantiles(readings_df).first()
    assert_quantiles_within_tolerance(
        estimates, collect_values(readings_df.select("temperature"))
    )
