"""Word counts, without case, punctuation or Unicode normalization."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, explode

from millrace.functions.text import split_words
from millrace.operators.frequent import find_frequent_values
from millrace.sources.text_files import read_lines


def count_words(texts: DataFrame, column: str = "value") -> DataFrame:
    """Count tokens split on spaces and line breaks, including empty ones. Supports streaming."""
    return (
        _explode_words(texts, column)
        .groupBy("word")
        .agg(count("*").alias("word_count"))
    )


def count_words_in_files(spark: SparkSession, path: str) -> DataFrame:
    """Count how often each word occurs in plain text files."""
    return count_words(read_lines(spark, path))


def frequent_words(
    texts: DataFrame, column: str = "value", min_share: float = 0.001
) -> DataFrame:
    """Find words with relative frequency >= ``min_share``, without shuffling the vocabulary."""
    words = _explode_words(texts, column).filter(col("word") != "")
    return find_frequent_values(words, "word", min_share).withColumnRenamed(
        "total", "total_words"
    )


def _explode_words(texts: DataFrame, column: str) -> DataFrame:
    return texts.select(explode(split_words(col(column))).alias("word"))
