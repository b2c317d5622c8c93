"""Word counts on the ``documents`` and ``reviews`` tables."""

from pyspark.sql import DataFrame, SparkSession

from millrace.plans import words
from millrace.sources.tables import read_table
from millrace.sources.text_files import write_lines
from millrace.workspace import new_scratch_path


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each word in the documents, read as plain text files."""
    text_path = new_scratch_path(spark, "text-files")
    write_lines(read_table(spark, data_dir, "documents"), "text", text_path)
    return words.count_words_in_files(spark, text_path)


def frequent_words_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate counts for words with a frequency of at least 0.1% in the reviews."""
    reviews_df = read_table(spark, data_dir, "reviews").select("review_text")
    return words.frequent_words(reviews_df, "review_text")
