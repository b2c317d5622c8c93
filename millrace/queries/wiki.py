"""Wiki jobs on the ``wiki_edits`` table."""

from pyspark.sql import DataFrame, SparkSession

from millrace.plans import robot_model, wiki
from millrace.sources.tables import read_table
from millrace.workspace import new_scratch_path


def wiki_human_us_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored edits that people made from the United States."""
    output_path = new_scratch_path(spark, "human-edits")
    wiki.store_human_edits(spark, _write_edit_files(spark, data_dir), output_path)
    return spark.read.parquet(output_path)


def wiki_channel_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write edit counts per channel to Parquet and read them back."""
    output_path = new_scratch_path(spark, "channel-counts")
    wiki.store_channel_counts(spark, _write_edit_files(spark, data_dir), output_path)
    return spark.read.parquet(output_path)


def wiki_top_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten channels with the most edits."""
    return wiki.top_channels(_read_edits(spark, data_dir))


def wiki_hourly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count human and bot edits, and characters added and deleted, per channel and hour."""
    return wiki.hourly_activity(_read_edits(spark, data_dir))


def wiki_editors_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct counts of editors and pages per channel."""
    return wiki.channel_reach(_read_edits(spark, data_dir))


def wiki_robot_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each unlabeled or held-out edit was made by a bot."""
    output_path = new_scratch_path(spark, "robot-scores")
    robot_model.score_edits(_read_edits(spark, data_dir), output_path)
    return spark.read.parquet(output_path)


def _read_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "wiki_edits")


def _write_edit_files(spark: SparkSession, data_dir: str) -> str:
    path = new_scratch_path(spark, "edit-files")
    wiki.write_edits(_read_edits(spark, data_dir), path)
    return path
