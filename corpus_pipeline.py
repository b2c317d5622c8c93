"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the output of the previous one. All stages preserve the input schema except the
last, which returns one row per sequence (see ``packing.pack``). Edge cases follow each operator's
documented behavior: null and empty texts fail the quality rules, and no stage drops a row because
of a null or duplicate id.
"""

from pyspark.sql import DataFrame, SparkSession

from millrace.llm import exact_dedup, mixing, near_dedup, packing, quality
from millrace.llm.queries import STANDARD_MIX
from millrace.sources.tables import read_table
from millrace.workspace import new_scratch_path, short_lived_folders


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    return quality.filter_by_quality(docs)


def drop_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents by exact text match."""
    return exact_dedup.drop_duplicates(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster."""
    return near_dedup.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target share. Repeated documents keep their id."""
    return mixing.sample_mixture(docs, **STANDARD_MIX)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the sampled documents and pack the token ids into sequences of length 1024."""
    return packing.pack(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("exact_dedup", drop_exact_duplicates),
    ("near_dedup", drop_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, writing each output to Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = new_scratch_path(spark, name)
        with short_lived_folders(spark):
            stage(spark, docs, sf_dir).write.parquet(path, compression="zstd")
        docs = spark.read.parquet(path)
    return docs
