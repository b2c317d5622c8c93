"""Queries that run each operator on a directory of tables, with results small enough to compare."""

import zlib

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, crc32, sha2

from millrace.llm import (
    chat,
    exact_dedup,
    html_extraction,
    language_id,
    mixing,
    near_dedup,
    packing,
    quality,
    substring_dedup,
    token_store,
)
from millrace.llm.corpus import words
from millrace.llm.tasks import Batches, map_batches
from millrace.llm.tokenizer import TOKEN_DTYPE
from millrace.sources.tables import read_table
from millrace.workspace import new_scratch_path

# The standard mixture: weights 3, 1, 2 cycle over the sources in name order, with a budget of
# 1.5 times the corpus word count and at most two epochs per source.
STANDARD_MIX = {"weights": (3, 1, 2), "budget": 1.5, "max_epochs": 2}


def main_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train the block labeller on a sample of pages, and extract the main text of every page."""
    pages = read_table(spark, sf_dir, "pages")
    return html_extraction.extract_main_text(
        pages, html_extraction.train_labeller(pages)
    )


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document to its near-duplicate cluster."""
    return near_dedup.cluster_near_duplicates(_read_documents(spark, sf_dir))


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack documents into 1024-token sequences, and return each piece's position and checksum."""
    pieces = packing.explode_pieces(packing.pack(_read_documents(spark, sf_dir)))
    checksum = crc32("tokens").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def predicted_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train on two thirds of the documents, and predict the language of every document."""
    documents = _read_documents(spark, sf_dir)
    held_out = (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)
    prototypes = language_id.learn_prototypes(documents.filter(~held_out))
    return language_id.predict_languages(documents, prototypes).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def stored_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents to a token store, and return each one's stored position and checksum."""
    path = new_scratch_path(spark, "token-store")
    token_store.write_tokens(_read_documents(spark, sf_dir), path)
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long"
    return map_batches(token_store.read_tokens(spark, path), _with_checksums, schema)


def removed_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove 50-word passages that occur in an earlier document, and hash the remaining text."""
    deduplicated = substring_dedup.remove_repeats(
        _read_documents(spark, sf_dir), window=50
    )
    digest = sha2(concat_ws(" ", words(col("text"))), 256)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def dialogue_perspectives(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Render each conversation once per speaker, with that speaker as the assistant."""
    return chat.render_speaker_perspectives(read_table(spark, sf_dir, "conversations"))


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each document's text metrics and whether it passes the quality filter."""
    return quality.assess_quality(_read_documents(spark, sf_dir))


def mix_allocation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute how many words each document contributes to the standard mixture."""
    return mixing.allocate_copies(_read_documents(spark, sf_dir), **STANDARD_MIX)


def exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Map each document to the copy that deduplication keeps, with a digest of the compared text."""
    return exact_dedup.find_duplicate_groups(
        _read_documents(spark, sf_dir), with_digest=True
    )


def _read_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "documents")


def _with_checksums(batches: Batches) -> Batches:
    for batch in batches:
        checksums = [
            zlib.crc32(ids.values.to_numpy().astype(TOKEN_DTYPE))
            for ids in batch["ids"]
        ]
        yield batch.drop_columns("ids").append_column(
            "ids_crc32", pa.array(checksums, pa.int64())
        )
