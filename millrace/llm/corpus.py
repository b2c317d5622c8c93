"""Shared helpers for document text, document ids and word tokenization."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    octet_length,
    replace,
    split,
    struct,
)

# ASCII whitespace characters that delimit words.
WHITESPACE = " \t\n\v\f\r"

_ROW_OVERHEAD_BYTES = 32


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text"), lit(""))


def words(text: Column) -> Column:
    """Split text on ASCII whitespace, dropping empty tokens."""
    # Splitting on a single literal character bypasses the regex engine.
    for delimiter in WHITESPACE[1:]:
        text = replace(text, lit(delimiter), lit(" "))
    return array_remove(split(text, " "), "")


def select_utf8_texts(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` as a long and ``text`` as non-null, valid UTF-8 bytes."""
    text = make_valid_utf8(text_or_empty()).cast("binary")
    return documents.select(col("doc_id").cast("long"), text.alias("text"))


def estimate_corpus_bytes(documents: DataFrame) -> int:
    """Estimate the corpus size in bytes, adding a per-row overhead so that empty texts count."""
    total_bytes = F.sum(octet_length(col("text")).cast("long") + _ROW_OVERHEAD_BYTES)
    return documents.agg(total_bytes).first()[0] or 0


def exclude_doc_ids(documents: DataFrame, excluded_ids: DataFrame) -> DataFrame:
    """Drop documents whose ``doc_id`` is in ``excluded_ids``, which must have unique ids.

    The id set grows with the corpus, so it is never broadcast. A shuffle hash join avoids sorting
    the texts.
    """
    ids = excluded_ids.select(col("doc_id").alias("unwanted_id")).hint("shuffle_hash")
    return documents.join(ids, documents["doc_id"] == ids["unwanted_id"], "left_anti")


def null_safe_key(column_name: str) -> Column:
    """Wrap a column in a struct to build a join key in which nulls match each other."""
    return struct(col(column_name).alias("value"))
