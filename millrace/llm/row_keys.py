"""Unique row keys for documents, including those with null or duplicate ids.

If the ids are unique and non-null they serve as the keys; checking this shuffles only the ids.
Otherwise surrogate keys are assigned, which shuffles and materializes the rows once.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    sha2,
    spark_partition_id,
    struct,
    to_json,
    xxhash64,
)

from millrace.llm.corpus import text_or_empty, exclude_doc_ids
from millrace.llm.scratch import store
from millrace.operators.joins import balanced_join
from millrace.operators.ranking import with_dense_ids


class KeyedRows:
    """Exposes ``texts`` with a unique key in ``doc_id`` and maps keys back to the original ids.

    Keys are ordered by id, with ties broken by the SHA-256 of the text. Null ids sort last unless
    ``unnamed_first`` is set.
    """

    def __init__(self, documents: DataFrame, unnamed_first: bool = False) -> None:
        is_null_or_duplicate = col("doc_id").isNull() | (col("count") > 1)
        self._ids_are_keys = (
            documents.groupBy("doc_id").count().filter(is_null_or_duplicate).isEmpty()
        )
        self._rows = (
            documents
            if self._ids_are_keys
            else _assign_surrogate_keys(documents, unnamed_first)
        )
        self.texts = self._rows.select("doc_id", "text")

    def without(self, excluded_keys: DataFrame) -> DataFrame:
        """Return the original documents whose key is not in ``excluded_keys.doc_id``."""
        remaining = exclude_doc_ids(self._rows, excluded_keys)
        return remaining if self._ids_are_keys else remaining.select("row.*")

    def with_ids(self, df: DataFrame, leader: str | None = None) -> DataFrame:
        """Restore original ids in ``doc_id`` and an optional, possibly skewed ``leader`` column."""
        if self._ids_are_keys:
            return df
        columns = df.columns
        if leader:
            with_leader_ids = balanced_join(
                store(df, "keyed"), self._ids(leader), [leader]
            )
            df = with_leader_ids.drop(leader).withColumnRenamed("given_id", leader)
        with_doc_ids = df.join(self._ids("doc_id").hint("shuffle_hash"), "doc_id")
        return with_doc_ids.withColumn("doc_id", col("given_id")).select(*columns)

    def _ids(self, key: str) -> DataFrame:
        return self._rows.select(
            col("doc_id").alias(key), col("row.doc_id").alias("given_id")
        )


def _assign_surrogate_keys(documents: DataFrame, unnamed_first: bool) -> DataFrame:
    sort_keys = {
        "late": col("doc_id").isNull() != unnamed_first,
        "given_id": col("doc_id"),
        "digest": sha2(text_or_empty(), 256),
        "rest": xxhash64(to_json(struct("*"))),
        # Identical rows can be numbered in any order, so spread them across range partitions.
        "origin": spark_partition_id(),
    }
    sort_columns = (column.alias(name) for name, column in sort_keys.items())
    with_sort_keys = documents.select(struct("*").alias("row"), *sort_columns)
    numbered = with_dense_ids(with_sort_keys, "key", list(sort_keys))
    return numbered.select(col("key").alias("doc_id"), "row.text", "row")
