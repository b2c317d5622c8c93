"""Exact deduplication using rank-based block IDs, so hash collisions cannot cause false matches.

Texts are split into fixed-size blocks. The blocks are sorted, and each gets an integer ID from its
rank. Adjacent ID pairs are then ranked in the same way, level by level, until each document has a
single ID (Karp, Miller and Rosenberg, 1972). Two documents end with the same level and ID if and
only if their texts are equal. The texts are shuffled once; later shuffles move only IDs.

Texts are compared after ASCII lowercasing, and null is treated as empty. Every row is compared and
counted, including rows with a null or duplicate ``doc_id``. Longer texts only need more levels,
and empty input produces empty output. Extra columns may have any names.
"""

import string
from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    dense_rank,
    greatest,
    length,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    sha2,
    shiftright,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from millrace.llm.corpus import text_or_empty
from millrace.llm.row_keys import KeyedRows
from millrace.llm.scratch import store
from millrace.operators.joins import balanced_join

_CONTENT_KEY_COLUMNS = ["level", "name"]
# Contents are hashed into this many buckets, each sorted and ranked independently.
_NUM_BUCKETS = 1 << 26
_MAX_HOT_CONTENTS = 16_384
_DOCUMENTS_PER_SAMPLE = 32


def normalized_text() -> Column:
    """Return the ``text`` column with ASCII letters lowercased and null treated as empty."""
    return translate(text_or_empty(), string.ascii_uppercase, string.ascii_lowercase)


def find_duplicate_groups(
    documents: DataFrame, block_bytes: int = 1024, with_digest: bool = False
) -> DataFrame:
    """Return each row's ``keep_id`` (the largest ID with its text), ``group_size`` and ``kept``.

    Exactly one row per text is kept, and ``keep_id`` is null only if all IDs in the group are null.
    ``with_digest`` adds ``text_sha256``, the digest of the normalized text.
    """
    keyed_rows = KeyedRows(documents.select("doc_id", "text"), unnamed_first=True)
    groups = _assign_groups(keyed_rows.texts, block_bytes)
    if with_digest:
        digest = sha2(normalized_text(), 256).alias("text_sha256")
        groups = groups.join(keyed_rows.texts.select("doc_id", digest), "doc_id")
    return keyed_rows.with_ids(groups, leader="keep_id")


def drop_duplicates(documents: DataFrame, block_bytes: int = 1024) -> DataFrame:
    """Keep one row per text with all its columns, preferring the row with the largest ID."""
    keyed_rows = KeyedRows(documents, unnamed_first=True)
    duplicate_ids = (
        _assign_groups(keyed_rows.texts, block_bytes)
        .filter(~col("kept"))
        .select("doc_id")
    )
    return keyed_rows.without(store(duplicate_ids, "copies"))


def _assign_groups(documents: DataFrame, block_bytes: int) -> DataFrame:
    content_keys = _compute_content_keys(documents, block_bytes)
    groups = content_keys.groupBy(*_CONTENT_KEY_COLUMNS).agg(
        F.max("doc_id").alias("keep_id"), count("*").alias("group_size")
    )
    duplicate_groups = store(groups.filter(col("group_size") > 1), "groups")
    keep_id = coalesce("keep_id", "doc_id")
    return balanced_join(
        content_keys, duplicate_groups, _CONTENT_KEY_COLUMNS, "left"
    ).select(
        "doc_id",
        keep_id.alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        (keep_id == col("doc_id")).alias("kept"),
    )


def _compute_content_keys(documents: DataFrame, block_bytes: int) -> DataFrame:
    """Return the level at which each document reduces to a single content ID, and that ID."""
    if block_bytes < 1:
        raise ValueError("A block must hold at least one byte.")
    levels = [_assign_content_ids(documents, partial(_blocks, size=block_bytes))]
    max_width = levels[0].agg(F.max("width")).first()[0] or 1
    for _ in range((max_width - 1).bit_length()):
        levels.append(
            _assign_content_ids(levels[-1].filter(col("width") > 1), _pair_adjacent_ids)
        )
    keys_per_level = [
        content_ids.filter(col("width") == 1).select(
            "doc_id", lit(level).alias("level"), "name"
        )
        for level, content_ids in enumerate(levels)
    ]
    return reduce(DataFrame.union, keys_per_level)


def _blocks(documents: DataFrame, size: int) -> DataFrame:
    """Split each document into ``width`` blocks (at least one) with ``position`` and ``content``."""
    texts = documents.select("doc_id", normalized_text().cast("binary").alias("text"))
    width = greatest(ceil(length("text") / size), lit(1)).cast("int")
    blocks = transform(
        sequence(lit(0), width - 1),
        lambda position: col("text").substr(position * size + 1, lit(size)),
    )
    return texts.withColumn("width", width).select(
        "doc_id", "width", posexplode(blocks).alias("position", "content")
    )


def _pair_adjacent_ids(names: DataFrame) -> DataFrame:
    """Pair adjacent IDs to form the next level's contents, padding an unpaired last ID with null."""
    left, right = (
        F.max(when(col("position") % 2 == parity, col("name"))) for parity in (0, 1)
    )
    return names.groupBy(
        "doc_id",
        shiftright(col("width") + 1, 1).alias("width"),
        shiftright("position", 1).alias("position"),
    ).agg(struct(left.alias("left"), right.alias("right")).alias("content"))


def _assign_content_ids(
    rows: DataFrame, extract_contents: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Replace each content value with an ID (the ``name`` column) unique to that value.

    Hot values get their IDs from a broadcast lookup table and are salted across all buckets, so a
    text with millions of duplicates does not skew a single bucket.
    """
    sample = rows.filter(pmod(xxhash64("doc_id"), lit(_DOCUMENTS_PER_SAMPLE)) == 0)
    with_hot_ids = extract_contents(rows).join(
        broadcast(_find_hot_contents(extract_contents(sample))), "content", "left"
    )
    is_rare = col("common_name").isNull()
    bucket_hash = when(is_rare, xxhash64("content")).otherwise(
        xxhash64("doc_id", "position")
    )
    bucketed = with_hot_ids.withColumns(
        {
            "shelf": pmod(bucket_hash, lit(_NUM_BUCKETS)),
            "content": when(is_rare, col("content")),
        }
    )
    rank = dense_rank().over(
        Window.partitionBy("shelf").orderBy(asc_nulls_last("content"))
    )
    content_id = coalesce(
        "common_name", rank.cast("long") * _NUM_BUCKETS + col("shelf")
    )
    return store(
        bucketed.select("doc_id", "width", "position", content_id.alias("name")),
        "names",
    )


def _find_hot_contents(sample: DataFrame) -> DataFrame:
    """Find the most frequent content values in a sample and assign them negative IDs.

    At most ``_MAX_HOT_CONTENTS`` values can reach the frequency threshold. The selection affects
    only partitioning, never which documents are duplicates.
    """
    counts = sample.groupBy("content").count()
    min_count = greatest(
        counts.agg(F.sum("count")).scalar() / _MAX_HOT_CONTENTS, lit(2)
    )
    rank = row_number().over(Window.orderBy("content"))
    return counts.filter(col("count") >= min_count).select(
        "content", (-rank).alias("common_name")
    )
