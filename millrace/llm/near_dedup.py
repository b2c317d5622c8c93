"""Near-duplicate detection using ProbMinHash signatures, LSH banding and exact verification.

Documents whose signatures match in a band share a bucket and become candidates. A candidate pair
is linked if the exact probability Jaccard similarity of its weighted shingles meets the threshold.
Clusters are the connected components of these links. Candidate pairs are never materialized, and
bucket sizes are not capped:

1. Documents with identical shingles are deduplicated to one representative.
2. Each document is compared with a few dozen others that have the same anchor, the smallest id in
   any of their buckets. This fully resolves small groups, and connects a large group into one
   cluster with work linear in its size.
3. Buckets with unresolved pairs are split into chunks. Every pair of chunks that could yield a new
   link is compared by signature, and the remaining candidates are verified on their texts.

All texts are shuffled once to select those that share a bucket; only these are shuffled again.

A text shorter than a shingle only matches texts with the same words; null and empty texts form one
cluster. Every row is compared, including rows with null or duplicate ids. Long texts are not
truncated, and empty input yields empty output. Additional columns may have any names.
"""

from collections.abc import Callable
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    posexplode,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
)

from millrace.llm import near_meetings
from millrace.llm.corpus import select_utf8_texts, exclude_doc_ids
from millrace.llm.near_meetings import SimilarityConfig
from millrace.llm.row_keys import KeyedRows
from millrace.llm.scratch import store, store_bucketed
from millrace.llm.tasks import Schema, map_batches, map_groups
from millrace.operators.components import connected_components
from millrace.operators.joins import balanced_join

_COMPARISON_GROUP_KEYS = ["bucket", "band", "low", "high"]
# Average chunk sizes in ``seats``: a document counts as one unit per 16 KiB of text, rounded up.
_FIRST_MEETING_SEATS = 64
_CHUNK_SEATS = 512
_BYTES_PER_MEMBER = 16 << 10


def cluster_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Assign each row a ``class_id``, the smallest id in its cluster, and a ``kept`` flag.

    Exactly one row per cluster is kept. Since ``class_id`` is that row's id, it is null for a
    cluster without ids, and equal for clusters whose kept rows share an id.
    """
    rows = KeyedRows(documents.select(col("doc_id").cast("long"), "text"))
    texts = select_utf8_texts(rows.texts)
    clusters = _with_cluster_ids(
        texts.select("doc_id"), _find_cluster_roots(texts, similarity)
    )
    flagged = clusters.withColumn("kept", col("class_id") == col("doc_id"))
    return rows.with_ids(flagged, leader="class_id")


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the document with the smallest id in each cluster, preserving all columns."""
    rows = KeyedRows(documents)
    return rows.without(
        _key_by_doc_id(_find_cluster_roots(select_utf8_texts(rows.texts), similarity))
    )


def _find_cluster_roots(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest id in its cluster."""
    sketch_fn = partial(near_meetings.sketch, similarity=similarity)
    sketches = store(
        map_batches(texts, sketch_fn, near_meetings.SKETCH_SCHEMA), "sketches"
    )
    duplicate_roots = _link_identical_sketches(sketches)
    distinct_sketches = store(
        exclude_doc_ids(sketches.drop("digest"), _key_by_doc_id(duplicate_roots)),
        "distinct",
    )
    signatures = distinct_sketches.select("doc_id", "signature")
    members = _find_bucket_members(distinct_sketches, similarity)

    groups = _group_by_anchor(members)
    candidate_texts = texts.join(groups.hint("shuffle_hash"), "doc_id", "left_semi")
    candidate_texts = store_bucketed(candidate_texts, "doc_id", "suspects")
    initial_roots = _verify_and_cluster(
        _build_initial_comparison_groups(groups).join(signatures, "doc_id"),
        candidate_texts,
        similarity,
    )

    # Documents with the same ``circle`` need no further comparison with each other. All pairs in a
    # single-chunk group are resolved; in a larger group, in effect, only those within a cluster.
    resolved_set_id = when(col("chunks") == 1, col("eldest")).otherwise(col("class_id"))
    resolved_sets = _with_cluster_ids(groups, initial_roots).select(
        "doc_id", "class_id", resolved_set_id.alias("circle")
    )
    comparison_groups = _build_chunk_comparison_groups(
        members.drop("anchor").join(resolved_sets, "doc_id"), signatures
    )
    prefilter_fn = partial(near_meetings.attendees, similarity=similarity)
    candidates = store(
        _map_comparison_groups(
            comparison_groups, prefilter_fn, comparison_groups.schema
        ),
        "attendees",
    )
    return _compose_root_mappings(
        duplicate_roots,
        _compose_root_mappings(
            initial_roots, _verify_and_cluster(candidates, candidate_texts, similarity)
        ),
    )


def _link_identical_sketches(sketches: DataFrame) -> DataFrame:
    digests = sketches.select("digest", col("doc_id").alias("node"))
    digest_groups = digests.groupBy("digest").agg(
        F.min("node").alias("root"), count("*").alias("size")
    )
    roots = store(digest_groups.filter(col("size") > 1), "digests")
    duplicates = balanced_join(digests, roots, ["digest"], counted_in="size").select(
        "node", "root"
    )
    return store(duplicates.filter(col("node") != col("root")), "copies")


def _find_bucket_members(
    sketches: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the members of non-singleton buckets, with each bucket's smallest id as ``anchor``."""
    band_width = similarity.band_slots
    band_hashes = [
        xxhash64(lit(band), substring("signature", band * band_width + 1, band_width))
        for band in range(similarity.bands)
    ]
    members = sketches.select(
        "doc_id",
        (floor(col("size") / _BYTES_PER_MEMBER) + 1).alias("seats"),
        posexplode(array(*band_hashes)).alias("band", "bucket"),
    )
    bucket_sizes = members.groupBy("bucket").agg(
        F.min("doc_id").alias("anchor"), count("*").alias("n")
    )
    shared_buckets = store(bucket_sizes.filter(col("n") > 1), "buckets")
    return store(
        balanced_join(members, shared_buckets, ["bucket"], counted_in="n").drop("n"),
        "members",
    )


def _group_by_anchor(members: DataFrame) -> DataFrame:
    """Group documents by their minimum ``anchor``, adding the group's chunk count and lowest id."""
    doc_anchors = members.groupBy("doc_id", "seats").agg(
        F.min("anchor").alias("anchor")
    )
    doc_anchors = store(doc_anchors, "anchors")
    groups = doc_anchors.groupBy("anchor").agg(
        ceil(F.sum("seats") / _FIRST_MEETING_SEATS).alias("chunks"),
        F.min("doc_id").alias("eldest"),
    )
    return store(balanced_join(doc_anchors, groups, ["anchor"]), "groups")


def _build_initial_comparison_groups(groups: DataFrame) -> DataFrame:
    """Hash-partition each large group twice, so that its chunks overlap and their links connect."""
    num_chunks = col("chunks")
    first_chunk = _assign_chunk(num_chunks, 0)
    second_chunk = num_chunks + _assign_chunk(num_chunks, 1)
    chunk_ids = when(num_chunks > 1, array(first_chunk, second_chunk)).otherwise(
        array(first_chunk)
    )
    return groups.withColumn("chunk", explode(chunk_ids)).selectExpr(
        "anchor AS bucket",
        "CAST(NULL AS int) AS band",
        "chunk AS low",
        "chunk AS high",
        "chunk",
        "doc_id",
        "doc_id AS class_id",
        "doc_id AS circle",
    )


def _build_chunk_comparison_groups(
    members: DataFrame, signatures: DataFrame
) -> DataFrame:
    """Pair all chunks of a bucket, skipping pairs within its largest resolved set (``circle``).

    Documents outside that set are assigned to the lowest-numbered chunks.
    """
    members = store(members, "circles")
    resolved_set_sizes = members.groupBy("bucket", "circle").agg(
        F.sum("seats").alias("seats")
    )
    buckets = resolved_set_sizes.groupBy("bucket").agg(
        max_by("circle", struct("seats", "circle")).alias("largest"),
        ceil(F.max("seats") / _CHUNK_SEATS).alias("inner"),
        ceil((F.sum("seats") - F.max("seats")) / _CHUNK_SEATS).alias("outer"),
    )
    num_inner = col("inner")
    num_outer = col("outer")
    is_outside_largest = col("circle") != col("largest")
    chunk_id = when(is_outside_largest, _assign_chunk(num_outer, 2)).otherwise(
        num_outer + _assign_chunk(num_inner, 2)
    )
    paired_chunk_ids = sequence(
        lit(0), when(is_outside_largest, num_outer + num_inner).otherwise(num_outer) - 1
    )
    return (
        balanced_join(
            members, store(buckets.filter(num_outer > 0), "open-buckets"), ["bucket"]
        )
        .join(signatures, "doc_id")
        .withColumn("chunk", chunk_id)
        .withColumn("met", explode(paired_chunk_ids))
        .withColumns({"low": least("chunk", "met"), "high": greatest("chunk", "met")})
        .select(
            *_COMPARISON_GROUP_KEYS,
            "chunk",
            "doc_id",
            "class_id",
            "circle",
            "signature"
        )
    )


def _assign_chunk(num_chunks: Column, seed: int) -> Column:
    return pmod(xxhash64(lit(seed), "doc_id"), num_chunks)


def _map_comparison_groups(
    groups: DataFrame, func: Callable[[pa.Table], pa.Table], schema: Schema
) -> DataFrame:
    """Apply ``func`` per group. Group sizes are skewed, so range-partition to balance the tasks."""
    return map_groups(
        groups.repartitionByRange(*_COMPARISON_GROUP_KEYS),
        _COMPARISON_GROUP_KEYS,
        func,
        schema,
    )


def _verify_and_cluster(
    groups: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    verify_fn = partial(near_meetings.links, similarity=similarity)
    links = _map_comparison_groups(
        groups.join(texts, "doc_id"), verify_fn, near_meetings.LINK_SCHEMA
    )
    return connected_components(store(links.distinct(), "links"), "node", "root")


def _compose_root_mappings(first: DataFrame, second: DataFrame) -> DataFrame:
    """Compose two ``node``-to-``root`` mappings, where ``second`` remaps the roots of ``first``."""
    root_updates = second.select(col("node").alias("root"), col("root").alias("next"))
    joined = balanced_join(first, root_updates, ["root"], "left")
    return store(second.union(joined.select("node", coalesce("next", "root"))), "roots")


def _key_by_doc_id(roots: DataFrame) -> DataFrame:
    return roots.withColumnRenamed("node", "doc_id")


def _with_cluster_ids(rows: DataFrame, roots: DataFrame) -> DataFrame:
    joined = rows.join(_key_by_doc_id(roots), "doc_id", "left")
    return joined.withColumn("class_id", coalesce("root", "doc_id")).drop("root")
