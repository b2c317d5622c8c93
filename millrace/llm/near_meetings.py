"""Task-level steps of near-duplicate detection: sketching texts and comparing candidates.

A comparison group (``meeting``) is a small table of potentially similar documents. Two documents
are compared only if they are in different clusters, share a signature band and match in enough
slots overall.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from millrace.llm import probminhash
from millrace.llm.tasks import Batches, split_batches_by_size

SKETCH_SCHEMA = "doc_id long, size long, digest binary, signature binary"
LINK_SCHEMA = "node long, root long"

_BATCH_BYTES = 1 << 20
_ROW_OVERHEAD_BYTES = 2048
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold, shingle length and LSH banding settings for near-duplicate detection.

    A pair with similarity s shares no band with probability (1 - s^band_slots)^bands. With the
    defaults, this false negative rate is 0.00006 at the threshold and below 0.000001 for s >= 0.85.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_slots: int = 6

    @property
    def slots(self) -> int:
        """The length of a signature."""
        return self.bands * self.band_slots

    @property
    def least_agreement(self) -> float:
        """The minimum matching slots: the mean at the threshold minus five standard deviations."""
        expected = self.slots * self.threshold
        return expected - 5 * math.sqrt(expected * (1 - self.threshold))


def sketch(batches: Batches, similarity: SimilarityConfig) -> Batches:
    """Compute each text's size, signature and digest; identical shingles give the same digest."""
    for batch in split_batches_by_size(
        batches, "text", _BATCH_BYTES, _ROW_OVERHEAD_BYTES
    ):
        shingle_sets = _extract_shingles(batch, similarity)
        signatures = probminhash.compute_signatures(shingle_sets, similarity.slots)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "size": pc.binary_length(batch["text"]).cast(pa.int64()),
                "digest": [
                    xxhash.xxh3_128_digest(b"".join(shingles))
                    for shingles in shingle_sets
                ],
                "signature": [signature.tobytes() for signature in signatures],
            }
        )


def attendees(meeting: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    """Keep rows that have a candidate match by signature, so only their texts need fetching."""
    is_candidate = np.zeros(len(meeting), bool)
    for index, candidates in _iter_candidates(meeting, similarity):
        is_candidate[index] = is_candidate[candidates] = True
    return meeting.filter(is_candidate)


def links(meeting: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    """Verify candidates on their texts, and link each cluster to the smallest id it merges with."""
    shingle_sets = _extract_shingles(meeting, similarity)
    threshold = similarity.threshold - _ROUNDING_TOLERANCE
    cluster_ids = meeting["class_id"].to_numpy()
    roots = cluster_ids.copy()
    for index, candidates in _iter_candidates(meeting, similarity):
        candidates = candidates[roots[candidates] != roots[index]]
        if not len(candidates):
            continue
        upper_bounds = probminhash.similarity_upper_bounds(
            shingle_sets[index], [shingle_sets[other] for other in candidates]
        )
        for other in candidates[upper_bounds >= threshold]:
            min_root, max_root = sorted((roots[index], roots[other]))
            if (
                min_root != max_root
                and probminhash.probability_jaccard(
                    shingle_sets[index], shingle_sets[other]
                )
                >= threshold
            ):
                roots[roots == max_root] = min_root
    _, first_indices = np.unique(cluster_ids, return_index=True)
    merged_indices = first_indices[cluster_ids[first_indices] != roots[first_indices]]
    return pa.table(
        {"node": cluster_ids[merged_indices], "root": roots[merged_indices]}
    )


def _extract_shingles(
    rows: pa.Table | pa.RecordBatch, similarity: SimilarityConfig
) -> list:
    length = similarity.shingle_words
    return [
        probminhash.weighted_shingles(text, length) for text in rows["text"].to_pylist()
    ]


def _iter_candidates(
    meeting: pa.Table, similarity: SimilarityConfig
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each row index with the indices of the later rows it must be compared with.

    Pairs with the same ``circle`` are already resolved. A two-chunk group only compares across
    chunks, and a group for a specific ``band`` only compares pairs that share no earlier band.
    """
    signatures = np.frombuffer(b"".join(meeting["signature"].to_pylist()), np.uint8)
    signatures = signatures.reshape(len(meeting), similarity.slots)
    resolved_set_ids = meeting["circle"].to_numpy()
    chunk_ids = meeting["chunk"].to_numpy()
    band = meeting["band"][0].as_py()
    is_single_chunk = meeting["low"][0] == meeting["high"][0]
    for index in range(len(meeting) - 1):
        is_eligible = (resolved_set_ids != resolved_set_ids[index]) & (
            is_single_chunk | (chunk_ids != chunk_ids[index])
        )
        other_indices = index + np.flatnonzero(is_eligible[index:])
        slot_matches = signatures[other_indices] == signatures[index]
        has_enough_matches = (
            slot_matches.sum(axis=1, dtype=np.uint16) >= similarity.least_agreement
        )
        band_matches = (
            slot_matches[has_enough_matches]
            .reshape(-1, similarity.bands, similarity.band_slots)
            .all(axis=2)
        )
        is_candidate = band_matches.any(axis=1)
        if band is not None:
            is_candidate &= band_matches.argmax(axis=1) == band
        if is_candidate.any():
            yield index, other_indices[has_enough_matches][is_candidate]
