"""Weighted shingles, probability Jaccard similarity and ProbMinHash signatures.

See Ertl, "ProbMinHash" (2020), and Moulton and Jiang, "Maximally consistent sampling and the
Jaccard index of probability distributions" (2018). For texts with no repeated shingles, the
similarity is the ordinary Jaccard index of their shingle sets.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from millrace.llm.hashing import random_bits, hash_windows, hash_words

_LABEL_MASK = np.uint64(0xFF)


class Shingles(NamedTuple):
    """A text's distinct shingle hashes in ascending order, with weights that sum to 1."""

    keys: np.ndarray
    weights: np.ndarray


def weighted_shingles(text: bytes, length: int) -> Shingles:
    """Extract weighted shingles of ``length`` words from a text, lowercasing ASCII letters.

    A shingle that occurs n times has weight 1 + ln n, so that repeated phrases do not dominate. A
    text with fewer than ``length`` words, including an empty one, yields a single shingle.
    """
    words = text.lower().split()
    if len(words) < length:
        return Shingles(hash_words([b" ".join(words)]), np.ones(1))
    keys, counts = np.unique(
        hash_windows(hash_words(words), length), return_counts=True
    )
    weights = 1 + np.log(counts)
    return Shingles(keys, weights / weights.sum())


def compute_signatures(shingle_sets: Sequence[Shingles], num_slots: int) -> np.ndarray:
    """Compute a ``num_slots``-byte signature per text. The slot match rate estimates similarity.

    Each shingle generates arrivals in random slots as a Poisson process whose rate is its weight,
    and each slot stores a one-byte label of its earliest arrival. A shingle is pruned once its
    arrival time exceeds the maximum over its text's slots, since it can no longer update any. So n
    shingles cost about n + num_slots * ln(num_slots) arrivals rather than n * num_slots.
    """
    keys, weights = map(np.concatenate, zip(*shingle_sets))
    doc_indices = np.repeat(
        np.arange(len(shingle_sets)), [len(shingles.keys) for shingles in shingle_sets]
    )
    # Positive floats sort like their bit patterns, so an arrival's low byte can store its label.
    min_arrivals = np.full((len(shingle_sets), num_slots), np.inf).view(np.uint64)
    last_times, num_drawn = np.zeros(len(keys)), 0
    while len(keys):
        # Short texts need many arrivals per shingle, so draw increasingly large batches.
        batch_size = max(1, num_drawn // 2)
        bits = random_bits(keys, num_drawn, batch_size)
        wait_times = -np.log(((bits >> 32) + 0.5) / 2**32)
        arrival_times = (
            last_times[:, None] + wait_times.cumsum(axis=1) / weights[:, None]
        )
        slot_indices = (((bits >> 8 & 0xFFFFFF) * num_slots) >> 24).astype(np.int64)
        arrivals = arrival_times.view(np.uint64) & ~_LABEL_MASK | bits & _LABEL_MASK
        np.minimum.at(
            min_arrivals.ravel(),
            (doc_indices[:, None] * num_slots + slot_indices).ravel(),
            arrivals.ravel(),
        )

        last_times, num_drawn = arrival_times[:, -1], num_drawn + batch_size
        is_active = last_times < min_arrivals.max(axis=1).view(np.float64)[doc_indices]
        keys, weights, doc_indices, last_times = (
            array[is_active] for array in (keys, weights, doc_indices, last_times)
        )
    return (min_arrivals & _LABEL_MASK).astype(np.uint8)


def probability_jaccard(left: Shingles, right: Shingles) -> float:
    """Compute the probability Jaccard similarity of two weighted shingle sets.

    This is the sum over shared shingles i of 1 / sum_j max(xj / xi, yj / yi). With shingles sorted
    by x / y, the maximum is the y term for j < i and the x term for j >= i.
    """
    positions = np.searchsorted(left.keys, right.keys) % len(left.keys)
    is_shared = left.keys[positions] == right.keys
    x = left.weights[positions[is_shared]]
    y = right.weights[is_shared]
    order = np.argsort(x / y)
    x, y = x[order], y[order]
    x_suffix_sum = 1 - (x.cumsum() - x)
    y_prefix_sum = 1 - y.sum() + (y.cumsum() - y)
    return float((1 / (x_suffix_sum / x + y_prefix_sum / y)).sum())


def similarity_upper_bounds(
    query: Shingles, candidates: Sequence[Shingles]
) -> np.ndarray:
    """Compute an upper bound on each candidate's similarity to ``query`` from the shared weight."""
    keys, weights = map(np.concatenate, zip(*candidates))
    offsets = np.cumsum([0, *(len(candidate.keys) for candidate in candidates[:-1])])
    positions = np.searchsorted(query.keys, keys) % len(query.keys)
    is_shared = query.keys[positions] == keys
    query_overlap = np.add.reduceat(query.weights[positions] * is_shared, offsets)
    candidate_overlap = np.add.reduceat(weights * is_shared, offsets)
    return (
        query_overlap
        * candidate_overlap
        / np.maximum(
            query_overlap + candidate_overlap - query_overlap * candidate_overlap,
            np.finfo(float).tiny,
        )
    )
