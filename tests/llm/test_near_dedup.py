"""ProbMinHash estimates its similarity, and the classes are those of comparing all pairs."""

import math
import random
from collections import Counter
from itertools import combinations
from unittest.mock import patch

import numpy as np
import pytest

from millrace.llm import near_dedup, probminhash
from tests.llm.samples import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    sort_by_id_and_digest,
    generate_words,
)
from tests.support import assert_same_rows, collect_rows, collect_values


def plain_weights(text: str) -> dict:
    words = text.encode().lower().split()
    counts = Counter(tuple(words[n : n + 5]) for n in range(max(len(words) - 4, 1)))
    return {shingle: 1 + math.log(count) for shingle, count in counts.items()}


def reference_similarity(x: dict, y: dict) -> float:
    kinds = Counter((x.get(key, 0), y.get(key, 0)) for key in x.keys() | y.keys())
    return sum(
        shared / sum(count * max(xj / xi, yj / yi) for (xj, yj), count in kinds.items())
        for (xi, yi), shared in kinds.items()
        if xi and yi
    )


def brute_force_clusters(rows) -> list[tuple]:
    ids, texts = zip(*sort_by_id_and_digest(rows))
    weights = dict(enumerate(map(plain_weights, texts)))
    classes = {n: n for n in weights}
    for one, other in combinations(weights, 2):
        low, high = sorted((classes[one], classes[other]))
        if low != high and not weights[one].keys().isdisjoint(weights[other].keys()):
            if reference_similarity(weights[one], weights[other]) >= 0.8 - 1e-9:
                classes = {
                    n: low if root == high else root for n, root in classes.items()
                }
    return [(ids[n], ids[root], n == root) for n, root in classes.items()]


def replace_random_words(
    words: list[str], edits: int, draw: random.Random
) -> list[str]:
    places = draw.sample(range(len(words)), edits)
    return [
        f"edit{draw.random()}" if n in places else word for n, word in enumerate(words)
    ]


def make_shingles(weights: dict[int, float]) -> probminhash.Shingles:
    keys, values = zip(*sorted(weights.items()))
    return probminhash.Shingles(
        np.array(keys, np.uint64), np.array(values) / sum(values)
    )


@pytest.mark.parametrize("size", [2, 40, 30_000])
def test_signatures_agree_as_often_as_the_weighted_sets_are_similar(size):
    draw = random.Random(size)
    keys = [draw.getrandbits(64) for _ in range(size + size // 4)]
    x, y = (
        {key: draw.choice([1, 2, 9]) for key in some}
        for some in (keys[:size], keys[-size:])
    )
    one, other = probminhash.compute_signatures(
        [make_shingles(x), make_shingles(y)], 4096
    )
    exact = reference_similarity(x, y)
    assert (one == other).mean() == pytest.approx(exact, abs=0.03)
    assert probminhash.probability_jaccard(
        make_shingles(x), make_shingles(y)
    ) == pytest.approx(exact)
    assert (
        probminhash.similarity_upper_bounds(make_shingles(x), [make_shingles(y)])[0]
        >= exact - 1e-12
    )
    assert (probminhash.compute_signatures([make_shingles(y)], 4096)[0] == other).all()


@pytest.mark.parametrize(
    "seats", [(64, 512), (2, 6)], ids=["usual-chunks", "tiny-chunks"]
)
def test_no_link_is_lost_among_groups_chains_and_near_misses(
    documents, no_broadcast, seats
):
    draw = random.Random(5)
    base = generate_words(1, 150)
    chain = [generate_words(2, 150)]
    for _ in range(15):
        chain.append(replace_random_words(chain[-1], 3, draw))
    texts = [
        *chain,
        *(replace_random_words(base, draw.randrange(7), draw) for _ in range(150)),
    ]
    texts += [
        generate_words(3, 60) + generate_words(n, draw.randrange(25))
        for n in range(10, 40)
    ]
    texts += [base[:20] * repeats + base[20:60] for repeats in (1, 2, 3, 9, 40)]
    texts += [generate_words(*each) for each in [(4, 104), (4, 84), (5, 104), (5, 83)]]
    rows = list(zip(draw.sample(range(10_000), len(texts)), map(" ".join, texts)))
    with patch.multiple(
        near_dedup, _FIRST_MEETING_SEATS=seats[0], _CHUNK_SEATS=seats[1]
    ):
        classes = near_dedup.cluster_near_duplicates(documents(rows))
    assert sorted(collect_rows(classes)) == brute_force_clusters(rows)


def test_odd_rows_keep_one_document_of_each_class_with_all_its_columns(documents):
    rows = [
        *EDGE_CASE_ROWS,
        (200, "Another start. " + LONG_TEXT),
        (201, LONG_TEXT[:200_000]),
    ]
    kept = near_dedup.drop_near_duplicates(documents(rows))
    expected = [doc_id for doc_id, _, is_kept in brute_force_clusters(rows) if is_kept]
    assert Counter(collect_values(kept.select("doc_id"))) == Counter(expected)
    assert (
        200 not in expected
        and 201 in expected
        and kept.columns == documents(rows).columns
    )


def test_rows_that_lack_or_share_an_id_get_their_classes(documents, no_broadcast):
    one, two, three = (" ".join(generate_words(seed, 100)) for seed in range(3))
    rows = [
        (None, one),
        (None, f"{one} end"),
        (1, two),
        (1, two),
        (1, three),
        (None, f"{two} end"),
    ]
    rows += [(0, f"{three} end")]
    classes = near_dedup.cluster_near_duplicates(documents(rows))
    assert_same_rows(collect_rows(classes), brute_force_clusters(rows))
