"""Tests that substring deduplication by length doubling matches a brute-force window comparison."""

import random
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest

from millrace.llm import parcels, substring_dedup
from tests.llm.samples import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    sort_by_id_and_digest,
    generate_words,
)
from tests.support import get_physical_plan, collect_rows


def deduplicate_brute_force(rows, window: int) -> list[tuple]:
    seen, cleaned = set(), []
    for doc_id, text in sort_by_id_and_digest(rows):
        words = text.encode().split()
        ngrams = [tuple(words[n : n + window]) for n in range(len(words) - window + 1)]
        removed_positions = {
            n + k
            for n, ngram in enumerate(ngrams)
            if ngram in seen
            for k in range(window)
        }
        remaining_words = [
            word for n, word in enumerate(words) if n not in removed_positions
        ]
        cleaned.append((doc_id, len(words), len(removed_positions), remaining_words))
        seen.update(ngrams)
    return sorted(cleaned, key=repr)


def deduplicate_by_doubling(df, **kwargs) -> list[tuple]:
    rows = collect_rows(substring_dedup.remove_repeats(df, **kwargs).drop("removed"))
    return sorted(
        ((*fields, text.encode().split()) for *fields, text in rows), key=repr
    )


@pytest.mark.parametrize(("first_length", "window"), [(1, 11), (3, 12), (9, 9)])
def test_matches_brute_force_on_highly_repetitive_text(documents, first_length, window):
    rng = random.Random(window)
    rows = [(n, " ".join(rng.choices("ab", k=rng.randrange(60)))) for n in range(80)]
    rows += [(90, "c " * 40), (91, "c " * 20 + "d " + "c " * 20), (92, "e f g " * 20)]
    cleaned = deduplicate_by_doubling(
        documents(rows), first_length=first_length, window=window
    )
    assert cleaned == deduplicate_brute_force(rows, window)


def test_matches_brute_force_on_edge_cases_and_window_length_boundary(documents):
    passage = generate_words(7, 50)
    rows = [
        *EDGE_CASE_ROWS,
        (200, "x " + " ".join(passage)),
        (201, "\t".join(passage) + " y"),
    ]
    rows += [(202, " ".join(passage[:49]) + " z"), (203, "Start " + LONG_TEXT[-2000:])]
    assert deduplicate_by_doubling(documents(rows)) == deduplicate_brute_force(rows, 50)


def test_deduplicates_rows_with_null_or_duplicate_ids(documents):
    df = documents([(1, "a b c"), (1, "x y z"), (2, "a b c d"), (None, "x y z w")])
    cleaned_df = substring_dedup.remove_repeats(df, window=3).select("doc_id", "text")
    assert collect_rows(cleaned_df) == [
        (1, "a b c"),
        (1, "x y z"),
        (2, "d"),
        (None, "w"),
    ]
    spans_df = substring_dedup.repeated_stretches(df, first_length=3)
    assert collect_rows(spans_df) == [(3, doc_id, 0, 3) for doc_id in (1, 1, 2, None)]


def test_preserves_remaining_whitespace_and_avoids_reshuffling_text(documents):
    df = documents([(1, "b c d"), (2, " a\n\nb  c d\te\n")])
    cleaned_df = substring_dedup.remove_repeats(df, window=3).filter("n_removed > 0")
    assert collect_rows(cleaned_df) == [
        (2, 5, 3, [{"start": 1, "end": 4}], " a\n\ne\n")
    ]
    assert "Bucketed: true" in get_physical_plan(cleaned_df)


def test_doubling_stops_when_no_candidates_remain(documents):
    shared_text = " ".join(f"w{n}" for n in range(20))
    df = documents([(1, f"a b {shared_text} c"), (2, shared_text)])
    spans_df = substring_dedup.repeated_stretches(df, first_length=4)
    assert sorted(collect_rows(spans_df.filter("doc_id = 1"))) == [
        (n, 1, 2, 22) for n in (4, 8, 16)
    ]
    with patch.object(
        substring_dedup, "_search", wraps=substring_dedup._search
    ) as search_spy:
        assert substring_dedup.remove_repeats(df).filter("n_removed > 0").isEmpty()
    assert search_spy.call_count == 1


def test_packed_positions_round_trip_extreme_values():
    doc_ids = np.array([2**63 - 1, -(2**63), 0, 5])
    starts = np.array([7, 0, 2**40, 3])
    packed = pa.table(
        parcels.pack_by_partition(np.array([1, 1, 0, 1]), doc_ids, starts)
    )
    assert parcels.unpack_positions(packed).T.tolist() == [
        [0, 2**40],
        [2**63 - 1, 7],
        [-(2**63), 0],
        [5, 3],
    ]
