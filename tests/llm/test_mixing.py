"""Tests for water-filling allocation of per-source targets and the sampling that approximates them."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from millrace.llm import mixing
from tests.llm.samples import EDGE_CASE_ROWS
from tests.support import collect_rows, collect_values

SCHEMA = "doc_id long, text string, source string"


@pytest.fixture
def corpus(documents):
    sources = ["a"] * 10 + ["b"] * 700 + ["é"] * 220 + [None] * 70
    return documents(
        [(n, "w " * 10, source) for n, source in enumerate(sources)], SCHEMA
    )


def sum_by_source(allocation_df) -> dict:
    totals_df = allocation_df.groupBy("source").agg(
        F.max("target"), F.sum("taken"), F.max("copies")
    )
    return {source: tuple(metrics) for source, *metrics in collect_rows(totals_df)}


def test_redistributes_excess_until_no_source_exceeds_its_cap(corpus, no_broadcast):
    assert sum_by_source(mixing.allocate_copies(corpus, (3, 1, 2), budget=1.5)) == {
        "a": (200, 200, 2),
        "b": (9000, 9000, 2),
        "é": (4400, 4400, 2),
        None: (1400, 1400, 2),
    }


def test_named_weights_with_budget_exceeding_all_caps(corpus):
    assert sum_by_source(
        mixing.allocate_copies(corpus, {"a": 1, None: 5}, budget=9, max_epochs=2.5)
    ) == {
        "a": (250, 250, 3),
        "b": (0, 0, 0),
        "é": (0, 0, 0),
        None: (1750, 1750, 3),
    }


def test_sampling_depends_on_seed_not_partitioning(corpus):
    def sample_ids(df, seed):
        return sorted(
            collect_values(
                mixing.sample_mixture(df, [1], budget=0.3, seed=seed).select("doc_id")
            )
        )

    assert (
        sample_ids(corpus.repartition(5), 1)
        == sample_ids(corpus, 1)
        != sample_ids(corpus, 2)
    )


def test_replicates_edge_case_rows_as_allocated_and_preserves_columns(documents):
    docs = [
        (doc_id, text, ["a", None][n % 2])
        for n, (doc_id, text) in enumerate(EDGE_CASE_ROWS)
    ]
    docs = documents([*docs, (500, None, "wordless")], SCHEMA)
    allocation = collect_rows(mixing.allocate_copies(docs, (3, 1, 2), 1.5))
    expected = Counter()
    for doc_id, size, _, _, sampled_size, _, copies in allocation:
        expected[doc_id] += copies
        assert sampled_size == copies * size <= 2 * size
    mixed_df = mixing.sample_mixture(docs, (3, 1, 2), 1.5)
    assert (
        Counter(collect_values(mixed_df.select("doc_id"))) == expected
        and expected[500] == 0
    )
    assert len(allocation) == docs.count() and mixed_df.columns == docs.columns
