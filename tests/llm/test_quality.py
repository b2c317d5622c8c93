"""Tests for quality rules weighted by estimated accuracy. The low-quality text is synthetic."""

import random
from collections import Counter

import pytest

from millrace.llm import quality
from millrace.llm.label_model import ABSTAIN, BAD, GOOD, fit_label_model
from tests.llm.samples import EDGE_CASE_ROWS, generate_words, generate_prose
from tests.support import collect_rows, collect_values


def test_label_model_recovers_accuracies_from_unlabelled_votes():
    rng = random.Random(4)
    accuracies = [(0.95, 0.9), (0.9, 0.6), (0.7, 0.8), (0.99, 0.3)]

    def simulate_votes(label: int) -> tuple:
        votes = (
            label if rng.random() < accuracy[label == BAD] else -label
            for accuracy in accuracies
        )
        return tuple(vote if rng.random() < 0.8 else ABSTAIN for vote in votes)

    counts = Counter(
        simulate_votes(GOOD if rng.random() < 0.7 else BAD) for _ in range(100_000)
    )
    model = fit_label_model(counts, 4)
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    for estimated, expected in zip(model.accuracies, accuracies):
        assert (estimated.on_good, estimated.on_bad) == pytest.approx(
            expected, abs=0.03
        )


def test_rejects_low_quality_documents_despite_unreliable_rule(documents):
    rows = [(n, generate_prose(n, 120)) for n in range(150)]
    rows += [(n, "### ".join(generate_words(n, 120))) for n in range(150, 170)]
    rows += [(n, "word | ".join(generate_words(n, 120))) for n in range(170, 190)]
    rows += [(190, generate_prose(1, 49)), (191, generate_prose(1, 20) * 6)]
    noisy_rule = quality.QualityRule("coin", "word_chars % 2 = 0", "word_chars % 2 = 1")
    accepted_df = quality.assess_quality(
        documents(rows), [*quality.RULES, noisy_rule]
    ).filter("kept")
    assert sorted(collect_values(accepted_df.select("doc_id"))) == list(range(150))


def test_filter_leaves_clean_corpus_unchanged(documents):
    df = documents((n, generate_prose(n, 50 + n)) for n in range(200))
    assert collect_rows(quality.filter_by_quality(df)) == collect_rows(df)


def test_accepts_document_when_all_rules_abstain_in_mostly_bad_corpus():
    model = fit_label_model(
        {(BAD, BAD): 9000, (GOOD, GOOD): 500, (ABSTAIN, ABSTAIN): 500}, 2
    )
    assert model.probability((BAD, BAD)) < 0.5 <= model.probability((ABSTAIN, ABSTAIN))


def test_metrics_match_hand_computed_values(documents):
    df = documents([(1, "a b c\n \n \na b c\né# <> a b\n")])
    assert collect_rows(quality.assess_quality(df))[0][:6] == (1, 10, 12, 3, 1, 6)


def test_filters_edge_case_rows_independently(documents):
    filtered_df = quality.filter_by_quality(documents(EDGE_CASE_ROWS))
    expected = [
        (doc_id, text)
        for doc_id, text in EDGE_CASE_ROWS
        if len((text or "").split()) >= 50
    ]
    assert Counter(collect_rows(filtered_df.select("doc_id", "text"))) == Counter(
        expected
    )
    assert filtered_df.columns == documents([]).columns
