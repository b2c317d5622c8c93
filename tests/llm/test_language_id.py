"""Tests for language identification with hyperdimensional profiles, using synthetic sentences."""

import numpy as np
import pytest

from millrace.llm import language_id
from tests.support import collect_rows

SCHEMA = "doc_id long, text string, lang string"
EXAMPLES = [
    (1, "the weather is fine and the children are in the garden", "en"),
    (2, "погода хорошая и дети играют в саду", "ru"),
    (3, "今天天气很好孩子们在花园里", "zh"),
    (4, "1234 !", "digits"),
    (5, None, "none"),
    (6, "дети", None),
]


def trigram_vector(trigram: str) -> np.ndarray:
    first, second, third = map(ord, trigram)
    key = np.array([first << 42 | second << 21 | third], np.uint64)
    return language_id.encode_trigrams(key, 2048)[0]


def test_trigram_binding_is_multiplicative_and_order_sensitive():
    assert (
        trigram_vector("abc") * trigram_vector("abd")
        == trigram_vector("xyc") * trigram_vector("xyd")
    ).all()
    assert (
        trigram_vector("axz") * trigram_vector("ayz")
        == np.roll(trigram_vector("aax") * trigram_vector("aay"), 1)
    ).all()
    assert abs(trigram_vector("abc") @ trigram_vector("cba")) < 0.1 * 2048


def test_profile_is_sum_of_trigram_vectors():
    (profile,) = language_id.build_profiles([language_id.trigrams(b"Ab, 1 ab!")], 2048)
    assert (
        profile
        == 2 * trigram_vector("\0ab")
        + 2 * trigram_vector("ab\0")
        + trigram_vector("b\0a")
    ).all()


def test_edge_case_predictions_depend_only_on_full_text(documents):
    prototypes = language_id.learn_prototypes(documents(EXAMPLES * 2, SCHEMA))
    assert prototypes.languages == ["en", "ru", "zh"]
    long_text = "the garden " * 5000 + "дети играют " * 50_000
    texts = ["THE GARDEN", "天气很好", long_text, None, "", " 12 ?", "THE GARDEN"]
    df = documents(zip([1, 2, 3, 4, 5, None, 1], texts, ["ru"] * 7), SCHEMA)
    predictions = collect_rows(language_id.predict_languages(df, prototypes))
    assert [language for _, language, _ in predictions] == [
        "en",
        "en",
        "zh",
        "ru",
        "und",
        "und",
        "und",
    ]
    assert all(
        (score == 0) == (language == "und") and score <= 1
        for _, language, score in predictions
    )


def test_ties_pick_first_language_and_empty_training_set_predicts_undetermined(
    documents,
):
    df = documents([(1, "same", "b"), (2, "same", "a")], SCHEMA)
    tied_prototypes, empty_prototypes = map(
        language_id.learn_prototypes, (df, df.limit(0))
    )
    assert collect_rows(language_id.predict_languages(df, tied_prototypes)) == [
        (1, "a", 1),
        (2, "a", 1),
    ]
    assert collect_rows(language_id.predict_languages(df, empty_prototypes)) == [
        (1, "und", 0),
        (2, "und", 0),
    ]
    with pytest.raises(ValueError, match="more than 1 languages"):
        language_id.learn_prototypes(df, most_languages=1)
