"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Each letter has a random vector of +1 and -1 values. A trigram's vector is the element-wise product
(binding) of its letter vectors, each rotated by its position. A text's profile is the sum (bundle)
of its trigram vectors, and a language's prototype is the sum of its text profiles. A text is
assigned the language whose prototype has the highest cosine similarity. Vectors are derived from a
hash, so any script works without a vocabulary. Training and prediction each read the texts once,
in full, and never shuffle them.

Each row is classified independently of its ID, and duplicate rows each count in training. Training
ignores rows with no language or no letters. A text that is null or has no letters gets ``und`` with
score 0, as does every text if there are no prototypes. Ties go to the language that sorts first,
and empty input produces empty output. Extra columns are ignored regardless of their names.
"""

import sys
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, posexplode, sort_array, struct

from millrace.llm.corpus import text_or_empty
from millrace.llm.hashing import random_bits, mix64
from millrace.llm.tasks import Batches, map_batches, split_batches_by_size

UNDETERMINED = "und"

# Distinct trigrams, each packed as three 21-bit code points, and their counts.
Trigrams = tuple[np.ndarray, np.ndarray]

_LETTER_BITS = 21
_BATCH_BYTES = 1 << 20
_ROW_OVERHEAD_BYTES = 1024
_TRIGRAM_BATCH_SIZE = 1024


@dataclass(frozen=True)
class LanguagePrototypes:
    """The learned languages sorted by name, and a unit vector for each."""

    languages: Sequence[str]
    vectors: np.ndarray


def learn_prototypes(
    labelled: DataFrame, dimensions: int = 2048, most_languages: int = 2000
) -> LanguagePrototypes:
    """Build one prototype per ``lang`` by summing the profiles of its ``text`` values.

    The prototypes are broadcast to every task, so exceeding ``most_languages`` raises an error.
    """
    if dimensions < 1 or dimensions % 64:
        raise ValueError("The number of dimensions must be a multiple of 64.")
    examples = labelled.filter(col("lang").isNotNull()).select(
        col("lang").cast("string"), text_or_empty().cast("binary").alias("text")
    )
    sum_profiles = partial(_bundle_by_language, dimensions=dimensions)
    language_profiles = (
        map_batches(examples, sum_profiles, "lang string, profile array<long>")
        .select("lang", posexplode("profile").alias("dimension", "value"))
        .groupBy("lang", "dimension")
        .agg(F.sum("value").alias("value"))
        .groupBy("lang")
        .agg(
            sort_array(collect_list(struct("dimension", "value")))["value"].alias(
                "profile"
            )
        )
    )
    table = language_profiles.limit(most_languages + 1).toArrow().sort_by("lang")
    if len(table) > most_languages:
        raise ValueError(f"The labels name more than {most_languages} languages.")
    vectors = (
        table["profile"].combine_chunks().flatten().to_numpy().reshape(-1, dimensions)
    )
    return LanguagePrototypes(table["lang"].to_pylist(), _l2_normalize(vectors))


def predict_languages(
    documents: DataFrame, prototypes: LanguagePrototypes
) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and ``score``, the cosine similarity clipped to [0, 1]."""
    texts = documents.select("doc_id", text_or_empty().cast("binary").alias("text"))
    broadcast_prototypes = documents.sparkSession.sparkContext.broadcast(prototypes)
    schema = f"doc_id {texts.dtypes[0][1]}, lang_pred string, score double"
    return map_batches(
        texts,
        lambda batches: _predict_batches(batches, broadcast_prototypes.value),
        schema,
    )


def trigrams(text: bytes) -> Trigrams:
    """Count character trigrams after lowercasing and collapsing runs of non-letters to one space."""
    padded = f" {text.decode(errors='replace').lower()} "
    codes = _build_letter_lookup().take(
        np.frombuffer(padded.encode("utf-32-le"), "<u4")
    )
    codes = codes[np.append(True, (codes[1:] | codes[:-1]) > 0)].astype(np.uint64)
    keys = (codes[:-2] << 2 * _LETTER_BITS) | (codes[1:-1] << _LETTER_BITS) | codes[2:]
    return np.unique(keys, return_counts=True)


def encode_trigrams(keys: np.ndarray, dimensions: int) -> np.ndarray:
    """Multiply each trigram's letter vectors, rotating the first by two and the second by one."""
    # A set bit represents -1, so XOR is equivalent to multiplication.
    packed_vectors = np.zeros((len(keys), dimensions // 8), np.uint8)
    for rotation in range(3):
        codes = (keys >> rotation * _LETTER_BITS) & ((1 << _LETTER_BITS) - 1)
        letters, inverse = np.unique(codes, return_inverse=True)
        letter_vectors = random_bits(mix64(letters), 0, dimensions // 64).view(np.uint8)
        rotated = np.roll(np.unpackbits(letter_vectors, axis=1), rotation, axis=1)
        packed_vectors ^= np.packbits(rotated, axis=1)[inverse]
    return (1 - 2 * np.unpackbits(packed_vectors, axis=1).view(np.int8)).astype(
        np.float32
    )


def build_profiles(texts: Sequence[Trigrams], dimensions: int) -> np.ndarray:
    """Sum each text's trigram vectors. Trigrams shared between texts are encoded only once."""
    keys, counts = map(np.concatenate, zip(*texts))
    text_indices = np.repeat(
        np.arange(len(texts)), [len(text_keys) for text_keys, _ in texts]
    )
    unique_keys, inverse = np.unique(keys, return_inverse=True)
    profiles = np.zeros((len(texts), dimensions))
    for start in range(0, len(unique_keys), _TRIGRAM_BATCH_SIZE):
        vectors = encode_trigrams(
            unique_keys[start : start + _TRIGRAM_BATCH_SIZE], dimensions
        )
        in_batch = (inverse >= start) & (inverse < start + len(vectors))
        weights = np.zeros((len(texts), len(vectors)), np.float32)
        weights[text_indices[in_batch], inverse[in_batch] - start] = counts[in_batch]
        profiles += weights @ vectors
    return profiles


def _bundle_by_language(batches: Batches, dimensions: int) -> Batches:
    language_profiles = defaultdict(lambda: np.zeros(dimensions, np.int64))
    for batch in split_batches_by_size(
        batches, "text", _BATCH_BYTES, _ROW_OVERHEAD_BYTES
    ):
        trigrams_by_language = defaultdict(list)
        for language, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
            trigrams_by_language[language].append(trigrams(text))
        # Profiles are linear in trigram counts, so counts can be summed per language before encoding.
        for language, profile in zip(
            trigrams_by_language,
            build_profiles(
                list(map(_merge_trigram_counts, trigrams_by_language.values())),
                dimensions,
            ),
        ):
            if profile.any():
                language_profiles[language] += profile.astype(np.int64)
    if language_profiles:
        yield pa.record_batch(
            {
                "lang": list(language_profiles),
                "profile": list(language_profiles.values()),
            }
        )


def _merge_trigram_counts(texts: Sequence[Trigrams]) -> Trigrams:
    keys, counts = map(np.concatenate, zip(*texts))
    unique_keys, inverse = np.unique(keys, return_inverse=True)
    return unique_keys, np.bincount(inverse, counts)


def _predict_batches(batches: Batches, prototypes: LanguagePrototypes) -> Batches:
    for batch in split_batches_by_size(
        batches, "text", _BATCH_BYTES, _ROW_OVERHEAD_BYTES
    ):
        languages = np.full(len(batch), UNDETERMINED, object)
        scores = np.zeros(len(batch))
        if prototypes.languages:
            trigram_counts = list(map(trigrams, batch["text"].to_pylist()))
            vectors = _l2_normalize(
                build_profiles(trigram_counts, prototypes.vectors.shape[1])
            )
            has_letter = vectors.any(axis=1)
            similarities = vectors[has_letter] @ prototypes.vectors.T
            languages[has_letter] = np.array(prototypes.languages, object)[
                similarities.argmax(axis=1)
            ]
            scores[has_letter] = similarities.max(axis=1).clip(0, 1).round(9)
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "lang_pred": languages, "score": scores}
        )


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale integer-valued rows to unit length, leaving all-zero rows unchanged."""
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)


@cache
def _build_letter_lookup() -> np.ndarray:
    """Build a lookup table that maps letter code points to themselves and all others to 0."""
    codes = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    return codes * np.char.isalpha(codes.view("U1"))
