"""Synthetic text data for tests."""

import random
from hashlib import sha256

from tests.odd_tables import EDGE_CASE_TEXTS

_SYLLABLES = "ka lo mi ren tus va del or in pe sha gu".split()
_SHORT_WORDS = "a of the to in is".split()


def generate_words(seed: int, num_words: int) -> list[str]:
    """Generate words deterministically from a seed. About 30% are short stop words."""
    rng = random.Random(seed)
    return [
        (
            rng.choice(_SHORT_WORDS)
            if rng.random() < 0.3
            else "".join(rng.choices(_SYLLABLES, k=3))
        )
        for _ in range(num_words)
    ]


def generate_prose(seed: int, num_words: int) -> str:
    """Generate lines of up to twenty synthetic words, each line ending with a period."""
    words = generate_words(seed, num_words)
    return "\n".join(
        " ".join(words[start : start + 20]) + "." for start in range(0, num_words, 20)
    )


LONG_TEXT = generate_prose(-1, 60_000)

# (doc_id, text) rows: nulls in both columns, empty and long texts, duplicate rows and IDs.
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (100, LONG_TEXT),
    (None, generate_prose(1, 80)),
    (None, None),
    (101, generate_prose(2, 80)),
    (101, generate_prose(2, 80)),
    (102, "a " + generate_prose(3, 80)),
    (102, "b " + generate_prose(4, 80)),
    (-(2**63), generate_prose(2, 80)),
    (2**63 - 1, generate_prose(2, 80).upper()),
]


def sort_by_id_and_digest(rows) -> list[tuple[int | None, str]]:
    """Replace null texts with empty strings, then sort by ID (nulls last) and text digest."""
    normalized_rows = [(doc_id, text or "") for doc_id, text in rows]
    return sorted(
        normalized_rows,
        key=lambda row: (row[0] is None, row[0], sha256(row[1].encode()).digest()),
    )
