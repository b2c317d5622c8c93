"""Shared fixtures for the corpus operator tests."""

import os

import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from millrace.llm.tokenizer import DEFAULT_VOCABULARY

# Column names that the operators use internally.
CLASHING_NAMES = (
    "count key size draw kept name level width position content group seed row document words "
    "n_words class_id root copies target stretches origin unwanted_id lang_pred a.b"
).split()


@pytest.fixture(scope="session")
def documents(table):
    """Return a factory for document DataFrames, with extra columns to expose name collisions."""

    def build_documents(rows, schema="doc_id long, text string"):
        extra_columns = (lit("extra").alias(name) for name in CLASHING_NAMES)
        return table(list(rows), schema).select("*", *extra_columns)

    return build_documents


@pytest.fixture(scope="session")
def token_ids():
    """Return a reference encoder that tokenizes a full text and appends the EOS token ID."""
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    )
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
