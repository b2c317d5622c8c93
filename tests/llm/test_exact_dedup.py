"""Tests that block-based deduplication finds the same groups as full-text comparison."""

import random
from collections import defaultdict

import pytest

from millrace.llm import exact_dedup
from tests.llm.samples import EDGE_CASE_ROWS, sort_by_id_and_digest, generate_prose
from tests.support import assert_same_rows, largest_task_share, collect_rows, settings


def expected_groups(rows) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text in sort_by_id_and_digest(rows):
        groups[text.encode().lower()].append(doc_id)
    expected = []
    for ids in groups.values():
        keep_id = max(set(ids) - {None}, default=None)
        expected += [
            (member_id, keep_id, len(ids), i == ids.index(keep_id))
            for i, member_id in enumerate(ids)
        ]
    return expected


def test_distinguishes_texts_with_reordered_or_repeated_blocks(documents, no_broadcast):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices("aaaaaaAAbéÉ", k=rng.randrange(12))) for _ in range(900)
    ]
    rows = list(enumerate(texts))
    groups = exact_dedup.find_duplicate_groups(documents(rows), block_bytes=3)
    assert_same_rows(collect_rows(groups), expected_groups(rows))


def test_handles_edge_case_rows(documents):
    rows = [*EDGE_CASE_ROWS, (200, "x" * 39_999 + "y"), (201, "X" * 40_000)]
    groups = exact_dedup.find_duplicate_groups(documents(rows), block_bytes=20_000)
    assert_same_rows(collect_rows(groups), expected_groups(rows))


def test_keeps_one_row_per_distinct_text_regardless_of_id(documents):
    distinct_rows = [(None, "a"), (None, "b"), (1, "c"), (1, "d"), (2, "e")]
    deduplicated = exact_dedup.drop_duplicates(
        documents([*distinct_rows * 2, (None, "c"), (1, "e")])
    )
    assert collect_rows(deduplicated) == collect_rows(documents(distinct_rows))


def test_keeps_highest_id_duplicate_with_all_columns(documents):
    df = documents(
        (n, generate_prose(n if n % 3 else 0, 10)) for n in [*range(600), 1, 597]
    )
    deduplicated = exact_dedup.drop_duplicates(df)
    assert collect_rows(deduplicated) == collect_rows(
        df.filter("doc_id % 3 > 0 OR doc_id = 597").distinct()
    )
    assert deduplicated.columns == df.columns


def test_heavily_duplicated_text_does_not_cause_partition_skew(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "store", lambda rows, label: rows)
    df = spark.range(9000).selectExpr(
        "id AS doc_id", "string(if(id % 3 = 0, 0, id)) AS text"
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        content_ids = exact_dedup._assign_content_ids(
            df, lambda docs: exact_dedup._blocks(docs, 8)
        )
        assert largest_task_share(content_ids) < 0.2


def test_rejects_zero_block_size(documents):
    with pytest.raises(ValueError, match="block"):
        exact_dedup.find_duplicate_groups(documents([]), block_bytes=0)
