"""End-to-end tests for the queries and the corpus pipeline on populated and empty tables."""

import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, inline, when

import corpus_pipeline
from millrace.llm import queries, queries_sql
from millrace.sources.tables import read_table
from tests.llm.samples import EDGE_CASE_ROWS, generate_prose
from tests.support import (
    assert_matches_sql,
    get_physical_plan,
    collect_rows,
    collect_values,
)

SQL_BY_QUERY = {
    queries.exact_duplicates: queries_sql.EXACT_DUPLICATES_SQL,
    queries.removed_repeats: queries_sql.REMOVED_REPEATS_SQL,
}
JVM_ONLY_QUERIES = [
    queries.dialogue_perspectives,
    queries.quality_verdicts,
    queries.mix_allocation,
    queries.exact_duplicates,
]
PYTHON_WORKER_QUERIES = [
    queries.main_texts,
    queries.near_duplicates,
    queries.packed_pieces,
    queries.predicted_languages,
    queries.stored_tokens,
    queries.removed_repeats,
    corpus_pipeline.run,
]


@pytest.fixture(scope="module")
def no_rows(spark, small_tables, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("no-rows")
    for name in ("documents", "pages", "conversations"):
        read_table(spark, small_tables, name).limit(0).write.parquet(
            f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


@pytest.fixture(scope="module")
def ids_of_documents(spark, small_tables, token_ids) -> dict[int, np.ndarray]:
    rows = collect_rows(
        read_table(spark, small_tables, "documents").select("doc_id", "text")
    )
    return {doc_id: np.array(token_ids(text), "<u4") for doc_id, text in sorted(rows)}


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_sql(spark, medium_tables, query):
    assert_matches_sql(query(spark, medium_tables), SQL_BY_QUERY[query], medium_tables)


def test_exact_duplicates_match_sql_with_null_and_duplicate_ids(
    spark, documents, at, no_broadcast
):
    rows = [
        (None, "a"),
        (None, "A"),
        (None, "b"),
        (1, "b"),
        (1, "c"),
        (2, None),
        (3, ""),
    ]
    documents(rows + [(4, "d")] * 50).write.parquet(at("tables/documents.parquet"))
    groups_df = queries.exact_duplicates(spark, at("tables"))
    assert_matches_sql(groups_df, queries_sql.EXACT_DUPLICATES_SQL, at("tables"))


@pytest.mark.parametrize(
    "query", JVM_ONLY_QUERIES + PYTHON_WORKER_QUERIES, ids=lambda query: query.__name__
)
def test_empty_input_returns_empty_result(spark, no_rows, query):
    result_df = query(spark, no_rows)
    assert collect_rows(result_df) == []
    if query in JVM_ONLY_QUERIES:
        assert not any(
            name in get_physical_plan(result_df)
            for name in ("Python", "Arrow", "Pandas")
        )


def test_quality_verdicts_match_sql_metrics_and_labels(spark, medium_tables):
    quality_df = queries.quality_verdicts(spark, medium_tables)
    base_metrics_df = quality_df.select(*quality_df.columns[:6], "base_failed")
    assert_matches_sql(base_metrics_df, queries_sql.BASE_METRICS_SQL, medium_tables)
    predictions_df = quality_df.where("NOT base_failed").select("doc_id", "kept")
    labelled_df = predictions_df.join(
        read_table(spark, medium_tables, "labels"), "doc_id"
    )
    assert (
        np.mean(collect_values(labelled_df.selectExpr("kept = (quality = 1)"))) > 0.99
    )


def test_language_accuracy_on_held_out_documents(spark, medium_tables):
    predictions_df = queries.predicted_languages(spark, medium_tables).where("held_out")
    held_out_df = predictions_df.join(
        read_table(spark, medium_tables, "documents"), "doc_id"
    )
    rows = collect_rows(held_out_df.selectExpr("string(doc_id)", "lang = lang_pred"))
    assert all(zlib.crc32(doc_id.encode()) % 3 == 1 for doc_id, _ in rows)
    assert len(rows) > 250 and np.mean([is_correct for _, is_correct in rows]) > 0.97


def test_stored_tokens_have_expected_offsets_and_checksums(
    spark, small_tables, ids_of_documents
):
    starts = np.cumsum([0, *map(len, ids_of_documents.values())])
    assert sorted(collect_rows(queries.stored_tokens(spark, small_tables))) == [
        (doc_id, start, len(ids), zlib.crc32(ids))
        for (doc_id, ids), start in zip(ids_of_documents.items(), starts)
    ]


def test_packing_preserves_tokens_with_low_padding(
    spark, small_tables, ids_of_documents
):
    pieces = collect_rows(queries.packed_pieces(spark, small_tables))
    for doc_id, start, length, checksum, *_ in pieces:
        assert checksum == zlib.crc32(ids_of_documents[doc_id][start : start + length])
    num_tokens = sum(piece[2] for piece in pieces)
    num_sequences = len({piece[5] for piece in pieces})
    assert (
        num_tokens
        == sum(map(len, ids_of_documents.values()))
        > 0.97 * 1024 * num_sequences
    )


def test_pipeline_applies_every_stage(spark, documents, at):
    # The low-quality and duplicate documents are synthetic.
    rows = [*EDGE_CASE_ROWS, *((n, generate_prose(n, 200)) for n in range(200, 260))]
    rows += [
        (300, generate_prose(7, 200).replace(" ", "$$$ ")),
        (301, generate_prose(200, 200).upper()),
    ]
    rows += [(302, generate_prose(201, 199))]
    corpus_df = documents(rows).withColumn("source", when(col("doc_id") == 100, "book"))
    corpus_df.write.parquet(at("tables/documents.parquet"))
    pieces_df = corpus_pipeline.run(spark, at("tables")).select(inline("pieces"))
    copy_counts = Counter(collect_values(pieces_df.where("start = 0").select("doc_id")))
    assert copy_counts == {100: 1, 102: 4} | dict.fromkeys(
        [None, *range(201, 260), 301, 2**63 - 1], 2
    )
