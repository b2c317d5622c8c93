"""Tests that token IDs match the tokenizer library and are preserved by packing and storage."""

import os
import random
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyarrow import orc

from millrace.llm import packing, token_store
from millrace.llm.tokenizer import DEFAULT_VOCABULARY, TOKEN_DTYPE, Encoder, Tokenizer
from tests.llm.samples import EDGE_CASE_ROWS, generate_prose
from tests.support import (
    list_data_files,
    get_physical_plan,
    collect_rows,
    settings,
    collect_values,
)


@pytest.mark.parametrize("vocabulary", [DEFAULT_VOCABULARY, "word_bpe_49k.json"])
def test_per_word_encoding_matches_full_text_encoding(vocabulary, monkeypatch):
    monkeypatch.setattr("millrace.llm.tokenizer._SLOT_BITS", 8)
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], vocabulary).read_text(
        encoding="utf-8"
    )
    reference = Tokenizer.from_str(tokenizer_json)
    encoder = Encoder(tokenizer_json, 7)
    rng, fragments = random.Random(3), ["'s", "the", "x" * 50, "<|endoftext|>"]
    fragments += "   \n\n\t\r\0\x1c\x85\xa0\u2003\u3000ab1.<é日😀"
    for _ in range(5):
        texts = [
            "".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(500)
        ]
        ids, counts = encoder.encode(pa.array(texts).cast(pa.binary()))
        actual = [
            doc_tokens.tolist() for doc_tokens in np.split(ids, counts.cumsum()[:-1])
        ]
        assert actual == [
            [*reference.encode(text, add_special_tokens=False).ids, 7] for text in texts
        ]


def test_tournament_tree_matches_naive_first_fit_decreasing():
    sizes = random.Random(2).choices(range(1, 101), k=500)
    bin_loads, expected = [0] * len(sizes), {}
    for item in sorted(range(len(sizes)), key=lambda item: -sizes[item]):
        bin_index = next(
            n for n, load in enumerate(bin_loads) if load + sizes[item] <= 100
        )
        expected[item] = (bin_index, bin_loads[bin_index])
        bin_loads[bin_index] += sizes[item]
    assert dict(enumerate(zip(*packing.first_fit_decreasing(sizes, 100)))) == expected


def test_packing_assigns_every_token_to_exactly_one_piece(documents, token_ids):
    sequences_df = packing.pack(
        documents(EDGE_CASE_ROWS), sequence_length=128, group_bytes=100_000
    )
    expected = Counter(
        (
            doc_id,
            start,
            len(ids),
            np.array(ids[start : start + 128], TOKEN_DTYPE).tobytes(),
        )
        for doc_id, ids in (
            (doc_id, token_ids(text)) for doc_id, text in EDGE_CASE_ROWS
        )
        for start in range(0, len(ids), 128)
    )
    pieces_df = packing.explode_pieces(sequences_df).select(
        "doc_id", "start", "doc_tokens", "tokens"
    )
    assert Counter(collect_rows(pieces_df)) == expected
    sequences = collect_rows(sequences_df)
    assert len({sequence_id for sequence_id, *_ in sequences}) == len(sequences)
    for _, num_tokens, tokens, pieces in sequences:
        ends = np.cumsum([piece["length"] for piece in pieces]).tolist()
        assert [piece["offset"] for piece in pieces] == [0, *ends[:-1]] and ends[
            -1
        ] == num_tokens
        assert np.frombuffer(tokens, TOKEN_DTYPE)[num_tokens:].tolist() == [0] * (
            128 - num_tokens
        )


def test_token_store_round_trip_preserves_ids_and_order(
    spark, documents, token_ids, at
):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        token_store.write_tokens(documents(EDGE_CASE_ROWS), at("store"))
    stored_rows = collect_rows(
        token_store.read_tokens(spark, at("store")).orderBy("start"), ordered=True
    )
    doc_ids, starts, counts, ids = zip(*stored_rows)
    assert doc_ids[:2] == (None, None) and list(doc_ids[2:]) == sorted(doc_ids[2:])
    assert list(starts) == [0, *np.cumsum(counts)[:-1]] and counts == tuple(
        map(len, ids)
    )
    expected = Counter(
        (doc_id, tuple(token_ids(text))) for doc_id, text in EDGE_CASE_ROWS
    )
    assert Counter(zip(doc_ids, map(tuple, ids))) == expected
    assert len(list_data_files(at("store/tokens"))) > 1
    with pytest.raises(Exception, match="already exists"):
        token_store.write_tokens(documents([]), at("store"))


def test_orc_stripes_support_parallel_reads_and_predicate_pushdown(
    spark, documents, at
):
    df = documents((2 * n, generate_prose(n, 40)) for n in range(5000))
    with settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        token_store.write_tokens(
            df, at("store"), stripe_bytes=50_000, index_stride=1000
        )
    (file,) = list_data_files(at("store/tokens"))
    assert orc.ORCFile(file).nstripes > 2

    def count_scanned_rows(doc_id: int) -> int:
        lookup_df = spark.read.orc(at("store/tokens")).filter(f"doc_id = {doc_id}")
        lookup_df.collect()
        scan = lookup_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        return scan.metrics().apply("numOutputRows").value()

    # ID 4001 is absent but within the min/max statistics, so only a Bloom filter can rule it out.
    assert 0 < count_scanned_rows(4000) <= 1000 and count_scanned_rows(4001) == 0
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "50k"}):
        stored_df = token_store.read_tokens(spark, at("store"))
        assert (
            len(set(collect_values(stored_df.selectExpr("spark_partition_id()")))) > 2
        )
    assert "EqualTo(doc_id,8)" in get_physical_plan(stored_df.filter("doc_id = 8"))
