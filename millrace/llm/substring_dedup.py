"""Substring deduplication: remove passages found in an earlier document, using window doubling.

A window of words can only be a duplicate if its sub-windows are. All short windows are compared
first. Only spans in which every window is a duplicate are searched again, at twice the window
length, until no candidates remain or the target length is reached.

Texts are shuffled once, into buckets. At each level a task first deduplicates within its batch and
emits one occurrence per distinct window, regardless of frequency. Windows are compared by
fingerprint: 32 bits where a collision only retains an extra candidate, and 64 bits where words are
removed. Each is compared only with the few million windows that separate hash bits assign to the
same partition.

Words are delimited by ASCII whitespace, and a null text has no words. Each row is a separate
document: null ids sort last, and duplicate ids are ordered as described in ``row_keys``. Long texts
are not truncated, and empty input produces empty output. Extra columns are ignored regardless of
their names.
"""

import math
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, size, struct

from millrace.llm import parcels
from millrace.llm.corpus import select_utf8_texts, estimate_corpus_bytes
from millrace.llm.hashing import mix64, hash_windows, hash_words
from millrace.llm.row_keys import KeyedRows
from millrace.llm.scratch import store, store_bucketed
from millrace.llm.tasks import (
    Batches,
    map_batches,
    map_numbered_groups,
    concat_ranges,
    find_run_starts,
    split_batches_by_size,
)

_SPANS_TYPE = "array<struct<start: long, end: long>>"
_ARROW_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
_BATCH_BYTES = 4 << 20
_TEXT_BYTES_PER_PARTITION = 8 << 20
_IS_SPACE = np.array([bytes([byte]).isspace() for byte in range(256)])


def remove_repeats(
    documents: DataFrame, window: int = 50, first_length: int = 13
) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs in an earlier document, by id.

    Returns ``doc_id``, ``n_words``, ``n_removed``, the ``removed`` word spans (zero-based
    ``start``, exclusive ``end``) and the remaining ``text`` with its whitespace preserved. Matching
    uses the original input, and repeats within a single document do not trigger removal. Doubling
    stops at ``window``, because a longer repeat is covered by its windows of that length.
    """
    keyed_rows, texts = _store_bucketed_texts(documents)
    repeats = dict(_iter_repeats_by_length(texts, first_length, window)).get(window)
    if repeats is None:
        with_spans = texts.withColumn("stretches", lit(None).cast(_SPANS_TYPE))
    else:
        with_spans = texts.join(repeats.hint("shuffle_hash"), "doc_id", "left")
    schema = (
        f"doc_id long, n_words long, n_removed long, removed {_SPANS_TYPE}, text binary"
    )
    cleaned = map_batches(
        with_spans, partial(_remove_spans_from_batches, window=window), schema
    )
    return keyed_rows.with_ids(cleaned.withColumn("text", col("text").cast("string")))


def repeated_stretches(documents: DataFrame, first_length: int = 13) -> DataFrame:
    """Profile repeat lengths in a corpus by doubling the window until no repeats remain.

    For each ``length``, returns the spans (``doc_id``, ``start``, ``end``) in which every window
    of that length also occurs elsewhere, in any document. Because this uses 32-bit fingerprints,
    about one window in 3,000 is a false positive.
    """
    keyed_rows, texts = _store_bucketed_texts(documents)
    levels = [
        repeats.select(lit(length).alias("length"), "doc_id", inline("stretches"))
        for length, repeats in _iter_repeats_by_length(texts, first_length, math.inf)
    ]
    return keyed_rows.with_ids(reduce(DataFrame.union, levels))


def _store_bucketed_texts(documents: DataFrame) -> tuple[KeyedRows, DataFrame]:
    keyed_rows = KeyedRows(documents.select(col("doc_id").cast("long"), "text"))
    return keyed_rows, store_bucketed(
        select_utf8_texts(keyed_rows.texts), "doc_id", "texts"
    )


def _iter_repeats_by_length(
    texts: DataFrame, first_length: int, window: float
) -> Iterator[tuple[int, DataFrame]]:
    """Yield each window length that has candidates, with the repeated spans per document."""
    length = min(first_length, window)
    if length < 1:
        raise ValueError("A window must hold at least one word.")
    num_partitions = max(
        texts.sparkSession.sparkContext.defaultParallelism,
        math.ceil(estimate_corpus_bytes(texts) / _TEXT_BYTES_PER_PARTITION),
    )
    full_text_span = array(struct(lit(0), F.length("text"))).cast(_SPANS_TYPE)
    candidates = texts.withColumn("stretches", full_text_span)
    while True:
        repeats = _search(candidates, length, num_partitions, decisive=length == window)
        yield length, repeats
        if length == window:
            return
        length = min(2 * length, window)
        candidate_spans = _filter_spans_by_length(repeats, length)
        if candidate_spans.isEmpty():
            return
        candidates = texts.join(candidate_spans.hint("shuffle_hash"), "doc_id")


def _filter_spans_by_length(repeats: DataFrame, length: int) -> DataFrame:
    spans = F.filter("stretches", lambda span: span["end"] - span["start"] >= length)
    return repeats.withColumn("stretches", spans).filter(size("stretches") > 0)


def _search(
    candidates: DataFrame, length: int, addresses: int, decisive: bool
) -> DataFrame:
    """Find duplicate windows; if ``decisive`` (final level), only those in an earlier document."""
    level_kwargs = {"addresses": addresses, "decisive": decisive}
    emit = partial(_emit_fingerprints, length=length, **level_kwargs)
    compare = partial(_compare_fingerprints, **level_kwargs)
    emitted = map_batches(candidates, emit, parcels.SCHEMA)
    hits = map_numbered_groups(emitted, "address", addresses, compare, parcels.SCHEMA)
    merge_hits = partial(_merge_hits_into_spans, length=length)
    schema = f"doc_id long, stretches {_SPANS_TYPE}"
    return store(
        map_numbered_groups(hits, "address", addresses, merge_hits, schema), "level"
    )


def _emit_fingerprints(
    batches: Batches, length: int, addresses: int, decisive: bool
) -> Batches:
    for batch in split_batches_by_size(batches, "text", _BATCH_BYTES):
        hashes, offsets, doc_ids, starts = _build_candidate_windows(
            batch.sort_by("doc_id"), length
        )
        fingerprints = hash_windows(hashes, length)[offsets]
        partition_hashes = (
            hash_windows(mix64(hashes), length)[offsets]
            if decisive
            else fingerprints >> 32
        )
        is_hit, is_first = _flag_duplicate_windows(fingerprints, doc_ids, decisive)
        yield _partition_hits_by_document(doc_ids[is_hit], starts[is_hit], addresses)
        fingerprints = fingerprints[is_first].astype(_fingerprint_dtype(decisive))
        yield parcels.pack_by_partition(
            partition_hashes[is_first] % addresses,
            doc_ids[is_first],
            starts[is_first],
            fingerprints,
        )


def _build_candidate_windows(
    batch: pa.RecordBatch, length: int
) -> tuple[np.ndarray, ...]:
    """Return all spans' word hashes, and each window's offset into them, doc id and start."""
    hashes, spans = [hash_words([])], []
    for row in batch.to_pylist():
        words = row["text"].split()
        for span in row["stretches"]:
            hashes.append(hash_words(words[span["start"] : span["end"]]))
            spans.append((row["doc_id"], span["start"], len(hashes[-1])))
    doc_ids, starts, sizes = np.array(spans, np.int64).T
    counts = np.maximum(sizes - length + 1, 0)
    offsets = concat_ranges(np.cumsum(sizes) - sizes, counts)
    return (
        np.concatenate(hashes),
        offsets,
        np.repeat(doc_ids, counts),
        concat_ranges(starts, counts),
    )


def _flag_duplicate_windows(
    prints: np.ndarray, doc_ids: np.ndarray, decisive: bool
) -> tuple[np.ndarray, ...]:
    """Return masks for the duplicate windows and for the first occurrence of each fingerprint."""
    order = np.argsort(prints)
    group_starts = find_run_starts(prints[order])
    group_sizes = np.diff(group_starts, append=len(order))
    is_hit, is_first = np.zeros((2, len(order)), bool)
    if decisive:
        grouped_ids = doc_ids[order]
        is_hit[
            order[
                grouped_ids
                > np.repeat(np.minimum.reduceat(grouped_ids, group_starts), group_sizes)
            ]
        ] = True
    else:
        is_hit[order[np.repeat(group_sizes > 1, group_sizes)]] = True
    is_first[np.minimum.reduceat(order, group_starts)] = True
    return is_hit, is_first


def _compare_fingerprints(
    received: pa.Table, addresses: int, decisive: bool
) -> pa.Table:
    map_side_hits = received.filter(received["prints"].is_null())
    pending = received.filter(received["prints"].is_valid())
    doc_ids, starts = parcels.unpack_positions(pending)
    is_hit, _ = _flag_duplicate_windows(
        parcels.unpack_fingerprints(pending, _fingerprint_dtype(decisive)),
        doc_ids,
        decisive,
    )
    new_hits = pa.table(
        _partition_hits_by_document(doc_ids[is_hit], starts[is_hit], addresses)
    )
    return pa.concat_tables([new_hits, map_side_hits.cast(new_hits.schema)])


def _partition_hits_by_document(
    doc_ids: np.ndarray, starts: np.ndarray, addresses: int
) -> pa.RecordBatch:
    """Hash-partition hits by document id to co-locate all hits of a document."""
    return parcels.pack_by_partition(
        mix64(doc_ids.view(np.uint64)) % addresses, doc_ids, starts
    )


def _fingerprint_dtype(decisive: bool) -> type:
    return np.uint64 if decisive else np.uint32


def _merge_hits_into_spans(received: pa.Table, length: int) -> pa.Table:
    """Merge consecutive hits into spans, one row per document. Tolerates duplicate hits."""
    doc_ids, starts = parcels.unpack_positions(received)
    order = np.lexsort((starts, doc_ids))
    doc_ids, starts = doc_ids[order], starts[order]
    span_offsets = np.union1d(
        find_run_starts(doc_ids), np.flatnonzero(np.diff(starts) > 1) + 1
    )
    ends = starts[np.append(span_offsets[1:], len(starts)) - 1] + length
    spans = pa.StructArray.from_arrays([starts[span_offsets], ends], ["start", "end"])
    doc_offsets = find_run_starts(doc_ids[span_offsets])
    spans_by_doc = pa.ListArray.from_arrays(
        np.append(doc_offsets, len(span_offsets)), spans
    )
    return pa.table(
        {"doc_id": doc_ids[span_offsets][doc_offsets], "stretches": spans_by_doc}
    )


def _remove_spans_from_batches(batches: Batches, window: int) -> Batches:
    for batch in split_batches_by_size(batches, "text", _BATCH_BYTES):
        rows = zip(batch["text"].to_pylist(), batch["stretches"].to_pylist())
        word_counts, spans_by_doc, texts = zip(
            *(_remove_spans(*row, window) for row in rows)
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": word_counts,
                "n_removed": [
                    sum(end - start for start, end in spans) for spans in spans_by_doc
                ],
                "removed": pa.array(spans_by_doc, _ARROW_SPANS_TYPE),
                "text": texts,
            }
        )


def _remove_spans(
    text: bytes, stretches: list[dict] | None, window: int
) -> tuple[int, list[tuple], bytes]:
    """Return the original word count, the removed spans and the remaining text."""
    words = text.split()
    if not stretches:
        return len(words), [], text
    # If a window repeats within a document, only its first occurrence was emitted for comparison.
    fingerprints = hash_windows(hash_words(words), window)
    hits = np.concatenate(
        [fingerprints[span["start"] : span["end"] - window + 1] for span in stretches]
    )
    starts = np.flatnonzero(np.isin(fingerprints, hits))
    gaps = np.flatnonzero(np.diff(starts) > window)
    spans = np.column_stack(
        [starts[np.append(0, gaps + 1)], starts[np.append(gaps, -1)] + window]
    )

    is_space = _IS_SPACE[np.frombuffer(b" " + text, np.uint8)]
    word_offsets = np.append(np.flatnonzero(is_space[:-1] & ~is_space[1:]), len(text))
    bounds = [0, *word_offsets[spans.ravel()], len(text)]
    remaining_text = b"".join(
        text[start:end] for start, end in zip(bounds[::2], bounds[1::2])
    )
    return len(words), list(map(tuple, spans.tolist())), remaining_text
