"""Pack tokenized documents into fixed-length training sequences.

Documents are randomly partitioned into groups of bounded size. Each group is packed independently
by first-fit decreasing, using a tournament tree over the remaining capacity of its sequences
(Johnson, "Fast algorithms for bin packing", 1974). A document is split only if it is longer than a
sequence.
"""

import math
from collections.abc import Callable, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, inline, lit

from millrace.llm.corpus import select_utf8_texts, estimate_corpus_bytes
from millrace.llm.tasks import (
    map_groups,
    concat_ranges,
    find_run_starts,
    split_batches_by_size,
)
from millrace.llm.tokenizer import TOKEN_DTYPE, Encoder, broadcast_encoder
from millrace.operators.partitions import salt

_SEQUENCE_SCHEMA = """
    sequence_id long, n_tokens long, tokens binary,
    pieces array<struct<doc_id: long, start: long, length: long, doc_tokens: long, offset: long>>
"""
_ENCODE_BATCH_BYTES = 256 << 10


def pack(
    documents: DataFrame,
    sequence_length: int = 1024,
    vocabulary: str | None = None,
    end_id: int = 0,
    group_bytes: int = 4 << 20,
    seed: int = 0,
) -> DataFrame:
    """Tokenize documents and pack them into sequences, shuffling the texts once.

    Returns one row per sequence. ``tokens`` holds ``sequence_length`` little-endian unsigned
    32-bit token ids, padded with ``end_id`` after the first ``n_tokens``. Each entry in ``pieces``
    maps a document's token range (``start`` and ``length``, out of ``doc_tokens``) to its
    ``offset`` in the sequence. ``sequence_id`` is unique but not consecutive. A group holds
    ``group_bytes`` of text on average; larger groups need less padding but more memory.

    Every row is packed, including rows with null or duplicate ids, since a mixture represents
    extra epochs as duplicate rows. A null or empty text encodes to just ``end_id``, and empty input
    yields no sequences. Additional columns are ignored, regardless of their names.
    """
    if sequence_length < 1 or group_bytes < 1:
        raise ValueError("The sequence length and the group size must be positive.")
    texts = select_utf8_texts(documents)
    num_groups = max(1, math.ceil(estimate_corpus_bytes(texts) / group_bytes))
    seeded_texts = texts.withColumn("seed", lit(seed))
    salted_texts = seeded_texts.select(
        "doc_id", "text", salt(seeded_texts, num_groups).alias("group")
    )
    encoder = broadcast_encoder(documents.sparkSession, vocabulary, end_id)
    pack_fn = partial(
        _pack_group, encoder=encoder, capacity=sequence_length, padding=end_id
    )
    return map_groups(salted_texts, ["group"], pack_fn, _SEQUENCE_SCHEMA)


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Explode packed sequences into one row per piece, with that piece's slice of ``tokens``."""
    first_byte = col("offset") * TOKEN_DTYPE.itemsize + 1
    piece_tokens = col("tokens").substr(
        first_byte, col("length") * TOKEN_DTYPE.itemsize
    )
    return sequences.select("sequence_id", inline("pieces"), "tokens").withColumn(
        "tokens", piece_tokens
    )


def first_fit_decreasing(
    sizes: Sequence[int], capacity: int
) -> tuple[list[int], list[int]]:
    """Return each item's bin and its offset within that bin, in O(n log n) time."""
    num_leaves = 1 << len(sizes).bit_length()
    # Node k has children 2k and 2k + 1, and stores the maximum free space of any bin below it.
    free_space = [capacity] * (2 * num_leaves)
    bins, offsets = [0] * len(sizes), [0] * len(sizes)
    for item in sorted(range(len(sizes)), key=sizes.__getitem__, reverse=True):
        size, node = sizes[item], 1
        while node < num_leaves:
            node = 2 * node + (free_space[2 * node] < size)
        bins[item], offsets[item] = node - num_leaves, capacity - free_space[node]
        free_space[node] -= size
        while node := node // 2:
            free_space[node] = max(free_space[2 * node], free_space[2 * node + 1])
    return bins, offsets


def _pack_group(
    group: pa.Table, encoder: Callable[[], Encoder], capacity: int, padding: int
) -> pa.Table:
    # Row order after a shuffle is nondeterministic; sort so task retries build the same sequences.
    group = group.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    batches = split_batches_by_size(group.to_batches(), "text", _ENCODE_BATCH_BYTES)
    token_ids, doc_lengths = map(
        np.concatenate, zip(*(encoder().encode(b["text"]) for b in batches))
    )

    piece_counts = -(-doc_lengths // capacity)
    doc_indices = np.repeat(np.arange(len(group)), piece_counts)
    starts = concat_ranges(np.zeros_like(piece_counts), piece_counts) * capacity
    lengths = np.minimum(doc_lengths[doc_indices] - starts, capacity)
    bins, offsets = map(np.array, first_fit_decreasing(lengths.tolist(), capacity))

    tokens = np.full((bins.max() + 1, capacity), padding, TOKEN_DTYPE)
    source_offsets = (np.cumsum(doc_lengths) - doc_lengths)[doc_indices] + starts
    for row, offset, source_offset, length in zip(
        bins, offsets, source_offsets, lengths
    ):
        tokens[row, offset : offset + length] = token_ids[
            source_offset : source_offset + length
        ]

    pieces = pa.record_batch(
        {
            "doc_id": group["doc_id"].combine_chunks().take(doc_indices),
            "start": starts,
            "length": lengths,
            "doc_tokens": doc_lengths[doc_indices],
            "offset": offsets,
        }
    )
    order = np.lexsort((offsets, bins))
    bin_starts = find_run_starts(bins[order])
    return pa.table(
        {
            "sequence_id": (group["group"][0].as_py() << 32) + np.arange(len(tokens)),
            "n_tokens": np.add.reduceat(lengths[order], bin_starts),
            "tokens": [row.tobytes() for row in tokens],
            "pieces": pa.ListArray.from_arrays(
                np.append(bin_starts, len(order)), pieces.take(order).to_struct_array()
            ),
        }
    )
