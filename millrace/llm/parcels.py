"""Compact serialization of document positions for a shuffle.

One row per window would be many times larger than the text. Instead, all positions that a batch
sends to one partition (``address``) are packed into a single row, at one or two bytes each,
optionally with their fingerprints.
"""

import numpy as np
import pyarrow as pa
import zstandard

from millrace.llm.tasks import find_run_starts

SCHEMA = "address int, places binary, prints binary"

_ARROW_SCHEMA = pa.schema(
    {"address": pa.int32(), "places": pa.binary(), "prints": pa.binary()}
)


def pack_by_partition(
    partition_ids: np.ndarray,
    doc_ids: np.ndarray,
    starts: np.ndarray,
    fingerprints: np.ndarray | None = None,
) -> pa.RecordBatch:
    """Pack one row per partition. Positions keep their order, and compress best when ascending."""
    sort_keys = np.sort(
        partition_ids.astype(np.int64) << 32 | np.arange(len(partition_ids))
    )
    compressor = zstandard.ZstdCompressor(level=1)
    rows = []
    for partition_keys in np.split(sort_keys, find_run_starts(sort_keys >> 32))[1:]:
        indices = partition_keys & 0xFFFFFFFF
        rows.append(
            {
                "address": partition_keys[0] >> 32,
                "places": compressor.compress(
                    _delta_encode(np.stack([doc_ids[indices], starts[indices]]))
                ),
                "prints": (
                    None if fingerprints is None else fingerprints[indices].tobytes()
                ),
            }
        )
    return pa.RecordBatch.from_pylist(rows, _ARROW_SCHEMA)


def unpack_positions(packed_rows: pa.Table) -> np.ndarray:
    """Decode all positions into a two-row array of document ids and start offsets."""
    decompress = zstandard.ZstdDecompressor().decompress
    positions = [
        _delta_decode(decompress(payload))
        for payload in packed_rows["places"].to_pylist()
    ]
    return np.concatenate([np.empty((2, 0), np.int64), *positions], axis=1)


def unpack_fingerprints(packed_rows: pa.Table, dtype: type) -> np.ndarray:
    """Decode all fingerprints, in the same order as their positions."""
    return np.frombuffer(b"".join(packed_rows["prints"].to_pylist()), dtype)


def _delta_encode(values: np.ndarray) -> bytes:
    """Delta- and zigzag-encode values, grouping bytes by significance to form runs of zeros."""
    deltas = np.diff(values, prepend=0)
    return ((deltas << 1) ^ (deltas >> 63)).view(np.uint8).reshape(-1, 8).T.tobytes()


def _delta_decode(encoded: bytes) -> np.ndarray:
    zigzag = (
        np.frombuffer(encoded, np.uint8)
        .reshape(8, -1)
        .T.copy()
        .view(np.uint64)
        .reshape(2, -1)
    )
    return ((zigzag >> 1) ^ -(zigzag & 1)).view(np.int64).cumsum(axis=1)
