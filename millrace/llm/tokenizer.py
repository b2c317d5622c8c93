"""Encode texts as token ids using a ``tokenizers`` vocabulary file.

A byte-level tokenizer never merges across the boundary before a word's leading whitespace. Texts
are therefore split there, words are looked up in a fixed-size cache, and only the cache misses are
passed to the library. The ids match the library's output for the full text, at a third of the cost.
Other kinds of tokenizer bypass the cache and encode full texts.
"""

import json
import os
from collections.abc import Callable, Iterable
from functools import lru_cache
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from millrace.llm.hashing import GOLDEN_GAMMA, mix64
from millrace.llm.tasks import concat_ranges

DEFAULT_VOCABULARY = "byte_bpe_50k.json"
TOKEN_DTYPE = np.dtype("<u4")

# The cache has 2**_SLOT_BITS slots, each holding one word within the byte and id limits below.
_SLOT_BITS = 22
_MAX_WORD_BYTES = 16
_MAX_IDS_PER_WORD = 8
# Row n is a mask that selects the first n bytes of a key.
_KEY_MASKS = (np.tri(_MAX_WORD_BYTES + 1, _MAX_WORD_BYTES, -1, np.uint8) * 0xFF).view(
    np.uint64
)
# UTF-8 lead bytes of non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = [0xC2, 0xE1, 0xE2, 0xE3]


class Encoder:
    """Encodes batches of texts, appending ``end_id`` to each text."""

    def __init__(self, definition: str, end_id: int) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._end_id = end_id
        self._begins_word = _build_word_boundary_mask(json.loads(definition))
        self._token_bytes = _token_bytes(self._tokenizer)
        # A slot holds a word's key followed by its ids, stored as id + 1 so that zero means empty.
        self._id_type = np.min_scalar_type(len(self._token_bytes))
        self._slots = np.zeros(
            (1 << _SLOT_BITS, 2 + _MAX_IDS_PER_WORD * self._id_type.itemsize // 8), "u8"
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text counts. Texts must be valid UTF-8."""
        encode = self._by_words if self._begins_word.any() else self._by_library
        ids, counts = encode(texts.to_pylist())
        return np.insert(ids, counts.cumsum(), self._end_id), counts + 1

    def _by_library(self, texts: Iterable[bytes]) -> tuple[np.ndarray, np.ndarray]:
        decoded = [text.decode() for text in texts]
        encodings = self._tokenizer.encode_batch_fast(decoded, add_special_tokens=False)
        ids = [encoding.ids for encoding in encodings]
        return np.fromiter(chain.from_iterable(ids), TOKEN_DTYPE), np.array(
            list(map(len, ids))
        )

    def _by_words(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        data = np.frombuffer(b"".join([*texts, bytes(_MAX_WORD_BYTES)]), np.uint8)
        text_offsets = np.cumsum([0, *map(len, texts)])
        word_offsets = self._word_bounds(data, text_offsets)
        starts = word_offsets[:-1]
        sizes = np.diff(word_offsets)
        first_words = np.searchsorted(word_offsets, text_offsets)

        keys, slots = _compute_cache_keys_and_slots(data, starts, sizes)
        entries = self._slots.take(slots, axis=0)
        key_mismatch = (entries[:, 0] != keys[:, 0]) | (entries[:, 1] != keys[:, 1])
        misses = np.flatnonzero(key_mismatch | (sizes > _MAX_WORD_BYTES))
        entries[misses] = 0
        cached_ids = entries[:, 2:].copy().view(self._id_type).ravel()
        cached_indices = np.flatnonzero(cached_ids != 0)

        miss_bytes = data[concat_ranges(starts[misses], sizes[misses])]
        miss_offsets = np.append(0, sizes[misses].cumsum())
        miss_ranges = pairwise(miss_offsets[np.searchsorted(misses, first_words)])
        miss_ids, _ = self._by_library(
            miss_bytes[start:end].tobytes() for start, end in miss_ranges
        )
        id_offsets = np.searchsorted(
            self._token_bytes[miss_ids].cumsum(), miss_offsets, "right"
        )
        self._remember(keys[misses], slots[misses], sizes[misses], miss_ids, id_offsets)

        insert_indices = np.repeat(
            np.searchsorted(cached_indices, misses * _MAX_IDS_PER_WORD),
            np.diff(id_offsets),
        )
        ids = np.insert(
            cached_ids[cached_indices].astype(TOKEN_DTYPE) - 1, insert_indices, miss_ids
        )
        cached_before_text = np.searchsorted(
            cached_indices, first_words * _MAX_IDS_PER_WORD
        )
        return ids, np.diff(
            cached_before_text + id_offsets[np.searchsorted(misses, first_words)]
        )

    def _word_bounds(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        spaces = np.flatnonzero((data == ord(" ")) | (data == ord("\n")))
        is_boundary = np.zeros(len(data), bool)
        is_boundary[spaces] = self._begins_word.take(data[spaces + 1])
        # A text's trailing whitespace does not start a word in the next text.
        is_boundary[text_offsets - 1] = False
        is_boundary[text_offsets] = True
        return np.flatnonzero(is_boundary)

    def _remember(
        self,
        keys: np.ndarray,
        slots: np.ndarray,
        sizes: np.ndarray,
        ids: np.ndarray,
        id_offsets: np.ndarray,
    ) -> None:
        """Cache the words that fit in a slot, evicting any existing entries in those slots."""
        counts = np.diff(id_offsets)
        cacheable = (sizes <= _MAX_WORD_BYTES) & (counts <= _MAX_IDS_PER_WORD)
        padded_ids = np.zeros((cacheable.sum(), _MAX_IDS_PER_WORD), self._id_type)
        padded_ids[np.arange(_MAX_IDS_PER_WORD) < counts[cacheable, None]] = (
            ids[np.repeat(cacheable, counts)] + 1
        )
        self._slots[slots[cacheable]] = np.hstack(
            [keys[cacheable], padded_ids.view(np.uint64)]
        )


def broadcast_encoder(
    spark: SparkSession, path: str | None, end_id: int
) -> Callable[[], Encoder]:
    """Return a function that tasks call to get the encoder for a vocabulary file.

    The file is read on the driver and broadcast to the executors. If ``path`` is None, it defaults
    to ``DEFAULT_VOCABULARY`` in the directory set by the ``TOKENIZER_DIR`` environment variable.
    """
    if path is None:
        if "TOKENIZER_DIR" not in os.environ:
            raise ValueError(
                "Give the path of a vocabulary file, or set TOKENIZER_DIR."
            )
        path = os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    definition = spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))
    return lambda: _get_encoder(definition.value, end_id)


@lru_cache(maxsize=1)
def _get_encoder(definition: str, end_id: int) -> Encoder:
    return Encoder(definition, end_id)


def _compute_cache_keys_and_slots(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> tuple:
    """Return each word's cache key (its bytes as two uint64 values) and slot index.

    Bytes are inverted to distinguish them from zero padding, as no inverted UTF-8 byte is zero.
    """
    windows = np.ndarray(
        len(data) - _MAX_WORD_BYTES + 1, f"V{_MAX_WORD_BYTES}", data, strides=1
    )
    keys = ~windows[starts].view(np.uint64).reshape(-1, 2)
    keys &= _KEY_MASKS.take(sizes, axis=0, mode="clip")
    slots = mix64(keys[:, 0] + keys[:, 1] * GOLDEN_GAMMA) >> (64 - _SLOT_BITS)
    return keys, slots.view(np.int64)


def _build_word_boundary_mask(definition: dict) -> np.ndarray:
    """Return, per byte value, whether it is safe to split before the whitespace preceding it."""
    begins_word = np.zeros(256, bool)
    pre_tokenizer = definition["pre_tokenizer"] or {}
    model = definition["model"]
    added_tokens = definition["added_tokens"]
    splits_at_words = (
        definition["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not (
            model.get("end_of_word_suffix") or model.get("continuing_subword_prefix")
        )
        and all(byte in model["vocab"] for byte in ByteLevel.alphabet())
        and not any(
            token["rstrip"] or len(token["content"].split()) != 1
            for token in added_tokens
        )
    )
    if splits_at_words:
        begins_word[ord("!") :] = True
        begins_word[
            _UNICODE_SPACE_LEAD_BYTES
            + [token["content"].encode()[0] for token in added_tokens]
        ] = False
    return begins_word


def _token_bytes(tokenizer: Tokenizer) -> np.ndarray:
    """Return the byte length of each token in a byte-level vocabulary, indexed by token id."""
    vocabulary = tokenizer.get_vocab()
    sizes = np.zeros(max(vocabulary.values()) + 1, np.int64)
    sizes[list(vocabulary.values())] = list(map(len, vocabulary))
    for token_id, token in tokenizer.get_added_tokens_decoder().items():
        sizes[token_id] = len(token.content.encode())
    return sizes
