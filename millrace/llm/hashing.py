"""64-bit hashes of words and word n-grams, deterministic across processes."""

from collections.abc import Sequence

import numpy as np
import xxhash

# The increment and the multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit integers."""
    values = values ^ (values >> 30)
    values *= _MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MULTIPLIERS[1]
    values ^= values >> 31
    return values


def random_bits(seeds: np.ndarray, offset: int, count: int) -> np.ndarray:
    """Return a row of ``count`` values from each seed's random sequence, starting at ``offset``."""
    steps = np.arange(offset + 1, offset + count + 1, dtype=np.uint64) * GOLDEN_GAMMA
    return mix64(seeds[:, None] + steps)


def hash_words(words: Sequence[bytes]) -> np.ndarray:
    """Return the 64-bit hash of each word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def hash_windows(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash each sliding window of ``length`` words, combining word hashes by prefix doubling."""
    window_size = 1
    while window_size < length:
        step = min(window_size, length - window_size)
        hashes = mix64(hashes[:-step] * GOLDEN_GAMMA + hashes[step:])
        window_size += step
    return hashes
