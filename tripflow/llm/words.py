"""Words of a text and hashes of word sequences, as numpy arrays.

Words are maximal runs without ASCII white space (space and U+0009 to U+000D), which is
what ``bytes.split`` yields.
"""

from __future__ import annotations

import numpy as np
from xxhash import xxh3_64_digest

FACTOR = 0x9E3779B97F4A7C15
SECOND_FACTOR = 0xC2B2AE3D27D4EB4F
MASK = (1 << 64) - 1


def word_hashes(words: list[bytes]) -> np.ndarray:
    """64-bit hash of each word."""
    return np.frombuffer(b"".join(map(xxh3_64_digest, words)), ">u8").astype(np.uint64)


def sequence_hashes(values: np.ndarray, size: int, factor: int = FACTOR) -> np.ndarray:
    """Hash of every run of ``size`` consecutive values; empty if there are fewer.

    A polynomial in ``factor`` modulo 2**64, put together from runs of doubled length.
    """
    if len(values) < size:
        return values[:0]
    result, covered = None, 0
    power, length = factor & MASK, 1
    runs = values
    while True:
        if size & 1:
            if result is None:
                result = runs
            else:
                kept = len(runs) - covered
                result = result[:kept] * np.uint64(power) + runs[covered:]
            covered += length
        size >>= 1
        if not size:
            return result
        runs = runs[:-length] * np.uint64(power) + runs[length:]
        length *= 2
        power = power * power & MASK


def sliding_min(values: np.ndarray, size: int) -> np.ndarray:
    """Minimum of every run of ``size`` consecutive values."""
    span, lowest = 1, values
    while span * 2 <= size:
        lowest = np.minimum(lowest[:-span], lowest[span:])
        span *= 2
    rest = size - span
    return np.minimum(lowest[:-rest], lowest[rest:]) if rest else lowest


def scrambled(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit hashes evenly over all bits (one-to-one)."""
    mixed = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return mixed ^ (mixed >> np.uint64(32))
