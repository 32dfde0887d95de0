"""Word shingles of whole texts as sets of 64-bit hashes."""

from __future__ import annotations

import numpy as np
import xxhash

_MIX = np.uint64(0x9E3779B97F4A7C15)  # the golden ratio, a customary hash multiplier


def words_of(text: str | None) -> list[bytes]:
    """Words between ASCII white space, with A-Z lower-cased."""
    return (text or "").encode("utf-8").lower().split()


def shingle_set(words: list[bytes], size: int) -> np.ndarray:
    """Sorted distinct hashes of ``size`` words in a row; fewer words make one
    shingle, no words make none."""
    if not words:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    size = min(size, len(words))
    mixed = np.full(len(words) - size + 1, size, np.uint64)
    for k in range(size):
        mixed = (mixed ^ hashes[k : len(hashes) - size + 1 + k]) * _MIX
        mixed ^= mixed >> np.uint64(32)
    return np.unique(mixed)
