"""Hashes of words and of word shingles."""

from __future__ import annotations

import numpy as np
import xxhash

SHINGLE = 5
hash_word = xxhash.xxh3_64_intdigest  # faster than a look into a large table of known words
LEFT, RIGHT = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


def word_hashes(text: str | None) -> np.ndarray:
    """One hash for each word: runs without white space, A to Z lower-cased."""
    words = (text or "").encode().lower().split()
    return np.fromiter(map(hash_word, words), np.uint64, len(words))


def joined(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Hash of two neighbouring runs from the hashes of each."""
    x = a * LEFT + b * RIGHT
    x = (x ^ (x >> np.uint64(31))) * LEFT
    return x ^ (x >> np.uint64(29))


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` words, put together from runs of 1, 2, 4, ... words."""
    count = max(0, len(words) - length + 1)
    power, size, done, total = words, 1, 0, None
    while size <= length:
        if length & size:
            part = power[done:done + count]
            total, done = part if total is None else joined(total, part), done + size
        power, size = joined(power[:-size], power[size:]), 2 * size
    return total


def shingle_set(text: str | None) -> np.ndarray:
    """Sorted distinct hashes of the five-word shingles of a whole text; a shorter text is
    one shingle; one without words has none."""
    words = word_hashes(text)
    if not len(words):
        return np.zeros(0, np.int64)
    return np.unique(run_hashes(words, min(SHINGLE, len(words))).view(np.int64))
