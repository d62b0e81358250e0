"""Word shingles as 64-bit hashes."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import xxhash

STEP = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values; different values stay different."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class WordHashes(dict):
    """Hashes of words, each computed when it is first asked for."""

    def __missing__(self, word) -> int:
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


class Shingler:
    """Turns word lists into sets of shingle hashes; remembers about ``limit`` word hashes."""

    def __init__(self, size: int = 5, limit: int = 150_000):
        self.size, self.limit, self.known = size, limit, WordHashes()

    def sequence(self, words: Sequence) -> np.ndarray:
        """The hash of each shingle in text order; a shorter text is one shingle of all its words."""
        if len(self.known) > self.limit:
            self.known.clear()
        h = np.fromiter(map(self.known.__getitem__, words), np.uint64, len(words))
        size = min(self.size, len(h))
        if not size:
            return h
        total = h[:len(h) - size + 1] + np.uint64(size)
        for i in range(1, size):
            total = total * STEP + h[i:len(h) - size + 1 + i]
        return mix(total)

    def distinct(self, words: Sequence) -> np.ndarray:
        """The sorted set of shingle hashes."""
        return np.unique(self.sequence(words))
