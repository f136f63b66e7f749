"""Feature hashing for words, word bigrams and character n-grams."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from xxhash import xxh32_intdigest

# 2^32 divided by the golden ratio, the usual multiplier for multiplicative hashing.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class SubwordHasher:
    """Hashes features into ``2 ** bits`` buckets. Case and punctuation are kept as signal."""

    bits: int = 17
    shortest: int = 2
    longest: int = 4

    def families(self, text: bytes) -> list[np.ndarray]:
        """Return bucket arrays for words, word bigrams and character n-grams, omitting empty ones.

        A bigram's hash is the difference of its word hashes, so all immediately repeated words
        share one bucket and repetition is detected even for words unseen in training. Character
        n-grams span word boundaries, with whitespace collapsed to a single space.
        """
        words = text.split()
        if not words:
            return []
        hashes = np.fromiter(map(xxh32_intdigest, words), np.uint32, len(words))
        padded_text = b" ".join([b"", *words, b""]).decode(errors="replace")
        code_points = np.frombuffer(padded_text.encode("utf-32-le"), np.uint32)
        feature_hashes = (
            hashes,
            np.diff(hashes),
            np.concatenate(list(self._grams(code_points))),
        )
        return [
            family >> np.uint32(32 - self.bits)
            for family in feature_hashes
            if len(family)
        ]

    def bag(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return distinct buckets and mean-pooling weights, weighting feature families equally."""
        families = self.families(text)
        if not families:
            return np.empty(0, np.uint32), np.empty(0, np.float32)
        sizes = np.array([len(family) for family in families])
        buckets, inverse = np.unique(np.concatenate(families), return_inverse=True)
        weights = np.bincount(inverse, np.repeat(1 / sizes / len(sizes), sizes))
        return buckets, weights.astype(np.float32)

    def _grams(self, code_points: np.ndarray) -> Iterator[np.ndarray]:
        hashes = np.ones(len(code_points) + 1, np.uint32)
        for length in range(1, self.longest + 1):
            hashes = (hashes[:-1] ^ code_points[length - 1 :]) * _HASH_MULTIPLIER
            if length >= self.shortest:
                yield hashes
