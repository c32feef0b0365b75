"""Word shingling and tensored MinHash sketches for individual texts.

Classic LSH banding computes separate hashes for every table. Here each text gets a small set of
half keys, and each pair of half keys forms the key for one table, as in Andoni and Indyk,
"Efficient Algorithms for Substring Near Neighbor Problem" (2006). By default, 36 minhashes produce
153 tables with four hashes each, where banding would need 612.
"""

from dataclasses import dataclass
from functools import cached_property
from hashlib import sha256

import numpy as np
from xxhash import xxh3_64_intdigest

# Number of shingles hashed per chunk, to bound memory usage on very long texts.
_CHUNK_SIZE = 4096

# Odd multiplier with well-distributed bits: 2^64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _words(text: bytes) -> list[bytes]:
    """Split bytes into words on ASCII whitespace, lowercasing only A-Z."""
    return text.lower().split()


def _combine_hashes(columns) -> np.ndarray:
    """Combine several columns of hashes into one order-sensitive hash per row."""
    hashes = np.zeros(len(columns[0]), np.uint64)
    for column in columns:
        hashes += column
        hashes *= _HASH_MULTIPLIER
        hashes ^= hashes >> np.uint64(32)
    return hashes


@dataclass(frozen=True)
class TensoredMinHash:
    """MinHash sketching and Jaccard similarity checks for near-duplicate detection.

    A text's shingle set contains its distinct n-grams of `shingle_words` words; a shorter text
    forms a single shingle. Two texts are near-duplicates if the Jaccard similarity of their shingle
    sets is at least `min_percent` percent.
    """

    shingle_words: int = 5
    min_percent: int = 75
    half_keys: int = 18
    hashes_per_half: int = 2
    seed: int = 0

    def __post_init__(self):
        if not 0 < self.min_percent <= 100:
            raise ValueError("min_percent must be above 0 and at most 100")
        if self.half_keys < 2 or min(self.shingle_words, self.hashes_per_half) < 1:
            raise ValueError(
                "a sketch needs two half keys, a hash in each and a word per shingle"
            )

    def miss_chance(self, similarity: float) -> float:
        """Return the probability that two sets with this Jaccard similarity share no LSH bucket."""
        p_match = similarity**self.hashes_per_half
        num_keys = self.half_keys
        return (1 - p_match) ** num_keys + num_keys * p_match * (1 - p_match) ** (
            num_keys - 1
        )

    def _shifted(self, words) -> list:
        """Return shifted slices of `words`, where slice i holds the i-th word of every shingle."""
        width = min(self.shingle_words, len(words))
        return [
            words[offset : len(words) - width + offset + 1] for offset in range(width)
        ]

    def alike(self, left: bytes, right: bytes) -> bool:
        """Check whether exact Jaccard similarity meets the threshold. Empty sets never match."""
        left_set, right_set = (
            set(zip(*self._shifted(_words(text)))) for text in (left, right)
        )
        overlap = len(left_set & right_set)
        return overlap > 0 and 100 * overlap >= self.min_percent * (
            len(left_set) + len(right_set) - overlap
        )

    def _hashes(self, words: list[bytes]) -> np.ndarray:
        word_hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
        sorted_hashes = np.sort(_combine_hashes(self._shifted(word_hashes)))
        return sorted_hashes[np.append(True, sorted_hashes[1:] != sorted_hashes[:-1])]

    def shingle_hashes(self, text: bytes) -> np.ndarray:
        """Return a 64-bit hash per distinct shingle. The text must contain at least one word."""
        return self._hashes(_words(text)).view(np.int64)

    @cached_property
    def _permutations(self) -> np.ndarray:
        shape = (self.hashes_per_half, self.half_keys, 1)
        return (
            np.random.default_rng(self.seed).integers(
                2**64, size=shape, dtype=np.uint64
            )
            | 1
        )

    def sketch(self, text: bytes) -> tuple[int, bytes | None, np.ndarray | None]:
        """Return the distinct shingle count, a digest of the normalized text, and the half keys."""
        words = _words(text)
        if not words:
            return 0, None, None
        hashes = self._hashes(words)
        chunks = (
            hashes[start : start + _CHUNK_SIZE]
            for start in range(0, len(hashes), _CHUNK_SIZE)
        )
        minhashes = np.minimum.reduce(
            [(self._permutations * chunk).min(axis=2) for chunk in chunks]
        )
        return (
            len(hashes),
            sha256(b" ".join(words)).digest()[:16],
            _combine_hashes(minhashes).view(np.int64),
        )
