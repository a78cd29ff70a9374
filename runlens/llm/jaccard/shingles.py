"""Shingle hashing and Jaccard similarity thresholds."""

from dataclasses import dataclass

import numpy as np
import xxhash

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class SimilaritySettings:
    """Shingle size and match threshold. Documents match if their Jaccard similarity is at least ``percent`` / 100."""

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "shingle_words must be at least 1, and percent from 1 to 100"
            )

    def shingles(self, text: bytes | None) -> np.ndarray:
        """Return the sorted, distinct 64-bit hashes of a UTF-8 text's shingles.

        Only ASCII letters are lowercased, and words are split on ASCII whitespace. A text shorter than one shingle is
        treated as a single shingle, and a text with no words has no shingles.
        """
        words = (text or b"").lower().split()
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
        )
        if not words:
            return word_hashes
        width = min(self.shingle_words, len(words))
        hashes = np.zeros(len(words) - width + 1, np.uint64)
        for offset in range(width):
            hashes = mix64(hashes + word_hashes[offset : offset + len(hashes)])
        hashes.sort()
        return hashes[np.concatenate(([True], hashes[1:] != hashes[:-1]))]

    def is_met(self, intersection_size, union_size):
        """Return whether the intersection and union sizes (scalars or arrays) meet the similarity threshold."""
        return 100 * intersection_size >= self.percent * union_size

    def smallest_partner(self, size: int) -> int:
        """Return the minimum size of a set that can match a set of the given size."""
        return -(-size * self.percent // 100)

    def most_differences(self, smaller_size: int) -> int:
        """Return the maximum size of the symmetric difference between two matching sets."""
        return smaller_size * (100 - self.percent) // self.percent


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective mixing function to 64-bit integers."""
    values = values * _ODD_MULTIPLIER
    return values ^ (values >> np.uint64(32))


def hash_bucket(shingles: np.ndarray, n_buckets: int) -> np.ndarray:
    """Return the hash bucket of each shingle."""
    return (shingles % np.uint64(n_buckets)).astype(np.intp)
