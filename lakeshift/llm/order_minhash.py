"""Order MinHash text sketches and the similarity measure they approximate.

Based on Marçais, DeBlasio, Pandey and Kingsford, "Locality-sensitive hashing for the edit distance"
(2019), using word shingles as the k-mers.
"""

import hashlib
from dataclasses import dataclass

import numpy as np

from lakeshift.llm.alignment import has_common_subsequence, is_in
from lakeshift.llm.characters import (
    code_points,
    hash_shingles,
    hash_words,
    occurrence_numbers,
    mix64,
    iter_windows,
)

SKETCH_SCHEMA = "node binary, length int, sketch array<bigint>"

# Number of shingles ranked per batch.
_SHINGLE_BATCH_SIZE = 1 << 15


def unpack_words(words: bytes) -> np.ndarray:
    return np.frombuffer(words, "<u4")


def label_occurrences(hashes: np.ndarray) -> np.ndarray:
    """Mix each shingle or word hash with its occurrence number so that repeats are distinct."""
    return mix64(hashes + (occurrence_numbers(hashes) << 32))


@dataclass(frozen=True)
class OrderMinHash:
    """Matches texts as near duplicates if ``aligned / (total words - aligned) >= threshold``.

    ``aligned`` is the length of the longest common subsequence of words. Only words inside a shared
    shingle count, because single words can match by chance. A changed word therefore costs one word
    rather than five shingles, while a moved passage costs all of its words. Case and punctuation
    are ignored.

    A sketch has one value per hash table. Texts that share a fraction s of their shingles, in order,
    collide on a value with probability about ``s ** minima``. If every 20th word differs, s is 0.6
    and the defaults miss 4 in 10,000 pairs; if every 14th word differs, they miss 3 in 100.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    minima: int = 3
    tables: int = 32

    def __post_init__(self):
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.minima, self.tables) < 1
        ):
            raise ValueError(
                "the threshold must lie in (0, 1], and the counts be positive"
            )

    def words(self, text: str) -> bytes:
        """Return packed 32-bit word hashes, or if there are no words, a digest ignoring whitespace."""
        hashes = (
            hash_words(code_points(window.lower()))[0] for window in iter_windows(text)
        )
        packed = b"".join(chunk.astype("<u4").tobytes() for chunk in hashes)
        return (
            packed
            or hashlib.blake2b("".join(text.split()).encode(), digest_size=16).digest()
        )

    def shingles(self, words: bytes) -> np.ndarray:
        return hash_shingles(unpack_words(words), self.shingle_words)

    def describe(self, text: str) -> tuple[bytes, int, list[int]]:
        """Return a digest of the text's words, the word count and the sketch."""
        words = self.words(text)
        digest = hashlib.blake2b(words, digest_size=16).digest()
        return digest, len(unpack_words(words)), self.sketch(self.shingles(words))

    def sketch(self, shingles: np.ndarray) -> list[int]:
        """Return one hash per table, combining its lowest-ranked shingles in text order."""
        labels = label_occurrences(shingles)
        values = mix64(np.arange(1, self.tables + 1, dtype=np.uint64))
        multipliers = (values | 1)[:, None]
        positions = np.empty((self.tables, 0), np.int64)
        for start in range(0, len(labels), _SHINGLE_BATCH_SIZE):
            batch_positions = self._lowest(
                labels[start : start + _SHINGLE_BATCH_SIZE] * multipliers
            )
            positions = np.hstack([positions, start + batch_positions])
        positions = np.take_along_axis(
            positions, self._lowest(labels[positions] * multipliers), axis=1
        )
        for selected in shingles[np.sort(positions, axis=1)].T:
            values = mix64(values + selected)
        return values.view(np.int64).tolist()

    def _lowest(self, ranks: np.ndarray) -> np.ndarray:
        count = min(self.minima, ranks.shape[1])
        return np.argpartition(ranks, count - 1, axis=1)[:, :count]

    def needed(self, total_length):
        """Return the minimum number of aligned words for two texts with this combined word count."""
        return np.ceil(total_length * self.threshold / (1 + self.threshold) - 1e-6)

    def are_near(self, a: bytes, b: bytes) -> bool:
        """Check by banded alignment whether packed words ``a`` and ``b`` meet the threshold."""
        words = (unpack_words(a), unpack_words(b))
        shingles = (self.shingles(a), self.shingles(b))

        def get_covered_words(side: int) -> np.ndarray:
            kernel = np.ones(len(words[side]) - len(shingles[side]) + 1, bool)
            return words[side][
                np.convolve(is_in(shingles[side], shingles[1 - side]), kernel)
            ]

        min_aligned = int(self.needed(len(words[0]) + len(words[1])))
        return has_common_subsequence(
            get_covered_words(0), get_covered_words(1), min_aligned
        )
