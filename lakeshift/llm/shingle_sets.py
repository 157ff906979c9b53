"""Word shingle sets and signatures for exact set-similarity joins.

Shingles are hash-partitioned, and a *signature* is a hash of all of a set's shingles in one
partition (Arasu, Ganti and Kaushik, "Efficient Exact Set-Similarity Joins", 2006). Sets that differ
in h shingles differ in at most h signatures, so similar sets always share one. A signature combines
shingles from across the text, so it stays selective even when every individual shingle is common.
"""

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from xxhash import xxh3_64_intdigest

from lakeshift.llm.characters import distinct, hash_shingles, mix64

SET_SUMMARY_SCHEMA = "digest binary, size bigint, signatures array<array<bigint>>"

# A grade is a size tier whose sets share a partitioning. Its maximum size grows by this factor.
_GRADE_STEP, _SMALLEST_GRADE = 1.5, 8
# Number of partitions in a grade for each signature in which similar sets may differ.
_PARTS_PER_DIFFERENCE = 1.25


@dataclass(frozen=True)
class JaccardRule:
    """Matches two sets if ``100 * intersection >= percent * union``.

    Text is split on ASCII whitespace, and only A to Z are lowercased. A text with fewer words than
    a shingle forms a single shingle. Shingles are compared by their 64-bit hashes.
    """

    shingle_words: int = 3
    percent: int = 90

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "a shingle needs a word, and the percentage must lie in (0, 100]"
            )

    def tokens(self, text: bytes) -> np.ndarray:
        """Return the text's distinct shingle hashes in sorted order."""
        words = text.lower().split()
        hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
        return distinct(hash_shingles(hashes, self.shingle_words)) if words else hashes

    def packed_tokens(self, text: bytes) -> bytes:
        return self.tokens(text).astype("<u8").tobytes()

    def describe(self, text: bytes) -> tuple[bytes, int, list[np.ndarray]]:
        """Return the set's digest, its size, and its signatures for each grade it is compared in.

        A pair is compared in the grade (size tier) of its larger set.
        """
        tokens = self.tokens(text)
        digest = hashlib.blake2b(tokens.tobytes(), digest_size=16).digest()
        signatures = [
            self._signatures(tokens, grade) for grade in self._grades(len(tokens))
        ]
        return digest, len(tokens), signatures

    def _grades(self, size: int) -> Iterator[int]:
        """Yield each grade's maximum size, from the set's own to its largest possible match's."""
        previous_grade, grade = 0, _SMALLEST_GRADE
        while previous_grade < size * 100 // self.percent:
            if size <= grade:
                yield grade
            previous_grade = grade
            grade = math.ceil(grade * _GRADE_STEP)

    def _signatures(self, tokens: np.ndarray, grade: int) -> np.ndarray:
        max_differences = grade * (100 - self.percent) // self.percent
        n_partitions = math.ceil((max_differences + 1) * _PARTS_PER_DIFFERENCE)
        signatures = mix64(np.arange(n_partitions, dtype=np.uint64) + (grade << 32))
        np.add.at(signatures, (tokens >> 32) * n_partitions >> 32, mix64(tokens))
        return signatures.view(np.int64)

    def reaches(self, overlap: np.ndarray, total_size: np.ndarray) -> np.ndarray:
        """Check whether two sets with this intersection and combined size meet the threshold."""
        return 100 * overlap >= self.percent * (total_size - overlap)
