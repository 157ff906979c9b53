"""Text quality features based on hashed words and character trigrams."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from lakeshift.llm.characters import (
    code_points,
    distinct,
    hash_words,
    ngram_buckets,
    iter_windows,
)

#: Words hash to the lower half of the buckets, and trigrams to the upper half.
HASH_BITS = 19
#: Number of features per passage.
NUM_FEATURES = 8

_TRIGRAM_SIZES = range(3, 4)
# Pseudo-count of documents that smooths each ratio, split between the classes by their sizes.
_SMOOTHING = 8


def _hash_to_buckets(
    codepoints: np.ndarray, word_hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    trigrams = ngram_buckets(codepoints, _TRIGRAM_SIZES, HASH_BITS - 1)[0]
    return (word_hashes >> (65 - HASH_BITS)).astype(np.uint32), trigrams + (
        1 << (HASH_BITS - 1)
    )


def present_buckets(text: str) -> Iterator[np.ndarray]:
    """Yield the text's distinct buckets as a single array."""
    buckets = np.empty(0, np.uint32)
    for codepoints in map(code_points, iter_windows(text)):
        buckets = distinct(
            np.concatenate(
                [buckets, *_hash_to_buckets(codepoints, hash_words(codepoints)[0])]
            )
        )
    yield buckets


@dataclass(frozen=True, eq=False)
class Lexicon:
    #: Per-bucket log ratio of the normalized document frequency in good texts to that in bad texts.
    ratios: np.ndarray
    #: Per-bucket rarity: 1 if no good text contains the bucket, decreasing as more of them do.
    strangeness: np.ndarray

    @classmethod
    def counted(cls, good_counts: np.ndarray, bad_counts: np.ndarray) -> "Lexicon":
        """Build a lexicon from each bucket's document frequency in good and in bad texts."""
        good_prior = (good_counts.sum() + 1) / (
            good_counts.sum() + bad_counts.sum() + 2
        )
        ratios = np.log(
            (good_counts / good_prior + _SMOOTHING)
            / (bad_counts / (1 - good_prior) + _SMOOTHING)
        )
        return cls(
            ratios.astype(np.float32), (1 / (1 + good_counts)).astype(np.float32)
        )

    @classmethod
    def mean(cls, lexicons: Sequence["Lexicon"]) -> "Lexicon":
        return cls(
            *np.mean(
                [(lexicon.ratios, lexicon.strangeness) for lexicon in lexicons], axis=0
            )
        )

    def describe(
        self,
        codepoints: np.ndarray,
        word_hashes: np.ndarray,
        passage_ids: Sequence[np.ndarray],
        n_passages: int,
    ) -> np.ndarray:
        """Compute word and trigram features for each of ``n_passages`` passages.

        The features are the mean, minimum and maximum log ratio, and the mean rarity.
        ``passage_ids`` holds two arrays: the passage index of each word and of each character.
        """
        features = np.zeros((2, NUM_FEATURES // 2, n_passages))
        for rows, buckets, ids in zip(
            features, _hash_to_buckets(codepoints, word_hashes), passage_ids
        ):
            sizes = np.bincount(ids, minlength=n_passages)
            non_empty = np.flatnonzero(sizes)
            starts = (np.cumsum(sizes) - sizes)[non_empty]
            ratios = self.ratios.take(buckets)
            rows[:, non_empty] = (
                np.add.reduceat(ratios, starts) / sizes[non_empty],
                np.minimum.reduceat(ratios, starts),
                np.maximum.reduceat(ratios, starts),
                np.add.reduceat(self.strangeness.take(buckets), starts)
                / sizes[non_empty],
            )
        return features.reshape(NUM_FEATURES, n_passages).T
