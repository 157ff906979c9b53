"""A multiple-instance quality classifier over passages, trained on document-level labels.

A document is a bag of passages. Passage features cover character patterns, repetition, and word and
character trigram statistics from a :mod:`~lakeshift.llm.lexicon`. :mod:`lakeshift.llm.attention`
scores the bag, so one bad passage can fail a long document if the labels support that. Training uses
two-fold cross-fitting: each fold is featurized with the other fold's lexicon. Otherwise the network
would overfit to words that only occur in the training data.

A null or empty text is one empty passage, and very long texts are scored without truncation.
Duplicate training texts count once, with their majority label. If the labels contain fewer than two
classes, every text gets the smoothed fraction of good labels. Empty input produces empty output.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    concat_ws,
    first,
    floor,
    length,
    lit,
    pmod,
    xxhash64,
)

from lakeshift.llm import lexicon
from lakeshift.llm.attention import GatedAttention, fit_attention
from lakeshift.llm.characters import (
    build_character_class_table,
    code_points,
    hash_shingles,
    hash_words,
    occurrence_numbers,
    iter_windows,
)
from lakeshift.llm.counting import count_buckets
from lakeshift.llm.documents import join_labels, apply_text_udf, with_struct_fields
from lakeshift.llm.lexicon import Lexicon
from lakeshift.llm.tasks import map_partition_rows
from lakeshift.operators.sizing import repartition_if_small
from lakeshift.workspace import materialize

PASSAGE_CHARACTERS = 400

# Character classes, numbered from 1; class 0 is everything else. Later classes take precedence.
_CHAR_CLASSES = (
    r"\p{L}\p{M}",
    r"\p{Lu}",
    r"\p{N}",
    r"\p{P}",
    r"\s",
    r"\n",
    r".,;:。，",
    r"!?！？",
)
_KINDS = build_character_class_table(*_CHAR_CLASSES)
_KIND_COUNT = len(_CHAR_CLASSES) + 1
_NUM_WORD_FEATURES = 5
_NUM_FEATURES = _KIND_COUNT**2 + _NUM_WORD_FEATURES + lexicon.NUM_FEATURES
_LETTER_KINDS = (1, 2)

# Floor on the standard deviation, so standardization does not blow up near-constant features.
_MIN_FEATURE_SCALE = 0.05


def extract_passage_features(text: str, fitted_lexicon: Lexicon) -> np.ndarray:
    """Return a feature matrix with one row per passage of the text."""
    window_features = [
        _extract_window_features(window, fitted_lexicon)
        for window in iter_windows(text)
    ]
    return np.concatenate(
        window_features or [np.zeros((1, _NUM_FEATURES))], dtype=np.float32
    )


def _extract_window_features(window: str, fitted_lexicon: Lexicon) -> np.ndarray:
    """Return per-passage square roots of class bigram and repetition rates, then lexical features."""
    codepoints = code_points(window)
    n_passages = -(-len(codepoints) // PASSAGE_CHARACTERS)
    char_passages = np.arange(len(codepoints)) * n_passages // len(codepoints)
    char_classes = _KINDS.take(codepoints)
    bigram_ids = (
        char_passages[1:] * _KIND_COUNT + char_classes[:-1]
    ) * _KIND_COUNT + char_classes[1:]
    bigram_counts = np.bincount(
        bigram_ids, minlength=n_passages * _KIND_COUNT**2
    ).reshape(n_passages, -1)

    words, starts = hash_words(codepoints)
    word_passages = char_passages[starts]
    n_words = np.bincount(word_passages, minlength=n_passages)
    trigrams = hash_shingles(words, 3)
    repeats = (
        word_passages[1:][words[1:] == words[:-1]],
        word_passages[occurrence_numbers(words + word_passages.astype(np.uint64)) > 0],
        word_passages[: len(trigrams)][occurrence_numbers(trigrams) > 0],
    )
    mean_length = len(codepoints) / n_passages
    rates = [
        np.bincount(passage_ids, minlength=n_passages) / np.maximum(n_words, 1)
        for passage_ids in repeats
    ]
    rates += [
        n_words / mean_length,
        np.full(n_passages, mean_length / PASSAGE_CHARACTERS),
    ]
    lexical_features = fitted_lexicon.describe(
        codepoints, words, (word_passages, char_passages), n_passages
    )
    return np.column_stack(
        [
            np.sqrt(np.column_stack([bigram_counts / mean_length, *rates])),
            lexical_features,
        ]
    )


def _scramble_letters(text: str, seed: int) -> str:
    """Replace each letter with a random letter of the same case drawn from the text."""
    codepoints = code_points(text).copy()
    rng = np.random.default_rng(seed % 2**64)
    for is_letter in (
        _KINDS.take(codepoints) == char_class for char_class in _LETTER_KINDS
    ):
        if is_letter.any():
            codepoints[is_letter] = rng.choice(
                np.unique(codepoints[is_letter]), is_letter.sum()
            )
    return codepoints.tobytes().decode("utf-32-le")


@dataclass(frozen=True, eq=False)
class QualityModel:
    # Fallback score for every text when no network was trained.
    prior: float
    lexicon: Lexicon
    network: GatedAttention | None = None
    centre: np.ndarray | None = None
    spread: np.ndarray | None = None

    def assess(self, text: str) -> tuple[float, int, int]:
        """Return the score, passage count and zero-based index of the highest-attention passage."""
        features = extract_passage_features(text, self.lexicon)
        if self.network is None:
            return self.prior, len(features), 0
        score, attention = self.network.score((features - self.centre) / self.spread)
        return score, len(features), int(attention.argmax())


def train_quality(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    most_documents: int = 20_000,
    most_passages: int = 120_000,
    garbled_share: float = 0.1,
) -> QualityModel:
    """Train a quality model on a sample of labelled documents; see :func:`documents.join_labels`.

    Up to ``most_documents`` whole documents are sampled in hash order, stopping once they reach
    ``most_passages`` passages (376 bytes each). Only their features are collected to the driver.

    Labelled corpora rarely contain gibberish that looks like prose, so a ``garbled_share`` fraction
    of the good texts is reused as synthetic negative examples with randomized letters.
    """
    labelled = join_labels(docs, labels, label, most_documents)
    examples = materialize(labelled.withColumn("draw", xxhash64("text")))
    n_passages = floor(length("text") / PASSAGE_CHARACTERS) + 1
    candidates = (
        examples.groupBy("draw")
        .agg(F.max(n_passages).alias("passages"), (avg("label") >= 0.5).alias("good"))
        .orderBy("draw")
        .take(most_documents)
    )
    passage_offsets = accumulate((row.passages for row in candidates), initial=0)
    label_by_hash = {
        row.draw: row.good
        for row, offset in zip(candidates, passage_offsets)
        if offset < most_passages
    }
    prior = (sum(label_by_hash.values()) + 1) / (len(label_by_hash) + 2)
    zero_counts = np.zeros(1 << lexicon.HASH_BITS)
    if len(set(label_by_hash.values())) < 2:
        return QualityModel(prior, Lexicon.counted(zero_counts, zero_counts))

    sample = materialize(
        examples.filter(col("draw") <= max(label_by_hash))
        .groupBy("draw")
        .agg(first("text").alias("text"), (avg("label") >= 0.5).alias("good"))
    )
    group_key = concat_ws(" ", pmod("draw", lit(2)), "good")
    counts = count_buckets(
        sample, group_key, lexicon.present_buckets, lexicon.HASH_BITS
    )
    fold_lexicons = [
        Lexicon.counted(
            *(
                counts.get(f"{fold} {label_value}", zero_counts)
                for label_value in ("true", "false")
            )
        )
        for fold in range(2)
    ]

    def featurize(rows: Iterator[tuple]) -> Iterator[tuple]:
        for text_hash, encoded, is_good in rows:
            text = encoded.decode(errors="replace")
            other_lexicon = fold_lexicons[1 - text_hash % 2]
            yield text_hash, is_good, extract_passage_features(
                text, other_lexicon
            ).tobytes()
            if is_good and text_hash // 2 % 1000 < 1000 * garbled_share:
                yield text_hash, False, extract_passage_features(
                    _scramble_letters(text, text_hash), other_lexicon
                ).tobytes()

    texts = repartition_if_small(sample).withColumn("text", col("text").cast("binary"))
    rows = sorted(
        map_partition_rows(
            texts, featurize, "draw bigint, good boolean, packed binary"
        ).collect()
    )
    bags = [
        np.frombuffer(row.packed, np.float32).reshape(-1, _NUM_FEATURES) for row in rows
    ]
    bag_means = np.array([bag.mean(axis=0) for bag in bags])
    mean = bag_means.mean(axis=0)
    scale = np.maximum(bag_means.std(axis=0), _MIN_FEATURE_SCALE)
    targets = np.array([row.good for row in rows], float)
    network = fit_attention([(bag - mean) / scale for bag in bags], targets)
    return QualityModel(prior, Lexicon.mean(fold_lexicons), network, mean, scale)


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.7
) -> DataFrame:
    """Add score, n_passages, key_passage and predicted (1 if ``score >= threshold``, else 0)."""
    score_struct = apply_text_udf(
        model.assess, "score double, n_passages int, key_passage int"
    )
    scored = with_struct_fields(repartition_if_small(docs), score_struct)
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))
