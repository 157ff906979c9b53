"""A toxicity classifier: logistic regression on character n-grams with naive Bayes scaling.

A text's features are the n-grams of its words, each scaled by the log ratio of its document
frequency in toxic and clean texts (Wang and Manning, "Baselines and Bigrams", 2012). Features that
naive Bayes finds discriminative are therefore penalized less by the regression. Term frequencies
saturate, which distinguishes a recurring stem from an incidental one. N-grams that are not
statistically significant are dropped, since their noise would accumulate in long texts. Counting
and fitting are distributed and use a bounded number of labelled documents.

A null or empty text has no features and is scored by the intercept alone. If the labels have fewer
than two classes, or no n-gram is selected, every text gets the smoothed fraction of toxic labels.
Training rows are not deduplicated. Long texts are not truncated; empty input produces empty output.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if
from pyspark.sql.types import StructType

from lakeshift.llm.characters import (
    WORD_CHARACTERS,
    build_character_class_table,
    code_points,
    distinct,
    ngram_buckets,
    iter_windows,
)
from lakeshift.llm.counting import count_buckets
from lakeshift.llm.documents import BROADCAST_ROWS, join_labels, apply_text_udf
from lakeshift.llm.tasks import map_partition_rows
from lakeshift.operators.sizing import repartition_if_small
from lakeshift.workspace import materialize

_ORDERS, _BITS = range(3, 9), 21
_IS_WORD_CHAR = build_character_class_table(WORD_CHARACTERS).astype(bool)
_VECTOR_TYPE = VectorUDT()

# A feature must be at least twice as frequent in one class as in the other.
_MIN_LOG_RATIO = np.log(2)

# The BM25 saturation parameter k: an n-gram that occurs n times has value n (k + 1) / (n + k).
_SATURATION = 4

# Training should stop on the tolerance. The iteration limit only guards against non-convergence.
_TOLERANCE, _ITERATION_LIMIT = 1e-5, 1000


def _iter_ngram_buckets(text: str) -> Iterator[np.ndarray]:
    """Yield, for each window, the hash buckets of the n-grams within its space-padded words."""
    for window in iter_windows(text):
        points = code_points(f" {window.lower()} ")
        is_word_char = _IS_WORD_CHAR.take(points)
        buckets = ngram_buckets(
            np.where(is_word_char, points, ord(" ")), _ORDERS, _BITS
        )
        space_indices = np.flatnonzero(~is_word_char)
        max_lengths = np.repeat(space_indices[1:], np.diff(space_indices)) - np.arange(
            -1, len(points) - 2
        )
        yield buckets[:, :-1][max_lengths >= np.array(_ORDERS)[:, None]]


def _get_distinct_buckets(text: str) -> np.ndarray:
    """Return the distinct n-gram hash buckets of the text."""
    unique_buckets = np.empty(0, np.uint32)
    for buckets in _iter_ngram_buckets(text):
        unique_buckets = distinct(np.append(unique_buckets, buckets))
    return unique_buckets


def _extract_features(
    text: str, feature_mask: np.ndarray, buckets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices into ``buckets`` of the text's features, and their saturated counts."""
    matches = [
        np.empty(0, np.uint32),
        *(hashes[feature_mask[hashes]] for hashes in _iter_ngram_buckets(text)),
    ]
    matched_buckets, counts = np.unique(np.concatenate(matches), return_counts=True)
    return np.searchsorted(buckets, matched_buckets), (_SATURATION + 1) / (
        1 + _SATURATION / counts
    )


@dataclass(frozen=True, eq=False)
class ToxicityModel:
    # Boolean mask of the buckets selected as features.
    telling: np.ndarray
    # The selected buckets in ascending order, and their coefficients times their log-count ratios.
    buckets: np.ndarray
    weights: np.ndarray
    intercept: float
    converged: bool

    def score(self, text: str) -> float:
        indices, counts = _extract_features(text, self.telling, self.buckets)
        return float(
            np.exp(-np.logaddexp(0, -self.intercept - self.weights[indices] @ counts))
        )


def log_count_ratios(
    toxic_counts: np.ndarray, clean_counts: np.ndarray, n_toxic: int, n_clean: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each feature's log-count ratio and G statistic from its per-class document counts.

    Ratios are smoothed with a pseudocount of one document, split in proportion to the class sizes.
    """
    prior = n_toxic / (n_toxic + n_clean)
    ratios = np.log((toxic_counts + prior) / n_toxic) - np.log(
        (clean_counts + 1 - prior) / n_clean
    )

    def log_likelihood(successes: np.ndarray, trials: int) -> np.ndarray:
        return sum(
            n * np.log(np.maximum(n, 1) / trials)
            for n in (successes, trials - successes)
        )

    unpooled_loglik = log_likelihood(toxic_counts, n_toxic) + log_likelihood(
        clean_counts, n_clean
    )
    return ratios, 2 * (
        unpooled_loglik - log_likelihood(toxic_counts + clean_counts, n_toxic + n_clean)
    )


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    least_evidence: float = 10.0,
    regularisation: float = 1.0,
    most_documents: int = BROADCAST_ROWS,
) -> ToxicityModel:
    """Train a model on the labelled documents; see :func:`documents.join_labels`.

    Labelled ids are downsampled to at most ``most_documents``, one million by default.
    Selected n-grams need a G statistic of at least ``least_evidence``; the bucket count bounds the
    number of features. ``regularisation`` is the L2 penalty weight relative to the summed loss.
    """
    examples = materialize(join_labels(docs, labels, label, most_documents))
    n_toxic, n_clean = examples.agg(
        *(count_if(col("label") == c) for c in (1, 0))
    ).first()
    feature_mask, buckets, ratios = (
        np.zeros(1 << _BITS, bool),
        np.empty(0, np.int64),
        np.empty(0),
    )
    if n_toxic and n_clean:
        doc_counts = count_buckets(
            examples, col("label"), lambda text: [_get_distinct_buckets(text)], _BITS
        )
        ratios, g_statistics = log_count_ratios(
            doc_counts["1"], doc_counts["0"], n_toxic, n_clean
        )
        feature_mask = (np.abs(ratios) >= _MIN_LOG_RATIO) & (
            g_statistics >= least_evidence
        )
        buckets, ratios = np.flatnonzero(feature_mask), ratios[feature_mask]
    if not len(buckets):
        log_odds = np.log((n_toxic + 0.5) / (n_clean + 1))
        return ToxicityModel(feature_mask, buckets, ratios, log_odds, converged=True)

    def vectorize(rows: Iterator[tuple]) -> Iterator[tuple]:
        for text, label_value in rows:
            indices, counts = _extract_features(
                text.decode(errors="replace"), feature_mask, buckets
            )
            vector = SparseVector(len(buckets), indices, ratios[indices] * counts)
            yield _VECTOR_TYPE.serialize(vector), label_value

    texts = repartition_if_small(examples).select(col("text").cast("binary"), "label")
    vectors = map_partition_rows(
        texts,
        vectorize,
        StructType().add("features", _VECTOR_TYPE).add("label", "integer"),
    )
    lr_model = LogisticRegression(
        regParam=regularisation / (n_toxic + n_clean),
        standardization=False,
        tol=_TOLERANCE,
        maxIter=_ITERATION_LIMIT,
    ).fit(materialize(vectors.hint("rebalance")))
    converged = lr_model.summary.totalIterations < _ITERATION_LIMIT
    weights = lr_model.coefficients.toArray() * ratios
    return ToxicityModel(feature_mask, buckets, weights, lr_model.intercept, converged)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Add ``score`` (toxicity probability) and ``predicted`` (1 if ``score >= threshold``)."""
    scored_df = repartition_if_small(docs).withColumn(
        "score", apply_text_udf(model.score, "double")
    )
    return scored_df.withColumn("predicted", (col("score") >= threshold).cast("int"))
