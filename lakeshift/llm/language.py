"""Language identification for documents that may mix languages.

Each language is modeled as a distribution of character n-grams, counted over all its training
texts. A text is a sequence of short spans, each drawn from one language. Expectation-maximization
estimates the mixture weights from the spans' n-gram likelihoods. Starting from the best single
language, more are added greedily while the log-likelihood gain exceeds a penalty (after Lui, Lau
and Baldwin, "Automatic Detection and Language Identification of Multilingual Documents", 2014). A
uniform background distribution covers anything unseen in training, such as another script.

A text that is null or has no letters is labeled ``und`` with score 0, as is every text if the model
has no languages. Training rows without a language or without letters are ignored; duplicate rows
are counted each time. Ties are broken by language name. Very long texts are not truncated, and an
empty input gives an empty result.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from lakeshift.errors import InvalidSettingsError
from lakeshift.llm.characters import (
    build_character_class_table,
    code_points,
    ngram_buckets,
    iter_windows,
)
from lakeshift.llm.counting import count_buckets
from lakeshift.llm.documents import apply_text_udf, with_struct_fields
from lakeshift.operators.sizing import repartition_if_small

UNDETERMINED = "und"

_ORDERS, _BITS = range(1, 5), 17
_SMOOTHING = 0.1

_SPAN_CHARACTERS = 24
# Cap on how far a language's log-likelihood can fall below the best for one span, in nats.
_MAX_EVIDENCE = 40.0
_TOLERANCE = 1e-4

_KINDS = build_character_class_table(r"\p{M}", r"\p{L}")
_LETTER = 2
_RESULT_SCHEMA = "lang_pred string, score double, languages array<struct<lang: string, share: double>>"


def _iter_ngram_buckets(text: str) -> Iterator[np.ndarray]:
    """Yield n-gram buckets for each window with a letter, lowercased and with single spaces."""
    for window in iter_windows(text):
        codepoints = code_points(f" {window.lower()}")
        char_classes = _KINDS.take(codepoints)
        if (char_classes == _LETTER).any():
            keep_mask = char_classes != 0
            keep_mask[:-1] |= char_classes[1:] != 0
            yield ngram_buckets(
                np.where(char_classes, codepoints, ord(" "))[keep_mask], _ORDERS, _BITS
            )


def _fit_mixture_weights(likelihoods: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fit the columns' mixture weights by EM and return them with each span's log-likelihood."""
    n_spans, n_languages = likelihoods.shape
    weights = np.full(n_languages, 1 / n_languages)
    delta = 1.0
    while delta > _TOLERANCE:
        new_weights = weights * ((1 / (likelihoods @ weights)) @ likelihoods) / n_spans
        weights, delta = new_weights, np.abs(new_weights - weights).max()
    return weights, np.log(likelihoods @ weights)


def select_mixture(log_likelihoods: np.ndarray, penalty: float) -> np.ndarray:
    """Return a mixture weight for each column of ``log_likelihoods``, which has a row per span.

    Columns are selected greedily; those whose gain doesn't exceed ``penalty`` get weight 0.
    """
    log_likelihoods = np.maximum(
        log_likelihoods - log_likelihoods.max(axis=1, keepdims=True), -_MAX_EVIDENCE
    )
    selected = [log_likelihoods.sum(axis=0).argmax()]
    weights = np.ones(1)
    current_fit = log_likelihoods[:, selected[0]]
    while True:
        # A candidate's gain is bounded by its improvement on the spans that it fits better.
        max_gain = np.maximum(log_likelihoods - current_fit[:, None], 0).sum(axis=0)
        max_gain[selected] = 0
        trials = [
            (
                candidate,
                *_fit_mixture_weights(
                    np.exp(log_likelihoods[:, [*selected, candidate]])
                ),
            )
            for candidate in np.flatnonzero(max_gain > penalty)
        ]
        best = max(trials, key=lambda trial: trial[2].sum(), default=None)
        if best is None or best[2].sum() - current_fit.sum() <= penalty:
            return np.bincount(selected, weights, log_likelihoods.shape[1])
        selected.append(best[0])
        weights, current_fit = best[1:]


@dataclass(frozen=True, eq=False)
class LanguageModel:
    languages: list[str]
    # One row per bucket and one column per language, plus a final background column.
    log_probabilities: np.ndarray
    # Cost of each additional language in nats, on top of half the log of the span count.
    penalty: float = 10.0

    def identify(self, text: str) -> tuple[str, float, list[tuple[str, float]]]:
        """Return the top known language, its score, and each selected language with its weight.

        The score is the top language's weight times its posterior probability against the
        unselected languages. That factor is below 1 only for very short texts.
        """
        window_evidence = [
            self._span_evidence(buckets) for buckets in _iter_ngram_buckets(text)
        ]
        if not window_evidence or not self.languages:
            return UNDETERMINED, 0.0, []
        log_likelihoods = np.concatenate(window_evidence, dtype=np.float64)
        weights = select_mixture(
            log_likelihoods, self.penalty + np.log(len(log_likelihoods)) / 2
        )
        totals = log_likelihoods.sum(axis=0)
        top_index = (weights if weights[:-1].any() else totals)[:-1].argmax()
        log_ratios = np.append(totals[weights == 0] - totals[top_index], 0)
        score = min(weights[top_index], 1.0) * np.exp(-np.logaddexp.reduce(log_ratios))
        language_weights = zip([*self.languages, UNDETERMINED], weights.tolist())
        mixture = sorted(
            (pair for pair in language_weights if pair[1]), key=lambda pair: -pair[1]
        )
        return self.languages[top_index], float(score), mixture

    def _span_evidence(self, buckets: np.ndarray) -> np.ndarray:
        """Return span log-likelihoods, averaged over orders: each character starts one of each."""
        char_log_probs = sum(
            self.log_probabilities.take(order_buckets, axis=0)
            for order_buckets in buckets
        )
        return np.add.reduceat(
            char_log_probs, range(0, len(char_log_probs), _SPAN_CHARACTERS)
        ) / len(buckets)


def fit_language_model(
    docs: DataFrame, most_languages: int | None = None
) -> LanguageModel:
    """Fit a model from n-gram counts grouped by the ``lang`` column. Only the counts are shuffled.

    Every task holds the model, which takes half a megabyte per language. To guard against a
    column of unexpected values, this raises if there are more than ``most_languages`` languages.
    """
    labeled_docs = docs.filter(col("lang").isNotNull())
    if (
        most_languages is not None
        and labeled_docs.select("lang").distinct().count() > most_languages
    ):
        raise InvalidSettingsError(f"there are more than {most_languages} languages")
    counts = count_buckets(labeled_docs, col("lang"), _iter_ngram_buckets, _BITS)
    languages = sorted(counts)
    smoothed = (
        lang_counts + _SMOOTHING
        for lang_counts in (*map(counts.get, languages), np.zeros(1 << _BITS))
    )
    columns = [np.log(column / column.sum()).astype(np.float32) for column in smoothed]
    return LanguageModel(languages, np.stack(columns, axis=1))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add lang_pred, score and languages, a list of (lang, share), based only on each text."""
    return with_struct_fields(
        repartition_if_small(docs), apply_text_udf(model.identify, _RESULT_SCHEMA)
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.4
) -> DataFrame:
    """Keep the rows whose top known language scores at least ``min_score``, unchanged.

    The default keeps a text that is split evenly between two languages. A model with no languages
    keeps every text that contains a letter.
    """
    if not model.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))

    def meets_threshold(text: str) -> bool:
        _, score, mixture = model.identify(text)
        return bool(mixture) and score >= min_score

    return repartition_if_small(docs).filter(apply_text_udf(meets_threshold, "boolean"))
