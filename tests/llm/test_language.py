from collections import Counter

import numpy as np
import pytest

from lakeshift.errors import InvalidSettingsError
from lakeshift.llm.language import (
    filter_by_language_score,
    identify_languages,
    fit_language_model,
    select_mixture,
)
from tests.llm.building import (
    assert_clashing_columns_intact,
    random_text,
    table,
    with_clashing_columns,
)

LABELLED_SCHEMA = "doc_id bigint, text string, lang string"

# Synthetic languages with overlapping alphabets.
ALPHABETS = {"aa": "abcdefgh", "bb": "efghijkl", "cc": "ijklmnoé"}


def random_text_in_language(
    language: str, num_words: int, seed: object = "unseen"
) -> str:
    return random_text((language, seed), num_words, ALPHABETS[language])


def train_language_model(spark):
    rows = [
        (seed, random_text_in_language(lang, 300, seed), lang)
        for lang in ALPHABETS
        for seed in range(20)
    ]
    rows += [(None, None, "aa"), (1, "123", "no letters"), (2, "unlabelled", None)]
    return fit_language_model(
        with_clashing_columns(table(spark, rows, LABELLED_SCHEMA))
    )


def test_estimates_language_proportions_in_mixed_texts(spark):
    model = train_language_model(spark)
    assert model.languages == list(ALPHABETS)
    assert model.identify(random_text_in_language("bb", 200)) == (
        "bb",
        1.0,
        [("bb", 1.0)],
    )
    top_language, score, mixture = model.identify(
        f"{random_text_in_language('aa', 300)} {random_text_in_language('cc', 700)}"
    )
    assert (top_language, score) == ("cc", pytest.approx(0.7, abs=0.03))
    assert dict(mixture) == pytest.approx({"cc": 0.7, "aa": 0.3}, abs=0.03)
    assert (
        model.identify(
            f"{random_text_in_language('aa', 60_000)} {random_text_in_language('bb', 90_000)}"
        )[0]
        == "bb"
    )


def test_adds_language_only_if_likelihood_gain_exceeds_penalty():
    log_likelihoods = np.array([[0.0, -20.0]] * 99 + [[-20.0, 0.0]])
    assert select_mixture(log_likelihoods, penalty=10) == pytest.approx(
        [0.99, 0.01], abs=1e-3
    )
    assert list(select_mixture(log_likelihoods, penalty=20)) == [1, 0]
    assert list(select_mixture(np.zeros((3, 2)), penalty=1)) == [1, 0]


def test_edge_case_rows(spark):
    model = train_language_model(spark)
    known_language_text = random_text_in_language("aa", 30)
    rows = [(1, None), (2, ""), (3, "12 + 3\u0301"), (4, "это совсем другое письмо")]
    docs = with_clashing_columns(
        table(spark, [*rows, (None, known_language_text), (None, known_language_text)])
    )
    result_rows = identify_languages(
        docs.withColumn("Score", docs.doc_id), model
    ).collect()
    predictions = {row.doc_id: (row.lang_pred, row.score) for row in result_rows}
    assert len(result_rows) == 6 and predictions[None] == ("aa", 1.0)
    assert [predictions[doc_id] for doc_id in (1, 2, 3)] == [("und", 0.0)] * 3
    assert predictions[4][0] in ALPHABETS and predictions[4][1] == 0
    filtered_rows = filter_by_language_score(docs, model).collect()
    assert [row.text for row in filtered_rows] == [
        known_language_text,
        known_language_text,
    ]
    assert_clashing_columns_intact(result_rows + filtered_rows)


def test_empty_training_set(spark):
    model = fit_language_model(table(spark, [], LABELLED_SCHEMA))
    docs = table(spark, [(1, "a"), (2, "1")])
    assert {row.lang_pred for row in identify_languages(docs, model).collect()} == {
        "und"
    }
    assert [row.doc_id for row in filter_by_language_score(docs, model).collect()] == [
        1
    ]
    assert identify_languages(docs.limit(0), model).isEmpty()


def test_proportions_match_grid_search_over_unhashed_ngrams(spark):
    def extract_ngrams(text: str) -> list[list[str]]:
        padded = f" {text}    "
        return [
            [padded[i : i + order] for order in range(1, 5)]
            for i in range(len(text) + 1)
        ]

    text = f"{random_text_in_language('aa', 140)} {random_text_in_language('bb', 60)}"
    likelihoods = []
    for lang in ("aa", "bb"):
        training_texts = (
            random_text_in_language(lang, 300, seed) for seed in range(20)
        )
        counts = Counter(
            ngram
            for sample in training_texts
            for ngrams in extract_ngrams(sample)
            for ngram in ngrams
        )
        smoothed_counts = np.array(
            [
                [counts[ngram] + 0.1 for ngram in ngrams]
                for ngrams in extract_ngrams(text)
            ]
        )
        log_probs = np.log(smoothed_counts / (counts.total() + 0.1 * 2**17)).mean(
            axis=1
        )
        likelihoods.append(
            np.exp(np.add.reduceat(log_probs, range(0, len(log_probs), 24)))
        )
    best_proportion = max(
        np.linspace(0.001, 0.999, 999),
        key=lambda proportion: np.log(
            np.dot([proportion, 1 - proportion], likelihoods)
        ).sum(),
    )
    mixture = dict(train_language_model(spark).identify(text)[2])
    assert mixture == pytest.approx(
        {"aa": best_proportion, "bb": 1 - best_proportion}, abs=0.005
    )


def test_supports_hundreds_of_languages_and_enforces_limit(spark):
    alphabets = [
        "".join(chr(0xAC00 + 5 * n + offset) for offset in range(5)) for n in range(300)
    ]
    rows = [
        (n, random_text(n, 100, letters), f"l{n}")
        for n, letters in enumerate(alphabets)
    ]
    docs = table(spark, rows, LABELLED_SCHEMA)
    assert (
        fit_language_model(docs).identify(random_text("unseen", 30, alphabets[299]))[0]
        == "l299"
    )
    with pytest.raises(InvalidSettingsError):
        fit_language_model(docs, most_languages=299)
