import random
import re
from collections import Counter
from functools import partial

import numpy as np
import pytest
from pyspark.sql.functions import xxhash64

from lakeshift.llm.attention import GatedAttention
from lakeshift.llm.documents import join_labels
from lakeshift.llm.jobs import read_table
from lakeshift.llm.quality import score_quality, train_quality
from lakeshift.llm.toxicity import log_count_ratios, score_toxicity, train_toxicity
from tests.llm.building import (
    assert_clashing_columns_intact,
    collect_multiset,
    random_text,
    table,
    with_clashing_columns,
)

LABELS_SCHEMA = "doc_id bigint, mark int"
TRAINING_TABLES = ("documents", "labels")

# Synthetic placeholders for toxic and spam content.
TOXIC_WORD = "blorgface"
SPAM_TEXT = "BUY NOW!!! $$$ " * 30


def make_labelled_corpus(spark, bad_text: str, good_mark: int):
    """Build documents and labels, inserting ``bad_text`` into every fourth document."""
    texts = [
        f"{random_text(doc_id, 10 + doc_id)} {bad_text * (doc_id % 4 == 0)} {random_text(-doc_id, 200)}"
        for doc_id in range(240)
    ]
    label_rows = [
        (doc_id, good_mark if doc_id % 4 else 1 - good_mark) for doc_id in range(240)
    ]
    docs = table(spark, [*enumerate(texts), (1, None), (None, "no id")])
    return with_clashing_columns(docs), table(spark, label_rows, LABELS_SCHEMA)


def assert_scores_edge_case_rows(spark, score_fn, model, threshold: float):
    docs = table(spark, [(1, None), (2, ""), (3, "…"), (None, "a"), (None, "a")])
    rows = score_fn(
        with_clashing_columns(docs).withColumn("score", docs.text), model
    ).collect()
    scores = {row.doc_id: row.score for row in rows}
    assert len(rows) == 5 and scores[1] == scores[2]
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= threshold)
        for row in rows
    )
    assert_clashing_columns_intact(rows)
    assert score_fn(docs.limit(0), model).isEmpty()


def test_toxicity_of_unseen_texts(spark):
    model = train_toxicity(
        *make_labelled_corpus(spark, TOXIC_WORD, good_mark=0), "mark"
    )
    assert model.converged
    for num_words in (5, 300, 3000):
        clean_text = random_text("unseen", num_words)
        assert (
            model.score(clean_text)
            < 0.5
            < model.score(f"{clean_text}, {TOXIC_WORD.upper()}S!")
        )
    long_text = f"{random_text('unseen', 300)} " * 500
    assert model.score(long_text) < 0.5 < model.score(long_text + TOXIC_WORD)
    assert_scores_edge_case_rows(spark, score_toxicity, model, 0.5)


def test_toxicity_accounts_for_term_frequency(spark):
    def make_text(seed: object, count: int) -> str:
        return " ".join([random_text(seed, 50), *[TOXIC_WORD] * count])

    term_counts = [(0, 0, 0, 0, 1, 4)[doc_id % 6] for doc_id in range(240)]
    docs = table(
        spark,
        [
            (doc_id, make_text(doc_id, count))
            for doc_id, count in enumerate(term_counts)
        ],
    )
    label_rows = [(doc_id, int(count > 1)) for doc_id, count in enumerate(term_counts)]
    model = train_toxicity(docs, table(spark, label_rows, LABELS_SCHEMA), "mark")
    assert (
        model.score(make_text("unseen", 1)) < 0.2
        and model.score(make_text("unseen", 5)) > 0.8
    )


def test_log_count_ratio_sign_matches_class_association():
    ratios, significance = log_count_ratios(
        np.array([9, 1, 0]), np.array([0, 9, 60]), 10, 90
    )
    assert list(np.sign(ratios.round(9))) == [1, 0, -1]
    assert (
        significance[1] == pytest.approx(0)
        and min(significance[0], significance[2]) > 11
    )


def test_attention_identifies_spam_passage(shuffling_spark):
    model = train_quality(
        *make_labelled_corpus(shuffling_spark, SPAM_TEXT, good_mark=1), "mark"
    )
    clean_text = random_text("unseen", 500)
    score, num_passages, key_passage = model.assess(f"{clean_text} {SPAM_TEXT}")
    assert score < 0.3 and key_passage >= num_passages - 2
    assert model.assess(clean_text)[0] > 0.7
    assert model.assess(random_text("long", 100_000))[:2] == (
        pytest.approx(1, abs=0.3),
        1501,
    )
    assert_scores_edge_case_rows(shuffling_spark, score_quality, model, 0.7)


def test_quality_model_learns_from_lexical_features_alone(spark):
    def make_text(doc_id: int) -> str:
        """Generate a text. Every fourth has a synthetic spam phrase with ordinary word shapes."""
        phrase = random_text(("harmless", doc_id) if doc_id % 4 else "spam", 3)
        return f"{random_text(doc_id, 10 + doc_id % 240)} {phrase} {random_text(('end', doc_id), 200)}"

    docs = table(spark, [(doc_id, make_text(doc_id)) for doc_id in range(400)])
    labels = table(
        spark, [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(400)], LABELS_SCHEMA
    )
    # The words are already random letters, so garbled negative examples would add no signal.
    model = train_quality(docs, labels, "mark", garbled_share=0)
    correct = [
        (model.assess(make_text(n))[0] >= 0.7) == (n % 4 > 0) for n in range(400, 600)
    ]
    assert np.mean(correct) >= 0.97


def test_quality_model_rejects_garbled_text(compiling_spark, data_root):
    docs, labels = (
        read_table(compiling_spark, f"{data_root}/sf0.01", n) for n in TRAINING_TABLES
    )
    model = train_quality(docs.filter("doc_id % 4 > 0"), labels)
    rng = random.Random(9)
    held_out = (
        docs.join(labels, "doc_id").filter("doc_id % 4 = 0 AND quality = 1").collect()
    )

    def compute_pass_rate(transform) -> float:
        return np.mean(
            [model.assess(transform(row.text))[0] >= 0.7 for row in held_out]
        )

    garble = partial(re.sub, r"[^\W\dA-Z]", lambda _: rng.choice("bcdfghklmnprstvw"))
    assert compute_pass_rate(str) > 0.97 and compute_pass_rate(garble) < 0.05


def test_attention_score_matches_reference_formula():
    rng = np.random.default_rng(2)
    network = GatedAttention.random(3, rng)
    instances = rng.normal(size=(5, 3)) * 3
    w, weights, values = network.weights, [], []
    for instance in instances:
        encoded = np.tanh(instance @ w["encoder"] + w["encoder_bias"])
        gated = np.tanh(encoded @ w["content"]) / (1 + np.exp(-encoded @ w["gate"]))
        weights.append(np.exp(gated @ w["attention"]))
        values.append(encoded @ w["output"])
    logit = np.average(values, weights=weights) + w["output_bias"][0]
    assert network.score(instances)[0] == pytest.approx(1 / (1 + np.exp(-logit)))


def test_toxicity_matches_logistic_regression_on_unhashed_ngrams(spark):
    rng = random.Random(6)
    labels = np.array([rng.random() < 0.3 for _ in range(300)])
    vocab = [TOXIC_WORD, "grum", "nice", "plain"]
    sampling_weights = {True: [3, 2, 1, 20], False: [0.2, 0.3, 5, 20]}
    texts = [rng.choices(vocab, sampling_weights[label], k=8) for label in labels]
    ngram_counts = [
        Counter(
            f" {word} "[start : start + order]
            for word in text
            for order in range(3, 9)
            for start in range(len(word) + 3 - order)
        )
        for text in texts
    ]
    ngrams = sorted(set().union(*ngram_counts))
    term_freqs = np.array(
        [[doc_counts[ngram] for ngram in ngrams] for doc_counts in ngram_counts]
    )
    doc_freqs = ((term_freqs[mask] > 0).sum(axis=0) for mask in (labels, ~labels))
    ratios, significance = log_count_ratios(*doc_freqs, labels.sum(), (~labels).sum())
    features = (5 * term_freqs / (term_freqs + 4) * ratios)[
        :, (significance >= 10) & (abs(ratios) >= np.log(2))
    ]
    features = np.column_stack([features, np.ones(len(labels))])
    weights = np.zeros(features.shape[1])
    ridge = np.diag([1] * (features.shape[1] - 1) + [0])
    for _ in range(30):
        scores = 1 / (1 + np.exp(-features @ weights))
        hessian = features.T * scores * (1 - scores) @ features + ridge
        weights -= np.linalg.solve(
            hessian, features.T @ (scores - labels) + ridge @ weights
        )

    docs = table(spark, enumerate(map(" ".join, texts)))
    model = train_toxicity(
        docs, table(spark, enumerate(map(int, labels)), LABELS_SCHEMA), "mark"
    )
    assert [model.score(" ".join(text)) for text in texts] == pytest.approx(
        scores, abs=0.01
    )


def test_feature_selection_keeps_all_informative_ngrams(spark):
    toxic_text = random_text("jargon", 2000)
    docs = table(
        spark, [(doc_id, toxic_text if doc_id % 2 else "plain") for doc_id in range(24)]
    )
    labels = table(spark, [(doc_id, doc_id % 2) for doc_id in range(24)], LABELS_SCHEMA)
    assert len(train_toxicity(docs, labels, "mark").buckets) > 20_000


def test_training_respects_sample_size_limits(spark):
    docs, labels = make_labelled_corpus(spark, SPAM_TEXT, good_mark=1)
    assert train_quality(docs, labels, "mark", most_documents=1).network is None
    assert train_quality(docs, labels, "mark", most_passages=1).network is None
    assert not train_toxicity(docs, labels, "mark", most_documents=1).telling.any()


@pytest.mark.parametrize("size", [1, 40, 2999, 3000, 5000])
def test_join_labels_samples_labelled_ids_with_lowest_hashes(spark, size):
    docs = spark.range(4000).selectExpr("id AS doc_id", "string(id) AS text")
    labels = spark.range(1000, 9000).selectExpr("id AS doc_id", "1 AS mark")
    expected_df = docs.filter("doc_id >= 1000").orderBy(xxhash64("doc_id")).limit(size)
    assert collect_multiset(
        join_labels(docs, labels, "mark", size), "text"
    ) == collect_multiset(expected_df, "text")


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    network = GatedAttention.random(3, rng)
    labels = np.array([1.0, 0.0, 1.0])
    bags = [rng.normal(size=(size, 3)) * 3 for size in (1, 4, 2)]

    def compute_loss() -> float:
        scores = np.array([network.score(instances)[0] for instances in bags])
        return -np.log(np.where(labels, scores, 1 - scores)).mean()

    for name, gradient in network.gradients(bags, labels).items():
        step = rng.normal(size=gradient.shape) * 1e-6
        loss_before = compute_loss()
        network.weights[name] += step
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * step).sum(), rel=1e-2
        )


@pytest.mark.parametrize("marks", [[], [(1, 0), (2, 0)], [(1, 1), (2, 1)]])
def test_single_class_or_empty_labels_give_constant_score(spark, marks):
    docs = table(spark, [(1, "one text"), (2, "another")])
    labels = table(spark, marks, LABELS_SCHEMA)
    expected_label = marks[0][1] if marks else 0
    for train_fn, score_fn in (
        (train_toxicity, score_toxicity),
        (train_quality, score_quality),
    ):
        (actual,) = collect_multiset(
            score_fn(docs, train_fn(docs, labels, "mark")), "predicted", "score"
        )
        assert actual[0] == expected_label


def test_join_labels_handles_duplicate_and_missing_labels(either_spark):
    docs = table(
        either_spark, [(1, "tie"), (2, "most"), (3, "null"), (4, None), (None, "no id")]
    )
    label_rows = [
        (1, 0),
        (1, 1),
        (2, 0),
        (2, 0),
        (2, 1),
        (3, None),
        (4, 1),
        (None, 1),
        (9, 1),
    ]
    result_df = join_labels(
        docs, table(either_spark, label_rows, LABELS_SCHEMA), "mark"
    )
    assert collect_multiset(result_df) == {("tie", 1): 1, ("most", 0): 1, ("", 1): 1}
