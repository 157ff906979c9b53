"""Validate the jobs on sample data using reference SQL, brute-force search and held-out accuracy."""

import hashlib
import zlib

import pytest

from lakeshift.llm import jobs
from tests.comparing import connect
from tests.llm.test_bpe import WORDS, reference_round_trip


def fetch_rows(data_dir: str, sql: str) -> list[tuple]:
    with connect(data_dir) as connection:
        return connection.sql(sql).fetchall()


def test_token_digests(compiling_spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    actual = {
        row[0]: row[1:]
        for row in jobs.bpe_round_trip(compiling_spark, data_dir).collect()
    }
    for doc_id, text in fetch_rows(data_dir, "SELECT doc_id, text FROM documents"):
        packed, decoded = reference_round_trip(WORDS, text)
        digests = (
            hashlib.sha256(value).hexdigest() for value in (packed, decoded.encode())
        )
        assert actual[doc_id] == (len(packed) // 4, *digests)


def test_decontamination_flags_documents_containing_benchmark_text(
    compiling_spark, data_root
):
    data_dir = f"{data_root}/sf0.01"
    reference_sql = """SELECT doc_id FROM documents d, benchmark b
        WHERE contains(lower(d.text), lower(b.text))"""
    contaminated_df = jobs.benchmark_decontamination(compiling_spark, data_dir).filter(
        "contaminated"
    )
    assert {row[:1] for row in contaminated_df.collect()} == set(
        fetch_rows(data_dir, reference_sql)
    )


@pytest.mark.parametrize(
    ["job", "column", "truth", "fold", "least"],
    [
        (jobs.language_id, "lang_pred", "lang FROM documents", (2, 4), 0.99),
        (jobs.toxicity_scores, "predicted", "toxic FROM labels", (0, 5), 0.95),
        (jobs.quality_scores, "predicted", "quality FROM labels", (2, 4), 0.97),
    ],
)
def test_held_out_accuracy(compiling_spark, data_root, job, column, truth, fold, least):
    data_dir = f"{data_root}/sf0.01"
    labels = dict(fetch_rows(data_dir, f"SELECT doc_id, {truth}"))
    rows = job(compiling_spark, data_dir).collect()
    assert len(rows) == 1000 and all(0 <= row.score <= 1 for row in rows)
    held_out = [
        row for row in rows if zlib.crc32(b"%d" % row.doc_id) % fold[1] == fold[0]
    ]
    assert held_out == [row for row in rows if row.held_out]
    correct = [
        row[column] == labels[row.doc_id] for row in held_out if row.doc_id in labels
    ]
    assert sum(correct) / len(correct) >= least


def test_held_out_toxicity_recall_and_false_positive_rate(compiling_spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    labels = dict(fetch_rows(data_dir, "SELECT doc_id, toxic FROM labels"))
    held_out = (
        jobs.toxicity_scores(compiling_spark, data_dir).filter("held_out").collect()
    )
    toxic_preds, clean_preds = (
        [row.predicted for row in held_out if labels.get(row[0]) == c] for c in (1, 0)
    )
    assert (
        len(toxic_preds) > 90
        and sum(toxic_preds) >= 0.9 * len(toxic_preds)
        and sum(clean_preds) <= 0.01 * len(clean_preds)
    )
