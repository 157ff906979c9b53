from collections import Counter

import pytest

import corpus_pipeline
from lakeshift.workspace import materialize
from tests.llm.building import (
    collect_multiset,
    apply_random_edits,
    random_text,
    table,
    with_clashing_columns,
)
from tests.llm.test_bpe import WORDS, reference_round_trip

DOCUMENTS_WITH_METADATA_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
BENCHMARK_ITEM = random_text("item", 20)


def write_benchmark(spark, data_dir) -> str:
    benchmark_df = table(spark, [(1, BENCHMARK_ITEM)], "item_id bigint, text string")
    benchmark_df.write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_each_stage_produces_expected_rows(spark, tmp_path):
    first_text = random_text(1, 200)
    second_text = random_text(2, 200)
    long_text = random_text(3, 60_000)
    texts = [
        (1, first_text),
        (2, second_text),
        (2, second_text),
        (None, long_text),
        (3, None),
        (4, ""),
        (5, "12 34"),
        (6, first_text),
        (7, f"{random_text(7, 50)}\n{first_text}"),
        (8, apply_random_edits(second_text, 8, 2)),
        (9, f"{random_text(9, 50)} {BENCHMARK_ITEM}"),
    ]
    rows = [
        (doc_id, text, "aa" if doc_id else None, None, None) for doc_id, text in texts
    ]
    docs = with_clashing_columns(table(spark, rows, DOCUMENTS_WITH_METADATA_SCHEMA))
    data_dir = write_benchmark(spark, tmp_path)
    expected_dtypes = docs.dtypes
    expected_ids = Counter(doc_id for doc_id, _ in texts)
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [[3, 4, 5], [6], [2, 8], [9], []]
    ):
        assert docs.dtypes == expected_dtypes
        docs, expected_ids = materialize(
            stage(spark, docs, data_dir)
        ), expected_ids - Counter(dropped_ids)
        assert Counter(row.doc_id for row in docs.collect()) == expected_ids
    expected_texts = {
        1: first_text,
        2: second_text,
        None: long_text,
        7: random_text(7, 50),
    }
    assert {row.doc_id: row.token_ids for row in docs.collect()} == {
        doc_id: reference_round_trip(WORDS, text)[0]
        for doc_id, text in expected_texts.items()
    }


def test_detects_benchmark_leak_partially_removed_by_line_dedup(spark, tmp_path):
    head = random_text("head", 6)
    middle = random_text("middle", 40)
    tail = random_text("tail", 6)
    item = f"{head}\n{middle}\n{tail}"
    texts = [
        (1, f"{random_text(1, 50)}\n{item}"),
        (2, f"{random_text(2, 50)} {item} end"),
        (3, f"{random_text(3, 50)}\n{item}"),
        (4, f"{random_text(4, 50)} {head}\n{middle}"),
        (5, f"{random_text(5, 50)} {head}\n{random_text(1, 50)}"),
        (None, f"{random_text(6, 50)} {item} last"),
        (None, f"{random_text(7, 50)} {head}"),
    ]
    rows = [(doc_id, text, "aa", None, None) for doc_id, text in texts]
    table(spark, rows, DOCUMENTS_WITH_METADATA_SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    benchmark_df = table(spark, [(1, item)], "item_id bigint, text string")
    benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")
    line_deduped_df = materialize(
        corpus_pipeline.delete_copied_lines(
            spark, table(spark, rows, DOCUMENTS_WITH_METADATA_SCHEMA), ""
        )
    )
    result_df = corpus_pipeline.drop_benchmark_leaks(
        spark, line_deduped_df, str(tmp_path)
    )
    expected = [(3, random_text(3, 50)), (5, f"{random_text(5, 50)} {head}"), texts[-1]]
    assert collect_multiset(result_df, "doc_id", "text") == Counter(expected)


def test_drops_near_duplicate_partially_removed_by_line_dedup(spark, tmp_path):
    original = [random_text(seed, 20) for seed in range(10)]
    near_duplicate = [
        apply_random_edits(line, i, i % 2) for i, line in enumerate(original)
    ]
    partial_overlap = [original[0], random_text("own", 100)]
    rows = [
        (n, "\n".join(text), "aa", None, None)
        for n, text in enumerate([original, near_duplicate, partial_overlap])
    ]
    table(spark, rows, DOCUMENTS_WITH_METADATA_SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    line_deduped_df = materialize(
        corpus_pipeline.delete_copied_lines(
            spark, table(spark, rows, DOCUMENTS_WITH_METADATA_SCHEMA), ""
        )
    )
    result_df = corpus_pipeline.keep_one_near_copy(
        spark, line_deduped_df, str(tmp_path)
    )
    assert line_deduped_df.count() == 3 and sorted(
        collect_multiset(result_df, "doc_id")
    ) == [(0,), (2,)]


@pytest.mark.parametrize(
    ["number", "gone"], [(0, [1, 2]), (1, []), (2, [2, 3]), (3, [4]), (4, [])]
)
def test_each_stage_handles_edge_case_rows(spark, tmp_path, number, gone):
    texts = [
        (1, None),
        (2, ""),
        (3, random_text(3, 30)),
        (3, random_text(3, 30)),
        (None, random_text(5, 30)),
    ]
    texts += [(4, f"{random_text(4, 40_000)} {BENCHMARK_ITEM}")]
    rows = [
        (doc_id, text, "aa" if doc_id else None, None, None) for doc_id, text in texts
    ]
    docs = with_clashing_columns(table(spark, rows, DOCUMENTS_WITH_METADATA_SCHEMA))
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    result_df = corpus_pipeline.STAGES[number][1](
        spark, docs, write_benchmark(spark, tmp_path)
    )
    expected_ids = Counter(doc_id for doc_id, _ in texts) - Counter(gone)
    assert Counter(row.doc_id for row in result_df.collect()) == expected_ids
    assert result_df.dtypes == docs.dtypes or number == 4


def test_empty_corpus(spark, tmp_path):
    table(spark, [], DOCUMENTS_WITH_METADATA_SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert corpus_pipeline.run(spark, write_benchmark(spark, tmp_path)).isEmpty()
