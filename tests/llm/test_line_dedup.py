import random
from collections import Counter
from itertools import combinations

import pytest

from lakeshift.llm import line_dedup
from lakeshift.llm.line_dedup import remove_duplicate_blocks, deduplicate_text_blocks
from tests.llm.building import (
    assert_clashing_columns_intact,
    collect_multiset,
    random_text,
    table,
    with_clashing_columns,
)

A, B, C, D, E, F = (random_text(seed, 12) for seed in "ABCDEF")


def lines(*parts: str) -> str:
    return "\n".join(parts)


def test_removes_aligned_blocks_from_later_document(either_spark):
    rows = [
        (2, lines("own", A, "", f" {B}\r", "ok", "more", D)),
        (1, lines(A, B, "ok", C, D)),
        (3, lines("ok", E)),
        (4, lines(E, F, C, F)),
    ]
    rows_by_id = {
        row.doc_id: row
        for row in remove_duplicate_blocks(table(either_spark, rows)).collect()
    }
    assert {doc_id: row.text for doc_id, row in rows_by_id.items()} == {
        1: rows[1][1],
        2: lines("own", "more"),
        3: rows[2][1],
        4: lines(F, F),
    }
    assert list(map(tuple, rows_by_id[2].deleted_blocks)) == [(1, 4, 1), (6, 6, 1)]
    assert list(map(tuple, rows_by_id[4].deleted_blocks)) == [(0, 0, 3), (2, 2, 1)]
    assert [rows_by_id[doc_id].lines_deleted for doc_id in (1, 2, 3, 4)] == [0, 5, 0, 2]


def test_removes_duplicate_line_moved_across_block(spark):
    docs = table(spark, [(1, lines(A, B, C)), (2, lines(C, A, B))])
    first, second = remove_duplicate_blocks(docs).orderBy("doc_id").collect()
    assert (first.text, second.text) == (lines(A, B, C), "")
    assert list(map(tuple, second.deleted_blocks)) == [(0, 0, 1), (1, 2, 1)]


def test_reordered_boilerplate_line_does_not_prevent_block_removal(spark):
    rows = [(0, lines("ok", A))] + [
        (n, lines(A, f"own {n}", "ok")) for n in range(1, 20)
    ]
    expected = [(n, lines(f"own {n}", "ok")) for n in range(1, 20)]
    assert collect_multiset(deduplicate_text_blocks(table(spark, rows))) == Counter(
        [rows[0], *expected]
    )


def test_removes_block_absent_from_first_and_nearest_documents_sharing_its_lines(spark):
    a, b = "a" * 25, "b" * 25
    rows = [(1, lines(a, "x", b)), (2, lines(a, b, "y")), (3, lines(b, "z", a))]
    result_df = deduplicate_text_blocks(table(spark, [*rows, (4, lines("own", a, b))]))
    assert collect_multiset(result_df) == Counter([*rows, (4, "own")])


def test_matches_brute_force_block_comparison(shuffling_spark):
    rng = random.Random(5)
    line_pool = [
        letter * size
        for letter, size in zip("abcdefghi", (1, 2, 5, 9, 14, 20, 20, 39, 40))
    ]
    texts = [rng.choices(line_pool, k=rng.randint(1, 12)) for _ in range(400)]
    expected, seen_blocks = [], set()
    for text in texts:
        blocks = {
            (i, j): tuple(text[i:j]) for i, j in combinations(range(len(text) + 1), 2)
        }
        removed_indices = set()
        for span, block in blocks.items():
            if block in seen_blocks and (
                len("".join(block)) >= 40 or len(block) == len(text)
            ):
                removed_indices.update(range(*span))
        expected.append(
            lines(*(line for i, line in enumerate(text) if i not in removed_indices))
        )
        seen_blocks.update(blocks.values())
    docs = table(shuffling_spark, enumerate(lines(*text) for text in texts))
    assert collect_multiset(remove_duplicate_blocks(docs), "doc_id", "text") == Counter(
        enumerate(expected)
    )


def test_preserves_lines_not_aligned_by_diff(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "patience_matches", lambda *_: [])
    rows = [(1, lines(A, B, C)), (2, lines(C, A, B)), (3, A)]
    assert collect_multiset(deduplicate_text_blocks(table(spark, rows))) == Counter(
        rows
    )


def test_intermediate_rows_stay_linear_when_each_line_matches_a_different_document(
    spark, monkeypatch
):
    row_counts = []
    original_materialize = line_dedup.materialize

    def materialize_and_count(df):
        row_counts.append((materialized_df := original_materialize(df)).count())
        return materialized_df

    monkeypatch.setattr(line_dedup, "materialize", materialize_and_count)
    texts = [[random_text(sorted((a, b)), 12) for b in range(40)] for a in range(40)]
    result_df = deduplicate_text_blocks(
        table(spark, enumerate(lines(*text) for text in texts))
    )
    assert collect_multiset(result_df) == Counter(
        (a, lines(*text[a:])) for a, text in enumerate(texts)
    )
    assert max(row_counts) <= 40 * 40


def test_deduplicates_long_text_with_reversed_lines(compiling_spark):
    parts = [random_text(seed, 15) for seed in range(10_000)]
    rows = [(1, lines(*parts)), (2, lines("own", *reversed(parts)))]
    assert collect_multiset(
        deduplicate_text_blocks(table(compiling_spark, rows))
    ) == Counter([rows[0], (2, "own")])


def test_removes_frequent_blocks_and_exact_duplicates_but_keeps_short_boilerplate(
    shuffling_spark,
):
    passage = lines(A, B, C, D)
    rows = [(doc_id, lines(E, f"own {doc_id}", passage)) for doc_id in range(300)]
    rows += [(doc_id, "Not found") for doc_id in range(300, 900)]
    rows += [
        (doc_id, lines("Not found", f"own {doc_id}")) for doc_id in range(900, 1000)
    ]
    expected = [(doc_id, f"own {doc_id}") for doc_id in range(1, 300)]
    expected += [rows[0], rows[300], *rows[900:]]
    assert collect_multiset(
        deduplicate_text_blocks(table(shuffling_spark, rows))
    ) == Counter(expected)


@pytest.mark.parametrize("holders", [32, 33])
def test_block_removal_depends_on_length_not_frequency(spark, holders):
    at_threshold = "e" * 40
    below_threshold = "s" * 39
    two_line_block = lines("a" * 20, "b" * 20)
    rows = [
        (
            n,
            lines(
                at_threshold, f"own {n}", below_threshold, f"more {n}", two_line_block
            ),
        )
        for n in range(holders)
    ]
    expected = [
        (n, lines(f"own {n}", below_threshold, f"more {n}")) for n in range(1, holders)
    ]
    assert collect_multiset(deduplicate_text_blocks(table(spark, rows))) == Counter(
        [rows[0], *expected]
    )


def test_very_long_texts(compiling_spark):
    numbered_lines = [f"line {n}" for n in range(30_000)]
    rows = [
        (1, lines(*numbered_lines)),
        (2, lines(*numbered_lines[:9000], "own", *numbered_lines[9000:])),
    ]
    rows += [
        (3, lines(*["again"] * 30_000)),
        (4, lines("own too", *["again"] * 30_000, "end")),
    ]
    result_df = deduplicate_text_blocks(table(compiling_spark, rows))
    assert collect_multiset(result_df) == Counter(
        [rows[0], (2, "own"), rows[2], (4, "own too\nend")]
    )


@pytest.mark.parametrize("compiled_id", [-1, 10_000])
def test_deduplicates_concatenation_of_many_documents(compiling_spark, compiled_id):
    source_rows = [(doc_id, random_text(doc_id, 15)) for doc_id in range(10_000)]
    concatenated_row = (compiled_id, lines(*(text for _, text in source_rows)))
    result_df = deduplicate_text_blocks(
        table(compiling_spark, [*source_rows, concatenated_row])
    )
    assert collect_multiset(result_df) == Counter(
        [concatenated_row] if compiled_id < 0 else source_rows
    )


def test_edge_case_rows(spark):
    rows = [(1, None), (2, None), (3, ""), (4, "\n \n"), (5, "\n \n"), (6, A), (6, A)]
    rows += [(None, lines(A, "no id")), (7, lines(A, "x")), (7, "same id"), (8, A)]
    docs_with_length = table(
        spark,
        [(*row, -1) for row in rows],
        "doc_id bigint, text string, n_chars bigint",
    )
    docs = with_clashing_columns(docs_with_length)
    result_df = deduplicate_text_blocks(docs, length_column="n_chars")
    result_rows = result_df.collect()
    unchanged = [(*row, -1) for row in (*rows[:7], rows[9])]
    changed = [(None, "no id", 5), (7, "x", 1)]
    assert Counter(row[:3] for row in result_rows) == Counter(unchanged + changed)
    assert result_df.dtypes == docs.dtypes
    assert_clashing_columns_intact(result_rows)


def test_empty_table(spark):
    assert remove_duplicate_blocks(table(spark, [])).isEmpty()
