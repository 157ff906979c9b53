import hashlib
import random
import re
from collections import Counter

from lakeshift.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicate_groups
from tests.llm.building import (
    assert_clashing_columns_intact,
    collect_multiset,
    random_text,
    table,
    with_clashing_columns,
)


def reference_exact_dedup(rows: list[tuple]) -> Counter:
    groups = {}
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, row[0])):
        groups.setdefault(re.sub(r"[\x20\x09-\x0d]+", " ", text or ""), []).append(
            doc_id
        )
    return Counter(
        (doc_id, ids[0], len(ids), rank == 0, hashlib.sha256(text.encode()).hexdigest())
        for text, ids in groups.items()
        for rank, doc_id in enumerate(ids)
    )


def test_multilevel_grouping_matches_direct_text_comparison(shuffling_spark):
    rng = random.Random(1)
    texts = ["".join(rng.choices("aé \t", k=rng.randint(0, 9))) for _ in range(300)]
    rows = list(enumerate([*texts, *("a" * length for length in range(20))]))
    assert collect_multiset(
        find_exact_duplicate_groups(table(shuffling_spark, rows), block_bytes=2)
    ) == reference_exact_dedup(rows)


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, " "),
        (4, "\t\r\n\x0b\x0c"),
        (5, "a\xa0b"),
        (6, "a b"),
        (7, "A b"),
        (8, "a\nb"),
        (9, "twice"),
        (9, "twice"),
        (9, "same id"),
        (None, "a  b"),
        (None, "no id"),
    ]
    docs = with_clashing_columns(table(spark, rows))
    assert collect_multiset(find_exact_duplicate_groups(docs)) == reference_exact_dedup(
        rows
    )
    deduped_rows = drop_exact_duplicates(docs).collect()
    assert Counter(row.doc_id for row in deduped_rows) == Counter(
        [1, 3, 5, 6, 7, 9, 9, None]
    )
    assert_clashing_columns_intact(deduped_rows)


def test_handles_long_near_duplicates_and_skewed_group(compiling_spark):
    long_text = random_text(1, 200_000)
    rows = list(
        enumerate(
            [long_text, f"{long_text}.", long_text.replace(" ", "\n"), *["copy"] * 5000]
        )
    )
    result_df = find_exact_duplicate_groups(
        table(compiling_spark, rows), block_bytes=200_000
    )
    assert collect_multiset(result_df) == reference_exact_dedup(rows)


def test_empty_table(spark):
    assert find_exact_duplicate_groups(table(spark, [])).isEmpty()
