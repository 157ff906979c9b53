import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from lakeshift.llm import alignment, near_dedup
from lakeshift.llm.near_dedup import drop_near_duplicates, cluster_near_duplicates
from lakeshift.llm.order_minhash import OrderMinHash
from tests.llm.building import (
    assert_clashing_columns_intact,
    collect_multiset,
    lcs_length,
    apply_random_edits,
    random_text,
    table,
    with_clashing_columns,
)


def reference_near_dedup(texts: list[str]) -> Counter:
    """Return expected (doc_id, class_id) rows by aligning the words in each pair's shared shingles."""
    words, cluster_ids = [text.split() for text in texts], list(range(len(texts)))
    shingles = [
        list(zip(*(doc_words[offset:] for offset in range(5)))) for doc_words in words
    ]
    shingle_sets = list(map(set, shingles))

    def get_shared_shingle_words(a: int, b: int) -> list[str]:
        starts = (
            i for i, shingle in enumerate(shingles[a]) if shingle in shingle_sets[b]
        )
        return [
            words[a][i]
            for i in sorted({start + offset for start in starts for offset in range(5)})
        ]

    for a, b in combinations(range(len(texts)), 2):
        total_words = len(words[a]) + len(words[b])
        shared_words = (get_shared_shingle_words(a, b), get_shared_shingle_words(b, a))
        if (
            cluster_ids[a] == cluster_ids[b]
            or 9 * min(map(len, shared_words)) < 4 * total_words
        ):
            continue
        if 9 * lcs_length(*shared_words) >= 4 * total_words:
            min_id, max_id = sorted((cluster_ids[a], cluster_ids[b]))
            cluster_ids = [
                min_id if cluster_id == max_id else cluster_id
                for cluster_id in cluster_ids
            ]
    return Counter(enumerate(cluster_ids))


def make_borderline_corpus() -> list[str]:
    """Build groups of progressively edited copies, plus distinct texts that share a passage."""
    texts = [
        f"{random_text('passage', 60)} {random_text(seed, 15)}" for seed in range(40)
    ]
    texts += [apply_random_edits(text, "copy", 1) for text in texts[:10]]
    for group_id in range(4):
        variants = [random_text(("family", group_id), 100)]
        for i in range(40):
            variants.append(
                apply_random_edits(variants[i // 2], (group_id, i), 2 + i % 4 * 4)
            )
        texts += variants
    return texts


@pytest.mark.parametrize("block_nodes", [4, 512])
def test_clusters_match_all_pairs_alignment(shuffling_spark, block_nodes):
    texts = make_borderline_corpus()
    docs = table(shuffling_spark, enumerate(texts))
    clusters_df = cluster_near_duplicates(docs, block_nodes=block_nodes)
    expected = reference_near_dedup(texts)
    assert 50 < len({cluster_id for _, cluster_id in expected}) < 160
    assert collect_multiset(clusters_df, "doc_id", "class_id") == expected


def test_large_clusters_and_long_texts(compiling_spark):
    base_text = random_text("hot", 200)
    long_text = random_text("long", 100_000)
    texts = [apply_random_edits(base_text, seed, 1) for seed in range(1000)] + [
        base_text
    ] * 1000
    texts += [
        long_text,
        apply_random_edits(long_text, 1, 500),
        f"{long_text[:300_000]} {random_text('other', 50_000)}",
    ]
    clusters_df = cluster_near_duplicates(table(compiling_spark, enumerate(texts)))
    cluster_sizes = collect_multiset(
        clusters_df.filter("kept"), "class_id", "class_size"
    )
    assert cluster_sizes == Counter([(0, 2000), (2000, 2), (2002, 1)])


def test_sketches_and_alignment_are_order_sensitive():
    minhash = OrderMinHash(tables=200)
    parts = [random_text(seed, 300) for seed in range(8)]
    words = [minhash.words(" ".join(order)) for order in (parts, parts[::-1])]
    a, b = map(minhash.shingles, words)
    assert len(np.intersect1d(a, b)) > 0.98 * len(a)
    assert np.equal(minhash.sketch(a), minhash.sketch(b)).mean() < 0.1
    assert not minhash.are_near(*words)


def test_drops_near_duplicates_with_five_percent_of_words_edited(spark):
    originals = [random_text(i, 60 + 5 * i) for i in range(100)]
    copies = [
        apply_random_edits(text, text, len(text.split()) // 20) for text in originals
    ]
    retained_ids = collect_multiset(
        drop_near_duplicates(table(spark, enumerate(originals + copies))), "doc_id"
    )
    assert (
        all((doc_id,) in retained_ids for doc_id in range(100))
        and len(retained_ids) <= 102
    )


def test_local_swaps_in_long_text_align_within_narrow_band(monkeypatch):
    band_widths = []
    original_aligns_in_band = alignment._aligns_in_band
    monkeypatch.setattr(
        alignment,
        "_aligns_in_band",
        lambda a, b, n: band_widths.append(len(a) - n)
        or original_aligns_in_band(a, b, n),
    )
    minhash = OrderMinHash()
    parts = [random_text(seed, 20) for seed in range(2500)]
    swapped = [parts[1], parts[0], *parts[2:-2], parts[-1], parts[-2]]
    assert minhash.are_near(
        *(minhash.words(" ".join(order)) for order in (parts, swapped))
    )
    assert band_widths == [256]


def test_sketches_are_sensitive_to_repetition():
    minhash = OrderMinHash(tables=200)
    line = random_text(1, 20)
    short_text_sketch, long_text_sketch = (
        minhash.describe(f"{line} " * repeats)[2] for repeats in (2, 40)
    )
    assert np.equal(short_text_sketch, long_text_sketch).mean() < 0.1


def test_edge_case_rows(spark):
    text = random_text(1, 60)
    rows = [
        (1, None),
        (2, ""),
        (3, " "),
        (4, "!!!"),
        (5, "???"),
        (6, "a b"),
        (7, "A, b!"),
    ]
    rows += [(8, "b a"), (9, text), (9, text), (9, "same id")]
    rows += [(None, f"{text} more"), (None, "no id")]
    docs = with_clashing_columns(table(spark, rows))
    result_rows = drop_near_duplicates(docs).collect()
    assert Counter(row.doc_id for row in result_rows) == Counter(
        [1, 4, 5, 6, 8, 9, 9, None]
    )
    assert_clashing_columns_intact(result_rows)


def test_empty_table(spark):
    assert cluster_near_duplicates(table(spark, [])).isEmpty()


def test_clusters_copies_similar_only_to_original_without_tiling(spark, monkeypatch):
    original_words = random_text("original", 200).split()

    def make_near_duplicate(seed: int) -> str:
        edited_indices = random.Random(seed).sample(range(5, 195, 6), 11)
        return " ".join(
            word + str(seed) * (i in edited_indices)
            for i, word in enumerate(original_words)
        )

    monkeypatch.delattr(near_dedup, "_links_in_tiles")
    texts = [*map(make_near_duplicate, range(300)), " ".join(original_words)]
    clusters_df = cluster_near_duplicates(table(spark, enumerate(texts)))
    assert collect_multiset(clusters_df, "class_id", "class_size") == {(0, 301): 301}
