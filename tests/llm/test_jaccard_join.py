import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lakeshift.llm import jaccard_join, signature_tree
from lakeshift.llm.jaccard_join import jaccard_components
from lakeshift.llm.shingle_sets import JaccardRule
from lakeshift.llm.signature_tree import SignatureTree, build_leaves, iter_similar_pairs
from tests.llm.building import (
    collect_multiset,
    apply_random_edits,
    random_text,
    table,
    with_clashing_columns,
)


def reference_jaccard_join(texts: list[str], rule: JaccardRule) -> Counter:
    """Compute (doc_id, n_shingles, component_id) rows by brute-force pairwise comparison."""
    shingle_size, sets = rule.shingle_words, []
    for words in map(str.split, texts):
        starts = range(max(len(words) - shingle_size + 1, 1)) if words else ()
        sets.append({tuple(words[start : start + shingle_size]) for start in starts})
    components = list(range(len(sets)))
    for a, b in combinations(range(len(sets)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= rule.percent * len(
            sets[a] | sets[b]
        ):
            low, high = sorted((components[a], components[b]))
            components = [
                low if component == high else component for component in components
            ]
    return Counter(zip(range(len(sets)), map(len, sets), components))


def make_borderline_corpus() -> list[str]:
    """Build near-duplicate chains, prefixes spanning size buckets, and unrelated texts sharing a passage."""
    texts = [
        f"{random_text('passage', 90)} {random_text(i, 4 + i % 5)}" for i in range(60)
    ]
    words = random_text("growing", 150).split()
    texts += [
        " ".join(words[:size])
        for size in (*range(25), 38, 42, 47, 56, 62, 69, 137, 150)
    ]
    for cluster in range(5):
        variants = [random_text(("family", cluster), 40 + 35 * cluster)]
        for i in range(50):
            variants.append(
                apply_random_edits(variants[i // 3], (cluster, i), 1 + i % 4)
            )
        texts += variants
    random.Random(13).shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ["rule", "block_sets"],
    [
        (JaccardRule(), 256),
        (JaccardRule(), 3),
        (JaccardRule(shingle_words=5, percent=70), 8),
    ],
)
def test_components_match_brute_force(shuffling_spark, rule, block_sets):
    texts = make_borderline_corpus()
    expected = reference_jaccard_join(texts, rule)
    assert 30 < len({row[2] for row in expected}) < 280
    result_df = jaccard_components(
        table(shuffling_spark, enumerate(texts)), rule, block_sets
    )
    assert (
        collect_multiset(result_df, "doc_id", "n_shingles", "component_id") == expected
    )


def test_large_groups_and_long_texts(compiling_spark):
    base_text = random_text("hot", 200)
    long_text = random_text("long", 100_000)
    texts = [apply_random_edits(base_text, seed, 1) for seed in range(1500)] + [
        base_text
    ] * 1500
    texts += [
        long_text,
        apply_random_edits(long_text, 1, 1000),
        apply_random_edits(long_text, 2, 4000),
    ]
    result_df = jaccard_components(table(compiling_spark, enumerate(texts)))
    assert set(collect_multiset(result_df, "component_id", "component_size")) == {
        (0, 3000),
        (3000, 2),
        (3002, 1),
    }


def test_skips_cross_block_comparisons_within_near_duplicate_group(spark, monkeypatch):
    tile_counts = []
    original_links = jaccard_join._links
    monkeypatch.setattr(
        jaccard_join,
        "_links",
        lambda *args: tile_counts.append(args[-1].count()) or original_links(*args),
    )
    texts = [f"{random_text('hot', 150)} {i}" for i in range(600)]
    result_df = jaccard_components(table(spark, enumerate(texts)), block_sets=10)
    assert collect_multiset(result_df, "component_id") == {(0,): 600} and sum(
        tile_counts
    ) < 2 * len(texts)


@settings(max_examples=150, deadline=None, database=None)
@given(
    st.lists(st.sets(st.integers(0, 7), min_size=1), min_size=2, max_size=40), st.data()
)
def test_tree_traversal_matches_brute_force_pairs(sets, data):
    rule = JaccardRule(percent=data.draw(st.integers(1, 100)))
    set_ids = np.arange(len(sets))
    leaves = build_leaves([np.array(sorted(tokens)) for tokens in sets], set_ids)
    expected_pairs = {
        (a, b)
        for a, b in combinations(range(len(sets)), 2)
        if 100 * len(sets[a] & sets[b]) >= rule.percent * len(sets[a] | sets[b])
    }

    def find_pairs(*trees: SignatureTree) -> list[tuple]:
        batches = iter_similar_pairs(rule, *trees)
        return sorted(tuple(sorted(pair)) for batch in batches for pair in zip(*batch))

    full_tree = SignatureTree(leaves, set_ids)
    split_index = data.draw(st.integers(1, len(sets) - 1))
    assert find_pairs(full_tree, full_tree) == sorted(expected_pairs)
    split_trees = (
        SignatureTree(leaves, ids) for ids in np.split(set_ids, [split_index])
    )
    assert find_pairs(*split_trees) == sorted(
        (a, b) for a, b in expected_pairs if a < split_index <= b
    )


def test_dissimilar_texts_with_shared_passage_are_pruned_at_root(monkeypatch):
    rule = JaccardRule()
    batch_sizes = []
    original_may_link = signature_tree._may_link
    monkeypatch.setattr(
        signature_tree,
        "_may_link",
        lambda *args: batch_sizes.append(len(args[-1])) or original_may_link(*args),
    )
    sets = [
        rule.tokens(f"{random_text('passage', 80)} {random_text(n, 20)}".encode())
        for n in range(200)
    ]
    tree = SignatureTree(build_leaves(sets, np.arange(200)), np.arange(200))
    assert not list(iter_similar_pairs(rule, tree, tree)) and batch_sizes == [1]


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, " \t\n"),
        (4, "a b"),
        (5, "A\x0b B\r"),
        (6, "a\u00a0b"),
    ]
    rows += [(7, "É"), (8, "é"), (9, "x y z x y z"), (9, "x y z x y z"), (9, "same id")]
    rows += [(None, "y z x y z"), (None, "no id")]
    result_df = jaccard_components(with_clashing_columns(table(spark, rows)))
    singletons = [
        (1, 0, 1),
        (2, 0, 2),
        (3, 0, 3),
        (6, 1, 6),
        (7, 1, 7),
        (8, 1, 8),
        (9, 1, 9),
    ]
    clustered = [
        (4, 1, 4),
        (5, 1, 4),
        (9, 3, 9),
        (9, 3, 9),
        (None, 3, 9),
        (None, 1, None),
    ]
    assert collect_multiset(
        result_df, "doc_id", "n_shingles", "component_id"
    ) == Counter(singletons + clustered)


def test_empty_table(spark):
    assert jaccard_components(table(spark, [])).isEmpty()
