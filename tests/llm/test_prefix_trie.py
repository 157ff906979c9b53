"""Tests for the conversation prefix trie. All chat turns are synthetic."""

import hashlib
import random
from collections import Counter, defaultdict
from itertools import accumulate, pairwise

import pytest

from lakeshift.llm.jobs import describe_trie
from lakeshift.llm.list_ranking import compute_prefix_sums
from lakeshift.llm.prefix_trie import build_trie, with_end_digests
from tests.conftest import TINY_INPUT_CONF, clone_session
from tests.llm.building import (
    collect_multiset,
    random_text,
    table,
    with_clashing_columns,
)

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
NODE_COLUMNS = (
    "conv_id",
    "depth",
    "parent_conv_id",
    "n_convs",
    "n_children",
    "n_leaves",
    "saved_tokens",
    "ends_sha256",
)


def to_turn_rows(conversations: dict[int, list[tuple]]) -> list[tuple]:
    return [
        (c, i, *turn)
        for c, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]


def reference_trie_nodes(conversations: dict[int, list[tuple]]) -> Counter:
    """Return the expected node rows from an in-memory trie, aggregating totals bottom-up."""
    node_ids = {}
    conv_ids_by_node = defaultdict(list)
    conv_ids_by_end_node = defaultdict(list)
    nodes = [(None, 0, "")]
    for conv_id, turns in sorted(conversations.items()):
        node = 0
        conv_ids_by_node[node].append(conv_id)
        for depth, turn in enumerate(turns, 1):
            if (node, turn) not in node_ids:
                node_ids[node, turn] = len(nodes)
                nodes.append((node, depth, turn[1]))
            node = node_ids[node, turn]
            conv_ids_by_node[node].append(conv_id)
        conv_ids_by_end_node[node].append(conv_id)
    rows = Counter()
    child_counts = Counter()
    leaf_counts = Counter()
    saved_tokens = Counter()
    for node, (parent, depth, text) in reversed(list(enumerate(nodes))):
        leaf_counts[node] += not child_counts[node]
        saved_tokens[node] += (len(conv_ids_by_node[node]) - 1) * len(text)
        digest = hashlib.sha256(
            ",".join(map(str, conv_ids_by_end_node[node])).encode()
        ).hexdigest()
        parent_conv_id = None if parent is None else conv_ids_by_node[parent][0]
        totals = (
            len(conv_ids_by_node[node]),
            child_counts[node],
            leaf_counts[node],
            saved_tokens[node],
        )
        rows[conv_ids_by_node[node][0], depth, parent_conv_id, *totals, digest] += 1
        child_counts[parent] += 1
        leaf_counts[parent] += leaf_counts[node]
        saved_tokens[parent] += saved_tokens[node]
    return rows


def make_branching_conversations(count: int) -> dict[int, list[tuple]]:
    rng = random.Random(12)
    turns = [
        ("user", "hi"),
        ("bot", "hi"),
        ("user", "héllo 🙂"),
        ("userh", "i"),
        ("bot", ""),
    ]
    conv_ids = rng.sample(range(-3000, 3000), count)
    return {
        c: rng.choices(turns, [8, 3, 2, 1, 1], k=rng.randint(0, 7)) for c in conv_ids
    }


@pytest.mark.parametrize("sizes", [(256, 250_000), (7, 400)])
def test_matches_in_memory_trie(shuffling_spark, sizes):
    conversations = make_branching_conversations(400)
    conv_ids_df = table(
        shuffling_spark, [(c,) for c in conversations], "conv_id bigint"
    )
    trie = build_trie(
        table(shuffling_spark, to_turn_rows(conversations), TURNS_SCHEMA),
        conv_ids_df,
        *sizes,
    )
    nodes = with_end_digests(trie).collect()
    assert Counter(
        tuple(row[c] for c in NODE_COLUMNS) for row in nodes
    ) == reference_trie_nodes(conversations)

    tour_positions = sorted(
        position for row in nodes for position in (row.entered_at, row.left_at)
    )
    assert tour_positions == list(range(2 * len(nodes)))
    nodes_by_key = {(row.conv_id, row.depth): row for row in nodes}
    for row in (row for row in nodes if row.depth):
        parent = nodes_by_key[row.parent_conv_id, row.depth - 1]
        assert parent.entered_at < row.entered_at < row.left_at < parent.left_at


def test_conversations_spanning_multiple_partitions_share_prefixes(compiling_spark):
    spark = clone_session(
        compiling_spark, TINY_INPUT_CONF | {"spark.sql.shuffle.partitions": "7"}
    )
    turns = [("user", f"turn {i}") for i in range(3000)]
    conversations = {
        1: turns,
        2: turns[:2],
        3: [*turns[:2500], ("bot", random_text(1, 100_000))],
        4: turns,
    }
    result_df = describe_trie(table(spark, to_turn_rows(conversations), TURNS_SCHEMA))
    assert collect_multiset(result_df) == reference_trie_nodes(conversations)


def test_handles_skew_from_shared_first_turn_and_duplicate_conversations(
    compiling_spark,
):
    first_turn = ("system", "be brief")
    conversations = {
        c: [first_turn, ("user", str(c * (c % 3 > 0)))] for c in range(9000)
    }
    result_df = describe_trie(
        table(compiling_spark, to_turn_rows(conversations), TURNS_SCHEMA)
    )
    assert collect_multiset(result_df) == reference_trie_nodes(conversations)


def test_edge_case_rows(spark):
    rows = [
        (1, 5, "a", "last"),
        (1, None, None, None),
        (2, -1, "", ""),
        (None, 0, "a", "no id"),
    ]
    rows += [(3, 0, "b", "tie"), (3, 0, "a", "tie"), (3, 0, "a", "tie")]
    result_df = describe_trie(with_clashing_columns(table(spark, rows, TURNS_SCHEMA)))
    assert result_df.columns == list(NODE_COLUMNS)
    assert collect_multiset(result_df) == reference_trie_nodes(
        {
            1: [("", ""), ("a", "last")],
            2: [("", "")],
            3: [("a", "tie"), ("a", "tie"), ("b", "tie")],
        }
    )


def test_empty_table(spark):
    assert describe_trie(table(spark, [], TURNS_SCHEMA)).isEmpty()


def test_computes_prefix_sums_over_randomly_ordered_linked_list(spark):
    rng = random.Random(1)
    item_ids = rng.sample(range(10**6), 600)
    weights = [rng.randint(-5, 2**40) for _ in item_ids]
    rows = [
        (*link, weight) for link, weight in zip(pairwise([*item_ids, None]), weights)
    ]
    items_df = table(spark, rows, "item bigint, successor bigint, weight bigint")
    result_df = compute_prefix_sums(items_df, ["weight"], block_items=100)
    assert collect_multiset(result_df) == Counter(
        zip(item_ids, accumulate(weights, initial=0))
    )
