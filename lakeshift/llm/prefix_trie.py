"""A trie of conversation prefixes, with the savings from prefix sharing in each subtree.

A *node* is a distinct prefix of (role, text) turns; the root is the empty prefix. Its *members* are
the conversations that start with that prefix, and it is keyed by its smallest conv_id and its depth.
Subtree totals use an Euler tour (Tarjan and Vishkin, 1985), so deeper tries need no extra passes:

1. Each node gets an entry arc and an exit arc, each linked to its successor in the tour. A node with
   many members splits its children across several *lanes*, so no single task sorts them all.
2. :mod:`lakeshift.llm.list_ranking` ranks the tour and computes prefix sums of entry arc weights.
3. A subtree's total is the prefix sum at its exit arc minus the prefix sum at its entry arc.

Turns are ordered by ``turn``, nulls first. Ties are broken by role and then by a digest of the text,
and duplicate rows count as additional turns. A null role or text is treated as empty. Rows without
a conv_id and any extra columns are ignored. Texts of any length are compared in full by digest and
are never shuffled. Empty input produces no nodes, not even a root.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_and,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    lead,
    lit,
    pmod,
    sequence,
    sort_array,
    split,
    struct,
    when,
    xxhash64,
)

from lakeshift.llm.list_ranking import BLOCK_ITEMS, compute_prefix_sums
from lakeshift.llm.tasks import map_partition_rows
from lakeshift.llm.turn_paths import compute_prefix_steps
from lakeshift.operators.joins import lookup_join
from lakeshift.workspace import materialize

NODE_KEY = ["conv_id", "depth"]
MEMBERS_PER_LANE = 256

_WEIGHT_COLUMNS = ["position", "leaves", "saved"]
_IDS_PER_CHUNK = 1024


@dataclass(frozen=True)
class PrefixTrie:
    #: One row per node: conv_id, depth, parent_conv_id (null for the root), n_convs, n_children,
    #: n_leaves (leaves in its subtree), saved_tokens (subtree sum of each node's last-turn character
    #: count times n_convs - 1), the tour positions of its arcs (entered_at, left_at), and its
    #: identifier in ``node``.
    nodes: DataFrame
    #: One (conv_id, node) row per conversation, giving its terminal node.
    ends: DataFrame


def build_trie(
    turns: DataFrame,
    conv_ids: DataFrame | None = None,
    lane_members: int = MEMBERS_PER_LANE,
    block_items: int = BLOCK_ITEMS,
) -> PrefixTrie:
    """Build a prefix trie from (conv_id, turn, role, text) rows.

    ``conv_ids`` may list additional conversations, which have no turns and end at the root. The
    lane size and ranking block size only affect the order of siblings in the tour.
    """
    steps = compute_prefix_steps(turns, conv_ids)
    nodes = _with_parents(_build_nodes(steps, lane_members))
    prefix_sums = compute_prefix_sums(
        _build_euler_tour(nodes), _WEIGHT_COLUMNS, ["of_node", "of_lane"], block_items
    )

    # Union each node with its arcs and one row per child, so a single aggregation combines them.
    key_cols = (split("item", ":")[i].cast("bigint") for i in range(len(NODE_KEY)))
    arcs = prefix_sums.select(*key_cols, struct(*_WEIGHT_COLUMNS)).toDF(
        *NODE_KEY, "sums"
    )
    child_rows = nodes.filter(col("depth") > 0).select(
        "parent_conv_id", col("depth") - 1, lit(1)
    )
    combined = nodes.select(*NODE_KEY, "node", "parent_conv_id", "n_convs")
    for df in (arcs, child_rows.toDF(*NODE_KEY, "vote")):
        combined = combined.unionByName(df, allowMissingColumns=True)
    # Prefix sums are non-decreasing along the tour, so min is the entry value and max the exit value.
    entry_sums, exit_sums = (
        {w: agg_fn(f"sums.{w}") for w in _WEIGHT_COLUMNS} for agg_fn in (F.min, F.max)
    )
    node_stats = combined.groupBy(NODE_KEY).agg(
        F.max("parent_conv_id").alias("parent_conv_id"),
        F.max("n_convs").alias("n_convs"),
        count("vote").alias("n_children"),
        (exit_sums["leaves"] - entry_sums["leaves"]).alias("n_leaves"),
        (exit_sums["saved"] - entry_sums["saved"]).alias("saved_tokens"),
        entry_sums["position"].alias("entered_at"),
        exit_sums["position"].alias("left_at"),
        F.max("node").alias("node"),
    )
    return PrefixTrie(node_stats, steps.filter("ends").select("conv_id", "node"))


def _build_nodes(steps: DataFrame, lane_members: int) -> DataFrame:
    member_count = count("*")
    return materialize(
        steps.groupBy("node", "parent", "depth", "chars").agg(
            F.min("conv_id").alias("conv_id"),
            member_count.alias("n_convs"),
            bool_and("ends").alias("is_leaf"),
            ceil(member_count / lane_members).alias("lanes"),
        )
    )


def _with_parents(nodes: DataFrame) -> DataFrame:
    """Add parent_conv_id and parent_lanes. Single-member parents do not need a lookup."""
    shared_nodes = nodes.filter(col("n_convs") > 1).select("node", "conv_id", "lanes")
    parents = shared_nodes.toDF("parent", "parent_conv_id", "parent_lanes")
    joined = lookup_join(nodes, parents, ["parent"], spread_by="node", how="left")
    parent_defaults = {
        "parent_conv_id": when(col("depth") > 0, coalesce("parent_conv_id", "conv_id")),
        "parent_lanes": coalesce("parent_lanes", lit(1)),
    }
    return materialize(joined.withColumns(parent_defaults).drop("parent"))


def _arc_id(conv_id: Column | str, depth: Column | str, lane: Column | str) -> Column:
    """Build an arc id. Arc 0 enters the node, arc n starts lane n, and the final arc exits it."""
    return concat_ws(":", conv_id, depth, lane)


def _build_euler_tour(nodes: DataFrame) -> DataFrame:
    """Return the arcs as a linked list, with weights and two locality hints for list ranking.

    A lane consists of its start arc followed by the exit arcs of its children. The successor of
    each is the entry arc of the lane's next child or, if there is none, the owning node's next arc.
    """
    lane = col("lane")
    is_entry = col("lane") == 0
    zero = lit(0).cast("bigint")
    columns = [
        "owner",
        "owner_depth",
        "lane",
        "child",
        "item",
        "of_node",
        *_WEIGHT_COLUMNS,
    ]
    node_weights = (
        lit(1),
        col("is_leaf").cast("int"),
        (col("n_convs") - 1) * col("chars"),
    )
    start_arcs = nodes.withColumn(
        "lane", explode(sequence(zero, col("lanes") - 1))
    ).select(
        *NODE_KEY,
        lane,
        lit(None),
        _arc_id(*NODE_KEY, lane),
        struct(*NODE_KEY, lane),
        *(when(is_entry, weight).otherwise(zero) for weight in node_weights),
    )
    exit_arcs = nodes.select(
        "parent_conv_id",
        col("depth") - 1,
        pmod(xxhash64("conv_id"), "parent_lanes"),
        "conv_id",
        _arc_id(*NODE_KEY, "lanes"),
        struct(*NODE_KEY, col("lanes").alias("lane")),
        lit(1),
        zero,
        zero,
    )
    lane_key = ["owner", "owner_depth", "lane"]
    next_child = lead("child").over(Window.partitionBy(*lane_key).orderBy("child"))
    next_entry_arc = _arc_id("next_child", col("owner_depth") + 1, zero)
    successor = when(col("next_child").isNotNull(), next_entry_arc).when(
        col("owner").isNotNull(), _arc_id("owner", "owner_depth", lane + 1)
    )
    arcs = (
        start_arcs.toDF(*columns).union(exit_arcs).withColumn("next_child", next_child)
    )
    return arcs.withColumns({"successor": successor, "of_lane": struct(*lane_key)})


def with_end_digests(trie: PrefixTrie) -> DataFrame:
    """Return the nodes with ``ends_sha256``, a digest of the conv_ids that end at each node.

    The ids are formatted as ascending, comma-separated decimals. SHA-256 must be computed
    sequentially, so a node's ids are formatted in parallel chunks and streamed through one task.
    """

    def hash_chunks(rows: Iterator[tuple]) -> Iterator[tuple]:
        for node, node_chunks in groupby(rows, itemgetter(0)):
            digest = hashlib.sha256(next(node_chunks)[1].encode())
            for _, ids in node_chunks:
                digest.update(f",{ids}".encode())
            yield node, digest.hexdigest()

    chunk = (col("conv_id") - pmod("conv_id", lit(_IDS_PER_CHUNK))).alias("chunk")
    ids = array_join(sort_array(collect_list("conv_id")).cast("array<string>"), ",")
    chunks = trie.ends.groupBy("node", chunk).agg(ids.alias("ids"))
    sorted_chunks = (
        chunks.repartition("node").sortWithinPartitions("node", "chunk").drop("chunk")
    )
    digests = map_partition_rows(
        sorted_chunks, hash_chunks, "node binary, ends_sha256 string"
    )
    joined = trie.nodes.join(digests.hint("merge"), "node", "left")
    return joined.fillna({"ends_sha256": hashlib.sha256().hexdigest()})
