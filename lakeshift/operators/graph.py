"""Graph algorithms with no depth limit. Each iteration is materialized and adds no edges."""

from collections import defaultdict
from functools import reduce
from itertools import batched, groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    posexplode,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema

from lakeshift.functions.conditions import null_as_false
from lakeshift.operators.joins import lookup_join
from lakeshift.workspace import materialize

# Distances in a cycle double on every iteration. They are discarded, but must not overflow.
_MAX_DISTANCE = 2**40

# Number of nodes per batch when a task resolves dependencies locally.
_NODES_PER_RANGE = 50_000
_STATE_COLUMNS = ["node", "needs", "flawed", "distance", "progress"]


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, root) for every non-root node in the undirected graph of ``edges`` (a, b).

    The root is the smallest node of the component. This alternates the large-star and small-star
    steps of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014), so even a long
    chain converges in a logarithmic number of iterations.
    """
    root_edges = materialize(
        edges.where(col("a") != col("b"))
        .select(greatest("a", "b").alias("node"), least("a", "b").alias("root"))
        .distinct()
    )
    while not _is_star_forest(root_edges):
        root_edges = materialize(
            _small_star(_large_star(root_edges), nodes_like=root_edges)
        )
    return root_edges


def _min_root_per_node(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge from its root to that root's own smallest root, if it has one."""
    min_roots = _min_root_per_node(edges).withColumnRenamed("node", "root")
    joined_df = lookup_join(edges, min_roots, ["root"], spread_by="node", how="left")
    return joined_df.select("node", coalesce("smallest", "root").alias("root"))


def _small_star(edges: DataFrame, nodes_like: DataFrame) -> DataFrame:
    """Keep each node's edge to its smallest root, and connect its other roots to that root."""
    joined_df = lookup_join(
        edges,
        _min_root_per_node(edges),
        ["node"],
        spread_by="root",
        keys_like=nodes_like,
    )
    node = when(col("root") == col("smallest"), col("node")).otherwise(col("root"))
    return joined_df.select(
        node.alias("node"), col("smallest").alias("root")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node has at most one root and no root has a root of its own."""
    endpoints = edges.select(posexplode(array("root", "node")).alias("has_root", "end"))
    degrees = endpoints.groupBy("end").agg(
        F.max("has_root").alias("has_root"), count("*").alias("n")
    )
    return degrees.where((col("has_root") == 1) & (col("n") > 1)).isEmpty()


def compute_topological_levels(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Assign topological levels to ``nodes`` (node, flawed) using ``edges`` (node, needs).

    Returns (node, wave, flawed). ``wave`` is one more than the highest level among the node's
    dependencies, or null if the node is in a cycle or depends on one. The ``flawed`` flag
    propagates to all downstream nodes.

    Each edge constrains its node's level to be at least ``distance`` above its dependency's level;
    an edge with null ``needs`` is a constant lower bound. A node with only such edges is resolved.
    Each iteration halves chain lengths, resolves any number of levels within each node range, and
    removes resolved nodes from the working set once no edge references them.
    """
    lower_bounds = nodes.select("node", lit(None).alias("needs"), "flawed")
    dependencies = edges.select("node", "needs", lit(False).alias("flawed"))
    state = materialize(
        lower_bounds.unionByName(dependencies).withColumns(
            {"distance": lit(1).cast("bigint"), "progress": col("needs").isNotNull()}
        )
    )
    # Once no edge points to a resolved node, every remaining edge leads into a cycle.
    resolved_dfs = []
    while not state.where("progress").isEmpty():
        endpoints = explode(array("node", "needs")).alias("node")
        active_nodes = state.dropna(subset="needs").select(endpoints).distinct()
        resolved_dfs.append(state.join(active_nodes, "node", "left_anti"))
        compressed_df = _compress_paths(state.join(active_nodes, "node", "left_semi"))
        state = materialize(
            _resolve_local_edges(
                compressed_df, active_nodes.count() // _NODES_PER_RANGE + 1
            )
        )
    summary_df = _summarize_node_state(
        reduce(DataFrame.unionByName, resolved_dfs, state)
    )
    level = when(col("open") == 0, col("bound").cast("int"))
    return summary_df.select(
        "node", level.alias("wave"), col("any_flaw").alias("flawed")
    )


def _resolve_local_edges(state: DataFrame, num_partitions: int) -> DataFrame:
    """Range-partition by node and resolve the edges within each range in topological order."""

    def resolve_subgraph(edges_by_node: dict) -> list[dict]:
        dependent_edges = defaultdict(list)
        unresolved_counts = defaultdict(int)
        for edge in (edge for edges in edges_by_node.values() for edge in edges):
            if edge["needs"] is not None:
                dependent_edges[edge["needs"]].append(edge)
                unresolved_counts[edge["node"]] += 1
        ready_nodes = [node for node in edges_by_node if not unresolved_counts[node]]
        while ready_nodes:
            node = ready_nodes.pop()
            level = max(edge["distance"] for edge in edges_by_node[node])
            is_flawed = any(edge["flawed"] for edge in edges_by_node[node])
            for edge in dependent_edges[node]:
                edge |= {
                    "needs": None,
                    "distance": edge["distance"] + level,
                    "progress": True,
                }
                edge["flawed"] |= is_flawed
                unresolved_counts[edge["node"]] -= 1
                if not unresolved_counts[edge["node"]]:
                    ready_nodes.append(edge["node"])
        return [edge for edges in edges_by_node.values() for edge in edges]

    def resolve_partition(batches):
        edges = (edge for batch in batches for edge in batch.to_pylist())
        grouped_edges = (
            (node, list(node_edges))
            for node, node_edges in groupby(edges, lambda edge: edge["node"])
        )
        for node_batch in batched(grouped_edges, _NODES_PER_RANGE):
            yield pa.RecordBatch.from_pylist(
                resolve_subgraph(dict(node_batch)), arrow_schema
            )

    sorted_df = (
        state.select(_STATE_COLUMNS)
        .repartitionByRange(num_partitions, "node")
        .sortWithinPartitions("node")
    )
    schema = sorted_df.schema.toNullable()
    arrow_schema = to_arrow_schema(schema)
    return sorted_df.mapInArrow(resolve_partition, schema)


def _summarize_node_state(state: DataFrame) -> DataFrame:
    is_unresolved = col("needs").isNotNull()
    return state.groupBy("node").agg(
        count("needs").alias("open"),
        F.max("needs").alias("next"),
        F.max(when(is_unresolved, col("distance"))).alias("next_distance"),
        F.max(when(~is_unresolved, col("distance"))).alias("bound"),
        bool_or("flawed").alias("any_flaw"),
    )


def _compress_paths(state: DataFrame) -> DataFrame:
    """Halve chain lengths by pointer jumping over nodes with at most one unresolved dependency."""
    skippable_nodes = (
        _summarize_node_state(state)
        .where(col("open") <= 1)
        .withColumnRenamed("node", "needs")
    )
    joined_df = lookup_join(
        state, skippable_nodes, ["needs"], spread_by="node", how="left"
    )

    def build_edge(dependency, extra_distance):
        distance = least(col("distance") + extra_distance, lit(_MAX_DISTANCE))
        return struct(dependency.alias("needs"), distance.alias("distance"))

    lower_bound_edge = build_edge(lit(None), col("bound"))
    shortcut_edge = build_edge(col("next"), col("next_distance"))
    new_edges = (
        when(col("open") == 0, array(lower_bound_edge))
        .when(col("open") == 1, array(lower_bound_edge, shortcut_edge))
        .otherwise(array(build_edge(col("needs"), 0)))
    )
    return (
        joined_df.select("node", "flawed", "any_flaw", "open", inline(new_edges))
        .groupBy("node", "needs")
        .agg(
            bool_or(col("flawed") | null_as_false(col("any_flaw"))).alias("flawed"),
            F.max("distance").alias("distance"),
            bool_or(null_as_false(col("open") == 0)).alias("progress"),
        )
    )
