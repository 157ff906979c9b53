"""Near-duplicate clustering using Order MinHash candidates verified by banded alignment.

Documents with identical words collapse into one *node*, and nodes whose sketches agree on a value
share a *bucket*. A cluster is a connected component of the near duplicates that share a bucket.
Bucket sizes are not capped, but candidate pairs are never fully enumerated:

1. Each node is aligned with the *pivot* (most central node) of each of its buckets. This resolves
   any number of variants of one text, even if they are not near duplicates of each other.
2. In large buckets that still contain several clusters, a node is pruned if the shingles it shares
   with other clusters cover too few of its words. This resolves documents that only share a passage.
3. The remaining nodes are split into fixed-size tiles. One matrix product bounds the overlap of all
   pairs in a tile, and pairs that pass the bound and are not yet connected are aligned.

The row with the smallest doc_id is kept; on a tie, exactly one row is kept. Null, empty and blank
texts form one cluster. Other texts without words are duplicates only if equal ignoring whitespace,
and texts shorter than a shingle only if their words are equal. Very long texts are sketched and
aligned without truncation. Empty input produces an empty result.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    lag,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
)

from lakeshift.llm.documents import (
    with_join_hint,
    document_key,
    doc_id_from_key,
    keep_flagged_documents,
    apply_text_udf,
    filter_by_keys,
    unique_column_name,
)
from lakeshift.llm.grouping import with_first_of_group, with_group_totals
from lakeshift.llm.order_minhash import SKETCH_SCHEMA, OrderMinHash
from lakeshift.llm.tasks import map_partition_rows
from lakeshift.llm.tiles import tile_links, with_centralities
from lakeshift.operators.graph import connected_components
from lakeshift.operators.joins import lookup_join
from lakeshift.operators.sizing import repartition_if_small
from lakeshift.workspace import materialize

# Target block size in nodes or shingles, whichever is reached first. A tile holds two blocks.
BLOCK_NODES, _BLOCK_SHINGLES = 512, 500_000

# Approximate number of peers used to compute a node's centrality.
_PEER_BLOCK_SIZE = 128


def cluster_near_duplicates(
    docs: DataFrame,
    method: OrderMinHash = OrderMinHash(),
    block_nodes: int = BLOCK_NODES,
) -> DataFrame:
    """Return doc_id, class_id (the cluster's retained doc_id), class_size and kept for each row."""
    return _assign_clusters(docs, method, block_nodes).select(
        doc_id_from_key(col("doc")).alias("doc_id"),
        doc_id_from_key(col("first")).alias("class_id"),
        col("size").alias("class_size"),
        "kept",
    )


def drop_near_duplicates(
    docs: DataFrame,
    method: OrderMinHash = OrderMinHash(),
    block_nodes: int = BLOCK_NODES,
) -> DataFrame:
    """Return one unmodified row per near-duplicate cluster."""
    return keep_flagged_documents(docs, _assign_clusters(docs, method, block_nodes))


def drop_near_duplicates_after_edits(
    docs: DataFrame,
    originals: DataFrame,
    method: OrderMinHash = OrderMinHash(),
    block_nodes: int = BLOCK_NODES,
) -> DataFrame:
    """Drop near duplicates based on the original texts, then on the edited texts.

    Once its shared lines are removed, a duplicate no longer resembles its source. The first pass
    therefore drops a row if all ``originals`` with its id cluster with an earlier row's original.
    """
    id_col_name = unique_column_name(docs, "_id")
    doc_id = document_key()["id"]

    def exclude_ids(rows: DataFrame, ids: DataFrame) -> DataFrame:
        return rows.join(
            with_join_hint(materialize(ids.toDF(id_col_name))),
            doc_id == col(id_col_name),
            "anti",
        )

    unedited = originals.select("doc_id", "text")
    unedited = exclude_ids(
        unedited, unedited.select(doc_id).subtract(docs.select(doc_id).hint("merge"))
    )
    is_duplicate = bool_and(col("first.id") < col("doc.id")).alias("is_copy")
    duplicate_flags = (
        _assign_clusters(unedited, method, block_nodes)
        .groupBy("doc.id")
        .agg(is_duplicate)
    )
    remaining_docs = exclude_ids(docs, duplicate_flags.filter("is_copy").select("id"))
    return drop_near_duplicates(remaining_docs, method, block_nodes)


def _assign_clusters(
    docs: DataFrame, method: OrderMinHash, block_nodes: int
) -> DataFrame:
    texts = repartition_if_small(docs.select("doc_id", "text"))
    sketch_col = apply_text_udf(method.describe, SKETCH_SCHEMA).alias("described")
    sketches = materialize(
        texts.select(document_key().alias("doc"), sketch_col).select(
            monotonically_increasing_id().alias("row"), "doc", "described.*"
        )
    )
    nodes = materialize(
        sketches.groupBy("node", "length", "sketch").agg(F.min("doc").alias("doc"))
    )
    members = _get_bucket_members(nodes)
    words = _load_member_words(texts, nodes, members, method)
    non_pivots = _with_pivots(members, words).filter(col("node") != col("pivot"))

    pivot_links = materialize(_link_to_pivots(non_pivots, words, method))
    # Until all links are known, treat the nodes linked to the same pivot as a provisional cluster.
    best_pivots = pivot_links.groupBy("node").agg(
        F.max(struct("centrality", "pivot")).alias("best")
    )
    best_pivots = best_pivots.select("node", col("best.pivot").alias("root"))
    unresolved = _filter_mixed_buckets(
        _fill_missing_roots(non_pivots.join(best_pivots, "node", "left"))
    )
    links = pivot_links.select("node", "pivot")
    if not unresolved.isEmpty():
        unresolved = _prune_by_overlap(unresolved, words, method, block_nodes)
        links = links.union(_links_in_tiles(unresolved, words, method, block_nodes))

    roots = connected_components(links.toDF("a", "b"))
    clustered = _fill_missing_roots(
        lookup_join(sketches, roots, ["node"], spread_by="row", how="left")
    )
    return with_first_of_group(
        materialize(clustered.select("row", "doc", "root")), ["root"]
    )


def _fill_missing_roots(rows: DataFrame) -> DataFrame:
    return rows.withColumn("root", coalesce("root", "node"))


def _blocks(nodes: str, shingles: str, block_nodes: int) -> Column:
    """Return the number of blocks needed for the given node count and shingle count columns."""
    fractional_blocks = greatest(
        col(nodes) / block_nodes, col(shingles) / _BLOCK_SHINGLES
    )
    return least(ceil(fractional_blocks), col(nodes))


def _get_bucket_members(nodes: DataFrame) -> DataFrame:
    """Return (bucket, table, node, length, nodes, blocks) for buckets with more than one node."""
    entries = nodes.select(
        "node", "length", posexplode("sketch").alias("table", "bucket")
    )
    with_totals = with_group_totals(
        entries, ["bucket"], nodes=count("*"), shingles=F.sum("length")
    )
    with_blocks = with_totals.withColumn(
        "blocks", _blocks("nodes", "shingles", _PEER_BLOCK_SIZE)
    )
    return materialize(with_blocks.filter(col("nodes") > 1).drop("shingles"))


def _load_member_words(
    texts: DataFrame, nodes: DataFrame, members: DataFrame, method: OrderMinHash
) -> DataFrame:
    """Return (node, sketch, words, centrality) for each member, read from one of its documents.

    Centrality is a node's mean overlap with one block of its largest bucket.
    """
    block = array("bucket", pmod(xxhash64("node"), "blocks")).alias("block")
    node_blocks = members.groupBy("node").agg(
        F.max(struct("nodes", block))["block"].alias("block")
    )
    member_nodes = materialize(nodes.join(node_blocks, "node"))
    doc_words = filter_by_keys(texts, member_nodes).select(
        document_key().alias("doc"),
        apply_text_udf(method.words, "binary").alias("words"),
    )
    blocks = (
        doc_words.distinct()
        .join(member_nodes.hint("merge"), "doc")
        .select("block", "node", "sketch", "words")
        .repartition("block")
        .sortWithinPartitions("block")
    )
    output_schema = "node binary, sketch array<bigint>, words binary, centrality double"
    return materialize(
        map_partition_rows(blocks, partial(with_centralities, method), output_schema)
    )


def _with_pivots(members: DataFrame, words: DataFrame) -> DataFrame:
    scored = materialize(members.join(words.select("node", "centrality"), "node"))
    with_best = with_group_totals(
        scored, ["bucket"], best=F.max(struct("centrality", "node"))
    )
    return materialize(
        with_best.select(*members.columns, col("best.node").alias("pivot"))
    )


def _link_to_pivots(
    non_pivots: DataFrame, words: DataFrame, method: OrderMinHash
) -> DataFrame:
    """Return (node, pivot, centrality) for each node-pivot pair verified as near duplicates."""
    pivots = words.select("node", "centrality", "words").toDF(
        "pivot", "centrality", "pivot_words"
    )
    node_words = words.select("node", "words").hint("merge")
    pairs = non_pivots.select("node", "pivot").distinct().join(node_words, "node")
    joined = lookup_join(
        pairs, pivots, ["pivot"], spread_by="node", keys_like=non_pivots
    )

    def verify_pairs(rows: Iterator[tuple]) -> Iterator[tuple]:
        for node, pivot, centrality, *pair_words in rows:
            if method.are_near(*pair_words):
                yield node, pivot, centrality

    candidates = joined.select("node", "pivot", "centrality", "words", "pivot_words")
    return map_partition_rows(
        candidates, verify_pairs, "node binary, pivot binary, centrality double"
    )


def _filter_mixed_buckets(members: DataFrame) -> DataFrame:
    """Keep members of multi-cluster buckets, adding the ``nodes`` count and ``shortest`` length."""
    totals = with_group_totals(
        materialize(members.select("bucket", "table", "node", "length", "root")),
        ["bucket"],
        least=F.min("root"),
        greatest=F.max("root"),
        nodes=count("*"),
        shortest=F.min("length"),
    )
    return materialize(
        totals.filter(col("least") != col("greatest")).drop("least", "greatest")
    )


def _prune_by_overlap(
    members: DataFrame, words: DataFrame, method: OrderMinHash, block_nodes: int
) -> DataFrame:
    """Drop members of large buckets that cannot match any other cluster in a large bucket."""
    in_large_bucket = col("nodes") > block_nodes
    nodes = members.filter(in_large_bucket).select("node", "root").distinct()
    if nodes.isEmpty():
        return members

    def compute_shingles(rows: Iterator[tuple]) -> Iterator[tuple]:
        for node, root, packed_words in rows:
            yield node, root, method.shingles(packed_words).view(np.int64)

    shingle_arrays = map_partition_rows(
        nodes.join(words, "node").select("node", "root", "words"),
        compute_shingles,
        "node binary, root binary, shingles array<bigint>",
    )
    exploded = posexplode("shingles").alias("place", "shingle")
    shingles = materialize(shingle_arrays.select("node", "root", exploded))
    position_gap = col("place") - lag("place").over(
        Window.partitionBy("node").orderBy("place")
    )
    shared_counts = (
        with_group_totals(
            shingles, ["shingle"], least=F.min("root"), greatest=F.max("root")
        )
        .filter(col("least") != col("greatest"))
        .withColumn("new_words", least(position_gap, lit(method.shingle_words)))
        .groupBy("node")
        .agg(F.sum("new_words").alias("shared"))
    )
    # Best case: all covered words align, and the other text has no more words than that, or only
    # as many as the shortest text in the bucket.
    min_union = col("length") + greatest(col("shortest") - col("shared"), lit(0))
    can_match = col("shared") >= min_union * method.threshold - 1e-6
    return _filter_mixed_buckets(
        members.join(shared_counts, "node", "left").filter(~in_large_bucket | can_match)
    )


def _links_in_tiles(
    members: DataFrame, words: DataFrame, method: OrderMinHash, block_nodes: int
) -> DataFrame:
    """Find links between clusters, skipping block pairs within a bucket's largest cluster."""
    cluster_sizes = members.groupBy("bucket", "root").agg(
        count("*").alias("nodes"), F.sum("length").alias("shingles")
    )
    largest = F.max(struct("nodes", "shingles", "root"))
    bucket_stats = cluster_sizes.groupBy("bucket").agg(
        largest.alias("largest"),
        (F.sum("nodes") - largest["nodes"]).alias("nodes"),
        (F.sum("shingles") - largest["shingles"]).alias("shingles"),
    )
    n_mixed = _blocks("nodes", "shingles", block_nodes)
    n_largest = _blocks("largest.nodes", "largest.shingles", block_nodes)
    in_largest = col("root") == col("largest.root")
    node_hash = xxhash64("node")
    block = when(in_largest, n_mixed + pmod(node_hash, n_largest)).otherwise(
        pmod(node_hash, n_mixed)
    )
    partner_blocks = sequence(
        lit(0), when(in_largest, n_mixed).otherwise(n_mixed + n_largest) - 1
    )
    tile = array(
        "bucket", "table", least("block", "partner"), greatest("block", "partner")
    )
    tiles = (
        lookup_join(
            members.drop("nodes"),
            materialize(bucket_stats),
            ["bucket"],
            spread_by="node",
        )
        .join(words.hint("merge"), "node")
        .withColumn("block", block)
        .withColumn("partner", explode(partner_blocks))
        .select(tile.alias("tile"), "block", "root", "sketch", "words")
        .repartition("tile")
        .sortWithinPartitions("tile")
    )
    return map_partition_rows(tiles, partial(tile_links, method), "a binary, b binary")
