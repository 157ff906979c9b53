"""Exact Jaccard similarity self-join on document shingle sets, reduced to connected components.

Edges are found by a dual traversal of signature trees; see :mod:`lakeshift.llm.signature_tree`.
Spark partitions the sets into blocks and decides which blocks must be compared:

1. Prefix filtering: two similar sets share one of their rarest signatures, their *prefix*. Sets
   with no shared prefix signature are singletons, and their texts aren't read again. Identical
   sets are deduplicated.
2. A set's blocking key, ``home``, is its most frequent signature. Sets with the same key are split
   into blocks, and each block is joined with itself and with two anchor sets that contain that
   signature. This connects a cluster of near duplicates of any size in linear time.
3. Where a prefix signature still spans several components, their blocks are compared pairwise,
   using only the affected sets. Sets in the largest component aren't compared with each other.

No edge is missed and candidate pairs are never materialized. Only a large group of sets that are
all just below the threshold takes quadratic work, in tiles of bounded size.

A text that is null or has no words has an empty set and matches nothing. Every row gets a result,
including duplicate rows; a null doc_id sorts last. Very long texts are not truncated. Other
columns are ignored, and an empty input gives an empty result.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    ceil,
    coalesce,
    col,
    concat,
    count,
    explode,
    expr,
    first,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    row_number,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from lakeshift.llm.documents import (
    document_key,
    doc_id_from_key,
    apply_binary_udf,
    filter_by_keys,
    text_or_empty,
)
from lakeshift.llm.grouping import with_group_totals
from lakeshift.llm.shingle_sets import SET_SUMMARY_SCHEMA, JaccardRule
from lakeshift.llm.signature_tree import tile_links
from lakeshift.llm.tasks import map_partition_rows
from lakeshift.operators.graph import connected_components
from lakeshift.operators.joins import lookup_join
from lakeshift.operators.sizing import repartition_if_small
from lakeshift.workspace import materialize

# Target block size in sets and in tokens; whichever is reached first applies.
BLOCK_SETS, _BLOCK_TOKENS = 256, 500_000


def jaccard_components(
    docs: DataFrame, rule: JaccardRule = JaccardRule(), block_sets: int = BLOCK_SETS
) -> DataFrame:
    """Return doc_id, n_shingles, component_id and component_size for each row.

    The component ID is the smallest doc_id in the connected component, including the row's own,
    and the size is its row count. ``block_sets`` doesn't affect the result.
    """
    texts = repartition_if_small(docs.select("doc_id", "text"))
    set_summary = apply_binary_udf(
        _text_bytes(), lambda: rule.describe, SET_SUMMARY_SCHEMA
    ).alias("set")
    rows = materialize(
        texts.select(document_key().alias("doc"), set_summary).select(
            monotonically_increasing_id().alias("row"), "doc", "set.*"
        )
    )
    # Identical sets share a node ID: the smallest row ID among them.
    row_nodes = with_group_totals(
        rows.drop("signatures"), ["digest"], node=F.min("row")
    )
    node = when(col("size") > 0, col("node")).otherwise(col("row")).alias("node")
    row_nodes = materialize(row_nodes.select("row", "doc", "size", node))
    sets = row_nodes.filter(col("row") == col("node")).drop("row")

    roots = _find_connected_components(
        texts, sets, _find_shared_signatures(rows, rule), rule, block_sets
    )
    doc_roots = materialize(
        _with_roots(row_nodes, roots, spread_by="row").select("doc", "size", "root")
    )
    return with_group_totals(
        doc_roots, ["root"], first=F.min("doc.id"), total=count("*")
    ).select(
        doc_id_from_key(col("doc")).alias("doc_id"),
        col("size").alias("n_shingles"),
        doc_id_from_key(struct(col("first").alias("id"))).alias("component_id"),
        col("total").alias("component_size"),
    )


def _text_bytes() -> Column:
    return text_or_empty().cast("binary")


def _with_roots(rows: DataFrame, roots: DataFrame, spread_by: str) -> DataFrame:
    joined = lookup_join(rows, roots, ["node"], spread_by=spread_by, how="left")
    return joined.withColumn("root", coalesce("root", "node"))


def _find_shared_signatures(rows: DataFrame, rule: JaccardRule) -> DataFrame:
    """Return (node, signature, in_prefix, home, typical) for sets with a shared prefix signature.

    If two sets differ in at most h signatures, their h + 1 rarest signatures overlap. Signatures
    unique to one set rank as the rarest. ``typical`` sums the frequencies of the shared ones.
    """
    sets = rows.groupBy("digest", "size").agg(
        F.min("row").alias("node"), first("signatures").alias("signatures")
    )
    max_differences = expr(f"size * {100 - rule.percent} DIV {rule.percent}")
    by_grade = sets.select(
        "node", max_differences.alias("differences"), posexplode("signatures")
    )
    min_overlap = (size("col") - col("differences")).cast("int").alias("must_share")
    by_grade = materialize(
        by_grade.select("node", col("pos").alias("grade"), min_overlap, "col")
    )
    postings = by_grade.select(
        "node", "grade", "must_share", explode("col").alias("signature")
    )

    with_counts = with_group_totals(postings, ["signature"], holders=count("*"))
    node_window = Window.partitionBy("node")
    frequency_key = struct("holders", "signature")
    frequency_window = Window.partitionBy("node", "grade").orderBy(frequency_key.desc())
    return materialize(
        with_counts.filter(col("holders") > 1)
        .withColumn("home", F.max(frequency_key).over(node_window)["signature"])
        .withColumn("typical", F.sum("holders").over(node_window))
        .withColumn(
            "in_prefix", row_number().over(frequency_window) >= col("must_share")
        )
        .withColumn("may_link", bool_or("in_prefix").over(node_window))
        .filter("may_link")
        .select("node", "signature", "in_prefix", "home", "typical")
    )


def _find_connected_components(
    texts: DataFrame,
    sets: DataFrame,
    shared_signatures: DataFrame,
    rule: JaccardRule,
    block_sets: int,
) -> DataFrame:
    """Return (node, root) for each set that is connected to one with a smaller node ID."""
    blocking_keys = shared_signatures.select("node", "home").distinct().hint("merge")
    assignments = _assign_blocks(
        materialize(sets.join(blocking_keys, "node")), block_sets
    )
    packed_tokens = apply_binary_udf(
        _text_bytes(), lambda: rule.packed_tokens, "binary"
    ).alias("tokens")
    doc_tokens = filter_by_keys(texts, assignments).select(
        document_key().alias("doc"), packed_tokens
    )
    tokens = (
        doc_tokens.dropDuplicates(["doc"])
        .join(assignments.hint("merge"), "doc")
        .select("node", "tokens")
    )
    find_edges = partial(_links, materialize(tokens), rule)

    roots = connected_components(
        find_edges(_build_intra_block_tiles(assignments, shared_signatures))
    )
    blocks = _with_roots(assignments.select("node", "block"), roots, spread_by="block")
    prefixes = shared_signatures.filter("in_prefix").select("node", "signature")
    cross_tiles = materialize(
        _build_cross_block_tiles(prefixes.join(blocks.hint("merge"), "node"))
    )
    return (
        roots
        if cross_tiles.isEmpty()
        else connected_components(find_edges(cross_tiles).union(roots))
    )


def _assign_blocks(sets: DataFrame, block_sets: int) -> DataFrame:
    """Add each set's ``block``, and ``pieces``, the number of blocks for its blocking key."""
    with_totals = with_group_totals(
        sets, ["home"], sets=count("*"), tokens=F.sum("size")
    )
    blocks_needed = greatest(col("sets") / block_sets, col("tokens") / _BLOCK_TOKENS)
    num_blocks = least(ceil(blocks_needed), col("sets"))
    block = array("home", pmod(xxhash64("node"), num_blocks)).alias("block")
    return materialize(
        with_totals.select("node", "doc", "home", block, num_blocks.alias("pieces"))
    )


def _build_intra_block_tiles(
    assignments: DataFrame, shared_signatures: DataFrame
) -> DataFrame:
    """Return (tile, side, node, root) with one single-sided tile per block, plus two anchor sets.

    The anchors are the sets with the highest ``typical`` score that contain the block's key
    signature. One has it as its blocking key, which connects the blocks of that key. The other
    has a different blocking key, which connects the two keys.
    """
    anchors = shared_signatures.groupBy(
        "signature", col("signature") == col("home")
    ).agg(F.max(struct("typical", "node"))["node"].alias("node"))
    block_counts = assignments.select(
        col("home").alias("signature"), "pieces"
    ).distinct()
    block_index = explode(sequence(lit(0).cast("bigint"), col("pieces") - 1))
    replicated_anchors = anchors.join(
        block_counts.hint("merge"), "signature"
    ).withColumn("piece", block_index)
    tile_members = replicated_anchors.select(
        array("signature", "piece").alias("tile"), "node"
    )
    tile_members = tile_members.union(assignments.select("block", "node")).distinct()
    return tile_members.withColumns({"side": lit(True), "root": col("node")})


def _build_cross_block_tiles(holders: DataFrame) -> DataFrame:
    """Return (tile, side, node, root), pairing each set's block with its candidate blocks."""
    holders = materialize(holders)
    component_sizes = holders.groupBy("signature", "root").agg(
        count("*").alias("members")
    )
    unresolved_signatures = materialize(
        component_sizes.groupBy("signature")
        .agg(
            F.max(struct("members", "root"))["root"].alias("largest"),
            count("*").alias("n"),
        )
        .filter(col("n") > 1)
    )
    holders = lookup_join(
        holders, unresolved_signatures, ["signature"], spread_by="node"
    )
    holders = materialize(
        holders.withColumn("in_largest", col("root") == col("largest"))
    )
    # Sets in the largest component are only paired with blocks that contain another component.
    probe_flags = when(col("in_largest"), lit([False])).otherwise(lit([False, True]))
    partner_blocks = holders.select(
        "signature",
        explode(probe_flags).alias("in_largest"),
        col("block").alias("partner"),
    )
    candidates = lookup_join(
        holders,
        partner_blocks.distinct(),
        ["signature", "in_largest"],
        spread_by="node",
    )
    block, partner = col("block"), col("partner")
    tile = concat(least(block, partner), greatest(block, partner)).alias("tile")
    side = (block < partner).alias("side")
    return (
        candidates.filter(block != partner)
        .select(tile, side, "node", "root")
        .distinct()
    )


def _links(tokens: DataFrame, rule: JaccardRule, visits: DataFrame) -> DataFrame:
    tiles = visits.join(tokens.hint("merge"), "node").select(
        "tile", "side", "root", "tokens"
    )
    sorted_tiles = tiles.repartition("tile").sortWithinPartitions("tile")
    return map_partition_rows(
        sorted_tiles, partial(tile_links, rule), "a bigint, b bigint"
    )
