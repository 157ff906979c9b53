"""Exact deduplication by deterministic block IDs, using only DataFrame operations.

Texts are split into fixed-size blocks. Sorting groups identical blocks, and each gets the ID of its
first occurrence (the ``name`` column). Adjacent IDs are then paired and the pairs are assigned IDs
the same way, until each text is reduced to one ID (Karp, Miller and Rosenberg, 1972). IDs come from
comparing contents rather than hashes, so different texts can't collide, and no sort key is longer
than a block. The texts are shuffled once; each later level has half as many rows, each holding a
few integers.

Texts are duplicates if they are identical after collapsing each run of ASCII whitespace to one
space. Null and empty texts are equal. Exactly one row per group is kept, even on ties: the one with
the smallest doc_id, nulls last. Empty input produces an empty result.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    greatest,
    inline,
    length,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    sequence,
    sha2,
    shiftright,
    struct,
    substring,
    transform,
    when,
)

from lakeshift.llm.documents import (
    document_key,
    doc_id_from_key,
    keep_flagged_documents,
    text_or_empty,
)
from lakeshift.llm.grouping import with_first_of_group, with_group_totals
from lakeshift.operators.sizing import repartition_if_small
from lakeshift.workspace import materialize

BLOCK_BYTES = 1024

# Sentinel that pads the last pair when a text has an odd number of IDs.
_MISSING_BLOCK_ID = -1


def normalise_whitespace(text: Column) -> Column:
    """Collapse each run of ASCII whitespace to one space, skipping single spaces (the usual case)."""
    return regexp_replace(text, r"\s(?:\s+|(?<! ))", " ")


def find_exact_duplicate_groups(
    docs_df: DataFrame, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return doc_id, keep_id, group_size, kept and text_sha256 (of the normalised text) per row."""
    return _group_duplicates(docs_df, block_bytes).select(
        doc_id_from_key(col("doc")).alias("doc_id"),
        doc_id_from_key(col("first")).alias("keep_id"),
        col("size").alias("group_size"),
        "kept",
        "text_sha256",
    )


def drop_exact_duplicates(
    docs_df: DataFrame, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Drop exact duplicates and return the remaining rows unchanged."""
    return keep_flagged_documents(docs_df, _group_duplicates(docs_df, block_bytes))


def _group_duplicates(docs_df: DataFrame, block_bytes: int) -> DataFrame:
    blocks_df = _assign_unique_ids(_blocks(docs_df, block_bytes))
    metadata_df = blocks_df.filter(col("place") == 0).select("row", "about.*")
    content_ids_df = materialize(
        metadata_df.join(_compute_content_ids(blocks_df), "row")
    )
    return with_first_of_group(content_ids_df, ["level", "name"])


def _assign_unique_ids(df: DataFrame) -> DataFrame:
    """Add a unique ``occurrence`` ID to each row, materializing the result to keep IDs stable."""
    return materialize(df.withColumn("occurrence", monotonically_increasing_id()))


def _blocks(docs_df: DataFrame, block_bytes: int) -> DataFrame:
    """Split texts into (row, last, place, block, about) rows, one per block.

    ``place`` is the block index and ``last`` is the index of the text's final block.
    """
    texts_df = repartition_if_small(docs_df.select("doc_id", "text")).select(
        monotonically_increasing_id().alias("row"),
        document_key().alias("doc"),
        normalise_whitespace(text_or_empty()).cast("binary").alias("bytes"),
    )
    starts = sequence(lit(1), greatest(length("bytes"), lit(1)), lit(block_bytes))
    metadata = struct("doc", sha2("bytes", 256).alias("text_sha256"))

    def build_block(start: Column, index: Column) -> Column:
        return struct(
            greatest(ceil(length("bytes") / block_bytes) - 1, lit(0)).alias("last"),
            index.alias("place"),
            substring("bytes", start, block_bytes).alias("block"),
            when(index == 0, metadata).alias("about"),
        )

    return texts_df.select("row", inline(transform(starts, build_block)))


def _compute_content_ids(blocks_df: DataFrame) -> DataFrame:
    """Return (row, level, name): the level at which each text reduces to one ID, and that ID."""
    num_levels = (blocks_df.agg(F.max("last")).first()[0] or 0).bit_length() + 1
    pending_df = blocks_df.drop("about")
    content_cols = ["block"]
    completed_dfs = []
    for level in range(num_levels):
        pairs_df = _assign_unique_ids(
            _pair_adjacent_ids(
                with_group_totals(pending_df, content_cols, name=F.min("occurrence"))
            )
        )
        completed_df = pairs_df.filter("whole")
        completed_dfs.append(
            completed_df.select(
                "row", lit(level).alias("level"), completed_df.left.alias("name")
            )
        )
        pending_df = pairs_df.filter(~col("whole"))
        content_cols = ["left", "right"]
    return reduce(DataFrame.union, completed_dfs)


def _pair_adjacent_ids(ids_df: DataFrame) -> DataFrame:
    """Pair each ID at an even index with the ID that follows it."""

    def id_at_parity(parity: int) -> Column:
        return F.max(
            when(col("place") % 2 == parity, col("name")).otherwise(_MISSING_BLOCK_ID)
        )

    return ids_df.groupBy(
        "row",
        (col("last") == 0).alias("whole"),
        shiftright("last", 1).alias("last"),
        shiftright("place", 1).alias("place"),
    ).agg(id_at_parity(0).alias("left"), id_at_parity(1).alias("right"))
