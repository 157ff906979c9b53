"""Hash every prefix of every conversation, regardless of conversation length.

Prefixes are identified by a polynomial hash of their turns' SHA-256 digests modulo a 127-bit prime.
Unlike a hash chain, this can be computed in parallel: the sorted turns are range-partitioned
without regard to conversation boundaries, and a conversation that spans partitions is stitched
together using one row per partition.
"""

from collections.abc import Iterator
from functools import partial
from itertools import chain, groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

from pyspark import TaskContext
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import (
    col,
    concat,
    left,
    length,
    lit,
    octet_length,
    sha2,
    unhex,
)

from lakeshift.llm.documents import text_or_empty
from lakeshift.llm.tasks import map_partition_rows
from lakeshift.workspace import materialize

_HASH_MODULUS = 2**127 - 1
# The first 127 bits of the fractional part of the golden ratio.
_HASH_BASE = 0x9E3779B97F4A7C15F39CC0605CEDC834 >> 1
_HASH_BYTES = 16

_STEP_SCHEMA = """slice int, conv_id bigint, depth bigint, node binary, parent binary, chars bigint,
    ends boolean, at_cut boolean"""


def compute_prefix_steps(
    turns: DataFrame, conv_ids: DataFrame | None = None
) -> DataFrame:
    """Return (conv_id, depth, node, parent, chars, ends) for each prefix of each conversation.

    ``node`` is the prefix hash, ``parent`` is the previous prefix's hash, and ``chars`` is the
    length of the last turn's text. The empty prefix has depth 0 and no parent. Conversations that
    appear only in ``conv_ids`` get just the empty prefix.
    """
    role = text_or_empty("role")
    text = text_or_empty()
    content = concat(octet_length(role).cast("string"), lit(":"), role, text)
    digests = turns.select(
        col("conv_id").cast("bigint"),
        lit(True).alias("is_turn"),
        "turn",
        role.alias("role"),
        unhex(left(sha2(content, 256), lit(2 * _HASH_BYTES))).alias("digest"),
        length(text).cast("bigint").alias("chars"),
    )
    if conv_ids is not None:
        ids_df = conv_ids.select(col("conv_id").cast("bigint"))
        digests = digests.unionByName(ids_df, allowMissingColumns=True)
    sort_cols = ["conv_id", "is_turn", "turn", "role", "digest"]
    sorted_df = materialize(digests.dropna(subset="conv_id")).repartitionByRange(
        *sort_cols
    )
    sorted_df = sorted_df.sortWithinPartitions(*sort_cols).select(
        "conv_id", "digest", "chars"
    )
    steps = materialize(map_partition_rows(sorted_df, _iter_slice_steps, _STEP_SCHEMA))

    fragments = _index_fragments(steps.filter("at_cut").collect())
    if fragments:
        spans_partitions = col("conv_id").isin({conv_id for _, conv_id in fragments})
        stitched_df = map_partition_rows(
            steps.filter(spans_partitions),
            partial(_stitch_fragments, fragments),
            _STEP_SCHEMA,
        )
        steps = steps.filter(~spans_partitions).union(stitched_df)
    return steps.drop("slice", "at_cut")


def _encode_hash(value: int) -> bytes:
    return (value % _HASH_MODULUS).to_bytes(_HASH_BYTES)


def _iter_prefix_hashes(turns: Iterator[tuple]) -> Iterator[tuple]:
    depth, node = 0, _encode_hash(0)
    yield depth, node, None, 0
    for _, digest, chars in turns:
        if digest is not None:
            depth, parent = depth + 1, node
            node = _encode_hash(
                int.from_bytes(parent) * _HASH_BASE + int.from_bytes(digest)
            )
            yield depth, node, parent, chars


def _iter_slice_steps(turns: Iterator[tuple]) -> Iterator[tuple]:
    """Yield prefix steps as if each conversation were fully contained in this partition.

    ``at_cut`` flags the final steps of the partition's first and last conversations.
    """
    partition_id = TaskContext.get().partitionId()
    is_first = True
    steps = (
        (conv_id, *prefix)
        for conv_id, conv_turns in groupby(turns, itemgetter(0))
        for prefix in _iter_prefix_hashes(conv_turns)
    )
    for step, next_step in pairwise(chain(steps, [None])):
        is_end = next_step is None or next_step[0] != step[0]
        yield partition_id, *step, is_end, is_end and (is_first or next_step is None)
        is_first &= not is_end


def _combine_hashes(
    prefix_hash: bytes, suffix_length: int, suffix_hash: bytes
) -> bytes:
    """Return the hash of a prefix followed by a suffix of ``suffix_length`` turns."""
    return _encode_hash(
        int.from_bytes(prefix_hash) * pow(_HASH_BASE, suffix_length, _HASH_MODULUS)
        + int.from_bytes(suffix_hash)
    )


class _ConversationFragment(NamedTuple):
    """A conversation's turns within one partition."""

    #: The number of turns preceding this fragment, and their prefix hash.
    depth: int
    start: bytes
    is_first: bool
    is_last: bool


def _index_fragments(
    boundary_steps: list[Row],
) -> dict[tuple[int, int], _ConversationFragment]:
    """Index the fragments of multi-partition conversations by (partition id, conv_id)."""
    fragments = {}
    sorted_steps = sorted(boundary_steps, key=lambda step: (step.conv_id, step.slice))
    for conv_id, group in groupby(sorted_steps, lambda step: step.conv_id):
        conv_steps = list(group)
        depth = 0
        node = _encode_hash(0)
        for step in conv_steps if len(conv_steps) > 1 else ():
            fragments[step.slice, conv_id] = _ConversationFragment(
                depth, node, step is conv_steps[0], step is conv_steps[-1]
            )
            depth = depth + step.depth
            node = _combine_hashes(node, step.depth, step.node)
    return fragments


def _stitch_fragments(
    pieces: dict[tuple[int, int], _ConversationFragment], steps: Iterator[tuple]
) -> Iterator[tuple]:
    for partition_id, conv_id, depth, node, parent, chars, is_end, is_boundary in steps:
        fragment = pieces[partition_id, conv_id]
        if depth:
            node = _combine_hashes(fragment.start, depth, node)
            parent = _combine_hashes(fragment.start, depth - 1, parent)
        if depth or fragment.is_first:
            is_end &= fragment.is_last
            yield partition_id, conv_id, fragment.depth + depth, node, parent, chars, is_end, is_boundary
