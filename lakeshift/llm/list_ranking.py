"""Distributed prefix sums over a linked list that is too large for one machine.

Each pass partitions the items into blocks. A task contracts the adjacent items in a block into
chains, records each item's offset within its chain, and emits one item per chain. When a single
item remains, the offsets are accumulated from the last pass back to the first.

The first passes partition by locality keys that the caller expects adjacent items to share. Later
passes partition each item by the lower hash of its two links, which contracts a third of the links
for any list. The passes therefore shrink geometrically and the total work is linear.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, least, lit, pmod, struct, xxhash64
from pyspark.sql.types import ArrayType, LongType

from lakeshift.workspace import materialize

BLOCK_ITEMS = 250_000


def compute_prefix_sums(
    items: DataFrame,
    weights: Sequence[str],
    locality_keys: Sequence[str] = (),
    block_items: int = BLOCK_ITEMS,
) -> DataFrame:
    """Return each ``item`` with the exclusive prefix sums of the bigint columns ``weights``.

    ``items`` must have a ``successor`` column, null for the last item, with no dangling links or
    cycles. A weight of 1 gives the items' ranks. ``locality_keys`` names a sort key for each of the
    first passes, and ``block_items`` caps the items a task holds. Neither affects the result.
    """
    if block_items < 2:
        raise ValueError("a block must hold two items")
    passes, remaining_links = [], None
    while remaining_links != 0:
        sort_key = locality_keys[len(passes) :][:1]
        later_keys = locality_keys[len(passes) + 1 :]
        if sort_key:
            partitioned = items.repartitionByRange(*sort_key).sortWithinPartitions(
                *sort_key
            )
        else:
            n_items = items.count() if remaining_links is None else remaining_links + 1
            partitioned = _partition_by_lower_link(
                items, math.ceil(n_items / block_items), seed=len(passes)
            )
        chains = _build_chains(
            partitioned.select("item", "successor", *later_keys, *weights),
            weights,
            block_items,
        )
        passes.append(chains.select("item", "head", *weights))
        totals = (col("totals")[i].alias(name) for i, name in enumerate(weights))
        items = chains.dropna(subset="totals").select(
            col("head").alias("item"), "successor", *later_keys, *totals
        )
        remaining_links = items.dropna(subset="successor").count()

    prefix_sums = passes.pop().drop("head")
    for offsets in reversed(passes):
        # Each chain fits within one block, so the join key can't be heavily skewed.
        head_sums = prefix_sums.select(
            col("item").alias("head"), struct(*weights).alias("start")
        )
        sum_columns = ((col(name) + col("start")[name]).alias(name) for name in weights)
        prefix_sums = offsets.join(head_sums.hint("merge"), "head").select(
            "item", *sum_columns
        )
    return prefix_sums


def _partition_by_lower_link(items: DataFrame, n_blocks: int, seed: int) -> DataFrame:
    link_hash = least(
        *(xxhash64(lit(seed), column) for column in ("item", "successor"))
    )
    return items.repartition(
        pmod(link_hash, lit(max(n_blocks, 1)))
    ).sortWithinPartitions(link_hash)


def _build_chains(
    items: DataFrame, weights: Sequence[str], block_items: int
) -> DataFrame:
    """Add each item's chain ``head`` and replace its weights with its offsets within the chain.

    Only the last item of a chain keeps its other columns and carries the chain's ``totals``.
    """
    schema = items.schema.toNullable()
    schema = schema.add("head", schema["item"].dataType).add(
        "totals", ArrayType(LongType())
    )
    return materialize(
        items.mapInArrow(partial(_contract_chains, weights, block_items), schema)
    )


def _blocks(
    batches: Iterable[pa.RecordBatch], block_size: int
) -> Iterator[pa.RecordBatch]:
    buffer, n_rows = [], 0
    for batch in batches:
        while len(batch):
            buffer.append(batch.slice(0, block_size - n_rows))
            batch = batch.slice(len(buffer[-1]))
            n_rows = n_rows + len(buffer[-1])
            if n_rows == block_size:
                yield pa.concat_batches(buffer)
                buffer, n_rows = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def _contract_chains(
    weights: Sequence[str], block_items: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in _blocks(batches, block_items):
        items = block["item"]
        item_weights = np.column_stack([block[name] for name in weights])
        predecessors = pc.index_in(items, block["successor"]).fill_null(-1).to_numpy()
        is_head = predecessors < 0
        has_successor = np.zeros(len(block), bool)
        has_successor[predecessors[~is_head]] = True

        # Pointer jumping: each step doubles the range that an item's offset covers.
        heads = np.where(is_head, np.arange(len(block)), predecessors)
        offsets = np.where(is_head[:, None], 0, item_weights[heads])
        for _ in range(len(block).bit_length()):
            if is_head[heads].all():
                break
            offsets = offsets + offsets[heads]
            heads = heads[heads]

        tail_indices = pa.array(np.arange(len(block)), mask=has_successor)
        list_offsets = np.arange(len(block) + 1, dtype=np.int32) * len(weights)
        columns = dict(zip(block.schema.names, block.take(tail_indices).columns))
        columns |= dict(zip(weights, offsets.T), item=items, head=items.take(heads))
        columns["totals"] = pa.ListArray.from_arrays(
            list_offsets, (offsets + item_weights).ravel()
        ).take(tail_indices)
        yield pa.record_batch(columns)
