"""Align two tokenizers over a corpus for cross-vocabulary distillation.

Both tokenizers encode each text with a leading space. A *group* ends at every token boundary they
share. A *link* is an A token and a B token whose byte ranges overlap, and the *count* of an id pair
is the number of documents that link it. Counting uses an external merge sort:

1. Tasks spill their (pair, document) records as sorted zstd runs, one per radix of the A id.
2. The runs of each radix are heap-merged with bounded fan-in, in as many passes as needed. Since
   the A id is the leading sort key, the merge also finds the maximum count for each A id.
3. The runs are scanned again against their radix's totals, and their contributions are joined back
   to the documents of their spill.

A task holds one spill or one radix's totals, which are bounded by the vocabulary sizes. Pairs are
pre-aggregated within each spill, so there are no hot keys. Texts are read once and never shuffled.

Every row is a document, including duplicates and rows without an id; other columns are ignored. A
text gets no tokens, zero counts and no groups if it is null, empty or invalid UTF-8, or if it does
not round-trip through both tokenizers. Long texts are not truncated. All links tied for their A
id's maximum count are marked as best. Empty input produces empty results.
"""

import math
import os
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, lit, pmod, sequence, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lakeshift.llm import spill_runs
from lakeshift.llm.documents import text_or_empty
from lakeshift.llm.spill_runs import SpillBuffer
from lakeshift.llm.tasks import (
    limit_arrow_batch_size,
    map_partition_rows,
    release_worker_memory,
)
from lakeshift.llm.token_links import ID_BITS, TokenAligner, TokenizerPair
from lakeshift.operators.sizing import repartition_if_small
from lakeshift.workspace import materialize

_TEXT_BATCH_SIZE = 4096
_DOCUMENTS_PER_SPILL = 1 << 16

# Each row of the spill table is either a document (slot is set) or a run (radix is set).
_SPILL_SCHEMA = """spill bigint, slot int, doc_id bigint, n_a bigint, n_b bigint, n_groups bigint,
    n_links bigint, groups string, radix int, pairs binary, postings binary"""


@dataclass(frozen=True)
class SpillLimits:
    """Limits on per-task memory use. Neither limit affects the results."""

    #: Number of buffered records (12 bytes each) at which a task spills.
    records: int = 3_000_000
    #: Approximate number of runs combined in one merge.
    fan_in: int = 128

    def __post_init__(self):
        if self.records < 1 or self.fan_in < 2:
            raise ValueError("a spill needs a record, and a merge two runs")


@dataclass(frozen=True)
class TokenAlignment:
    #: One row per input row: doc_id, n_a, n_b, n_groups, n_links, n_best (links with the maximum
    #: count for their A id), count_sum (sum of link counts) and groups (``a1,a2|b1;a3|b2,b3``).
    documents: DataFrame
    #: One row per linked pair: a_id, b_id, documents (the pair's count) and is_best.
    pairs: DataFrame


def align_tokenizers(
    docs: DataFrame,
    tokenizers: TokenizerPair,
    limits: SpillLimits = SpillLimits(),
    keep_groups_as: Callable[[Column], Column] = lambda groups: groups,
) -> TokenAlignment:
    """Align all texts and count their linked pairs.

    The groups column is several times larger than the texts. Use ``keep_groups_as`` to shrink it,
    for example to a digest, before anything is written.
    """
    limit_arrow_batch_size(docs.sparkSession)
    texts = repartition_if_small(
        docs.select(col("doc_id").cast("bigint"), text_or_empty().cast("binary"))
    )
    spill_partition = partial(
        _align_and_spill,
        tokenizers,
        limits,
        to_arrow_schema(StructType.fromDDL(_SPILL_SCHEMA)),
    )
    spill_df = materialize(
        texts.mapInArrow(spill_partition, _SPILL_SCHEMA).withColumn(
            "groups", keep_groups_as(col("groups"))
        )
    )
    runs = spill_df.dropna(subset="radix").select("radix", "spill", "pairs", "postings")
    num_lanes = max(
        math.ceil(spill_df.where(col("slot") == 0).count() / limits.fan_in), 1
    )
    totals = materialize(_merge_runs(runs, num_lanes, limits.fan_in))

    size_cols = ["n_a", "n_b", "n_groups", "n_links"]
    sum_cols = ["n_best", "count_sum"]
    documents = (
        spill_df.dropna(subset="slot")
        .join(
            _compute_slot_stats(runs, totals, num_lanes).hint("merge"),
            ["spill", "slot"],
            "left",
        )
        .fillna(0, sum_cols)
        .select("doc_id", *size_cols, *sum_cols, "groups")
    )
    pair_schema = "a_id int, b_id int, documents bigint, is_best boolean"
    return TokenAlignment(
        documents,
        map_partition_rows(totals.select("pairs"), _iter_pair_rows, pair_schema),
    )


def _align_and_spill(
    tokenizers: TokenizerPair,
    limits: SpillLimits,
    schema: pa.Schema,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    release_worker_memory()
    # Avoid oversubscription: Spark already runs one task per core.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    aligner = TokenAligner(tokenizers)
    spill_ids = count(TaskContext.get().partitionId() << 32)
    buffer, spill_id = SpillBuffer(), next(spill_ids)

    def build_batch(num_rows: int, **columns) -> pa.RecordBatch:
        columns["spill"] = np.full(num_rows, spill_id)
        arrays = [
            columns.get(field.name, pa.nulls(num_rows, field.type)) for field in schema
        ]
        return pa.record_batch(arrays, schema=schema)

    def iter_run_batches() -> Iterator[pa.RecordBatch]:
        for radix, pairs, postings in buffer.runs():
            yield build_batch(1, radix=[radix], pairs=[pairs], postings=[postings])

    for batch in batches:
        for start in range(0, len(batch), _TEXT_BATCH_SIZE):
            doc_ids, texts = batch.slice(start, _TEXT_BATCH_SIZE).columns
            aligned = aligner.align(texts.to_pylist())
            slots = np.arange(len(doc_ids), dtype=np.int32) + buffer.documents
            yield build_batch(
                len(doc_ids), slot=slots, doc_id=doc_ids, **aligned.columns
            )
            buffer.add(aligned.pairs, aligned.texts, len(doc_ids))
            if (
                buffer.records >= limits.records
                or buffer.documents >= _DOCUMENTS_PER_SPILL
            ):
                yield from iter_run_batches()
                buffer, spill_id = SpillBuffer(), next(spill_ids)
    yield from iter_run_batches()


def _assign_lane(num_lanes: int) -> Column:
    return pmod(xxhash64("spill"), lit(num_lanes)).alias("lane")


def _partition_by_radix_and_lane(df: DataFrame, *sort_cols: str) -> DataFrame:
    """Balance runs by explicit partition id, as they cost far more than their size suggests."""
    num_partitions = df.sparkSession._jconf.numShufflePartitions()
    partition_id = (
        col("lane") * spill_runs.NUM_RADIXES + col("radix")
    ) % num_partitions
    partitioned_df = df.repartitionById(num_partitions, partition_id.cast("int"))
    return partitioned_df.sortWithinPartitions("radix", "lane", *sort_cols)


def _merge_runs(runs: DataFrame, num_lanes: int, fan_in: int) -> DataFrame:
    """Merge runs into corpus-wide (radix, pairs). Each pass produces one run per radix and lane."""

    def merge_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for (radix, lane), group in groupby(rows, itemgetter(0, 1)):
            yield radix, lane, spill_runs.merge_pair_runs(pairs for *_, pairs in group)

    partitioned_df = _partition_by_radix_and_lane(
        runs.select("radix", _assign_lane(num_lanes), "pairs")
    )
    merged_df = map_partition_rows(
        partitioned_df, merge_partition, "radix int, spill bigint, pairs binary"
    )
    if num_lanes == 1:
        return merged_df.drop("spill")
    return _merge_runs(merged_df, math.ceil(num_lanes / fan_in), fan_in)


def _compute_slot_stats(
    runs: DataFrame, totals: DataFrame, num_lanes: int
) -> DataFrame:
    """Return per-document statistics as (spill, slot, n_best, count_sum).

    Each radix's totals are replicated to every lane and sorted ahead of that lane's runs.
    """

    def compute_contributions(rows: Iterator[tuple]) -> Iterator[tuple]:
        for spill_id, pairs, postings in rows:
            if spill_id is None:
                pair_table = spill_runs.decode_pair_table(pairs)
            else:
                yield spill_id, spill_runs.compress_columns(
                    spill_runs.compute_slot_contributions(pair_table, pairs, postings)
                )

    def sum_contributions(rows: Iterator[tuple]) -> Iterator[tuple]:
        for spill_id, group in groupby(rows, itemgetter(0)):
            sums = np.zeros((2, _DOCUMENTS_PER_SPILL + _TEXT_BATCH_SIZE), np.int64)
            for partial_sums in (
                spill_runs.decompress_columns(compressed) for _, compressed in group
            ):
                sums[:, : partial_sums.shape[1]] += partial_sums
            slots = np.flatnonzero(sums[1])
            yield from (
                (spill_id, *row)
                for row in zip(slots.tolist(), *sums[:, slots].tolist())
            )

    replicated_totals = totals.withColumn(
        "lane", explode(sequence(lit(0), lit(num_lanes - 1)))
    )
    combined_df = runs.select("*", _assign_lane(num_lanes)).unionByName(
        replicated_totals, allowMissingColumns=True
    )
    sorted_df = _partition_by_radix_and_lane(combined_df, "spill").select(
        "spill", "pairs", "postings"
    )
    contributions = map_partition_rows(
        sorted_df, compute_contributions, "spill bigint, sums binary"
    )
    return map_partition_rows(
        contributions.repartition("spill").sortWithinPartitions("spill"),
        sum_contributions,
        "spill bigint, slot int, n_best bigint, count_sum bigint",
    )


def _iter_pair_rows(runs: Iterator[tuple]) -> Iterator[tuple]:
    for (run,) in runs:
        for pair, doc_count, max_count in spill_runs.read_pairs(run):
            yield *divmod(pair, 1 << ID_BITS), doc_count, doc_count == max_count
