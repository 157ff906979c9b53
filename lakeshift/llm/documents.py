"""What the operators share about a table of documents (doc_id, text, any other columns).

A null text reads as empty. A *document* is a distinct (doc_id, text): rows that repeat both are one
document, and rows that share only the id are different ones. Documents are ordered by id, null
last. Other columns pass through, unless a result column has the same name and replaces them.
"""

from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    bool_and,
    bool_or,
    broadcast,
    coalesce,
    col,
    lit,
    nullif,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from lakeshift.llm.tasks import limit_arrow_batch_size, release_worker_memory
from lakeshift.operators.sizing import estimate_input_bytes
from lakeshift.vocabulary import MIB
from lakeshift.workspace import materialize

KEY_TYPE = "struct<id: bigint, content: bigint>"
_NULL_ID_SENTINEL = 2**63 - 1

# Facts about documents are broadcast up to these sizes, which saves a shuffle of all texts.
BROADCAST_ROWS = 1_000_000
_BROADCAST_BYTES = 32 * MIB

# Results go back to the JVM after this much input.
_SLICE_BYTES = MIB // 4


def text_or_empty(column: str = "text") -> Column:
    return coalesce(col(column).cast("string"), lit(""))


def document_key() -> Column:
    """What identifies and orders documents. It is never null and the same in every scan."""
    return struct(
        coalesce(col("doc_id").cast("bigint"), lit(_NULL_ID_SENTINEL)).alias("id"),
        xxhash64(text_or_empty()).alias("content"),
    )


def doc_id_from_key(key: Column) -> Column:
    return nullif(key["id"], lit(_NULL_ID_SENTINEL))


def unique_column_name(rows: DataFrame, name: str) -> str:
    """A name for a working column that none of the caller's columns has."""
    taken = {column.lower() for column in rows.columns}
    while name in taken:
        name += "_"
    return name


def with_struct_fields(rows: DataFrame, result: Column) -> DataFrame:
    """Add each field of the struct ``result`` as a column."""
    name = unique_column_name(rows, "_result")
    rows = rows.withColumn(name, result)
    fields = rows.schema[name].dataType.names
    return rows.withColumns({field: col(name)[field] for field in fields}).drop(name)


def with_join_hint(facts: DataFrame) -> DataFrame:
    """A written table, marked for its join with texts: broadcast if measured small, else merged.

    A session that forbids broadcasts gets none. Adaptive execution splits a merge's hot keys.
    """
    allowed = facts.sparkSession._jconf.autoBroadcastJoinThreshold() >= 0
    small = (
        allowed
        and estimate_input_bytes(facts) <= _BROADCAST_BYTES
        and facts.count() <= BROADCAST_ROWS
    )
    return broadcast(facts) if small else facts.hint("merge")


def annotate(
    docs: DataFrame, facts: DataFrame, columns: Callable[[Column], dict[str, Column]]
) -> DataFrame:
    """Add ``columns`` of each row's fact, a struct that is null where there is none.

    ``facts`` has at most one row per document, whose key is in ``doc``.
    """
    name = unique_column_name(docs, "_fact")
    packed = with_join_hint(materialize(facts)).select(struct("*").alias(name))
    joined = docs.join(packed, document_key() == col(name)["doc"], "left")
    return joined.withColumns(columns(col(name))).drop(name)


def filter_by_keys(
    docs: DataFrame, keys: DataFrame, how: str = "left_semi"
) -> DataFrame:
    """The rows whose key is in the column ``doc`` of ``keys``, or with left_anti the others."""
    name = unique_column_name(docs, "_key")
    wanted = with_join_hint(materialize(keys.select(col("doc").alias(name))))
    return docs.join(wanted, document_key() == col(name), how)


def keep_flagged_documents(docs: DataFrame, marks: DataFrame) -> DataFrame:
    """One row of each document that has a true mark. ``marks`` has one (doc, kept) per row."""
    losing = materialize(
        marks.groupBy("doc")
        .agg(bool_or("kept").alias("stays"), bool_and("kept").alias("alone"))
        .where(~col("alone"))
    )
    untouched = filter_by_keys(docs, losing, "left_anti")
    repeated = losing.where("stays")
    if repeated.isEmpty():
        return untouched
    name = unique_column_name(docs, "_key")
    once = (
        filter_by_keys(docs, repeated)
        .withColumn(name, document_key())
        .dropDuplicates([name])
    )
    return untouched.union(once.drop(name))


def join_labels(
    docs: DataFrame, labels: DataFrame, label: str, most_ids: int = BROADCAST_ROWS
) -> DataFrame:
    """(text, label) for each row whose doc_id has a 0 or 1 in the column ``label`` of ``labels``.

    Several labels of one id count by their majority, and a tie counts as 1. Of more than
    ``most_ids`` such ids a sample of that many is taken, by their hashes. The default is small
    enough to be broadcast, so the corpus isn't shuffled to find the labelled texts.
    """
    votes = labels.select("doc_id", col(label).cast("int").alias("vote"))
    agreed = (
        votes.where(col("vote").isin(0, 1))
        .groupBy("doc_id")
        .agg((avg("vote") >= 0.5).cast("int").alias("label"))
    )
    present = materialize(
        agreed.join(docs.select("doc_id").distinct().hint("merge"), "doc_id")
    )
    sample = _lowest(present, xxhash64("doc_id"), most_ids)
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    return texts.join(with_join_hint(sample), "doc_id").select("text", "label")


def _lowest(rows: DataFrame, draw: Column, size: int) -> DataFrame:
    """The ``size`` rows of a written table with the lowest ``draw``, a uniform 64-bit number.

    However large the table is, only about twice as many reach the task that picks them.
    """
    total = rows.count()
    if total <= size:
        return rows
    ceiling = min(2 * size + 100, total) * (2**64 - 1) // total - 2**63
    return materialize(rows.where(draw <= ceiling).orderBy(draw).limit(size))


def apply_binary_udf(
    values: Column, start: Callable[[], Callable[[bytes], Any]], returns: str
) -> Column:
    """Apply a function to each value of a binary column; null reads as empty.

    ``start`` makes the function, once in each task. ``returns`` is its type in DDL.
    """
    limit_arrow_batch_size(SparkSession.active())
    result_type = DataType.fromDDL(returns)
    arrow_type = to_arrow_type(result_type)

    @arrow_udf(result_type)
    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        release_worker_memory()
        compute = start()
        for batch in batches:
            results, size = [], 0
            for scalar in batch:
                if size >= _SLICE_BYTES:
                    yield pa.array(results, arrow_type)
                    results, size = [], 0
                value = scalar.as_py() or b""
                results.append(compute(value))
                size += len(value)
            yield pa.array(results, arrow_type)

    return apply(values)


def apply_text_udf(compute: Callable[[str], Any], returns: str) -> Column:
    """Apply a function to each whole text. Bytes that aren't UTF-8 read as U+FFFD."""

    def on_bytes(value: bytes):
        return compute(value.decode(errors="replace"))

    return apply_binary_udf(text_or_empty().cast("binary"), lambda: on_bytes, returns)
