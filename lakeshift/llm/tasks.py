"""Apply a generator to the rows of each partition using size-bounded Arrow batches."""

import gc
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lakeshift.vocabulary import MIB

_BATCH_ROWS = 1024
_BATCH_BYTES = 4 * MIB
_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the size of Arrow batches sent to Python, unless the session already sets a limit.

    Each batch is copied several times off-heap, which at Spark's default size costs an executor
    hundreds of megabytes.
    """
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, _BATCH_BYTES)


def release_worker_memory() -> None:
    """Free the models and Arrow buffers left in this worker by earlier tasks."""
    gc.collect()
    pa.default_memory_pool().release_unused()


def _batches_to_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    release_worker_memory()
    for batch in batches:
        for start in range(0, len(batch), _BATCH_ROWS):
            yield from zip(
                *(column.to_pylist() for column in batch.slice(start, _BATCH_ROWS))
            )


def _rows_to_batches(
    rows: Iterable[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    buffer, buffer_size = [], 0
    for row in rows:
        buffer.append(row)
        buffer_size += sum(
            len(value) for value in row if isinstance(value, (bytes, str))
        )
        if len(buffer) == _BATCH_ROWS or buffer_size >= _BATCH_BYTES:
            yield pa.record_batch(list(zip(*buffer)), schema=schema)
            buffer, buffer_size = [], 0
    if buffer:
        yield pa.record_batch(list(zip(*buffer)), schema=schema)


def map_partition_rows(
    df: DataFrame,
    func: Callable[[Iterator[tuple]], Iterable[tuple]],
    output_schema: StructType | str,
) -> DataFrame:
    """Apply ``func`` to each partition's rows in order. Its output must match ``output_schema``."""
    limit_arrow_batch_size(df.sparkSession)
    schema = to_arrow_schema(
        StructType.fromDDL(output_schema)
        if isinstance(output_schema, str)
        else output_schema
    )
    return df.mapInArrow(
        lambda batches: _rows_to_batches(func(_batches_to_rows(batches)), schema),
        output_schema,
    )
