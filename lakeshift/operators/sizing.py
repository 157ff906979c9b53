"""Broadcast and parallelism heuristics based on input file sizes, without scanning any data."""

import math

from pyspark.sql import Column, DataFrame

from lakeshift.vocabulary import MIB, TARGET_FILE_BYTES

# Below this much compressed input per core, Parquet has too few row groups to keep all cores busy.
_BYTES_PER_CORE = 8 * MIB
_MIN_BYTES_PER_TASK = 32 * 1024


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the total size of the sources of ``df``; very large if any lacks size statistics."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the combined inputs of ``df`` fit the session's broadcast threshold.

    Input size bounds the size of a DataFrame that only filters, aggregates or adds columns.
    """
    return (
        estimate_input_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def task_count_if_small(df: DataFrame) -> int | None:
    """Return a task count if the input is too small for Spark to split, otherwise None.

    Spark sizes tasks by bytes, which is too coarse for expensive per-row or per-file work.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    input_bytes = estimate_input_bytes(df)
    if input_bytes >= min(num_cores * _BYTES_PER_CORE, TARGET_FILE_BYTES):
        return None
    return min(num_cores, input_bytes // _MIN_BYTES_PER_TASK + 1)


def task_count_if_large(df: DataFrame) -> int | None:
    """Return a task count that keeps expensive tasks short; None for a small or unknown input size."""
    spark = df.sparkSession
    input_bytes = estimate_input_bytes(df)
    if task_count_if_small(df) or input_bytes >= spark._jconf.defaultSizeInBytes():
        return None
    num_cores = spark.sparkContext.defaultParallelism
    return num_cores * math.ceil(input_bytes / (num_cores * _BYTES_PER_CORE))


def repartition_if_small(df: DataFrame, *partition_cols: Column | str) -> DataFrame:
    """Repartition a small input across cores before expensive work. Large inputs aren't shuffled."""
    num_partitions = task_count_if_small(df)
    return df.repartition(num_partitions, *partition_cols) if num_partitions else df


def repartition_if_large(df: DataFrame, *partition_cols: Column | str) -> DataFrame:
    """Repartition a large input before expensive work to keep individual tasks short.

    After a join, Spark coalesces partitions by size and never exceeds the session's shuffle
    partition count. Inputs that are small or of unknown size aren't shuffled.
    """
    num_partitions = task_count_if_large(df)
    return df.repartition(num_partitions, *partition_cols) if num_partitions else df
