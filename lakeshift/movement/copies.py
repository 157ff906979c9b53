"""Copy strategies that control the size and number of output files."""

import math
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, floor, lit

from lakeshift.movement.file_tables import FileTable
from lakeshift.movement.layout import (
    WriteLayout,
    distribute_groups,
    normalize_partition_values,
)
from lakeshift.movement.partitions import filter_to_partitions, partition_key
from lakeshift.vocabulary import TARGET_FILE_BYTES
from lakeshift.workspace import materialize

# Empty tasks are cheap, so over-provision them to give each large file its own task.
_TASKS_PER_FILE = 3
_MIN_TASKS = 47


def _task_count(num_files: float) -> int:
    return max(_MIN_TASKS, math.ceil(num_files * _TASKS_PER_FILE))


def _count_rows_by_group(df: DataFrame, group_key: Column) -> tuple[DataFrame, int]:
    """Return a (group, count) DataFrame and the total row count. Reads only grouping columns."""
    row_counts = materialize(df.groupBy(group_key.alias("group")).count())
    return row_counts, row_counts.agg(F.sum("count")).first()[0] or 0


def _build_split_plan(
    group_sizes: DataFrame, num_splits: Column, size_column: str = "count"
) -> DataFrame:
    return group_sizes.select(
        "group", col(size_column).alias("size"), num_splits.alias("pieces")
    )


def copy_with_target_file_size(
    df: DataFrame,
    target: FileTable,
    source_bytes: int,
    file_bytes: int = TARGET_FILE_BYTES,
) -> None:
    """Write one file per partition, splitting large ones into files of ``file_bytes`` or more.

    A partition's size is estimated from its share of the rows. If splitting it yields files that
    average half of ``file_bytes`` or less, it is rewritten using its measured size.
    """
    spark = df.sparkSession
    df = normalize_partition_values(df, target.partition_by)
    group_key = partition_key(target.partition_by)
    estimated_files = source_bytes / file_bytes
    num_tasks = _task_count(estimated_files)
    if estimated_files < 2:
        target.create(
            distribute_groups(df, group_key, None, num_tasks), WriteLayout.AS_READ
        )
        return

    row_counts, total_rows = _count_rows_by_group(df, group_key)
    estimated_plan = _build_split_plan(
        row_counts, floor(col("count") * (estimated_files / max(total_rows, 1)))
    )
    target.create(
        distribute_groups(df, group_key, estimated_plan, num_tasks), WriteLayout.AS_READ
    )

    file_count = col("file_count")
    byte_count = col("byte_count")
    has_small_files = (file_count > 1) & (byte_count * 2 <= file_count * file_bytes)
    partitions_to_compact = materialize(target.files(spark).filter(has_small_files))
    if not partitions_to_compact.isEmpty():
        group_sizes = partitions_to_compact.withColumn("group", group_key)
        compaction_plan = _build_split_plan(
            group_sizes, floor(byte_count / file_bytes), "byte_count"
        )
        rewrite_df = filter_to_partitions(
            df, partitions_to_compact, target.partition_by
        )
        writer = target.writer(
            distribute_groups(rewrite_df, group_key, compaction_plan, num_tasks),
            WriteLayout.AS_READ,
        )
        # This overwrites only partitions written earlier in this call.
        writer.option("partitionOverwriteMode", "dynamic").mode("overwrite").save()


def copy_with_uniform_splits(
    df: DataFrame,
    target: FileTable,
    source_bytes: int,
    file_bytes: int = TARGET_FILE_BYTES,
) -> int:
    """Split every partition into the same number of files, based on the mean partition size.

    Returns the split ratio: the number of ``file_bytes`` files the mean partition fills, minus one.
    A ratio below 2 gives one file per partition. For heavily skewed partitions, see
    :func:`copy_with_target_file_size`.
    """
    df = normalize_partition_values(df, target.partition_by)
    group_key = partition_key(target.partition_by)
    row_counts, _ = _count_rows_by_group(df, group_key)
    num_partitions = max(row_counts.count(), 1)
    ratio = source_bytes // num_partitions // file_bytes - 1
    num_splits = max(ratio, 1)
    num_tasks = _task_count(num_partitions * num_splits)
    target.create(
        distribute_groups(
            df, group_key, _build_split_plan(row_counts, lit(num_splits)), num_tasks
        ),
        WriteLayout.AS_READ,
    )
    return ratio


def copy_clustered(
    df: DataFrame,
    target: FileTable,
    cluster_key: Column,
    rows_per_file: int = 1_000_000,
) -> None:
    """Write an unpartitioned table clustered by ``cluster_key``.

    Each cluster goes to one file unless it has more than ``rows_per_file`` rows. This lets readers
    use file statistics for data skipping.
    """
    row_counts, total_rows = _count_rows_by_group(df, cluster_key)
    split_plan = _build_split_plan(row_counts, ceil(col("count") / rows_per_file))
    repartitioned_df = distribute_groups(
        df, cluster_key, split_plan, _task_count(total_rows / rows_per_file)
    )
    target.create(
        repartitioned_df.sortWithinPartitions(cluster_key), WriteLayout.AS_READ
    )


def copy_with_compaction(
    spark: SparkSession,
    source: FileTable,
    location: str,
    file_bytes: int = TARGET_FILE_BYTES,
) -> FileTable:
    """Copy a table to ``location``, compacting it if files average under half of ``file_bytes``."""
    target = replace(source, location=location)
    file_count, source_bytes = source.size(spark)
    if source_bytes * 2 < file_count * file_bytes:
        copy_with_target_file_size(source.read(spark), target, source_bytes, file_bytes)
    else:
        target.create(source.read(spark), WriteLayout.AS_READ)
    return target


def convert_format(
    spark: SparkSession, source: FileTable, location: str, file_format: str = "parquet"
) -> FileTable:
    """Rewrite a table in another file format without a shuffle, keeping schema and partitioning."""
    target = replace(source, location=location, file_format=file_format, options={})
    target.create(source.read(spark), WriteLayout.AS_READ)
    return target
