"""Write settings recommended for copying a table, based on its statistics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from lakeshift.functions.formats import target_file_bytes
from lakeshift.functions.numbers import floor_divide

# The warehouse's default limit on dynamic partitions per statement.
DEFAULT_PARTITION_ALLOWANCE = 1000
EXTRA_WRITERS = 20


def extra_files_per_partition() -> Column:
    """Return the number of target-size files per average partition minus 1; 0 if unpartitioned."""
    avg_partition_size = floor_divide(col("data_size"), col("partition_count"))
    files_per_partition = floor_divide(
        avg_partition_size, target_file_bytes(col("serde_type"))
    )
    return coalesce(files_per_partition - 1, lit(0))


def recommend_write_settings(tables: DataFrame) -> DataFrame:
    """Add recommended write settings to non-empty tables with partition counts and storage metrics.

    small_files: whether the average file is smaller than half the target file size.
    max_split_bytes: the maximum input size per task.
    ratio, spread: the number of writers per partition, and whether to spread partitions at all.
    max_partitions, writers: overrides for loads that exceed the default dynamic partition limit.
    """
    target_size = target_file_bytes(col("serde_type"))
    half_target_size = floor_divide(target_size, 2)
    partition_count = col("partition_count")
    ratio = col("ratio")
    exceeds_default = partition_count > DEFAULT_PARTITION_ALLOWANCE
    partition_limit = floor_divide(partition_count * 6, 5)
    is_fragmented = col("small_files") & col("is_partitioned")
    writer_count = when(ratio >= 1, ratio * partition_count + EXTRA_WRITERS).otherwise(
        partition_limit
    )
    avg_file_size = floor_divide(col("data_size"), col("file_count"))
    with_stats = tables.withColumns(
        {
            "small_files": avg_file_size < half_target_size,
            "ratio": extra_files_per_partition(),
        }
    )
    return with_stats.withColumns(
        {
            "max_split_bytes": when(is_fragmented, half_target_size).otherwise(
                target_size * 2
            ),
            "spread": ratio >= 1,
            "max_partitions": when(exceeds_default, partition_limit),
            "writers": when(exceeds_default, writer_count),
        }
    )
