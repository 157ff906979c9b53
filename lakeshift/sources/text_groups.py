"""Write ordered text files for many groups at once, such as one script per database."""

import math
import re
import uuid
from collections.abc import Sequence
from itertools import chain, groupby

from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    coalesce,
    col,
    concat,
    count,
    lit,
    xxhash64,
)

from lakeshift import filesystem
from lakeshift.functions.partitions import as_partition_value
from lakeshift.operators.sizing import is_broadcastable, task_count_if_small
from lakeshift.sources.task_files import IN_PROGRESS_SUFFIX, TaskFileSystems
from lakeshift.vocabulary import DEFAULT_PARTITION

# Equal-sized partitions can write different numbers of files. Several per core reduce the skew.
_PARTITIONS_PER_CORE = 3
_LINES_PER_SLICE = 200_000
_TEXTS_PER_SLICE = 2_000

# Characters that Spark and Hive percent-encode in ``key=value`` partition directory names.
_ESCAPED_CHARS_PATTERN = re.compile(r"""[\x00-\x1f\x7f"#%'*/:=?\\{\[\]^]""")


def write_text_groups(
    rows: DataFrame,
    folder: str,
    *,
    group: Sequence[str],
    order: Sequence[str],
    line: Column,
) -> None:
    """Write each group's lines, in order, to its own ``key=value/...`` partition directory.

    Lines are range-partitioned, so a large group is split across tasks. Concatenating its part
    files in name order gives the full text. Groups are ordered by hash so that many small groups
    with adjacent keys don't all land in one task. Sampling the range bounds scans ``rows`` an
    extra time, so it should be cheap to compute.
    """
    partitioned_df = rows.repartitionByRange(
        _estimate_partition_count(rows, group), xxhash64(*group), *group, *order
    )
    _write_sorted(partitioned_df, folder, group, order, line)


def write_short_texts(
    rows: DataFrame,
    folder: str,
    *,
    group: Sequence[str],
    order: Sequence[str],
    line: Column,
) -> None:
    """Like :func:`write_text_groups`, for input whose size the caller has already checked.

    The input is scanned once, and each group is written by a single task. ``line`` may use a window
    partitioned by the group keys without causing another shuffle.
    """
    partitioned_df = rows.repartition(_min_partition_count(rows), *group).withColumn(
        "_line", line
    )
    _write_sorted(partitioned_df, folder, group, order, col("_line"))


def _min_partition_count(rows: DataFrame) -> int:
    cores = (
        task_count_if_small(rows) or rows.sparkSession.sparkContext.defaultParallelism
    )
    return cores * _PARTITIONS_PER_CORE


def _estimate_partition_count(rows: DataFrame, group: Sequence[str]) -> int:
    """Estimate the number of partitions from the line and group counts.

    Spark sizes partitions by bytes, which can leave one task writing tens of thousands of small
    files. Lines compress so well that counting can only be skipped for the smallest inputs.
    """
    if is_broadcastable(rows):
        return _min_partition_count(rows)
    line_count, group_count = rows.agg(
        count("*"), approx_count_distinct(xxhash64(*group))
    ).first()
    return max(
        _min_partition_count(rows),
        math.ceil(line_count / _LINES_PER_SLICE + group_count / _TEXTS_PER_SLICE),
    )


def _write_sorted(
    partitioned_df: DataFrame,
    folder: str,
    group: Sequence[str],
    order: Sequence[str],
    line: Column,
) -> None:
    spark = partitioned_df.sparkSession
    keys = [as_partition_value(col(name).cast("string")) for name in group]
    lines_df = (
        partitioned_df.sortWithinPartitions(*keys, *order)
        .select(*keys, line)
        .toDF(*group, "_line")
    )
    uri = filesystem.qualify_path(spark, folder)
    if uri.startswith("file:") and not filesystem.exists(spark, uri):
        _write_mounted(lines_df, uri, group)
    else:
        # Spark's writer supports every file system, and fails if the directory already exists.
        lines_df.write.partitionBy(*group).text(folder)


def _write_mounted(lines_df: DataFrame, folder: str, group: Sequence[str]) -> None:
    """Write sorted lines directly from tasks to a mounted file system, in Spark's output layout.

    On a mount, Spark's writer spawns ``chmod`` for every file and directory, and the driver then
    moves them one by one. It also adds a hidden checksum per file, which editing the text would
    invalidate. Here, tasks write to a staging directory that is committed with a single rename.
    """

    def build_partition_path(values: tuple) -> str:
        escaped_values = (
            _ESCAPED_CHARS_PATTERN.sub(
                lambda m: f"%{ord(m[0]):02X}", v or DEFAULT_PARTITION
            )
            for v in values
        )
        return "/".join(f"{key}={value}" for key, value in zip(group, escaped_values))

    def write_partition(batches):
        file_systems = TaskFileSystems()
        part_file = f"part-{TaskContext.get().partitionId():08d}-c000.txt"
        # A task may be retried or run speculatively. Write a temp file and rename it once complete.
        temp_file = f".{uuid.uuid4().hex}{IN_PROGRESS_SUFFIX}"
        rows = chain.from_iterable(
            zip(*batch.to_pydict().values()) for batch in batches
        )
        for values, group_rows in groupby(rows, lambda row: row[:-1]):
            partition_dir = f"{staging_path}/{build_partition_path(values)}"
            file_systems.write(
                f"{partition_dir}/{temp_file}", (row[-1] for row in group_rows)
            )
            file_systems.move(
                f"{partition_dir}/{temp_file}", f"{partition_dir}/{part_file}"
            )
        yield from ()

    terminated_line = concat(coalesce("_line", lit("")), lit("\n")).cast("binary")
    with filesystem.drafted(lines_df.sparkSession, folder) as staging_dir:
        staging_path = staging_dir.path
        write_df = lines_df.withColumn("_line", terminated_line).mapInArrow(
            write_partition, "nothing int"
        )
        write_df.write.format("noop").mode("append").save()
        TaskFileSystems().write(f"{staging_path}/_SUCCESS")
