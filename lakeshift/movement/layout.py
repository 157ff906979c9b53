"""Distribute rows across write tasks to control the number of files per partition.

Rows are assigned by hash, never at random, so a retried task receives the same rows.
"""

from collections.abc import Sequence
from enum import StrEnum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    xxhash64,
)
from pyspark.sql.types import StringType

from lakeshift.functions.partitions import as_partition_value
from lakeshift.operators.joins import lookup_join
from lakeshift.operators.numbering import number_rows
from lakeshift.operators.sizing import task_count_if_small
from lakeshift.workspace import materialize


class WriteLayout(StrEnum):
    #: No shuffle. Use when the input is already partitioned like the target.
    AS_READ = "AS_READ"
    #: Each partition goes to one task; large partitions are split across several.
    BALANCED = "BALANCED"


def quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def columns(names: Sequence[str]) -> list[Column]:
    """Return quoted column references, so dots in names are treated literally."""
    return [col(quoted(name)) for name in names]


def normalize_partition_values(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Normalize the representations of a null partition value, which are identical on storage."""
    string_columns = [
        name
        for name in partition_by
        if isinstance(df.schema[name].dataType, StringType)
    ]
    return df.withColumns(
        dict(zip(string_columns, map(as_partition_value, columns(string_columns))))
    )


def apply_write_layout(
    df: DataFrame, partition_by: Sequence[str], layout: WriteLayout
) -> DataFrame:
    """Normalize partition values and repartition for writing as required by ``layout``."""
    df = normalize_partition_values(df, partition_by)
    if not partition_by or layout == WriteLayout.AS_READ:
        return df
    keys = columns(partition_by)
    # Rebalancing a small table would leave a single task writing all its files sequentially.
    num_tasks = task_count_if_small(df)
    return (
        df.repartition(num_tasks, *keys) if num_tasks else df.hint("rebalance", *keys)
    )


def row_hash(df: DataFrame) -> Column:
    """Hash each row's values, excluding columns that contain maps, which Spark can't hash."""
    hashable_columns = [
        field.name for field in df.schema if "map<" not in field.dataType.simpleString()
    ]
    return xxhash64(lit(0), *columns(hashable_columns))


def distribute_groups(
    df: DataFrame, group_key: Column, split_plan: DataFrame | None, num_tasks: int
) -> DataFrame:
    """Split each group and repartition so the ``num_tasks`` largest splits go to different tasks.

    ``split_plan`` has columns (group, size, pieces). If it is None, groups are hash-partitioned
    without splitting, which is only suitable for input small enough for a single task.
    """
    if split_plan is None:
        return df.repartition(num_tasks, group_key)
    # Include the input partition ID in the salt so that even heavily duplicated rows are spread.
    salt = xxhash64(row_hash(df), spark_partition_id())
    salted_df = df.select(
        "*", struct(group_key.alias("group")).alias("_group"), salt.alias("_hash")
    )
    joined_df = lookup_join(
        salted_df,
        _compute_group_offsets(split_plan, num_tasks),
        ["_group"],
        spread_by="_hash",
        how="left",
    )
    split_index = pmod("_hash", coalesce("_pieces", lit(1)))
    task_id = pmod(
        coalesce("_place", F.hash("_group")) + split_index, lit(num_tasks)
    ).cast("int")
    input_columns = columns(df.columns)
    return (
        joined_df.select(*input_columns, task_id.alias("_task"))
        .repartitionById(num_tasks, "_task")
        .select(input_columns)
    )


def _compute_group_offsets(split_plan: DataFrame, num_tasks: int) -> DataFrame:
    """Return the zero-based offset of each group's first split, with splits sorted largest first.

    Unsplit groups beyond the first ``num_tasks`` positions are omitted to keep the result small.
    """
    num_splits = greatest("pieces", lit(1))
    splits = split_plan.select(
        lit(0).alias("_all"),
        (-col("size") / num_splits).alias("_larger_first"),
        struct("group").alias("_group"),
        num_splits.alias("_pieces"),
        explode(sequence(lit(1), num_splits)).alias("_piece"),
    )
    ranked_splits = number_rows(
        splits, ["_all"], ["_larger_first", "_group", "_piece"], "_place"
    )
    first_splits = ranked_splits.filter(
        f"_piece = 1 AND (_place <= {num_tasks} OR _pieces > 1)"
    )
    return materialize(
        first_splits.selectExpr("_group", "_pieces", "_place - 1 AS _place")
    )
