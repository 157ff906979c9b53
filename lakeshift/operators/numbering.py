"""Row numbering within groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    spark_partition_id,
)

from lakeshift.operators.sizing import is_broadcastable, task_count_if_large
from lakeshift.workspace import materialize


def number_rows(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Number the rows of each group from 1, in ascending order with nulls first.

    A window sorts each group in a single task, so it is applied directly only to inputs that fit
    the broadcast threshold. Larger inputs are sorted into evenly sized range partitions regardless
    of group boundaries, and the window runs only over per-partition row counts. The number of
    partitions scales with input size. Group columns must not be null.
    """
    if is_broadcastable(df):
        row_number = F.row_number().over(
            Window.partitionBy(*group_by).orderBy(*order_by)
        )
        return df.withColumn(output_col, row_number.cast("bigint"))

    sort_keys = [*group_by, *order_by]
    num_partitions = task_count_if_large(df)
    partitioned_df = (
        df.repartitionByRange(num_partitions, *sort_keys)
        if num_partitions
        else df.repartitionByRange(*sort_keys)
    )
    position_cols = {
        "_slice": spark_partition_id(),
        "_row": monotonically_increasing_id(),
    }
    indexed_df = materialize(
        partitioned_df.sortWithinPartitions(*sort_keys).withColumns(position_cols)
    )
    running_count = F.sum("_rows").over(Window.partitionBy(*group_by).orderBy("_slice"))
    offsets_df = (
        indexed_df.groupBy(*group_by, "_slice")
        .agg(count("*").alias("_rows"), F.max("_row").alias("_last"))
        .select(*group_by, "_slice", (running_count - col("_last")).alias("_shift"))
    )
    joined_df = indexed_df.join(offsets_df, [*group_by, "_slice"])
    return joined_df.select(
        *df.columns, (col("_row") + col("_shift")).alias(output_col)
    )
