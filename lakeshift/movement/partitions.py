"""Null-safe grouping, joining and filtering of rows by partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, lit, struct

from lakeshift.movement.layout import columns, row_hash
from lakeshift.operators.joins import lookup_join

_MAX_LITERAL_PARTITIONS = 1000


def partition_key(partition_by: Sequence[str]) -> Column:
    """Combine the partition columns into a non-null struct key for null-safe comparison."""
    return struct(lit(0).alias("_table"), *columns(partition_by))


def join_partitions(
    left: DataFrame, right: DataFrame, partition_by: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``left`` and ``right`` on the partition key. Both must have one row per partition."""
    join_key = partition_key(partition_by)
    keyed_right = right.withColumn("_partition", join_key).drop(*partition_by)
    return (
        left.withColumn("_partition", join_key)
        .join(keyed_right, "_partition", how)
        .drop("_partition")
    )


def filter_to_partitions(
    df: DataFrame, partitions: DataFrame, partition_by: Sequence[str]
) -> DataFrame:
    """Filter ``df`` to the partitions listed in ``partitions``, which should be materialized."""
    join_key = partition_key(partition_by).alias("_partition")
    keyed_df = df.filter(_pruning_filter(partitions, partition_by)).select(
        "*", join_key
    )
    partition_keys = partitions.select(join_key)
    matched_df = lookup_join(
        keyed_df,
        partition_keys,
        ["_partition"],
        spread_by=row_hash(df),
        how="left_semi",
    )
    return matched_df.select(columns(df.columns))


def _pruning_filter(partitions: DataFrame, partition_by: Sequence[str]) -> Column:
    """Build a predicate that prunes most other partitions, if ``partitions`` is small enough."""
    predicate = lit(True)
    if partition_by and partitions.count() <= _MAX_LITERAL_PARTITIONS:
        string_values = partitions.select(
            [column.cast("string") for column in columns(partition_by)]
        )
        for column, values in zip(
            columns(partition_by), map(set, zip(*string_values.collect()))
        ):
            predicate &= column.isNull() | column.cast("string").isin(values - {None})
    return predicate


def aggregate_totals(
    df: DataFrame, keys: Sequence[Column | str], count_alias: str, **measures: Column
) -> DataFrame:
    """Group by ``keys`` and return the row count as ``count_alias``, plus the named aggregates."""
    aggregates = (measure.alias(name) for name, measure in measures.items())
    return df.groupBy(*keys).agg(count("*").alias(count_alias), *aggregates)
