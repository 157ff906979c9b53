"""Skew-tolerant helpers that add group-level aggregates to each row."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, struct, xxhash64

from lakeshift.operators.joins import frequent_keys


def with_group_totals(
    df: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add aggregates computed over each group of ``keys``, which must not be null.

    Non-skewed groups use a window with a single shuffle. Hot keys, those with more than one
    partition's share of the rows, are aggregated map-side and the results are broadcast, so their
    rows aren't shuffled. There are at most as many hot keys as shuffle partitions. ``df`` is
    scanned several times, so it should be materialized.
    """
    key_hash = xxhash64(*keys)
    num_partitions = df.sparkSession._jconf.numShufflePartitions()
    hot_keys = [
        key
        for key, fraction in frequent_keys(df, key_hash).items()
        if fraction * num_partitions > 1
    ]
    window_aggregates = {
        name: expr.over(Window.partitionBy(*keys)) for name, expr in aggregates.items()
    }
    if not hot_keys:
        return df.withColumns(window_aggregates)
    skewed_df = df.filter(key_hash.isin(hot_keys))
    skewed_totals_df = skewed_df.groupBy(*keys).agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    non_skewed_df = df.filter(~key_hash.isin(hot_keys)).withColumns(window_aggregates)
    return non_skewed_df.unionByName(
        skewed_df.join(broadcast(skewed_totals_df), list(keys))
    )


def with_first_of_group(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add each group's ``first`` document and ``size``, and flag exactly one row as ``kept``.

    ``df`` must have the document key in ``doc`` and a unique row ID in ``row``.
    """
    grouped_df = with_group_totals(
        df, keys, lead=F.min(struct("doc", "row")), size=count("*")
    )
    output_columns = {"first": col("lead.doc"), "kept": col("row") == col("lead.row")}
    return grouped_df.withColumns(output_columns).drop("lead")
