"""Validate a copied table against its source and refresh the partitions that differ.

Tables are compared as multisets of whole rows: order is ignored, duplicates count, and equality is
null-safe. A first pass computes a 128-bit checksum per partition without shuffling the rows, so
only mismatched partitions need a row-level comparison.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, struct, to_json, when, xxhash64

from lakeshift.functions.conditions import case_when
from lakeshift.movement import catalog_tables
from lakeshift.movement.file_tables import (
    TIMESTAMP_FORMAT_OPTIONS,
    require_same_columns,
)
from lakeshift.movement.layout import columns, normalize_partition_values
from lakeshift.movement.partitions import (
    filter_to_partitions,
    join_partitions,
    partition_key,
)
from lakeshift.workspace import materialize


def _union_with_sign(
    source: DataFrame, target: DataFrame, partition_by: Sequence[str]
) -> DataFrame:
    """Union both tables, setting ``_sign`` to 1 for source rows and -1 for target rows."""
    require_same_columns(source.schema, target.schema, "the target")
    signed_df = source.withColumn("_sign", lit(1)).unionByName(
        target.withColumn("_sign", lit(-1))
    )
    return normalize_partition_values(signed_df, partition_by)


def compare_partitions(
    source: DataFrame, target: DataFrame, partition_by: Sequence[str]
) -> DataFrame:
    """Return both row counts and a verdict per partition: EQUAL, DIFFERENT, MISSING or OUTDATED."""
    # Serialize to JSON first: Spark's hash skips nulls, so null and empty arrays would collide.
    row_json = to_json(
        struct(*columns(source.columns)),
        {**TIMESTAMP_FORMAT_OPTIONS, "ignoreNullFields": "false"},
    )
    sign = col("_sign")
    checksum_diffs = [
        F.sum(xxhash64(lit(seed), "_text").cast("decimal(20,0)") * sign)
        for seed in (1, 2)
    ]
    source_count = count_if(sign > 0)
    target_count = count_if(sign < 0)
    verdict = case_when(
        (target_count == 0, "MISSING"),
        (source_count == 0, "OUTDATED"),
        (
            (source_count == target_count)
            & (checksum_diffs[0] == 0)
            & (checksum_diffs[1] == 0),
            "EQUAL",
        ),
        otherwise="DIFFERENT",
    )
    return (
        _union_with_sign(source, target, partition_by)
        .withColumn("_text", row_json)
        .groupBy(partition_key(partition_by).alias("_partition"))
        .agg(
            source_count.alias("source_rows"),
            target_count.alias("target_rows"),
            verdict.alias("verdict"),
        )
        .select("_partition.*", "source_rows", "target_rows", "verdict")
        .drop("_table")
    )


def find_differing_rows(
    source: DataFrame,
    target: DataFrame,
    partition_by: Sequence[str],
    comparison_df: DataFrame,
) -> DataFrame:
    """Return rows that occur more often on one ``side``, with the count difference as ``surplus``.

    ``comparison_df`` is the materialized result of :func:`compare_partitions`.
    """
    mismatched_partitions = comparison_df.filter(col("verdict") != "EQUAL")
    count_diff = col("_balance")
    return (
        filter_to_partitions(
            _union_with_sign(source, target, partition_by),
            mismatched_partitions,
            partition_by,
        )
        .groupBy(columns(source.columns))
        .agg(F.sum("_sign").alias("_balance"))
        .filter(count_diff != 0)
        .select(
            struct(*columns(source.columns)).alias("row"),
            when(count_diff > 0, "SOURCE").otherwise("TARGET").alias("side"),
            F.abs(count_diff).alias("surplus"),
        )
    )


def count_differences(
    comparison_df: DataFrame, diff_df: DataFrame, partition_by: Sequence[str]
) -> DataFrame:
    """Add per-partition missing_rows and extra_rows counts to the comparison results."""
    side_by_column = {"missing_rows": "SOURCE", "extra_rows": "TARGET"}
    agg_exprs = [
        F.sum(when(col("side") == side, col("surplus"))).alias(name)
        for name, side in side_by_column.items()
    ]
    partition_cols = [col("row")[name].alias(name) for name in partition_by]
    counts_df = join_partitions(
        comparison_df, diff_df.groupBy(partition_cols).agg(*agg_exprs), partition_by
    )
    return counts_df.fillna(0, list(side_by_column)).select(
        *columns(partition_by), "source_rows", "target_rows", *side_by_column, "verdict"
    )


def refresh_table(source: DataFrame, name: str) -> DataFrame:
    """Sync a catalog table with ``source``, changing only the partitions that differ.

    Returns each partition's ``action``: KEEP, REWRITE, ADD or DROP. Actions depend only on the
    contents of the two tables, so an interrupted run can be resumed by rerunning it.
    """
    spark = source.sparkSession
    spark.catalog.refreshTable(name)
    partition_by = catalog_tables.describe(spark, name).partition_by
    action_by_verdict = {
        "EQUAL": "KEEP",
        "DIFFERENT": "REWRITE",
        "MISSING": "ADD",
        "OUTDATED": "DROP",
    }
    action = case_when(
        *((col("verdict") == v, action) for v, action in action_by_verdict.items())
    )
    comparison_df = compare_partitions(source, spark.table(name), partition_by)
    actions_df = materialize(
        comparison_df.select(*columns(partition_by), action.alias("action"))
    )

    changes_df = actions_df.filter(col("action") != "KEEP")
    if not partition_by:
        if not changes_df.isEmpty():
            catalog_tables.overwrite(source, name)
        return actions_df
    partitions_to_write = changes_df.filter(col("action") != "DROP")
    if not partitions_to_write.isEmpty():
        updates_df = filter_to_partitions(
            normalize_partition_values(source, partition_by),
            partitions_to_write,
            partition_by,
        )
        catalog_tables.overwrite_partitions(updates_df, name)
    catalog_tables.drop_partitions(
        name, changes_df.filter(col("action") == "DROP").drop("action")
    )
    return actions_df
