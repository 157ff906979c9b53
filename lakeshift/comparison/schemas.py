"""Compare source and target table schemas."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    concat,
    posexplode,
    struct,
    when,
)

from lakeshift.functions import ddl
from lakeshift.functions.conditions import case_when
from lakeshift.sources.catalog import TABLE_KEY, Catalog
from lakeshift.vocabulary import LEFT, NATIVE_KINDS, RIGHT


def compare_fingerprints(catalog: Catalog) -> DataFrame:
    """Return both schema fingerprints and their comparison ``state`` for tables on either side."""
    left = col("fingerprint")
    right = col("twin_fingerprint")
    state = case_when(
        (col("twin_id").isNull(), "LEFT_ONLY"),
        (col("tbl_id").isNull(), "RIGHT_ONLY"),
        (left == right, "EQUAL"),
        (left != right, "DIFFERENT"),
        otherwise="UNKNOWN",
    )
    return catalog.with_twins(catalog.tables(LEFT), "full").select(
        *TABLE_KEY,
        left.alias("left_fingerprint"),
        right.alias("right_fingerprint"),
        state.alias("state"),
    )


def compare_columns(catalog: Catalog) -> DataFrame:
    """Return the data and partition columns that differ between native source and target tables."""

    def get_column_lines(env: str) -> DataFrame:
        ddl_text = col("ddl")
        lines = concat(ddl.column_lines(ddl_text), ddl.partition_column_lines(ddl_text))
        return catalog.tables(env, NATIVE_KINDS).select(*TABLE_KEY, lines.alias(env))

    # Most table pairs have identical column lines, so parse only those that differ.
    drifted_df = (
        get_column_lines(LEFT)
        .join(get_column_lines(RIGHT), TABLE_KEY)
        .filter(col(LEFT) != col(RIGHT))
    )
    lines_by_side = drifted_df.select(
        *TABLE_KEY, posexplode(array(LEFT, RIGHT)).alias("side", "listed")
    )
    fields = arrays_zip(
        ddl.column_names(col("listed")), ddl.column_types(col("listed"))
    )
    columns = lines_by_side.select(*TABLE_KEY, "side", posexplode(fields))
    columns = columns.select(*TABLE_KEY, "side", col("pos") + 1, "col.*")
    columns = columns.toDF(*TABLE_KEY, "side", "position", "column_name", "type")

    def first_for_side(side: int) -> Column:
        return F.min(when(col("side") == side, struct("position", "type")))

    left, right = col("left"), col("right")
    change = case_when(
        (right.isNull(), "MISSING_ON_RIGHT"),
        (left.isNull(), "EXTRA_ON_RIGHT"),
        (left["type"] != right["type"], "TYPE_CHANGED"),
        (left["position"] != right["position"], "MOVED"),
    )
    column_pairs = columns.groupBy(*TABLE_KEY, "column_name").agg(
        first_for_side(0).alias("left"), first_for_side(1).alias("right")
    )
    return column_pairs.filter(change.isNotNull()).select(
        *TABLE_KEY,
        "column_name",
        change.alias("change"),
        left["type"].alias("left_type"),
        right["type"].alias("right_type"),
        left["position"].alias("left_position"),
        right["position"].alias("right_position"),
    )
