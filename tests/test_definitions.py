"""Tests for parsing, repairing and rewriting DDL."""

from dataclasses import replace

import pytest
from pyspark.sql.functions import col, explode, length, size, spark_partition_id, struct

from lakeshift import site
from lakeshift.definitions.repairs import apply_repairs
from lakeshift.definitions.rewriting import repair_tables
from lakeshift.functions import ddl, ddl_text, edits, properties
from lakeshift.vocabulary import LEFT, NATIVE_KINDS
from tests.awkward import DELIMITED_CLAUSE, build_edge_case_warehouse
from tests.building import (
    ORC_FORMATS,
    with_large_size_estimate,
    make_ddl_lines,
    evaluate,
    storage_clause,
    collect_tuples,
)


def evaluate_on_ddl_lines(spark, column_fn, *definitions):
    return evaluate(
        spark, column_fn(ddl_text.from_lines(col("x"))), definitions, "array<string>"
    )


def test_ddl_lines_round_trip_through_text(spark):
    definitions = [[" a\r", None, "", "b\nLOCATION\nc"], [""], [], None]
    expected = [["a", "", "b\nLOCATION\nc"], [""], [], []]
    assert evaluate_on_ddl_lines(spark, ddl_text.to_lines, *definitions) == expected
    assert evaluate_on_ddl_lines(spark, ddl.location, *definitions) == [None] * 4


def test_uses_first_occurrence_of_repeated_clause(spark):
    lines = ["CREATE TABLE `t`(", "LOCATION", "'/first'", "LOCATION", "'/second'"]
    assert evaluate_on_ddl_lines(spark, ddl.location, lines) == ["/first"]
    actual = evaluate_on_ddl_lines(
        spark, lambda text: ddl.location(edits.drop_location(text)), lines
    )
    assert actual == ["/second"]


def test_parses_very_long_ddl(spark):
    columns = [f"`c{i}` struct<a:int>" for i in range(30_000)]
    serde_properties = [
        "WITH SERDEPROPERTIES (",
        *["'k'='v',"] * 30_000,
        "'path'='/p')",
    ]
    storage = storage_clause("ql.io.orc.OrcSerde", *ORC_FORMATS, *serde_properties)
    lines = make_ddl_lines(
        "t", "/t", columns=columns, stored=storage, properties={"k": "v" * 10**6}
    )

    def summarize_ddl(text):
        return struct(
            size(ddl.column_types(ddl.column_lines(text))).alias("columns"),
            length(ddl.fingerprint(text)).alias("digits"),
            ddl.serde_path(text).alias("path"),
            length(properties.value(text, "K")).alias("value"),
        )

    expected = {"columns": 30_000, "digits": 40, "path": "/p", "value": 10**6}
    assert evaluate_on_ddl_lines(spark, summarize_ddl, lines) == [expected]


def test_repairs_are_idempotent(spark, tmp_path):
    tables = (
        build_edge_case_warehouse(2).catalog(spark, tmp_path).tables(LEFT, NATIVE_KINDS)
    )
    repaired_df = spark.createDataFrame(apply_repairs(tables.select("ddl")).toArrow())
    assert len({name for row in repaired_df.collect() for name in row.repairs}) == 7
    assert (
        apply_repairs(repaired_df.select("ddl")).select(explode("repairs")).collect()
        == []
    )


def test_rewrites_large_catalog_ddl_in_small_partitions(compiling_spark):
    columns = ["'db' AS db_name", "string(id) AS tbl_name", "string(id) AS ddl"]
    tables = with_large_size_estimate(
        compiling_spark.range(400).selectExpr(*columns)
    ).distinct()
    partition_counts_df = (
        repair_tables(tables, site.DIRECT_PRESET).groupBy(spark_partition_id()).count()
    )
    counts = [count for (count,) in collect_tuples(partition_counts_df, "count")]
    assert sum(counts) == 400 and max(counts) < 50
