"""Tests for Spark-based data loads: syncs, concurrent table loads, text tables and bucketing."""

import gzip
from contextlib import suppress
from dataclasses import replace
from pathlib import Path

import pyarrow as pa
import pyarrow.orc
import pytest
from pyspark.errors import SparkRuntimeException
from lakeshift.plans import jobs
from lakeshift.plans.run import plan_migration, run_migration
from lakeshift.settings import SessionSettings
from lakeshift.vocabulary import RIGHT
from tests.building import WarehouseBuilder, make_df, read_script, collect_tuples
from tests.test_execution import with_execution, write_rows


def add_table_with_rows(
    warehouse: WarehouseBuilder,
    table_dir: Path,
    row_ids: dict[str, int],
    env="LEFT",
    **kwargs,
) -> int:
    """Add a table named after its directory, with one row per partition ("" is the table root)."""
    for part_name, row_id in row_ids.items():
        write_rows(table_dir / part_name, row_id)
    partitions = list(filter(None, row_ids))
    location = f"file://{table_dir}"
    return warehouse.table(
        table_dir.name, env, location=location, partitions=partitions, **kwargs
    )


def make_sync_settings(root: Path, **options):
    return replace(
        with_execution(jobs.SQL_SYNC_SETTINGS, root, **options), connections=4
    )


def test_load_scripts_match_reordered_target_columns_by_name(spark, tmp_path):
    warehouse = WarehouseBuilder()
    struct_column = "`pair` struct<a:int,b:int>"
    for name in ("reordered", "rearranged", "repartitioned"):
        warehouse.table(name, columns=["`id` int", struct_column], partition_by=["dt"])
    reordered_columns = [struct_column, "`extra` date", "`id` bigint"]
    warehouse.table("reordered", RIGHT, columns=reordered_columns, partition_by=["dt"])
    reordered_struct_columns = ["`id` int", "`pair` struct<b:int,a:int>"]
    warehouse.table(
        "rearranged", RIGHT, columns=reordered_struct_columns, partition_by=["dt"]
    )
    warehouse.table(
        "repartitioned", RIGHT, columns=["`id` int", struct_column, "`dt` string"]
    )
    session_settings = SessionSettings(
        both={"tez.queue.name": "etl"}, left={"unused": "here"}
    )
    settings = replace(jobs.SQL_SYNC_SETTINGS, session=session_settings)
    result = run_migration(
        warehouse.catalog(spark, tmp_path), settings, f"{tmp_path}/out"
    )

    assert collect_tuples(result.tables, "reason") == [
        ("LOSSY_TARGET",),
        ("LOSSY_TARGET",),
        (None,),
    ]
    assert read_script(tmp_path / "out", RIGHT)[-2:] == [
        "SET tez.queue.name=etl",
        "FROM mig_shadow_reordered INSERT OVERWRITE TABLE reordered PARTITION (`dt`) "
        "SELECT `pair`, NULL, `id`, `dt` DISTRIBUTE BY `dt`",
    ]


def test_verify_loads_generates_row_count_checks(spark, tmp_path):
    warehouse = WarehouseBuilder()
    session = spark.newSession()
    warehouse.table("flat")
    warehouse.table("parts", partition_by=["dt"])
    settings = replace(jobs.SQL_SETTINGS, verify_loads=True)
    statements_df = plan_migration(
        warehouse.catalog(spark, tmp_path), settings
    ).statements
    checks = dict(
        collect_tuples(
            statements_df.filter("step = 'VERIFY_LOAD_TARGET'"), "tbl_name", "sql_text"
        )
    )

    def passes_verification(
        name: str, source_values: list, target_values: list
    ) -> bool:
        for view, values in (
            (f"mig_shadow_{name}", source_values),
            (name, target_values),
        ):
            make_df(session, zip(values), "dt string").createOrReplaceTempView(view)
        with suppress(SparkRuntimeException):
            return bool(session.sql(checks[name]).collect())
        return False

    assert passes_verification("parts", ["1", None], [None, "1", "only here"])
    assert not passes_verification("parts", ["1", None], ["1", "1"])
    assert passes_verification("flat", ["1"], ["2"]) and not passes_verification(
        "flat", [], ["stale"]
    )
