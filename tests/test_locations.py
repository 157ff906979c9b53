"""Tests for the side outputs and options of the location jobs."""

from dataclasses import replace

import pytest

from lakeshift import site
from lakeshift.errors import InvalidSettingsError
from lakeshift.locations import jobs
from lakeshift.settings import TableSelection
from lakeshift.settings import Warehouse as Directories
from tests.building import WarehouseBuilder, read_text_output, collect_tuples


def test_copy_plan_writes_source_lists_rejections_and_conflicts(spark, tmp_path):
    warehouse = WarehouseBuilder()
    warehouse.table("b", location="/w/b")
    table_id = warehouse.table("a", location="/w/a", partitions=["dt=1", "dt=2"])
    for name, location in {
        "dt=3": None,
        "dt=4": "/w/a/odd",
        "dt=5": "/else/a/dt=5",
    }.items():
        warehouse.partition(table_id, name, location)
    warehouse.mapping("/w/a/dt=2", "/x/a/dt=2")
    warehouse.mapping("/w/b", "/w/renamed")
    output_dir = tmp_path / "out"
    jobs.copy_plan(spark, warehouse.write(tmp_path), output_dir=str(output_dir))

    assert read_text_output(output_dir / "plans/db_name=db").splitlines() == [
        "1\thdfs://newlake/w\t/w/a\thdfs://newlake/w/a",
        "1\thdfs://newlake/w\t/w/b\thdfs://newlake/w/renamed",
    ]
    assert (
        read_text_output(output_dir / "source_lists/db_name=db/job_no=1")
        == "/w/a\n/w/b\n"
    )
    assert collect_tuples(
        spark.read.parquet(f"{output_dir}/rejected_partitions"),
        "part_name",
        "rejection",
    ) == [
        ("dt=3", "UNKNOWN_LOCATION"),
        ("dt=4", "FOLDER_NAME"),
        ("dt=5", "UNMAPPED_OUTSIDE_TABLE"),
    ]
    discarded_moves_df = spark.read.parquet(f"{output_dir}/lost_targets")
    assert collect_tuples(discarded_moves_df, "source_dir", "target_dir") == [
        ("/w/a", "hdfs://newlake/x")
    ]


def test_consolidation_writes_source_lists_only_for_multi_source_jobs(spark, tmp_path):
    warehouse = WarehouseBuilder()
    for name, parent_dir in {
        "a": "hdfs://two/w",
        "b": "hdfs://one/w",
        "c": "hdfs://one/x",
    }.items():
        warehouse.table(name, location=f"{parent_dir}/{name}")
    jobs.copy_jobs_consolidated(
        spark, warehouse.write(tmp_path), output_dir=f"{tmp_path}/o"
    )
    job_id = (
        spark.read.parquet(f"{tmp_path}/o/jobs")
        .filter("source_count > 1")
        .first()
        .job_id
    )
    source_lists = {
        path.name: read_text_output(path)
        for path in (tmp_path / "o/source_lists").glob("*/*")
    }
    assert source_lists == {f"job_id={job_id}": "hdfs://one/w\nhdfs://two/w\n"}


def test_two_hop_copy_writes_one_plan_per_cluster(spark, tmp_path):
    warehouse = WarehouseBuilder()
    warehouse.table("t", location="/w/t")
    settings = replace(site.STAGED_PRESET, staging_storage="gs://s", run_marker="r9")
    jobs.copy_plan_two_hop(
        spark, warehouse.write(tmp_path), settings=settings, output_dir=f"{tmp_path}/o"
    )
    push_plan, pull_plan = (
        read_text_output(tmp_path / f"o/plans/env={env}/db_name=db")
        for env in ("LEFT", "RIGHT")
    )
    assert push_plan == "1\tgs://s/working/r9/db.db\t/w/t\tgs://s/working/r9/db.db/t\n"
    assert (
        pull_plan
        == "1\thdfs://newlake/w\tgs://s/working/r9/db.db/t\thdfs://newlake/w/t\n"
    )


def test_incomplete_global_directories_fall_back_to_environment(spark, tmp_path):
    warehouse = WarehouseBuilder()
    warehouse.database("db")
    warehouse.add("warehouse_plans", db_name="db", external_dir="/a", managed_dir="a/")
    warehouse.add(
        "warehouse_plans", db_name="gone", external_dir="/a", managed_dir="/b"
    )
    data_dir = warehouse.write(tmp_path)
    incomplete_settings = replace(
        site.DIRECT_PRESET, warehouse=Directories("/global", " ")
    )
    with pytest.raises(InvalidSettingsError, match="no warehouse directories for db"):
        jobs.warehouse_resolution(spark, data_dir, settings=incomplete_settings)

    settings = replace(
        incomplete_settings, environment_warehouse=Directories("e/", "/m")
    )
    result_df = jobs.warehouse_resolution(
        spark, data_dir, settings=settings, output_dir=f"{tmp_path}/o"
    )
    actual = collect_tuples(result_df, "origin", "external_home", "managed_home")
    assert actual == [("ENVIRONMENT", "/e/db.db", "/m/db.db")]
    unusable_plans_df = spark.read.parquet(f"{tmp_path}/o/unusable_plans")
    assert collect_tuples(unusable_plans_df, "db_name", "plan_problem") == [
        ("db", "SAME_DIRECTORY"),
        ("gone", "NO_DATABASE"),
    ]


def test_database_rename_takes_precedence_over_prefix(spark, tmp_path):
    warehouse = WarehouseBuilder()
    warehouse.table("t")
    settings = replace(
        jobs.DB_PREFIX_SETTINGS,
        database_rename="new",
        selection=TableSelection(databases=("db",)),
    )
    result_df = jobs.translate_locations_relative(
        spark, warehouse.write(tmp_path), settings=settings
    )
    assert collect_tuples(result_df, "target_db", "new_location") == [
        ("new", "hdfs://newlake/data/new.db/t")
    ]


def test_aligned_translation_reports_errors_and_warnings_per_table(spark, tmp_path):
    warehouse = WarehouseBuilder()
    table_id = warehouse.table("t", location="/w/t", partitions=["dt=1"])
    warehouse.partition(table_id, "dt=2", "/else")
    warehouse.mapping("/w", "/away")
    jobs.translate_locations_aligned(
        spark, warehouse.write(tmp_path), output_dir=f"{tmp_path}/o"
    )
    findings_df = spark.read.parquet(f"{tmp_path}/o/findings")
    assert collect_tuples(findings_df, "severity", "finding", "folder_count") == [
        ("ERROR", "UNMAPPABLE", 1),
        ("WARNING", "OUTSIDE_HOME", 2),
    ]


def test_consolidates_base_directories_by_level_and_reports_prefix_conflicts(
    spark, tmp_path
):
    warehouse = WarehouseBuilder()
    for name in ("a", "b"):
        warehouse.table(name, db=name, location=f"/shared/zone/{name}")
        warehouse.add(
            "warehouse_plans", db_name=name, external_dir="/e", managed_dir="/m"
        )
    data_dir = warehouse.write(tmp_path)
    source_dirs = set(
        collect_tuples(jobs.source_locations(spark, data_dir, level=2), "source_dir")
    )
    assert source_dirs == {("/shared",)}

    jobs.location_map_build(spark, data_dir, output_dir=f"{tmp_path}/o")
    conflicts_df = spark.read.parquet(f"{tmp_path}/o/contested_prefixes")
    assert collect_tuples(conflicts_df, "source_prefix", "db_name") == [
        ("/shared/zone", "a"),
        ("/shared/zone", "b"),
    ]


def test_aligned_copy_plan_covers_or_reports_every_partition(spark, tmp_path):
    warehouse = WarehouseBuilder()
    db_dir = "hdfs://newlake/warehouse/tablespace/external/hive/db.db"
    table_id = warehouse.table("t", location="/old/t", partitions=["dt=carried"])
    warehouse.partition(table_id, "dt=stray", "/far")
    warehouse.partition(table_id, "dt=unknown", None)
    for name in "ab":
        warehouse.table(name, location=f"/old/{name}")
        warehouse.mapping(f"/old/{name}", "/both")
    result_df = jobs.copy_plan_aligned(
        spark, warehouse.write(tmp_path), output_dir=f"{tmp_path}/out"
    )
    assert collect_tuples(result_df.drop("db_name")) == [
        ("a", None, "/old/a", "hdfs://newlake/both", True),
        ("b", None, "/old/b", "hdfs://newlake/both", True),
        ("t", "dt=stray", "/far", f"{db_dir}/t/dt=stray", False),
        ("t", None, "/old/t", f"{db_dir}/t", False),
    ]
    unplaced_df = spark.read.parquet(f"{tmp_path}/out/unplaced_partitions")
    assert collect_tuples(unplaced_df, "part_name", "rule") == [
        ("dt=unknown", "UNKNOWN")
    ]
