"""Tests that a table's folders and Avro schema file exist on the target before it is created."""

from dataclasses import replace

import pytest
from pyspark.sql.functions import array_contains, col

from lakeshift.errors import InvalidSettingsError
from lakeshift.functions import ddl
from lakeshift.plans import jobs
from lakeshift.plans.run import run_migration
from lakeshift.settings import FolderCheck, Settings
from lakeshift.vocabulary import RIGHT
from tests.building import WarehouseBuilder, read_script, collect_tuples

TARGET_DB_DIR = "hdfs://newlake/warehouse/tablespace/external/hive/db.db"


def build_partially_replicated_warehouse() -> WarehouseBuilder:
    warehouse = WarehouseBuilder()
    for name in ("whole", "partial", "absent"):
        warehouse.table(name, partitions=["k=1", "k=2"])
    warehouse.table("t", db="homeless")
    warehouse.database("bare")
    for path in (
        "whole/k=1/deep/f",
        "whole/k=2/_marker",
        "partial/k=1/f",
        "partial/k=22/f",
    ):
        warehouse.file(f"hdfs://newlake/data/db.db/{path}", size=0)
    for path in (
        f"{TARGET_DB_DIR}/f",
        "hdfs://newlake/data/homeless.db/t/f",
        "/data/db.db/absent/k=1/f",
    ):
        warehouse.file(path)
    return warehouse


def test_standby_readiness_reports_missing_folders(spark, tmp_path):
    data_dir = build_partially_replicated_warehouse().write(tmp_path)
    readiness_df = jobs.standby_readiness(spark, data_dir, output_dir=f"{tmp_path}/o")
    assert collect_tuples(readiness_df.drop("target_dir")) == [
        ("bare", None, False, 0, "NO_DATABASE_FOLDER"),
        ("db", "absent", False, 2, "NO_TABLE_FOLDER"),
        ("db", "partial", True, 1, "PARTITIONS_MISSING"),
        ("db", "whole", True, 0, "READY"),
        ("db", None, True, 3, "READY"),
        ("homeless", "t", True, 0, "NO_DATABASE_FOLDER"),
        ("homeless", None, False, 0, "NO_DATABASE_FOLDER"),
    ]
    missing_df = spark.read.parquet(f"{tmp_path}/o/missing_folders").filter(
        "tbl_name = 'partial'"
    )
    assert collect_tuples(missing_df) == [
        ("db", "partial", "k=2", "hdfs://newlake/data/db.db/partial/k=2")
    ]


@pytest.mark.parametrize(
    ["check", "created"], [(FolderCheck.DATABASES, 3), (FolderCheck.ALL, 1)]
)
def test_read_only_run_generates_no_ddl_for_missing_folders(
    spark, tmp_path, check, created
):
    settings = replace(jobs.STANDBY_SYNC_SETTINGS, folder_check=check)
    result = run_migration(
        build_partially_replicated_warehouse().catalog(spark, tmp_path),
        settings,
        f"{tmp_path}/o",
    )
    assert (result.failed_databases, result.failed_tables) == (2, 4 - created)
    assert [path.name for path in tmp_path.glob("o/scripts/*/*/*")] == ["db_name=db"]
    assert (
        sum("EXTERNAL TABLE" in sql for sql in read_script(tmp_path / "o", RIGHT))
        == created
    )


def test_table_is_created_only_after_avro_schema_is_copied(spark, tmp_path):
    schema_urls = {
        "absolute": "hdfs://oldlake/s/v=1/a.avsc",
        "relative": "s/b.avsc",
        "sharing": "hdfs://oldlake/s/b.avsc",
        "missing": "hdfs://oldlake/s/none.avsc",
        "rival": "hdfs://oldlake/s/c.avsc",
        "rival_too": "s3a://bucket/s/c.avsc",
    }
    warehouse = WarehouseBuilder()
    warehouse.table("plain")
    for name, url in schema_urls.items():
        warehouse.table(name, properties={"avro.schema.url": url})
    for path in ("old/s/v=1/a.avsc", "old/s/b.avsc", "old/s/c.avsc", "new/s/b.avsc"):
        (tmp_path / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / path).write_text(path)
    mounts = {
        f"hdfs://{cluster}lake": f"{tmp_path}/{cluster}" for cluster in ("old", "new")
    }
    options = {
        "copy_avro_schemas": True,
        "source_namespace": "hdfs://oldlake",
        "mounts": mounts,
    }
    catalog = warehouse.catalog(spark, tmp_path)
    settings = replace(jobs.SCHEMA_ONLY, **options)

    def read_target_schemas() -> set[str]:
        return {path.read_text() for path in tmp_path.glob("new/**/*.avsc")}

    assert run_migration(
        catalog, settings
    ).failed_tables == 2 and read_target_schemas() == {"new/s/b.avsc"}
    result = run_migration(catalog, replace(settings, execute=True))
    assert read_target_schemas() == {"old/s/v=1/a.avsc", "old/s/b.avsc"}
    assert collect_tuples(
        result.tables.dropna(subset="reason"), "tbl_name", "reason"
    ) == [
        ("missing", "SCHEMA_FILE_MISSING"),
        ("rival", "SCHEMA_FILE_CONTESTED"),
        ("rival_too", "SCHEMA_FILE_CONTESTED"),
    ]
    relative_url_df = result.tables.filter(
        array_contains("issues", "RELATIVE_SCHEMA_URL")
    )
    assert collect_tuples(relative_url_df, "tbl_name") == [("relative",)]
    created_df = result.catalog.tables(RIGHT).select(
        "tbl_name", ddl.avro_schema_url(col("ddl"))
    )
    assert dict(collect_tuples(created_df)) == {
        "absolute": "hdfs://newlake/s/v=1/a.avsc",
        "relative": "s/b.avsc",
        "sharing": "hdfs://newlake/s/b.avsc",
        "plain": None,
    }


@pytest.mark.parametrize(
    "options",
    [
        {"copy_avro_schemas": True},
        {"folder_check": "ALL"},
        {"files_copied": True},
        {"copy_passes": 0},
        {"session": {"right": {"queue": "a; DROP TABLE t"}}},
    ],
)
def test_rejects_invalid_options(options):
    with pytest.raises(InvalidSettingsError):
        Settings.from_dict(options, jobs.SCHEMA_ONLY)
