"""Tests for table cutover to new storage: syncing concurrent writes and rolling back failures."""

import re
import shutil
import uuid
from dataclasses import replace
from itertools import count
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import col, when
from lakeshift.plans import jobs
from lakeshift.plans.run import resume_migration, run_migration
from lakeshift.settings import SessionSettings
from lakeshift.sources.scripts import ADD_PARTITION
from tests.building import WarehouseBuilder, collect_tuples

TARGET_DB_DIR = "new/warehouse/tablespace/external/hive/db.db"
DISABLE_PURGE_CLAUSE = (
    "SET TBLPROPERTIES ('EXTERNAL'='TRUE','external.table.purge'='false')"
)


def read_folder_contents(folder: Path) -> dict[str, bytes | None]:
    return {
        str(path.relative_to(folder)): path.read_bytes() if path.is_file() else None
        for path in folder.rglob("*")
    }


def make_fault_injecting_connector(root: Path):
    """Return a factory for fake connections that log accepted statements.

    Faults are configured by files under ``root``, which a test may change. Each line is a SQL
    substring: a match in ``reject`` fails the statement, and a match in ``cut`` simulates a crash.
    """

    def matches_fault(filename: str, sql: str) -> bool:
        path = root / filename
        return path.exists() and any(
            pattern in sql for pattern in path.read_text().splitlines()
        )

    def connect(env: str):
        session_id = uuid.uuid4().hex

        def execute(sql: str) -> None:
            if matches_fault("cut", sql):
                raise SystemExit
            if matches_fault("reject", sql):
                raise RuntimeError("rejected")
            with (root / "log").open("a") as file:
                file.write(f"{session_id} {' '.join(sql.splitlines())}\n")

        return SimpleNamespace(
            cursor=lambda: SimpleNamespace(execute=execute), close=lambda: None
        )

    return connect


def read_accepted_statements(root: Path, table: str) -> list[str]:
    """Return the logged statements for a table, normalized for comparison.

    Replace the table name with ``t``, strip the ``ALTER TABLE`` prefix and truncate CREATE
    statements to the keyword.
    """
    statements = (
        line.partition(" ")[2] for line in (root / "log").read_text().splitlines()
    )
    table_statements = (sql.replace(table, "t") for sql in statements if table in sql)
    return [re.sub("^ALTER TABLE |(?<=^CREATE).*", "", sql) for sql in table_statements]


def with_files_already_copied(preset):
    return replace(preset, execute=True, files_copied=True, connections=1)


def test_failure_at_any_step_rolls_back_preceding_statements(shuffling_spark, tmp_path):
    reject_patterns = {
        "at_pin": "at_pin SET TBLPROPERTIES",
        "at_rename": "at_rename RENAME",
        "at_create": "`at_create`(",
        "at_owner": "at_owner SET OWNER",
        "at_partition": "at_partition ADD",
        "stuck": "`stuck`(\nstuck_storage_migration RENAME",
    }
    (tmp_path / "reject").write_text("\n".join(reject_patterns.values()))
    warehouse = WarehouseBuilder()
    for name in (*reject_patterns, "fine"):
        warehouse.table(name, kind="MANAGED", partitions=["dt=1"])
    settings = replace(with_files_already_copied(jobs.ARCHIVE), transfer_ownership=True)
    catalog = warehouse.catalog(shuffling_spark, tmp_path)
    result = run_migration(
        catalog, settings, f"{tmp_path}/out", make_fault_injecting_connector(tmp_path)
    )

    expected_reasons = dict.fromkeys(reject_patterns, "STATEMENT_FAILED") | {
        "stuck": "UNDO_FAILED",
        "fine": None,
    }
    assert dict(collect_tuples(result.tables, "tbl_name", "reason")) == expected_reasons
    set_external_sql = (
        "t SET TBLPROPERTIES ('EXTERNAL'='TRUE','external.table.purge'='true')"
    )
    migration_sql = [
        set_external_sql,
        "t RENAME TO t_storage_migration",
        "CREATE",
        "t SET OWNER USER ann",
    ]
    rollback_sql = [
        f"t {DISABLE_PURGE_CLAUSE}",
        "DROP TABLE IF EXISTS t",
        "t_storage_migration RENAME TO t",
        "t SET TBLPROPERTIES ('EXTERNAL'='FALSE')",
        "t UNSET TBLPROPERTIES ('external.table.purge')",
    ]
    assert {
        name: read_accepted_statements(tmp_path, name) for name in reject_patterns
    } == {
        "at_pin": [],
        "at_rename": migration_sql[:1] + rollback_sql[3:],
        "at_create": migration_sql[:2] + rollback_sql[2:],
        "at_owner": migration_sql[:3] + rollback_sql,
        "at_partition": migration_sql + rollback_sql,
        "stuck": migration_sql[:2],
    }
    assert read_accepted_statements(tmp_path, "fine")[:-1] == migration_sql


def test_partial_relocation_failure_restores_original_locations(spark, tmp_path):
    warehouse = WarehouseBuilder()
    warehouse.table("half", partitions=["k=1", "k=2", "k=3"])
    (tmp_path / "reject").write_text("`k`='2'")
    catalog = warehouse.catalog(spark, tmp_path)
    result = run_migration(
        catalog,
        with_files_already_copied(jobs.RELOCATE),
        None,
        make_fault_injecting_connector(tmp_path),
    )
    assert collect_tuples(result.tables, "reason") == [("STATEMENT_FAILED",)]
    location_updates = [
        sql.split(" SET LOCATION ")
        for sql in read_accepted_statements(tmp_path, "half")
    ]
    assert len(location_updates) == 6 and dict(location_updates) == {
        "t": '"hdfs://oldlake/data/db.db/t"',
        "t PARTITION (`k`='1')": '"hdfs://oldlake/data/db.db/t/k=1"',
        "t PARTITION (`k`='3')": '"hdfs://oldlake/data/db.db/t/k=3"',
    }


def test_resume_completes_interrupted_rollback_then_retries_migration(spark, tmp_path):
    warehouse = WarehouseBuilder()
    warehouse.table("twice", partitions=["k=1"])
    migration_args = (
        warehouse.catalog(spark, tmp_path),
        with_files_already_copied(jobs.ARCHIVE),
        f"{tmp_path}/out",
        make_fault_injecting_connector(tmp_path),
    )
    (tmp_path / "reject").write_text("ADD IF NOT EXISTS")
    (tmp_path / "cut").write_text("_storage_migration RENAME")
    with pytest.raises(PythonException):
        run_migration(*migration_args)
    for filename in ("reject", "cut"):
        (tmp_path / filename).unlink()
    assert [resume_migration(*migration_args).passed for _ in range(2)] == [False, True]
    migration_sql = ["t RENAME TO t_storage_migration", "CREATE"]
    rollback_sql = [
        f"t {DISABLE_PURGE_CLAUSE}",
        "DROP TABLE IF EXISTS t",
        "t_storage_migration RENAME TO t",
    ]
    assert (
        read_accepted_statements(tmp_path, "twice")[:-1]
        == migration_sql + rollback_sql + migration_sql
    )


def test_rollback_preserves_rows_with_duplicate_or_null_ids(shuffling_spark, tmp_path):
    warehouse = WarehouseBuilder()
    warehouse.table("late", partitions=["k=1", "k=late"])
    for name in ("meta_tbls", "meta_partitions"):
        warehouse.rows[name] *= 2
        warehouse.add(name, tbl_id=None)
    warehouse.table("fine")
    rules = {ADD_PARTITION: when(col("part_name") == "k=late", "never")}
    catalog = warehouse.catalog(shuffling_spark, tmp_path)
    migrated_catalog = run_migration(
        catalog, with_files_already_copied(jobs.ARCHIVE), rules=rules
    ).catalog

    before_df = catalog.raw("meta_tbls")
    after_df = migrated_catalog.raw("meta_tbls")
    assert after_df.columns == before_df.columns
    assert collect_tuples(before_df.exceptAll(after_df), "tbl_name") == [("fine",)]
    assert collect_tuples(after_df.subtract(before_df), "tbl_name") == [
        ("fine",),
        ("fine_storage_migration",),
    ]
    assert collect_tuples(migrated_catalog.raw("meta_partitions")) == collect_tuples(
        catalog.raw("meta_partitions")
    )
    assert (
        migrated_catalog.raw("meta_sds").count() == catalog.raw("meta_sds").count() + 1
    )


def test_load_uses_custom_partition_locations_and_isolated_session_settings(
    spark, tmp_path
):
    warehouse = WarehouseBuilder()
    warehouse.partition(
        warehouse.table("a_small", partitions=["k=1"]), "k=2", "hdfs://oldlake/odd"
    )
    warehouse.file("hdfs://oldlake/data/db.db/a_small/k=1/tiny")
    warehouse.table("b_empty")
    session_settings = SessionSettings(right={"tez.queue.name": "etl"})
    settings = replace(
        jobs.SQL_SETTINGS,
        auto_tune=True,
        session=session_settings,
        execute=True,
        connections=1,
    )
    assert run_migration(
        warehouse.catalog(spark, tmp_path),
        settings,
        None,
        make_fault_injecting_connector(tmp_path),
    ).passed

    assert any(
        "LOCATION 'hdfs://oldlake/odd'" in sql
        for sql in read_accepted_statements(tmp_path, "a_small")
    )
    conf_keys_by_session, conf_keys_by_table = {}, {}
    for line in (tmp_path / "log").read_text().splitlines():
        session_id, keyword, operand, *_ = line.split()
        if keyword == "SET":
            conf_keys_by_session.setdefault(session_id, set()).add(
                operand.partition("=")[0]
            )
        if keyword == "FROM":
            conf_keys_by_table[operand] = set(conf_keys_by_session[session_id])
    assert conf_keys_by_table["mig_shadow_a_small"] >= {
        "tez.grouping.max-size",
        "tez.queue.name",
    }
    assert conf_keys_by_table["mig_shadow_b_empty"] == {"tez.queue.name"}
