"""Tests that jobs modifying existing tables and folders recover from a crash at any point."""

from itertools import count
from pathlib import Path

import pytest
from pyspark.sql.functions import raise_error

from lakeshift.errors import (
    RowCountMismatchError,
    InvalidSettingsError,
    UnsafeOperationError,
)
from lakeshift.filesystem import write_text_atomic
from lakeshift.movement import catalog_tables, succession
from lakeshift.movement.resumable import TableCopy, copy_tables
from lakeshift.sources.task_files import TaskFileSystems
from tests.building import get_file_mtimes, make_df, collect_tuples
from tests.comparing import assert_same_rows


class SimulatedCrash(BaseException):
    """Simulates a killed process. Extends BaseException to bypass `except Exception` handlers."""


@pytest.fixture
def rows(spark):
    return make_df(
        spark, [(1, "a"), (1, "a"), (None, "007"), (2, None)], "id int, k string"
    )


@pytest.fixture
def database(spark, tmp_path) -> str:
    return catalog_tables.create_unique_database(spark, str(tmp_path))


def run_until_crash(spark, action, stop_before: int) -> bool:
    """Run `action`, crashing before its n-th mutating statement. Return whether it completed."""
    original_sql = spark.sql
    mutation_counter = count()

    def run_sql_or_crash(query, **kwargs):
        if not query.startswith("DESCRIBE") and next(mutation_counter) == stop_before:
            raise SimulatedCrash
        return original_sql(query, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(spark, "sql", run_sql_or_crash)
        try:
            action()
        except SimulatedCrash:
            return False
    return True


@pytest.mark.parametrize("stop_before", range(8))
def test_downgrade_recovers_from_crash_at_any_statement(
    spark, rows, database, tmp_path, stop_before
):
    name = f"{database}.t"
    rows.write.format("orc").partitionBy("k").bucketBy(2, "id").saveAsTable(name)

    def downgrade():
        succession.downgrade_in_place(spark, name, f"{tmp_path}/new")

    assert run_until_crash(spark, downgrade, stop_before) == (stop_before == 7)
    if stop_before < 7:
        downgrade()
    metadata = catalog_tables.describe(spark, name)
    assert (metadata.is_external, metadata.buckets, metadata.provider) == (
        True,
        0,
        "orc",
    )
    assert collect_tuples(spark.sql(f"SHOW TABLES IN {database}"), "tableName") == [
        ("t",)
    ]
    assert_same_rows(spark.table(name), rows)
    with pytest.raises(UnsafeOperationError, match="downgraded before"):
        downgrade()


def test_downgrade_keeps_archive_on_row_count_mismatch(
    spark, rows, database, tmp_path, monkeypatch
):
    rows.write.saveAsTable(f"{database}.t")
    monkeypatch.setattr(catalog_tables, "overwrite", lambda *_: None)
    with pytest.raises(RowCountMismatchError):
        succession.downgrade_in_place(spark, f"{database}.t", f"{tmp_path}/new")
    assert_same_rows(spark.table(f"{database}.t_archive"), rows)


def test_downgrade_rejects_archive_name_collision(spark, rows, database, tmp_path):
    for name in ("t", "t_archive"):
        rows.write.saveAsTable(f"{database}.{name}")
    with pytest.raises(UnsafeOperationError, match="is taken"):
        succession.downgrade_in_place(spark, f"{database}.t", f"{tmp_path}/new")


@pytest.mark.parametrize("stop_before", [2, 3, 4])
def test_storage_migration_completes_after_restart(
    spark, rows, database, tmp_path, stop_before
):
    name = f"{database}.t"
    rows.write.partitionBy("k").saveAsTable(name, path=f"{tmp_path}/old")
    source_mtimes = get_file_mtimes(tmp_path / "old")

    def migrate(location: str = f"{tmp_path}/old2") -> bool:
        return succession.migrate_storage(spark, name, location, "then")

    for unsafe_location in (
        f"file:{tmp_path}/old/",
        f"{tmp_path}/x/../old/new",
        str(tmp_path),
    ):
        with pytest.raises(UnsafeOperationError):
            migrate(unsafe_location)
    assert not run_until_crash(spark, migrate, stop_before)
    with pytest.raises(UnsafeOperationError, match="hasn't been migrated"):
        succession.drop_migrated_original(spark, name)
    assert migrate()

    target_mtimes = get_file_mtimes(tmp_path / "old2")
    assert not migrate() and get_file_mtimes(tmp_path / "old2") == target_mtimes
    assert_same_rows(spark.table(name), rows)
    assert_same_rows(spark.table(f"{name}_storage_migration"), rows)
    assert get_file_mtimes(tmp_path / "old") == source_mtimes
    succession.drop_migrated_original(spark, name)
    assert collect_tuples(spark.sql(f"SHOW TABLES IN {database}"), "tableName") == [
        ("t",)
    ]


def test_resumed_migration_skips_completed_tables(spark, rows, tmp_path):
    tables = [
        TableCopy(name, lambda: rows, ("k",)) for name in ("done", "begun", "waiting")
    ]

    def migrate(**options) -> dict[str, str]:
        progress_df = copy_tables(
            spark, tables, str(tmp_path), tables_at_once=1, **options
        )
        return dict(collect_tuples(progress_df, "table_name", "phase"))

    def crash_mid_write(table: TableCopy, staging_dir: str) -> None:
        if table.name == "begun":
            # Simulate a partial write with a deliberately truncated Parquet file.
            write_text_atomic(spark, f"{staging_dir}/k=torn/part-0.parquet", "PAR1")
            raise SimulatedCrash

    assert set(migrate().values()) == {"CALCULATED_SQL"} and not get_file_mtimes(
        tmp_path, "*.parquet"
    )
    with pytest.raises(SimulatedCrash):
        migrate(execute=True, before_copy=crash_mid_write)
    completed_mtimes = get_file_mtimes(tmp_path / "done")
    assert completed_mtimes and {path.name for path in tmp_path.iterdir()} == {
        "done",
        "migration-progress",
    }

    phases = migrate(execute=True)
    assert phases == {
        "done": "RETRY_SKIPPED_PAST_SUCCESS",
        "begun": "PROCESSED",
        "waiting": "PROCESSED",
    }
    assert get_file_mtimes(tmp_path / "done") == completed_mtimes
    for table in tables:
        assert_same_rows(table.target(str(tmp_path), rows).read(spark), rows)


def test_restart_keeps_committed_copy_and_deletes_no_folders(spark, rows, tmp_path):
    tables = [TableCopy(name, lambda: rows) for name in ("named", "taken")]
    copy_tables(spark, tables, str(tmp_path), execute=True)
    # Simulate a copy renamed to its final path but not yet logged ("named"), and a target
    # folder that another process has since created ("taken").
    for progress_file in tmp_path.glob("migration-progress/*/*.PROCESSED.json"):
        progress_file.unlink()
    (tmp_path / "taken" / "_VERIFIED").unlink()
    mtimes_before = get_file_mtimes(tmp_path, "*.parquet")

    progress_df = copy_tables(spark, tables, str(tmp_path), execute=True)
    assert collect_tuples(progress_df, "table_name", "phase") == [
        ("named", "PROCESSED"),
        ("taken", "ERROR"),
    ]
    assert get_file_mtimes(tmp_path, "*.parquet") == mtimes_before


def test_copy_failures_are_isolated_per_table(spark, rows, tmp_path):
    (tmp_path / "foreign").mkdir()
    (tmp_path / "foreign" / "precious").write_text("not ours")
    tables = [
        TableCopy(
            "broken", lambda: rows.withColumn("id", raise_error("no").cast("int"))
        ),
        TableCopy("foreign", lambda: rows),
        TableCopy("fine", lambda: rows),
    ]
    for _ in range(2):
        progress_df = copy_tables(spark, tables, str(tmp_path), execute=True)
    assert collect_tuples(progress_df.filter("phase = 'ERROR'"), "table_name") == [
        ("broken",),
        ("foreign",),
    ]
    assert collect_tuples(
        progress_df.dropna(subset="row_count"), "table_name", "row_count"
    ) == [("fine", 4)]
    assert (tmp_path / "foreign" / "precious").exists()
    with pytest.raises(InvalidSettingsError):
        TableCopy("../outside", lambda: rows)


def test_unqualified_paths_resolve_to_default_filesystem(monkeypatch):
    filesystems = TaskFileSystems("hdfs://lake/user/ann")
    monkeypatch.setitem(filesystems._opened, "hdfs://lake/", ("the lake", "/"))
    assert filesystems.locate("/data/t") == ("the lake", "/data/t")
    assert filesystems.locate("t") == ("the lake", "/user/ann/t")


def test_copy_is_not_committed_on_checksum_mismatch(tmp_path, monkeypatch):
    (tmp_path / "source").write_text("content")
    monkeypatch.setattr(TaskFileSystems, "checksum", lambda *_: "damaged on the way")
    with pytest.raises(OSError, match="differs"):
        TaskFileSystems().copy(f"{tmp_path}/source", f"{tmp_path}/new/target")
    assert list((tmp_path / "new").iterdir()) == []
