"""End-to-end migration tests on local directories: copy order, failure isolation and recovery."""

from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.orc
import pytest
from pyspark.errors import PythonException

from lakeshift.errors import UnsafeOperationError
from lakeshift.history.records import build_worklist
from lakeshift.plans import jobs, run
from lakeshift.plans.run import resume_migration, run_migration
from lakeshift.sources.schemas import read_table
from tests.building import WarehouseBuilder, get_file_mtimes, collect_tuples

TARGET_DB_DIR = "new/warehouse/tablespace/managed/hive/db.db"
ROWS = [(1, "a", "07"), (2, "a", None), (3, "a", "x:y")]


class SimulatedCrash(BaseException):
    """Simulates a killed process by bypassing ``except Exception`` handlers."""


def write_rows(directory: Path, row_id: int) -> str:
    directory.mkdir(parents=True)
    pyarrow.orc.write_table(
        pa.table({"id": [row_id], "note": ["a"]}), directory / "part-0"
    )
    return f"file://{directory}"


def add_table(warehouse: WarehouseBuilder, root: Path, name: str, **kwargs) -> int:
    """Add a table containing ROWS, with the last row outside its root and one empty partition."""
    table_dir = root / "old" / name
    table_id = warehouse.table(
        name, location=f"file://{table_dir}", partition_by=["dt"], **kwargs
    )
    for row_id, part_name in enumerate(["dt=07", "dt=__HIVE_DEFAULT_PARTITION__"], 1):
        warehouse.partition(
            table_id, part_name, write_rows(table_dir / part_name, row_id)
        )
    warehouse.partition(
        table_id, "dt=x%3Ay", write_rows(root / "old" / "far away" / name, 3)
    )
    (table_dir / "dt=empty").mkdir()
    warehouse.partition(table_id, "dt=empty", f"file://{table_dir}/dt=empty")
    (table_dir / "_marker").write_text(name)
    return table_id


def make_catalog_with_missing_data(spark, root: Path):
    warehouse = WarehouseBuilder()
    add_table(warehouse, root, "good", kind="MANAGED")
    warehouse.partition(
        add_table(warehouse, root, "lost"), "dt=9", f"file://{root}/old/missing"
    )
    return warehouse.catalog(spark, root)


def with_execution(preset, root: Path, **options):
    options |= {
        "target_namespace": f"file://{root}/new",
        "gather_strays": True,
        "strict": False,
    }
    return replace(preset, execute=True, connections=1, **options)


def make_monitoring_connector(root: Path):
    """Return a fake connector that logs statements and whether the out-of-table file is copied yet.

    If the file ``cut`` exists, the process exits before any statement containing its text.
    """
    log_file = root / "log"
    crash_file = root / "cut"
    copied_file = root / TARGET_DB_DIR / "good/dt=x%3Ay/part-0"

    def execute(sql: str) -> None:
        if crash_file.exists() and crash_file.read_text() in sql:
            raise SystemExit
        with log_file.open("a") as file:
            file.write(f"{copied_file.exists()} {sql.splitlines()[0]}\n")

    cursor = SimpleNamespace(execute=execute)
    return lambda env: SimpleNamespace(cursor=lambda: cursor, close=lambda: None)


@pytest.mark.parametrize(
    "preset", [jobs.ARCHIVE, jobs.RELOCATE], ids=["archive", "relocate"]
)
def test_files_are_copied_before_first_statement(spark, tmp_path, preset):
    catalog = make_catalog_with_missing_data(spark, tmp_path)
    result = run_migration(
        catalog,
        with_execution(preset, tmp_path),
        None,
        make_monitoring_connector(tmp_path),
    )
    assert collect_tuples(result.tables, "tbl_name", "phase", "reason") == [
        ("good", "PROCESSED", None),
        ("lost", "ERROR", "COPY_FAILED"),
    ]
    sql_log = (tmp_path / "log").read_text()
    assert "ALTER TABLE good" in sql_log and not any(
        w in sql_log for w in ("False", "lost", "DROP")
    )
    assert (tmp_path / TARGET_DB_DIR / "good/_marker").read_text() == "good"


def test_rejects_target_directory_and_table_name_conflicts(spark, tmp_path):
    warehouse = WarehouseBuilder()
    for name, target in {"a": "/both", "b": "/both", "c": "/taken"}.items():
        warehouse.table(name, location=write_rows(tmp_path / "old" / name, 1))
        warehouse.mapping(f"{tmp_path}/old/{name}", target)
    for name in ("d", "d_storage_migration"):
        warehouse.table(name, location=write_rows(tmp_path / "old" / name, 1))
    write_rows(tmp_path / "new/taken/theirs", 2)
    mtimes_before = get_file_mtimes(tmp_path / "new")
    result = run_migration(
        warehouse.catalog(spark, tmp_path), with_execution(jobs.ARCHIVE, tmp_path)
    )
    reasons = [
        reason for _, reason in collect_tuples(result.tables, "tbl_name", "reason")
    ]
    assert reasons == [*["TARGET_OCCUPIED"] * 3, "ARCHIVE_EXISTS", "REMNANT"]
    assert get_file_mtimes(tmp_path / "new") == mtimes_before


def test_dry_run_copies_nothing_and_cannot_be_resumed(spark, tmp_path):
    catalog = make_catalog_with_missing_data(spark, tmp_path)
    settings = replace(with_execution(jobs.ARCHIVE, tmp_path), execute=False)
    run_migration(catalog, settings, f"{tmp_path}/out")
    assert not (tmp_path / "new").exists()
    with pytest.raises(UnsafeOperationError, match="no run has begun"):
        resume_migration(catalog, settings, f"{tmp_path}/out")


def test_resume_completes_run_interrupted_between_rename_and_create(spark, tmp_path):
    catalog = make_catalog_with_missing_data(spark, tmp_path)
    output_dir = f"{tmp_path}/out"
    options = {
        "settings": with_execution(jobs.ARCHIVE, tmp_path),
        "connect": make_monitoring_connector(tmp_path),
    }
    (tmp_path / "cut").write_text("CREATE TABLE")
    with pytest.raises(PythonException):
        jobs.configured_migration_run(
            spark, f"{tmp_path}/data", output_dir=output_dir, **options
        )
    worklist_df = build_worklist(
        catalog.candidates(), read_table(spark, output_dir, "run_records")
    )
    assert set(collect_tuples(worklist_df, "last_phase", "next_action")) == {
        ("APPLYING_SQL", "CLEAN_AND_RETRY")
    }

    (tmp_path / "cut").unlink()
    (tmp_path / "old/missing").mkdir()
    resumed_df = jobs.configured_migration_run(
        spark, f"{tmp_path}/data", output_dir=output_dir, resume=True, **options
    )
    assert (
        collect_tuples(resumed_df, "phase", "run_passed") == [("PROCESSED", True)] * 2
    )
    sql_log = (tmp_path / "log").read_text()
    assert [
        sql_log.count(fragment)
        for fragment in ("good RENAME", "`good`(", "good ADD IF")
    ] == [1, 1, 1]
