"""End-to-end tests for migration runs: execution, merging into a catalog copy, and the CLI."""

import json
import re
from dataclasses import fields, replace
from datetime import timedelta
from types import SimpleNamespace

import pytest
from lakeshift.errors import InvalidSettingsError
from lakeshift.history.records import summarize_issues, build_worklist
from lakeshift.plans import jobs
from lakeshift.plans.run import plan_migration, run_migration
from lakeshift.settings import Settings
from lakeshift.sources import snapshots
from lakeshift.sources.catalog import METASTORE_TABLES, Catalog
from lakeshift.sources.schemas import read_table
from lakeshift.vocabulary import LEFT, RIGHT
from tests.awkward import build_edge_case_warehouse
from tests.building import NOON, WarehouseBuilder, make_ddl_lines, collect_tuples
from tests.comparing import assert_same_rows


def load_merged_catalog(catalog: Catalog, output_dir) -> Catalog:
    catalog_dir = f"{output_dir}/catalog"
    return catalog.replacing(
        **{
            name: read_table(catalog.spark, catalog_dir, name)
            for name in METASTORE_TABLES
        }
    )


def make_recording_connector(log_path: str, rejected: str):
    """Return a fake connection factory that fails SQL containing `rejected` and logs the rest."""

    def connect(env: str):
        def execute(sql: str) -> None:
            if rejected in sql:
                raise RuntimeError("rejected")
            with open(log_path, "a") as file:
                file.write(f"{env} {sql.splitlines()[0]}\n")

        return SimpleNamespace(
            cursor=lambda: SimpleNamespace(execute=execute), close=lambda: None
        )

    return connect


def test_sync_is_idempotent_on_merged_catalog(spark, tmp_path):
    catalog = build_edge_case_warehouse(5).catalog(spark, tmp_path)
    first_sync_df = jobs.schema_only_sync(
        spark, f"{tmp_path}/data", output_dir=f"{tmp_path}/1"
    )
    succeeded_df = first_sync_df.filter("phase != 'ERROR'")
    assert {row.action for row in succeeded_df.collect()} == {
        "CREATE",
        "REPLACE",
        "DROP",
        "AMEND_PARTS",
    }

    first_catalog = load_merged_catalog(catalog, tmp_path / "1")
    assert_same_rows(first_catalog.tables(LEFT), catalog.tables(LEFT))
    synced_df = first_catalog.tables(RIGHT).join(
        succeeded_df.dropna(subset="target_location"), ["db_name", "tbl_name"]
    )
    assert synced_df.count() == succeeded_df.dropna(subset="target_location").count()
    assert all(t.kind == "EXTERNAL" and not t.is_purging for t in synced_df.collect())
    assert all(t.location == t.target_location for t in synced_df.collect())
    for table_df in map(first_catalog.raw, METASTORE_TABLES):
        assert (
            table_df.select(table_df.columns[0]).distinct().count() == table_df.count()
        )

    assert plan_migration(
        first_catalog, jobs.STANDBY_SYNC_SETTINGS
    ).statements.isEmpty()
    run_migration(
        first_catalog,
        replace(jobs.STANDBY_SYNC_SETTINGS, execute=True),
        f"{tmp_path}/2",
    )
    second_catalog = load_merged_catalog(catalog, tmp_path / "2")
    for name in METASTORE_TABLES:
        assert_same_rows(second_catalog.raw(name), first_catalog.raw(name))


def test_linked_tables_can_be_converted_in_merged_catalog(spark, tmp_path):
    warehouse = WarehouseBuilder()
    warehouse.table("flat", kind="MANAGED", location="hdfs://oldlake/flat")
    warehouse.table("parts", location="hdfs://oldlake/parts", partitions=["dt=1"])
    catalog = warehouse.catalog(spark, tmp_path)

    for preset, cluster, expected_purge in (
        (jobs.LINKED, "oldlake", False),
        (jobs.CONVERT_LINKED, "newlake", True),
    ):
        result = run_migration(
            catalog, replace(preset, execute=True), f"{tmp_path}/{cluster}"
        )
        assert result.passed and set(collect_tuples(result.tables, "phase")) == {
            ("PROCESSED",)
        }
        catalog = load_merged_catalog(catalog, tmp_path / cluster)
        assert collect_tuples(catalog.tables(RIGHT), "location", "is_purging") == [
            (f"hdfs://{cluster}/flat", expected_purge),
            (f"hdfs://{cluster}/parts", False),
        ]
        partitions_df = catalog.partitions_of(catalog.tables(RIGHT))
        assert collect_tuples(partitions_df, "location") == [
            (f"hdfs://{cluster}/parts/dt=1",)
        ]


def test_statement_failures_are_isolated_per_table(spark, tmp_path):
    warehouse = WarehouseBuilder()
    for name in ("bad", "good"):
        warehouse.table(name)
    log_path = tmp_path / "log"
    connect = make_recording_connector(
        str(log_path), rejected="CREATE EXTERNAL TABLE `bad`"
    )
    settings = replace(jobs.STAGED_SQL_SETTINGS, execute=True, connections=1)
    result = run_migration(
        warehouse.catalog(spark, tmp_path), settings, f"{tmp_path}/o", connect
    )

    assert result.failed_tables == 1
    assert collect_tuples(result.tables, "tbl_name", "phase") == [
        ("bad", "ERROR"),
        ("good", "PROCESSED"),
    ]
    failed_steps = collect_tuples(
        spark.read.parquet(f"{tmp_path}/o/failed_statements"), "step"
    )
    assert failed_steps == [("CREATE_TARGET",)]
    executed_sql = log_path.read_text().splitlines()
    assert executed_sql[:2] == ["RIGHT CREATE DATABASE IF NOT EXISTS db", "LEFT USE db"]
    assert [sql for sql in executed_sql if "bad" in sql][-1].endswith(
        "IF NOT EXISTS `mig_shadow_bad`("
    )
    assert [sql for sql in executed_sql if "good" in sql][-3:] == [
        "RIGHT FROM mig_shadow_good INSERT OVERWRITE TABLE good SELECT *",
        "LEFT DROP TABLE IF EXISTS mig_transfer_good",
        "RIGHT DROP TABLE IF EXISTS mig_shadow_good",
    ]


def test_database_failure_propagates_to_its_tables(spark, tmp_path):
    warehouse = WarehouseBuilder()
    for name in ("bad", "good"):
        warehouse.table(f"in_{name}", db=name, partitions=["dt=1", "dt=2"])
    log_path = tmp_path / "log"
    settings = replace(jobs.SCHEMA_ONLY, execute=True, connections=2)
    catalog = warehouse.catalog(spark, tmp_path)
    result = run_migration(
        catalog,
        settings,
        f"{tmp_path}/o",
        make_recording_connector(str(log_path), "EXISTS bad"),
    )
    assert collect_tuples(result.tables, "db_name", "reason") == [
        ("bad", "STATEMENT_FAILED"),
        ("good", None),
    ]
    assert (
        "bad" not in log_path.read_text()
        and log_path.read_text().count("ADD IF NOT EXISTS") == 1
    )


def test_failed_run_can_be_resumed_from_run_records(spark, tmp_path):
    warehouse = WarehouseBuilder()
    for name in ("bad", "good"):
        warehouse.table(name)
    catalog = warehouse.catalog(spark, tmp_path)
    settings = replace(jobs.ICEBERG_CONVERSION_SETTINGS, execute=True, connections=1)
    run_migration(
        catalog,
        settings,
        f"{tmp_path}/o",
        make_recording_connector(f"{tmp_path}/log", "bad"),
    )

    records_df = read_table(spark, f"{tmp_path}/o", "run_records")
    assert collect_tuples(summarize_issues(records_df), "error_count") == [(1,)]
    pending_df = build_worklist(catalog.candidates(), records_df).filter(
        "next_action != 'DONE'"
    )
    planned_tables = collect_tuples(
        plan_migration(catalog.restricted_to(pending_df), settings).tables, "tbl_name"
    )
    assert planned_tables == [("bad",)]


def test_catalog_snapshot_produces_same_plan_offline(spark, tmp_path):
    catalog = build_edge_case_warehouse(7).catalog(spark, tmp_path)
    snapshots.write_snapshot(
        catalog, f"{tmp_path}/snapshot", partitions_per_document=50
    )
    snapshot_df = snapshots.read_snapshot(spark, f"{tmp_path}/snapshot")
    offline_catalog = catalog.replacing(**snapshots.to_metastore_tables(snapshot_df))
    actual_df, expected_df = (
        plan_migration(source, jobs.DUMP).statements.dropna(subset="tbl_name")
        for source in (offline_catalog, catalog)
    )
    assert_same_rows(actual_df, expected_df)


def test_replay_uses_latest_valid_snapshot_per_database(spark, tmp_path):
    def make_document(database: str, table: str, on_target: bool = False) -> str:
        source = {
            "exists": True,
            "definition": make_ddl_lines(table, "/t"),
            "partitions": {"dt=1": "/p"},
        }
        table_entry = {
            "environments": {LEFT: source, RIGHT: source | {"exists": on_target}}
        }
        return json.dumps({"databases": {database: {"tables": {table: table_entry}}}})

    warehouse = WarehouseBuilder()
    # The last document is deliberately truncated.
    documents = [
        make_document("a", "old"),
        make_document("b", "t", True),
        make_document("a", "new"),
        make_document("c", "dropped"),
        json.dumps({"databases": {"c": {"tables": {}}}}),
        make_document("a", "x")[:-1],
    ]
    for day, text in enumerate(documents):
        warehouse.add(
            "saved_snapshots",
            snapshot_id=-day,
            saved_at=NOON + timedelta(day),
            doc_text=text,
        )
    assert collect_tuples(jobs.snapshot_replay(spark, warehouse.write(tmp_path))) == [
        ("a", "new", "CREATE", "CALCULATED_SQL", "hdfs://newlake/t", False, 1),
        ("b", "t", "LEAVE", "ERROR", None, None, None),
    ]


def test_views_are_created_in_dependency_order(spark, tmp_path):
    warehouse = WarehouseBuilder()
    for name, dependencies in {"a": ["db.b"], "b": ["db.c"], "c": []}.items():
        warehouse.view(name, *dependencies)
    settings = replace(jobs.VIEWS, order_views=True, execute=True, connections=2)
    connect = make_recording_connector(f"{tmp_path}/log", rejected="nothing")
    assert run_migration(
        warehouse.catalog(spark, tmp_path), settings, connect=connect
    ).passed
    assert re.findall(r"VIEW `db`.`(\w)`", (tmp_path / "log").read_text()) == [
        "c",
        "b",
        "a",
    ]


BOOLEAN_OPTIONS = [
    option.name for option in fields(Settings) if option.default is False
]


def test_rebuilding_transactional_tables_requires_connections(spark):
    settings = replace(jobs.ACID_IN_PLACE, execute=True)
    with pytest.raises(InvalidSettingsError, match="needs connections"):
        run_migration(Catalog.from_parquet(spark, "/nowhere"), settings)


def test_configured_run_matches_hybrid_plan_and_reports_failures(
    spark, data_root, tmp_path
):
    data_dir = f"{data_root}/sf0.001"
    result_df = jobs.configured_migration_run(
        spark, data_dir, output_dir=str(tmp_path / "o")
    )
    planned_df = (
        result_df.filter("action != 'SKIP'")
        .fillna({"reason": "READY"})
        .withColumnRenamed("reason", "status")
    )
    assert_same_rows(
        planned_df,
        jobs.hybrid_migration_plan(spark, data_dir).drop(
            "needs_transfer", "needs_shadow"
        ),
    )
    assert set(collect_tuples(result_df, "run_passed")) == {(False,)}
    summary_df = (
        spark.read.parquet(f"{tmp_path}/o/databases")
        .groupBy()
        .sum("table_count", "failed")
    )
    assert collect_tuples(summary_df) == [
        (result_df.count(), result_df.filter("phase = 'ERROR'").count())
    ]
