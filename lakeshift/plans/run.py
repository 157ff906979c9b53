"""Orchestrate a migration run: plan the selected databases, optionally execute, and write reports."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, substr, when

from lakeshift import filesystem
from lakeshift.errors import InvalidSettingsError, UnsafeOperationError
from lakeshift.history.records import build_worklist
from lakeshift.inventory.selection import validate_selection
from lakeshift.locations.map_building import merge_mappings, propose_mappings
from lakeshift.plans import row_copies
from lakeshift.plans.archiving import CatalogRules, switch_in_catalog
from lakeshift.plans.cutover import copy_until_at_rest
from lakeshift.plans.databases import build_database_statements
from lakeshift.plans.dump import plan_dump
from lakeshift.plans.execution import Warehouses, failed_tables
from lakeshift.plans.in_place import plan_acid_in_place, plan_iceberg_conversion
from lakeshift.plans.merging import METADATA_ONLY, merged_catalog, write_catalog
from lakeshift.plans.plan import Plan, is_ready
from lakeshift.plans.reloads import with_reloads_checked
from lakeshift.plans.reports import (
    build_database_report,
    to_progress_records,
    build_table_report,
    write_plan,
)
from lakeshift.plans.row_moves import plan_row_moves
from lakeshift.plans.schema_files import copy_schema_files, with_schema_files
from lakeshift.plans.schema_only import plan_schema_only
from lakeshift.plans.sending import Connect
from lakeshift.plans.shared_storage import plan_convert_linked, plan_shared_storage
from lakeshift.plans.standby import apply_folder_check
from lakeshift.plans.storage_migration import plan_storage_migration
from lakeshift.plans.undo import switch_in_warehouse
from lakeshift.plans.views import plan_views
from lakeshift.settings import (
    ROW_COPY_STRATEGIES,
    FolderCheck,
    Settings,
    StorageMethod,
    Strategy,
)
from lakeshift.sources.catalog import METASTORE_TABLES, TABLE_KEY, Catalog
from lakeshift.sources.schemas import read_table, table_path
from lakeshift.vocabulary import LEFT, RIGHT, Phase
from lakeshift.workspace import Output, run_concurrently, materialize, materialize_all

PLANNERS = {
    Strategy.SCHEMA_ONLY: plan_schema_only,
    Strategy.VIEWS: plan_views,
    Strategy.LINKED: plan_shared_storage,
    Strategy.COMMON: plan_shared_storage,
    Strategy.CONVERT_LINKED: plan_convert_linked,
    Strategy.SQL: plan_row_moves,
    Strategy.EXPORT_IMPORT: plan_row_moves,
    Strategy.HYBRID: plan_row_moves,
    Strategy.STORAGE_MIGRATION: plan_storage_migration,
    Strategy.ACID_IN_PLACE: plan_acid_in_place,
    Strategy.ICEBERG_CONVERSION: plan_iceberg_conversion,
    Strategy.DUMP: plan_dump,
}

_SAVED_PARTS = ("tables", "statements", "partitions", "moves", "schema_files")
_ALREADY_MIGRATED_REASONS = (
    "FLAGGED",
    "ALREADY_THERE",
    "DONE_BEFORE",
    "ALREADY_ICEBERG",
)


@dataclass(frozen=True)
class RunResult:
    #: One row per table, as in the ``tables`` report.
    tables: DataFrame
    output_dir: str
    #: Number of rejected or failed tables, excluding those that a sync found up to date.
    failed_tables: int
    #: The updated copy of the catalog, set after executing without cluster connections.
    catalog: Catalog | None = None
    #: Number of databases rejected by the folder check, including those with no tables.
    failed_databases: int = 0

    @property
    def passed(self) -> bool:
        return self.failed_tables == self.failed_databases == 0


def scope_catalog(catalog: Catalog, settings: Settings) -> Catalog:
    """Return the catalog with the source on LEFT, filtered to the selected source databases."""
    catalog = catalog.flipped() if settings.flip else catalog
    selected_dbs = settings.selection.databases
    if not selected_dbs:
        return catalog
    in_scope = (col("env") == RIGHT) | col("db_name").isin(*selected_dbs)
    return catalog.replacing(meta_dbs=catalog.databases().filter(in_scope))


def _with_source_db_names(catalog: Catalog, settings: Settings) -> Catalog:
    """Map renamed target databases back to their source names so that table join keys match."""
    db_name = col("db_name")
    prefix = settings.database_prefix
    if settings.database_rename:
        source_name = when(
            db_name == settings.database_rename, settings.selection.databases[0]
        )
    elif prefix:
        source_name = when(
            db_name.startswith(prefix), substr(db_name, lit(len(prefix) + 1))
        )
    else:
        return catalog.narrowed(settings.selection.databases)
    normalized_name = when(col("env") == LEFT, db_name).otherwise(source_name)
    databases = (
        catalog.databases()
        .withColumn("db_name", normalized_name)
        .dropna(subset="db_name")
    )
    return catalog.replacing(meta_dbs=databases)


def plan_migration(catalog: Catalog, settings: Settings) -> Plan:
    """Choose an action for every table and build the database, table and partition statements."""
    catalog = scope_catalog(catalog, settings)
    validate_selection(catalog.spark, settings.selection)
    findings = {}
    if settings.derive_location_map:
        catalog = catalog.with_stored_partitions()
        location_map = merge_mappings(
            catalog.raw("location_map"), propose_mappings(catalog, settings)
        )
        findings["location_map"] = materialize(location_map)
        catalog = catalog.replacing(**findings)
    plan, db_statements = run_concurrently(
        catalog.spark,
        [
            lambda: PLANNERS[settings.strategy](
                _with_source_db_names(catalog, settings), settings
            ),
            lambda: materialize(build_database_statements(catalog, settings)),
        ],
    )
    script = db_statements.unionByName(plan.statements, allowMissingColumns=True)
    if settings.flip:
        script = script.withColumn(
            "env", when(col("env") == LEFT, RIGHT).otherwise(LEFT)
        )
    plan = replace(plan, statements=script, findings={**plan.findings, **findings})
    if settings.folder_check != FolderCheck.NONE:
        plan = apply_folder_check(catalog, plan, settings)
    return (
        with_schema_files(catalog, plan, settings)
        if settings.copy_avro_schemas
        else plan
    )


def run_migration(
    catalog: Catalog,
    settings: Settings,
    output_dir: str | None = None,
    connect: Connect | None = None,
    rules: CatalogRules | None = None,
) -> RunResult:
    """Plan, write scripts and reports, and apply the plan if ``settings.execute`` is set.

    Data is copied first, and only tables whose data was fully copied are changed. With ``connect``,
    the statements run on the clusters. Without it, Spark copies any rows itself and updates a copy
    of the catalog. Optional ``rules`` restrict which archive tables that catalog accepts.

    The plan and the APPLYING_SQL phase are saved to the output directory before anything is
    changed, so that :func:`resume_migration` can finish an interrupted run.
    """
    _validate_execution_requirements(settings, connect)
    output = Output(catalog.spark, "migration", output_dir)
    plan = plan_migration(catalog, settings)
    if (
        settings.strategy in ROW_COPY_STRATEGIES
        and settings.sync
        and settings.create_if_not_exists
    ):
        scoped_catalog = _with_source_db_names(
            scope_catalog(catalog, settings), settings
        )
        plan = with_reloads_checked(
            scoped_catalog, plan, by_spark=settings.execute and not connect
        )
    if settings.execute:
        plan_dfs = {
            name: df for name in _SAVED_PARTS if (df := getattr(plan, name)) is not None
        }
        saved_dfs = output.tables({f"plan/{name}": df for name, df in plan_dfs.items()})
        plan = replace(plan, **dict(zip(plan_dfs, saved_dfs.values())))
    write_plan(plan, output)
    if settings.execute:
        result = _RunAttempt(settings, output, output, connect, rules or {}).execute(
            catalog, plan
        )
    else:
        result = _finalize_run(
            build_table_report(plan.tables), settings, output, output
        )
    rejected_dbs = plan.findings.get("refused_databases")
    return (
        result
        if rejected_dbs is None
        else replace(result, failed_databases=rejected_dbs.count())
    )


def resume_migration(
    catalog: Catalog,
    settings: Settings,
    output_dir: str,
    connect: Connect | None = None,
    rules: CatalogRules | None = None,
) -> RunResult:
    """Resume the unfinished tables of a run executed with the same settings and output directory.

    The saved plan is reused, since replanning from a partially updated catalog would give a
    different one. Without ``connect``, pass the latest ``catalog`` the run wrote, or the original
    if it wrote none. Reports are written to a new subdirectory of ``output_dir``.
    """
    settings = replace(settings, execute=True)
    spark = catalog.spark
    _validate_execution_requirements(settings, connect)
    run_output = Output(spark, "migration", output_dir)
    saved_names = filesystem.list_dir(spark, run_output.path("plan"))
    if not (
        saved_names and filesystem.exists(spark, table_path(output_dir, "run_records"))
    ):
        raise UnsafeOperationError(f"no run has begun to execute in {output_dir}")
    plan = Plan(
        **{
            name: spark.read.parquet(run_output.path(f"plan/{name}"))
            for name in saved_names
        }
    )
    worklist = build_worklist(
        plan.tables.select(TABLE_KEY), read_table(spark, output_dir, "run_records")
    )
    plan = plan.ending(
        worklist.filter(col("next_action") == "DONE"), Phase.RETRY_SKIPPED_PAST_SUCCESS
    )
    attempt_output = Output(
        spark, "migration", filesystem.make_unique_path(output_dir, "resumed")
    )
    return _RunAttempt(
        settings, run_output, attempt_output, connect, rules or {}
    ).execute(catalog, plan)


def _validate_execution_requirements(
    settings: Settings, connect: Connect | None
) -> None:
    can_copy_with_spark = (
        settings.strategy in ROW_COPY_STRATEGIES and not settings.to_iceberg
    )
    metadata_or_files_only = (
        settings.strategy in METADATA_ONLY or settings.copies_storage
    )
    if settings.execute and not (
        connect or metadata_or_files_only or can_copy_with_spark
    ):
        raise InvalidSettingsError(
            f"executing {settings.strategy} needs connections to the clusters"
        )


@dataclass(frozen=True)
class _RunAttempt:
    """A single attempt to apply a plan. Writes records and receipts to ``run``, and reports to ``output``."""

    settings: Settings
    run: Output
    output: Output
    connect: Connect | None
    rules: CatalogRules

    def execute(self, catalog: Catalog, plan: Plan) -> RunResult:
        settings, output = self.settings, self.output
        _append_run_records(
            build_table_report(_with_phase(plan.tables, Phase.APPLYING_SQL)),
            settings,
            self.run,
        )
        if settings.copy_avro_schemas:
            plan = copy_schema_files(plan, settings, output)

        updated_catalog = None
        working_catalog = catalog.flipped() if settings.flip else catalog
        if settings.derive_location_map:
            location_map = catalog.spark.read.parquet(self.run.path("location_map"))
            working_catalog = working_catalog.replacing(location_map=location_map)
        if self.connect:
            plan = self._in_warehouses(working_catalog, plan)
        else:
            working_catalog, plan = self._in_catalog(working_catalog, plan)
            updated_catalog = catalog.replacing(
                **write_catalog(working_catalog, settings, output)
            )
        report = output.table(
            "results", build_table_report(_with_phase(plan.tables, Phase.PROCESSED))
        )
        return replace(
            _finalize_run(report, settings, self.run, output), catalog=updated_catalog
        )

    def _in_warehouses(self, catalog: Catalog, plan: Plan) -> Plan:
        warehouses = Warehouses(self.connect, self.settings, self.run.path("receipts"))
        if self.settings.strategy == Strategy.STORAGE_MIGRATION:
            return switch_in_warehouse(catalog, plan, warehouses, self.run, self.output)
        failures = self.output.table(
            "failed_statements", warehouses.execute(plan.statements)
        )
        return plan.ending(
            failed_tables(plan.tables, failures), Phase.ERROR, "STATEMENT_FAILED"
        )

    def _in_catalog(self, catalog: Catalog, plan: Plan) -> tuple[Catalog, Plan]:
        settings = self.settings
        if settings.strategy in ROW_COPY_STRATEGIES:
            return self._with_rows_moved(catalog, plan)
        uses_archive = (
            settings.copies_storage and settings.storage_method == StorageMethod.ARCHIVE
        )
        if settings.copies_files:
            if uses_archive:
                conflicts = _find_archive_name_conflicts(plan.tables, catalog)
                plan = plan.ending(conflicts, Phase.ERROR, "ARCHIVE_EXISTS")
            catalog, plan = copy_until_at_rest(catalog, plan, settings, self.output)
        if uses_archive:
            return switch_in_catalog(catalog, plan, settings, self.output, self.rules)
        return merged_catalog(catalog, plan, settings), plan

    def _with_rows_moved(self, catalog: Catalog, plan: Plan) -> tuple[Catalog, Plan]:
        """Copy rows and validate row counts via the updated catalog. Tables that fail are left unchanged."""
        settings = self.settings
        plan = row_copies.copy_rows(catalog, plan, settings, self.run.path("receipts"))
        merged = merged_catalog(catalog, plan, settings)
        metastore_dfs = materialize_all(*map(merged.raw, METASTORE_TABLES))
        updated_catalog = catalog.replacing(
            **dict(zip(METASTORE_TABLES, metastore_dfs))
        )
        count_mismatches = materialize(
            row_copies.miscounted_tables(updated_catalog, plan, settings)
        )
        if not count_mismatches.isEmpty():
            plan = plan.ending(count_mismatches, Phase.ERROR, "COPY_FAILED")
            updated_catalog = merged_catalog(catalog, plan, settings)
        if settings.sync:
            self.output.table(
                "superseded_folders", row_copies.superseded_folders(catalog, plan)
            )
        return updated_catalog, plan


def _find_archive_name_conflicts(tables: DataFrame, catalog: Catalog) -> DataFrame:
    """Find tables whose archive name is taken, to avoid copying files for a rename that would fail."""
    source_names = catalog.named_tables.filter(col("env") == LEFT).select(TABLE_KEY)
    existing_names = source_names.toDF("db_name", "archive_name")
    return tables.join(existing_names, existing_names.columns, "left_semi").select(
        TABLE_KEY
    )


def _with_phase(tables: DataFrame, ready_phase: Phase) -> DataFrame:
    phase = (
        when(is_ready(), ready_phase)
        .when(
            col("reason").isin(*_ALREADY_MIGRATED_REASONS),
            Phase.RETRY_SKIPPED_PAST_SUCCESS,
        )
        .otherwise(col("phase"))
    )
    return tables.withColumn("phase", phase)


def _append_run_records(
    report: DataFrame, settings: Settings, run_output: Output
) -> None:
    records = to_progress_records(report, settings)
    records.write.mode("append").parquet(table_path(run_output.folder, "run_records"))


def _finalize_run(
    report: DataFrame, settings: Settings, run_output: Output, attempt_output: Output
) -> RunResult:
    failed = report.filter(
        (col("phase") == Phase.ERROR) & (col("reason") != "UP_TO_DATE")
    )
    writes = [
        lambda: _append_run_records(report, settings, run_output),
        lambda: attempt_output.table("databases", build_database_report(report)),
    ]
    failed_count, *_ = run_concurrently(run_output.spark, [failed.count, *writes])
    return RunResult(report, attempt_output.folder, failed_count)
