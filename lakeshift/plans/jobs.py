"""Preconfigured dry-run jobs, one for each migration scenario.

Each job writes ``scripts`` and the ``tables``, ``skipped`` and ``refused`` reports, and returns the
planning decisions relevant to its strategy. Dry runs never modify a catalog.
"""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat_ws,
    inline,
    isnull,
    lit,
    posexplode,
    size,
    struct,
    when,
)

from lakeshift import site
from lakeshift.definitions.rewriting import is_target_external, staging_table_name
from lakeshift.functions import ddl_text as T
from lakeshift.functions import statements
from lakeshift.functions.conditions import case_when, null_as_false
from lakeshift.functions.numbers import exceeds_limit
from lakeshift.inventory.selection import select_tables
from lakeshift.locations import copy_plans
from lakeshift.locations.translation import as_external, translate_aligned
from lakeshift.locations.warehouses import target_database, find_unusable_plans
from lakeshift.messages import lookup_message
from lakeshift.operators.joins import lookup_join
from lakeshift.operators.numbering import number_rows
from lakeshift.plans import standby
from lakeshift.plans.databases import build_database_statements, plan_reset
from lakeshift.plans.loads import (
    build_load_statement,
    build_load_steps,
    build_session_statements,
    with_load_metadata,
)
from lakeshift.plans.merging import write_merged_catalog
from lakeshift.plans.plan import Plan, has_twin, is_ready
from lakeshift.plans.reports import write_plan
from lakeshift.plans.row_moves import find_target_only_partitions
from lakeshift.plans.run import (
    scope_catalog,
    plan_migration,
    resume_migration,
    run_migration,
)
from lakeshift.plans.sending import Connect
from lakeshift.settings import (
    LoadStyle,
    TableSelection,
    Settings,
    StorageMethod,
    Strategy,
    WarehouseVersion,
)
from lakeshift.sources import snapshots
from lakeshift.sources.catalog import TABLE_KEY, Catalog, has_partition_columns
from lakeshift.sources.scripts import dense_seq, build_statements, write_scripts
from lakeshift.vocabulary import NATIVE_KINDS, RIGHT, Action, TableKind
from lakeshift.workspace import Output, run_concurrently, materialize


def _native_table_settings(strategy: Strategy, **options) -> Settings:
    return site.make_preset(strategy=strategy, selection=site.NATIVE_TABLES, **options)


SCHEMA_ONLY = site.make_preset(legacy_source=True)
STAGED_SCHEMA_SETTINGS = replace(
    SCHEMA_ONLY, plan_file_copies=True, staging_storage=site.STAGING_STORAGE
)
ALIGNED_SCHEMA_SETTINGS = site.make_preset(
    align_locations=True, derive_location_map=True, plan_file_copies=True
)
STANDBY_SYNC_SETTINGS = site.make_preset(sync=True, read_only=True)
VIEWS = site.make_preset(
    strategy=Strategy.VIEWS, selection=TableSelection(kinds=(TableKind.VIEW,))
)
DATABASES = site.make_preset(align_locations=True, transfer_ownership=True)
DUMP = site.make_preset(
    strategy=Strategy.DUMP,
    selection=TableSelection(kinds=(*NATIVE_KINDS, TableKind.VIEW)),
)
LINKED = _native_table_settings(Strategy.LINKED, sync=True)
COMMON = _native_table_settings(Strategy.COMMON)
REGISTER_PARTITIONS_SETTINGS = site.make_preset(
    strategy=Strategy.COMMON, register_partitions=True
)
CONVERT_LINKED = _native_table_settings(Strategy.CONVERT_LINKED)
SQL_SETTINGS = site.make_preset(strategy=Strategy.SQL)
SQL_SYNC_SETTINGS = replace(SQL_SETTINGS, sync=True, create_if_not_exists=True)
AUTO_TUNE_SETTINGS = _native_table_settings(
    Strategy.SQL, auto_tune=True, source_version=WarehouseVersion.CURRENT
)
STAGED_SQL_SETTINGS = _native_table_settings(
    Strategy.SQL, sync=True, staging_storage=site.STAGING_STORAGE
)
EXPORT_IMPORT_SETTINGS = _native_table_settings(Strategy.EXPORT_IMPORT)
HYBRID = _native_table_settings(Strategy.HYBRID, legacy_source=True)
RELOCATE = _native_table_settings(
    Strategy.STORAGE_MIGRATION, target_namespace=site.NEW_STORAGE
)
REWRITE = _native_table_settings(
    Strategy.STORAGE_MIGRATION,
    target_namespace=site.NEW_STORAGE,
    storage_method=StorageMethod.REWRITE,
)
ARCHIVE = site.make_preset(
    strategy=Strategy.STORAGE_MIGRATION,
    target_namespace=site.NEW_STORAGE,
    storage_method=StorageMethod.ARCHIVE,
)
BUCKET_REMOVAL_SETTINGS = site.make_preset(
    strategy=Strategy.ACID_IN_PLACE, selection=TableSelection(kinds=(TableKind.ACID,))
)
ACID_IN_PLACE = replace(BUCKET_REMOVAL_SETTINGS, downgrade_acid=True)
ICEBERG_CONVERSION_SETTINGS = _native_table_settings(Strategy.ICEBERG_CONVERSION)
FULL_MIGRATION_SETTINGS = _native_table_settings(
    Strategy.HYBRID,
    legacy_source=True,
    align_locations=True,
    auto_tune=True,
    transfer_ownership=True,
    copy_database_parameters=True,
)


def _dry_run(
    spark: SparkSession, data_dir: str, settings: Settings, output_dir: str | None
) -> Plan:
    plan = plan_migration(Catalog.from_parquet(spark, data_dir), settings)
    write_plan(plan, Output(spark, settings.strategy.lower(), output_dir))
    return plan


def _project_selected_tables(
    plan: Plan, *columns: str | Column, **derived_columns: Column
) -> DataFrame:
    """Return the table key, ``columns`` and ``derived_columns`` for each selected table."""
    aliased_columns = (expr.alias(name) for name, expr in derived_columns.items())
    return plan.tables.filter("selected").select(*TABLE_KEY, *columns, *aliased_columns)


def _status(default: str = "READY") -> Column:
    return coalesce("reason", lit(default))


def _if_ready(value: Column) -> Column:
    return when(is_ready(), value)


def schema_only_migration(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: Settings = SCHEMA_ONLY,
    output_dir: str | None = None,
) -> DataFrame:
    """Plan recreating a legacy cluster's tables and partitions on the target without moving data."""
    return _summarize_schema_only_plan(_dry_run(spark, data_dir, settings, output_dir))


def _summarize_schema_only_plan(plan: Plan) -> DataFrame:
    partitions_added = _if_ready(col("partition_count")).alias("partitions_added")
    return plan.tables.select(
        *TABLE_KEY, "action", "phase", "target_location", "sets_purge", partitions_added
    )


def snapshot_replay(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: Settings = SCHEMA_ONLY,
    output_dir: str | None = None,
) -> DataFrame:
    """Plan a schema-only migration offline from each database's latest saved snapshot."""
    catalog = Catalog.from_parquet(spark, data_dir)
    documents = snapshots.parse_documents(catalog.raw("saved_snapshots")).drop(
        "doc_text"
    )
    entries = snapshots.latest_per_database(materialize(documents))
    plan = plan_migration(
        catalog.replacing(**snapshots.to_metastore_tables(entries)), settings
    )
    write_plan(plan, Output(spark, "snapshot_replay", output_dir))
    return _summarize_schema_only_plan(plan)


def staged_schema_migration(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: Settings = STAGED_SCHEMA_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Plan recreating tables and copying their directories through staging storage.

    Includes partitions stored outside their table's location. Returns each directory to copy and
    the number of partitions it contains. Also writes ``copy_plan``, its per-cluster text files in
    ``copy_lists``, and destination collisions in ``shared_targets``.
    """
    plan = plan_migration(Catalog.from_parquet(spark, data_dir), settings)
    output = Output(spark, "staged_schema_migration", output_dir)
    write_plan(
        plan,
        output,
        lambda: copy_plans.write_hops(plan.moves, output.path("copy_lists")),
    )
    ready_tables = plan.tables.filter(is_ready())
    moves = copy_plans.plan_folder_moves(ready_tables, plan.partitions)
    partition_moves = moves.dropna(subset="part_name")
    table_moves = moves.filter(isnull("part_name"))
    count_adjustments = partition_moves.select(*TABLE_KEY, lit(-1))
    counts = ready_tables.select(*TABLE_KEY, "partition_count").union(count_adjustments)
    net_counts = counts.groupBy(*TABLE_KEY).agg(
        F.sum("partition_count").alias("partitions_served")
    )
    moves_with_counts = table_moves.join(net_counts, TABLE_KEY).union(
        partition_moves.select("*", lit(1))
    )
    staging_dir = copy_plans.staging_dir(settings).alias("staging_dir")
    return moves_with_counts.select(
        *TABLE_KEY,
        "part_name",
        "source_dir",
        staging_dir,
        "final_dir",
        "partitions_served",
    )


def aligned_schema_migration(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: Settings = ALIGNED_SCHEMA_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Plan recreating tables according to the warehouse plans, using a derived location map.

    Returns the new location of each missing table and its partitions, with the mapping origin or
    rule that produced it. Also writes ``location_map``, ``copy_plan``, ``shared_targets`` and
    ``outside_home``.
    """
    catalog = Catalog.from_parquet(spark, data_dir).with_stored_partitions()
    plan = plan_migration(catalog, settings)
    output = Output(spark, "aligned_schema", output_dir)
    location_map = plan.findings["location_map"]
    catalog = catalog.replacing(location_map=location_map)
    tables = plan.tables.filter(col("action") == Action.CREATE).select(
        "tbl_id", *TABLE_KEY, "location", "home", _status().alias("status")
    )
    locations = translate_aligned(
        catalog.folders_of(as_external(tables)), catalog, settings
    )
    prefix = col("source_prefix").alias("matched_prefix")
    origins = location_map.select(prefix, "origin").distinct()
    distribution_key = struct("tbl_id", "part_id")
    rule = when(col("rule") == "MAPPED", col("origin")).otherwise(col("rule"))
    location_report = materialize(
        lookup_join(
            locations,
            origins,
            ["matched_prefix"],
            spread_by=distribution_key,
            how="left",
        ).select(
            *TABLE_KEY,
            "part_name",
            rule.alias("rule"),
            "new_location",
            "outside_home",
            "status",
        )
    )
    write_plan(
        plan,
        output,
        lambda: output.table("outside_home", location_report.filter("outside_home")),
    )
    return location_report


def schema_only_sync(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: Settings = STANDBY_SYNC_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Plan syncing a read-only standby by creating, replacing, dropping or altering its tables.

    Also writes ``catalog``, a data directory containing the post-sync metastore tables.
    """
    catalog = Catalog.from_parquet(spark, data_dir)
    plan = plan_migration(catalog, settings)
    output = Output(spark, "schema_only_sync", output_dir)
    write_plan(
        plan, output, lambda: write_merged_catalog(catalog, plan, settings, output)
    )
    new_partition_counts = plan.partitions.groupBy(*TABLE_KEY).count()
    creates_table = col("action").isin(Action.CREATE, Action.REPLACE)
    return (
        plan.tables.filter("selected")
        .join(new_partition_counts, TABLE_KEY, "left")
        .select(
            *TABLE_KEY,
            "action",
            "phase",
            coalesce("count", lit(0)).alias("partitions_to_add"),
            when(creates_table, col("target_location")).alias("target_location"),
        )
    )


def linked_migration(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: Settings = LINKED,
    output_dir: str | None = None,
) -> DataFrame:
    """Plan linked tables that read source data in place, to test the target without owning data."""
    return _project_selected_tables(
        _dry_run(spark, data_dir, settings, output_dir),
        "action",
        "phase",
        "target_location",
        legacy_managed=when(
            col("sets_purge").isNotNull(), col("kind") == TableKind.MANAGED
        ),
        sets_purge=col("sets_purge"),
        needs_repair=col("discovers_partitions"),
    )


def common_storage_migration(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: Settings = COMMON,
    output_dir: str | None = None,
) -> DataFrame:
    """Plan transferring tables and data ownership to a new cluster on shared storage."""
    return _project_selected_tables(
        _dry_run(spark, data_dir, settings, output_dir),
        "action",
        "phase",
        "target_location",
        converted=_if_ready(col("kind") == TableKind.MANAGED),
        sets_purge=col("sets_purge"),
        discovers_partitions=col("discovers_partitions"),
    )


def shared_partition_registration(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: Settings = REGISTER_PARTITIONS_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Plan registering all partitions of shared-storage tables, regardless of partition location.

    Returns the partitions of the new target tables. Also writes ``partition_placements``.
    """
    plan = _dry_run(spark, data_dir, settings, output_dir)
    tables = plan.tables.filter(col("action") == Action.CREATE)
    table_statuses = tables.select("tbl_id", "phase", "odd_partitions")
    clause = statements.partition_clause(col("part_name"), col("location"))
    placements = plan.findings["partition_placements"]
    return lookup_join(
        placements, table_statuses, ["tbl_id"], spread_by="part_name"
    ).select(
        *TABLE_KEY,
        "part_name",
        col("location").alias("partition_location"),
        "placement",
        "phase",
        _if_ready(clause).alias("clause"),
        "odd_partitions",
    )


def convert_linked_tables(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: Settings = CONVERT_LINKED,
    output_dir: str | None = None,
) -> DataFrame:
    """Plan moving linked tables to target storage without risking source data loss."""
    return _project_selected_tables(
        _dry_run(spark, data_dir, settings, output_dir),
        action=coalesce("reason", "action"),
        was_linked=col("was_linked"),
        new_location=col("target_location"),
        unset_purge_first=null_as_false(col("drops_twin") & col("twin_purging")),
        sets_purge=null_as_false(col("sets_purge")),
    )


def catalog_dump(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: Settings = DUMP,
    output_dir: str | None = None,
) -> DataFrame:
    """Return numbered DDL statements that recreate the source tables, partitions and views.

    Also writes ``partitions_left_out``, which lists partitions with an unknown location.
    """
    plan = plan_migration(Catalog.from_parquet(spark, data_dir), settings)
    output = Output(spark, "catalog_dump", output_dir)
    omitted_partitions = plan.partitions.filter(isnull("new_location")).select(
        *TABLE_KEY, "part_name"
    )
    plan_statements = plan.statements.select(
        *TABLE_KEY, "part_name", "sql_text", "step"
    )
    partition_statements, *_ = run_concurrently(
        spark,
        [
            lambda: number_rows(
                plan_statements.dropna(), TABLE_KEY, ["part_name"], "number"
            ),
            lambda: write_plan(plan, output),
            lambda: output.table("partitions_left_out", omitted_partitions),
        ],
    )
    use_and_create = posexplode(array(statements.use(col("db_name")), "sql_text"))
    table_statements = plan_statements.filter(col("step") == "CREATE_TARGET").select(
        *TABLE_KEY, use_and_create
    )
    return (
        table_statements.select(*TABLE_KEY, col("pos") + 1, "col")
        .union(partition_statements.select(*TABLE_KEY, col("number") + 2, "sql_text"))
        .toDF(*TABLE_KEY, "seq", "statement")
    )


def view_migration(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: Settings = VIEWS,
    output_dir: str | None = None,
) -> DataFrame:
    """Plan migrating views and report those that would fail due to missing target dependencies.

    Also writes ``missing_references``.
    """
    plan = plan_migration(Catalog.from_parquet(spark, data_dir), settings)
    output = Output(spark, "view_migration", output_dir)
    missing_references = plan.tables.select(*TABLE_KEY, inline("missing"))
    write_plan(
        plan, output, lambda: output.table("missing_references", missing_references)
    )
    return _project_selected_tables(
        plan,
        "action",
        "phase",
        drop_statement=when(col("drops_twin"), statements.drop_view(col("tbl_name"))),
        create_statement=T.to_statement(col("definition")),
        reference_count=col("reference_count").cast("bigint"),
        missing_on_target=size("missing").cast("bigint"),
    )


def database_migration(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: Settings = DATABASES,
    output_dir: str | None = None,
) -> DataFrame:
    """Plan creating or altering databases only: warehouse plan locations, comment and owner.

    Writes ``statements``, ``scripts`` and ``unusable_plans``.
    """
    catalog = Catalog.from_parquet(spark, data_dir)
    output = Output(spark, "database_migration", output_dir)
    db_statements = output.table(
        "statements",
        build_database_statements(scope_catalog(catalog, settings), settings),
    )
    run_concurrently(
        spark,
        [
            lambda: write_scripts(db_statements, output.path("scripts")),
            lambda: output.table("unusable_plans", find_unusable_plans(catalog)),
        ],
    )
    seq = dense_seq().alias("seq")
    return db_statements.select(
        "db_name", "step", seq, col("sql_text").alias("statement")
    )


def target_reset_plan(
    spark: SparkSession, data_dir: str, *, settings: Settings = site.DIRECT_PRESET
) -> DataFrame:
    """Plan the drops that reset the target after a trial, except any that would delete source data."""
    catalog = Catalog.from_parquet(spark, data_dir)
    return plan_reset(catalog.flipped() if settings.flip else catalog, settings)


def sql_migration_plan(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: Settings = SQL_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Plan loading new tables with SQL from temporary shadow tables over the source files."""
    shadow_name = _if_ready(staging_table_name("SHADOW"))
    return _project_selected_tables(
        _dry_run(spark, data_dir, settings, output_dir),
        status=_status(),
        shadow_name=shadow_name,
        shadow_location=col("shadow_location"),
        target_location=col("target_location"),
        load_statement=build_load_statement(shadow_name, col("tbl_name"), settings),
        cleanup_statement=statements.drop_table(shadow_name),
    )


def standby_readiness(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: Settings = STANDBY_SYNC_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Check whether each database, table and partition directory exists on a read-only standby.

    Writes only ``missing_folders``. The ``folder_check`` setting applies the same check to a run.
    """
    catalog = scope_catalog(Catalog.from_parquet(spark, data_dir), settings)
    required_folders = standby.get_required_folders(
        catalog, copy_plans.get_folders_to_move(catalog, settings), settings
    )
    output = Output(spark, "standby_readiness", output_dir)
    output.table("missing_folders", standby.get_missing_folders(required_folders))
    return standby.summarize_readiness(required_folders)


def sql_sync_plan(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: Settings = SQL_SYNC_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Plan syncing target data with SQL by creating, reloading or dropping each table.

    The ``hazard`` column describes the risk of running the statement in isolation. The generated
    scripts guard against it: they remove data ownership before dropping a table and never reload
    into the source directory. Also writes ``hazards`` and ``leftover_partitions``, which lists the
    target-only partitions of reloaded tables.
    """
    catalog = Catalog.from_parquet(spark, data_dir)
    plan = plan_migration(catalog, settings)
    output = Output(spark, "sql_sync_plan", output_dir)
    table_name = col("tbl_name")
    existing_location = col("twin_location")
    action = case_when(
        (col("action").isin(Action.SKIP, Action.LEAVE), Action.LEAVE),
        (col("action") == Action.DROP, Action.DROP),
        (
            exceeds_limit(col("partition_count"), settings.limits.sql),
            "TOO_MANY_PARTITIONS",
        ),
        (has_twin(), "RELOAD"),
        otherwise=Action.CREATE,
    )
    is_drop, is_reload, is_create = (
        action == kind for kind in (Action.DROP, "RELOAD", Action.CREATE)
    )
    load_sql = build_load_statement(staging_table_name("SHADOW"), table_name, settings)
    target_owns_data = (col("twin_kind") != TableKind.EXTERNAL) | col("twin_purging")
    sync_report = _project_selected_tables(
        plan,
        action=action,
        statement=case_when(
            (is_drop, statements.drop_table(table_name)),
            (is_create | is_reload, load_sql),
        ),
        target_location=when(is_drop | is_reload, existing_location).otherwise(
            col("target_location")
        ),
        hazard=case_when(
            (is_drop & target_owns_data, "DELETES_DATA"),
            (is_reload & (existing_location == col("location")), "OVERWRITES_SOURCE"),
            (is_reload & ~col("twin_alike"), "SCHEMA_DIFFERS"),
        ),
    )
    hazards = sync_report.dropna(subset="hazard").withColumn(
        "message", lookup_message(col("hazard"))
    )
    findings = {
        "hazards": hazards,
        "leftover_partitions": find_target_only_partitions(plan, catalog),
    }
    write_plan(plan, output, lambda: output.tables(findings))
    return sync_report


def load_session_settings(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: Settings = AUTO_TUNE_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Return SET and load statements per partitioned table, load style and warehouse version.

    Writes ``scripts`` for the load style and version configured in ``settings``.
    """
    catalog = scope_catalog(Catalog.from_parquet(spark, data_dir), settings)
    tables = select_tables(catalog, settings.selection, counted=True, measured=True)
    tables, metadata_columns = with_load_metadata(
        tables.filter(isnull("skip_reason")), settings
    )
    tables = materialize(
        tables.filter(has_partition_columns()).select(
            *TABLE_KEY,
            *dict.fromkeys([*metadata_columns, "serde_type", "file_count"]),
            target_database(settings).alias("target_db"),
        )
    )
    shadow_name = staging_table_name("SHADOW")
    table_name = col("tbl_name")
    steps = build_load_steps(
        "LOAD_TARGET", RIGHT, shadow_name, table_name, settings, lit(True)
    )
    output = Output(spark, "load_session_settings", output_dir)
    write_scripts(build_statements(tables, steps), output.path("scripts"))

    def build_variant(style: LoadStyle, version: WarehouseVersion) -> Column:
        variant_settings = replace(settings, load_style=style, source_version=version)
        return struct(
            lit(style).alias("load_style"),
            lit(version).alias("source_version"),
            concat_ws("\n", *build_session_statements(variant_settings)).alias(
                "settings_text"
            ),
            build_load_statement(
                shadow_name, table_name, replace(variant_settings, auto_tune=False)
            ).alias("load_statement"),
        )

    versions = [
        version for version in WarehouseVersion if version != WarehouseVersion.UNKNOWN
    ]
    variants = (
        build_variant(style, version) for style in LoadStyle for version in versions
    )
    return tables.select(*TABLE_KEY, inline(array(*variants)))


def staged_migration_plan(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: Settings = STAGED_SQL_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Return the steps of a migration through staging storage and the table each step acts on."""
    plan = _dry_run(spark, data_dir, settings, output_dir)
    step = col("step")
    object_name = case_when(
        *(
            (step.endswith(role), staging_table_name(role))
            for role in ("TRANSFER", "SHADOW")
        ),
        otherwise=col("tbl_name"),
    )
    object_location = case_when(
        (step.isin("CREATE_TRANSFER", "CREATE_SHADOW"), col("shadow_location")),
        (step == "CREATE_TARGET", col("target_location")),
    )
    locations = plan.tables.select(*TABLE_KEY, "shadow_location", "target_location")
    return plan.statements.join(locations, TABLE_KEY).select(
        *TABLE_KEY,
        step,
        dense_seq().alias("seq"),
        "env",
        object_name.alias("object_name"),
        object_location.alias("object_location"),
    )


def export_import_plan(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: Settings = EXPORT_IMPORT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Plan migrating each table with EXPORT on the source and IMPORT on the target."""
    table_name = col("tbl_name")
    export_dir = col("working_dir")
    is_external = is_target_external(settings)
    return _project_selected_tables(
        _dry_run(spark, data_dir, settings, output_dir),
        status=_status(),
        partition_count=col("partition_count"),
        export_dir=export_dir,
        export_statement=statements.export_table(table_name, export_dir),
        import_statement=statements.import_table(
            table_name, export_dir, is_external, col("target_location")
        ),
    )


def hybrid_migration_plan(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: Settings = HYBRID,
    output_dir: str | None = None,
) -> DataFrame:
    """Choose the data migration method and staging tables for each table on a legacy cluster."""
    return _project_selected_tables(
        _dry_run(spark, data_dir, settings, output_dir),
        "partition_count",
        "route",
        _status().alias("status"),
        "needs_transfer",
        "needs_shadow",
    )


def storage_migration_relocate(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: Settings = RELOCATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Plan repointing tables and partitions to copies on new storage. Also writes ``copy_plan``."""
    plan = _dry_run(spark, data_dir, settings, output_dir)
    tables = plan.tables.filter(is_ready()).select(
        *TABLE_KEY, "location", col("target_location").alias("new_location")
    )
    set_location_sql = statements.set_location(
        *map(col, ("tbl_name", "new_location", "part_name"))
    )
    return plan.partitions.unionByName(tables, allowMissingColumns=True).select(
        *TABLE_KEY,
        "part_name",
        col("location").alias("old_location"),
        "new_location",
        set_location_sql.alias("statement"),
    )


def storage_migration_archive(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: Settings = ARCHIVE,
    output_dir: str | None = None,
) -> DataFrame:
    """Plan a file copy migration, archiving the originals for rollback. Also writes ``copy_plan``."""
    return _project_selected_tables(
        _dry_run(spark, data_dir, settings, output_dir),
        status=_status(),
        archive_name=col("archive_name"),
        new_location=col("target_location"),
        partitions_readded=_if_ready(col("partition_count")),
        odd_partitions=col("odd_partitions"),
    ).filter(col("status") != "FLAGGED")


def storage_migration_rewrite_plan(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: Settings = REWRITE,
    output_dir: str | None = None,
) -> DataFrame:
    """Plan rewriting table data to new storage, skipping tables that were already migrated."""
    return _project_selected_tables(
        _dry_run(spark, data_dir, settings, output_dir),
        _status().alias("status"),
        "migrated_on",
        "unset_translated",
        rename_statement=statements.rename_table(col("tbl_name"), col("archive_name")),
        new_location=col("target_location"),
    )


def acid_in_place_plan(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: Settings = ACID_IN_PLACE,
    output_dir: str | None = None,
) -> DataFrame:
    """Plan downgrading ACID tables in place to external tables with purge enabled."""
    return _project_selected_tables(
        _dry_run(spark, data_dir, settings, output_dir),
        "partition_count",
        "route",
        status=_status(),
        buckets_before=col("buckets"),
        drops_buckets=col("drops_buckets"),
        rename_statement=statements.rename_table(col("tbl_name"), col("archive_name")),
        cleanup_statement=statements.drop_table(col("archive_name")),
    )


def acid_bucket_removal_plan(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: Settings = BUCKET_REMOVAL_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Plan rebuilding ACID tables in place to remove artificial bucketing."""
    table_name = col("tbl_name")
    archive_name = col("archive_name")
    return _project_selected_tables(
        _dry_run(spark, data_dir, settings, output_dir),
        buckets_before=col("buckets"),
        status=_status(),
        rename_statement=statements.rename_table(table_name, archive_name),
        create_statement=T.to_statement(col("definition")),
        load_statement=build_load_statement(archive_name, table_name, settings),
        cleanup_statement=statements.drop_table(archive_name),
    )


def iceberg_conversion_plan(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: Settings = ICEBERG_CONVERSION_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Report which tables can be converted to Iceberg in place, with the statement for each."""
    plan = _dry_run(spark, data_dir, settings, output_dir)
    return _project_selected_tables(
        plan, "file_format", _status("CONVERTABLE").alias("state"), "statement"
    )


def configured_migration_run(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: Settings = FULL_MIGRATION_SETTINGS,
    output_dir: str | None = None,
    connect: Connect | None = None,
    resume: bool = False,
) -> DataFrame:
    """Run :func:`~lakeshift.plans.run.run_migration` with any strategy and options.

    With ``resume``, continues the previously executed run in ``output_dir`` instead. Returns each
    table's outcome, plus ``run_passed``, which is true if no table was rejected or failed.
    """
    run_fn = resume_migration if resume else run_migration
    result = run_fn(
        Catalog.from_parquet(spark, data_dir), settings, output_dir, connect
    )
    return result.tables.withColumns(
        {"issues": array_join("issues", ","), "run_passed": lit(result.passed)}
    )
