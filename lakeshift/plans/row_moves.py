"""Plan the migration of tables and their data to another cluster.

Each table takes one of three routes:

EXPORT_IMPORT  The source exports the schema and data, and the target imports them.
SQL            The target reads the source's files through a *shadow* table and loads from that.
ACID           Files that the target can't read in place are first rewritten, on the source, into
               a non-ACID *transfer* table. With staging storage, the SQL route does the same.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, concat, lit, when

from lakeshift.definitions import rewriting
from lakeshift.definitions.rewriting import build_staging_ddl, staging_table_name
from lakeshift.functions import ddl_text as T
from lakeshift.functions import paths, properties, statements
from lakeshift.functions.conditions import (
    case_when,
    null_as_false,
    true_condition_names,
)
from lakeshift.functions.numbers import exceeds_limit
from lakeshift.inventory.selection import select_tables
from lakeshift.locations.translation import assign_target_locations
from lakeshift.operators.joins import lookup_join
from lakeshift.plans import plan as P
from lakeshift.plans import registration
from lakeshift.plans.loads import (
    build_load_steps,
    build_override_steps,
    with_load_metadata,
    working_folder,
)
from lakeshift.settings import Settings, Strategy
from lakeshift.sources.catalog import TABLE_KEY, Catalog, has_partition_columns
from lakeshift.sources.scripts import AFTER_PARTITIONS, Step, build_statements
from lakeshift.vocabulary import LEFT, RIGHT, Action, TableKind, TableProperty

EXPORT_IMPORT = "EXPORT_IMPORT"
SQL = "SQL"
ACID = "ACID"


def plan_row_moves(catalog: Catalog, settings: Settings) -> P.Plan:
    """Plan a SQL, EXPORT_IMPORT or HYBRID migration. HYBRID chooses a route for each table.

    A direct SQL sync also drops tables that exist only on the target, but keeps their data files.
    """
    selected = select_tables(
        catalog, settings.selection, counted=True, measured=settings.auto_tune
    )
    tables = assign_target_locations(selected, catalog, settings)
    is_direct = settings.strategy == Strategy.SQL and not settings.staging_storage
    if is_direct and (settings.sync or settings.create_if_not_exists):
        tables = P.pair_tables_for_sync(tables, catalog, settings)
    else:
        tables = catalog.with_twins(tables)
    should_register = settings.registers_partitions
    placements = (
        registration.classify_partition_locations(selected, catalog)
        if should_register
        else None
    )
    tables = registration.with_placement_counts(tables, placements)
    tables = tables.withColumn("route", _choose_route(settings))

    skip_reason = when(col("tbl_id").isNull() & (not settings.sync), "ONLY_ON_TARGET")
    tables = P.assign_actions(
        tables,
        settings,
        _choose_action(settings),
        _refusal_reason(settings),
        skip_reason,
    )
    tables = _define_target_tables(tables, settings)
    ready_tables, (prepare_steps, load_steps) = tables.filter(
        P.is_ready()
    ), _build_steps(settings)
    if placements is None:
        return P.Plan(
            tables, build_statements(ready_tables, [*prepare_steps, *load_steps])
        )
    partitions = registration.partitions_to_register(
        placements, ready_tables.filter(_reads_in_place(settings))
    )
    script = (
        build_statements(ready_tables, prepare_steps)
        .union(
            registration.build_add_partition_statements(
                partitions, staging_table_name("SHADOW"), settings
            )
        )
        .union(build_statements(ready_tables, load_steps, AFTER_PARTITIONS))
    )
    return P.Plan(tables, script, findings={"partition_placements": placements})


def is_reloaded() -> Column:
    """Return whether data is loaded into an existing target table without recreating it."""
    return P.has_twin() & (col("action") == Action.CREATE)


def find_target_only_partitions(plan: P.Plan, catalog: Catalog) -> DataFrame:
    """Find partitions of reloaded tables that exist only on the target. A reload doesn't drop them."""
    reloaded = plan.tables.filter(P.is_ready() & is_reloaded())

    def get_partition_names(id_column: str) -> DataFrame:
        table_keys = reloaded.select(col(id_column).alias("tbl_id"), *TABLE_KEY)
        partitions = lookup_join(
            catalog.partition_names, table_keys, ["tbl_id"], spread_by="part_id"
        )
        return partitions.select(*TABLE_KEY, "part_name")

    return get_partition_names("twin_id").subtract(get_partition_names("tbl_id"))


def _choose_action(settings: Settings) -> Column:
    reload_enabled = settings.sync and settings.create_if_not_exists
    return case_when(
        (col("tbl_id").isNull(), Action.DROP),
        (_replaces_target(settings), Action.REPLACE),
        (P.has_twin() & (not reload_enabled), Action.LEAVE),
        otherwise=Action.CREATE,
    )


def _reads_in_place(settings: Settings) -> Column:
    """Return whether the shadow table points at the source directories rather than a transfer copy."""
    return (col("route") == SQL) & (not settings.staging_storage)


def _choose_route(settings: Settings) -> Column:
    is_acid = col("kind") == TableKind.ACID
    query_route = when(is_acid, ACID).otherwise(SQL)
    if settings.strategy == Strategy.SQL:
        return when(col("tbl_id").isNotNull(), query_route)
    if settings.strategy == Strategy.EXPORT_IMPORT:
        return lit(EXPORT_IMPORT)
    too_many_partitions = exceeds_limit(col("partition_count"), settings.limits.export)
    cannot_export = too_many_partitions | (is_acid & _versions_differ(settings))
    return when(cannot_export, query_route).otherwise(EXPORT_IMPORT)


def _versions_differ(settings: Settings) -> bool:
    return settings.legacy_source != settings.legacy_target


def _replaces_target(settings: Settings) -> Column:
    """Return whether a sync replaces the existing target table because it is ACID or blocks an import."""
    requires_drop = (col("twin_kind") == TableKind.ACID) | (
        col("route") == EXPORT_IMPORT
    )
    return P.has_twin() & null_as_false(requires_drop) & settings.sync


def _contains_source_location(location_column: str) -> Column:
    return paths.is_under(col("location"), col(location_column))


def _refusal_reason(settings: Settings) -> Column:
    limits = settings.limits
    partition_count = col("partition_count")
    uses_export = col("route") == EXPORT_IMPORT
    is_acid = col("kind") == TableKind.ACID
    too_many_partitions = case_when(
        (uses_export, exceeds_limit(partition_count, limits.export)),
        (is_acid, exceeds_limit(partition_count, limits.acid)),
        otherwise=exceeds_limit(partition_count, limits.sql),
    )
    return case_when(
        (col("action") == Action.LEAVE, "EXISTS"),
        (
            (col("action") == Action.CREATE)
            & _contains_source_location("twin_location"),
            "TARGET_IS_LINKED",
        ),
        (uses_export & is_acid & _versions_differ(settings), "ACID_ACROSS_VERSIONS"),
        (too_many_partitions, "TOO_MANY_PARTITIONS"),
        (
            _reads_in_place(settings) & (col("unknown_partitions") > 0),
            "UNKNOWN_LOCATION",
        ),
    )


def _define_target_tables(tables: DataFrame, settings: Settings) -> DataFrame:
    route = col("route")
    drops_target = col("action").isin(Action.REPLACE, Action.DROP)
    needs_shadow = P.is_ready() & null_as_false(route != EXPORT_IMPORT)
    needs_transfer = needs_shadow & ((route == ACID) | bool(settings.staging_storage))
    is_external = rewriting.is_target_external(settings)
    tables, load_columns = with_load_metadata(tables, settings)
    tables = tables.withColumns(
        {
            "needs_shadow": needs_shadow,
            "needs_transfer": needs_transfer,
            "twin_alike": P.twin_is_alike() & settings.create_if_not_exists,
            "working_dir": working_folder(settings),
            "sets_purge": is_external
            & rewriting.source_owns_data()
            & settings.may_own_data,
            "ddl": when(needs_shadow, col("ddl")),
        }
    )
    reads_in_place = _reads_in_place(settings)
    uses_discovery = not settings.registers_partitions
    issues = true_condition_names(
        STANDARD_PARTITIONS_ONLY=reads_in_place
        & col("is_partitioned")
        & uses_discovery,
        ODD_PLACES=reads_in_place & (col("odd_partitions") > 0),
        SCHEMA_DIFFERS=P.has_twin() & ~drops_target & ~col("twin_alike"),
        TARGET_SHARES_FOLDER=_contains_source_location("twin_location")
        | _contains_source_location("target_location"),
        OUTSIDE_HOME=col("outside_home") if settings.align_locations else lit(False),
    )
    plan_columns = {
        name: col(name) for name in ("target_location", "working_dir", "sets_purge")
    }

    if settings.strategy != Strategy.EXPORT_IMPORT:
        shadow_location = when(reads_in_place, col("location")).otherwise(
            col("working_dir")
        )
        tables = rewriting.repair_tables(tables, settings).withColumn(
            "shadow_location", shadow_location
        )
        tables = rewriting.build_target_ddl(
            rewriting.prepare_staging_tables(tables, col("shadow_location")),
            settings,
            external=is_external,
            owns_data=col("sets_purge"),
            location=col("target_location"),
        )
        ddl_issues = when(col("needs_shadow"), concat("repairs", "changes")).otherwise(
            array()
        )
        issues = concat(ddl_issues, issues)
        ddl_columns = (
            "definition",
            "shadow_location",
            "working_head",
            "working_properties",
        )
        plan_columns |= {name: col(name) for name in ddl_columns}

    passthrough_columns = [
        "route",
        "needs_transfer",
        "needs_shadow",
        "odd_partitions",
        *load_columns,
    ]
    passthrough_columns += ["twin_location", "twin_alike"]
    return P.record_decisions(
        tables,
        *passthrough_columns,
        issues=issues,
        drops_twin=drops_target,
        **plan_columns
    )


def _build_steps(settings: Settings) -> tuple[list[Step], list[Step]]:
    """Build the data preparation steps and the load steps. Each table runs only those for its route.

    An existing target table is dropped only after its replacement data is readable.
    """
    prepare_steps = []
    load_steps = []
    cleanup_steps = []
    if settings.strategy != Strategy.SQL:
        export_step, *import_steps = export_import_steps(
            settings, col("tbl_name"), RIGHT
        )
        prepare_steps += [
            *build_override_steps(LEFT, settings, export_step.when),
            export_step,
        ]
        load_steps += [
            *build_override_steps(RIGHT, settings, export_step.when),
            *import_steps,
        ]
    if settings.strategy != Strategy.EXPORT_IMPORT:
        staging_steps, cleanup_steps = _working_table_steps(settings)
        shadow = staging_table_name("SHADOW")
        table_name = col("tbl_name")
        prepare_steps += staging_steps
        load_steps.append(P.create_target_step())
        load_steps += build_load_steps(
            "LOAD_TARGET", RIGHT, shadow, table_name, settings, col("needs_shadow")
        )
    drop_steps = (
        P.drop_target_keep_data_steps(col("drops_twin")) if settings.sync else []
    )
    ownership_steps = P.ownership_steps(settings, when=col("tbl_id").isNotNull())
    return prepare_steps, [*drop_steps, *load_steps, *ownership_steps, *cleanup_steps]


def _working_table_steps(settings: Settings) -> tuple[list[Step], list[Step]]:
    """Build the setup and cleanup steps for the transfer and shadow tables."""
    transfer = staging_table_name("TRANSFER")
    shadow = staging_table_name("SHADOW")
    drop_transfer = statements.drop_table(transfer)
    drop_shadow = statements.drop_table(shadow)
    needs_transfer = col("needs_transfer")
    needs_shadow = col("needs_shadow")
    discovery_sql = statements.discover_partitions(shadow)
    needs_discovery = has_partition_columns() & (
        needs_transfer | (not settings.registers_partitions)
    )
    setup_steps = [
        Step("DROP_TRANSFER", LEFT, drop_transfer, needs_transfer),
        Step(
            "CREATE_TRANSFER",
            LEFT,
            T.to_statement(build_staging_ddl("TRANSFER")),
            needs_transfer,
        ),
        *build_load_steps(
            "LOAD_TRANSFER", LEFT, col("tbl_name"), transfer, settings, needs_transfer
        ),
        Step("DROP_SHADOW", RIGHT, drop_shadow, needs_shadow),
        Step(
            "CREATE_SHADOW",
            RIGHT,
            T.to_statement(build_staging_ddl("SHADOW")),
            needs_shadow,
        ),
        Step("REPAIR_SHADOW", RIGHT, discovery_sql, needs_shadow & needs_discovery),
    ]
    cleanup_steps = [
        Step("CLEAN_TRANSFER", LEFT, drop_transfer, needs_transfer, is_cleanup=True),
        Step("CLEAN_SHADOW", RIGHT, drop_shadow, needs_shadow, is_cleanup=True),
    ]
    return setup_steps, cleanup_steps


def export_import_steps(
    settings: Settings, source: Column, env: str, **markers: str
) -> list[Step]:
    """Build steps to export ``source`` on LEFT, import it on ``env`` as ``tbl_name`` and set its properties."""
    table_name = col("tbl_name")
    export_dir = col("working_dir")
    uses_export = col("route") == EXPORT_IMPORT
    is_external = rewriting.is_target_external(settings)
    property_values = (
        rewriting.build_target_properties(settings, is_external, col("sets_purge"))
        | markers
    )
    if TableProperty.PURGE in property_values and not settings.may_own_data:
        # IMPORT copies the source's properties, including the purge flag that grants data ownership.
        property_values[TableProperty.PURGE] = when(is_external, "false")
    table_properties = properties.of(property_values)
    import_sql = statements.import_table(
        table_name, export_dir, is_external, col("target_location")
    )
    return [
        Step("EXPORT", LEFT, statements.export_table(source, export_dir), uses_export),
        Step("IMPORT", env, import_sql, uses_export),
        Step(
            "MARK_IMPORT",
            env,
            statements.set_properties(table_name, table_properties),
            uses_export,
        ),
    ]
