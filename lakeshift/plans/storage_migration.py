"""Plans for moving tables to their database directory on new storage within the same cluster.

RELOCATE  Copy the files, then point the table and each partition at the copies.
ARCHIVE   Copy the files, rename the old table as an archive, and create a new table.
REWRITE   Rename the old table, then create a new table and load it from the old one with a query.
"""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_if,
    get,
    isnull,
    lit,
    upper,
    when,
)

from lakeshift.definitions.rewriting import (
    build_target_ddl,
    true_or_null,
    repair_tables,
    source_owns_data,
)
from lakeshift.functions import paths, properties, statements
from lakeshift.functions.conditions import (
    case_when,
    null_as_false,
    true_condition_names,
)
from lakeshift.functions.numbers import exceeds_limit
from lakeshift.inventory.selection import select_tables
from lakeshift.locations.copy_plans import plan_copy_moves
from lakeshift.locations.translation import translate_aligned
from lakeshift.locations.warehouses import with_database_dirs
from lakeshift.operators.joins import lookup_join
from lakeshift.plans import plan as P
from lakeshift.plans.loads import build_load_steps, with_load_metadata
from lakeshift.settings import Settings, StorageMethod
from lakeshift.sources.catalog import TABLE_KEY, Catalog
from lakeshift.sources.scripts import ADD_PARTITION, Step, build_statements
from lakeshift.vocabulary import (
    EXTERNAL_TABLE,
    LEFT,
    MANAGED_TABLE,
    MOVED_SUFFIX,
    RIGHT,
    Action,
    TableKind,
    Phase,
    TableProperty,
)
from lakeshift.workspace import materialize

# Table metadata columns required to plan a file copy.
_FILE_COPY_COLUMNS = (
    "tbl_id",
    *TABLE_KEY,
    "kind",
    "owner_name",
    "skip_reason",
    "migrated_on",
    "table_type",
    "location",
    "home",
    "target_location",
    "outside_home",
)


def plan_storage_migration(catalog: Catalog, settings: Settings) -> P.Plan:
    planners = {
        StorageMethod.RELOCATE: _plan_relocation,
        StorageMethod.ARCHIVE: _plan_archiving,
        StorageMethod.REWRITE: _plan_rewrite,
    }
    return planners[settings.storage_method](catalog, settings)


def _is_external(settings: Settings) -> Column:
    """Return true for tables that are external, downgraded from ACID, or converted to Iceberg."""
    is_downgraded = (col("kind") == TableKind.ACID) & settings.downgrade_acid
    return (col("kind") == TableKind.EXTERNAL) | is_downgraded | settings.to_iceberg


def _resolve_table_locations(catalog: Catalog, settings: Settings) -> DataFrame:
    is_rewrite = settings.rewrites_storage
    tables = select_tables(
        catalog,
        settings.selection,
        counted=is_rewrite,
        measured=is_rewrite and settings.auto_tune,
    )
    ddl = col("ddl")
    tables = tables.withColumns(
        {
            "table_type": when(_is_external(settings), EXTERNAL_TABLE).otherwise(
                col("table_type")
            ),
            "migrated_on": properties.value(ddl, TableProperty.STORAGE_MIGRATED),
            "translated": properties.value(
                ddl, TableProperty.TRANSLATED_TO_EXTERNAL
            ).isNotNull(),
        }
    )
    resolved_tables = translate_aligned(
        with_database_dirs(tables, catalog, settings), catalog, settings
    )
    return resolved_tables.withColumnRenamed("new_location", "target_location")


def _resolve_copy_locations(
    catalog: Catalog, settings: Settings, *extra_columns: str
) -> tuple[DataFrame, DataFrame]:
    """Return (tables, partitions) with target locations and per-table partition issue counts."""
    tables = materialize(
        _resolve_table_locations(catalog, settings).select(
            *_FILE_COPY_COLUMNS, *extra_columns
        )
    )
    pending_tables = tables.filter(
        col("skip_reason").isNull() & col("migrated_on").isNull()
    )
    partitions = _resolve_partition_locations(pending_tables, catalog, settings)
    return _with_partition_issue_counts(tables, partitions), partitions


def _resolve_partition_locations(
    tables: DataFrame, catalog: Catalog, settings: Settings
) -> DataFrame:
    common_columns = ["tbl_id", *TABLE_KEY, "location", "target_location"]
    partitions = catalog.partitions_of(
        tables.select(*common_columns, "table_type", "home")
    )
    extra_columns = [
        "table_location",
        "part_id",
        "part_name",
        "new_location",
        "outside_home",
    ]
    return materialize(
        translate_aligned(partitions, catalog, settings).select(
            *common_columns, *extra_columns
        )
    )


def _with_partition_issue_counts(tables: DataFrame, partitions: DataFrame) -> DataFrame:
    is_nonstandard = ~paths.ends_with_segments(
        col("location"), col("tbl_name"), col("part_name")
    )
    aggregations = {
        "partition_count": count("*"),
        "untranslatable": count_if(col("new_location").isNull()),
        "odd_partitions": count_if(is_nonstandard),
        "partitions_outside": count_if("outside_home"),
    }
    issue_counts = partitions.groupBy("tbl_id").agg(
        *(expr.alias(name) for name, expr in aggregations.items())
    )
    return tables.join(issue_counts, "tbl_id", "left").fillna(0, list(aggregations))


def _location_issues() -> Column:
    return true_condition_names(
        ODD_PARTITIONS=col("odd_partitions") > 0,
        OUTSIDE_HOME=col("outside_home") | (col("partitions_outside") > 0),
    )


def _location_refusal_reason(settings: Settings) -> Column:
    is_strict = settings.strict and settings.storage_method == StorageMethod.RELOCATE
    return case_when(
        (col("untranslatable") > 0, "UNTRANSLATABLE"),
        (lit(is_strict), get(_location_issues(), 0)),
    )


def with_current_partitions(
    plan: P.Plan, catalog: Catalog, settings: Settings
) -> P.Plan:
    """Refresh a file copy plan with the partitions its ready tables have in a newer catalog.

    New partitions get the same validation as the original ones and can cause a table to be refused.
    """
    table_type = when(_is_external(settings), EXTERNAL_TABLE).otherwise(MANAGED_TABLE)
    ready_tables = plan.tables.filter(P.is_ready()).withColumn("table_type", table_type)
    partitions = _resolve_partition_locations(ready_tables, catalog, settings)
    tables_to_check = ready_tables.select(
        "tbl_id", *TABLE_KEY, lit(False).alias("outside_home")
    )
    issue_counts = _with_partition_issue_counts(tables_to_check, partitions)
    refused_tables = issue_counts.withColumn(
        "reason", _location_refusal_reason(settings)
    ).dropna(subset="reason")
    plan = plan.ending(refused_tables, Phase.ERROR)

    refreshed_plan = _build_file_copy_plan(plan.tables, partitions, settings)
    env = RIGHT if settings.flip else LEFT
    non_partition_statements = plan.statements.filter(isnull("part_name"))
    statements = non_partition_statements.unionByName(
        refreshed_plan.statements.withColumn("env", lit(env))
    )
    return replace(
        plan,
        statements=statements,
        partitions=refreshed_plan.partitions,
        moves=refreshed_plan.moves,
    )


def _already_migrated_reason(settings: Settings, by_location: bool = True) -> Column:
    target_database_dir = paths.prepend_namespace(
        col("home"), settings.target_namespace
    )
    return case_when(
        (col("migrated_on").isNotNull(), "FLAGGED"),
        (
            paths.is_under(col("location"), target_database_dir) & by_location,
            "ALREADY_THERE",
        ),
    )


def _build_file_copy_plan(
    tables: DataFrame, partitions: DataFrame, settings: Settings, *table_steps: Step
) -> P.Plan:
    ready_tables = tables.filter(P.is_ready())
    ready_partitions = lookup_join(
        partitions,
        ready_tables.select("tbl_id", "target_db"),
        ["tbl_id"],
        spread_by="part_name",
    )
    table_name, part_name, new_location = map(
        col, ("tbl_name", "part_name", "new_location")
    )
    partition_step = Step(
        "SET_LOCATION",
        LEFT,
        statements.set_location(table_name, new_location, part_name),
    )
    if settings.storage_method == StorageMethod.ARCHIVE:
        partition_step = Step(
            ADD_PARTITION,
            LEFT,
            statements.add_partition(table_name, part_name, new_location),
        )
    script = build_statements(ready_partitions, [partition_step])
    if table_steps:
        script = build_statements(ready_tables, table_steps).union(script)
    return P.Plan(
        tables,
        script,
        ready_partitions,
        plan_copy_moves(ready_tables, ready_partitions),
    )


def _plan_relocation(catalog: Catalog, settings: Settings) -> P.Plan:
    tables, partitions = _resolve_copy_locations(catalog, settings)
    refusal_reason = _location_refusal_reason(settings)
    migrated_reason = _already_migrated_reason(settings, by_location=False)
    tables = P.assign_actions(
        tables, settings, Action.ALTER_LOCATION, refusal_reason, migrated_reason
    )
    tables = P.record_decisions(
        tables, issues=_location_issues(), target_location=col("target_location")
    )
    set_location_sql = statements.set_location(col("tbl_name"), col("target_location"))
    return _build_file_copy_plan(
        tables, partitions, settings, Step("SET_LOCATION", LEFT, set_location_sql)
    )


def _plan_archiving(catalog: Catalog, settings: Settings) -> P.Plan:
    extra_columns = ("ddl", "buckets", "partition_columns", "is_purging", "translated")
    tables, partitions = _resolve_copy_locations(catalog, settings, *extra_columns)
    refusal_reason = case_when(
        (col("kind") == TableKind.ACID, "ACID_FILES"),
        (
            ~null_as_false(paths.last_segment(col("location")) == col("tbl_name")),
            "NAME_MISMATCH",
        ),
        otherwise=_location_refusal_reason(settings),
    )
    tables = P.assign_actions(
        tables,
        settings,
        Action.RECREATE,
        refusal_reason,
        _already_migrated_reason(settings),
    )
    nonstandard_count = col("odd_partitions")
    tables = _define_replacement_tables(
        tables,
        settings,
        [],
        true_condition_names(ODD_PARTITIONS=nonstandard_count > 0),
        odd_partitions=nonstandard_count,
    )

    table_name = col("tbl_name")
    # Make managed tables external first; otherwise the rename would move the folder being copied.
    is_managed = true_or_null(col("kind") == TableKind.MANAGED)
    external_properties = properties.of(
        {TableProperty.EXTERNAL: upper(is_managed), TableProperty.PURGE: is_managed}
    )
    steps = [
        Step(
            "PIN_FOLDER",
            LEFT,
            statements.set_properties(table_name, external_properties),
        ),
        *_table_swap_steps(settings),
    ]
    return _build_file_copy_plan(tables, partitions, settings, *steps)


def _plan_rewrite(catalog: Catalog, settings: Settings) -> P.Plan:
    limits = settings.limits
    partition_count = col("partition_count")
    is_acid = col("kind") == TableKind.ACID
    over_limit = when(is_acid, exceeds_limit(partition_count, limits.acid)).otherwise(
        exceeds_limit(partition_count, limits.sql)
    )
    tables = P.assign_actions(
        _resolve_table_locations(catalog, settings),
        settings,
        Action.RECREATE,
        when(over_limit, "TOO_MANY_PARTITIONS"),
        _already_migrated_reason(settings),
    )
    has_explicit_location = ~is_acid | _is_external(settings)
    tables = tables.withColumn(
        "target_location", when(has_explicit_location, col("target_location"))
    )
    tables, load_metadata_columns = with_load_metadata(tables, settings)
    issues = true_condition_names(
        OUTSIDE_HOME=has_explicit_location & col("outside_home")
    )
    tables = _define_replacement_tables(tables, settings, load_metadata_columns, issues)

    source = col("archive_name")
    target = col("tbl_name")
    load_steps = build_load_steps(
        "LOAD_TARGET", LEFT, source, target, settings, lit(True)
    )
    steps = _table_swap_steps(settings, *load_steps)
    return P.Plan(tables, build_statements(tables.filter(P.is_ready()), steps))


def _define_replacement_tables(
    tables: DataFrame,
    settings: Settings,
    extra_columns: list[str],
    issues: Column,
    **decision_columns: Column
) -> DataFrame:
    tables = build_target_ddl(
        repair_tables(tables, settings),
        settings,
        external=_is_external(settings),
        owns_data=source_owns_data() & settings.may_own_data,
        location=col("target_location"),
        markers={TableProperty.STORAGE_MIGRATED: settings.run_time},
    )
    return P.record_decisions(
        tables,
        "migrated_on",
        *extra_columns,
        issues=concat("repairs", "changes", issues),
        target_location=col("target_location"),
        unset_translated=col("translated"),
        archive_name=concat("tbl_name", lit(MOVED_SUFFIX)),
        definition=col("definition"),
        **decision_columns,
    )


def _table_swap_steps(settings: Settings, *load_steps: Step) -> list[Step]:
    """Return steps to rename the old table, create its replacement, and drop the old in cleanup."""
    table_name = col("tbl_name")
    archive_name = col("archive_name")
    # Unset this property first, or the warehouse moves the table's folder on rename.
    unset_sql = statements.unset_property(
        table_name, TableProperty.TRANSLATED_TO_EXTERNAL
    )
    return [
        Step("UNSET_TRANSLATED", LEFT, unset_sql, col("unset_translated")),
        Step("RENAME", LEFT, statements.rename_table(table_name, archive_name)),
        P.create_target_step(LEFT),
        *load_steps,
        *P.ownership_steps(settings, LEFT),
        Step(
            "DROP_ARCHIVE", LEFT, statements.drop_table(archive_name), is_cleanup=True
        ),
    ]
