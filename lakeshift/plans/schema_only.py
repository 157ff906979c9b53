"""Recreate tables on the target without moving data, as a one-time migration or a recurring sync."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    isnotnull,
    isnull,
    lit,
    when,
)

from lakeshift.definitions.rewriting import build_target_ddl, repair_tables
from lakeshift.functions import paths, statements
from lakeshift.functions.conditions import (
    case_when,
    null_as_false,
    true_condition_names,
)
from lakeshift.inventory.selection import select_tables
from lakeshift.locations.copy_plans import (
    split_into_hops,
    plan_copy_moves,
    find_move_collisions,
)
from lakeshift.locations.translation import (
    as_external,
    assign_target_locations,
    translate,
)
from lakeshift.plans import plan as P
from lakeshift.settings import Settings
from lakeshift.sources.catalog import TABLE_KEY, Catalog, has_partition_columns
from lakeshift.sources.scripts import ADD_PARTITION, Step, build_statements
from lakeshift.vocabulary import NATIVE_KINDS, PLAIN_KINDS, RIGHT, Action, TableKind
from lakeshift.workspace import materialize


def plan_schema_only(catalog: Catalog, settings: Settings) -> P.Plan:
    """Plan the DDL to create each table at its target location and register its partitions.

    Managed tables become external tables that own their data. A sync keeps a standby cluster up to
    date: its tables never own their data, and dropping them keeps the data files.
    """
    catalog = catalog.with_stored_partitions()
    tables = assign_target_locations(
        select_tables(catalog, settings.selection), catalog, settings
    )
    tables = _with_partition_summary(tables, catalog, settings)
    if settings.sync:
        tables = P.pair_tables_for_sync(tables, catalog, settings)
    else:
        tables = catalog.with_twins(tables)
    tables = _define_target_tables(
        P.assign_actions(
            tables, settings, _choose_action(settings), _refusal_reason(settings)
        ),
        settings,
    )

    ready_tables = tables.filter(P.is_ready())
    partitions = materialize(_partitions_to_add(ready_tables, catalog, settings))
    add_sql = statements.add_partition(
        *map(col, ("tbl_name", "part_name", "new_location"))
    )
    table_steps = [
        *(P.drop_target_keep_data_steps(col("drops_twin")) if settings.sync else []),
        P.create_target_step(),
        *P.ownership_steps(settings, when=col("definition").isNotNull()),
    ]
    script = build_statements(ready_tables, table_steps).union(
        build_statements(partitions, [Step(ADD_PARTITION, RIGHT, add_sql)])
    )
    if not (settings.plan_file_copies or settings.staging_storage):
        return P.Plan(tables, script, partitions)
    hops = split_into_hops(plan_copy_moves(ready_tables, partitions), settings)
    findings = {"shared_targets": find_move_collisions(ready_tables, partitions)}
    return P.Plan(tables, script, partitions, hops, findings=findings)


def _with_partition_summary(
    tables: DataFrame, catalog: Catalog, settings: Settings
) -> DataFrame:
    """Add ``partition_count``, and set ``partition_fault`` if any partition location can't be resolved."""
    summary = catalog.partitions.groupBy("tbl_id").agg(
        count("*").alias("partition_count"),
        when(count("location") < count("*"), "UNKNOWN_LOCATION").alias(
            "partition_fault"
        ),
    )
    if settings.align_locations:
        alignment_errors = _find_alignment_errors(tables, catalog, settings)
        summary = summary.drop("partition_fault").join(
            alignment_errors, "tbl_id", "left"
        )
    return (
        tables.drop("partition_count")
        .join(summary, "tbl_id", "left")
        .fillna(0, "partition_count")
    )


def _find_alignment_errors(
    tables: DataFrame, catalog: Catalog, settings: Settings
) -> DataFrame:
    """Return (tbl_id, partition_fault) for tables with a partition whose location can't be aligned.

    Partitions under the table directory resolve to a path under ``home`` even without a mapping,
    so only the others are looked up.
    """
    table_locations = materialize(
        tables.select("tbl_id", *TABLE_KEY, "table_type", "location", "home")
    )
    has_default_location = paths.is_under(
        col("location"), col("table_location")
    ) & isnotnull("home")
    partitions_to_check = catalog.partitions_of(table_locations).filter(
        ~null_as_false(has_default_location)
    )
    unresolved = translate(partitions_to_check, catalog, settings).filter(
        isnull("new_location")
    )
    return unresolved.select(
        "tbl_id", lit("UNTRANSLATABLE").alias("partition_fault")
    ).distinct()


def _choose_action(settings: Settings) -> Column:
    if not settings.sync:
        keep_existing = P.has_twin() & (not settings.create_if_not_exists)
        return when(keep_existing, Action.LEAVE).otherwise(Action.CREATE)
    # An ACID table can't be dropped without deleting its data files, so a sync never drops one.
    target_is_acid = col("twin_kind") == TableKind.ACID
    is_partitioned = (col("partition_count") > 0) | has_partition_columns()
    return case_when(
        (~P.has_twin(), Action.CREATE),
        (target_is_acid, Action.LEAVE),
        (col("tbl_id").isNull(), Action.DROP),
        (P.twin_is_alike() & is_partitioned, Action.AMEND_PARTS),
        (P.twin_is_alike() | col("twin_purging"), Action.LEAVE),
        otherwise=Action.REPLACE,
    )


def _refusal_reason(settings: Settings) -> Column:
    leave_reason = "EXISTS"
    if settings.sync:
        leave_reason = when(P.twin_is_alike(), "UP_TO_DATE").otherwise("TARGET_PURGES")
    # Derived mappings preserve the directory name, so it must match the table name to map correctly.
    name_mismatch = ~null_as_false(
        paths.last_segment(col("location")) == col("tbl_name")
    )
    mismatch_reason = when(
        name_mismatch & settings.derive_location_map, "NAME_MISMATCH"
    )
    return case_when(
        (col("action") == Action.LEAVE, leave_reason),
        (
            col("kind").isin(*PLAIN_KINDS),
            mismatch_reason.otherwise(col("partition_fault")),
        ),
    )


def _define_target_tables(tables: DataFrame, settings: Settings) -> DataFrame:
    kind = col("kind")
    action = col("action")
    source_ddl = col("ddl")
    needs_create = action.isin(Action.CREATE, Action.REPLACE)
    is_native = kind.isin(*NATIVE_KINDS)
    owns_data = (kind == TableKind.MANAGED) & (
        settings.may_own_data and not settings.sync
    )
    tables = tables.withColumns(
        {
            "as_printed": when(needs_create & ~is_native, source_ddl),
            "ddl": when(needs_create & is_native, source_ddl),
        }
    )
    tables = build_target_ddl(
        repair_tables(tables, settings),
        settings,
        external=kind != TableKind.ACID,
        owns_data=owns_data,
        location=col("target_location"),
        sealed=True,
    )
    is_outside_home = col("outside_home") if settings.align_locations else lit(False)
    ddl_issues = concat(
        "repairs", "changes", true_condition_names(OUTSIDE_HOME=is_outside_home)
    )
    return P.record_decisions(
        tables,
        issues=when(
            needs_create, when(is_native, ddl_issues).otherwise(lit(["AS_PRINTED"]))
        ),
        target_location=col("target_location"),
        sets_purge=when(needs_create, owns_data),
        drops_twin=action.isin(Action.DROP, Action.REPLACE),
        definition=coalesce("definition", "as_printed"),
    )


def _partitions_to_add(
    ready_tables: DataFrame, catalog: Catalog, settings: Settings
) -> DataFrame:
    """Return the ready tables' partitions with new locations, excluding those retained on the target."""
    retained_target_id = when(~col("drops_twin"), col("twin_id")).alias("twin_id")
    table_columns = ["tbl_id", *TABLE_KEY, "target_db", "location", "target_location"]
    table_columns += ["home"] if settings.align_locations else []
    parent_tables = ready_tables.filter(col("kind").isin(*PLAIN_KINDS)).select(
        *table_columns, retained_target_id
    )
    partitions = catalog.partitions_of(as_external(parent_tables))
    if settings.sync or settings.create_if_not_exists:
        existing_partitions = catalog.partition_names.select(
            "tbl_id", "part_name"
        ).toDF("holder", "held")
        # Fall back to the source table ID when there is no target table, to avoid skew on null join keys.
        same_table = (coalesce("twin_id", "tbl_id") == col("holder")) & P.has_twin()
        exists_on_target = same_table & (col("part_name") == col("held"))
        partitions = partitions.join(existing_partitions, exists_on_target, "left_anti")
    translated = translate(partitions, catalog, settings)
    return translated.select(
        *table_columns, "table_location", "part_id", "part_name", "new_location"
    )
