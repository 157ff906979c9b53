"""Plans for target tables on source storage: link, transfer data ownership, or convert links."""

from pyspark.sql.functions import coalesce, col, concat, lit, when

from lakeshift.definitions.rewriting import (
    build_target_ddl,
    true_or_null,
    repair_tables,
)
from lakeshift.functions import edits, properties, statements
from lakeshift.functions.conditions import (
    case_when,
    null_as_false,
    true_condition_names,
)
from lakeshift.inventory.selection import select_tables
from lakeshift.locations.translation import assign_target_locations
from lakeshift.plans import plan as P
from lakeshift.plans import registration
from lakeshift.settings import Settings, Strategy
from lakeshift.sources.catalog import Catalog, has_partition_columns
from lakeshift.sources.scripts import Step, build_statements
from lakeshift.vocabulary import NATIVE_KINDS, RIGHT, Action, TableKind, TableProperty


def _partition_discovery_step() -> Step:
    sql = statements.discover_partitions(col("tbl_name"))
    return Step("DISCOVER_PARTITIONS", RIGHT, sql, col("discovers_partitions"))


def plan_shared_storage(catalog: Catalog, settings: Settings) -> P.Plan:
    """Plan external target tables that point at the source locations, without moving any files.

    LINKED tables never own the data, so they are safe to drop after testing. COMMON tables take
    ownership unless ``read_only`` or ``no_purge`` is set. Partitions are discovered or, with
    ``register_partitions``, added explicitly at their actual locations.
    """
    is_linked = settings.strategy == Strategy.LINKED
    tables = catalog.with_twins(
        select_tables(catalog, settings.selection, counted=is_linked)
    )
    should_register = settings.registers_partitions
    placements = (
        registration.classify_partition_locations(tables, catalog)
        if should_register
        else None
    )
    tables = registration.with_placement_counts(tables, placements)
    is_acid = col("kind") == TableKind.ACID
    target_matches = P.twin_is_alike()
    can_replace = ~target_matches & ~col("twin_purging") & settings.sync
    action = case_when(
        (is_acid, Action.NOTHING),
        (~P.has_twin(), Action.CREATE),
        (can_replace, Action.REPLACE),
        otherwise=Action.LEAVE,
    )
    leave_reason = when(~target_matches, "TARGET_PURGES") if settings.sync else "EXISTS"
    refusal_reason = case_when(
        (is_acid, "INELIGIBLE"),
        (col("action") == Action.LEAVE, leave_reason),
        (col("unknown_partitions") > 0, "UNKNOWN_LOCATION"),
    )
    tables = P.assign_actions(tables, settings, action, refusal_reason)

    should_create = col("action").isin(Action.CREATE, Action.REPLACE)
    owns_data = lit(settings.may_own_data and not is_linked)
    should_discover = (
        col("is_partitioned") if is_linked else has_partition_columns()
    ) & (not should_register)
    tables = repair_tables(
        tables.withColumn("ddl", when(should_create, col("ddl"))), settings
    )
    tables = build_target_ddl(
        tables, settings, external=lit(True), owns_data=owns_data, sealed=True
    )
    warnings = true_condition_names(
        STANDARD_PARTITIONS_ONLY=should_discover, ODD_PLACES=col("odd_partitions") > 0
    )
    tables = P.record_decisions(
        tables,
        "odd_partitions",
        issues=when(should_create, concat("repairs", "changes", warnings)),
        target_location=when(should_create, col("location")),
        sets_purge=when(should_create, owns_data),
        discovers_partitions=when(should_create, should_discover),
        drops_twin=col("action") == Action.REPLACE,
        definition=col("definition"),
    )
    steps = [
        *P.drop_target_keep_data_steps(col("drops_twin")),
        P.create_target_step(),
        *P.ownership_steps(settings, when=should_create),
        _partition_discovery_step(),
    ]
    ready_tables = tables.filter(P.is_ready())
    script = build_statements(ready_tables, steps)
    if not should_register:
        return P.Plan(tables, script)
    partitions = registration.partitions_to_register(
        placements, ready_tables.filter(should_create)
    )
    add_statements = registration.build_add_partition_statements(
        partitions, col("tbl_name"), settings
    )
    return P.Plan(
        tables,
        script.union(add_statements),
        partitions,
        findings={"partition_placements": placements},
    )


def plan_convert_linked(catalog: Catalog, settings: Settings) -> P.Plan:
    """Plan repointing linked tables to target storage after their files have been copied there.

    Unpartitioned tables get a new location. Partitioned tables are dropped and recreated, which is
    faster than altering every partition; purge is disabled first so the drop deletes no files.
    """
    tables = catalog.with_twins(
        select_tables(catalog, settings.selection, counted=True)
    )
    has_native_target = null_as_false(col("twin_kind").isin(*NATIVE_KINDS))
    refusal_reason = case_when(
        (~has_native_target, "MISSING"), (col("kind") == TableKind.ACID, "INELIGIBLE")
    )
    action = case_when(
        (refusal_reason.isNotNull(), Action.NOTHING),
        (col("is_partitioned"), Action.RECREATE),
        otherwise=Action.ALTER_LOCATION,
    )
    should_recreate, should_alter = (
        col("action") == a for a in (Action.RECREATE, Action.ALTER_LOCATION)
    )
    existing_ddl = col("twin_ddl")
    new_location = col("target_location")
    was_managed = case_when(
        (should_recreate, col("kind") == TableKind.MANAGED),
        otherwise=properties.is_true(existing_ddl, TableProperty.LEGACY_MANAGED),
    )
    tables = P.assign_actions(tables, settings, action, refusal_reason).withColumns(
        {
            "was_linked": has_native_target
            & null_as_false(col("location") == col("twin_location")),
            "moves_from": when(should_alter, col("twin_location")).otherwise(
                col("location")
            ),
            "sets_purge": was_managed & settings.may_own_data,
            "ddl": when(should_recreate, col("ddl")),
            "twin_ddl": when(should_alter, existing_ddl),
        }
    )
    tables = repair_tables(
        assign_target_locations(tables, catalog, settings, "moves_from"), settings
    )
    owns_data = col("sets_purge")
    tables = build_target_ddl(
        tables,
        settings,
        external=lit(True),
        owns_data=owns_data,
        location=new_location,
        sealed=True,
    )

    purge_property = {TableProperty.PURGE: true_or_null(owns_data)}
    altered_ddl = edits.set_location(
        edits.set_properties(existing_ddl, purge_property), new_location
    )
    tables = P.record_decisions(
        tables,
        "was_linked",
        issues=when(
            should_recreate,
            concat("repairs", "changes", lit(["STANDARD_PARTITIONS_ONLY"])),
        ),
        target_location=new_location,
        sets_purge=owns_data,
        discovers_partitions=should_recreate,
        drops_twin=should_recreate,
        definition=coalesce("definition", altered_ddl),
    )
    table_name = col("tbl_name")
    steps = [
        *P.drop_target_keep_data_steps(should_recreate),
        P.create_target_step(when=should_recreate),
        *P.ownership_steps(settings, when=should_recreate),
        _partition_discovery_step(),
        Step(
            "SET_LOCATION",
            RIGHT,
            statements.set_location(table_name, new_location),
            should_alter,
        ),
        # Enable purge only after the table no longer points at the source files.
        Step(
            "SET_PURGE",
            RIGHT,
            statements.set_properties(table_name, properties.of(purge_property)),
            should_alter,
        ),
    ]
    return P.Plan(tables, build_statements(tables.filter(P.is_ready()), steps))
