"""The :class:`Plan` result type and helpers shared by all planners."""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, lit, struct

from lakeshift.definitions.rewriting import schema_checksum
from lakeshift.functions import ddl_text as T
from lakeshift.functions import properties, statements
from lakeshift.functions.conditions import case_when, null_as_false
from lakeshift.inventory.selection import skip_reason
from lakeshift.locations.warehouses import target_database
from lakeshift.operators.joins import lookup_join
from lakeshift.settings import Settings
from lakeshift.sources.catalog import TABLE_KEY, Catalog
from lakeshift.sources.scripts import Step
from lakeshift.vocabulary import LEFT, RIGHT, Action, TableKind, Phase, TableProperty
from lakeshift.workspace import materialize

# Table metadata columns retained in a plan, if the planner produced them.
_METADATA_COLUMNS = (
    "tbl_id",
    "db_name",
    "tbl_name",
    "kind",
    "owner_name",
    "location",
    "home",
    "partition_count",
    "file_count",
    "data_size",
    "twin_id",
    "twin_kind",
    "twin_purging",
    "selected",
    "action",
    "phase",
    "reason",
    "target_db",
)


@dataclass(frozen=True)
class Plan:
    #: One row per table, including skipped and rejected tables.
    tables: DataFrame
    #: Statement rows in the format described by :mod:`lakeshift.sources.scripts`.
    statements: DataFrame
    #: Partitions to register or relocate, each with its ``new_location``.
    partitions: DataFrame | None = None
    #: Directory copies from ``source_dir`` to ``final_dir``, run before each table's statements.
    moves: DataFrame | None = None
    #: Avro schema copies from ``schema_file`` to ``target_url``, also run before the statements.
    schema_files: DataFrame | None = None
    #: Additional findings keyed by name, written with the reports.
    findings: Mapping[str, DataFrame] = field(default_factory=dict)

    def ending(
        self, table_keys: DataFrame, phase: Phase, reason: str | None = None
    ) -> "Plan":
        """Return a plan with the given ready tables set to ``phase`` and their pending work removed.

        ``table_keys`` has db_name, tbl_name, and optional per-table ``error`` and ``reason`` columns.
        """
        defaults = {"reason": reason, "error": None}
        missing_columns = {
            name: lit(defaults[name]).cast("string")
            for name in defaults.keys() - table_keys.columns
        }
        final_status = F.max(struct(*defaults)).alias("_end")
        status_updates = (
            table_keys.withColumns(missing_columns)
            .groupBy(*TABLE_KEY)
            .agg(final_status)
        )
        should_finalize = is_ready() & col("_end").isNotNull()
        previous_error = col("error") if "error" in self.tables.columns else None
        status_columns = {
            "phase": F.when(should_finalize, phase).otherwise(col("phase")),
            "reason": F.when(should_finalize, col("_end.reason")).otherwise(
                col("reason")
            ),
            "error": F.when(should_finalize, col("_end.error")).otherwise(
                previous_error
            ),
        }
        joined_tables = self.tables.join(status_updates, TABLE_KEY, "left")
        tables = materialize(joined_tables.withColumns(status_columns).drop("_end"))
        finalized_tables = tables.filter(~is_ready())

        def exclude_finalized(
            df: DataFrame | None, join_keys: list[str]
        ) -> DataFrame | None:
            if df is None:
                return None
            return lookup_join(
                df,
                finalized_tables.select(join_keys),
                join_keys,
                spread_by="part_name",
                how="left_anti",
            )

        return replace(
            self,
            tables=tables,
            statements=exclude_finalized(self.statements, TABLE_KEY),
            partitions=exclude_finalized(self.partitions, ["tbl_id"]),
            moves=exclude_finalized(self.moves, TABLE_KEY),
        )


@cache
def is_ready() -> Column:
    return null_as_false(col("phase") == Phase.CALCULATED_SQL)


@cache
def has_twin() -> Column:
    return col("twin_id").isNotNull()


@cache
def twin_is_alike() -> Column:
    """Check whether the target schema matches the source or was derived from it by an earlier run."""
    source_fingerprint = col("fingerprint")
    target_fingerprint = col("twin_fingerprint")
    return null_as_false(
        (source_fingerprint == target_fingerprint)
        | (col("twin_seal") == schema_checksum(source_fingerprint, target_fingerprint))
    )


def pair_tables_for_sync(
    tables: DataFrame, catalog: Catalog, settings: Settings
) -> DataFrame:
    """Pair source and target tables, including tables that exist only on the target.

    A pair is skipped unless both tables match the selection.
    """
    paired_tables = catalog.with_twins(tables, "full")
    source_databases = catalog.databases(LEFT).select("db_name")
    paired_tables = lookup_join(
        paired_tables,
        source_databases,
        ["db_name"],
        spread_by="tbl_name",
        how="left_semi",
    )
    target_skip_reason = skip_reason(settings.selection, col("twin_kind"))
    reason = case_when(
        (col("tbl_id").isNull(), target_skip_reason),
        (col("skip_reason").isNotNull(), col("skip_reason")),
        (target_skip_reason.isNotNull(), "TARGET_KIND"),
    )
    return paired_tables.withColumn("skip_reason", reason)


def assign_actions(
    tables: DataFrame,
    settings: Settings,
    action: Column | str,
    refusal: Column | None = None,
    done_before: Column | None = None,
) -> DataFrame:
    """Add action, phase, reason, target_db and ``selected`` to tables with a ``skip_reason`` column.

    A non-null ``refusal`` puts a table in the ERROR phase without affecting other tables. Already
    migrated tables (non-null ``done_before``) are skipped like unselected ones, so reruns succeed.
    """
    effective_skip_reason = coalesce("skip_reason", lit(done_before))
    reason = col("reason")
    phase = case_when(
        (effective_skip_reason.isNotNull(), None),
        (reason.isNotNull(), Phase.ERROR),
        otherwise=Phase.CALCULATED_SQL,
    )
    column_updates = {
        "phase": phase,
        "selected": col("skip_reason").isNull(),
        "target_db": target_database(settings),
    }
    if "ddl" in tables.columns:
        # Rewriting null DDL costs nothing, so null it out for tables that aren't ready.
        column_updates["ddl"] = F.when(reason.isNull(), col("ddl"))
    return (
        tables.withColumn(
            "action",
            F.when(effective_skip_reason.isNull(), action).otherwise(Action.SKIP),
        )
        .withColumn("reason", coalesce(effective_skip_reason, lit(refusal)))
        .withColumns(column_updates)
    )


def record_decisions(
    tables: DataFrame,
    *extra_columns: str,
    issues: Column | None = None,
    **planned_values
) -> DataFrame:
    """Materialize the planning decisions: common metadata, ``extra_columns`` and ``issues``.

    Keyword arguments describe planned work, so their columns are null unless the table is ready.
    """
    metadata_columns = [name for name in _METADATA_COLUMNS if name in tables.columns]
    issues = coalesce(F.when(is_ready(), issues), array()).cast("array<string>")
    planned_columns = [
        F.when(is_ready(), value).alias(name) for name, value in planned_values.items()
    ]
    return materialize(
        tables.select(
            *metadata_columns, *extra_columns, issues.alias("issues"), *planned_columns
        )
    )


def create_target_step(env: str = RIGHT, when: Column | None = None) -> Step:
    return Step("CREATE_TARGET", env, T.to_statement(col("definition")), when)


def drop_target_keep_data_steps(when: Column) -> list[Step]:
    """Build steps that drop the target table but keep its files, which the source may share."""
    table_name = col("tbl_name")
    external_properties = properties.of(
        {TableProperty.EXTERNAL: "TRUE", TableProperty.PURGE: "false"}
    )
    make_external = statements.set_properties(table_name, external_properties)
    unset_purge = statements.unset_property(table_name, TableProperty.PURGE)
    return [
        Step(
            "MAKE_EXTERNAL",
            RIGHT,
            make_external,
            when & (col("twin_kind") == TableKind.MANAGED),
        ),
        Step("UNSET_PURGE", RIGHT, unset_purge, when & col("twin_purging")),
        Step("DROP_TARGET", RIGHT, statements.drop_table(table_name), when),
    ]


def ownership_steps(
    settings: Settings, env: str = RIGHT, when: Column | None = None
) -> list[Step]:
    """Build steps that copy the source owner to a new table. Legacy clusters lack SET OWNER."""
    if not settings.transfer_ownership or settings.legacy_target:
        return []
    sql = statements.set_owner(col("tbl_name"), col("owner_name"))
    return [Step("SET_OWNER", env, sql, when)]
