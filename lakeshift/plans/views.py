"""Plans for migrating views after their underlying tables have been migrated."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    collect_list,
    inline,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from lakeshift.functions import statements
from lakeshift.functions.conditions import case_when, true_condition_names
from lakeshift.inventory.dependencies import (
    REFERENCE_KEYS,
    extract_table_references,
    assign_view_waves,
)
from lakeshift.inventory.selection import select_tables
from lakeshift.operators.joins import lookup_join
from lakeshift.plans import plan as P
from lakeshift.settings import Settings
from lakeshift.sources.catalog import TABLE_KEY, Catalog
from lakeshift.sources.scripts import Step, build_statements
from lakeshift.vocabulary import RIGHT, Action, TableKind
from lakeshift.workspace import materialize


def plan_views(catalog: Catalog, settings: Settings) -> P.Plan:
    """Plan creating each view on the target from its unmodified source DDL.

    An existing view with the same name is replaced, but a table never is. The plan's tables include
    ``reference_count`` and ``missing``, which lists the dependencies that are neither on the target
    nor among the views selected for this run.
    """
    is_selected = col("skip_reason").isNull()
    tables = select_tables(catalog, settings.selection).select(
        "tbl_id",
        *TABLE_KEY,
        "kind",
        "owner_name",
        "skip_reason",
        when(is_selected, col("ddl")).alias("ddl"),
        when(is_selected, extract_table_references(col("ddl"))).alias("reads"),
    )
    tables = materialize(tables)
    missing_dependencies = _find_missing_dependencies(
        tables.filter(is_selected), catalog
    )
    tables = catalog.with_twins(
        tables.join(missing_dependencies, "tbl_id", "left")
    ).withColumns(
        {
            "reference_count": array_size("reads"),
            "missing": coalesce("missing", array()),
        }
    )
    action = case_when(
        (~P.has_twin(), Action.CREATE),
        (col("twin_kind") == TableKind.VIEW, Action.REPLACE),
        otherwise=Action.LEAVE,
    )
    tables = P.record_decisions(
        P.assign_actions(
            tables, settings, action, when(col("action") == Action.LEAVE, "EXISTS")
        ),
        "reference_count",
        "missing",
        issues=true_condition_names(
            AS_PRINTED=lit(True), READS_MISSING_TABLE=size("missing") > 0
        ),
        drops_twin=P.has_twin(),
        definition=col("ddl"),
    )
    drop_step = Step(
        "DROP_TARGET", RIGHT, statements.drop_view(col("tbl_name")), col("drops_twin")
    )
    script = build_statements(
        tables.filter(P.is_ready()), [drop_step, P.create_target_step()]
    )
    if settings.order_views:
        script = script.join(
            assign_view_waves(catalog).select(*TABLE_KEY, "wave"), TABLE_KEY, "left"
        )
    return P.Plan(tables, script)


def _find_missing_dependencies(views: DataFrame, catalog: Catalog) -> DataFrame:
    """Return (tbl_id, missing) for each view with missing dependencies.

    Each collected list is bounded by the number of references in a single view definition.
    """
    target_tables = catalog.named_tables.filter(col("env") == RIGHT)
    available_tables = (
        target_tables.select(*TABLE_KEY)
        .union(views.select(*TABLE_KEY))
        .toDF(*REFERENCE_KEYS)
    )
    references = views.select("tbl_id", inline("reads"))
    return (
        lookup_join(
            references,
            available_tables,
            REFERENCE_KEYS,
            spread_by="tbl_id",
            how="left_anti",
        )
        .groupBy("tbl_id")
        .agg(sort_array(collect_list(struct(*REFERENCE_KEYS))).alias("missing"))
    )
