"""Generate DDL to set up databases before table migration, or to drop them for a reset."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, struct, when

from lakeshift.comparison.parameters import merge_parameters, build_upsert_statements
from lakeshift.functions import paths, statements
from lakeshift.inventory.hazards import (
    find_databases_containing_source_data,
    find_purge_hazards,
)
from lakeshift.locations.warehouses import (
    resolve_warehouses,
    target_database,
    rename_database_folder,
)
from lakeshift.settings import (
    SINGLE_CLUSTER_STRATEGIES,
    RELOCATING_STRATEGIES,
    Settings,
    Strategy,
)
from lakeshift.sources.catalog import Catalog
from lakeshift.sources.scripts import Step, build_statements
from lakeshift.vocabulary import LEFT, RIGHT

# Maps each step name to the database's (current location column, planned location column).
_LOCATION_COLUMNS = {
    "LOCATION": ("location_uri", "external_home"),
    "MANAGEDLOCATION": ("managed_uri", "managed_home"),
}


def build_database_statements(catalog: Catalog, settings: Settings) -> DataFrame:
    """Build statements that create each selected database if missing and apply the settings.

    Aligned runs and storage migrations take locations from the warehouse plans, and dumps preserve
    the source locations. Otherwise a new database uses its cluster's defaults.
    """
    strategy = settings.strategy
    db_name = col("target_db")
    env = LEFT if strategy in SINGLE_CLUSTER_STRATEGIES else RIGHT
    is_aligned = settings.align_locations and strategy in RELOCATING_STRATEGIES
    is_aligned |= strategy == Strategy.STORAGE_MIGRATION
    is_dump = strategy == Strategy.DUMP

    databases = (
        resolve_warehouses(catalog, settings) if is_aligned else catalog.databases(LEFT)
    )
    existing_dbs = catalog.databases(env).filter(lit(not is_dump))
    existing_dbs = existing_dbs.select(
        col("db_name").alias("target_db"), struct("*").alias("present")
    )
    databases = databases.withColumn("target_db", target_database(settings))
    databases = databases.join(existing_dbs, "target_db", "left")

    create_sql = statements.create_database(db_name, col("db_comment"))
    steps = [Step("CREATE", env, create_sql, col("present").isNull())]
    for step_name, (current_col, planned_col) in _LOCATION_COLUMNS.items():
        is_managed = step_name == "MANAGEDLOCATION"
        if not (is_aligned or is_dump) or (is_managed and settings.legacy_target):
            continue
        new_location = paths.normalize_location(col(current_col))
        if is_aligned:
            new_location = paths.prepend_namespace(
                rename_database_folder(col(planned_col), settings),
                settings.target_namespace,
            )
        location_changed = ~paths.normalize_location(
            col("present")[current_col]
        ).eqNullSafe(new_location)
        steps.append(
            Step(
                step_name,
                env,
                statements.set_database_location(db_name, new_location, is_managed),
                location_changed,
            )
        )
    if settings.transfer_ownership and not settings.legacy_target:
        set_owner_sql = statements.set_database_owner(db_name, col("owner_name"))
        steps.append(Step("OWNER", env, set_owner_sql, col("owner_type") == "USER"))

    script = build_statements(databases, steps)
    if settings.copy_database_parameters and env == RIGHT:
        merged_params = merge_parameters(catalog, settings)
        script = script.union(
            build_upsert_statements(merged_params, settings, first_seq=len(steps) + 1)
        )
    return filter_databases(script, settings)


def plan_reset(catalog: Catalog, settings: Settings) -> DataFrame:
    """Build the ``statement`` that drops each selected database from the target.

    The statement is null if the database has ``hazardous_tables``: tables that own a directory
    containing source data, as a linked table might. Dropping a database also deletes its own
    directories, so the statement is also null if they contain source data (``holds_source_data``).
    """
    source_dbs = catalog.narrowed(settings.selection.databases).databases(LEFT)
    target_db_names = (
        filter_databases(source_dbs, settings)
        .select(target_database(settings))
        .toDF("db_name")
    )
    hazards = find_purge_hazards(catalog).filter(
        (col("env") == RIGHT) & (col("other_side_victims") > 0)
    )
    hazard_counts = hazards.groupBy("db_name").agg(count("*").alias("hazardous_tables"))
    dbs_with_source_data = find_databases_containing_source_data(catalog).withColumn(
        "holds_source_data", lit(True)
    )
    is_safe = (col("hazardous_tables") == 0) & ~col("holds_source_data")
    return (
        target_db_names.join(catalog.databases(RIGHT), "db_name", "left_semi")
        .join(hazard_counts, "db_name", "left")
        .join(dbs_with_source_data, "db_name", "left")
        .fillna({"hazardous_tables": 0, "holds_source_data": False})
        .withColumn(
            "statement", when(is_safe, statements.drop_database(col("db_name")))
        )
    )


def filter_databases(df: DataFrame, settings: Settings) -> DataFrame:
    pattern = settings.selection.database_pattern
    return df.filter(col("db_name").rlike(pattern)) if pattern else df
