"""Resolve each database's warehouse directories from its plan, falling back to global settings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat, left, length, lit, when

from lakeshift.errors import InvalidSettingsError
from lakeshift.functions import paths
from lakeshift.functions.conditions import case_when
from lakeshift.functions.text import format_template, is_blank, trimmed
from lakeshift.operators.joins import lookup_join
from lakeshift.settings import Settings, Warehouse
from lakeshift.sources.catalog import Catalog
from lakeshift.vocabulary import EXTERNAL_TABLE, LEFT


def target_database(settings: Settings) -> Column:
    """Return the target database name for the ``db_name`` column."""
    if settings.database_rename:
        return lit(settings.database_rename)
    return concat(lit(settings.database_prefix), "db_name")


def rename_database_folder(path: Column, settings: Settings) -> Column:
    """Rename the database directory in the path to match the target database name."""
    if not settings.database_rename and not settings.database_prefix:
        return path
    return paths.rename_database(path, col("db_name"), target_database(settings))


def _normalize_directory(raw_dir: Column) -> Column:
    """Normalize surrounding whitespace and slashes, and strip a trailing ``/<db_name>.db``."""
    directory = paths.ensure_leading_slash(
        paths.strip_trailing_slashes(trimmed(raw_dir))
    )
    db_suffix = format_template("/{db_name}.db")
    suffix_length = when(directory.endswith(db_suffix), length(db_suffix)).otherwise(0)
    return left(directory, length(directory) - suffix_length)


def read_plans(catalog: Catalog) -> DataFrame:
    """Read and normalize the warehouse plans, adding ``plan_problem`` (null for valid plans)."""
    raw_external = col("external_dir")
    raw_managed = col("managed_dir")
    external_dir = _normalize_directory(raw_external)
    managed_dir = _normalize_directory(raw_managed)
    problem = case_when(
        (is_blank(raw_external) | is_blank(raw_managed), "BLANK_DIRECTORY"),
        (external_dir == managed_dir, "SAME_DIRECTORY"),
    )
    return catalog.raw("warehouse_plans").withColumns(
        {
            "external_dir": external_dir,
            "managed_dir": managed_dir,
            "plan_problem": problem,
        }
    )


def find_unusable_plans(catalog: Catalog) -> DataFrame:
    """Return plans that are invalid or have no matching source database."""
    databases = catalog.databases(LEFT).select("db_name", "db_id")
    problem = when(col("db_id").isNull(), "NO_DATABASE").otherwise(col("plan_problem"))
    plans = read_plans(catalog).join(databases, "db_name", "left")
    return (
        plans.withColumn("plan_problem", problem)
        .dropna(subset="plan_problem")
        .drop("db_id")
    )


def _get_fallback_warehouse(settings: Settings) -> tuple[str, Warehouse] | None:
    candidates = {
        "GLOBAL": settings.warehouse,
        "ENVIRONMENT": settings.environment_warehouse,
    }
    return next(
        (
            (origin, warehouse)
            for origin, warehouse in candidates.items()
            if warehouse.is_complete
        ),
        None,
    )


def resolve_warehouses(catalog: Catalog, settings: Settings) -> DataFrame:
    """Return the source databases with their resolved external and managed locations.

    Adds ``plan_problem``, ``origin``, and the ``*_dir`` and ``*_home`` columns. Each ``*_home`` is
    the warehouse directory joined with the database's current directory name.
    """
    plans = read_plans(catalog).withColumn("has_plan", lit(True))
    problem = when(col("has_plan"), col("plan_problem")).otherwise("NO_PLAN")
    databases = catalog.databases(LEFT).join(plans, "db_name", "left")
    databases = databases.withColumn("plan_problem", problem).drop("has_plan")
    has_valid_plan = col("plan_problem").isNull()

    origin, fallback = _get_fallback_warehouse(settings) or (None, Warehouse("", ""))
    if origin is None and (unresolved_db := databases.filter(~has_valid_plan).first()):
        raise InvalidSettingsError(
            f"no valid plan and no warehouse directories for {unresolved_db.db_name}"
        )

    columns = {"origin": when(has_valid_plan, "PLAN").otherwise(origin)}
    for table_type, uri_column in (
        ("external", "location_uri"),
        ("managed", "managed_uri"),
    ):
        default_dir = "/" + getattr(fallback, f"{table_type}_dir").strip().strip("/")
        directory = when(has_valid_plan, col(f"{table_type}_dir")).otherwise(
            default_dir
        )
        db_dir_name = paths.last_segment(paths.normalize_location(col(uri_column)))
        columns[f"{table_type}_dir"] = directory
        columns[f"{table_type}_home"] = paths.join_path(
            directory, coalesce(db_dir_name, format_template("{db_name}.db"))
        )
    return databases.withColumns(columns)


def with_database_dirs(
    tables: DataFrame, catalog: Catalog, settings: Settings
) -> DataFrame:
    """Add ``home``, the target database directory for each table's ``table_type``."""
    database_dirs = resolve_warehouses(catalog, settings).select(
        "db_id", "external_home", "managed_home"
    )
    is_external = col("table_type") == EXTERNAL_TABLE
    database_dir = when(is_external, col("external_home")).otherwise(
        col("managed_home")
    )
    return (
        lookup_join(tables, database_dirs, ["db_id"], spread_by="tbl_name", how="left")
        .withColumn("home", rename_database_folder(database_dir, settings))
        .drop("external_home", "managed_home")
    )
