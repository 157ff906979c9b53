"""Derive location mappings from current data locations and the warehouse plans."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    lit,
    when,
)

from lakeshift.functions import partitions, paths
from lakeshift.locations.warehouses import resolve_warehouses
from lakeshift.operators.joins import lookup_join
from lakeshift.settings import Settings
from lakeshift.sources.catalog import TABLE_KEY, Catalog
from lakeshift.vocabulary import EXTERNAL_TABLE, LEFT, NATIVE_KINDS
from lakeshift.workspace import materialize

BASE_FOLDER_KEY = ["db_name", "table_type", "source_dir"]


def find_base_folders(catalog: Catalog, level: int = 1) -> DataFrame:
    """Return one row per native source table and base folder that holds its data.

    The base folder is ``level`` levels above the table folder. A partition outside its table's
    folder is treated as having its own table folder and is counted in ``stray_partitions``.
    """
    tables = catalog.tables(LEFT, NATIVE_KINDS)
    tables = materialize(tables.select("tbl_id", *TABLE_KEY, "table_type", "location"))
    location = col("location")
    part_name = col("part_name")
    segments_to_drop = coalesce(partitions.key_count(part_name), lit(0)) + level
    return (
        catalog.folders_of(tables)
        .filter(part_name.isNull() | ~paths.is_under(location, col("table_location")))
        .withColumn("source_dir", paths.drop_last_segments(location, segments_to_drop))
        .groupBy(*BASE_FOLDER_KEY, "tbl_name")
        .agg(count(part_name).alias("stray_partitions"))
    )


def propose_mappings(catalog: Catalog, settings: Settings, level: int = 1) -> DataFrame:
    """Propose mappings that move each planned database's data into its warehouse folder.

    Returns (source_prefix, table_type, target_prefix, db_name). Managed tables may be converted
    during migration, so their folders also get an external target. Prefixes the user has already
    mapped for any table type are skipped.
    """
    database_dirs = resolve_warehouses(catalog, settings).filter(
        col("plan_problem").isNull()
    )
    database_dirs = database_dirs.select("db_name", "external_home", "managed_home")
    prefixes = (
        materialize(find_base_folders(catalog, level))
        .select(
            "db_name",
            "table_type",
            paths.path(col("source_dir")).alias("source_prefix"),
        )
        .filter(col("source_prefix") != "")
        .distinct()
    )
    is_external = col("table_type") == EXTERNAL_TABLE
    database_dir = when(is_external, col("external_home")).otherwise(
        col("managed_home")
    )
    table_types = array_distinct(array("table_type", lit(EXTERNAL_TABLE)))
    proposals = (
        lookup_join(prefixes, database_dirs, ["db_name"], spread_by="source_prefix")
        .filter(~paths.is_under(col("source_prefix"), database_dir))
        .withColumn("table_type", explode(table_types))
        .select(
            "source_prefix",
            "table_type",
            database_dir.alias("target_prefix"),
            "db_name",
        )
        .distinct()
    )
    user_prefixes = catalog.raw("location_map").select("source_prefix")
    return lookup_join(
        proposals,
        user_prefixes,
        ["source_prefix"],
        spread_by="db_name",
        how="left_anti",
    )


def merge_mappings(location_map: DataFrame, proposals: DataFrame) -> DataFrame:
    """Union user mappings with proposals, keeping the first of ``target_count`` sorted targets."""
    derived_mappings = proposals.groupBy("source_prefix", "table_type").agg(
        F.min("target_prefix").alias("target_prefix"),
        lit("AUTO").alias("origin"),
        count_distinct("target_prefix").alias("target_count"),
    )
    user_mappings = location_map.withColumns(
        {"origin": lit("USER"), "target_count": lit(1)}
    )
    return user_mappings.unionByName(derived_mappings)


def find_conflicting_prefixes(proposals: DataFrame) -> DataFrame:
    """Return proposals for prefixes shared by multiple databases; these need manual resolution."""
    conflicts = (
        proposals.groupBy("source_prefix")
        .agg(count_distinct("db_name").alias("database_count"))
        .filter(col("database_count") > 1)
    )
    return lookup_join(proposals, conflicts, ["source_prefix"], spread_by="db_name")
