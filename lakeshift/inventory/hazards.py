"""Detection of tables that would delete other tables' data if dropped."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, explode, when

from lakeshift.functions import paths
from lakeshift.functions.text import format_template
from lakeshift.operators.joins import lookup_join
from lakeshift.operators.prefixes import join_enclosing_folders
from lakeshift.sources.catalog import Catalog
from lakeshift.vocabulary import LEFT, NATIVE_KINDS, RIGHT, TableKind
from lakeshift.workspace import materialize


def find_purge_hazards(catalog: Catalog) -> DataFrame:
    """Find managed or purge-enabled tables whose folder contains other tables or their partitions.

    Owners are never joined to the affected tables, since n tables sharing a folder would produce
    n^2 pairs. Each owned folder is aggregated once, and each owner is then excluded from the result.
    """
    tables = materialize(
        catalog.tables(kinds=NATIVE_KINDS).select(
            "tbl_id",
            "env",
            "db_name",
            "tbl_name",
            "location",
            format_template("{env}:{db_name}.{tbl_name}").alias("label"),
            ((col("kind") != TableKind.EXTERNAL) | col("is_purging")).alias("is_owner"),
        )
    )
    owners = tables.filter("is_owner").withColumnRenamed("location", "folder")
    summary = _summarize_shared_folders(
        _find_tables_in_folders(catalog, tables, owners.select("folder").distinct())
    )

    table_count = col("residents")
    left_count = col("on_left")
    first_label = col("first_label")
    other_env_count = when(col("env") == LEFT, table_count - left_count).otherwise(
        left_count
    )
    first_other_label = when(
        first_label == col("label"), col("second_label")
    ).otherwise(first_label)
    return lookup_join(owners, summary, ["folder"], spread_by="tbl_id").select(
        "env",
        "db_name",
        "tbl_name",
        col("folder").alias("table_location"),
        (table_count - 1).alias("victim_count"),
        other_env_count.alias("other_side_victims"),
        first_other_label.alias("first_victim"),
    )


def find_databases_containing_source_data(catalog: Catalog) -> DataFrame:
    """Return the ``db_name`` of each target database whose folders contain source table data."""
    db_locations = array(
        *(paths.normalize_location(col(uri)) for uri in ("location_uri", "managed_uri"))
    )
    db_folders = (
        catalog.databases(RIGHT)
        .select("db_name", explode(db_locations).alias("folder"))
        .dropna()
    )
    tables = materialize(
        catalog.tables(LEFT, NATIVE_KINDS).select("tbl_id", "location")
    )
    data_locations = catalog.folders_of(tables).select("location")
    matches = join_enclosing_folders(
        data_locations, "location", db_folders.select("folder").distinct(), "folder"
    )
    return (
        db_folders.join(matches.select("folder").distinct(), "folder")
        .select("db_name")
        .distinct()
    )


def _find_tables_in_folders(
    catalog: Catalog, tables: DataFrame, folders: DataFrame
) -> DataFrame:
    """Return one row per folder and table that has data under it."""
    data_locations = catalog.folders_of(
        tables.select("tbl_id", "env", "label", "location")
    )
    matches = join_enclosing_folders(
        data_locations, "location", folders, "folder", spread_by="tbl_id"
    )
    # Partition rows are redundant when the table's own location is already under the folder.
    is_relevant = col("part_id").isNull() | ~paths.is_under(
        col("table_location"), col("folder")
    )
    return materialize(
        matches.filter(is_relevant).select("folder", "env", "label").distinct()
    )


def _summarize_shared_folders(folder_tables: DataFrame) -> DataFrame:
    """Return table counts and the two smallest labels for each folder with multiple tables."""
    shared_folders = (
        folder_tables.groupBy("folder")
        .agg(
            count("*").alias("residents"),
            count_if(col("env") == LEFT).alias("on_left"),
            F.min("label").alias("first_label"),
        )
        .filter(col("residents") > 1)
    )
    return (
        lookup_join(folder_tables, shared_folders, ["folder"], spread_by="label")
        .filter(col("label") != col("first_label"))
        .groupBy(*shared_folders.columns)
        .agg(F.min("label").alias("second_label"))
    )
