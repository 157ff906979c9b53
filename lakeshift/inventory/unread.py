"""Detection of files under a table's folder that no query reads.

Reloads leave superseded folders behind, failed writes leave staging folders, and dropped
partitions of external tables leave their files. These aren't orphans, since they are under a
table's folder, so every copy of that folder would include them.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    isnotnull,
    length,
    lit,
    regexp_replace,
    substr,
    when,
)

from lakeshift.functions.conditions import case_when
from lakeshift.inventory.storage import compute_folder_totals
from lakeshift.operators.prefixes import join_enclosing_folders, join_longest_prefix
from lakeshift.sources.catalog import Catalog, has_partition_columns
from lakeshift.vocabulary import NATIVE_KINDS, VERSIONS_SUFFIX
from lakeshift.workspace import materialize, materialize_all


def find_unread_folders(catalog: Catalog) -> DataFrame:
    """Return totals for each folder under a ``table_folder`` that no source or target table reads.

    A partitioned table reads only its partitions. Reads are recursive but skip hidden subfolders,
    whose names start with ``_`` or ``.``. The ``reason`` is the first of these that applies:

    OTHER_VERSION  Another version of the folder is in use. A reload has either superseded this
                   one, or written it and not yet switched to it.
    HIDDEN         The folder is on a hidden path within the table's folder.
    UNREGISTERED   No partition references the folder.

    Nothing is deleted. Queries started before a reload may still be reading superseded files.
    """
    native_location = when(col("kind").isin(*NATIVE_KINDS), col("location"))
    tables = catalog.tables().select(
        "tbl_id",
        native_location.alias("location"),
        has_partition_columns().alias("has_keys"),
    )
    tables, folder_totals = materialize_all(
        tables, compute_folder_totals(catalog.files)
    )
    data_folders = catalog.folders_of(tables).filter(
        isnotnull("part_id") | ~col("has_keys")
    )
    locations = materialize(data_folders.select("location").dropna().distinct())

    folder = col("dir_path")
    unread = folder_totals.join(
        _find_visible_folders(locations, folder_totals, folder), "dir_path", "left_anti"
    )
    table_roots = (
        tables.select(_strip_version_segments("location").alias("table_folder"))
        .dropna()
        .distinct()
    )
    unread_in_tables = join_longest_prefix(
        unread, "dir_path", table_roots, "table_folder", key=["dir_path"]
    )
    unread_in_tables = materialize(unread_in_tables.dropna(subset="table_folder"))

    unversioned_locations = locations.select(
        _strip_version_segments("location").alias("location")
    ).distinct()
    other_versions = _find_visible_folders(
        unversioned_locations, unread_in_tables, _strip_version_segments("dir_path")
    ).distinct()
    reason = case_when(
        (col("is_replaced"), "OTHER_VERSION"),
        (_is_hidden(folder, col("table_folder")), "HIDDEN"),
        otherwise="UNREGISTERED",
    )
    flagged = unread_in_tables.join(
        other_versions.withColumn("is_replaced", lit(True)), "dir_path", "left"
    )
    return flagged.select(*unread_in_tables.columns, reason.alias("reason"))


def _strip_version_segments(path_col: str) -> Column:
    return regexp_replace(path_col, f"/{VERSIONS_SUFFIX}/[^/]+", "")


def _is_hidden(folder: Column, root: Column) -> Column:
    return substr(folder, length(root) + 1).rlike("/[_.]")


def _find_visible_folders(
    locations: DataFrame, folders: DataFrame, path: Column
) -> DataFrame:
    """Return each folder's ``dir_path`` once per location under which ``path`` is visible."""
    folder_paths = folders.select("dir_path", path.alias("path"))
    matches = join_enclosing_folders(folder_paths, "path", locations, "location")
    return matches.filter(~_is_hidden(col("path"), col("location"))).select("dir_path")
