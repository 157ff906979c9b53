"""Replace a catalog table with a rewritten table of the same name.

The original is tagged with its row count and renamed to an archive table. The replacement is then
created, loaded from the archive, and marked complete only if the row counts match. Every step is
recorded in the catalog, so a run interrupted at any point can be resumed by rerunning it.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import SparkSession

from lakeshift import filesystem
from lakeshift.errors import RowCountMismatchError, UnsafeOperationError
from lakeshift.movement import catalog_tables as tables
from lakeshift.movement.catalog_tables import TableMetadata
from lakeshift.movement.file_tables import FileTable
from lakeshift.movement.layout import WriteLayout
from lakeshift.vocabulary import ARCHIVE_SUFFIX, MOVED_SUFFIX, TableProperty


def downgrade_in_place(spark: SparkSession, name: str, location: str) -> None:
    """Convert a managed table to an unbucketed, purge-enabled external table at ``location``."""
    archive_name = name + ARCHIVE_SUFFIX
    metadata = tables.describe(spark, name)
    if not _is_archived_original(spark, archive_name, name):
        if metadata and TableProperty.DOWNGRADED in metadata.properties:
            raise UnsafeOperationError(f"{name} was downgraded before")
        if metadata and metadata.is_external:
            raise UnsafeOperationError(f"{name} is no managed table")

    def create_replacement(original: TableMetadata) -> None:
        file_format = "orc" if original.provider == "hive" else original.provider
        table = FileTable(
            location,
            spark.table(archive_name).schema,
            original.partition_by,
            file_format,
        )
        tables.create_external_table(spark, name, table)

    completion_properties = {
        TableProperty.DOWNGRADED: "true",
        TableProperty.PURGE: "true",
    }
    if not (metadata and TableProperty.DOWNGRADED in metadata.properties):
        _archive_and_replace(
            spark,
            name,
            archive_name,
            location,
            create_replacement,
            completion_properties,
        )
    spark.sql(f"DROP TABLE {archive_name}")


def migrate_storage(
    spark: SparkSession, name: str, location: str, run_time: str
) -> bool:
    """Rewrite a table at ``location``, keeping the original. Return False if already migrated."""
    metadata = tables.describe(spark, name)
    if metadata and TableProperty.STORAGE_MIGRATED in metadata.properties:
        return False
    archive_name = name + MOVED_SUFFIX

    def create_replacement(_: TableMetadata) -> None:
        spark.sql(
            f"CREATE TABLE {name} LIKE {archive_name} LOCATION {tables.to_sql_literal(location)}"
        )

    _archive_and_replace(
        spark,
        name,
        archive_name,
        location,
        create_replacement,
        {TableProperty.STORAGE_MIGRATED: run_time},
    )
    return True


def drop_migrated_original(spark: SparkSession, name: str) -> None:
    """Drop the original kept by :func:`migrate_storage`. Call after validating the new table."""
    metadata = tables.describe(spark, name)
    archive_name = name + MOVED_SUFFIX
    if not (metadata and TableProperty.STORAGE_MIGRATED in metadata.properties):
        raise UnsafeOperationError(f"{name} hasn't been migrated")
    if _is_archived_original(spark, archive_name, name):
        spark.sql(f"DROP TABLE {archive_name}")


def _is_archived_original(spark: SparkSession, archive_name: str, name: str) -> bool:
    """Return whether ``archive_name`` is the archive of ``name`` rather than an unrelated table."""
    metadata = tables.describe(spark, archive_name)
    return (
        metadata is not None
        and metadata.properties.get(TableProperty.SET_ASIDE_FOR) == name
    )


def _archive_and_replace(
    spark: SparkSession,
    name: str,
    archive_name: str,
    location: str,
    create_replacement: Callable[[TableMetadata], None],
    completion_properties: Mapping[str, str],
) -> None:
    if not _is_archived_original(spark, archive_name, name):
        if spark.catalog.tableExists(archive_name):
            raise UnsafeOperationError(f"the name {archive_name} is taken")
        _require_unused_location(spark, location, tables.describe(spark, name), name)
        row_count = str(spark.table(name).count())
        tables.set_properties(
            spark,
            name,
            {
                TableProperty.SET_ASIDE_FOR: name,
                TableProperty.SET_ASIDE_ROWS: row_count,
            },
        )
        spark.sql(f"ALTER TABLE {name} RENAME TO {archive_name}")

    original = tables.describe(spark, archive_name)
    expected_count = int(original.properties[TableProperty.SET_ASIDE_ROWS])
    # Renaming a managed table moves its directory, and some catalogs leave the partition locations
    # pointing to the old path. This is also why the row count is taken before the rename.
    partitions_moved = original.partition_by and not original.is_external
    if partitions_moved and expected_count and spark.table(archive_name).isEmpty():
        spark.sql(f"MSCK REPAIR TABLE {archive_name} SYNC PARTITIONS")
    if not spark.catalog.tableExists(name):
        _require_unused_location(spark, location, original, archive_name)
        create_replacement(original)

    # The replacement is partitioned like the original, so no repartitioning is needed.
    tables.overwrite(spark.table(archive_name), name, WriteLayout.AS_READ)
    actual_count = spark.table(name).count()
    if actual_count != expected_count:
        raise RowCountMismatchError(
            f"{name} holds {actual_count} rows instead of {expected_count}; {archive_name} is kept"
        )
    tables.set_properties(spark, name, completion_properties)


def _require_unused_location(
    spark: SparkSession, location: str, original: TableMetadata | None, name: str
) -> None:
    if original is None:
        raise UnsafeOperationError(f"there is no table {name}")
    new_path, old_path = (
        filesystem.qualify_path(spark, uri) + "/"
        for uri in (location, original.location)
    )
    if new_path.startswith(old_path):
        raise UnsafeOperationError(f"{location} lies in the folder of {name}")
    if filesystem.list_dir(spark, location):
        raise UnsafeOperationError(f"{location} isn't empty")
