"""Create, attach and load tables in the session catalog, and drop their partitions.

Existing rows are overwritten only through the catalog, which tracks whether a table owns its
files. This module never deletes paths directly.
"""

import json
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import batched

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from lakeshift.errors import UnsafeOperationError
from lakeshift.filesystem import make_unique_path
from lakeshift.movement.file_tables import FileTable, require_same_columns
from lakeshift.movement.layout import WriteLayout, apply_write_layout, columns, quoted
from lakeshift.movement.registered import read_folders

# Catalog changes go through DDL statements, so partitions are batched to this size.
_PARTITIONS_PER_STATEMENT = 500


@dataclass(frozen=True)
class TableMetadata:
    """Table metadata read from the catalog."""

    is_external: bool
    location: str
    provider: str
    partition_by: tuple[str, ...]
    buckets: int
    bucket_by: tuple[str, ...]
    properties: Mapping[str, str]


def to_sql_literal(text: str | None) -> str:
    return (
        "NULL"
        if text is None
        else "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
    )


def format_properties(properties: Mapping[str, str]) -> str:
    return ", ".join(
        f"{to_sql_literal(key)} = {to_sql_literal(value)}"
        for key, value in properties.items()
    )


def describe(spark: SparkSession, name: str) -> TableMetadata | None:
    """Return the table's metadata, or None if the table doesn't exist."""
    if not spark.catalog.tableExists(name):
        return None
    metadata = json.loads(
        spark.sql(f"DESCRIBE TABLE EXTENDED {name} AS JSON").first()[0]
    )
    return TableMetadata(
        is_external=metadata["type"] == "EXTERNAL",
        location=metadata.get("location"),
        provider=metadata.get("provider"),
        partition_by=tuple(metadata.get("partition_columns", ())),
        buckets=metadata.get("num_buckets", 0),
        bucket_by=tuple(metadata.get("bucket_columns", ())),
        properties=metadata.get("table_properties", {}),
    )


def create_unique_database(spark: SparkSession, parent: str) -> str:
    """Create a uniquely named database in a directory under ``parent`` and return its name."""
    location = make_unique_path(parent, "lakeshift")
    name = location.rpartition("/")[2].replace("-", "_")
    spark.sql(f"CREATE DATABASE {name} LOCATION {to_sql_literal(location)}")
    return name


def create_external_table(
    spark: SparkSession,
    name: str,
    table: FileTable,
    properties: Mapping[str, str] | None = None,
) -> None:
    """Create an external table at ``table.location`` without registering any partitions."""
    clauses = [
        f"CREATE TABLE {name} ({table.schema.toNullable().toDDL()}) USING {table.file_format}"
    ]
    if table.options:
        clauses.append(f"OPTIONS ({format_properties(table.options)})")
    if table.partition_by:
        clauses.append(f"PARTITIONED BY ({', '.join(map(quoted, table.partition_by))})")
    if properties:
        clauses.append(f"TBLPROPERTIES ({format_properties(properties)})")
    spark.sql(" ".join([*clauses, f"LOCATION {to_sql_literal(table.location)}"]))


def set_properties(
    spark: SparkSession, name: str, properties: Mapping[str, str]
) -> None:
    spark.sql(f"ALTER TABLE {name} SET TBLPROPERTIES ({format_properties(properties)})")


def _partition_batches(partitions: DataFrame) -> Iterator[tuple[Row, ...]]:
    """Stream partition values as strings, one batch per statement, to limit driver memory use."""
    string_values = partitions.select(
        [column.cast("string") for column in columns(partitions.columns)]
    )
    return batched(string_values.toLocalIterator(), _PARTITIONS_PER_STATEMENT)


def _format_partition_spec(partition: Row, keys: Sequence[str]) -> str:
    return f"PARTITION ({', '.join(f'{quoted(key)} = {to_sql_literal(partition[key])}' for key in keys)})"


def attach_table(
    spark: SparkSession, name: str, table: FileTable, partitions: DataFrame
) -> DataFrame:
    """Register another cluster's table as a temporary view, without copying its data.

    See :func:`~lakeshift.movement.registered.read_folders` for ``partitions``.
    """
    read_folders(table, partitions).createTempView(name)
    return spark.table(name)


def detach_table(spark: SparkSession, name: str) -> None:
    """Drop an attached view or external table. Raise if dropping it would delete data files."""
    if spark.catalog.dropTempView(name):
        return
    metadata = describe(spark, name)
    purge_enabled = (
        metadata
        and metadata.properties.get("external.table.purge", "").lower() == "true"
    )
    if metadata and (purge_enabled or not metadata.is_external):
        raise UnsafeOperationError(f"{name} owns its files")
    spark.sql(f"DROP TABLE IF EXISTS {name}")


def drop_partitions(name: str, partitions: DataFrame) -> None:
    """Drop the given partitions from the table."""
    for batch in _partition_batches(partitions):
        specs = ", ".join(
            _format_partition_spec(row, partitions.columns) for row in batch
        )
        partitions.sparkSession.sql(f"ALTER TABLE {name} DROP IF EXISTS {specs}")


def _insert(
    rows: DataFrame, name: str, layout: WriteLayout, overwrite_mode: str | None
) -> None:
    spark = rows.sparkSession
    target_df = spark.table(name)
    require_same_columns(rows.schema, target_df.schema, name)
    prepared_df = apply_write_layout(rows, describe(spark, name).partition_by, layout)
    target_clause = f"INTO {name}"
    if overwrite_mode:
        target_clause = (
            f"OVERWRITE {name} WITH (partitionOverwriteMode = '{overwrite_mode}')"
        )
    spark.sql(
        f"INSERT {target_clause} SELECT * FROM {{rows}}",
        rows=prepared_df.select(columns(target_df.columns)),
    )


def append(
    rows: DataFrame, name: str, layout: WriteLayout = WriteLayout.BALANCED
) -> None:
    """Append rows as new files. As with overwrites, column names and types are validated first."""
    _insert(rows, name, layout, overwrite_mode=None)


def overwrite(
    rows: DataFrame, name: str, layout: WriteLayout = WriteLayout.BALANCED
) -> None:
    """Overwrite the entire table."""
    _insert(rows, name, layout, overwrite_mode="static")


def overwrite_partitions(
    rows: DataFrame, name: str, layout: WriteLayout = WriteLayout.BALANCED
) -> None:
    """Overwrite only the partitions present in ``rows`` (dynamic partition overwrite)."""
    _insert(rows, name, layout, overwrite_mode="dynamic")


def create_bucketed_table(
    rows: DataFrame, name: str, buckets: int, bucket_by: Sequence[str]
) -> DataFrame:
    """Write a new bucketed table and return a DataFrame that reads it.

    Rows are rebalanced by bucket ID so each task writes few files. A bucket may span many files,
    so large buckets are split across tasks and the bucket count doesn't limit parallelism.
    """
    bucket_id = pmod(F.hash(*columns(bucket_by)), lit(buckets))
    rebalanced_df = (
        rows.withColumn("_bucket", bucket_id)
        .hint("rebalance", "_bucket")
        .drop("_bucket")
    )
    rebalanced_df.write.format("parquet").bucketBy(buckets, *bucket_by).saveAsTable(
        name
    )
    return rows.sparkSession.table(name)
