"""Predefined jobs that read or save catalogs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, lit, when

from lakeshift.sources import metastore, snapshots
from lakeshift.sources.catalog import Catalog
from lakeshift.sources.schemas import read_table
from lakeshift.vocabulary import LEFT
from lakeshift.workspace import Output, materialize


def metastore_table_locations(
    spark: SparkSession, data_dir: str, *, databases: Sequence[str] = ()
) -> DataFrame:
    """Return each table's type and location exactly as stored in the metastore."""
    locations = metastore.table_locations(
        Catalog.from_parquet(spark, data_dir).narrowed(databases)
    )
    return locations.select("env", "db_name", "tbl_name", "tbl_type", "table_location")


def metastore_partition_locations(
    spark: SparkSession, data_dir: str, *, databases: Sequence[str] = ()
) -> DataFrame:
    """Return each partition's location and table location exactly as stored in the metastore."""
    catalog = Catalog.from_parquet(spark, data_dir).narrowed(databases)
    return metastore.partition_locations(catalog).select(
        "env",
        "db_name",
        "tbl_name",
        "part_name",
        "tbl_type",
        "table_location",
        "partition_location",
    )


def single_table_partitions(
    spark: SparkSession,
    data_dir: str,
    *,
    env: str = LEFT,
    database: str = "core_lake",
    table: str = "gate_events",
    names_only: bool = False,
) -> DataFrame:
    """Return one table's partitions, using NOT_SET for unknown locations."""
    catalog = Catalog.from_parquet(spark, data_dir)
    return metastore.partitions_of_table(catalog, env, database, table, names_only)


def snapshot_load(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Flatten snapshots to one row per table and environment, plus one per malformed document.

    Writes ``tables``, ``partitions`` and ``quarantine``, which holds the malformed documents' text.
    """
    parsed_df = snapshots.parse_documents(
        read_table(spark, data_dir, "saved_snapshots")
    )
    is_malformed = col("databases").isNull()
    parsed_df = materialize(
        parsed_df.withColumn("doc_text", when(is_malformed, col("doc_text")))
    )
    entries = snapshots.flatten(parsed_df.select("snapshot_id", "databases"))
    results = {
        "tables": snapshots.with_counts(entries).drop("partitions"),
        "partitions": snapshots.explode_partitions(entries, "snapshot_id"),
        "quarantine": parsed_df.filter(is_malformed).drop("databases"),
    }
    outputs = Output(spark, "snapshot_load", output_dir).tables(results)
    valid_df = outputs["tables"].withColumn("rejected", lit(False))
    rejected_df = outputs["quarantine"].withColumn("rejected", lit(True))
    return valid_df.unionByName(rejected_df, allowMissingColumns=True).select(
        "snapshot_id",
        "db_name",
        "tbl_name",
        "env",
        "rejected",
        "table_exists",
        "phase_state",
        "owner_name",
        "line_count",
        "partition_count",
        "unset_partitions",
    )


def snapshot_save(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Save both catalogs as a JSON ``snapshot``, then read it back and summarize each table."""
    snapshot_dir = Output(spark, "snapshot_save", output_dir).path("snapshot")
    snapshots.write_snapshot(Catalog.from_parquet(spark, data_dir), snapshot_dir)
    entries = snapshots.with_counts(snapshots.read_snapshot(spark, snapshot_dir))
    return entries.groupBy(*snapshots.ENTRY_KEY).agg(
        F.max("owner_name").alias("owner_name"),
        F.max("line_count").alias("line_count"),
        F.max(array_join("ddl_lines", "\n")).alias("definition_text"),
        F.sum("partition_count").alias("partition_count"),
        F.sum("unset_partitions").alias("unset_partitions"),
    )
