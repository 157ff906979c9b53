"""Copy jobs for the site's business tables. Each job reads its target back and reports on it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    coalesce,
    col,
    count_distinct,
    length,
    lit,
    regexp_extract,
    to_date,
    year,
)

from lakeshift.movement import catalog_tables, copies, packages, validation
from lakeshift.movement.file_tables import FileTable
from lakeshift.movement.partitions import join_partitions, aggregate_totals
from lakeshift.movement.staging import copy_through_staging
from lakeshift.site import PAYLOAD_PARTITION_COLUMNS
from lakeshift.sources.schemas import read_table, table_path
from lakeshift.vocabulary import TARGET_FILE_BYTES
from lakeshift.workspace import Output


def flatten_payload(df: DataFrame) -> DataFrame:
    """Flatten the payload's ``route`` struct and join its ``marks`` array into a string."""
    return df.select(
        "scan_id",
        "scanned_at",
        "pieces",
        "charge",
        "note",
        col("route.origin").alias("route_origin"),
        col("route.hops").alias("route_hops"),
        array_join("marks", "|", "~").alias("marks_text"),
        *PAYLOAD_PARTITION_COLUMNS,
    )


def _stored(spark: SparkSession, data_dir: str, name: str) -> tuple[DataFrame, int]:
    """Read a table from ``data_dir`` and return it with its total file size in bytes."""
    df = read_table(spark, data_dir, name)
    _, byte_count = FileTable(table_path(data_dir, name), df.schema).size(spark)
    return df, byte_count


def copy_two_hop(
    spark: SparkSession,
    data_dir: str,
    *,
    keep_working_copy: bool = False,
    output_dir: str | None = None,
) -> DataFrame:
    """Copy the payload table to ``target`` via ``staging`` and return the flattened rows."""
    output = Output(spark, "copy_two_hop", output_dir)
    source_df = read_table(spark, data_dir, "payload_source")
    target = FileTable(
        output.path("target"), source_df.schema, PAYLOAD_PARTITION_COLUMNS
    )
    copy_through_staging(
        source_df,
        target,
        output.path("staging"),
        run_marker="run1",
        database="core_lake",
        table="payload",
        keep_working_copy=keep_working_copy,
    )
    return flatten_payload(target.read(spark))


def export_import_package(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Export the payload table as ``package``, import it as ``target``, and compare the two."""
    output = Output(spark, "export_import_package", output_dir)
    source_df = read_table(spark, data_dir, "payload_source")
    package = packages.export_package(
        source_df, output.path("package"), PAYLOAD_PARTITION_COLUMNS
    )
    target = packages.import_package(
        spark, output.path("package"), output.path("target")
    )
    imported_totals = aggregate_totals(
        target.read(spark),
        PAYLOAD_PARTITION_COLUMNS,
        "imported_rows",
        charge_total=F.sum("charge"),
        note_chars=F.sum(coalesce(length("note"), lit(0))),
        mark_count=F.sum(coalesce(array_size("marks"), lit(0))),
    )
    return join_partitions(
        package.partitions.read(spark), imported_totals, PAYLOAD_PARTITION_COLUMNS
    )


def copy_partitions_sorted(
    spark: SparkSession,
    data_dir: str,
    *,
    file_bytes: int = TARGET_FILE_BYTES,
    output_dir: str | None = None,
) -> DataFrame:
    """Copy orders to ``target`` partitioned by year, with one file or a few large ones per year."""
    orders, source_bytes = _stored(spark, data_dir, "orders")
    orders = orders.withColumn("order_year", year("o_orderdate"))
    target_path = Output(spark, "copy_partitions_sorted", output_dir).path("target")
    target = FileTable(target_path, orders.schema, ("order_year",))
    copies.copy_with_target_file_size(orders, target, source_bytes, file_bytes)
    yearly_totals = aggregate_totals(
        target.read(spark),
        ["order_year"],
        "row_count",
        price_total=F.sum("o_totalprice"),
    )
    return join_partitions(yearly_totals, target.files(spark), ["order_year"])


def copy_partitions_spread(
    spark: SparkSession,
    data_dir: str,
    *,
    file_bytes: int = TARGET_FILE_BYTES,
    output_dir: str | None = None,
) -> DataFrame:
    """Copy line items to ``target``, splitting partitions into files based on their mean size."""
    line_items, source_bytes = _stored(spark, data_dir, "lineitem")
    partition_by = ("l_returnflag", "l_linestatus")
    target_path = Output(spark, "copy_partitions_spread", output_dir).path("target")
    target = FileTable(target_path, line_items.schema, partition_by)
    ratio = copies.copy_with_uniform_splits(
        line_items, target, source_bytes, file_bytes
    )
    partition_totals = aggregate_totals(
        target.read(spark),
        partition_by,
        "row_count",
        quantity_total=F.sum("l_quantity"),
        source_bytes=lit(source_bytes).cast("bigint"),
        ratio=lit(ratio).cast("bigint"),
    )
    return join_partitions(
        partition_totals, target.files(spark).drop("byte_count"), partition_by
    )


def copy_clustered_unpartitioned(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Copy events to an unpartitioned ``target``, clustered by day."""
    events = read_table(spark, data_dir, "events")
    target_path = Output(spark, "copy_clustered_unpartitioned", output_dir).path(
        "target"
    )
    target = FileTable(target_path, events.schema)
    event_day = to_date("ts")
    copies.copy_clustered(events, target, event_day)
    return aggregate_totals(
        target.read(spark).withColumn("file", col("_metadata.file_path")),
        [event_day.alias("event_day")],
        "row_count",
        value_total=F.sum("value"),
        files_holding=count_distinct("file"),
    )


def copy_bucketed_table(
    spark: SparkSession,
    data_dir: str,
    *,
    buckets: int = 32,
    output_dir: str | None = None,
) -> DataFrame:
    """Copy orders to a table bucketed by customer and report each customer's bucket."""
    database = catalog_tables.create_unique_database(
        spark, Output(spark, "copy_bucketed", output_dir).folder
    )
    orders = read_table(spark, data_dir, "orders")
    bucketed_df = catalog_tables.create_bucketed_table(
        orders, f"{database}.orders", buckets, ["o_custkey"]
    )
    bucket_id = regexp_extract("_metadata.file_name", r"_(\d+)\.", 1).cast("int")
    return aggregate_totals(
        bucketed_df.withColumn("bucket", bucket_id),
        ["o_custkey"],
        "row_count",
        buckets_holding=count_distinct("bucket"),
        bucket_no=F.min("bucket"),
    )


def copy_validation(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Check whether each partition of the copied payload table exactly matches the source.

    Writes ``verdicts`` and ``differing_rows``.
    """
    output = Output(spark, "copy_validation", output_dir)
    source_df, target_df = (
        read_table(spark, data_dir, f"payload_{side}") for side in ("source", "target")
    )
    partition_by = PAYLOAD_PARTITION_COLUMNS
    comparison_df = output.table(
        "verdicts", validation.compare_partitions(source_df, target_df, partition_by)
    )
    diff_df = output.table(
        "differing_rows",
        validation.find_differing_rows(
            source_df, target_df, partition_by, comparison_df
        ),
    )
    return validation.count_differences(comparison_df, diff_df, partition_by)
