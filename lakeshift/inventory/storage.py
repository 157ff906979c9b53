"""Storage metrics for tables and folders, computed from the file listing.

A table's files are those in any folder under its location, so a file can belong to several
tables. Files are aggregated per folder first, then per distinct location, so neither a very large
folder nor many tables sharing a location cause join fan-out.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    percentile_approx,
    when,
    xxhash64,
)

from lakeshift.functions import paths
from lakeshift.functions.conditions import null_as_false
from lakeshift.functions.numbers import floor_divide
from lakeshift.operators.joins import lookup_join
from lakeshift.operators.prefixes import join_enclosing_folders
from lakeshift.operators.sizing import repartition_if_small
from lakeshift.sources.catalog import Catalog
from lakeshift.vocabulary import LEFT, NATIVE_KINDS, TARGET_FILE_BYTES
from lakeshift.workspace import materialize, materialize_all

# URI schemes of the file systems whose listings are reliable enough for statistics.
MEASURABLE_SCHEMES = ("hdfs", "ofs", "s3", "s3a", "s3n", "wasb", "adls", "gf", "viewfs")

_ADDITIVE_METRICS = ("file_count", "data_size")
STORAGE_METRICS = ("dir_count", *_ADDITIVE_METRICS)

# With 2**14 HyperLogLog registers, distinct counts have a standard error below 1%.
_SKETCH_BITS = 14


def compute_folder_totals(
    files: DataFrame, small_file_bytes: int = TARGET_FILE_BYTES // 2
) -> DataFrame:
    """Deduplicate the listing and aggregate the files directly in each folder."""
    distinct_files = files.select(
        "dir_path", "file_name", "size_bytes", "modified_at"
    ).distinct()
    return distinct_files.groupBy("dir_path").agg(
        count("*").alias("file_count"),
        F.sum("size_bytes").alias("data_size"),
        count_if(col("size_bytes") < small_file_bytes).alias("small_file_count"),
        F.max("size_bytes").alias("largest_file"),
        F.max("modified_at").alias("last_modified"),
    )


def add_storage_metrics(
    tables: DataFrame,
    files: DataFrame,
    schemes: tuple[str, ...] | None = MEASURABLE_SCHEMES,
) -> DataFrame:
    """Add dir_count, file_count and data_size for each table's ``location``.

    The metrics are 0 for an empty table, and null if the location's scheme isn't in ``schemes``
    (None allows all). ``tables`` is materialized, so it should have only the required columns.
    """
    tables, folders = materialize_all(
        tables, compute_folder_totals(files).select("dir_path", *_ADDITIVE_METRICS)
    )
    locations = tables.select("location").distinct()
    location_folders = join_enclosing_folders(
        folders, "dir_path", locations, "location"
    )
    totals = location_folders.groupBy("location").agg(
        count("*").alias("dir_count"),
        *(F.sum(name).alias(name) for name in _ADDITIVE_METRICS),
    )
    is_measurable = (
        lit(True) if schemes is None else paths.scheme(col("location")).isin(*schemes)
    )
    with_metrics = lookup_join(
        tables, totals, ["location"], spread_by="tbl_id", how="left"
    )
    return with_metrics.withColumns(
        {m: when(is_measurable, coalesce(m, lit(0))) for m in STORAGE_METRICS}
    )


def compute_table_statistics(catalog: Catalog) -> DataFrame:
    """Compute storage metrics and average file size for each native source and target table."""
    key_cols = ["env", "db_name", "tbl_name"]
    tables = catalog.tables(kinds=NATIVE_KINDS).select("tbl_id", *key_cols, "location")
    return add_storage_metrics(tables, catalog.files).select(
        *key_cols,
        *STORAGE_METRICS,
        floor_divide(col("data_size"), col("file_count")).alias("avg_file_size"),
        (col("file_count") == 0).alias("is_empty"),
    )


def compute_database_statistics(catalog: Catalog) -> DataFrame:
    """Compute the table count, partition count and total storage metrics of each database."""
    native_location = when(col("kind").isin(*NATIVE_KINDS), col("location"))
    tables = catalog.with_partition_counts(catalog.tables()).select(
        "tbl_id", "db_id", "partition_count", native_location.alias("location")
    )
    sum_cols = ["partition_count", *STORAGE_METRICS]
    totals = (
        add_storage_metrics(tables, catalog.files)
        .groupBy("db_id")
        .agg(
            count("*").alias("table_count"),
            *(F.sum(name).alias(name) for name in sum_cols),
        )
    )
    avg_file_size = when(
        col("data_size") > 0, floor_divide(col("data_size"), col("file_count"))
    )
    return (
        catalog.databases()
        .join(totals, "db_id", "left")
        .select("env", "db_name", "table_count", *sum_cols)
        .fillna(0)
        .withColumn("avg_file_size", avg_file_size)
    )


def compute_file_size_quantiles(catalog: Catalog, accuracy: int = 1000) -> DataFrame:
    """Compute the approximate p50, p90 and p99 file sizes of each source database.

    The relative rank error is at most ``1 / accuracy``; the file count is exact.
    """
    tables = catalog.tables(LEFT, NATIVE_KINDS)
    locations = materialize(tables.select("db_name", "location").distinct())
    files = catalog.files.select("dir_path", "file_name", "size_bytes")
    files = repartition_if_small(files, "dir_path", "file_name")
    db_files = join_enclosing_folders(
        files, "dir_path", locations, "location", spread_by="file_name"
    )
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    sizes = percentile_approx("size_bytes", list(quantiles.values()), accuracy)
    return (
        db_files.drop("location")
        .distinct()
        .groupBy("db_name")
        .agg(
            count("*").alias("file_count"),
            *(sizes[i].alias(p) for i, p in enumerate(quantiles)),
        )
    )


def estimate_namespace_counts(files: DataFrame) -> DataFrame:
    """Estimate the distinct folders, files and file contents per namespace in a single pass."""

    def approx_distinct(value: Column) -> Column:
        return hll_sketch_estimate(hll_sketch_agg(value, _SKETCH_BITS))

    content_hash = when(col("crc").isNotNull(), xxhash64("size_bytes", "crc"))
    return files.groupBy(paths.namespace(col("dir_path")).alias("namespace_uri")).agg(
        count("*").alias("listed_rows"),
        approx_distinct(xxhash64("dir_path")).alias("dir_count"),
        approx_distinct(xxhash64("dir_path", "file_name")).alias("file_count"),
        approx_distinct(content_hash).alias("content_count"),
    )


def find_orphan_folders(catalog: Catalog) -> DataFrame:
    """Find non-empty folders that aren't under any source or target table or partition."""
    native_location = when(col("kind").isin(*NATIVE_KINDS), col("location"))
    tables = materialize(
        catalog.tables().select("tbl_id", native_location.alias("location"))
    )
    # Most partitions are under their table's location, which already covers them.
    is_under_table = null_as_false(
        paths.is_under(col("location"), col("table_location"))
    )
    locations = catalog.folders_of(tables).filter(
        col("part_id").isNull() | ~is_under_table
    )
    locations, folders = materialize_all(
        locations.select("location").dropna().distinct(),
        compute_folder_totals(catalog.files),
    )
    referenced_folders = join_enclosing_folders(
        folders.select("dir_path"), "dir_path", locations, "location"
    )
    return folders.join(referenced_folders, "dir_path", "left_anti")
