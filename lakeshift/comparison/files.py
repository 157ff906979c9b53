"""Use the storage listing to verify that a table's files were copied completely and intact."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, greatest, posexplode, when

from lakeshift.functions import paths
from lakeshift.functions.conditions import case_when
from lakeshift.operators.joins import lookup_join
from lakeshift.operators.prefixes import join_enclosing_folders
from lakeshift.sources.catalog import TABLE_KEY, Catalog
from lakeshift.vocabulary import LEFT, NATIVE_KINDS

OUTCOMES = ("matched", "missing", "extra", "size_differs", "crc_differs")
FAILURE_OUTCOMES = ("missing", "size_differs", "crc_differs")


def get_copied_tables(catalog: Catalog) -> DataFrame:
    """Return native source tables that have a native target table at a different location."""
    table_pairs = catalog.with_twins(
        catalog.tables(LEFT, NATIVE_KINDS), "inner"
    ).filter(
        col("twin_kind").isin(*NATIVE_KINDS) & (col("location") != col("twin_location"))
    )
    return table_pairs.select("tbl_id", *TABLE_KEY, "location", "twin_location")


def compare_files(tables: DataFrame, files: DataFrame) -> DataFrame:
    """Return one row per file in the source or target table, labeled with one of :data:`OUTCOMES`.

    Files are matched by their path relative to the table location. The checksum comparison is
    skipped if either filesystem doesn't report one.
    """
    locations = tables.select(
        "tbl_id", posexplode(array("location", "twin_location")).alias("side", "folder")
    )
    listing = files.select("dir_path", "file_name", "size_bytes", "crc")
    table_files = join_enclosing_folders(
        listing, "dir_path", locations, "folder", spread_by="file_name"
    )
    subfolder = paths.relative_path(col("dir_path"), col("folder")).alias("subfolder")

    def max_for_side(side: int, column_name: str) -> Column:
        return F.max(when(col("side") == side, col(column_name)))

    # A single aggregation both matches source to target files and deduplicates the listing.
    file_pairs = table_files.groupBy("tbl_id", subfolder, "file_name").agg(
        max_for_side(0, "size_bytes").alias("size_bytes"),
        max_for_side(1, "size_bytes").alias("copy_size"),
        (max_for_side(0, "crc") != max_for_side(1, "crc")).alias("crc_differs"),
    )
    outcome = case_when(
        (col("copy_size").isNull(), "missing"),
        (col("size_bytes").isNull(), "extra"),
        (col("size_bytes") != col("copy_size"), "size_differs"),
        (col("crc_differs"), "crc_differs"),
        otherwise="matched",
    )
    return file_pairs.select(
        "tbl_id", "subfolder", "file_name", "size_bytes", outcome.alias("outcome")
    )


def summarize_file_comparison(tables: DataFrame, comparison_df: DataFrame) -> DataFrame:
    """Return per-table file counts by outcome, bytes to recopy, and a ``complete`` flag."""
    outcome = col("outcome")
    counts = comparison_df.groupBy("tbl_id").agg(
        *(count_if(outcome == name).alias(name) for name in OUTCOMES),
        F.sum(when(outcome.isin(*FAILURE_OUTCOMES), col("size_bytes"))).alias(
            "bytes_to_copy"
        ),
    )
    totals = tables.join(counts, "tbl_id", "left").select(
        *TABLE_KEY, *OUTCOMES, "bytes_to_copy"
    )
    return totals.fillna(0).withColumn("complete", greatest(*FAILURE_OUTCOMES) == 0)


def get_files_to_copy(tables: DataFrame, comparison_df: DataFrame) -> DataFrame:
    """Return the source and target paths of missing or corrupt files that need to be recopied."""
    failed_files = comparison_df.filter(col("outcome").isin(*FAILURE_OUTCOMES))
    path_parts = [when(col("subfolder") != "", col("subfolder")), col("file_name")]
    return lookup_join(failed_files, tables, ["tbl_id"], spread_by="file_name").select(
        *TABLE_KEY,
        paths.join_path(col("location"), *path_parts).alias("source_path"),
        paths.join_path(col("twin_location"), *path_parts).alias("target_path"),
        "size_bytes",
        "outcome",
    )
