"""Read locations directly from the metastore database, avoiding per-table warehouse queries."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from lakeshift.operators.joins import lookup_join
from lakeshift.sources.catalog import Catalog
from lakeshift.vocabulary import NOT_SET


def table_locations(catalog: Catalog) -> DataFrame:
    """Return each table that has a storage descriptor, with its raw location."""
    tables = catalog.named_tables.select(
        "tbl_id", "env", "db_name", "tbl_name", "tbl_type", "sd_id"
    )
    joined_df = lookup_join(
        tables, catalog.raw("meta_sds"), ["sd_id"], spread_by="tbl_id"
    )
    return joined_df.drop("sd_id").withColumnRenamed("location_uri", "table_location")


def partition_locations(catalog: Catalog) -> DataFrame:
    """Return raw partition and table locations, where both have a storage descriptor."""
    partitions = catalog.raw("meta_partitions").drop("created_at")
    joined_df = lookup_join(
        partitions, catalog.raw("meta_sds"), ["sd_id"], spread_by="part_id"
    )
    joined_df = joined_df.drop("sd_id").withColumnRenamed(
        "location_uri", "partition_location"
    )
    tables = table_locations(catalog)
    return lookup_join(
        joined_df, tables, ["tbl_id"], spread_by="part_id", keys_like=partitions
    )


def partitions_of_table(
    catalog: Catalog, env: str, database: str, table: str, names_only: bool = False
) -> DataFrame:
    """Return one table's partitions. Locations are NOT_SET if unknown or ``names_only`` is set."""
    table_df = catalog.narrowed([database]).named_tables.filter(
        (col("env") == env) & (col("tbl_name") == table)
    )
    # The name identifies a single table. Filtering on its ID as a literal enables row group pruning.
    table_ids = [row.tbl_id for row in table_df.select("tbl_id").collect()]
    partitions = catalog.raw("meta_partitions").filter(col("tbl_id").isin(table_ids))
    if names_only:
        return partitions.select("part_name", lit(NOT_SET).alias("partition_location"))
    location = coalesce("location", lit(NOT_SET)).alias("partition_location")
    return catalog.replacing(meta_partitions=partitions).partitions.select(
        "part_name", location
    )
