"""Register partitions at their actual locations for tables that read source data in place.

Partition discovery only finds the standard directory layout, so rows stored elsewhere would be lost.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, lit

from lakeshift.functions import paths, statements
from lakeshift.functions.conditions import case_when
from lakeshift.operators.joins import lookup_join
from lakeshift.settings import Settings
from lakeshift.sources.catalog import TABLE_KEY, Catalog
from lakeshift.sources.scripts import (
    ADD_PARTITION,
    Step,
    batch_add_partition_statements,
    build_statements,
)
from lakeshift.vocabulary import RIGHT
from lakeshift.workspace import materialize

_PLACEMENT_COUNT_COLUMNS = ["odd_partitions", "unknown_partitions"]


def classify_partition_locations(tables: DataFrame, catalog: Catalog) -> DataFrame:
    """Classify each partition of the selected tables by its location relative to the table directory.

    ``placement`` is STANDARD, INSIDE (any other path under the table directory), OUTSIDE or UNKNOWN.
    """
    location = col("location")
    table_location = col("table_location")
    placement = case_when(
        (location.isNull(), "UNKNOWN"),
        (location == paths.join_path(table_location, col("part_name")), "STANDARD"),
        (paths.is_under(location, table_location), "INSIDE"),
        otherwise="OUTSIDE",
    )
    selected_tables = tables.filter(col("skip_reason").isNull()).select(
        "tbl_id", *TABLE_KEY, "location"
    )
    partitions = catalog.partitions_of(materialize(selected_tables)).withColumn(
        "placement", placement
    )
    return materialize(
        partitions.select("tbl_id", *TABLE_KEY, "part_name", location, "placement")
    )


def with_placement_counts(tables: DataFrame, placements: DataFrame | None) -> DataFrame:
    """Add ``odd_partitions`` and ``unknown_partitions`` counts, which are 0 for unclassified tables."""
    if placements is None:
        return tables.withColumns(
            dict.fromkeys(_PLACEMENT_COUNT_COLUMNS, lit(0).cast("bigint"))
        )
    placement = col("placement")
    count_exprs = count_if(placement.isin("INSIDE", "OUTSIDE")), count_if(
        placement == "UNKNOWN"
    )
    counts = (
        placements.groupBy("tbl_id")
        .agg(*count_exprs)
        .toDF("tbl_id", *_PLACEMENT_COUNT_COLUMNS)
    )
    return tables.join(counts, "tbl_id", "left").fillna(0, _PLACEMENT_COUNT_COLUMNS)


def partitions_to_register(placements: DataFrame, tables: DataFrame) -> DataFrame:
    """Return the given planned tables' partitions, with ``new_location`` set to the current location."""
    partitions = lookup_join(
        placements,
        tables.select("tbl_id", "target_db"),
        ["tbl_id"],
        spread_by="part_name",
    )
    return partitions.withColumn("new_location", col("location"))


def build_add_partition_statements(
    partitions: DataFrame, table_name: Column, settings: Settings
) -> DataFrame:
    """Build batched ADD PARTITION statements for ``table_name`` on the target."""
    add_sql = statements.add_partition(
        table_name, col("part_name"), col("new_location")
    )
    unbatched = build_statements(partitions, [Step(ADD_PARTITION, RIGHT, add_sql)])
    return batch_add_partition_statements(unbatched, settings.partitions_per_statement)
