"""Translate table and partition locations to their target locations.

The location map takes precedence. An unmapped folder either keeps its path in the new namespace
(*relative*) or moves to the standard path under the database's warehouse folder (*aligned*).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, length, lit, substr, when

from lakeshift.functions import paths
from lakeshift.functions.conditions import case_when
from lakeshift.locations.warehouses import (
    target_database,
    rename_database_folder,
    with_database_dirs,
)
from lakeshift.operators.prefixes import join_longest_prefix
from lakeshift.settings import Settings
from lakeshift.sources.catalog import Catalog
from lakeshift.vocabulary import EXTERNAL_TABLE, MANAGED_TABLE, PLAIN_KINDS


def as_external(tables: DataFrame) -> DataFrame:
    """Mark tables as external so their locations are resolved for their post-migration type."""
    return tables.withColumn("table_type", lit(EXTERNAL_TABLE))


def apply_location_map(
    folders: DataFrame, location_map: DataFrame, location: str = "location"
) -> DataFrame:
    """Add path, matched_prefix and mapped_path to tables or partitions with a ``table_type``.

    Uses the longest prefix match across all table types. If it has no target for the row's type,
    mapped_path is null, with no fallback to shorter prefixes. This lets users exclude a subtree.
    """

    def get_target_prefix(table_type: str) -> Column:
        return F.max(when(col("table_type") == table_type, col("target_prefix")))

    targets = location_map.groupBy(col("source_prefix").alias("matched_prefix")).agg(
        get_target_prefix(EXTERNAL_TABLE).alias("_external"),
        get_target_prefix(MANAGED_TABLE).alias("_managed"),
    )
    folders_with_path = folders.withColumn("path", paths.path(col(location)))
    key_columns = [name for name in ("part_id", "tbl_id") if name in folders.columns]
    matched = join_longest_prefix(
        folders_with_path, "path", targets, "matched_prefix", key=key_columns
    )
    is_external = col("table_type") == EXTERNAL_TABLE
    target_prefix = when(is_external, col("_external")).otherwise(col("_managed"))
    mapped_path = concat(target_prefix, substr("path", length("matched_prefix") + 1))
    return matched.select(
        *folders_with_path.columns, "matched_prefix", mapped_path.alias("mapped_path")
    )


def translate_relative(
    folders: DataFrame, catalog: Catalog, settings: Settings, location: str = "location"
) -> DataFrame:
    """Add ``new_location`` and the ``rule`` that produced it: MAPPED, RELATIVE or UNKNOWN."""
    new_path = coalesce("mapped_path", rename_database_folder(col("path"), settings))
    rule = case_when(
        (col("path").isNull(), "UNKNOWN"),
        (col("mapped_path").isNotNull(), "MAPPED"),
        otherwise="RELATIVE",
    )
    return apply_location_map(
        folders, catalog.raw("location_map"), location
    ).withColumns(
        {
            "rule": rule,
            "new_location": paths.prepend_namespace(
                new_path, settings.target_namespace
            ),
        }
    )


def translate_aligned(
    folders: DataFrame, catalog: Catalog, settings: Settings, location: str = "location"
) -> DataFrame:
    """Add ``new_location``, ``rule`` and ``outside_home``. Requires a ``home`` column.

    The rule is MAPPED, ALIGNED, UNKNOWN or UNMAPPABLE; the last two get a null location. UNMAPPABLE
    marks an unmapped partition outside its table's folder, which copying that folder would miss.
    With ``gather_strays`` enabled, these partitions are ALIGNED instead.
    """
    if "part_name" in folders.columns:
        segments = [col("tbl_name"), col("part_name")]
        is_unalignable = ~paths.is_under(col(location), col("table_location"))
        is_unalignable &= not settings.gather_strays
    else:
        segments = [col("tbl_name")]
        is_unalignable = lit(False)
    rule = case_when(
        (col("path").isNull(), "UNKNOWN"),
        (col("mapped_path").isNotNull(), "MAPPED"),
        (is_unalignable, "UNMAPPABLE"),
        otherwise="ALIGNED",
    )
    aligned_path = when(
        col("rule") == "ALIGNED", paths.join_path(col("home"), *segments)
    )
    new_path = coalesce("mapped_path", aligned_path)
    return (
        apply_location_map(folders, catalog.raw("location_map"), location)
        .withColumn("rule", rule)
        .withColumn(
            "new_location", paths.prepend_namespace(new_path, settings.target_namespace)
        )
        .withColumn("outside_home", ~paths.is_under(new_path, col("home")))
    )


def translate(
    folders: DataFrame, catalog: Catalog, settings: Settings, location: str = "location"
) -> DataFrame:
    """Apply aligned translation if the input has a ``home`` column, otherwise relative."""
    translate_fn = (
        translate_aligned if "home" in folders.columns else translate_relative
    )
    return translate_fn(folders, catalog, settings, location)


def assign_target_locations(
    tables: DataFrame, catalog: Catalog, settings: Settings, location: str = "location"
) -> DataFrame:
    """Add ``target_db`` and ``target_location`` for tables that move to another cluster.

    Only non-transactional tables get a location; the target assigns one to transactional tables.
    """
    tables = as_external(tables)
    if settings.align_locations:
        tables = with_database_dirs(tables, catalog, settings)
    target_location = when(col("kind").isin(*PLAIN_KINDS), col("new_location"))
    translated = translate(tables, catalog, settings, location)
    columns = {
        "target_db": target_database(settings),
        "target_location": target_location,
    }
    return translated.withColumns(columns).drop("new_location")


def nonstandard_folder_reason() -> Column:
    """Return the reason a plain copy of the table folder would misplace a partition, or null."""
    location = col("location")
    part_name = col("part_name")
    return case_when(
        (location.isNull(), "UNKNOWN_LOCATION"),
        (~paths.ends_with_segments(location, part_name), "FOLDER_NAME"),
        (
            ~paths.ends_with_segments(location, col("tbl_name"), part_name),
            "TABLE_FOLDER",
        ),
        (~paths.is_under(location, col("table_location")), "OUTSIDE_TABLE"),
    )
