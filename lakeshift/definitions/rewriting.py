"""Rewrite a source table's DDL into the DDL for its target, transfer or shadow table."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, lit, sha1, when

from lakeshift.definitions.repairs import ALL_REPAIRS, apply_repairs
from lakeshift.functions import ddl, edits, formats, paths, properties
from lakeshift.functions import ddl_text as T
from lakeshift.functions.conditions import case_when, true_condition_names
from lakeshift.operators.sizing import repartition_if_large
from lakeshift.settings import Settings
from lakeshift.sources.catalog import TABLE_KEY, has_partition_columns
from lakeshift.vocabulary import (
    SHADOW_PREFIX,
    TRANSFER_PREFIX,
    TableKind,
    TableProperty,
)

# Statistics and metadata that describe the source table and would be wrong on a new table.
STATISTICS_KEYS = (
    "COLUMN_STATS_ACCURATE",
    "numFiles",
    "numRows",
    "rawDataSize",
    "totalSize",
)
STALE_KEYS = (
    *STATISTICS_KEYS,
    "discover.partitions",
    "transient_lastDdlTime",
    "external",
    "last_modified_by",
    "last_modified_time",
)
TRANSACTIONAL_KEYS = (
    TableProperty.TRANSACTIONAL,
    TableProperty.TRANSACTIONAL_PROPERTIES,
    TableProperty.BUCKETING_VERSION,
)

# Staging role -> (name prefix, role-specific properties). Only the transfer table owns its data.
STAGING_ROLES = {
    "TRANSFER": (
        TRANSFER_PREFIX,
        {TableProperty.TRANSFER_TABLE: "true", TableProperty.PURGE: "true"},
    ),
    "SHADOW": (SHADOW_PREFIX, {TableProperty.SHADOW_TABLE: "true"}),
}


def true_or_null(condition: Column) -> Column:
    """Return the property value "true" where the condition holds, and null (unset) otherwise."""
    return when(condition, "true")


def repair_tables(tables: DataFrame, settings: Settings) -> DataFrame:
    """Apply DDL repairs if enabled, repartitioning large inputs to keep rewrite tasks short."""
    tables = repartition_if_large(tables, *TABLE_KEY)
    return apply_repairs(tables, ALL_REPAIRS if settings.repair_definitions else {})


def is_target_external(settings: Settings) -> Column:
    """Check whether the target table is external. Only transactional tables can stay managed."""
    return (col("kind") != TableKind.ACID) | (
        settings.downgrade_acid or settings.to_iceberg
    )


def source_owns_data() -> Column:
    """Check whether dropping the source table would delete its files."""
    return (col("kind") != TableKind.EXTERNAL) | col("is_purging")


def iceberg_unsupported_reason(ddl_text: Column) -> Column:
    """Return the reason the DDL can't be converted to Iceberg, or null if it can."""
    return case_when(
        (ddl_text.contains(f"\n{ddl.STORED_BY}"), "HAS_STORAGE_HANDLER"),
        (~T.has_match(ddl_text, T.clause_pattern(ddl.SERDE)), "NO_SERDE"),
    )


def schema_checksum(source_fingerprint: Column, target_fingerprint: Column) -> Column:
    """Return a checksum showing that the target was created from this source schema and is unchanged.

    Repairs make the two fingerprints differ, so without it every later sync would replace the table.
    """
    return sha1(concat(source_fingerprint, target_fingerprint))


def build_target_properties(
    settings: Settings, external: Column, owns_data: Column
) -> dict[str, Column]:
    """Build the properties to set on a new table. Those that don't apply have null values."""
    kind = col("kind")
    converted_flag = true_or_null(external & (kind == TableKind.MANAGED))
    markers = {
        TableProperty.METADATA_STAGE: lit(settings.run_time),
        TableProperty.LEGACY_MANAGED: converted_flag,
        TableProperty.CONVERTED: converted_flag,
        TableProperty.DOWNGRADED: true_or_null(external & (kind == TableKind.ACID)),
    }
    if not settings.legacy_target:
        markers[TableProperty.DISCOVER_PARTITIONS] = true_or_null(
            external & has_partition_columns()
        )
        markers[TableProperty.PURGE] = true_or_null(external & owns_data)
    return markers


def build_target_ddl(
    tables: DataFrame,
    settings: Settings,
    *,
    external: Column,
    owns_data: Column,
    location: Column | None = None,
    markers: Mapping[str, Column | str] | None = None,
    sealed: bool = False,
) -> DataFrame:
    """Rewrite the ``ddl`` of native tables for the target.

    ``location`` is the new table location: None leaves the clause unchanged, and a null value
    removes it so the database default applies. Adds the columns ``definition`` (the full DDL),
    ``head`` and ``properties`` (its two parts), ``markers`` (the properties set by the migration)
    and ``changes`` (the edits to report).
    """
    ddl_text, kind = col("ddl"), col("kind")
    # Legacy warehouses required bucketing on ACID tables, so a low bucket count isn't intentional.
    has_forced_buckets = (kind == TableKind.ACID) & (
        col("buckets") <= settings.bucket_threshold
    )
    should_drop_buckets = has_forced_buckets & T.has_match(
        ddl_text, ddl.BUCKET_CLAUSE_PATTERN
    )
    is_converted = external & (kind != TableKind.EXTERNAL)
    head = edits.rewrite_create_line(
        ddl.text_before_properties(ddl_text),
        col("tbl_name"),
        external,
        settings.create_if_not_exists,
    )
    head = edits.drop_buckets(head, should_drop_buckets)
    new_properties = {
        **build_target_properties(settings, external, owns_data),
        **(markers or {}),
    }
    changes = {
        "CONVERTED_TO_EXTERNAL": is_converted,
        "BUCKETS_REMOVED": should_drop_buckets,
        "PURGE_WITHHELD": (is_converted | col("is_purging")) & ~owns_data,
    }
    if location is not None:
        head = edits.set_location(head, location)
        changes["LOCATION_STRIPPED"] = location.isNull()
    if settings.to_iceberg:
        supports_iceberg = iceberg_unsupported_reason(ddl_text).isNull()
        head = edits.set_iceberg_storage(head, supports_iceberg)
        new_properties |= {
            key: when(supports_iceberg, value)
            for key, value in _build_iceberg_properties(settings).items()
        }
        changes["NOT_CONVERTED_TO_ICEBERG"] = ~supports_iceberg
    if settings.copy_avro_schemas:
        source_url = ddl.avro_schema_url(ddl_text)
        target_url = paths.replace_namespace(source_url, settings.target_namespace)
        new_properties[TableProperty.AVRO_SCHEMA_URL] = when(
            paths.namespace(source_url).isNotNull(), target_url
        )
    if sealed:
        source_fingerprint = col("fingerprint")
        new_properties[TableProperty.SCHEMA_SEAL] = schema_checksum(
            source_fingerprint, ddl.fingerprint(col("head"))
        )

    stale_keys = [
        *STALE_KEYS,
        TableProperty.PURGE,
        *([TableProperty.BUCKETING_VERSION] if settings.legacy_target else []),
    ]
    inherited_properties = when(
        external if settings.to_iceberg else is_converted,
        properties.extract_pairs(ddl_text, without=[*stale_keys, *TRANSACTIONAL_KEYS]),
    ).otherwise(properties.extract_pairs(ddl_text, without=stale_keys))
    new_columns = {
        "head": head,
        "inherited": inherited_properties,
        "changes": true_condition_names(**changes),
    }
    return (
        tables.withColumns(new_columns)
        .withColumn("markers", properties.of(new_properties))
        .withColumn(
            "properties", properties.deduplicate_by_key(concat("markers", "inherited"))
        )
        .withColumn(
            "definition", concat("head", properties.to_clause(col("properties")))
        )
    )


def _build_iceberg_properties(settings: Settings) -> dict[str, Column | str]:
    return {
        TableProperty.FORMAT_VERSION: str(settings.iceberg_version),
        TableProperty.WRITE_FORMAT: formats.iceberg_write_format(col("file_format")),
        TableProperty.ICEBERG_CONVERTED: settings.run_time,
        **settings.iceberg_properties,
    }


def staging_table_name(role: str) -> Column:
    prefix, _ = STAGING_ROLES[role]
    return concat(lit(prefix), "tbl_name")


def prepare_staging_tables(tables: DataFrame, location: Column) -> DataFrame:
    """Add the DDL parts shared by transfer and shadow tables, both non-ACID tables at ``location``."""
    role_keys = [
        key for _, role_properties in STAGING_ROLES.values() for key in role_properties
    ]
    ddl_text = col("ddl")
    inherited_properties = properties.extract_pairs(
        ddl_text, without=[*STALE_KEYS, *TRANSACTIONAL_KEYS, *role_keys]
    )
    return tables.withColumns(
        {
            "working_head": edits.set_location(
                ddl.text_before_properties(ddl_text), location
            ),
            "working_properties": properties.deduplicate_by_key(inherited_properties),
        }
    )


def staging_ddl_head(role: str) -> Column:
    return edits.rewrite_create_line(
        col("working_head"), staging_table_name(role), if_not_exists=True
    )


def build_staging_ddl(role: str) -> Column:
    _, role_properties = STAGING_ROLES[role]
    all_properties = concat(properties.of(role_properties), "working_properties")
    return concat(staging_ddl_head(role), properties.to_clause(all_properties))
