"""Constants and enums shared across the migration code."""

from enum import StrEnum

# The two sides of a migration: LEFT is the source and RIGHT is the target.
LEFT = "LEFT"
RIGHT = "RIGHT"

# Table type values used by the metastore and the location map.
EXTERNAL_TABLE = "EXTERNAL_TABLE"
MANAGED_TABLE = "MANAGED_TABLE"

# Catalog sentinel values for an unknown location and a null partition value.
NOT_SET = "NOT_SET"
DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Name prefixes and suffixes of a run's working tables, which remain until cleanup.
TRANSFER_PREFIX = "mig_transfer_"
SHADOW_PREFIX = "mig_shadow_"
MOVED_SUFFIX = "_storage_migration"
ARCHIVE_SUFFIX = "_archive"

# A table's hidden versions directory, in which each reload creates its own subdirectory.
VERSIONS_SUFFIX = "_versions"

MIB = 1024 * 1024
TARGET_FILE_BYTES = 128 * MIB


class TableKind(StrEnum):
    """The kind of a table, derived from its DDL."""

    EXTERNAL = "EXTERNAL"
    MANAGED = "MANAGED"
    ACID = "ACID"
    VIEW = "VIEW"
    NON_NATIVE = "NON_NATIVE"
    OTHER = "OTHER"


# Native tables are file-based; plain tables are the subset that a directory copy can migrate.
PLAIN_KINDS = (TableKind.EXTERNAL, TableKind.MANAGED)
NATIVE_KINDS = (*PLAIN_KINDS, TableKind.ACID)


class Phase(StrEnum):
    """The migration phase of a table within a run."""

    INIT = "INIT"
    CALCULATING_SQL = "CALCULATING_SQL"
    CALCULATED_SQL = "CALCULATED_SQL"
    CALCULATED_SQL_WARNING = "CALCULATED_SQL_WARNING"
    APPLYING_SQL = "APPLYING_SQL"
    PROCESSED = "PROCESSED"
    ERROR = "ERROR"
    RETRY_SKIPPED_PAST_SUCCESS = "RETRY_SKIPPED_PAST_SUCCESS"


class Action(StrEnum):
    """The action planned for a table."""

    SKIP = "SKIP"
    NOTHING = "NOTHING"
    LEAVE = "LEAVE"
    CREATE = "CREATE"
    REPLACE = "REPLACE"
    RECREATE = "RECREATE"
    DROP = "DROP"
    AMEND_PARTS = "AMEND_PARTS"
    ALTER_LOCATION = "ALTER_LOCATION"
    CONVERT = "CONVERT"
    DUMP = "DUMP"


class TableProperty(StrEnum):
    """Table properties that control warehouse behavior or record a run's changes to a table."""

    TRANSACTIONAL = "transactional"
    TRANSACTIONAL_PROPERTIES = "transactional_properties"
    BUCKETING_VERSION = "bucketing_version"
    EXTERNAL = "EXTERNAL"
    PURGE = "external.table.purge"
    DISCOVER_PARTITIONS = "discover.partitions"
    TRANSLATED_TO_EXTERNAL = "TRANSLATED_TO_EXTERNAL"
    AVRO_SCHEMA_URL = "avro.schema.url"
    FORMAT_VERSION = "format-version"
    STORAGE_HANDLER = "storage_handler"
    WRITE_FORMAT = "write.format.default"

    DOWNGRADED = "downgraded_from_acid"
    ACID_IN_PLACE = "acid_inplace"
    METADATA_STAGE = "migration.metadata_stage"
    CONVERTED = "migration.converted"
    LEGACY_MANAGED = "migration.legacy_managed"
    STORAGE_MIGRATED = "migration.storage_migrated"
    ICEBERG_CONVERTED = "migration.iceberg_converted"
    TRANSFER_TABLE = "migration.transfer_table"
    SHADOW_TABLE = "migration.shadow_table"
    SCHEMA_SEAL = "migration.schema_seal"
    SET_ASIDE_FOR = "migration.set_aside_for"
    SET_ASIDE_ROWS = "migration.set_aside_rows"
