"""Run configuration. Invalid or conflicting options are rejected when ``Settings`` is created."""

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field, fields, is_dataclass
from datetime import UTC, datetime
from enum import EnumType, StrEnum

from lakeshift.errors import InvalidSettingsError
from lakeshift.vocabulary import LEFT, NATIVE_KINDS, PLAIN_KINDS, RIGHT, TableKind


class Strategy(StrEnum):
    """Migration strategy for a run. Each has a planner in :mod:`lakeshift.plans`."""

    SCHEMA_ONLY = "SCHEMA_ONLY"
    VIEWS = "VIEWS"
    LINKED = "LINKED"
    COMMON = "COMMON"
    CONVERT_LINKED = "CONVERT_LINKED"
    SQL = "SQL"
    EXPORT_IMPORT = "EXPORT_IMPORT"
    HYBRID = "HYBRID"
    STORAGE_MIGRATION = "STORAGE_MIGRATION"
    ACID_IN_PLACE = "ACID_IN_PLACE"
    ICEBERG_CONVERSION = "ICEBERG_CONVERSION"
    DUMP = "DUMP"


class StorageMethod(StrEnum):
    """How a storage migration moves a table."""

    RELOCATE = "RELOCATE"
    ARCHIVE = "ARCHIVE"
    REWRITE = "REWRITE"


class LoadStyle(StrEnum):
    """How a load statement distributes each partition's rows to writers."""

    DISTRIBUTED = "DISTRIBUTED"
    SORTED = "SORTED"
    PLAIN = "PLAIN"


class WarehouseVersion(StrEnum):
    """Warehouse version, which determines the supported session settings."""

    UNKNOWN = "UNKNOWN"
    LEGACY = "LEGACY"
    EARLY_3 = "EARLY_3"
    CURRENT = "CURRENT"


class CopyDirection(StrEnum):
    """Whether a direct copy is pulled by the target or pushed by the source."""

    PULL = "PULL"
    PUSH = "PUSH"


class FolderCheck(StrEnum):
    """Which folders must exist on a read-only standby before a statement can reference them."""

    NONE = "NONE"
    DATABASES = "DATABASES"
    ALL = "ALL"


ROW_COPY_STRATEGIES = (Strategy.SQL, Strategy.EXPORT_IMPORT, Strategy.HYBRID)
RELOCATING_STRATEGIES = (
    Strategy.SCHEMA_ONLY,
    Strategy.CONVERT_LINKED,
    Strategy.STORAGE_MIGRATION,
    *ROW_COPY_STRATEGIES,
)
SINGLE_CLUSTER_STRATEGIES = (
    Strategy.STORAGE_MIGRATION,
    Strategy.ACID_IN_PLACE,
    Strategy.ICEBERG_CONVERSION,
    Strategy.DUMP,
)
_TWO_CLUSTER_STRATEGIES = set(Strategy) - set(SINGLE_CLUSTER_STRATEGIES)

# Options that only some strategies support.
_STRATEGIES_BY_OPTION = {
    "sync": {
        Strategy.SCHEMA_ONLY,
        Strategy.LINKED,
        Strategy.COMMON,
        *ROW_COPY_STRATEGIES,
    },
    "downgrade_acid": {
        Strategy.ACID_IN_PLACE,
        Strategy.STORAGE_MIGRATION,
        *ROW_COPY_STRATEGIES,
    },
    "to_iceberg": {Strategy.SQL, Strategy.STORAGE_MIGRATION},
    "staging_storage": {Strategy.SCHEMA_ONLY, *ROW_COPY_STRATEGIES},
    "plan_file_copies": {Strategy.SCHEMA_ONLY},
    "copy_avro_schemas": {Strategy.SCHEMA_ONLY, *ROW_COPY_STRATEGIES},
    "derive_location_map": set(RELOCATING_STRATEGIES),
    "register_partitions": {
        Strategy.LINKED,
        Strategy.COMMON,
        Strategy.SQL,
        Strategy.HYBRID,
    },
    "database_prefix": _TWO_CLUSTER_STRATEGIES,
    "database_rename": _TWO_CLUSTER_STRATEGIES,
    "legacy_source": {Strategy.DUMP, *_TWO_CLUSTER_STRATEGIES},
    "execute": set(Strategy) - {Strategy.DUMP},
}

# Table kinds supported by each strategy. Unlisted strategies default to NATIVE_KINDS.
_KINDS_BY_STRATEGY = {
    Strategy.VIEWS: {TableKind.VIEW},
    Strategy.ACID_IN_PLACE: {TableKind.ACID},
    Strategy.SCHEMA_ONLY: {*NATIVE_KINDS, TableKind.NON_NATIVE},
    Strategy.DUMP: set(TableKind) - {TableKind.OTHER},
}


@dataclass(frozen=True)
class TableSelection:
    """Table filters. Patterns are Java regular expressions; limits below 1 are disabled."""

    #: Databases to include. Empty means all databases.
    databases: tuple[str, ...] = ()
    #: Matches anywhere in the database name.
    database_pattern: str | None = None
    #: Must match the whole table name. When set, ``exclude_tables`` is ignored.
    include_tables: str | None = None
    exclude_tables: str | None = None
    kinds: tuple[TableKind, ...] = PLAIN_KINDS
    max_size_mib: int = 0
    max_partitions: int = 0


@dataclass(frozen=True)
class Warehouse:
    """Warehouse root directories for external and managed tables."""

    external_dir: str | None = None
    managed_dir: str | None = None

    @property
    def is_complete(self) -> bool:
        return all(
            path and path.strip() for path in (self.external_dir, self.managed_dir)
        )


DEFAULT_WAREHOUSE = Warehouse(
    "/warehouse/tablespace/external/hive", "/warehouse/tablespace/managed/hive"
)


@dataclass(frozen=True)
class PartitionLimits:
    """Maximum partition count for each copy method; 0 or less means unlimited."""

    export: int = 100
    sql: int = 500
    acid: int = 500


@dataclass(frozen=True)
class SessionSettings:
    """User-defined settings for data load sessions, such as a queue name.

    They are sent to the warehouse as SET statements, or applied to Spark when it runs the load.
    """

    both: Mapping[str, str] = field(default_factory=dict)
    #: Source (``left``) and target (``right``) settings. Each overrides ``both``.
    left: Mapping[str, str] = field(default_factory=dict)
    right: Mapping[str, str] = field(default_factory=dict)

    def of(self, env: str) -> dict[str, str]:
        return {**self.both, **(self.left if env == LEFT else self.right)}


def _format_utc_now(fmt: str) -> str:
    return datetime.now(UTC).strftime(fmt)


@dataclass(frozen=True, kw_only=True)
class Settings:
    strategy: Strategy = Strategy.SCHEMA_ONLY
    selection: TableSelection = TableSelection()
    #: Execute the plan. The default is a dry run that only writes the plan.
    execute: bool = False
    #: Maximum connections per cluster during execution, or maximum concurrent Spark loads.
    connections: int = 10
    #: Maximum number of tables and partitions that Spark loads in a single scan and write.
    folders_per_load: int = 5000
    session: SessionSettings = field(default_factory=SessionSettings)
    #: Maximum partitions added per statement during execution or partition registration.
    partitions_per_statement: int = 100
    #: Migrate from RIGHT to LEFT, e.g. for failback.
    flip: bool = False
    #: Run timestamp in UTC, recorded in the marker properties of new tables.
    run_time: str = field(default_factory=lambda: _format_utc_now("%Y-%m-%d %H:%M:%S"))
    #: Run identifier that isolates this run's staging folders from those of other runs.
    run_marker: str = field(default_factory=lambda: _format_utc_now("%Y%m%d_%H%M%S"))

    #: Target filesystem URI, such as ``hdfs://newlake``.
    target_namespace: str | None = None
    #: Default source filesystem, used to resolve paths without a namespace.
    source_namespace: str | None = None
    #: Alternative path per namespace for file copy tasks to use, such as a mount point.
    mounts: Mapping[str, str] = field(default_factory=dict)
    #: Copy each table's Avro schema file to the target, and create the table only on success.
    copy_avro_schemas: bool = False
    #: Place unmapped tables under their database's warehouse folder instead of keeping their path.
    align_locations: bool = False
    #: Extend the location map with mappings derived from the warehouse plans.
    derive_location_map: bool = False
    #: When aligning, also move unmapped partitions outside their table location to standard paths.
    gather_strays: bool = False
    #: Default for databases without a valid warehouse plan. If it is incomplete,
    #: ``environment_warehouse`` is used instead.
    warehouse: Warehouse = DEFAULT_WAREHOUSE
    environment_warehouse: Warehouse = Warehouse()
    database_prefix: str = ""
    #: New name for the database. Takes precedence over ``database_prefix``.
    database_rename: str | None = None
    #: In a schema-only run, also generate a copy plan for an external copy tool. Always enabled
    #: with staging storage.
    plan_file_copies: bool = False
    copy_direction: CopyDirection = CopyDirection.PULL
    #: Register each partition of LINKED, COMMON and shadow tables at its actual location, instead
    #: of discovering only those at standard paths. Always enabled when executing.
    register_partitions: bool = False
    #: Copy database parameters, except keys that fully match a ``skipped_database_keys`` pattern.
    copy_database_parameters: bool = False
    skipped_database_keys: tuple[str, ...] = (r"repl\..*",)

    #: Replace or drop target tables that differ from the source, instead of leaving them unchanged.
    sync: bool = False
    #: Continue if the target table already exists, regardless of its schema.
    create_if_not_exists: bool = False
    #: Either option prevents new tables from owning their data, so dropping them deletes no files.
    read_only: bool = False
    no_purge: bool = False
    #: In a read-only run, refuse objects whose folders have not been replicated yet.
    folder_check: FolderCheck = FolderCheck.NONE
    transfer_ownership: bool = False
    #: Create views in dependency order instead of name order.
    order_views: bool = False
    #: A legacy cluster runs Hive 1 or 2.
    legacy_source: bool = False
    legacy_target: bool = False

    #: Repair DDL clauses that can't be replayed, and replace obsolete SerDe classes.
    repair_definitions: bool = True
    #: Convert ACID tables to external tables. Without this, ACID_IN_PLACE only removes bucketing.
    downgrade_acid: bool = False
    #: Remove bucketing from ACID tables with at most this many buckets.
    bucket_threshold: int = 2
    #: Convert tables to Iceberg when their data is rewritten.
    to_iceberg: bool = False
    iceberg_version: int = 2
    iceberg_properties: Mapping[str, str] = field(default_factory=dict)

    #: Shared intermediate storage for clusters that can't access each other directly.
    staging_storage: str | None = None
    #: Path prefix for intermediate data without staging storage. The database name is appended.
    export_prefix: str = "/apps/hive/warehouse/export_"
    limits: PartitionLimits = PartitionLimits()
    load_style: LoadStyle = LoadStyle.DISTRIBUTED
    #: Compute table sizes and distribute large partitions across multiple writers.
    auto_tune: bool = False
    #: Follow each load statement with a check that fails unless all rows were loaded. Row counts
    #: are always checked for Spark loads.
    verify_loads: bool = False
    compress_text: bool = False
    gather_statistics: bool = False
    #: When the version is known, loads set all session settings explicitly, even disabled ones.
    source_version: WarehouseVersion = WarehouseVersion.UNKNOWN
    #: When executing, leave cleanup to be run manually. Archives always require manual cleanup.
    keep_working_tables: bool = False
    storage_method: StorageMethod = StorageMethod.RELOCATE
    #: Maximum incremental copy passes for a table that is still receiving writes.
    copy_passes: int = 3
    #: An external tool has already run the copy plan, so execution only updates the catalog.
    files_copied: bool = False
    #: Refuse to relocate a table with any nonstandard location, instead of only warning.
    strict: bool = True

    def __post_init__(self):
        errors = [*_find_strategy_conflicts(self), *_find_invalid_values(self)]
        if errors:
            raise InvalidSettingsError("; ".join(errors))

    @property
    def started_at(self) -> datetime:
        return datetime.fromisoformat(self.run_time).replace(tzinfo=UTC)

    @property
    def may_own_data(self) -> bool:
        return not (self.read_only or self.no_purge or self.legacy_target)

    @property
    def registers_partitions(self) -> bool:
        """Whether partitions are registered explicitly instead of discovered.

        Always true when executing a strategy that supports it, because discovery would silently
        skip partitions at nonstandard locations and omit their rows.
        """
        required_for_execution = (
            self.execute
            and self.strategy in _STRATEGIES_BY_OPTION["register_partitions"]
        )
        return self.register_partitions or required_for_execution

    @property
    def rewrites_storage(self) -> bool:
        is_storage_migration = self.strategy == Strategy.STORAGE_MIGRATION
        return is_storage_migration and self.storage_method == StorageMethod.REWRITE

    @property
    def copies_storage(self) -> bool:
        return self.strategy == Strategy.STORAGE_MIGRATION and not self.rewrites_storage

    @property
    def copies_files(self) -> bool:
        return self.copies_storage and not self.files_copied

    @classmethod
    def from_dict(
        cls, options: Mapping, defaults: "Settings | None" = None
    ) -> "Settings":
        """Build settings from parsed JSON, where nested objects represent option groups."""
        return _build_settings_group(cls, options, defaults)


def _find_strategy_conflicts(settings: Settings) -> Iterator[str]:
    strategy = settings.strategy
    kinds = set(settings.selection.kinds)
    if strategy in RELOCATING_STRATEGIES and not settings.target_namespace:
        yield f"{strategy} needs a target_namespace"
    for name, strategies in _STRATEGIES_BY_OPTION.items():
        if getattr(settings, name) and strategy not in strategies:
            yield f"{name} doesn't apply to {strategy}"
    requires_rewrite = settings.downgrade_acid or settings.to_iceberg
    if (
        strategy == Strategy.STORAGE_MIGRATION
        and requires_rewrite
        and not settings.rewrites_storage
    ):
        yield "a file copy can't downgrade or convert tables; use storage_method REWRITE"
    if settings.files_copied and not settings.copies_storage:
        yield "files_copied applies only to a storage migration by file copy"
    checks_folders = settings.folder_check != FolderCheck.NONE
    if checks_folders and not (strategy == Strategy.SCHEMA_ONLY and settings.read_only):
        yield "folder_check applies only to a read_only run of SCHEMA_ONLY"
    supported_kinds = _KINDS_BY_STRATEGY.get(strategy, set(NATIVE_KINDS))
    if not kinds or not kinds <= supported_kinds:
        yield f"{strategy} takes some of the kinds {', '.join(sorted(supported_kinds))}"


def _find_invalid_values(settings: Settings) -> Iterator[str]:
    for name in ("target_namespace", "source_namespace", "staging_storage"):
        uri = getattr(settings, name)
        if uri and not re.fullmatch(r"[A-Za-z][\w+.-]*://(\S*[^\s/])?", uri):
            yield f"{name} must read scheme://authority, without a closing slash"
    try:
        datetime.fromisoformat(settings.run_time)
    except ValueError:
        yield "run_time must read like 2025-01-31 23:59:00"
    if settings.legacy_target and not settings.legacy_source:
        yield "tables can't move from a current cluster to a legacy one"
    if settings.database_rename and len(settings.selection.databases) != 1:
        yield "database_rename needs exactly one selected database"
    if settings.copy_avro_schemas and not settings.source_namespace:
        yield "copy_avro_schemas needs a source_namespace, for the schema URLs that have none"
    for key, value in (
        *settings.session.of(LEFT).items(),
        *settings.session.of(RIGHT).items(),
    ):
        if not re.fullmatch(r"[\w.:-]+=[^;\r\n]*", f"{key}={value}"):
            yield f"{key}={value} can't be sent as one SET statement"
    if settings.iceberg_version not in (1, 2):
        yield "iceberg_version must be 1 or 2"
    for name in (
        "connections",
        "partitions_per_statement",
        "folders_per_load",
        "copy_passes",
    ):
        if getattr(settings, name) < 1:
            yield f"{name} must be at least 1"
    for warehouse in (settings.warehouse, settings.environment_warehouse):
        if warehouse.is_complete and warehouse.external_dir.strip(
            "/ "
        ) == warehouse.managed_dir.strip("/ "):
            yield "the external and the managed warehouse directory must differ"


def _build_settings_group(group_cls: type, options: Mapping, defaults=None):
    field_types = {option.name: option.type for option in fields(group_cls)}
    unknown_options = sorted(set(options) - set(field_types))
    if unknown_options:
        raise InvalidSettingsError(f"unknown options: {', '.join(unknown_options)}")
    values = dict(vars(defaults)) if defaults else {}
    for name, raw_value in options.items():
        if is_dataclass(field_types[name]) and isinstance(raw_value, Mapping):
            values[name] = _build_settings_group(
                field_types[name], raw_value, values.get(name)
            )
        else:
            values[name] = _convert_option(name, field_types[name], raw_value)
    return group_cls(**values)


def _convert_option(name: str, field_type, raw_value):
    origin_type = getattr(field_type, "__origin__", field_type)
    if origin_type is tuple and isinstance(raw_value, list):
        return tuple(
            _convert_option(name, field_type.__args__[0], item) for item in raw_value
        )
    if isinstance(field_type, EnumType) and raw_value in list(field_type):
        return field_type(raw_value)
    if isinstance(raw_value, origin_type):
        return raw_value
    raise InvalidSettingsError(f"{raw_value!r} is no valid value for {name}")
