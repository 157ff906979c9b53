"""Load statement builders shared by all strategies that move table data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    concat,
    format_string,
    lit,
)

from lakeshift.functions import paths, statements
from lakeshift.functions.text import format_template
from lakeshift.inventory.tuning import recommend_write_settings
from lakeshift.locations.copy_plans import staging_root
from lakeshift.settings import LoadStyle, Settings, WarehouseVersion
from lakeshift.sources.catalog import has_partition_columns
from lakeshift.sources.scripts import Step

_TUNING_COLUMNS = [
    "ratio",
    "small_files",
    "max_split_bytes",
    "max_partitions",
    "writers",
]

_DYNAMIC_SORT_CONF_KEY = "hive.optimize.sort.dynamic.partition"
# On current warehouse versions, 0 always enables dynamic partition sorting and -1 disables it.
_SORTING_THRESHOLDS = {LoadStyle.SORTED: 0, LoadStyle.DISTRIBUTED: -1}


def working_folder(settings: Settings) -> Column:
    """Return a table's export or transfer directory, on staging storage if set, else on the source."""
    if settings.staging_storage:
        return format_template(
            "{root}/{db_name}/{tbl_name}", root=staging_root(settings)
        )
    namespace = paths.namespace_or_empty(col("location"))
    return format_template(
        "{ns}{prefix}{db_name}/{tbl_name}", ns=namespace, prefix=settings.export_prefix
    )


def with_load_metadata(
    tables: DataFrame, settings: Settings
) -> tuple[DataFrame, list[str]]:
    """Return the tables with the metadata columns :func:`build_load_steps` needs, and their names."""
    needs_serde_type = (
        settings.compress_text or settings.source_version != WarehouseVersion.UNKNOWN
    )
    metadata_columns = [
        "partition_columns",
        *(["serde_type"] if needs_serde_type else []),
    ]
    if settings.auto_tune:
        return recommend_write_settings(tables), [*metadata_columns, *_TUNING_COLUMNS]
    return tables, metadata_columns


def build_load_statement(source: Column, target: Column, settings: Settings) -> Column:
    """Build the statement that overwrites ``target`` from ``source`` in the configured load style."""
    partition_columns = statements.column_list(col("partition_columns"))
    distribute_by = (
        partition_columns if settings.load_style == LoadStyle.DISTRIBUTED else lit(None)
    )
    if settings.auto_tune:
        # Salt with a row hash, not a random number, so retries send each row to the same writer.
        salt = F.when(col("ratio") > 1, format_string("pmod(hash(*), %d),", "ratio"))
        distribute_by = concat(coalesce(salt, lit("")), distribute_by)
    if settings.to_iceberg:
        # Iceberg handles partitioning itself and doesn't accept a PARTITION clause.
        partition_columns = F.when(
            array_contains("issues", "NOT_CONVERTED_TO_ICEBERG"), partition_columns
        )
    return statements.load(source, target, partition_columns, distribute_by)


def build_session_statements(settings: Settings) -> list[Column]:
    """Build the SET statements that precede a table load, each null where it doesn't apply.

    Nothing is disabled if the warehouse version is unknown, as it may not support the setting.
    """
    version = settings.source_version
    style = settings.load_style
    is_known_version = version != WarehouseVersion.UNKNOWN
    is_text = col("serde_type") == "TEXT"
    session_conf = {}
    if settings.auto_tune:
        has_files = col("file_count") > 0
        session_conf["tez.grouping.max-size"] = F.when(
            col("small_files"), col("max_split_bytes")
        )
        session_conf["hive.exec.max.dynamic.partitions"] = F.when(
            has_files, col("max_partitions")
        )
        session_conf["hive.exec.reducers.max"] = F.when(has_files, col("writers"))
    if settings.compress_text:
        session_conf["hive.exec.compress.output"] = is_text
    elif is_known_version:
        session_conf["hive.exec.compress.output"] = F.when(is_text, False)
    if is_known_version or settings.gather_statistics:
        session_conf["hive.stats.autogather"] = lit(settings.gather_statistics)
        session_conf["hive.stats.column.autogather"] = lit(settings.gather_statistics)
    if version != WarehouseVersion.LEGACY and (
        is_known_version or style == LoadStyle.SORTED
    ):
        session_conf[_DYNAMIC_SORT_CONF_KEY] = F.when(
            has_partition_columns(), style == LoadStyle.SORTED
        )
    if version == WarehouseVersion.CURRENT and style in _SORTING_THRESHOLDS:
        threshold = _SORTING_THRESHOLDS[style]
        session_conf[f"{_DYNAMIC_SORT_CONF_KEY}.threshold"] = F.when(
            has_partition_columns(), threshold
        )
    return [
        format_template("SET {key}={to}", key=key, to=value.cast("string"))
        for key, value in session_conf.items()
    ]


def build_override_steps(env: str, settings: Settings, when: Column) -> list[Step]:
    """Build SET steps for the user's session overrides in the given environment."""
    overrides = settings.session.of(env).items()
    return [
        Step("SET", env, lit(f"SET {key}={value}"), when) for key, value in overrides
    ]


def build_load_steps(
    step_name: str,
    env: str,
    source: Column,
    target: Column,
    settings: Settings,
    when: Column,
) -> list[Step]:
    """Build the steps for session settings, user overrides, the load and optional verification."""
    steps = [
        Step("SET", env, statement, when)
        for statement in build_session_statements(settings)
    ]
    steps += build_override_steps(env, settings, when)
    steps.append(
        Step(step_name, env, build_load_statement(source, target, settings), when)
    )
    if settings.verify_loads:
        partition_columns = statements.column_list(col("partition_columns"))
        row_count_check = statements.assert_row_counts_match(
            source, target, partition_columns
        )
        steps.append(Step(f"VERIFY_{step_name}", env, row_count_check, when))
    return steps
