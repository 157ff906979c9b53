"""Table selection for a run. Excluded tables get a skip reason instead of being filtered out."""

from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from lakeshift.errors import InvalidSettingsError
from lakeshift.functions.conditions import case_when
from lakeshift.functions.numbers import exceeds_limit
from lakeshift.functions.text import is_full_match
from lakeshift.inventory.storage import STORAGE_METRICS, add_storage_metrics
from lakeshift.settings import TableSelection
from lakeshift.sources.catalog import Catalog, is_leftover_working_table
from lakeshift.vocabulary import LEFT, MIB, NATIVE_KINDS, PLAIN_KINDS, TableKind


def validate_patterns(spark: SparkSession, *patterns: str | None) -> None:
    """Fail before any data is read if Spark can't compile one of the regex patterns."""
    for pattern in filter(None, patterns):
        try:
            spark.sql("VALUES ('' RLIKE :pattern)", {"pattern": pattern}).first()
        except PySparkException as error:
            raise InvalidSettingsError(f"{pattern!r} is no valid pattern") from error


def validate_selection(spark: SparkSession, selection: TableSelection) -> None:
    validate_patterns(
        spark,
        selection.database_pattern,
        selection.include_tables,
        selection.exclude_tables,
    )


def skip_reason(selection: TableSelection, kind: Column) -> Column:
    """Return the skip reason based on ``db_name``, ``tbl_name`` and kind, or null if none."""
    table_name = col("tbl_name")
    reasons = []
    if selection.database_pattern:
        reasons.append((~col("db_name").rlike(selection.database_pattern), "DATABASE"))
    reasons.append((is_leftover_working_table(table_name), "REMNANT"))
    if selection.include_tables:
        reasons.append(
            (~is_full_match(table_name, selection.include_tables), "NOT_INCLUDED")
        )
    elif selection.exclude_tables:
        reasons.append(
            (is_full_match(table_name, selection.exclude_tables), "EXCLUDED")
        )
    reasons.append((kind == TableKind.OTHER, "UNREADABLE"))
    reasons.append(
        (~kind.isin(*selection.kinds), _kind_skip_reason(selection.kinds, kind))
    )
    return case_when(*reasons)


def _kind_skip_reason(selected_kinds: tuple[TableKind, ...], kind: Column) -> Column:
    """Return the skip reason for a table whose kind isn't selected.

    By default this is the table's kind. A views-only run reports NOT_VIEW, and a run for any other
    single non-plain kind reports ``NOT_<kind>`` for plain tables.
    """
    if set(selected_kinds) == {TableKind.VIEW}:
        return lit("NOT_VIEW")
    if len(selected_kinds) == 1 and selected_kinds[0] not in PLAIN_KINDS:
        return when(kind.isin(*PLAIN_KINDS), f"NOT_{selected_kinds[0]}").otherwise(kind)
    return kind


def limit_skip_reason(selection: TableSelection) -> Column:
    """Return the skip reason if ``partition_count`` or ``data_size`` exceeds a limit, else null."""
    return case_when(
        (exceeds_limit(col("partition_count"), selection.max_partitions), "PARTITIONS"),
        (exceeds_limit(col("data_size"), selection.max_size_mib * MIB), "SIZE"),
    )


def select_tables(
    catalog: Catalog,
    selection: TableSelection,
    *,
    counted: bool = False,
    measured: bool = False,
) -> DataFrame:
    """Return all source tables, with a ``skip_reason`` that is null for the selected ones.

    ``counted`` adds partition counts, and ``measured`` adds storage metrics for any URI scheme.
    Partitions and files are read only when these flags or the selection's limits require them.
    """
    validate_selection(catalog.spark, selection)
    tables = catalog.tables(LEFT)
    if counted or selection.max_partitions > 0:
        tables = catalog.with_partition_counts(tables)
    if measured or selection.max_size_mib > 0:
        native_tables = catalog.tables(LEFT, NATIVE_KINDS).select("tbl_id", "location")
        metrics = add_storage_metrics(
            native_tables, catalog.files, **({"schemes": None} if measured else {})
        )
        tables = tables.join(
            metrics.select("tbl_id", *STORAGE_METRICS), "tbl_id", "left"
        )
    reason = coalesce(skip_reason(selection, col("kind")), limit_skip_reason(selection))
    return tables.withColumn("skip_reason", reason)
