"""In-place table migrations: bucket removal and conversion to external or Iceberg tables."""

from pyspark.sql.functions import array_contains, col, concat, lit, when

from lakeshift.definitions.rewriting import build_target_ddl, repair_tables
from lakeshift.functions import formats, properties, statements
from lakeshift.functions.conditions import case_when
from lakeshift.functions.numbers import exceeds_limit
from lakeshift.functions.text import is_blank
from lakeshift.inventory.selection import select_tables
from lakeshift.plans import plan as P
from lakeshift.plans.loads import build_load_steps, with_load_metadata, working_folder
from lakeshift.plans.row_moves import EXPORT_IMPORT, SQL, export_import_steps
from lakeshift.settings import Settings
from lakeshift.sources.catalog import Catalog
from lakeshift.sources.scripts import Step, build_statements
from lakeshift.vocabulary import ARCHIVE_SUFFIX, LEFT, Action, TableKind, TableProperty


def plan_acid_in_place(catalog: Catalog, settings: Settings) -> P.Plan:
    """Plan archiving each ACID table and loading it into a new table with the original name.

    With ``downgrade_acid`` the new table is external. Tables below the export partition limit then
    use EXPORT/IMPORT, which preserves bucketing; the rest are reloaded with SQL. Without that
    option, tables stay transactional and are reloaded to remove artificial bucketing, so those
    above the bucket threshold are rejected. The cleanup script drops the archived originals.
    """
    downgrade_acid = settings.downgrade_acid
    limits = settings.limits
    partition_count = col("partition_count")
    uses_export = (
        (partition_count < limits.export) | (limits.export <= 0)
    ) & downgrade_acid
    has_intentional_buckets = (col("buckets") > settings.bucket_threshold) & (
        not downgrade_acid
    )
    is_translated = properties.value(
        col("ddl"), TableProperty.TRANSLATED_TO_EXTERNAL
    ).isNotNull()
    uses_sql = col("route") == SQL
    marker_properties = {TableProperty.ACID_IN_PLACE: settings.run_time}
    default_location = lit(None).cast("string")
    owns_data = lit(settings.may_own_data and downgrade_acid)

    tables = select_tables(
        catalog, settings.selection, counted=True, measured=settings.auto_tune
    )
    tables = P.assign_actions(
        tables.withColumns(
            {
                "route": when(uses_export, EXPORT_IMPORT).otherwise(SQL),
                "translated": is_translated,
            }
        ),
        settings,
        Action.RECREATE,
        refusal=case_when(
            (has_intentional_buckets, "BUCKETS_INTENDED"),
            (exceeds_limit(partition_count, limits.acid), "TOO_MANY_PARTITIONS"),
        ),
        done_before=when(
            ~is_blank(properties.value(col("ddl"), TableProperty.ACID_IN_PLACE)),
            "DONE_BEFORE",
        ),
    )
    tables, load_metadata_columns = with_load_metadata(tables, settings)
    tables = build_target_ddl(
        repair_tables(tables.withColumn("ddl", when(uses_sql, col("ddl"))), settings),
        settings,
        external=lit(downgrade_acid),
        owns_data=owns_data,
        location=default_location,
        markers=marker_properties,
    )
    tables = P.record_decisions(
        tables,
        "route",
        "buckets",
        "translated",
        *load_metadata_columns,
        issues=when(uses_sql, concat("repairs", "changes")),
        drops_buckets=uses_sql & array_contains("changes", "BUCKETS_REMOVED"),
        target_location=default_location,
        working_dir=working_folder(settings),
        sets_purge=owns_data,
        definition=col("definition"),
        archive_name=concat("tbl_name", lit(ARCHIVE_SUFFIX)),
    )

    table_name = col("tbl_name")
    archive_name = col("archive_name")
    unset_sql = statements.unset_property(
        table_name, TableProperty.TRANSLATED_TO_EXTERNAL
    )
    steps = [
        Step("UNSET_TRANSLATED", LEFT, unset_sql, col("translated")),
        Step("RENAME", LEFT, statements.rename_table(table_name, archive_name)),
        P.create_target_step(LEFT),
        *build_load_steps(
            "LOAD_TARGET", LEFT, archive_name, table_name, settings, uses_sql
        ),
        *export_import_steps(settings, archive_name, LEFT, **marker_properties),
        *P.ownership_steps(settings, LEFT),
        Step(
            "DROP_ARCHIVE", LEFT, statements.drop_table(archive_name), is_cleanup=True
        ),
    ]
    return P.Plan(tables, build_statements(tables.filter(P.is_ready()), steps))


def plan_iceberg_conversion(catalog: Catalog, settings: Settings) -> P.Plan:
    """Plan converting external ORC, Parquet and Avro tables to Iceberg, reusing their data files."""
    file_format = col("file_format")
    tables = P.assign_actions(
        select_tables(catalog, settings.selection),
        settings,
        Action.CONVERT,
        refusal=case_when(
            (col("kind") != TableKind.EXTERNAL, "NOT_EXTERNAL"),
            (~file_format.isin(*formats.ICEBERG_FILE_FORMATS), "BAD_FORMAT"),
        ),
        done_before=when(formats.is_iceberg(col("ddl")), "ALREADY_ICEBERG"),
    )
    table_properties = {
        TableProperty.FORMAT_VERSION: str(settings.iceberg_version),
        TableProperty.STORAGE_HANDLER: formats.ICEBERG_HANDLER,
        TableProperty.WRITE_FORMAT: formats.iceberg_write_format(file_format),
        **settings.iceberg_properties,
    }
    convert_sql = statements.set_properties(
        col("tbl_name"), properties.of(table_properties)
    )
    tables = P.record_decisions(tables, "file_format", statement=convert_sql)
    steps = [Step("CONVERT", LEFT, col("statement"))]
    return P.Plan(tables, build_statements(tables.filter(P.is_ready()), steps))
