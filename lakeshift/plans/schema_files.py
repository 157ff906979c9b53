"""Copy the Avro schema files referenced by migrated tables.

These tables can't be created without their schema files. Each file keeps its path in the target
namespace, regardless of the location map, so that relative URLs still resolve.
"""

from dataclasses import replace

from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count_distinct,
    isnull,
    lit,
    when,
)

from lakeshift.functions import ddl, paths
from lakeshift.functions.conditions import true_condition_names
from lakeshift.functions.text import format_template
from lakeshift.movement import file_copy
from lakeshift.operators.joins import lookup_join
from lakeshift.plans.plan import Plan, is_ready
from lakeshift.settings import Settings
from lakeshift.sources.catalog import TABLE_KEY, Catalog
from lakeshift.vocabulary import LEFT, Action, Phase
from lakeshift.workspace import Output, materialize


def with_schema_files(catalog: Catalog, plan: Plan, settings: Settings) -> Plan:
    """Add ``schema_files`` to the plan and record an issue for each table with a relative schema URL.

    Tables are rejected if different schema files map to the same target path.
    """
    tables_to_create = plan.tables.filter(
        is_ready() & col("action").isin(Action.CREATE, Action.REPLACE)
    )
    tables = catalog.tables(LEFT).join(tables_to_create, "tbl_id", "left_semi")
    url = col("source_url")
    is_relative = paths.namespace(url).isNull()
    qualified_url = when(
        is_relative, paths.replace_namespace(url, settings.source_namespace)
    )
    files = materialize(
        tables.withColumn("source_url", ddl.avro_schema_url(col("ddl")))
        .filter(url.isNotNull())
        .select(
            "tbl_id",
            *TABLE_KEY,
            is_relative.alias("is_relative"),
            coalesce(qualified_url, url).alias("schema_file"),
            paths.replace_namespace(url, settings.target_namespace).alias("target_url"),
        )
    )
    flagged_tables = plan.tables.join(
        files.select("tbl_id", "is_relative"), "tbl_id", "left"
    )
    issues = concat(
        "issues", true_condition_names(RELATIVE_SCHEMA_URL=col("is_relative"))
    )
    tables = flagged_tables.withColumn("issues", issues).select(plan.tables.columns)

    source_counts = files.groupBy("target_url").agg(
        count_distinct("schema_file").alias("rivals")
    )
    conflicts = lookup_join(
        files, source_counts.filter("rivals > 1"), ["target_url"], spread_by="tbl_name"
    )
    conflicts = conflicts.withColumn(
        "error", format_template("another file goes to {target_url} too")
    )
    updated_plan = replace(plan, tables=tables, schema_files=files)
    return updated_plan.ending(conflicts, Phase.ERROR, "SCHEMA_FILE_CONTESTED")


def copy_schema_files(plan: Plan, settings: Settings, output: Output) -> Plan:
    """Copy the ready tables' schema files, overwriting existing ones, and fail tables whose copy fails.

    Files shared by multiple tables are copied once. Results are written to ``copied_schema_files``.
    """
    path_columns = {"source_path": "schema_file", "target_path": "target_url"}
    resolved_paths = {
        name: paths.resolve_mounts(col(url), settings.mounts)
        for name, url in path_columns.items()
    }
    ready_tables = plan.tables.filter(is_ready())
    files = plan.schema_files.join(ready_tables, TABLE_KEY, "left_semi").withColumns(
        resolved_paths
    )
    path_pairs = files.select(
        *path_columns, lit(0).cast("bigint").alias("size_bytes")
    ).distinct()
    copy_results = output.table(
        "copied_schema_files", file_copy.copy_files(materialize(path_pairs))
    )
    # Only successfully copied files have a checksum.
    error = coalesce("error", format_template("{source_path} is no file")).alias(
        "error"
    )
    failed_copies = copy_results.filter(isnull("sha256")).select(*path_columns, error)
    failed_tables = lookup_join(
        files, failed_copies, list(path_columns), spread_by="tbl_name"
    )
    return plan.ending(failed_tables, Phase.ERROR, "SCHEMA_FILE_MISSING")
