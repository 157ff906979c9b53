"""Check that every folder a plan references has been replicated to the read-only standby.

The warehouse creates missing folders automatically, and any such write breaks snapshot-based
replication. These checks use only the storage listing and never access the storage itself.
"""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, isnull, lit, struct

from lakeshift.functions import paths
from lakeshift.functions.conditions import case_when, null_as_false
from lakeshift.locations.warehouses import resolve_warehouses, rename_database_folder
from lakeshift.operators.joins import lookup_join
from lakeshift.operators.prefixes import join_enclosing_folders
from lakeshift.plans.databases import filter_databases
from lakeshift.plans.plan import Plan, is_ready
from lakeshift.settings import FolderCheck, Settings
from lakeshift.sources.catalog import TABLE_KEY, Catalog
from lakeshift.vocabulary import Phase
from lakeshift.workspace import materialize

READY = "READY"
NO_DATABASE_FOLDER = "NO_DATABASE_FOLDER"


def get_required_folders(
    catalog: Catalog, folders: DataFrame, settings: Settings
) -> DataFrame:
    """Return (db_name, tbl_name, part_name, target_dir, folder_exists) for each required folder.

    Covers the selected databases and ``folders``, which holds tables and partitions with their
    ``new_location``. A folder exists if the listing has at least one file under it. An unknown
    location counts as missing.
    """
    database_dir = rename_database_folder(col("external_home"), settings)
    database_folders = filter_databases(
        resolve_warehouses(catalog, settings), settings
    ).select(
        "db_name",
        paths.prepend_namespace(database_dir, settings.target_namespace).alias(
            "target_dir"
        ),
    )
    data_folders = folders.select(
        *TABLE_KEY, "part_name", col("new_location").alias("target_dir")
    )
    required_folders = materialize(
        data_folders.unionByName(database_folders, allowMissingColumns=True)
    )

    standby_files = catalog.files.filter(
        col("dir_path").startswith(settings.target_namespace)
    )
    listed_dirs = materialize(standby_files.select("dir_path").distinct())
    target_dirs = required_folders.select("target_dir").distinct()
    matched_dirs = join_enclosing_folders(
        listed_dirs, "dir_path", target_dirs, "target_dir"
    )
    existing_dirs = matched_dirs.select(
        "target_dir", lit(True).alias("folder_exists")
    ).distinct()
    salt_key = struct("tbl_name", "part_name")
    joined = lookup_join(
        required_folders,
        materialize(existing_dirs),
        ["target_dir"],
        spread_by=salt_key,
        how="left",
    )
    folder_exists = null_as_false(col("folder_exists")).alias("folder_exists")
    return materialize(joined.select(*required_folders.columns, folder_exists))


def get_missing_folders(required_folders: DataFrame) -> DataFrame:
    return required_folders.filter(~col("folder_exists")).drop("folder_exists")


def summarize_readiness(required_folders: DataFrame) -> DataFrame:
    """Return the ``status`` and ``partitions_missing`` count of each database and table.

    Expects the output of :func:`get_required_folders`.
    """
    is_database = isnull("tbl_name")
    folder_exists = col("folder_exists")
    # Count each missing partition for both its table and its database (null table name).
    rollup_keys = array(array(*TABLE_KEY), array("db_name", lit(None)))
    missing_partitions = get_missing_folders(required_folders).dropna(
        subset="part_name"
    )
    missing_counts = (
        missing_partitions.select(explode(rollup_keys).alias("owner"))
        .groupBy("owner")
        .count()
    )
    catalog_objects = required_folders.filter(isnull("part_name")).withColumn(
        "owner", array(*TABLE_KEY)
    )
    databases = (
        required_folders.filter(is_database)
        .groupBy("db_name")
        .agg(F.min(folder_exists).alias("has_home"))
    )
    status = case_when(
        (~col("has_home"), NO_DATABASE_FOLDER),
        (is_database, READY),
        (~folder_exists, "NO_TABLE_FOLDER"),
        (col("count") > 0, "PARTITIONS_MISSING"),
        otherwise=READY,
    )
    objects_with_counts = catalog_objects.join(missing_counts, "owner", "left").fillna(
        0, "count"
    )
    return lookup_join(
        objects_with_counts, databases, ["db_name"], spread_by="tbl_name"
    ).select(
        *TABLE_KEY,
        "target_dir",
        folder_exists,
        col("count").alias("partitions_missing"),
        status.alias("status"),
    )


def apply_folder_check(catalog: Catalog, plan: Plan, settings: Settings) -> Plan:
    """Return the plan without the statements for objects that fail ``settings.folder_check``.

    Adds the ``missing_folders`` and ``refused_databases`` findings.
    """
    tables = plan.tables.filter(is_ready()).dropna(subset="target_location")
    table_folders = tables.select(
        *TABLE_KEY, col("target_location").alias("new_location")
    )
    folders = plan.partitions.unionByName(table_folders, allowMissingColumns=True)
    checks_tables = lit(settings.folder_check == FolderCheck.ALL)
    required_folders = get_required_folders(
        catalog, folders.filter(checks_tables), settings
    )
    failed_checks = summarize_readiness(required_folders).filter(col("status") != READY)
    failed_checks = failed_checks.withColumnRenamed("status", "reason")
    refused_databases = materialize(
        failed_checks.filter(isnull("tbl_name")).select("db_name", "reason")
    )

    salt_key = struct("tbl_name", "part_name")
    statements = lookup_join(
        plan.statements,
        refused_databases,
        ["db_name"],
        spread_by=salt_key,
        how="left_anti",
    )
    findings = {
        "missing_folders": get_missing_folders(required_folders),
        "refused_databases": refused_databases,
    }
    plan = replace(plan, statements=statements, findings={**plan.findings, **findings})
    refused_db_tables = lookup_join(
        plan.tables.select(TABLE_KEY),
        refused_databases,
        ["db_name"],
        spread_by="tbl_name",
    )
    return plan.ending(
        refused_db_tables.union(failed_checks.select(refused_db_tables.columns)),
        Phase.ERROR,
    )
