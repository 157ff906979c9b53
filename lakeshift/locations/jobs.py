"""Built-in jobs that compute target locations and plan the required folder copies."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, isnotnull, lit, md5, when

from lakeshift import site
from lakeshift.errors import InvalidSettingsError
from lakeshift.functions import ddl, partitions, paths
from lakeshift.locations import copy_plans, map_building, translation, warehouses
from lakeshift.operators.joins import lookup_join
from lakeshift.operators.sizing import repartition_if_small
from lakeshift.settings import Settings
from lakeshift.sources.catalog import TABLE_KEY, Catalog
from lakeshift.sources.schemas import read_table
from lakeshift.vocabulary import LEFT, NATIVE_KINDS, TRANSFER_PREFIX
from lakeshift.workspace import Output, run_concurrently, materialize

RELOCATE_NONSTANDARD_SETTINGS = site.make_preset(gather_strays=True)
DB_PREFIX_SETTINGS = site.make_preset(database_prefix="dr_")


def location_parts(
    spark: SparkSession, data_dir: str, *, new_namespace: str = site.TARGET_NAMESPACE
) -> DataFrame:
    """Parse each storage location into components and derive the URIs needed for migration."""
    location = col("location")
    storage_descriptors = repartition_if_small(
        read_table(spark, data_dir, "meta_sds"), "sd_id"
    )
    return storage_descriptors.withColumn(
        "location", paths.normalize_location(col("location_uri"))
    ).select(
        "sd_id",
        paths.namespace(location).alias("namespace_uri"),
        paths.protocol(location).alias("protocol"),
        paths.path(location).alias("rel_path"),
        paths.first_segment(location).alias("first_dir"),
        paths.last_segment(location).alias("last_dir"),
        paths.parent(location).alias("parent_uri"),
        paths.drop_last_segments(location, 2).alias("grandparent_uri"),
        paths.replace_namespace(location, new_namespace).alias("moved_uri"),
        paths.prefix_last_segment(location, TRANSFER_PREFIX).alias("prefixed_uri"),
    )


def partition_specs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each partition's spec and whether its keys match the table's partition columns."""
    catalog = Catalog.from_parquet(spark, data_dir)
    tables = catalog.tables().select("tbl_id", "partition_columns")
    part_name = col("part_name")
    return lookup_join(
        catalog.partition_names, tables, ["tbl_id"], spread_by="part_id"
    ).select(
        "part_id",
        partitions.key_count(part_name).alias("key_count"),
        partitions.to_spec(part_name).alias("spec"),
        partitions.is_default_partition(part_name).alias("is_default"),
        (partitions.keys(part_name) == col("partition_columns")).alias("keys_match"),
    )


def avro_schema_relocation(
    spark: SparkSession, data_dir: str, *, new_namespace: str = site.TARGET_NAMESPACE
) -> DataFrame:
    """Return the tables that reference an Avro schema file, with its source and target URLs.

    Runs with ``copy_avro_schemas`` enabled copy these files.
    """
    schema_url = ddl.avro_schema_url(col("ddl"))
    catalog = Catalog.from_parquet(spark, data_dir)
    tables = catalog.candidates(kinds=()).withColumn("source_url", schema_url)
    source = col("source_url")
    target = paths.replace_namespace(source, new_namespace)
    return tables.filter(source.isNotNull()).select(
        *TABLE_KEY,
        source,
        paths.namespace(source).isNull().alias("is_relative"),
        target.alias("target_url"),
        paths.parent(target).alias("target_folder"),
    )


def warehouse_resolution(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: Settings = site.DIRECT_PRESET,
    output_dir: str | None = None,
) -> DataFrame:
    """Resolve the external and managed warehouse folders for each source database.

    Writes ``unusable_plans``.
    """
    catalog = Catalog.from_parquet(spark, data_dir)
    resolved = warehouses.resolve_warehouses(catalog, settings)
    output = Output(spark, "warehouse_resolution", output_dir)
    output.table("unusable_plans", warehouses.find_unusable_plans(catalog))
    path_columns = ["external_dir", "managed_dir", "external_home", "managed_home"]
    return resolved.select("db_name", "plan_problem", "origin", *path_columns)


def source_locations(
    spark: SparkSession, data_dir: str, *, level: int = 1, output_dir: str | None = None
) -> DataFrame:
    """Summarize the base folders where each database's data is actually stored.

    Writes ``folder_tables``, which lists the tables with data in each folder.
    """
    folders = map_building.find_base_folders(
        Catalog.from_parquet(spark, data_dir), level
    )
    folders = Output(spark, "source_locations", output_dir).table(
        "folder_tables", folders
    )
    return folders.groupBy(*map_building.BASE_FOLDER_KEY).agg(
        count("*").alias("table_count"),
        F.min("tbl_name").alias("first_table"),
        F.sum("stray_partitions").alias("stray_partitions"),
    )


def location_map_build(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: Settings = site.DIRECT_PRESET,
    output_dir: str | None = None,
) -> DataFrame:
    """Merge the user's location map with mappings derived from the warehouse plans.

    Writes ``location_map`` and ``contested_prefixes``.
    """
    catalog = Catalog.from_parquet(spark, data_dir)
    proposals = materialize(map_building.propose_mappings(catalog, settings))
    results = {
        "location_map": map_building.merge_mappings(
            catalog.raw("location_map"), proposals
        ),
        "contested_prefixes": map_building.find_conflicting_prefixes(proposals),
    }
    return Output(spark, "location_map_build", output_dir).tables(results)[
        "location_map"
    ]


def translate_locations_relative(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: Settings = DB_PREFIX_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Apply the location map, falling back to the source path with the target database name.

    Writes ``translations``.
    """
    catalog = Catalog.from_parquet(spark, data_dir).narrowed(
        settings.selection.databases
    )
    tables = catalog.candidates().select("tbl_id", *TABLE_KEY, "table_type", "location")
    translated = translation.translate_relative(
        catalog.folders_of(materialize(tables)), catalog, settings
    )
    target_db = warehouses.target_database(settings).alias("target_db")
    translated = translated.select(
        *TABLE_KEY, "part_name", target_db, "matched_prefix", "rule", "new_location"
    )
    return Output(spark, "translate_locations_relative", output_dir).table(
        "translations", translated
    )


def translate_locations_aligned(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: Settings = site.DIRECT_PRESET,
    output_dir: str | None = None,
) -> DataFrame:
    """Apply the location map, falling back to a path under the database's warehouse folders.

    Writes ``translations``, and ``findings`` with each table's errors and warnings.
    """
    catalog = Catalog.from_parquet(spark, data_dir).narrowed(
        settings.selection.databases
    )
    tables = catalog.candidates().select(
        "tbl_id", "db_id", *TABLE_KEY, "table_type", "location"
    )
    tables = materialize(warehouses.with_database_dirs(tables, catalog, settings))
    translated = translation.translate_aligned(
        catalog.folders_of(tables), catalog, settings
    )
    translated = translated.select(
        *TABLE_KEY, "part_name", "rule", "new_location", "outside_home"
    )

    output = Output(spark, "translate_locations_aligned", output_dir)
    translated = output.table("translations", translated)
    is_unresolved = col("new_location").isNull()
    severity = when(is_unresolved, "ERROR").otherwise("WARNING").alias("severity")
    finding = (
        when(is_unresolved, col("rule")).otherwise("OUTSIDE_HOME").alias("finding")
    )
    findings = translated.filter(is_unresolved | col("outside_home")).groupBy(
        *TABLE_KEY, severity, finding
    )
    output.table("findings", findings.agg(count("*").alias("folder_count")))
    return translated


def nonstandard_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the partitions that a plain copy of the table folder would miss or misplace."""
    catalog = Catalog.from_parquet(spark, data_dir)
    tables = catalog.tables(LEFT, NATIVE_KINDS).select("tbl_id", *TABLE_KEY, "location")
    classified = catalog.partitions_of(tables).withColumn(
        "problem", translation.nonstandard_folder_reason()
    )
    nonstandard = materialize(classified.dropna(subset="problem"))
    table_summary = nonstandard.groupBy("tbl_id").agg(
        count("*").alias("table_problems"),
        bool_or(col("problem") != "OUTSIDE_TABLE").alias("fails_strict"),
    )
    return lookup_join(
        nonstandard, table_summary, ["tbl_id"], spread_by="part_id"
    ).select(
        *TABLE_KEY,
        "part_name",
        "problem",
        col("location").alias("partition_location"),
        "table_problems",
        "fails_strict",
    )


def copy_plan(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: Settings = site.DIRECT_PRESET,
    output_dir: str | None = None,
) -> DataFrame:
    """Plan the fewest folder copies that move all tables, with source, target and final folders.

    Writes the text outputs ``plans`` (each line ends with the source's final folder) and
    ``source_lists``, and the tables ``rejected_partitions`` and ``lost_targets``.
    """
    folders = copy_plans.get_folders_to_move(
        Catalog.from_parquet(spark, data_dir), settings
    )
    moves, rejections = copy_plans.split_moves_and_rejections(
        copy_plans.collapse_moves(folders)
    )
    plan = materialize(copy_plans.assign_jobs(copy_plans.resolve_conflicts(moves)))

    output = Output(spark, "copy_plan", output_dir)
    multi_source_plan = plan.filter(col("job_sources") > 1)
    run_concurrently(
        spark,
        [
            lambda: copy_plans.write_plans(plan, output.path("plans")),
            lambda: copy_plans.write_source_lists(
                multi_source_plan, output.path("source_lists")
            ),
            lambda: output.table("rejected_partitions", rejections),
            lambda: output.table(
                "lost_targets", copy_plans.find_discarded_moves(moves, plan)
            ),
        ],
    )
    return plan.select(
        "db_name", "source_dir", "target_dir", "target_count", "job_no", "final_dir"
    )


def copy_jobs_consolidated(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: Settings = site.DIRECT_PRESET,
    output_dir: str | None = None,
) -> DataFrame:
    """Plan fewer, larger copy jobs by copying the tables' parent folders.

    Writes ``jobs``, and the text output ``source_lists`` by ``job_id`` for multi-source jobs.
    """
    folders = copy_plans.get_folders_to_move(
        Catalog.from_parquet(spark, data_dir), settings
    )
    moves = copy_plans.distinct_moves(
        copy_plans.collapse_moves(folders, consolidate=True)
    )
    output = Output(spark, "copy_jobs_consolidated", output_dir)
    plan = materialize(copy_plans.resolve_conflicts(moves))
    jobs = copy_plans.summarize_jobs(plan).withColumn("job_id", md5("target_dir"))
    jobs = output.table("jobs", jobs)
    multi_source_jobs = jobs.filter(col("source_count") > 1)
    multi_source_plan = lookup_join(
        plan, multi_source_jobs, copy_plans.JOB_KEY, spread_by="source_dir"
    )
    copy_plans.write_source_lists(
        multi_source_plan, output.path("source_lists"), job="job_id"
    )
    return jobs.drop("job_id")


def copy_plan_two_hop(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: Settings = site.STAGED_PRESET,
    output_dir: str | None = None,
) -> DataFrame:
    """Plan folder copies through staging storage for clusters without direct connectivity.

    Writes the text output ``plans``, with one file per cluster and database.
    """
    if not settings.staging_storage:
        raise InvalidSettingsError("a two-hop copy needs staging_storage")
    moves = materialize(
        copy_plans.plan_two_hop_moves(Catalog.from_parquet(spark, data_dir), settings)
    )
    group_columns = ["env", "db_name"]
    plan = materialize(copy_plans.assign_jobs(moves, group_columns))
    copy_plans.write_plans(
        plan,
        Output(spark, "copy_plan_two_hop", output_dir).path("plans"),
        group_columns,
    )
    return plan.select(*moves.columns, "job_no", "job_sources")


def copy_plan_aligned(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: Settings = RELOCATE_NONSTANDARD_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Plan copies of non-transactional tables and their nonstandard partitions to aligned locations.

    Every partition is copied with its table, copied separately, or reported in
    ``unplaced_partitions``. Also writes ``shared_targets``, and ``copy_plan`` in the format that
    :mod:`lakeshift.movement.file_copy` executes.
    """
    tables, translated_partitions = copy_plans.get_aligned_folders(
        Catalog.from_parquet(spark, data_dir), settings
    )
    unresolved = translated_partitions.filter(col("new_location").isNull())
    results = Output(spark, "copy_plan_aligned", output_dir).tables(
        {
            "copy_plan": copy_plans.plan_copy_moves(tables, translated_partitions).drop(
                "part_id"
            ),
            "shared_targets": copy_plans.find_move_collisions(
                tables, translated_partitions
            ),
            "unplaced_partitions": unresolved.select(
                *TABLE_KEY, "part_name", "location", "rule"
            ),
        }
    )
    collisions = results["shared_targets"].select("new_location", lit(True))
    return lookup_join(
        results["copy_plan"],
        collisions.toDF("final_dir", "shares_target"),
        ["final_dir"],
        spread_by="source_dir",
        how="left",
    ).select(
        *results["copy_plan"].columns, isnotnull("shares_target").alias("shares_target")
    )


def copy_plan_volumes(
    spark: SparkSession, data_dir: str, *, settings: Settings = site.DIRECT_PRESET
) -> DataFrame:
    """Return file counts and sizes for each :func:`copy_plan` job, for scheduling transfers."""
    catalog = Catalog.from_parquet(spark, data_dir)
    collapsed_moves = copy_plans.collapse_moves(
        copy_plans.get_folders_to_move(catalog, settings)
    )
    plan = copy_plans.resolve_conflicts(copy_plans.distinct_moves(collapsed_moves))
    return copy_plans.compute_job_volumes(plan, catalog.files)


def target_collisions(
    spark: SparkSession, data_dir: str, *, settings: Settings = site.DIRECT_PRESET
) -> DataFrame:
    """Return the target folders that would receive data from more than one source folder."""
    catalog = Catalog.from_parquet(spark, data_dir)
    return copy_plans.find_collisions(copy_plans.get_folders_to_move(catalog, settings))
