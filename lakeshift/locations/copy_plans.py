"""Collapse table and partition moves into folder-level copy plans.

A *job* copies one or more source folders into a single target folder. Each source is written to a
*final* folder under that target, which keeps the source's name unless the location map renames it.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_distinct,
    explode,
    inline,
    isnotnull,
    length,
    lit,
    sequence,
    struct,
    substr,
    when,
)

from lakeshift.functions import partitions, paths
from lakeshift.functions.conditions import case_when, null_as_false
from lakeshift.functions.text import format_template
from lakeshift.inventory.selection import select_tables
from lakeshift.inventory.storage import compute_folder_totals
from lakeshift.locations.translation import (
    as_external,
    translate_aligned,
    translate_relative,
)
from lakeshift.locations.warehouses import with_database_dirs
from lakeshift.operators.joins import lookup_join
from lakeshift.operators.numbering import number_rows
from lakeshift.operators.prefixes import join_enclosing_folders
from lakeshift.settings import CopyDirection, Settings
from lakeshift.sources.catalog import TABLE_KEY, Catalog
from lakeshift.sources.text_groups import write_text_groups
from lakeshift.vocabulary import LEFT, RIGHT
from lakeshift.workspace import materialize, materialize_all

JOB_KEY = ["db_name", "target_dir"]
_MOVE_COLUMNS = [*JOB_KEY, "source_dir", "final_dir"]


def _select_tables(catalog: Catalog, settings: Settings) -> DataFrame:
    selection = settings.selection
    tables = select_tables(catalog.narrowed(selection.databases), selection)
    selected = tables.filter(col("skip_reason").isNull())
    return as_external(selected.select("tbl_id", "db_id", *TABLE_KEY, "location"))


def get_folders_to_move(catalog: Catalog, settings: Settings) -> DataFrame:
    """Return the selected tables and their partitions with their new locations."""
    folders = catalog.folders_of(materialize(_select_tables(catalog, settings)))
    return translate_relative(folders, catalog, settings)


def collapse_moves(folders: DataFrame, consolidate: bool = False) -> DataFrame:
    """Add source_dir, target_dir, final_dir and a ``rejection`` reason for unmovable partitions.

    Partition paths are truncated to the enclosing table folder, so standard partitions are covered
    by their table's copy. With ``consolidate``, paths are truncated to the table's parent folder.
    """
    location = col("location")
    part_name = col("part_name")
    is_outside_table = ~paths.is_under(location, col("table_location"))
    rejection_reason = case_when(
        (part_name.isNull(), None),
        (location.isNull(), "UNKNOWN_LOCATION"),
        (~paths.ends_with_segments(location, part_name), "FOLDER_NAME"),
        (is_outside_table & col("mapped_path").isNull(), "UNMAPPED_OUTSIDE_TABLE"),
    )
    partition_depth = coalesce(partitions.key_count(part_name), lit(0))
    segments_to_drop = partition_depth + 1 if consolidate else partition_depth
    return folders.withColumns(
        {
            "rejection": rejection_reason,
            "source_dir": paths.drop_last_segments(location, segments_to_drop),
            "final_dir": paths.drop_last_segments(
                col("new_location"), segments_to_drop
            ),
            "target_dir": paths.drop_last_segments(
                col("new_location"), partition_depth + 1
            ),
        }
    )


def distinct_moves(collapsed_moves: DataFrame) -> DataFrame:
    return (
        collapsed_moves.filter(col("rejection").isNull())
        .select(_MOVE_COLUMNS)
        .distinct()
    )


def split_moves_and_rejections(
    collapsed_moves: DataFrame,
) -> tuple[DataFrame, DataFrame]:
    """Return the distinct moves and the rejected partitions, scanning the input only once."""
    is_rejected = isnotnull("rejection")
    detail_columns = (
        when(is_rejected, col(c)).alias(c)
        for c in ("tbl_name", "part_name", "location")
    )
    deduplicated = materialize(
        collapsed_moves.select(*_MOVE_COLUMNS, *detail_columns, "rejection").distinct()
    )
    return distinct_moves(deduplicated), deduplicated.filter(is_rejected).drop(
        *_MOVE_COLUMNS[1:]
    )


def resolve_conflicts(moves: DataFrame) -> DataFrame:
    """Keep each source folder's first target in sort order, out of ``target_count`` candidates."""
    targets = moves.groupBy(*JOB_KEY, "source_dir").agg(
        F.min("final_dir").alias("final_dir")
    )
    return (
        targets.groupBy("db_name", "source_dir")
        .agg(
            F.min(struct("target_dir", "final_dir")).alias("won"), count("*").alias("n")
        )
        .select("db_name", "source_dir", "won.*", col("n").alias("target_count"))
    )


def find_discarded_moves(moves: DataFrame, plan: DataFrame) -> DataFrame:
    """Return the moves dropped by conflict resolution, each with the target selected instead."""
    selected_targets = plan.filter(col("target_count") > 1).select(
        "db_name", "source_dir", col("target_dir").alias("kept_target")
    )
    conflicting_moves = lookup_join(
        moves, selected_targets, ["db_name", "source_dir"], spread_by="target_dir"
    )
    return conflicting_moves.filter(col("target_dir") != col("kept_target"))


def assign_jobs(
    plan: DataFrame, group_columns: Sequence[str] = ("db_name",)
) -> DataFrame:
    """Add ``job_no``, numbered in target order within each group, and the ``job_sources`` count."""
    job_key = [*group_columns, "target_dir"]
    jobs = plan.groupBy(*job_key).agg(count_distinct("source_dir").alias("job_sources"))
    return lookup_join(
        plan,
        number_rows(jobs, group_columns, ["target_dir"], "job_no"),
        job_key,
        spread_by="source_dir",
    )


def summarize_jobs(plan: DataFrame) -> DataFrame:
    """Return one row per job in a consolidated plan, with the arguments a copy tool needs.

    A single source is copied as a whole into the target's parent. Checksums are only comparable
    between HDFS clusters, and a job with multiple sources may span storage systems.
    """
    has_multiple_sources = col("source_count") > 1
    jobs = plan.groupBy(*JOB_KEY).agg(
        count("*").alias("source_count"), F.min("source_dir").alias("first_source")
    )
    target = col("target_dir")
    return jobs.withColumns(
        {
            "copy_to": when(has_multiple_sources, target).otherwise(
                paths.parent(target)
            ),
            "skip_checksum": has_multiple_sources
            | null_as_false(paths.scheme(col("first_source")) != "hdfs"),
        }
    )


def compute_job_volumes(plan: DataFrame, files: DataFrame) -> DataFrame:
    """Aggregate file counts and sizes per job without double-counting nested sources."""
    sources, folder_totals = materialize_all(
        plan.select(*JOB_KEY, "source_dir"), compute_folder_totals(files)
    )
    top_level_sources = sources.join(
        _find_nested_sources(sources), [*JOB_KEY, "source_dir"], "left_anti"
    )
    source_dirs = sources.select("source_dir").distinct()
    matched_folders = join_enclosing_folders(
        folder_totals, "dir_path", source_dirs, "source_dir"
    )
    sum_columns = ["file_count", "data_size", "small_file_count"]
    agg_exprs = [F.sum(name).alias(name) for name in sum_columns]
    agg_exprs.append(F.max("largest_file").alias("largest_file"))
    source_totals = matched_folders.groupBy("source_dir").agg(*agg_exprs)
    volumes = lookup_join(
        top_level_sources, source_totals, ["source_dir"], spread_by="db_name"
    )
    jobs = sources.groupBy(*JOB_KEY).agg(count("*").alias("source_count"))
    return jobs.join(volumes.groupBy(*JOB_KEY).agg(*agg_exprs), JOB_KEY, "left").fillna(
        0, sum_columns
    )


def _find_nested_sources(sources: DataFrame) -> DataFrame:
    """Return the sources nested under another source of the same job."""
    source = col("source_dir")
    ancestors = sources.withColumn(
        "depth", explode(sequence(lit(1), paths.segment_count(source)))
    )
    ancestors = ancestors.withColumn(
        "outer_dir", paths.leading_segments(source, col("depth"))
    )
    return lookup_join(
        ancestors.filter(col("outer_dir") != source),
        sources.withColumnRenamed("source_dir", "outer_dir"),
        [*JOB_KEY, "outer_dir"],
        spread_by="source_dir",
        how="left_semi",
    )


def plan_two_hop_moves(catalog: Catalog, settings: Settings) -> DataFrame:
    """Plan LEFT's push to staging and RIGHT's pull from it for each table missing on the target."""
    existing_tables = catalog.named_tables.filter(col("env") == RIGHT)
    tables = _select_tables(catalog, settings).join(
        existing_tables, TABLE_KEY, "left_anti"
    )
    staging_path = format_template(
        "{root}/{db_name}.db/{tbl_name}", root=staging_root(settings)
    )
    source = col("location")
    final = col("new_location")
    hops = array(
        _build_hop(LEFT, source, staging_path), _build_hop(RIGHT, staging_path, final)
    )
    moves = translate_relative(tables, catalog, settings).select(
        *TABLE_KEY, inline(hops)
    )
    return moves.withColumn("target_dir", paths.parent(col("final_dir")))


def staging_root(settings: Settings) -> str:
    return f"{settings.staging_storage}/working/{settings.run_marker}"


def plan_folder_moves(tables: DataFrame, translated_partitions: DataFrame) -> DataFrame:
    """Return (db_name, tbl_name, part_name, part_id, source_dir, final_dir), including renames.

    Each table moves to its ``target_location``. A partition gets a separate row unless moving its
    table already puts it at its ``new_location``.
    """
    location = col("location")
    table_location = col("table_location")
    implied_location = concat(
        "target_location", substr(location, length(table_location) + 1)
    )
    moves_with_table = paths.is_under(location, table_location) & (
        implied_location == col("new_location")
    )
    partition_moves = translated_partitions.filter(
        ~null_as_false(moves_with_table)
    ).select(*TABLE_KEY, "part_name", "part_id", location, "new_location")
    table_moves = tables.select(
        *TABLE_KEY, lit(None), lit(None), location, "target_location"
    )
    return partition_moves.union(table_moves).toDF(
        *TABLE_KEY, "part_name", "part_id", "source_dir", "final_dir"
    )


def plan_copy_moves(tables: DataFrame, translated_partitions: DataFrame) -> DataFrame:
    """Return the moves from :func:`plan_folder_moves` that require a copy."""
    return plan_folder_moves(tables, translated_partitions).filter(
        col("source_dir") != col("final_dir")
    )


def staging_dir(settings: Settings) -> Column:
    """Return a move's staging folder, or null if staging is disabled. These folders never nest."""
    if not settings.staging_storage:
        return lit(None).cast("string")
    root = staging_root(settings)
    partition_dir = format_template(
        "{root}/partitions/{id}", root=root, id=col("part_id").cast("string")
    )
    return coalesce(
        partition_dir, format_template("{root}/{db_name}.db/{tbl_name}", root=root)
    )


def split_into_hops(moves: DataFrame, settings: Settings) -> DataFrame:
    """Split cross-cluster moves into copy steps, each with the cluster (``env``) that runs it."""
    source = col("source_dir")
    final = col("final_dir")
    staging_path = staging_dir(settings)
    hops = [
        _build_hop(LEFT, source, staging_path),
        _build_hop(RIGHT, staging_path, final),
    ]
    if not settings.staging_storage:
        copy_env = LEFT if settings.copy_direction == CopyDirection.PUSH else RIGHT
        hops = [_build_hop(copy_env, source, final)]
    return moves.select(*TABLE_KEY, "part_name", inline(array(*hops)))


def _build_hop(env: str, source: Column, final: Column) -> Column:
    return struct(
        lit(env).alias("env"), source.alias("source_dir"), final.alias("final_dir")
    )


def get_aligned_folders(
    catalog: Catalog, settings: Settings
) -> tuple[DataFrame, DataFrame]:
    """Return the selected tables (as external) and all their partitions, with aligned locations."""
    tables = with_database_dirs(_select_tables(catalog, settings), catalog, settings)
    tables = translate_aligned(tables, catalog, settings)
    table_columns = ["tbl_id", *TABLE_KEY, "table_type", "location", "home"]
    tables = materialize(
        tables.select(*table_columns, col("new_location").alias("target_location"))
    )
    return tables, materialize(
        translate_aligned(catalog.partitions_of(tables), catalog, settings)
    )


def find_move_collisions(
    tables: DataFrame, translated_partitions: DataFrame
) -> DataFrame:
    """Run :func:`find_collisions` on every table and partition :func:`plan_folder_moves` covers."""
    folders = translated_partitions.select("tbl_id", "location", "new_location").union(
        tables.select("tbl_id", "location", "target_location")
    )
    return find_collisions(folders.dropna(subset="new_location"))


def find_collisions(folders: DataFrame) -> DataFrame:
    """Return the new locations that would receive data from more than one source folder."""
    return (
        folders.filter(col("location").isNotNull())
        .groupBy("new_location")
        .agg(
            count_distinct("location").alias("source_count"),
            F.min("location").alias("first_source"),
            F.max("location").alias("last_source"),
            count_distinct("tbl_id").alias("table_count"),
        )
        .filter(col("source_count") > 1)
    )


def write_plans(
    plan: DataFrame, output_dir: str, group_columns: Sequence[str] = ("db_name",)
) -> None:
    """Write one TSV file per group (by default, database): job, target, source and final folder."""
    line = concat_ws("\t", "job_no", "target_dir", "source_dir", "final_dir")
    write_text_groups(
        plan, output_dir, group=group_columns, order=["job_no", "source_dir"], line=line
    )


def write_hops(hops: DataFrame, output_dir: str) -> None:
    """Write one TSV file of source and final folders per cluster and database."""
    path_columns = ["source_dir", "final_dir"]
    line = concat_ws("\t", *path_columns)
    write_text_groups(
        hops, output_dir, group=["env", "db_name"], order=path_columns, line=line
    )


def write_source_lists(plan: DataFrame, output_dir: str, job: str = "job_no") -> None:
    """Write a sorted list of each job's source folders as input for a copy tool."""
    line = col("source_dir")
    write_text_groups(
        plan, output_dir, group=["db_name", job], order=["source_dir"], line=line
    )
