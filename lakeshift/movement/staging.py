"""Copy a table through shared staging storage when two clusters can't reach each other."""

from dataclasses import replace

from pyspark.sql import DataFrame

from lakeshift.filesystem import ScratchDirectory
from lakeshift.movement.file_tables import FileTable, require_same_count
from lakeshift.movement.layout import WriteLayout


def copy_through_staging(
    rows: DataFrame,
    target: FileTable,
    staging_dir: str,
    *,
    run_marker: str,
    database: str,
    table: str,
    keep_working_copy: bool = False,
) -> FileTable:
    """Stage ``rows`` as ORC, load ``target`` from the staged files, and return the staging table.

    Each attempt uses a new directory, so files from interrupted attempts are never read or deleted.
    The load only reads the staged files. They are deleted after row count validation unless
    ``keep_working_copy`` is set.
    """
    spark = rows.sparkSession
    scratch_dir = ScratchDirectory(
        spark, f"{staging_dir}/{run_marker}/{database}/{table}", "transfer"
    )
    staging_table = replace(
        target, location=scratch_dir.path, file_format="orc", options={}
    )
    staged_df = staging_table.create(rows)
    # The staged files are already partitioned, so loading the target needs no shuffle.
    require_same_count(
        rows, target.create(staged_df, WriteLayout.AS_READ), target.location
    )
    if not keep_working_copy:
        scratch_dir.remove()
    return staging_table
