"""Resumable multi-table copy backed by a durable progress log."""

import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import max_by

from lakeshift import filesystem
from lakeshift.errors import InvalidSettingsError, UnsafeOperationError
from lakeshift.movement.file_tables import FileTable, require_same_count
from lakeshift.movement.layout import WriteLayout
from lakeshift.vocabulary import Phase
from lakeshift.workspace import run_concurrently

log = logging.getLogger(__name__)

_ENTRY_SCHEMA = (
    "table_name string, entry_no int, phase string, row_count bigint, error string"
)
_PROGRESS_DIR = "migration-progress"

# Marks a copy that passed row count validation. Readers ignore files with a leading underscore.
_VERIFIED = "_VERIFIED"


@dataclass(frozen=True)
class TableCopy:
    #: Table name, also used as its directory name under the target.
    name: str
    read: Callable[[], DataFrame]
    partition_by: tuple[str, ...] = ()
    layout: WriteLayout = WriteLayout.BALANCED

    def __post_init__(self):
        if not self.name.replace(".", "_").isidentifier() or self.name.startswith(
            (".", "_")
        ):
            raise InvalidSettingsError(
                f"{self.name!r} can't be the name of a table's folder"
            )

    def target(self, target_dir: str, df: DataFrame) -> FileTable:
        return FileTable(f"{target_dir}/{self.name}", df.schema, self.partition_by)


class _ProgressLog:
    """Per-table progress log with one atomically written file per phase transition."""

    def __init__(self, spark: SparkSession, target_dir: str, table: str):
        self._spark, self._table = spark, table
        self._folder = f"{target_dir}/{_PROGRESS_DIR}/{table}"
        file_names = filesystem.list_dir(spark, self._folder)
        self.phases = [
            name.split(".")[1] for name in file_names if name.endswith(".json")
        ]

    def enter(self, phase: Phase, **details) -> None:
        entry_no = len(self.phases)
        entry = {
            "table_name": self._table,
            "entry_no": entry_no,
            "phase": phase,
            **details,
        }
        path = f"{self._folder}/{entry_no:06d}.{phase}.json"
        filesystem.write_text_atomic(self._spark, path, json.dumps(entry))
        self.phases.append(phase)


def copy_tables(
    spark: SparkSession,
    tables: Sequence[TableCopy],
    target_dir: str,
    *,
    execute: bool = False,
    tables_at_once: int = 4,
    before_copy: Callable[[TableCopy, str], None] | None = None,
) -> DataFrame:
    """Copy each unfinished table to ``target_dir/<name>`` and return :func:`read_progress`.

    Without ``execute``, this is a dry run that reads only the source schemas. Each table is written
    to a temporary directory that is renamed once its row count matches the source, so partial
    tables are never published and existing directories are never overwritten. A failed table is
    logged and doesn't stop the others. Each run cleans up its own temporary directories; only a
    killed process leaves a ``loading-*`` directory behind.

    ``before_copy`` is called with the table and its temporary directory just before the write,
    for example to pause writers.
    """
    if not tables or len({table.name for table in tables}) != len(tables):
        raise InvalidSettingsError("give at least one table, and each name only once")

    def write_and_verify(
        table: TableCopy, source_df: DataFrame, target: FileTable
    ) -> int:
        with filesystem.drafted(spark, target.location) as temp_dir:
            if before_copy:
                before_copy(table, temp_dir.path)
            written_df = replace(target, location=temp_dir.path).create(
                source_df, table.layout
            )
            row_count = require_same_count(source_df, written_df, table.name)
            filesystem.write_text_atomic(
                spark, f"{temp_dir.path}/{_VERIFIED}", str(row_count)
            )
        return row_count

    def migrate_table(table: TableCopy) -> None:
        progress = _ProgressLog(spark, target_dir, table.name)
        if Phase.PROCESSED in progress.phases:
            progress.enter(Phase.RETRY_SKIPPED_PAST_SUCCESS)
            return
        try:
            source_df = table.read()
            target = table.target(target_dir, source_df)
            # A previous run may have stopped after the final rename but before logging success.
            started = Phase.APPLYING_SQL in progress.phases
            committed = started and filesystem.exists(
                spark, f"{target.location}/{_VERIFIED}"
            )
            if not committed and filesystem.exists(spark, target.location):
                raise UnsafeOperationError(
                    f"{target.location} exists, and isn't this migration's"
                )
            if not execute:
                progress.enter(Phase.CALCULATED_SQL)
                return
            progress.enter(Phase.APPLYING_SQL)
            if committed:
                row_count = require_same_count(
                    source_df, target.read(spark), table.name
                )
            else:
                row_count = write_and_verify(table, source_df, target)
            progress.enter(Phase.PROCESSED, row_count=row_count)
        except Exception as error:
            log.exception("copying %s failed", table.name)
            progress.enter(Phase.ERROR, error=str(error))

    run_concurrently(
        spark, [partial(migrate_table, table) for table in tables], tables_at_once
    )
    return read_progress(spark, target_dir)


def read_progress(spark: SparkSession, target_dir: str) -> DataFrame:
    """Return each table's latest phase and error, plus its row_count once the copy is complete."""
    reader = spark.read.schema(_ENTRY_SCHEMA).option("recursiveFileLookup", True)
    return (
        reader.json(f"{target_dir}/{_PROGRESS_DIR}")
        .groupBy("table_name")
        .agg(
            max_by("phase", "entry_no").alias("phase"),
            F.max("row_count").alias("row_count"),
            max_by("error", "entry_no").alias("error"),
        )
    )
