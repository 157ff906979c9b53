"""Streaming jobs that process all available data and then stop.

Rerunning a job with the same ``output_dir`` processes only new data.
"""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshift import site
from lakeshift.history.records import count_by_phase
from lakeshift.movement.file_tables import FileTable
from lakeshift.movement.partitions import aggregate_totals
from lakeshift.settings import Settings
from lakeshift.sources.catalog import Catalog
from lakeshift.sources.schemas import stream_table
from lakeshift.streaming import streams
from lakeshift.workspace import Output

FREEZE_TIME = datetime(2024, 10, 1, tzinfo=UTC)


def stream_run_progress(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Stream the progress log and count each run's tables by database and phase."""
    folder = Output(spark, "stream_run_progress", output_dir).folder
    records_df = stream_table(spark, data_dir, "run_records")
    return count_by_phase(streams.track_attempts(records_df, folder).catch_up())


def stream_partition_sync(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: Settings = site.DIRECT_PRESET,
    output_dir: str | None = None,
) -> DataFrame:
    """Register partitions for the standby as they appear on the source, each exactly once."""
    folder = Output(spark, "stream_partition_sync", output_dir).folder
    partitions_df = stream_table(spark, data_dir, "meta_partitions")
    catalog = Catalog.from_parquet(spark, data_dir)
    return streams.register_partitions(
        partitions_df, catalog, settings, folder
    ).catch_up()


def stream_table_copy(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Append incoming payload rows to ``target`` and return per-partition totals."""
    output = Output(spark, "stream_table_copy", output_dir)
    source_df = stream_table(spark, data_dir, "payload_source")
    target = FileTable(
        output.path("target"), source_df.schema, site.PAYLOAD_PARTITION_COLUMNS
    )
    return aggregate_totals(
        streams.append_stream(source_df, target, output.folder).catch_up(),
        target.partition_by,
        "row_count",
        charge_total=F.sum("charge"),
        last_scanned_at=F.max("scanned_at"),
    )


def stream_writes_after_freeze(
    spark: SparkSession,
    data_dir: str,
    *,
    freeze: datetime = FREEZE_TIME,
    output_dir: str | None = None,
) -> DataFrame:
    """Stream the file listing and return daily totals of source table writes since ``freeze``."""
    folder = Output(spark, "stream_writes_after_freeze", output_dir).folder
    files_df = stream_table(spark, data_dir, "storage_files")
    catalog = Catalog.from_parquet(spark, data_dir)
    return streams.count_late_writes(files_df, catalog, freeze, folder).catch_up()
