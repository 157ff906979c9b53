"""Streaming query builders. Each returns a :class:`Stream` with no trigger set yet."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_from_unix_date,
    floor,
    lit,
    pmod,
    struct,
    unix_seconds,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from lakeshift.functions.conditions import case_when
from lakeshift.history.records import ATTEMPT_KEYS, RECENCY_COLUMNS, get_final_records
from lakeshift.locations.translation import as_external, translate_relative
from lakeshift.movement.file_tables import FileTable
from lakeshift.movement.layout import normalize_partition_values
from lakeshift.operators.joins import lookup_join
from lakeshift.operators.prefixes import join_enclosing_folders
from lakeshift.settings import Settings
from lakeshift.sources.catalog import TABLE_KEY, Catalog
from lakeshift.streaming.upserts import UpsertTable
from lakeshift.vocabulary import NATIVE_KINDS, PLAIN_KINDS
from lakeshift.workspace import run_concurrently, materialize

_SECONDS_PER_DAY = 86_400

# Schemas of the tables maintained by the streams.
_ATTEMPTS_SCHEMA = """run_id bigint, db_name string, tbl_name string, recorded_at timestamp,
    record_id bigint, phase_state string"""
_REGISTRY_SCHEMA = """db_name string, tbl_name string, part_name string, origin string,
    target_location string"""
_QUARANTINE_SCHEMA = "part_id bigint, tbl_id bigint, part_name string, reason string"
_DAILY_TOTALS_SCHEMA = """db_name string, tbl_name string, write_day date, file_count bigint,
    data_size bigint, last_write timestamp"""
_FILE_NAMES_SCHEMA = "bucket int, dir_path string, file_name string"

# Number of buckets that counted files are hashed into by directory path.
_FOLDER_BUCKETS = 4096


@dataclass(frozen=True)
class Stream:
    writer: DataStreamWriter
    #: Reads what the stream has written so far.
    read: Callable[[], DataFrame]

    def catch_up(self) -> DataFrame:
        """Process all available data, stop, and return the result."""
        self.writer.trigger(availableNow=True).start().awaitTermination()
        return self.read()


def _foreach_batch_writer(
    df: DataFrame, process_batch: Callable, folder: str
) -> DataStreamWriter:
    writer = df.writeStream.foreachBatch(process_batch)
    return writer.option("checkpointLocation", f"{folder}/checkpoint")


def _upsert_all(changes: dict[UpsertTable, DataFrame], batch_id: int) -> None:
    spark = next(iter(changes.values())).sparkSession
    run_concurrently(
        spark, [partial(table.upsert, df, batch_id) for table, df in changes.items()]
    )


def track_attempts(records_df: DataFrame, folder: str) -> Stream:
    """Upsert the latest record for each attempt into the ``attempts`` table.

    Selecting the latest record is idempotent and independent of batch boundaries, so the output
    table is the only state needed.
    """
    attempts = UpsertTable(
        records_df.sparkSession,
        f"{folder}/attempts",
        _ATTEMPTS_SCHEMA,
        merge=lambda df: get_final_records(df, "phase_state"),
    )
    changes_df = records_df.select(*ATTEMPT_KEYS, *RECENCY_COLUMNS, "phase_state")
    return Stream(
        _foreach_batch_writer(changes_df, attempts.upsert, folder), attempts.read
    )


def quarantined_partitions(catalog: Catalog, folder: str) -> UpsertTable:
    """Return the partitions :func:`register_partitions` rejected as NO_TABLE or UNKNOWN_LOCATION."""
    return UpsertTable(
        catalog.spark, f"{folder}/quarantine", _QUARANTINE_SCHEMA, DataFrame.distinct
    )


def register_partitions(
    partitions_df: DataFrame, catalog: Catalog, settings: Settings, folder: str
) -> Stream:
    """Maintain the standby's partition ``registry`` for plain tables with a native target table.

    A source partition is registered as ADDED at its translated location. A partition of the target
    table is registered as EXISTING, which takes precedence regardless of arrival order.
    """

    def deduplicate_partitions(df: DataFrame) -> DataFrame:
        priority = struct(col("origin") == "EXISTING", "origin", "target_location")
        deduplicated_df = df.groupBy(*TABLE_KEY, "part_name").agg(
            F.max(priority).alias("best")
        )
        return deduplicated_df.select(
            *TABLE_KEY, "part_name", "best.origin", "best.target_location"
        )

    registry = UpsertTable(
        catalog.spark, f"{folder}/registry", _REGISTRY_SCHEMA, deduplicate_partitions
    )
    quarantine = quarantined_partitions(catalog, folder)
    tables_df = materialize(_tables_with_origin(catalog))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        incoming_df = catalog.replacing(meta_partitions=batch_df).partitions
        incoming_df = lookup_join(
            incoming_df, tables_df, ["tbl_id"], spread_by="part_id", how="left"
        )
        is_new = col("origin") == "ADDED"
        reason = case_when(
            (col("tbl_name").isNull(), "NO_TABLE"),
            (is_new & col("location").isNull(), "UNKNOWN_LOCATION"),
        )
        validation_df = incoming_df.select(
            "part_id", "tbl_id", "part_name", reason.alias("reason")
        )
        tracked_df = incoming_df.filter(reason.isNull() & col("origin").isNotNull())
        location = when(is_new, col("new_location")).otherwise(col("location"))
        entries_df = translate_relative(
            as_external(tracked_df), catalog, settings
        ).select(*TABLE_KEY, "part_name", "origin", location.alias("target_location"))
        _upsert_all(
            {registry: entries_df, quarantine: validation_df.dropna(subset="reason")},
            batch_id,
        )

    return Stream(
        _foreach_batch_writer(partitions_df, process_batch, folder), registry.read
    )


def _tables_with_origin(catalog: Catalog) -> DataFrame:
    """Return all tables, with the partition ``origin`` set for those the registry tracks."""
    pairs_df = catalog.with_twins(catalog.candidates(PLAIN_KINDS), "inner")
    tracked_df = (
        pairs_df.filter(col("twin_kind").isin(*NATIVE_KINDS))
        .select(col("tbl_id").alias("ADDED"), col("twin_id").alias("EXISTING"))
        .unpivot([], ["ADDED", "EXISTING"], "origin", "tbl_id")
    )
    return catalog.named_tables.select("tbl_id", *TABLE_KEY).join(
        tracked_df, "tbl_id", "left"
    )


def append_stream(df: DataFrame, target: FileTable, folder: str) -> Stream:
    """Append incoming rows to ``target`` exactly once, using the file sink's metadata log.

    There is no shuffle: each input split writes its own files, so hot partitions cause no skew.
    """
    spark = df.sparkSession
    df = normalize_partition_values(df, target.partition_by)
    writer = (
        df.writeStream.format(target.file_format)
        .partitionBy(*target.partition_by)
        .options(
            **target.options,
            path=target.location,
            checkpointLocation=f"{folder}/checkpoint",
        )
    )
    return Stream(writer, lambda: target.read(spark))


def count_late_writes(
    files_df: DataFrame, catalog: Catalog, freeze: datetime, folder: str
) -> Stream:
    """Maintain ``daily_totals`` of files written to source tables at or after ``freeze``.

    A file may be listed again at any time, so files are deduplicated against ``counted_files``.
    This is a persisted table because streaming state would keep growing in executor memory.
    It is sorted by bucket, so each batch reads only the buckets for its own directories.
    """
    spark = catalog.spark
    file_key = ["bucket", "dir_path", "file_name"]

    def merge_daily_totals(df: DataFrame) -> DataFrame:
        return df.groupBy(*TABLE_KEY, "write_day").agg(
            F.sum("file_count").alias("file_count"),
            F.sum("data_size").alias("data_size"),
            F.max("last_write").alias("last_write"),
        )

    def sort_by_bucket(df: DataFrame) -> DataFrame:
        return df.orderBy(file_key)

    daily_totals = UpsertTable(
        spark, f"{folder}/daily_totals", _DAILY_TOTALS_SCHEMA, merge_daily_totals
    )
    counted_files = UpsertTable(
        spark, f"{folder}/counted_files", _FILE_NAMES_SCHEMA, sort_by_bucket
    )
    tables_df = materialize(catalog.candidates().select(*TABLE_KEY, "location"))
    utc_day = date_from_unix_date(
        floor(unix_seconds("modified_at") / _SECONDS_PER_DAY).cast("int")
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_buckets = [
            bucket for (bucket,) in batch_df.select("bucket").distinct().collect()
        ]
        seen_files_df = counted_files.changes(before=batch_id).filter(
            col("bucket").isin(batch_buckets)
        )
        new_files_df = materialize(
            batch_df.distinct().join(seen_files_df, file_key, "left_anti")
        )
        dir_totals_df = new_files_df.groupBy(
            "dir_path", utc_day.alias("write_day")
        ).agg(
            count("*").alias("file_count"),
            F.sum("size_bytes").alias("data_size"),
            F.max("modified_at").alias("last_write"),
        )
        matched_df = join_enclosing_folders(
            dir_totals_df, "dir_path", tables_df, "location"
        )
        _upsert_all(
            {
                daily_totals: matched_df.drop("dir_path", "location"),
                counted_files: new_files_df.select(file_key),
            },
            batch_id,
        )

    late_files_df = files_df.filter(col("modified_at") >= lit(freeze)).drop("crc")
    late_files_df = late_files_df.withColumn(
        "bucket", pmod(F.hash("dir_path"), lit(_FOLDER_BUCKETS))
    )
    return Stream(
        _foreach_batch_writer(late_files_df, process_batch, folder), daily_totals.read
    )
