"""Path-based tables that are read and written without a catalog."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit
from pyspark.sql.types import StructType

from lakeshift.errors import RowCountMismatchError, UnsafeOperationError
from lakeshift.functions.partitions import extract_partition_value
from lakeshift.movement.layout import WriteLayout, apply_write_layout, columns

# An unreadable record or file must fail the copy, regardless of the session config.
_STRICT_READ_OPTIONS = {
    "mode": "FAILFAST",
    "ignoreCorruptFiles": "false",
    "ignoreMissingFiles": "false",
}

# JSON truncates timestamps to milliseconds by default.
TIMESTAMP_FORMAT_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def require_same_columns(source: StructType, target: StructType, name: str) -> None:
    """Raise if the schemas differ in column names or types, ignoring order and nullability."""
    source_columns, target_columns = (
        {f"{f.name} {f.dataType.simpleString()}" for f in schema}
        for schema in (source, target)
    )
    if source_columns != target_columns:
        raise UnsafeOperationError(
            f"{name} lacks {sorted(source_columns - target_columns)} and expects {sorted(target_columns - source_columns)}"
        )


def require_same_count(source_df: DataFrame, target_df: DataFrame, name: str) -> int:
    """Return the row count, raising if it differs between source and target."""
    tagged_df = source_df.select(lit(True).alias("is_source")).union(
        target_df.select(lit(False))
    )
    expected, actual = tagged_df.agg(
        count_if("is_source"), count_if(~col("is_source"))
    ).first()
    if expected != actual:
        raise RowCountMismatchError(f"{name} holds {actual} rows instead of {expected}")
    return expected


@dataclass(frozen=True)
class FileTable:
    """A directory of data files. An explicit schema avoids inference, so ``007`` stays a string."""

    location: str
    schema: StructType
    partition_by: tuple[str, ...] = ()
    file_format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)

    def reader(self, spark: SparkSession) -> DataFrameReader:
        reader = spark.read.format(self.file_format).options(
            **{**_STRICT_READ_OPTIONS, **self.options}
        )
        return reader.schema(self.schema)

    def read(self, spark: SparkSession) -> DataFrame:
        return self.reader(spark).load(self.location).select(columns(self.schema.names))

    def writer(
        self, df: DataFrame, layout: WriteLayout = WriteLayout.BALANCED
    ) -> DataFrameWriter:
        require_same_columns(df.schema, self.schema, self.location)
        prepared_df = apply_write_layout(df, self.partition_by, layout)
        writer = prepared_df.write.format(self.file_format).partitionBy(
            *self.partition_by
        )
        return writer.options(
            **{**TIMESTAMP_FORMAT_OPTIONS, **self.options, "path": self.location}
        )

    def create(
        self, df: DataFrame, layout: WriteLayout = WriteLayout.BALANCED
    ) -> DataFrame:
        """Write the table and read it back. Its directory must not already exist."""
        self.writer(df, layout).save()
        return self.read(df.sparkSession)

    def files(self, spark: SparkSession) -> DataFrame:
        """Return ``file_count`` and ``byte_count`` per partition, using only the file listing."""
        listing = spark.read.format("binaryFile").load(
            self.location, recursiveFileLookup=True
        )
        partition_columns = (
            extract_partition_value(col("path"), name)
            .cast(self.schema[name].dataType)
            .alias(name)
            for name in self.partition_by
        )
        return listing.groupBy(*partition_columns).agg(
            count("*").alias("file_count"), F.sum("length").alias("byte_count")
        )

    def size(self, spark: SparkSession) -> tuple[int, int]:
        """Return the table's file count and total size in bytes."""
        file_count, byte_count = (
            self.files(spark).agg(F.sum("file_count"), F.sum("byte_count")).first()
        )
        return file_count or 0, byte_count or 0
