"""Detect a table's storage format from the class names in its DDL."""

from pyspark.sql import Column
from pyspark.sql.functions import lower, when

from lakeshift.functions import ddl
from lakeshift.functions import ddl_text as T
from lakeshift.functions.conditions import case_when, null_as_false
from lakeshift.vocabulary import TARGET_FILE_BYTES

UNKNOWN = "UNKNOWN"

# File format -> (SerDe class suffix, input format class suffix).
FILE_FORMATS = {
    "ORC": ("OrcSerde", "OrcInputFormat"),
    "PARQUET": ("parquet.serde.ParquetHiveSerDe", "MapredParquetInputFormat"),
    "AVRO": ("AvroSerDe", "AvroContainerInputFormat"),
    "TEXTFILE": ("LazySimpleSerDe", "TextInputFormat"),
    "SEQUENCEFILE": ("LazySimpleSerDe", "SequenceFileInputFormat"),
    "JSONFILE": ("JsonSerDe", "TextInputFormat"),
    "RCFILE": ("LazyBinaryColumnarSerDe", "RCFileInputFormat"),
}

# SerDe class suffix -> SerDe family.
SERDE_FAMILIES = {
    "OrcSerde": "ORC",
    "ParquetHiveSerDe": "PARQUET",
    "AvroSerDe": "AVRO",
    "JsonSerDe": "JSON",
    "OpenCSVSerde": "TEXT",
}

ICEBERG_CLAUSE = "STORED BY ICEBERG"
ICEBERG_HANDLER = "org.apache.iceberg.mr.hive.HiveIcebergStorageHandler"
ICEBERG_FILE_FORMATS = ("ORC", "PARQUET", "AVRO")


def file_format(serde: Column, input_format: Column) -> Column:
    """Return the file format matching both the SerDe and the input format, or UNKNOWN."""
    cases = [
        (serde.endswith(serde_suffix) & input_format.endswith(input_suffix), name)
        for name, (serde_suffix, input_suffix) in FILE_FORMATS.items()
    ]
    return case_when(*cases, otherwise=UNKNOWN)


def serde_family(serde: Column, input_format: Column) -> Column:
    """Return the SerDe family. Lazy SerDes span several, so the input format determines theirs."""
    is_lazy = serde.endswith("LazySimpleSerDe") | serde.endswith(
        "LazyBinaryColumnarSerDe"
    )
    input_family = case_when(
        (input_format.endswith("TextInputFormat"), "TEXT"),
        (input_format.endswith("SequenceFileInputFormat"), "SEQUENCE_FILE"),
        otherwise="BINARY",
    )
    cases = [
        (serde.endswith(suffix), family) for suffix, family in SERDE_FAMILIES.items()
    ]
    return case_when(*cases, (is_lazy, input_family), otherwise=UNKNOWN)


def target_file_bytes(family: Column) -> Column:
    """Return the target file size, doubled for text (fewer rows per byte) and unknown formats."""
    factor = when(family.isin("TEXT", UNKNOWN), 2).otherwise(1)
    return factor.cast("bigint") * TARGET_FILE_BYTES


def is_iceberg(text: Column) -> Column:
    has_iceberg_handler = ddl.clause_value(text, ddl.STORED_BY).endswith(
        "HiveIcebergStorageHandler"
    )
    return T.has_match(text, T.line_pattern(ICEBERG_CLAUSE)) | null_as_false(
        has_iceberg_handler
    )


def iceberg_write_format(source_format: Column) -> Column:
    """Return the Iceberg write format that preserves the source format, or null for the default."""
    return when(source_format.isin("ORC", "AVRO"), lower(source_format))
