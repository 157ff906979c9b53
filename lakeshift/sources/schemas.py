"""Input table schemas. Each table is stored in the data directory as ``<name>.parquet``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    format_string,
    lit,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import StructField, StructType

from lakeshift.filesystem import escape_glob

SCHEMAS = {
    "meta_dbs": """
        db_id bigint, env string, db_name string, location_uri string, managed_uri string,
        owner_name string, owner_type string, db_comment string, params_text string,
        exact_params array<struct<prop_key: string, prop_value: string>>""",
    "meta_tbls": """
        tbl_id bigint, db_id bigint, tbl_name string, tbl_type string, sd_id bigint,
        owner_name string, created_at timestamp, ddl_lines array<string>""",
    "meta_partitions": """
        part_id bigint, tbl_id bigint, part_name string, sd_id bigint, created_at timestamp""",
    "meta_sds": "sd_id bigint, location_uri string",
    "storage_files": """
        dir_path string, file_name string, size_bytes bigint, modified_at timestamp, crc string""",
    "location_map": "source_prefix string, table_type string, target_prefix string",
    "warehouse_plans": "db_name string, external_dir string, managed_dir string",
    "run_records": """
        record_id bigint, run_id bigint, db_name string, tbl_name string, recorded_at timestamp,
        strategy string, phase_state string, remove_reason string,
        tbl_stats struct<
            file_format: string, file_count: bigint, data_size: bigint, partition_count: bigint>,
        issues array<struct<env: string, severity: string, message: string>>, stage_ms bigint""",
    "run_statements": """
        statement_id bigint, run_id bigint, env string, db_name string, tbl_name string,
        is_cleanup boolean, seq int, step_label string, sql_text string""",
    "saved_snapshots": "snapshot_id bigint, saved_at timestamp, doc_text string",
}


def conform_to_schema(df: DataFrame, name: str) -> DataFrame:
    """Select and cast columns to match an input table's schema, filling missing ones with null."""

    def cast_field(field: StructField) -> Column:
        value = col(field.name) if field.name in df.columns else lit(None)
        return value.cast(field.dataType).alias(field.name)

    return df.select(*map(cast_field, StructType.fromDDL(SCHEMAS[name])))


def aggregate_db_parameters(key: str, value: str) -> list[Column]:
    """Return aggregate expressions for a database's exact_params and params_text.

    params_text omits pairs whose key or value is null or contains a comma or equals sign.
    """
    params = collect_list(
        struct(col(key).alias("prop_key"), col(value).alias("prop_value"))
    )
    pair = concat(key, lit("="), value)
    valid_pairs = sort_array(collect_list(when(pair.rlike(r"\A[^,=]*=[^,=]*\z"), pair)))
    params_text = format_string("{%s}", array_join(valid_pairs, ", "))
    return [sort_array(params).alias("exact_params"), params_text.alias("params_text")]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from ``data_dir``, inferring the schema of business tables not in SCHEMAS."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(table_path(data_dir, name))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, max_batch_bytes: int = 64 * 1024**3
) -> DataFrame:
    """Read a table from ``data_dir`` as a stream that picks up new files."""
    schema = SCHEMAS.get(name) or read_table(spark, data_dir, name).schema
    # The file source requires a directory or a glob. A glob also works for single-file tables.
    reader = spark.readStream.schema(schema).option(
        "maxBytesPerTrigger", max_batch_bytes
    )
    return reader.parquet(table_path(escape_glob(data_dir), f"{{{name}}}"))
