"""Catalog snapshots for offline runs, stored as JSON nested by database, table and environment."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    collect_list,
    create_map,
    explode,
    from_json,
    get,
    inline,
    lit,
    map_from_entries,
    map_keys,
    map_values,
    max_by,
    pmod,
    row_number,
    sha2,
    size,
    struct,
    transform,
    try_parse_json,
    when,
)

from lakeshift.functions import ddl, ddl_text
from lakeshift.functions.conditions import null_as_false
from lakeshift.functions.text import format_template, trimmed
from lakeshift.operators.joins import lookup_join
from lakeshift.operators.sizing import repartition_if_small
from lakeshift.sources.catalog import Catalog
from lakeshift.sources.catalog_changes import with_new_ids
from lakeshift.sources.schemas import conform_to_schema
from lakeshift.vocabulary import NOT_SET
from lakeshift.workspace import materialize_all

DOCUMENT_SCHEMA = """databases map<string, struct<
    tables: map<string, struct<
        strategy: string,
        phaseState: string,
        environments: map<string, struct<
            exists: boolean,
            owner: string,
            definition: array<string>,
            partitions: map<string, string>>>>>>>"""

ENTRY_KEY = ["env", "db_name", "tbl_name"]

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_documents(raw_df: DataFrame) -> DataFrame:
    """Add ``databases``, null unless ``doc_text`` is one complete JSON object containing that map.

    Spark's JSON parser returns partial results and ignores text after the first value. To detect
    this, each document is wrapped in an array between two sentinels holding its checksum. Input
    that closes the array early can't forge them, since it would have to contain its own checksum.
    """
    envelope_schema = (
        f"documents array<struct<{DOCUMENT_SCHEMA}, seal string>>, flaw string"
    )
    options = {**_STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "flaw"}
    envelope = format_template(
        '{{"documents": [{{"seal": "{_seal}"}}, {doc_text}, {{"seal": "{_seal}"}}]}}'
    )
    # A field type mismatch also marks the record as corrupt, even though the JSON is well-formed.
    is_well_formed = col("flaw").isNull() | try_parse_json("flaw").isNotNull()
    header, document, trailer = (get("documents", index) for index in range(3))
    checksums_match = (header["seal"] == col("_seal")) & (
        trailer["seal"] == col("_seal")
    )
    hashed_df = repartition_if_small(raw_df, "snapshot_id").withColumn(
        "_seal", sha2("doc_text", 256)
    )
    parsed_df = hashed_df.select(
        "*", inline(array(from_json(envelope, envelope_schema, options)))
    )
    databases = when(checksums_match & is_well_formed, document["databases"])
    return parsed_df.select(*raw_df.columns, databases.alias("databases"))


def flatten(documents: DataFrame) -> DataFrame:
    """Explode ``databases`` to one row per database, table and environment, keeping other columns."""
    other_cols = [name for name in documents.columns if name != "databases"]
    databases = documents.select(
        *other_cols, explode("databases").alias("db_name", "db")
    )
    tables = databases.select(
        *other_cols, "db_name", explode("db.tables").alias("tbl_name", "table")
    )
    environments = tables.select(
        "*", explode("table.environments").alias("env", "side")
    )
    return environments.select(
        *other_cols,
        *ENTRY_KEY,
        col("table.strategy"),
        col("table.phaseState").alias("phase_state"),
        null_as_false(col("side.exists")).alias("table_exists"),
        col("side.owner").alias("owner_name"),
        coalesce("side.definition", array()).alias("ddl_lines"),
        coalesce("side.partitions", create_map()).alias("partitions"),
    )


def with_counts(entries: DataFrame) -> DataFrame:
    """Add line_count, partition_count and unset_partitions to flattened entries."""
    unset_locations = F.filter(
        map_values("partitions"), lambda location: location == NOT_SET
    )
    return entries.withColumns(
        {
            "line_count": size("ddl_lines"),
            "partition_count": size("partitions"),
            "unset_partitions": size(unset_locations),
        }
    )


def explode_partitions(entries: DataFrame, *extra_cols: str) -> DataFrame:
    """Explode flattened entries to one row per partition."""
    return entries.select(
        *extra_cols, *ENTRY_KEY, explode("partitions").alias("part_name", "location")
    )


def to_documents(catalog: Catalog, partitions_per_document: int = 10_000) -> DataFrame:
    """Convert the catalog to snapshot documents: one per table, plus chunks of its partitions.

    Partition IDs are unique, so chunking by ID range bounds document size without a count.
    """
    tables = catalog.named_tables
    table_entries = repartition_if_small(tables, "tbl_id").select(
        *ENTRY_KEY,
        lit(True).alias("exists"),
        col("owner_name").alias("owner"),
        transform(array_compact("ddl_lines"), trimmed).alias("definition"),
    )
    chunk_key = [*ENTRY_KEY, "id_range"]
    # JSON object keys must be unique, so duplicate partition names go in separate documents.
    occurrence = row_number().over(
        Window.partitionBy(*chunk_key, "part_name").orderBy("part_id")
    )
    map_entry = struct("part_name", coalesce("location", lit(NOT_SET)))
    partition_entries = (
        catalog.partitions_of(tables.select("tbl_id", *ENTRY_KEY))
        .withColumn(
            "id_range", col("part_id") - pmod("part_id", lit(partitions_per_document))
        )
        .repartition(*chunk_key)
        .withColumn("repeat", occurrence)
        .groupBy(*chunk_key, "repeat")
        .agg(map_from_entries(collect_list(map_entry)).alias("partitions"))
    )
    entries = table_entries.unionByName(partition_entries, allowMissingColumns=True)

    table_name = col("tbl_name").alias("name")
    environment = struct(table_name, "exists", "owner", "definition", "partitions")
    table = struct(table_name, create_map("env", environment).alias("environments"))
    database = struct(
        col("db_name").alias("name"), create_map("tbl_name", table).alias("tables")
    )
    return entries.select(create_map("db_name", database).alias("databases"))


def write_snapshot(
    catalog: Catalog, path: str, partitions_per_document: int = 10_000
) -> None:
    to_documents(catalog, partitions_per_document).write.json(path)


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """Read a snapshot as flattened entries.

    A table may have several entries, only one of which has ``table_exists`` set.
    """
    return flatten(
        spark.read.schema(DOCUMENT_SCHEMA).option("mode", "FAILFAST").json(path)
    )


def latest_per_database(documents: DataFrame) -> DataFrame:
    """Return each database's entries from its latest snapshot, even if it has no tables there.

    Entries from different snapshots of a database are never merged.
    """
    db_snapshots = documents.select(
        "snapshot_id", "saved_at", explode(map_keys("databases")).alias("db_name")
    )
    latest_id = max_by("snapshot_id", struct("saved_at", "snapshot_id")).alias(
        "snapshot_id"
    )
    latest_df = db_snapshots.groupBy("db_name").agg(latest_id)
    return lookup_join(
        flatten(documents),
        latest_df,
        latest_df.columns,
        spread_by="tbl_name",
        how="left_semi",
    )


def to_metastore_tables(entries: DataFrame) -> dict[str, DataFrame]:
    """Convert flattened entries to the four metastore tables, for :meth:`Catalog.replacing`."""
    new_id = col("new_id")
    # IDs double as storage descriptor IDs, so tables use even IDs and partitions use odd IDs.
    tables = with_new_ids(
        entries.filter("table_exists").select(*ENTRY_KEY, "owner_name", "ddl_lines")
    )
    tables = tables.withColumns({"tbl_id": new_id * 2, "sd_id": new_id * 2})
    databases = tables.groupBy("env", "db_name").agg(F.min("tbl_id").alias("db_id"))
    table_ids = tables.select(*ENTRY_KEY, "tbl_id")
    partitions = with_new_ids(
        lookup_join(
            explode_partitions(entries), table_ids, ENTRY_KEY, spread_by="part_name"
        )
    )
    partitions = partitions.withColumns(
        {"part_id": new_id * 2 + 1, "sd_id": new_id * 2 + 1}
    )

    table_location = ddl.location(ddl_text.from_lines(col("ddl_lines")))
    descriptors = tables.select("sd_id", table_location).union(
        partitions.select("sd_id", "location")
    )
    meta_tables = {
        "meta_dbs": databases,
        "meta_tbls": lookup_join(
            tables, databases, ["env", "db_name"], spread_by="tbl_id"
        ),
        "meta_partitions": partitions,
        "meta_sds": descriptors.toDF("sd_id", "location_uri"),
    }
    materialized = materialize_all(
        *(conform_to_schema(df, name) for name, df in meta_tables.items())
    )
    return dict(zip(meta_tables, materialized))
