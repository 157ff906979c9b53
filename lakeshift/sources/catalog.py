"""DataFrame access to the source and target cluster catalogs."""

from collections.abc import Callable, Sequence
from functools import cache, cached_property, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    inline,
    lit,
    struct,
    when,
)

from lakeshift.functions import ddl, formats, paths, properties
from lakeshift.functions import ddl_text as T
from lakeshift.operators.joins import lookup_join
from lakeshift.operators.sizing import repartition_if_large, repartition_if_small
from lakeshift.sources.schemas import read_table
from lakeshift.vocabulary import (
    EXTERNAL_TABLE,
    LEFT,
    MANAGED_TABLE,
    MOVED_SUFFIX,
    NATIVE_KINDS,
    RIGHT,
    SHADOW_PREFIX,
    TRANSFER_PREFIX,
    TableKind,
    TableProperty,
)
from lakeshift.workspace import materialize

TABLE_KEY = ["db_name", "tbl_name"]
METASTORE_TABLES = ("meta_dbs", "meta_tbls", "meta_partitions", "meta_sds")


def is_leftover_working_table(tbl_name: Column) -> Column:
    """Return whether the name matches a working table left by an earlier run."""
    return tbl_name.rlike(rf"\A(?:{TRANSFER_PREFIX}|{SHADOW_PREFIX})|{MOVED_SUFFIX}\z")


@cache
def _basic_ddl_columns() -> tuple[dict[str, Column], Column]:
    ddl_col = col("ddl")
    location = col("location")
    base_cols = {
        "ddl": T.from_lines(col("ddl_lines")),
        "location": ddl.location(ddl_col),
    }
    # Catalyst inlines a projected expression into every filter that uses it. A generator acts as
    # an optimization barrier, so wrapping these columns in one parses each DDL only once.
    kind = ddl.kind(ddl_col, location).alias("kind")
    return base_cols, inline(array(struct(ddl_col, location, kind)))


@cache
def _detail_ddl_columns() -> tuple[dict[str, Column], dict[str, Column]]:
    ddl_col = col("ddl")
    format_classes = (col("serde"), col("input_format"))
    is_external = col("kind") == TableKind.EXTERNAL
    clause_cols = {
        "table_type": when(is_external, EXTERNAL_TABLE).otherwise(MANAGED_TABLE),
        "is_purging": is_external & properties.is_true(ddl_col, TableProperty.PURGE),
        "partition_columns": ddl.partition_columns(ddl_col),
        "buckets": ddl.buckets(ddl_col),
        "fingerprint": ddl.fingerprint(ddl_col),
        "seal": properties.value(ddl_col, TableProperty.SCHEMA_SEAL),
        "serde": ddl.clause_value(ddl_col, ddl.SERDE),
        "input_format": ddl.clause_value(ddl_col, ddl.INPUT_FORMAT),
    }
    storage_cols = {
        "file_format": formats.file_format(*format_classes),
        "serde_type": formats.serde_family(*format_classes),
    }
    return clause_cols, storage_cols


def parse_definitions(tables: DataFrame) -> DataFrame:
    """Replace ``ddl_lines`` with columns parsed from each table's DDL.

    ddl (the full text), location and kind are always computed. The rest are computed only if used:
    table_type, is_purging, partition_columns, buckets, fingerprint, seal, serde, input_format,
    file_format and serde_type.
    """
    (base_cols, barrier), (clause_cols, storage_cols) = (
        _basic_ddl_columns(),
        _detail_ddl_columns(),
    )
    other_cols = [name for name in tables.columns if name != "ddl_lines"]
    for name, value in base_cols.items():
        tables = tables.withColumn(name, value)
    return (
        tables.select(*other_cols, barrier)
        .withColumns(clause_cols)
        .withColumns(storage_cols)
    )


class Catalog:
    """Databases, tables, partitions and files of both clusters, plus user location settings.

    ``load`` returns an input table from :mod:`lakeshift.sources.schemas` by name and is called
    lazily. ``reload`` returns an up-to-date catalog, for jobs that keep running after it changes.
    By default, it loads the tables again.
    """

    def __init__(
        self,
        spark: SparkSession,
        load: Callable[[str], DataFrame],
        reload: Callable[[], "Catalog"] | None = None,
    ):
        self.spark = spark
        self.raw = cache(load)
        self.reloaded = reload or (lambda: Catalog(spark, load))
        self._stored_partitions: Callable[[], DataFrame] | None = None

    @classmethod
    def from_parquet(cls, spark: SparkSession, data_dir: str) -> "Catalog":
        return cls(spark, partial(read_table, spark, data_dir))

    def replacing(self, **tables: DataFrame) -> "Catalog":
        """Return a copy of the catalog with the given input tables overridden."""
        catalog = Catalog(
            self.spark,
            lambda name: tables[name] if name in tables else self.raw(name),
            lambda: self.reloaded().replacing(**tables),
        )
        if tables.keys().isdisjoint(("meta_partitions", "meta_sds")):
            catalog._stored_partitions = self._stored_partitions
        return catalog

    def narrowed(self, databases: Sequence[str]) -> "Catalog":
        """Filter the catalog to the given databases. An empty list keeps all of them."""
        if not databases:
            return self
        return self.replacing(
            meta_dbs=self.databases().filter(col("db_name").isin(*databases))
        )

    def restricted_to(self, table_keys: DataFrame) -> "Catalog":
        """Filter both clusters to the tables whose (db_name, tbl_name) is in ``table_keys``."""
        matched_tables = self.named_tables.join(table_keys, TABLE_KEY, "left_semi")
        return self.replacing(
            meta_tbls=matched_tables.select(self.raw("meta_tbls").columns)
        )

    def flipped(self) -> "Catalog":
        """Return a copy of the catalog with source and target swapped."""
        swapped_env = when(col("env") == LEFT, RIGHT).otherwise(LEFT)
        return self.replacing(meta_dbs=self.databases().withColumn("env", swapped_env))

    def databases(self, env: str | None = None) -> DataFrame:
        databases = self.raw("meta_dbs")
        return databases.filter(col("env") == env) if env else databases

    @cached_property
    def named_tables(self) -> DataFrame:
        """Raw table rows, inner-joined to their databases to add ``env`` and ``db_name``."""
        db_names = self.databases().select("db_id", "env", "db_name")
        return lookup_join(
            self.raw("meta_tbls"), db_names, ["db_id"], spread_by="tbl_id"
        )

    @cached_property
    def _parsed_tables(self) -> DataFrame:
        tables = self.named_tables.drop("tbl_type", "sd_id", "created_at")
        # Parsing costs several times as much as reading, so use more parallelism than the scan.
        return parse_definitions(
            repartition_if_large(repartition_if_small(tables, "tbl_id"), "tbl_id")
        )

    def tables(
        self, env: str | None = None, kinds: Sequence[TableKind] = ()
    ) -> DataFrame:
        """Return tables and views with the columns added by :func:`parse_definitions`."""
        tables = self._parsed_tables
        if env:
            tables = tables.filter(col("env") == env)
        return tables.filter(col("kind").isin(*kinds)) if kinds else tables

    def candidates(self, kinds: Sequence[TableKind] = NATIVE_KINDS) -> DataFrame:
        """Return source tables of the given kinds, excluding leftover working tables."""
        return self.tables(LEFT, kinds).filter(
            ~is_leftover_working_table(col("tbl_name"))
        )

    def twins(self) -> DataFrame:
        """Return target tables with all columns except the join keys prefixed with ``twin_``."""
        short_names = {"tbl_id": "id", "is_purging": "purging", "owner_name": "owner"}
        tables = self.tables(RIGHT).drop("env", "db_id").withColumnsRenamed(short_names)
        return tables.toDF(
            *(c if c in TABLE_KEY else f"twin_{c}" for c in tables.columns)
        )

    def with_twins(self, tables: DataFrame, how: str = "left") -> DataFrame:
        """Join source tables to target tables on database and table name."""
        return tables.join(self.twins(), TABLE_KEY, how)

    @cached_property
    def partition_names(self) -> DataFrame:
        return self.raw("meta_partitions").select("part_id", "tbl_id", "part_name")

    @cached_property
    def partitions(self) -> DataFrame:
        """Partitions as (part_id, tbl_id, part_name, location). Unknown locations are null."""
        if self._stored_partitions:
            return self._stored_partitions()
        raw_df = self.raw("meta_partitions")
        joined_df = lookup_join(
            raw_df, self.raw("meta_sds"), ["sd_id"], spread_by="part_id", how="left"
        )
        location = paths.normalize_location(col("location_uri"))
        return joined_df.select(
            "part_id", "tbl_id", "part_name", location.alias("location")
        )

    def with_stored_partitions(self) -> "Catalog":
        """Return a catalog that materializes the join of partitions and storage descriptors once.

        Derived catalogs share the result unless they override either table or are reloaded.
        """
        if self._stored_partitions:
            return self
        catalog = self.replacing()
        catalog._stored_partitions = cache(lambda: materialize(self.partitions))
        return catalog

    def partitions_of(self, tables: DataFrame) -> DataFrame:
        """Join partitions to ``tables``, whose ``location`` is renamed to ``table_location``."""
        return self._with_owners(
            repartition_if_small(self.partitions, "part_id"), tables
        )

    def folders_of(self, tables: DataFrame) -> DataFrame:
        """Return :meth:`partitions_of` plus one row per table with a null ``part_name``."""
        table_dirs = tables.withColumn("table_location", col("location"))
        partitions = self._with_owners(self.partitions, tables)
        all_dirs = partitions.unionByName(table_dirs, allowMissingColumns=True)
        return repartition_if_small(all_dirs, "part_id", "tbl_id")

    def _with_owners(self, partitions: DataFrame, tables: DataFrame) -> DataFrame:
        parents = tables.withColumnRenamed("location", "table_location")
        keys_df = self.partition_names
        return lookup_join(
            partitions, parents, ["tbl_id"], spread_by="part_id", keys_like=keys_df
        )

    def with_partition_counts(self, tables: DataFrame) -> DataFrame:
        """Add ``partition_count`` and ``is_partitioned``."""
        counts = self.partition_names.groupBy("tbl_id").agg(
            F.count("*").alias("partition_count")
        )
        count = coalesce("partition_count", lit(0))
        return tables.join(counts, "tbl_id", "left").withColumns(
            {
                "partition_count": count,
                "is_partitioned": (count > 0) | has_partition_columns(),
            }
        )

    @cached_property
    def files(self) -> DataFrame:
        """The storage file listing. May contain duplicates where listings overlap."""
        return self.raw("storage_files")


def has_partition_columns() -> Column:
    return array_size("partition_columns") > 0
