"""View dependency analysis, and grouping of databases linked by views or shared locations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrays_zip,
    bool_or,
    coalesce,
    col,
    count,
    inline,
    lit,
    regexp_extract_all,
    when,
)

from lakeshift.functions import ddl_text as T
from lakeshift.functions.conditions import case_when
from lakeshift.operators.graph import connected_components, compute_topological_levels
from lakeshift.operators.joins import lookup_join
from lakeshift.sources.catalog import TABLE_KEY, Catalog
from lakeshift.vocabulary import LEFT, NATIVE_KINDS, TableKind
from lakeshift.workspace import materialize

REFERENCE_KEYS = ["read_db", "read_tbl"]

# The warehouse stores views with fully qualified, quoted identifiers, so no SQL parser is needed.
_TABLE_REFERENCE_PATTERN = r"(?i)\b(?:FROM|JOIN)\s+`([^`]+)`\.`([^`]+)`"


def extract_table_references(ddl: Column) -> Column:
    """Extract the distinct (read_db, read_tbl) pairs from a view's FROM and JOIN clauses."""
    parts = (
        regexp_extract_all(T.to_statement(ddl), lit(_TABLE_REFERENCE_PATTERN), group)
        for group in (1, 2)
    )
    references = array_distinct(arrays_zip(*parts))
    return references.cast("array<struct<read_db: string, read_tbl: string>>")


def _load_source_tables(catalog: Catalog) -> DataFrame:
    references = when(
        col("kind") == TableKind.VIEW, extract_table_references(col("ddl"))
    ).alias("reads")
    return materialize(
        catalog.tables(LEFT).select(
            "tbl_id", *TABLE_KEY, "kind", "location", references
        )
    )


def _resolve_references(tables: DataFrame) -> DataFrame:
    """Return one row per view and reference, with null read_id and read_kind if unresolved."""
    references = tables.select("tbl_id", "db_name", inline("reads"))
    table_lookup = tables.select(*TABLE_KEY, "tbl_id", "kind").toDF(
        *REFERENCE_KEYS, "read_id", "read_kind"
    )
    return lookup_join(
        references, table_lookup, REFERENCE_KEYS, spread_by="tbl_id", how="left"
    )


def assign_view_waves(catalog: Catalog) -> DataFrame:
    """Return each source view with its creation wave (topological level) and status.

    CYCLE: the view is part of a dependency cycle, or depends on a view that is.
    BROKEN: the view depends, directly or transitively, on a missing table.
    READY: the view can be created once all earlier waves have been.
    """
    tables = _load_source_tables(catalog)
    views = tables.filter(col("kind") == TableKind.VIEW).select("tbl_id", *TABLE_KEY)
    references = _resolve_references(tables)
    nodes = (
        references.select("tbl_id", col("read_id").isNull().alias("flawed"))
        .union(views.select("tbl_id", lit(False)))
        .groupBy(col("tbl_id").alias("node"))
        .agg(bool_or("flawed").alias("flawed"))
    )
    edges = references.filter(col("read_kind") == TableKind.VIEW).select(
        "tbl_id", "read_id"
    )
    waves = compute_topological_levels(
        nodes, edges.toDF("node", "needs")
    ).withColumnRenamed("node", "tbl_id")
    status = case_when(
        (col("wave").isNull(), "CYCLE"), (col("flawed"), "BROKEN"), otherwise="READY"
    )
    return views.join(waves, "tbl_id").select(
        "tbl_id", *TABLE_KEY, status.alias("status"), "wave"
    )


def group_dependent_databases(catalog: Catalog) -> DataFrame:
    """Return each source database with the group it must migrate with and that group's size."""
    tables = _load_source_tables(catalog)
    resolved_refs = _resolve_references(tables).filter(col("read_id").isNotNull())
    # Linking each database on a location to the first one connects them all without a self-join.
    native_tables = tables.filter(col("kind").isin(*NATIVE_KINDS)).select(
        "location", "db_name", "tbl_id"
    )
    first_db_by_location = native_tables.groupBy("location").agg(
        F.min("db_name").alias("first_user")
    )
    location_links = lookup_join(
        native_tables, first_db_by_location, ["location"], spread_by="tbl_id"
    )
    edges = resolved_refs.select("db_name", "read_db").union(
        location_links.select("db_name", "first_user")
    )
    components = connected_components(edges.toDF("a", "b")).toDF("db_name", "root")

    members = (
        catalog.databases(LEFT)
        .join(components, "db_name", "left")
        .join(tables.groupBy("db_name").count(), "db_name", "left")
        .select("db_name", coalesce("root", "db_name").alias("group_name"), "count")
    )
    group_sizes = members.groupBy("group_name").agg(
        count("*").alias("group_databases"),
        coalesce(F.sum("count"), lit(0)).alias("group_tables"),
    )
    return lookup_join(
        members, group_sizes, ["group_name"], spread_by="db_name"
    ).select("db_name", *group_sizes.columns)
