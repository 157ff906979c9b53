"""Dump the source catalog as DDL that recreates it unchanged. The target is not used."""

from pyspark.sql.functions import coalesce, col, when

from lakeshift.functions import edits, statements
from lakeshift.inventory.selection import select_tables
from lakeshift.plans import plan as P
from lakeshift.settings import Settings
from lakeshift.sources.catalog import TABLE_KEY, Catalog
from lakeshift.sources.scripts import ADD_PARTITION, Step, build_statements
from lakeshift.vocabulary import LEFT, NATIVE_KINDS, PLAIN_KINDS, Action, TableKind
from lakeshift.workspace import materialize


def plan_dump(catalog: Catalog, settings: Settings) -> P.Plan:
    """Plan a DDL dump of the selected tables without relocating or repairing them.

    Transactional tables can't specify a location, so theirs is omitted. A partition with an unknown
    location gets no statement and has a null ``new_location``.
    """
    kind = col("kind")
    table_name = col("tbl_name")
    create_ddl = edits.rewrite_create_line(
        col("ddl"), table_name, external=kind == TableKind.EXTERNAL
    )
    replayable_ddl = when(
        kind.isin(*NATIVE_KINDS),
        edits.drop_location(create_ddl, kind == TableKind.ACID),
    )
    tables = P.assign_actions(
        select_tables(catalog, settings.selection), settings, Action.DUMP
    )
    tables = P.record_decisions(tables, definition=coalesce(replayable_ddl, "ddl"))
    ready_tables = tables.filter(P.is_ready())
    plain_tables = ready_tables.filter(kind.isin(*PLAIN_KINDS)).select(
        "tbl_id", *TABLE_KEY, "target_db"
    )
    partitions = catalog.partitions_of(plain_tables).withColumnRenamed(
        "location", "new_location"
    )
    partitions = materialize(partitions)
    add_partition_sql = statements.add_partition(
        table_name, col("part_name"), col("new_location")
    )
    script = build_statements(ready_tables, [P.create_target_step(LEFT)]).union(
        build_statements(partitions, [Step(ADD_PARTITION, LEFT, add_partition_sql)])
    )
    return P.Plan(tables, script, partitions)
