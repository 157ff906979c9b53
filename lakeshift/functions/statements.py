"""Build the HiveQL statements for a migration, without trailing semicolons.

A null in any required argument yields a null statement, which is omitted from the plan.
"""

from pyspark.sql import Column
from pyspark.sql.functions import array_join, coalesce, lit, regexp_replace, when

from lakeshift.functions import partitions
from lakeshift.functions.text import format_template, is_blank, null_if_empty


def _format_or_empty(template: str, **values: Column) -> Column:
    return coalesce(format_template(template, **values), lit(""))


def use(database: Column) -> Column:
    return format_template("USE {db}", db=database)


def create_database(database: Column, comment: Column) -> Column:
    clause = _format_or_empty(
        '\nCOMMENT "{text}"', text=when(~is_blank(comment), comment)
    )
    return format_template(
        "CREATE DATABASE IF NOT EXISTS {db}{clause}", db=database, clause=clause
    )


def drop_database(database: Column) -> Column:
    return format_template("DROP DATABASE IF EXISTS {db} CASCADE", db=database)


def set_database_location(
    database: Column, location: Column, managed: bool = False
) -> Column:
    keyword = "MANAGEDLOCATION" if managed else "LOCATION"
    return format_template(
        'ALTER DATABASE {db} SET {what} "{to}"', db=database, what=keyword, to=location
    )


def set_database_owner(database: Column, owner: Column) -> Column:
    return format_template(
        "ALTER DATABASE {db} SET OWNER USER {owner}", db=database, owner=owner
    )


def set_database_property(database: Column, key: Column, value: Column) -> Column:
    key, value = (regexp_replace(text, r"['\\]", r"\\$0") for text in (key, value))
    return format_template(
        "ALTER DATABASE {db} SET DBPROPERTIES ('{k}'='{v}')",
        db=database,
        k=key,
        v=value,
    )


def drop_table(table: Column) -> Column:
    return format_template("DROP TABLE IF EXISTS {table}", table=table)


def drop_view(view: Column) -> Column:
    return format_template("DROP VIEW IF EXISTS {view}", view=view)


def rename_table(table: Column, new_name: Column) -> Column:
    return format_template(
        "ALTER TABLE {table} RENAME TO {to}", table=table, to=new_name
    )


def set_owner(table: Column, owner: Column) -> Column:
    return format_template(
        "ALTER TABLE {table} SET OWNER USER {owner}", table=table, owner=owner
    )


def set_properties(table: Column, properties: Column) -> Column:
    pairs = null_if_empty(array_join(properties, ","))
    return format_template(
        "ALTER TABLE {table} SET TBLPROPERTIES ({pairs})", table=table, pairs=pairs
    )


def unset_property(table: Column, key: str) -> Column:
    return format_template(
        "ALTER TABLE {table} UNSET TBLPROPERTIES ('{key}')", table=table, key=key
    )


def set_location(
    table: Column, location: Column, part_name: Column | None = None
) -> Column:
    """Set the location of a table, or of one of its partitions if ``part_name`` isn't null."""
    partition_sql = ""
    if part_name is not None:
        partition_sql = _format_or_empty(
            " PARTITION ({spec})", spec=partitions.to_spec(part_name)
        )
    template = 'ALTER TABLE {table}{which} SET LOCATION "{to}"'
    return format_template(template, table=table, which=partition_sql, to=location)


def partition_clause(part_name: Column, location: Column) -> Column:
    spec = partitions.to_spec(part_name)
    return format_template("PARTITION ({spec}) LOCATION '{at}'", spec=spec, at=location)


def add_partition(table: Column, part_name: Column, location: Column) -> Column:
    """Add a partition if it doesn't exist, keeping the script idempotent."""
    clause = partition_clause(part_name, location)
    return format_template(
        "ALTER TABLE {table} ADD IF NOT EXISTS {clause}", table=table, clause=clause
    )


def discover_partitions(table: Column) -> Column:
    return format_template("MSCK REPAIR TABLE {table}", table=table)


def export_table(table: Column, export_dir: Column) -> Column:
    return format_template(
        'EXPORT TABLE {table} TO "{folder}"', table=table, folder=export_dir
    )


def import_table(
    table: Column, export_dir: Column, external: Column, location: Column
) -> Column:
    """Import an exported table. A null location uses the database's default directory."""
    return format_template(
        'IMPORT {form} {table} FROM "{folder}"{at}',
        form=when(external, "EXTERNAL TABLE").otherwise("TABLE"),
        table=table,
        folder=export_dir,
        at=_format_or_empty(' LOCATION "{at}"', at=location),
    )


def column_list(names: Column) -> Column:
    """Return the names backtick-quoted and comma-separated, or null if there are none."""
    return format_template("`{names}`", names=null_if_empty(array_join(names, "`,`")))


def load(
    source: Column, target: Column, partition_by: Column, distribute_by: Column
) -> Column:
    """Overwrite the target with the source's rows. A null column list omits its clause."""
    return format_template(
        "FROM {source} INSERT OVERWRITE TABLE {target}{partition} SELECT *{distribute}",
        source=source,
        target=target,
        partition=_format_or_empty(" PARTITION ({columns})", columns=partition_by),
        distribute=_format_or_empty(" DISTRIBUTE BY {columns}", columns=distribute_by),
    )


def assert_row_counts_match(
    source: Column, target: Column, partition_by: Column
) -> Column:
    """Build a query that fails if the source and target row counts differ.

    With partition columns, counts are compared for each non-empty source partition.
    """
    return format_template(
        "SELECT ASSERT_TRUE(COUNT(*) = 0) FROM (SELECT SUM(mig_side) AS lacking, MAX(mig_side) AS "
        "loaded FROM (SELECT {keys}1 AS mig_side FROM {source} UNION ALL SELECT {keys}-1 AS "
        "mig_side FROM {target}) sides{grouped}) compared WHERE lacking <> 0{only_loaded}",
        source=source,
        target=target,
        keys=_format_or_empty("{columns}, ", columns=partition_by),
        grouped=_format_or_empty(" GROUP BY {columns}", columns=partition_by),
        only_loaded=when(partition_by.isNull(), "").otherwise(" AND loaded = 1"),
    )
