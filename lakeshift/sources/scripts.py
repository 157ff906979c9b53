"""Build DataFrames of SQL statements and write them as scripts.

Each row has db_name, tbl_name, part_name, seq, step, env, is_cleanup, sql_text and use_db (the
database name in that environment). tbl_name is null for database-level statements, and part_name
is null for table-level statements.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    concat_ws,
    floor,
    get,
    isnotnull,
    lag,
    length,
    lit,
    posexplode,
    row_number,
    sort_array,
    struct,
    substr,
    substring_index,
)

from lakeshift.functions.statements import use
from lakeshift.functions.text import format_template
from lakeshift.operators.numbering import number_rows
from lakeshift.operators.sizing import is_broadcastable
from lakeshift.sources.text_groups import write_short_texts, write_text_groups
from lakeshift.vocabulary import LEFT
from lakeshift.workspace import materialize

ADD_PARTITION = "ADD_PARTITION"

# ``seq`` offsets for partition statements and for the table statements that depend on them.
_PARTITIONS, AFTER_PARTITIONS = 1000, 2000


@dataclass(frozen=True)
class Step:
    """A statement to run in ``env``. Skipped where ``sql`` is null or ``when`` is not met."""

    name: str
    env: str
    sql: Column
    when: Column | None = None
    is_cleanup: bool = False


def build_statements(
    objects: DataFrame, steps: Sequence[Step], first_seq: int = 1
) -> DataFrame:
    """Build one statement row per applicable step for each database, table or partition.

    ``seq`` follows the step's position in ``steps``, so skipped steps leave gaps.
    """
    sql_array = array(
        *(s.sql if s.when is None else F.when(s.when, s.sql) for s in steps)
    )
    key_cols = ["db_name", "tbl_name", "part_name"]
    present_cols = [name for name in key_cols if name in objects.columns]
    if "part_name" in present_cols:
        first_seq += _PARTITIONS
    df = objects.select(*present_cols, "target_db", posexplode(sql_array)).filter(
        "col IS NOT NULL"
    )

    def build_step_lookup(values: Iterable[str]) -> str:
        return f"array({', '.join(values)})[pos]"

    env = build_step_lookup(f"'{step.env}'" for step in steps)
    return df.selectExpr(
        *(
            name if name in present_cols else f"string(NULL) AS {name}"
            for name in key_cols
        ),
        f"pos + {first_seq} AS seq",
        build_step_lookup(f"'{step.name}'" for step in steps) + " AS step",
        f"{env} AS env",
        build_step_lookup(str(step.is_cleanup) for step in steps) + " AS is_cleanup",
        "col AS sql_text",
        f"if({env} = '{LEFT}', db_name, target_db) AS use_db",
    )


def batch_add_partition_statements(statements: DataFrame, batch_size: int) -> DataFrame:
    """Merge ADD PARTITION statements into ordered batches of up to ``batch_size`` partitions.

    Each merged statement takes the ``part_name`` of its first partition.
    """
    is_add = col("step") == ADD_PARTITION
    table_key = ["db_name", "tbl_name"]
    group_cols = [
        column
        for column in statements.columns
        if column not in ("part_name", "sql_text")
    ]
    prefix = substring_index("sql_text", " PARTITION (", 1)
    clause = substr("sql_text", length(prefix) + 2).alias("clause")
    batch_id = floor((col("number") - 1) / batch_size)
    batches = (
        number_rows(
            statements.filter(is_add), table_key, ["part_name", "sql_text"], "number"
        )
        .groupBy(*group_cols, prefix.alias("opening"), batch_id)
        .agg(
            sort_array(collect_list(struct("number", "part_name", clause))).alias(
                "parts"
            )
        )
    )
    merged_cols = {
        "step": lit("ADD_PARTITIONS"),
        "part_name": get("parts.part_name", 0),
        "sql_text": concat_ws("\n", "opening", "parts.clause"),
    }
    return statements.filter(~is_add).union(
        batches.withColumns(merged_cols).select(statements.columns)
    )


def dense_seq() -> Column:
    """Number statements consecutively within each database, table or partition (a small window)."""
    return row_number().over(
        Window.partitionBy("db_name", "tbl_name", "part_name").orderBy("seq")
    )


def script_kind() -> Column:
    return F.when(col("is_cleanup"), "cleanup").otherwise("execute")


def write_scripts(statements: DataFrame, output_dir: str) -> None:
    """Write SQL scripts to ``script=execute|cleanup/env=<env>/db_name=<database>``.

    Each script contains database-level statements, then USE, then table and partition statements
    ordered by table name. If there is a ``wave`` column, tables are ordered by it first.

    Inputs known to be small enough to broadcast take one pass and one shuffle. Others are
    materialized first so that a large script can be range-partitioned across tasks.
    """
    group_cols = ["script", "env", "db_name"]
    wave_cols = ["wave"] if "wave" in statements.columns else []
    sort_cols = ["section", *wave_cols, "tbl_name", "seq", "part_name"]
    has_table = isnotnull("tbl_name")
    use_sql = use(col("use_db"))
    line = format_template("{sql_text};")
    layout_cols = {
        "script": script_kind(),
        "section": F.when(has_table, 2).otherwise(0),
    }
    if is_broadcastable(statements):
        prev_table = lag("tbl_name").over(
            Window.partitionBy(*group_cols).orderBy(*sort_cols)
        )
        line = concat_ws(";\n", F.when(has_table & prev_table.isNull(), use_sql), line)
        df = statements.withColumns(layout_cols)
        write = write_short_texts
    else:
        df = materialize(statements).withColumns(layout_cols)
        use_statements = df.filter(has_table).select(*group_cols, "use_db").distinct()
        use_statements = use_statements.withColumns(
            {"section": lit(1), "sql_text": use_sql}
        )
        df = df.unionByName(use_statements, allowMissingColumns=True)
        write = write_text_groups
    write(df, output_dir, group=group_cols, order=sort_cols, line=line)
