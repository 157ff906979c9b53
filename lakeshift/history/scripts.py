"""Assemble the statements generated by previous runs into ordered scripts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from lakeshift.functions.text import format_template, is_blank, trimmed
from lakeshift.operators.joins import lookup_join
from lakeshift.operators.numbering import number_rows

SCRIPT_KEYS = ["run_id", "env", "db_name", "is_cleanup"]


def assemble_scripts(statements: DataFrame) -> DataFrame:
    """Return each statement with its ``script_pos`` and ``script_text``.

    Database-level statements come first, followed by table statements ordered by table name. Blank
    statements and cleanup scripts that contain only comments are dropped.
    """
    sql_text = col("sql_text")
    is_cleanup_comment = col("is_cleanup") & trimmed(sql_text).startswith("--")
    non_blank = statements.filter(~is_blank(sql_text))
    executable = non_blank.filter(~is_cleanup_comment)
    non_empty_cleanups = executable.filter("is_cleanup").select(SCRIPT_KEYS).distinct()
    comments = lookup_join(
        non_blank.filter(is_cleanup_comment),
        non_empty_cleanups,
        SCRIPT_KEYS,
        spread_by="statement_id",
        how="left_semi",
    )
    sort_keys = ["tbl_name", "seq", "statement_id"]
    lines = executable.select(
        *SCRIPT_KEYS, *sort_keys, format_template("{sql_text};").alias("script_text")
    ).union(comments.select(*SCRIPT_KEYS, *sort_keys, sql_text))
    numbered = number_rows(lines, SCRIPT_KEYS, sort_keys, "script_pos")
    return numbered.select(*SCRIPT_KEYS, "script_pos", "tbl_name", "script_text")
