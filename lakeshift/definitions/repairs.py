"""Repairs for DDL that a legacy warehouse generates but a newer one can't replay.

A repair is a function from DDL text to DDL text that leaves valid DDL unchanged, so repairs are
idempotent. Custom repairs can be passed to :func:`apply_repairs`.
"""

from collections.abc import Callable, Mapping
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat_ws,
    inline,
    lit,
    map_from_arrays,
    regexp_replace,
    size,
    split,
    struct,
    transform,
    try_element_at,
    when,
)

from lakeshift.functions import ddl, formats
from lakeshift.functions import ddl_text as T
from lakeshift.functions.conditions import null_as_false, true_condition_names
from lakeshift.functions.edits import replace_first, escape_replacement
from lakeshift.functions.text import format_template

Repair = Callable[[Column], Column]

TEXT_SERDE = "org.apache.hadoop.hive.serde2.lazy.LazySimpleSerDe"

# SerDe classes that moved from the contrib package to the core package.
LEGACY_SERDES = {
    f"org.apache.hadoop.hive.contrib.serde2.{name}": f"org.apache.hadoop.hive.serde2.{name}"
    for name in ("RegexSerDe", "MultiDelimitSerDe", "TypedBytesSerDe")
}


def _repair_if_contains(substring: str, text: Column, repaired: Column) -> Column:
    """Apply a repair only if the text contains ``substring``, skipping regexes that can't match."""
    return when(text.contains(substring), repaired).otherwise(text)


def spell_form_feed(text: Column) -> Column:
    r"""Escape a form feed delimiter in octal, because ``\f`` is parsed back as a plain ``f``."""
    escaped = regexp_replace(
        text, rf"{T.FLAGS}(\nFIELDS TERMINATED BY ')\\f'$", r"$1\\014'"
    )
    return _repair_if_contains(r"'\f'", text, escaped)


def _input_output_format_pattern(class_prefix: str) -> str:
    """Build a regex for input and output format clauses whose classes share ``class_prefix``."""
    input_pattern = (
        rf"{T.line_pattern(ddl.INPUT_FORMAT)}\n.*{class_prefix}InputFormat'?$"
    )
    return rf"{input_pattern}{T.ANY_LAZY}{T.line_pattern(ddl.OUTPUT_FORMAT)}\n.*{class_prefix}OutputFormat'?$"


def undelimit_orc(text: Column) -> Column:
    """Remove the delimited row format from an ORC table, since it would select the text SerDe."""
    pattern = (
        T.line_pattern(ddl.DELIMITED) + T.ANY_LAZY + _input_output_format_pattern("Orc")
    )
    return _repair_if_contains(
        ddl.DELIMITED, text, replace_first(text, pattern, "\nSTORED AS ORC")
    )


def undelimit_rc(text: Column) -> Column:
    pattern = (
        T.line_pattern(ddl.DELIMITED)
        + T.ANY_LAZY
        + _input_output_format_pattern("RCFile")
    )
    return _repair_if_contains(
        ddl.DELIMITED, text, replace_first(text, pattern, "\nSTORED AS RCFile")
    )


def restore_parquet_serde(text: Column) -> Column:
    """Force the Parquet SerDe on Parquet tables, since no other SerDe can read their files."""
    serde_suffix, input_format_suffix = formats.FILE_FORMATS["PARQUET"]
    has_parquet_serde = null_as_false(
        ddl.clause_value(text, ddl.SERDE).endswith(serde_suffix)
    )
    pattern = (
        rf"(?:\nROW FORMAT{T.ANY_LAZY})?{_input_output_format_pattern('MapredParquet')}"
    )
    repaired = replace_first(text, pattern, "\nSTORED AS PARQUET")
    return when(
        text.contains(input_format_suffix) & ~has_parquet_serde, repaired
    ).otherwise(text)


def move_delimiters_to_serde(text: Column) -> Column:
    """Move delimiters into the SerDe properties, which can't be used with a delimited row format."""

    def delimiter_property(keyword: str, key: str) -> Column:
        quoted = escape_replacement(
            T.find(text, rf"\n{keyword} TERMINATED BY ('.*?')(?: |$)")
        )
        return format_template("'{key}'={quoted},", key=key, quoted=quoted)

    serde_clause = lit(f"\n{ddl.SERDE}\n'{TEXT_SERDE}'$1")
    replacement = concat_ws(
        "\n",
        serde_clause,
        delimiter_property("FIELDS", "field.delim"),
        delimiter_property("LINES", "line.delim"),
    )
    pattern = rf"{T.line_pattern(ddl.DELIMITED)}{T.ANY_LAZY}(\nWITH SERDEPROPERTIES.*)"
    return _repair_if_contains(
        ddl.DELIMITED, text, replace_first(text, pattern, replacement)
    )


def quote_struct_fields(text: Column) -> Column:
    """Quote struct field names with backticks, since they may be reserved words.

    Lines with a comment are skipped, because the comment may contain text that looks like a field.
    """

    def quote_fields(line: Column) -> Column:
        quoted_line = regexp_replace(line, "([<,])(?!`[^<,:]*`:)([^<,:]+):", "$1`$2`:")
        has_fields = line.contains(":") & T.has_match(
            line, "^(?=.*(?i:struct))[^ ]* [^ ]*$"
        )
        return when(has_fields, quoted_line).otherwise(line)

    column_lines = array_join(
        transform(split(ddl.column_lines(text), "\n"), quote_fields), "\n"
    )
    repaired = replace_first(
        text,
        f"({ddl.FIRST_LINE_PATTERN}){ddl.COLUMN_LINES_PATTERN}",
        format_template("$1{c}", c=escape_replacement(column_lines)),
    )
    return when(text.contains("<"), repaired).otherwise(text)


def replace_serdes(replacements: Mapping[str, str] = LEGACY_SERDES) -> Repair:
    def repair(text: Column) -> Column:
        if not replacements:
            return text
        serde_map = map_from_arrays(
            lit(list(replacements)), lit(list(replacements.values()))
        )
        new_serde = try_element_at(serde_map, ddl.clause_value(text, ddl.SERDE))
        clause = format_template(
            "\n{k}\n'{v}'", k=ddl.SERDE, v=escape_replacement(new_serde)
        )
        repaired = replace_first(text, T.clause_pattern(ddl.SERDE), clause)
        return when(new_serde.isNotNull(), repaired).otherwise(text)

    return repair


# Repairs keyed by the name used in reports, in the order they are applied.
STORAGE_REPAIRS = {
    "FORM_FEED": spell_form_feed,
    "ORC": undelimit_orc,
    "RC": undelimit_rc,
    "PARQUET": restore_parquet_serde,
    "TEXTFILE": move_delimiters_to_serde,
}
LINE_REPAIRS = {"STRUCT_ESCAPE": quote_struct_fields, "LEGACY_SERDE": replace_serdes()}
ALL_REPAIRS = STORAGE_REPAIRS | LINE_REPAIRS


@cache
def _build_repair_stages(
    repairs: tuple[tuple[str, Repair], ...],
) -> tuple[dict[str, Column], dict[str, Column]]:
    """Return the intermediate columns (the DDL after each repair) and the final output columns."""
    stage_columns = {}
    applied = {}
    text = col("ddl")
    for name, repair in repairs:
        previous_text = text
        text = col(f"_after_{name}")
        stage_columns[f"_after_{name}"] = repair(previous_text)
        applied[name] = text != previous_text
    return stage_columns, {"ddl": text, "repairs": true_condition_names(**applied)}


def apply_repairs(
    tables: DataFrame, repairs: Mapping[str, Repair] = ALL_REPAIRS
) -> DataFrame:
    """Repair the ``ddl`` column and add a ``repairs`` column naming the repairs that changed it."""
    stage_columns, output_columns = _build_repair_stages(tuple(repairs.items()))
    for name, text in stage_columns.items():
        tables = tables.withColumn(name, text)
    return tables.withColumns(output_columns).drop(*stage_columns)


def get_changed_tables(tables: DataFrame, repairs: Mapping[str, Repair]) -> DataFrame:
    """Run :func:`apply_repairs` and return only the tables whose DDL was changed by a repair."""
    # Avoid a filter: predicate pushdown would inline copies of each repair expression into the next.
    result_if_changed = when(size("repairs") > 0, array(struct("ddl", "repairs")))
    other_columns = [name for name in tables.columns if name != "ddl"]
    return apply_repairs(tables, repairs).select(
        *other_columns, inline(result_if_changed)
    )
