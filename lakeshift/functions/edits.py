"""Composable edits to DDL text. An edit that doesn't apply is a no-op.

Each edit references its input once, so edits can be nested to any depth without recomputation.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, concat, lit, regexp_replace

from lakeshift.functions import ddl, formats, properties
from lakeshift.functions import ddl_text as T
from lakeshift.functions.text import format_template


def replace_first(
    text: Column, pattern: str, replacement: Column | str, when: Column | None = None
) -> Column:
    """Replace the first match in rows where ``when`` is true and the replacement isn't null."""
    # Consume the rest of the text in the match so that later occurrences aren't replaced too.
    if isinstance(replacement, str):
        with_rest = lit(replacement + "${rest}")
    else:
        with_rest = concat(replacement, lit("${rest}"))
    substitution = coalesce(
        with_rest if when is None else F.when(when, with_rest), lit("$0")
    )
    return regexp_replace(
        text, f"{T.FLAGS}{pattern}(?<rest>{T.ANY_GREEDY})", substitution
    )


def escape_replacement(value: Column) -> Column:
    """Escape dollar signs and backslashes for use in a regex replacement string."""
    return regexp_replace(value, r"[\\$]", r"\\$0")


def rewrite_create_line(
    text: Column,
    name: Column,
    external: Column | None = None,
    if_not_exists: bool = False,
) -> Column:
    """Rewrite the CREATE line with an unqualified name; scripts select the database with USE."""
    external_keyword = "EXTERNAL TABLE"
    return format_template(
        "\nCREATE {form} {guard}`{name}`({rest}",
        form=(
            external_keyword
            if external is None
            else F.when(external, external_keyword).otherwise("TABLE")
        ),
        guard="IF NOT EXISTS " if if_not_exists else "",
        name=name,
        rest=T.remove_all(text, ddl.FIRST_LINE_PATTERN),
    )


def set_location(text: Column, location: Column) -> Column:
    """Set the LOCATION clause and the matching SerDe path property.

    A null location drops the clause, so the table uses its database's default location.
    """
    quoted = format_template("'{folder}'", folder=escape_replacement(location))
    new_clause = coalesce(
        format_template("\n{key}\n{quoted}", key=ddl.LOCATION, quoted=quoted), lit("")
    )
    text = replace_first(text, T.clause_pattern(ddl.LOCATION), new_clause)
    return replace_first(
        text,
        f"({ddl.SERDE_PATH_PREFIX_PATTERN}).*'",
        format_template("$1{quoted}", quoted=quoted),
    )


def drop_location(text: Column, when: Column | None = None) -> Column:
    return replace_first(text, T.clause_pattern(ddl.LOCATION), "", when)


def set_properties(
    text: Column, values: Mapping[str, Column | str], without: Iterable[str] = ()
) -> Column:
    """Upsert the table properties in ``values`` and remove existing ones listed in ``without``.

    This edit references its input twice, so it should be the innermost one.
    """
    pairs = concat(properties.of(values), properties.extract_pairs(text, without))
    return concat(
        ddl.text_before_properties(text),
        properties.to_clause(properties.deduplicate_by_key(pairs)),
    )


def drop_buckets(text: Column, when: Column | None = None) -> Column:
    """Remove the bucketing clause, including its sort order."""
    return replace_first(text, ddl.BUCKET_CLAUSE_PATTERN, "", when)


def set_iceberg_storage(text: Column, when: Column | None = None) -> Column:
    """Replace the SerDe, input format and output format clauses with STORED BY ICEBERG."""
    text = replace_first(
        text, T.clause_pattern(ddl.SERDE), f"\n{formats.ICEBERG_CLAUSE}", when
    )
    for keyword in (ddl.INPUT_FORMAT, ddl.OUTPUT_FORMAT):
        text = replace_first(text, T.clause_pattern(keyword), "", when)
    return text
