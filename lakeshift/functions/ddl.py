"""Extract table metadata from DDL text (see :mod:`lakeshift.functions.ddl_text`).

Clauses are matched as whole lines, so keywords inside comments are ignored. If a clause appears
more than once, the first occurrence is used.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    regexp_extract,
    replace,
    sha1,
    substring_index,
)

from lakeshift.functions import ddl_text as T
from lakeshift.functions import properties
from lakeshift.functions.conditions import case_when
from lakeshift.functions.paths import normalize_location
from lakeshift.functions.text import trimmed
from lakeshift.vocabulary import TableKind, TableProperty

# Keyword lines that start a clause.
LOCATION = "LOCATION"
PARTITIONED_BY = "PARTITIONED BY ("
CLUSTERED_BY = "CLUSTERED BY ("
SERDE = "ROW FORMAT SERDE"
DELIMITED = "ROW FORMAT DELIMITED"
SERDE_PROPERTIES = "WITH SERDEPROPERTIES ("
INPUT_FORMAT = "STORED AS INPUTFORMAT"
OUTPUT_FORMAT = "OUTPUTFORMAT"
STORED_BY = "STORED BY"

FIRST_LINE_PATTERN = r"\A\n.*"
BUCKET_LINE_PATTERN = r"\nINTO (\d+) BUCKETS$"
BUCKET_CLAUSE_PATTERN = T.line_pattern(CLUSTERED_BY) + T.ANY_LAZY + BUCKET_LINE_PATTERN
# Possessive quantifiers prevent a stack overflow on DDL with thousands of lines.
COLUMN_LINES_PATTERN = r"((?:\n`[^`\n]+` .*)*+)"
# Matches up to the value of the 'path' SerDe property, where Spark duplicates the table location.
SERDE_PATH_PREFIX_PATTERN = rf"{T.line_pattern(SERDE_PROPERTIES)}(?:\n(?!'path'=|TBLPROPERTIES \($).*)*+\n'path'="


def clause_value(text: Column, keyword: str) -> Column:
    """Return the line that follows a keyword line, with quotes removed."""
    return replace(T.find(text, T.clause_pattern(keyword)), lit("'"))


def location(text: Column) -> Column:
    return normalize_location(clause_value(text, LOCATION))


def kind(text: Column, table_location: Column) -> Column:
    """Return the :class:`TableKind`. Tables with no location are non-native (connector-backed)."""
    is_external = text.startswith("\nCREATE EXTERNAL TABLE")
    return case_when(
        (text.startswith("\nCREATE VIEW"), TableKind.VIEW),
        (~is_external & ~text.startswith("\nCREATE TABLE"), TableKind.OTHER),
        (table_location.isNull(), TableKind.NON_NATIVE),
        (is_external, TableKind.EXTERNAL),
        (properties.is_true(text, TableProperty.TRANSACTIONAL), TableKind.ACID),
        otherwise=TableKind.MANAGED,
    )


def extract_table_name(first_line: Column) -> Column:
    """Extract the unqualified, unquoted table name from the CREATE TABLE line."""
    qualified_name = replace(
        T.find(first_line, r"\ACREATE (?:EXTERNAL )?TABLE([^(]*)"), lit("`")
    )
    return trimmed(substring_index(qualified_name, ".", -1))


def text_before_properties(text: Column) -> Column:
    """Return the DDL that precedes the TBLPROPERTIES clause."""
    return T.remove_all(text, T.line_pattern(properties.CLAUSE) + T.ANY_GREEDY)


def fingerprint(text: Column) -> Column:
    """Return the SHA-1 of the DDL excluding name, location and properties; null if it has no lines."""
    structure = T.find(
        text, rf"{FIRST_LINE_PATTERN}((?:\n(?!LOCATION$|TBLPROPERTIES \($).*)*+)"
    )
    return sha1(T.unescaped(replace(structure, lit("\n"))))


def column_lines(text: Column) -> Column:
    """Return the DDL lines that define the non-partition columns."""
    return regexp_extract(text, T.FLAGS + FIRST_LINE_PATTERN + COLUMN_LINES_PATTERN, 1)


def partition_column_lines(text: Column) -> Column:
    return regexp_extract(
        text, T.FLAGS + T.line_pattern(PARTITIONED_BY) + COLUMN_LINES_PATTERN, 1
    )


def column_names(lines: Column) -> Column:
    return T.find_all(lines, r"\n`([^`]+)` ")


def column_types(lines: Column) -> Column:
    """Extract each column's type, up to its COMMENT or the line's trailing comma or parenthesis."""
    return T.find_all(lines, r"\n`[^`]+` (.*?)(?: COMMENT '.*|.)$")


def partition_columns(text: Column) -> Column:
    return column_names(partition_column_lines(text))


def buckets(text: Column) -> Column:
    """Return the number of buckets, or 0 if the table isn't bucketed."""
    return coalesce(T.find(text, BUCKET_LINE_PATTERN).try_cast("int"), lit(0))


def avro_schema_url(text: Column) -> Column:
    """Return the URL of the table's Avro schema file, or null if there is none."""
    return normalize_location(properties.value(text, TableProperty.AVRO_SCHEMA_URL))


def serde_path(text: Column) -> Column:
    return T.unescaped(T.find(text, rf"{SERDE_PATH_PREFIX_PATTERN}.*?'(.*)'"))
