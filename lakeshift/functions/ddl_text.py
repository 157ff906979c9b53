"""The string representation used to parse and edit table DDL.

SHOW CREATE TABLE returns a list of lines. *DDL text* is those lines trimmed and concatenated, each
prefixed with a newline. Reading or editing a clause then takes one regex over one string, which
supports whole-stage codegen; array functions would be interpreted line by line.
"""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    get,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    rlike,
    substr,
    transform,
)

from lakeshift.functions.text import trimmed

# Escapes a newline embedded in a line. Unicode reserves this code point for internal use.
_NEWLINE_PLACEHOLDER = "\uffff"

# Treat only "\n" as a line terminator: "." stops there, and "$" matches there.
FLAGS = "(?md)"
ANY_GREEDY = "(?s:.*)"
ANY_LAZY = "(?s:.*?)"


def line_pattern(content: str) -> str:
    """Return a regex matching a whole line with exactly this content."""
    return rf"\n{re.escape(content)}$"


def clause_pattern(keyword: str) -> str:
    """Return a regex that matches a keyword line and captures the following line."""
    return rf"\n{re.escape(keyword)}\n(.*)"


def from_lines(lines: Column) -> Column:
    """Build DDL text from an array of lines, dropping nulls. No lines yield an empty string."""
    escaped_lines = transform(
        lines, lambda line: replace(trimmed(line), lit("\n"), lit(_NEWLINE_PLACEHOLDER))
    )
    return concat_ws("\n", lit(""), escaped_lines)


def unescaped(part: Column) -> Column:
    """Restore the embedded newlines in a fragment of DDL text."""
    return replace(part, lit(_NEWLINE_PLACEHOLDER), lit("\n"))


def to_statement(text: Column) -> Column:
    """Convert DDL text to an executable, newline-separated statement."""
    return unescaped(substr(text, lit(2)))


def to_lines(text: Column) -> Column:
    return transform(find_all(text, r"\n(.*)"), unescaped)


def find_all(text: Column, pattern: str) -> Column:
    """Return the first capture group of every match."""
    return regexp_extract_all(text, lit(FLAGS + pattern), 1)


def find(text: Column, pattern: str) -> Column:
    """Return the first capture group of the first match, or null if there is no match."""
    return get(find_all(text, pattern), 0)


def has_match(text: Column, pattern: str) -> Column:
    return rlike(text, lit(FLAGS + pattern))


def remove_all(text: Column, pattern: str) -> Column:
    return regexp_replace(text, FLAGS + pattern, "")
