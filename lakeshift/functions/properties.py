"""Parse, modify and render the table properties in DDL text.

A property list is an array of ``'key'='value'`` strings. Unlike a map, it preserves their order
and original spelling. Keys are case-insensitive, and the first occurrence takes precedence.
"""

import re
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_join,
    coalesce,
    concat,
    lit,
    lower,
    named_struct,
    regexp_extract,
    substr,
    substring_index,
    when,
)

from lakeshift.functions import ddl_text as T
from lakeshift.functions.conditions import null_as_false
from lakeshift.functions.text import format_template, null_if_empty

CLAUSE = "TBLPROPERTIES ("


def _any_key_pattern(keys: Iterable[str]) -> str:
    return f"(?iu:{'|'.join(map(re.escape, keys))})'='"


def _first_value(text: Column, key: str) -> Column:
    return T.find(
        text,
        rf"{T.line_pattern(CLAUSE)}{T.ANY_LAZY}\n'{_any_key_pattern([key])}(.*)'[,)]?$",
    )


def value(text: Column, key: str) -> Column:
    """Return the value of a table property, or null if the key is missing."""
    return T.unescaped(_first_value(text, key))


def is_true(text: Column, key: str) -> Column:
    """Check whether a table property is set to ``true``, ignoring case. Never null."""
    return null_as_false(T.has_match(_first_value(text, key), "(?i)^true$"))


def extract_pairs(text: Column, without: Iterable[str] = ()) -> Column:
    """Extract the property pairs, keeping duplicates and excluding the keys in ``without``."""
    exclusion_pattern = f"(?!{_any_key_pattern(without)})" if without else ""
    clause_body = regexp_extract(
        text, f"{T.FLAGS}{T.line_pattern(CLAUSE)}({T.ANY_GREEDY})", 1
    )
    return T.find_all(clause_body, rf"\n('{exclusion_pattern}.*?'='.*')[,)]?$")


def of(values: Mapping[str, Column | str]) -> Column:
    """Build a property list from a mapping. Null values produce null elements."""

    def format_pair(key: str, prop_value: Column | str) -> Column:
        if isinstance(prop_value, str):
            return lit(f"'{key}'='{prop_value}'")
        return concat(lit(f"'{key}'='"), prop_value, lit("'"))

    return array(*(format_pair(key, prop_value) for key, prop_value in values.items()))


def pair_key(pair: Column) -> Column:
    return substr(substring_index(pair, "'='", 1), lit(2))


def pair_value(pair: Column) -> Column:
    return T.unescaped(regexp_extract(pair, "(?s)^'.*?'='(.*)'", 1))


def deduplicate_by_key(pairs: Column) -> Column:
    """Drop null elements and keep only the first pair for each key."""

    def make_accumulator(unique_pairs: Column, seen_keys: Column) -> Column:
        return named_struct(lit("kept"), unique_pairs, lit("keys"), seen_keys)

    def add_if_new(acc: Column, pair: Column) -> Column:
        key = lower(substring_index(pair, "'='", 1))
        seen_keys = acc["keys"]
        updated_acc = make_accumulator(
            array_append(acc["kept"], pair), array_append(seen_keys, key)
        )
        return when(~array_contains(seen_keys, key), updated_acc).otherwise(acc)

    empty_array = array().cast("array<string>")
    return aggregate(pairs, make_accumulator(empty_array, empty_array), add_if_new)[
        "kept"
    ]


def to_clause(pairs: Column) -> Column:
    """Render a valid TBLPROPERTIES clause as DDL text, or an empty string for an empty list."""
    body = null_if_empty(array_join(pairs, ",\n"))
    return coalesce(
        format_template("\n{opening}\n{body})", opening=CLAUSE, body=body), lit("")
    )
