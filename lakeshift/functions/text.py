"""Helpers for parsing user-entered text and building strings from columns."""

from string import Formatter

from pyspark.sql import Column
from pyspark.sql.functions import (
    base64,
    btrim,
    concat,
    lit,
    nullif,
    timestamp_add,
    translate,
    try_to_binary,
    unix_micros,
)
from pyspark.sql.types import BinaryType, DataType, TimestampType


def trimmed(text: Column) -> Column:
    """Strip leading and trailing spaces, tabs and line breaks."""
    return btrim(text, lit(" \t\r\n"))


def is_blank(text: Column) -> Column:
    """Check whether the text is null, empty or only whitespace. Never null."""
    return text.isNull() | (trimmed(text) == "")


def null_if_empty(text: Column) -> Column:
    return nullif(text, lit(""))


def is_full_match(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A(?:{pattern})\z")


def format_template(template: str, **values: Column | str) -> Column:
    """Render a ``{name}`` template. Names not in ``values`` refer to columns; nulls propagate."""
    parts = []
    for literal, name, _, _ in Formatter().parse(template):
        if literal:
            parts.append(lit(literal))
        if name:
            parts.append(lit(values[name]) if name in values else name)
    return concat(*parts)


def to_text(value: Column, data_type: DataType) -> Column:
    """Serialize a scalar for a text table: timestamps in UTC, binary as single-line Base64."""
    if isinstance(data_type, BinaryType):
        return translate(base64(value), "\r\n", "")
    if isinstance(data_type, TimestampType):
        epoch = lit("1970-01-01").cast("timestamp_ntz")
        value = timestamp_add("MICROSECOND", unix_micros(value), epoch)
    return value.cast("string")


def from_text(text: Column, data_type: DataType) -> Column:
    """Parse a value serialized by :func:`to_text`. Return null for malformed input."""
    if isinstance(data_type, BinaryType):
        return try_to_binary(text, lit("base64"))
    if isinstance(data_type, TimestampType):
        text = concat(text, lit("Z"))
    return text.try_cast(data_type)
