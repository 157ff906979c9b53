"""Parse partition names such as ``yr=2024/mo=07`` and convert them to and from partition specs."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    exists,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    split,
    substr,
    substring_index,
    transform,
    url_decode,
    when,
)

from lakeshift.functions.paths import segment_count
from lakeshift.vocabulary import DEFAULT_PARTITION


def _key(piece: Column) -> Column:
    return substring_index(piece, "=", 1)


def _segment_value(piece: Column) -> Column:
    return substr(piece, length(_key(piece)) + 2)


def key_count(part_name: Column) -> Column:
    return segment_count(part_name)


def keys(part_name: Column) -> Column:
    return transform(split(part_name, "/"), _key)


def is_default_partition(part_name: Column) -> Column:
    """Check whether any partition value is Hive's default partition marker, used for nulls."""
    return exists(
        split(part_name, "/"), lambda piece: _segment_value(piece) == DEFAULT_PARTITION
    )


def to_spec(part_name: Column) -> Column:
    """Convert ``a=1/b=x`` to `` `a`='1',`b`='x' ``, keeping equals signs and escapes in values."""
    pairs = regexp_replace(
        concat(part_name, lit("/")), "([^=/]*)=?([^/]*)/", ",`$1`='$2'"
    )
    return substr(pairs, lit(2))


def from_spec(spec: Column) -> Column:
    """Convert a partition spec to its directory name; the inverse of :func:`to_spec`."""
    segments = regexp_replace(
        spec, r"(?s)`([^`]*)`='(.*?)'(?:,(?=`[^`]*`=')|\z)", "/$1=$2"
    )
    return substr(segments, lit(2))


def as_partition_value(text: Column) -> Column:
    """Normalize the empty string and the default marker to null; all three share a directory."""
    return when(~text.isin("", DEFAULT_PARTITION), text)


def extract_partition_value(directory: Column, key: str) -> Column:
    """Return the URL-decoded value of the last ``key=`` segment in a directory path."""
    escaped = regexp_extract(directory, rf"(?s)^(?:.*/)?{re.escape(key)}=([^/]*)", 1)
    return as_partition_value(url_decode(replace(escaped, lit("+"), lit("%2B"))))
