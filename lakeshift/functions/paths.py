"""Parse and build storage locations.

A location is a *namespace* (``scheme://authority``, absent for a bare path) and a *path*. Paths
are compared by whole segments, so ``/data`` never matches ``/database``.
"""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    call_function,
    coalesce,
    concat,
    concat_ws,
    greatest,
    left,
    length,
    lit,
    map_from_arrays,
    nullif,
    octet_length,
    regexp_extract,
    regexp_replace,
    replace,
    rtrim,
    split,
    substr,
    substring_index,
    transform,
    try_element_at,
    when,
)

from lakeshift.functions.text import null_if_empty, trimmed
from lakeshift.vocabulary import NOT_SET

_NAMESPACE_PATTERN = r"^([A-Za-z][A-Za-z0-9+.\-]*)://[^/]*"


def strip_trailing_slashes(text: Column) -> Column:
    return rtrim(text, lit("/"))


def ensure_leading_slash(text: Column) -> Column:
    return regexp_replace(text, "^/?", "/")


def normalize_location(raw_location: Column) -> Column:
    """Strip surrounding whitespace and trailing slashes. Return null if empty or not set."""
    return nullif(
        null_if_empty(strip_trailing_slashes(trimmed(raw_location))), lit(NOT_SET)
    )


def namespace_or_empty(location: Column) -> Column:
    return regexp_extract(location, _NAMESPACE_PATTERN, 0)


def namespace(location: Column) -> Column:
    """Extract ``hdfs://host:8020`` from ``hdfs://host:8020/a``; null for a bare path."""
    return null_if_empty(namespace_or_empty(location))


def scheme(location: Column) -> Column:
    """Extract ``hdfs`` from ``hdfs://host/a``; null for a bare path."""
    return null_if_empty(regexp_extract(location, _NAMESPACE_PATTERN, 1))


def protocol(location: Column) -> Column:
    """Extract ``hdfs://`` from ``hdfs://host/a``; null for a bare path."""
    return concat(scheme(location), lit("://"))


def path(location: Column) -> Column:
    """Return the location without its namespace."""
    return regexp_replace(location, _NAMESPACE_PATTERN, "")


def prepend_namespace(bare_path: Column, new_namespace: str) -> Column:
    return concat(lit(new_namespace), bare_path)


def replace_namespace(location: Column, new_namespace: str) -> Column:
    """Replace the location's namespace, making the path absolute."""
    return prepend_namespace(ensure_leading_slash(path(location)), new_namespace)


def resolve_mounts(location: Column, mounts: Mapping[str, str]) -> Column:
    """Replace the namespace with its mount point, leaving unmounted locations unchanged."""
    if not mounts:
        return location
    mount_map = map_from_arrays(lit(list(mounts)), lit(list(mounts.values())))
    resolved = concat(
        try_element_at(mount_map, namespace_or_empty(location)), path(location)
    )
    return coalesce(resolved, location)


def join_path(base_dir: Column, *segments: Column) -> Column:
    """Append the non-null segments to ``base_dir``. Return null if ``base_dir`` is null."""
    return concat(base_dir, concat_ws("/", lit(""), *segments))


def first_segment(location: Column) -> Column:
    return null_if_empty(regexp_extract(path(location), "[^/]+", 0))


def last_segment(location: Column) -> Column:
    return null_if_empty(substring_index(path(location), "/", -1))


def segment_count(text: Column) -> Column:
    """Count the slash-separated segments, including empty ones."""
    return octet_length(text) - octet_length(replace(text, lit("/"))) + 1


def leading_segments(text: Column, count: Column) -> Column:
    """Return the text before the ``count``-th slash, or all of it if there are fewer slashes."""
    return call_function("substring_index", text, lit("/"), count)


def drop_last_segments(location: Column, count: Column | int) -> Column:
    """Remove the last ``count`` path segments. The namespace is always preserved."""
    bare_path = path(location)
    keep_count = greatest(segment_count(bare_path) - count, lit(0))
    return concat(namespace_or_empty(location), leading_segments(bare_path, keep_count))


def parent(location: Column) -> Column:
    return drop_last_segments(location, 1)


def is_under(location: Column, base_dir: Column) -> Column:
    """Check whether the location is ``base_dir`` or one of its descendants."""
    slash = lit("/")
    return concat(location, slash).startswith(concat(base_dir, slash))


def relative_path(location: Column, base_dir: Column) -> Column:
    """Return the relative path of a location under ``base_dir``; empty if they are equal."""
    return substr(location, length(base_dir) + 2)


def ends_with_segments(location: Column, *segments: Column) -> Column:
    """Check whether the location ends with the given path segments."""
    return location.endswith(join_path(lit(""), *segments))


def prefix_last_segment(location: Column, prefix: str) -> Column:
    """Add a prefix to the last path segment. Return null if there are no segments."""
    name = last_segment(location)
    return concat(left(location, length(location) - length(name)), lit(prefix), name)


def rename_database(bare_path: Column, old_name: Column, new_name: Column) -> Column:
    """Rename every segment that matches the database name, with or without a ``.db`` suffix."""
    suffix = lit(".db")

    def rename_segment(segment: Column) -> Column:
        return (
            when(segment == old_name, new_name)
            .when(segment == concat(old_name, suffix), concat(new_name, suffix))
            .otherwise(segment)
        )

    return array_join(transform(split(bare_path, "/"), rename_segment), "/")
