"""Extract URL components as columns. Null URLs and URLs without ``://`` give empty strings."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_extract, translate

_URL_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"


def _extract_part(url: Column, group: int) -> Column:
    return coalesce(regexp_extract(url, _URL_PATTERN, group), lit(""))


def extract_host(url: Column) -> Column:
    """Return the ASCII-lowercased host, from the first ``://`` to the next ``/``, ``?`` or ``#``."""
    return translate(
        _extract_part(url, 1), string.ascii_uppercase, string.ascii_lowercase
    )


def extract_path(url: Column) -> Column:
    return _extract_part(url, 2)


def extract_query(url: Column) -> Column:
    """Return the query string, including the leading ``?``."""
    return _extract_part(url, 3)
