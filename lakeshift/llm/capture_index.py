"""A two-level index from URLs to the locations of their records in web archives.

Each capture is one line: a key, a tab, and JSON. The key starts with the URL with its host
reversed, so a site and its subdomains sort together. Spark sorts the lines into shards of gzip
blocks. Each shard has a sparse index holding only the first and last key of each block. A lookup
binary-searches the shard list, then the shard's block index, fetches the matching blocks with
range reads, and binary-searches their lines.
"""

import json
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import batched, chain, groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    from_json,
    left,
    lit,
    regexp_replace,
    reverse,
    sha2,
    split,
    to_json,
    when,
)

from lakeshift.llm.members import GzipMemberReader, GzipMemberWriter
from lakeshift.llm.tasks import map_partition_rows
from lakeshift.llm.urls import extract_host, extract_path, extract_query
from lakeshift.workspace import materialize

BLOCK_LINES = 1000

# The shard list is sent to every task. Capping the shard count and key length bounds its size.
_MAX_SHARDS = 4096
_MAX_PATH_LENGTH = 400


class Extent(NamedTuple):
    """The key range and file location of a block, or of a shard's block index."""

    first_key: str
    last_key: str
    file: str
    offset: int
    length: int


_EXTENT_SCHEMA = (
    "first_key string, last_key string, file string, offset bigint, length bigint"
)


def _replace_whitespace_and_controls(text: Column) -> Column:
    return regexp_replace(text, r"[\x00-\x20]", "+")


def site_key(host: Column) -> Column:
    """Return the key prefix shared by a host and all its subdomains, e.g. ``org,example,``."""
    return concat(
        concat_ws(",", reverse(split(_replace_whitespace_and_controls(host), r"\."))),
        lit(","),
    )


def url_key(url: Column) -> Column:
    """Return the index key for a URL: ``org,example,www,)/path?query`` plus a trailing space.

    The scheme and fragment are ignored. Whitespace and control characters become ``+``, and a very
    long path is truncated and suffixed with its hash. The host is never truncated, so any site can
    be looked up. Null and malformed URLs share one key.
    """
    path_and_query = _replace_whitespace_and_controls(
        concat(extract_path(url), extract_query(url))
    )
    truncated = concat(
        left(path_and_query, lit(_MAX_PATH_LENGTH)), sha2(path_and_query, 256)
    )
    path_and_query = when(
        F.length(path_and_query) > _MAX_PATH_LENGTH, truncated
    ).otherwise(path_and_query)
    return concat(site_key(extract_host(url)), lit(")"), path_and_query, lit(" "))


def write_index(
    entries_df: DataFrame, folder: str, block_lines: int = BLOCK_LINES
) -> None:
    """Index a materialized DataFrame of (key, entry) into a new folder. ``entry`` is a struct."""
    lines_df = entries_df.select("key", to_json("entry").alias("entry"))
    num_shards = min(entries_df.sparkSession._jconf.numShufflePartitions(), _MAX_SHARDS)
    sorted_df = lines_df.repartitionByRange(
        num_shards, "key", "entry"
    ).sortWithinPartitions("key", "entry")
    shards_df = map_partition_rows(
        sorted_df,
        partial(_write_shard, f"{folder}/blocks", block_lines),
        _EXTENT_SCHEMA,
    )
    shards_df.write.parquet(f"{folder}/shards")


def search_index(prefixes: DataFrame, folder: str, entry_type: str) -> DataFrame:
    """Return (prefix, entry) for each distinct ``prefix`` and each line whose key starts with it.

    Lookups are partitioned by block, so a prefix with many matches is spread across tasks and each
    block is read once.
    """
    shards_df = prefixes.sparkSession.read.schema(_EXTENT_SCHEMA).parquet(
        f"{folder}/shards"
    )
    shards = sorted(Extent(*row) for row in shards_df.collect())
    distinct_prefixes_df = materialize(
        prefixes.select("prefix").filter(col("prefix").isNotNull()).distinct()
    )
    lookups_df = map_partition_rows(
        distinct_prefixes_df.orderBy("prefix"),
        partial(_find_blocks, shards),
        "file string, offset bigint, length bigint, prefix string",
    )
    partitioned_df = lookups_df.repartition("file", "offset").sortWithinPartitions(
        "file", "offset"
    )
    matches_df = map_partition_rows(
        partitioned_df, _find_lines, "prefix string, entry string"
    )
    return matches_df.withColumn("entry", from_json("entry", entry_type))


def _write_shard(
    folder: str, block_lines: int, lines: Iterator[tuple]
) -> Iterator[Extent]:
    blocks = batched(lines, block_lines)
    if (first_block := next(blocks, None)) is None:
        return
    with GzipMemberWriter(folder, ".cdx.gz") as shard_writer:
        block_index = []
        for block in chain([first_block], blocks):
            byte_range = shard_writer.append(
                "".join(f"{key}\t{entry}\n" for key, entry in block).encode()
            )
            block_index.append(
                Extent(block[0][0], block[-1][0], shard_writer.uri, *byte_range)
            )
    with GzipMemberWriter(folder, ".idx.gz") as index_writer:
        byte_range = index_writer.append(json.dumps(block_index).encode())
    yield Extent(
        block_index[0].first_key,
        block_index[-1].last_key,
        index_writer.uri,
        *byte_range,
    )


def _find_extents_for_prefix(
    extents: Sequence[Extent], prefix: str
) -> Iterator[Extent]:
    """Yield the extents that may contain a key with the prefix. ``extents`` must be sorted."""
    i = bisect_left(extents, prefix, key=lambda extent: extent.last_key)
    while i < len(extents) and extents[i].first_key[: len(prefix)] <= prefix:
        yield extents[i]
        i += 1


def _find_blocks(
    shards: Sequence[Extent], prefixes: Iterator[tuple]
) -> Iterator[tuple]:
    """Yield (file, offset, length, prefix) for each block that may match a prefix.

    Prefixes arrive sorted, so only the most recently used block index is cached.
    """
    cached_shard, block_index = None, []
    with GzipMemberReader() as reader:
        for (prefix,) in prefixes:
            for shard in _find_extents_for_prefix(shards, prefix):
                if shard is not cached_shard:
                    raw_extents = json.loads(
                        reader.read(shard.file, shard.offset, shard.length)
                    )
                    cached_shard, block_index = shard, [
                        Extent(*block) for block in raw_extents
                    ]
                for block in _find_extents_for_prefix(block_index, prefix):
                    yield block.file, block.offset, block.length, prefix


def _find_lines(visits: Iterator[tuple]) -> Iterator[tuple]:
    with GzipMemberReader() as reader:
        for block, lookups in groupby(visits, key=lambda lookup: lookup[:3]):
            lines = reader.read(*block).decode().split("\n")[:-1]
            for *_, prefix in lookups:
                i = bisect_left(lines, prefix)
                while i < len(lines) and lines[i].startswith(prefix):
                    yield prefix, lines[i].partition("\t")[2]
                    i += 1
