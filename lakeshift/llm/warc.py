"""Write pages to WARC archives and read them back using indexed range reads.

An archive is a directory: ``records`` holds standard ``.warc.gz`` files with one gzip member per
record, ``captures`` is a table of record locations, and ``index`` is that table's
:mod:`lakeshift.llm.capture_index`. Spark commits the table, so orphan files from failed tasks are
never referenced.

Identical payloads that meet a size threshold are deduplicated: the page with the largest page_id is
stored as a response and the rest as revisits. Null IDs rank lowest and the URL breaks ties. A row
with the same page_id, URL and payload as the response is also stored as a response. Null html
becomes an empty payload, and a null URL is written as ``about:blank`` and read back as null. Every
row produces a record, and an empty table produces an empty archive. Large pages are not truncated.
"""

from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    length,
    lit,
    lower,
    sha2,
    struct,
    when,
)

from lakeshift.errors import UnsafeOperationError
from lakeshift.filesystem import list_dir, qualify_path
from lakeshift.llm.capture_index import (
    BLOCK_LINES,
    search_index,
    site_key,
    url_key,
    write_index,
)
from lakeshift.llm.documents import with_join_hint, text_or_empty
from lakeshift.llm.members import GzipMemberReader, GzipMemberWriter
from lakeshift.llm.tasks import map_partition_rows
from lakeshift.llm.warc_records import (
    build_capture_record,
    build_warcinfo_record,
    labelled_digest,
    parse_record,
)
from lakeshift.operators.joins import lookup_join
from lakeshift.vocabulary import MIB
from lakeshift.workspace import Output, materialize

MIN_REVISIT_BYTES = 1000

_PAGE_TYPE = "struct<page_id: bigint, url: string, content: string>"
_LOCATION_TYPE = "struct<file: string, offset: bigint, length: bigint>"
_CAPTURE_SCHEMA = f"page {_PAGE_TYPE}, original {_PAGE_TYPE}, place {_LOCATION_TYPE}"
_RECORD_SCHEMA = (
    "page_id bigint, url string, record_type string, refers_to bigint, payload binary"
)


def _page_prefix(url: Column, page_id: Column) -> Column:
    return concat(url_key(url), coalesce(page_id.cast("string"), lit("-")), lit(" "))


def _capture_key(page: Column) -> Column:
    return concat(_page_prefix(page["url"], page["page_id"]), page["content"])


class WarcArchive:
    """Reader for an archive. Read methods return (page_id, url, record_type, refers_to, payload).

    Revisits are returned with the payload of the response they reference. Each payload is validated
    against its record's digest. Lookup keys are deduplicated, and unmatched keys return no rows.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = qualify_path(spark, folder)
        self._index = f"{self.folder}/index"

    def read_pages(self, pages: DataFrame) -> DataFrame:
        """Return the records matching the given (page_id, url) pairs."""
        return self._read(pages, _page_prefix(col("url"), col("page_id")))

    def read_urls(self, urls: DataFrame) -> DataFrame:
        """Return all records for each ``url``, ignoring scheme and fragment."""
        return self._read(urls, url_key(col("url")))

    def read_sites(self, hosts: DataFrame) -> DataFrame:
        """Return all records for each ``host`` and its subdomains."""
        return self._read(
            hosts.filter(col("host").isNotNull()), site_key(lower("host"))
        )

    def _read(self, lookup_keys: DataFrame, prefix: Column) -> DataFrame:
        matches = search_index(
            lookup_keys.select(prefix.alias("prefix")), self._index, _CAPTURE_SCHEMA
        )
        captures = materialize(matches.select("entry.*").distinct())
        revisits = captures.filter(col("original").isNotNull())
        resolved = captures.filter(col("original").isNull()).withColumn(
            "body", col("place")
        )
        if not revisits.isEmpty():
            resolved = resolved.unionByName(self._with_bodies(revisits))
        locations = materialize(resolved.select("body", "place", "page.url"))
        return map_partition_rows(
            locations.orderBy("body", "place"), _read_records, _RECORD_SCHEMA
        )

    def _with_bodies(self, revisits: DataFrame) -> DataFrame:
        """Look up each revisit's response in the index and add its location as ``body``."""
        keyed_revisits = revisits.withColumn("prefix", _capture_key(col("original")))
        responses = search_index(keyed_revisits, self._index, _CAPTURE_SCHEMA)
        payload_locations = materialize(
            responses.groupBy("prefix").agg(F.min("entry.place").alias("body"))
        )
        return lookup_join(
            keyed_revisits, payload_locations, ["prefix"], spread_by="place", how="left"
        ).drop("prefix")


def write_archive(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    revisit_bytes: int = MIN_REVISIT_BYTES,
    file_bytes: int = 1024 * MIB,
    block_lines: int = BLOCK_LINES,
) -> WarcArchive:
    """Write pages (page_id, url, html) and their index to a new or empty directory.

    Payloads under ``revisit_bytes`` are never deduplicated. Files roll over at ``file_bytes``.
    """
    spark = pages.sparkSession
    archive = WarcArchive(spark, folder)
    if list_dir(spark, archive.folder):
        raise UnsafeOperationError(f"{archive.folder} is not empty")
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    write_partition = partial(_write_records, archive.folder, date, file_bytes)
    written = map_partition_rows(
        _with_originals(pages, revisit_bytes), write_partition, _CAPTURE_SCHEMA
    )
    captures = Output(spark, "archive", archive.folder).table("captures", written)
    entries = captures.select(_capture_key(col("page")), struct("*")).toDF(
        "key", "entry"
    )
    write_index(entries, f"{archive.folder}/index", block_lines)
    return archive


def _with_originals(pages: DataFrame, revisit_bytes: int) -> DataFrame:
    """Return (page, payload, original); ``original`` is the page a revisit references, or null."""
    page = struct(
        col("page_id").cast("bigint").alias("page_id"),
        col("url").cast("string").alias("url"),
        sha2(text_or_empty("html"), 256).alias("content"),
    )
    payloads = pages.select(
        page.alias("page"), text_or_empty("html").cast("binary").alias("payload")
    )
    originals = materialize(
        payloads.filter(length("payload") >= revisit_bytes)
        .groupBy("page.content")
        .agg(F.max("page").alias("original"), count("*").alias("copies"))
        .filter(col("copies") > 1)
    )
    joined = payloads.join(
        with_join_hint(originals), col("page.content") == col("content"), "left"
    )
    original = when(col("original") != col("page"), col("original"))
    return joined.select("page", "payload", original.alias("original"))


def _write_records(
    folder: str, date: str, file_bytes: int, rows: Iterator[tuple]
) -> Iterator[tuple]:
    for first_row in rows:
        with GzipMemberWriter(f"{folder}/records", ".warc.gz") as writer:
            writer.append(build_warcinfo_record(date))
            for page, payload, original in chain([first_row], rows):
                byte_range = writer.append(
                    build_capture_record(folder, date, page, payload, original)
                )
                yield page, original, (writer.uri, *byte_range)
                if writer.size >= file_bytes:
                    break


def _read_records(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Read and validate records. Rows are sorted by payload location, so a task reads each payload once."""
    cached_location = None
    response_headers = {}
    payload = b""
    with GzipMemberReader() as response_reader, GzipMemberReader() as revisit_reader:
        for payload_location, location, url in rows:
            if payload_location is None:
                raise ValueError(
                    f"the archive lacks the response of the revisit at {location}"
                )
            if payload_location != cached_location:
                cached_location, (response_headers, payload) = (
                    payload_location,
                    parse_record(response_reader.read(*payload_location.values())),
                )
            headers = (
                response_headers
                if location == payload_location
                else parse_record(revisit_reader.read(*location.values()))[0]
            )
            if headers["warc-payload-digest"] != labelled_digest(payload):
                raise ValueError(f"the payload of the record at {location} is damaged")
            raw_ids = [headers.get(name) for name in ("page-id", "refers-to-page-id")]
            page_id, refers_to = (
                None if raw_id is None else int(raw_id) for raw_id in raw_ids
            )
            yield page_id, url, headers["warc-type"], refers_to, payload
