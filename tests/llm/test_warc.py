import gzip
from collections import Counter

import pytest
from pyspark.errors import PythonException

from lakeshift.errors import UnsafeOperationError
from lakeshift.llm.warc import WarcArchive, write_archive
from lakeshift.llm.warc_records import parse_record
from tests.llm.building import (
    PAGES_SCHEMA,
    collect_multiset,
    random_text,
    table,
    with_clashing_columns,
)


def read_warc_records(archive_dir) -> list[tuple[dict, bytes]]:
    """Return all records by scanning each WARC file sequentially."""
    records = []
    for path in archive_dir.glob("records/*.warc.gz"):
        remaining = gzip.decompress(path.read_bytes())
        while remaining:
            header = remaining.partition(b"\r\n\r\n")[0]
            record_length = (
                len(header) + int(header.rpartition(b"Content-Length: ")[2]) + 8
            )
            records.append(parse_record(remaining[:record_length]))
            remaining = remaining[record_length:]
    return records


def test_edge_case_pages_round_trip(either_spark, tmp_path):
    at_threshold = "é" * 500
    below_threshold = "é" * 499
    long_text = random_text(1, 400_000)
    # Synthetic values that mimic a record boundary and a WARC header.
    boundary_body = "\r\n\r\nWARC/1.1\r\n"
    header_injection_url = "http://a.org/ü b\r\nWARC-Type: revisit"
    expected = [
        (1, "http://a.org/", at_threshold, 3),
        (3, "http://b.org/", at_threshold, None),
        (3, "http://a.org/", at_threshold, 3),
        (1, "http://a.org/", at_threshold, 3),
        (3, "http://b.org/", at_threshold, None),
        (None, None, at_threshold, 3),
        (4, "http://a.org/", below_threshold, None),
        (5, "", below_threshold, None),
        (6, None, None, None),
        (7, header_injection_url, boundary_body, None),
        (8, f"http://a.org/{long_text}", long_text, None),
    ]
    pages = with_clashing_columns(
        table(either_spark, [row[:3] for row in expected], PAGES_SCHEMA)
    )
    archive = write_archive(pages, str(tmp_path), file_bytes=600, block_lines=2)
    assert collect_multiset(archive.read_pages(pages)) == Counter(
        (
            page_id,
            url,
            "revisit" if refers_to else "response",
            refers_to,
            (html or "").encode(),
        )
        for page_id, url, html, refers_to in expected
    )

    records = read_warc_records(tmp_path)
    records_by_id = {
        headers["warc-record-id"]: (headers, body) for headers, body in records
    }
    type_counts = Counter(headers["warc-type"] for headers, _ in records)
    assert (type_counts["response"], type_counts["revisit"]) == (7, 4) and type_counts[
        "warcinfo"
    ] > 2
    for headers, body in records:
        if headers["warc-type"] == "revisit":
            assert (body, records_by_id[headers["warc-refers-to"]][1]) == (
                b"",
                at_threshold.encode(),
            )


def test_looks_up_pages_by_url_and_by_site(shuffling_spark, tmp_path):
    spark = shuffling_spark
    hosts = ["a.org", "www.a.org", "ab.org", "a.net"]
    rows = [
        (page_id, f"http://{hosts[page_id % 4]}/{page_id}", "x")
        for page_id in range(200)
    ]
    rows += [(page_id, "http://hot.org/", "y" * 2000) for page_id in range(200, 500)]
    write_archive(table(spark, rows, PAGES_SCHEMA), str(tmp_path), block_lines=7)
    archive = WarcArchive(spark, str(tmp_path))

    urls = [
        "https://WWW.a.org/1#top",
        "http://hot.org/",
        "http://a.org/1",
        "http://0/",
        "x://zz/",
    ]
    by_url = archive.read_urls(table(spark, zip(urls), "url string"))
    assert sorted(row.page_id for row in by_url.collect()) == [1, *range(200, 500)]
    by_site = archive.read_sites(
        table(spark, zip(["a.org", "www.a.org", None]), "host string")
    )
    assert sorted(row.page_id for row in by_site.collect()) == [
        n for n in range(200) if n % 4 < 2
    ]
    for shard in tmp_path.glob("index/blocks/*.cdx.gz"):
        lines = gzip.decompress(shard.read_bytes()).splitlines()
        assert lines == sorted(lines) and len(lines) < 300


def test_detects_corruption_and_rejects_overwrite(spark, tmp_path):
    pages = table(spark, [(1, "http://a.org/", random_text(1, 100))], PAGES_SCHEMA)
    archive = write_archive(pages, str(tmp_path))
    with pytest.raises(UnsafeOperationError):
        write_archive(pages, str(tmp_path))
    # Deliberately corrupt the file by zeroing the gzip trailer.
    (path,) = tmp_path.glob("records/*.warc.gz")
    path.write_bytes(path.read_bytes()[:-8] + bytes(8))
    with pytest.raises(PythonException):
        archive.read_pages(pages).collect()


def test_empty_table(spark, tmp_path):
    archive = write_archive(table(spark, [], PAGES_SCHEMA), str(tmp_path))
    assert archive.read_urls(table(spark, [("http://a.org/",)], "url string")).isEmpty()


def test_looks_up_very_long_host_by_site_and_by_url(spark, tmp_path):
    host = ".".join(["sub"] * 125)
    rows = [
        (1, f"http://{host}/{'p' * 900}", "x"),
        (2, f"http://other.{host[4:]}/", "y"),
    ]
    archive = write_archive(table(spark, rows, PAGES_SCHEMA), str(tmp_path))
    by_site = archive.read_sites(table(spark, [(host,)], "host string"))
    by_url = archive.read_urls(table(spark, [rows[0][1:2]], "url string"))
    assert [row.page_id for row in (*by_site.collect(), *by_url.collect())] == [1, 1]
