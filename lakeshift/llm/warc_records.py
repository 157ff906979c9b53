"""Serialize and parse WARC 1.1 records (ISO 28500)."""

import base64
import hashlib
import string
import uuid
from collections.abc import Mapping
from urllib.parse import quote

RESPONSE, REVISIT = "response", "revisit"

# Standard WARC profile for a revisit that omits a payload stored in another record.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_BLANK_LINE = b"\r\n\r\n"


def labelled_digest(content: bytes) -> str:
    return f"sha1:{base64.b32encode(hashlib.sha1(content).digest()).decode()}"


def _escape_target_uri(url: str | None) -> str:
    """Percent-encode a URL so it is safe to use in a header line."""
    return quote(url, safe=string.punctuation) if url else "about:blank"


def _serialize_record(headers: Mapping[str, object], block: bytes) -> bytes:
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    header_text = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"])
    return header_text.encode() + _BLANK_LINE + block + _BLANK_LINE


def build_warcinfo_record(date: str) -> bytes:
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": f"<{uuid.uuid4().urn}>",
        "WARC-Date": date,
        "Content-Type": "application/warc-fields",
    }
    return _serialize_record(
        headers, b"software: lakeshift\r\nformat: WARC File Format 1.1\r\n"
    )


def build_capture_record(
    archive_uri: str, date: str, page: Mapping, payload: bytes, original: Mapping | None
) -> bytes:
    """Build a response record, or a revisit record if ``original`` is given.

    Record IDs are derived from the archive URI and the page's page_id, url and content digest, so a
    revisit can reference a response written by another task.
    """

    def build_record_id(page_key: Mapping) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{archive_uri}#{tuple(page_key.values())}').urn}>"

    headers = {
        "WARC-Type": REVISIT if original else RESPONSE,
        "WARC-Record-ID": build_record_id(page),
        "WARC-Date": date,
        "WARC-Target-URI": _escape_target_uri(page["url"]),
        "WARC-Payload-Digest": labelled_digest(payload),
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page["page_id"],
    }
    if original:
        headers |= {
            "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": build_record_id(original),
            "WARC-Refers-To-Target-URI": _escape_target_uri(original["url"]),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original["page_id"],
        }
    http_headers = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(payload)}"
    )
    return _serialize_record(
        headers, http_headers.encode() + _BLANK_LINE + (b"" if original else payload)
    )


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Parse a record into its WARC headers (keyed by lowercase name) and its HTTP body."""
    header_bytes, _, rest = record.partition(_BLANK_LINE)
    version, *lines = header_bytes.decode().split("\r\n")
    split_lines = (line.partition(":") for line in lines)
    headers = {name.lower(): value.strip() for name, _, value in split_lines}
    length = int(headers.get("content-length", -1))
    if not version.startswith("WARC/") or rest[length:] != _BLANK_LINE:
        raise ValueError("not a whole WARC record")
    return headers, rest[:length].partition(_BLANK_LINE)[2]
