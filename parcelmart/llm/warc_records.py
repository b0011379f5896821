"""Serialize and parse WARC 1.1 `response` and `revisit` records."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from urllib.parse import quote

# The standard WARC profile for a revisit whose payload is identical to that of an earlier record.
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
# Placeholder for a missing URL, since every record requires a target URI.
NO_URL = "about:invalid"

_BLANK_LINE = b"\r\n\r\n"
_UNSAFE_IN_HEADER = re.compile(r"[\x00-\x20\x7f]")


def record_id(page_id: int | None, payload_digest: str) -> str:
    """Return a deterministic record ID, so a revisit can reference a response that has not been written yet."""
    return uuid.uuid5(uuid.NAMESPACE_URL, f"page:{page_id}:{payload_digest}").urn


def format_record(page: dict, warc_date: str) -> bytes:
    """Serialize a page as a response or, if `refers_to` is set, as a revisit with HTTP headers but no payload."""
    digest = page["payload_digest"]
    is_revisit = page["refers_to"] is not None
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {page['payload_bytes']}"
    block = (
        http_header.encode() + _BLANK_LINE + (b"" if is_revisit else page["payload"])
    )
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": f"<{page['record_id']}>",
        "WARC-Date": warc_date,
        "WARC-Target-URI": _target_uri(page["url"]),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Page-ID": page["page_id"],
    }
    if is_revisit:
        fields |= {
            "WARC-Profile": IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": f"<{record_id(page['refers_to'], digest)}>",
            "Refers-To-Page-ID": page["refers_to"],
        }
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    warc_header = "\r\n".join(
        [
            "WARC/1.1",
            *(
                f"{name}: {value}"
                for name, value in fields.items()
                if value is not None
            ),
        ]
    )
    return b"".join([warc_header.encode(), _BLANK_LINE, block, _BLANK_LINE])


def parse_records(content: bytes) -> Iterator[dict]:
    """Parse consecutive records. Boundaries come from Content-Length, so a payload may itself look like a record."""
    start = 0
    while start < len(content):
        version, fields, block_start = _parse_headers(content, start)
        block_end = block_start + int(fields["Content-Length"])
        if not version.startswith("WARC/") or not content.startswith(
            _BLANK_LINE, block_end
        ):
            raise ValueError(f"no whole WARC record starts at byte {start}")
        _, http_fields, payload_start = _parse_headers(content, block_start)
        yield {
            "record_id": fields["WARC-Record-ID"].strip("<>"),
            "page_id": _parse_optional_int(fields.get("Page-ID")),
            "url": (
                None
                if fields["WARC-Target-URI"] == NO_URL
                else fields["WARC-Target-URI"]
            ),
            "record_type": fields["WARC-Type"],
            "refers_to": _parse_optional_int(fields.get("Refers-To-Page-ID")),
            "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha256:"),
            "payload_bytes": int(http_fields["Content-Length"]),
            "payload": (
                content[payload_start:block_end]
                if fields["WARC-Type"] == "response"
                else None
            ),
        }
        start = block_end + len(_BLANK_LINE)


def _parse_headers(content: bytes, start: int) -> tuple[str, dict[str, str], int]:
    """Parse a WARC or HTTP header and return its start line, its fields and the offset of the body."""
    end = content.index(_BLANK_LINE, start)
    start_line, *lines = content[start:end].decode().split("\r\n")
    return (
        start_line,
        dict(line.split(": ", 1) for line in lines),
        end + len(_BLANK_LINE),
    )


def _target_uri(url: str) -> str:
    return _UNSAFE_IN_HEADER.sub(lambda match: quote(match[0]), url) or NO_URL


def _parse_optional_int(text: str | None) -> int | None:
    return None if text is None else int(text)
