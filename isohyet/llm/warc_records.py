"""Encode and decode WARC 1.1 records. Each is a separate gzip member, which allows random access by offset."""

from __future__ import annotations

import gzip
import re
import uuid
from collections.abc import Mapping
from typing import NamedTuple
from urllib.parse import quote

# The WARC 1.1 profile URI for a revisit whose payload is identical to that of an earlier record.
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

_GZIP_LEVEL = 4
_BLANK_LINE = b"\r\n\r\n"
_UNKNOWN_URL = "about:blank"


class Capture(NamedTuple):
    """A captured page's id, URL and hex SHA-256 payload digest."""

    page_id: int | None
    url: str | None
    digest: str

    def record_id(self) -> str:
        """Return a deterministic id for the page and payload, so a revisit can reference another task's record."""
        return _make_urn(f"{self.page_id}/{self.digest}")

    def target_uri(self) -> str:
        """Return the URL as a valid header value, with control characters and spaces percent-encoded."""
        return re.sub(
            r"[\x00-\x20\x7f]", lambda match: quote(match[0]), self.url or _UNKNOWN_URL
        )


class Record(NamedTuple):
    """A decoded record. A revisit has no ``payload``; its size and digest describe the original payload."""

    page_id: int | None
    url: str | None
    record_type: str
    refers_to: int | None
    payload_bytes: int
    payload_digest: str
    payload: bytes | None


def encode_warcinfo(file_name: str, date: str) -> bytes:
    """Encode the ``warcinfo`` record that starts each archive."""
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _make_urn(file_name),
        "WARC-Date": date,
    }
    headers |= {"WARC-Filename": file_name, "Content-Type": "application/warc-fields"}
    return _encode_record(
        headers, b"software: isohyet\r\nformat: WARC File Format 1.1\r\n"
    )


def encode_capture(
    capture: Capture, payload: bytes, date: str, original: Capture | None = None
) -> bytes:
    """Encode a ``response`` record or, given an ``original`` with the same payload, a ``revisit`` that omits it."""
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": capture.record_id(),
        "WARC-Date": date,
        "WARC-Target-URI": capture.target_uri(),
        "WARC-Payload-Digest": f"sha256:{capture.digest}",
        "Page-ID": capture.page_id,
        "Content-Type": "application/http;msgtype=response",
    }
    if original:
        headers |= {
            "WARC-Profile": IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": original.record_id(),
            "WARC-Refers-To-Target-URI": original.target_uri(),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original.page_id,
        }
    http_headers = _encode_headers(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)},
    )
    return _encode_record(headers, http_headers if original else http_headers + payload)


def decode_capture(gzip_member: bytes) -> Record:
    """Decode a record written by :func:`encode_capture`. Corrupt data fails the gzip checksum and raises."""
    headers, body = _split_headers(gzip.decompress(gzip_member))
    http_headers, payload = _split_headers(body[: int(headers["Content-Length"])])
    page_id, refers_to = (
        int(headers[name]) if name in headers else None
        for name in ("Page-ID", "Refers-To-Page-ID")
    )
    return Record(
        page_id=page_id,
        url=(
            None
            if headers["WARC-Target-URI"] == _UNKNOWN_URL
            else headers["WARC-Target-URI"]
        ),
        record_type=headers["WARC-Type"],
        refers_to=refers_to,
        payload_bytes=int(http_headers["Content-Length"]),
        payload_digest=headers["WARC-Payload-Digest"].removeprefix("sha256:"),
        payload=payload if headers["WARC-Type"] == "response" else None,
    )


def _make_urn(name: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _encode_record(headers: Mapping[str, object], block: bytes) -> bytes:
    header_bytes = _encode_headers(
        "WARC/1.1", {**headers, "Content-Length": len(block)}
    )
    return gzip.compress(header_bytes + block + _BLANK_LINE, _GZIP_LEVEL, mtime=0)


def _encode_headers(start_line: str, headers: Mapping[str, object]) -> bytes:
    lines = (f"{name}: {value}" for name, value in headers.items() if value is not None)
    return "\r\n".join([start_line, *lines]).encode() + _BLANK_LINE


def _split_headers(message: bytes) -> tuple[dict[str, str], bytes]:
    header_bytes, _, body = message.partition(_BLANK_LINE)
    return (
        dict(line.split(": ", 1) for line in header_bytes.decode().split("\r\n")[1:]),
        body,
    )
