"""Serialization and parsing of WARC 1.1 response and revisit records."""

import base64
import hashlib
import string
import uuid
from collections.abc import Iterator, Mapping
from urllib.parse import quote

BLANK_LINE = b"\r\n\r\n"
# The standard WARC profile for a revisit record whose payload is stored in another record.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
UNKNOWN_URL = "about:blank"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(
        hashlib.sha1(payload, usedforsecurity=False).digest()
    ).decode()


def format_record(
    date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    refers_to: int | None,
) -> tuple[str, bytes]:
    """Return the record ID and serialized record. If `refers_to` is set, it is a revisit with only the HTTP header."""
    digest = payload_digest(payload)
    record_id = _record_id(page_id, digest)
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _format_header("HTTP/1.1 200 OK", http_headers) + (
        payload if refers_to is None else b""
    )
    warc_headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": record_id,
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or UNKNOWN_URL, safe=string.punctuation),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if refers_to is not None:
        warc_headers["WARC-Profile"] = REVISIT_PROFILE
        warc_headers["WARC-Refers-To"] = _record_id(refers_to, digest)
        warc_headers["Refers-To-Page-ID"] = refers_to
    return record_id, _format_header("WARC/1.1", warc_headers) + block + BLANK_LINE


def parse_records(data: bytes) -> Iterator[dict]:
    """Parse concatenated WARC records. Raise ValueError if a payload does not match its digest."""
    position = 0
    while position < len(data):
        warc_headers, block_start = _parse_header(data, position)
        http_headers, payload_start = _parse_header(data, block_start)
        block_end = block_start + int(warc_headers["Content-Length"])
        digest = warc_headers["WARC-Payload-Digest"].removeprefix("sha1:")
        payload = (
            data[payload_start:block_end]
            if warc_headers["WARC-Type"] == "response"
            else None
        )
        if payload is not None and payload_digest(payload) != digest:
            raise ValueError(
                f"the payload of {warc_headers['WARC-Record-ID']} does not match its digest"
            )
        yield {
            "record_id": warc_headers["WARC-Record-ID"],
            "record_type": warc_headers["WARC-Type"],
            "page_id": _parse_optional_int(warc_headers.get("Page-ID")),
            "url": warc_headers["WARC-Target-URI"],
            "payload": payload,
            "payload_bytes": (
                int(http_headers["Content-Length"]) if payload is None else len(payload)
            ),
            "payload_digest": digest,
            "refers_to": _parse_optional_int(warc_headers.get("Refers-To-Page-ID")),
        }
        position = block_end + len(BLANK_LINE)


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id}/{digest}').urn}>"


def _format_header(first_line: str, fields: Mapping[str, object]) -> bytes:
    lines = [
        first_line,
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + BLANK_LINE


def _parse_header(data: bytes, start: int) -> tuple[dict[str, str], int]:
    end = data.index(BLANK_LINE, start)
    _, *lines = data[start:end].decode().split("\r\n")
    return dict(line.split(": ", 1) for line in lines), end + len(BLANK_LINE)


def _parse_optional_int(text: str | None) -> int | None:
    return None if text is None else int(text)
