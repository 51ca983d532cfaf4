"""Serialize and parse individual WARC 1.1 records."""

import base64
import hashlib
import uuid
from datetime import datetime
from string import punctuation
from urllib.parse import quote

# Standard WARC profile for a revisit whose payload is identical to another record's.
_IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_NO_URL = "about:blank"
_BLANK_LINE = b"\r\n\r\n"


def build_warcinfo_record(file_name: str, date: str) -> bytes:
    """Build the ``warcinfo`` record written at the start of a WARC file."""
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(file_name),
        "WARC-Date": date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return _serialize_record(
        headers, b"software: moodmix\r\nformat: WARC File Format 1.1\r\n"
    )


def build_page_record(
    page_id: int, url: str | None, payload: bytes, refers_to: int | None, date: str
) -> tuple[str, bytes]:
    """Return the id and bytes of a response record, or a revisit of page ``refers_to`` if set."""
    digest = _digest(payload)
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": _record_id(f"{page_id}/{digest}"),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or _NO_URL, safe=punctuation),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _head("HTTP/1.1 200 OK", http_headers)
    if refers_to is None:
        block += payload
    else:
        headers["WARC-Profile"] = _IDENTICAL_PAYLOAD
        headers["WARC-Refers-To"] = _record_id(f"{refers_to}/{digest}")
    return headers["WARC-Record-ID"], _serialize_record(headers, block)


def parse_page_record(record: bytes) -> dict:
    """Parse ``build_page_record`` output. Raises ``ValueError`` on a length or digest mismatch."""
    headers, body = _parse_headers(record)
    length = int(headers["Content-Length"])
    _, payload = _parse_headers(body[:length])
    digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
    is_response = headers["WARC-Type"] == "response"
    if body[length:] != _BLANK_LINE or (is_response and _digest(payload) != digest):
        raise ValueError(f"Record {headers['WARC-Record-ID']} is damaged")
    return {
        "record_id": headers["WARC-Record-ID"],
        "record_type": headers["WARC-Type"],
        "page_id": int(headers["Page-ID"]),
        "url": headers["WARC-Target-URI"],
        "captured_at": datetime.fromisoformat(
            headers["WARC-Date"].replace("Z", "+00:00")
        ),
        "payload_digest": digest,
        "refers_to_record": headers.get("WARC-Refers-To"),
        "payload": payload if is_response else None,
    }


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record_id(name: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _head(start_line: str, headers: dict) -> bytes:
    lines = [start_line, *(f"{name}: {value}" for name, value in headers.items())]
    return "\r\n".join(lines).encode() + _BLANK_LINE


def _serialize_record(headers: dict, block: bytes) -> bytes:
    return (
        _head("WARC/1.1", {**headers, "Content-Length": len(block)})
        + block
        + _BLANK_LINE
    )


def _parse_headers(message: bytes) -> tuple[dict[str, str], bytes]:
    head, _, body = message.partition(_BLANK_LINE)
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:]), body
