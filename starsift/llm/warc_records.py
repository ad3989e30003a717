"""Serialize and parse WARC 1.1 response and revisit records, each compressed as a separate gzip member."""

from __future__ import annotations

import hashlib
import string
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

# Standard WARC profile for a revisit whose payload digest matches an earlier record.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_GZIP, _LEVEL, _READ_BYTES = 31, 1, 2**14
_BLANK_LINE = b"\r\n\r\n"


class PageFetch(NamedTuple):
    """Metadata for a single page fetch. ``date`` is in ``WARC-Date`` format."""

    page_id: int | None
    url: str | None
    date: str

    def uri(self) -> str:
        """Return the URL with everything except visible ASCII percent-encoded, to prevent header injection."""
        return quote(self.url or "about:blank", safe=string.punctuation)

    def record_id(self, digest: str) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{self.page_id} {self.date} {digest} {self.url}').urn}>"


def compressed_record(
    fetch: PageFetch, payload: bytes, digest: str, original: PageFetch | None
) -> bytes:
    """Build a gzipped response record, or a headers-only revisit record if given an ``original`` with the same payload."""
    http_header = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
        % len(payload)
    )
    block = http_header + _BLANK_LINE + (b"" if original else payload)
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": fetch.record_id(digest),
        "WARC-Date": fetch.date,
        "WARC-Target-URI": fetch.uri(),
        "WARC-Page-ID": fetch.page_id,
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if original:
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": original.record_id(digest),
            "WARC-Refers-To-Target-URI": original.uri(),
            "WARC-Refers-To-Date": original.date,
            "WARC-Refers-To-Page-ID": original.page_id,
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
    return zlib.compress(
        warc_header.encode() + _BLANK_LINE + block + _BLANK_LINE, _LEVEL, _GZIP
    )


def iter_gzip_members(stream: BinaryIO) -> Iterator[tuple[int, int, bytes]]:
    """Yield the offset, compressed length and decompressed content of each gzip member."""
    offset, pending = 0, b""
    while pending := pending or stream.read(_READ_BYTES):
        decompressor = zlib.decompressobj(_GZIP)
        parts = [decompressor.decompress(pending)]
        length = len(pending)
        while not decompressor.eof:
            if not (chunk := stream.read(_READ_BYTES)):
                raise ValueError(f"the archive ends inside the record at {offset}")
            parts.append(decompressor.decompress(chunk))
            length += len(chunk)
        pending = decompressor.unused_data
        length -= len(pending)
        yield offset, length, b"".join(parts)
        offset += length


def parse_record(record: bytes) -> dict:
    """Parse a WARC record into a dict, validating a response's payload against its digest."""
    fields, body = _split_header(record)
    http_headers, payload = _split_header(body[: int(fields["content-length"])])
    digest = fields["warc-payload-digest"].removeprefix("sha256:")
    is_response = fields["warc-type"] == "response"
    if is_response and hashlib.sha256(payload).hexdigest() != digest:
        raise ValueError(
            f"the payload of {fields['warc-record-id']} does not match its digest"
        )
    page_id = fields.get("warc-page-id")
    refers_to = fields.get("warc-refers-to-page-id")
    return {
        "page_id": page_id and int(page_id),
        "url": fields["warc-target-uri"],
        "date": fields["warc-date"],
        "record_type": fields["warc-type"],
        "payload_bytes": (
            len(payload) if is_response else int(http_headers["content-length"])
        ),
        "payload_digest": digest,
        "refers_to": refers_to and int(refers_to),
        "payload": payload if is_response else None,
    }


def _split_header(message: bytes) -> tuple[dict[str, str], bytes]:
    header, _, body = message.partition(_BLANK_LINE)
    lines = (line.partition(":") for line in header.decode().split("\r\n")[1:])
    return {name.lower(): value.strip() for name, _, value in lines}, body
