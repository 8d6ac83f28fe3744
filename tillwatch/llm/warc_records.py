"""Serialization and parsing of individual WARC (ISO 28500) records."""

import hashlib
import uuid
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import BinaryIO
from urllib.parse import quote

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# Cap header line reads so that non-WARC files fail fast.
_MAX_LINE_BYTES = 2**24

# Characters with special meaning in a URI, which are not percent-encoded.
_URI_SYNTAX = "%/:?#[]@!$&'()*+,;="


@dataclass(frozen=True)
class Record:
    """A WARC record: its header, including the terminating blank line, and its content block."""

    header: bytes
    block: bytes

    @classmethod
    def of(cls, fields: Mapping[str, object], block: bytes) -> "Record":
        """Build a record, omitting header fields whose value is ``None``."""
        header_fields = {**fields, "Content-Length": len(block)}
        lines = [
            f"{name}: {value}"
            for name, value in header_fields.items()
            if value is not None
        ]
        return cls("\r\n".join(["WARC/1.1", *lines, "", ""]).encode(), block)

    def to_bytes(self) -> bytes:
        """Serialize the record in WARC format."""
        return b"".join([self.header, self.block, b"\r\n\r\n"])


def parse_header_fields(header: bytes) -> dict[str, str]:
    """Parse the fields after the first line of a WARC or HTTP header, keyed by lowercase name."""
    unfolded = (
        header.decode(errors="replace").replace("\r\n ", " ").replace("\r\n\t", " ")
    )
    pairs = (line.partition(":") for line in unfolded.split("\n")[1:])
    return {name.lower(): value.strip() for name, colon, value in pairs if colon}


def split_records(stream: BinaryIO) -> Iterator[Record]:
    """Yield records using their ``Content-Length``. Raise ``ValueError`` on corrupt input."""
    while line := stream.readline(_MAX_LINE_BYTES):
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"expected a WARC record but found {line[:40]!r}")
        lines = [line]
        while lines[-1].strip(b"\r\n"):
            lines.append(stream.readline(_MAX_LINE_BYTES))
        header = b"".join(lines)
        length = parse_header_fields(header).get("content-length", "")
        if not length.isdecimal() or len(block := stream.read(int(length))) < int(
            length
        ):
            raise ValueError(
                f"a WARC record has no length or is cut short: {header[:200]!r}"
            )
        yield Record(header, block)


def page_record(
    crawl: uuid.UUID,
    date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    refers_to: int | None,
) -> Record:
    """Build a response record for a page, or a revisit record if ``refers_to`` is set."""
    digest = hashlib.sha256(payload).hexdigest()
    is_revisit = refers_to is not None

    def make_record_id(target_page_id: int | None) -> str:
        return f"<{uuid.uuid5(crawl, f'{target_page_id}:{digest}').urn}>"

    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": make_record_id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "about:blank", safe=_URI_SYNTAX),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Profile": REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": make_record_id(refers_to) if is_revisit else None,
        "Page-ID": page_id,
        "Refers-To-Page-ID": refers_to,
        "Content-Type": "application/http; msgtype=response",
    }
    http_header = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(payload)}\r\n\r\n"
    )
    return Record.of(fields, http_header.encode() + (b"" if is_revisit else payload))


def describe(record: Record) -> dict[str, object]:
    """Convert a record to a row. Revisits report the size and digest of the referenced payload."""
    fields = parse_header_fields(record.header)
    http_fields = {}
    payload = record.block
    if fields.get("content-type", "").startswith("application/http"):
        http_header, _, payload = payload.partition(b"\r\n\r\n")
        http_fields = parse_header_fields(http_header)
    size = len(payload)
    digest = hashlib.sha256(payload).hexdigest()
    if fields.get("warc-type") == "revisit":
        payload = None
        size = _parse_int(http_fields.get("content-length"))
        digest = fields.get("warc-payload-digest", "").removeprefix("sha256:") or None
    return {
        "page_id": _parse_int(fields.get("page-id")),
        "url": fields.get("warc-target-uri"),
        "record_type": fields.get("warc-type"),
        "refers_to": _parse_int(fields.get("refers-to-page-id")),
        "payload_bytes": size,
        "payload_digest": digest,
        "payload": payload,
    }


def _parse_int(text: str | None) -> int | None:
    return int(text) if text and text.removeprefix("-").isdecimal() else None
