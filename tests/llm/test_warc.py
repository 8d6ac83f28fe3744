"""Exact round-trip tests for writing, normalising and reading WARC archives."""

import gzip
import hashlib
import zlib
from io import BytesIO
from pathlib import Path

import pytest

from tests.llm.samples import generate_text, with_conflicting_columns
from tillwatch.llm import warc
from tillwatch.llm.warc_records import parse_header_fields, split_records
from tillwatch.sources.inputs import create_literal_df

PAGE_SCHEMA = {"page_id": "bigint", "url": "string", "html": "string"}

# Synthetic third-party records covering an older version, a folded header and a nested archive.
THIRD_PARTY_RECORDS = [
    b"WARC/1.0\r\nWARC-Type: warcinfo\r\nNote: one\r\n two\r\ncontent-length: 0\r\n\r\n\r\n\r\n",
    b"WARC/1.0\r\nWARC-Type: resource\r\nContent-Length: 14\r\n\r\nWARC/1.0\r\n\r\n\xff\0\r\n\r\n",
]


def round_trip(spark, rows, output_dir, **options):
    pages_df = with_conflicting_columns(create_literal_df(spark, rows, PAGE_SCHEMA))
    archives_df = warc.write_archives(pages_df, f"{output_dir}/whole", **options)
    index_df = warc.read_index(
        warc.normalise_archives(archives_df, f"file://{output_dir}/seekable")
    )
    return warc.read_records(index_df).collect()


def split_gzip_members(data):
    members = []
    while data:
        decompressor = zlib.decompressobj(wbits=31)
        members.append(decompressor.decompress(data))
        data = decompressor.unused_data
    return members


def test_pages_round_trip_as_response_and_revisit_records(spark, tmp_path):
    at_limit = "é" * 50
    below_limit = "x" * 99
    long_html = generate_text(1, 100_000)
    rows = [
        *((page_id, "http://example.org/", at_limit) for page_id in (7, 3, 9, 9, None)),
        *((page_id, None, below_limit) for page_id in (1, 2)),
        *(
            (page_id, "", html)
            for page_id, html in [(4, None), (5, ""), (6, long_html)]
        ),
        (8, "http://example.org/\r\nWARC-Type: revisit", "\r\n\r\nWARC/1.1\r\n\0"),
    ]
    expected = []
    for page_id, _, html in rows:
        payload = (html or "").encode()
        record_fields = (
            ("revisit", 3, None) if page_id in (7, 9) else ("response", None, payload)
        )
        expected.append(
            (page_id, len(payload), hashlib.sha256(payload).hexdigest(), *record_fields)
        )
    actual = [
        (
            r.page_id,
            r.payload_bytes,
            r.payload_digest,
            r.record_type,
            r.refers_to,
            r.payload,
        )
        for r in round_trip(spark, rows, tmp_path, archive_bytes=1000)
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)

    archive_members = [
        split_gzip_members(path.read_bytes()) for path in (tmp_path / "whole").iterdir()
    ]
    records = [
        record
        for (member,) in archive_members
        for record in split_records(BytesIO(member))
    ]
    headers = [parse_header_fields(record.header) for record in records]
    original_ids = {h["warc-record-id"] for h in headers if h.get("page-id") == "3"}
    assert {
        h["warc-refers-to"] for h in headers if h["warc-type"] == "revisit"
    } == original_ids


def test_each_record_is_a_gzip_member_at_its_indexed_offset(spark, tmp_path):
    source = tmp_path / "crawl.warc.gz"
    source.write_bytes(gzip.compress(b"".join(THIRD_PARTY_RECORDS)))
    archives_df = create_literal_df(
        spark, [(str(source),), (str(source),), (None,)], {"path": "string"}
    )
    for _ in range(2):
        normalised_df = warc.normalise_archives(archives_df, str(tmp_path / "seekable"))
    assert len(list((tmp_path / "seekable").iterdir())) == 2

    data = Path(normalised_df.first().path).read_bytes()
    index_df = warc.read_index(normalised_df)
    assert split_gzip_members(data) == THIRD_PARTY_RECORDS
    indexed_records = [
        gzip.decompress(data[row.offset :][: row.length]) for row in index_df.collect()
    ]
    assert indexed_records == THIRD_PARTY_RECORDS
    (resource,) = warc.read_records(
        index_df.filter("record_type = 'resource'")
    ).collect()
    assert resource.payload == b"WARC/1.0\r\n\r\n\xff\0"


# These inputs are intentionally malformed.
@pytest.mark.parametrize(
    "data", [THIRD_PARTY_RECORDS[1][:-8], THIRD_PARTY_RECORDS[1][:20], b"<html>"]
)
def test_rejects_malformed_records(data):
    with pytest.raises(ValueError, match="WARC record"):
        list(split_records(BytesIO(data)))


def test_empty_input_returns_no_records(spark, tmp_path):
    assert round_trip(spark, [], tmp_path) == []
