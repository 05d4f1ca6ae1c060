"""WARC archives round-trip and corruption is reported. All pages and corruption are synthetic."""

from __future__ import annotations

import gzip
import hashlib
import io
import random

import pytest

from pigeonhole.llm.warc import compress_record, labelled_digest, read_records
from pigeonhole.llm.web_archives import read_archives, write_archives
from tests.llm.samples import prose, with_conflicting_columns
from tests.support import make_df

# This payload mimics a record boundary: the end of one record and the start of the next.
WARC_LIKE_PAYLOAD = b"\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n"
VALID_RECORD = compress_record({"WARC-Type": "resource"}, WARC_LIKE_PAYLOAD)


def read(archive: bytes, **limits) -> list[tuple]:
    return [
        (record.payload, record.problem)
        for record in read_records(io.BytesIO(archive), **limits)
    ]


def mutate_record(old: bytes, new: bytes) -> bytes:
    return gzip.compress(gzip.decompress(VALID_RECORD).replace(old, new, 1))


def test_records_are_framed_by_content_length_and_report_offsets():
    blocks = [
        WARC_LIKE_PAYLOAD,
        b"",
        random.Random(0).randbytes(300_000),
        bytes(3_000_000),
    ]
    gzip_members = [compress_record({}, block) for block in blocks]
    records = list(read_records(io.BytesIO(b"".join(gzip_members))))
    assert [(record.payload, record.problem) for record in records] == [
        (block, None) for block in blocks
    ]
    assert [record.offset for record in records] == [
        sum(map(len, gzip_members[:n])) for n in range(4)
    ]


@pytest.mark.parametrize(
    ("problem", "damaged"),
    {
        "gzip": VALID_RECORD[:-6] + b"wrong!",
        "version": mutate_record(b"WARC/1.1", b"HTTP/1.1"),
        "headers": mutate_record(b"Content-Length: 35", b"Content-Length: many"),
        "content_length": mutate_record(b"Content-Length: 35", b"Content-Length: 30"),
        "too_long": mutate_record(
            b"Content-Length: 35", b"Content-Length: " + b"9" * 5_000
        ),
        "block_digest": mutate_record(b"Length: 3\r", b"Length: 4\r"),
        "payload_digest": compress_record(
            {"WARC-Payload-Digest": labelled_digest(b"a")}, b"b"
        ),
    }.items(),
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_reports_corrupt_record_and_continues_reading(problem, damaged):
    assert [error for _, error in read(VALID_RECORD + damaged + VALID_RECORD)] == [
        None,
        problem,
        None,
    ]


def test_reports_truncation_at_any_offset():
    for length in range(1, len(VALID_RECORD)):
        assert read(VALID_RECORD + VALID_RECORD[:length]) == [
            (WARC_LIKE_PAYLOAD, None),
            (None, "truncated"),
        ]


def test_reads_folded_headers_hex_digests_and_single_member_gzip():
    digest = hashlib.sha256(b"abc").hexdigest().encode()
    header = b"WARC/1.0\r\nnote: one\r\n two\r\nWARC-BLOCK-DIGEST: SHA256:" + digest
    uncompressed = b"".join(
        header + b"\r\ncontent-length:3\r\n\r\n%s\r\n\r\n" % b for b in (b"abc", b"abd")
    )
    first, second = read_records(io.BytesIO(gzip.compress(uncompressed)))
    assert first.headers["note"] == "one two"
    assert (first.problem, second.problem) == (None, "block_digest")


def test_pages_round_trip_with_large_payloads_deduplicated(spark, tmp_path):
    large_html = "é" * 500
    small_html = "e" * 999
    long_html = prose(0, 100_000)
    responses = [
        (None, large_html),
        (1, None),
        (2, ""),
        (3, small_html),
        (4, small_html),
        (5, long_html),
        (9, large_html),
    ]
    revisits = [(6, large_html), (6, large_html), (8, large_html)]
    rows = [
        (n, n and f"http://example.org/{n}\r\nx: y", html)
        for n, html in revisits + responses
    ]
    pages_df = with_conflicting_columns(
        make_df(spark, "page_id long, url string, html string", rows)
    )
    archive_dir = f"{tmp_path}/the archives"
    assert write_archives(pages_df, archive_dir) == len(rows)
    with pytest.raises(FileExistsError):
        write_archives(pages_df, archive_dir)

    records = read_archives(spark, archive_dir).collect()
    records_by_id = {record.headers["warc-record-id"]: record for record in records}
    actual = []
    for record in records:
        payload = records_by_id.get(
            record.headers.get("warc-refers-to"), record
        ).payload
        assert (record.problem, record.payload_digest) == (
            None,
            hashlib.sha1(payload).hexdigest(),
        )
        assert "x" not in record.headers
        assert record.record_type == "response" or not record.payload
        actual.append(
            (int(record.headers.get("warc-page-id", 0)), record.record_type, payload)
        )
    pages_by_kind = {"response": responses, "revisit": revisits}
    expected = [
        (n or 0, kind, (html or "").encode())
        for kind in pages_by_kind
        for n, html in pages_by_kind[kind]
    ]
    assert sorted(actual) == sorted(expected)
