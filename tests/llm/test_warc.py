"""Tests for WARC I/O. All pages are synthetic, and some archives are deliberately corrupted."""

import gzip
import hashlib
import io
import random
import zlib

import pyarrow as pa
import pytest

from forumscope.llm import warc_format
from forumscope.llm.queries import archived_pages
from forumscope.llm.warc import index_pages, read_archives, write_archives
from forumscope.llm.warc_format import encode_record, read_records
from tests.llm.support import with_conflicting_columns
from tests.support import assert_same_rows, read_rows, collect_rows

PAGE_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
)
WARC_LIKE_PAYLOAD = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n\x1f\x00"
PAGES = [
    *((i, f"https://a.example/{i}", "é" * 500) for i in (5, 9, 7, 7, None)),
    *((i, "https://a.example/small", "x" * 999) for i in (10, 11)),
    *((i, "https://a.example/twice", "y" * 1_000) for i in (12, 12)),
    (20, None, None),
    (21, "https://a.example/a b\r\nWARC-Type: revisit", ""),
    (22, "https://a.example/ü", WARC_LIKE_PAYLOAD),
    (-23, "https://a.example/long", random.Random(0).randbytes(1_500_000).hex()),
]


def create_pages_df(spark, rows):
    records = [dict(zip(PAGE_SCHEMA.names, row)) for row in rows]
    return with_conflicting_columns(
        spark, pa.Table.from_pylist(records, PAGE_SCHEMA)
    ).repartition(3)


def reference_index(rows):
    for page_id, _, html in rows:
        payload = (html or "").encode()
        canonical_id = max(
            i
            for i, _, other_html in rows
            if (other_html or "") == (html or "") and i is not None
        )
        is_revisit = len(payload) >= 1_000 and canonical_id != page_id
        type_and_ref = ("revisit", canonical_id) if is_revisit else ("response", None)
        yield page_id, len(payload), hashlib.sha1(payload).hexdigest(), *type_and_ref


def encode_resource_record(payload: bytes) -> bytes:
    return encode_record({"WARC-Type": "resource"}, payload)


def test_round_trip_preserves_pages_and_deduplicates_payloads(spark, tmp_path):
    output_dir = str(tmp_path / "with space %41")
    manifest = write_archives(
        create_pages_df(spark, PAGES), output_dir, max_file_bytes=600
    ).collect()
    assert len(manifest) > 3 and sum(entry.n_records for entry in manifest) == len(
        PAGES
    )
    records = read_archives(spark, output_dir)
    assert_same_rows(collect_rows(index_pages(records)), reference_index(PAGES))
    payload_by_url = {row.url: row.payload for row in records.collect()}
    assert payload_by_url["https://a.example/ü"] == WARC_LIKE_PAYLOAD.encode()
    assert (
        payload_by_url["about:blank"] == b""
        and payload_by_url["https://a.example/5"] is None
    )


def test_each_record_is_a_gzip_member_at_its_offset(spark, tmp_path):
    write_archives(create_pages_df(spark, PAGES).coalesce(1), str(tmp_path / "out"))
    (archive_path,) = (tmp_path / "out").glob("*.warc.gz")
    for record in read_archives(spark, str(tmp_path / "out")).collect():
        member = zlib.decompressobj(31).decompress(
            archive_path.read_bytes()[record.offset :]
        )
        header, _, body = member.partition(b"\r\n\r\n")
        assert (
            header.startswith(b"WARC/1.1\r\n") and record.record_id.encode() in header
        )
        assert len(body) == int(record.headers["content-length"]) + 4


def test_ignores_files_from_failed_write_attempts(spark, tmp_path):
    write_archives(create_pages_df(spark, PAGES[:2]), str(tmp_path / "out"))
    (tmp_path / "out" / "part-lost.warc.gz").write_bytes(
        encode_resource_record(b"half written")[:30]
    )
    assert read_archives(spark, str(tmp_path / "out")).count() == 2
    with pytest.raises(FileExistsError):
        write_archives(create_pages_df(spark, PAGES), str(tmp_path / "out"))


@pytest.mark.parametrize("read_bytes", [1, 7, 1 << 14])
@pytest.mark.parametrize(
    "old, new, error",
    [
        (b"middle", b"muddle", "block digest"),
        (b"Length: 6", b"Length: 5", "Content-Length"),
        (b"Length: 6", b"Length: 9999999999999", "Content-Length"),
        (b"WARC/1.1", b"HTTP/1.1", "no WARC version"),
        (b"\r\n\r\n", b"\r\n", "header does not end"),
        (b"resource", b"resource\r\nWARC-Payload-Digest: sha1:00", "payload digest"),
    ],
)
def test_reports_corrupt_record_and_reads_adjacent_records(
    monkeypatch, read_bytes, old, new, error
):
    monkeypatch.setattr(warc_format, "READ_BYTES", read_bytes)
    corrupt_record = gzip.compress(
        gzip.decompress(encode_resource_record(b"middle")).replace(old, new), mtime=0
    )
    archive = (
        encode_resource_record(b"a" * 100_000)
        + corrupt_record
        + encode_resource_record(b"last")
    )
    first, middle, last = read_records(io.BytesIO(archive))
    assert (first.payload, last.payload) == (b"a" * 100_000, b"last")
    assert first.error is last.error is None
    assert error in middle.error and archive[last.offset :] == encode_resource_record(
        b"last"
    )


def test_reads_third_party_archive_with_garbage_bytes_and_truncated_record(
    spark, tmp_path
):
    digest = hashlib.sha256(b"abc").hexdigest()
    raw_record = (
        f"WARC/1.0\r\nwarc-type:\r\n response\r\nWARC-Block-Digest: sha256:{digest}\r\n"
    )
    raw_record = gzip.compress(
        f"{raw_record}content-length: 3\r\n\r\nabc\r\n\r\n".encode(), mtime=0
    )
    (tmp_path / "a b.warc.gz").write_bytes(
        raw_record + b"garbage" + raw_record + raw_record[:-9]
    )
    records = read_archives(spark, str(tmp_path))
    actual = [
        (row.record_type, row.payload, bool(row.error)) for row in records.collect()
    ]
    assert actual == [("response", b"abc", False), (None, None, True)] * 2
    with pytest.raises(Exception, match="a b.warc.gz"):
        index_pages(records)


def test_empty_input(spark, tmp_path):
    assert (
        write_archives(create_pages_df(spark, []), str(tmp_path / "out")).count() == 0
    )
    assert index_pages(read_archives(spark, str(tmp_path / "out"))).count() == 0


def test_index_matches_reference_on_sample_data(spark, sample_dir):
    rows = [tuple(page.values()) for page in read_rows(sample_dir, "pages")]
    assert_same_rows(
        collect_rows(archived_pages(spark, sample_dir)), reference_index(rows)
    )
