"""Tests for WARC archives: exact round trips, revisit records, external files and corruption."""

import gzip
import hashlib
import io
import os
import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from modelyard.llm import jobs, warc
from tests.llm.support import run_sql, create_df
from tests.support import assert_same_rows, limits

DATE = "2024-01-01T00:00:00Z"
SCHEMA = "page_id long, url string, html string, payload string"

# Synthetic pages: duplicates around the deduplication size threshold, a payload that looks like a
# WARC record, a URL that attempts header injection, and a page that spans many chunks.
PAGES = [
    *((n, f"http://hot.test/{n}", "é" * 500, None) for n in range(-5, 25)),
    (30, "http://a.test/", "x" * 999, None),
    (31, "http://a.test/", "x" * 999, None),
    (32, None, None, None),
    (33, "", "", None),
    (
        34,
        "http://a.test/\r\nContent-Length: 1",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n",
        None,
    ),
    (35, "http://big.test/", random.Random(0).randbytes(1_500_000).hex(), None),
]


@pytest.fixture(scope="module")
def chunks(spark):
    return warc.chunk_records(
        warc.build_page_records(create_df(spark, PAGES, SCHEMA), DATE)
    )


@pytest.mark.parametrize("broadcast_bytes", [None, 0])
def test_archive_pages_matches_sql(spark, tmp_path, broadcast_bytes):
    pages = create_df(spark, PAGES, SCHEMA)
    pages.write.parquet(str(tmp_path / "pages.parquet"))
    with limits(spark, group_rows=10, broadcast_bytes=broadcast_bytes):
        result = jobs.archive_pages(spark, str(tmp_path))
        assert_same_rows(result, run_sql(jobs.ARCHIVED_PAYLOADS_SQL, pages=pages))
    payloads = {page_id: (html or "").encode() for page_id, _, html, _ in PAGES}
    for page_id, size, digest, record_type, refers_to in result.collect():
        payload = payloads[page_id]
        canonical_id = (
            max(n for n, other in payloads.items() if other == payload)
            if size >= 1000
            else page_id
        )
        assert (size, digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert (record_type, refers_to) == (
            ("response", None) if canonical_id == page_id else ("revisit", canonical_id)
        )


def test_oversized_http_header_raises(monkeypatch):
    monkeypatch.setattr(warc, "_MOST_HEADER_BYTES", 100)
    header = (
        b"WARC/1.1\r\nContent-Type: application/http\r\nContent-Length: 200\r\n\r\n"
    )
    with pytest.raises(ValueError, match="header is longer"):
        list(warc._read_records(io.BytesIO(header + b"x" * 200), 64))


def test_shuffled_chunks_round_trip(spark, tmp_path, chunks):
    folder = str(tmp_path / "with space")
    manifest = warc.write_archives(
        chunks.repartition(3, "chunk_no"), folder, regroup=True
    )
    assert manifest.agg(F.sum("records")).first()[0] == len(PAGES)
    assert_same_rows(warc.read_archives(spark, folder), chunks)
    with pytest.raises(FileExistsError):
        warc.write_archives(chunks, folder)


def test_chunks_have_bounded_size_and_running_digests(chunks):
    page_chunks = (
        chunks.filter("target_uri = 'http://big.test/'").orderBy("chunk_no").collect()
    )
    digest = hashlib.sha1()
    for chunk in page_chunks:
        digest.update(chunk.data)
        assert (
            len(chunk.data) <= warc.CHUNK_BYTES
            and chunk.running_digest == digest.hexdigest()
        )
    assert [chunk.is_last for chunk in page_chunks] == [False] * 45 + [True]
    assert b"".join(chunk.data for chunk in page_chunks).decode() == PAGES[-1][2]


def test_file_format_with_duplicate_rows_and_null_ids(spark, tmp_path):
    rows = [(1, "http://a.test/", "hi", None)] * 2 + [(None, None, "x" * 1000, None)]
    records = warc.build_page_records(create_df(spark, rows, SCHEMA), DATE).coalesce(1)
    folder = str(tmp_path / "out")
    path = warc.write_archives(warc.chunk_records(records), folder).first().path
    lines = (
        gzip.decompress(Path(path.removeprefix("file:")).read_bytes())
        .decode()
        .split("\r\n")
    )
    assert lines[:2] == ["WARC/1.1", "WARC-Type: response"]
    assert (
        lines.count("WARC-Payload-Digest: sha1:YIVV7ELYGQTASQUNN5I3FRNPJQF542SC") == 2
    )
    index = warc.index_records(warc.read_archives(spark, folder))
    actual = index.select(
        warc.extract_page_id(F.col("record_id")), "record_type", "intact"
    ).collect()
    assert sorted(map(tuple, actual), key=str) == [
        (n, "response", True) for n in (1, 1, None)
    ]


def test_reads_external_archives_and_detects_corruption(spark, tmp_path):
    # A hand-written archive whose first digest is deliberately wrong.
    archive = (
        b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID: <urn:a>\r\nContent-Type: text/\r\n"
        b" plain\r\nWARC-Payload-Digest: sha1:"
        + b"A" * 32
        + b"\r\nContent-Length: 5\r\n\r\n"
        b"hello\r\n\r\nWARC/1.0\r\nWARC-Type: revisit\r\nWARC-Record-ID: <urn:b>\r\n"
        b"WARC-Refers-To: <urn:elsewhere>\r\nContent-Length: 0\r\n\r\n\r\n\r\n"
    )
    (tmp_path / "plain.warc").write_bytes(archive)
    index = warc.index_records(warc.read_archives(spark, str(tmp_path), chunk_bytes=2))
    actual = index.select(
        "record_id", "content_type", "payload_bytes", "intact"
    ).collect()
    assert sorted(actual) == [
        ("<urn:a>", "text/ plain", 5, False),
        ("<urn:b>", None, None, None),
    ]
    (tmp_path / "cut.warc").write_bytes(archive[: archive.index(b"llo")])
    with pytest.raises(Exception, match="is cut off"):
        warc.read_archives(spark, str(tmp_path)).count()


def test_write_fails_on_missing_chunk(tmp_path, chunks):
    with pytest.raises(Exception, match="missing or altered chunk"):
        warc.write_archives(chunks.filter("chunk_no != 3"), str(tmp_path / "out"))
    assert not list(tmp_path.rglob("*.warc.gz"))


def test_path_resolution_matches_spark(spark, tmp_path, chunks):
    relative_path = os.path.relpath(tmp_path / "out")
    warc.write_archives(chunks, relative_path)
    assert_same_rows(warc.read_archives(spark, relative_path), chunks)
    assert (
        warc.arrow_uri("s3a://bucket/a crawl/1.warc.gz")
        == "s3://bucket/a%20crawl/1.warc.gz"
    )


def test_large_partition_is_split_into_multiple_archives(spark, tmp_path, chunks):
    folder = str(tmp_path / "out")
    manifest = warc.write_archives(
        chunks.coalesce(1), folder, archive_bytes=2000
    ).collect()
    assert len(manifest) == len(list(tmp_path.rglob("*.warc.gz"))) > 4
    assert sum(archive.records for archive in manifest) == len(PAGES)
    assert_same_rows(warc.read_archives(spark, folder), chunks)
