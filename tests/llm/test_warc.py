"""Tests for WARC records, WARC file I/O and the content-addressed archive."""

import base64
import gzip
import hashlib
from datetime import datetime, timezone

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from curbflow.llm import archive, queries, warc
from curbflow.llm.definitions import ARCHIVED_PAGES_SQL
from curbflow.operators.frames import create_local_df
from tests.comparison import assert_same_rows
from tests.llm.rows import (
    PAGE_SCHEMA,
    row_multiset,
    run_reference_sql,
    with_conflicting_columns,
)

AT_THE_LIMIT, JUST_BELOW = "é" * 500, "x" * 999
WRITTEN_COLUMNS = ("header", "IF(carries_payload, payload, X'')", "carries_payload")
# Synthetic pages. Two attempt CRLF injection, one through the payload and one through the URL.
ROWS = [
    (1, "http://a.example/", AT_THE_LIMIT),
    (9, "http://b.example/", AT_THE_LIMIT),
    (9, "http://b.example/", AT_THE_LIMIT),
    (None, None, AT_THE_LIMIT),
    (2, "http://c.example/é", JUST_BELOW),
    (3, "", JUST_BELOW),
    (4, "http://d.example/", None),
    (5, "http://d.example/", ""),
    (
        6,
        "http://e.example/ \r\nWARC-Type: revisit",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\x00😀",
    ),
    (7, "http://f.example/", "long " * 3_500_000),
]


def test_archive_and_warc_round_trip_preserves_page_bytes(spark, tmp_path):
    pages_df = with_conflicting_columns(
        create_local_df(spark, ROWS, PAGE_SCHEMA),
        "payload digest page original header n",
    )
    records_df = warc.build_page_records(
        pages_df, datetime(2024, 5, 6, tzinfo=timezone.utc)
    )
    archive.write_archive(records_df, f"{tmp_path}/archive")
    warc.write_files(
        archive.read_archive(spark, f"{tmp_path}/archive"), f"{tmp_path}/warc"
    )
    restored_df = warc.read_files(spark, f"{tmp_path}/warc")
    assert row_multiset(
        archive.read_archive(spark, f"{tmp_path}/archive")
    ) == row_multiset(records_df)
    assert row_multiset(restored_df.selectExpr(*WRITTEN_COLUMNS)) == row_multiset(
        records_df.selectExpr(*WRITTEN_COLUMNS)
    )
    assert spark.read.parquet(f"{tmp_path}/archive/payloads").count() == 5

    resolved = warc.resolve_revisits(restored_df, "payload").collect()
    assert row_multiset((row.page_id, row.payload) for row in resolved) == row_multiset(
        (i, (html or "").encode()) for i, _, html in ROWS
    )
    assert {
        (row.page_id, row.refers_to) for row in resolved if row.record_type == "revisit"
    } == {(1, 9), (None, 9)}
    urls = {row.page_id: row.url for row in resolved}
    assert (urls[2], urls[3], urls[6]) == (
        ROWS[4][1],
        "about:blank",
        "http://e.example/%20%0D%0AWARC-Type:%20revisit",
    )
    content = b"".join(
        gzip.decompress(path.read_bytes())
        for path in (tmp_path / "warc").glob("*.warc.gz")
    )
    assert content.count(b"\r\nWARC-Date: 2024-05-06T00:00:00Z\r\n") == len(ROWS)


def build_external_warc(payload: bytes = b"\xff\xd8 made-up image bytes") -> bytes:
    """Build two WARC records as a third-party crawler might write them."""
    digest = base64.b32encode(hashlib.sha1(payload).digest())
    block = b"HTTP/1.0 200 OK\nServer: x\n\n" + payload
    return (
        b"WARC/1.0\r\nwarc-type: warcinfo\r\ncontent-length: 4\r\n\r\na: b\r\n\r\n"
        b"WARC/1.0\r\nWARC-Type:\r\n  response\r\nContent-Type: application/http\r\n"
        b"WARC-Payload-Digest: sha1:%b\r\nContent-Length: %d\r\n\r\n%b\r\n\r\n"
        % (digest, len(block), block)
    )


def test_external_records_round_trip_exactly(spark, tmp_path):
    (tmp_path / "crawl.warc").write_bytes(build_external_warc())
    records_df = warc.read_files(spark, str(tmp_path))
    assert [row.record_type for row in records_df.collect()] == ["warcinfo", "response"]
    archive.write_archive(records_df, f"{tmp_path}/archive")
    restored = (
        archive.read_archive(spark, f"{tmp_path}/archive")
        .sort(F.length("payload"))
        .collect()
    )
    assert (
        b"".join(row.header + row.payload + b"\r\n\r\n" for row in restored)
        == build_external_warc()
    )


# Deliberately corrupted files.
@pytest.mark.parametrize(
    "content",
    [
        build_external_warc()[:-9],
        build_external_warc().replace(b"image", b"IMAGE"),
        gzip.compress(build_external_warc())[:-20],
    ],
)
def test_read_raises_on_corrupt_file(spark, tmp_path, content):
    (tmp_path / "crawl.warc").write_bytes(content)
    with pytest.raises(PySparkException, match="crawl.warc is damaged"):
        warc.read_files(spark, str(tmp_path)).collect()


def test_archive_rejects_hash_collisions_and_detects_modified_payloads(
    spark, tmp_path, monkeypatch
):
    schema = "header binary, payload binary, carries_payload boolean"
    records_df = create_local_df(
        spark, [(b"1", b"ab", True), (None, b"ac", None)], schema
    )
    with monkeypatch.context() as patch:
        patch.setattr(
            archive, "strong_digest", lambda column: F.substring(column, 1, 1)
        )
        archive.write_archive(records_df.limit(1), f"{tmp_path}/weak")
        with pytest.raises(Exception, match="Two different payloads"):
            archive.write_archive(records_df, f"{tmp_path}/colliding")
    with pytest.raises(PySparkException, match="lost or changed"):
        archive.read_archive(spark, f"{tmp_path}/weak").collect()


def test_empty_input_returns_no_rows(spark, tmp_path):
    create_local_df(spark, [], PAGE_SCHEMA).write.parquet(f"{tmp_path}/pages.parquet")
    assert queries.archived_pages(spark, str(tmp_path)).isEmpty()


def test_query_matches_reference_sql(spark, corpus_dir):
    expected = run_reference_sql(ARCHIVED_PAGES_SQL, corpus_dir)
    assert "revisit" in expected["record_type"].to_pylist()
    assert_same_rows(queries.archived_pages(spark, str(corpus_dir)), expected)
