"""Tests for WARC I/O: round trips, the on-disk format, and archive layouts used by other crawlers."""

import gzip
import hashlib
import io
import zlib

import duckdb
import pytest

from tests.llm.support import with_conflicting_columns
from tests.support import assert_rows_equal, create_df
from trailgauge.llm import queries
from trailgauge.llm.definitions import ARCHIVED_CAPTURES_SQL
from trailgauge.llm.warc.captures import (
    assemble_captures,
    metadata_field,
    with_originals,
)
from trailgauge.llm.warc.reader import parse_records, read_records
from trailgauge.llm.warc.writer import PAGE_ID_FIELD, write_archives

PAGES_SCHEMA = "page_id long, url string, html string"


def make_warc_record(record_type, record_id, *concurrent_ids, block=b""):
    """Build a synthetic WARC record as bytes."""
    concurrent_headers = "".join(
        f"WARC-Concurrent-To:\r\n  <{concurrent_id}>\r\n"
        for concurrent_id in concurrent_ids
    )
    header = f"WARC/1.0\r\nwarc-type: {record_type}\r\nWARC-Record-ID: <{record_id}>\r\n{concurrent_headers}Content-Length: {len(block)}\r\n\r\n"
    return header.encode() + block + b"\r\n\r\n"


def test_edge_case_pages_round_trip(spark, tmp_path, every_python_task_dies_once):
    # These pages are synthetic, and some attempt WARC record or header injection.
    injected_records = make_warc_record("response", "forged").decode() * 2
    url = "http://a.example/"
    html_at_limit = "é" * 50
    pages = [
        (3, url, html_at_limit),
        (2, url, html_at_limit),
        (None, url, html_at_limit),
        (4, url, "x" * 99),
        (5, url, "x" * 99),
    ]
    pages += [
        (6, None, None),
        (7, "", ""),
        (8, f"{url}é\r\nWARC-Type: x", injected_records),
    ]
    pages += [(9, url, "long\0\r\n\r\n" * 400_000)]
    archive_dir = str(tmp_path / "the archive")
    conflicting_df = with_conflicting_columns(
        create_df(spark, [*pages, pages[0]], PAGES_SCHEMA)
    ).selectExpr("*", "1 AS payload", "2 AS digest")
    write_archives(conflicting_df, archive_dir, max_file_bytes=1500)

    captures_df = with_originals(assemble_captures(read_records(spark, archive_dir)))
    page_id_cols = [
        metadata_field(column, PAGE_ID_FIELD).cast("long")
        for column in ("metadata", "original.metadata")
    ]
    result_df = captures_df.select(
        *page_id_cols,
        "response.record_type",
        "response.payload",
        "original.response.payload",
    )
    revisits = [
        (page_id, 2, "revisit", b"", html_at_limit.encode()) for page_id in (3, None)
    ]
    responses = [
        (n, None, "response", (html or "").encode(), None)
        for n, _, html in pages
        if n not in (3, None)
    ]
    assert_rows_equal(result_df.toDF(*"abcde"), revisits + responses)
    assert captures_df.filter(
        "request.target_uri = response.target_uri"
    ).count() == len(pages)


def test_writes_each_record_as_gzip_member_in_standard_format(spark, tmp_path):
    write_archives(
        create_df(spark, [(1, "http://a.example/x?y#z", "<p>")], PAGES_SCHEMA),
        str(tmp_path / "out"),
    )
    (archive,) = (tmp_path / "out").iterdir()
    remaining, members = archive.read_bytes(), []
    while remaining:
        decompressor = zlib.decompressobj(31)
        members.append(decompressor.decompress(remaining))
        remaining = decompressor.unused_data
    assert archive.name.endswith(".warc.gz") and len(members) == 3
    for member in members:
        header, block = member.split(b"\r\n\r\n", 1)
        assert header.startswith(b"WARC/1.1\r\n") and header.endswith(
            b"Content-Length: %d" % (len(block) - 4)
        )
    assert (
        members[0].endswith(b"\r\n\r\n<p>\r\n\r\n")
        and hashlib.sha256(b"<p>").hexdigest().encode() in members[0]
    )
    assert b"GET /x?y HTTP/1.1\r\nHost: a.example\r\n" in members[1]


def test_assembles_captures_across_files_regardless_of_reference_direction(
    spark, tmp_path
):
    (tmp_path / "later").mkdir()
    plain_records = [
        make_warc_record("warcinfo", "info"),
        make_warc_record("request", "q1"),
        make_warc_record("metadata", "m1", "q1"),
    ]
    plain_records += [
        make_warc_record("response", "r2"),
        make_warc_record("request", "q3", "lost"),
        make_warc_record("metadata", "m3", "r2", "q2"),
    ]
    gzip_records = [
        make_warc_record("response", "r1", "q1"),
        make_warc_record("request", "q2", "r2"),
        make_warc_record("metadata", "m2", "r2"),
    ]
    gzip_records += [
        make_warc_record("request", "q4", "r2"),
        make_warc_record("resource", "r3", "r2"),
        make_warc_record("response", "r2"),
    ]
    (tmp_path / "a.warc").write_bytes(b"".join(plain_records))
    (tmp_path / "later" / "b.warc.gz").write_bytes(
        gzip.compress(b"".join(gzip_records))
    )
    captures_df = assemble_captures(read_records(spark, str(tmp_path)))
    record_id_exprs = [
        f"{column}.record_id AS {column}"
        for column in ("response", "request", "metadata", "other_requests")
    ]
    expected = [
        ("<r1>", "<q1>", ["<m1>"], []),
        ("<r2>", "<q2>", ["<m2>", "<m3>"], ["<q4>"]),
        ("<r3>", None, [], []),
        (None, "<q3>", [], []),
    ]
    assert_rows_equal(captures_df.selectExpr(*record_id_exprs), expected)


@pytest.mark.parametrize(
    "damaged",
    [
        b"<html>",
        make_warc_record("response", "a", block=b"0123456789")[:-9],
        make_warc_record("response", "a").replace(b"Length", b"Size"),
    ],
)
def test_rejects_corrupt_file(damaged):
    with pytest.raises(ValueError, match="made-up.warc"):
        list(
            parse_records(
                io.BytesIO(make_warc_record("request", "sound") + damaged),
                "made-up.warc",
            )
        )


def test_empty_input_writes_empty_archive_that_cannot_be_overwritten(spark, tmp_path):
    archive_dir = str(tmp_path / "out")
    write_archives(create_df(spark, [], PAGES_SCHEMA), archive_dir)
    assert_rows_equal(
        assemble_captures(read_records(spark, archive_dir)).select("capture_id"), []
    )
    with pytest.raises(FileExistsError):
        write_archives(create_df(spark, [], PAGES_SCHEMA), archive_dir)


def test_archived_captures_query_matches_reference_sql(spark, sample_dir, tmp_path):
    pages_df = queries.load_table(spark, sample_dir, "pages")
    # Add a synthetic recrawl of some pages.
    recrawled_df = pages_df.filter("page_id < 30").selectExpr(
        "page_id + 10000", "url", "IF(page_id < 20, html, NULL)"
    )
    pages_df.union(recrawled_df).write.parquet(str(tmp_path / "pages.parquet"))
    with duckdb.connect() as conn:
        conn.sql(
            f"CREATE VIEW pages AS FROM read_parquet('{tmp_path}/pages.parquet/*.parquet')"
        )
        assert_rows_equal(
            queries.archived_captures(spark, str(tmp_path)),
            conn.sql(ARCHIVED_CAPTURES_SQL).fetchall(),
        )
