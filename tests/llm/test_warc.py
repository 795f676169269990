"""Test WARC I/O and capture assembly. All pages and archives, including corrupt ones, are synthetic."""

import base64
import gzip
import hashlib
from datetime import UTC, datetime

import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import spark_partition_id

from listenlake.llm.warc_captures import assemble_captures, build_response_records
from listenlake.llm.warc_files import list_archives, read_archives, write_archives
from listenlake.sources.inputs import create_dataframe
from tests.llm.corpus import with_conflicting_columns

PAGES_SCHEMA = "page_id long, url string, html string"
CAPTURED_AT = datetime(2025, 3, 1, 12, tzinfo=UTC)


def record(
    record_type: str, record_id: str, *headers: str, block: bytes = b""
) -> bytes:
    lines = [
        f"WARC-Type: {record_type}",
        f"WARC-Record-ID: {record_id}",
        f"content-length: {len(block)}",
    ]
    return (
        "\r\n".join(["WARC/1.0", *lines, *headers, "", ""]).encode()
        + block
        + b"\r\n\r\n"
    )


def test_pages_round_trip_with_duplicate_payloads_as_revisits(spark, tmp_path):
    warc_like_html = "é\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n\x00"
    htmls = [
        warc_like_html,
        "x" * 3_000_000,
        warc_like_html,
        None,
        "",
        "s",
        warc_like_html,
    ]
    rows = [(n, f"http://a.test/{n}", html) for n, html in enumerate(htmls)]
    rows += [(7, None, "no url"), (8, "http://a.test/\r\nWARC-Type: x", "s")]
    pages = with_conflicting_columns(
        create_dataframe(spark, rows, PAGES_SCHEMA), "payload", "sha1", "original"
    )
    output_dir = str(tmp_path / "odd [name] %20")
    records = build_response_records(pages, CAPTURED_AT, min_revisit_bytes=2).coalesce(
        1
    )
    assert write_archives(records, output_dir, archive_bytes=1_000).count() > 1
    (tmp_path / "odd [name] %20" / "part-of-a-lost-attempt.warc.gz").write_bytes(b"cut")

    captures = (
        assemble_captures(read_archives(list_archives(spark, output_dir)))
        .toArrow()
        .to_pylist()
    )
    captures_by_url = {
        capture["response"]["target_uri"]: capture for capture in captures
    }
    assert len(captures_by_url) == len(captures) == len(rows)
    assert {"about:blank", "http://a.test/%0D%0AWARC-Type: x"} < captures_by_url.keys()
    for page_id, url, html in rows[:7]:
        response = captures_by_url[url]["response"]
        payload = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        payload_record = captures_by_url[url]["original"] or response
        assert (payload_record["payload"], payload_record["payload_digest"]) == (
            payload,
            digest,
        )
        assert {"name": "warc-payload-digest", "value": f"sha1:{digest}"} in response[
            "headers"
        ]
        assert response["record_type"] == (
            "revisit" if page_id in (2, 6) else "response"
        )
        assert response["date"] == CAPTURED_AT
    assert (
        captures_by_url["http://a.test/6"]["original"]["target_uri"]
        == "http://a.test/0"
    )
    assert captures_by_url["http://a.test/6"]["response"]["payload"] == b""


def test_records_are_joined_across_files_regardless_of_reference_direction(
    spark, tmp_path
):
    concurrent_to = "WARC-Concurrent-To: {}".format
    content_type = "Content-Type: application/http;\r\n msgtype=response"
    first_archive = [
        record("warcinfo", "info"),
        record(
            "response",
            "a",
            concurrent_to("a-request"),
            concurrent_to("gone"),
            content_type,
            block=b"HTTP/1.1 200\n\nbody",
        ),
        record("response", "b"),
        record("metadata", "a-meta-2", concurrent_to("a-request")),
        record("revisit", "c", "WARC-Refers-To: elsewhere"),
    ]
    second_archive = [
        record("request", "a-request"),
        record("metadata", "a-meta-1", concurrent_to("a"), concurrent_to("a-request")),
        record("request", "b-request", concurrent_to("b")),
        record("request", "orphan", concurrent_to("gone")),
        first_archive[1],
    ]
    (tmp_path / "first.warc").write_bytes(b"".join(first_archive))
    (tmp_path / "second.warc.gz").write_bytes(
        b"".join(map(gzip.compress, second_archive))
    )
    records = read_archives(list_archives(spark, str(tmp_path)))
    captures = assemble_captures(
        with_conflicting_columns(records, "record", "other", "capture_id")
    )
    summary = captures.selectExpr(
        "capture_id",
        "string(response.payload)",
        "requests.record_id",
        "metadata.record_id",
        "original",
    )
    assert sorted(map(tuple, summary.collect())) == [
        ("a", "body", ["a-request"], ["a-meta-1", "a-meta-2"], None),
        ("b", "", ["b-request"], [], None),
        ("c", "", [], [], None),
    ]


def test_skewed_capture_is_split_into_parts_without_losing_related_records(
    spark, tmp_path
):
    metadata_ids = [f"note-{n:03}" for n in range(600)]
    content = [record("response", "hot"), record("response", "calm")]
    content += [
        record("metadata", record_id, "WARC-Concurrent-To: hot")
        for record_id in 2 * metadata_ids
    ]
    content += [record("request", "ask", "WARC-Concurrent-To: calm")]
    (tmp_path / "crawl.warc").write_bytes(b"".join(content))
    records = with_conflicting_columns(
        read_archives(list_archives(spark, str(tmp_path))), "part", "parts"
    )
    captures = assemble_captures(records, part_companions=100).selectExpr(
        "capture_id",
        "part",
        "response.record_id",
        "requests.record_id",
        "metadata.record_id",
    )
    small_capture, *skewed_parts = sorted(map(tuple, captures.collect()))
    assert small_capture == ("calm", 0, "calm", ["ask"], [])
    assert [row[1:3] for row in skewed_parts] == [
        (0, "hot"),
        *((part, None) for part in range(1, 6)),
    ]
    assert (
        sorted(record_id for *_, record_ids in skewed_parts for record_id in record_ids)
        == metadata_ids
    )
    assert max(len(record_ids) for *_, record_ids in skewed_parts) < 150


@pytest.mark.parametrize(
    "content", [b"<html>", record("response", "a", block=b"0123456789")[:-9]]
)
def test_corrupt_archive_error_includes_filename(spark, tmp_path, content):
    (tmp_path / "broken.warc").write_bytes(content)
    with pytest.raises(PythonException, match="broken.warc"):
        read_archives(list_archives(spark, str(tmp_path))).count()


def test_each_archive_is_read_in_a_separate_partition(spark, tmp_path):
    pages = spark.range(0, 12, 1, 12).selectExpr(
        "id AS page_id", "'x' AS url", "'same' AS html"
    )
    archives = write_archives(
        build_response_records(pages, CAPTURED_AT), str(tmp_path), archive_bytes=1
    )
    assert read_archives(archives).select(spark_partition_id()).distinct().count() == 12


def test_empty_input_produces_no_archives_or_captures(spark, tmp_path):
    records = build_response_records(
        create_dataframe(spark, [], PAGES_SCHEMA), CAPTURED_AT
    )
    assert assemble_captures(
        read_archives(write_archives(records, str(tmp_path)))
    ).isEmpty()
