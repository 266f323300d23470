"""Tests for WARC parsing and revisit resolution. All records are synthetic."""

from __future__ import annotations

import gzip
import random

import pytest
from pyspark.sql.functions import col, lit

from tallystar.llm.revisits import (
    canonicalize_url,
    find_latest_prior_response,
    resolve_revisits,
)
from tallystar.llm.warc import RECORD_SCHEMA, parse_archives, read_archives
from tests.compare import rows

OK = "HTTP/1.1 200 OK\r\n"
NOT_MODIFIED = "HTTP/1.1 304 Not Modified\r\n"
TAG = 'ETag: "v1"\r\n'
DATED = "Last-Modified: Mon, 01 Jan 2024 00:00:00 GMT\r\n"


def make_warc_record(
    record_id: str,
    record_type: str,
    url: str,
    day: int,
    http_head: str,
    body: bytes = b"",
    extra: str = "",
) -> bytes:
    block = f"{http_head}\r\n".encode() + body if http_head else body
    fields = f"WARC-Type: {record_type}\r\nWARC-Record-ID: {record_id}\r\nWARC-Target-URI: {url}\r\n{extra}"
    warc_header = f"WARC/1.1\r\n{fields}WARC-Date: 2024-01-{day:02d}T00:00:00Z\r\nContent-Length: {len(block)}\r\n\r\n"
    return warc_header.encode() + block + b"\r\n\r\n"


def response(
    record_id: str, url: str, day: int, headers: str = TAG, extra: str = ""
) -> bytes:
    return make_warc_record(
        record_id, "response", url, day, OK + headers, record_id.encode(), extra
    )


def revisit(
    record_id: str, url: str, day: int, headers: str = TAG, extra: str = ""
) -> bytes:
    return make_warc_record(
        record_id, "revisit", url, day, NOT_MODIFIED + headers, extra=extra
    )


@pytest.fixture
def parsed(frame):
    return lambda *archives: parse_archives(
        frame("content binary, payload int", [(archive, 0) for archive in archives])
    )


def test_reads_complete_records_from_plain_and_gzipped_files(spark, tmp_path):
    body = b"\xff\x00\r\n\r\nWARC/1.1\r\n" * 300_000
    records = [
        make_warc_record("info", "warcinfo", "", 1, "", b"software: test"),
        make_warc_record(
            "page",
            "response",
            "http://a/",
            1,
            OK + "Vary: one,\r\n  two\r\nVary: three\r\n",
            body,
        ),
    ]
    (tmp_path / "plain.warc").write_bytes(b"".join(records))
    (tmp_path / "packed.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    assert rows(
        read_archives(spark, str(tmp_path)), "record_id", "status", "headers", "payload"
    ) == [
        *[("info", None, None, b"software: test")] * 2,
        *[("page", 200, [("Vary", "one, two"), ("Vary", "three")], body)] * 2,
    ]


def test_truncated_archive_emits_malformed_record(parsed):
    record = response("first", "http://a/", 1)
    # Deliberately corrupted archives.
    corrupted = [
        record + record[:-8],
        record + b"junk",
        gzip.compress(record)[:-4],
        record + b"WARC/1.1\r\n\r\n",
    ]
    corrupted.append(
        gzip.compress(record + b"WARC/1.1\r\nContent-Length: 1000000000000000\r\n\r\n")
    )
    assert (
        rows(parsed(*corrupted, None, b""), "record_type")
        == [("malformed",)] * 5 + [("response",)] * 5
    )


def test_parsing_resumes_after_corrupt_section(parsed):
    first, second, third = (
        response(record_id, "http://a/", 1)
        for record_id in ("first", "second", "third")
    )
    # Deliberately corrupted: invalid lines between records, then a record with an unparseable Content-Length.
    archive = (
        first
        + b"stray\r\nWARC/ lines\r\n"
        + second
        + b"WARC/1.1\r\nContent-Length: x\r\n\r\nlost\r\n"
        + third
    )
    for content in (archive, gzip.compress(archive)):
        actual = [row.record_id or row.record_type for row in parsed(content).collect()]
        assert actual == ["first", "malformed", "second", "malformed", "third"]


def test_files_are_streamed_instead_of_fully_loaded(spark, tmp_path, settings):
    settings({"spark.sql.sources.binaryFile.maxLength": "100"})
    record_ids = [f"page {i:03d}" for i in range(500)]
    (tmp_path / "100% ö #1?.warc").write_bytes(
        b"".join(response(record_id, "http://a/", 1) for record_id in record_ids)
    )
    (tmp_path / "empty.warc").touch()
    assert rows(read_archives(spark, str(tmp_path)), "record_id") == [
        (record_id,) for record_id in record_ids
    ]


def test_unreadable_file_raises_instead_of_emitting_malformed_record(spark, tmp_path):
    archive_path = tmp_path / "crawl.warc"
    archive_path.write_bytes(response("page", "http://a/", 1))
    records_df = read_archives(spark, str(tmp_path))
    archive_path.unlink()
    with pytest.raises(Exception, match="crawl.warc"):
        records_df.collect()


def test_equivalent_urls_share_canonical_form(frame):
    expected = {
        "HTTPS://WWW.Example.com.:443?b=2&utm_source=x&a=1#top": "example.com/?a=1&b=2",
        " <http://example.com/?a=1&&b=2>": "example.com/?a=1&b=2",
        "http://example.com:8080/Path/?gclid=1": "example.com:8080/Path/",
        "http:///x": None,
        "": None,
        None: None,
    }
    urls_df = frame("url string", [(url,) for url in expected])
    assert (
        dict(urls_df.select("url", canonicalize_url(col("url"))).collect()) == expected
    )


def test_revisits_are_validated_against_latest_prior_full_response(parsed):
    profile_prefix = "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/"
    records_df = parsed(
        *[response("old", "http://a/", 2)] * 2,
        response(
            "new",
            "http://a/",
            6,
            'etag: "v2"\r\n' + DATED,
            "WARC-Payload-Digest: sha1:A\r\n",
        ),
        response("cut", "http://a/", 3, extra="WARC-Truncated: length\r\n"),
        make_warc_record(
            "gone", "response", "http://a/", 3, "HTTP/1.1 404 Not Found\r\n" + TAG
        ),
        revisit("too early", "http://a/", 2),
        *[revisit("twice", "https://www.A:443#x", 4)] * 2,
        revisit("weak, same time", "http://a/", 6, 'ETag: W/"v1"\r\n'),
        revisit("outdated", "http://a/", 7, TAG + DATED),
        revisit("by date", "http://a/", 7, DATED),
        revisit(
            "other digest", "http://a/", 7, DATED, "WARC-Payload-Digest: sha1:B\r\n"
        ),
        revisit("other record", "http://a/", 7, DATED, "WARC-Refers-To: old\r\n"),
        revisit("silent", "http://a/", 7, ""),
        make_warc_record(
            "bare",
            "revisit",
            "http://a/",
            7,
            "",
            extra=f"{profile_prefix}server-not-modified\r\nWARC-Refers-To: new\r\n",
        ),
        make_warc_record(
            "other profile",
            "revisit",
            "http://a/",
            7,
            OK,
            extra=f"{profile_prefix}identical-payload-digest\r\n",
        ),
        revisit("elsewhere", "http://b/", 7),
        revisit("no address", "", 7),
        revisit("no date", "http://a/", 99),
    )
    colliding_columns_df = records_df.withColumns(
        dict.fromkeys(("url", "outcome", "capture", "stored"), lit("x"))
    )
    assert rows(
        resolve_revisits(colliding_columns_df),
        "record_id",
        "outcome",
        "original_id",
        "payload",
    ) == [
        ("bare", "resolved", "new", b"new"),
        ("by date", "resolved", "new", b"new"),
        ("elsewhere", "no_earlier_response", None, None),
        ("no address", "no_earlier_response", None, None),
        ("no date", "no_earlier_response", None, None),
        ("other digest", "validator_mismatch", "new", None),
        ("other record", "validator_mismatch", "new", None),
        ("outdated", "validator_mismatch", "new", None),
        ("silent", "no_validator", "new", None),
        ("too early", "no_earlier_response", None, None),
        *[("twice", "resolved", "old", b"old")] * 2,
        ("weak, same time", "resolved", "old", b"old"),
    ]


def test_only_allowed_headers_override_stored_headers(parsed):
    records_df = parsed(
        response(
            "page",
            "http://a/",
            1,
            f"Content-Length: 4\r\nvary: a\r\nVary: b\r\nExpires: soon\r\n{TAG}",
        ),
        revisit(
            "again",
            "http://a/",
            2,
            f"Content-Length: 0\r\nSet-Cookie: x\r\nVARY: c\r\n{TAG}Age: 5\r\n",
        ),
    )
    assert resolve_revisits(records_df).first().headers == [
        ("Content-Length", "4"),
        ("Expires", "soon"),
        ("VARY", "c"),
        ("ETag", '"v1"'),
        ("Age", "5"),
    ]


def test_as_of_join_spans_partitions_for_skewed_url_with_tied_timestamps(
    frame, settings
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(0)
    data = [
        (
            n,
            rng.choice(["hot", f"u{n % 30}"]),
            rng.randrange(40),
            rng.random() < 0.1,
            -n,
        )
        for n in range(900)
    ]
    expected = []
    for capture_id, url, captured_at, is_response, _ in data:
        prior_responses = [
            (ts, tie_breaker, other_id)
            for other_id, other_url, ts, other_is_response, tie_breaker in data
            if other_is_response and other_url == url and ts < captured_at
        ]
        if prior_responses and not is_response:
            expected.append((capture_id, max(prior_responses)[2]))
    captures_df = frame(
        "capture long, url string, captured_at int, is_response boolean, tie_breaker long",
        data,
    )
    assert rows(find_latest_prior_response(captures_df)) == expected


def test_empty_or_all_null_input_returns_no_rows(frame, parsed):
    assert (
        rows(resolve_revisits(parsed()))
        == rows(resolve_revisits(frame(RECORD_SCHEMA, [(None,) * 11])))
        == []
    )
