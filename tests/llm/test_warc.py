"""Tests for WARC writing, reading and capture assembly. All fetches and corrupt files are synthetic."""

from __future__ import annotations

import gzip
import random
import zlib

import pytest

from tests.llm.support import collect_sorted
from tests.support import make_timestamp, create_df
from tillhouse.llm import warc_captures
from tillhouse.llm.warc_captures import (
    assemble_captures,
    resolve_revisits,
    write_captures,
)
from tillhouse.llm.warc_files import payload_digest, read_records

FETCH_SCHEMA = (
    "fetch_id long, url string, fetched_at timestamp, request_head string, response_head string, payload binary, "
    "metadata map<string, string>, content int, original int, identity int"
)

# A payload that looks like the end of a record and the start of another.
PAYLOAD_WITH_WARC_HEADERS = (
    b"\xff\0\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\nWARC/"
)


def make_fetch_row(fetch_id, payload, url="http://example.org/"):
    return (
        fetch_id,
        url,
        make_timestamp(hours=1),
        "GET / HTTP/1.1",
        "HTTP/1.1 200 OK",
        payload,
        [("no", str(fetch_id))],
    )


def record(record_type, record_id, *concurrent_to, block=b"", length=None):
    lines = [
        "WARC/1.0",
        f"WARC-Type: {record_type}",
        *([f"warc-record-id: <{record_id}>"] if record_id else []),
    ]
    lines += [
        f"WARC-Concurrent-To:\r\n <{concurrent_id}>" for concurrent_id in concurrent_to
    ]
    return (
        "\r\n".join(
            [*lines, f"Content-Length: {length or len(block)}", "", ""]
        ).encode()
        + block
        + b"\r\n\r\n"
    )


def collect_captures(spark, warc_dir):
    captures = assemble_captures(read_records(spark, str(warc_dir)))
    record_id_exprs = [
        f"{column}.record_id AS {column}" for column in ("requests", "metadata")
    ]
    return collect_sorted(
        captures.selectExpr("capture_id", "response.record_type", *record_id_exprs)
    )


def test_payload_digest_is_base32_sha1():
    assert payload_digest(b"") == "3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ"


@pytest.mark.parametrize(
    ("least", "revisits"), [(0, {1: 3, 2: 3, 4: 5}), (1, {1: 3, 2: 3})]
)
def test_payloads_round_trip_and_duplicates_are_stored_once(
    spark, tmp_path, least, revisits
):
    payloads = {
        1: PAYLOAD_WITH_WARC_HEADERS,
        2: PAYLOAD_WITH_WARC_HEADERS,
        3: PAYLOAD_WITH_WARC_HEADERS,
        4: None,
        5: b"",
        6: random.Random(7).randbytes(999) * 17_000,
    }
    fetches = [
        make_fetch_row(fetch_id, payload) for fetch_id, payload in payloads.items()
    ]
    write_captures(
        create_df(spark, FETCH_SCHEMA, [*fetches, fetches[2]]),
        str(tmp_path / "out"),
        least,
    )
    captures = resolve_revisits(
        assemble_captures(read_records(spark, str(tmp_path / "out")))
    ).selectExpr(
        "int(metadata[0].fields.no)",
        "response.record_type",
        "int(original.metadata[0].fields.no) AS original_no",
        "length(response.payload) > 0",
        "crc32(coalesce(original.response, response).payload)",
        "response.headers['warc-payload-digest']",
        "requests.http_head",
        "response.date",
    )
    assert collect_sorted(captures) == [
        (
            fetch_id,
            "revisit" if fetch_id in revisits else "response",
            revisits.get(fetch_id),
            fetch_id in (3, 6),
            zlib.crc32(payload or b""),
            f"sha1:{payload_digest(payload or b'')}",
            ["GET / HTTP/1.1"],
            "2025-01-06T01:00:00Z",
        )
        for fetch_id, payload in payloads.items()
    ]


def test_writes_one_gzip_member_per_record_despite_nulls_and_line_breaks(
    spark, tmp_path
):
    fetches = [
        make_fetch_row(1, b"page", "http://example.org/\r\nWARC-Type: forged"),
        (None,) * 7,
    ]
    write_captures(create_df(spark, FETCH_SCHEMA, fetches), str(tmp_path / "out"))
    remaining = b"".join(
        path.read_bytes() for path in (tmp_path / "out").glob("*.warc.gz")
    )
    members = []
    while remaining:
        member = zlib.decompressobj(wbits=31)
        members.append(member.decompress(remaining))
        assert member.eof
        remaining = member.unused_data
    assert len(members) == 6
    for member in members:
        header, _, block = member.partition(b"\r\n\r\n")
        assert header.startswith(b"WARC/1.1\r\n") and header.endswith(
            b"Content-Length: %d" % (len(block) - 4)
        )
    urls = collect_sorted(
        assemble_captures(read_records(spark, str(tmp_path / "out"))),
        "response.target_uri",
    )
    assert urls == [("http://example.org/%0D%0AWARC-Type: forged",), (None,)]


def test_assembles_captures_across_files_from_links_in_either_direction(
    spark, tmp_path, no_broadcasts
):
    plain_records = [record("warcinfo", "info"), record("request", "q1")]
    plain_records += [record("response", "a2"), record("metadata", "m2", "q2")]
    gzip_records = [
        record("response", "a1", "q1"),
        record("request", "q2", "a2"),
        record("metadata", "m1", "a1", "a2"),
    ]
    gzip_records += [
        record("response", "a2"),
        record("request", "lost", "gone"),
        record("resource", "alone"),
    ]
    (tmp_path / "1.warc").write_bytes(b"".join(plain_records))
    (tmp_path / "2.warc.gz").write_bytes(gzip.compress(b"".join(gzip_records)))
    assert collect_captures(spark, tmp_path) == [
        ("<a1>", "response", ["<q1>"], ["<m1>"]),
        ("<a2>", "response", ["<q2>"], ["<m2>", "<m1>"]),
        ("<alone>", "resource", [], []),
        ("<lost>", None, ["<lost>"], []),
    ]


def test_oversized_capture_is_split_across_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc_captures, "COMPANIONS_PER_ROW", 20)
    metadata_records = [record("metadata", f"m{i}", "a") for i in range(100)]
    (tmp_path / "hot.warc").write_bytes(
        b"".join(
            [record("response", "a"), *metadata_records, record("metadata", None, "a")]
        )
    )
    rows = collect_captures(spark, tmp_path)
    assert {row[0] for row in rows} == {"<a>"} and [row[1] for row in rows].count(
        "response"
    ) == 1
    assert (
        sum(len(row[3]) for row in rows) == 101
        and max(len(row[3]) for row in rows) < 40
    )


def test_reports_corrupt_records_and_reads_adjacent_valid_records(spark, tmp_path):
    parts = [record("resource", "a", block=b"one"), b"WARC/1.0\r\nno length\r\n\r\n"]
    parts += [
        record("resource", "b", block=b"too long", length=3),
        record("resource", "c", block=PAYLOAD_WITH_WARC_HEADERS),
    ]
    (tmp_path / "cut.warc").write_bytes(
        b"".join([*parts, record("resource", "d", block=b"cut off", length=99)])
    )
    records = collect_sorted(
        read_records(spark, str(tmp_path)), "record_no", "record_type", "payload"
    )
    assert [record_type for _, record_type, _ in records] == [
        "resource",
        "damaged",
        "damaged",
        "resource",
        "damaged",
    ]
    assert (records[0][2], records[3][2]) == (
        b"one",
        PAYLOAD_WITH_WARC_HEADERS,
    ) and b"cut off" in records[4][2]


def test_empty_input_writes_no_captures_and_existing_output_raises(spark, tmp_path):
    write_captures(create_df(spark, FETCH_SCHEMA, []), str(tmp_path / "out"))
    assert collect_captures(spark, tmp_path / "out") == []
    with pytest.raises(Exception, match="already exists"):
        write_captures(create_df(spark, FETCH_SCHEMA, []), str(tmp_path / "out"))
