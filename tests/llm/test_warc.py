"""Tests for WARC I/O and capture assembly. All pages, URLs and archives are synthetic."""

import gzip
import hashlib
import json
import zlib

import pytest

from tallyfold.llm import queries
from tallyfold.llm.captures import assemble_captures
from tallyfold.llm.corpus import PAGES
from tallyfold.llm.warc import read_warc, write_warc
from tests.llm.corpora import assert_same_as_sql, table
from tests.support import to_multiset, collect_tuples, write_tables

LARGE, SMALL = "é" * 500, "x" * 999
ROWS = [
    (1, "https://user@example.org/a b?q=é#top", LARGE),
    (7, "http://example.org\r\nWARC-Type: forged", LARGE),
    (7, "http://example.org\r\nWARC-Type: forged", LARGE),
    (None, None, LARGE),
    (2, "", SMALL),
    (3, "http://[broken", SMALL),
    (4, "http://example.org/", None),
    (5, "http://example.org/", "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n\x00"),
    (6, "http://example.org/long", "long " * 600_000),
]
RECORD_SCHEMA = "record_id string, record_type string, concurrent_to array<string>"


def test_round_trip_of_edge_case_pages(spark, like_a_cluster, tmp_path):
    write_warc(table(spark, ROWS, PAGES.schema), str(tmp_path / "out"))
    captures = assemble_captures(read_warc(spark, str(tmp_path / "out"))).collect()
    payloads = {capture.capture_id: capture.response.payload for capture in captures}
    pages = []
    for capture in captures:
        (request,), (metadata,), response = (
            capture.requests,
            capture.metadata,
            capture.response,
        )
        assert (
            request.http_head.startswith("GET /")
            and request.target_uri == response.target_uri
        )
        payload = payloads[response.refers_to or capture.capture_id]
        assert response.declared_digest == f"sha1:{hashlib.sha1(payload).hexdigest()}"
        pages.append((*json.loads(metadata.payload).values(), payload.decode()))
    assert to_multiset(pages) == to_multiset(
        (page_id, url, html or "") for page_id, url, html in ROWS
    )

    member_count = 0
    for file in (tmp_path / "out").glob("*.warc.gz"):
        remaining = file.read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(31)
            record = decompressor.decompress(remaining)
            remaining = decompressor.unused_data
            member_count = member_count + 1
            assert (
                decompressor.eof
                and record.startswith(b"WARC/1.1\r\n")
                and record[-4:] == b"\r\n\r\n"
            )
    assert member_count == 3 * len(ROWS)


def test_only_large_duplicates_become_revisits_of_max_page_id(spark, tmp_path):
    result_df = queries.archived_pages(
        spark, write_tables(tmp_path, {PAGES: ROWS}, files=3)
    )
    assert to_multiset(
        result_df.select("page_id", "payload_bytes", "record_type", "refers_to")
    ) == to_multiset(
        [(page_id, 1000, "revisit", 7) for page_id in (1, 7, None)]
        + [(7, 1000, "response", None)]
        + [
            (page_id, len(html or ""), "response", None)
            for page_id, _, html in ROWS[4:]
        ]
    )


def test_assembly_handles_bidirectional_links_chains_duplicates_and_orphans(spark):
    rows = [
        ("a", "response", ["a-request"]),
        ("a", "response", ["a-request"]),
        ("a-request", "request", None),
        ("a-note", "metadata", ["a-request"]),
        ("b", "revisit", []),
        ("b-note-2", "metadata", ["absent", "b"]),
        ("b-note-1", "metadata", ["b", None]),
        ("lost-request", "request", ["lost"]),
        ("info", "warcinfo", ["a"]),
        ("typeless", None, []),
        (None, "response", []),
        (None, "response", []),
    ]
    captures_df = assemble_captures(table(spark, rows, RECORD_SCHEMA)).selectExpr(
        "response.record_type",
        "array_join(concat(requests.record_id, metadata.record_id), ' ')",
        "response.id",
    )
    assert to_multiset(captures_df) == to_multiset(
        [
            ("response", "a-request a-note", "extra"),
            ("revisit", "b-note-1 b-note-2", "extra"),
        ]
        + [
            (None, "lost-request", None),
            ("response", "", "extra"),
            ("response", "", "extra"),
        ]
    )


def test_long_chains_resolve_to_nearest_capture_and_cycles_terminate(spark):
    chain = ["a", "note1", "note2", "note3", "note4", "note5"]
    rows = [
        (record_id, "metadata", [parent_id, "note5"])
        for parent_id, record_id in zip(chain, chain[1:])
    ] + [
        ("a", "response", []),
        ("b", "response", ["b-request"]),
        ("b-request", "request", []),
        ("nearer-b", "metadata", ["note3", "b-request"]),
        ("tied", "metadata", ["nearer-b", "note2"]),
        ("loop", "metadata", ["loop"]),
    ]
    captures_df = assemble_captures(table(spark, rows, RECORD_SCHEMA)).selectExpr(
        "response.record_id",
        "array_join(concat(requests.record_id, metadata.record_id), ' ')",
    )
    assert to_multiset(captures_df) == to_multiset(
        [
            ("a", "note1 note2 note3 note4 note5 tied"),
            ("b", "b-request nearer-b"),
            (None, "loop"),
        ]
    )


def test_oversized_capture_is_split_across_rows_without_data_loss(
    spark, like_a_cluster
):
    rows = [("hot", "response", [])] + [
        (f"note{n}", "metadata", ["hot"]) for n in range(200)
    ]
    parts = assemble_captures(table(spark, rows, RECORD_SCHEMA)).collect()
    sizes = [len(part.metadata) for part in parts]
    assert sum(sizes) == 200 and max(sizes) < 100
    assert sum(part.response is not None for part in parts) == 1


def test_reads_third_party_files_and_reports_corrupt_file_name(spark, tmp_path):
    record = (
        b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Concurrent-To: <a>\r\n"
        b"WARC-Concurrent-To:\r\n <b>\r\ncontent-length: 3\r\n\r\n\xff\r\n\r\n\r\n"
    )
    (tmp_path / "plain.warc").write_bytes(record)
    (tmp_path / "whole.warc.gz").write_bytes(gzip.compress(record * 2))
    result_df = read_warc(spark, str(tmp_path)).select("concurrent_to", "payload")
    assert collect_tuples(result_df) == [(["<a>", "<b>"], b"\xff\r\n")] * 3
    # Deliberately truncate the record.
    (tmp_path / "cut.warc").write_bytes(record[:-6])
    with pytest.raises(Exception, match="cut.warc is not a sound WARC file"):
        read_warc(spark, str(tmp_path)).collect()


def test_empty_table(spark, tmp_path):
    assert (
        queries.archived_pages(spark, write_tables(tmp_path, {PAGES: []})).count() == 0
    )


def test_query_matches_sql(spark, sample_dir):
    result_df = queries.archived_pages(spark, sample_dir)
    assert_same_as_sql(result_df, queries.ARCHIVED_PAGES_SQL, sample_dir)
