"""Test the text file jobs against a line-by-line Python reference implementation."""

import gzip
import os
from random import Random

import pytest

from tallyfold.plans import activity_files
from tallyfold.session import session_settings
from tallyfold.sources.text import read_lines, stream_lines, with_line_positions
from tallyfold.streaming import activity_files as streams
from tests import awkward
from tests.support import (
    to_multiset,
    collect_tuples,
    jvm_hash,
    run_with_crash_after_each_write,
    write_text_files,
)

# All lines, including the malformed ones, are synthetic test data.
FILES = awkward.make_text_files(Random(4))
SAMPLE_LINES = [
    "c1\ts1\tu1\t5",
    "c1\ts1\tu2\t7",
    "c1\ts2\tu1\t9",
    "c1\ts2\tu3\t7",
    "c2\ts3\tu1\t100",
    "c2\ts3\tu4\t8",
    "c2\ts3\tu4\tx",
    "c3\ts4\tu5\t70\tignored",
]


def reference_parse_files(files):
    """Return accepted records and rejected lines, each with its file name and line number."""
    accepted, rejected = [], []
    for name in sorted(files):
        for line_number, line in enumerate(files[name], 1):
            fields = line.rstrip("\t").split("\t")
            if len(fields) < 4:
                rejected.append((name, line_number, line))
            else:
                accepted.append(
                    (name, line_number, *fields[:3], parse_count(fields[3]))
                )
    return accepted, rejected


def parse_count(text):
    digits = text.strip(" \x0b").lstrip("+-")
    is_valid = digits.isascii() and digits.isdigit() and -(2**31) <= int(text) < 2**31
    return int(text) if is_valid else None


def expected_city_totals(files):
    counts_by_city = {}
    for _, _, city, _, user, count in reference_parse_files(files)[0]:
        counts_by_city.setdefault(city, {})[user] = count or 0
    return [
        (city, len(user_counts), sum(user_counts.values()))
        for city, user_counts in counts_by_city.items()
    ]


def expected_city_report(files, baseline=70):
    rows = [
        (city, cnt)
        for city, _, total in expected_city_totals(files)
        for cnt in (total, baseline)
    ]
    return sorted(rows, key=lambda row: (jvm_hash(row[0]), -row[1], row[0]))


def expected_rejected_lines(files):
    return to_multiset(
        (name, line) for name, _, line in reference_parse_files(files)[1]
    )


@pytest.fixture
def inbox(tmp_path):
    return write_text_files(tmp_path / "inbox", FILES)


def test_city_report_on_small_file(spark, tmp_path):
    report_df = activity_files.city_report(
        spark, write_text_files(tmp_path, {"a": SAMPLE_LINES})
    )
    expected = [("c1", 70), ("c1", 23), ("c2", 100), ("c2", 70), ("c3", 70), ("c3", 70)]
    assert collect_tuples(report_df) == [
        (position, *row) for position, row in enumerate(expected, 1)
    ]


def test_city_report_across_multiple_splits(spark, like_a_cluster, inbox, tmp_path):
    report_df = activity_files.city_report(
        spark, inbox, -1, quarantine=f"{tmp_path}/rejected"
    )
    assert collect_tuples(report_df) == [
        (n, *row) for n, row in enumerate(expected_city_report(FILES, -1), 1)
    ]
    assert to_multiset(
        spark.read.parquet(f"{tmp_path}/rejected")
    ) == expected_rejected_lines(FILES)


def test_reads_gzip_files_and_crlf_line_endings(spark, tmp_path):
    (tmp_path / "a.tsv").write_bytes(b"c\ts\tu\t1\r\nc\ts\tv\t2")
    (tmp_path / "b.tsv.gz").write_bytes(gzip.compress(b"c\ts\tu\t30\nc\ts\tu\t40\n"))
    assert collect_tuples(
        activity_files.city_totals(spark, str(tmp_path), strict=True)
    ) == [("c", 42)]


@pytest.mark.parametrize("line", ["", "a\tb", "c1\ts1\tu2\t"])
def test_strict_mode_fails_on_missing_fields(spark, tmp_path, line):
    input_dir = write_text_files(tmp_path, {"a": [*SAMPLE_LINES, line]})
    with pytest.raises(Exception, match="fewer than 4 fields"):
        activity_files.city_report(spark, input_dir, strict=True)


def test_export_balances_files_and_overwrites_only_with_replace(spark, inbox, tmp_path):
    def export(**options):
        return activity_files.export_city_totals(
            spark,
            inbox,
            f"{tmp_path}/out",
            quarantine=f"{tmp_path}/rejected",
            **options,
        )

    expected = to_multiset(
        (f"({city},{count})",) for city, count in expected_city_report(FILES)
    )
    assert to_multiset(export(files=5)) == expected
    with pytest.raises(FileExistsError, match="already exists"):
        export()
    assert to_multiset(export(replace=True)) == expected
    line_counts = [
        file.read_bytes().count(b"\n") for file in (tmp_path / "out").glob("part-*")
    ]
    assert line_counts == [expected.total() // 2] * 2


def test_ingest_preserves_all_lines_and_positions(
    spark, like_a_cluster, inbox, tmp_path
):
    expected = [to_multiset(rows) for rows in reference_parse_files(FILES)]
    for _ in range(2):
        activity_files.ingest(spark, inbox, f"{tmp_path}/out")
        ingested_dfs = activity_files.read_ingested(spark, f"{tmp_path}/out")
        assert [to_multiset(df) for df in ingested_dfs] == expected


def test_line_positions_raise_if_splits_change(spark, inbox):
    positioned_df = with_line_positions(read_lines(spark, inbox))
    split_size_override = session_settings(
        spark, {"spark.sql.files.maxPartitionBytes": 4096}
    )
    with split_size_override, pytest.raises(Exception, match="cut differently"):
        positioned_df.collect()


def test_ingest_detects_changed_input(spark, inbox, tmp_path):
    activity_files.ingest(spark, inbox, f"{tmp_path}/out")
    write_text_files(tmp_path / "inbox", {"z": SAMPLE_LINES})
    with pytest.raises(FileExistsError):
        activity_files.ingest(spark, inbox, f"{tmp_path}/out")
    activity_files.ingest(spark, inbox, f"{tmp_path}/out", replace=True)
    accepted_df, _ = activity_files.read_ingested(spark, f"{tmp_path}/out")
    assert to_multiset(accepted_df) == to_multiset(
        reference_parse_files(FILES | {"z": SAMPLE_LINES})[0]
    )


def test_validation_finds_first_malformed_line_in_large_file(
    spark, like_a_cluster, tmp_path
):
    files = {
        "clean": SAMPLE_LINES,
        "faulty": SAMPLE_LINES * 200 + ["short", ""] + SAMPLE_LINES * 200 + ["a\tb"],
    }
    result_df = activity_files.validate(spark, write_text_files(tmp_path, files))
    expected = [
        ("clean", 8, 0, 1, 1, None, True),
        ("faulty", 3203, 3, 400, 400, 1601, False),
    ]
    assert to_multiset(result_df) == to_multiset(expected)


def test_incremental_load_reads_each_file_once_in_any_order(
    spark, like_a_cluster, tmp_path
):
    inbox = tmp_path / "inbox"
    output_dir = f"{tmp_path}/load"
    arrived_files = {}
    for names in (["a9.tsv", "a!.tsv"], ["B.tsv"], [], ["a10.tsv", "a 1+2%.tsv"]):
        new_files = {name: FILES[name] for name in names}
        arrived_files |= new_files
        lines_df = stream_lines(spark, write_text_files(inbox, new_files))
        streams.start_city_totals(lines_df, output_dir).awaitTermination()
        assert to_multiset(streams.read_city_totals(spark, output_dir)) == to_multiset(
            expected_city_totals(arrived_files)
        )
    line_counts = to_multiset((name, len(lines)) for name, lines in FILES.items())
    assert to_multiset(streams.loaded_files(spark, output_dir).read()) == line_counts
    assert to_multiset(
        streams.quarantine(spark, output_dir).read()
    ) == expected_rejected_lines(FILES)


def test_loads_file_with_old_modification_time(spark, tmp_path):
    inbox = tmp_path / "inbox"
    output_dir = f"{tmp_path}/load"
    write_text_files(inbox, {"new": ["c\ts\tu\t1"]})
    streams.start_city_totals(
        stream_lines(spark, str(inbox)), output_dir
    ).awaitTermination()
    write_text_files(inbox, {"archived": ["c\ts\tv\t2"]})
    os.utime(inbox / "archived", (10**9, 10**9))
    streams.start_city_totals(
        stream_lines(spark, str(inbox)), output_dir
    ).awaitTermination()
    assert collect_tuples(streams.read_city_totals(spark, output_dir)) == [("c", 2, 3)]


def test_streaming_report_updates_as_files_arrive(spark, tmp_path):
    inbox = tmp_path / "inbox"
    output_dir = f"{tmp_path}/stream"
    staging_dir = tmp_path / "waiting"
    write_text_files(staging_dir, FILES)
    lines_df = stream_lines(spark, write_text_files(inbox, {}))
    query = streams.start_city_report(
        lines_df, output_dir, baseline=5, interval="100 milliseconds"
    )
    try:
        arrived_files = {}
        for name in ("a9.tsv", "B.tsv"):
            (staging_dir / name).rename(inbox / name)
            arrived_files[name] = FILES[name]
            query.processAllAvailable()
            assert to_multiset(
                streams.city_report(spark, output_dir).read()
            ) == to_multiset(expected_city_report(arrived_files, 5))
    finally:
        query.stop()


@pytest.mark.parametrize(
    "start", [streams.start_city_totals, streams.start_city_report]
)
def test_streams_recover_from_crash_after_each_write(
    spark, inbox, tmp_path, monkeypatch, start
):
    lines_df = stream_lines(spark, inbox, maxFilesPerTrigger=3)
    output_dir = f"{tmp_path}/out"
    crash_count = run_with_crash_after_each_write(
        lambda: start(lines_df, output_dir).awaitTermination(), monkeypatch
    )
    assert crash_count >= 8
    assert to_multiset(streams.read_city_totals(spark, output_dir)) == to_multiset(
        expected_city_totals(FILES)
    )
    assert to_multiset(
        streams.quarantine(spark, output_dir).read()
    ) == expected_rejected_lines(FILES)
    if start is streams.start_city_report:
        assert to_multiset(
            streams.city_report(spark, output_dir).read()
        ) == to_multiset(expected_city_report(FILES))
    else:
        line_counts = to_multiset((name, len(lines)) for name, lines in FILES.items())
        assert (
            to_multiset(streams.loaded_files(spark, output_dir).read()) == line_counts
        )


def test_stream_reads_each_line_once(spark, inbox, tmp_path):
    query = streams.start_city_totals(stream_lines(spark, inbox), f"{tmp_path}/out")
    query.awaitTermination()
    input_row_count = sum(progress.numInputRows for progress in query.recentProgress)
    assert input_row_count == sum(map(len, FILES.values()))


def test_sql_totals_across_multiple_splits(spark, like_a_cluster, inbox):
    totals_df = activity_files.city_totals_in_sql(spark, inbox)
    assert to_multiset(totals_df) == to_multiset(
        (city, total) for city, _, total in expected_city_totals(FILES)
    )
    view_df = spark.sql(
        "SELECT city_id, school_id, user_id FROM activity ORDER BY line_order"
    )
    assert collect_tuples(view_df) == [
        record[2:5] for record in reference_parse_files(FILES)[0]
    ]
    with pytest.raises(Exception, match="fewer than 4 fields"):
        activity_files.city_totals_in_sql(spark, inbox, strict=True).collect()


def test_validation_includes_empty_file(spark, tmp_path):
    result_df = activity_files.validate(
        spark, write_text_files(tmp_path, {"a +%": [], "b": SAMPLE_LINES})
    )
    assert to_multiset(result_df) == to_multiset(
        [("a +%", 0, 0, 0, 0, None, True), ("b", 8, 0, 1, 1, None, True)]
    )


def test_existing_output_raises_before_input_is_read(spark, tmp_path):
    with pytest.raises(FileExistsError):
        activity_files.city_report(
            spark, f"{tmp_path}/absent", quarantine=str(tmp_path)
        )
    with pytest.raises(FileExistsError):
        activity_files.export_city_totals(spark, f"{tmp_path}/absent", str(tmp_path))
