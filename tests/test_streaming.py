"""Test that streams match batch results regardless of micro-batch boundaries or restarts."""

import shutil
from datetime import datetime
from random import Random

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tallyfold import cli
from tallyfold.queries import streams as expected
from tallyfold.queries.sales import YEAR_2015
from tallyfold.session import session_settings
from tallyfold.sources.tables import (
    ACTIVITY_REPORTS,
    PEOPLE,
    SALE_RECORDS,
    SchemaMismatch,
)
from tallyfold.streaming import feed, people, sales
from tallyfold.streaming.totals import LatestTotals
from tests import awkward
from tests.support import (
    assert_matches_sql,
    to_multiset,
    run_with_crash_after_each_write,
    write_rows,
    write_tables,
)

STREAMS = {
    "ingest": (
        ACTIVITY_REPORTS,
        feed.start_report_ingest,
        feed.read_ingested_reports,
        expected.STREAM_REPORT_INGEST_SQL,
    ),
    "city totals": (
        ACTIVITY_REPORTS,
        feed.start_city_totals,
        feed.read_city_totals,
        expected.STREAM_CITY_TOTALS_SQL,
    ),
    "daily totals": (
        ACTIVITY_REPORTS,
        feed.start_daily_city_totals,
        feed.read_daily_city_totals,
        expected.STREAM_DAILY_CITY_TOTALS_SQL,
    ),
    "enrichment": (
        PEOPLE,
        people.start_enrichment,
        people.read_enriched,
        expected.STREAM_PEOPLE_ENRICHMENT_SQL,
    ),
    "growth": (
        SALE_RECORDS,
        lambda stream_df, output_dir: sales.start_state_growth(
            stream_df, output_dir, YEAR_2015
        ),
        sales.read_state_growth,
        expected.STREAM_YEAR_ON_YEAR_SQL,
    ),
}


@pytest.mark.parametrize("name", STREAMS)
def test_stream_matches_sql_after_each_out_of_order_batch(
    spark, like_a_cluster, tmp_path, name
):
    table, start_stream, read_output, expected_sql = STREAMS[name]
    data_dir = f"{tmp_path}/data"
    output_dir = f"{tmp_path}/out"
    rows = awkward.make_tables()[table]
    for batch_index in range(3):
        write_rows(
            f"{table.path(data_dir)}/{batch_index}.parquet", table, rows[batch_index::3]
        )
        start_stream(table.stream(spark, data_dir), output_dir).awaitTermination()
        assert_matches_sql(read_output(spark, output_dir), expected_sql, data_dir)


@pytest.mark.parametrize("name", ["city totals", "daily totals", "growth"])
def test_stream_recovers_from_crash_after_each_write(
    spark, tmp_path, monkeypatch, name
):
    table, start_stream, read_output, expected_sql = STREAMS[name]
    data_dir = write_tables(
        tmp_path / "data", {table: awkward.make_tables()[table]}, files=2
    )
    stream_df = table.stream(spark, data_dir, maxFilesPerTrigger=1)
    output_dir = f"{tmp_path}/out"
    crash_count = run_with_crash_after_each_write(
        lambda: start_stream(stream_df, output_dir).awaitTermination(), monkeypatch
    )
    assert crash_count >= 4
    assert_matches_sql(read_output(spark, output_dir), expected_sql, data_dir)


def test_ingest_writes_no_duplicates_after_repeated_crashes(
    spark, tmp_path, monkeypatch
):
    table, start_stream, read_output, expected_sql = STREAMS["ingest"]
    data_dir = write_tables(
        tmp_path / "data", {table: awkward.make_tables()[table]}, files=2
    )
    original_write = DataFrameWriter.parquet
    crash_paths = []

    def write_then_crash(writer, path):
        original_write(writer, path)
        if len(crash_paths) < 8:
            crash_paths.append(path)
            raise ConnectionError("stopped by the test")

    monkeypatch.setattr(DataFrameWriter, "parquet", write_then_crash)
    while True:
        stream_df = table.stream(spark, data_dir, maxFilesPerTrigger=1)
        try:
            start_stream(stream_df, f"{tmp_path}/out").awaitTermination()
            break
        except StreamingQueryException as error:
            assert "stopped by the test" in str(error)
    assert len(crash_paths) >= 4
    assert_matches_sql(read_output(spark, f"{tmp_path}/out"), expected_sql, data_dir)


def test_missing_or_mismatched_checkpoint_is_rejected(spark, awkward_dir, tmp_path):
    reports = ACTIVITY_REPORTS.stream(spark, awkward_dir)
    for name in ("own", "other"):
        feed.start_city_totals(reports, f"{tmp_path}/{name}").awaitTermination()
    for name in ("lost", "foreign"):
        shutil.copytree(
            tmp_path / "own", tmp_path / name, ignore=lambda *_: ["checkpoint"]
        )
    for name in ("foreign", "no tables"):
        shutil.copytree(tmp_path / "other/checkpoint", tmp_path / name / "checkpoint")
    original_files = sorted(tmp_path.rglob("*"))
    for name in ("lost", "foreign", "no tables"):
        with pytest.raises(ValueError, match="not written with the checkpoint"):
            feed.start_city_totals(reports, f"{tmp_path}/{name}")
    assert sorted(tmp_path.rglob("*")) == original_files


@pytest.mark.parametrize(
    "command", ["upsert-counts", "upsert-sales", "stream-city-totals"]
)
def test_misnamed_column_fails_before_writing(spark, awkward_dir, tmp_path, command):
    for table in (ACTIVITY_REPORTS, SALE_RECORDS):
        df = table.read(spark, awkward_dir).withColumnsRenamed(
            {"cnt": "count", "sales": "sum"}
        )
        df.write.parquet(table.path(str(tmp_path)))
    with pytest.raises(SchemaMismatch, match="is missing"):
        cli.main([command, "--data", str(tmp_path), "--output", f"{tmp_path}/out"])
    assert not (tmp_path / "out").exists()


def test_small_batch_avoids_full_state_scan(spark, tmp_path):
    def make_batch(num_keys, version):
        ids = spark.range(num_keys, numPartitions=1)
        return ids.selectExpr("id", "id % 2 AS half", f"{version}L AS version")

    def record_scanned_rows(state_df, batch_df):
        matched_df = original_lookup(state_df, batch_df)
        matched_df.collect()
        scan = matched_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        rows_scanned.append(scan.metrics().apply("numOutputRows").value())
        return matched_df

    column_args = {
        "keys": ["id"],
        "order_by": ["version"],
        "group_by": ["half"],
        "measures": ["version"],
    }
    totals = LatestTotals(
        spark, str(tmp_path), "id bigint, half bigint, version bigint", **column_args
    )
    rows_scanned, original_lookup, totals._touched = (
        [],
        totals._touched,
        record_scanned_rows,
    )
    settings = {"spark.sql.shuffle.partitions": 1, "spark.sql.adaptive.enabled": False}
    with session_settings(spark, settings):
        totals.apply(make_batch(1_000_000, 1), 0)
        for batch_id, num_keys in enumerate((3, 500, 5000), 1):
            totals.apply(make_batch(num_keys, 2), batch_id)
    assert rows_scanned[0] <= 60_000
    assert to_multiset(totals.read()) == to_multiset(
        (half, 500_000, 502_500) for half in (0, 1)
    )


def test_past_month_partitions_are_not_read_or_rewritten(spark, tmp_path):
    def ingest_report(report_id, month):
        timestamp = datetime(2015, month, 15)
        row = (report_id, "c", "s", "u", str(report_id), timestamp, timestamp)
        write_rows(
            f"{ACTIVITY_REPORTS.path(str(tmp_path))}/{report_id}",
            ACTIVITY_REPORTS,
            [row],
        )
        reports = ACTIVITY_REPORTS.stream(spark, str(tmp_path))
        feed.start_daily_city_totals(reports, f"{tmp_path}/out").awaitTermination()

    ingest_report(1, month=1)
    (january_file,) = (tmp_path / "out/latest/period=2015-01-01").rglob("*.parquet")
    # Corrupt the file so that any batch or compaction that reads it fails.
    january_file.write_bytes(b"unreadable")
    for report_id in (2, 3, 4):
        ingest_report(report_id, month=3)
    totals = feed.read_daily_city_totals(spark, f"{tmp_path}/out")
    assert to_multiset(totals.select(F.month("report_day"), "total")) == to_multiset(
        [(1, 1), (3, 4)]
    )


def test_out_of_window_reports_are_quarantined_unchanged(spark, tmp_path):
    rows = awkward.make_reports(Random(5))
    data_dir = write_tables(tmp_path / "data", {ACTIVITY_REPORTS: rows}, files=2)
    reports = ACTIVITY_REPORTS.stream(spark, data_dir, maxFilesPerTrigger=1)
    feed.start_daily_city_totals(reports, f"{tmp_path}/out").awaitTermination()
    expected_sql = """SELECT * FROM activity_reports WHERE reported_at IS NULL
        OR epoch_us(received_at) - epoch_us(reported_at) NOT BETWEEN -86400e6 AND 7 * 86400e6"""
    assert_matches_sql(
        feed.out_of_window_reports(spark, f"{tmp_path}/out").read(),
        expected_sql,
        data_dir,
    )


def test_stream_cannot_resume_with_different_period(spark, awkward_dir, tmp_path):
    sales_df = SALE_RECORDS.stream(spark, awkward_dir)
    sales.start_state_growth(sales_df, str(tmp_path), YEAR_2015).awaitTermination()
    with pytest.raises(ValueError, match="cannot go on"):
        sales.start_state_growth(sales_df, str(tmp_path), YEAR_2015.year_earlier())


def test_orphaned_task_output_does_not_create_duplicates(spark, awkward_dir, tmp_path):
    reports = ACTIVITY_REPORTS.stream(spark, awkward_dir)
    feed.start_report_ingest(reports, f"{tmp_path}/other").awaitTermination()
    # Spark stages a completed task's output here until the whole job commits.
    orphaned_task_dir = (
        tmp_path / "out/reports/_temporary/0/task_202001010000_0001_m_000000"
    )
    shutil.copytree(tmp_path / "other/reports", orphaned_task_dir)

    feed.start_report_ingest(reports, f"{tmp_path}/out").awaitTermination()
    stored = feed.read_ingested_reports(spark, f"{tmp_path}/out")
    assert_matches_sql(stored, expected.STREAM_REPORT_INGEST_SQL, awkward_dir)
