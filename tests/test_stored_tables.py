"""Tests for output tables: upserts, restarts, schema validation and overwrite protection."""

from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tallyfold.functions.periods import DateRange
from tallyfold.plans import loads, people_and_sales
from tallyfold.queries import duckdb_sql as sql
from tallyfold.queries.feed import LATEST_COUNTS_UPSERT_SQL
from tallyfold.queries.sales import (
    PEOPLE_AND_SALES_RUN_SQL,
    SALES_CORRECTIONS_UPSERT_SQL,
)
from tallyfold.sources.batches import BatchTable
from tallyfold.sources.outputs import write_table
from tallyfold.sources.tables import (
    ACTIVITY_REPORTS,
    PEOPLE,
    SALE_RECORDS,
    SchemaMismatch,
    inline_table,
)
from tests.support import assert_matches_sql, to_multiset, collect_tuples, write_tables

YEAR = DateRange.of_year(2015)


def sums_table(spark, table_dir):
    def sum_by_key(df):
        return df.groupBy("key").agg(F.sum("n").alias("n"))

    return BatchTable(spark, str(table_dir), "key bigint, n bigint", sum_by_key)


def one_row(spark, key=0):
    return inline_table(spark, [(key, 1)], "key bigint, n bigint")


def get_parquet_mtimes(table_dir):
    return {
        path: path.stat().st_mtime_ns for path in Path(table_dir).rglob("*.parquet")
    }


def test_replace_preserves_previous_output(spark, tmp_path):
    target = f"{tmp_path}/table"
    write_table(spark.range(1), target)
    failing_df = spark.range(1).select(
        F.raise_error("stopped by the test").cast("int").alias("id")
    )
    with pytest.raises(Exception, match="stopped by the test"):
        write_table(failing_df, target, replace=True)
    assert collect_tuples(spark.read.parquet(target)) == [(0,)]

    assert collect_tuples(write_table(spark.range(5, 6), target, replace=True)) == [
        (5,)
    ]
    (backup_dir,) = tmp_path.glob(".table-replaced-*")
    assert get_parquet_mtimes(backup_dir)


def test_add_is_idempotent_and_rejects_older_batches(spark, tmp_path):
    table = sums_table(spark, tmp_path)
    assert collect_tuples(table.read()) == []
    for batch_id in (0, 0, 1, 1):
        table.add(one_row(spark), batch_id)
    assert collect_tuples(table.read()) == [(0, 2)]
    with pytest.raises(ValueError, match="do not belong together"):
        table.add(one_row(spark), 0)


def test_uncommitted_batch_is_ignored(spark, tmp_path):
    table = sums_table(spark, tmp_path)
    table.add(one_row(spark), 0)
    uncommitted_writer = one_row(spark, 9).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    )
    uncommitted_writer.parquet(f"{tmp_path}/batches-00000001-00000001-stopped")
    assert collect_tuples(table.read()) == [(0, 1)]
    table.add(one_row(spark), 1)
    assert collect_tuples(table.read()) == [(0, 2)]


def test_compaction_merges_small_batches_without_rewriting_large_batch(spark, tmp_path):
    table = sums_table(spark, tmp_path)
    table.upsert(
        spark.range(50_000).select(
            F.xxhash64("id").alias("key"), F.col("id").alias("n")
        )
    )
    large_batch_files = set(table.read().inputFiles())
    for _ in range(9):
        table.upsert(one_row(spark))

    active_files = set(table.read().inputFiles())
    active_dirs = {Path(file).parent.name for file in active_files}
    unused_dirs = {Path(path).name for path in table.unused_folders()}
    assert large_batch_files < active_files
    assert len(active_dirs) <= 4
    assert unused_dirs and not unused_dirs & active_dirs
    assert collect_tuples(table.read().filter("key = 0")) == [(0, 9)]


def test_upsert_counts_is_idempotent_and_order_independent(
    spark, awkward_dir, tmp_path
):
    batches = list(
        loads.split_into_yearly_batches(
            ACTIVITY_REPORTS.read(spark, awkward_dir), "received_at"
        )
    )
    for batch_index in (2, 0, 1, 0):
        loads.upsert_counts(batches[batch_index], str(tmp_path))
    stored = loads.current_counts_table(spark, str(tmp_path)).read()
    assert_matches_sql(stored, LATEST_COUNTS_UPSERT_SQL, awkward_dir)


def test_upsert_sales_is_idempotent_and_order_independent(spark, awkward_dir, tmp_path):
    batches = list(
        loads.split_into_yearly_batches(
            SALE_RECORDS.read(spark, awkward_dir), "booked_at"
        )
    )
    for batch_index in (1, 2, 2, 0):
        loads.upsert_sales(batches[batch_index], str(tmp_path))
    stored = loads.current_sales_table(spark, str(tmp_path)).read()
    assert_matches_sql(stored, SALES_CORRECTIONS_UPSERT_SQL, awkward_dir)


def test_sales_load_preserves_rows_and_is_idempotent(spark, awkward_dir, tmp_path):
    target = tmp_path / "sales"
    loads.load_sales(spark, awkward_dir, str(target))
    dated, undated = loads.read_loaded_sales(spark, str(target))
    sales_sql = f"(SELECT * EXCLUDE (amount, rebate) FROM {sql.SALES})"
    dated_sql = f"SELECT *, year(sale_day)::INT AS sale_year FROM {sales_sql} WHERE sale_day NOTNULL"
    assert_matches_sql(dated, dated_sql, awkward_dir)
    undated_sql = f"SELECT * EXCLUDE sale_day FROM {sales_sql} WHERE sale_day IS NULL"
    assert_matches_sql(undated, undated_sql, awkward_dir)
    assert (target / "outcome=dated" / "sale_year=2015").is_dir()

    original_mtimes = get_parquet_mtimes(target)
    loads.load_sales(spark, awkward_dir, str(target))
    assert get_parquet_mtimes(target) == original_mtimes


def test_schema_mismatch_fails_before_writing(spark, awkward_dir, tmp_path):
    data_dir = write_tables(tmp_path / "data", {PEOPLE: []})
    sales_df = SALE_RECORDS.read(spark, awkward_dir).drop("state")
    sales_df.withColumn("sales", F.lit("1")).write.parquet(SALE_RECORDS.path(data_dir))
    with pytest.raises(SchemaMismatch, match="sales is string .* state is missing"):
        people_and_sales.run(spark, data_dir, f"{tmp_path}/out", YEAR)
    with pytest.raises(SchemaMismatch):
        loads.load_sales(spark, data_dir, f"{tmp_path}/out")
    assert not (tmp_path / "out").exists()


def test_failed_run_resumes_from_incomplete_output(
    spark, awkward_dir, tmp_path, monkeypatch
):
    original_write = DataFrameWriter.parquet

    def fail_on_third_output(writer, path):
        original_write(writer, path)
        if "people_filter_expression" in path:
            raise ConnectionError("stopped by the test")

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(DataFrameWriter, "parquet", fail_on_third_output)
        people_and_sales.run(spark, awkward_dir, str(tmp_path), YEAR)
    assert not (tmp_path / "people_filter_expression").exists()
    original_mtimes = get_parquet_mtimes(tmp_path / "people_enrichment")

    row_counts = people_and_sales.run(spark, awkward_dir, str(tmp_path), YEAR)
    assert_matches_sql(row_counts, PEOPLE_AND_SALES_RUN_SQL, awkward_dir)
    assert get_parquet_mtimes(tmp_path / "people_enrichment") == original_mtimes
    with pytest.raises(FileExistsError):
        people_and_sales.run(spark, awkward_dir, str(tmp_path), YEAR, threshold=3)


def test_people_and_sales_pipeline_end_to_end(spark, tmp_path):
    # The people and companies are synthetic.
    people_rows = [
        (1, "林小禾", "北岭 河口 东桥", 24),
        (2, "林禾", "北岭 河口 西桥", 36),
    ]
    amounts = {"2014-01-02": 1000.0, "2014-02-01": 2000.0, "2015-01-11": 6000.0}
    amounts |= {"2015-02-18": 4200.0, "2015-01-01": 999.0, "2015-12-31": 999.0}
    sales_rows = [
        (sale_id, "Desk Co", amount, 0.0, "XA", day, datetime(2016, 1, 1))
        for sale_id, (day, amount) in enumerate(amounts.items())
    ]
    data_dir = write_tables(
        tmp_path / "data", {PEOPLE: people_rows, SALE_RECORDS: sales_rows}
    )
    people_and_sales.run(spark, data_dir, f"{tmp_path}/out", YEAR)

    def read_output(name):
        return collect_tuples(spark.read.parquet(f"{tmp_path}/out/{name}"))

    assert read_output("people_enrichment") == [
        (*people_rows[0], ["北岭", "河口", "东桥"], 3)
    ]
    assert read_output("people_long_names_sql") == [("林小禾", 3)]
    assert read_output("people_filter_expression") == [people_rows[0]]
    assert to_multiset(read_output("sales_year_on_year")) == to_multiset([(240.0,)])
