"""Tests for the physical layout of rows across partitions and files."""

from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tallyfold.functions.hashing import compute_bucket
from tallyfold.operators import layout
from tallyfold.plans.feed import export_bucketed_counts
from tallyfold.queries import layout as queries
from tallyfold.sources.tables import ACTIVITY_REPORTS, PEOPLE
from tests.support import (
    to_multiset,
    jvm_hash,
    get_executed_plan,
    measure_shuffle_bytes,
)


@pytest.mark.parametrize("buckets", [2, 7])
def test_partition_id_matches_hash_bucket(spark, awkward_dir, buckets):
    bucketed = layout.hash_bucket(
        ACTIVITY_REPORTS.read(spark, awkward_dir), "city_id", buckets
    )
    with_partition_id = bucketed.select("city_id", "bucket", F.spark_partition_id())
    for city, bucket, partition in with_partition_id.collect():
        assert bucket == partition == jvm_hash(city or "") % buckets


def test_hash_bucket_reduces_shuffle_bytes(spark, busy_feed_dir):
    bucketed = queries.hash_bucket(spark, busy_feed_dir)
    reports = ACTIVITY_REPORTS.read(spark, busy_feed_dir)
    baseline = reports.withColumn("bucket", compute_bucket("city_id", 2)).select(
        bucketed.columns
    )
    assert to_multiset(bucketed) == to_multiset(baseline)
    assert measure_shuffle_bytes(bucketed) < 0.65 * measure_shuffle_bytes(
        baseline.repartitionById(2, "bucket")
    )


def test_partition_profile_includes_empty_partitions(spark):
    df = spark.range(10).withColumn("key", F.nullif(F.col("id") % 3, F.lit(0)))
    partitioned = df.repartitionById(4, (F.col("id") % 2 * 3).cast("int"))
    expected = [(4, 0, 5, 3), (4, 1, 0, 0), (4, 2, 0, 0), (4, 3, 5, 3)]
    assert to_multiset(layout.partition_profile(partitioned, 4, "key")) == to_multiset(
        expected
    )


def test_partition_profile_shuffles_rows_before_aggregating(spark, awkward_dir):
    bucketed = layout.hash_bucket(
        ACTIVITY_REPORTS.read(spark, awkward_dir), "city_id", 64
    )
    profile = queries.partition_profile(spark, awkward_dir).filter(
        "partition_count = 64"
    )
    _, pre_shuffle_plan = get_executed_plan(profile).split(
        "Exchange shufflepartitionidpassthrough"
    )
    assert "Aggregate" not in pre_shuffle_plan.partition("FileScan")[0]
    assert to_multiset(profile) == to_multiset(
        layout.partition_profile(bucketed, 64, "city_id")
    )


def test_resize_coalesces_whole_partitions_and_preserves_rows(spark, sample_dir):
    rows = queries.resize_partitions(spark, sample_dir).collect()
    assert to_multiset(row[:4] for row in rows) == to_multiset(
        PEOPLE.read(spark, sample_dir)
    )
    partition_pairs = sorted(
        {(row.wide_partition, row.narrow_partition) for row in rows}
    )
    assert [wide for wide, _ in partition_pairs] == [0, 1, 2, 3, 4]
    assert {narrow for _, narrow in partition_pairs} == {0, 1}


@pytest.mark.parametrize("files", [2, 5])
def test_rebalance_distributes_all_rows_evenly_across_files(spark, awkward_dir, files):
    rows = queries.rebalance(spark, awkward_dir, files).collect()
    reports = ACTIVITY_REPORTS.read(spark, awkward_dir).collect()
    assert to_multiset(row[:5] for row in rows) == to_multiset(
        row[:5] for row in reports
    )
    rows_per_file = Counter(row.file_no for row in rows)
    assert sorted(rows_per_file) == list(range(files))
    assert max(rows_per_file.values()) - min(rows_per_file.values()) <= 3


def test_bucketed_export_preserves_row_order(
    spark, awkward_dir, like_a_cluster, tmp_path
):
    reports = ACTIVITY_REPORTS.read(spark, awkward_dir)
    target = tmp_path / "export"
    export_bucketed_counts(reports, str(target), 16)
    export_bucketed_counts(reports, str(target), 2, replace=True)

    bucket_dirs = sorted(target.glob("bucket=*"))
    assert [bucket_dir.name for bucket_dir in bucket_dirs] == ["bucket=0", "bucket=1"]
    for bucket_dir in bucket_dirs:
        files = sorted(Path(bucket_dir).glob("*.parquet"))
        positions = [
            pos
            for file in files
            for pos in pq.read_table(file)["bucket_pos"].to_pylist()
        ]
        assert len(files) > 1
        assert positions == list(range(1, len(positions) + 1))


def test_oversized_buckets_split_down_to_last_hash_bit(spark):
    keys = spark.createDataFrame(
        [("",), (None,), ("polygenelubricants",), ("a",)], "key string"
    )
    expected = [(2, 1, 1, 1), (2**32, 0, 2, 1), (2**32, 2**31, 1, 1)]
    assert to_multiset(layout.split_oversized_buckets(keys, "key")) == to_multiset(
        expected
    )
