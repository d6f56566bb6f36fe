"""Queries on key distribution, sorting, partitioning and bucketing."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfold.operators import key_profiles, layout, ordering
from tallyfold.plans import feed
from tallyfold.queries import duckdb_sql as sql
from tallyfold.session import make_scratch_path
from tallyfold.sources.outputs import write_balanced_files
from tallyfold.sources.tables import ACTIVITY_REPORTS, PEOPLE

KEY_COLUMNS = ("city_id", "school_id", "user_id")

_KEYS = """(SELECT unnest(['city_id', 'school_id', 'user_id']) AS key_column,
    unnest([city_id, school_id, user_id]) AS key_value FROM activity_reports)"""

HASH_BUCKET_SQL = f"""
SELECT report_id, city_id, user_id, cnt, {sql.bucket("city_id", 2)} AS bucket
FROM activity_reports"""


def hash_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hash-partition the reports by city into two partitions."""
    reports = ACTIVITY_REPORTS.read(spark, data_dir)[
        ["report_id", "city_id", "user_id", "cnt"]
    ]
    return layout.hash_bucket(reports, "city_id", cluster_by=["user_id"])


PARTITION_PROFILE_SQL = f"""
WITH layouts AS (SELECT unnest([2, 64]) AS partition_count),
placed AS (
    SELECT partition_count, {sql.bucket("city_id", "partition_count")} AS partition_no, size
    FROM layouts, (SELECT city_id, count(*) AS size FROM activity_reports GROUP BY city_id))
SELECT partition_count, partition_no, coalesce(sum(size), 0)::BIGINT AS row_count,
       count(size) AS key_count
FROM (SELECT partition_count, unnest(range(partition_count))::INTEGER AS partition_no FROM layouts)
LEFT JOIN placed USING (partition_count, partition_no)
GROUP BY ALL"""


def partition_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile partition sizes with the feed hash-partitioned by city into 2 and 64 partitions."""
    city_ids_df = ACTIVITY_REPORTS.read(spark, data_dir).select("city_id")
    profiles = (
        layout.partition_profile(
            layout.hash_bucket(city_ids_df, "city_id", num_partitions),
            num_partitions,
            "city_id",
        )
        for num_partitions in (2, 64)
    )
    return reduce(DataFrame.union, profiles)


SECONDARY_SORT_SQL = f"""
SELECT row_number() OVER (
           ORDER BY {sql.string_hash("city_id")} NULLS FIRST, cnt_value DESC, city_id) AS sort_pos,
       city_id, cnt_value
FROM {sql.REPORTS}"""


def secondary_sort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort all (city, count) pairs by city hash, then by count descending."""
    counts_df = feed.select_with_parsed_count(
        ACTIVITY_REPORTS.read(spark, data_dir), "city_id"
    )
    return ordering.secondary_sort(counts_df, "city_id", "cnt_value")


SORT_BY_COMPOSITE_KEY_SQL = f"""
SELECT row_number() OVER (
           ORDER BY {sql.string_hash("name")} NULLS FIRST, age DESC NULLS LAST, name, id
       ) AS sort_pos, *
FROM people"""


def sort_by_composite_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort all people by name hash, then by age descending."""
    return ordering.sort_by_composite_key(
        PEOPLE.read(spark, data_dir), "name", "age", ["id"]
    )


def resize_partitions(
    spark: SparkSession, data_dir: str, wide: int = 5, narrow: int = 2
) -> DataFrame:
    """Add each person's partition id after repartitioning to `wide` and coalescing to `narrow`."""
    return (
        PEOPLE.read(spark, data_dir)
        .transform(layout.resize_partitions, wide, shuffle=True)
        .withColumn("wide_partition", F.spark_partition_id())
        .transform(layout.resize_partitions, narrow, shuffle=False)
        .withColumn("narrow_partition", F.spark_partition_id())
    )


def rebalance(spark: SparkSession, data_dir: str, files: int = 2) -> DataFrame:
    """Write the feed to `files` evenly sized files and read it back with each row's source file."""
    reports = ACTIVITY_REPORTS.read(spark, data_dir).select(
        "report_id", *KEY_COLUMNS, "cnt"
    )
    return write_balanced_files(reports, make_scratch_path(spark, "rebalanced"), files)


KEY_SKEW_PROFILE_SQL = f"""
SELECT key_column, count(*) AS key_count,
       first(key_value ORDER BY size DESC, key_value NULLS LAST) AS top_key,
       max(size) AS top_rows, max(size) / sum(size) AS top_share,
       min(size) FILTER (place * 100 >= keys * 50) AS median_rows,
       min(size) FILTER (place * 100 >= keys * 99) AS p99_rows
FROM (SELECT key_column, key_value, count(*) AS size,
             row_number() OVER (PARTITION BY key_column ORDER BY count(*)) AS place,
             count(*) OVER (PARTITION BY key_column) AS keys
      FROM {_KEYS} GROUP BY key_column, key_value)
GROUP BY key_column"""


def key_skew_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the feed's key skew by city, school and user."""
    return key_profiles.key_skew_profile(
        ACTIVITY_REPORTS.read(spark, data_dir), KEY_COLUMNS
    )


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which cities, schools and users account for at least 0.5% of the feed."""
    return key_profiles.approx_hot_keys(
        ACTIVITY_REPORTS.read(spark, data_dir), KEY_COLUMNS
    )


HASH_COLLISIONS_SQL = f"""
SELECT *, count(*) OVER (PARTITION BY key_column, key_hash) AS group_size
FROM (SELECT *, {sql.string_hash("key_value")} AS key_hash
      FROM (SELECT DISTINCT * FROM {_KEYS} WHERE key_value IS NOT NULL))
QUALIFY group_size > 1"""


def hash_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find distinct ids with the same hash, which share a bucket regardless of bucket count."""
    return key_profiles.hash_collisions(
        ACTIVITY_REPORTS.read(spark, data_dir), KEY_COLUMNS
    )


OVERSIZED_BUCKET_SPLIT_SQL = f"""
WITH RECURSIVE hashes AS (
    SELECT coalesce({sql.string_hash("user_id")}, 0) + 4294967296 AS h, sum(size) AS size
    FROM (SELECT user_id, count(*) AS size FROM activity_reports GROUP BY user_id) GROUP BY h),
placed AS (
    SELECT h, size, 2::BIGINT AS modulus FROM hashes
    UNION ALL
    SELECT h, size, modulus * 2 FROM placed
    WINDOW bucket AS (PARTITION BY h % modulus)
    QUALIFY sum(size) OVER bucket * 100 > (SELECT count(*) FROM activity_reports)
        AND count(*) OVER bucket > 1)
SELECT modulus, h % modulus AS remainder, sum(size)::BIGINT AS row_count, count(*) AS hash_count
FROM (SELECT h, size, max(modulus) AS modulus FROM placed GROUP BY h, size)
GROUP BY ALL"""


def oversized_bucket_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split user hash buckets until each holds at most 1% of the feed or a single hash value."""
    return layout.split_oversized_buckets(
        ACTIVITY_REPORTS.read(spark, data_dir), "user_id"
    )


BUCKETED_SORTED_EXPORT_SQL = f"""
SELECT bucket,
       row_number() OVER (PARTITION BY bucket ORDER BY city_hash NULLS FIRST, cnt_value DESC,
                          city_id NULLS FIRST, user_id NULLS FIRST) AS bucket_pos,
       city_id, user_id, cnt_value AS last_count
FROM (SELECT *, {sql.string_hash("city_id")} AS city_hash, {sql.bucket("city_id", 16)} AS bucket
      FROM {sql.LAST_REPORTS})"""


def bucketed_sorted_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each user's latest count to 16 sorted buckets keyed by city and read them back."""
    reports = ACTIVITY_REPORTS.read(spark, data_dir)
    return feed.export_bucketed_counts(
        reports, make_scratch_path(spark, "bucketed-counts")
    )
