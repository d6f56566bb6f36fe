"""Current totals from the live feed of activity reports.

Each report holds a user's count in a city and supersedes the previous one, ordered by `report_id`.
Rows sharing a `report_id` are redelivered duplicates. Unparseable counts are treated as 0, ids are
matched exactly, and null is treated as a distinct id.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfold.functions.casts import count_or_zero
from tallyfold.functions.hashing import compute_bucket, string_hash
from tallyfold.operators.joins import join_on_keys
from tallyfold.operators.latest import latest_per_key, sum_latest_per_key
from tallyfold.operators.ordering import number_rows, rank_per_group, top_per_group
from tallyfold.plans.activity_files import parse_activity
from tallyfold.session import materialize
from tallyfold.sources.outputs import write_table

CITY_USER_KEYS = ("city_id", "user_id")


def select_with_parsed_count(reports: DataFrame, *columns: str) -> DataFrame:
    """Select `columns` along with the count parsed as the integer `cnt_value`."""
    return reports.select(*columns, count_or_zero("cnt").alias("cnt_value"))


def is_late(hours: int = 24) -> Column:
    """Return whether a report arrived more than `hours` after its event time; false if unknown."""
    deadline = F.col("reported_at") + F.make_dt_interval(hours=F.lit(hours))
    return F.coalesce(F.col("received_at") > deadline, F.lit(False))


def current_counts(reports: DataFrame, *columns: str) -> DataFrame:
    """Return the latest report's `report_id`, `cnt_value` and `columns` per city and user."""
    counts = select_with_parsed_count(reports, *CITY_USER_KEYS, "report_id", *columns)
    return latest_per_key(counts, CITY_USER_KEYS, ["report_id"])


def city_totals(reports: DataFrame) -> DataFrame:
    """Return `users` and `total` per city, using each user's latest report."""
    counts = select_with_parsed_count(reports, *CITY_USER_KEYS, "report_id")
    totals = sum_latest_per_key(
        counts, ["city_id"], "user_id", "cnt_value", ["report_id"]
    )
    return totals.withColumnRenamed("keys", "users")


def merged_city_totals(lines: DataFrame, reports: DataFrame) -> DataFrame:
    """Compute city totals over archived text lines and the feed, with the feed taking precedence.

    `lines` has `file_name`, `line_no` and `line`. `replaced_users` counts users in both sources.
    """
    records = parse_activity(lines).filter(~F.col("is_short"))
    archived = records.select(
        *CITY_USER_KEYS,
        F.lit(False).alias("from_feed"),
        "file_name",
        F.col("line_no").alias("sequence"),
        F.coalesce("cnt", F.lit(0)).alias("cnt_value"),
    )
    live = select_with_parsed_count(
        reports, *CITY_USER_KEYS, "report_id"
    ).withColumnRenamed("report_id", "sequence")
    combined = archived.unionByName(
        live.withColumn("from_feed", F.lit(True)), allowMissingColumns=True
    )
    latest = latest_per_key(
        combined,
        CITY_USER_KEYS,
        ["from_feed", "file_name", "sequence"],
        in_archive=F.bool_or(~F.col("from_feed")),
    )
    return latest.groupBy("city_id").agg(
        F.count("*").alias("users"),
        F.count_if(F.col("from_feed") & F.col("in_archive")).alias("replaced_users"),
        F.sum("cnt_value").alias("total"),
    )


def school_totals_ranked(reports: DataFrame) -> DataFrame:
    """Rank each city's schools by total, attributing users to the school in their latest report."""
    schools = materialize(
        current_counts(reports, "school_id")
        .groupBy("city_id", "school_id")
        .agg(F.count("*").alias("users"), F.sum("cnt_value").alias("total"))
    )
    ranked = rank_per_group(
        schools, ["city_id"], "total", "school_id", city_total=F.sum("total")
    )
    share_pct = F.try_divide("total", "city_total") * 100
    return ranked.select(*schools.columns, share_pct.alias("share_pct"), "place")


def totals_by_level(reports: DataFrame) -> DataFrame:
    """Compute school, city and overall totals, deduplicating users at each grain.

    A user who changed schools counts at each one but once in the city, so totals are not additive.
    """
    keys = ["city_id", "school_id", "user_id"]
    latest = latest_per_key(
        select_with_parsed_count(reports, *keys, "report_id"), keys, ["report_id"]
    )
    grain = (
        F.when(F.grouping("city_id") == 1, "all")
        .when(F.grouping("school_id") == 1, "city")
        .otherwise("school")
    )
    return (
        latest.groupingSets([keys, ["city_id", "user_id"], ["user_id"]], *keys)
        .agg(
            grain.alias("grain"), F.max_by("cnt_value", "report_id").alias("last_count")
        )
        .groupBy("grain", "city_id", "school_id")
        .agg(F.count("*").alias("users"), F.sum("last_count").alias("total"))
    )


def top_users_per_city(reports: DataFrame, limit: int = 10) -> DataFrame:
    """Return each city's top `limit` users by current count, along with the full city total."""
    counts = current_counts(reports).select(
        *CITY_USER_KEYS, F.col("cnt_value").alias("last_count")
    )
    order_by = [F.desc("last_count"), F.asc_nulls_last("user_id")]
    top_users = top_per_group(counts, ["city_id"], order_by, limit)
    totals = counts.groupBy("city_id").agg(F.sum("last_count").alias("city_total"))
    return join_on_keys(top_users, totals, ["city_id"]).select(
        "city_id", "place", "user_id", "last_count", "city_total"
    )


def export_bucketed_counts(
    reports: DataFrame, target: str, num_buckets: int = 16, *, replace: bool = False
) -> DataFrame:
    """Write current counts partitioned by city hash bucket, and read them back.

    `bucket_pos` numbers the rows in a bucket by city hash, then by count descending. A large
    bucket is written by multiple tasks; reading its files in name order preserves the row order.
    """
    counts = current_counts(reports).select(
        compute_bucket("city_id", num_buckets).alias("bucket"),
        string_hash("city_id").alias("city_hash"),
        *CITY_USER_KEYS,
        F.col("cnt_value").alias("last_count"),
    )
    order_by = ["bucket", "city_hash", F.desc("last_count"), *CITY_USER_KEYS]
    numbered = number_rows(counts, order_by, "position")
    # Safe to broadcast: one row per bucket, regardless of feed size.
    bucket_starts = numbered.groupBy("bucket").agg(F.min("position").alias("start"))
    bucket_pos = (F.col("position") - F.col("start") + 1).alias("bucket_pos")
    output_df = (
        numbered.join(F.broadcast(bucket_starts), "bucket")
        .select("bucket", bucket_pos, *CITY_USER_KEYS, "last_count")
        .sortWithinPartitions("bucket", "bucket_pos")
    )
    return write_table(output_df, target, partition_by=["bucket"], replace=replace)
