"""Approximate aggregations over the activity feed using mergeable sketches."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyfold.plans.feed import current_counts
from tallyfold.session import materialize, session_settings
from tallyfold.sources.outputs import write_table

# HLL sketches with 2^14 registers take at most 16 KB and have a standard error of about 0.8%.
_SKETCH_BITS = 14
# By default a task falls back to sort-based aggregation at 128 sketches. 4096 fit in 64 MB.
_SKETCH_AGG_SETTINGS = {
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": 4096
}
_RANK_ERROR = 0.001


def approx_users_per_city(reports: DataFrame) -> DataFrame:
    """Return each city's row count and approximate distinct user count, excluding null user ids."""
    estimates = reports.groupBy("city_id").agg(
        F.count("*").alias("row_count"),
        F.hll_sketch_estimate(_user_sketch()).alias("approx_users"),
    )
    with session_settings(reports.sparkSession, _SKETCH_AGG_SETTINGS):
        return materialize(estimates)


def store_monthly_user_sketches(
    reports: DataFrame, target: str, *, replace: bool = False
) -> DataFrame:
    """Write and return one bounded-size `users` HLL sketch per city and arrival `month`."""
    month = F.trunc(F.col("received_at").cast("date"), "month")
    sketches = (
        reports.filter(F.col("user_id").isNotNull())
        .groupBy("city_id", month.alias("month"))
        .agg(_user_sketch().alias("users"))
    )
    with session_settings(reports.sparkSession, _SKETCH_AGG_SETTINGS):
        return write_table(sketches, target, replace=replace)


def yearly_users(sketches: DataFrame) -> DataFrame:
    """Estimate each city's yearly and cumulative distinct users by merging monthly sketches."""
    yearly_sketches = sketches.groupBy(
        "city_id", F.year("month").alias("received_year")
    ).agg(F.hll_union_agg("users").alias("users"))
    cumulative = F.hll_union_agg("users").over(
        Window.partitionBy("city_id").orderBy("received_year")
    )
    return yearly_sketches.select(
        "city_id",
        "received_year",
        F.hll_sketch_estimate("users").alias("year_users"),
        F.hll_sketch_estimate(cumulative).alias("users_to_date"),
    )


def approx_count_quantiles(reports: DataFrame) -> DataFrame:
    """Estimate the median, p90 and p99 of each city's current counts, within 0.1% rank error."""
    quantiles = F.percentile_approx("cnt_value", [0.5, 0.9, 0.99], int(1 / _RANK_ERROR))
    return (
        current_counts(reports)
        .groupBy("city_id")
        .agg(
            F.count("*").alias("users"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(("p50", "p90", "p99"))
            ),
        )
    )


def _user_sketch() -> Column:
    # Hash the id first: the sketch ignores the empty string, which is a valid user id.
    user_hash = F.when(F.col("user_id").isNotNull(), F.xxhash64("user_id"))
    return F.hll_sketch_agg(user_hash, _SKETCH_BITS)
