"""Historical views of the activity feed's counts."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyfold.functions.columns import sum_or_zero
from tallyfold.functions.periods import DateRange, percent_change
from tallyfold.operators.latest import group_for_sort_aggregate, latest_per_key
from tallyfold.operators.runs import value_runs
from tallyfold.plans.feed import CITY_USER_KEYS, select_with_parsed_count


def daily_city_totals(reports: DataFrame) -> DataFrame:
    """Return each city's deduplicated end-of-day total for every day it received a report.

    Totals are running sums of per-user daily deltas. Both windows hold at most one row per
    calendar day in each partition, regardless of user or city skew.
    """
    counts = select_with_parsed_count(
        reports, *CITY_USER_KEYS, "received_at", "report_id"
    )
    latest_per_day = latest_per_key(
        counts.withColumn("received_day", F.col("received_at").cast("date")),
        [*CITY_USER_KEYS, "received_day"],
        ["received_at", "report_id"],
    )
    user_window = Window.partitionBy("user_id", "city_id").orderBy("received_day")
    daily_deltas = (
        latest_per_day.withColumn("replaced", F.lag("cnt_value").over(user_window))
        .groupBy("city_id", "received_day")
        .agg(
            F.count_if(F.col("replaced").isNull()).alias("new_users"),
            (F.sum("cnt_value") - sum_or_zero("replaced")).alias("total_change"),
        )
    )
    city_window = Window.partitionBy("city_id").orderBy("received_day")
    return daily_deltas.select(
        "city_id",
        "received_day",
        F.sum("new_users").over(city_window).alias("users"),
        F.sum("total_change").over(city_window).alias("total"),
        "total_change",
    )


def user_count_history(reports: DataFrame) -> DataFrame:
    """Return the intervals during which each user's school and count in a city were unchanged."""
    counts = select_with_parsed_count(
        reports, *CITY_USER_KEYS, "school_id", "report_id", "received_at"
    )
    runs = value_runs(
        counts, CITY_USER_KEYS, "report_id", ["school_id", "cnt_value"], "received_at"
    )
    return runs.withColumnRenamed("run_length", "report_count")


def activity_year_on_year(reports: DataFrame, period: DateRange) -> DataFrame:
    """Compare each city's deduplicated total for `period` with the prior year, by `reported_at`."""

    def get_latest_count(date_range: DateRange) -> Column:
        report = F.struct("reported_at", "report_id", "cnt_value")
        return F.max(F.when(date_range.contains("reported_at"), report))["cnt_value"]

    prior_period = period.year_earlier()
    # Reports outside both periods only keep their city in the output, so collapse them to one user.
    in_either_period = period.contains("reported_at") | prior_period.contains(
        "reported_at"
    )
    counts = select_with_parsed_count(
        reports, *CITY_USER_KEYS, "reported_at", "report_id"
    ).withColumn("user_id", F.when(in_either_period, F.col("user_id")))
    return (
        group_for_sort_aggregate(counts, CITY_USER_KEYS)
        .agg(
            get_latest_count(period).alias("current"),
            get_latest_count(prior_period).alias("previous"),
        )
        .groupBy("city_id")
        .agg(
            *(
                sum_or_zero(name).alias(f"{name}_sum")
                for name in ("current", "previous")
            )
        )
        .withColumn("growth_pct", percent_change("current_sum", "previous_sum"))
    )
