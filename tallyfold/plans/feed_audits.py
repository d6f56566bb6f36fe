"""Data quality audits for the deduplicated totals of the activity feed."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyfold.functions.casts import coerce_int
from tallyfold.functions.columns import sum_or_zero
from tallyfold.functions.text import ASCII_SPACE, lower
from tallyfold.operators.components import connected_components
from tallyfold.operators.joins import join_on_keys
from tallyfold.operators.latest import latest_per_key
from tallyfold.operators.skew import with_group_aggregates
from tallyfold.plans.feed import (
    CITY_USER_KEYS,
    city_totals,
    select_with_parsed_count,
    current_counts,
    is_late,
)
from tallyfold.session import materialize

_SECONDS_PER_DAY = 86_400


def overcount_audit(reports: DataFrame) -> DataFrame:
    """Compare each city's deduplicated total with the plain and distinct sums mistaken for it.

    `erased_users` counts users whose valid count was superseded by an unparseable one. The feed
    is scanned once and reduced to one row per report, then grouped by user and by value.
    """
    per_report = reports.groupBy(
        *CITY_USER_KEYS, "report_id", coerce_int("cnt").alias("value")
    ).count()
    city = F.col("city_id")
    user = F.col("user_id")
    value = F.col("value")
    aggregated = per_report.groupingSets(
        [[city, user], [city, value]], city, user, value
    ).agg(
        (F.grouping(user) == 0).alias("is_user"),
        F.sum("count").alias("rows"),
        F.count("*").alias("reports"),
        F.sum(value * F.col("count")).alias("all_counts"),
        F.max_by(value, "report_id").alias("last_count"),
    )

    def sum_over_users(column: str) -> Column:
        return sum_or_zero(F.when(F.col("is_user"), F.col(column)))

    is_erased = (
        F.col("is_user")
        & F.col("last_count").isNull()
        & F.col("all_counts").isNotNull()
    )
    audit = aggregated.groupBy(city).agg(
        sum_over_users("rows").alias("row_count"),
        sum_over_users("reports").alias("report_count"),
        sum_over_users("all_counts").alias("plain_sum"),
        sum_over_users("last_count").alias("latest_sum"),
        sum_or_zero(value).alias("distinct_sum"),
        F.count_if(is_erased).alias("erased_users"),
    )
    return audit.select(
        "city_id",
        "row_count",
        "report_count",
        "plain_sum",
        "distinct_sum",
        "latest_sum",
        "erased_users",
    )


def late_report_impact(reports: DataFrame) -> DataFrame:
    """Compare each city's total by arrival order with its total by event time (device clock)."""
    per_user = latest_per_key(
        select_with_parsed_count(reports, *CITY_USER_KEYS, "reported_at", "report_id"),
        CITY_USER_KEYS,
        ["reported_at", "report_id"],
        last_arrival=F.max("report_id"),
        arrival_count=F.max_by("cnt_value", "report_id"),
    )
    totals = per_user.groupBy("city_id").agg(
        F.sum("arrival_count").alias("arrival_total"),
        F.sum("cnt_value").alias("event_total"),
        F.count_if(F.col("report_id") != F.col("last_arrival")).alias("affected_users"),
    )
    late_counts = (
        reports.filter(is_late())
        .groupBy("city_id")
        .agg(F.count_distinct("report_id").alias("late_reports"))
    )
    return join_on_keys(totals, late_counts, ["city_id"], "left").fillna(
        {"late_reports": 0}
    )


def report_delay_profile(reports: DataFrame) -> DataFrame:
    """Return the report count and cumulative share per `days_late`, rounded up to whole days.

    Use this to assess an allowed-lateness threshold. Negative delays are clamped to 0 days, and
    reports with a null `reported_at` are excluded.
    """
    delay_seconds = (F.col("received_at") - F.col("reported_at")).cast("decimal(20, 6)")
    days_late = F.greatest(
        F.ceil(delay_seconds / _SECONDS_PER_DAY).cast("int"), F.lit(0)
    )
    delays = (
        reports.filter(F.col("reported_at").isNotNull())
        .groupBy(days_late.alias("days_late"))
        .agg(F.count_distinct("report_id").alias("reports"))
    )
    # The unpartitioned window is small: one row per `days_late` value, not per report.
    running_total = F.sum("reports").over(Window.orderBy("days_late"))
    return delays.withColumn(
        "share_in_time", running_total / F.sum("reports").over(Window.partitionBy())
    )


def find_city_id_variants(reports: DataFrame) -> DataFrame:
    """Return city ids that are variants of a canonical `main_id`, with their users and totals.

    Ids are matched exactly, so one sent with padding or different casing counts as a separate city.
    The canonical id is the variant with the most users, with ties broken by the smallest id.
    """
    totals = materialize(city_totals(reports.filter(F.col("city_id").isNotNull())))
    normalized = totals.withColumn(
        "plain_id", lower(F.trim("city_id", F.lit(ASCII_SPACE)))
    )
    canonical_id = F.min_by("city_id", F.struct(-F.col("users"), "city_id"))
    return (
        with_group_aggregates(normalized, ["plain_id"], main_id=canonical_id)
        .filter(F.col("city_id") != F.col("main_id"))
        .select("city_id", "main_id", "users", "total")
    )


def users_in_several_cities(reports: DataFrame) -> DataFrame:
    """Return users counted in multiple cities, with their stale total in previous cities."""
    valid_reports = reports.filter((F.col("user_id") != "") & (F.col("city_id") != ""))
    return (
        current_counts(valid_reports)
        .groupBy("user_id")
        .agg(
            F.sort_array(F.collect_list("city_id")).alias("cities"),
            F.max_by("city_id", "report_id").alias("current_city"),
            (F.sum("cnt_value") - F.max_by("cnt_value", "report_id")).alias(
                "stale_total"
            ),
        )
        .filter(F.size("cities") > 1)
    )


def linked_school_groups(reports: DataFrame) -> DataFrame:
    """Group schools into connected components based on shared users.

    Each user belongs to one component, so deduplicated totals are additive across components.
    Linking a user's schools to the one with the smallest id, rather than pairwise, gives the same
    components with only one edge per user and school.
    """
    valid_reports = reports.filter(
        (F.col("user_id") != "") & (F.col("school_id") != "")
    )
    user_schools = materialize(valid_reports.select("user_id", "school_id").distinct())
    edges = materialize(
        with_group_aggregates(user_schools, ["user_id"], home=F.min("school_id"))
        .groupBy("school_id", "home")
        .agg(F.count_if(F.col("school_id") == F.col("home")).alias("home_users"))
    )
    components = connected_components(edges, "school_id", "home")
    schools = materialize(
        edges.groupBy("school_id")
        .agg(F.sum("home_users").alias("home_users"))
        .join(components, F.col("school_id") == F.col("node"), "left")
        .select(
            "school_id", F.coalesce("root", "school_id").alias("group_id"), "home_users"
        )
    )
    return with_group_aggregates(
        schools,
        ["group_id"],
        group_schools=F.count("*"),
        group_users=F.sum("home_users"),
    ).drop("home_users")
