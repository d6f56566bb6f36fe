"""Estimate a report's expected count, for imputing counts that cannot be parsed."""

import math
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfold.functions.casts import coerce_int
from tallyfold.functions.periods import timestamp_ntz_literal
from tallyfold.operators.skew import join_lookup_tables
from tallyfold.session import materialize

# Ordered coarse to fine: observations a level needs to match the weight of the coarser levels.
_SHRINKAGE_BY_KEY = {"city_id": 3.0, "school_id": 3.0, "user_id": 0.4}
# Sum logarithms as fixed-point integers so the model does not depend on row order.
_LOG_FIXED_POINT_SCALE = 1_000_000
# A counter this high is stuck near its limit, so it is only used for that user's own estimates.
_STUCK_COUNT = 2**30


def estimate_counts(reports: DataFrame, cutoff: datetime) -> DataFrame:
    """Fit on reports received before `cutoff` and return an `estimate` for each later report.

    In log space, the estimate starts at the global mean and moves towards the mean of the report's
    city, school and user in turn, weighted by the number of observations at each level. An unseen
    ID leaves the estimate unchanged.
    """
    is_before_cutoff = F.col("received_at") < timestamp_ntz_literal(cutoff)
    parsed_reports = reports.withColumn("cnt_value", coerce_int("cnt"))
    log_count = F.rint(F.log1p("cnt_value") * _LOG_FIXED_POINT_SCALE).cast("bigint")
    user_stats = materialize(
        parsed_reports.filter(is_before_cutoff & (F.col("cnt_value") >= 0))
        .groupBy(*_SHRINKAGE_BY_KEY)
        .agg(F.count("*").alias("seen"), F.sum(log_count).alias("logs"))
    )
    # Weight users equally within a school or city, regardless of how often they report.
    user_means = user_stats.withColumns(
        {"logs": F.expr("logs DIV seen"), "seen": F.lit(1)}
    ).filter(F.col("logs") < math.log(_STUCK_COUNT) * _LOG_FIXED_POINT_SCALE)
    stats_by_key = {
        "city_id": _aggregate_stats_by_id(user_means, "city_id"),
        "school_id": _aggregate_stats_by_id(user_means, "school_id"),
        "user_id": _aggregate_stats_by_id(user_stats, "user_id"),
    }

    global_log_sum, global_count = user_means.agg(F.sum("logs"), F.sum("seen")).first()
    log_estimate = F.lit(global_log_sum / global_count if global_count else 0.0)
    for key, prior_weight in _SHRINKAGE_BY_KEY.items():
        group_log_sum, group_count = (
            F.coalesce(f"{key}_{stat}", F.lit(0)) for stat in ("logs", "seen")
        )
        log_estimate = (group_log_sum + log_estimate * prior_weight) / (
            group_count + prior_weight
        )
    reports_to_score = parsed_reports.filter(~is_before_cutoff).select(
        "report_id", "cnt_value", *_SHRINKAGE_BY_KEY
    )
    return join_lookup_tables(
        materialize(reports_to_score.distinct()), stats_by_key, ["report_id"]
    ).select(
        "report_id",
        "cnt_value",
        F.expm1(log_estimate / _LOG_FIXED_POINT_SCALE).alias("estimate"),
    )


def _aggregate_stats_by_id(user_stats: DataFrame, key: str) -> DataFrame:
    """Sum the log values and observation counts per ID, skipping null and empty IDs as unknown."""
    return (
        user_stats.filter(F.col(key) != "")
        .groupBy(key)
        .agg(F.sum("logs").alias(f"{key}_logs"), F.sum("seen").alias(f"{key}_seen"))
    )
