"""Predict churn: users who will stop reporting and leave a stale count in their city's total."""

import math
from datetime import datetime, timedelta

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfold.functions.columns import alias_columns, sum_or_zero
from tallyfold.functions.periods import timestamp_ntz_literal
from tallyfold.session import materialize

_CELL_WIDTH = 0.25
_RIDGE = 0.001


def predict_churn(
    reports: DataFrame, cutoff: datetime, horizon: timedelta = timedelta(days=184)
) -> DataFrame:
    """Predict each user's probability of sending no report within `horizon` after `cutoff`.

    Only users seen before the cutoff are scored. Training uses only historical data: features are
    computed as of one horizon before the cutoff, and the label is inactivity from then until the
    cutoff. `lapsed` is the ground truth for evaluation: whether the user has no report at or after
    the cutoff.
    """
    training_cutoff = cutoff - horizon
    users = materialize(
        reports.filter(F.col("user_id") != "")
        .select("user_id", "report_id", "received_at")
        .distinct()
        .groupBy("user_id")
        .agg(
            _activity_stats(training_cutoff, horizon).alias("then"),
            _activity_stats(cutoff, horizon).alias("now"),
            (F.max("received_at") < timestamp_ntz_literal(cutoff)).alias("lapsed"),
        )
        .filter(F.col("now.reports") > 0)
    )
    training_data = users.filter(F.col("then.reports") > 0)
    intercept, weights = _fit_logistic_regression(
        training_data, _build_features(F.col("then")), F.col("now.recent_reports") == 0
    )
    features = _build_features(F.col("now"))
    log_odds = sum(
        (features[name] * weight for name, weight in weights.items()), F.lit(intercept)
    )
    return users.select(
        "user_id",
        F.col("now.reports").alias("past_reports"),
        "lapsed",
        F.round(1 / (1 + F.exp(-log_odds)), 6).alias("lapse_probability"),
    )


def _activity_stats(cutoff: datetime, lookback: timedelta) -> Column:
    """Return an aggregate expression summarizing a user's reporting activity before `cutoff`."""
    received_at = F.col("received_at")
    cutoff_ts = timestamp_ntz_literal(cutoff)
    past_received_at = F.when(received_at < cutoff_ts, received_at)
    return F.struct(
        F.count(past_received_at).alias("reports"),
        F.count_if(past_received_at >= timestamp_ntz_literal(cutoff - lookback)).alias(
            "recent_reports"
        ),
        F.datediff(cutoff_ts, F.max(past_received_at)).alias("days_silent"),
        F.datediff(cutoff_ts, F.min(past_received_at)).alias("days_known"),
    )


def _build_features(activity: Column) -> dict[str, Column]:
    # Pad the active period by a month so that a single report does not imply daily reporting.
    daily_rate = activity["reports"] / (
        activity["days_known"] - activity["days_silent"] + 30
    )
    stat_names = ("reports", "recent_reports", "days_silent", "days_known")
    features = {name: F.log1p(activity[name]) for name in stat_names}
    return features | {"missed_reports": F.log1p(daily_rate * activity["days_silent"])}


def _fit_logistic_regression(
    training_data: DataFrame, features: dict[str, Column], label: Column
) -> tuple[float, dict[str, float]]:
    """Fit a logistic regression and return its intercept and weights.

    Users are binned by feature values, so solver iterations cost little more for a billion users
    than for a million.
    """
    binned_features = {
        name: F.rint(value / _CELL_WIDTH) * _CELL_WIDTH
        for name, value in features.items()
    }
    bins = materialize(
        training_data.groupBy(*alias_columns(binned_features))
        .agg(F.count("*").alias("users"), F.count_if(label).alias("lapses"))
        .withColumn("label", F.col("lapses") / F.col("users"))
        .sortWithinPartitions(*features)
    )
    user_count, churn_count = bins.agg(
        sum_or_zero("users"), sum_or_zero("lapses")
    ).first()
    if churn_count in (0, user_count):
        return math.log((churn_count + 1) / (user_count - churn_count + 1)), {}
    regression = GeneralizedLinearRegression(
        family="binomial", weightCol="users", regParam=_RIDGE
    )
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    model = regression.fit(assembler.transform(bins))
    return model.intercept, dict(zip(features, map(float, model.coefficients)))
