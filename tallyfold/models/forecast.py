"""Forecast monthly sales as a shared seasonal factor multiplied by a per-state trend."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfold.functions.casts import from_cents
from tallyfold.operators.joins import join_on_keys
from tallyfold.plans.growth import with_typed_sales_columns
from tallyfold.session import materialize

# A slope this many standard errors from zero is halved; less significant slopes shrink further.
_SLOPE_SHRINKAGE = 1.5


def forecast_by_state(sales: DataFrame, year: int, history_years: int = 3) -> DataFrame:
    """Forecast each month of `year` for every state with sales in the preceding `history_years`.

    Each row has the `forecast`, the `previous_sales` for the same month a year earlier, and the
    `actual_sales`, which are held out from the model.
    """
    month = (F.year("sale_day") - year) * 12 + F.month("sale_day") - 1
    # `month` is an offset from January of `year`, so historical months are negative.
    monthly_sales = materialize(
        with_typed_sales_columns(sales)
        .groupBy("state", month.alias("month"))
        .agg(F.sum("cents").alias("cents"))
    )
    history = monthly_sales.filter(F.col("month").between(-12 * history_years, -1))
    seasonality = _compute_seasonality(history)
    forecast_months = _fit_trends(history, seasonality).withColumn(
        "month", F.explode(F.lit(list(range(12))))
    )

    def sum_sales_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("cents")))

    observed_sales = (
        monthly_sales.filter(F.col("month").between(-12, 11))
        .groupBy("state", F.pmod("month", F.lit(12)).alias("month"))
        .agg(
            sum_sales_if(F.col("month") < 0).alias("previous"),
            sum_sales_if(F.col("month") >= 0).alias("actual"),
        )
    )
    forecast = F.rint((F.col("level") + F.col("slope") * F.col("month")) * seasonality)
    return (
        join_on_keys(forecast_months, observed_sales, ["state", "month"], "left")
        .fillna(0, ["previous", "actual"])
        .select(
            "state",
            (F.col("month") + 1).alias("month_no"),
            from_cents("previous").alias("previous_sales"),
            from_cents("actual").alias("actual_sales"),
            from_cents(forecast).alias("forecast"),
        )
    )


def _compute_seasonality(history: DataFrame) -> Column:
    """Return each calendar month's share of total turnover. Collects up to twelve rows."""
    month_of_year = F.pmod("month", F.lit(12))
    turnover = dict(history.groupBy(month_of_year).agg(F.sum(F.abs("cents"))).collect())
    weights = [turnover.get(month, 0) + 1 for month in range(12)]
    return F.lit([weight / sum(weights) for weight in weights])[month_of_year]


def _fit_trends(history: DataFrame, seasonality: Column) -> DataFrame:
    """Fit the `level` at month 0 and the `slope` of each state's seasonally adjusted sales.

    Uses least squares weighted by seasonality, over all months since January of the state's first
    year. The slope is zero with only one year of history. A state with no sales in the last year
    is treated as inactive and gets a zero level and slope.
    """
    first_january = (F.floor(F.min("month") / 12) * 12).cast("int")
    month_ranges = history.groupBy("state").agg(
        F.sequence(first_january, F.lit(-1)).alias("month"),
        (F.max("month") >= -12).alias("active"),
    )
    dense_history = join_on_keys(
        month_ranges.withColumn("month", F.explode("month")),
        history,
        ["state", "month"],
        "left",
    )
    x = F.col("month")
    y = F.coalesce("cents", F.lit(0)) / seasonality

    def weighted_mean(value: Column) -> Column:
        return F.sum(seasonality * value) / F.sum(seasonality)

    def weighted_covariance(left: Column, right: Column) -> Column:
        return weighted_mean(left * right) - weighted_mean(left) * weighted_mean(right)

    fitted = dense_history.groupBy("state", "active").agg(
        F.count("*").alias("months"),
        weighted_mean(x).alias("mean_x"),
        weighted_mean(y).alias("mean_y"),
        (weighted_covariance(x, y) / weighted_covariance(x, x)).alias("slope"),
        (weighted_covariance(y, y) / weighted_covariance(x, x)).alias("spread"),
    )
    slope_squared = F.col("slope") ** 2
    slope_variance = F.greatest(F.col("spread") - slope_squared, F.lit(0.0)) / (
        F.col("months") - 2
    )
    shrinkage_factor = F.try_divide(
        slope_squared, slope_squared + _SLOPE_SHRINKAGE**2 * slope_variance
    )
    slope = F.coalesce(
        F.when(F.col("months") > 12, F.col("slope") * shrinkage_factor), F.lit(0.0)
    )
    level = F.col("mean_y") - slope * F.col("mean_x")
    return fitted.select(
        "state",
        F.when(F.col("active"), level).otherwise(0.0).alias("level"),
        F.when(F.col("active"), slope).otherwise(0.0).alias("slope"),
    )
