"""Year-on-year growth of the sales ledger.

Unless a job states otherwise, all rows are counted, including duplicates and corrections. Null
amounts count as 0, rows without a valid date fall in no period, and a null state or company forms
its own group. Amounts are summed as integer cents, so sums are exact regardless of partitioning.
"""

from collections.abc import Sequence
from datetime import datetime
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyfold.functions.casts import coerce_date, from_cents, to_cents
from tallyfold.functions.columns import (
    ColumnLike,
    alias_columns,
    sum_or_zero,
    with_column_no_pushdown,
)
from tallyfold.functions.periods import (
    DateRange,
    percent_change,
    period_sums,
    previous_year,
    timestamp_ntz_literal,
    year_on_year,
)
from tallyfold.operators.joins import join_on_keys
from tallyfold.operators.ordering import top_per_group
from tallyfold.operators.ranges import sum_over_ranges

_MAX_YEARS_TO_SEARCH = 8


def with_typed_sales_columns(sales: DataFrame) -> DataFrame:
    """Add the date of each sale as `sale_day` and its amount as `cents`."""
    dated_sales = with_column_no_pushdown(sales, "sale_day", coerce_date("sale_date"))
    return dated_sales.withColumn("cents", to_cents("sales"))


def growth_columns(current: ColumnLike, previous: ColumnLike) -> list[Column]:
    """Build the `current_sum`, `previous_sum` and `growth_pct` columns from two sums in cents."""
    return [
        from_cents(current).alias("current_sum"),
        from_cents(previous).alias("previous_sum"),
        percent_change(current, previous).alias("growth_pct"),
    ]


def period_cents(period: DateRange) -> dict[str, Column]:
    """Return a typed sale's cents for the `current` and `previous` periods, null outside each."""
    return {
        "current": F.when(period.contains("sale_day"), F.col("cents")),
        "previous": F.when(period.year_earlier().contains("sale_day"), F.col("cents")),
    }


def filter_sales_by_period(sales: DataFrame, period: DateRange) -> DataFrame:
    """Return the sales within `period` (exclusive bounds), with `sale_day` added."""
    prefiltered = _prefilter_by_year_range(sales, period.start.year, period.end.year)
    return (
        with_typed_sales_columns(prefiltered)
        .filter(period.contains("sale_day"))
        .drop("cents")
    )


def total_growth(sales: DataFrame, period: DateRange) -> DataFrame:
    """Return overall percent growth as a single `year_on_year` row, even for an empty ledger."""
    prefiltered = _prefilter_by_year_range(
        sales, period.start.year - 1, period.end.year
    )
    return with_typed_sales_columns(prefiltered).agg(
        year_on_year("cents", "sale_day", period).alias("year_on_year")
    )


def growth_by(sales: DataFrame, keys: Sequence[str], period: DateRange) -> DataFrame:
    """Return both period sums and growth per key, including keys with no sales in either period."""
    sums = period_sums("cents", "sale_day", period)
    return with_typed_sales_columns(sales).groupBy(*keys).agg(*growth_columns(*sums))


def growth_by_metric(sales: DataFrame, period: DateRange) -> DataFrame:
    """Return growth per state and metric: `sales`, `discount` and `net` (sales minus discount)."""
    gross = period_sums("cents", "sale_day", period)
    discount = period_sums(to_cents("discount"), "sale_day", period)
    net = (gross[0] - discount[0], gross[1] - discount[1])
    metrics = [
        F.struct(F.lit(metric).alias("metric"), *growth_columns(*sums))
        for metric, sums in {"sales": gross, "discount": discount, "net": net}.items()
    ]
    per_state = (
        with_typed_sales_columns(sales)
        .groupBy("state")
        .agg(F.array(*metrics).alias("metrics"))
    )
    return per_state.select("state", F.inline("metrics"))


def growth_by_range(sales: DataFrame, ranges: DataFrame) -> DataFrame:
    """Compute growth for each row of `ranges`, pre-aggregating the ledger by day in one pass."""
    daily_sums = (
        with_typed_sales_columns(sales)
        .groupBy("sale_day")
        .agg(F.sum("cents").alias("cents"))
    )
    is_previous = F.col("is_previous")
    exploded_ranges = ranges.select(
        "range_id",
        "start_at",
        "end_at",
        F.explode(F.lit([False, True])).alias("is_previous"),
    ).withColumns(
        {
            bound: F.when(is_previous, previous_year(bound)).otherwise(F.col(bound))
            for bound in ("start_at", "end_at")
        }
    )

    def max_if(condition: Column, column: str) -> Column:
        return F.max(F.when(condition, F.col(column)))

    return (
        sum_over_ranges(
            daily_sums, "sale_day", "cents", exploded_ranges, "start_at", "end_at"
        )
        .groupBy("range_id")
        .agg(
            max_if(is_previous, "start_at").alias("previous_start"),
            max_if(is_previous, "end_at").alias("previous_end"),
            *growth_columns(
                max_if(~is_previous, "total"), max_if(is_previous, "total")
            ),
        )
    )


def monthly_growth(sales: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute year-on-year growth per key for each calendar month with sales."""
    monthly_sums = (
        with_typed_sales_columns(sales)
        .filter(F.col("sale_day").isNotNull())
        .groupBy(*keys, F.trunc("sale_day", "month").alias("month_start"))
        .agg(F.sum("cents").alias("cents"))
    )
    month_index = F.year("month_start") * 12 + F.month("month_start")
    prior_year_window = (
        Window.partitionBy(*keys).orderBy(month_index).rangeBetween(-12, -12)
    )
    previous = F.coalesce(F.sum("cents").over(prior_year_window), F.lit(0))
    return monthly_sums.withColumn("previous", previous).select(
        *keys, "month_start", *growth_columns("cents", "previous")
    )


def year_to_date_growth(sales: DataFrame, year: int) -> DataFrame:
    """Compute YTD growth per state and `end_day` of `year`, excluding 1 January and `end_day`."""
    period = DateRange.of_year(year)
    cents = period_cents(period)
    # Shift prior-year sales forward 12 months. A sale is included from the day after this date.
    aligned_day = F.when(cents["current"].isNotNull(), F.col("sale_day")).when(
        cents["previous"].isNotNull(), F.add_months("sale_day", 12)
    )
    daily_sums = (
        with_typed_sales_columns(sales)
        .groupBy("state", F.date_add(aligned_day, 1).alias("end_day"))
        .agg(*(F.sum(amount).alias(name) for name, amount in cents.items()))
    )
    all_dates = F.sequence(
        *(timestamp_ntz_literal(day).cast("date") for day in (period.start, period.end))
    )
    date_spine = (
        sales.select("state").distinct().withColumn("end_day", F.explode(all_dates))
    )
    ytd_window = Window.partitionBy("state").orderBy("end_day")
    return (
        join_on_keys(date_spine, daily_sums, ["state", "end_day"], "left")
        .withColumns(
            {name: F.coalesce(F.sum(name).over(ytd_window), F.lit(0)) for name in cents}
        )
        .select("state", "end_day", *growth_columns("current", "previous"))
    )


def growth_leaders(sales: DataFrame, period: DateRange, limit: int = 5) -> DataFrame:
    """Return the top `limit` companies in each state by absolute sales increase."""
    prefiltered = _prefilter_by_year_range(
        sales, period.start.year - 1, period.end.year
    )
    companies = _company_sums(prefiltered, period).fillna(0, ["current", "previous"])
    increase = F.col("current") - F.col("previous")
    order_by = [increase.desc(), F.asc_nulls_last("name")]
    top_companies = top_per_group(
        companies.filter(increase > 0), ["state"], order_by, limit
    )
    return top_companies.select(
        "state", "place", "name", *growth_columns("current", "previous")
    )


def growth_bridge(sales: DataFrame, period: DateRange) -> DataFrame:
    """Decompose growth by state: previous + new - lost + change at retained companies = current."""
    current = F.col("current")
    previous = F.col("previous")
    components = {
        "previous_sum": previous,
        "new_sales": F.when(previous.isNull(), current),
        "lost_sales": F.when(current.isNull(), previous),
        "kept_change": current - previous,
        "current_sum": current,
    }
    totals = {
        name: from_cents(sum_or_zero(cents)) for name, cents in components.items()
    }
    return _company_sums(sales, period).groupBy("state").agg(*alias_columns(totals))


def restated_growth(
    sales: DataFrame, period: DateRange, closed_at: datetime
) -> DataFrame:
    """Compute growth per state on two bases: `year_end` (booked before `closed_at`) and `final`.

    Sales are deduplicated by id, keeping the latest version available on each basis.
    """
    cents = period_cents(period)
    versions = with_typed_sales_columns(sales).select(
        "id", F.struct("booked_at", "state", *alias_columns(cents)).alias("version")
    )
    pre_close_version = F.when(
        F.col("version.booked_at") < timestamp_ntz_literal(closed_at), F.col("version")
    )
    bases = ["year_end", "final"]
    latest_versions = (
        versions.groupBy("id")
        .agg(
            F.max(pre_close_version).alias("year_end"), F.max("version").alias("final")
        )
        .unpivot([], bases, "basis", "version")
        .filter(F.col("version").isNotNull())
        .select("basis", "version.*")
    )
    # Keep states whose sales were all superseded or booked late in the output, with zero sums.
    all_states = (
        sales.select("state").distinct().withColumn("basis", F.explode(F.lit(bases)))
    )
    return (
        latest_versions.unionByName(all_states, allowMissingColumns=True)
        .groupBy("state", "basis")
        .agg(*growth_columns(sum_or_zero("current"), sum_or_zero("previous")))
    )


def sampled_growth(
    sales: DataFrame, period: DateRange, sampling_factor: int = 10, seed: int = 0
) -> DataFrame:
    """Estimate period sums and growth from a sample. `sales` must be read directly from Parquet.

    Rows are sampled by a hash of their id, file name and row index, so the sample is deterministic
    across runs and cluster sizes, and duplicate rows are sampled independently.
    """
    row_hash = F.xxhash64(
        F.lit(seed), "id", "_metadata.file_name", "_metadata.row_index"
    )
    current, previous = period_sums("cents", "sale_day", period)
    return with_typed_sales_columns(
        sales.filter(F.pmod(row_hash, F.lit(sampling_factor)) == 0)
    ).agg(
        F.count("*").alias("sampled_rows"),
        *growth_columns(current * sampling_factor, previous * sampling_factor),
    )


def _company_sums(sales: DataFrame, period: DateRange) -> DataFrame:
    """Sum `current` and `previous` cents per state and company; null for a period with no rows."""
    sums = {name: F.sum(cents) for name, cents in period_cents(period).items()}
    return (
        with_typed_sales_columns(sales)
        .groupBy("state", "name")
        .agg(*alias_columns(sums))
    )


def _prefilter_by_year_range(
    sales: DataFrame, start_year: int, end_year: int
) -> DataFrame:
    """Drop rows whose date string contains none of the years, using Parquet predicate pushdown."""
    if not 0 <= end_year - start_year < _MAX_YEARS_TO_SEARCH:
        return sales
    predicates = (
        F.col("sale_date").contains(f"{year:04d}")
        for year in range(start_year, end_year + 1)
    )
    return sales.filter(reduce(or_, predicates))
