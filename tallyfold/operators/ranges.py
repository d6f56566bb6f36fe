"""Aggregations over possibly overlapping ranges, using equi-joins instead of cross joins."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfold.functions.columns import sum_or_zero
from tallyfold.sources.tables import inline_table

# (name, lower bound, upper bound). Bounds are inclusive; None means unbounded.
Band = tuple[str, int | None, int | None]


def sum_over_ranges(
    daily_df: DataFrame,
    date_col: str,
    amount_col: str,
    ranges: DataFrame,
    start_col: str,
    end_col: str,
) -> DataFrame:
    """Add `total` to each row of `ranges`: the sum of `amount_col` over dates strictly inside it.

    `daily_df` has one row per date, interpreted as midnight. The rows of `ranges` must be unique.
    Each range is joined only to dates in the calendar years it spans; a null bound matches nothing.
    """
    years = F.when(
        F.col(start_col) < F.col(end_col),
        F.sequence(F.year(start_col), F.year(end_col)),
    )
    midnight = F.col(date_col).cast("timestamp_ntz")
    in_range = (
        (F.col("_year") == F.year(date_col))
        & (midnight > F.col(start_col))
        & (midnight < F.col(end_col))
    )
    return (
        ranges.withColumn("_year", F.explode_outer(years))
        .join(daily_df, in_range, "left")
        .groupBy(*ranges.columns)
        .agg(sum_or_zero(amount_col).alias("total"))
    )


def count_in_bands(
    df: DataFrame, value_col: str, bands: Sequence[Band], schema: str
) -> DataFrame:
    """Return `bands` as a DataFrame with the `count` of rows whose `value_col` falls in each band.

    `schema` gives the names and types of a band's three fields. The band boundaries define
    disjoint integer bins; rows are counted per bin, and each band sums the bins it covers.
    """
    lower_bounds = {low for _, low, _ in bands if low is not None}
    edges = sorted(
        lower_bounds | {high + 1 for _, _, high in bands if high is not None}
    )

    def get_bin(column: str) -> Column:
        return sum(((F.col(column) >= edge).cast("int") for edge in edges), F.lit(0))

    counts = (
        df.filter(F.col(value_col).isNotNull())
        .groupBy(get_bin(value_col).alias("_stretch"))
        .count()
    )
    bands_df = inline_table(df.sparkSession, bands, schema)
    _, low, high = bands_df.columns
    first = F.coalesce(get_bin(low), F.lit(0))
    last = F.coalesce(get_bin(high), F.lit(len(edges)))
    covered_bins = F.when(first <= last, F.sequence(first, last))
    return (
        bands_df.withColumn("_stretch", F.explode_outer(covered_bins))
        .join(counts, "_stretch", "left")
        .groupBy(*bands_df.columns)
        .agg(sum_or_zero("count").alias("count"))
    )
