"""Plain and salted sums per key, and baseline rows for comparison."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfold.functions.columns import sum_or_zero
from tallyfold.functions.hashing import DEFAULT_SALTS, compute_salt

DEFAULT_BASELINE = 70


def keyed_sum(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Sum `value_col` per key as `total`, treating nulls as 0."""
    return df.groupBy(*keys).agg(sum_or_zero(value_col).alias("total"))


def salted_sum(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    spread_by: Sequence[str],
    num_salts: int = DEFAULT_SALTS,
) -> DataFrame:
    """Compute `keyed_sum` in two stages, first summing each key in `num_salts` salt buckets.

    The salt is derived from the `spread_by` columns and stored separately, leaving the key as is.
    """
    partial_sums = keyed_sum(
        df.withColumn("_salt", compute_salt(spread_by, num_salts)),
        [*keys, "_salt"],
        value_col,
    )
    return keyed_sum(partial_sums, keys, "total")


def add_baseline_rows(
    df: DataFrame, value_col: str, baseline: int = DEFAULT_BASELINE
) -> DataFrame:
    """Add a copy of each row with `value_col` set to `baseline`, even if they are already equal."""
    return df.withColumn(value_col, F.explode(F.array(F.lit(baseline), value_col)))
