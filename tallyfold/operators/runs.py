"""SCD Type 2 history per key, built from runs of consecutive rows with equal values."""

from collections.abc import Sequence

from pyspark.ml.feature import QuantileDiscretizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyfold.operators.joins import broadcast_if_small, join_on_keys
from tallyfold.operators.skew import find_hot_keys
from tallyfold.session import materialize, shuffle_partitions

# Slices are hash-partitioned, so too few of them would be distributed unevenly across tasks.
_MIN_SLICES = 64


def value_runs(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    value_cols: Sequence[str],
    time_col: str,
) -> DataFrame:
    """Collapse each key's consecutive rows with equal `value_cols` into one row per run.

    `order_by` must be a non-null numeric column that ties only for duplicate rows, which are
    counted once. Besides the keys and values, the result has a 1-based `version_no`, `run_length`,
    `valid_from` (`time_col` of the run's first row) and `valid_to` (that of the next run, or null).

    A hot key's history is split into slices by `order_by`. Runs are computed per slice and then
    merged across slice boundaries using one summary row per slice.
    """
    records = df.select(
        *keys,
        F.col(order_by).alias("_order"),
        F.struct(*value_cols).alias("_value"),
        F.col(time_col).alias("_since"),
    )
    is_hot = find_hot_keys(records, keys)
    non_hot_df = records if is_hot is None else records.filter(~is_hot)
    runs = _find_runs_per_group(_deduplicate_rows(non_hot_df, keys), keys)
    if is_hot is not None:
        runs = runs.unionByName(_find_hot_key_runs(records.filter(is_hot), keys))
    return runs.select(
        *keys,
        "version_no",
        "_value.*",
        (F.col("_next.row") - F.col("_start.row")).alias("run_length"),
        F.col("_start.since").alias("valid_from"),
        F.col("_next.since").alias("valid_to"),
    )


def _deduplicate_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop duplicates, reusing the shuffle and sort that run detection already requires."""
    prev_order = F.lag("_order").over(Window.partitionBy(*keys).orderBy("_order"))
    flagged_df = df.withColumn("_is_copy", F.col("_order").eqNullSafe(prev_order))
    return flagged_df.filter(~F.col("_is_copy")).drop("_is_copy")


def _position_marker(row_number: Column, timestamp: Column) -> Column:
    """Build a struct of row number and timestamp that marks a position in a key's history."""
    return F.struct(row_number.cast("bigint").alias("row"), timestamp.alias("since"))


def _find_runs_per_group(df: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Find each group's runs, bounded by the markers `_start` (inclusive) and `_next` (exclusive).

    For a group's last run, `_next` points one past the last row and has a null timestamp.
    """
    window = Window.partitionBy(*group_by).orderBy("_order")
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    run_starts = df.withColumns(
        {
            "_start": _position_marker(F.row_number().over(window), F.col("_since")),
            "_end": _position_marker(F.count("*").over(full_window) + 1, F.lit(None)),
            "_unchanged": F.col("_value").eqNullSafe(F.lag("_value").over(window)),
        }
    ).filter(~F.col("_unchanged"))
    return run_starts.select(
        *group_by,
        F.row_number().over(window).cast("bigint").alias("version_no"),
        "_value",
        "_start",
        F.coalesce(F.lead("_start").over(window), "_end").alias("_next"),
    )


def _find_hot_key_runs(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    num_slices = max(_MIN_SLICES, shuffle_partitions(df.sparkSession))
    discretizer = QuantileDiscretizer(
        inputCol="_order",
        outputCol="_slice",
        numBuckets=num_slices,
        relativeError=0.1 / num_slices,
    )
    distinct_df = materialize(df.distinct())
    sliced_df = discretizer.fit(distinct_df).transform(distinct_df)
    slice_runs = materialize(_find_runs_per_group(sliced_df, ["_slice", *keys]))
    context = broadcast_if_small(materialize(_slice_context(slice_runs, keys)))

    is_last_run = F.col("version_no") == F.col("pieces")
    next_start = F.when(is_last_run, F.col("after")).otherwise(
        _to_global_marker(F.col("_next"))
    )
    return (
        join_on_keys(slice_runs, context, ["_slice", *keys])
        .filter((F.col("version_no") > 1) | ~F.col("continues"))
        .select(
            *keys,
            (F.col("version_no") + F.col("version_shift")).alias("version_no"),
            "_value",
            _to_global_marker(F.col("_start")).alias("_start"),
            next_start.alias("_next"),
        )
    )


def _slice_context(slice_runs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the per-slice metadata needed to merge a key's runs across slice boundaries.

    `continues` is true if the slice's first run extends the previous slice's last run. `after`
    marks the start of the run that follows the slice's last run.
    """

    def get_run_field(version_no: int, column: str) -> Column:
        return F.max(F.when(F.col("version_no") == version_no, F.col(column)))

    summaries = slice_runs.groupBy(*keys, "_slice").agg(
        F.count("*").alias("pieces"),
        (F.max("_next.row") - 1).alias("rows"),
        get_run_field(1, "_value").alias("first_value"),
        F.max_by("_value", "version_no").alias("last_value"),
        get_run_field(1, "_start").alias("first_start"),
        get_run_field(2, "_start").alias("second_start"),
    )
    window = Window.partitionBy(*keys).orderBy("_slice")
    following_window = window.orderBy(F.desc("_slice")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    context = summaries.withColumns(
        {
            "continues": F.col("first_value").eqNullSafe(
                F.lag("last_value").over(window)
            ),
            "rows_before": F.sum("rows").over(window) - F.col("rows"),
        }
    )
    new_run_count = F.col("pieces") - F.col("continues").cast("int")
    new_run_start = F.when(F.col("continues"), F.col("second_start")).otherwise(
        F.col("first_start")
    )
    next_start = F.min(_to_global_marker(new_run_start)).over(following_window)
    end_marker = _position_marker(
        F.sum("rows").over(Window.partitionBy(*keys)) + 1, F.lit(None)
    )
    return context.select(
        *keys,
        "_slice",
        "pieces",
        "continues",
        "rows_before",
        (F.sum(new_run_count).over(window) - F.col("pieces")).alias("version_shift"),
        F.coalesce(next_start, end_marker).alias("after"),
    )


def _to_global_marker(marker: Column) -> Column:
    """Offset a slice-local marker's row number by the row count of all preceding slices."""
    return F.when(
        marker.isNotNull(),
        _position_marker(marker["row"] + F.col("rows_before"), marker["since"]),
    )
