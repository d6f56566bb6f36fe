"""Diagnostics for choosing a grouping key: skew, hot keys and hash collisions.

Each function takes several string columns and profiles them independently in a single scan.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyfold.functions.hashing import jvm_string_hash
from tallyfold.operators.skew import with_group_aggregates
from tallyfold.session import materialize

# The error of a frequent-items sketch with n counters is at most this factor times rows / n.
_SKETCH_ERROR_FACTOR = 3.5
_SKETCH_MERGE_GROUPS = 256


def key_skew_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's cardinality, most frequent key, and exact median and p99 rows per key.

    Quantiles are computed from a histogram of row counts per key. Since n distinct counts require
    at least n * (n + 1) / 2 rows, the histogram is very small relative to the table.
    """
    histogram = (
        _keys(df, columns)
        .groupBy("key_column", "key_value")
        .agg(F.count("*").alias("size"))
        .groupBy("key_column", "size")
        .agg(F.count("*").alias("keys"), F.min("key_value").alias("first_key"))
    )
    column_window = Window.partitionBy("key_column")
    cumulative_df = histogram.withColumns(
        {
            "keys_up_to": F.sum("keys").over(column_window.orderBy("size")),
            "all_keys": F.sum("keys").over(column_window),
        }
    )

    def quantile(percent: int) -> Column:
        meets_threshold = F.col("keys_up_to") * 100 >= F.col("all_keys") * percent
        return F.min(F.when(meets_threshold, F.col("size")))

    return cumulative_df.groupBy("key_column").agg(
        F.sum("keys").alias("key_count"),
        F.max_by("first_key", "size").alias("top_key"),
        F.max("size").alias("top_rows"),
        (F.max("size") / F.sum(F.col("size") * F.col("keys"))).alias("top_share"),
        quantile(50).alias("median_rows"),
        quantile(99).alias("p99_rows"),
    )


def approx_hot_keys(
    df: DataFrame,
    columns: Sequence[str],
    min_share: float = 0.005,
    max_error: float = 0.001,
) -> DataFrame:
    """Find every key that accounts for at least `min_share` of the rows, shuffling only sketches.

    No key below `min_share - max_error` is returned, and the error in `approx_rows` is at most
    `max_error` times the total row count. These bounds are guaranteed, not probabilistic.
    """
    if not 0 < max_error < min_share:
        raise ValueError("the error must be positive and below the share")
    num_counters = math.ceil(2 * _SKETCH_ERROR_FACTOR / max_error)
    max_hot_keys = math.ceil(1 / (min_share - max_error))
    merge_exprs = [
        F.expr(f"approx_top_k_combine(sketch, {num_counters})").alias("sketch"),
        F.sum("rows").alias("rows"),
    ]
    # Merge sketches in two stages so that no task receives one from every input partition.
    sketches = (
        _keys(df, columns)
        .withColumn("merger", F.spark_partition_id() % _SKETCH_MERGE_GROUPS)
        .groupBy("key_column", "merger")
        .agg(
            F.expr(f"approx_top_k_accumulate(key_value, {num_counters})").alias(
                "sketch"
            ),
            F.count("*").alias("rows"),
        )
        .groupBy("key_column")
        .agg(*merge_exprs)
    )
    top_keys = F.inline(F.expr(f"approx_top_k_estimate(sketch, {max_hot_keys})"))
    return (
        sketches.select(
            "key_column", "rows", top_keys.alias("key_value", "approx_rows")
        )
        .filter(F.col("approx_rows") >= F.col("rows") * (min_share - max_error / 2))
        .drop("rows")
    )


def hash_collisions(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return keys whose hashes collide within a column, with the size of each collision group."""
    keys_df = _keys(df, columns).filter(F.col("key_value").isNotNull()).distinct()
    hashed_df = materialize(
        keys_df.withColumn("key_hash", jvm_string_hash("key_value"))
    )
    sizes_df = with_group_aggregates(
        hashed_df, ["key_hash", "key_column"], group_size=F.count("*")
    )
    return sizes_df.filter(F.col("group_size") > 1)


def _keys(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.unpivot([], list(columns), "key_column", "key_value")
