"""Last-write-wins deduplication and aggregation by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tallyfold.functions.columns import alias_columns, sum_or_zero


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the latest row per key by `order_by`, with any `aggregates` over all the key's rows.

    Null is treated as a regular key. The last ordering column must be non-null; nulls sort first
    in the others. This uses an aggregation rather than a window, so each task shuffles only one
    row per key regardless of skew.
    """
    value_cols = [
        *order_by,
        *(name for name in df.columns if name not in (*keys, *order_by)),
    ]
    all_numeric = all(
        isinstance(df.schema[name].dataType, NumericType) for name in value_cols
    )
    if len(order_by) == 1 and all_numeric:
        # A purely numeric aggregation buffer lets Spark use hash aggregation and avoid a sort.
        latest_exprs = {name: F.max_by(name, order_by[0]) for name in value_cols}
        latest_df = df.groupBy(*keys).agg(*alias_columns(latest_exprs | aggregates))
    else:
        latest_exprs = {"_last": F.max(F.struct(*value_cols))}
        latest_df = (
            group_for_sort_aggregate(df, keys)
            .agg(*alias_columns(latest_exprs | aggregates))
            .select(*keys, "_last.*", *aggregates)
        )
    return latest_df.select(*df.columns, *aggregates)


def sum_latest_per_key(
    df: DataFrame,
    group_by: Sequence[str],
    key_col: str,
    value_col: str,
    order_by: Sequence[str],
) -> DataFrame:
    """Count each group's distinct keys as `keys` and sum their latest values as `total`.

    A null latest value counts as 0 and still supersedes the previous value.
    """
    projected_df = df.select(*dict.fromkeys([*group_by, key_col, value_col, *order_by]))
    return (
        latest_per_key(projected_df, [*group_by, key_col], order_by)
        .groupBy(*group_by)
        .agg(F.count("*").alias("keys"), sum_or_zero(value_col).alias("total"))
    )


def group_for_sort_aggregate(df: DataFrame, keys: Sequence[str]) -> GroupedData:
    """Group by `keys` for struct or string aggregates, which force sort-based aggregation.

    A hash of the keys is prepended as the extra grouping column `_key_hash`, so most sort
    comparisons are resolved on a single number instead of on strings shared by many rows.
    """
    return df.withColumn("_key_hash", F.xxhash64(*keys)).groupBy("_key_hash", *keys)
