"""Skew-resistant window aggregations and joins.

Hot keys are detected from a small sample. The sample only affects the execution strategy: every
row is processed, and results are the same regardless of which keys are classified as hot.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyfold.functions.columns import alias_columns
from tallyfold.functions.hashing import compute_salt
from tallyfold.operators.joins import fits_broadcast, join_on_keys
from tallyfold.session import materialize, shuffle_partitions

HOT_KEY_ROWS_SETTING = "spark.tallyfold.hotKeyRows"
_MIN_HOT_KEY_ROWS = 50_000
_SAMPLED_ROWS_PER_HOT_KEY = 50


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate on `keys` that matches the hot keys of `df`, or None if there are none.

    A key is hot if it has at least 50,000 rows and more than an average shuffle partition. If set,
    `spark.tallyfold.hotKeyRows` is the minimum row count instead. The number of hot keys is capped
    at the shuffle partition count, largest first, so one row per hot key is safe to broadcast.
    """
    spark = df.sparkSession
    num_partitions = shuffle_partitions(df.sparkSession)
    configured_threshold = spark.conf.get(HOT_KEY_ROWS_SETTING, None)
    threshold = int(configured_threshold or _MIN_HOT_KEY_ROWS)
    fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / threshold)
    key_hash = F.xxhash64(*keys)
    counts = dict(
        df.sample(fraction, seed=0)
        .rollup(key_hash.alias("fingerprint"))
        .count()
        .filter(F.col("count") >= threshold * fraction)
        .orderBy(F.desc("count"), "fingerprint")
        .take(num_partitions + 1)
    )
    avg_rows = counts.pop(None, 0) / num_partitions
    hot_hashes = [
        key for key, count in counts.items() if configured_threshold or count > avg_rows
    ]
    return key_hash.isin(hot_hashes) if hot_hashes else None


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add `aggregates` to each row, computed over all rows with the same key.

    Non-hot keys use one shuffle and a window. Hot-key rows are not shuffled and get their values
    from a broadcast join. `df` is read more than once, so materialize it if it is expensive.
    """
    key_window = Window.partitionBy(*keys)
    window_exprs = {
        name: aggregate.over(key_window) for name, aggregate in aggregates.items()
    }
    is_hot = find_hot_keys(df, keys)
    if is_hot is None:
        return df.withColumns(window_exprs)
    hot_df = materialize(df.filter(is_hot))
    hot_aggs = F.broadcast(hot_df.groupBy(*keys).agg(*alias_columns(aggregates)))
    return (
        df.filter(~is_hot)
        .withColumns(window_exprs)
        .unionByName(join_on_keys(hot_df, hot_aggs, keys))
    )


def with_shard(
    df: DataFrame, keys: Sequence[str], spread_by: Sequence[str]
) -> DataFrame:
    """Add a `shard` column: a salt derived from `spread_by` for hot keys, and 0 for other keys."""
    return df.withColumn(
        "shard", _compute_shard(df, find_hot_keys(df, keys), spread_by)
    )


def join_lookup_tables(
    df: DataFrame, lookups: Mapping[str, DataFrame], spread_by: Sequence[str]
) -> DataFrame:
    """Left-join lookup tables of any size; `lookups` maps each join key to a table unique on it.

    Small tables are broadcast. For large tables, hot keys are salted by `spread_by`, and only the
    lookup rows for hot keys are replicated across the salts. Joins are null-safe.
    """
    all_shards = F.sequence(F.lit(0), F.lit(shuffle_partitions(df.sparkSession) - 1))
    joined_df = df
    for join_key, lookup_df in lookups.items():
        lookup_df = materialize(lookup_df)
        if fits_broadcast(lookup_df):
            joined_df = join_on_keys(
                joined_df, F.broadcast(lookup_df), [join_key], "left"
            )
        elif (is_hot := find_hot_keys(df, [join_key])) is None:
            joined_df = join_on_keys(joined_df, lookup_df, [join_key], "left")
        else:
            salted_df = joined_df.withColumn(
                "_shard", _compute_shard(df, is_hot, spread_by)
            )
            shards = F.when(is_hot, all_shards).otherwise(F.array(F.lit(0)))
            replicated_df = lookup_df.withColumn("_shard", F.explode(shards))
            joined_df = join_on_keys(
                salted_df, replicated_df, [join_key, "_shard"], "left"
            ).drop("_shard")
    return joined_df


def _compute_shard(
    df: DataFrame, is_hot: Column | None, spread_by: Sequence[str]
) -> Column:
    if is_hot is None:
        return F.lit(0)
    return F.when(
        is_hot, compute_salt(spread_by, shuffle_partitions(df.sparkSession))
    ).otherwise(0)
