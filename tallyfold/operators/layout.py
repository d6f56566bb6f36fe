"""Physical data layout: hash bucketing, repartitioning, and diagnostics for both."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyfold.functions.columns import sum_or_zero
from tallyfold.functions.hashing import compute_bucket, string_hash
from tallyfold.session import materialize

DEFAULT_BUCKETS = 2
_HASH_BITS = 32
_COARSE_BITS = 16


def hash_bucket(
    df: DataFrame,
    key_col: str,
    num_buckets: int = DEFAULT_BUCKETS,
    *,
    cluster_by: Sequence[str] = ()
) -> DataFrame:
    """Add each key's hash `bucket` and repartition so that the partition ID equals the bucket.

    A single task fetches each bucket, so rows are first clustered by the key and by `cluster_by`
    (additional columns with repeated values) to improve shuffle compression.
    """
    # Sorting on a single number is faster than sorting on the strings.
    sort_key = F.shiftleft(F.hash(key_col).cast("bigint"), 32) + F.pmod(
        F.hash(key_col, *cluster_by), 2**32
    )
    return (
        df.sortWithinPartitions(sort_key)
        .withColumn("bucket", compute_bucket(key_col, num_buckets))
        .repartitionById(num_buckets, "bucket")
    )


def resize_partitions(df: DataFrame, partitions: int, *, shuffle: bool) -> DataFrame:
    """Repartition round-robin to `partitions`, or coalesce down to it if `shuffle` is false."""
    return df.repartition(partitions) if shuffle else df.coalesce(partitions)


def partition_profile(df: DataFrame, partitions: int, key_col: str) -> DataFrame:
    """Count the rows and distinct keys in each of the `partitions` of `df`.

    Empty partitions are included.
    """
    key_counts = (
        df.withColumn("partition_no", F.spark_partition_id())
        .groupBy("partition_no", key_col)
        .agg(F.count("*").alias("rows"))
    )
    partition_ids = df.sparkSession.range(partitions).select(
        F.col("id").cast("int").alias("partition_no")
    )
    return (
        key_counts.unionByName(partition_ids, allowMissingColumns=True)
        .groupBy("partition_no")
        .agg(sum_or_zero("rows").alias("row_count"), F.count("rows").alias("key_count"))
        .select(F.lit(partitions).alias("partition_count"), "*")
    )


def split_oversized_buckets(
    df: DataFrame, key_col: str, max_percent: float = 1
) -> DataFrame:
    """Plan hash buckets `(modulus, remainder)` that hold at most `max_percent` of the rows.

    Starting from modulus 2, an oversized bucket is split in two by doubling its modulus, unless
    all its rows have the same hash. Null keys hash to 0, and empty buckets are omitted.

    To avoid one job per doubling, candidate buckets are sized in two tiers. The first covers every
    modulus up to 2^16 by rolling up 65,536 coarse buckets. The second refines the coarse buckets
    that are still oversized, of which there are fewer than 100 / `max_percent`.
    """
    unsigned_hash = F.pmod(
        F.coalesce(string_hash(key_col), F.lit(0)), F.lit(1 << _HASH_BITS)
    )
    key_counts = (
        df.groupBy(key_col).count().select(unsigned_hash.alias("remainder"), "count")
    )
    hashes = materialize(
        key_counts.groupBy("remainder")
        .agg(F.sum("count").alias("row_count"))
        .withColumn("hash_count", F.lit(1))
    )
    total_rows = hashes.agg(sum_or_zero("row_count")).first()[0]

    def should_split(row_count: Column, hash_count: Column) -> Column:
        return (row_count * 100 > total_rows * max_percent) & (hash_count > 1)

    is_split = should_split(F.col("row_count"), F.col("hash_count"))
    coarse_buckets = _roll_up_buckets(hashes, _COARSE_BITS, _COARSE_BITS)
    oversized_buckets = coarse_buckets.filter(is_split).select(
        F.col("remainder").alias("counter")
    )
    join_condition = F.col("remainder") % (1 << _COARSE_BITS) == F.col("counter")
    hashes_to_split = hashes.join(
        F.broadcast(oversized_buckets), join_condition, "left_semi"
    )
    candidates = _roll_up_buckets(coarse_buckets, 1, _COARSE_BITS).unionByName(
        _roll_up_buckets(hashes_to_split, _COARSE_BITS + 1, _HASH_BITS)
    )

    # Keep only leaf buckets: those that are not split but whose parent was.
    siblings = Window.partitionBy("modulus", F.expr("remainder % (modulus DIV 2)"))
    parent_split = should_split(
        F.sum("row_count").over(siblings), F.sum("hash_count").over(siblings)
    )
    return (
        candidates.withColumn("reached", (F.col("modulus") == 2) | parent_split)
        .filter(F.col("reached") & ~is_split)
        .drop("reached")
    )


def _roll_up_buckets(buckets: DataFrame, min_bits: int, max_bits: int) -> DataFrame:
    """Roll up fine-grained bucket counts to every modulus from 2^min_bits to 2^max_bits."""
    moduli = F.lit([1 << bits for bits in range(min_bits, max_bits + 1)])
    return (
        buckets.withColumn("modulus", F.explode(moduli.cast("array<bigint>")))
        .groupBy("modulus", (F.col("remainder") % F.col("modulus")).alias("remainder"))
        .agg(
            F.sum("row_count").alias("row_count"),
            F.sum("hash_count").alias("hash_count"),
        )
    )
