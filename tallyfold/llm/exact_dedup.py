"""Exact deduplication with salted, skew-resistant aggregation, using only DataFrame operations."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyfold.llm.corpus import ascii_lower, text_or_empty
from tallyfold.operators.skew import join_lookup_tables
from tallyfold.session import materialize


def sha256(content: Column) -> Column:
    return F.sha2(content, 256)


def find_exact_duplicates(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    normalise: Callable[[Column], Column] = ascii_lower,
    digest: Callable[[Column], Column] = sha256,
    salts: int = 256,
) -> DataFrame:
    """Group documents by normalised text and mark the largest id in each group as kept.

    Returns one row per input row with `id`, `keep_id`, `group_size`, `kept` and `digest`, a string
    hash of the normalised text. Texts are compared in full, so a cheaper `digest` function with
    hash collisions produces the same groups.

    Null text is treated as empty, and all empty texts form one group. Non-null ids take precedence
    over null ids. Duplicate rows count towards `group_size` and get the same result, so every row
    whose id equals its group's `keep_id` is `kept`. Texts may be of any length, other columns are
    ignored, and empty input returns no rows.
    """
    content = normalise(text_or_empty(text_col))
    rows = docs.select(F.col(id_col).alias("id"), content.alias("content"))
    rows = rows.withColumn("digest", digest(F.col("content")))
    groups = materialize(_find_duplicate_or_colliding_groups(rows, salts))

    # Use the digest alone as the join key unless it collides, to avoid shuffling the texts again.
    collisions = groups.filter("collides").select("digest", "collides").distinct()
    flagged = join_lookup_tables(rows, {"digest": collisions}, ["id"])
    keyed = flagged.select("id", "digest", _group_key().alias("key"))
    members = join_lookup_tables(
        keyed, {"key": groups.select("key", "keep_id", "group_size")}, ["id"]
    )

    keep_id = F.coalesce("keep_id", "id")
    return members.select(
        "id",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        keep_id.eqNullSafe(F.col("id")).alias("kept"),
        "digest",
    )


def _find_duplicate_or_colliding_groups(rows: DataFrame, salts: int) -> DataFrame:
    """Return the groups that have multiple rows or share a digest with another group.

    All rows in a partition get the same salt, so the first map-side aggregation emits one row per
    text and partition. A text present in every partition is spread over `salts` reduce tasks, and
    the final aggregation merges at most `salts` partial results. Both aggregations include the
    content in the grouping key.
    """
    partial_groups = (
        rows.withColumn("salt", F.spark_partition_id() % salts)
        .groupBy("digest", "salt", "content")
        .agg(F.max("id").alias("winner"), F.count("*").alias("rows"))
    )
    groups = (
        partial_groups.repartition("digest")
        .groupBy("digest", "content")
        .agg(F.max("winner").alias("keep_id"), F.sum("rows").alias("group_size"))
        .withColumn("collides", F.count("*").over(Window.partitionBy("digest")) > 1)
    )
    return groups.filter(F.col("collides") | (F.col("group_size") > 1)).select(
        _group_key().alias("key"), "digest", "collides", "keep_id", "group_size"
    )


def _group_key() -> Column:
    return F.concat_ws(":", "digest", F.when(F.col("collides"), F.col("content")))
