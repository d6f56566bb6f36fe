"""Global sorting, row numbering and ranking without sending a table or hot key to a single task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyfold.functions.columns import ColumnLike, alias_columns
from tallyfold.functions.hashing import jvm_string_hash
from tallyfold.operators.joins import join_on_keys
from tallyfold.operators.skew import find_hot_keys, with_group_aggregates
from tallyfold.session import materialize, shuffle_partitions

# `monotonically_increasing_id` stores the row's index within its partition in the lower 33 bits.
_ROW_NUMBER_MASK = (1 << 33) - 1
_POSITIONS_PER_ARRAY = 4096


def number_rows(
    df: DataFrame, order_by: Sequence[ColumnLike], output_col: str
) -> DataFrame:
    """Return the rows globally sorted, with a 1-based row number prepended as `output_col`.

    Rows that tie on `order_by` go to the same task, so end it with a unique tiebreaker column.
    """
    row_index = F.monotonically_increasing_id().bitwiseAND(_ROW_NUMBER_MASK)
    sorted_df = materialize(
        _sort_into_range_partitions(df, order_by).withColumn("_row", row_index)
    )
    row_offset, _ = _compute_range_offsets(sorted_df, F.lit(1))
    return sorted_df.select(
        (row_offset + F.col("_row") + 1).alias(output_col), *df.columns
    )


def sort_by_composite_key(
    df: DataFrame, key_col: str, value_col: str, then_by: Sequence[str] = ()
) -> DataFrame:
    """Sort full records in report order and add the row number as `sort_pos`.

    Report order is key hash ascending (nulls first), value descending (nulls last), then key
    ascending. The `then_by` columns break any remaining ties.
    """
    hashed_df = df.withColumn("_hash", jvm_string_hash(key_col))
    return number_rows(
        hashed_df, [*_report_order(key_col, value_col), *then_by], "sort_pos"
    ).drop("_hash")


def secondary_sort(df: DataFrame, key_col: str, value_col: str) -> DataFrame:
    """Sort key-value pairs in report order and add the row number as `sort_pos`.

    Duplicate pairs are collapsed into one row with a count, sorted, and then expanded over evenly
    sized partitions. Only distinct pairs are shuffled, so a frequent pair does not cause skew.
    """
    pair_counts = df.groupBy(key_col, value_col).agg(F.count("*").alias("_copies"))
    hashed_df = pair_counts.withColumn("_hash", jvm_string_hash(key_col))
    order = _report_order(key_col, value_col)
    sorted_df = materialize(_sort_into_range_partitions(hashed_df, order))
    row_offset, total_rows = _compute_range_offsets(sorted_df, F.col("_copies"))
    window = (
        Window.partitionBy("_range")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    end_pos = row_offset + F.sum("_copies").over(window)
    spans = sorted_df.select(
        key_col,
        value_col,
        (end_pos - F.col("_copies") + 1).alias("_first"),
        end_pos.alias("_last"),
    )
    return _explode_spans(spans, total_rows).select("sort_pos", key_col, value_col)


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnLike], limit: int
) -> DataFrame:
    """Return the top `limit` rows per key, with a 1-based row number as `place`.

    For limits up to `spark.sql.optimizer.windowGroupLimitThreshold`, Spark applies the limit in
    each task before the shuffle, so a hot key's remaining rows are never shuffled.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= limit)


def rank_per_group(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    id_col: str,
    **aggregates: Column,
) -> DataFrame:
    """Add each row's rank within its key by descending `value_col` as `place`, plus `aggregates`.

    Ties share a rank and leave gaps. The aggregates cover all rows of the key. Hot keys are ranked
    with a global sort, where `id_col`, which is unique within a key, spreads tied rows across
    partitions. `df` is read more than once, so materialize it if it is expensive to compute.
    """
    key_window = Window.partitionBy(*keys)
    window_exprs = {
        name: aggregate.over(key_window) for name, aggregate in aggregates.items()
    }
    window_exprs["place"] = (
        F.rank().over(key_window.orderBy(F.desc(value_col))).cast("bigint")
    )
    is_hot = find_hot_keys(df, keys)
    if is_hot is None:
        return df.withColumns(window_exprs)

    sorted_df = number_rows(
        df.filter(is_hot), [*keys, F.desc(value_col), id_col], "_position"
    )
    min_pos = F.min("_position")
    hot_aggs = sorted_df.groupBy(*keys).agg(
        min_pos.alias("_key_start"), *alias_columns(aggregates)
    )
    tie_groups = with_group_aggregates(
        sorted_df, [*keys, value_col], _tie_start=min_pos
    )
    hot_df = join_on_keys(tie_groups, F.broadcast(hot_aggs), keys).withColumn(
        "place", F.col("_tie_start") - F.col("_key_start") + 1
    )
    return (
        df.filter(~is_hot)
        .withColumns(window_exprs)
        .union(hot_df.select(*df.columns, *window_exprs))
    )


def _report_order(key_col: str, value_col: str) -> list[Column]:
    return [F.asc_nulls_first("_hash"), F.desc_nulls_last(value_col), F.asc(key_col)]


def _sort_into_range_partitions(
    df: DataFrame, order_by: Sequence[ColumnLike]
) -> DataFrame:
    """Sort the rows globally and add the partition ID as `_range`.

    Spark picks range boundaries by sampling, so they are only stable once materialized.
    """
    return df.orderBy(*order_by).withColumn("_range", F.spark_partition_id())


def _compute_range_offsets(sorted_df: DataFrame, weight: Column) -> tuple[Column, int]:
    """Return the cumulative `weight` of all preceding range partitions, and the grand total.

    Collects one row per partition to the driver.
    """
    weights = dict(sorted_df.groupBy("_range").agg(F.sum(weight)).collect())
    ordered_weights = (
        weights.get(range_id, 0) for range_id in range(max(weights, default=0) + 1)
    )
    offsets = list(accumulate(ordered_weights, initial=0))
    return (
        F.from_json(F.lit(str(offsets)), "array<bigint>")[F.col("_range")],
        offsets[-1],
    )


def _explode_spans(spans: DataFrame, total_rows: int) -> DataFrame:
    """Explode spans to one row per position, `_first` to `_last`, sorted and evenly partitioned."""
    num_partitions = min(
        shuffle_partitions(spans.sparkSession), total_rows // _POSITIONS_PER_ARRAY + 1
    )
    rows_per_partition = total_rows // num_partitions + 1
    partitioned_spans = (
        _split_spans(spans, rows_per_partition)
        .repartitionById(num_partitions, F.col("_piece").cast("int"))
        .sortWithinPartitions("_first")
    )
    chunked_spans = _split_spans(partitioned_spans, _POSITIONS_PER_ARRAY)
    return chunked_spans.withColumn(
        "sort_pos", F.explode(F.sequence("_first", "_last"))
    )


def _split_spans(spans: DataFrame, chunk_size: int) -> DataFrame:
    """Split spans at every multiple of `chunk_size`, adding the chunk index as `_piece`."""
    chunk_ids = F.sequence(
        F.expr(f"_first DIV {chunk_size}"), F.expr(f"_last DIV {chunk_size}")
    )
    start = F.col("_piece") * chunk_size
    return spans.withColumn("_piece", F.explode(chunk_ids)).withColumns(
        {
            "_first": F.greatest("_first", start),
            "_last": F.least("_last", start + chunk_size - 1),
        }
    )
