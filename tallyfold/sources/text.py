"""Text file I/O: ordered line reads, TSV parsing and text output."""

from collections.abc import Sequence
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyfold.functions.columns import with_column_no_pushdown
from tallyfold.operators.joins import broadcast_if_small
from tallyfold.session import materialize, session_settings
from tallyfold.sources.outputs import publishing
from tallyfold.sources.tables import MAX_FILE_AGE_OPTIONS

# Sort columns that order lines by file name, then by position within the file.
LINE_ORDER = ("file_name", "split_start", "line_order")
_SPLIT_KEYS = ["file_name", "split_start"]


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder's text files into a `line` column plus the `LINE_ORDER` columns.

    Large files are read in parallel splits. Deriving the ordering columns requires no shuffle.
    """
    return with_line_order(_with_file_metadata(spark.read.text(folder)))


def stream_lines(spark: SparkSession, folder: str, **options: object) -> DataFrame:
    """Stream lines from files arriving in a folder. Apply `with_line_order` to each micro-batch."""
    return _with_file_metadata(
        spark.readStream.options(**{**MAX_FILE_AGE_OPTIONS, **options}).text(folder)
    )


def with_line_order(lines: DataFrame) -> DataFrame:
    """Add `line_order`, which is consecutive within a split. Apply directly after the scan."""
    return lines.withColumn("line_order", F.monotonically_increasing_id())


def line_sort_key() -> Column:
    """Encode `LINE_ORDER` as one order-preserving string, for any number of files and lines."""
    padded_numbers = (F.lpad(F.hex(name), 16, "0") for name in LINE_ORDER[1:])
    return F.concat("file_name", F.lit("\0"), *padded_numbers)


def summarize_splits(lines: DataFrame, *aggregates: Column) -> DataFrame:
    """Return one row per split with `line_count`, any extra `aggregates`, and `position_shift`.

    Adding `position_shift` to `line_order` gives a line's 1-based position in its file.
    """
    splits = lines.groupBy(*_SPLIT_KEYS).agg(
        F.count("*").alias("line_count"),
        F.min("line_order").alias("first_order"),
        *aggregates,
    )
    cumulative_window = Window.partitionBy("file_name").orderBy("split_start")
    lines_before = F.sum("line_count").over(cumulative_window) - F.col("line_count")
    shift = lines_before - F.col("first_order") + 1
    return splits.withColumn("position_shift", shift)


def with_line_positions(lines: DataFrame) -> DataFrame:
    """Add `line_pos`, the 1-based line number per file. Requires an extra scan to count lines.

    Both scans must use the same split boundaries, so build and consume the result within
    `pin_split_size`. If the boundaries differ, the job fails instead of returning wrong positions.
    """
    splits = broadcast_if_small(materialize(summarize_splits(lines)))
    index_in_split = F.col("line_order") - F.col("first_order")
    position = F.when(
        (index_in_split >= 0) & (index_in_split < F.col("line_count")),
        F.col("line_order") + F.col("position_shift"),
    ).otherwise(
        F.raise_error("the files were cut differently when their lines were counted")
    )
    return lines.join(splits, _SPLIT_KEYS, "left").select(
        *lines.columns, position.alias("line_pos")
    )


def pin_split_size(spark: SparkSession) -> AbstractContextManager:
    """Return a context manager that makes text file splits balanced and deterministic.

    By default, Spark sizes splits based on the currently available executors and assumes a 4 MB
    open cost even for small files, which assigns too much of a large file to a single task.
    """
    defaults = {
        "spark.sql.files.minPartitionNum": spark.sparkContext.defaultParallelism,
        "spark.sql.files.openCostInBytes": 128 * 1024,
    }
    unset = {
        name: value
        for name, value in defaults.items()
        if spark.conf.get(name, None) is None
    }
    return session_settings(spark, unset)


def parse_tsv(
    lines: DataFrame, names: Sequence[str], *, strict: bool = False
) -> DataFrame:
    """Parse the leading tab-separated fields of each `line` verbatim into the columns `names`.

    Headers and quoting are not supported, and trailing empty fields are ignored. `is_long` flags
    lines with more fields than names. `is_short` flags lines with fewer, whose fields are all set
    to null; in `strict` mode such lines fail the job instead.
    """
    field_count = F.size("_fields")
    fields = F.when(field_count >= len(names), F.col("_fields"))
    if strict:
        message = F.concat(
            F.lit(f"fewer than {len(names)} fields in the line: "), "line"
        )
        fields = fields.otherwise(F.raise_error(message))
    split = F.split(F.rtrim("line", F.lit("\t")), "\t", len(names) + 1)
    return with_column_no_pushdown(lines, "_fields", split).select(
        *lines.columns,
        *(F.get(fields, index).alias(name) for index, name in enumerate(names)),
        fields.isNull().alias("is_short"),
        (field_count > len(names)).alias("is_long"),
    )


def write_lines(
    df: DataFrame, line: Column, folder: str, *, replace: bool = False
) -> None:
    """Write each row's `line` expression as text, one file per partition. See `publishing`."""
    with publishing(df.sparkSession, folder, replace=replace) as staging:
        df.select(line).write.option("maxRecordsPerFile", 0).text(staging.path)


def _with_file_metadata(df: DataFrame) -> DataFrame:
    # Spark percent-encodes file names but leaves "+" as a literal, so escape it before decoding.
    encoded = F.col("_metadata.file_name")
    decoded = F.url_decode(F.replace(encoded, F.lit("+"), F.lit("%2B")))
    return df.select(
        F.when(encoded.contains("%"), decoded).otherwise(encoded).alias("file_name"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.col("value").alias("line"),
    )
