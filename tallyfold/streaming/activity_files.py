"""Incrementally update city totals as activity text files arrive in a folder.

Files may arrive in any order: the latest count is determined by file name, not arrival time. Files
must be moved into the folder atomically and must not change afterwards. If file sizes vary widely,
run the query within `tallyfold.sources.text.pin_split_size`.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyfold.operators.sums import DEFAULT_BASELINE, add_baseline_rows
from tallyfold.plans.activity_files import parse_activity
from tallyfold.sources.batches import BatchTable
from tallyfold.sources.text import LINE_ORDER, with_line_order
from tallyfold.streaming.totals import LatestTotals
from tallyfold.streaming.triggers import start


def start_city_totals(
    lines: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Load unprocessed files from `stream_lines` into the city totals and record their names.

    When run without an interval, for example nightly, this acts as an incremental batch load.
    """
    spark = lines.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with _parse_and_cache(batch_df) as records:
            _load_batch(spark, folder, records, batch_id)
            line_counts = records.groupBy("file_name").agg(
                F.count("*").alias("line_count")
            )
            loaded_files(spark, folder).upsert(line_counts, batch_id)

    return start(spark, lines.writeStream.foreachBatch(process_batch), folder, interval)


def start_city_report(
    lines: DataFrame,
    folder: str,
    baseline: int = DEFAULT_BASELINE,
    interval: str | None = None,
) -> StreamingQuery:
    """Refresh `city_report` as files arrive, with a total row and a baseline row per city."""
    spark = lines.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with _parse_and_cache(batch_df) as records:
            _load_batch(spark, folder, records, batch_id)
        totals = read_city_totals(spark, folder).select(
            "city_id", F.col("total").alias("cnt")
        )
        city_report(spark, folder).replace(
            add_baseline_rows(totals, "cnt", baseline), batch_id
        )

    return start(spark, lines.writeStream.foreachBatch(process_batch), folder, interval)


def read_city_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Read `users` and `total` per city for the files loaded so far, deduplicated by user."""
    return _totals(spark, folder).read().toDF("city_id", "users", "total")


def city_report(spark: SparkSession, folder: str) -> BatchTable:
    """Return the report table maintained by `start_city_report`."""
    return BatchTable(spark, f"{folder}/report", "city_id string, cnt bigint")


def loaded_files(spark: SparkSession, folder: str) -> BatchTable:
    """Return the table of files loaded by `start_city_totals`."""
    return BatchTable(spark, f"{folder}/files", "file_name string, line_count bigint")


def quarantine(spark: SparkSession, folder: str) -> BatchTable:
    """Return the table of lines rejected for having fewer than four fields."""
    return BatchTable(spark, f"{folder}/quarantine", "file_name string, line string")


@contextmanager
def _parse_and_cache(lines: DataFrame) -> Iterator[DataFrame]:
    """Parse a batch and cache it for multiple writes. Only short lines retain their raw text."""
    parsed = parse_activity(with_line_order(lines)).drop("school_id", "is_long")
    records = parsed.withColumn(
        "line", F.when(F.col("is_short"), F.col("line"))
    ).persist()
    try:
        yield records
    finally:
        records.unpersist()


def _load_batch(
    spark: SparkSession, folder: str, records: DataFrame, batch_id: int
) -> None:
    is_short = F.col("is_short")
    quarantine(spark, folder).upsert(
        records.filter(is_short).select("file_name", "line"), batch_id
    )
    _totals(spark, folder).apply(records.filter(~is_short), batch_id)


def _totals(spark: SparkSession, folder: str) -> LatestTotals:
    return LatestTotals(
        spark,
        folder,
        "city_id string, user_id string, file_name string, split_start bigint, "
        "line_order bigint, cnt int",
        keys=["city_id", "user_id"],
        order_by=LINE_ORDER,
        group_by=["city_id"],
        measures=["cnt"],
    )
