"""Streaming jobs for the activity feed, whose reports may be late, out of order or duplicated."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyfold.functions.casts import coerce_int
from tallyfold.operators.joins import fits_broadcast
from tallyfold.plans.feed import CITY_USER_KEYS, select_with_parsed_count, is_late
from tallyfold.sources.batches import BatchTable
from tallyfold.sources.folders import Folder
from tallyfold.sources.outputs import append_to_table
from tallyfold.sources.tables import ACTIVITY_REPORTS, inline_table
from tallyfold.streaming.totals import LatestTotals
from tallyfold.streaming.triggers import start

MAX_DAYS_LATE = 7
MAX_DAYS_EARLY = 1

_EVENT_ORDER = ("reported_at", "report_id")
_COUNT_SCHEMA = "city_id string, user_id string, reported_at timestamp_ntz, report_id bigint, cnt_value int"
_INGESTED_SCHEMA = (
    "report_id bigint, city_id string, school_id string, user_id string, cnt_value int, "
    "reported_at timestamp_ntz, is_late boolean"
)


def start_report_ingest(
    reports: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Append typed reports with a late flag, dropping duplicates no matter when they arrive.

    Deduplicating against the target table avoids growing executor state and makes batch replays
    idempotent. Duplicates share the same `received_at`, so each batch is compared only with stored
    reports received on the same days.
    """
    table = Folder(reports.sparkSession, f"{folder}/reports")
    typed = reports.select(
        "report_id",
        "city_id",
        "school_id",
        "user_id",
        coerce_int("cnt").alias("cnt_value"),
        "reported_at",
        is_late().alias("is_late"),
        F.col("received_at").cast("date").alias("received_day"),
    ).withColumn("received_month", F.trunc("received_day", "month"))

    def append_reports(df: DataFrame) -> None:
        # Rebalance to avoid small files within a month and to split skewed months.
        rebalanced = df.hint("rebalance", "received_month")
        sorted_df = rebalanced.sortWithinPartitions("received_month", "received_day")
        append_to_table(sorted_df, table.path, partition_by=["received_month"])

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        batch_df = batch_df.distinct()
        if not table.exists():
            append_reports(batch_df)
            return
        try:
            append_reports(_exclude_stored_reports(batch_df.persist(), table))
        finally:
            batch_df.unpersist()

    return start(
        reports.sparkSession,
        typed.writeStream.foreachBatch(process_batch),
        folder,
        interval,
    )


def read_ingested_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Read the reports written by `start_report_ingest`."""
    table = Folder(spark, f"{folder}/reports")
    if not table.exists():
        return inline_table(spark, [], _INGESTED_SCHEMA)
    return (
        spark.read.schema(_INGESTED_SCHEMA).parquet(table.path).drop("received_month")
    )


def start_city_totals(
    reports: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain city totals using each user's latest count by event time (the device's clock)."""
    totals = _city_totals(reports.sparkSession, folder)
    counts = select_with_parsed_count(reports, *CITY_USER_KEYS, *_EVENT_ORDER)
    writer = counts.writeStream.foreachBatch(totals.apply)
    return start(reports.sparkSession, writer, folder, interval)


def read_city_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Read the `users` and `total` per city maintained by `start_city_totals`."""
    return _city_totals(spark, folder).read().toDF("city_id", "users", "total")


def start_daily_city_totals(
    reports: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain totals per city and `reported_at` date, deduplicated by user.

    A report goes to `out_of_window_reports` if its event time is null, or more than `MAX_DAYS_LATE`
    days before or `MAX_DAYS_EARLY` days after its arrival. Using each report's arrival time instead
    of a watermark keeps the result independent of batching and robust to a device's clock skew.
    """
    spark = reports.sparkSession
    totals = _daily_totals(spark, folder)
    out_of_window = out_of_window_reports(spark, folder)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        out_of_window.upsert(batch_df.filter(~_is_within_arrival_window()), batch_id)
        counts = select_with_parsed_count(
            batch_df.filter(_is_within_arrival_window()), *CITY_USER_KEYS, *_EVENT_ORDER
        )
        totals.apply(
            counts.withColumn("report_day", F.col("reported_at").cast("date")), batch_id
        )

    return start(
        spark, reports.writeStream.foreachBatch(process_batch), folder, interval
    )


def read_daily_city_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Read `users` and `total` per city and `report_day`, written by `start_daily_city_totals`."""
    return (
        _daily_totals(spark, folder)
        .read()
        .toDF("city_id", "report_day", "users", "total")
    )


def out_of_window_reports(spark: SparkSession, folder: str) -> BatchTable:
    """Return the table of raw reports quarantined by `start_daily_city_totals`."""
    return BatchTable(spark, f"{folder}/untimely", ACTIVITY_REPORTS.schema)


def _exclude_stored_reports(batch_df: DataFrame, table: Folder) -> DataFrame:
    days = [day for (day,) in batch_df.select("received_day").distinct().collect()]
    partitions = {f"received_month={day.replace(day=1)}" for day in days}
    paths = [f"{table.path}/{name}" for name in sorted(partitions) if table.has(name)]
    if not paths:
        return batch_df
    stored = batch_df.sparkSession.read.schema(
        "report_id bigint, received_day date"
    ).parquet(*paths)
    existing_ids = stored.filter(F.col("received_day").isin(days))
    incoming_ids = batch_df.select("report_id")
    if fits_broadcast(incoming_ids):
        # After the semi join, the existing IDs are no larger than the batch and can be broadcast.
        existing_ids = F.broadcast(
            existing_ids.join(F.broadcast(incoming_ids), "report_id", "left_semi")
        )
    return batch_df.join(existing_ids, "report_id", "left_anti")


def _is_within_arrival_window() -> Column:
    earliest = F.col("received_at") - F.make_dt_interval(F.lit(MAX_DAYS_LATE))
    latest = F.col("received_at") + F.make_dt_interval(F.lit(MAX_DAYS_EARLY))
    return F.coalesce(F.col("reported_at").between(earliest, latest), F.lit(False))


def _city_totals(spark: SparkSession, folder: str) -> LatestTotals:
    return LatestTotals(
        spark,
        folder,
        _COUNT_SCHEMA,
        keys=CITY_USER_KEYS,
        order_by=_EVENT_ORDER,
        group_by=["city_id"],
        measures=["cnt_value"],
    )


def _daily_totals(spark: SparkSession, folder: str) -> LatestTotals:
    return LatestTotals(
        spark,
        folder,
        f"{_COUNT_SCHEMA}, report_day date",
        keys=[*CITY_USER_KEYS, "report_day"],
        order_by=_EVENT_ORDER,
        group_by=["city_id", "report_day"],
        measures=["cnt_value"],
        narrow_key="report_day",
        period=F.trunc("report_day", "month"),
    )
