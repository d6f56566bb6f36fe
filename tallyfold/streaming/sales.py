"""Incrementally update year-on-year growth as sales and their corrections arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyfold.functions.periods import DateRange
from tallyfold.plans.growth import (
    growth_columns,
    period_cents,
    with_typed_sales_columns,
)
from tallyfold.sources.batches import BatchTable
from tallyfold.streaming.totals import LatestTotals
from tallyfold.streaming.triggers import pin_parameters, start


def start_state_growth(
    sales: DataFrame, folder: str, period: DateRange, interval: str | None = None
) -> StreamingQuery:
    """Maintain growth per state over `period`, using each sale's latest version by `booked_at`.

    A correction retracts the previous amount from its original state and period.
    """
    spark = sales.sparkSession
    pin_parameters(spark, folder, start=period.start, end=period.end)
    sums = _state_sums(spark, folder)
    growth = _state_growth(spark, folder)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        sums.apply(batch_df, batch_id)
        growth.replace(
            sums.read().select("state", *growth_columns("current", "previous")),
            batch_id,
        )

    amounts = with_typed_sales_columns(sales).withColumns(period_cents(period))
    projected = amounts.select("id", "booked_at", "state", "current", "previous")
    return start(
        spark, projected.writeStream.foreachBatch(process_batch), folder, interval
    )


def read_state_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Read the sums and growth per state maintained by `start_state_growth`."""
    return _state_growth(spark, folder).read()


def _state_growth(spark: SparkSession, folder: str) -> BatchTable:
    schema = "state string, current_sum double, previous_sum double, growth_pct double"
    return BatchTable(spark, f"{folder}/growth", schema)


def _state_sums(spark: SparkSession, folder: str) -> LatestTotals:
    return LatestTotals(
        spark,
        folder,
        "id bigint, booked_at timestamp_ntz, state string, current bigint, previous bigint",
        keys=["id"],
        order_by=["booked_at"],
        group_by=["state"],
        measures=["current", "previous"],
        narrow_key="id",
    )
