"""Date ranges with exclusive bounds, and year-on-year growth calculations."""

from dataclasses import dataclass
from datetime import datetime, time

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyfold.functions.columns import ColumnLike, as_column, sum_or_zero


@dataclass(frozen=True)
class DateRange:
    """An interval between two timezone-naive timestamps, with both bounds exclusive."""

    start: datetime
    end: datetime

    def __post_init__(self) -> None:
        if self.start.tzinfo or self.end.tzinfo:
            raise ValueError(
                "the bounds of a range are wall-clock times without a zone"
            )

    @classmethod
    def of_year(cls, year: int) -> "DateRange":
        """Return the range from 1 January to 31 December of `year`, excluding both days."""
        return cls(datetime(year, 1, 1), datetime(year, 12, 31))

    def year_earlier(self) -> "DateRange":
        """Return the range shifted back one year, using the same rules as `previous_year`."""
        return DateRange(_subtract_year(self.start), _subtract_year(self.end))

    def contains(self, date_col: ColumnLike) -> Column:
        """Check whether `date_col`, truncated to midnight, is in range. Null input returns null.

        The bounds are date literals, so a filter on a stored date is pushed down to the file scan.
        """
        date_col = as_column(date_col).cast("date")
        start, end = (
            F.expr(f"DATE '{bound.date()}'") for bound in (self.start, self.end)
        )
        return (date_col > start) & (
            date_col < end if self.end.time() == time.min else date_col <= end
        )


def timestamp_ntz_literal(moment: datetime) -> Column:
    """Return a `TIMESTAMP_NTZ` literal, which is unaffected by time zone settings."""
    return F.expr(f"TIMESTAMP_NTZ '{moment.isoformat()}'")


def previous_year(moment: ColumnLike) -> Column:
    """Subtract one calendar year, mapping 29 February to 1 March."""
    moment = as_column(moment)
    is_leap_day = (F.month(moment) == 2) & (F.dayofmonth(moment) == 29)
    adjusted = F.when(is_leap_day, moment + F.expr("INTERVAL 1 DAY")).otherwise(moment)
    return adjusted - F.expr("INTERVAL 1 YEAR")


def percent_change(current: ColumnLike, previous: ColumnLike) -> Column:
    """Return the change as a percentage of the signed `previous` value, or 0 if that is 0."""
    current = as_column(current)
    previous = as_column(previous)
    return F.when(previous == 0, 0.0).otherwise(
        F.try_divide(current - previous, previous) * 100
    )


def sum_in_period(
    metric: ColumnLike, date_col: ColumnLike, period: DateRange
) -> Column:
    """Aggregate function: sum `metric` over rows dated within `period`, defaulting to 0."""
    return sum_or_zero(F.when(period.contains(date_col), as_column(metric)))


def period_sums(
    metric: ColumnLike, date_col: ColumnLike, period: DateRange
) -> tuple[Column, Column]:
    """Aggregate function: return the sums for `period` and for the same period a year earlier.

    If the two periods overlap, a row can contribute to both sums.
    """
    return sum_in_period(metric, date_col, period), sum_in_period(
        metric, date_col, period.year_earlier()
    )


def year_on_year(metric: ColumnLike, date_col: ColumnLike, period: DateRange) -> Column:
    """Aggregate function: return the percent change between the two `period_sums`.

    Works in both grouped and global aggregations.
    """
    return percent_change(*period_sums(metric, date_col, period))


def _subtract_year(moment: datetime) -> datetime:
    if (moment.month, moment.day) == (2, 29):
        moment = moment.replace(month=3, day=1)
    return moment.replace(year=moment.year - 1)
