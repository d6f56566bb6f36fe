"""General-purpose column helpers."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ColumnLike = Column | str


def as_column(column: ColumnLike) -> Column:
    """Convert a column name to a `Column`, or return an existing `Column` unchanged."""
    return F.col(column) if isinstance(column, str) else column


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each expression in the mapping with its key."""
    return [column.alias(name) for name, column in columns.items()]


def sum_or_zero(value: ColumnLike) -> Column:
    """Aggregate function: return the sum of `value`, or 0 if there are no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0))


def with_column_no_pushdown(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column like `df.withColumn`, but block predicate pushdown on it.

    Spark pushes a filter below a projection by inlining the projected expression once per
    reference. Wrapping the expression in a single-row generator prevents this.
    """
    return df.withColumn(name, F.explode(F.array(expr)))
