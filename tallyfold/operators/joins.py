"""Null-safe joins and size-checked broadcast hints."""

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DataType, StringType, StructType

MAX_BROADCAST_BYTES_SETTING = "spark.tallyfold.maxBroadcastBytes"
DEFAULT_MAX_BROADCAST_BYTES = 64 * 2**20


def join_on_keys(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner, left, semi or anti join on key columns with matching names."""
    right_names = {key: f"_right_{key}" for key in keys}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(name)) for key, name in right_names.items()
    ]
    joined = left.join(right.withColumnsRenamed(right_names), join_conditions, how)
    return joined.drop(*right_names.values())


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of `df` is within the broadcast limit.

    `df` must be stored or materialized, and have no array or map columns.
    """
    default_limit = str(DEFAULT_MAX_BROADCAST_BYTES)
    limit = int(df.sparkSession.conf.get(MAX_BROADCAST_BYTES_SETTING, default_limit))
    fields = list(_flatten_fields(F.struct("*"), df.schema))
    varlen_cols = [
        column
        for column, data_type in fields
        if isinstance(data_type, StringType | BinaryType)
    ]
    row_count, *varlen_bytes = df.agg(
        F.count("*"), *(F.sum(F.octet_length(col)) for col in varlen_cols)
    ).first()
    return row_count * 8 * (len(fields) + 1) + sum(filter(None, varlen_bytes)) <= limit


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if `df` passes `fits_broadcast`; otherwise joins with it shuffle."""
    return F.broadcast(df) if fits_broadcast(df) else df


def _flatten_fields(
    struct: Column, schema: StructType
) -> Iterator[tuple[Column, DataType]]:
    for field in schema:
        yield struct[field.name], field.dataType
        if isinstance(field.dataType, StructType):
            yield from _flatten_fields(struct[field.name], field.dataType)
