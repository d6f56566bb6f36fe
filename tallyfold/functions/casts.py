"""Safe casts for raw input. Malformed strings become null instead of failing the job."""

import re
from datetime import date

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, IntegerType, IntegralType

from tallyfold.functions.columns import ColumnLike, as_column

# Spark's built-in casts also accept control characters around a value, and years that are
# signed, zero or longer than four digits. These patterns reject such input.
INTEGER_PATTERN = r"\A\s*[+-]?[0-9]+\s*\z"
DATE_PATTERN = r"\A\s*(?!0000)\d{4}(?:(?:-\d\d?){0,2}\s*\z|-\d\d?-\d\d?[ T])"


def coerce(text: ColumnLike, data_type: DataType) -> Column:
    """Cast a string column to `data_type`, returning null for malformed values.

    Integers and dates follow `coerce_int` and `coerce_date`; other types use Spark's cast rules.
    """
    text = as_column(text)
    if isinstance(data_type, IntegralType | DateType):
        pattern = DATE_PATTERN if data_type == DateType() else INTEGER_PATTERN
        return F.when(text.rlike(pattern), text.try_cast(data_type))
    return text.try_cast(data_type)


def coerce_array(texts: pa.Array, data_type: pa.DataType) -> pa.Array:
    """Cast an Arrow string array like `coerce`, parsing each distinct value only once."""
    encoded = texts.dictionary_encode()
    values = [_parse_value(text, data_type) for text in encoded.dictionary.to_pylist()]
    return pa.array(values, data_type).take(encoded.indices)


def coerce_int(text: ColumnLike) -> Column:
    """Parse optionally signed ASCII digits as a 32-bit integer, ignoring surrounding whitespace."""
    return coerce(text, IntegerType())


def count_or_zero(text: ColumnLike) -> Column:
    """Parse a reported count, defaulting to 0 for null or malformed values."""
    return F.coalesce(coerce_int(text), F.lit(0))


def coerce_date(text: ColumnLike) -> Column:
    """Parse a date in `yyyy[-[m]m[-[d]d]]` format, ignoring surrounding whitespace.

    A missing month or day defaults to 1. After the day, anything from a space or `T` is ignored.
    """
    return coerce(text, DateType())


def to_cents(amount: ColumnLike) -> Column:
    """Convert an amount to integer cents, treating null as 0.

    Unlike sums of doubles, sums of cents do not depend on row order.
    """
    return F.coalesce(F.rint(as_column(amount) * 100).cast("bigint"), F.lit(0))


def from_cents(cents: ColumnLike) -> Column:
    """Convert cents to currency units."""
    return as_column(cents) / 100.0


def _parse_value(text: str, data_type: pa.DataType) -> object:
    def extract_match(pattern: str) -> str:
        match = re.match(pattern.replace(r"\z", r"\Z"), text, re.ASCII)
        return match[0] if match else ""

    try:
        if pa.types.is_integer(data_type):
            return pa.scalar(int(extract_match(INTEGER_PATTERN)), data_type).as_py()
        if pa.types.is_date(data_type):
            parts = extract_match(DATE_PATTERN).removesuffix("T").split("-")
            return date(*[*map(int, parts), 1, 1][:3])
        return pa.scalar(text.strip()).cast(data_type).as_py()
    except (ValueError, OverflowError):
        return None
