"""String length, tokenization and formatting functions. Nulls propagate unless stated otherwise."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyfold.functions.columns import ColumnLike, as_column

# The six ASCII whitespace characters matched by \s in Spark regular expressions.
ASCII_SPACE = " \t\n\x0b\f\r"


def string_length(text: ColumnLike) -> Column:
    """Return the length in UTF-16 code units, as on the JVM (e.g. an emoji counts as two)."""
    return F.shiftright(F.octet_length(F.encode(text, "UTF-16BE")), 1)


def longer_than(text: ColumnLike, threshold: Column | int) -> Column:
    """Check whether `string_length(text)` is strictly greater than `threshold`."""
    return string_length(text) > threshold


def lower(text: ColumnLike) -> Column:
    """Lowercase using Unicode rules. Without a collation, Spark uses each executor's locale."""
    return F.collate(F.lower(F.collate(text, "UNICODE")), "UTF8_BINARY")


def split_lower_tokens(text: ColumnLike) -> Column:
    """Lowercase text and split it on each ASCII whitespace character.

    Leading and interior empty tokens are kept and trailing ones are dropped. An empty string
    returns one empty token, and a whitespace-only string returns an empty array.
    """
    text = as_column(text)
    tokens = F.split(F.rtrim(lower(text), F.lit(ASCII_SPACE)), r"\s")
    return F.when(text.rlike(r"\A\s+\z"), F.array().cast("array<string>")).otherwise(
        tokens
    )


def words(text: ColumnLike) -> Column:
    """Lowercase text and split it on runs of whitespace, returning only non-empty tokens."""
    return F.regexp_extract_all(lower(text), F.lit(r"\S+"), 0)


def render_row(*values: ColumnLike) -> Column:
    """Format values as `[a,b,c]` without quoting, rendering nulls as `null`."""
    return _render("[", values, "]")


def render_pair(key: ColumnLike, value: ColumnLike) -> Column:
    """Format a pair as `(key,value)` without quoting, rendering nulls as `null`."""
    return _render("(", (key, value), ")")


def _render(prefix: str, values: tuple[ColumnLike, ...], suffix: str) -> Column:
    string_cols = [
        F.coalesce(as_column(value).cast("string"), F.lit("null")) for value in values
    ]
    return F.concat(F.lit(prefix), F.concat_ws(",", *string_cols), F.lit(suffix))
