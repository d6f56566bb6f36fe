"""String hashing for bucketing and report ordering, and key salting to mitigate data skew."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyfold.functions.columns import ColumnLike, as_column

DEFAULT_SALTS = 10
SALT_SEPARATOR = "###"
_SHORT_KEY_LENGTH = 10


def string_hash(text: ColumnLike) -> Column:
    """Compute Java's signed 32-bit `String.hashCode`: `h = 31 * h + unit` over UTF-16 code units.

    Null input returns null.
    """

    def update_hash(acc: Column, char: Column) -> Column:
        code_point = F.ascii(char)
        high = 0xD800 + F.shiftright(code_point - 0x10000, 10)
        low = 0xDC00 + code_point % 1024
        surrogate_hash = (acc * 31 + high) * 31 + low
        return (
            F.when(code_point > 0xFFFF, surrogate_hash).otherwise(acc * 31 + code_point)
            % 2**32
        )

    # `aggregate` is interpreted, so short ASCII keys use an unrolled sum that supports codegen.
    general_hash = F.aggregate(F.split(text, ""), F.lit(0).cast("bigint"), update_hash)
    unrolled_hash = sum(
        F.ascii(F.substring(text, -1 - power, 1)).cast("bigint") * 31**power
        for power in range(_SHORT_KEY_LENGTH)
    )
    is_short_ascii = F.octet_length(text) == F.least(
        F.length(text), F.lit(_SHORT_KEY_LENGTH)
    )
    unsigned_hash = F.when(is_short_ascii, unrolled_hash).otherwise(general_hash)
    return F.shiftright(F.shiftleft(unsigned_hash, 32), 32).cast("int")


def jvm_string_hash(text: ColumnLike) -> Column:
    """Compute `string_hash` with a JVM call, which is several times faster on long strings.

    Spark treats the call as non-deterministic, so it is rejected in aggregates and join conditions
    and blocks predicate pushdown. Use it only in a final projection or as a sort key.
    """
    text = as_column(text)
    hash_code = F.java_method(F.lit("java.util.Objects"), F.lit("hashCode"), text)
    return F.when(text.isNotNull(), hash_code.cast("int"))


def compute_bucket(key: ColumnLike, num_buckets: int) -> Column:
    """Return the key's hash modulo `num_buckets` (non-negative). Null keys map to bucket 0."""
    if num_buckets < 1:
        raise ValueError(f"the number of buckets must be positive, not {num_buckets}")
    return F.pmod(F.coalesce(string_hash(key), F.lit(0)), F.lit(num_buckets))


def compute_salt(
    salt_columns: Sequence[ColumnLike], num_salts: int = DEFAULT_SALTS
) -> Column:
    """Compute a uniformly distributed salt in `[0, num_salts)` from columns that vary within a key.

    The salt is hash-based rather than random, so it is deterministic across task retries.
    """
    if num_salts < 1:
        raise ValueError(f"the number of salts must be positive, not {num_salts}")
    return F.pmod(F.xxhash64(*salt_columns), F.lit(num_salts)).cast("int")


def salt_key(key: ColumnLike, salt: Column) -> Column:
    """Prefix the key with a salt, as `salt###key`. Null keys stay null."""
    return F.concat(salt.cast("string"), F.lit(SALT_SEPARATOR), key)


def unsalt_key(salted: ColumnLike) -> Column:
    """Strip the prefix added by `salt_key`, or return null if the input is not salted.

    Supports keys that are empty or contain `###`.
    """
    salted = as_column(salted)
    separator_pos = F.instr(salted, SALT_SEPARATOR)
    return F.when(
        separator_pos > 0, F.substr(salted, separator_pos + len(SALT_SEPARATOR))
    )
