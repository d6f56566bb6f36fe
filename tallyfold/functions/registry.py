"""Register the library's scalar functions in Spark SQL.

They are SQL UDFs rather than Python UDFs, so Spark inlines them into the query plan.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyfold.functions.casts import DATE_PATTERN, INTEGER_PATTERN
from tallyfold.functions.text import ASCII_SPACE

_LENGTH_SQL = "shiftright(octet_length(encode(text, 'UTF-16BE')), 1)"
_LOWER_SQL = "collate(lower(collate(text, 'UNICODE')), 'UTF8_BINARY')"

SQL_FUNCTIONS = {
    "string_length": f"(text STRING) RETURNS INT RETURN {_LENGTH_SQL}",
    "longer_than": f"(text STRING, threshold INT) RETURNS BOOLEAN RETURN {_LENGTH_SQL} > threshold",
    "split_lower_tokens": rf"""(text STRING) RETURNS ARRAY<STRING> RETURN
        if(text RLIKE r'\A\s+\z', array(),
           split(trim(TRAILING '{ASCII_SPACE}' FROM {_LOWER_SQL}), r'\s'))""",
    "string_hash": """(text STRING) RETURNS INT RETURN
        int(shiftright(shiftleft(aggregate(split(text, ''), 0L, (h, c) -> if(ascii(c) > 65535,
            (h * 31 + 55296 + shiftright(ascii(c) - 65536, 10)) * 31 + 56320 + ascii(c) % 1024,
            h * 31 + ascii(c)) % 4294967296), 32), 32))""",
    "coerce_int": f"""(text STRING) RETURNS INT RETURN
        if(text RLIKE r'{INTEGER_PATTERN}', try_cast(text AS INT), NULL)""",
    "coerce_date": f"""(text STRING) RETURNS DATE RETURN
        if(text RLIKE r'{DATE_PATTERN}', try_cast(text AS DATE), NULL)""",
    "previous_year": """(moment TIMESTAMP_NTZ) RETURNS TIMESTAMP_NTZ RETURN
        if(month(moment) = 2 AND day(moment) = 29, moment + INTERVAL 1 DAY, moment)
        - INTERVAL 1 YEAR""",
    "percent_change": """(later DOUBLE, earlier DOUBLE) RETURNS DOUBLE RETURN
        if(earlier = 0, 0D, try_divide(later - earlier, earlier) * 100)""",
}


def register_functions(spark: SparkSession, *names: str) -> None:
    """Register the named `SQL_FUNCTIONS` (all by default) as temporary functions in the session."""
    for name in names or SQL_FUNCTIONS:
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}{SQL_FUNCTIONS[name]}")


def filter_by_text(df: DataFrame, condition: str) -> DataFrame:
    """Filter rows by the SQL expression `condition`, which may call any of `SQL_FUNCTIONS`.

    Functions are registered on demand. An existing function with the same name takes precedence.
    """
    for name in SQL_FUNCTIONS:
        if name in condition.lower() and not df.sparkSession.catalog.functionExists(
            name
        ):
            register_functions(df.sparkSession, name)
    return df.filter(condition)


def require_non_builtin_name(spark: SparkSession, name: str) -> None:
    """Raise `ValueError` if `name` is a built-in, which a Python UDF would silently override."""
    if not spark.catalog.functionExists(name):
        return
    class_name = spark.catalog.getFunction(name).className or ""
    if class_name.startswith("org.apache.spark.sql.catalyst"):
        raise ValueError(f"{name} is a built-in SQL function; choose another name")
