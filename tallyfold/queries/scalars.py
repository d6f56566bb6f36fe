"""Queries that apply one of the library's column functions to a whole table."""

from pyspark.sql import DataFrame, SparkSession

from tallyfold.functions import casts, hashing, periods, text
from tallyfold.queries import duckdb_sql as sql
from tallyfold.sources.tables import ACTIVITY_REPORTS, PEOPLE, SALE_RECORDS

SPLIT_LOWER_TOKENS_SQL = f"SELECT id, {sql.tokens('addr')} AS addr_ex FROM people"


def split_lower_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowercase each address and split it on every whitespace character."""
    tokens = text.split_lower_tokens("addr")
    return PEOPLE.read(spark, data_dir).select("id", tokens.alias("addr_ex"))


STRING_LENGTH_SQL = f"""
SELECT id, {sql.utf16_length("name")} AS name_len, {sql.utf16_length("addr")} AS addr_len FROM people"""


def string_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the length of each name and address in UTF-16 code units."""
    length_cols = (
        text.string_length(name).alias(f"{name}_len") for name in ("name", "addr")
    )
    return PEOPLE.read(spark, data_dir).select("id", *length_cols)


LONGER_THAN_SQL = f"SELECT id, {sql.utf16_length('name')} > 2 AS is_long FROM people"


def longer_than(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag names longer than two UTF-16 code units."""
    return PEOPLE.read(spark, data_dir).select(
        "id", text.longer_than("name", 2).alias("is_long")
    )


STRING_HASH_SQL = f"""
SELECT id, {sql.string_hash("name")} AS name_hash, {sql.string_hash("addr")} AS addr_hash
FROM people"""


def string_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 32-bit JVM string hash of each name and address."""
    hash_cols = (
        hashing.jvm_string_hash(name).alias(f"{name}_hash") for name in ("name", "addr")
    )
    return PEOPLE.read(spark, data_dir).select("id", *hash_cols)


RENDER_ROWS_SQL = """
SELECT id, '[' || id || ',' || name || ',' || addr || ',' || age || ']' AS row_text,
       '(' || name || ',' || age || ')' AS pair_text
FROM (SELECT id, coalesce(name, 'null') AS name, coalesce(addr, 'null') AS addr,
             coalesce(age::VARCHAR, 'null') AS age FROM people)"""


def render_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each person's full row and (name, age) pair as strings."""
    people_df = PEOPLE.read(spark, data_dir)
    return people_df.select(
        "id",
        text.render_row(*people_df.columns).alias("row_text"),
        text.render_pair("name", "age").alias("pair_text"),
    )


def salt_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prefix each report's city ID with one of ten salts to reduce skew from hot keys."""
    salted_key = hashing.salt_key("city_id", hashing.compute_salt(["report_id"]))
    reports_df = ACTIVITY_REPORTS.read(spark, data_dir)
    return reports_df.select("report_id", "city_id", salted_key.alias("salted_key"))


COERCE_INT_SQL = (
    f"SELECT report_id, cnt, {sql.integer('cnt')} AS cnt_value FROM activity_reports"
)


def coerce_int(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each raw count to an integer, returning null for malformed values."""
    reports_df = ACTIVITY_REPORTS.read(spark, data_dir)
    return reports_df.select(
        "report_id", "cnt", casts.coerce_int("cnt").alias("cnt_value")
    )


COERCE_DATE_SQL = f"SELECT id, sale_date, sale_day FROM {sql.SALES}"


def coerce_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw sale date, returning null for malformed values."""
    sales_df = SALE_RECORDS.read(spark, data_dir)
    return sales_df.select(
        "id", "sale_date", casts.coerce_date("sale_date").alias("sale_day")
    )


PREVIOUS_YEAR_SQL = f"""
SELECT report_id, reported_at, {sql.year_earlier("reported_at")} AS year_earlier
FROM activity_reports"""


def previous_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shift each report timestamp back by one calendar year."""
    year_earlier = periods.previous_year("reported_at").alias("year_earlier")
    return ACTIVITY_REPORTS.read(spark, data_dir).select(
        "report_id", "reported_at", year_earlier
    )


PERCENT_CHANGE_SQL = f"""
SELECT id, sales, discount, {sql.growth("amount - rebate", "amount")} AS net_change_pct
FROM {sql.SALES}"""


def percent_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sale's percent change from gross to net, or 0 if it has no amount."""
    gross_cents = casts.to_cents("sales")
    change_pct = periods.percent_change(
        gross_cents - casts.to_cents("discount"), gross_cents
    )
    sales_df = SALE_RECORDS.read(spark, data_dir)
    return sales_df.select(
        "id", "sales", "discount", change_pct.alias("net_change_pct")
    )
