"""Example queries that run Python UDFs and UDAFs through each of the extension points."""

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyfold.functions.custom import make_column_function, register_scalar
from tallyfold.functions.periods import DateRange
from tallyfold.functions.text import ASCII_SPACE
from tallyfold.operators.aggregates import (
    make_growth_aggregate,
    register_sum_latest,
    register_year_on_year,
)
from tallyfold.operators.mergeable import Aggregate, aggregate, register_aggregate
from tallyfold.operators.skew import with_shard
from tallyfold.queries import duckdb_sql as sql
from tallyfold.sources.tables import ACTIVITY_REPORTS, PEOPLE, SALE_RECORDS


def text_lengths(texts: pa.Array) -> pa.Array:
    """Return the length of each string in UTF-16 code units."""
    surrogate_pair_counts = pc.count_substring_regex(texts, r"[\x{10000}-\x{10FFFF}]")
    return pc.add(pc.utf8_length(texts), surrogate_pair_counts)


def texts_longer_than(texts: pa.Array, lengths: pa.Array) -> pa.Array:
    """Return whether each string is longer than the corresponding value in `lengths`."""
    return pc.greater(text_lengths(texts), lengths)


def text_tokens(texts: pa.Array) -> pa.Array:
    """Lowercase and split on each whitespace character, dropping trailing empty tokens."""
    # Arrow lowercases one character at a time, which is wrong for final sigma and dotted I.
    lowercased = pa.array(texts.to_pandas().str.lower(), pa.string())
    tokens = pc.split_pattern_regex(
        pc.utf8_rtrim(lowercased, ASCII_SPACE), f"[{ASCII_SPACE}]"
    )
    return pc.if_else(pc.ascii_is_space(texts), pa.scalar([], tokens.type), tokens)


UDF_COLUMN_SQL = f"SELECT id, {sql.utf16_length('name')} AS name_len, name_len > 2 AS is_long FROM people"


def udf_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each name's length and whether it exceeds two, using unregistered UDFs."""
    length_udf = make_column_function(text_lengths, "int")
    longer_than_udf = make_column_function(texts_longer_than, "boolean")
    name = F.col("name")
    return PEOPLE.read(spark, data_dir).select(
        "id",
        length_udf(name).alias("name_len"),
        longer_than_udf(name, 2).alias("is_long"),
    )


UDF_TYPED_ARRAY_SQL = f"SELECT id, {sql.tokens('addr')} AS addr_ex FROM people"


def udf_typed_array(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each address using a UDF with return type `array<string>`."""
    tokenize_udf = make_column_function(text_tokens, "array<string>")
    return PEOPLE.read(spark, data_dir).select(
        "id", tokenize_udf(F.col("addr")).alias("addr_ex")
    )


UDF_SQL_SCALAR_SQL = (
    f"SELECT id, {sql.utf16_length('name')} AS name_len FROM people WHERE name_len > 2"
)


def udf_sql_scalar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lengths of long names, using registered scalar UDFs in SQL."""
    register_scalar(spark, "text_length", text_lengths, "int")
    register_scalar(spark, "text_longer_than", texts_longer_than, "boolean")
    return spark.sql(
        "SELECT id, text_length(name) AS name_len FROM {people} WHERE text_longer_than(name, 2)",
        people=PEOPLE.read(spark, data_dir),
    )


UDAF_SQL_GROUPED_SQL = f"""
SELECT school_id, sum(last_count)::BIGINT AS total
FROM (SELECT school_id, arg_max(cnt_value, report_id) AS last_count
      FROM {sql.REPORTS} GROUP BY school_id, user_id)
GROUP BY school_id"""


def udaf_sql_grouped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each user's latest count per school, using a UDAF in a SQL GROUP BY.

    Partial aggregation drops superseded reports before the shuffle. The state holds every user in
    a group, so hot schools are sharded by user and the shard totals are summed.
    """
    reports = with_shard(
        ACTIVITY_REPORTS.read(spark, data_dir), ["school_id"], ["user_id"]
    )
    reports.createOrReplaceTempView("school_reports")
    register_sum_latest(spark).create_partial_view(
        "school_partials",
        "SELECT school_id, shard, user_id, cnt, report_id FROM school_reports",
    )
    return spark.sql("""SELECT school_id, sum(shard_total) AS total
           FROM (SELECT school_id, sum_latest_per_key(partial) AS shard_total
                 FROM school_partials GROUP BY school_id, shard)
           GROUP BY school_id""")


UDAF_SQL_PARAMETERISED_SQL = f"""
SELECT {sql.growth(sql.year_sum(2015), sql.year_sum(2014))} AS growth_2015,
       {sql.growth(sql.year_sum(2016), sql.year_sum(2015))} AS growth_2016
FROM {sql.SALES}"""


def udaf_sql_parameterised(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute growth for 2015 and 2016 in SQL, using two UDAFs parameterised by date range."""
    SALE_RECORDS.read(spark, data_dir).createOrReplaceTempView("ledger")
    for year in (2015, 2016):
        growth_udaf = register_year_on_year(
            spark, f"year_on_year_{year}", DateRange.of_year(year)
        )
        growth_udaf.create_partial_view(
            f"partials_{year}", "SELECT sales, sale_date FROM ledger"
        )
    return spark.sql(
        """SELECT max(growth_2015) AS growth_2015, max(growth_2016) AS growth_2016
           FROM (SELECT year_on_year_2015(partial), NULL FROM partials_2015
                 UNION ALL SELECT NULL, year_on_year_2016(partial) FROM partials_2016)
                AS growths(growth_2015, growth_2016)"""
    )


def build_best_day_aggregate() -> Aggregate:
    """Build a UDAF that sums cents per day and returns the peak sales day (earliest on ties)."""

    def merge_daily_totals(left: dict, right: dict) -> dict:
        return left | {day: left.get(day, 0) + cents for day, cents in right.items()}

    def merge(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        daily_totals = list(map(merge_daily_totals, left["per_day"], right["per_day"]))
        return pd.DataFrame(
            {"undated": left["undated"] + right["undated"], "per_day": daily_totals}
        )

    def update(states: pd.DataFrame, inputs: pd.DataFrame) -> pd.DataFrame:
        amounts = (inputs["amount"].fillna(0) * 100).round().astype("int64")
        days = inputs["day"].to_numpy("datetime64[D]").tolist()
        daily_totals = [
            {day: cents} if day else {} for day, cents in zip(days, amounts)
        ]
        return merge(
            states,
            pd.DataFrame({"undated": inputs["day"].isna(), "per_day": daily_totals}),
        )

    def finish(states: pd.DataFrame) -> pd.DataFrame:
        daily_totals = states["per_day"]
        peak_days = [
            max(sorted(totals), key=totals.get, default=None) for totals in daily_totals
        ]
        return pd.DataFrame(
            {
                "undated_rows": states["undated"],
                "sale_days": daily_totals.map(len),
                "peak_day": peak_days,
                "peak_sales": [
                    day and totals[day] / 100
                    for totals, day in zip(daily_totals, peak_days)
                ],
            }
        )

    return Aggregate(
        input_schema=StructType.fromDDL("amount double, day date"),
        state_schema=StructType.fromDDL("undated bigint, per_day map<date, bigint>"),
        result_schema=StructType.fromDDL(
            "undated_rows bigint, sale_days bigint, peak_day date, peak_sales double"
        ),
        start=lambda: {"undated": 0, "per_day": {}},
        update=update,
        merge=merge,
        finish=finish,
    )


UDAF_SQL_MERGEABLE_SQL = f"""
WITH days AS (
    SELECT if(grouping(state), 'all', 'state') AS scope, state, sale_day,
           count(*) AS sale_rows, sum(amount) AS amount
    FROM {sql.SALES} GROUP BY GROUPING SETS ((state, sale_day), (sale_day))
    UNION ALL SELECT unnest(['all', 'none']), NULL, NULL, 0, 0)
SELECT scope, state, sum(if(sale_day IS NULL, sale_rows, 0))::BIGINT AS undated_rows,
       count(sale_day) AS sale_days,
       first(sale_day ORDER BY amount DESC, sale_day) FILTER (sale_day NOTNULL) AS peak_day,
       (max(amount) FILTER (sale_day NOTNULL))::DOUBLE AS peak_sales
FROM days GROUP BY scope, state"""


def udaf_sql_mergeable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the peak sales day per state, overall and for empty input, using a UDAF in SQL."""
    SALE_RECORDS.read(spark, data_dir).createOrReplaceTempView("ledger")
    best_day_udaf = register_aggregate(spark, "best_day", build_best_day_aggregate())
    best_day_udaf.create_partial_view(
        "state_sales", "SELECT state, sales, sale_date FROM ledger"
    )
    best_day_udaf.create_partial_view(
        "all_sales", "SELECT sales, sale_date FROM ledger"
    )
    best_day_udaf.create_partial_view(
        "no_sales", "SELECT sales, sale_date FROM ledger WHERE false"
    )
    return spark.sql("""SELECT scope, state, best.*
           FROM (SELECT 'state' AS scope, state, best_day(partial) AS best
                 FROM state_sales GROUP BY state
                 UNION ALL SELECT 'all', NULL, best_day(partial) FROM all_sales
                 UNION ALL SELECT 'none', NULL, best_day(partial) FROM no_sales)""")


UDAF_MERGEABLE_SQL = f"SELECT name, {sql.GROWTH_2015} FROM {sql.SALES} GROUP BY name"


def udaf_mergeable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each company's 2015 growth, using a UDAF with map-side partial aggregation."""
    sales = SALE_RECORDS.read(spark, data_dir)
    growth_udaf = make_growth_aggregate(DateRange.of_year(2015))
    return aggregate(sales, growth_udaf, ["sales", "sale_date"], group_by=["name"])
