"""Queries on the sales ledger."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfold.functions import periods
from tallyfold.functions.periods import DateRange
from tallyfold.functions.registry import filter_by_text
from tallyfold.models.forecast import forecast_by_state
from tallyfold.plans import growth, loads, people_and_sales
from tallyfold.queries import duckdb_sql as sql
from tallyfold.session import make_scratch_path
from tallyfold.sources.tables import DATE_RANGES, SALE_RECORDS

YEAR_2015 = DateRange.of_year(2015)
TWENTY_MONTHS = DateRange(datetime(2014, 6, 30, 12), datetime(2016, 2, 29, 12))

SALES_YEAR_ON_YEAR_SQL = f"""
SELECT {sql.growth(sql.year_sum(2015), sql.year_sum(2014))} AS year_on_year FROM {sql.SALES}"""


def sales_year_on_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the year-on-year percent growth of total sales in 2015.

    The `sale_records` temp view remains registered for later SQL queries.
    """
    SALE_RECORDS.read(spark, data_dir).createOrReplaceTempView("sale_records")
    return growth.total_growth(spark.table("sale_records"), YEAR_2015)


YEAR_ON_YEAR_SQL = f"""
SELECT isodow(sale_day)::INTEGER AS weekday,
       {sql.growth(sql.year_sum(2015), sql.year_sum(2014))} AS year_on_year
FROM {sql.SALES} GROUP BY weekday"""


def year_on_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the year-on-year percent growth of 2015 sales by ISO weekday (Monday = 1)."""
    return (
        growth.with_typed_sales_columns(SALE_RECORDS.read(spark, data_dir))
        .groupBy((F.weekday("sale_day") + 1).alias("weekday"))
        .agg(periods.year_on_year("cents", "sale_day", YEAR_2015).alias("year_on_year"))
    )


FILTER_OPEN_DATE_RANGE_SQL = f"""
SELECT id, name, sales, discount, state, sale_day FROM {sql.SALES}
WHERE {sql.in_year("sale_day", 2015)}"""


def filter_open_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter to sales in 2015, excluding the first and last day of the year."""
    sales_df = growth.filter_sales_by_period(
        SALE_RECORDS.read(spark, data_dir), YEAR_2015
    )
    return sales_df.select("id", "name", "sales", "discount", "state", "sale_day")


FILTER_EXPR_STRING_SQL = f"""
SELECT * FROM sale_records WHERE booked_at::DATE - ({sql.day("sale_date")}) > 30"""


def filter_expr_string(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter to sales booked over 30 days after the sale date, using a SQL expression string."""
    condition = "datediff(booked_at, coerce_date(sale_date)) > 30"
    return filter_by_text(SALE_RECORDS.read(spark, data_dir), condition)


PERIOD_SUMS_SQL = f"""
SELECT state,
       coalesce(sum(amount) FILTER (sale_day BETWEEN '2014-07-01' AND '2016-02-29'), 0)::DOUBLE
           AS current_sum,
       coalesce(sum(amount) FILTER (sale_day BETWEEN '2013-07-01' AND '2015-03-01'), 0)::DOUBLE
           AS previous_sum
FROM {sql.SALES} GROUP BY state"""


def period_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum sales by state over a 20-month period and the overlapping period one year earlier."""
    sales_df = SALE_RECORDS.read(spark, data_dir)
    return growth.growth_by(sales_df, ["state"], TWENTY_MONTHS).drop("growth_pct")


YEAR_ON_YEAR_BY_STATE_SQL = (
    f"SELECT state, {sql.GROWTH_2015} FROM {sql.SALES} GROUP BY state"
)


def year_on_year_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 2015 year-on-year sales growth by state."""
    return growth.growth_by(SALE_RECORDS.read(spark, data_dir), ["state"], YEAR_2015)


YEAR_ON_YEAR_BY_RANGE_SQL = f"""
WITH sales AS {sql.SALES},
ranges AS (
    SELECT *, {sql.year_earlier("start_at")} AS previous_start,
           {sql.year_earlier("end_at")} AS previous_end FROM date_ranges)
SELECT range_id, previous_start, previous_end, {sql.growth_columns("later", "earlier")}
FROM (SELECT *,
          (SELECT coalesce(sum(amount), 0) FROM sales
           WHERE sale_day > start_at AND sale_day < end_at) AS later,
          (SELECT coalesce(sum(amount), 0) FROM sales
           WHERE sale_day > previous_start AND sale_day < previous_end) AS earlier
      FROM ranges)"""


def year_on_year_by_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute year-on-year sales growth for each period in the `date_ranges` table."""
    sales_df = SALE_RECORDS.read(spark, data_dir)
    ranges_df = DATE_RANGES.read(spark, data_dir)
    return growth.growth_by_range(sales_df, ranges_df)


YEAR_ON_YEAR_MONTHLY_SQL = f"""
WITH monthly AS (
    SELECT name, date_trunc('month', sale_day)::DATE AS month_start, sum(amount) AS amount
    FROM {sql.SALES} WHERE sale_day IS NOT NULL GROUP BY ALL)
SELECT later.name, later.month_start,
       {sql.growth_columns("later.amount", "coalesce(earlier.amount, 0)")}
FROM monthly later LEFT JOIN monthly earlier
    ON earlier.name IS NOT DISTINCT FROM later.name
    AND earlier.month_start + INTERVAL 1 YEAR = later.month_start"""


def year_on_year_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each company's monthly sales with the same month of the previous year."""
    return growth.monthly_growth(SALE_RECORDS.read(spark, data_dir), ["name"])


YEAR_TO_DATE_GROWTH_SQL = f"""
SELECT state, end_day, {sql.growth_columns("later", "earlier")}
FROM (SELECT state, end_day,
          coalesce(sum(amount) FILTER (sale_day > '2016-01-01' AND sale_day < end_day), 0) AS later,
          coalesce(sum(amount) FILTER (
              sale_day > '2015-01-01' AND sale_day < {sql.year_earlier("end_day")}), 0) AS earlier
      FROM (SELECT state, sale_day, sum(amount) AS amount FROM {sql.SALES} GROUP BY ALL),
           (SELECT DATE '2016-01-01' + unnest(range(366))::INTEGER AS end_day)
      GROUP BY state, end_day)"""


def year_to_date_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute year-to-date growth by state for each day of 2016."""
    return growth.year_to_date_growth(SALE_RECORDS.read(spark, data_dir), 2016)


NET_SALES_YEAR_ON_YEAR_SQL = f"""
SELECT state, metric, {sql.GROWTH_2015}
FROM (SELECT state, sale_day, unnest(['sales', 'discount', 'net']) AS metric,
             unnest([amount, rebate, amount - rebate]) AS amount FROM {sql.SALES})
GROUP BY state, metric"""


def net_sales_year_on_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 2015 growth in gross sales, discounts and net sales by state."""
    return growth.growth_by_metric(SALE_RECORDS.read(spark, data_dir), YEAR_2015)


COMPANY_GROWTH_LEADERS_SQL = f"""
SELECT state,
       row_number() OVER (
           PARTITION BY state ORDER BY later - earlier DESC, name NULLS LAST)::INTEGER AS place,
       name, {sql.growth_columns("later", "earlier")}
FROM (SELECT state, name, {sql.year_sum(2015)} AS later, {sql.year_sum(2014)} AS earlier
      FROM {sql.SALES} GROUP BY state, name)
WHERE later > earlier QUALIFY place <= 5"""


def company_growth_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five companies per state by sales increase in 2015."""
    return growth.growth_leaders(SALE_RECORDS.read(spark, data_dir), YEAR_2015)


GROWTH_BRIDGE_SQL = f"""
SELECT state, sum(earlier)::DOUBLE AS previous_sum,
       sum(if(earlier_rows = 0, later, 0))::DOUBLE AS new_sales,
       sum(if(later_rows = 0, earlier, 0))::DOUBLE AS lost_sales,
       sum(if(earlier_rows > 0 AND later_rows > 0, later - earlier, 0))::DOUBLE AS kept_change,
       sum(later)::DOUBLE AS current_sum
FROM (SELECT state, {sql.year_sum(2015)} AS later, {sql.year_sum(2014)} AS earlier,
             {sql.year_sum(2015, "1")} AS later_rows, {sql.year_sum(2014, "1")} AS earlier_rows
      FROM {sql.SALES} GROUP BY state, name)
GROUP BY state"""


def growth_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each state's 2015 sales change by new, churned and retained companies."""
    return growth.growth_bridge(SALE_RECORDS.read(spark, data_dir), YEAR_2015)


LATE_SALES_RESTATEMENT_SQL = f"""
WITH seen AS (
    SELECT *, basis = 'final' OR booked_at < '2016-01-01' AS is_seen
    FROM (SELECT *, unnest(['year_end', 'final']) AS basis FROM {sql.SALES}))
SELECT state, basis, {sql.GROWTH_2015}
FROM (SELECT state, basis, sale_day,
             if(is_seen AND row_number() OVER (
                 PARTITION BY basis, id, is_seen ORDER BY booked_at DESC) = 1, amount, 0) AS amount
      FROM seen)
GROUP BY state, basis"""


def late_sales_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 2015 growth by state at year end and restated for late bookings and corrections."""
    sales_df = SALE_RECORDS.read(spark, data_dir)
    return growth.restated_growth(sales_df, YEAR_2015, closed_at=datetime(2016, 1, 1))


def sampled_year_on_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate 2015 year-on-year growth from a 10% sample."""
    return growth.sampled_growth(SALE_RECORDS.read(spark, data_dir), YEAR_2015)


def sales_forecast_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast 2016 monthly sales by state from the previous three years."""
    return forecast_by_state(SALE_RECORDS.read(spark, data_dir), 2016)


SALES_TABLE_LOAD_SQL = f"""
SELECT year(sale_day)::INTEGER AS sale_year, count(*) AS row_count,
       sum(amount)::DOUBLE AS sales_sum, sum(rebate)::DOUBLE AS discount_sum,
       min(sale_day) AS first_day, max(sale_day) AS last_day
FROM {sql.SALES} GROUP BY sale_year"""


def sales_table_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the sales ledger into a typed table and return control totals per year."""
    output_dir = make_scratch_path(spark, "sales")
    loads.load_sales(spark, data_dir, output_dir)
    return loads.load_summary(spark, output_dir)


SALES_CORRECTIONS_UPSERT_SQL = """
SELECT *, min(booked_at) OVER (PARTITION BY id) AS first_booked_at FROM sale_records
QUALIFY row_number() OVER (PARTITION BY id ORDER BY booked_at DESC) = 1"""


def sales_corrections_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the sales ledger in yearly batches and return the current sales table."""
    output_dir = make_scratch_path(spark, "current-sales")
    for batch_df in loads.split_into_yearly_batches(
        SALE_RECORDS.read(spark, data_dir), "booked_at"
    ):
        loads.upsert_sales(batch_df, output_dir)
    return loads.current_sales_table(spark, output_dir).read()


PEOPLE_AND_SALES_RUN_SQL = f"""
SELECT unnest(['people_enrichment', 'people_long_names_sql', 'people_filter_expression',
               'sales_year_on_year']) AS output_name,
       unnest([kept, kept, kept, 1]) AS row_count, unnest([6, 2, 4, 1]) AS column_count
FROM (SELECT count(*) AS kept FROM people WHERE {sql.utf16_length("name")} > 2)"""


def people_and_sales_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the people and sales pipeline and return row and column counts for its four outputs."""
    output_dir = make_scratch_path(spark, "people-and-sales")
    return people_and_sales.run(spark, data_dir, output_dir, YEAR_2015)
