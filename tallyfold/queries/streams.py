"""Queries that read a table as a stream, process all available data and return the output."""

from pyspark.sql import DataFrame, SparkSession

from tallyfold.queries import duckdb_sql as sql
from tallyfold.queries.people import PEOPLE_ENRICHMENT_SQL
from tallyfold.queries.sales import YEAR_2015
from tallyfold.session import make_scratch_path
from tallyfold.sources.tables import ACTIVITY_REPORTS, PEOPLE, SALE_RECORDS
from tallyfold.streaming import feed, people, sales

STREAM_REPORT_INGEST_SQL = f"""
SELECT DISTINCT report_id, city_id, school_id, user_id, {sql.integer("cnt")} AS cnt_value,
       reported_at, coalesce(received_at > reported_at + INTERVAL 24 HOURS, false) AS is_late
FROM activity_reports"""


def stream_report_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each activity report exactly once, casting types and flagging late arrivals."""
    output_dir = make_scratch_path(spark, "ingested-reports")
    feed.start_report_ingest(
        ACTIVITY_REPORTS.stream(spark, data_dir), output_dir
    ).awaitTermination()
    return feed.read_ingested_reports(spark, output_dir)


STREAM_CITY_TOTALS_SQL = f"""
SELECT city_id, count(*) AS users, sum(cnt_value)::BIGINT AS total
FROM (SELECT * FROM {sql.REPORTS} QUALIFY row_number() OVER (
          PARTITION BY city_id, user_id ORDER BY reported_at DESC NULLS LAST, report_id DESC) = 1)
GROUP BY city_id"""


def stream_city_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute city totals from each user's latest count."""
    output_dir = make_scratch_path(spark, "live-city-totals")
    feed.start_city_totals(
        ACTIVITY_REPORTS.stream(spark, data_dir), output_dir
    ).awaitTermination()
    return feed.read_city_totals(spark, output_dir)


STREAM_DAILY_CITY_TOTALS_SQL = f"""
SELECT city_id, report_day, count(*) AS users, sum(last_count)::BIGINT AS total
FROM (SELECT city_id, reported_at::DATE AS report_day, user_id,
             arg_max(cnt_value, (reported_at, report_id)) AS last_count
      FROM {sql.REPORTS}
      WHERE reported_at BETWEEN received_at - INTERVAL 7 DAYS AND received_at + INTERVAL 1 DAY
      GROUP BY ALL)
GROUP BY city_id, report_day"""


def stream_daily_city_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily city totals by event time, deduplicated by user.

    Reports may arrive up to seven days late.
    """
    output_dir = make_scratch_path(spark, "daily-city-totals")
    reports_stream = ACTIVITY_REPORTS.stream(spark, data_dir)
    feed.start_daily_city_totals(reports_stream, output_dir).awaitTermination()
    return feed.read_daily_city_totals(spark, output_dir)


STREAM_PEOPLE_ENRICHMENT_SQL = PEOPLE_ENRICHMENT_SQL


def stream_people_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich and filter the people stream with the same logic as the batch job."""
    output_dir = make_scratch_path(spark, "enriched-people")
    people.start_enrichment(
        PEOPLE.stream(spark, data_dir), output_dir
    ).awaitTermination()
    return people.read_enriched(spark, output_dir)


STREAM_YEAR_ON_YEAR_SQL = f"""
SELECT state, {sql.GROWTH_2015}
FROM (SELECT * FROM {sql.SALES}
      QUALIFY row_number() OVER (PARTITION BY id ORDER BY booked_at DESC) = 1)
GROUP BY state"""


def stream_year_on_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute 2015 growth by state from a stream of sales and corrections."""
    output_dir = make_scratch_path(spark, "live-growth")
    sales_stream = SALE_RECORDS.stream(spark, data_dir)
    sales.start_state_growth(sales_stream, output_dir, YEAR_2015).awaitTermination()
    return sales.read_state_growth(spark, output_dir)
