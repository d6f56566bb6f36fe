"""Queries on the activity report feed."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallyfold.functions.periods import DateRange
from tallyfold.functions.registry import register_functions
from tallyfold.models.counts import estimate_counts
from tallyfold.models.lapse import predict_churn
from tallyfold.models.segments import segment_users
from tallyfold.operators import sums
from tallyfold.plans import feed, feed_audits, feed_history, feed_sketches, loads
from tallyfold.queries import duckdb_sql as sql
from tallyfold.session import make_scratch_path
from tallyfold.sources.tables import ACTIVITY_LINES, ACTIVITY_REPORTS

MODEL_CUTOFF = datetime(2016, 7, 1)

SUM_LATEST_PER_KEY_SQL = f"""
SELECT city_id, sum(cnt_value)::BIGINT AS total FROM {sql.LAST_REPORTS} GROUP BY city_id"""


def sum_latest_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each user's latest count per city."""
    return feed.city_totals(ACTIVITY_REPORTS.read(spark, data_dir)).drop("users")


SQL_OVER_VIEW_SQL = f"SELECT city_id, total AS cnt FROM ({SUM_LATEST_PER_KEY_SQL})"


def sql_over_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each user's latest count per city, using SQL over the `activity_reports` temp view."""
    ACTIVITY_REPORTS.read(spark, data_dir).createOrReplaceTempView("activity_reports")
    register_functions(spark, "coerce_int")
    return spark.sql("""SELECT city_id, coalesce(sum(last_count), 0) AS cnt
           FROM (SELECT city_id, max_by(coerce_int(cnt), report_id) AS last_count
                 FROM activity_reports GROUP BY city_id, user_id)
           GROUP BY city_id""")


EMIT_BASELINE_ROWS_SQL = f"""
SELECT city_id, unnest([70, total]) AS total FROM ({SUM_LATEST_PER_KEY_SQL})"""


def emit_baseline_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return city totals deduplicated by user, plus a baseline row for each city."""
    return sums.add_baseline_rows(sum_latest_per_key(spark, data_dir), "total")


KEYED_SUM_SQL = (
    f"SELECT user_id, sum(cnt_value)::BIGINT AS total FROM {sql.REPORTS} GROUP BY ALL"
)


def keyed_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum all reported counts per user."""
    counts_df = feed.select_with_parsed_count(
        ACTIVITY_REPORTS.read(spark, data_dir), "user_id"
    )
    return sums.keyed_sum(counts_df, ["user_id"], "cnt_value")


SALTED_SUM_SQL = (
    f"SELECT city_id, sum(cnt_value)::BIGINT AS total FROM {sql.REPORTS} GROUP BY ALL"
)


def salted_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum all counts per city, using a salted aggregation with ten salt values."""
    counts_df = feed.select_with_parsed_count(
        ACTIVITY_REPORTS.read(spark, data_dir), "city_id", "report_id"
    )
    return sums.salted_sum(counts_df, ["city_id"], "cnt_value", spread_by=["report_id"])


LATEST_COUNTS_UPSERT_SQL = f"""
SELECT city_id, user_id, report_id, school_id, cnt_value AS last_count FROM {sql.LAST_REPORTS}"""


def latest_counts_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed in yearly batches and return the resulting current counts table."""
    table_path = make_scratch_path(spark, "current-counts")
    for batch in loads.split_into_yearly_batches(
        ACTIVITY_REPORTS.read(spark, data_dir), "received_at"
    ):
        loads.upsert_counts(batch, table_path)
    return loads.current_counts_table(spark, table_path).read()


CITY_TOTALS_MERGED_SOURCES_SQL = f"""
SELECT city_id, count(*) AS users,
       count(live.cnt_value::BIGINT + archived.cnt_value) AS replaced_users,
       sum(coalesce(live.cnt_value, archived.cnt_value))::BIGINT AS total
FROM {sql.LAST_REPORTS} live FULL JOIN {sql.LAST_LINES} archived USING (city_id, user_id)
GROUP BY city_id"""


def city_totals_merged_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute city totals across archived text lines and the feed; the feed takes precedence."""
    lines = ACTIVITY_LINES.read(spark, data_dir)
    reports = ACTIVITY_REPORTS.read(spark, data_dir)
    return feed.merged_city_totals(lines, reports)


SCHOOL_TOTALS_RANKED_SQL = f"""
SELECT *, total / nullif(sum(total) OVER (PARTITION BY city_id), 0) * 100 AS share_pct,
       rank() OVER (PARTITION BY city_id ORDER BY total DESC) AS place
FROM (SELECT city_id, school_id, count(*) AS users, sum(cnt_value)::BIGINT AS total
      FROM {sql.LAST_REPORTS} GROUP BY ALL)"""


def school_totals_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each school's share of its city's total and its rank within the city."""
    return feed.school_totals_ranked(ACTIVITY_REPORTS.read(spark, data_dir))


TOTALS_BY_LEVEL_SQL = f"""
WITH reports AS {sql.REPORTS}
SELECT grain, city_id, school_id, count(*) AS users, sum(last_count)::BIGINT AS total
FROM (SELECT 'school' AS grain, city_id, school_id, arg_max(cnt_value, report_id) AS last_count
      FROM reports GROUP BY city_id, school_id, user_id
      UNION ALL
      SELECT 'city', city_id, NULL, arg_max(cnt_value, report_id)
      FROM reports GROUP BY city_id, user_id
      UNION ALL
      SELECT 'all', NULL, NULL, arg_max(cnt_value, report_id) FROM reports GROUP BY user_id)
GROUP BY ALL"""


def totals_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute totals per school, per city and overall, deduplicating users at each level."""
    return feed.totals_by_level(ACTIVITY_REPORTS.read(spark, data_dir))


TOP_USERS_PER_CITY_SQL = f"""
SELECT city_id,
       row_number() OVER (
           PARTITION BY city_id ORDER BY cnt_value DESC, user_id NULLS LAST)::INTEGER AS place,
       user_id, cnt_value AS last_count,
       sum(cnt_value) OVER (PARTITION BY city_id)::BIGINT AS city_total
FROM {sql.LAST_REPORTS} QUALIFY place <= 10"""


def top_users_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten users in each city by latest count."""
    return feed.top_users_per_city(ACTIVITY_REPORTS.read(spark, data_dir))


CITY_TOTALS_DAILY_HISTORY_SQL = f"""
WITH reports AS {sql.DISTINCT_REPORTS},
standing AS (
    SELECT days.city_id, received_day, arg_max(cnt_value, (received_at, report_id)) AS last_count
    FROM (SELECT DISTINCT city_id, received_at::DATE AS received_day FROM reports) AS days
    JOIN reports ON reports.city_id IS NOT DISTINCT FROM days.city_id
        AND received_at::DATE <= received_day
    GROUP BY days.city_id, received_day, user_id)
SELECT *, total - lag(total, 1, 0) OVER (PARTITION BY city_id ORDER BY received_day) AS total_change
FROM (SELECT city_id, received_day, count(*) AS users, sum(last_count)::BIGINT AS total
      FROM standing GROUP BY ALL)"""


def city_totals_daily_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return end-of-day snapshots of each city's total, deduplicated by user."""
    return feed_history.daily_city_totals(ACTIVITY_REPORTS.read(spark, data_dir))


USER_COUNT_HISTORY_SQL = f"""
WITH marked AS (
    SELECT *, row_number() OVER (PARTITION BY city_id, user_id ORDER BY report_id)
        - row_number() OVER (
            PARTITION BY city_id, user_id, school_id, cnt_value ORDER BY report_id) AS run
    FROM {sql.DISTINCT_REPORTS})
SELECT city_id, user_id, row_number() OVER history AS version_no, school_id, cnt_value,
       report_count, valid_from, lead(valid_from) OVER history AS valid_to
FROM (SELECT city_id, user_id, school_id, cnt_value, run, count(*) AS report_count,
             min(report_id) AS first_id, arg_min(received_at, report_id) AS valid_from
      FROM marked GROUP BY ALL)
WINDOW history AS (PARTITION BY city_id, user_id ORDER BY first_id)"""


def user_count_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of each user's count and school, with validity intervals."""
    return feed_history.user_count_history(ACTIVITY_REPORTS.read(spark, data_dir))


ACTIVITY_YEAR_ON_YEAR_SQL = f"""
SELECT city_id, coalesce(sum(later), 0)::BIGINT AS current_sum,
       coalesce(sum(earlier), 0)::BIGINT AS previous_sum,
       {sql.growth("current_sum", "previous_sum")} AS growth_pct
FROM (SELECT city_id,
             arg_max(cnt_value, (reported_at, report_id))
                 FILTER {sql.in_year("reported_at::DATE", 2015)} AS later,
             arg_max(cnt_value, (reported_at, report_id))
                 FILTER {sql.in_year("reported_at::DATE", 2014)} AS earlier
      FROM {sql.REPORTS} GROUP BY city_id, user_id)
GROUP BY city_id"""


def activity_year_on_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute growth from 2014 to 2015 in each city's total, deduplicated by user."""
    reports = ACTIVITY_REPORTS.read(spark, data_dir)
    return feed_history.activity_year_on_year(reports, DateRange.of_year(2015))


CITY_OVERCOUNT_AUDIT_SQL = f"""
SELECT city_id, count(*) AS row_count, count(DISTINCT report_id) AS report_count,
       sum(cnt_value)::BIGINT AS plain_sum, sum(DISTINCT cnt_value)::BIGINT AS distinct_sum,
       (sum(cnt_value) FILTER (is_last))::BIGINT AS latest_sum,
       count(*) FILTER (is_last AND NOT is_valid AND ever_valid) AS erased_users
FROM (SELECT *, ({sql.integer("cnt")}) IS NOT NULL AS is_valid,
             row_number() OVER (own ORDER BY report_id DESC) = 1 AS is_last,
             bool_or(is_valid) OVER own AS ever_valid
      FROM {sql.REPORTS} WINDOW own AS (PARTITION BY city_id, user_id))
GROUP BY city_id"""


def city_overcount_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each city's sum of latest counts with its raw sum and its sum of distinct values."""
    return feed_audits.overcount_audit(ACTIVITY_REPORTS.read(spark, data_dir))


LATE_REPORT_IMPACT_SQL = f"""
SELECT city_id, (sum(cnt_value) FILTER (last_arrived))::BIGINT AS arrival_total,
       (sum(cnt_value) FILTER (last_made))::BIGINT AS event_total,
       count(*) FILTER (last_arrived AND NOT last_made) AS affected_users,
       count(*) FILTER (received_at > reported_at + INTERVAL 24 HOURS) AS late_reports
FROM (SELECT *, row_number() OVER (own ORDER BY report_id DESC) = 1 AS last_arrived,
             row_number() OVER (own ORDER BY reported_at DESC NULLS LAST, report_id DESC) = 1
                 AS last_made
      FROM {sql.DISTINCT_REPORTS} WINDOW own AS (PARTITION BY city_id, user_id))
GROUP BY city_id"""


def late_report_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the impact of late reports by comparing arrival-order and event-time city totals."""
    return feed_audits.late_report_impact(ACTIVITY_REPORTS.read(spark, data_dir))


REPORT_DELAY_PROFILE_SQL = """
SELECT *, sum(reports) OVER (ORDER BY days_late) / sum(reports) OVER () AS share_in_time
FROM (SELECT greatest((epoch_us(received_at) - epoch_us(reported_at) + 86399999999)
                      // 86400000000, 0)::INTEGER AS days_late,
             count(DISTINCT report_id) AS reports
      FROM activity_reports WHERE reported_at IS NOT NULL GROUP BY days_late)"""


def report_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of report arrival delays in days, for choosing a watermark delay."""
    return feed_audits.report_delay_profile(ACTIVITY_REPORTS.read(spark, data_dir))


_NORMALIZED_CITY_ID = sql.lower(
    r"regexp_replace(city_id, '^[\s\x0b]+|[\s\x0b]+$', '', 'g')"
)
SPLIT_CITY_IDS_SQL = f"""
SELECT city_id,
       first(city_id) OVER (PARTITION BY {_NORMALIZED_CITY_ID} ORDER BY users DESC, city_id) AS main_id,
       users, total
FROM (SELECT city_id, count(*) AS users, sum(cnt_value)::BIGINT AS total
      FROM {sql.LAST_REPORTS} WHERE city_id IS NOT NULL GROUP BY city_id)
QUALIFY city_id <> main_id"""


def split_city_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find case or padding variants of a city's most common id, which split its total."""
    return feed_audits.find_city_id_variants(ACTIVITY_REPORTS.read(spark, data_dir))


USERS_IN_SEVERAL_CITIES_SQL = f"""
SELECT user_id, list(city_id ORDER BY city_id) AS cities,
       any_value(city_id) FILTER (is_current) AS current_city,
       (sum(cnt_value) FILTER (NOT is_current))::BIGINT AS stale_total
FROM (SELECT *, report_id = max(report_id) OVER (PARTITION BY user_id) AS is_current
      FROM {sql.LAST_REPORTS} WHERE user_id <> '' AND city_id <> '')
GROUP BY user_id HAVING count(*) > 1"""


def users_in_several_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users included in more than one city's total, and the resulting overcount."""
    return feed_audits.users_in_several_cities(ACTIVITY_REPORTS.read(spark, data_dir))


LINKED_SCHOOL_GROUPS_SQL = """
WITH RECURSIVE visits AS (
    SELECT DISTINCT user_id, school_id FROM activity_reports
    WHERE user_id <> '' AND school_id <> ''),
links AS (
    SELECT DISTINCT one.school_id AS source, other.school_id AS target
    FROM visits one JOIN visits other USING (user_id)),
reach AS (
    SELECT source AS school_id, target AS reached FROM links
    UNION
    SELECT school_id, target FROM reach JOIN links ON source = reached),
grouped AS (SELECT school_id, min(reached) AS group_id FROM reach GROUP BY school_id)
SELECT * FROM grouped JOIN (
    SELECT group_id, count(DISTINCT school_id) AS group_schools,
           count(DISTINCT user_id) AS group_users
    FROM grouped JOIN visits USING (school_id) GROUP BY group_id) USING (group_id)"""


def linked_school_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of schools linked by shared users."""
    return feed_audits.linked_school_groups(ACTIVITY_REPORTS.read(spark, data_dir))


def approx_users_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct users per city."""
    return feed_sketches.approx_users_per_city(ACTIVITY_REPORTS.read(spark, data_dir))


def approx_yearly_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate yearly and cumulative distinct users per city from persisted monthly sketches."""
    reports = ACTIVITY_REPORTS.read(spark, data_dir)
    sketch_path = make_scratch_path(spark, "user-sketches")
    return feed_sketches.yearly_users(
        feed_sketches.store_monthly_user_sketches(reports, sketch_path)
    )


def approx_count_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of users' latest counts in each city."""
    return feed_sketches.approx_count_quantiles(ACTIVITY_REPORTS.read(spark, data_dir))


def user_lapse_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each user's probability of churn (never reporting again) as of mid-2016."""
    return predict_churn(ACTIVITY_REPORTS.read(spark, data_dir), MODEL_CUTOFF)


def user_activity_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group users into four segments by reporting frequency and count."""
    return segment_users(ACTIVITY_REPORTS.read(spark, data_dir))


def count_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the count of each report from mid-2016 onward, training on earlier reports."""
    return estimate_counts(ACTIVITY_REPORTS.read(spark, data_dir), MODEL_CUTOFF)
