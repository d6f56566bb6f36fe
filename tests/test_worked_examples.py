"""Test queries on small sample datasets against hand-calculated schemas and results."""

from datetime import date, datetime, timedelta

import pytest
from pyspark.sql.types import StructType

from tallyfold.queries.catalog import QUERIES
from tallyfold.sources import tables
from tests.support import to_multiset, write_tables

at = datetime.fromisoformat
on = date.fromisoformat

TABLES = {
    tables.ACTIVITY_REPORTS: [
        (1, "Aa", "s1", "u", "5", at("2014-06-01"), at("2014-06-01")),
        (2, "Aa", "s1", "v", "5", at("2014-06-01"), at("2014-06-01")),
        (3, "Aa", "s2", "u", "9", at("2015-06-03"), at("2015-06-03")),
        (3, "Aa", "s2", "u", "9", at("2015-06-03"), at("2015-06-03")),
        (4, "Aa", "s2", "u", "7", at("2015-06-01"), at("2015-06-03")),
        (5, "Aa", "s1", "v", "x", None, at("2015-06-04")),
        (6, "BB", "s3", "u", " 4", at("2015-12-31"), at("2015-12-31")),
        (7, " aa", "s3", None, "2", at("2015-06-01"), at("2015-06-02")),
        (8, None, None, "w", "3", at("2014-01-02"), at("2014-01-01")),
    ],
    tables.ACTIVITY_LINES: [
        ("a", 1, "Aa\ts\tu\t100"),
        ("a", 2, "Aa\ts\told\t20"),
        ("b", 1, "Aa\ts\told\t30"),
        ("b", 2, "Aa\ts\told"),
        ("b", 3, "\\N\ts\tw\t1"),
    ],
    tables.PEOPLE: [
        (1, "Bo", "Nor Ava Elm", 30),
        (2, "Bo", " nor  AVA\telm ", None),
        (3, "bo", "Nor Ava Elm Nor", 10),
        (4, "a😀", "Nor", 50),
        (5, None, None, None),
    ],
    tables.SALE_RECORDS: [
        (1, "kept", 100.0, 10.0, "XA", "2014-03-05", at("2014-03-05")),
        (2, "kept", 150.0, None, "XA", "2015-03-01", at("2015-03-01")),
        (3, "lost", 100.0, 10.0, "XA", "2014-3", at("2014-03-05")),
        (4, "new", 50.0, 5.0, "XA", "2015-07-01", at("2015-07-01")),
        (4, "new", 100.0, 5.0, None, "2015-07-01", at("2016-01-01")),
        (5, "kept", 999.0, 0.0, "XA", "2015-12-31", at("2015-12-31")),
        (6, "kept", 30.0, 0.0, "XA", "2016-02-29", at("2016-03-01")),
        (7, "kept", 7.0, 0.0, "XA", "soon", at("2015-01-01")),
    ],
    tables.DATE_RANGES: [
        (1, "year", at("2015-01-01"), at("2016-01-01")),
        (2, "leap day", at("2016-02-28"), at("2016-02-29 12:00")),
        (3, None, None, at("2016-01-01")),
    ],
}
GROWTH_SCHEMA = "current_sum double, previous_sum double, growth_pct double"


def build_daily_rows(state, start_month_day, end_month_day, *values):
    offsets = range(
        (on(f"2016-{end_month_day}") - on(f"2016-{start_month_day}")).days + 1
    )
    return [
        (state, on(f"2016-{start_month_day}") + timedelta(i), *values) for i in offsets
    ]


EXPECTED = {
    "activity_year_on_year": (
        "city_id string, current_sum bigint, previous_sum bigint, growth_pct double",
        [("Aa", 9, 10, -10), ("BB", 0, 0, 0), (" aa", 2, 0, 0), (None, 0, 3, -100)],
    ),
    "city_overcount_audit": (
        "city_id string, row_count bigint, report_count bigint, plain_sum bigint, "
        "distinct_sum bigint, latest_sum bigint, erased_users bigint",
        [("Aa", 6, 5, 35, 21, 7, 1), ("BB", 1, 1, 4, 4, 4, 0)]
        + [(" aa", 1, 1, 2, 2, 2, 0), (None, 1, 1, 3, 3, 3, 0)],
    ),
    "city_totals_daily_history": (
        "city_id string, received_day date, users bigint, total bigint, total_change bigint",
        [("Aa", on("2014-06-01"), 2, 10, 10), ("Aa", on("2015-06-03"), 2, 12, 2)]
        + [("Aa", on("2015-06-04"), 2, 7, -5), ("BB", on("2015-12-31"), 1, 4, 4)]
        + [(" aa", on("2015-06-02"), 1, 2, 2), (None, on("2014-01-01"), 1, 3, 3)],
    ),
    "city_totals_merged_sources": (
        "city_id string, users bigint, replaced_users bigint, total bigint",
        [
            ("Aa", 3, 1, 37),
            ("BB", 1, 0, 4),
            (" aa", 1, 0, 2),
            (None, 1, 0, 3),
            ("\\N", 1, 0, 1),
        ],
    ),
    "hash_collisions": (
        "key_column string, key_value string, key_hash int, group_size bigint",
        [("city_id", "Aa", 65 * 31 + 97, 2), ("city_id", "BB", 66 * 31 + 66, 2)],
    ),
    "key_skew_profile": (
        "key_column string, key_count bigint, top_key string, top_rows bigint, top_share double, "
        "median_rows bigint, p99_rows bigint",
        [("city_id", 4, "Aa", 6, 6 / 9, 1, 6), ("school_id", 4, "s1", 3, 3 / 9, 2, 3)]
        + [("user_id", 4, "u", 5, 5 / 9, 1, 5)],
    ),
    "late_report_impact": (
        "city_id string, arrival_total bigint, event_total bigint, affected_users bigint, "
        "late_reports bigint",
        [
            ("Aa", 7, 14, 2, 1),
            ("BB", 4, 4, 0, 0),
            (" aa", 2, 2, 0, 0),
            (None, 3, 3, 0, 0),
        ],
    ),
    "report_delay_profile": (
        "days_late int, reports bigint, share_in_time double",
        [(0, 5, 5 / 7), (1, 1, 6 / 7), (2, 1, 1)],
    ),
    "split_city_ids": (
        "city_id string, main_id string, users bigint, total bigint",
        [(" aa", "Aa", 1, 2)],
    ),
    "top_users_per_city": (
        "city_id string, place int, user_id string, last_count int, city_total bigint",
        [("Aa", 1, "u", 7, 7), ("Aa", 2, "v", 0, 7), ("BB", 1, "u", 4, 4)]
        + [(" aa", 1, None, 2, 2), (None, 1, "w", 3, 3)],
    ),
    "totals_by_level": (
        "grain string, city_id string, school_id string, users bigint, total bigint",
        [
            ("school", "Aa", "s1", 2, 5),
            ("school", "Aa", "s2", 1, 7),
            ("city", "Aa", None, 2, 7),
        ]
        + [("school", "BB", "s3", 1, 4), ("city", "BB", None, 1, 4)]
        + [("school", " aa", "s3", 1, 2), ("city", " aa", None, 1, 2)]
        + [
            ("school", None, None, 1, 3),
            ("city", None, None, 1, 3),
            ("all", None, None, 4, 9),
        ],
    ),
    "users_in_several_cities": (
        "user_id string, cities array<string>, current_city string, stale_total bigint",
        [("u", ["Aa", "BB"], "BB", 7)],
    ),
    "address_token_counts": (
        "token string, occurrences bigint, people_count bigint, leading_count bigint",
        [("nor", 5, 4, 4), ("ava", 3, 3, 0), ("elm", 3, 3, 0)],
    ),
    "duplicate_people": (
        "id bigint, first_id bigint, group_size bigint",
        [(1, 1, 2), (2, 1, 2)],
    ),
    "name_length_profile": (
        "name_len int, people_count bigint, longer_count bigint, wide_count bigint",
        [(2, 3, 1, 0), (3, 1, 0, 1)],
    ),
    "people_by_area": (
        "depth int, province string, city string, district string, people_count bigint, "
        "mean_age double",
        [(1, "nor", None, None, 4, 30), (2, "nor", "ava", None, 3, 20)]
        + [
            (3, "nor", "ava", "elm", 3, 20),
            *((n, "nor", None, None, 1, 50) for n in (2, 3)),
        ]
        + [(depth, None, None, None, 1, None) for depth in (1, 2, 3)],
    ),
    "company_growth_leaders": (
        f"state string, place int, name string, {GROWTH_SCHEMA}",
        [
            ("XA", 1, "kept", 150, 100, 50),
            ("XA", 2, "new", 50, 0, 0),
            (None, 1, "new", 100, 0, 0),
        ],
    ),
    "growth_bridge": (
        "state string, previous_sum double, new_sales double, lost_sales double, "
        "kept_change double, current_sum double",
        [("XA", 200, 50, 100, 50, 200), (None, 0, 100, 0, 0, 100)],
    ),
    "late_sales_restatement": (
        f"state string, basis string, {GROWTH_SCHEMA}",
        [("XA", "year_end", 200, 200, 0), ("XA", "final", 150, 200, -25)]
        + [(None, "year_end", 0, 0, 0), (None, "final", 100, 0, 0)],
    ),
    "net_sales_year_on_year": (
        f"state string, metric string, {GROWTH_SCHEMA}",
        [("XA", "sales", 200, 200, 0), ("XA", "discount", 5, 20, -75)]
        + [("XA", "net", 195, 180, 1500 / 180), (None, "sales", 100, 0, 0)]
        + [(None, "discount", 5, 0, 0), (None, "net", 95, 0, 0)],
    ),
    "year_on_year_by_range": (
        f"range_id bigint, previous_start timestamp_ntz, previous_end timestamp_ntz, {GROWTH_SCHEMA}",
        [
            (1, at("2014-01-01"), at("2015-01-01"), 1299, 200, 549.5),
            (2, at("2015-02-28"), at("2015-03-01 12:00"), 30, 150, -80),
            (3, None, at("2015-01-01"), 0, 0, 0),
        ],
    ),
    "year_on_year_monthly": (
        f"name string, month_start date, {GROWTH_SCHEMA}",
        [
            ("kept", on("2014-03-01"), 100, 0, 0),
            ("kept", on("2015-03-01"), 150, 100, 50),
        ]
        + [("kept", on("2015-12-01"), 999, 0, 0), ("kept", on("2016-02-01"), 30, 0, 0)]
        + [("lost", on("2014-03-01"), 100, 0, 0), ("new", on("2015-07-01"), 150, 0, 0)],
    ),
    "year_to_date_growth": (
        f"state string, end_day date, {GROWTH_SCHEMA}",
        build_daily_rows("XA", "01-01", "02-29", 0, 0, 0)
        + build_daily_rows("XA", "03-01", "03-01", 30, 0, 0)
        + build_daily_rows("XA", "03-02", "07-01", 30, 150, -80)
        + build_daily_rows("XA", "07-02", "12-31", 30, 200, -85)
        + build_daily_rows(None, "01-01", "07-01", 0, 0, 0)
        + build_daily_rows(None, "07-02", "12-31", 0, 100, -100),
    ),
}


def normalize_rows(rows):
    converters = {float: lambda value: round(value, 9), list: tuple}
    return to_multiset(
        tuple(converters.get(type(v), lambda x: x)(v) for v in row) for row in rows
    )


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("worked"), TABLES, files=2)


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_schema_and_rows(spark, data_dir, name):
    expected_ddl, expected_rows = EXPECTED[name]
    result_df = QUERIES[name](spark, data_dir)
    assert (
        result_df.schema.simpleString()
        == StructType.fromDDL(expected_ddl).simpleString()
    )
    assert normalize_rows(result_df.collect()) == normalize_rows(expected_rows)
