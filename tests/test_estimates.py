"""Test that approximate queries match the exact results within their error bounds."""

import math

import pytest

from tallyfold.operators.key_profiles import approx_hot_keys
from tallyfold.queries import duckdb_sql as sql
from tallyfold.queries import feed, layout, sales
from tallyfold.session import session_settings
from tests.support import connect_duckdb, collect_tuples


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def query_exact_results(data_dir, statement, num_keys=1):
    rows = connect_duckdb(data_dir).execute(statement).fetchall()
    return {row[:num_keys]: row[num_keys:] for row in rows}


def collect_by_key(df, num_keys=1):
    return {row[:num_keys]: row[num_keys:] for row in collect_tuples(df)}


def test_users_per_city(spark, data_dir):
    statement = "SELECT city_id, count(*), count(DISTINCT user_id) FROM activity_reports GROUP BY 1"
    expected = {
        city: (row_count, pytest.approx(user_count, rel=0.03))
        for city, (row_count, user_count) in query_exact_results(
            data_dir, statement
        ).items()
    }
    assert collect_by_key(feed.approx_users_per_city(spark, data_dir)) == expected


def test_yearly_users(spark, data_dir):
    statement = """
        WITH seen AS (SELECT DISTINCT city_id, year(received_at) AS year, user_id
                      FROM activity_reports WHERE user_id IS NOT NULL)
        SELECT city_id, year, count(*),
               (SELECT count(DISTINCT user_id) FROM seen earlier
                WHERE earlier.city_id IS NOT DISTINCT FROM seen.city_id
                    AND earlier.year <= seen.year)
        FROM seen GROUP BY city_id, year"""
    expected = {
        key: pytest.approx(n, rel=0.03)
        for key, n in query_exact_results(data_dir, statement, 2).items()
    }
    assert collect_by_key(feed.approx_yearly_users(spark, data_dir), 2) == expected


def test_count_quantiles(spark, data_dir):
    counts = query_exact_results(
        data_dir, f"SELECT city_id, list(cnt_value) FROM {sql.LAST_REPORTS} GROUP BY 1"
    )
    actual = collect_by_key(feed.approx_count_quantiles(spark, data_dir))
    assert actual.keys() == counts.keys()
    for city, (user_count, *quantiles) in actual.items():
        (values,) = counts[city]
        assert user_count == len(values)
        assert quantiles == sorted(quantiles)
        for probability, quantile in zip((0.5, 0.9, 0.99), quantiles):
            assert quantile in values
            assert (
                sum(value < quantile for value in values)
                <= (probability + 0.002) * user_count + 1
            )
            assert (
                sum(value <= quantile for value in values)
                >= (probability - 0.002) * user_count - 1
            )


def test_hot_keys(spark, data_dir):
    statement = " UNION ALL ".join(
        f"SELECT '{name}', {name}, count(*) FROM activity_reports GROUP BY 2"
        for name in layout.KEY_COLUMNS
    )
    key_counts = {
        key: count
        for key, (count,) in query_exact_results(data_dir, statement, 2).items()
    }
    row_count = sum(key_counts.values()) / len(layout.KEY_COLUMNS)
    actual = collect_by_key(layout.approx_hot_keys(spark, data_dir), 2)
    assert {
        key for key, count in key_counts.items() if count >= 0.005 * row_count
    } <= actual.keys()
    for key, (estimate,) in actual.items():
        assert key_counts[key] >= 0.004 * row_count
        assert abs(estimate - key_counts[key]) <= 0.001 * row_count


def test_hot_keys_when_cardinality_far_exceeds_counter_capacity(spark):
    key_expr = """CASE WHEN id % 1000 < 5 THEN 'just hot' WHEN id % 1000 < 8 THEN 'not hot'
                  WHEN id % 1000 < 700 THEN string(id) END AS key"""
    actual = collect_by_key(
        approx_hot_keys(spark.range(1_000_000).selectExpr(key_expr), ["key"]), 2
    )
    assert actual == {
        ("key", "just hot"): (pytest.approx(5_000, abs=1_000),),
        ("key", None): (pytest.approx(300_000, abs=1_000),),
    }


def test_sampled_growth(spark, data_dir):
    moments = ", ".join(
        f"{sql.year_sum(year, amount)}::DOUBLE"
        for year in (2015, 2014)
        for amount in ("sales", "sales * sales")
    )
    statement = f"SELECT count(*), {moments} FROM {sql.SALES}"
    row_count, current_sum, current_sum_squares, previous_sum, previous_sum_squares = (
        connect_duckdb(data_dir).execute(statement).fetchall()[0]
    )
    (actual,) = sales.sampled_year_on_year(spark, data_dir).collect()
    assert abs(actual.sampled_rows - row_count / 10) <= 1.5 * math.sqrt(row_count)
    assert abs(actual.current_sum - current_sum) <= 15 * math.sqrt(current_sum_squares)
    assert abs(actual.previous_sum - previous_sum) <= 15 * math.sqrt(
        previous_sum_squares
    )
    assert actual.growth_pct == pytest.approx(
        (actual.current_sum / actual.previous_sum - 1) * 100
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": 8192}):
        assert sales.sampled_year_on_year(spark, data_dir).collect() == [actual]


def test_sampled_growth_on_empty_input(spark, empty_dir):
    assert collect_tuples(sales.sampled_year_on_year(spark, empty_dir)) == [
        (0, 0.0, 0.0, 0.0)
    ]
