"""Test that the operators generalize to other sample tables, using precomputed results."""

import pytest
from pyspark.sql import functions as F

from tallyfold.functions.casts import to_cents
from tallyfold.functions.periods import DateRange, period_sums, year_on_year
from tallyfold.operators.latest import sum_latest_per_key
from tallyfold.operators.layout import hash_bucket, partition_profile
from tallyfold.operators.ordering import secondary_sort
from tallyfold.operators.sums import add_baseline_rows, salted_sum
from tests.support import to_multiset, collect_tuples, get_executed_plan


@pytest.fixture
def table(spark, sample_dir):
    return lambda name: spark.read.parquet(f"{sample_dir}/{name}.parquet")


def test_report_by_event_type(table):
    events_df = table("events").withColumn("count", F.floor("value"))
    totals_df = sum_latest_per_key(
        events_df, ["event_type"], "user_id", "count", ["event_id"]
    )
    report_df = secondary_sort(
        add_baseline_rows(totals_df, "total"), "event_type", "total"
    )
    expected_totals = {
        "signup": 7450,
        "view": 7289,
        "click": 6528,
        "error": 6468,
        "purchase": 7539,
    }
    expected_rows = [
        (event_type, value)
        for event_type, total in expected_totals.items()
        for value in (total, 70)
    ]
    assert collect_tuples(report_df.drop("sort_pos")) == expected_rows


def test_salted_sum_with_three_hot_keys(table):
    sums_df = salted_sum(
        table("lineitem"), ["l_returnflag"], "l_quantity", ["l_orderkey"]
    )
    assert to_multiset(sums_df) == to_multiset(
        [("A", 506627), ("N", 508966), ("R", 508542)]
    )


def test_year_on_year_order_growth(table):
    args = (to_cents("o_totalprice"), "o_orderdate", DateRange.of_year(1997))
    result_df = table("orders").agg(*period_sums(*args), year_on_year(*args))
    assert collect_tuples(result_df) == [
        (56865176224, 55776501503, pytest.approx(1.951851929869514))
    ]


def test_exclusive_timestamp_range_filter_is_pushed_down(table):
    orders_df = table("orders").filter(DateRange.of_year(1997).contains("o_orderdate"))
    assert orders_df.count() == 2262
    assert "GreaterThanOrEqual(o_orderdate,1997-01-02" in get_executed_plan(orders_df)


def test_hash_bucketing_by_part_name(table):
    profile_df = partition_profile(hash_bucket(table("part"), "p_name", 2), 2, "p_name")
    assert to_multiset(profile_df.select("partition_no", "row_count")) == to_multiset(
        [(0, 922), (1, 1078)]
    )
