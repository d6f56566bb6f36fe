"""Tests for physical plan properties that determine query performance on a large cluster."""

import re

import pytest
from pyspark.sql import functions as F

from tallyfold.functions.hashing import string_hash
from tallyfold.functions.registry import register_functions
from tallyfold.operators.skew import find_hot_keys
from tallyfold.plans.loads import load_sales
from tallyfold.queries import custom_logic
from tallyfold.queries.catalog import QUERIES
from tallyfold.sources.tables import SALE_RECORDS
from tests import awkward
from tests.support import get_executed_plan, write_tables

EXPECTED_SHUFFLES = {
    "people_enrichment": 0,
    "people_long_names_sql": 0,
    "filter_open_date_range": 0,
    "keyed_sum": 1,
    "hash_bucket": 1,
    "sales_year_on_year": 1,
    "year_on_year_by_state": 1,
    "net_sales_year_on_year": 1,
    "udaf_mergeable": 1,
    "address_token_counts": 1,
    "duplicate_people": 1,
    "user_count_history": 1,
    "sum_latest_per_key": 2,
    "salted_sum": 2,
    "activity_year_on_year": 2,
    "city_totals_merged_sources": 2,
    "growth_bridge": 2,
    "city_overcount_audit": 3,
}


@pytest.mark.parametrize("name", EXPECTED_SHUFFLES)
def test_plan_has_expected_shuffles_and_python_udf_usage(spark, awkward_dir, name):
    plan = get_executed_plan(QUERIES[name](spark, awkward_dir))
    assert len(re.findall(r"\bExchange ", plan)) == EXPECTED_SHUFFLES[name]
    uses_python = bool(re.search("Python|InArrow|InPandas", plan))
    assert uses_python == (QUERIES[name].__module__ == custom_logic.__name__)


@pytest.mark.parametrize(
    "name", ["inline_table", "year_on_year_by_range", "year_to_date_growth"]
)
def test_range_queries_use_equi_joins(spark, awkward_dir, name):
    assert not re.search(
        "NestedLoop|Cartesian", get_executed_plan(QUERIES[name](spark, awkward_dir))
    )


@pytest.mark.parametrize("name", ["top_users_per_city", "company_growth_leaders"])
def test_top_n_limit_is_applied_before_shuffle(spark, awkward_dir, name):
    assert re.search(
        "WindowGroupLimit .* Partial",
        get_executed_plan(QUERIES[name](spark, awkward_dir)),
    )


@pytest.mark.parametrize("name", ["filter_open_date_range", "sales_year_on_year"])
def test_year_filter_is_pushed_down_to_parquet_scan(spark, awkward_dir, name):
    plan = get_executed_plan(QUERIES[name](spark, awkward_dir))
    assert re.search(r"PushedFilters: \[.*StringContains\(sale_date,2015\)", plan)


def test_city_totals_prune_columns_and_avoid_sort(spark, awkward_dir):
    plan = get_executed_plan(QUERIES["sum_latest_per_key"](spark, awkward_dir))
    assert "struct<report_id:bigint,city_id:string,user_id:string,cnt:string>" in plan
    assert "partial_max_by" in plan
    assert "Sort" not in plan


def test_string_hash_is_composable_and_allows_predicate_pushdown(spark, awkward_dir):
    filtered = QUERIES["hash_bucket"](spark, awkward_dir).where("report_id = 5")
    assert re.search(
        r"PushedFilters: \[.*EqualTo\(report_id,5\)", get_executed_plan(filtered)
    )
    register_functions(spark, "string_hash")
    left = spark.sql("SELECT 'Aa' AS a")
    right = spark.sql("SELECT 'BB' AS b")
    joined = left.join(right, string_hash("a") == F.expr("string_hash(b)"))
    assert joined.agg(F.max(string_hash("b"))).first()[0] == 2112


def test_overcount_audit_scans_source_once(spark, awkward_dir):
    assert (
        get_executed_plan(QUERIES["city_overcount_audit"](spark, awkward_dir)).count(
            "FileScan"
        )
        == 1
    )


@pytest.mark.parametrize("name", ["duplicate_people", "user_count_history"])
def test_hot_key_rows_are_read_from_source_once(
    spark, awkward_dir, like_a_cluster, name
):
    plan = get_executed_plan(QUERIES[name](spark, awkward_dir))
    assert plan.count("FileScan") == 1 and "ExistingRDD" in plan


def test_hot_key_must_exceed_average_partition_size(spark):
    uniform = spark.range(2_000_000).withColumn("key", F.col("id") % 20)
    assert find_hot_keys(uniform, ["key"]) is None
    skewed = uniform.withColumn("key", F.greatest("key", F.lit(6)))
    hot_keys = skewed.where(find_hot_keys(skewed, ["key"])).select("key").distinct()
    assert [row.key for row in hot_keys.collect()] == [6]


def test_sales_load_writes_one_file_per_partition(spark, tmp_path):
    tables = {SALE_RECORDS: awkward.make_tables()[SALE_RECORDS]}
    load_sales(
        spark, write_tables(tmp_path / "data", tables, files=16), f"{tmp_path}/out"
    )
    files = list((tmp_path / "out").rglob("*.parquet"))
    assert len(files) == len({file.parent for file in files})
