"""Test that every query with an exact result matches its DuckDB reference SQL."""

import pytest

from tallyfold.queries.catalog import QUERIES, get_duckdb_sql
from tests.support import assert_matches_sql

QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if get_duckdb_sql(query)]


def check(spark, name, data_dir):
    query = QUERIES[name]
    assert_matches_sql(query(spark, data_dir), get_duckdb_sql(query), data_dir)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_sample_tables(spark, sample_dir, name):
    check(spark, name, sample_dir)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_edge_cases_with_hot_keys(
    spark, awkward_dir, like_a_cluster, name
):
    check(spark, name, awkward_dir)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_empty_tables(spark, empty_dir, name):
    check(spark, name, empty_dir)


@pytest.mark.parametrize(
    "name", sorted(QUERIES.keys() - {*QUERIES_WITH_SQL, "sampled_year_on_year"})
)
def test_queries_without_reference_sql_return_no_rows_on_empty_tables(
    spark, empty_dir, name
):
    assert QUERIES[name](spark, empty_dir).collect() == []
