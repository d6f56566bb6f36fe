"""Test DataFrame operators against brute-force results on data with nulls, ties and hot keys."""

from collections import Counter
from itertools import groupby, pairwise
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tallyfold.operators import ordering, skew
from tallyfold.operators.components import connected_components
from tallyfold.operators.latest import latest_per_key, sum_latest_per_key
from tallyfold.operators.ranges import count_in_bands
from tallyfold.operators.runs import value_runs
from tallyfold.operators.sums import add_baseline_rows, keyed_sum, salted_sum
from tallyfold.sources.tables import inline_table
from tests import awkward
from tests.support import to_multiset, collect_tuples, jvm_hash

SCHEMA = "key string, value int, id bigint"


@pytest.fixture(scope="module")
def rows():
    rng = Random(2)
    keys = awkward.IDS + ["Aa"] * 8 + [f"rare{i}" for i in range(10)]
    return [
        (rng.choice(keys), rng.choice([-1, 0, 0, 0, 5, 9]), id_) for id_ in range(300)
    ]


@pytest.fixture
def table(spark, rows):
    return inline_table(spark, rows, SCHEMA)


def report_order(row):
    key, value, *rest = row
    return (key is not None, jvm_hash(key or ""), -value, key or "", *rest)


def max_partition_size(df):
    return max(Counter(collect_tuples(df.select(F.spark_partition_id()))).values())


def test_sum_latest_per_key_sums_only_latest_values(spark):
    counts = [
        ("c1", "u1", 5),
        ("c1", "u2", 7),
        ("c1", "u1", 9),
        ("c1", "u3", 7),
        ("c2", "u1", 100),
    ]
    counts += [("c2", "u4", 8), ("c2", "u4", None), (None, None, 1), (None, None, 2)]
    counts += [("c3", "u1", 2**31 - 1), ("c3", "u2", 2**31 - 1), ("c4", "u1", None)]
    indexed_rows = [(*row, i) for i, row in enumerate(counts)]
    df = inline_table(spark, indexed_rows, "city string, user string, cnt int, n int")
    expected = [
        ("c1", 3, 23),
        ("c2", 2, 100),
        (None, 1, 2),
        ("c3", 2, 2**32 - 2),
        ("c4", 1, 0),
    ]
    for partitioned in (df.coalesce(1), df.orderBy(F.desc("n")).repartition(5)):
        assert to_multiset(
            sum_latest_per_key(partitioned, ["city"], "user", "cnt", ["n"])
        ) == to_multiset(expected)


def test_latest_per_key_returns_full_row_and_orders_nulls_first(spark):
    versions = [
        ("a", None, 9, "x"),
        ("a", 1, 2, "y"),
        ("a", 1, 3, None),
        ("b", None, 1, "z"),
    ]
    df = inline_table(spark, versions, "key string, time int, id int, note string")
    latest = latest_per_key(df, ["key"], ["time", "id"], versions=F.count("*"))
    assert to_multiset(latest) == to_multiset(
        [("a", 1, 3, None, 3), ("b", None, 1, "z", 1)]
    )


@pytest.mark.parametrize("salts", [1, 10, 97])
def test_salted_sum_matches_unsalted_sum(table, salts):
    salted = salted_sum(table, ["key"], "value", ["id"], salts)
    assert to_multiset(salted) == to_multiset(keyed_sum(table, ["key"], "value"))


def test_baseline_row_is_not_deduplicated(spark):
    totals = inline_table(spark, [("a", 70), ("b", 1)], "city string, cnt bigint")
    assert to_multiset(add_baseline_rows(totals, "cnt")) == to_multiset(
        [("a", 70)] * 2 + [("b", 70), ("b", 1)]
    )


def test_composite_key_sort_matches_report_order(like_a_cluster, table, rows):
    expected = [
        (pos, *row) for pos, row in enumerate(sorted(rows, key=report_order), 1)
    ]
    assert (
        collect_tuples(ordering.sort_by_composite_key(table, "key", "value", ["id"]))
        == expected
    )


def test_secondary_sort_matches_report_order(like_a_cluster, table, rows):
    expected = [
        (pos, *row[:2]) for pos, row in enumerate(sorted(rows, key=report_order), 1)
    ]
    assert collect_tuples(ordering.secondary_sort(table, "key", "value")) == expected


def test_secondary_sort_spreads_hot_pair_across_partitions(spark):
    pairs = spark.range(50_000).selectExpr("'hot' AS key", "least(id, 9) AS v")
    result = ordering.secondary_sort(pairs, "key", "v")
    values = [9] * 49_991 + list(range(8, -1, -1))
    assert collect_tuples(result) == [
        (pos, "hot", value) for pos, value in enumerate(values, 1)
    ]
    assert max_partition_size(result) <= 50_000 / 8 + 1


def test_rank_matches_window_function(like_a_cluster, table):
    ranked = ordering.rank_per_group(
        table, ["key"], "value", "id", total=F.sum("value")
    )
    window = Window.partitionBy("key")
    rank = F.rank().over(window.orderBy(F.desc("value")))
    assert to_multiset(ranked) == to_multiset(
        table.select("*", F.sum("value").over(window), rank)
    )


def test_group_aggregates_match_window_function(like_a_cluster, table):
    result = skew.with_group_aggregates(table, ["key", "value"], first=F.min("id"))
    window = Window.partitionBy("key", "value")
    assert to_multiset(result) == to_multiset(
        table.withColumn("first", F.min("id").over(window))
    )


def test_lookup_join_matches_dict_lookup(spark, like_a_cluster, table, rows):
    labels = {None: "none", "Aa": "hot", "rare1": "rare", "absent": "unused"}
    lookup_df = inline_table(spark, list(labels.items()), "key string, label string")
    joined = skew.join_lookup_tables(table, {"key": lookup_df}, ["id"])
    assert to_multiset(joined) == to_multiset(
        (*row, labels.get(row[0])) for row in rows
    )


def test_hot_key_is_detected_and_sharded(spark):
    key = F.when(F.col("id") % 3 != 0, F.col("id"))
    df = spark.range(0, 600_000, numPartitions=8).withColumn("key", key)
    assert df.filter(skew.find_hot_keys(df, ["key"])).count() == 200_000
    shard_counts = skew.with_shard(df, ["key"], ["id"]).groupBy("key", "shard").count()
    assert shard_counts.agg(F.max("count")).first()[0] < 30_000
    assert skew.find_hot_keys(df, ["id"]) is None


@pytest.mark.parametrize("longest_run", [2, 40, 1000])
def test_value_runs_merge_across_hot_key_shards(spark, like_a_cluster, longest_run):
    rng = Random(longest_run)
    history = []
    for key, size in {"hot": 300, None: 100, "small": 2, "single": 1}.items():
        values = []
        while len(values) < size:
            values += [rng.choice([None, 1, 2])] * rng.randint(1, longest_run)
        ids = sorted(rng.sample(range(2**60, 2**60 + 10**5), size))
        history += [
            (key, value, id_, rng.randrange(99)) for value, id_ in zip(values, ids)
        ]
    df = inline_table(spark, history + history[::7], f"{SCHEMA}, time int")

    expected = []
    for key, key_rows in groupby(history, lambda row: row[0]):
        runs = [list(run) for _, run in groupby(key_rows, lambda row: row[1])]
        end_times = [run[0][3] for run in runs[1:]] + [None]
        for run_number, (run, end_time) in enumerate(zip(runs, end_times), 1):
            expected.append((key, run_number, run[0][1], len(run), run[0][3], end_time))
    assert to_multiset(value_runs(df, ["key"], "id", ["value"], "time")) == to_multiset(
        expected
    )


def test_connected_components_on_chain_star_and_cycle_graphs(spark, like_a_cluster):
    nodes = [f"n{i:03d}" for i in Random(3).sample(range(200), 200)]
    chain = nodes[:100]
    star = nodes[100:190]
    cycle = nodes[190:]
    edges = [
        *pairwise(chain),
        *((max(star), node) for node in star),
        *pairwise(cycle + cycle),
    ]
    df = inline_table(
        spark, [*edges, ("alone", "alone"), ("half", None)], "a string, b string"
    )
    expected = [
        (node, min(component))
        for component in (chain, star, cycle)
        for node in component
        if node != min(component)
    ]
    assert to_multiset(connected_components(df, "a", "b")) == to_multiset(expected)


def test_count_in_bands_handles_overlapping_unbounded_and_empty_ranges(spark):
    ages = inline_table(spark, [(age,) for age in (None, -5, 1, 2, 2, 3, 9)], "age int")
    expected = {
        ("low", None, 2): 4,
        ("two", 2, 2): 2,
        ("from two", 2, None): 4,
        ("all", None, None): 6,
        ("gap", 4, 8): 0,
        ("reversed", 3, 1): 0,
    }
    result = count_in_bands(
        ages, "age", list(expected), "band string, low int, high int"
    )
    assert to_multiset(result) == to_multiset(
        (*band, count) for band, count in expected.items()
    )
