"""Test user-defined scalar functions (UDFs) and aggregates (UDAFs)."""

from dataclasses import replace
from random import Random

import pandas as pd
import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from tallyfold.functions.casts import coerce, coerce_array, coerce_date, to_cents
from tallyfold.functions.custom import make_column_function, register_scalar
from tallyfold.functions.periods import DateRange, year_on_year
from tallyfold.functions.registry import filter_by_text
from tallyfold.operators import aggregates, mergeable
from tallyfold.operators.aggregates import register_sum_latest, register_year_on_year
from tallyfold.operators.latest import sum_latest_per_key
from tallyfold.operators.mergeable import Aggregate, aggregate, register_aggregate
from tallyfold.plans.feed import select_with_parsed_count
from tallyfold.queries import custom_logic
from tallyfold.sources.tables import ACTIVITY_REPORTS, SALE_RECORDS, inline_table
from tests.support import to_multiset, collect_tuples, get_executed_plan


@pytest.fixture
def sum_rules(spark):
    return Aggregate(
        input_schema=StructType.fromDDL("value bigint"),
        state_schema=StructType.fromDDL("total bigint, rows bigint"),
        result_schema=StructType.fromDDL("total bigint, rows bigint"),
        start=lambda: {"total": 0, "rows": 0},
        update=lambda states, inputs: pd.DataFrame(
            {
                "total": states["total"] + inputs["value"].fillna(0),
                "rows": states["rows"] + 1,
            }
        ),
        merge=lambda left, right: left + right,
        finish=lambda states: states,
    )


@pytest.mark.parametrize(
    ("logic", "vectorized"),
    [
        (lambda text, sep: text.split(sep), False),
        (
            lambda texts, seps: texts.to_pandas().combine(seps.to_pandas(), str.split),
            True,
        ),
    ],
)
def test_udf_accepts_columns_and_literals_and_propagates_nulls(
    spark, logic, vectorized
):
    split = make_column_function(logic, "array<string>", vectorized=vectorized)
    df = inline_table(spark, [("a-b",), (None,), ("",)], "text string")
    for input_df in (df, df.coalesce(1)):
        result_df = input_df.select(split(F.col("text"), "-"))
        assert collect_tuples(result_df) == [(["a", "b"],), (None,), ([""],)]


def test_nullable_bigints_keep_precision(spark):
    increment = make_column_function(lambda values: pc.add(values, 1), "bigint")
    df = inline_table(spark, [(2**62 + 1,), (None,)], "value bigint").coalesce(1)
    assert collect_tuples(df.select(increment(F.col("value")))) == [
        (2**62 + 2,),
        (None,),
    ]


def test_scalar_udf_can_be_reregistered(spark):
    register_scalar(spark, "scaled", lambda value: value * 2, "int", vectorized=False)
    register_scalar(spark, "scaled", lambda values: values.to_numpy() * 3, "int")
    assert spark.sql("SELECT scaled(5)").first()[0] == 15


@pytest.mark.parametrize("name", ["len", "LENGTH", "sum"])
def test_registration_rejects_builtin_names(spark, sum_rules, name):
    with pytest.raises(ValueError, match="built-in"):
        register_scalar(spark, name, len, "int")
    with pytest.raises(ValueError, match="built-in"):
        register_aggregate(spark, name, sum_rules)


def test_registered_udaf_accepts_multiple_columns(spark):
    register_sum_latest(spark, "last_sum")
    rows = [("s", "u", 9, 3), ("s", "u", 5, 1), ("s", None, 7, 2), ("s", None, 1, 0)]
    rows += [(None, "u", 2, 4), (None, "v", 3, 5), (None, "v", None, 6)]
    df = inline_table(spark, rows, "school string, user string, cnt int, id int")
    totals_df = spark.sql(
        "SELECT school, last_sum(user, cnt, id) FROM {t} GROUP BY school", t=df
    )
    assert to_multiset(totals_df) == to_multiset([("s", 16), (None, 2)])


@pytest.mark.parametrize("partitions", [1, 4])
def test_growth_udaf_is_independent_of_partitioning(spark, partitions):
    register_year_on_year(spark, "growth", DateRange.of_year(2015))
    rows = [
        ("XA", 1000.0, "2014-01-02"),
        ("XB", 2000.0, "2014-02-01"),
        ("XB", None, "2015-03-03"),
    ]
    rows += [
        ("XB", 6000.0, "2015-02-19"),
        ("XC", 4200.0, "2015-02-18"),
        ("XC", 9.0, None),
    ]
    df = inline_table(spark, rows, "state string, sales double, day string")
    df.repartition(partitions).createOrReplaceTempView("few_sales")
    assert collect_tuples(
        spark.sql("SELECT growth(sales, date(day)) FROM few_sales")
    ) == [(240.0,)]
    by_state_df = spark.sql(
        "SELECT state, growth(sales, date(day)) FROM few_sales GROUP BY state"
    )
    assert to_multiset(by_state_df) == to_multiset(
        [("XA", -100.0), ("XB", 200.0), ("XC", 0.0)]
    )


def test_mergeable_aggregate_matches_builtins(
    spark, like_a_cluster, sum_rules, monkeypatch
):
    monkeypatch.setattr(mergeable, "_MAX_HELD_STATES", 20)
    rng = Random(1)
    numbers = [None, 0, 2**53 + 1, 2**53 + 2]
    rows = [
        (rng.choice([None, "", "hot", "hot", "hot", "x"]), *rng.choices(numbers, k=2))
        for _ in range(400)
    ]
    df = inline_table(spark, rows, "name string, number bigint, value bigint")
    total = F.coalesce(F.sum("value"), F.lit(0))
    expected_df = df.groupBy("name", "number").agg(total, F.count("*"))
    for partitions in (1, 9):
        result_df = aggregate(
            df.repartition(partitions), sum_rules, ["value"], ["name", "number"]
        )
        assert result_df.columns == ["name", "number", "total", "rows"]
        assert to_multiset(result_df) == to_multiset(expected_df)


def test_mergeable_aggregate_without_grouping(spark, sum_rules):
    assert collect_tuples(aggregate(spark.range(100), sum_rules, ["id"])) == [
        (4950, 100)
    ]


def test_empty_input_returns_finalized_initial_state(spark, sum_rules):
    rules = replace(sum_rules, finish=lambda states: states - 1)
    assert collect_tuples(aggregate(spark.range(0), rules, ["id"])) == [(-1, -1)]
    assert collect_tuples(aggregate(spark.range(0), rules, ["id"], ["id"])) == []


def test_aggregate_supports_map_state(spark, like_a_cluster):
    def max_per_key(left, right):
        return {key: max(left.get(key, 0), right.get(key, 0)) for key in left | right}

    def merge(left, right):
        return pd.DataFrame(
            {"best": list(map(max_per_key, left["best"], right["best"]))}
        )

    def update(states, inputs):
        return merge(
            states, {"best": [{key: value} for key, value in inputs.to_numpy()]}
        )

    rules = Aggregate(
        input_schema=StructType.fromDDL("key string, value int"),
        state_schema=StructType.fromDDL("best map<string, int>"),
        result_schema=StructType.fromDDL("total bigint"),
        start=lambda: {"best": {}},
        update=update,
        merge=merge,
        finish=lambda states: pd.DataFrame(
            {"total": [sum(maxima.values()) for maxima in states["best"]]}
        ),
    )
    df = spark.range(60).withColumn("half", F.col("id") % 2)
    result_df = aggregate(df, rules, [F.col("id") % 3, "id"], ["half"])
    assert to_multiset(result_df) == to_multiset([(0, 54 + 56 + 58), (1, 55 + 57 + 59)])


def test_mergeable_aggregate_is_callable_from_sql(spark, sum_rules):
    register_aggregate(spark, "own_sum", sum_rules, "total")
    totals_df = spark.sql(
        "SELECT id % 2, own_sum(nullif(id, 9)) FROM range(10) GROUP BY 1"
    )
    assert to_multiset(totals_df) == to_multiset([(0, 20), (1, 16)])


def test_udafs_match_native_operators_on_raw_strings(spark, awkward_dir):
    reports_df = ACTIVITY_REPORTS.read(spark, awkward_dir)
    register_sum_latest(spark, "last_sum")
    counts_df = select_with_parsed_count(reports_df, "city_id", "user_id", "report_id")
    expected = sum_latest_per_key(
        counts_df, ["city_id"], "user_id", "cnt_value", ["report_id"]
    )
    udaf_df = reports_df.groupBy("city_id").agg(
        F.expr("last_sum(user_id, cnt, report_id)")
    )
    assert to_multiset(udaf_df) == to_multiset(expected.drop("keys"))

    sales_df = SALE_RECORDS.read(spark, awkward_dir)
    period = DateRange.of_year(2015)
    growth = register_year_on_year(spark, "growth", period)
    by_state = sales_df.groupBy("state")
    expected = to_multiset(
        by_state.agg(year_on_year(to_cents("sales"), coerce_date("sale_date"), period))
    )
    assert to_multiset(by_state.agg(F.expr("growth(sales, sale_date)"))) == expected
    mergeable_df = aggregate(sales_df, growth.rules, ["sales", "sale_date"], ["state"])
    assert to_multiset(mergeable_df.select("state", "growth_pct")) == expected


@pytest.mark.parametrize("kind", ["int", "bigint", "date"])
def test_string_coercion_matches_between_spark_and_python(spark, awkward_dir, kind):
    strings_df = ACTIVITY_REPORTS.read(spark, awkward_dir).select("cnt")
    strings_df = strings_df.union(
        SALE_RECORDS.read(spark, awkward_dir).select("sale_date")
    )
    raw, coerced = (
        strings_df.select("cnt", coerce("cnt", DataType.fromDDL(kind)))
        .toArrow()
        .columns
    )
    assert (
        coerce_array(raw.combine_chunks(), coerced.type).to_pylist()
        == coerced.to_pylist()
    )


def test_null_order_key_sorts_first_in_all_implementations(spark):
    df = inline_table(
        spark, [("u", 5, 1), ("u", 9, None)], "key string, value int, at bigint"
    )
    df.createOrReplaceTempView("two_values")
    register_sum_latest(spark, "last_sum").create_partial_view(
        "partials", "TABLE two_values"
    )
    assert spark.sql("SELECT last_sum(partial) FROM partials").first()[0] == 5
    assert spark.sql("SELECT last_sum(key, value, at) FROM two_values").first()[0] == 5
    assert sum_latest_per_key(df, [], "key", "value", ["at"]).first().total == 5


def test_sql_merges_one_state_per_task_and_handles_empty_input(spark, sum_rules):
    sum_udaf = register_aggregate(spark, "own_sum", sum_rules)
    sum_udaf.create_partial_view("some", "SELECT id FROM range(0, 30000, 1, 3)")
    sum_udaf.create_partial_view("nothing", "SELECT id FROM range(0)")
    assert spark.table("some").count() == 3 + 1
    for view, expected in (("some", (449_985_000, 30_000)), ("nothing", (0, 0))):
        result_df = spark.sql(f"SELECT own_sum(partial) FROM `{view}`")
        assert collect_tuples(result_df) == [(expected,)]
    plan = get_executed_plan(spark.sql("SELECT own_sum(partial) FROM `some`"))
    assert plan.index("Exchange SinglePartition") < plan.index("MapInArrow")


def test_grouped_udaf_result_depends_only_on_custom_rules(
    spark, awkward_dir, monkeypatch
):
    no_dedup_rules = replace(
        aggregates.sum_latest_rules(), merge=lambda a, b: a.map(list) + b.map(list)
    )
    monkeypatch.setattr(aggregates, "sum_latest_rules", lambda _: no_dedup_rules)
    counts_df = select_with_parsed_count(
        ACTIVITY_REPORTS.read(spark, awkward_dir), "school_id"
    )
    expected_df = counts_df.groupBy("school_id").sum("cnt_value")
    assert to_multiset(
        custom_logic.udaf_sql_grouped(spark, awkward_dir)
    ) == to_multiset(expected_df)


def test_nested_grouping_key_fails_fast(spark, sum_rules):
    df = spark.range(3).withColumn("pair", F.struct("id"))
    with pytest.raises(ValueError, match="nested column pair"):
        aggregate(df, sum_rules, ["id"], ["pair"])


def test_sql_filter_prefers_user_udf_with_same_name(spark):
    session = spark.newSession()
    register_scalar(
        session, "longer_than", lambda a, b: a < b, "boolean", vectorized=False
    )
    assert collect_tuples(filter_by_text(session.range(5), "longer_than(id, 1)")) == [
        (0,)
    ]
