"""Python implementations of the library's two custom aggregates, callable by name from SQL.

For DataFrames, `sum_latest_per_key` and `year_on_year` compute the same results in the JVM.
"""

import numpy as np
import pandas as pd
from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from tallyfold.functions.periods import DateRange
from tallyfold.operators.mergeable import Aggregate, SqlAggregate, register_aggregate


def register_sum_latest(
    spark: SparkSession, name: str = "sum_latest_per_key", order_type: str = "bigint"
) -> SqlAggregate:
    """Register the SQL aggregate `name(key, value, order)`, which sums the latest value per key."""
    return register_aggregate(spark, name, sum_latest_rules(order_type), "total")


def register_year_on_year(
    spark: SparkSession, name: str, period: DateRange
) -> SqlAggregate:
    """Register the SQL aggregate `name(amount, day)`: year-on-year percent growth for `period`."""
    return register_aggregate(spark, name, make_growth_aggregate(period), "growth_pct")


def sum_latest_rules(order_type: str = "bigint") -> Aggregate:
    """Build an aggregate that keeps the latest entry per key as its state and sums the values.

    Null is a valid key, a null value counts as 0, and a null order sorts first. Ties on order are
    broken by the largest value.
    """

    def sort_key(entry: dict) -> tuple:
        return entry["place"] is not None, entry["place"], entry["value"]

    def keep_latest(left: list[dict], right: list[dict]) -> list[dict]:
        if not len(left):
            return right
        latest_by_key = {entry["key"]: entry for entry in left}
        for entry in right:
            existing = latest_by_key.setdefault(entry["key"], entry)
            if existing is not entry and sort_key(entry) > sort_key(existing):
                latest_by_key[entry["key"]] = entry
        return list(latest_by_key.values())

    def merge(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame(
            {"entries": list(map(keep_latest, left["entries"], right["entries"]))}
        )

    def update(states: pd.DataFrame, inputs: pd.DataFrame) -> pd.DataFrame:
        keys, order_values = (
            inputs[name].to_numpy(object, na_value=None) for name in ("key", "place")
        )
        values = inputs["value"].to_numpy(np.int64, na_value=0).tolist()
        entries = [
            [{"key": k, "value": v, "place": order}]
            for k, v, order in zip(keys, values, order_values)
        ]
        return merge(states, pd.DataFrame({"entries": entries}))

    def finish(states: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame(
            {
                "total": [
                    sum(e["value"] for e in entries) for entries in states["entries"]
                ]
            }
        )

    entry_ddl = f"key string, value int, place {order_type}"
    return Aggregate(
        input_schema=StructType.fromDDL(entry_ddl),
        state_schema=StructType.fromDDL(f"entries array<struct<{entry_ddl}>>"),
        result_schema=StructType.fromDDL("total bigint"),
        start=lambda: {"entries": []},
        update=update,
        merge=merge,
        finish=finish,
    )


def make_growth_aggregate(period: DateRange) -> Aggregate:
    """Build a mergeable year-on-year aggregate for `period` whose state is two sums in cents."""

    def cents_within(date_range: DateRange, inputs: pd.DataFrame) -> pd.Series:
        in_range = (
            inputs["day"]
            .dt.as_unit("us")
            .between(date_range.start, date_range.end, "neither")
        )
        return (inputs["amount"].fillna(0) * 100).round().astype("int64") * in_range

    def update(states: pd.DataFrame, inputs: pd.DataFrame) -> pd.DataFrame:
        return states.assign(
            current=states["current"] + cents_within(period, inputs),
            previous=states["previous"] + cents_within(period.year_earlier(), inputs),
        )

    def finish(states: pd.DataFrame) -> pd.DataFrame:
        current = states["current"]
        previous = states["previous"]
        growth = ((current - previous) / previous * 100).where(previous != 0, 0.0)
        return pd.DataFrame(
            {
                "current_sum": current / 100,
                "previous_sum": previous / 100,
                "growth_pct": growth,
            }
        )

    return Aggregate(
        input_schema=StructType.fromDDL("amount double, day date"),
        state_schema=StructType.fromDDL("current bigint, previous bigint"),
        result_schema=StructType.fromDDL(
            "current_sum double, previous_sum double, growth_pct double"
        ),
        start=lambda: {"current": 0, "previous": 0},
        update=update,
        merge=lambda left, right: left + right,
        finish=finish,
    )
