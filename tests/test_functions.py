"""Test column functions against known values and Python reference implementations.

The malformed numbers and dates are synthetic test data.
"""

import re
from collections import Counter
from datetime import date, datetime, timezone

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyfold.functions import casts, hashing, periods, text
from tallyfold.functions.periods import DateRange
from tallyfold.functions.registry import SQL_FUNCTIONS, register_functions
from tallyfold.queries.scalars import salt_key
from tallyfold.sources.tables import inline_table
from tests import awkward
from tests.support import collect_tuples, jvm_hash

few_large_examples = settings(max_examples=5, deadline=None, database=None)


def large_lists_of(elements):
    return st.lists(elements, min_size=100, max_size=200)


def apply(spark, function, values, data_type="string"):
    df = inline_table(spark, [(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(function("value")).collect()]


def assert_maps(spark, function, expected, data_type="string"):
    assert (
        dict(zip(expected, apply(spark, function, list(expected), data_type)))
        == expected
    )


def test_string_hash_matches_known_values(spark):
    expected = {
        None: None,
        "": 0,
        "Aa": 2112,
        "BB": 2112,
        "广州": 773951,
        "😀": 1772899,
        "shanghai": -747385589,
        "polygenelubricants": -(2**31),
    }
    assert_maps(spark, hashing.string_hash, expected)


def test_buckets_are_never_negative(spark):
    expected = {
        None: 0,
        "": 0,
        "shanghai": 1,
        "polygenelubricants": 1,
        "c1": 1,
        "c2": 2,
    }
    assert_maps(spark, lambda key: hashing.compute_bucket(key, 3), expected)


def test_split_keeps_leading_and_interior_empty_tokens(spark):
    expected = {
        "A B": ["a", "b"],
        "a b  ": ["a", "b"],
        "a\tb\n": ["a", "b"],
        "a\x0b\fb": ["a", "", "b"],
        " a": ["", "a"],
        "a　b\xa0c": ["a　b\xa0c"],
        "İ ΟΔΟΣ": ["i̇", "οδος"],
        "": [""],
        " ": [],
        None: None,
    }
    assert_maps(spark, text.split_lower_tokens, expected)


def test_words_drops_empty_tokens(spark):
    assert_maps(
        spark, text.words, {" A \t b\n": ["a", "b"], "": [], " ": [], None: None}
    )


@few_large_examples
@given(texts=large_lists_of(st.text(max_size=20)))
def test_hash_and_length_match_reference_for_arbitrary_strings(spark, texts):
    assert apply(spark, hashing.string_hash, texts) == [
        jvm_hash(value) for value in texts
    ]
    lengths = [len(value.encode("utf-16-be")) // 2 for value in texts]
    assert apply(spark, text.string_length, texts) == lengths


@few_large_examples
@given(texts=large_lists_of(st.text("0129+-. \t\x00\x1fe", max_size=12)))
def test_coerce_int_matches_reference_for_arbitrary_strings(spark, texts):
    def parse(value):
        match = re.fullmatch(r"[ \t]*([+-]?[0-9]+)[ \t]*", value)
        return int(match[1]) if match and -(2**31) <= int(match[1]) < 2**31 else None

    assert apply(spark, casts.coerce_int, texts) == [parse(value) for value in texts]


def test_coerce_int_boundary_values(spark):
    valid = {
        "2147483647": 2**31 - 1,
        "-2147483648": -(2**31),
        "0" * 30 + "7": 7,
        "\n+7\r": 7,
    }
    invalid = dict.fromkeys(
        ["2147483648", "-2147483649", "9" * 30, "1,024", "１２", "", None]
    )
    assert_maps(spark, casts.coerce_int, valid | invalid)


def test_coerce_date_handles_valid_and_invalid_strings(spark):
    valid = {
        "2015": date(2015, 1, 1),
        "2015-03": date(2015, 3, 1),
        "\t2015-3-4 ": date(2015, 3, 4),
        "2015-03-04T09:30:00": date(2015, 3, 4),
        "2015-03-04 any\ntext": date(2015, 3, 4),
        "2016-02-29": date(2016, 2, 29),
        "1582-10-10": date(1582, 10, 10),
    }
    invalid = [
        "2015-02-29",
        "2015/03/04",
        "20150304",
        "2015-03 x",
        "2015-03-04x",
        "-2015",
    ]
    invalid += ["2015-", "15-03-04", "0000-01-01", "２０１５", "\x012015", "", None]
    assert_maps(spark, casts.coerce_date, valid | dict.fromkeys(invalid))


def test_cents_are_exact(spark):
    expected = {
        0.29: 29,
        1.15: 115,
        -8407.37: -840737,
        98765432109.87: 9876543210987,
        None: 0,
    }
    assert_maps(spark, casts.to_cents, expected, "double")


def test_previous_year_moves_leap_day_to_march(spark):
    expected = {
        datetime(2016, 2, 29, 10, 30): datetime(2015, 3, 1, 10, 30),
        datetime(2017, 2, 28): datetime(2016, 2, 28),
        datetime(2016, 10, 18, 0, 30, 0, 1): datetime(2015, 10, 18, 0, 30, 0, 1),
    }
    assert_maps(spark, periods.previous_year, expected | {None: None}, "timestamp_ntz")
    for timestamp, shifted in expected.items():
        assert DateRange(timestamp, timestamp).year_earlier() == DateRange(
            shifted, shifted
        )


@pytest.mark.parametrize(
    ("start", "end", "inside"),
    [
        (datetime(2015, 1, 1), datetime(2015, 1, 4), [2, 3]),
        (datetime(2015, 1, 1, 23), datetime(2015, 1, 4, 0, 0, 0, 1), [2, 3, 4]),
        (datetime(2015, 1, 4), datetime(2015, 1, 1), []),
    ],
)
def test_date_range_bounds_are_exclusive(spark, start, end, inside):
    expected = {date(2015, 1, day): day in inside for day in range(1, 6)}
    assert_maps(spark, DateRange(start, end).contains, expected, "date")


def test_date_range_rejects_timezone_aware_bounds():
    with pytest.raises(ValueError, match="wall-clock"):
        DateRange(datetime(2015, 1, 1, tzinfo=timezone.utc), datetime(2016, 1, 1))


def test_percent_change_with_zero_and_negative_bases(spark):
    df = inline_table(
        spark, [(150, 100), (5, 0), (50, -100), (None, 1)], "a int, b int"
    )
    changes = [row[0] for row in df.select(periods.percent_change("a", "b")).collect()]
    assert changes == [50.0, 0.0, -150.0, None]


def test_rendering_writes_null_literal_and_does_not_escape(spark):
    df = inline_table(
        spark, [(1, "", "a,b\n", None)], "id int, name string, addr string, age int"
    )
    rendered_df = df.select(
        text.render_row(*df.columns), text.render_pair("name", "age")
    )
    assert collect_tuples(rendered_df) == [("[1,,a,b\n,null]", "(,null)")]


def test_salt_and_unsalt_round_trip(spark):
    def round_trip(key):
        return hashing.unsalt_key(
            hashing.salt_key(key, hashing.compute_salt([key], 1000))
        )

    keys = [*awkward.IDS, "#", "###", "####1"]
    assert apply(spark, round_trip, keys) == keys
    assert apply(spark, hashing.unsalt_key, ["plain"]) == [None]


def test_salts_are_uniform_and_deterministic(spark, sample_dir):
    rows = salt_key(spark, sample_dir).collect()
    assert Counter(rows) == Counter(salt_key(spark, sample_dir).collect())
    for _, city, salted_key in rows:
        assert salted_key is None if city is None else salted_key[1:] == f"###{city}"
    (hot_city, hot_city_count), *_ = Counter(row.city_id for row in rows).most_common()
    salt_counts = Counter(row.salted_key[0] for row in rows if row.city_id == hot_city)
    assert sorted(salt_counts) == list("0123456789")
    assert all(0.06 < count / hot_city_count < 0.14 for count in salt_counts.values())


def test_sql_functions_match_column_functions(spark):
    register_functions(spark)
    texts = [*awkward.IDS, *awkward.COUNTS, *awkward.DATES, *awkward.ADDRESSES]
    timestamps = [datetime(2016, 2, 29, 1), datetime(2016, 3, 1), None]
    rows = [
        (value, timestamps[n % 3], float(n % 5 - 2)) for n, value in enumerate(texts)
    ]
    df = inline_table(spark, rows, "value string, moment timestamp_ntz, amount double")
    calls = {
        "string_length(value)": text.string_length("value"),
        "longer_than(value, 2)": text.longer_than("value", 2),
        "split_lower_tokens(value)": text.split_lower_tokens("value"),
        "string_hash(value)": hashing.string_hash("value"),
        "coerce_int(value)": casts.coerce_int("value"),
        "coerce_date(value)": casts.coerce_date("value"),
        "previous_year(moment)": periods.previous_year("moment"),
        "percent_change(3, amount)": periods.percent_change(F.lit(3), "amount"),
    }
    assert {call.partition("(")[0] for call in calls} == set(SQL_FUNCTIONS)
    assert collect_tuples(df.selectExpr(*calls)) == collect_tuples(
        df.select(*calls.values())
    )
    assert collect_tuples(spark.sql("SELECT len('😀'), length('😀')")) == [(1, 1)]


def test_lowercasing_ignores_jvm_locale(spark):
    locale_class = spark._jvm.java.util.Locale
    original_locale = locale_class.getDefault()
    register_functions(spark, "split_lower_tokens")
    df = spark.sql("SELECT 'MILL 北 İZ ΟΔΟΣ' AS text")
    try:
        locale_class.setDefault(locale_class.forLanguageTag("tr"))
        token_columns = (text.split_lower_tokens("text"), text.words("text"))
        actual = df.select(*token_columns, F.expr("split_lower_tokens(text)")).first()
    finally:
        locale_class.setDefault(original_locale)
    assert list(actual) == [["mill", "北", "i̇z", "οδος"]] * 3
