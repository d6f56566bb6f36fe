"""Tests for model accuracy on holdout data and for data leakage."""

from datetime import datetime, timedelta
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyfold.functions.periods import timestamp_ntz_literal
from tallyfold.models.areas import repair_areas
from tallyfold.models.counts import estimate_counts
from tallyfold.models.forecast import forecast_by_state
from tallyfold.models.lapse import predict_churn
from tallyfold.models.segments import segment_users
from tallyfold.queries import duckdb_sql as sql
from tallyfold.queries import feed, people, sales
from tallyfold.queries.feed import MODEL_CUTOFF
from tallyfold.sources.tables import (
    ACTIVITY_REPORTS,
    PEOPLE,
    SALE_RECORDS,
    inline_table,
)
from tests.support import assert_matches_sql, to_multiset, collect_tuples


def is_before_cutoff():
    return F.col("received_at") < timestamp_ntz_literal(MODEL_CUTOFF)


def make_reports_df(spark, rows):
    """Build activity reports from (city, school, user, count, days after cutoff) tuples."""
    records = [
        (report_id, *row[:4], None, MODEL_CUTOFF + timedelta(days=row[4]))
        for report_id, row in enumerate(rows)
    ]
    return inline_table(spark, records, ACTIVITY_REPORTS.schema)


def test_forecast_beats_previous_year_baseline(spark, sample_dir):
    result = sales.sales_forecast_by_state(spark, sample_dir).toPandas()
    errors = (
        result[["forecast", "previous_sales"]]
        .sub(result["actual_sales"], axis=0)
        .abs()
        .sum()
    )
    assert errors["forecast"] < 0.85 * errors["previous_sales"]


def test_forecast_does_not_leak_target_year(spark, sample_dir):
    sales_df = SALE_RECORDS.read(spark, sample_dir)
    forecasts = [
        to_multiset(forecast_by_state(df, 2016).select("state", "month_no", "forecast"))
        for df in (sales_df, sales_df.where(~F.col("sale_date").contains("2016")))
    ]
    assert forecasts[0] == forecasts[1]


def test_forecast_handles_trend_seasonality_and_inactive_states(spark):
    def compute_sales(state, year, month):
        trend = {"UP": 1, "DOWN": -1}[state] * ((year - 2013) * 12 + month)
        return (100.0 + trend) * (3 if month == 9 else 1)

    booked_at = datetime(2017, 1, 1)
    rows = [
        (
            0,
            "a",
            compute_sales(state, year, month),
            0.0,
            state,
            f"{year}-{month}",
            booked_at,
        )
        for state, year, month in product(
            ["UP", "DOWN"], range(2013, 2017), range(1, 13)
        )
    ]
    rows.append((0, "a", 0.01, 0.0, None, "2013-05-05", booked_at))
    result = forecast_by_state(
        inline_table(spark, rows, SALE_RECORDS.schema), 2016
    ).collect()
    assert len(result) == 36
    assert [row.forecast for row in result] == pytest.approx(
        [row.actual_sales for row in result], rel=0.01
    )


def test_forecast_monthly_sales_match_sql(spark, awkward_dir):
    expected_sql = f"""
        SELECT state, month_no::INTEGER AS month_no,
            coalesce(sum(amount) FILTER (month = make_date(2015, month_no, 1)), 0)::DOUBLE
                AS previous_sales,
            coalesce(sum(amount) FILTER (month = make_date(2016, month_no, 1)), 0)::DOUBLE
                AS actual_sales
        FROM (SELECT *, date_trunc('month', sale_day) AS month, unnest(range(1, 13)) AS month_no
              FROM {sql.SALES})
        GROUP BY ALL HAVING bool_or(year(sale_day) BETWEEN 2013 AND 2015)"""
    result = sales.sales_forecast_by_state(spark, awkward_dir)
    assert_matches_sql(result.drop("forecast"), expected_sql, awkward_dir)
    assert np.isfinite(result.toPandas()["forecast"]).all()


def test_churn_model_meets_auc_and_brier_score_thresholds(spark, sample_dir):
    result = feed.user_lapse_prediction(spark, sample_dir).toPandas()
    churned = result["lapsed"]
    probability = result["lapse_probability"]
    mean_negatives_outranked = (
        probability.rank()[churned].mean() - (churned.sum() + 1) / 2
    )
    assert mean_negatives_outranked / (~churned).sum() > 0.88
    assert ((probability - churned) ** 2).mean() < 0.55 * churned.var()


def test_churn_model_does_not_leak_future_data(spark, sample_dir):
    reports = ACTIVITY_REPORTS.read(spark, sample_dir)
    with_future, without_future = (
        to_multiset(predict_churn(df, MODEL_CUTOFF).drop("lapsed"))
        for df in (reports, reports.where(is_before_cutoff()))
    )
    assert with_future == without_future


def test_churn_labels_and_report_counts_match_sql(spark, awkward_dir):
    expected_sql = """
        SELECT user_id,
               count(DISTINCT report_id) FILTER (received_at < '2016-07-01') AS past_reports,
               max(received_at) < '2016-07-01' AS lapsed
        FROM activity_reports WHERE user_id <> '' GROUP BY user_id HAVING past_reports > 0"""
    result = feed.user_lapse_prediction(spark, awkward_dir)
    assert_matches_sql(result.drop("lapse_probability"), expected_sql, awkward_dir)


@pytest.mark.parametrize(
    "days", [[[-1]], [[-300], [-300]], [[-300], [-300, -1]], [[-400], [-300, -1]]]
)
def test_churn_model_handles_minimal_training_data(spark, days):
    rows = [
        ("c", "s", f"u{user}", "1", day)
        for user, user_days in enumerate(days)
        for day in user_days
    ]
    result = predict_churn(make_reports_df(spark, rows), MODEL_CUTOFF).collect()
    assert len(result) == len(days)
    assert all(0 <= row.lapse_probability <= 1 for row in result)


def test_segments_converge_with_low_within_cluster_variance(spark, sample_dir):
    result = feed.user_activity_segments(spark, sample_dir).toPandas()
    points = result[["log_reports", "log_count"]].to_numpy()
    labels = result["segment"].to_numpy()
    assert set(labels) == {0, 1, 2, 3}
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(4)])
    nearest = np.linalg.norm(points[:, None] - centroids, axis=2).argmin(axis=1)
    assert (nearest == labels).mean() > 0.99
    total_sum_of_squares = ((points - points.mean(axis=0)) ** 2).sum()
    assert ((points - centroids[labels]) ** 2).sum() < 0.4 * total_sum_of_squares


def test_segment_features_match_sql(spark, awkward_dir):
    expected_sql = f"""
        SELECT user_id, ln(1 + count(*)) AS log_reports,
               ln(1.0 + greatest(arg_max(cnt_value, report_id), 0)) AS log_count
        FROM {sql.DISTINCT_REPORTS} WHERE user_id <> '' GROUP BY user_id"""
    result = feed.user_activity_segments(spark, awkward_dir)
    assert_matches_sql(result.drop("segment"), expected_sql, awkward_dir)


def test_fewer_points_than_segments(spark):
    result = segment_users(
        make_reports_df(spark, [("c", "s", "u", "5", 0), ("c", "s", "v", "5", 0)])
    )
    assert [row.segment for row in result.collect()] == [0, 0]


def test_count_estimates_beat_median_baseline(spark, sample_dir):
    result = feed.count_estimates(spark, sample_dir).where("cnt_value >= 0").toPandas()
    actual = np.log1p(result["cnt_value"].astype(float))
    estimate = np.log1p(result["estimate"])
    assert (estimate - actual).abs().mean() < 0.45 * (
        actual.median() - actual
    ).abs().mean()


def test_count_estimates_cover_holdout_without_leakage(
    spark, awkward_dir, like_a_cluster
):
    reports = ACTIVITY_REPORTS.read(spark, awkward_dir)
    result = estimate_counts(reports, MODEL_CUTOFF)
    expected_sql = f"""SELECT DISTINCT report_id, {sql.integer("cnt")} AS cnt_value
        FROM activity_reports WHERE received_at >= '2016-07-01'"""
    valid_estimates = result.where("estimate BETWEEN 0 AND 1e10")
    assert_matches_sql(valid_estimates.drop("estimate"), expected_sql, awkward_dir)
    masked_reports = reports.withColumn("cnt", F.when(is_before_cutoff(), F.col("cnt")))
    masked_result = estimate_counts(masked_reports, MODEL_CUTOFF)
    assert to_multiset(masked_result.drop("cnt_value")) == to_multiset(
        result.drop("cnt_value")
    )


def test_outlier_user_does_not_inflate_other_estimates(spark):
    history = [
        ("c", "s", "steady", "10", -1),
        *[("c", "s", "stuck", "2147483647", -1)] * 50,
    ]
    holdout = [
        ("c", "s", "stuck", "?", 1),
        ("c", "s", "new", "?", 1),
        (None, None, None, "?", 1),
    ]
    result = estimate_counts(
        make_reports_df(spark, history + holdout), MODEL_CUTOFF
    ).orderBy("report_id")
    outlier_estimate, new_estimate, unknown_estimate = (
        row.estimate for row in result.collect()
    )
    assert outlier_estimate > 1e9
    assert [new_estimate, unknown_estimate] == pytest.approx([10, 10], rel=1e-3)


def test_area_repair_imputes_only_unambiguous_values(spark, like_a_cluster):
    # The place names and their malformed variants are synthetic.
    well_formed = [
        "Nor Ava Elm",
        "Nor Ava Oak 5 Way",
        "Nor Bel Oak",
        "Sud Cor Fir Way",
        "北岭 河口 东桥 1号",
    ]
    expected = {
        "Nor\tAva  Elm": ("nor", "ava", "elm", "well_formed"),
        "NorAvaOakWay12": ("nor", "ava", "oak", "separators_repaired"),
        "Nor, Bel,Oak": ("nor", "bel", "oak", "separators_repaired"),
        "北岭　河口\xa0东桥": ("北岭", "河口", "东桥", "separators_repaired"),
        "Ava Elm Long Way 3": ("nor", "ava", "elm", "province_missing"),
        "河口东桥9号": ("北岭", "河口", "东桥", "province_missing"),
        "Nor Elm Way": ("nor", "ava", "elm", "city_missing"),
        "Nor Oak": ("nor", None, "oak", "city_missing"),
        "Sud Cor": ("sud", "cor", "fir", "district_missing"),
        "Nor Ava": ("nor", "ava", None, "district_missing"),
        "Sud Cor Way": ("sud", "cor", None, "district_missing"),
        "SudCorPine": ("sud", "cor", None, "district_missing"),
        "NorAva Elm Way": ("nor", "ava", "elm", "separators_repaired"),
        " Nor": ("nor", None, None, "province_only"),
    }
    unparseable = [None, "", " ", "n/a", "not known"]
    expected |= dict.fromkeys(unparseable, (None, None, None, "unknown"))
    addresses = [*expected, *well_formed * 10]
    people_df = inline_table(
        spark, [(i, "", addr, 0) for i, addr in enumerate(addresses)], PEOPLE.schema
    )
    repaired = sorted(collect_tuples(repair_areas(people_df)))
    assert len(repaired) == len(addresses)
    assert {row[1]: row[2:] for row in repaired[: len(expected)]} == expected


@pytest.mark.parametrize(
    ("damage", "least_recovered"),
    [("replace(addr, ' ')", 0.85), ("regexp_replace(addr, '^[^ ]+ ', '')", 0.85)],
)
def test_area_repair_accuracy_on_holdout_addresses(
    spark, sample_dir, damage, least_recovered
):
    people_df = PEOPLE.read(spark, sample_dir)
    is_holdout = (F.xxhash64("id") % 20 == 0) & F.col("addr").rlike(
        r"^\p{L}+ \p{L}+ \p{L}+$"
    )
    expected = {
        row.id: tuple(row.addr.lower().split())
        for row in people_df.where(is_holdout).collect()
    }
    corrupted = people_df.withColumn(
        "addr", F.when(is_holdout, F.expr(damage)).otherwise(F.col("addr"))
    )
    actual = {
        row.id: row[2:5]
        for row in repair_areas(corrupted).collect()
        if row.id in expected
    }
    assert len(expected) > 50
    assert (
        np.mean([actual[id_] == expected[id_] for id_ in expected]) >= least_recovered
    )
    errors = [
        any(a not in (None, b) for a, b in zip(actual[id_], expected[id_]))
        for id_ in expected
    ]
    assert np.mean(errors) <= 0.02


def test_rare_areas_stay_well_formed_in_skewed_data(spark):
    # The place names are synthetic.
    addr = "CASE id WHEN 0 THEN 'Nor Ava Oak' WHEN 1 THEN 'Wes Dun Ash' ELSE 'Nor Ava Elm' END"
    repaired = repair_areas(spark.range(100_002).withColumn("addr", F.expr(addr)))
    assert to_multiset(repaired.where("id < 2").drop("id", "addr")) == to_multiset(
        [("nor", "ava", "oak", "well_formed"), ("wes", "dun", "ash", "well_formed")]
    )


def test_area_repair_preserves_input_rows(spark, awkward_dir):
    result = people.address_area_repair(spark, awkward_dir).select("id", "addr")
    assert_matches_sql(result, "SELECT id, addr FROM people", awkward_dir)
