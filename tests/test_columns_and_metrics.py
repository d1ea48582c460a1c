"""Column parsing, zones, flags and the per-subject metric rules, on small hand-made rows."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from cgmspark.functions.columns import loader_zone, parse_number, parse_timestamp, round_even
from cgmspark.functions.columns import clinical_zone, interpretation_code
from cgmspark.operators import metrics, readings as readings_ops, risk
from helpers import readings_df


def test_parse_number_rejects_junk(spark):
    raw = [" 120", "0", "0.0", "", None, "NaN", "Low", "High", "1O2", "--", "-5.5", ".5", "1e5"]
    got = [r[0] for r in spark.createDataFrame([(x,) for x in raw], "s string").select(parse_number("s")).collect()]
    assert got == [120.0, 0.0, 0.0, None, None, None, None, None, None, None, -5.5, 0.5, None]


def test_parse_timestamp_three_layouts_and_bad_dates(spark):
    raw = ["2024-01-05 08:15:00", "2024-01-05T08:15:00", "01/05/2024 08:15", "2024-02-30 08:15:00",
           "N/A", "##########", "", "2024-01-05 24:00:00", "2024-01-05 08:15:60"]
    got = [r[0] for r in spark.createDataFrame([(x,) for x in raw], "s string").select(parse_timestamp("s")).collect()]
    assert [str(x) if x else None for x in got[:3]] == ["2024-01-05 08:15:00"] * 3
    assert got[3:] == [None] * 6


def test_zone_definitions_differ_at_the_cut_points(spark):
    vals = [0.0, 53.0, 54.0, 70.0, 180.0, 250.0, 251.0, None]
    df = spark.createDataFrame([(v,) for v in vals], "cgm double")
    rows = df.select(loader_zone("cgm"), clinical_zone("cgm"), interpretation_code("cgm")).collect()
    assert [r[0] for r in rows] == [None, "severe_hypo", "severe_hypo", "hypo", "in_range", "hyper", "severe_hyper", None]
    assert [r[2] for r in rows] == ["LL", "LL", "L", "N", "N", "H", "HH", None]
    assert rows[3][1] == "In Range (70-180)"


def test_round_even_ties(spark):
    df = spark.createDataFrame([(0.25,), (0.35,), (-0.25,)], "x double")
    assert [r[0] for r in df.select(round_even("x", 1)).collect()] == [0.2, 0.4, -0.2]
    whole = spark.createDataFrame([(2.5,), (3.5,)], "x double").select(round_even("x", 0)).collect()
    assert [r[0] for r in whole] == [2.0, 4.0]


@pytest.mark.parametrize(
    "col,values,expected",
    [
        ("is_hypoglycemic", [60, 80, 100, 50, 200], [1, 0, 0, 1, 0]),
        ("is_hyperglycemic", [100, 150, 200, 250, 300], [0, 0, 1, 1, 1]),
        ("in_target_range", [60, 70, 125, 180, 200], [0, 1, 1, 1, 0]),
    ],
)
def test_reading_flags_glucose(spark, col, values, expected):
    out = readings_ops.reading_flags(readings_df(spark, values)).orderBy("line_no")
    assert [r[0] for r in out.select(col).collect()] == expected


def test_reading_flags_bolus_and_carbs(spark):
    df = readings_df(spark, [100] * 5, bolus=[0, 0, 5.5, 0, 10.2], carbs=[0, 30, 0, 60, 0])
    out = readings_ops.reading_flags(df).orderBy("line_no").collect()
    assert [r.has_bolus for r in out] == [0, 0, 1, 0, 1]
    assert [r.has_carbs for r in out] == [0, 1, 0, 1, 0]


def test_range_metrics_thirds(spark):
    r = metrics.range_metrics(readings_df(spark, [60, 100, 190])).first()
    assert r.mean_glucose == pytest.approx(350 / 3)
    assert (r.tir, r.tbr, r.tar) == pytest.approx((100 / 3, 100 / 3, 100 / 3))


def test_range_metrics_skips_nulls_and_checks_bounds(spark):
    assert metrics.range_metrics(readings_df(spark, [None, 120, 150])).first().tir == pytest.approx(100.0)
    for lo, hi in [(10, 180), (80, 70), (70, 601)]:
        with pytest.raises(ValueError):
            metrics.range_metrics(readings_df(spark, [100]), lo, hi)


def test_offset_moves_values_across_the_boundary(spark):
    r = metrics.offset_metrics(readings_df(spark, [60, 100, 190]), 10.0).first()
    assert (r.tir, r.tbr, r.tar) == pytest.approx((200 / 3, 0.0, 100 / 3))
    assert r.mean_glucose == pytest.approx(350 / 3 + 10)


def test_three_null_policies(spark):
    df = readings_df(spark, [None, 100, 100, 60])
    assert metrics.subject_summary(df).first().time_in_range == pytest.approx(50.0)
    assert metrics.range_metrics(df).first().tir == pytest.approx(200 / 3)
    assert metrics.report_summary(df).first().tir is None


def test_subject_summary_on_the_mock_day(spark):
    # Made-up rows for the test: 100 readings five minutes apart, all in range.
    g = [70 + (i * 37) % 110 for i in range(100)]
    df = readings_df(spark, g, bolus=[0.0] * 50 + [5.0] * 50, carbs=[0.0] * 80 + [50.0] * 20)
    s = metrics.subject_summary(df).first()
    assert (s.n_records, s.days_of_data, s.time_in_range) == (100, 1, 100.0)
    assert (s.total_bolus_insulin, s.total_basal_insulin, s.total_carbs) == (250.0, 100.0, 1000.0)
    assert (s.n_bolus_events, s.n_meals) == (50, 20)


def test_risk_rules_differ(spark):
    row = spark.createDataFrame(
        [(1, 65.0, 1.0, 40.0, 0.0, 2)],
        "subject_id long, time_in_range double, time_below_range double, cv_glucose double, below54 double, n bigint",
    )
    assert risk.risk_goals_missed(row).first().risk_level == "High"
    tier = row.select(metrics.risk_tier(F.col("time_below_range"), F.col("n"), F.col("time_in_range"))).first()[0]
    exposure = row.select(metrics.risk_tier(F.col("time_below_range"), F.col("n"), None)).first()[0]
    assert (tier, exposure) == ("Moderate", "Low")


def test_cohort_overview_golden_row(spark):
    # The six-subject summary behind the published cohort overview.
    rows = [
        (1, 110.2, 33.7, 81.4, 41), (2, 112.4, 37.1, 77.6, 43), (3, 108.9, 36.5, 78.2, 67),
        (4, 115.1, 30.5, 85.8, 32), (5, 107.5, 38.2, 75.0, 73), (6, 109.3, 38.2, 76.2, 63),
    ]
    df = spark.createDataFrame(
        [(s, m, c, t, e, "High", "Yes", "No") for s, m, c, t, e in rows],
        "subject_id long, mean_glucose double, cv_pct double, time_in_range_pct double, n_hypo_events bigint, "
        "risk_tier string, meets_tir_goal string, meets_hypo_goal string",
    )
    o = risk.cohort_overview(df).first()
    assert tuple(o) == (6, 100.0, 0.0, 79.0, 35.7, 319, 6, 0, 0, 110.6)


def test_glucose_profile_bins(spark):
    from cgmspark.operators.profiles import half_hour_bin

    df = spark.createDataFrame(
        [("2024-01-01 00:15:00",), ("2024-01-01 00:20:00",), ("2024-01-01 00:45:00",), ("2024-01-01 23:45:00",)],
        "t string",
    ).select(F.col("t").cast("timestamp_ntz").alias("ts"))
    assert [r[0] for r in df.select(half_hour_bin()).collect()] == [0.0, 0.5, 1.0, 24.0]


def test_nan_text_is_not_glucose(spark):
    v = spark.createDataFrame([("NaN",)], "s string").select(parse_number("s")).first()[0]
    assert v is None or not math.isnan(v)
