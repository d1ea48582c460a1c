"""Cohort reports, retrieval and ingest on small invented tables with results worked out by hand."""

from __future__ import annotations

import csv
import math
import os
import statistics

import numpy as np
import pytest
from pyspark.sql import functions as F

from cgmspark.operators import episodes, fhir, metrics, stats
from cgmspark.operators.ingest import build_readings
from cgmspark.plans import jobs
from cgmspark.sources.exports import read_exports
from helpers import frame, readings_df, same_rows

REPORT = (
    "subject_id long, risk_tier string, tir_goal int, high_risk int, time_in_range_pct double, mean_glucose double, "
    "cv_pct double, time_below_70_pct double, n_hypo_events long"
)


def report(spark, rows):
    return spark.createDataFrame(rows, REPORT)


def test_constant_values_give_nulls_instead_of_errors(spark):
    same = report(spark, [(i, "Low Risk", i % 2, 0, 80.0, 140.0 + i, 30.0 + i * i % 7, 1.0, 0) for i in range(8)])
    assert {r.welch_df for r in stats.goal_ttest(same).collect() if r.variable != "cv_pct"} == {None}
    assert {r.density for r in stats.normal_fit(same).collect()} == {None}
    fit = stats.tir_residuals(same).collect()
    assert len(fit) == 8 and all(abs(r.resid) < 1e-6 for r in fit)


def test_severity_is_judged_before_rounding(spark):
    lows = readings_df(spark, [100, 100, 53.96, 60, 100, 100])
    row = episodes.hypo_episodes(lows).first()
    assert (row.nadir_glucose, row.severe) == (54.0, "Yes")


def test_date_range_holds_both_dates(spark):
    r = readings_df(spark, [60, 100, 200, None, 100], start="2024-01-31 23:50:00").unionByName(
        readings_df(spark, [100], subject=2, start="2024-03-01 00:00:00")
    )
    got = [tuple(x) for x in metrics.date_range_stats(r, "2024-02-01", "2024-02-29").orderBy("subject_id").collect()]
    assert got == [(1, 3, 150.0, pytest.approx(100 / 3)), (2, 0, None, None)]


def test_recurrence_counts_gaps_up_to_a_day(spark):
    starts = ["2024-01-01 00:00:00", "2024-01-02 00:00:00", "2024-01-03 12:00:00"]
    e = spark.createDataFrame([(1, i, s) for i, s in enumerate(starts)] + [(2, 5, starts[0])], "subject_id long, onset_seq long, s string")
    got = episodes.hypo_recurrence(e.withColumn("event_start", F.col("s").cast("timestamp_ntz"))).orderBy("subject_id")
    assert [tuple(r) for r in got.collect()] == [(1, 3, 1, pytest.approx(100 / 3), 30.0), (2, 1, 0, 0.0, None)]


def test_tier_table_has_every_pair(spark):
    rows = [(1, "High", 0), (2, "High", 0), (3, "Low", 0), (4, "Low", 1)]
    got = stats.tier_goal_table(report(spark, [(i, t, g, 0, 1.0, 1.0, 1.0, 1.0, 1) for i, t, g in rows]))
    assert [tuple(r) for r in got.orderBy("risk_tier", "tir_goal").collect()] == [
        ("High", 0, 2, 1.5, 50.0, 100.0), ("High", 1, 0, 0.5, 0.0, 0.0),
        ("Low", 0, 1, 1.5, 25.0, 50.0), ("Low", 1, 1, 0.5, 25.0, 50.0),
    ]


def test_edf_statistics_match_their_formulas(spark):
    x = [1.0, 2.0, 2.0, 3.5, 9.0, 40.0]
    got = {r.metric: r for r in stats.edf_normality(report(spark, [(i, "t", 0, 0, v, 1.0, 5.0, 1.0, None) for i, v in enumerate(x)])).collect()}
    n, m, s = len(x), statistics.mean(x), statistics.stdev(x)
    u = [0.5 * math.erfc(-(v - m) / s / math.sqrt(2)) for v in sorted(x)]
    a2 = -n - sum((2 * i + 1) * (math.log(u[i]) + math.log(1 - u[n - 1 - i])) for i in range(n)) / n
    w2 = 1 / (12 * n) + sum((u[i] - (2 * i + 1) / (2 * n)) ** 2 for i in range(n))
    d = max(max((i + 1) / n - u[i], u[i] - i / n) for i in range(n))
    assert tuple(got["time_in_range_pct"])[1:] == (n, pytest.approx(d), pytest.approx(w2), pytest.approx(a2))
    assert tuple(got["cv_pct"])[1:] == (n, None, None, None)
    assert tuple(got["n_hypo_events"])[1:] == (0, None, None, None)


def test_risk_scores_follow_the_classes(spark):
    rows = [(i, "t", 0, int(i > 11), 1.0, 1.0, 20.0 + i, float(i), i) for i in range(20)] + [(99, "t", 0, 1, 1.0, 1.0, None, 1.0, 1)]
    got = frame(stats.high_risk_scores(report(spark, rows)), ["subject_id"])
    known = got[got.subject_id < 99]
    assert abs(known.pred_prob.mean() - 8 / 20) < 0.01
    assert known.pred_prob.is_monotonic_increasing and known.iloc[0].fpr == known.iloc[0].tpr == 1
    assert known.iloc[-1].fpr == 0 and known.iloc[-1].tpr == 1 / 8
    assert got[got.subject_id == 99].pred_prob.isna().all()


def test_quantile_rules(spark):
    values = [4.0, 1.0, 3.0, 2.0, 10.0, 7.0]
    long = spark.createDataFrame([(i, "m", v) for i, v in enumerate(values)], "subject_id long, metric string, value double")
    sas = stats.sas_quantiles(long, ["metric"], {"q1": 0.25, "median": 0.5, "p99": 0.99}).first()
    assert tuple(sas) == ("m", 2.0, 3.5, 10.0)
    mid = stats.interpolated_quantiles(long, ["metric"], {"q1": 0.25, "median": 0.5, "max": 1.0}).first()
    assert tuple(mid) == ("m", 2.25, 3.5, 10.0)


def test_regression_and_associations_match_numpy(spark):
    rng = np.random.default_rng(3)
    n = 30
    mean, cv = rng.normal(150, 20, n).round(1), rng.normal(33, 5, n).round(1)
    tir = (120 - 0.3 * mean - 0.4 * cv + rng.normal(0, 2, n)).round(1)
    tiers = rng.choice(["High", "Low"], n)
    goals = rng.integers(0, 2, n)
    rows = [(i, str(tiers[i]), int(goals[i]), 0, float(tir[i]), float(mean[i]), float(cv[i]), float(i % 4), i % 5) for i in range(n)]
    df = report(spark, rows)
    beta, *_ = np.linalg.lstsq(np.column_stack([np.ones(n), mean, cv]), tir, rcond=None)
    got = {r[0]: r[1] for r in stats.tir_regression(df).collect()}
    assert [got["intercept"], got["mean_glucose"], got["cv_pct"]] == pytest.approx(beta.tolist())
    observed = np.array([[((tiers == t) & (goals == g)).sum() for g in (0, 1)] for t in ("High", "Low")])
    expected = observed.sum(1)[:, None] * observed.sum(0)[None, :] / n
    chi = stats.tier_goal_chisq(df).first()
    assert (chi.n, chi.df) == (n, 1) and chi.pearson == pytest.approx(((observed - expected) ** 2 / expected).sum())


def test_observations_are_numbered_and_coded(spark):
    readings = readings_df(spark, [50, None, 100, 300])
    rows = fhir.fhir_observations(readings, max_obs=2).orderBy("reading_no").collect()
    assert [(r.reading_no, r.mg_dl, r.mmol_l, r.code) for r in rows] == [(0, 50.0, 2.78, "LL"), (1, 100.0, 5.55, "N")]
    every = fhir.fhir_observations(readings, max_obs=None).orderBy("reading_no").collect()
    assert [r.resource for r in every][:2] == [r.resource for r in rows] and every[2].code == "HH"
