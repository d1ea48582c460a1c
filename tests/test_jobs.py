"""Whole jobs: written outputs read back, incremental ingest, stream restarts, evaluation and statistics helpers."""

from __future__ import annotations

import json
import math
import os
from pathlib import Path

import numpy as np
import pytest

from cgmspark.functions import distributions as dist
from cgmspark.operators import ingest, stats
from cgmspark.plans import jobs
from cgmspark.plans import queries as q
from cgmspark.operators.ingest import INGEST_EXPORTS_SQL
from cgmspark.operators.sequence import count_rows
from helpers import readings_df, same_rows


# An invented export whose fields hold commas, quotes, line breaks, blanks and letters beyond ASCII.
HARD_FIELDS = {"device_mode": "sleep, auto", "bolus_type": 'Meal "late"\r\nwith Müsli\n', "cgm": " 110 "}


def test_dashboard_extracts_round_trip(spark, small, tmp_out):
    out = jobs.dashboard_extracts(spark, q.ingest_exports(spark, small), tmp_out)
    same_rows(out["patient_summary"].toPandas(), q.patient_summary(spark, small).toPandas(), ["subject_id"])
    assert out["cohort_overview"].count() == 1


def test_sas_and_interpolated_quartiles(spark):
    long = spark.createDataFrame([(i, "x", float(v)) for i, v in enumerate([1, 2, 3, 10])], "subject_id long, metric string, value double")
    sas = stats.sas_quantiles(long, ["metric"], {"q1": 0.25}).first().q1
    interp = stats.interpolated_quantiles(long, ["metric"], {"q1": 0.25}).first().q1
    assert (sas, interp) == (1.5, 1.75)


def test_distribution_helpers():
    assert dist.norm_ppf(0.975) == pytest.approx(1.959964, abs=1e-6)
    assert dist.t_ppf(0.975, 10) == pytest.approx(2.228139, abs=1e-5)
    assert dist.norm_cdf(1.0) == pytest.approx(0.841345, abs=1e-6)
    assert 0.0 <= dist.shapiro_wilk_p(0.95, 30) <= 1.0


def test_shapiro_wilk_separates_normal_from_skewed(spark):
    import random

    rnd = random.Random(1)
    normal = [(i, rnd.gauss(150, 20)) for i in range(200)]
    skewed = [(i, math.exp(rnd.gauss(0, 1.2))) for i in range(200)]
    p_norm = stats.normality_tests(spark.createDataFrame(normal, "subject_id long, mean_glucose double")).first().p_value
    p_skew = stats.normality_tests(spark.createDataFrame(skewed, "subject_id long, mean_glucose double")).first().p_value
    assert p_norm > 0.05 > p_skew


def test_fhir_export_writes_each_observation_once_in_little_space(spark, tmp_out):
    readings = readings_df(spark, [None if i % 7 == 3 else 100 + i % 50 for i in range(2000)])
    bundles = jobs.fhir_export_job(readings, tmp_out, max_obs=5).collect()
    assert [(b.subject_id, b.n_observations) for b in bundles] == [(1, 5)]
    assert [r.value for r in spark.read.text(f"{tmp_out}/bundles").collect()] == [bundles[0].bundle]
    lines = [r.value for r in spark.read.text(f"{tmp_out}/observations_ndjson").collect()]
    ids = sorted(json.loads(line)["id"] for line in lines)
    assert ids == [f"obs-001-{i:06d}" for i in range(readings.where("cgm is not null").count())]
    written = sum(f.stat().st_size for f in Path(tmp_out, "observations_ndjson").iterdir())
    assert written < sum(map(len, lines)) / 8


def test_rows_are_counted_across_blocks(spark):
    rows = readings_df(spark, range(100)).where("seq % 3 = 0 and seq not between 20 and 45")
    got = count_rows(rows, ["subject_id"], "n", block_rows=10).orderBy("seq").collect()
    assert [r.n for r in got] == list(range(1, rows.count() + 1))
