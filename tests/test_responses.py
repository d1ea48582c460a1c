"""Responses and antecedents equal plain loops, also at block edges and for ties, and their cost follows the readings."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from cgmspark.operators.doses import active_doses
from cgmspark.operators.responses import hypo_antecedents, meal_excursions

T0 = dt.datetime(2024, 1, 1)
CLEANED = (
    "subject_id long, file_id long, line_no long, ts timestamp_ntz, bolus double, correction double, carbs double, cgm double, device_mode string"
)


def readings(spark, n=400, seconds=60_000):
    rng = random.Random(n)
    rows = [
        (1 + i % 2, 1, i, T0 + dt.timedelta(seconds=rng.randrange(0, seconds, 300)), rng.choice([None, 0.0, 2.5]), rng.choice([0.0, 1.0]),
         rng.choice([None, 0.0, 40.0]), rng.choice([None, 90.0, 120.0, 150.0]), rng.choice([None, "Sleep", "Exercise"]))
        for i in range(n)
    ]
    return rows, spark.createDataFrame(rows, CLEANED)


@pytest.mark.parametrize("n", [60, 400])
def test_meal_excursions(spark, n):
    rows, cleaned = readings(spark, n)
    got = {r.line_no: r for r in meal_excursions(cleaned).collect()}
    assert set(got) == {r[2] for r in rows if r[6]}
    for subject, _, line, at, _, _, _, glucose, _ in (r for r in rows if r[6]):
        after = [(r[7], -(r[3] - at).total_seconds() / 60) for r in rows if r[0] == subject and r[7] and 0 < (r[3] - at).total_seconds() <= 7200]
        peak, before = max(after, default=(None, None))
        r = got[line]
        assert (r.n_after, r.peak_glucose, r.minutes_to_peak) == (len(after), peak, None if peak is None else -before)
        assert r.rise == (None if peak is None or glucose is None else peak - glucose)


@pytest.mark.parametrize("n", [12, 400])
def test_hypo_antecedents(spark, n):
    rows, cleaned = readings(spark, n)
    starts = [(1 + i % 2, i, T0 + dt.timedelta(seconds=i * 1500), "No") for i in range(50)]
    episodes = spark.createDataFrame(starts, "subject_id long, onset_seq long, event_start timestamp_ntz, severe string")
    got = {r.onset_seq: r for r in hypo_antecedents(episodes, cleaned).collect()}
    assert len(got) == len(starts)
    for subject, seq, at, _ in starts:
        seen = [r for r in rows if r[0] == subject and 0 < (at - r[3]).total_seconds() <= 18_000]
        r = got[seq]
        assert (r.bolus_units, r.correction_units, r.carbs_g) == tuple(sum(x[i] or 0 for x in seen) for i in (4, 5, 6))
        assert r.minutes_since_bolus == min(((at - x[3]).total_seconds() / 60 for x in seen if x[4]), default=None)
        assert r.exercise == any(x[8] == "Exercise" for x in seen)
        assert r.max_glucose == max((x[7] for x in seen if x[7]), default=None)


def test_windows_only_grow_from_the_start_of_a_block(spark):
    """Frames that start anywhere else are summed again for every row, which many readings in a block do not allow."""
    _, cleaned = readings(spark)
    episodes = cleaned.selectExpr("subject_id", "line_no as onset_seq", "ts as event_start", "'No' as severe")
    for result in (meal_excursions(cleaned), hypo_antecedents(episodes, cleaned), active_doses(cleaned)):
        plan = result._jdf.queryExecution().optimizedPlan().toString()
        frames = plan.count("specifiedwindowframe(")
        assert frames and frames == plan.count("specifiedwindowframe(RangeFrame, unboundedpreceding$()")
