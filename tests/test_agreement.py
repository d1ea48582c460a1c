"""Nearest pairs and active doses equal plain loops, also at block edges and for ties."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest

from cgmspark.operators.agreement import nearest_readings
from cgmspark.operators.doses import active_doses

T0 = dt.datetime(2024, 1, 1)
CLEANED = "subject_id long, seq long, file_id long, line_no long, ts timestamp_ntz, bolus double, carbs double, cgm double"


@pytest.mark.parametrize("block", [150, 600, 86_400])
def test_nearest_pairs(spark, block):
    rng = random.Random(block)
    exported = [(rng.choice([1, 1, 1, 2]), T0 + dt.timedelta(seconds=rng.randrange(0, 9000, 25))) for _ in range(150)]
    rows = [(s, i, 1, i, at, 0.0, 0.0, rng.choice([None, 0.0, 100.0, 120.0])) for i, (s, at) in enumerate(exported)]
    sent = [(i, rng.choice([1, 2, 3]), T0 + dt.timedelta(seconds=rng.randrange(0, 9000, 25)), 110.0, "ok") for i in range(200)]
    messages = spark.createDataFrame(sent + sent[:5], "msg_id long, subject_id long, reading_at timestamp_ntz, glucose_mgdl double, status string")
    got = {r.msg_id: (r.seq, r.gap_sec) for r in nearest_readings(messages, spark.createDataFrame(rows, CLEANED), block=block).collect()}
    assert len(got) == len(sent)
    for i, subject, at, *_ in sent:
        near = sorted((abs((r[4] - at).total_seconds()), r[4], r[1]) for r in rows if r[0] == subject and r[7])
        want = (near[0][2], near[0][0]) if near and near[0][0] <= 150 else (None, None)
        assert got[i] == want


def test_active_doses(spark):
    rng = random.Random(4)
    rows = [(1 + i % 2, i, 1, i, T0 + dt.timedelta(seconds=rng.randrange(0, 100_000, 100)), rng.choice([None, 0.0, 2.5]), rng.choice([0.0, 40.0]), None)
            for i in range(300)]
    rows += [(3, 900, 1, 900, T0, 1.0, 1.0, None), (3, 901, 1, 901, T0 + dt.timedelta(minutes=300), 0.0, 0.0, None)]
    got = {r.line_no: r for r in active_doses(spark.createDataFrame(rows, CLEANED)).collect()}
    assert len(got) == len(rows) and got[901].active_insulin == 0 == got[901].active_carbs
    for subject, _, _, line, at, *_ in rows:
        insulin = carbs = 0.0
        for r in rows:
            age = (at - r[4]).total_seconds() / 60
            if r[0] == subject and age >= 0:
                insulin += (r[5] or 0) * math.exp(-age / 125) if age < 300 else 0
                carbs += (r[6] or 0) * math.exp(-age / 90) if age < 240 else 0
        assert (got[line].active_insulin, got[line].active_carbs) == pytest.approx((insulin, carbs))
