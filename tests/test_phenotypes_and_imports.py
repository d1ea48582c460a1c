"""Glucose days fall into their groups, and delivered Observations become readings."""

from __future__ import annotations

import datetime as dt
import json
import math
import random

import pytest

from cgmspark.operators.fhir import fhir_observations
from cgmspark.plans import jobs
from helpers import readings_df

HOURLY = "subject_id long, hour int, mean_glucose double"


def phenotypes(spark, days, tmp_path, name, k=4):
    rows = [(s, h, float(v)) for s, day in days.items() for h, v in enumerate(day)]
    random.Random(name).shuffle(rows)
    return {r.subject_id: r for r in jobs.publish_phenotypes(spark.createDataFrame(rows, HOURLY), str(tmp_path / name), k).collect()}


def test_days_of_one_shape_share_a_group(spark, tmp_path):
    rng = random.Random(5)
    shapes = [[100] * 24, [130 + 30 * (h < 8) for h in range(24)], [150 + 60 * (h > 16) for h in range(24)], [250] * 24]
    days = {i: [v + rng.uniform(-5, 5) for v in shapes[i % 4]] for i in range(80)}
    days[80], days[81] = days[0], [100] * 23  # a repeated day, and a day that lacks an hour
    got = phenotypes(spark, days, tmp_path, "a")
    assert set(got) == set(range(81)) and all(got[i].cluster == i % 4 + 1 for i in range(80)) and got[80].cluster == 1
    for cluster in range(4):
        members = [i for i in got if got[i].cluster == cluster + 1]
        centre = [sum(days[i][h] for i in members) / len(members) for h in range(24)]
        for i in members:
            assert got[i].n_members == len(members) and got[i].distance == pytest.approx(math.dist(days[i], centre))
    rerun = phenotypes(spark, days, tmp_path, "b")
    assert {i: r.cluster for i, r in got.items()} == {i: r.cluster for i, r in rerun.items()}
    assert spark.read.parquet(str(tmp_path / "a" / "profiles")).count() == 96


def test_few_different_days(spark, tmp_path):
    got = phenotypes(spark, {1: [200] * 24, 2: [100] * 24, 3: [200] * 24}, tmp_path, "few")
    assert {i: (r.cluster, r.n_members, r.distance) for i, r in got.items()} == {1: (2, 2, 0), 2: (1, 1, 0), 3: (2, 2, 0)}
    assert jobs.publish_phenotypes(spark.createDataFrame([], HOURLY), str(tmp_path / "none")).count() == 0


def test_exported_observations_load_again(spark, tmp_path):
    """The extra lines are made up: odd and damaged deliveries."""
    readings = readings_df(spark, [100, None, 55, 180.5], subject=7)
    lines = [r.resource for r in fhir_observations(readings).collect()]
    mmol = {"code": "mmol/L", "value": 5.5, "unit": "mmol/L", "extra": [1]}
    at = "2024-03-10T02:30:00-05:00"
    lines += [lines[0]] + [json.dumps(x) for x in (
        {"valueQuantity": mmol, "effectiveDateTime": at, "subject": {"reference": "Patient/12"}, "id": "m"},
        {"id": "nobody", "valueQuantity": mmol}, {"id": "empty", "subject": {"reference": "Patient/12"}},
        {"valueQuantity": mmol, "subject": {"reference": "Patient/12"}},
    )] + ["{broken"]
    (tmp_path / "in").mkdir()
    for part in (0, 1):
        (tmp_path / "in" / f"{part}.ndjson").write_text("\n".join(lines[part::2]))
    got = {r.observation_id: r for r in jobs.import_observations(spark, str(tmp_path / "in"), str(tmp_path / "out")).collect()}
    assert sorted(r.cgm for r in got.values() if r.subject_id == 7) == [55, 100, 180.5] and len(got) == 4
    assert got["m"].ts == dt.datetime(2024, 3, 10, 2, 30) and got["m"].cgm == 5.5 / 0.0555174 and got["m"].subject_id == 12
    kept_out = spark.read.parquet(str(tmp_path / "out" / "quarantine")).collect()
    assert sorted(r.problem for r in kept_out) == ["no glucose", "no id", "no subject", "not readable"]
