"""Episodes, onsets and windowed features: hand-worked edge cases and block-size invariance.

Every sequence operator splits subjects into blocks; results must not depend on
the block size, so each check also runs with tiny blocks that force many edges.
"""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from cgmspark.operators import episodes, features, metrics
from cgmspark.operators.ingest import build_readings
from cgmspark.operators.sequence import number_rows, running_sums
from cgmspark.sources.exports import read_exports
from helpers import frame, readings_df, same_rows


def _episodes(spark, g, block_rows=1 << 20):
    return episodes.hypo_episodes(readings_df(spark, g), block_rows=block_rows).orderBy("onset_seq").collect()


@pytest.mark.parametrize("block_rows", [1 << 20, 2, 3])
def test_closed_episode(spark, block_rows):
    (e,) = _episodes(spark, [100, 60, 50, 100], block_rows)
    assert (e.onset_seq, e.duration_min, e.nadir_glucose, e.mean_glucose_during, e.severe) == (2, 10, 50.0, 55.0, "Yes")
    assert str(e.event_end) == "2024-01-01 00:15:00"


def test_run_from_first_row_is_not_an_episode(spark):
    assert _episodes(spark, [60, 60, 100]) == []


@pytest.mark.parametrize("block_rows", [1 << 20, 2])
def test_open_episode_leaves_out_the_last_row(spark, block_rows):
    (e,) = _episodes(spark, [100, 60, 50], block_rows)
    assert (e.duration_min, e.nadir_glucose, e.severe) == (5, 60.0, "No")
    (e,) = _episodes(spark, [100, 50], block_rows)
    assert (e.duration_min, e.nadir_glucose, e.mean_glucose_during, e.severe) == (0, None, None, "No")


def test_missing_reading_splits_only_the_exploratory_episodes(spark):
    df = readings_df(spark, [100, 60, None, 60, 100])
    assert [e.duration_min for e in episodes.hypo_episodes(df).collect()] == [10]
    split = episodes.hypo_episodes_split(df).orderBy("onset_seq").collect()
    assert [e.duration_min for e in split] == [5, 5]


def test_onsets_count_matches_episodes(spark):
    g = [100, 60, 65, 120, 50, 55, 140, 69, 70, 30]
    df = readings_df(spark, g)
    n = metrics.patient_summary(df, block_rows=2).first().n_hypo_events
    assert n == len(_episodes(spark, g)) == 4


def test_onset_training_rows(spark):
    df = readings_df(spark, [100] * 8 + [60, 100])
    out = features.onset_training_set(df, block_rows=7).orderBy("line_no").collect()
    assert [(r.line_no - 1, r.label) for r in out] == [(6, 1), (7, 1), (9, 0)]


def test_forecast_window_counts(spark):
    assert features.forecast_windows(readings_df(spark, list(range(100, 118)))).count() == 0
    w = features.forecast_windows(readings_df(spark, list(range(100, 120))), block_rows=13).orderBy("t").collect()
    assert [r.t for r in w] == [12, 13]
    assert w[0].targets == [112.0, 113.0, 114.0, 115.0, 116.0, 117.0]
    assert [x[0] for x in w[0].inputs] == [float(v) for v in range(100, 112)]


def test_features_do_not_depend_on_block_size(spark, small):
    from cgmspark.plans import catalog

    r = catalog.readings(spark, small)
    for build, keys in [
        (features.onset_training_set, ["file_id", "line_no"]),
        (features.response_features, ["subject_id", "t"]),
        (episodes.hypo_episodes, ["subject_id", "onset_seq"]),
        (episodes.hypo_episodes_split, ["subject_id", "onset_seq"]),
    ]:
        same_rows(frame(build(r, block_rows=13), keys), frame(build(r), keys), keys)


def test_number_rows_matches_row_number_under_skew(spark):
    # One hot group holding most rows, ties on the first order key, small groups around it.
    rows = [(1 if i % 10 else 2 + i % 7, i % 5, i) for i in range(3000)]
    df = spark.createDataFrame(rows, "g long, k long, u long")
    got = number_rows(df, ["g"], [F.col("k"), F.col("u")], "rn", parts=7)
    want = df.withColumn("rn", F.row_number().over(Window.partitionBy("g").orderBy("k", "u")))
    same_rows(frame(got, ["g", "u"]), frame(want, ["g", "u"]), ["g", "u"])


def test_readings_are_numbered_without_a_written_copy(spark, small):
    exports = read_exports(spark, small)
    built = build_readings(exports.files, exports.rows)
    assert "LogicalRDD" not in built._jdf.queryExecution().optimizedPlan().toString()
    order = Window.partitionBy("subject_id").orderBy(F.col("ts").asc_nulls_last(), "file_id", "line_no")
    assert built.where("ts is null").count() > 0
    assert built.withColumn("want", F.row_number().over(order)).where("seq <> want").count() == 0


def test_running_sums_across_partitions(spark):
    df = spark.createDataFrame([(i, i % 3) for i in range(500)], "k long, v long")
    got = running_sums(df, [F.col("k")], ["v"], parts=6).orderBy("k").collect()
    assert len(got) == 500
    acc = 0
    for row in got:
        acc += row.v
        assert row.cum_v == acc
