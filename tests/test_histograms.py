"""Equal-width histograms: edge rules for equal values and empty input."""

from __future__ import annotations

from cgmspark.operators import episodes
from helpers import readings_df


def test_equal_durations_fall_in_the_middle_bin(spark):
    # Two low stretches of three readings each: both episodes last 15 minutes.
    g = [100, 60, 60, 60, 100, 100, 65, 65, 65, 100]
    hist = episodes.episode_duration_histogram(episodes.hypo_episodes_split(readings_df(spark, g))).orderBy("bin")
    rows = hist.collect()
    assert len(rows) == 20
    assert sum(r.n for r in rows) == 2
    assert [r.bin for r in rows if r.n] == [11]
    assert rows[0].bin_low == 14.5 and rows[-1].bin_high == 15.5


def test_longest_episode_is_in_the_last_bin(spark):
    g = [100, 60, 100, 60, 60, 60, 60, 100]
    rows = episodes.episode_duration_histogram(episodes.hypo_episodes_split(readings_df(spark, g)), n_bins=3).orderBy(
        "bin"
    ).collect()
    assert [r.n for r in rows] == [1, 0, 1]


def test_no_episodes_no_rows(spark):
    hist = episodes.episode_duration_histogram(episodes.hypo_episodes_split(readings_df(spark, [100, 110, 120])))
    assert hist.count() == 0
