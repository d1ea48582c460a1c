"""Spark results against the reference SQL kept beside each query, run in DuckDB over the same tables."""

from __future__ import annotations

import pytest

from cgmspark.operators import agreement, cleaning, doses, episodes, features, ingest, metrics, profiles, readings, responses, risk, stats
from cgmspark.plans import queries as q
from cgmspark.streaming import feed
from conftest import duck
from helpers import same_rows

CASES = {
    "ingest_exports": (q.ingest_exports, ingest.INGEST_EXPORTS_SQL, ["file_id", "line_no"]),
    "clean_readings": (q.clean_readings, cleaning.CLEAN_READINGS_SQL, ["file_id", "line_no"]),
    "insulin_on_board": (q.insulin_on_board, doses.ACTIVE_DOSES_SQL, ["file_id", "line_no"]),
    "meal_excursions": (q.meal_excursions, responses.MEAL_EXCURSIONS_SQL, ["file_id", "line_no"]),
    "glycaemic_indices": (q.glycaemic_indices, responses.GLYCAEMIC_INDICES_SQL, ["subject_id"]),
    "hypo_antecedents": (q.hypo_antecedents, responses.HYPO_ANTECEDENTS_SQL, ["subject_id", "onset_seq"]),
    "feed_reconciliation": (q.feed_reconciliation, agreement.FEED_RECONCILIATION_SQL, ["subject_id", "day"]),
    "sensor_agreement": (q.sensor_agreement, agreement.SENSOR_AGREEMENT_SQL, ["subject_id"]),
    "discover_subjects": (q.discover_subjects, ingest.DISCOVER_SUBJECTS_SQL, ["subject_id"]),
    "file_validation": (q.file_validation, ingest.FILE_VALIDATION_SQL, ["file_id"]),
    "repair_headers": (q.repair_headers, ingest.REPAIR_HEADERS_SQL, ["file_id"]),
    "quality_checks": (q.quality_checks, ingest.QUALITY_CHECKS_SQL, ["subject_id"]),
    "duplicate_rows": (q.duplicate_rows, ingest.DUPLICATE_ROWS_SQL, ["subject_id"]),
    "load_coverage": (q.load_coverage, ingest.LOAD_COVERAGE_SQL, ["subject_id"]),
    "subject_summary": (q.subject_summary, metrics.SUBJECT_SUMMARY_SQL, ["subject_id"]),
    "scenario_metrics": (q.scenario_metrics, metrics.SCENARIO_METRICS_SQL, ["subject_id", "scenario_id"]),
    "window_stats": (q.window_stats, metrics.WINDOW_STATS_SQL, ["subject_id"]),
    "patient_summary": (q.patient_summary, metrics.PATIENT_SUMMARY_SQL, ["subject_id"]),
    "eda_summary": (q.eda_summary, metrics.EDA_SUMMARY_SQL, ["subject_id"]),
    "report_summary": (q.report_summary, metrics.REPORT_SUMMARY_SQL, ["subject_id"]),
    "zone_distribution": (q.zone_distribution, metrics.ZONE_DISTRIBUTION_SQL, ["subject_id", "zone"]),
    "reading_zones": (q.reading_zones, readings.READING_ZONES_SQL, ["file_id", "line_no"]),
    "therapy_events": (q.therapy_events, readings.THERAPY_EVENTS_SQL, ["file_id", "line_no", "event_kind"]),
    "subject_panel": (q.subject_panel, readings.subject_panel_sql(), ["file_id", "line_no"]),
    "hypo_episodes": (q.hypo_episodes, episodes.HYPO_EPISODES_SQL, ["subject_id", "onset_seq"]),
    "hypo_episodes_split": (q.hypo_episodes_split, episodes.HYPO_EPISODES_SPLIT_SQL, ["subject_id", "onset_seq"]),
    "episode_stats": (q.episode_stats, episodes.EPISODE_STATS_SQL, ["n_episodes"]),
    "episode_duration_histogram": (q.episode_duration_histogram, episodes.EPISODE_DURATION_HISTOGRAM_SQL, ["bin"]),
    "weekday_box": (q.weekday_box, profiles.WEEKDAY_BOX_SQL, ["weekday_no"]),
    "glucose_profile": (q.glucose_profile, profiles.GLUCOSE_PROFILE_SQL, ["bin"]),
    "glucose_histogram": (q.glucose_histogram, profiles.GLUCOSE_HISTOGRAM_SQL, ["bin"]),
    "kernel_density": (q.kernel_density, profiles.KERNEL_DENSITY_SQL, ["subject_id", "point_no"]),
    "onset_training_set": (q.onset_training_set, features.ONSET_TRAINING_SET_SQL, ["file_id", "line_no"]),
    "response_features": (q.response_features, features.RESPONSE_FEATURES_SQL, ["subject_id", "t"]),
    "largest_meal": (q.largest_meal, features.LARGEST_MEAL_SQL, ["subject_id"]),
    "class_weights": (q.class_weights, features.CLASS_WEIGHTS_SQL, ["label"]),
    "standardize_features": (q.standardize_features, features.STANDARDIZE_FEATURES_SQL, ["feature"]),
    "cohort_overview": (q.cohort_overview, risk.COHORT_OVERVIEW_SQL, ["n_subjects"]),
    "goal_flags": (q.goal_flags, risk.GOAL_FLAGS_SQL, ["subject_id"]),
    "cohort_attainment": (q.cohort_attainment, risk.COHORT_ATTAINMENT_SQL, ["n_subjects"]),
    "rank_by_tir": (q.rank_by_tir, risk.RANK_BY_TIR_SQL, ["tir_rank"]),
    "value_labels": (q.value_labels, risk.VALUE_LABELS_SQL, ["subject_id"]),
    "cohort_means": (q.cohort_means, stats.COHORT_MEANS_SQL, ["metric"]),
    "tier_box": (q.tier_box, stats.TIER_BOX_SQL, ["risk_tier", "metric"]),
    "pearson_matrix": (q.pearson_matrix, stats.PEARSON_MATRIX_SQL, ["a", "b"]),
    "goal_ttest": (q.goal_ttest, stats.GOAL_TTEST_SQL, ["variable"]),
    "describe_metrics": (q.describe_metrics, stats.DESCRIBE_METRICS_SQL, ["metric"]),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, small, name):
    build, sql, keys = CASES[name]
    want = duck(small, sql)
    got = build(spark, small).toPandas()
    same_rows(got, want, keys)


def test_odd_tables(spark, data_dir):
    """Nulls, repeated rows and repeated keys: ingest and the flagship summary still match."""
    import os

    odd = os.path.join(data_dir, "odd")
    for name in ["ingest_exports", "file_validation", "subject_summary", "hypo_episodes", "rank_by_tir"]:
        build, sql, keys = CASES[name]
        same_rows(build(spark, odd).toPandas(), duck(odd, sql), keys)


def test_feed_views(spark, small):
    same_rows(q.feed_ingest(spark, small).toPandas(), duck(small, feed.FEED_INGEST_SQL), ["msg_id"])
    same_rows(q.stream_hypo_alerts(spark, small).toPandas(), duck(small, feed.STREAM_HYPO_ALERTS_SQL), ["msg_id"])
    same_rows(
        q.stream_range_monitor(spark, small).toPandas(), duck(small, feed.STREAM_RANGE_MONITOR_SQL),
        ["subject_id", "window_start"],
    )
    same_rows(
        q.stream_feed_quality(spark, small).toPandas(), duck(small, feed.STREAM_FEED_QUALITY_SQL),
        ["device_serial", "day"],
    )


def test_subject_panel_selection(spark, small):
    got = readings.subject_panel(q.ingest_exports(spark, small), [2, 1, 2]).toPandas()
    same_rows(got, duck(small, readings.subject_panel_sql([1, 2])), ["file_id", "line_no"])
