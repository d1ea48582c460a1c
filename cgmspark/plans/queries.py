"""Named queries: each takes ``(spark, root)`` and returns a DataFrame.

``root`` is a folder holding the input tables as ``<name>.parquet``.  Queries
that start from the readings table share the session's materialised copy
(:func:`cgmspark.plans.catalog.readings`); per-subject tables that many cohort
statistics start from (the patient summary) are shared the same way.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cgmspark.operators import agreement, doses, episodes, features, fhir, ingest, metrics, profiles, responses, risk, stats
from cgmspark.operators import readings as readings_ops
from cgmspark.plans import catalog, jobs
from cgmspark.streaming import feed
from cgmspark.streaming.exports import DAILY_CONTROL, DAY_PROFILES, ExportTables
from cgmspark.streaming.exports import rolling_profile as merge_profiles


def _r(spark: SparkSession, root: str) -> DataFrame:
    return catalog.readings(spark, root)


def _exports(spark: SparkSession, root: str):
    return catalog.table(spark, root, "export_files"), catalog.table(spark, root, "export_rows")


# --- ingest and validation -------------------------------------------------


def ingest_exports(spark: SparkSession, root: str) -> DataFrame:
    """Publish the readings table with its quarantine, repaired files and timestamp report."""
    return jobs.publish_readings(spark, *_exports(spark, root), jobs.new_output_dir(spark, "ingest"), _r(spark, root))


def discover_subjects(spark: SparkSession, root: str) -> DataFrame:
    return ingest.discover_subjects(catalog.table(spark, root, "export_files"))


def file_validation(spark: SparkSession, root: str) -> DataFrame:
    return ingest.file_validation(*_exports(spark, root))


def repair_headers(spark: SparkSession, root: str) -> DataFrame:
    return jobs.write_repaired_files(*_exports(spark, root), jobs.new_output_dir(spark, "repaired"))


def invalid_timestamps(spark: SparkSession, root: str) -> DataFrame:
    return ingest.invalid_timestamps(_r(spark, root))


def quality_checks(spark: SparkSession, root: str) -> DataFrame:
    return ingest.quality_checks(_r(spark, root))


def duplicate_rows(spark: SparkSession, root: str) -> DataFrame:
    return ingest.duplicate_rows(_r(spark, root))


def load_coverage(spark: SparkSession, root: str) -> DataFrame:
    return ingest.load_coverage(_r(spark, root))


# --- per-subject metrics ---------------------------------------------------


def subject_summary(spark: SparkSession, root: str) -> DataFrame:
    return metrics.subject_summary(_r(spark, root))


def patient_summary_table(spark: SparkSession, root: str) -> DataFrame:
    """The session's materialised patient summary (one row per subject)."""
    return catalog.cached(spark, root, "patient_summary", lambda: metrics.patient_summary(_r(spark, root)))


def patient_summary(spark: SparkSession, root: str) -> DataFrame:
    return metrics.patient_summary(_r(spark, root))


def eda_summary_table(spark: SparkSession, root: str) -> DataFrame:
    return catalog.cached(spark, root, "eda_summary", lambda: metrics.eda_summary(_r(spark, root)))


def eda_summary(spark: SparkSession, root: str) -> DataFrame:
    return metrics.eda_summary(_r(spark, root))


def detailed_stats(spark: SparkSession, root: str) -> DataFrame:
    return metrics.detailed_stats(_r(spark, root))


def range_metrics(spark: SparkSession, root: str) -> DataFrame:
    return metrics.range_metrics(_r(spark, root))


def offset_metrics(spark: SparkSession, root: str) -> DataFrame:
    return metrics.offset_metrics(_r(spark, root), 10.0)


def scenario_metrics(spark: SparkSession, root: str) -> DataFrame:
    scenarios = catalog.table(spark, root, "scenarios")
    return jobs.scenario_metrics_job(_r(spark, root), scenarios, jobs.new_output_dir(spark, "scenarios"))


def window_stats(spark: SparkSession, root: str) -> DataFrame:
    return metrics.window_stats(_r(spark, root))


def date_range_stats(spark: SparkSession, root: str) -> DataFrame:
    """The dashboard's summary for February 2024."""
    return metrics.date_range_stats(_r(spark, root), "2024-02-01", "2024-02-29")


def report_summary(spark: SparkSession, root: str) -> DataFrame:
    return metrics.report_summary(_r(spark, root))


def zone_distribution(spark: SparkSession, root: str) -> DataFrame:
    return metrics.zone_distribution(_r(spark, root))


def zone_share(spark: SparkSession, root: str) -> DataFrame:
    return metrics.zone_share(_r(spark, root))


def zone_counts(spark: SparkSession, root: str) -> DataFrame:
    return metrics.zone_counts(readings_ops.timeseries_extract(_r(spark, root)))


# --- reading-level projections ---------------------------------------------


def reading_zones(spark: SparkSession, root: str) -> DataFrame:
    return readings_ops.reading_zones(_r(spark, root))


def reading_flags(spark: SparkSession, root: str) -> DataFrame:
    return readings_ops.reading_flags(_r(spark, root))


def therapy_events(spark: SparkSession, root: str) -> DataFrame:
    return readings_ops.therapy_events(_r(spark, root))


def timeseries_extract(spark: SparkSession, root: str) -> DataFrame:
    return readings_ops.timeseries_extract(_r(spark, root))


def subject_panel(spark: SparkSession, root: str) -> DataFrame:
    """The panel for the whole cohort; pass a subject list to ``readings.subject_panel`` for a selection."""
    return readings_ops.subject_panel(_r(spark, root))


# --- risk and cohort roll-ups ------------------------------------------------


def risk_goals_missed(spark: SparkSession, root: str) -> DataFrame:
    return risk.risk_goals_missed(metrics.subject_summary(_r(spark, root)))


def metric_grades(spark: SparkSession, root: str) -> DataFrame:
    return risk.metric_grades(metrics.subject_summary(_r(spark, root)))


def goal_flags(spark: SparkSession, root: str) -> DataFrame:
    return risk.goal_flags(patient_summary_table(spark, root))


def zone_stack(spark: SparkSession, root: str) -> DataFrame:
    return risk.zone_stack(eda_summary_table(spark, root))


def risk_quadrant(spark: SparkSession, root: str) -> DataFrame:
    return risk.risk_quadrant(patient_summary_table(spark, root))


def cohort_attainment(spark: SparkSession, root: str) -> DataFrame:
    return risk.cohort_attainment(eda_summary_table(spark, root))


def value_labels(spark: SparkSession, root: str) -> DataFrame:
    return risk.value_labels(patient_summary_table(spark, root))


def rank_by_tir(spark: SparkSession, root: str) -> DataFrame:
    return risk.rank_by_tir(eda_summary_table(spark, root))


def cohort_kpis(spark: SparkSession, root: str) -> DataFrame:
    return risk.cohort_kpis(patient_summary_table(spark, root))


def cohort_overview(spark: SparkSession, root: str) -> DataFrame:
    return risk.cohort_overview(patient_summary_table(spark, root))


# --- episodes ----------------------------------------------------------------


def hypo_episodes_table(spark: SparkSession, root: str) -> DataFrame:
    return catalog.cached(spark, root, "hypo_episodes", lambda: episodes.hypo_episodes(_r(spark, root)))


def hypo_episodes(spark: SparkSession, root: str) -> DataFrame:
    return episodes.hypo_episodes(_r(spark, root))


def hypo_episodes_split(spark: SparkSession, root: str) -> DataFrame:
    return episodes.hypo_episodes_split(_r(spark, root))


def episodes_by_hour(spark: SparkSession, root: str) -> DataFrame:
    return episodes.episodes_by_hour(hypo_episodes_table(spark, root))


def episode_duration_histogram(spark: SparkSession, root: str) -> DataFrame:
    return episodes.episode_duration_histogram(episodes.hypo_episodes_split(_r(spark, root)))


def hypo_recurrence(spark: SparkSession, root: str) -> DataFrame:
    return episodes.hypo_recurrence(episodes.hypo_episodes(_r(spark, root)))


def episode_stats(spark: SparkSession, root: str) -> DataFrame:
    return episodes.episode_stats(episodes.hypo_episodes_split(_r(spark, root)))


# --- profiles ----------------------------------------------------------------


def hourly_subject(spark: SparkSession, root: str) -> DataFrame:
    return profiles.hourly_subject(_r(spark, root))


def hourly_cohort(spark: SparkSession, root: str) -> DataFrame:
    return profiles.hourly_cohort(_r(spark, root))


def glucose_phenotypes(spark: SparkSession, root: str) -> DataFrame:
    """Subjects in four groups by the course of their glucose over the day."""
    return jobs.publish_phenotypes(hourly_subject(spark, root), jobs.new_output_dir(spark, "phenotypes"))


def peak_nadir_hour(spark: SparkSession, root: str) -> DataFrame:
    return profiles.peak_nadir_hour(profiles.hourly_cohort(_r(spark, root)))


def weekday_box(spark: SparkSession, root: str) -> DataFrame:
    return profiles.weekday_box(_r(spark, root))


def glucose_profile(spark: SparkSession, root: str) -> DataFrame:
    return profiles.glucose_profile(_r(spark, root))


def approx_glucose_profile(spark: SparkSession, root: str) -> DataFrame:
    return profiles.approx_glucose_profile(_r(spark, root))


def glucose_histogram(spark: SparkSession, root: str) -> DataFrame:
    return profiles.glucose_histogram(_r(spark, root))


def kernel_density(spark: SparkSession, root: str) -> DataFrame:
    return profiles.kernel_density(_r(spark, root))


# --- sequence features ---------------------------------------------------------


def onset_training_table(spark: SparkSession, root: str) -> DataFrame:
    return catalog.cached(spark, root, "onset_training_set", lambda: features.onset_training_set(_r(spark, root)))


def onset_training_set(spark: SparkSession, root: str) -> DataFrame:
    return features.onset_training_set(_r(spark, root))


def forecast_windows(spark: SparkSession, root: str) -> DataFrame:
    return features.forecast_windows(_r(spark, root))


def forecast_baseline_mae(spark: SparkSession, root: str) -> DataFrame:
    return features.forecast_baseline_mae(features.forecast_windows(_r(spark, root)))


def response_features(spark: SparkSession, root: str) -> DataFrame:
    return features.response_features(_r(spark, root))


def largest_meal(spark: SparkSession, root: str) -> DataFrame:
    return features.largest_meal(_r(spark, root))


def subject_split(spark: SparkSession, root: str) -> DataFrame:
    return features.subject_split(onset_training_table(spark, root))


def _train_rows(spark: SparkSession, root: str) -> DataFrame:
    t = onset_training_table(spark, root)
    return features.training_rows(t, features.subject_split(t))


def class_weights(spark: SparkSession, root: str) -> DataFrame:
    return features.class_weights(_train_rows(spark, root))


def standardize_features(spark: SparkSession, root: str) -> DataFrame:
    return features.standardize_features(_train_rows(spark, root))


# --- models --------------------------------------------------------------------


def _hypo(spark: SparkSession, root: str):
    def build():
        out = jobs.new_output_dir(spark, "hypo-risk-model")
        return jobs.hypo_risk_job(spark, onset_training_table(spark, root), out)

    return catalog.memo(spark, root, "hypo_models", build)


def hypo_risk_model(spark: SparkSession, root: str) -> DataFrame:
    return _hypo(spark, root)[1]


def glucose_forecast(spark: SparkSession, root: str) -> DataFrame:
    out = jobs.new_output_dir(spark, "glucose-forecast")
    return jobs.glucose_forecast_job(spark, features.forecast_windows(_r(spark, root)), out)


def _what_if(spark: SparkSession, root: str):
    def build():
        out = jobs.new_output_dir(spark, "what-if")
        return out, jobs.what_if_job(spark, _r(spark, root), catalog.table(spark, root, "scenarios"), out)

    return catalog.memo(spark, root, "what_if", build)


def what_if_simulation(spark: SparkSession, root: str) -> DataFrame:
    return _what_if(spark, root)[1]


# --- text, retrieval and FHIR ----------------------------------------------------


def patient_retrieval(spark: SparkSession, root: str) -> DataFrame:
    store = jobs.new_output_dir(spark, "document-store")
    return jobs.patient_retrieval_job(
        spark, patient_summary_table(spark, root), catalog.table(spark, root, "questions"), store
    )


def fhir_observations(spark: SparkSession, root: str) -> DataFrame:
    return fhir.fhir_observations(_r(spark, root))


def fhir_export(spark: SparkSession, root: str) -> DataFrame:
    return jobs.fhir_export_job(_r(spark, root), jobs.new_output_dir(spark, "fhir"))


# --- whole jobs ------------------------------------------------------------------


def dashboard_extracts(spark: SparkSession, root: str) -> DataFrame:
    out = jobs.new_output_dir(spark, "extracts")
    return jobs.dashboard_extracts(spark, _r(spark, root), out)["cohort_overview"]


def incremental_ingest(spark: SparkSession, root: str) -> DataFrame:
    """The readings table as export files arrive."""
    tables = ExportTables(spark, root, jobs.new_output_dir(spark, "incremental"))
    tables.update()
    return tables.readings()


def daily_control(spark: SparkSession, root: str) -> DataFrame:
    """Each subject's glucose control by day, kept up to date as export files arrive."""
    tables = ExportTables(spark, root, jobs.new_output_dir(spark, "daily-control"), (DAILY_CONTROL,))
    tables.update()
    return tables.summary(DAILY_CONTROL)


def rolling_profile(spark: SparkSession, root: str) -> DataFrame:
    """The cohort's glucose profile over the two weeks up to every date."""
    out = jobs.new_output_dir(spark, "rolling-profile")
    tables = ExportTables(spark, root, out, (DAY_PROFILES,))
    tables.update()
    merge_profiles(tables.summary(DAY_PROFILES)).write.parquet(f"{out}/profile")
    return spark.read.parquet(f"{out}/profile")


def clean_readings(spark: SparkSession, root: str) -> DataFrame:
    """The readings, each counted once."""
    return catalog.memo(
        spark, root, "clean_readings",
        lambda: jobs.publish_clean_readings(_r(spark, root), jobs.new_output_dir(spark, "clean")),
    )


def insulin_on_board(spark: SparkSession, root: str) -> DataFrame:
    """Insulin and carbohydrate still active at every reading."""
    return doses.active_doses(clean_readings(spark, root))


def meal_excursions(spark: SparkSession, root: str) -> DataFrame:
    """The glucose response to every meal."""
    return responses.meal_excursions(clean_readings(spark, root))


def hypo_antecedents(spark: SparkSession, root: str) -> DataFrame:
    """What came before each low-glucose episode."""
    return responses.hypo_antecedents(hypo_episodes(spark, root), clean_readings(spark, root))


def glycaemic_indices(spark: SparkSession, root: str) -> DataFrame:
    """The standard indices of a glucose report."""
    return responses.glycaemic_indices(clean_readings(spark, root))


def feed_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Live and exported readings by subject and day."""
    return agreement.feed_reconciliation(catalog.table(spark, root, "sensor_feed"), clean_readings(spark, root))


def sensor_agreement(spark: SparkSession, root: str) -> DataFrame:
    """How well live readings agree with the exported ones nearest in time."""
    out = jobs.new_output_dir(spark, "agreement")
    return jobs.compare_sources(catalog.table(spark, root, "sensor_feed"), clean_readings(spark, root), out)


# --- cohort statistics -------------------------------------------------------------


def report_table(spark: SparkSession, root: str) -> DataFrame:
    """Patient summary joined with its goal flags, one row per subject (materialised per session)."""
    return catalog.cached(spark, root, "report_table", lambda: risk.report_table(patient_summary_table(spark, root)))


def describe_metrics(spark: SparkSession, root: str) -> DataFrame:
    return stats.describe_metrics(eda_summary_table(spark, root))


def cohort_means(spark: SparkSession, root: str) -> DataFrame:
    return stats.cohort_means(report_table(spark, root))


def means_by_tier(spark: SparkSession, root: str) -> DataFrame:
    return stats.means_by_tier(report_table(spark, root))


def goal_frequencies(spark: SparkSession, root: str) -> DataFrame:
    return stats.goal_frequencies(report_table(spark, root))


def tier_goal_chisq(spark: SparkSession, root: str) -> DataFrame:
    return stats.tier_goal_chisq(report_table(spark, root))


def tier_goal_table(spark: SparkSession, root: str) -> DataFrame:
    return stats.tier_goal_table(report_table(spark, root))


def edf_normality(spark: SparkSession, root: str) -> DataFrame:
    return stats.edf_normality(report_table(spark, root))


def high_risk_scores(spark: SparkSession, root: str) -> DataFrame:
    return stats.high_risk_scores(report_table(spark, root))


def univariate(spark: SparkSession, root: str) -> DataFrame:
    return stats.univariate(report_table(spark, root))


def normality_tests(spark: SparkSession, root: str) -> DataFrame:
    return stats.normality_tests(eda_summary_table(spark, root), "mean_glucose")


def normal_fit(spark: SparkSession, root: str) -> DataFrame:
    return stats.normal_fit(report_table(spark, root))


def goal_ttest(spark: SparkSession, root: str) -> DataFrame:
    return stats.goal_ttest(report_table(spark, root))


def pearson_matrix(spark: SparkSession, root: str) -> DataFrame:
    return stats.pearson_matrix(report_table(spark, root))


def spearman_matrix(spark: SparkSession, root: str) -> DataFrame:
    return stats.spearman_matrix(report_table(spark, root))


def top_correlations(spark: SparkSession, root: str) -> DataFrame:
    return stats.top_correlations(stats.pearson_matrix(report_table(spark, root)))


def tir_regression(spark: SparkSession, root: str) -> DataFrame:
    return stats.tir_regression(report_table(spark, root))


def tir_residuals(spark: SparkSession, root: str) -> DataFrame:
    return stats.tir_residuals(report_table(spark, root))


def high_risk_logit(spark: SparkSession, root: str) -> DataFrame:
    return stats.high_risk_logit(report_table(spark, root))


def zscore_outliers(spark: SparkSession, root: str) -> DataFrame:
    return stats.zscore_outliers(report_table(spark, root))


def iqr_outliers(spark: SparkSession, root: str) -> DataFrame:
    return stats.iqr_outliers(report_table(spark, root))


def tier_box(spark: SparkSession, root: str) -> DataFrame:
    return stats.tier_box(report_table(spark, root))


# --- streaming -------------------------------------------------------------------


def _landed_feed(spark: SparkSession, root: str) -> str:
    """The folder of the streaming jobs, with the feed's messages landed.

    The stored feed has ended, so a heartbeat behind its last message closes it. The jobs take all files in one batch.
    """

    def build() -> str:
        out = jobs.new_output_dir(spark, "feed")
        messages = feed.land_messages(spark, _feed_source(root), out)
        last = messages.agg(F.max(F.greatest("reading_at", "received_at"))).first()[0] or datetime(1970, 1, 1)
        feed.send_heartbeat(spark, out, str(last + timedelta(days=2)))
        return out

    return catalog.memo(spark, root, "feed", build)


def _feed_source(root: str) -> str:
    """The feed table as a pattern, which a stream reads whether the table is one file or a folder."""
    return f"{root.rstrip('/')}/sensor_feed[.]parquet"


def feed_ingest(spark: SparkSession, root: str) -> DataFrame:
    """The message table: every message once."""
    return spark.read.parquet(f"{_landed_feed(spark, root)}/messages")


def stream_range_monitor(spark: SparkSession, root: str) -> DataFrame:
    """Hourly time in range of every subject, each hour written once it can no longer change."""
    return feed.monitor_range(spark, _landed_feed(spark, root))


def stream_hypo_alerts(spark: SparkSession, root: str) -> DataFrame:
    """An alert for each onset of low glucose in the live readings."""
    return feed.hypo_alerts(feed.settle_readings(spark, _landed_feed(spark, root), "readings", F.lit(True)))


def stream_feed_quality(spark: SparkSession, root: str) -> DataFrame:
    """Daily delivery quality of every sensor."""
    return feed.rate_deliveries(spark, _feed_source(root), _landed_feed(spark, root))
