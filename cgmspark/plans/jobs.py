"""Whole jobs: build results, write them where the team reads them, and return the headline table.

Each job takes an output folder; every write lands in a new sub-folder the job
creates, and nothing outside it is touched.  Inputs are never modified.
"""

from __future__ import annotations

import json
import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as Ty

from cgmspark.operators import agreement, cleaning, episodes, features, fhir, ingest, metrics, models, phenotypes, readings as readings_ops, risk, text
from cgmspark.operators.sizing import broadcast_if_small, materialize
from cgmspark.sources.folders import read_export_folders, write_export_folders
from cgmspark.sources.tables import path_exists

log = logging.getLogger("cgmspark")

# Rows of one subject that a single file of the published readings holds.
READINGS_PER_FILE = 1_000_000

READINGS_SCHEMA = Ty.StructType(
    [
        Ty.StructField("subject_id", Ty.LongType()),
        Ty.StructField("seq", Ty.LongType()),
        Ty.StructField("file_id", Ty.LongType()),
        Ty.StructField("line_no", Ty.LongType()),
        Ty.StructField("ts", Ty.TimestampNTZType()),
        Ty.StructField("device_mode", Ty.StringType()),
        Ty.StructField("bolus_type", Ty.StringType()),
        Ty.StructField("basal", Ty.DoubleType()),
        Ty.StructField("correction", Ty.DoubleType()),
        Ty.StructField("bolus", Ty.DoubleType()),
        Ty.StructField("food", Ty.DoubleType()),
        Ty.StructField("carbs", Ty.DoubleType()),
        Ty.StructField("cgm", Ty.DoubleType()),
    ]
)


def _path(root: str, *parts: str) -> str:
    return "/".join([root.rstrip("/"), *parts])


# ---------------------------------------------------------------------------
# Ingest.
# ---------------------------------------------------------------------------


def _write_readings(readings: DataFrame, path: str) -> None:
    """Write readings as one folder per subject, with rows in order; long histories give several files."""
    stretch = F.floor(F.col("seq") / READINGS_PER_FILE)
    (
        readings.select(*READINGS_SCHEMA.fieldNames())
        .repartition("subject_id", stretch)
        .sortWithinPartitions("subject_id", "seq")
        .write.mode("errorifexists")
        .partitionBy("subject_id")
        .parquet(path)
    )


def _read_readings(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(READINGS_SCHEMA).parquet(path).select(*READINGS_SCHEMA.fieldNames())


def publish_readings(
    spark: SparkSession, files: DataFrame, rows: DataFrame, out: str, readings: DataFrame | None = None
) -> DataFrame:
    """Validate, repair, parse and publish the readings table, with its side reports.

    Writes under ``out``: ``readings/`` (Parquet, partitioned by subject_id, rows
    sorted by seq), ``quarantine/`` (rejected files and reasons),
    ``repaired/`` (repairable files rewritten as CSV with the 'CGM' header, one
    folder per subject) and ``invalid_timestamps/``.  ``readings`` may pass the
    parsed table of these exports when it is built already.  Returns the
    published table.
    """
    r = ingest.build_readings(files, rows) if readings is None else readings
    _write_readings(r, _path(out, "readings"))
    published = _read_readings(spark, _path(out, "readings"))
    ingest.rejected_files(files, rows).write.mode("errorifexists").parquet(_path(out, "quarantine"))
    write_repaired_files(files, rows, _path(out, "repaired"))
    report = _path(out, "invalid_timestamps")
    ingest.invalid_timestamps(published).write.mode("errorifexists").parquet(report)
    bad = spark.read.parquet(report).agg(F.coalesce(F.sum("n_invalid_ts"), F.lit(0))).first()[0]
    if bad:
        log.warning("%s readings have unparseable times; %s lists them by subject", bad, report)
    return published


def write_repaired_files(files: DataFrame, rows: DataFrame, out: str) -> DataFrame:
    """Rewrite each repairable export as CSV under ``out``, in its subject's folder, with 'CGM' in place of the alias.

    The raw text fields are written unchanged in the file's own column order, so that
    :func:`cgmspark.sources.folders.read_export_folders` loads the repaired files; the input tables are not modified.
    Returns the repair list.
    """
    fixes = materialize(ingest.repair_headers(files, rows))
    repaired = files.drop("header").join(broadcast_if_small(fixes.select("file_id", F.col("new_header").alias("header"))), "file_id")
    write_export_folders(repaired, rows, out)
    return fixes


def ingest_folders(spark: SparkSession, source: str, out: str) -> DataFrame:
    """Load a cohort from its subject folders of CSV files into a readings table under ``out``.

    Writes ``out/readings`` (one folder per subject, rows in order) and ``out/rejected`` (each file that was skipped, with
    its reason), and returns the published readings.
    """
    ex = read_export_folders(spark, source)
    checks = materialize(ingest.file_validation(ex.files, ex.rows))
    skipped = checks.where("status = 'rejected'").join(ex.files, "file_id")
    skipped.select("file_id", "subject_folder", "file_name", "header", "reason", "missing").write.parquet(_path(out, "rejected"))
    accepted = checks.where("status <> 'rejected'").select("file_id", F.col("subject_id").cast("bigint"))
    _write_readings(ingest.build_readings(ex.files, ex.rows, accepted), _path(out, "readings"))
    return _read_readings(spark, _path(out, "readings"))


def publish_clean_readings(readings: DataFrame, out: str) -> DataFrame:
    """Write the readings without copies to ``out/readings`` and return them.

    ``out/untimed`` holds the readings without a time, ``out/removed_copies`` the number of copies dropped per subject.
    """
    cleaning.clean_readings(readings).write.parquet(_path(out, "readings"))
    cleaned = readings.sparkSession.read.parquet(_path(out, "readings"))
    readings.where("ts is null").write.parquet(_path(out, "untimed"))
    cleaning.removed_copies(cleaned).write.parquet(_path(out, "removed_copies"))
    return cleaned


def compare_sources(messages: DataFrame, cleaned: DataFrame, out: str) -> DataFrame:
    """Pair live with exported readings, write the pairs to ``out/pairs`` and return each subject's agreement."""
    agreement.nearest_readings(messages, cleaned).write.parquet(_path(out, "pairs"))
    return agreement.sensor_agreement(messages.sparkSession.read.parquet(_path(out, "pairs")))


# ---------------------------------------------------------------------------
# Dashboard extracts.
# ---------------------------------------------------------------------------

EXTRACT_SCHEMAS = {
    "patient_summary": "subject_id long, n_readings long, mean_glucose double, std_glucose double, cv_pct double, "
    "time_in_range_pct double, time_below_70_pct double, time_above_180_pct double, time_below_54_pct double, "
    "time_above_250_pct double, n_hypo_events long, min_glucose double, max_glucose double, risk_tier string, "
    "meets_tir_goal string, meets_hypo_goal string",
    "timeseries": "file_id long, line_no long, subject_id long, datetime timestamp_ntz, glucose double, "
    "glucose_zone string, hour_of_day int, day_of_week string",
    "hypo_events": "subject_id long, onset_seq long, event_start timestamp_ntz, event_end timestamp_ntz, "
    "duration_min long, nadir_glucose double, mean_glucose_during double, severe string, hour_of_day int",
    "cohort_overview": "n_subjects long, pct_meeting_tir double, pct_meeting_hypo_goal double, cohort_mean_tir double, "
    "cohort_mean_cv double, cohort_total_hypo_events long, n_high_risk long, n_moderate_risk long, "
    "n_low_risk long, cohort_mean_glucose double",
}


def _write_csv(df: DataFrame, path: str) -> None:
    df.write.mode("errorifexists").option("header", True).option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss").csv(path)


def _read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss")
        .option("enforceSchema", False)
        .csv(path)
    )


def dashboard_extracts(spark: SparkSession, readings: DataFrame, out: str) -> dict[str, DataFrame]:
    """Write the patient summary, time-series, episode and cohort-overview extracts as CSV and read them back typed."""
    patients = materialize(metrics.patient_summary(readings))
    built = {
        "patient_summary": patients,
        "timeseries": readings_ops.timeseries_extract(readings),
        "hypo_events": episodes.hypo_episodes(readings),
        "cohort_overview": risk.cohort_overview(patients),
    }
    for name, df in built.items():
        _write_csv(df, _path(out, name))
    return {name: _read_csv(spark, _path(out, name), EXTRACT_SCHEMAS[name]) for name in built}


# ---------------------------------------------------------------------------
# Models.
# ---------------------------------------------------------------------------


def hypo_risk_job(spark: SparkSession, training: DataFrame, out: str, n_trees: int = 300, max_depth: int = 8):
    """Fit both low-glucose classifiers, save them and the JSON report; return (fitted models, report)."""
    m = models.fit_hypo_models(training, n_trees=n_trees, max_depth=max_depth)
    report = materialize(models.hypo_model_report(m))
    m.logistic.write().save(_path(out, "models", "logistic"))
    m.forest.write().save(_path(out, "models", "random_forest"))
    m.scaling.write.mode("errorifexists").parquet(_path(out, "models", "scaling"))
    per_model = F.map_from_entries(F.collect_list(F.struct("model", F.struct(*[c for c in report.columns if c != "model"]))))
    doc = report.agg(
        per_model.alias("models"),
        F.max_by("model", F.col("is_best")).alias("best_model"),
    ).select(
        F.col("best_model"),
        F.col("models"),
        F.lit(json.dumps({"n_trees": n_trees, "max_depth": max_depth, "threshold": 0.5})).alias("params"),
    )
    doc.coalesce(1).write.mode("errorifexists").json(_path(out, "report"))
    return m, report


def load_model_report(spark: SparkSession, out: str) -> DataFrame:
    """Read a saved model report; an empty table when none was written."""
    path = _path(out, "report")
    if not path_exists(spark, path):
        return spark.createDataFrame([], "best_model string, params string")
    return spark.read.json(path)


def glucose_forecast_job(spark: SparkSession, windows: DataFrame, out: str) -> DataFrame:
    """Fit the forecast models, save them with the normalisation constants, and return the error report."""
    fit = models.glucose_forecast(windows)
    fit.constants.write.mode("errorifexists").parquet(_path(out, "normalisation"))
    for h, mdl in enumerate(fit.models, start=1):
        mdl.write().save(_path(out, "models", f"horizon_{h}"))
    return fit.report


def report_invalid_scenarios(scenarios: DataFrame, out: str) -> None:
    """Write the scenarios with invalid bounds and their problems to ``out/invalid_scenarios``."""
    path = _path(out, "invalid_scenarios")
    metrics.invalid_scenarios(scenarios).write.mode("errorifexists").parquet(path)
    skipped = scenarios.sparkSession.read.parquet(path).count()
    if skipped:
        log.warning("%s scenarios with invalid bounds are skipped; see %s", skipped, path)


def scenario_metrics_job(readings: DataFrame, scenarios: DataFrame, out: str) -> DataFrame:
    """Every subject under each valid scenario; invalid ones are reported under ``out``."""
    report_invalid_scenarios(scenarios, out)
    return metrics.scenario_metrics(readings, scenarios)


def what_if_job(spark: SparkSession, readings: DataFrame, scenarios: DataFrame, out: str, horizon: int = 24,
                max_iter: int = 200) -> DataFrame:
    """Train the response model on all subjects, save it, and replay each subject's largest meal under each scenario.

    The simulated paths are written under ``out/trajectories``; the per-scenario outcomes are returned.
    """
    resp = materialize(features.response_features(readings))
    model = models.fit_response_model(resp, max_iter=max_iter)
    model.write().save(_path(out, "response_model"))
    report_invalid_scenarios(scenarios, out)
    anchors = features.largest_meal(readings, horizon)
    paths = models.simulate_trajectories(readings, resp, anchors, metrics.valid_scenarios(scenarios), model, horizon)
    paths.write.mode("errorifexists").parquet(_path(out, "trajectories"))
    return models.scenario_outcomes(spark.read.parquet(_path(out, "trajectories")))


# ---------------------------------------------------------------------------
# FHIR and retrieval.
# ---------------------------------------------------------------------------


def fhir_export_job(readings: DataFrame, out: str, max_obs: int = 500) -> DataFrame:
    """Write one bundle JSON file per subject and all observations as NDJSON, compressed; return the bundles.

    Resources repeat the same names and codes, so the files take a small part of the text's size.
    """
    bundles = fhir.fhir_bundles(fhir.fhir_observations(readings, max_obs))
    bundles.select("subject_id", F.col("bundle").alias("value")).write.mode("errorifexists").partitionBy("subject_id").text(
        _path(out, "bundles"), compression="gzip"
    )
    fhir.fhir_observations(readings, max_obs=None).select(F.col("resource").alias("value")).write.mode("errorifexists").text(
        _path(out, "observations_ndjson"), compression="gzip"
    )
    return bundles


def import_observations(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Load the glucose Observations in ``folder`` into ``out/readings`` and return them.

    Lines that give no reading go to ``out/quarantine`` with the reason.
    """
    lines = materialize(fhir.read_observations(spark, folder))
    lines.where("problem is not null").write.parquet(_path(out, "quarantine"))
    fhir.imported_readings(lines).write.parquet(_path(out, "readings"))
    return spark.read.parquet(_path(out, "readings"))


def publish_phenotypes(hourly: DataFrame, out: str, k: int = 4) -> DataFrame:
    """Group subjects by their glucose day, write each group's mean day to ``out/profiles`` and return the members."""
    grouped = materialize(phenotypes.group_days(materialize(phenotypes.glucose_days(hourly)), k))
    profiles = materialize(phenotypes.group_profiles(grouped))
    hours = profiles.select("cluster", "n_members", F.posexplode("centre").alias("hour", "mean_glucose"))
    hours.write.parquet(_path(out, "profiles"))
    return phenotypes.glucose_phenotypes(grouped, profiles)


def document_store(spark: SparkSession, patients: DataFrame, path: str, rebuild: bool = False) -> DataFrame:
    """The persisted document store (subject_id, doc, stats, embedding), built when missing or on request."""
    if rebuild or not path_exists(spark, _path(path, "_SUCCESS")):
        docs = text.patient_documents(patients)
        _, vecs = text.embed_documents(docs)
        stats = patients.select("subject_id", F.struct(*[c for c in patients.columns if c != "subject_id"]).alias("stats"))
        target = path if not path_exists(spark, path) else _path(path, f"rebuild-{uuid.uuid4().hex[:8]}")
        docs.join(stats, "subject_id").join(vecs, "subject_id").write.mode("errorifexists").parquet(target)
        return spark.read.parquet(target)
    return spark.read.parquet(path)


def patient_retrieval_job(spark: SparkSession, patients: DataFrame, questions: DataFrame, store_path: str,
                          k: int = 5) -> DataFrame:
    """Build or load the document store, then answer every question with its best-matching subjects."""
    store = document_store(spark, patients, store_path)
    hits = text.keyword_topk(store.select("subject_id", "doc"), questions, k)
    return text.retrieval_answers(hits, store.select("subject_id", "doc"), patients, questions)


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A fresh output folder for one run of a job, in the session's shared checkpoint folder."""
    from cgmspark.sources.tables import scratch_dir

    return scratch_dir(spark, name)


__all__ = [
    "compare_sources",
    "dashboard_extracts",
    "document_store",
    "fhir_export_job",
    "glucose_forecast_job",
    "hypo_risk_job",
    "import_observations",
    "ingest_folders",
    "load_model_report",
    "new_output_dir",
    "patient_retrieval_job",
    "publish_clean_readings",
    "publish_phenotypes",
    "publish_readings",
    "scenario_metrics_job",
    "what_if_job",
    "write_repaired_files",
]
