"""Risk levels, goal indicators and cohort roll-ups over per-subject summaries.

Inputs here have one row per subject, so every operator is a projection or a
single global / per-tier aggregate.  Four risk rules exist side by side and
differ on purpose in inputs, rounding and strictness: the dashboard's
goals-missed level, the extract's tier (in ``metrics``), the exploratory
exposure level and the retrieval severe-risk level.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cgmspark.constants import THRESHOLDS
from cgmspark.functions.columns import count_if, flag
from cgmspark.operators import metrics
from cgmspark.operators.ingest import as_cte

T = THRESHOLDS


def risk_goals_missed(summary: DataFrame) -> DataFrame:
    """Dashboard risk level from the number of consensus goals missed (a null value misses its goal).

    Input: the subject summary (unrounded).  Columns: subject_id, goals_missed, risk_level.
    """
    met = [
        F.col("time_in_range") >= T.tir_goal_pct,
        F.col("time_below_range") < T.tbr_goal_pct,
        F.col("cv_glucose") < T.cv_goal_pct,
    ]
    missed = sum((F.when(m, 0).otherwise(1) for m in met), F.lit(0))
    return summary.select(
        "subject_id",
        missed.cast("int").alias("goals_missed"),
        F.when(missed == 0, "Low").when(missed == 1, "Moderate").otherwise("High").alias("risk_level"),
    )


def metric_grades(summary: DataFrame) -> DataFrame:
    """Traffic-light grades for time in range, time below range and variability (null gives the last grade)."""
    tir, tbr, cv = F.col("time_in_range"), F.col("time_below_range"), F.col("cv_glucose")
    return summary.select(
        "subject_id",
        F.when(tir >= 70, "good").when(tir >= 50, "warn").otherwise("bad").alias("tir_grade"),
        F.when(tbr < 4, "good").when(tbr < 10, "warn").otherwise("bad").alias("tbr_grade"),
        F.when(cv < 36, "good").otherwise("warn").alias("cv_grade"),
    )


def goal_flags(patients: DataFrame) -> DataFrame:
    """Per-subject 0/1 goal flags, full control, observed days, episode rate and high risk, on rounded values."""
    tir = flag(F.col("time_in_range_pct") >= T.tir_goal_pct)
    hypo = flag(F.col("time_below_70_pct") < T.tbr_goal_pct)
    cv = flag(F.col("cv_pct") < T.cv_goal_pct)
    days = F.col("n_readings") / float(T.readings_per_day)
    return patients.select(
        "subject_id",
        tir.alias("tir_goal"),
        hypo.alias("hypo_goal"),
        cv.alias("cv_goal"),
        flag((tir == 1) & (hypo == 1) & (cv == 1)).alias("fully_controlled"),
        days.alias("days_observed"),
        (F.col("n_hypo_events") / F.greatest(days, F.lit(1.0))).alias("hypo_events_per_day"),
        flag(F.col("risk_tier") == "High").alias("high_risk"),
    )


def report_table(patients: DataFrame) -> DataFrame:
    """The statistical report's subject table: the patient summary joined with its goal flags."""
    return patients.join(goal_flags(patients), "subject_id")


def zone_stack(eda: DataFrame) -> DataFrame:
    """Stacked bands per subject: below 54, 54 to 70, in range, and above range (capped at 100 - TIR)."""
    return eda.select(
        "subject_id",
        F.col("below54_pct").alias("below54"),
        (F.col("tbr_pct") - F.col("below54_pct")).alias("low"),
        F.col("tir_pct").alias("in_range"),
        F.least(F.col("tar_pct"), 100.0 - F.col("tir_pct")).alias("above"),
    )


def risk_quadrant(patients: DataFrame) -> DataFrame:
    """Each subject against the CV = 36 and TIR = 70 goal lines, with its tier's mean TIR and CV."""
    tiers = patients.groupBy("risk_tier").agg(
        F.avg("time_in_range_pct").alias("tier_mean_tir"), F.avg("cv_pct").alias("tier_mean_cv")
    )
    return patients.join(F.broadcast(tiers), "risk_tier").select(
        "subject_id",
        "risk_tier",
        F.col("time_in_range_pct").alias("tir"),
        F.col("cv_pct").alias("cv"),
        (F.col("time_in_range_pct") >= T.tir_goal_pct).alias("tir_ok"),
        (F.col("cv_pct") < T.cv_goal_pct).alias("cv_ok"),
        "tier_mean_tir",
        "tier_mean_cv",
    )


def _share(cond: Column) -> Column:
    return count_if(cond) * 100.0 / F.count(F.lit(1))


def cohort_kpis(patients: DataFrame) -> DataFrame:
    """Headline indicators on the rounded patient summary; no row for an empty cohort."""
    tir_ok = F.col("time_in_range_pct") >= T.tir_goal_pct
    hypo_ok = F.col("time_below_70_pct") < T.tbr_goal_pct
    cv_ok = F.col("cv_pct") < T.cv_goal_pct
    return (
        patients.agg(
            F.count(F.lit(1)).alias("n_subjects"),
            F.avg("time_in_range_pct").alias("mean_tir"),
            _share(tir_ok).alias("pct_tir_goal"),
            _share(hypo_ok).alias("pct_hypo_goal"),
            _share(tir_ok & hypo_ok & cv_ok).alias("pct_fully_controlled"),
        )
        .where(F.col("n_subjects") > 0)
    )


def _mean_of_tenths(c: str) -> Column:
    """Mean of values already rounded to 1 dp, summed as integer tenths and rounded to 1 dp (half to even)."""
    tenths = F.sum(F.rint(F.col(c) * 10.0).cast("bigint"))
    return F.rint(tenths / F.count(c)) / 10.0


def cohort_overview(patients: DataFrame) -> DataFrame:
    """One-row roll-up of the patient summary for the dashboard; no row for an empty cohort."""
    n = F.count(F.lit(1))
    return (
        patients.agg(
            n.alias("n_subjects"),
            (F.rint(count_if(F.col("meets_tir_goal") == "Yes") * 1000.0 / n) / 10.0).alias("pct_meeting_tir"),
            (F.rint(count_if(F.col("meets_hypo_goal") == "Yes") * 1000.0 / n) / 10.0).alias("pct_meeting_hypo_goal"),
            _mean_of_tenths("time_in_range_pct").alias("cohort_mean_tir"),
            _mean_of_tenths("cv_pct").alias("cohort_mean_cv"),
            F.coalesce(F.sum("n_hypo_events"), F.lit(0)).cast("bigint").alias("cohort_total_hypo_events"),
            count_if(F.col("risk_tier") == "High").alias("n_high_risk"),
            count_if(F.col("risk_tier") == "Moderate").alias("n_moderate_risk"),
            count_if(F.col("risk_tier") == "Low").alias("n_low_risk"),
            _mean_of_tenths("mean_glucose").alias("cohort_mean_glucose"),
        )
        .where(F.col("n_subjects") > 0)
    )


def patient_documents_level(patients: DataFrame) -> Column:
    """Severe-risk level on rounded values: high, moderate or low."""
    return (
        F.when((F.col("time_below_54_pct") > 1) | (F.col("n_hypo_events") > 10), "high")
        .when(F.col("time_below_70_pct") >= T.tbr_goal_pct, "moderate")
        .otherwise("low")
    )


# DuckDB statements over the patient summary, which is itself computed from the export tables.
_P = as_cte(metrics.PATIENT_SUMMARY_SQL, "p")

_GOALS = """, g AS (SELECT p.*, CASE WHEN time_in_range_pct >= 70 THEN 1 ELSE 0 END AS tir_goal,
  CASE WHEN time_below_70_pct < 4 THEN 1 ELSE 0 END AS hypo_goal, CASE WHEN cv_pct < 36 THEN 1 ELSE 0 END AS cv_goal,
  CASE WHEN time_in_range_pct >= 70 AND time_below_70_pct < 4 AND cv_pct < 36 THEN 1 ELSE 0 END AS fully_controlled,
  n_readings / 288.0 AS days_observed, n_hypo_events / greatest(n_readings / 288.0, 1) AS hypo_events_per_day,
  CASE WHEN risk_tier = 'High' THEN 1 ELSE 0 END AS high_risk FROM p)
"""


def over_patients(body: str) -> str:
    """A DuckDB statement running ``body`` over ``p`` (patient summary) and ``g`` (with goal flags)."""
    return _P + _GOALS + body


GOAL_FLAGS_SQL = over_patients(
    "SELECT subject_id, tir_goal, hypo_goal, cv_goal, fully_controlled, days_observed, hypo_events_per_day, high_risk FROM g"
)

RISK_QUADRANT_SQL = over_patients(
    """SELECT subject_id, risk_tier, time_in_range_pct AS tir, cv_pct AS cv, time_in_range_pct >= 70 AS tir_ok,
       cv_pct < 36 AS cv_ok, avg(time_in_range_pct) OVER (PARTITION BY risk_tier) AS tier_mean_tir,
       avg(cv_pct) OVER (PARTITION BY risk_tier) AS tier_mean_cv FROM p"""
)

COHORT_KPIS_SQL = over_patients(
    """SELECT count(*) AS n_subjects, avg(time_in_range_pct) AS mean_tir,
       100.0 * count(*) FILTER (WHERE time_in_range_pct >= 70) / count(*) AS pct_tir_goal,
       100.0 * count(*) FILTER (WHERE time_below_70_pct < 4) / count(*) AS pct_hypo_goal,
       100.0 * count(*) FILTER (WHERE time_in_range_pct >= 70 AND time_below_70_pct < 4 AND cv_pct < 36) / count(*) AS pct_fully_controlled
FROM p HAVING count(*) > 0"""
)

COHORT_OVERVIEW_SQL = over_patients(
    """SELECT count(*) AS n_subjects,
       round_even(1000.0 * count(*) FILTER (WHERE meets_tir_goal = 'Yes') / count(*), 0) / 10 AS pct_meeting_tir,
       round_even(1000.0 * count(*) FILTER (WHERE meets_hypo_goal = 'Yes') / count(*), 0) / 10 AS pct_meeting_hypo_goal,
       round_even(sum(round_even(time_in_range_pct * 10, 0)) / count(*), 0) / 10 AS cohort_mean_tir,
       round_even(sum(round_even(cv_pct * 10, 0)) / count(cv_pct), 0) / 10 AS cohort_mean_cv,
       sum(n_hypo_events)::BIGINT AS cohort_total_hypo_events,
       count(*) FILTER (WHERE risk_tier = 'High') AS n_high_risk,
       count(*) FILTER (WHERE risk_tier = 'Moderate') AS n_moderate_risk,
       count(*) FILTER (WHERE risk_tier = 'Low') AS n_low_risk,
       round_even(sum(round_even(mean_glucose * 10, 0)) / count(*), 0) / 10 AS cohort_mean_glucose
FROM p HAVING count(*) > 0"""
)

_S = as_cte(metrics.SUBJECT_SUMMARY_SQL, "a_")

RISK_GOALS_MISSED_SQL = _S + """SELECT subject_id, CAST(m AS INTEGER) AS goals_missed,
       CASE WHEN m = 0 THEN 'Low' WHEN m = 1 THEN 'Moderate' ELSE 'High' END AS risk_level
FROM (SELECT subject_id, (CASE WHEN time_in_range >= 70 THEN 0 ELSE 1 END) + (CASE WHEN time_below_range < 4 THEN 0 ELSE 1 END)
             + (CASE WHEN cv_glucose < 36 THEN 0 ELSE 1 END) AS m FROM a_)"""

METRIC_GRADES_SQL = _S + """SELECT subject_id,
       CASE WHEN time_in_range >= 70 THEN 'good' WHEN time_in_range >= 50 THEN 'warn' ELSE 'bad' END AS tir_grade,
       CASE WHEN time_below_range < 4 THEN 'good' WHEN time_below_range < 10 THEN 'warn' ELSE 'bad' END AS tbr_grade,
       CASE WHEN cv_glucose < 36 THEN 'good' ELSE 'warn' END AS cv_grade
FROM a_"""

ZONE_STACK_SQL = as_cte(metrics.EDA_SUMMARY_SQL, "e") + """SELECT subject_id, below54_pct AS below54, tbr_pct - below54_pct AS low, tir_pct AS in_range,
       least(tar_pct, 100 - tir_pct) AS above FROM e"""


def cohort_attainment(eda: DataFrame) -> DataFrame:
    """One-row attainment roll-up of the exploratory summary; no row for an empty cohort.

    Subjects per exposure level and their shares, subjects below 90% data
    completeness, subjects meeting the time-in-range goal and their share, and
    the cohort mean and sample SD of time in range.
    """
    levels = [F.col("exposure") == lvl for lvl in ("High", "Moderate", "Low")]
    return (
        eda.agg(
            F.count(F.lit(1)).alias("n_subjects"),
            count_if(levels[0]).alias("n_high"),
            count_if(levels[1]).alias("n_moderate"),
            count_if(levels[2]).alias("n_low"),
            _share(levels[0]).alias("pct_high"),
            _share(levels[1]).alias("pct_moderate"),
            _share(levels[2]).alias("pct_low"),
            count_if(F.col("completeness_pct") < 90.0).alias("n_below_90_complete"),
            count_if(F.col("meets_tir")).alias("n_meets_tir"),
            _share(F.col("meets_tir")).alias("pct_meets_tir"),
            F.avg("tir_pct").alias("mean_tir"),
            F.stddev_samp("tir_pct").alias("sd_tir"),
        )
        .where(F.col("n_subjects") > 0)
    )


COHORT_ATTAINMENT_SQL = as_cte(metrics.EDA_SUMMARY_SQL, "e") + """SELECT * FROM (SELECT count(*) AS n_subjects,
  count_if(exposure = 'High') AS n_high, count_if(exposure = 'Moderate') AS n_moderate, count_if(exposure = 'Low') AS n_low,
  count_if(exposure = 'High') * 100.0 / count(*) AS pct_high, count_if(exposure = 'Moderate') * 100.0 / count(*) AS pct_moderate,
  count_if(exposure = 'Low') * 100.0 / count(*) AS pct_low, count_if(completeness_pct < 90) AS n_below_90_complete,
  count_if(meets_tir) AS n_meets_tir, count_if(meets_tir) * 100.0 / count(*) AS pct_meets_tir,
  avg(tir_pct) AS mean_tir, stddev_samp(tir_pct) AS sd_tir FROM e) WHERE n_subjects > 0"""


def rank_by_tir(eda: DataFrame) -> DataFrame:
    """Subjects ranked by time in range, highest first (ties by subject id), with the goal flag.

    Subjects without a time in range (no glucose) rank last.
    """
    from cgmspark.operators.sequence import number_rows

    ranked = number_rows(eda, [], [F.col("tir_pct").desc_nulls_last(), F.col("subject_id")], "tir_rank")
    return ranked.select(F.col("tir_rank").cast("int"), "subject_id", "tir_pct", "meets_tir", "exposure")


RANK_BY_TIR_SQL = as_cte(metrics.EDA_SUMMARY_SQL, "e") + """SELECT CAST(row_number() OVER (ORDER BY tir_pct DESC NULLS LAST,
  subject_id) AS INTEGER) AS tir_rank, subject_id, tir_pct, meets_tir, exposure FROM e"""


# Display labels of the statistical report: risk tier names, and the bands of time in range
# (below 70 / 70 to 100) and time below 70 mg/dL (below 4 / 4 and over), in percent.
RISK_LABELS = {"Low": "Low Risk", "Moderate": "Moderate Risk", "High": "High Risk"}
TIR_BAND_LABELS = ("Below ADA Goal (<70%)", "Meets ADA Goal (>=70%)")
TBR_BAND_LABELS = ("Safe (<4%)", "Unsafe (>=4%)")


def value_labels(patients: DataFrame) -> DataFrame:
    """Per-subject display labels for the risk tier and the time-in-range and time-below-range bands.

    A missing value, or a tier or percentage outside its label's domain, gets no label (null).
    """
    risk_map = F.create_map(*[F.lit(x) for kv in RISK_LABELS.items() for x in kv])
    tir, tbr = F.col("time_in_range_pct"), F.col("time_below_70_pct")
    return patients.select(
        "subject_id",
        "risk_tier",
        F.try_element_at(risk_map, F.col("risk_tier")).alias("risk_label"),
        tir.alias("time_in_range_pct"),
        F.when(tir < T.tir_goal_pct, TIR_BAND_LABELS[0])
        .when((tir >= T.tir_goal_pct) & (tir <= 100.0), TIR_BAND_LABELS[1])
        .alias("tir_band"),
        tbr.alias("time_below_70_pct"),
        F.when(tbr < T.tbr_goal_pct, TBR_BAND_LABELS[0]).when(tbr >= T.tbr_goal_pct, TBR_BAND_LABELS[1]).alias("tbr_band"),
    )


VALUE_LABELS_SQL = _P + """SELECT subject_id, risk_tier,
  CASE risk_tier WHEN 'Low' THEN 'Low Risk' WHEN 'Moderate' THEN 'Moderate Risk' WHEN 'High' THEN 'High Risk' END AS risk_label,
  time_in_range_pct,
  CASE WHEN time_in_range_pct < 70 THEN 'Below ADA Goal (<70%)'
       WHEN time_in_range_pct >= 70 AND time_in_range_pct <= 100 THEN 'Meets ADA Goal (>=70%)' END AS tir_band,
  time_below_70_pct,
  CASE WHEN time_below_70_pct < 4 THEN 'Safe (<4%)' WHEN time_below_70_pct >= 4 THEN 'Unsafe (>=4%)' END AS tbr_band
FROM p"""
