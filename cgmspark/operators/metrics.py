"""Per-subject glycaemic summaries and what-if range metrics.

Three null policies appear and are kept apart on purpose:

* *all rows* (``subject_summary``, ``window_stats``, ``zone_distribution``):
  percentages divide by every reading, so missing glucose lowers them;
* *valid rows* (``range_metrics``, ``patient_summary``, ``eda_summary``):
  percentages divide by readings that have glucose;
* *withheld* (``report_summary``): percentages are null when any reading of
  the subject lacks glucose.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cgmspark.constants import THRESHOLDS, ZONE_LABELS
from cgmspark.functions.columns import clinical_zone, count_if, pct, round_even
from cgmspark.operators.ingest import readings_cte
from cgmspark.operators.onsets import glucose_low, mark_onsets
from cgmspark.operators.sequence import DEFAULT_BLOCK_ROWS, number_rows
from cgmspark.operators.sizing import broadcast_if_small

T = THRESHOLDS


def _g() -> Column:
    return F.col("cgm")


def _in_range(g: Column, lower: float = T.low, upper: float = T.high) -> Column:
    return (g >= lower) & (g <= upper)


def _days_between(a: Column, b: Column) -> Column:
    """Whole 24-hour periods from ``a`` to ``b``."""
    return F.timestamp_diff("DAY", a, b)


# ---------------------------------------------------------------------------
# subject_summary: all-rows policy, unrounded.
# ---------------------------------------------------------------------------


def subject_summary(readings: DataFrame) -> DataFrame:
    """Record count, date span, glucose mean and spread, time in/below/above range over all rows, insulin and carb totals.

    One row per subject.  Percentages divide by all rows; sums skip nulls and
    are 0 when nothing is present.  One grouped aggregate, combined map-side.
    """
    g = _g()
    n = F.count(F.lit(1))
    agg = readings.groupBy("subject_id").agg(
        n.alias("n_records"),
        F.min("ts").alias("_t0"),
        F.max("ts").alias("_t1"),
        F.avg(g).alias("mean_glucose"),
        F.stddev_samp(g).alias("std_glucose"),
        pct(_in_range(g), n).alias("time_in_range"),
        pct(g < T.low, n).alias("time_below_range"),
        pct(g > T.high, n).alias("time_above_range"),
        F.coalesce(F.sum("bolus"), F.lit(0.0)).alias("total_bolus_insulin"),
        F.coalesce(F.sum("basal"), F.lit(0.0)).alias("total_basal_insulin"),
        F.coalesce(F.sum("carbs"), F.lit(0.0)).alias("total_carbs"),
        count_if(F.col("bolus") > 0).alias("n_bolus_events"),
        count_if(F.col("carbs") > 0).alias("n_meals"),
    )
    return agg.select(
        "subject_id",
        "n_records",
        F.date_format("_t0", "yyyy-MM-dd").alias("start_date"),
        F.date_format("_t1", "yyyy-MM-dd").alias("end_date"),
        (_days_between(F.col("_t0"), F.col("_t1")) + 1).alias("days_of_data"),
        "mean_glucose",
        "std_glucose",
        F.try_divide(F.col("std_glucose"), F.col("mean_glucose")).__mul__(100.0).alias("cv_glucose"),
        "time_in_range",
        "time_below_range",
        "time_above_range",
        "total_bolus_insulin",
        "total_basal_insulin",
        "total_carbs",
        "n_bolus_events",
        "n_meals",
    )


SUBJECT_SUMMARY_SQL = readings_cte(
    """SELECT subject_id, count(*) AS n_records,
       strftime(min(ts), '%Y-%m-%d') AS start_date, strftime(max(ts), '%Y-%m-%d') AS end_date,
       CAST(floor((epoch(max(ts)) - epoch(min(ts))) / 86400) AS BIGINT) + 1 AS days_of_data,
       avg(cgm) AS mean_glucose, stddev_samp(cgm) AS std_glucose, stddev_samp(cgm) / avg(cgm) * 100 AS cv_glucose,
       100.0 * count(*) FILTER (WHERE cgm >= 70 AND cgm <= 180) / count(*) AS time_in_range,
       100.0 * count(*) FILTER (WHERE cgm < 70) / count(*) AS time_below_range,
       100.0 * count(*) FILTER (WHERE cgm > 180) / count(*) AS time_above_range,
       coalesce(sum(bolus), 0) AS total_bolus_insulin, coalesce(sum(basal), 0) AS total_basal_insulin,
       coalesce(sum(carbs), 0) AS total_carbs,
       count(*) FILTER (WHERE bolus > 0) AS n_bolus_events, count(*) FILTER (WHERE carbs > 0) AS n_meals
FROM r GROUP BY subject_id"""
)


# ---------------------------------------------------------------------------
# detailed_stats: twelve labelled, formatted metrics per subject.
# ---------------------------------------------------------------------------


def _fmt(fmt: str, value: Column, digits: int) -> Column:
    """Format a rounded number; a null number prints as 'nan' in the same format."""
    nan_text = fmt.replace("%.1f", "nan").replace("%.0f", "nan").replace("%%", "%")
    return F.when(value.isNull(), F.lit(nan_text)).otherwise(F.format_string(fmt, round_even(value, digits)))


def detailed_stats(readings: DataFrame, summary: DataFrame | None = None) -> DataFrame:
    """The clinician statistics table: twelve (ordinal, metric, value) rows per subject, formatted with units."""
    if summary is None:
        summary = subject_summary(readings)
    medians = readings.groupBy("subject_id").agg(F.median("cgm").alias("median_glucose"))
    s = summary.join(medians, "subject_id")
    items = [
        ("Mean Glucose", _fmt("%.1f mg/dL", F.col("mean_glucose"), 1)),
        ("Median Glucose", _fmt("%.1f mg/dL", F.col("median_glucose"), 1)),
        ("Std Deviation", _fmt("%.1f mg/dL", F.col("std_glucose"), 1)),
        ("Coefficient of Variation", _fmt("%.1f%%", F.col("cv_glucose"), 1)),
        ("Time in Range (70-180)", _fmt("%.1f%%", F.col("time_in_range"), 1)),
        ("Time Below Range (<70)", _fmt("%.1f%%", F.col("time_below_range"), 1)),
        ("Time Above Range (>180)", _fmt("%.1f%%", F.col("time_above_range"), 1)),
        ("Total Insulin (Bolus)", _fmt("%.1f U", F.col("total_bolus_insulin"), 1)),
        ("Total Insulin (Basal)", _fmt("%.1f U", F.col("total_basal_insulin"), 1)),
        ("Total Carbohydrates", _fmt("%.0f g", F.col("total_carbs"), 0)),
        ("Number of Bolus Events", F.col("n_bolus_events").cast("string")),
        ("Number of Meals", F.col("n_meals").cast("string")),
    ]
    rows = F.array(
        *[
            F.struct(F.lit(i + 1).alias("ordinal"), F.lit(name).alias("metric"), value.alias("value"))
            for i, (name, value) in enumerate(items)
        ]
    )
    return s.select("subject_id", F.inline(rows))


# ---------------------------------------------------------------------------
# range_metrics / offset_metrics / scenario_metrics: valid-rows policy.
# ---------------------------------------------------------------------------


def check_bounds(lower: float, upper: float) -> None:
    """Target range bounds must satisfy 20 <= lower < upper <= 600."""
    if not (20 <= lower < upper <= 600):
        raise ValueError(f"invalid target range: need 20 <= lower < upper <= 600, got ({lower}, {upper})")


def _clamp_pct(c: Column) -> Column:
    return F.least(F.greatest(c, F.lit(0.0)), F.lit(100.0))


def range_metrics(readings: DataFrame, lower: float = T.low, upper: float = T.high) -> DataFrame:
    """Mean glucose and time in, below and above [lower, upper] per subject, over readings with glucose."""
    check_bounds(lower, upper)
    return offset_metrics(readings, 0.0, lower, upper).drop("offset_mgdl")


def offset_metrics(
    readings: DataFrame, offset_mgdl: float, lower: float = T.low, upper: float = T.high
) -> DataFrame:
    """Range metrics after adding a uniform sensor offset to every glucose reading (no clipping)."""
    check_bounds(lower, upper)
    g = F.col("cgm") + F.lit(float(offset_mgdl))
    v = readings.where(F.col("cgm").isNotNull())
    n = F.count(F.lit(1))
    return v.groupBy("subject_id").agg(
        F.lit(float(offset_mgdl)).alias("offset_mgdl"),
        F.avg(g).alias("mean_glucose"),
        _clamp_pct(pct(_in_range(g, lower, upper), n)).alias("tir"),
        _clamp_pct(pct(g < lower, n)).alias("tbr"),
        _clamp_pct(pct(g > upper, n)).alias("tar"),
    )


def range_metrics_sql(lower: float = T.low, upper: float = T.high, offset: float | None = None) -> str:
    """DuckDB reference statement for range_metrics (or offset_metrics when ``offset`` is given)."""
    o = 0.0 if offset is None else offset
    g = f"(cgm + {o!r})"
    echo = "" if offset is None else f"{o!r}::DOUBLE AS offset_mgdl, "
    return readings_cte(
        f"""SELECT subject_id, {echo}avg({g}) AS mean_glucose,
       100.0 * count(*) FILTER (WHERE {g} >= {lower!r} AND {g} <= {upper!r}) / count(*) AS tir,
       100.0 * count(*) FILTER (WHERE {g} < {lower!r}) / count(*) AS tbr,
       100.0 * count(*) FILTER (WHERE {g} > {upper!r}) / count(*) AS tar
FROM r WHERE cgm IS NOT NULL GROUP BY subject_id"""
    )


RANGE_METRICS_SQL = range_metrics_sql()


def valid_scenarios(scenarios: DataFrame) -> DataFrame:
    """Scenarios whose target range satisfies 20 <= lower < upper <= 600."""
    ok = (F.col("lower_mgdl") >= 20) & (F.col("lower_mgdl") < F.col("upper_mgdl")) & (F.col("upper_mgdl") <= 600)
    return scenarios.where(F.coalesce(ok, F.lit(False)))


def invalid_scenarios(scenarios: DataFrame) -> DataFrame:
    """Scenarios with invalid bounds, with the reason, for reporting."""
    ok = (F.col("lower_mgdl") >= 20) & (F.col("lower_mgdl") < F.col("upper_mgdl")) & (F.col("upper_mgdl") <= 600)
    return scenarios.where(~F.coalesce(ok, F.lit(False))).select(
        "scenario_id",
        "label",
        "lower_mgdl",
        "upper_mgdl",
        F.when(F.col("lower_mgdl") < 20, "lower below 20")
        .when(F.col("upper_mgdl") > 600, "upper above 600")
        .otherwise("lower not below upper")
        .alias("problem"),
    )


def glucose_value_counts(readings: DataFrame) -> DataFrame:
    """(subject_id, cgm, n): how often each glucose value occurs per subject.

    Sensor glucose takes few distinct values, so this table is orders of magnitude
    smaller than the readings and is the input for scenario grids.
    """
    return readings.where(F.col("cgm").isNotNull()).groupBy("subject_id", "cgm").agg(F.count(F.lit(1)).alias("n"))


def scenario_metrics(readings: DataFrame, scenarios: DataFrame) -> DataFrame:
    """Every subject under each valid what-if scenario's target range and sensor offset, in one pass.

    Readings are first reduced to per-subject glucose value counts; only that
    small table meets the (size-checked, broadcast) scenario grid.
    """
    counts = glucose_value_counts(readings)
    grid = broadcast_if_small(
        valid_scenarios(scenarios).select("scenario_id", "label", "lower_mgdl", "upper_mgdl", "offset_mgdl")
    )
    g = F.col("cgm") + F.col("offset_mgdl")
    n = F.col("n")
    total = F.sum(n)

    def share(cond: Column) -> Column:
        return _clamp_pct(F.sum(F.when(cond, n).otherwise(0)) * 100.0 / total)

    return (
        counts.crossJoin(grid)
        .groupBy("subject_id", "scenario_id", "label")
        .agg(
            (F.sum(g * n) / total).alias("mean_glucose"),
            share((g >= F.col("lower_mgdl")) & (g <= F.col("upper_mgdl"))).alias("tir"),
            share(g < F.col("lower_mgdl")).alias("tbr"),
            share(g > F.col("upper_mgdl")).alias("tar"),
        )
    )


SCENARIO_METRICS_SQL = readings_cte(
    """SELECT r.subject_id, s.scenario_id, s.label, avg(r.cgm + s.offset_mgdl) AS mean_glucose,
       100.0 * count(*) FILTER (WHERE r.cgm + s.offset_mgdl >= s.lower_mgdl AND r.cgm + s.offset_mgdl <= s.upper_mgdl) / count(*) AS tir,
       100.0 * count(*) FILTER (WHERE r.cgm + s.offset_mgdl < s.lower_mgdl) / count(*) AS tbr,
       100.0 * count(*) FILTER (WHERE r.cgm + s.offset_mgdl > s.upper_mgdl) / count(*) AS tar
FROM r CROSS JOIN scenarios s
WHERE r.cgm IS NOT NULL AND s.lower_mgdl >= 20 AND s.lower_mgdl < s.upper_mgdl AND s.upper_mgdl <= 600
GROUP BY r.subject_id, s.scenario_id, s.label"""
)


# ---------------------------------------------------------------------------
# window_stats: the first n_days calendar dates of each subject.
# ---------------------------------------------------------------------------


def window_stats(readings: DataFrame, n_days: int = 4) -> DataFrame:
    """Glucose statistics for each subject's first ``n_days`` calendar dates of data."""
    starts = readings.groupBy("subject_id").agg(F.to_date(F.min("ts")).alias("start_date")).where(
        F.col("start_date").isNotNull()
    )
    starts = starts.withColumn("end_date", F.date_add("start_date", n_days - 1))
    d = F.to_date("ts")
    joined = readings.join(broadcast_if_small(starts), "subject_id").where(
        (d >= F.col("start_date")) & (d <= F.col("end_date"))
    )
    n = F.count(F.lit(1))
    return joined.groupBy("subject_id", "start_date", "end_date").agg(
        n.alias("n_rows"),
        F.avg("cgm").alias("mean_glucose"),
        pct(_in_range(F.col("cgm")), n).alias("tir"),
    )


def date_range_stats(readings: DataFrame, start_date: str, end_date: str) -> DataFrame:
    """Rows, mean glucose and time in range of every subject between two dates, both included.

    Subjects without readings in the range have 0 rows and nulls; readings without a time are in no range.
    """
    inside = F.coalesce(F.to_date("ts").between(F.lit(start_date).cast("date"), F.lit(end_date).cast("date")), F.lit(False))
    n = count_if(inside)
    return readings.groupBy("subject_id").agg(
        n.alias("n_rows"),
        F.avg(F.when(inside, F.col("cgm"))).alias("mean_glucose"),
        F.try_divide(count_if(inside & _in_range(F.col("cgm"))) * 100.0, n).alias("tir"),
    )


WINDOW_STATS_SQL = readings_cte(
    """, s AS (SELECT subject_id, CAST(min(ts) AS DATE) AS start_date FROM r GROUP BY subject_id HAVING min(ts) IS NOT NULL)
SELECT r.subject_id, s.start_date, CAST(s.start_date + INTERVAL 3 DAY AS DATE) AS end_date, count(*) AS n_rows,
       avg(cgm) AS mean_glucose, 100.0 * count(*) FILTER (WHERE cgm >= 70 AND cgm <= 180) / count(*) AS tir
FROM r JOIN s USING (subject_id)
WHERE CAST(r.ts AS DATE) BETWEEN s.start_date AND CAST(s.start_date + INTERVAL 3 DAY AS DATE)
GROUP BY r.subject_id, s.start_date"""
)


# ---------------------------------------------------------------------------
# patient_summary / eda_summary: valid-rows policy with low-glucose onsets.
# ---------------------------------------------------------------------------


def _valid_with_onsets(readings: DataFrame, block_rows: int) -> DataFrame:
    valid = readings.where(F.col("cgm").isNotNull()).select("subject_id", "seq", "ts", "cgm")
    return mark_onsets(valid, glucose_low(), block_rows)


def _valid_stats(marked: DataFrame, extra: list[Column] | None = None) -> DataFrame:
    g = _g()
    n = F.count(F.lit(1))
    return marked.groupBy("subject_id").agg(
        n.alias("n_readings"),
        F.avg(g).alias("mean_glucose"),
        F.stddev_samp(g).alias("std_glucose"),
        pct(_in_range(g), n).alias("tir"),
        pct(g < T.low, n).alias("tbr"),
        pct(g > T.high, n).alias("tar"),
        pct(g < T.severe_low, n).alias("below54"),
        pct(g > T.severe_high, n).alias("above250"),
        count_if(F.col("onset")).alias("n_hypo_events"),
        F.min(g).alias("min_glucose"),
        F.max(g).alias("max_glucose"),
        *(extra or []),
    )


def _round1(c: Column) -> Column:
    return round_even(c, 1)


def risk_tier(tbr: Column, n_episodes: Column, tir: Column | None) -> Column:
    """'High' if TBR > 4 or episodes > 15; else 'Moderate' if TIR < 70 (when given) or TBR > 2; else 'Low'."""
    moderate = tbr > 2 if tir is None else (tir < T.tir_goal_pct) | (tbr > 2)
    return F.when((tbr > 4) | (n_episodes > 15), "High").when(moderate, "Moderate").otherwise("Low")


def patient_summary(readings: DataFrame, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """The cohort extract of per-subject glycaemic control, rounded to 1 dp.

    Percentages are over readings with glucose; ``n_hypo_events`` counts low
    onsets among those readings in sequence order.  Risk tier and goals come
    from unrounded values.
    """
    s = _valid_stats(_valid_with_onsets(readings, block_rows))
    cv = F.try_divide(F.col("std_glucose"), F.col("mean_glucose")) * 100.0
    r1 = _round1
    return s.select(
        "subject_id",
        "n_readings",
        r1(F.col("mean_glucose")).alias("mean_glucose"),
        r1(F.col("std_glucose")).alias("std_glucose"),
        r1(cv).alias("cv_pct"),
        r1(F.col("tir")).alias("time_in_range_pct"),
        r1(F.col("tbr")).alias("time_below_70_pct"),
        r1(F.col("tar")).alias("time_above_180_pct"),
        r1(F.col("below54")).alias("time_below_54_pct"),
        r1(F.col("above250")).alias("time_above_250_pct"),
        "n_hypo_events",
        r1(F.col("min_glucose")).alias("min_glucose"),
        r1(F.col("max_glucose")).alias("max_glucose"),
        risk_tier(F.col("tbr"), F.col("n_hypo_events"), F.col("tir")).alias("risk_tier"),
        F.when(F.col("tir") >= T.tir_goal_pct, "Yes").otherwise("No").alias("meets_tir_goal"),
        F.when(F.col("tbr") < T.tbr_goal_pct, "Yes").otherwise("No").alias("meets_hypo_goal"),
    )


_ONSETS_V_SQL = """, v AS (
  SELECT *, cgm < 70 AS is_low, lag(cgm < 70) OVER (PARTITION BY subject_id ORDER BY seq) AS prev_low
  FROM r WHERE cgm IS NOT NULL
), s AS (
  SELECT subject_id, count(*) AS n, avg(cgm) AS mean, stddev_samp(cgm) AS sd,
         100.0 * count(*) FILTER (WHERE cgm >= 70 AND cgm <= 180) / count(*) AS tir,
         100.0 * count(*) FILTER (WHERE cgm < 70) / count(*) AS tbr,
         100.0 * count(*) FILTER (WHERE cgm > 180) / count(*) AS tar,
         100.0 * count(*) FILTER (WHERE cgm < 54) / count(*) AS b54,
         100.0 * count(*) FILTER (WHERE cgm > 250) / count(*) AS a250,
         count(*) FILTER (WHERE is_low AND prev_low = false) AS onsets,
         min(cgm) AS lo, max(cgm) AS hi, quantile_cont(cgm, 0.5) AS med
  FROM v GROUP BY subject_id
)"""

PATIENT_SUMMARY_SQL = readings_cte(
    _ONSETS_V_SQL
    + """
SELECT subject_id, n AS n_readings, round_even(mean * 10, 0) / 10 AS mean_glucose, round_even(sd * 10, 0) / 10 AS std_glucose,
       round_even(sd / mean * 100 * 10, 0) / 10 AS cv_pct, round_even(tir * 10, 0) / 10 AS time_in_range_pct,
       round_even(tbr * 10, 0) / 10 AS time_below_70_pct, round_even(tar * 10, 0) / 10 AS time_above_180_pct,
       round_even(b54 * 10, 0) / 10 AS time_below_54_pct, round_even(a250 * 10, 0) / 10 AS time_above_250_pct,
       onsets AS n_hypo_events, lo AS min_glucose, hi AS max_glucose,
       CASE WHEN tbr > 4 OR onsets > 15 THEN 'High' WHEN tir < 70 OR tbr > 2 THEN 'Moderate' ELSE 'Low' END AS risk_tier,
       CASE WHEN tir >= 70 THEN 'Yes' ELSE 'No' END AS meets_tir_goal,
       CASE WHEN tbr < 4 THEN 'Yes' ELSE 'No' END AS meets_hypo_goal
FROM s"""
)


def eda_summary(readings: DataFrame, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Exploratory per-subject summary: unrounded valid-row metrics plus median, days, completeness and exposure."""
    s = _valid_stats(_valid_with_onsets(readings, block_rows), [F.median("cgm").alias("median_glucose")])
    span = readings.groupBy("subject_id").agg(_days_between(F.min("ts"), F.max("ts")).alias("days"))
    j = s.join(span, "subject_id")
    tbr = F.col("tbr")
    return j.select(
        "subject_id",
        "n_readings",
        "mean_glucose",
        "median_glucose",
        "std_glucose",
        (F.try_divide(F.col("std_glucose"), F.col("mean_glucose")) * 100.0).alias("cv_pct"),
        F.col("tir").alias("tir_pct"),
        F.col("tbr").alias("tbr_pct"),
        F.col("tar").alias("tar_pct"),
        F.col("below54").alias("below54_pct"),
        "n_hypo_events",
        "days",
        (F.col("n_readings") / F.greatest(F.coalesce(F.col("days"), F.lit(0)) * T.readings_per_day, F.lit(1)) * 100.0)
        .alias("completeness_pct"),
        (F.col("tir") >= T.tir_goal_pct).alias("meets_tir"),
        risk_tier(tbr, F.col("n_hypo_events"), None).alias("exposure"),
    )


EDA_SUMMARY_SQL = readings_cte(
    _ONSETS_V_SQL
    + """, d AS (SELECT subject_id, CAST(floor((epoch(max(ts)) - epoch(min(ts))) / 86400) AS BIGINT) AS days FROM r GROUP BY subject_id)
SELECT subject_id, n AS n_readings, mean AS mean_glucose, med AS median_glucose, sd AS std_glucose,
       sd / mean * 100 AS cv_pct, tir AS tir_pct, tbr AS tbr_pct, tar AS tar_pct, b54 AS below54_pct,
       onsets AS n_hypo_events, days, n / greatest(coalesce(days, 0) * 288, 1) * 100 AS completeness_pct,
       tir >= 70 AS meets_tir,
       CASE WHEN tbr > 4 OR onsets > 15 THEN 'High' WHEN tbr > 2 THEN 'Moderate' ELSE 'Low' END AS exposure
FROM s JOIN d USING (subject_id)"""
)


# ---------------------------------------------------------------------------
# report_summary: withheld policy, with a skew-safe global rank.
# ---------------------------------------------------------------------------


def report_summary(readings: DataFrame) -> DataFrame:
    """The printed report's subject table; tir and tbr are withheld (null) for subjects with any missing glucose."""
    g = _g()
    n = F.count(F.lit(1))
    complete = F.count("cgm") == n
    s = readings.groupBy("subject_id").agg(
        n.alias("n"),
        F.avg(g).alias("mean_glucose"),
        (F.try_divide(F.stddev_samp(g), F.avg(g)) * 100.0).alias("cv_pct"),
        F.when(complete, pct(_in_range(g), n)).alias("tir"),
        F.when(complete, pct(g < T.low, n)).alias("tbr"),
    )
    ranked = number_rows(s, [], [F.col("tir").desc_nulls_last(), F.col("subject_id")], "rank_tir")
    return ranked.withColumn("rank_tir", F.col("rank_tir").cast("int"))


REPORT_SUMMARY_SQL = readings_cte(
    """, s AS (
  SELECT subject_id, count(*) AS n, avg(cgm) AS mean_glucose, stddev_samp(cgm) / avg(cgm) * 100 AS cv_pct,
         CASE WHEN count(cgm) = count(*) THEN 100.0 * count(*) FILTER (WHERE cgm >= 70 AND cgm <= 180) / count(*) END AS tir,
         CASE WHEN count(cgm) = count(*) THEN 100.0 * count(*) FILTER (WHERE cgm < 70) / count(*) END AS tbr
  FROM r GROUP BY subject_id)
SELECT *, CAST(row_number() OVER (ORDER BY tir DESC NULLS LAST, subject_id) AS INTEGER) AS rank_tir FROM s"""
)


# ---------------------------------------------------------------------------
# Zone tables.
# ---------------------------------------------------------------------------


def zone_distribution(readings: DataFrame) -> DataFrame:
    """Five rows per subject: readings and percentage of all readings in each clinical zone (empty zones give 0)."""
    zone = clinical_zone("cgm")
    n = F.count(F.lit(1))
    counts = readings.groupBy("subject_id").agg(
        n.alias("_total"), *[count_if(zone == z).alias(f"_z{i}") for i, z in enumerate(ZONE_LABELS)]
    )
    rows = F.array(
        *[
            F.struct(
                F.lit(z).alias("zone"),
                F.col(f"_z{i}").alias("n"),
                (F.col(f"_z{i}") * 100.0 / F.col("_total")).alias("pct"),
            )
            for i, z in enumerate(ZONE_LABELS)
        ]
    )
    return counts.select("subject_id", F.inline(rows))


_ZONE_CASE = """CASE WHEN cgm IS NULL THEN NULL WHEN cgm < 54 THEN 'Severe Hypo (<54)' WHEN cgm < 70 THEN 'Hypo (54-70)'
     WHEN cgm <= 180 THEN 'In Range (70-180)' WHEN cgm <= 250 THEN 'Hyper (180-250)' ELSE 'Severe Hyper (>250)' END"""

ZONE_DISTRIBUTION_SQL = readings_cte(
    f""", z(zone) AS (VALUES ('Severe Hypo (<54)'), ('Hypo (54-70)'), ('In Range (70-180)'), ('Hyper (180-250)'), ('Severe Hyper (>250)')),
t AS (SELECT subject_id, count(*) AS total FROM r GROUP BY subject_id),
c AS (SELECT subject_id, {_ZONE_CASE} AS zone, count(*) AS n FROM r GROUP BY ALL)
SELECT t.subject_id, z.zone, coalesce(c.n, 0) AS n, 100.0 * coalesce(c.n, 0) / t.total AS pct
FROM t CROSS JOIN z LEFT JOIN c ON c.subject_id = t.subject_id AND c.zone = z.zone"""
)


def zone_share(readings: DataFrame) -> DataFrame:
    """Count and within-subject share of readings below, in and above range (missing glucose falls in 'In range')."""
    g = _g()
    band = F.when(g < T.low, "Below range").when(g > T.high, "Above range").otherwise("In range")
    counts = readings.groupBy("subject_id", band.alias("band")).agg(F.count(F.lit(1)).alias("n"))
    totals = readings.groupBy("subject_id").agg(F.count(F.lit(1)).alias("_total"))
    return counts.join(totals, "subject_id").select(
        "subject_id", "band", "n", (F.col("n") / F.col("_total")).alias("share")
    )


ZONE_SHARE_SQL = readings_cte(
    """, b AS (SELECT subject_id, CASE WHEN cgm < 70 THEN 'Below range' WHEN cgm > 180 THEN 'Above range' ELSE 'In range' END AS band FROM r)
SELECT subject_id, band, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY subject_id) AS share
FROM b GROUP BY subject_id, band"""
)


def zone_counts(timeseries: DataFrame) -> DataFrame:
    """Readings by subject and clinical zone (zones with no readings are absent), from the time-series extract."""
    return timeseries.groupBy("subject_id", "glucose_zone").agg(F.count(F.lit(1)).alias("n"))


ZONE_COUNTS_SQL = readings_cte(
    f"""SELECT subject_id, {_ZONE_CASE} AS glucose_zone, count(*) AS n FROM r
WHERE cgm IS NOT NULL AND ts IS NOT NULL GROUP BY ALL"""
)
