"""Reading-level projections: zones, flags, therapy events and dashboard time series.

All of these are narrow projections or filters of the readings table; they
run in a single map stage with no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cgmspark.constants import THRESHOLDS
from cgmspark.functions.columns import (
    clinical_zone,
    clinical_zone_no,
    flag,
    interpretation_code,
    loader_zone,
)
from cgmspark.operators.ingest import readings_cte

T = THRESHOLDS


def reading_zones(readings: DataFrame) -> DataFrame:
    """Every reading with its right-closed loader bin, clinical zone label and interpretation code."""
    return readings.select(
        "file_id",
        "line_no",
        "subject_id",
        "cgm",
        loader_zone("cgm").alias("zone_bin"),
        clinical_zone("cgm").alias("zone_label"),
        interpretation_code("cgm").alias("code"),
    )


_LABEL = """CASE WHEN cgm IS NULL THEN NULL WHEN cgm < 54 THEN 'Severe Hypo (<54)' WHEN cgm < 70 THEN 'Hypo (54-70)'
     WHEN cgm <= 180 THEN 'In Range (70-180)' WHEN cgm <= 250 THEN 'Hyper (180-250)' ELSE 'Severe Hyper (>250)' END"""

READING_ZONES_SQL = readings_cte(
    f"""SELECT file_id, line_no, subject_id, cgm,
       CASE WHEN cgm IS NULL OR cgm <= 0 THEN NULL WHEN cgm <= 54 THEN 'severe_hypo' WHEN cgm <= 70 THEN 'hypo'
            WHEN cgm <= 180 THEN 'in_range' WHEN cgm <= 250 THEN 'hyper' ELSE 'severe_hyper' END AS zone_bin,
       {_LABEL} AS zone_label,
       CASE WHEN cgm IS NULL THEN NULL WHEN cgm < 54 THEN 'LL' WHEN cgm < 70 THEN 'L' WHEN cgm <= 180 THEN 'N'
            WHEN cgm <= 250 THEN 'H' ELSE 'HH' END AS code
FROM r"""
)


def reading_flags(readings: DataFrame) -> DataFrame:
    """Per-reading 0/1 flags for low, high and in-range glucose and for bolus and meal events (null gives 0)."""
    g = F.col("cgm")
    return readings.select(
        "file_id",
        "line_no",
        "subject_id",
        flag(g < T.low).alias("is_hypoglycemic"),
        flag(g > T.high).alias("is_hyperglycemic"),
        flag((g >= T.low) & (g <= T.high)).alias("in_target_range"),
        flag(F.col("bolus") > 0).alias("has_bolus"),
        flag(F.col("carbs") > 0).alias("has_carbs"),
    )


READING_FLAGS_SQL = readings_cte(
    """SELECT file_id, line_no, subject_id,
       CASE WHEN cgm < 70 THEN 1 ELSE 0 END AS is_hypoglycemic,
       CASE WHEN cgm > 180 THEN 1 ELSE 0 END AS is_hyperglycemic,
       CASE WHEN cgm >= 70 AND cgm <= 180 THEN 1 ELSE 0 END AS in_target_range,
       CASE WHEN bolus > 0 THEN 1 ELSE 0 END AS has_bolus,
       CASE WHEN carbs > 0 THEN 1 ELSE 0 END AS has_carbs
FROM r"""
)


def therapy_events(readings: DataFrame) -> DataFrame:
    """Insulin boluses with their dose and meals with their carbohydrate, as one event list."""
    base = ["file_id", "line_no"]
    bolus = readings.where(F.col("bolus") > 0).select(
        *base, F.lit("bolus").alias("event_kind"), "subject_id", "ts", F.col("bolus").alias("amount")
    )
    meals = readings.where(F.col("carbs") > 0).select(
        *base, F.lit("meal").alias("event_kind"), "subject_id", "ts", F.col("carbs").alias("amount")
    )
    return bolus.unionByName(meals)


THERAPY_EVENTS_SQL = readings_cte(
    """SELECT file_id, line_no, 'bolus' AS event_kind, subject_id, ts, bolus AS amount FROM r WHERE bolus > 0
UNION ALL
SELECT file_id, line_no, 'meal' AS event_kind, subject_id, ts, carbs AS amount FROM r WHERE carbs > 0"""
)


def timeseries_extract(readings: DataFrame) -> DataFrame:
    """The long dashboard extract: readings with glucose and time, clinical zone, hour and weekday name."""
    return readings.where(F.col("cgm").isNotNull() & F.col("ts").isNotNull()).select(
        "file_id",
        "line_no",
        "subject_id",
        F.col("ts").alias("datetime"),
        F.col("cgm").alias("glucose"),
        clinical_zone("cgm").alias("glucose_zone"),
        F.hour("ts").alias("hour_of_day"),
        F.date_format("ts", "EEEE").alias("day_of_week"),
    )


TIMESERIES_EXTRACT_SQL = readings_cte(
    f"""SELECT file_id, line_no, subject_id, ts AS datetime, cgm AS glucose, {_LABEL} AS glucose_zone,
       CAST(hour(ts) AS INTEGER) AS hour_of_day, dayname(ts) AS day_of_week
FROM r WHERE cgm IS NOT NULL AND ts IS NOT NULL"""
)


def subject_panel(readings: DataFrame, subjects: Iterable[int] | None = None) -> DataFrame:
    """Time-series rows for the listed subjects (every subject when none are listed), with numbered zone labels
    for ordered display."""
    if subjects is not None:
        readings = readings.where(F.col("subject_id").isin(sorted({int(s) for s in subjects})))
    ts = timeseries_extract(readings)
    zone_no = clinical_zone_no("glucose")
    return ts.select(
        "file_id",
        "line_no",
        "subject_id",
        "datetime",
        "glucose",
        zone_no.alias("zone_no"),
        F.concat(zone_no.cast("string"), F.lit(". "), F.col("glucose_zone")).alias("zone_display"),
    )


def subject_panel_sql(subjects: Iterable[int] | None = None) -> str:
    chosen = "" if subjects is None else " AND subject_id IN (" + ", ".join(str(int(s)) for s in sorted(set(subjects))) + ")"
    zone_no = """CASE WHEN cgm < 54 THEN 1 WHEN cgm < 70 THEN 2 WHEN cgm <= 180 THEN 3 WHEN cgm <= 250 THEN 4 ELSE 5 END"""
    return readings_cte(
        f"""SELECT file_id, line_no, subject_id, ts AS datetime, cgm AS glucose, {zone_no} AS zone_no,
       CAST({zone_no} AS VARCHAR) || '. ' || {_LABEL} AS zone_display
FROM r WHERE cgm IS NOT NULL AND ts IS NOT NULL{chosen}"""
    )
