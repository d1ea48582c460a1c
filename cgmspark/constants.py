"""Clinical cut points, consensus goals and file-format constants."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Thresholds:
    """Glucose cut points (mg/dL), consensus goals and sampling cadence."""

    severe_low: float = 54.0
    low: float = 70.0
    high: float = 180.0
    severe_high: float = 250.0
    tir_goal_pct: float = 70.0
    tbr_goal_pct: float = 4.0
    cv_goal_pct: float = 36.0
    minutes_per_reading: int = 5
    readings_per_day: int = 288


THRESHOLDS = Thresholds()

# Required CSV columns of a pump export, in the export's canonical order.
REQUIRED_COLUMNS = (
    "EventDateTime",
    "DeviceMode",
    "BolusType",
    "Basal",
    "CorrectionDelivered",
    "TotalBolusInsulinDelivered",
    "FoodDelivered",
    "CarbSize",
    "CGM",
)

# Header name some exports use instead of "CGM".
CGM_ALIAS = "Readings (CGM / BGM)"

# Clinical zone labels, lowest to highest, and the matching interpretation codes.
ZONE_LABELS = (
    "Severe Hypo (<54)",
    "Hypo (54-70)",
    "In Range (70-180)",
    "Hyper (180-250)",
    "Severe Hyper (>250)",
)
ZONE_CODES = ("LL", "L", "N", "H", "HH")

# Loader bins (right-closed), lowest to highest.
ZONE_BINS = ("severe_hypo", "hypo", "in_range", "hyper", "severe_hyper")

# mg/dL to mmol/L factor used for FHIR glucose values.
MGDL_TO_MMOLL = 0.0555174

# Columns of the published readings table, in order.
READINGS_COLUMNS = (
    "subject_id",
    "seq",
    "file_id",
    "line_no",
    "ts",
    "device_mode",
    "bolus_type",
    "basal",
    "correction",
    "bolus",
    "food",
    "carbs",
    "cgm",
)

# Raw export_rows column for each parsed readings column.
RAW_VALUE_COLUMNS = {
    "device_mode": "device_mode",
    "bolus_type": "bolus_type",
    "basal": "basal",
    "correction": "correction_delivered",
    "bolus": "total_bolus_insulin_delivered",
    "food": "food_delivered",
    "carbs": "carb_size",
    "cgm": "cgm",
}
