"""Readings that count once: without repeated lines, overlapping re-exports and readings without a time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cgmspark.operators.ingest import readings_cte
from cgmspark.operators.sequence import number_rows

# Two readings are copies when all of these agree, null with null.
VALUES = ["subject_id", "ts", "device_mode", "bolus_type", "basal", "correction", "bolus", "food", "carbs", "cgm"]
COLUMNS = ["subject_id", "seq", "file_id", "line_no", *VALUES[1:], "n_copies"]


def distinct_readings(readings: DataFrame, order: str = "seq") -> DataFrame:
    """One row per set of copies with a time: the copy that comes first by ``order``, and ``n_copies``."""
    first = F.min(F.struct(order, "file_id", "line_no")).alias("first")
    timed = readings.where("ts is not null").groupBy(*VALUES).agg(first, F.count(F.lit(1)).alias("n_copies"))
    return timed.select(*VALUES, *[F.col(f"first.{c}").alias(c) for c in dict.fromkeys((order, "file_id", "line_no"))], "n_copies")


def clean_readings(readings: DataFrame) -> DataFrame:
    """The readings without copies, numbered again from 1 for each subject in their old order."""
    kept = distinct_readings(readings).withColumnRenamed("seq", "_old")
    return number_rows(kept, ["subject_id"], [F.col("_old")], "seq").select(*COLUMNS)


def removed_copies(cleaned: DataFrame) -> DataFrame:
    """How many copies of readings each subject had."""
    return cleaned.groupBy("subject_id").agg(F.sum(F.col("n_copies") - 1).alias("n_removed")).where("n_removed > 0")


CLEAN_CTE = """, k AS (
  SELECT subject_id, ts, device_mode, bolus_type, basal, correction, bolus, food, carbs, cgm, min(seq) AS old,
         arg_min(file_id, seq) AS file_id, arg_min(line_no, seq) AS line_no, count(*) AS n_copies
  FROM r WHERE ts IS NOT NULL GROUP BY subject_id, ts, device_mode, bolus_type, basal, correction, bolus, food, carbs, cgm),
c AS (SELECT subject_id, row_number() OVER (PARTITION BY subject_id ORDER BY old) AS seq, file_id, line_no, ts, device_mode,
             bolus_type, basal, correction, bolus, food, carbs, cgm, n_copies FROM k)
"""

CLEAN_READINGS_SQL = readings_cte(CLEAN_CTE + "SELECT * FROM c")
