"""Export validation and ingest: from raw export lines to the typed readings table.

The readings table ``R`` has one row per data line of an accepted export file:
``subject_id, seq, file_id, line_no, ts, device_mode, bolus_type, basal,
correction, bolus, food, carbs, cgm``.  ``seq`` numbers each subject's rows
from 1 by ``ts`` (nulls last), ``file_id``, ``line_no``; every sequence-based
result downstream orders by it.

A file is accepted when its folder names a subject, its name ends in ``.csv``,
its header holds all nine required columns (``Readings (CGM / BGM)`` counting
as ``CGM``) and at least one of its lines has a parseable glucose value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cgmspark.constants import CGM_ALIAS, RAW_VALUE_COLUMNS, READINGS_COLUMNS, REQUIRED_COLUMNS
from cgmspark.functions.columns import (
    count_if,
    parse_number,
    parse_text,
    parse_timestamp,
    subject_from_folder,
)
from cgmspark.operators.sequence import BLOCK, number_in_blocks
from cgmspark.operators.sizing import broadcast_if_small


def _required() -> Column:
    return F.array(*[F.lit(c) for c in REQUIRED_COLUMNS])


def header_fields(header: str | Column = "header") -> Column:
    """The header line split on commas, each name trimmed."""
    h = F.col(header) if isinstance(header, str) else header
    return F.transform(F.split(h, ","), lambda x: F.trim(x))


def is_csv_name(name: str | Column = "file_name") -> Column:
    n = F.col(name) if isinstance(name, str) else name
    return F.lower(n).endswith(".csv")


def discover_subjects(files: DataFrame) -> DataFrame:
    """Subjects named by export folders, with how many ``.csv`` files each holds.

    Columns: subject_id, n_files.  Folders that do not read 'Subject <n>' are skipped.
    """
    return (
        files.select(subject_from_folder("subject_folder").alias("subject_id"), is_csv_name().alias("is_csv"))
        .where(F.col("subject_id").isNotNull())
        .groupBy("subject_id")
        .agg(count_if(F.col("is_csv")).alias("n_files"))
    )


def file_line_stats(rows: DataFrame) -> DataFrame:
    """Per file: number of data lines and number with a parseable glucose value.

    Reads only ``file_id`` and ``cgm``; the aggregate is combined map-side, so the
    shuffle carries one row per file and task.
    """
    return rows.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(parse_number("cgm")).alias("n_cgm"),
    )


def file_validation(files: DataFrame, rows: DataFrame) -> DataFrame:
    """Check every export file and say whether it is accepted, repairable or rejected.

    Columns: file_id, subject_id, status, reason, missing.  Checks run in order and
    the first failure is the reason: bad_folder, not_csv, missing_columns, no_rows,
    no_cgm.  'repairable' files carry the glucose alias instead of 'CGM'.
    """
    fields = header_fields()
    has_cgm = F.array_contains(fields, "CGM")
    has_alias = F.array_contains(fields, CGM_ALIAS)
    present = F.when(has_alias, F.array_union(fields, F.array(F.lit("CGM")))).otherwise(fields)
    stats = file_line_stats(rows)
    checked = (
        files.select(
            "file_id",
            subject_from_folder("subject_folder").alias("subject_id"),
            is_csv_name().alias("_csv"),
            F.array_sort(F.array_except(_required(), present)).alias("missing"),
            (has_alias & ~has_cgm).alias("_alias"),
        )
        .join(stats, "file_id", "left")
    )
    n_rows = F.coalesce(F.col("n_rows"), F.lit(0))
    n_cgm = F.coalesce(F.col("n_cgm"), F.lit(0))
    reason = (
        F.when(F.col("subject_id").isNull(), "bad_folder")
        .when(~F.col("_csv"), "not_csv")
        .when(F.size("missing") > 0, "missing_columns")
        .when(n_rows == 0, "no_rows")
        .when(n_cgm == 0, "no_cgm")
    )
    status = F.when(reason.isNotNull(), "rejected").when(F.col("_alias"), "repairable").otherwise("accepted")
    return checked.select(
        "file_id",
        "subject_id",
        status.alias("status"),
        reason.alias("reason"),
        F.col("missing"),
    )


def repair_headers(files: DataFrame, rows: DataFrame) -> DataFrame:
    """New headers for files that call glucose 'Readings (CGM / BGM)'.

    Columns: file_id, subject_id, new_header, n_rows.  Only 'repairable' files give a
    row; the alias field becomes 'CGM' and every other field and the order stay.
    """
    checks = file_validation(files, rows).where(F.col("status") == "repairable")
    renamed = F.array_join(
        F.transform(F.split("header", ","), lambda x: F.when(F.trim(x) == CGM_ALIAS, F.lit("CGM")).otherwise(x)),
        ",",
    )
    stats = file_line_stats(rows)
    return (
        checks.join(files.select("file_id", "header"), "file_id")
        .join(stats, "file_id", "left")
        .select(
            "file_id",
            "subject_id",
            renamed.alias("new_header"),
            F.coalesce(F.col("n_rows"), F.lit(0)).cast("bigint").alias("n_rows"),
        )
    )


def parse_rows(rows: DataFrame) -> DataFrame:
    """Parse the raw text fields of export lines into typed reading columns."""
    cols = [F.col("file_id"), F.col("line_no"), parse_timestamp("event_date_time").alias("ts")]
    for out, raw in RAW_VALUE_COLUMNS.items():
        if out in ("device_mode", "bolus_type"):
            cols.append(parse_text(raw).alias(out))
        else:
            cols.append(parse_number(raw).alias(out))
    return rows.select(*cols)


def reading_order() -> list[Column]:
    """Order of a subject's readings: time (nulls last), then file and line."""
    return [F.col("ts").asc_nulls_last(), F.col("file_id"), F.col("line_no")]


def build_readings(files: DataFrame, rows: DataFrame, accepted: DataFrame | None = None) -> DataFrame:
    """The typed, numbered readings table for all accepted export files.

    Each line of an accepted file gives one row; repeated lines are kept.  The
    accepted-file table (file_id, subject_id) is broadcast after a size check,
    so the large line table is not shuffled for the join; ``seq`` is then
    counted within each subject's days, which many tasks share.  Readings without
    a time come last, as if on the last day there is.
    """
    if accepted is None:
        accepted = accepted_files(files, rows)
    parsed = parse_rows(rows).join(broadcast_if_small(accepted), "file_id")
    day = F.coalesce(F.to_date("ts"), F.lit("9999-12-31").cast("date"))
    numbered = number_in_blocks(parsed.withColumn(BLOCK, day), ["subject_id"], reading_order(), "seq")
    return numbered.select(*READINGS_COLUMNS)


def accepted_files(files: DataFrame, rows: DataFrame) -> DataFrame:
    """file_id and subject_id of the files that pass validation (accepted or repairable)."""
    return (
        file_validation(files, rows)
        .where(F.col("status") != "rejected")
        .select("file_id", F.col("subject_id").cast("bigint").alias("subject_id"))
    )


def rejected_files(files: DataFrame, rows: DataFrame) -> DataFrame:
    """Rejected export files with their reason and the columns they lack (the quarantine list)."""
    return (
        file_validation(files, rows)
        .where(F.col("status") == "rejected")
        .join(files, "file_id")
        .select("file_id", "subject_folder", "file_name", "header", "reason", "missing")
    )


def invalid_timestamps(readings: DataFrame) -> DataFrame:
    """Per subject: rows and rows whose time could not be parsed.  Columns: subject_id, n_rows, n_invalid_ts."""
    return readings.groupBy("subject_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        count_if(F.col("ts").isNull()).alias("n_invalid_ts"),
    )


_VALUE_FIELDS = ["ts", "device_mode", "bolus_type", "basal", "correction", "bolus", "food", "carbs", "cgm"]


def duplicate_rows(readings: DataFrame) -> DataFrame:
    """Per subject: rows, and rows that repeat an earlier row in every value field (nulls equal).

    Columns: subject_id, n_rows, n_duplicates.  Counting distinct value tuples is a
    grouped count, combined map-side, so a hot value tuple never lands in one task
    unreduced.
    """
    per_value = readings.groupBy("subject_id", *_VALUE_FIELDS).agg(F.count(F.lit(1)).alias("c"))
    return per_value.groupBy("subject_id").agg(
        F.sum("c").cast("bigint").alias("n_rows"),
        (F.sum("c") - F.count(F.lit(1))).cast("bigint").alias("n_duplicates"),
    )


def quality_checks(
    readings: DataFrame,
    min_rows: int = 8_000,
    max_rows: int = 20_000,
    max_glucose: float = 600.0,
    mean_bounds: tuple[float, float] = (50.0, 300.0),
) -> DataFrame:
    """The six data-quality checks per subject and whether all pass.

    Columns: subject_id, has_cgm, values_ok, times_ok, columns_ok, no_duplicates,
    rows_ok, checks_passed, all_passed.  Every accepted file has all required
    columns, so columns_ok is true for every ingested subject.
    """
    dups = duplicate_rows(readings).select("subject_id", "n_duplicates")
    stats = readings.groupBy("subject_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count("cgm").alias("n_cgm"),
        F.min("cgm").alias("lo"),
        F.max("cgm").alias("hi"),
        F.avg("cgm").alias("mean"),
        count_if(F.col("ts").isNull()).alias("n_bad_ts"),
    )
    j = stats.join(dups, "subject_id")
    has_cgm = F.col("n_cgm") > 0
    values_ok = F.coalesce(
        has_cgm & (F.col("lo") >= 0) & (F.col("hi") < max_glucose)
        & (F.col("mean") > mean_bounds[0]) & (F.col("mean") < mean_bounds[1]),
        F.lit(False),
    )
    checks = {
        "has_cgm": has_cgm,
        "values_ok": values_ok,
        "times_ok": F.col("n_bad_ts") == 0,
        "columns_ok": F.lit(True),
        "no_duplicates": F.col("n_duplicates") == 0,
        "rows_ok": (F.col("n") >= min_rows) & (F.col("n") <= max_rows),
    }
    passed = sum((F.col(k).cast("int") for k in checks), F.lit(0))
    return (
        j.select("subject_id", *[v.alias(k) for k, v in checks.items()])
        .withColumn("checks_passed", passed.cast("int"))
        .withColumn("all_passed", F.col("checks_passed") == 6)
    )


def load_coverage(readings: DataFrame) -> DataFrame:
    """Per subject: rows, share with glucose, mean glucose, first and last reading time."""
    return readings.groupBy("subject_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        (F.count("cgm") * 100.0 / F.count(F.lit(1))).alias("pct_with_cgm"),
        F.avg("cgm").alias("mean_cgm"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


# DuckDB statement computing the readings table R over the export_files and
# export_rows views; the reference SQL of every readings-based query starts with it.
READINGS_SQL = r"""
WITH files AS (
  SELECT file_id,
         TRY_CAST(NULLIF(regexp_extract(subject_folder, '^\s*Subject\s+([0-9]+)\s*$', 1), '') AS BIGINT) AS subject_id,
         lower(file_name) LIKE '%.csv' AS is_csv,
         list_transform(string_split(header, ','), lambda x: trim(x)) AS fields
  FROM export_files
), fstats AS (
  SELECT file_id, count(*) AS n_rows,
         count(CASE WHEN regexp_matches(trim(cgm), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN 1 END) AS n_cgm
  FROM export_rows GROUP BY file_id
), checked AS (
  SELECT f.file_id, f.subject_id, f.is_csv,
         list_contains(f.fields, 'CGM') AS has_cgm_name,
         list_contains(f.fields, 'Readings (CGM / BGM)') AS has_alias,
         list_sort(list_filter(['EventDateTime', 'DeviceMode', 'BolusType', 'Basal', 'CorrectionDelivered',
                                'TotalBolusInsulinDelivered', 'FoodDelivered', 'CarbSize', 'CGM'],
               lambda x: NOT list_contains(f.fields, x)
                    AND NOT (x = 'CGM' AND list_contains(f.fields, 'Readings (CGM / BGM)')))) AS missing,
         coalesce(s.n_rows, 0) AS n_rows, coalesce(s.n_cgm, 0) AS n_cgm
  FROM files f LEFT JOIN fstats s USING (file_id)
), validated AS (
  SELECT file_id, subject_id, missing,
         CASE WHEN subject_id IS NULL THEN 'bad_folder'
              WHEN NOT is_csv THEN 'not_csv'
              WHEN len(missing) > 0 THEN 'missing_columns'
              WHEN n_rows = 0 THEN 'no_rows'
              WHEN n_cgm = 0 THEN 'no_cgm' END AS reason,
         has_alias AND NOT has_cgm_name AS alias_only
  FROM checked
), parsed AS (
  SELECT v.subject_id, x.file_id, x.line_no,
         CASE WHEN regexp_matches(trim(x.event_date_time), '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$')
                THEN try_strptime(trim(x.event_date_time), '%Y-%m-%d %H:%M:%S')
              WHEN regexp_matches(trim(x.event_date_time), '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}$')
                THEN try_strptime(trim(x.event_date_time), '%Y-%m-%dT%H:%M:%S')
              WHEN regexp_matches(trim(x.event_date_time), '^[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}$')
                THEN try_strptime(trim(x.event_date_time), '%m/%d/%Y %H:%M') END AS ts,
         NULLIF(trim(x.device_mode), '') AS device_mode,
         NULLIF(trim(x.bolus_type), '') AS bolus_type,
         CASE WHEN regexp_matches(trim(x.basal), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN CAST(trim(x.basal) AS DOUBLE) END AS basal,
         CASE WHEN regexp_matches(trim(x.correction_delivered), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN CAST(trim(x.correction_delivered) AS DOUBLE) END AS correction,
         CASE WHEN regexp_matches(trim(x.total_bolus_insulin_delivered), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN CAST(trim(x.total_bolus_insulin_delivered) AS DOUBLE) END AS bolus,
         CASE WHEN regexp_matches(trim(x.food_delivered), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN CAST(trim(x.food_delivered) AS DOUBLE) END AS food,
         CASE WHEN regexp_matches(trim(x.carb_size), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN CAST(trim(x.carb_size) AS DOUBLE) END AS carbs,
         CASE WHEN regexp_matches(trim(x.cgm), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN CAST(trim(x.cgm) AS DOUBLE) END AS cgm
  FROM export_rows x JOIN validated v ON x.file_id = v.file_id AND v.reason IS NULL
)
SELECT subject_id,
       row_number() OVER (PARTITION BY subject_id ORDER BY ts NULLS LAST, file_id, line_no) AS seq,
       file_id, line_no, ts, device_mode, bolus_type, basal, correction, bolus, food, carbs, cgm
FROM parsed
"""

# DuckDB statement of the file checks over export_files and export_rows.
FILE_VALIDATION_SQL = READINGS_SQL.split("), parsed AS (")[0] + r""")
SELECT file_id, subject_id,
       CASE WHEN reason IS NOT NULL THEN 'rejected' WHEN alias_only THEN 'repairable' ELSE 'accepted' END AS status,
       reason, missing
FROM validated
"""


def as_cte(statement: str, name: str) -> str:
    """Turn a DuckDB ``WITH ... SELECT`` statement into a prefix that names its final SELECT ``name``.

    Append ``SELECT ... FROM name`` to the result to build on it.
    """
    head, tail = statement.rsplit("\nSELECT ", 1)
    return f"{head}\n, {name} AS (SELECT {tail})\n"


def readings_cte(body: str) -> str:
    """A DuckDB statement that first computes ``r`` (the readings table) and then runs ``body`` over it."""
    return "WITH r AS (" + READINGS_SQL + ")\n" + body


DISCOVER_SUBJECTS_SQL = r"""
SELECT subject_id, count(CASE WHEN is_csv THEN 1 END) AS n_files
FROM (SELECT TRY_CAST(NULLIF(regexp_extract(subject_folder, '^\s*Subject\s+([0-9]+)\s*$', 1), '') AS BIGINT) AS subject_id,
             lower(file_name) LIKE '%.csv' AS is_csv FROM export_files)
WHERE subject_id IS NOT NULL GROUP BY subject_id
"""

REPAIR_HEADERS_SQL = (
    FILE_VALIDATION_SQL.split(")\nSELECT file_id, subject_id,")[0]
    + r""")
SELECT v.file_id, v.subject_id,
       array_to_string(list_transform(string_split(f.header, ','),
                       lambda x: CASE WHEN trim(x) = 'Readings (CGM / BGM)' THEN 'CGM' ELSE x END), ',') AS new_header,
       (SELECT count(*) FROM export_rows x WHERE x.file_id = v.file_id) AS n_rows
FROM validated v JOIN export_files f USING (file_id)
WHERE v.reason IS NULL AND v.alias_only
"""
)

INGEST_EXPORTS_SQL = READINGS_SQL

INVALID_TIMESTAMPS_SQL = readings_cte(
    "SELECT subject_id, count(*) AS n_rows, count(*) FILTER (WHERE ts IS NULL) AS n_invalid_ts FROM r GROUP BY subject_id"
)

DUPLICATE_ROWS_SQL = readings_cte(
    """SELECT subject_id, sum(c)::BIGINT AS n_rows, (sum(c) - count(*))::BIGINT AS n_duplicates FROM (
  SELECT subject_id, count(*) AS c FROM r
  GROUP BY subject_id, ts, device_mode, bolus_type, basal, correction, bolus, food, carbs, cgm) GROUP BY subject_id"""
)

QUALITY_CHECKS_SQL = readings_cte(
    """, s AS (
  SELECT subject_id, count(*) AS n, count(cgm) AS n_cgm, min(cgm) AS lo, max(cgm) AS hi, avg(cgm) AS mean,
         count(*) FILTER (WHERE ts IS NULL) AS n_bad_ts
  FROM r GROUP BY subject_id
), d AS (
  SELECT subject_id, sum(c) - count(*) AS n_dup FROM (
    SELECT subject_id, count(*) AS c FROM r
    GROUP BY subject_id, ts, device_mode, bolus_type, basal, correction, bolus, food, carbs, cgm) GROUP BY subject_id
), c AS (
  SELECT s.subject_id, n_cgm > 0 AS has_cgm,
         coalesce(n_cgm > 0 AND lo >= 0 AND hi < 600 AND mean > 50 AND mean < 300, false) AS values_ok,
         n_bad_ts = 0 AS times_ok, true AS columns_ok, d.n_dup = 0 AS no_duplicates,
         n >= 8000 AND n <= 20000 AS rows_ok
  FROM s JOIN d USING (subject_id)
)
SELECT *, (has_cgm::INT + values_ok::INT + times_ok::INT + columns_ok::INT + no_duplicates::INT + rows_ok::INT) AS checks_passed,
       (has_cgm::INT + values_ok::INT + times_ok::INT + columns_ok::INT + no_duplicates::INT + rows_ok::INT) = 6 AS all_passed
FROM c"""
)

LOAD_COVERAGE_SQL = readings_cte(
    """SELECT subject_id, count(*) AS n_rows, 100.0 * count(cgm) / count(*) AS pct_with_cgm, avg(cgm) AS mean_cgm,
       min(ts) AS first_ts, max(ts) AS last_ts FROM r GROUP BY subject_id"""
)
