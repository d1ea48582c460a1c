"""Glucose readings as FHIR R4: Observations in and out, anonymous Patients, the Device, collection Bundles.

Resources are nested Spark structs serialised with ``to_json``; no per-row
Python runs.  Bundles hold at most ``max_obs`` observations per subject, so a
bundle row stays bounded; full exports use the observation NDJSON instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cgmspark.constants import MGDL_TO_MMOLL
from cgmspark.functions.columns import interpretation_code, round_even
from cgmspark.operators.sequence import count_rows

LOINC = "http://loinc.org"
UCUM = "http://unitsofmeasure.org"
SNOMED = "http://snomed.info/sct"
INTERPRETATION = "http://terminology.hl7.org/CodeSystem/v3-ObservationInterpretation"
CATEGORY = "http://terminology.hl7.org/CodeSystem/observation-category"


def _coding(system: str, code: Column | str, display: str | None = None) -> Column:
    fields = [F.lit(system).alias("system"), (code if isinstance(code, Column) else F.lit(code)).alias("code")]
    if display:
        fields.append(F.lit(display).alias("display"))
    return F.struct(*fields)


def patient_ref(subject: Column) -> Column:
    return F.format_string("%03d", subject)


def fhir_observations(readings: DataFrame, max_obs: int | None = 500) -> DataFrame:
    """One FHIR Observation per reading with glucose and time, numbered per subject from 0 (first ``max_obs``).

    The filter on ``row_number()`` runs as a window group limit, so each task
    forwards at most ``max_obs`` rows per subject.  With None all readings are
    exported, and a long history is numbered in several tasks.
    """
    kept = readings.where(F.col("cgm").isNotNull() & F.col("ts").isNotNull()).select("subject_id", "seq", "ts", "cgm")
    if max_obs is None:
        first = count_rows(kept, ["subject_id"], "reading_no")
    else:
        w = Window.partitionBy("subject_id").orderBy("seq")
        first = kept.withColumn("reading_no", F.row_number().over(w)).where(F.col("reading_no") <= max_obs)
    numbered = first.withColumn("reading_no", (F.col("reading_no") - 1).cast("bigint"))
    g = F.col("cgm")
    mmol = round_even(g * MGDL_TO_MMOLL, 2)
    code = interpretation_code("cgm")
    obs_id = F.concat(F.lit("obs-"), patient_ref(F.col("subject_id")), F.lit("-"), F.format_string("%06d", F.col("reading_no")))
    effective = F.concat(F.date_format("ts", "yyyy-MM-dd'T'HH:mm:ss"), F.lit("+00:00"))
    resource = F.struct(
        F.lit("Observation").alias("resourceType"),
        obs_id.alias("id"),
        F.lit("final").alias("status"),
        F.array(F.struct(F.array(_coding(CATEGORY, "laboratory", "Laboratory")).alias("coding"))).alias("category"),
        F.struct(
            F.array(_coding(LOINC, "15074-8", "Glucose [Moles/volume] in Blood")).alias("coding"),
        ).alias("code"),
        F.struct(F.concat(F.lit("Patient/"), patient_ref(F.col("subject_id"))).alias("reference")).alias("subject"),
        effective.alias("effectiveDateTime"),
        F.struct(
            mmol.alias("value"), F.lit("mmol/L").alias("unit"), F.lit(UCUM).alias("system"), F.lit("mmol/L").alias("code")
        ).alias("valueQuantity"),
        F.array(F.struct(F.array(_coding(INTERPRETATION, code)).alias("coding"))).alias("interpretation"),
        F.array(
            F.struct(
                F.struct(F.lit(3.9).alias("value"), F.lit("mmol/L").alias("unit")).alias("low"),
                F.struct(F.lit(10.0).alias("value"), F.lit("mmol/L").alias("unit")).alias("high"),
            )
        ).alias("referenceRange"),
        F.array(
            F.struct(
                F.struct(F.array(_coding(LOINC, "2339-0", "Glucose [Mass/volume] in Blood")).alias("coding")).alias("code"),
                F.struct(g.alias("value"), F.lit("mg/dL").alias("unit"), F.lit(UCUM).alias("system"),
                         F.lit("mg/dL").alias("code")).alias("valueQuantity"),
            )
        ).alias("component"),
    )
    return numbered.select(
        "subject_id",
        "reading_no",
        obs_id.alias("observation_id"),
        effective.alias("effective"),
        g.alias("mg_dl"),
        mmol.alias("mmol_l"),
        code.alias("code"),
        F.to_json(resource).alias("resource"),
    )


OBSERVATION_FIELDS = (
    "id string, subject struct<reference: string>, effectiveDateTime string, valueQuantity struct<value: double, code: string>, "
    "component array<struct<valueQuantity: struct<value: double, code: string>>>, broken string"
)


def read_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Glucose Observations of the newline-delimited JSON files in ``folder``, one row per line.

    Columns: observation_id, subject_id, ts (the wall-clock time as written), cgm in mg/dL and ``problem``, the reason
    why a line gives no reading, else null. An mg/dL value is taken as it is; without one, the mmol/L value is converted.
    """
    raw = spark.read.schema(OBSERVATION_FIELDS).option("columnNameOfCorruptRecord", "broken").json(folder)
    given = F.concat(F.array("valueQuantity"), F.coalesce(F.col("component")["valueQuantity"], F.array()))
    value = lambda unit: F.filter(given, lambda q: (q["code"] == unit) & q["value"].isNotNull())
    cgm = F.coalesce(F.get(value("mg/dL"), F.lit(0))["value"], F.get(value("mmol/L"), F.lit(0))["value"] / MGDL_TO_MMOLL)
    number = F.regexp_extract(F.col("subject.reference"), r"^Patient/(\d+)$", 1)
    local = F.regexp_replace("effectiveDateTime", r"(Z|[+-]\d\d:\d\d)$", "")
    rows = raw.select(
        F.col("id").alias("observation_id"),
        number.try_cast("bigint").alias("subject_id"),
        local.try_cast("timestamp_ntz").alias("ts"),
        cgm.alias("cgm"),
        "broken",
    )
    problem = (
        F.when(F.col("broken").isNotNull(), "not readable")
        .when(F.col("observation_id").isNull(), "no id")
        .when(F.col("subject_id").isNull(), "no subject")
        .when(F.col("cgm").isNull(), "no glucose")
    )
    return rows.withColumn("problem", problem)


def imported_readings(observations: DataFrame) -> DataFrame:
    """One reading per observation id, without the lines that have a problem."""
    fields = F.min(F.struct("subject_id", "ts", "cgm")).alias("reading")
    return observations.where("problem is null").groupBy("observation_id").agg(fields).select("observation_id", "reading.*")


def fhir_patient(subject: Column) -> Column:
    """An anonymous Patient resource (JSON) with a 3-digit id and a 4-digit study identifier."""
    return F.to_json(
        F.struct(
            F.lit("Patient").alias("resourceType"),
            patient_ref(subject).alias("id"),
            F.array(
                F.struct(F.lit("urn:cgmspark:study").alias("system"), F.format_string("%04d", subject).alias("value"))
            ).alias("identifier"),
            F.lit(True).alias("active"),
            F.lit("unknown").alias("gender"),
        )
    )


def fhir_device() -> Column:
    """The continuous glucose monitor Device resource (JSON), SNOMED 714749008."""
    return F.to_json(
        F.struct(
            F.lit("Device").alias("resourceType"),
            F.lit("cgm-device").alias("id"),
            F.struct(
                F.array(_coding(SNOMED, "714749008", "Continuous glucose monitoring system")).alias("coding")
            ).alias("type"),
        )
    )


def fhir_bundles(observations: DataFrame, issued: str = "2024-04-01T00:00:00+00:00", study: str = "cgm") -> DataFrame:
    """One collection Bundle (JSON) per subject: Patient, Device, then its Observations in reading order.

    The bundle id is a hash of study and subject and the timestamp a parameter,
    so a rerun (or a retried task) writes the same bytes.
    """
    per = observations.groupBy("subject_id").agg(
        F.count(F.lit(1)).alias("n_observations"),
        F.array_sort(F.collect_list(F.struct("reading_no", "resource"))).alias("_obs"),
    )
    entries = F.concat(
        F.array(fhir_patient(F.col("subject_id")), fhir_device()),
        F.transform("_obs", lambda o: o["resource"]),
    )
    entry_json = F.array_join(F.transform(entries, lambda e: F.concat(F.lit('{"resource":'), e, F.lit("}"))), ",")
    bundle_id = F.sha2(F.concat_ws(":", F.lit(study), F.col("subject_id").cast("string")), 256).substr(1, 32)
    total = F.col("n_observations") + 2
    bundle = F.concat(
        F.lit('{"resourceType":"Bundle","id":"'), bundle_id, F.lit('","type":"collection","timestamp":"'),
        F.lit(issued), F.lit('","total":'), total.cast("string"), F.lit(',"entry":['), entry_json, F.lit("]}"),
    )
    return per.select("subject_id", "n_observations", total.cast("bigint").alias("total"), bundle.alias("bundle"))
