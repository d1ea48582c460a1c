"""Tables that stay up to date as export files arrive.

The table of exported files is read as a stream. Each micro-batch validates its new files, parses their lines and adds
them to ``lines``, one folder per batch and day; then it refreshes the summaries of the days it touched, reading only
those days. Structured Streaming remembers which files were taken in, and a batch that is repeated after a failure
replaces its own folders, so stops, retries and batch sizes change no result.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cgmspark.constants import READINGS_COLUMNS, THRESHOLDS
from cgmspark.functions.columns import pct
from cgmspark.operators import ingest
from cgmspark.operators.cleaning import CLEAN_CTE, VALUES
from cgmspark.operators.profiles import half_hour_bin
from cgmspark.operators.sequence import number_rows
from cgmspark.operators.sizing import broadcast_if_small, materialize
from cgmspark.sources.tables import read_table

# Items of a quantile sketch: with 2000, a quartile's rank is off by well under 1 % of the readings.
SKETCH_ITEMS = 2000
LINES_DDL = (
    "file_id long, line_no long, ts timestamp_ntz, device_mode string, bolus_type string, basal double, correction double, "
    "bolus double, food double, carbs double, cgm double, subject_id long, batch long, day date"
)
T = THRESHOLDS


@dataclass(frozen=True)
class Summary:
    """A table derived from the distinct readings of whole days; ``keys`` name what one refresh replaces."""

    name: str
    keys: tuple[str, ...]
    build: Callable[[DataFrame], DataFrame]


def daily_metrics(readings: DataFrame) -> DataFrame:
    """Glucose control of every subject and day."""
    g, n = F.col("cgm"), F.count(F.lit(1))
    return readings.groupBy("subject_id", "day").agg(
        n.alias("n"), F.avg(g).alias("mean_glucose"), F.stddev_samp(g).alias("std_glucose"),
        pct((g >= T.low) & (g <= T.high), n).alias("tir"), pct(g < T.low, n).alias("tbr"), pct(g > T.high, n).alias("tar"),
        F.min(g).alias("min_glucose"), F.max(g).alias("max_glucose"),
    )


def day_profiles(readings: DataFrame) -> DataFrame:
    """The cohort's glucose by half-hour of each day, as counts and mergeable quantile sketches."""
    return readings.groupBy("day", half_hour_bin().alias("bin")).agg(
        F.count(F.lit(1)).alias("n"), F.kll_sketch_agg_double("cgm", F.lit(SKETCH_ITEMS)).alias("sketch")
    )


DAILY_CONTROL = Summary("daily_control", ("subject_id", "day"), daily_metrics)
DAY_PROFILES = Summary("day_profiles", ("day",), day_profiles)


class ExportTables:
    """The tables under ``root`` that grow with the export files of ``source``."""

    def __init__(self, spark: SparkSession, source: str, root: str, summaries: tuple[Summary, ...] = ()):
        self.spark, self.source, self.root, self.summaries = spark, source.rstrip("/"), root.rstrip("/"), summaries

    def update(self, max_files_per_trigger: int | None = None) -> None:
        """Take in all export files that have arrived since the last update."""
        reader = self.spark.readStream.schema(read_table(self.spark, self.source, "export_files").schema)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        # A pattern, so that the table may be one file or a folder.
        files = reader.parquet(f"{self.source}/export_files[.]parquet").dropDuplicates(["file_id"])
        query = (
            files.writeStream.foreachBatch(self._take_in)
            .option("checkpointLocation", f"{self.root}/_checkpoint")
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()

    def _take_in(self, batch: DataFrame, batch_id: int) -> None:
        files = materialize(batch)
        first, last = files.agg(F.min("file_id"), F.max("file_id")).first()
        rows = read_table(batch.sparkSession, self.source, "export_rows").where(F.col("file_id").between(first, last))
        rows = rows.join(broadcast_if_small(files.select("file_id")), "file_id", "left_semi")
        ingest.rejected_files(files, rows).write.mode("overwrite").parquet(f"{self.root}/rejected/batch={batch_id}")
        lines = ingest.parse_rows(rows).join(broadcast_if_small(ingest.accepted_files(files, rows)), "file_id")
        dated = lines.withColumn("day", F.to_date("ts")).repartition("day", "subject_id")
        dated.write.mode("overwrite").partitionBy("day").parquet(f"{self.root}/lines/batch={batch_id}")
        known = self._lines().where(F.col("batch") <= batch_id).where("day is not null and cgm is not null")
        for summary in self.summaries:
            touched = broadcast_if_small(known.where(F.col("batch") == batch_id).select(*summary.keys).distinct())
            days = known.join(touched, list(summary.keys), "left_semi")
            distinct = days.select("day", *VALUES).distinct()
            summary.build(distinct).write.mode("overwrite").parquet(f"{self.root}/{summary.name}/batch={batch_id}")

    def _lines(self) -> DataFrame:
        return self.spark.read.schema(LINES_DDL).option("basePath", f"{self.root}/lines").parquet(f"{self.root}/lines/batch=*")

    def readings(self) -> DataFrame:
        """All lines as the readings table; ``seq`` is counted here, since one late file may move a whole history."""
        return number_rows(self._lines(), ["subject_id"], ingest.reading_order(), "seq").select(*READINGS_COLUMNS)

    def summary(self, summary: Summary) -> DataFrame:
        """The latest state of a summary: for each of its keys, the rows of the last batch that touched it."""
        path = f"{self.root}/{summary.name}"
        rows = self.spark.read.option("basePath", path).parquet(f"{path}/batch=*")
        latest = rows.groupBy(*summary.keys).agg(F.max("batch").alias("batch"))
        return rows.join(latest, [*summary.keys, "batch"]).drop("batch")


def rolling_profile(profiles: DataFrame, n_days: int = 14) -> DataFrame:
    """Quartiles of glucose by half-hour over the ``n_days`` up to every date, merged from the days' sketches."""
    dates = profiles.select(F.col("day").alias("as_of")).distinct()
    reach = F.explode(F.sequence("day", F.date_add("day", n_days - 1))).alias("as_of")
    merged = (
        profiles.select("bin", "n", "sketch", reach)
        .join(dates, "as_of")
        .groupBy("as_of", "bin")
        .agg(F.sum("n").alias("n"), F.kll_merge_agg_double("sketch", F.lit(SKETCH_ITEMS)).alias("sketch"))
    )
    quartiles = [F.kll_sketch_get_quantile_double("sketch", F.lit(p / 100)).alias(f"p{p}") for p in (25, 50, 75)]
    return merged.select("as_of", "bin", "n", *quartiles)


DAILY_CONTROL_SQL = ingest.readings_cte(
    CLEAN_CTE
    + """SELECT subject_id, CAST(ts AS DATE) AS day, count(*) AS n, avg(cgm) AS mean_glucose, stddev_samp(cgm) AS std_glucose,
       100.0 * count(*) FILTER (WHERE cgm BETWEEN 70 AND 180) / count(*) AS tir,
       100.0 * count(*) FILTER (WHERE cgm < 70) / count(*) AS tbr,
       100.0 * count(*) FILTER (WHERE cgm > 180) / count(*) AS tar, min(cgm) AS min_glucose, max(cgm) AS max_glucose
FROM c WHERE cgm IS NOT NULL GROUP BY ALL"""
)
