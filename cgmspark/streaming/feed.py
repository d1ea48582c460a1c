"""Streaming jobs over the live sensor message feed.

:func:`land_messages` writes the message table: each message once, however often it was delivered. The other jobs read
that table as a stream of their own and write their results to further tables:

* :func:`monitor_range` -- hourly time in range per subject; a window is written once, when its lateness bound has passed;
* :func:`settle_readings` -- each subject's readings in time order, with the readings before them, as soon as no late
  message can come between; onsets of low glucose and live risk scores are plain projections of it;
* :func:`rate_deliveries` -- daily delivery quality per sensor, from the raw feed.

Progress, deduplication, windows and per-subject readings are kept by Structured Streaming in each job's checkpoint, so
a restarted job goes on where it stopped and no batch reads earlier messages again. How far time has moved is told by the
messages themselves and, when a feed pauses or ends, by :func:`send_heartbeat`.
"""

from __future__ import annotations

import math

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as Ty

from cgmspark.constants import THRESHOLDS
from cgmspark.functions.columns import count_if, wall_clock_micros
from cgmspark.sources.tables import path_exists

FEED_SCHEMA = Ty.StructType(
    [
        Ty.StructField("msg_id", Ty.LongType()),
        Ty.StructField("device_serial", Ty.StringType()),
        Ty.StructField("subject_id", Ty.LongType()),
        Ty.StructField("reading_at", Ty.TimestampNTZType()),
        Ty.StructField("received_at", Ty.TimestampNTZType()),
        Ty.StructField("glucose_mgdl", Ty.DoubleType()),
        Ty.StructField("trend", Ty.StringType()),
        Ty.StructField("status", Ty.StringType()),
        Ty.StructField("payload_version", Ty.IntegerType()),
    ]
)
HEARTBEAT = "heartbeat"

# Range windows take messages up to this long after their reading; clocks may run ahead by the skew.
LATENESS = "2 hours"
SKEW = "15 minutes"
# A reading is settled when no message this late can come any more.
SETTLING = "12 hours"
# Copies of a message carry the same arrival time; ids are remembered this long after it.
REDELIVERY = "1 day"

HISTORY = 6
SETTLED_DDL = "subject_id long, msg_id long, reading_at timestamp_ntz, glucose_mgdl double, latency_sec long, before array<double>"
LATEST_DDL = "subject_id long, latest array<double>"
# Waiting readings are kept on disk, not in an executor's memory.
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
T = THRESHOLDS


def _p(root: str, *parts: str) -> str:
    return "/".join([root.rstrip("/"), *parts])


def as_instant(wall_clock: str) -> Column:
    """A wall-clock time as the instant it names in UTC, which watermarks need."""
    return F.timestamp_micros(wall_clock_micros(wall_clock))


def as_wall_clock(instant: str) -> Column:
    """The wall-clock time of an instant made by :func:`as_instant`."""
    return F.expr(f"timestampadd(MICROSECOND, unix_micros({instant}), TIMESTAMP_NTZ '1970-01-01 00:00:00')")


def read_feed(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The Parquet files of ``source`` (a folder or pattern) as a stream of messages."""
    reader = spark.readStream.schema(FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def send_heartbeat(spark: SparkSession, root: str, until: str) -> None:
    """Tell the jobs under ``root`` that time has moved to ``until``, so that what waits for late messages is settled.

    Send it only when the messages before it have been processed; later ones that are older count as too late.
    """
    beat = spark.range(1).select(
        *[
            F.lit({"reading_at": until, "received_at": until, "status": HEARTBEAT}.get(f.name)).cast(f.dataType).alias(f.name)
            for f in FEED_SCHEMA
        ]
    )
    beat.coalesce(1).write.mode("append").parquet(_p(root, "heartbeats"))


def _with_heartbeats(messages: DataFrame, root: str, column: str, delay: str) -> DataFrame:
    """``messages`` with an ``event_time`` that heartbeats move on too."""
    beats = messages.sparkSession.readStream.schema(FEED_SCHEMA).parquet(_p(root, "heartbeats"))
    return messages.unionByName(beats).withColumn("event_time", as_instant(column)).withWatermark("event_time", delay)


def _after_watermark(condition: Column) -> Column:
    """``condition`` tied to the event time: Spark would otherwise drop heartbeats before they move the watermark."""
    return F.when(F.col("event_time").isNotNull(), condition)


def append_new(rows: DataFrame, root: str, table: str) -> DataFrame:
    """Process everything that has arrived since the last run and append the new rows to ``root/table``."""
    query = (
        rows.writeStream.format("parquet")
        .option("path", _p(root, table))
        .option("checkpointLocation", _p(root, "_checkpoints", table))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return rows.sparkSession.read.schema(rows.schema).parquet(_p(root, table))


def land_messages(spark: SparkSession, source: str, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Append new messages to ``root/messages``, each ``msg_id`` once; returns the message table."""
    feed = read_feed(spark, source, max_files_per_trigger).withColumn("arrival", as_instant("received_at"))
    once = feed.withWatermark("arrival", REDELIVERY).dropDuplicates(["msg_id", "arrival"])
    return append_new(once.select(*FEED_SCHEMA.fieldNames()), root, "messages")


def monitor_range(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Append closed hourly windows of every subject to ``root/windows``; returns all windows written so far.

    Messages that came more than two hours after their reading are left out, so a window is complete, and written,
    when that long has passed since its end.
    """
    g, n = F.col("glucose_mgdl"), F.count(F.lit(1))
    in_time = F.col("received_at") <= F.col("reading_at") + F.expr(f"INTERVAL {LATENESS}")
    messages = _with_heartbeats(read_feed(spark, _p(root, "messages"), max_files_per_trigger), root, "reading_at", f"{LATENESS} {SKEW}")
    windows = (
        messages.where(_after_watermark((F.col("status") == "ok") & F.col("subject_id").isNotNull() & in_time))
        .groupBy("subject_id", F.window("event_time", "1 hour").alias("hour"))
        .agg(
            n.alias("n"),
            F.avg(g).alias("mean_glucose"),
            (count_if((g >= T.low) & (g <= T.high)) * 100.0 / n).alias("tir"),
            (count_if(g < T.low) * 100.0 / n).alias("tbr"),
            (count_if(g > T.high) * 100.0 / n).alias("tar"),
        )
        .select(
            "subject_id", as_wall_clock("hour.start").alias("window_start"), as_wall_clock("hour.end").alias("window_end"),
            "n", "mean_glucose", "tir", "tbr", "tar",
        )
    )
    return append_new(windows, root, "windows")


def _latest(values: Column) -> Column:
    """The last ``HISTORY`` values of an array, or all if it has fewer."""
    return F.reverse(F.slice(F.reverse(values), 1, HISTORY))


def link_stretches(stretches: DataFrame, known: DataFrame) -> DataFrame:
    """Add ``before``, the subject's latest glucose values before each stretch of time, and ``latest``, those at its end.

    ``stretches`` has ``subject_id``, ``start`` and the sorted ``readings``; ``known`` has the ``latest`` values of each
    subject before all of them, which come back as a row without a start. Only a few values of a stretch are put in order.
    """
    values = F.transform("readings", lambda r: F.coalesce(r["glucose_mgdl"], F.lit(math.nan)))
    ends = known.select("subject_id", F.lit(None).cast("timestamp").alias("start"), "latest").unionByName(
        stretches.select("subject_id", "start", _latest(values).alias("latest"))
    )
    earlier = Window.partitionBy("subject_id").orderBy("start").rowsBetween(-HISTORY, -1)
    linked = ends.withColumn("before", _latest(F.flatten(F.collect_list("latest").over(earlier))))
    return linked.withColumn("latest", _latest(F.concat("before", "latest")))


def order_readings(stretches: DataFrame, linked: DataFrame) -> DataFrame:
    """One row per reading of ``stretches`` with the glucose values before it; ``linked`` is :func:`link_stretches`."""
    missing = F.array_repeat(F.lit(None).cast("double"), HISTORY - F.size("before"))
    values = F.transform("readings", lambda r: F.coalesce(r["glucose_mgdl"], F.lit(math.nan)))
    back = [f"back{k}" for k in range(HISTORY, 0, -1)]
    return (
        stretches.join(linked.select("subject_id", "start", "before"), ["subject_id", "start"])
        .withColumn("course", F.concat(missing, "before", values))
        .withColumns({c: F.slice("course", i + 1, F.size("readings")) for i, c in enumerate(back)})
        .select("subject_id", F.inline(F.arrays_zip("readings", *back)))
        .select(
            "subject_id", "readings.msg_id", as_wall_clock("readings.event_time").alias("reading_at"), "readings.glucose_mgdl",
            "readings.latency_sec", F.array_compact(F.array(*back)).alias("before"),
        )
    )


def settle_readings(spark: SparkSession, root: str, table: str, kept: Column, max_files_per_trigger: int | None = None) -> DataFrame:
    """Append the readings that no late message can change any more to ``root/table``; returns all of them so far.

    Takes paired messages with status ok that meet ``kept``. ``before`` holds the subject's up to six glucose values
    before a reading, by reading time and then ``msg_id``; a missing value is NaN.

    Readings wait by subject and hour, so a subject with many of them is shared by many tasks. Each batch has a folder of
    its own, which a repeated batch leaves as it is or, if it was not finished, replaces.
    """
    messages = _with_heartbeats(read_feed(spark, _p(root, "messages"), max_files_per_trigger), root, "reading_at", SETTLING)
    latency = ((wall_clock_micros("received_at") - wall_clock_micros("reading_at")) / 1_000_000).cast("long")
    glucose = F.nanvl("glucose_mgdl", F.lit(None).cast("double"))
    reading = F.struct("event_time", "msg_id", glucose.alias("glucose_mgdl"), latency.alias("latency_sec"))
    stretches = (
        messages.where(_after_watermark((F.col("status") == "ok") & F.col("subject_id").isNotNull() & kept))
        .groupBy("subject_id", F.window("event_time", "1 hour").alias("hour"))
        .agg(F.sort_array(F.collect_list(reading)).alias("readings"))
        .select("subject_id", F.col("hour.start").alias("start"), "readings")
    )
    latest = _p(root, f"{table}_latest")

    def add(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        if path_exists(session, _p(root, table, str(batch_id), "_SUCCESS")):
            return
        closed = batch.persist(StorageLevel.MEMORY_AND_DISK)
        known = session.createDataFrame([], LATEST_DDL)
        if batch_id:
            known = session.read.schema(LATEST_DDL).parquet(_p(latest, str(batch_id - 1)))
        linked = link_stretches(closed, known).persist(StorageLevel.MEMORY_AND_DISK)
        last = linked.groupBy("subject_id").agg(F.max(F.struct("start", "latest"))["latest"].alias("latest"))
        last.write.mode("overwrite").parquet(_p(latest, str(batch_id)))
        order_readings(closed, linked).write.mode("overwrite").parquet(_p(root, table, str(batch_id)))
        linked.unpersist()
        closed.unpersist()

    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        query = (
            stretches.writeStream.foreachBatch(add)
            .option("checkpointLocation", _p(root, "_checkpoints", table))
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
    finally:
        spark.conf.set(STATE_STORE, before)
    return spark.read.schema(SETTLED_DDL).parquet(_p(root, table, "*"))


def hypo_alerts(settled: DataFrame) -> DataFrame:
    """The onsets of low glucose among settled readings: a low one whose predecessor is not low."""
    g, previous = F.col("glucose_mgdl"), F.try_element_at("before", F.lit(-1))
    onset = (g < T.low) & (previous >= T.low) & ~F.isnan(previous)
    return settled.where(onset).select("subject_id", "msg_id", "reading_at", "glucose_mgdl", "latency_sec")


def rate_deliveries(spark: SparkSession, source: str, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Append finished days of every sensor's delivery quality to ``root/deliveries``; returns all days so far."""
    feed = _with_heartbeats(read_feed(spark, source, max_files_per_trigger), root, "received_at", SKEW)
    day = F.window("event_time", "1 day").alias("day")
    messages = feed.where(_after_watermark(F.col("status") != HEARTBEAT)).groupBy("device_serial", day, "msg_id").agg(
        F.count(F.lit(1)).alias("copies"),
        *[F.first(c).alias(c) for c in ("subject_id", "reading_at", "received_at", "status")],
    )
    late = F.col("received_at") > F.col("reading_at") + F.expr("INTERVAL 10 MINUTES")
    days = messages.groupBy("device_serial", "day").agg(
        F.sum("copies").alias("n_rows"),
        (F.sum("copies") - F.count(F.lit(1))).alias("n_duplicates"),
        count_if(late).alias("n_late"),
        count_if(F.col("received_at") < F.col("reading_at")).alias("n_skewed"),
        count_if(F.col("status") != "ok").alias("n_not_ok"),
        count_if(F.col("subject_id").isNull()).alias("n_unpaired"),
    )
    counts = ["n_rows", "n_duplicates", "n_late", "n_skewed", "n_not_ok", "n_unpaired"]
    return append_new(days.select("device_serial", as_wall_clock("day.start").cast("date").alias("day"), *counts), root, "deliveries")


# DuckDB reference statements over the sensor_feed view.
FEED_INGEST_SQL = """SELECT DISTINCT ON (msg_id) msg_id, device_serial, subject_id, reading_at, received_at, glucose_mgdl,
       trend, status, payload_version FROM sensor_feed ORDER BY msg_id"""

STREAM_RANGE_MONITOR_SQL = """WITH k AS (SELECT DISTINCT ON (msg_id) * FROM sensor_feed
  WHERE status = 'ok' AND subject_id IS NOT NULL AND received_at <= reading_at + INTERVAL 2 HOUR ORDER BY msg_id)
SELECT subject_id, date_trunc('hour', reading_at) AS window_start, date_trunc('hour', reading_at) + INTERVAL 1 HOUR AS window_end,
       count(*) AS n, avg(glucose_mgdl) AS mean_glucose,
       100.0 * count(*) FILTER (WHERE glucose_mgdl >= 70 AND glucose_mgdl <= 180) / count(*) AS tir,
       100.0 * count(*) FILTER (WHERE glucose_mgdl < 70) / count(*) AS tbr,
       100.0 * count(*) FILTER (WHERE glucose_mgdl > 180) / count(*) AS tar
FROM k GROUP BY ALL"""

STREAM_HYPO_ALERTS_SQL = """WITH k AS (SELECT DISTINCT ON (msg_id) * FROM sensor_feed WHERE status = 'ok' AND subject_id IS NOT NULL ORDER BY msg_id),
o AS (SELECT *, lag(glucose_mgdl) OVER (PARTITION BY subject_id ORDER BY reading_at, msg_id) AS prev FROM k)
SELECT subject_id, msg_id, reading_at, glucose_mgdl, CAST(epoch(received_at) - epoch(reading_at) AS BIGINT) AS latency_sec
FROM o WHERE glucose_mgdl < 70 AND prev >= 70"""

STREAM_FEED_QUALITY_SQL = """WITH raw AS (SELECT device_serial, CAST(received_at AS DATE) AS day, count(*) AS n_rows,
                   count(DISTINCT msg_id) AS n_distinct FROM sensor_feed GROUP BY ALL),
d AS (SELECT DISTINCT ON (msg_id) * FROM sensor_feed ORDER BY msg_id),
q AS (SELECT device_serial, CAST(received_at AS DATE) AS day,
             count(*) FILTER (WHERE received_at > reading_at + INTERVAL 10 MINUTE) AS n_late,
             count(*) FILTER (WHERE received_at < reading_at) AS n_skewed,
             count(*) FILTER (WHERE status <> 'ok') AS n_not_ok,
             count(*) FILTER (WHERE subject_id IS NULL) AS n_unpaired FROM d GROUP BY ALL)
SELECT device_serial, day, n_rows, n_rows - n_distinct AS n_duplicates, n_late, n_skewed, n_not_ok, n_unpaired
FROM raw JOIN q USING (device_serial, day)"""
