"""Streaming jobs give the batch results over any sequence of files, restarts included."""

from __future__ import annotations

import datetime as dt
import os
import random

import duckdb
import pytest
from pyspark.sql import functions as F

from cgmspark.operators.features import onset_training_set
from cgmspark.streaming import feed
from helpers import same_rows


def expected(parts: str, sql: str):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW sensor_feed AS SELECT * FROM '{parts}/*/*.parquet'")
    return con.execute(sql).df()


def test_restarts_redeliveries_and_late_messages_change_nothing(spark, small, tmp_out):
    """The feed comes in three files; each later one also repeats some messages of the file before it."""
    whole = spark.read.parquet(os.path.join(small, "sensor_feed.parquet"))
    low, high = whole.approxQuantile("msg_id", [0.33, 0.66], 0)
    pieces = [whole.where(F.col("msg_id") <= low), whole.where((F.col("msg_id") > low) & (F.col("msg_id") <= high)), whole.where(F.col("msg_id") > high)]
    parts, out, closed = f"{tmp_out}/parts", f"{tmp_out}/out", []
    feed.send_heartbeat(spark, out, "2000-01-01 00:00:00")
    for i, piece in enumerate(pieces):
        again = pieces[i - 1].where(F.col("msg_id") > (0, low, high)[i] - 20) if i else piece.limit(0)
        piece.unionByName(again).coalesce(1).write.parquet(f"{parts}/{i}")
        messages = feed.land_messages(spark, f"{parts}/*", out)
        if i == 2:
            feed.send_heartbeat(spark, out, "2025-01-01 00:00:00")
        windows = feed.monitor_range(spark, out)
        settled = feed.settle_readings(spark, out, "readings", F.lit(True))
        days = feed.rate_deliveries(spark, f"{parts}/*", out)
        closed.append((windows.count(), settled.count(), days.count()))
    assert all(a < b for before, after in zip(closed, closed[1:]) for a, b in zip(before, after))
    same_rows(messages.toPandas(), expected(parts, feed.FEED_INGEST_SQL), ["msg_id"])
    same_rows(windows.toPandas(), expected(parts, feed.STREAM_RANGE_MONITOR_SQL), ["subject_id", "window_start"])
    same_rows(feed.hypo_alerts(settled).toPandas(), expected(parts, feed.STREAM_HYPO_ALERTS_SQL), ["msg_id"])
    same_rows(days.toPandas(), expected(parts, feed.STREAM_FEED_QUALITY_SQL), ["device_serial", "day"])


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_readings_settle_in_time_order(spark, tmp_out, zone):
    """Invented readings over a clock change, sent in random order in four files."""
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        start, rng = dt.datetime(2024, 3, 10, 0, 0), random.Random(2)
        sent = []
        for i in range(60):
            at = start + dt.timedelta(minutes=5 * (i // 2 * 2))
            glucose = None if i % 13 == 5 else float(rng.choice([60, 65, 80, 120]))
            sent.append((i, "s", 1 + i % 2, at, at + dt.timedelta(seconds=i), glucose, None, "ok", 1))
        mixed = rng.sample(sent, len(sent))
        feed.send_heartbeat(spark, tmp_out, "2000-01-01 00:00:00")
        for i in range(4):
            spark.createDataFrame(mixed[i::4], feed.FEED_SCHEMA).coalesce(1).write.parquet(f"{tmp_out}/in/{i}")
            feed.land_messages(spark, f"{tmp_out}/in/*", tmp_out)
            assert feed.settle_readings(spark, tmp_out, "readings", F.lit(True)).count() == 0
        feed.send_heartbeat(spark, tmp_out, "2024-03-20 00:00:00")
        got = {r.msg_id: r for r in feed.settle_readings(spark, tmp_out, "readings", F.lit(True)).collect()}
        assert len(got) == len(sent)
        for subject in (1, 2):
            own = sorted((r for r in sent if r[2] == subject), key=lambda r: (r[3], r[0]))
            for k, r in enumerate(own):
                before = [None if v != v else v for v in got[r[0]].before]
                assert before == [x[5] for x in own[max(0, k - feed.HISTORY) : k]] and got[r[0]].reading_at == r[3]
                assert got[r[0]].latency_sec == r[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_readings_of_one_subject_settle_in_several_tasks(spark, tmp_out):
    """Invented readings of one subject over four days; its history must not have to fit in one task."""
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(coalesce, "false")
    try:
        start = dt.datetime(2024, 5, 1)
        times = [start + dt.timedelta(minutes=20 * i) for i in range(288)]
        sent = [(i, "s", 1, at, at, float(70 + i), None, "ok", 1) for i, at in enumerate(times)]
        spark.createDataFrame(sent, feed.FEED_SCHEMA).write.parquet(f"{tmp_out}/messages")
        feed.send_heartbeat(spark, tmp_out, "2024-05-20 00:00:00")
        settled = feed.settle_readings(spark, tmp_out, "readings", F.lit(True))
        got = {r.msg_id: r for r in settled.withColumn("file", F.input_file_name()).collect()}
        assert len({r.file for r in got.values()}) > 1
        assert all(got[i].before == [float(70 + k) for k in range(max(0, i - feed.HISTORY), i)] for i in range(288))
    finally:
        spark.conf.unset(coalesce)


def expected_rows(root: str):
    return duckdb.sql(
        f"SELECT DISTINCT ON (msg_id) * FROM '{root}/sensor_feed.parquet' "
        "WHERE status = 'ok' AND subject_id IS NOT NULL AND glucose_mgdl IS NOT NULL ORDER BY msg_id"
    ).df().sort_values(["subject_id", "reading_at", "msg_id"])
