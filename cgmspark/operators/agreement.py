"""Live sensor messages held against exported readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cgmspark.functions.columns import wall_clock_micros
from cgmspark.operators.cleaning import CLEAN_CTE
from cgmspark.operators.ingest import readings_cte

MAX_GAP_SECONDS = 150
BLOCK_SECONDS = 6 * 3600


def live_readings(messages: DataFrame) -> DataFrame:
    """Each paired message with a glucose value once."""
    g = F.col("glucose_mgdl")
    kept = messages.where((F.col("status") == "ok") & F.col("subject_id").isNotNull() & g.isNotNull())
    return kept.select("msg_id", "subject_id", "reading_at", "glucose_mgdl").dropDuplicates(["msg_id"])


def feed_reconciliation(messages: DataFrame, cleaned: DataFrame) -> DataFrame:
    """Per subject and day, the readings that came live and those that were exported, and which source lacks the day."""
    live = live_readings(messages).groupBy("subject_id", F.to_date("reading_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n_live"), F.avg("glucose_mgdl").alias("mean_live")
    )
    exported = cleaned.where("cgm is not null").groupBy("subject_id", F.to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("n_exported"), F.avg("cgm").alias("mean_exported")
    )
    status = F.when(F.col("n_exported").isNull(), "live_only").when(F.col("n_live").isNull(), "export_only").otherwise("both")
    none = F.lit(0).cast("long")
    return live.join(exported, ["subject_id", "day"], "full").select(
        "subject_id", "day", F.coalesce("n_live", none).alias("n_live"), F.coalesce("n_exported", none).alias("n_exported"),
        "mean_live", "mean_exported", status.alias("status"),
    )


def nearest_readings(messages: DataFrame, cleaned: DataFrame, max_gap: int = MAX_GAP_SECONDS, block: int = BLOCK_SECONDS) -> DataFrame:
    """Every live reading with the exported one nearest in time, if at most ``max_gap`` seconds apart.

    Ties go to the earlier time, then the smaller ``seq``. Both sources are laid on one time line per subject and
    ``block`` seconds, where the last exported reading before a message and the first one after it are carried along;
    exported readings near a block's edge also lie in the block beyond it. So no two readings are ever paired to be
    compared, and a subject with many readings spreads over its blocks.
    """
    micros = 1_000_000
    exported = (
        cleaned.where("cgm > 0")
        .groupBy("subject_id", "ts")
        .agg(F.min_by(F.struct("seq", "file_id", "line_no", "cgm"), "seq").alias("e"))
        .select("subject_id", wall_clock_micros("ts").alias("at"), F.struct(wall_clock_micros("ts").alias("at"), "ts", "e.*").alias("export"))
    )
    edges = F.array_distinct(F.transform(F.array(F.lit(-max_gap), F.lit(0), F.lit(max_gap)), lambda s: F.floor((F.col("at") + s * micros) / (block * micros))))
    live = live_readings(messages).where(~F.isnan("glucose_mgdl") & (F.abs("glucose_mgdl") < float("inf")))
    live = live.withColumn("at", wall_clock_micros("reading_at"))
    line = exported.withColumn("block", F.explode(edges)).unionByName(
        live.select("subject_id", "at", F.floor(F.col("at") / (block * micros)).alias("block"), F.struct("msg_id", "reading_at", "glucose_mgdl").alias("live")),
        allowMissingColumns=True,
    )
    place = Window.partitionBy("subject_id", "block")
    before = F.last("export", ignorenulls=True).over(place.orderBy("at", F.col("export").isNull()))
    after = F.last("export", ignorenulls=True).over(place.orderBy(F.desc("at"), F.col("export").isNull()))

    def gap(side: str):
        return F.when(F.abs(F.col(side)["at"] - F.col("at")) <= max_gap * micros, F.abs(F.col(side)["at"] - F.col("at")))

    near = line.withColumns({"before": before, "after": after}).where("live is not null")
    closer = F.when(gap("before").isNotNull() & (gap("before") <= F.coalesce(gap("after"), gap("before"))), F.col("before")).when(
        gap("after").isNotNull(), F.col("after")
    )
    return near.withColumn("export", closer).select(
        "subject_id", "live.*", F.col("export.ts").alias("ts"), "export.seq", "export.file_id", "export.line_no", "export.cgm",
        (F.abs(F.col("export.at") - F.col("at")) / micros).alias("gap_sec"),
    )


def sensor_agreement(pairs: DataFrame) -> DataFrame:
    """Per subject, how live readings differ from their nearest exported ones: bias, mean relative difference and gap."""
    off = F.col("glucose_mgdl") - F.col("cgm")
    return pairs.groupBy("subject_id").agg(
        F.count(F.lit(1)).alias("n_live"), F.count("cgm").alias("n_paired"), F.avg(off).alias("bias"),
        F.avg(F.abs(off) * 100.0 / F.col("cgm")).alias("mard"), F.avg("gap_sec").alias("mean_gap_sec"),
    )


_LIVE_CTE = """, l AS (SELECT DISTINCT ON (msg_id) * FROM sensor_feed
  WHERE status = 'ok' AND subject_id IS NOT NULL AND glucose_mgdl IS NOT NULL ORDER BY msg_id)
"""

FEED_RECONCILIATION_SQL = readings_cte(
    CLEAN_CTE + _LIVE_CTE + """, a AS (SELECT subject_id, CAST(reading_at AS DATE) AS day, count(*) AS n_live, avg(glucose_mgdl) AS mean_live FROM l GROUP BY ALL),
b AS (SELECT subject_id, CAST(ts AS DATE) AS day, count(*) AS n_exported, avg(cgm) AS mean_exported FROM c WHERE cgm IS NOT NULL GROUP BY ALL)
SELECT subject_id, day, coalesce(n_live, 0) AS n_live, coalesce(n_exported, 0) AS n_exported, mean_live, mean_exported,
       CASE WHEN n_exported IS NULL THEN 'live_only' WHEN n_live IS NULL THEN 'export_only' ELSE 'both' END AS status
FROM a FULL JOIN b USING (subject_id, day)"""
)

SENSOR_AGREEMENT_SQL = readings_cte(
    CLEAN_CTE + _LIVE_CTE + """, p AS (SELECT l.msg_id, c.cgm, abs(epoch_us(l.reading_at) - epoch_us(c.ts)) / 1000000.0 AS gap,
    row_number() OVER (PARTITION BY l.msg_id ORDER BY abs(epoch_us(l.reading_at) - epoch_us(c.ts)), c.ts, c.seq) AS place
  FROM l JOIN c ON c.subject_id = l.subject_id AND c.cgm > 0 AND c.ts BETWEEN l.reading_at - INTERVAL 150 SECOND AND l.reading_at + INTERVAL 150 SECOND)
SELECT l.subject_id, count(*) AS n_live, count(p.cgm) AS n_paired, avg(glucose_mgdl - p.cgm) AS bias,
       avg(100 * abs(glucose_mgdl - p.cgm) / p.cgm) AS mard, avg(p.gap) AS mean_gap_sec
FROM l LEFT JOIN p ON p.msg_id = l.msg_id AND p.place = 1 WHERE isfinite(glucose_mgdl) GROUP BY l.subject_id"""
)
