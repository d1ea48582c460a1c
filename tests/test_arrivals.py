"""Tables kept up to date file by file equal those computed at once."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from cgmspark.operators.ingest import INGEST_EXPORTS_SQL, READINGS_SQL
from cgmspark.sources.exports import read_exports
from cgmspark.streaming.exports import DAILY_CONTROL, DAILY_CONTROL_SQL, DAY_PROFILES, ExportTables, rolling_profile
from conftest import duck
from helpers import same_rows


def test_any_batches_and_restarts_give_the_same_tables(spark, small, tmp_out):
    """Files arrive in four steps: rejected ones first, the last step repeating files that came before."""
    ex = read_exports(spark, small)
    ex.rows.write.parquet(f"{tmp_out}/in/export_rows.parquet")
    ids = [r.file_id for r in ex.files.orderBy("exported_at", "file_id").collect()]
    unreadable = ex.files.withColumn("file_name", F.lit("export_log.txt")).withColumn("file_id", F.col("file_id") + 10**6)
    cut = len(ids) // 2
    steps = [unreadable, ex.files.where(F.col("file_id").isin(ids[:cut])), ex.files.where(F.col("file_id").isin(ids[cut:-1])), ex.files]
    seen = []
    for i, files in enumerate(steps):
        files.coalesce(1).write.mode("append").parquet(f"{tmp_out}/in/export_files.parquet")
        tables = ExportTables(spark, f"{tmp_out}/in", f"{tmp_out}/out", (DAILY_CONTROL, DAY_PROFILES))
        tables.update()
        seen.append(tables.readings().count())
    assert seen[0] == 0 < seen[1] < seen[2]
    same_rows(tables.readings().toPandas(), duck(small, INGEST_EXPORTS_SQL), ["file_id", "line_no"])
    same_rows(tables.summary(DAILY_CONTROL).toPandas(), duck(small, DAILY_CONTROL_SQL), ["subject_id", "day"])
    rejected = spark.read.parquet(f"{tmp_out}/out/rejected/batch=*")
    assert rejected.count() == rejected.select("file_id").distinct().count() >= len(ids)
    check_profile(small, rolling_profile(tables.summary(DAY_PROFILES)).collect())


def check_profile(root, rows):
    """Every quartile holds a rank within one per cent of the exact one."""
    values = duck(root, f"""WITH r AS ({READINGS_SQL}), v AS (
        SELECT DISTINCT subject_id, ts, device_mode, bolus_type, basal, correction, bolus, food, carbs, cgm FROM r WHERE ts IS NOT NULL AND cgm IS NOT NULL),
        d AS (SELECT DISTINCT CAST(ts AS DATE) AS as_of FROM v)
        SELECT as_of, round_even((hour(ts) + minute(ts) / 60.0) * 2, 0) / 2 AS bin, list_sort(list(cgm)) AS g
        FROM d JOIN v ON CAST(ts AS DATE) BETWEEN as_of - 13 AND as_of GROUP BY ALL""")
    want = {(r.as_of.date(), r.bin): list(r.g) for r in values.itertuples()}
    assert len(want) == len(rows) > 0
    for r in rows:
        g = want[r.as_of, r.bin]
        assert r.n == len(g) and r.p25 <= r.p50 <= r.p75
        for p, value in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            place = math.ceil(p * len(g))
            lowest, highest = g.index(value) + 1, len(g) - g[::-1].index(value)
            assert max(lowest - place, place - highest, 0) <= max(1, 0.01 * len(g))
