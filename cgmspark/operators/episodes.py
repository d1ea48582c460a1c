"""Low-glucose episodes (gaps and islands over each subject's sequence).

An episode starts at an onset (a low row whose previous row is not low; the
subject's first row never is one) and holds the low rows up to the next
non-low row.  Every low row is tagged with its *anchor*, the position of the
last non-low row before it; all rows of one episode share the anchor, so an
episode is a plain ``groupBy(subject_id, anchor)`` -- no row-by-row scan and
no pairing of onsets with ends.  Anchors and previous-row flags cross block
edges through the per-block carries of :mod:`cgmspark.operators.sequence`.

The subject's last row is left out of an episode's measurements, and an
episode still open at the end stops at that row; time gaps never split an
episode.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cgmspark.constants import THRESHOLDS
from cgmspark.functions.columns import count_if, round_even
from cgmspark.operators.ingest import readings_cte
from cgmspark.operators.sequence import BLOCK, DEFAULT_BLOCK_ROWS, HOME, block_window, with_blocks

T = THRESHOLDS
BY = ["subject_id"]


def _tag(rows: DataFrame, low: Column, block_rows: int) -> DataFrame:
    """Add is_low, _prev_low, _anchor (last earlier non-low position) and the subject's last row.

    One window pass inside each block, one per-block summary (a row per block)
    whose prefix over earlier blocks carries the previous row's flag and the last
    non-low position across block edges, and one join back on (subject, block).
    """
    b = with_blocks(rows.withColumn("is_low", low), block_rows=block_rows).drop(HOME)
    w = block_window(BY)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    nonlow = F.when(~F.col("is_low"), F.col("seq"))
    inner = b.select(
        "*",
        F.lag("is_low").over(w).alias("_pl"),
        F.max(nonlow).over(before).alias("_ain"),
    )
    blocks = b.groupBy(*BY, BLOCK).agg(
        F.max_by("is_low", "seq").alias("_bl"),
        F.max(nonlow).alias("_bn"),
        F.max("seq").alias("_bs"),
        F.max_by("ts", "seq").alias("_bt"),
    )
    earlier = Window.partitionBy(*BY).orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*BY)
    carry = blocks.select(
        *BY,
        BLOCK,
        F.last("_bl").over(earlier).alias("_cl"),
        F.max("_bn").over(earlier).alias("_ca"),
        F.max("_bs").over(whole).alias("_last_seq"),
        F.max_by("_bt", "_bs").over(whole).alias("_last_ts"),
    )
    return inner.join(carry, BY + [BLOCK], "left").select(
        *rows.columns,
        "is_low",
        F.coalesce(F.col("_pl"), F.col("_cl")).alias("_prev_low"),
        F.greatest(F.col("_ain"), F.col("_ca")).alias("_anchor"),
        "_last_seq",
        "_last_ts",
    )


def _episode_rows(rows: DataFrame, low: Column, block_rows: int) -> DataFrame:
    """One row per episode, keyed by (subject_id, _anchor), from a single grouped aggregate.

    A group holds the episode's low rows and the recovered row that ends it; an
    anchor whose next row is not low forms no group.
    """
    t = _tag(rows, low, block_rows)
    is_low, prev_low = F.col("is_low"), F.col("_prev_low")
    onset = is_low & (prev_low == F.lit(False))
    end = ~is_low & (prev_low == F.lit(True))
    measured = is_low & (F.col("seq") != F.col("_last_seq"))
    rel = t.where(F.col("_anchor").isNotNull() & (is_low | end))
    agg = rel.groupBy("subject_id", "_anchor").agg(
        F.min(F.when(onset, F.struct("seq", "ts"))).alias("_on"),
        F.min(F.when(end, F.struct("seq", "ts"))).alias("_end"),
        count_if(measured).alias("_n"),
        F.min(F.when(measured, F.col("cgm"))).alias("_nadir"),
        F.avg(F.when(measured, F.col("cgm"))).alias("_mean"),
        F.max("_last_ts").alias("_last_ts"),
    )
    return agg.where(F.col("_on").isNotNull()).select(
        "subject_id",
        F.col("_on.seq").alias("onset_seq"),
        F.col("_on.ts").alias("event_start"),
        F.hour(F.col("_on.ts")).alias("hour_of_day"),
        F.col("_end.ts").alias("_end_ts"),
        "_last_ts",
        "_n",
        "_nadir",
        "_mean",
    )


def hypo_episodes(
    readings: DataFrame, block_rows: int = DEFAULT_BLOCK_ROWS, minutes_per_reading: int = T.minutes_per_reading
) -> DataFrame:
    """The episodes extract: one row per low-glucose episode over readings with glucose and time.

    Columns: subject_id, onset_seq, event_start, event_end, duration_min,
    nadir_glucose, mean_glucose_during (1 dp), severe ('Yes'/'No'), hour_of_day.
    ``event_end`` is the first recovered reading's time, or the subject's last
    reading for an episode still open at the end.
    """
    kept = readings.where(F.col("cgm").isNotNull() & F.col("ts").isNotNull()).select(
        "subject_id", "seq", "ts", "cgm"
    )
    j = _episode_rows(kept, F.col("cgm") < T.low, block_rows)
    nadir = round_even(F.col("_nadir"), 1)
    return j.select(
        "subject_id",
        "onset_seq",
        "event_start",
        F.coalesce(F.col("_end_ts"), F.col("_last_ts")).alias("event_end"),
        (F.coalesce(F.col("_n"), F.lit(0)) * minutes_per_reading).cast("bigint").alias("duration_min"),
        nadir.alias("nadir_glucose"),
        round_even(F.col("_mean"), 1).alias("mean_glucose_during"),
        F.when(F.col("_nadir") < T.severe_low, "Yes").otherwise("No").alias("severe"),
        F.col("hour_of_day").cast("int").alias("hour_of_day"),
    )


_EPISODE_SQL_BODY = """, k2 AS (
  SELECT *, lag(low) OVER (PARTITION BY subject_id ORDER BY seq) AS prev_low,
         max(CASE WHEN NOT low THEN seq END) OVER (PARTITION BY subject_id ORDER BY seq
             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS anchor,
         max(seq) OVER (PARTITION BY subject_id) AS last_seq,
         last_value(ts) OVER (PARTITION BY subject_id ORDER BY seq
             ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS last_ts
  FROM k
), o AS (
  SELECT subject_id, anchor, seq AS onset_seq, ts AS event_start, hour(ts) AS hour_of_day, last_ts
  FROM k2 WHERE low AND prev_low = false
), e AS (
  SELECT subject_id, anchor, ts AS end_ts FROM k2 WHERE NOT low AND prev_low
), m AS (
  SELECT subject_id, anchor, count(*) AS n, min(cgm) AS nadir, avg(cgm) AS mean
  FROM k2 WHERE low AND anchor IS NOT NULL AND seq <> last_seq GROUP BY subject_id, anchor
)"""

HYPO_EPISODES_SQL = readings_cte(
    """, k AS (SELECT subject_id, seq, ts, cgm, cgm < 70 AS low FROM r WHERE cgm IS NOT NULL AND ts IS NOT NULL)"""
    + _EPISODE_SQL_BODY
    + """
SELECT o.subject_id, o.onset_seq, o.event_start, coalesce(e.end_ts, o.last_ts) AS event_end,
       5 * coalesce(m.n, 0) AS duration_min, round_even(m.nadir * 10, 0) / 10 AS nadir_glucose,
       round_even(m.mean * 10, 0) / 10 AS mean_glucose_during,
       CASE WHEN m.nadir < 54 THEN 'Yes' ELSE 'No' END AS severe,
       CAST(o.hour_of_day AS INTEGER) AS hour_of_day
FROM o LEFT JOIN e USING (subject_id, anchor) LEFT JOIN m USING (subject_id, anchor)"""
)


def hypo_episodes_split(
    readings: DataFrame, block_rows: int = DEFAULT_BLOCK_ROWS, minutes_per_reading: int = T.minutes_per_reading
) -> DataFrame:
    """Episodes over all readings, where a missing glucose counts as not low and so ends an episode.

    Columns: subject_id, onset_seq, event_start, duration_min, nadir_glucose
    (unrounded), severe (boolean), hour_of_day.
    """
    rows = readings.select("subject_id", "seq", "ts", "cgm")
    j = _episode_rows(rows, F.coalesce(F.col("cgm") < T.low, F.lit(False)), block_rows)
    return j.select(
        "subject_id",
        "onset_seq",
        "event_start",
        (F.coalesce(F.col("_n"), F.lit(0)) * minutes_per_reading).cast("bigint").alias("duration_min"),
        F.col("_nadir").alias("nadir_glucose"),
        F.coalesce(F.col("_nadir") < T.severe_low, F.lit(False)).alias("severe"),
        F.col("hour_of_day").cast("int").alias("hour_of_day"),
    )


HYPO_EPISODES_SPLIT_SQL = readings_cte(
    """, k AS (SELECT subject_id, seq, ts, cgm, coalesce(cgm < 70, false) AS low FROM r)"""
    + _EPISODE_SQL_BODY
    + """
SELECT o.subject_id, o.onset_seq, o.event_start, 5 * coalesce(m.n, 0) AS duration_min, m.nadir AS nadir_glucose,
       coalesce(m.nadir < 54, false) AS severe, CAST(o.hour_of_day AS INTEGER) AS hour_of_day
FROM o LEFT JOIN m USING (subject_id, anchor)"""
)


def episodes_by_hour(episodes: DataFrame) -> DataFrame:
    """Episodes by onset hour and severity, with per-hour totals (severe null) and a grand total (both null).

    The grand-total row is present even when there are no episodes.
    """
    cells = episodes.groupBy("hour_of_day", "severe").agg(F.count(F.lit(1)).alias("n"))
    hours = episodes.groupBy("hour_of_day").agg(F.count(F.lit(1)).alias("n")).select(
        "hour_of_day", F.lit(None).cast("string").alias("severe"), "n"
    )
    total = episodes.agg(F.count(F.lit(1)).alias("n")).select(
        F.lit(None).cast("int").alias("hour_of_day"), F.lit(None).cast("string").alias("severe"), "n"
    )
    return cells.unionByName(hours).unionByName(total)


EPISODES_BY_HOUR_SQL = (
    HYPO_EPISODES_SQL.replace("\nSELECT o.subject_id, o.onset_seq,", "\n, ep AS (SELECT o.subject_id, o.onset_seq,", 1)
    + """)
SELECT hour_of_day, severe, count(*) AS n FROM ep GROUP BY hour_of_day, severe
UNION ALL SELECT hour_of_day, NULL, count(*) FROM ep GROUP BY hour_of_day
UNION ALL SELECT NULL, NULL, count(*) FROM ep"""
)


def hypo_recurrence(episodes: DataFrame, within_hours: float = 24.0) -> DataFrame:
    """Per subject: episodes, how many start within a day of the previous one, their share and the median gap."""
    before = F.lag("event_start").over(Window.partitionBy("subject_id").orderBy("onset_seq"))
    seconds = F.expr("timestampdiff(SECOND, _before, event_start)")
    gaps = episodes.withColumn("_before", before).withColumn("_gap", seconds / 3600.0)
    n = F.count(F.lit(1))
    recurrent = count_if(F.coalesce(F.col("_gap") <= within_hours, F.lit(False)))
    return gaps.groupBy("subject_id").agg(
        n.alias("n_episodes"),
        recurrent.alias("n_recurrent"),
        (recurrent * 100.0 / n).alias("recurrent_pct"),
        F.median("_gap").alias("median_gap_hours"),
    )


def episode_stats(episodes_split: DataFrame) -> DataFrame:
    """Cohort totals of the split episodes: count, severe count and share, interpolated median duration."""
    n = F.count(F.lit(1))
    return episodes_split.agg(
        n.alias("n_episodes"),
        count_if(F.col("severe")).alias("n_severe"),
        F.try_divide(count_if(F.col("severe")) * 100.0, n).alias("pct_severe"),
        F.percentile(F.col("duration_min").cast("double"), 0.5).alias("median_duration_min"),
    )


EPISODE_STATS_SQL = (
    HYPO_EPISODES_SPLIT_SQL.replace("\nSELECT o.subject_id, o.onset_seq,", "\n, ep AS (SELECT o.subject_id, o.onset_seq,", 1)
    + """)
SELECT count(*) AS n_episodes, count(*) FILTER (WHERE severe) AS n_severe,
       100.0 * count(*) FILTER (WHERE severe) / nullif(count(*), 0) AS pct_severe,
       quantile_cont(duration_min::DOUBLE, 0.5) AS median_duration_min FROM ep"""
)


def episode_duration_histogram(episodes_split: DataFrame, n_bins: int = 20) -> DataFrame:
    """Equal-width histogram of episode durations from the shortest to the longest; empty bins give n = 0.

    Bin k holds [lo + (k-1) w, lo + k w); the last bin also holds the longest
    episode.  When every episode has the same duration d the range is
    [d - 0.5, d + 0.5].  No rows when there are no episodes.
    """
    counts = episodes_split.groupBy(F.col("duration_min").cast("double").alias("v")).agg(F.count(F.lit(1)).alias("c"))
    raw = counts.agg(F.min("v").alias("_lo"), F.max("v").alias("_hi")).where(F.col("_lo").isNotNull())
    same = F.col("_lo") == F.col("_hi")
    bounds = raw.select(
        F.when(same, F.col("_lo") - 0.5).otherwise(F.col("_lo")).alias("lo"),
        F.when(same, F.col("_hi") + 0.5).otherwise(F.col("_hi")).alias("hi"),
    )
    span = F.col("hi") - F.col("lo")
    k = F.least(F.floor((F.col("v") - F.col("lo")) * float(n_bins) / span) + 1, F.lit(n_bins)).cast("int")
    binned = counts.crossJoin(F.broadcast(bounds)).groupBy(k.alias("bin")).agg(F.sum("c").cast("bigint").alias("n"))
    grid = (
        episodes_split.sparkSession.range(1, n_bins + 1)
        .select(F.col("id").cast("int").alias("bin"))
        .crossJoin(F.broadcast(bounds))
    )
    width = span / float(n_bins)
    return grid.join(binned, "bin", "left").select(
        "bin",
        (F.col("lo") + (F.col("bin") - 1) * width).alias("bin_low"),
        (F.col("lo") + F.col("bin") * width).alias("bin_high"),
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
    )


def episode_duration_histogram_sql(n_bins: int = 20) -> str:
    return (
        HYPO_EPISODES_SPLIT_SQL.replace("\nSELECT o.subject_id, o.onset_seq,", "\n, ep AS (SELECT o.subject_id, o.onset_seq,", 1)
        + f"""),
b0 AS (SELECT min(duration_min)::DOUBLE AS lo0, max(duration_min)::DOUBLE AS hi0 FROM ep HAVING count(*) > 0),
b AS (SELECT CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo, CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END AS hi FROM b0),
c AS (SELECT least(CAST(floor((duration_min - b.lo) * {n_bins}.0 / (b.hi - b.lo)) AS BIGINT) + 1, {n_bins}) AS bin,
             count(*) AS n FROM ep, b GROUP BY ALL)
SELECT CAST(k.bin AS INTEGER) AS bin, b.lo + (k.bin - 1) * (b.hi - b.lo) / {n_bins}.0 AS bin_low,
       b.lo + k.bin * (b.hi - b.lo) / {n_bins}.0 AS bin_high, coalesce(c.n, 0) AS n
FROM (SELECT range AS bin FROM range(1, {n_bins + 1})) k CROSS JOIN b LEFT JOIN c ON c.bin = k.bin"""
    )


EPISODE_DURATION_HISTOGRAM_SQL = episode_duration_histogram_sql()
