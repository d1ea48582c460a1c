"""How glucose answers meals, what came before its lows, and the standard indices of a glucose report."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cgmspark.functions.columns import pct, wall_clock_micros
from cgmspark.operators.cleaning import CLEAN_CTE
from cgmspark.operators.episodes import HYPO_EPISODES_SQL
from cgmspark.operators.ingest import readings_cte

MINUTE = 60_000_000
RESPONSE_MINUTES = 120
LOOKBACK_MINUTES = 300
SLOT_MINUTES = 5


def meal_excursions(cleaned: DataFrame, minutes: int = RESPONSE_MINUTES) -> DataFrame:
    """For every meal, the highest glucose of the next two hours, the rise to it and the time until it.

    Time is cut into blocks of that length. What follows a meal is the rest of its own block and the start of the next,
    so each glucose reading also goes to the block before its own, moved back by one length. Both parts are running
    values over a block, whose cost does not grow with the number of readings in two hours.
    """
    length = minutes * MINUTE
    columns = ["file_id", "line_no", "subject_id", "ts", "carbs", "cgm"]
    own = cleaned.select(*columns, wall_clock_micros("ts").alias("at"), F.lit(True).alias("home"))
    own = own.withColumn("place", F.col("at"))
    moved = own.where("cgm is not null").withColumns({"place": F.col("at") - length, "home": F.lit(False)})
    rows = own.unionByName(moved).withColumns({"block": F.floor(F.col("place") / length), "back": -F.col("place")})
    blocks = Window.partitionBy("subject_id", "block")
    rest = blocks.orderBy("back").rangeBetween(Window.unboundedPreceding, -1)
    start = blocks.orderBy("place").rangeBetween(Window.unboundedPreceding, 0)
    found = F.col("cgm").isNotNull()
    # The highest value, and the earliest time among equal ones.
    value = F.struct("cgm", (-F.col("at")).alias("before"))
    of = lambda part: F.when(found & part, value)
    home = F.col("home")
    return (
        rows.withColumns({"n_rest": F.count(of(home)).over(rest), "rest": F.max(of(home)).over(rest)})
        .withColumns({"n_start": F.count(of(~home)).over(start), "start": F.max(of(~home)).over(start)})
        .where("home and carbs > 0")
        .withColumns({"n_after": F.col("n_rest") + F.col("n_start"), "peak": F.greatest("rest", "start")})
        .select(
            "file_id", "line_no", "subject_id", "ts", "carbs", F.col("cgm").alias("glucose_at_meal"), "n_after",
            F.col("peak.cgm").alias("peak_glucose"), (F.col("peak.cgm") - F.col("cgm")).alias("rise"),
            ((-F.col("peak.before") - F.col("at")) / MINUTE).alias("minutes_to_peak"),
        )
    )


def hypo_antecedents(episodes: DataFrame, cleaned: DataFrame, minutes: int = LOOKBACK_MINUTES) -> DataFrame:
    """Insulin, carbohydrate, exercise and the highest glucose in the five hours before each low-glucose episode.

    Episodes are laid on their subject's time line of readings, which is cut into blocks as long as the lookback. What came
    before an episode is the start of its own block and the end of the one before, so each reading also goes to the next
    block, moved on by one length. Both parts are running values over a block, whose cost does not grow with the number of
    readings in five hours. Doses are 0 and the other values null (``exercise``: false) when nothing is found.
    """
    length = minutes * MINUTE
    values = ["bolus", "correction", "carbs", "cgm", "device_mode"]
    readings = cleaned.select("subject_id", *values, wall_clock_micros("ts").alias("at"))
    starts = episodes.select(
        "subject_id", F.struct("onset_seq", "event_start", "severe").alias("episode"), wall_clock_micros("event_start").alias("at")
    )
    line = (
        readings.withColumns({"place": F.col("at"), "moved": F.lit(False)})
        .unionByName(readings.withColumns({"place": F.col("at") + length, "moved": F.lit(True)}))
        .unionByName(starts.withColumn("place", F.col("at")), allowMissingColumns=True)
        .withColumns({"block": F.floor(F.col("place") / length), "back": -F.col("place")})
    )
    blocks = Window.partitionBy("subject_id", "block")
    parts = {
        "own": (~F.col("moved"), blocks.orderBy("place").rangeBetween(Window.unboundedPreceding, -1)),
        "previous": (F.col("moved"), blocks.orderBy("back").rangeBetween(Window.unboundedPreceding, 0)),
    }
    sought = {
        **{dose: (F.sum, F.when(F.col(dose) > 0, F.col(dose))) for dose in ("bolus", "correction", "carbs")},
        "bolus_at": (F.max, F.when(F.col("bolus") > 0, F.col("at"))),
        "exercise": (F.max, F.lower("device_mode") == "exercise"),
        "cgm": (F.max, F.col("cgm")),
    }
    for part, (rows, window) in parts.items():
        line = line.withColumns({f"{part}_{k}": of(F.when(rows, value)).over(window) for k, (of, value) in sought.items()})

    def total(dose: str):
        return sum((F.coalesce(f"{part}_{dose}", F.lit(0.0)) for part in parts), F.lit(0.0))

    def latest(name: str):
        return F.greatest(*[f"{part}_{name}" for part in parts])

    found = {
        "bolus_units": total("bolus"), "correction_units": total("correction"), "carbs_g": total("carbs"),
        "minutes_since_bolus": (F.col("at") - latest("bolus_at")) / MINUTE,
        "exercise": F.coalesce(latest("exercise"), F.lit(False)),
        "max_glucose": latest("cgm"),
    }
    return line.where("episode is not null").select("subject_id", "episode.*", *[v.alias(k) for k, v in found.items()])


def glycaemic_indices(cleaned: DataFrame) -> DataFrame:
    """Management indicator, glycaemia risk index, low and high glucose risk, and day-to-day variation per subject."""
    g, n = F.col("cgm"), F.count(F.lit(1))
    valid = cleaned.where(g >= 1)
    f = (F.pow(F.log(g), F.lit(1.084)) - 5.381) * 1.509
    risk = 3 * pct(g < 54, n) + 2.4 * pct((g >= 54) & (g < 70), n) + 1.6 * pct(g > 250, n) + 0.8 * pct((g > 180) & (g <= 250), n)
    indices = valid.groupBy("subject_id").agg(
        n.alias("n"),
        (F.avg(g) * 0.02392 + 3.31).alias("gmi"),
        F.least(risk, F.lit(100.0)).alias("gri"),
        F.avg(F.when(f < 0, 10 * f * f).otherwise(0.0)).alias("lbgi"),
        F.avg(F.when(f > 0, 10 * f * f).otherwise(0.0)).alias("hbgi"),
    )
    slot = F.floor((F.hour("ts") * 60 + F.minute("ts")) / SLOT_MINUTES).alias("slot")
    slots = valid.groupBy("subject_id", F.to_date("ts").alias("day"), slot).agg(F.avg(g).alias("mean"))
    day_before = Window.partitionBy("subject_id", "slot").orderBy(F.unix_date("day")).rangeBetween(-1, -1)
    change = F.abs(F.col("mean") - F.first("mean").over(day_before))
    variation = slots.select("subject_id", change.alias("change")).groupBy("subject_id").agg(F.avg("change").alias("modd"))
    return indices.join(variation, "subject_id")


MEAL_EXCURSIONS_SQL = readings_cte(
    CLEAN_CTE
    + """, m AS (SELECT * FROM c WHERE carbs > 0),
a AS (SELECT m.file_id, m.line_no, count(*) AS n_after, max(x.cgm) AS peak, arg_max(x.ts, (x.cgm, -epoch_us(x.ts))) AS peak_at
      FROM m JOIN c x ON x.subject_id = m.subject_id AND x.cgm IS NOT NULL AND x.ts > m.ts AND x.ts <= m.ts + INTERVAL 120 MINUTE
      GROUP BY ALL)
SELECT m.file_id, m.line_no, m.subject_id, m.ts, m.carbs, m.cgm AS glucose_at_meal, coalesce(a.n_after, 0) AS n_after,
       a.peak AS peak_glucose, a.peak - m.cgm AS rise, (epoch_us(a.peak_at) - epoch_us(m.ts)) / 60000000.0 AS minutes_to_peak
FROM m LEFT JOIN a USING (file_id, line_no)"""
)

GLYCAEMIC_INDICES_SQL = readings_cte(
    CLEAN_CTE
    + """, v AS (SELECT subject_id, ts, cgm AS g, 1.509 * (pow(ln(cgm), 1.084) - 5.381) AS f FROM c WHERE cgm >= 1),
s AS (SELECT subject_id, CAST(ts AS DATE) AS day, (hour(ts) * 60 + minute(ts)) // 5 AS slot, avg(g) AS mean FROM v GROUP BY ALL),
d AS (SELECT a.subject_id, avg(abs(a.mean - b.mean)) AS modd
      FROM s a JOIN s b ON a.subject_id = b.subject_id AND a.slot = b.slot AND a.day = b.day + 1 GROUP BY ALL)
SELECT v.subject_id, count(*) AS n, 3.31 + 0.02392 * avg(g) AS gmi,
       least(100, (3 * count(*) FILTER (WHERE g < 54) + 2.4 * count(*) FILTER (WHERE g >= 54 AND g < 70)
         + 1.6 * count(*) FILTER (WHERE g > 250) + 0.8 * count(*) FILTER (WHERE g > 180 AND g <= 250)) * 100.0 / count(*)) AS gri,
       avg(CASE WHEN f < 0 THEN 10 * f * f ELSE 0 END) AS lbgi, avg(CASE WHEN f > 0 THEN 10 * f * f ELSE 0 END) AS hbgi,
       any_value(d.modd) AS modd
FROM v LEFT JOIN d USING (subject_id) GROUP BY v.subject_id"""
)

HYPO_ANTECEDENTS_SQL = readings_cte(
    CLEAN_CTE
    + ", e AS (" + HYPO_EPISODES_SQL + """), x AS (
  SELECT e.subject_id, e.onset_seq, c.*, e.event_start FROM e JOIN c ON c.subject_id = e.subject_id
    AND c.ts < e.event_start AND c.ts >= e.event_start - INTERVAL 300 MINUTE)
SELECT e.subject_id, e.onset_seq, any_value(e.event_start) AS event_start, any_value(e.severe) AS severe,
       coalesce(sum(x.bolus) FILTER (WHERE x.bolus > 0), 0) AS bolus_units,
       coalesce(sum(x.correction) FILTER (WHERE x.correction > 0), 0) AS correction_units,
       coalesce(sum(x.carbs) FILTER (WHERE x.carbs > 0), 0) AS carbs_g,
       (epoch_us(any_value(e.event_start)) - max(epoch_us(x.ts)) FILTER (WHERE x.bolus > 0)) / 60000000.0 AS minutes_since_bolus,
       coalesce(bool_or(lower(x.device_mode) = 'exercise'), false) AS exercise, max(x.cgm) AS max_glucose
FROM e LEFT JOIN x ON x.subject_id = e.subject_id AND x.onset_seq = e.onset_seq GROUP BY e.subject_id, e.onset_seq"""
)
