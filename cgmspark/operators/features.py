"""Model inputs built from each subject's reading sequence.

Every frame here counts rows, not time ("30 minutes" is six readings).  Windows
run over ``(subject_id, block)`` partitions with halo rows copied across block
edges (:func:`cgmspark.operators.sequence.with_blocks`), so the frames are
exact while no task ever holds more than one block of one subject.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cgmspark.constants import THRESHOLDS
from cgmspark.operators.ingest import readings_cte
from cgmspark.operators.sequence import DEFAULT_BLOCK_ROWS, HOME, block_window, number_rows, with_blocks
from cgmspark.operators.sizing import broadcast_if_small

T = THRESHOLDS
BY = ["subject_id"]

# The nine features of the low-glucose model, in model order.
ONSET_FEATURES = (
    "cgm",
    "cgm_mean_30m",
    "cgm_min_30m",
    "cgm_std_30m",
    "cgm_slope_30m",
    "cgm_last_delta",
    "recent_bolus_30m",
    "recent_carbs_30m",
    "basal",
)


def _all_present(c: str, w: Window, k: int) -> Column:
    return F.count(c).over(w) == k


def onset_training_set(readings: DataFrame, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Feature rows for predicting a low within the next six readings.

    Six-row glucose mean / min / sample SD, 30-minute slope, last change,
    six-row bolus and carb sums (null unless all six are present), basal, and
    ``label`` = 1 when any of the next six non-null readings is below 70.  Rows
    with any null and rows already low are dropped.
    """
    cols = ["subject_id", "seq", "file_id", "line_no", "cgm", "bolus", "carbs", "basal"]
    b = with_blocks(readings.select(*cols), block_rows=block_rows, before=6, after=6)
    w = block_window(BY)
    six = w.rowsBetween(-5, 0)
    ahead = w.rowsBetween(1, 6)
    g = F.col("cgm")
    feats = b.select(
        "file_id",
        "line_no",
        "subject_id",
        HOME,
        g.alias("cgm"),
        F.when(_all_present("cgm", six, 6), F.avg(g).over(six)).alias("cgm_mean_30m"),
        F.when(_all_present("cgm", six, 6), F.min(g).over(six)).alias("cgm_min_30m"),
        F.when(_all_present("cgm", six, 6), F.stddev_samp(g).over(six)).alias("cgm_std_30m"),
        ((g - F.lag(g, 6).over(w)) / 6.0).alias("cgm_slope_30m"),
        (g - F.lag(g, 1).over(w)).alias("cgm_last_delta"),
        F.when(_all_present("bolus", six, 6), F.sum("bolus").over(six)).alias("recent_bolus_30m"),
        F.when(_all_present("carbs", six, 6), F.sum("carbs").over(six)).alias("recent_carbs_30m"),
        F.col("basal"),
        F.when(F.min(g).over(ahead) < T.low, 1).otherwise(0).alias("label"),
    )
    complete = F.lit(True)
    for c in ONSET_FEATURES:
        complete = complete & F.col(c).isNotNull()
    return feats.where(F.col(HOME) & complete & (g >= T.low)).drop(HOME)


ONSET_TRAINING_SET_SQL = readings_cte(
    """, w AS (
  SELECT file_id, line_no, subject_id, cgm,
    CASE WHEN count(cgm) OVER s6 = 6 THEN avg(cgm) OVER s6 END AS cgm_mean_30m,
    CASE WHEN count(cgm) OVER s6 = 6 THEN min(cgm) OVER s6 END AS cgm_min_30m,
    CASE WHEN count(cgm) OVER s6 = 6 THEN stddev_samp(cgm) OVER s6 END AS cgm_std_30m,
    (cgm - lag(cgm, 6) OVER o) / 6.0 AS cgm_slope_30m,
    cgm - lag(cgm, 1) OVER o AS cgm_last_delta,
    CASE WHEN count(bolus) OVER s6 = 6 THEN sum(bolus) OVER s6 END AS recent_bolus_30m,
    CASE WHEN count(carbs) OVER s6 = 6 THEN sum(carbs) OVER s6 END AS recent_carbs_30m,
    basal,
    CASE WHEN min(cgm) OVER a6 < 70 THEN 1 ELSE 0 END AS label
  FROM r
  WINDOW o AS (PARTITION BY subject_id ORDER BY seq),
         s6 AS (PARTITION BY subject_id ORDER BY seq ROWS BETWEEN 5 PRECEDING AND CURRENT ROW),
         a6 AS (PARTITION BY subject_id ORDER BY seq ROWS BETWEEN 1 FOLLOWING AND 6 FOLLOWING))
SELECT * FROM w WHERE cgm IS NOT NULL AND cgm_mean_30m IS NOT NULL AND cgm_min_30m IS NOT NULL
  AND cgm_std_30m IS NOT NULL AND cgm_slope_30m IS NOT NULL AND cgm_last_delta IS NOT NULL
  AND recent_bolus_30m IS NOT NULL AND recent_carbs_30m IS NOT NULL AND basal IS NOT NULL AND cgm >= 70"""
)


def _with_length(readings: DataFrame) -> DataFrame:
    """Attach each subject's row count ``_n`` (a one-row-per-subject table, broadcast after a size check)."""
    sizes = readings.groupBy("subject_id").agg(F.max("seq").alias("_n"))
    return readings.join(broadcast_if_small(sizes), "subject_id")


def forecast_windows(readings: DataFrame, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Sliding windows: twelve rows of [cgm, bolus, carbs, basal] history and the next six glucose values.

    One sample per zero-based position t with 12 <= t < n - 6; nulls stay in place.
    """
    r = _with_length(readings.select("subject_id", "seq", "cgm", "bolus", "carbs", "basal"))
    b = with_blocks(r, block_rows=block_rows, before=12, after=5)
    w = block_window(BY)
    step = F.array(F.col("cgm"), F.col("bolus"), F.col("carbs"), F.col("basal"))
    inputs = F.array(*[F.lag(step, k).over(w) for k in range(12, 0, -1)])
    targets = F.array(*[F.col("cgm") if k == 0 else F.lead("cgm", k).over(w) for k in range(6)])
    t = F.col("seq") - 1
    out = b.select("subject_id", t.alias("t"), HOME, "_n", inputs.alias("inputs"), targets.alias("targets"))
    return out.where(F.col(HOME) & (F.col("t") >= 12) & (F.col("t") < F.col("_n") - 6)).select(
        "subject_id", "t", "inputs", "targets"
    )


FORECAST_WINDOWS_SQL = readings_cte(
    """, x AS (
  SELECT subject_id, seq - 1 AS t, max(seq) OVER (PARTITION BY subject_id) AS n,
    [""" + ", ".join(
        f"lag([cgm, bolus, carbs, basal], {k}) OVER o" for k in range(12, 0, -1)
    ) + """] AS inputs,
    [cgm, """ + ", ".join(f"lead(cgm, {k}) OVER o" for k in range(1, 6)) + """] AS targets
  FROM r WINDOW o AS (PARTITION BY subject_id ORDER BY seq))
SELECT subject_id, t, inputs, targets FROM x WHERE t >= 12 AND t < n - 6"""
)


def forecast_baseline_mae(windows: DataFrame) -> DataFrame:
    """Error of repeating the last reading for the next six steps, per horizon and overall (horizon null)."""
    last = F.col("inputs")[11][0]
    complete = last.isNotNull() & F.forall("targets", lambda x: x.isNotNull())
    usable = windows.where(complete).select(
        F.col("subject_id"), F.col("t"), last.alias("_last"), F.posexplode("targets").alias("_h", "_y")
    )
    err = F.abs(F.col("_y") - F.col("_last"))
    per_h = usable.groupBy((F.col("_h") + 1).cast("int").alias("horizon")).agg(
        F.count(F.lit(1)).alias("n_samples"), F.avg(err).alias("mae")
    )
    overall = usable.agg(
        F.floor(F.count(F.lit(1)) / 6).alias("n_samples"), F.avg(err).alias("mae")  # six errors a window
    ).select(F.lit(None).cast("int").alias("horizon"), "n_samples", "mae")
    return per_h.unionByName(overall)


FORECAST_BASELINE_MAE_SQL = (
    FORECAST_WINDOWS_SQL.replace("\nSELECT subject_id, t, inputs, targets FROM x", "\n, fw AS (SELECT subject_id, t, inputs, targets FROM x", 1)
    + """), u AS (
  SELECT subject_id, t, inputs[12][1] AS last, unnest(targets) AS y, unnest(range(1, 7)) AS horizon FROM fw
  WHERE inputs[12][1] IS NOT NULL AND list_count(targets) = 6)
SELECT CAST(horizon AS INTEGER) AS horizon, count(*) AS n_samples, avg(abs(y - last)) AS mae FROM u GROUP BY horizon
UNION ALL SELECT NULL, count(DISTINCT (subject_id, t)), avg(abs(y - last)) FROM u"""
)


def response_features(readings: DataFrame, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Training rows for the glucose response model, for 6 <= t < n - 1.

    cgm = g[t], delta_30m = g[t] - g[t-6], seven-row bolus and carb sums
    (t-6..t; null if any is null), basal, target = g[t+1] - g[t].
    """
    r = _with_length(readings.select("subject_id", "seq", "cgm", "bolus", "carbs", "basal"))
    b = with_blocks(r, block_rows=block_rows, before=6, after=1)
    w = block_window(BY)
    seven = w.rowsBetween(-6, 0)
    g = F.col("cgm")
    t = F.col("seq") - 1
    out = b.select(
        "subject_id",
        t.alias("t"),
        HOME,
        "_n",
        g.alias("cgm"),
        (g - F.lag(g, 6).over(w)).alias("delta_30m"),
        F.when(_all_present("bolus", seven, 7), F.sum("bolus").over(seven)).alias("bolus_35m"),
        F.when(_all_present("carbs", seven, 7), F.sum("carbs").over(seven)).alias("carbs_35m"),
        F.col("basal"),
        (F.lead(g, 1).over(w) - g).alias("target"),
    )
    return out.where(F.col(HOME) & (F.col("t") >= 6) & (F.col("t") < F.col("_n") - 1)).drop(HOME, "_n")


RESPONSE_FEATURES_SQL = readings_cte(
    """, x AS (
  SELECT subject_id, seq - 1 AS t, max(seq) OVER (PARTITION BY subject_id) AS n, cgm,
    cgm - lag(cgm, 6) OVER o AS delta_30m,
    CASE WHEN count(bolus) OVER s7 = 7 THEN sum(bolus) OVER s7 END AS bolus_35m,
    CASE WHEN count(carbs) OVER s7 = 7 THEN sum(carbs) OVER s7 END AS carbs_35m,
    basal, lead(cgm, 1) OVER o - cgm AS target
  FROM r WINDOW o AS (PARTITION BY subject_id ORDER BY seq),
               s7 AS (PARTITION BY subject_id ORDER BY seq ROWS BETWEEN 6 PRECEDING AND CURRENT ROW))
SELECT subject_id, t, cgm, delta_30m, bolus_35m, carbs_35m, basal, target FROM x WHERE t >= 6 AND t < n - 1"""
)


def largest_meal(readings: DataFrame, horizon: int = 24) -> DataFrame:
    """Per subject, the largest-carb row with six rows of history and ``horizon`` rows after it (first on ties)."""
    r = _with_length(readings.select("subject_id", "seq", "ts", "carbs"))
    t = F.col("seq") - 1
    cand = r.where(F.col("carbs").isNotNull() & (t >= 6) & (t < F.col("_n") - horizon))
    best = F.max_by(
        F.struct((F.col("seq") - 1).alias("t"), "seq", "ts", "carbs"),
        F.struct(F.col("carbs"), -F.col("seq")),
    )
    return cand.groupBy("subject_id").agg(best.alias("_b")).select(
        "subject_id", F.col("_b.t").alias("t"), F.col("_b.seq").alias("seq"), F.col("_b.ts").alias("ts"),
        F.col("_b.carbs").alias("carbs"),
    )


def largest_meal_sql(horizon: int = 24) -> str:
    return readings_cte(
        f""", x AS (SELECT subject_id, seq - 1 AS t, seq, ts, carbs, max(seq) OVER (PARTITION BY subject_id) AS n FROM r)
SELECT subject_id, arg_max(t, (carbs, -t)) AS t, arg_max(seq, (carbs, -t)) AS seq, arg_max(ts, (carbs, -t)) AS ts,
       max(carbs) AS carbs
FROM x WHERE carbs IS NOT NULL AND t >= 6 AND t < n - {horizon} GROUP BY subject_id"""
    )


LARGEST_MEAL_SQL = largest_meal_sql()


def subject_split(training: DataFrame) -> DataFrame:
    """Hold out the max(1, n // 3) highest subject ids as 'test'; the rest are 'train'.

    The subject ranking uses the skew-safe :func:`number_rows` over the
    one-row-per-subject table, and the cohort size joins as a one-row table.
    """
    per = training.groupBy("subject_id").agg(F.count(F.lit(1)).alias("n_rows"))
    ranked = number_rows(per, [], [F.col("subject_id").desc()], "_rank")
    total = per.agg(F.count(F.lit(1)).alias("_k"))
    k = F.greatest(F.lit(1), F.floor(F.col("_k") / 3))
    return ranked.crossJoin(F.broadcast(total)).select(
        "subject_id",
        F.when(F.col("_rank") <= k, "test").otherwise("train").alias("role"),
        "n_rows",
    )


def training_rows(training: DataFrame, split: DataFrame, role: str = "train") -> DataFrame:
    """Rows of ``training`` whose subject has ``role`` in ``split`` (a semi join on the subject table)."""
    return training.join(split.where(F.col("role") == role).select("subject_id"), "subject_id", "left_semi")


def class_weights(train: DataFrame) -> DataFrame:
    """Balanced class weights: training rows / (labels present * rows of the label)."""
    counts = train.groupBy("label").agg(F.count(F.lit(1)).alias("n_rows"))
    tot = counts.agg(F.sum("n_rows").alias("_tot"), F.count(F.lit(1)).alias("_k"))
    return counts.crossJoin(F.broadcast(tot)).select(
        "label", "n_rows", (F.col("_tot") / (F.col("_k") * F.col("n_rows"))).alias("weight")
    )


def standardize_features(train: DataFrame, features=ONSET_FEATURES) -> DataFrame:
    """Mean and population SD of each feature over training rows; the scale is the SD, or 1 when it is 0."""
    aggs = []
    for f in features:
        aggs += [F.avg(f).alias(f"m_{f}"), F.stddev_pop(f).alias(f"s_{f}")]
    one = train.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(f).alias("feature"),
                F.col(f"m_{f}").alias("mean"),
                F.when(F.col(f"s_{f}") == 0, F.lit(1.0)).otherwise(F.col(f"s_{f}")).alias("scale"),
            )
            for f in features
        ]
    )
    return one.select(F.inline(rows))


_T = ONSET_TRAINING_SET_SQL.replace("\nSELECT * FROM w WHERE", "\n, t_ AS (SELECT * FROM w WHERE", 1) + ")\n"

SUBJECT_SPLIT_SQL = _T + """, s AS (SELECT subject_id, count(*) AS n_rows FROM t_ GROUP BY subject_id)
SELECT subject_id, CASE WHEN row_number() OVER (ORDER BY subject_id DESC) <= greatest(1, (SELECT count(*) FROM s) // 3)
       THEN 'test' ELSE 'train' END AS role, n_rows FROM s"""

_TRAIN = _T + """, s AS (SELECT subject_id, count(*) AS n_rows FROM t_ GROUP BY subject_id),
sp AS (SELECT subject_id, row_number() OVER (ORDER BY subject_id DESC) <= greatest(1, (SELECT count(*) FROM s) // 3) AS is_test FROM s),
tr AS (SELECT t_.* FROM t_ JOIN sp USING (subject_id) WHERE NOT is_test)
"""

CLASS_WEIGHTS_SQL = _TRAIN + """SELECT CAST(label AS INTEGER) AS label, count(*) AS n_rows,
  (SELECT count(*) FROM tr) / ((SELECT count(DISTINCT label) FROM tr) * count(*)) AS weight FROM tr GROUP BY label"""

STANDARDIZE_FEATURES_SQL = _TRAIN + " UNION ALL ".join(
    f"SELECT '{f}' AS feature, avg({f}) AS mean, CASE WHEN stddev_pop({f}) = 0 THEN 1.0 ELSE stddev_pop({f}) END AS scale FROM tr"
    for f in ONSET_FEATURES
)
