"""Daily profiles and glucose distributions.

Glucose is reported as whole mg/dL values, so the pooled distributions here are
first reduced to *value counts* per group (a map-side combined aggregate);
quantiles, whiskers, histogram bins and kernel sums then run on that small
table, using ``percentile(value, p, frequency)`` for exact interpolated
quantiles.  Nothing holds raw readings of a group in one task.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as Ty

from cgmspark.functions.columns import count_if
from cgmspark.operators.ingest import readings_cte
from cgmspark.operators.sizing import broadcast_if_small


def _valid_timed(readings: DataFrame) -> DataFrame:
    return readings.where(F.col("cgm").isNotNull() & F.col("ts").isNotNull())


def hourly_subject(readings: DataFrame) -> DataFrame:
    """Each subject's readings count and mean glucose by hour of day."""
    return (
        _valid_timed(readings)
        .groupBy("subject_id", F.hour("ts").alias("hour"))
        .agg(F.count(F.lit(1)).alias("n"), F.avg("cgm").alias("mean_glucose"))
    )


HOURLY_SUBJECT_SQL = readings_cte(
    """SELECT subject_id, CAST(hour(ts) AS INTEGER) AS hour, count(*) AS n, avg(cgm) AS mean_glucose
FROM r WHERE cgm IS NOT NULL AND ts IS NOT NULL GROUP BY ALL"""
)


def hourly_cohort(readings: DataFrame) -> DataFrame:
    """Pooled glucose by hour of day: n, mean, sample SD and the band one SD either side."""
    agg = (
        _valid_timed(readings)
        .groupBy(F.hour("ts").alias("hour"))
        .agg(F.count(F.lit(1)).alias("n"), F.avg("cgm").alias("mean"), F.stddev_samp("cgm").alias("sd"))
    )
    return agg.withColumn("lower", F.col("mean") - F.col("sd")).withColumn("upper", F.col("mean") + F.col("sd"))


HOURLY_COHORT_SQL = readings_cte(
    """SELECT CAST(hour(ts) AS INTEGER) AS hour, count(*) AS n, avg(cgm) AS mean, stddev_samp(cgm) AS sd,
       avg(cgm) - stddev_samp(cgm) AS lower, avg(cgm) + stddev_samp(cgm) AS upper
FROM r WHERE cgm IS NOT NULL AND ts IS NOT NULL GROUP BY ALL"""
)


def peak_nadir_hour(hourly: DataFrame) -> DataFrame:
    """Hours with the highest and lowest pooled mean; the earlier hour wins ties.  No row when empty."""
    return (
        hourly.agg(
            F.count(F.lit(1)).alias("_n"),
            F.max_by("hour", F.struct(F.col("mean"), -F.col("hour"))).alias("peak_hour"),
            F.max("mean").alias("peak_mean"),
            F.min_by("hour", F.struct(F.col("mean"), F.col("hour"))).alias("nadir_hour"),
            F.min("mean").alias("nadir_mean"),
        )
        .where(F.col("_n") > 0)
        .drop("_n")
    )


PEAK_NADIR_HOUR_SQL = HOURLY_COHORT_SQL.replace(
    "\nSELECT CAST(hour(ts) AS INTEGER) AS hour,", "\n, h AS (SELECT CAST(hour(ts) AS INTEGER) AS hour,", 1
) + """)
SELECT arg_max(hour, (mean, -hour)) AS peak_hour, max(mean) AS peak_mean,
       arg_min(hour, (mean, hour)) AS nadir_hour, min(mean) AS nadir_mean FROM h HAVING count(*) > 0"""


def _value_counts(df: DataFrame, keys: list[Column | str]) -> DataFrame:
    return df.groupBy(*keys, F.col("cgm").alias("g")).agg(F.count(F.lit(1)).alias("c"))


def _quantiles(counts: DataFrame, keys: list[str], probs: list[float], names: list[str]) -> DataFrame:
    """Exact interpolated quantiles of g per key from value counts."""
    q = F.percentile(F.col("g"), F.array(*[F.lit(p) for p in probs]), F.col("c"))
    agg = counts.groupBy(*keys).agg(F.sum("c").cast("bigint").alias("n"), q.alias("_q"))
    return agg.select(*keys, "n", *[F.col("_q")[i].alias(nm) for i, nm in enumerate(names)])


def weekday_box(readings: DataFrame) -> DataFrame:
    """Box-plot statistics of pooled glucose by weekday (1 = Monday): quartiles, whiskers at 1.5 IQR, outliers."""
    v = _valid_timed(readings)
    wd_no = ((F.dayofweek("ts") + 5) % 7 + 1).alias("weekday_no")
    counts = _value_counts(v, [wd_no, F.date_format("ts", "EEEE").alias("weekday")])
    qs = _quantiles(counts, ["weekday_no", "weekday"], [0.25, 0.5, 0.75], ["q1", "median", "q3"])
    iqr = F.col("q3") - F.col("q1")
    fences = qs.select("*", (F.col("q1") - 1.5 * iqr).alias("_lo"), (F.col("q3") + 1.5 * iqr).alias("_hi"))
    g = F.col("g")
    inside = (g >= F.col("_lo")) & (g <= F.col("_hi"))
    return (
        counts.join(F.broadcast(fences), ["weekday_no", "weekday"])
        .groupBy("weekday_no", "weekday", "n", "q1", "median", "q3")
        .agg(
            F.min(F.when(g >= F.col("_lo"), g)).alias("whisker_low"),
            F.max(F.when(g <= F.col("_hi"), g)).alias("whisker_high"),
            F.sum(F.when(~inside, F.col("c")).otherwise(0)).cast("bigint").alias("n_outliers"),
        )
        .select(
            F.col("weekday_no").cast("int"), "weekday", "n", "q1", "median", "q3", "whisker_low", "whisker_high",
            "n_outliers",
        )
    )


WEEKDAY_BOX_SQL = readings_cte(
    """, v AS (SELECT CAST(isodow(ts) AS INTEGER) AS weekday_no, dayname(ts) AS weekday, cgm AS g
           FROM r WHERE cgm IS NOT NULL AND ts IS NOT NULL),
q AS (SELECT weekday_no, weekday, count(*) AS n, quantile_cont(g, 0.25) AS q1, quantile_cont(g, 0.5) AS median,
             quantile_cont(g, 0.75) AS q3 FROM v GROUP BY ALL)
SELECT q.weekday_no, q.weekday, q.n, q.q1, q.median, q.q3,
       min(g) FILTER (WHERE g >= q1 - 1.5 * (q3 - q1)) AS whisker_low,
       max(g) FILTER (WHERE g <= q3 + 1.5 * (q3 - q1)) AS whisker_high,
       count(*) FILTER (WHERE g < q1 - 1.5 * (q3 - q1) OR g > q3 + 1.5 * (q3 - q1)) AS n_outliers
FROM v JOIN q USING (weekday_no, weekday) GROUP BY ALL"""
)


def half_hour_bin(ts: str = "ts") -> Column:
    """(hour + minute / 60) * 2 rounded half to even, / 2: 00:15 -> 0, 00:20 -> 0.5, 00:45 -> 1, 23:45 -> 24."""
    return F.rint((F.hour(ts) + F.minute(ts) / 60.0) * 2.0) / 2.0


def glucose_profile(readings: DataFrame) -> DataFrame:
    """Ambulatory glucose profile: pooled median and quartiles by half-hour bin (0 to 24)."""
    counts = _value_counts(_valid_timed(readings), [half_hour_bin().alias("bin")])
    return _quantiles(counts, ["bin"], [0.25, 0.5, 0.75], ["p25", "p50", "p75"])


GLUCOSE_PROFILE_SQL = readings_cte(
    """SELECT round_even((hour(ts) + minute(ts) / 60.0) * 2, 0) / 2 AS bin, count(*) AS n,
       quantile_cont(cgm, 0.25) AS p25, quantile_cont(cgm, 0.5) AS p50, quantile_cont(cgm, 0.75) AS p75
FROM r WHERE cgm IS NOT NULL AND ts IS NOT NULL GROUP BY ALL"""
)


def approx_glucose_profile(readings: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per-subject half-hour profile with approximate quartiles (rank error at most n / accuracy).

    ``percentile_approx`` keeps a bounded sketch per group, so this stays cheap
    for any cohort size and any group size.
    """
    q = F.percentile_approx("cgm", [0.25, 0.5, 0.75], accuracy)
    agg = (
        _valid_timed(readings)
        .groupBy("subject_id", half_hour_bin().alias("bin"))
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    )
    return agg.select("subject_id", "bin", "n", *[F.col("_q")[i].alias(c) for i, c in enumerate(["p25", "p50", "p75"])])


def glucose_histogram(readings: DataFrame, n_bins: int = 80) -> DataFrame:
    """Equal-width histogram of pooled glucose from the lowest to the highest reading; empty bins give n = 0.

    Bin k holds [lo + (k-1) w, lo + k w); the last bin also holds the maximum; if
    all readings are equal every reading is in bin 1.
    """
    counts = _value_counts(readings.where(F.col("cgm").isNotNull()), [])
    bounds = counts.agg(F.min("g").alias("lo"), F.max("g").alias("hi")).where(F.col("lo").isNotNull())
    span = F.col("hi") - F.col("lo")
    k = F.when(span == 0, F.lit(1)).otherwise(
        F.least(F.floor((F.col("g") - F.col("lo")) * float(n_bins) / span) + 1, F.lit(n_bins))
    )
    binned = counts.crossJoin(F.broadcast(bounds)).groupBy(k.cast("int").alias("bin")).agg(
        F.sum("c").cast("bigint").alias("n")
    )
    spark = readings.sparkSession
    grid = spark.range(1, n_bins + 1).select(F.col("id").cast("int").alias("bin")).crossJoin(F.broadcast(bounds))
    width = (F.col("hi") - F.col("lo")) / float(n_bins)
    return grid.join(binned, "bin", "left").select(
        "bin",
        (F.col("lo") + (F.col("bin") - 1) * width).alias("bin_low"),
        (F.col("lo") + F.col("bin") * width).alias("bin_high"),
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
    )


def glucose_histogram_sql(n_bins: int = 80) -> str:
    return readings_cte(
        f""", b AS (SELECT min(cgm) AS lo, max(cgm) AS hi FROM r WHERE cgm IS NOT NULL HAVING count(cgm) > 0),
c AS (SELECT CASE WHEN b.hi = b.lo THEN 1 ELSE least(CAST(floor((cgm - b.lo) * {n_bins}.0 / (b.hi - b.lo)) AS BIGINT) + 1, {n_bins}) END AS bin,
             count(*) AS n FROM r, b WHERE cgm IS NOT NULL GROUP BY ALL)
SELECT CAST(k.bin AS INTEGER) AS bin, b.lo + (k.bin - 1) * (b.hi - b.lo) / {n_bins}.0 AS bin_low,
       b.lo + k.bin * (b.hi - b.lo) / {n_bins}.0 AS bin_high, coalesce(c.n, 0) AS n
FROM (SELECT range AS bin FROM range(1, {n_bins + 1})) k CROSS JOIN b LEFT JOIN c ON c.bin = k.bin"""
    )


GLUCOSE_HISTOGRAM_SQL = glucose_histogram_sql()


def kernel_density(readings: DataFrame, n_points: int = 1000) -> DataFrame:
    """Gaussian kernel density per subject on a fixed grid (bandwidth s * n^(-1/5), Scott's rule).

    The grid runs from min - range/2 to max + range/2 with ``n_points`` points.
    Each subject's readings are first reduced to value counts (bounded by the
    sensor's value range), and the kernel sums for one subject are one vectorised
    NumPy evaluation over that small table inside ``applyInPandas``.
    """
    counts = (
        readings.where(F.col("cgm").isNotNull())
        .groupBy("subject_id", F.col("cgm").alias("g"))
        .agg(F.count(F.lit(1)).alias("c"))
    )
    schema = Ty.StructType(
        [
            Ty.StructField("subject_id", Ty.LongType()),
            Ty.StructField("point_no", Ty.IntegerType()),
            Ty.StructField("x", Ty.DoubleType()),
            Ty.StructField("density", Ty.DoubleType()),
        ]
    )
    points = int(n_points)

    def density(pdf):
        import numpy as np
        import pandas as pd

        g = pdf["g"].to_numpy(dtype="float64")
        c = pdf["c"].to_numpy(dtype="float64")
        if len(g) < 2:
            return pd.DataFrame(
                {
                    "subject_id": pd.Series(dtype="int64"),
                    "point_no": pd.Series(dtype="int32"),
                    "x": pd.Series(dtype="float64"),
                    "density": pd.Series(dtype="float64"),
                }
            )
        n = c.sum()
        mean = (g * c).sum() / n
        s = math.sqrt(((g - mean) ** 2 * c).sum() / (n - 1))
        h = s * n ** (-0.2)
        lo, hi = g.min(), g.max()
        rng = hi - lo
        x = np.linspace(lo - rng / 2.0, hi + rng / 2.0, points)
        z = (x[:, None] - g[None, :]) / h
        dens = (np.exp(-0.5 * z * z) * c[None, :]).sum(axis=1) / (n * h * math.sqrt(2.0 * math.pi))
        return pd.DataFrame(
            {
                "subject_id": np.full(points, int(pdf["subject_id"].iloc[0]), dtype="int64"),
                "point_no": np.arange(points, dtype="int32"),
                "x": x,
                "density": dens,
            }
        )

    return counts.groupBy("subject_id").applyInPandas(density, schema)


KERNEL_DENSITY_SQL = readings_cte(
    """, s AS (SELECT subject_id, count(*) AS n, stddev_samp(cgm) AS sd, min(cgm) AS lo, max(cgm) AS hi
           FROM r WHERE cgm IS NOT NULL GROUP BY subject_id HAVING count(DISTINCT cgm) >= 2),
p AS (SELECT s.*, CAST(i AS INTEGER) AS point_no,
             (lo - (hi - lo) / 2) + i * (2 * (hi - lo)) / 999.0 AS x, sd * pow(n, -0.2) AS h
      FROM s, range(0, 1000) t(i))
SELECT p.subject_id, p.point_no, p.x,
       sum(exp(-0.5 * pow((p.x - r.cgm) / p.h, 2))) / (p.n * p.h * sqrt(2 * pi())) AS density
FROM p JOIN r ON r.subject_id = p.subject_id AND r.cgm IS NOT NULL
GROUP BY p.subject_id, p.point_no, p.x, p.n, p.h"""
)
