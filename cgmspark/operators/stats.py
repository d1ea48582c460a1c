"""Cohort statistics over per-subject tables.

Inputs have one row per subject (the patient summary with its goal flags, or
the exploratory summary).  Sums, moments, ranks and quantiles run on Spark:
ranks use the skew-safe :func:`number_rows`, so no step needs a whole metric
column in one task.  Only constant-size results -- a 3 x 3 matrix, a test
statistic's tail probability -- are finished on the driver.

Two quantile rules are used, as in the reports they reproduce: *interpolated*
(position p (n - 1) from 0, linear between neighbours) and the *SAS* rule (with
n p = j + f: x(j+1) if f > 0, else the mean of x(j) and x(j+1)).
"""

from __future__ import annotations

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cgmspark.functions import distributions as dist
from cgmspark.functions.columns import count_if, round_even
from cgmspark.operators import evaluation
from cgmspark.operators.sequence import number_rows
from cgmspark.operators.sizing import broadcast_if_small, materialize

COHORT_METRICS = [
    "mean_glucose", "cv_pct", "time_in_range_pct", "time_below_70_pct", "time_above_180_pct",
    "time_below_54_pct", "n_hypo_events", "hypo_events_per_day",
]
CORRELATION_METRICS = [
    "mean_glucose", "cv_pct", "time_in_range_pct", "time_below_70_pct", "time_above_180_pct",
    "time_below_54_pct", "n_hypo_events",
]
EDA_METRICS = [
    "n_readings", "mean_glucose", "median_glucose", "std_glucose", "cv_pct", "tir_pct", "tbr_pct", "tar_pct",
    "below54_pct", "n_hypo_events", "days", "completeness_pct",
]


def long_format(df: DataFrame, metrics: list[str], keys: list[str] | None = None) -> DataFrame:
    """(keys..., subject_id, metric, value) with one row per subject and metric; null values are dropped."""
    keys = keys or []
    rows = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics])
    return df.select(*keys, "subject_id", F.inline(rows)).where(F.col("value").isNotNull())


def _ranked(long: DataFrame, by: list[str]) -> DataFrame:
    """Add rank 1..n within ``by`` in value order (ties broken by subject_id) and the group size n."""
    r = number_rows(long, by, [F.col("value"), F.col("subject_id")], "rk")
    sizes = long.groupBy(*by).agg(F.count(F.lit(1)).alias("n"))
    return r.join(broadcast_if_small(sizes), by)


def _value_at(position: Column) -> Column:
    """The value that holds this rank in its group."""
    return F.max(F.when(F.col("rk") == position, F.col("value")))


def sas_quantiles(long: DataFrame, by: list[str], probs: dict[str, float]) -> DataFrame:
    """SAS-rule quantiles per group: one column per name in ``probs``.

    Every row knows its rank and group size, so one grouped aggregate picks the two neighbours of each position.
    """
    out = []
    for name, p in probs.items():
        at = F.col("n") * F.lit(p)
        below = F.floor(at)
        lo = F.when(at > below, below + 1).otherwise(F.greatest(below, F.lit(1)))
        hi = F.when(at > below, below + 1).otherwise(F.least(below + 1, F.col("n")))
        out.append(((_value_at(lo) + _value_at(hi)) / 2.0).alias(name))
    return _ranked(long, by).groupBy(*by).agg(*out)


def interpolated_quantiles(long: DataFrame, by: list[str], probs: dict[str, float]) -> DataFrame:
    """Quantiles at position p (n - 1) from 0, linear between neighbours, from ranks as in :func:`sas_quantiles`."""
    out = []
    for name, p in probs.items():
        at = (F.col("n") - 1) * F.lit(p)
        low, high = _value_at(F.floor(at) + 1), _value_at(F.ceil(at) + 1)
        out.append((low + (high - low) * F.max(at - F.floor(at))).alias(name))
    return _ranked(long, by).groupBy(*by).agg(*out)


def describe_metrics(eda: DataFrame, metrics: list[str] = EDA_METRICS) -> DataFrame:
    """count, mean, std, min, interpolated quartiles and max of every numeric per-subject metric, 2 dp."""
    long = long_format(eda, metrics)
    base = long.groupBy("metric").agg(
        F.count(F.lit(1)).alias("count"), F.avg("value").alias("mean"), F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"), F.max("value").alias("max"),
    )
    qs = interpolated_quantiles(long, ["metric"], {"q25": 0.25, "q50": 0.5, "q75": 0.75})
    j = base.join(qs, "metric")
    r2 = [round_even(F.col(c), 2).alias(c) for c in ["mean", "std", "min", "q25", "q50", "q75", "max"]]
    return j.select("metric", "count", *r2).select("metric", "count", "mean", "std", "min", "q25", "q50", "q75", "max")


def cohort_means(report: DataFrame, metrics: list[str] = COHORT_METRICS) -> DataFrame:
    """n, mean, SD, SAS median, min, max and SAS quartiles of eight subject metrics."""
    long = long_format(report, metrics)
    base = long.groupBy("metric").agg(
        F.count(F.lit(1)).alias("n"), F.avg("value").alias("mean"), F.stddev_samp("value").alias("sd"),
        F.min("value").alias("min"), F.max("value").alias("max"),
    )
    qs = sas_quantiles(long, ["metric"], {"median": 0.5, "q1": 0.25, "q3": 0.75})
    return base.join(qs, "metric").select("metric", "n", "mean", "sd", "median", "min", "max", "q1", "q3")


def means_by_tier(report: DataFrame) -> DataFrame:
    """n, mean, SD and SAS median of TIR, TBR, CV and episodes within each risk tier."""
    metrics = ["time_in_range_pct", "time_below_70_pct", "cv_pct", "n_hypo_events"]
    long = long_format(report, metrics, ["risk_tier"])
    base = long.groupBy("risk_tier", "metric").agg(
        F.count(F.lit(1)).alias("n"), F.avg("value").alias("mean"), F.stddev_samp("value").alias("sd")
    )
    med = sas_quantiles(long, ["risk_tier", "metric"], {"median": 0.5})
    return base.join(med, ["risk_tier", "metric"]).select("risk_tier", "metric", "n", "mean", "sd", "median")


def goal_frequencies(report: DataFrame) -> DataFrame:
    """One-way frequency tables of the goal flags, full control and risk tier, with cumulative counts."""
    variables = ["tir_goal", "hypo_goal", "cv_goal", "fully_controlled", "risk_tier"]
    rows = F.array(*[F.struct(F.lit(v).alias("variable"), F.col(v).cast("string").alias("level")) for v in variables])
    freq = report.select(F.inline(rows)).where(F.col("level").isNotNull()).groupBy("variable", "level").agg(
        F.count(F.lit(1)).alias("frequency")
    )
    w_all = Window.partitionBy("variable")
    w_cum = w_all.orderBy("level").rowsBetween(Window.unboundedPreceding, 0)
    total = F.sum("frequency").over(w_all)
    cum = F.sum("frequency").over(w_cum)
    return freq.select(
        "variable", "level", "frequency", (F.col("frequency") * 100.0 / total).alias("percent"),
        cum.alias("cum_frequency"), (cum * 100.0 / total).alias("cum_percent"),
    )


def tier_goal_chisq(report: DataFrame) -> DataFrame:
    """Chi-square statistics and strength measures for risk tier by TIR goal (levels that occur)."""
    cells = report.groupBy("risk_tier", "tir_goal").agg(F.count(F.lit(1)).alias("o"))
    rows = cells.groupBy("risk_tier").agg(F.sum("o").alias("rt"))
    cols = cells.groupBy("tir_goal").agg(F.sum("o").alias("ct"))
    rows = rows.withColumn("rpos", F.dense_rank().over(Window.orderBy("risk_tier")))
    cols = cols.withColumn("cpos", F.dense_rank().over(Window.orderBy("tir_goal")))
    grid = rows.crossJoin(cols).join(cells, ["risk_tier", "tir_goal"], "left").fillna(0, ["o"])
    n_tot = cells.agg(F.sum("o").alias("n"), F.countDistinct("risk_tier").alias("nr"), F.countDistinct("tir_goal").alias("nc"))
    g = grid.crossJoin(n_tot).withColumn("e", F.col("rt") * F.col("ct") / F.col("n"))
    o, e, n = F.col("o"), F.col("e"), F.col("n")
    w = o  # cell weight for the position-score correlation
    agg = g.agg(
        F.first("n").alias("n"),
        ((F.first("nr") - 1) * (F.first("nc") - 1)).cast("int").alias("df"),
        F.sum((o - e) * (o - e) / e).alias("pearson"),
        (2.0 * F.sum(F.when(o > 0, o * F.log(o / e)).otherwise(0.0))).alias("lr"),
        F.sum(w * F.col("rpos")).alias("sx"), F.sum(w * F.col("cpos")).alias("sy"),
        F.sum(w * F.col("rpos") * F.col("rpos")).alias("sxx"), F.sum(w * F.col("cpos") * F.col("cpos")).alias("syy"),
        F.sum(w * F.col("rpos") * F.col("cpos")).alias("sxy"),
        F.first(F.least(F.col("nr") - 1, F.col("nc") - 1)).alias("mm"),
    )
    cov = F.col("sxy") - F.col("sx") * F.col("sy") / n
    vx = F.col("sxx") - F.col("sx") * F.col("sx") / n
    vy = F.col("syy") - F.col("sy") * F.col("sy") / n
    r = F.try_divide(cov, F.sqrt(vx * vy))
    ok = F.col("df") > 0
    pearson = F.col("pearson")
    return agg.select(
        F.col("n").cast("bigint").alias("n"),
        "df",
        F.when(ok, pearson).alias("pearson"),
        F.when(ok, F.col("lr")).alias("lr"),
        F.when(ok, (n - 1) * r * r).alias("mh"),
        F.when(ok, F.sqrt(pearson / n)).alias("phi"),
        F.when(ok, F.sqrt(pearson / (pearson + n))).alias("contingency"),
        F.when(ok, F.sqrt(pearson / (n * F.col("mm")))).alias("cramers_v"),
    )


def tier_goal_table(report: DataFrame) -> DataFrame:
    """Observed and expected subjects, overall and row percentages for each risk tier and time-in-range goal."""
    cells = report.groupBy("risk_tier", "tir_goal").agg(F.count(F.lit(1)).alias("observed"))
    tiers = cells.groupBy("risk_tier").agg(F.sum("observed").alias("in_tier"))
    goals = cells.groupBy("tir_goal").agg(F.sum("observed").alias("in_goal"))
    total = cells.agg(F.sum("observed").alias("n"))
    grid = tiers.crossJoin(goals).join(cells, ["risk_tier", "tir_goal"], "left").crossJoin(total)
    observed = F.coalesce("observed", F.lit(0)).cast("bigint")
    return grid.select(
        "risk_tier",
        "tir_goal",
        observed.alias("observed"),
        (F.col("in_tier") * F.col("in_goal") / F.col("n")).alias("expected"),
        (observed * 100.0 / F.col("n")).alias("percent"),
        (observed * 100.0 / F.col("in_tier")).alias("row_pct"),
    )


def edf_normality(report: DataFrame, metrics: list[str] | None = None) -> DataFrame:
    """Kolmogorov-Smirnov, Cramer-von Mises and Anderson-Darling statistics of each metric against a normal fit.

    Statistics are null for fewer than two values or for equal ones.
    """
    metrics = metrics or ["time_in_range_pct", "cv_pct", "n_hypo_events"]
    long = long_format(report, metrics)
    fit = long.groupBy("metric").agg(F.avg("value").alias("m"), F.stddev_samp("value").alias("s"))
    z = F.try_divide(F.col("value") - F.col("m"), F.col("s"))
    scored = _ranked(long, ["metric"]).join(F.broadcast(fit), "metric").withColumn("z", z)
    scored = scored.withColumns({"below": dist.log_norm_cdf("z"), "above": dist.log_norm_cdf(-F.col("z"))})
    i, n, u = F.col("rk"), F.col("n"), F.exp("below")
    tests = scored.groupBy("metric").agg(
        F.max("n").alias("n"),
        F.max(F.greatest(i / n - u, u - (i - 1) / n)).alias("ks_d"),
        (F.max(1 / (12 * n)) + F.sum((u - (2 * i - 1) / (2 * n)) ** 2)).alias("cvm_w2"),
        (-F.max(n) - F.sum((2 * i - 1) * F.col("below") + (2 * n + 1 - 2 * i) * F.col("above")) / F.max(n)).alias("ad_a2"),
    )
    names = report.sparkSession.range(1).select(F.explode(F.array(*[F.lit(m) for m in metrics])).alias("metric"))
    return names.join(tests, "metric", "left").select(
        "metric", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"), "ks_d", "cvm_w2", "ad_a2"
    )


def univariate(report: DataFrame, metrics: list[str] | None = None) -> DataFrame:
    """Moments, bias-corrected shape, mode, SAS quantiles and extremes per metric."""
    metrics = metrics or ["time_in_range_pct", "cv_pct", "n_hypo_events"]
    long = long_format(report, metrics)
    n = F.count(F.lit(1)).cast("double")
    base = long.groupBy("metric").agg(
        F.count(F.lit(1)).alias("n"), F.avg("value").alias("mean"), F.stddev_samp("value").alias("sd"),
        F.skewness("value").alias("g1"), F.kurtosis("value").alias("g2"), n.alias("_n"),
        F.min("value").alias("min"), F.max("value").alias("max"),
    )
    nn = F.col("_n")
    skew = F.when(nn > 2, F.col("g1") * F.sqrt(nn * (nn - 1)) / (nn - 2))
    kurt = F.when(nn > 3, ((nn + 1) * F.col("g2") + 6) * (nn - 1) / ((nn - 2) * (nn - 3)))
    modes = long.groupBy("metric", "value").agg(F.count(F.lit(1)).alias("c")).groupBy("metric").agg(
        F.max_by("value", F.struct(F.col("c"), -F.col("value"))).alias("mode")
    )
    qs = sas_quantiles(
        long, ["metric"],
        {"p1": 0.01, "p5": 0.05, "q1": 0.25, "median": 0.5, "q3": 0.75, "p95": 0.95, "p99": 0.99},
    )
    return base.join(modes, "metric").join(qs, "metric").select(
        "metric", "n", "mean", "sd", skew.alias("skewness"), kurt.alias("kurtosis"), "mode",
        "p1", "p5", "q1", "median", "q3", "p95", "p99", "min", "max",
    )


def normal_scores(long: DataFrame) -> DataFrame:
    """Per value: rank i (value, then subject), n, and the normal score of (i - 3/8) / (n + 1/4)."""
    ranked = _ranked(long, ["metric"])
    p = (F.col("rk") - 0.375) / (F.col("n") + 0.25)
    return ranked.withColumn("normal_score", dist.norm_ppf_col(p))


def normal_fit(report: DataFrame, metrics: list[str] | None = None) -> DataFrame:
    """Normal probability-plot points and fitted normal density for TIR and episode counts."""
    metrics = metrics or ["time_in_range_pct", "n_hypo_events"]
    long = long_format(report, metrics)
    moments = long.groupBy("metric").agg(F.avg("value").alias("m"), F.stddev_samp("value").alias("s"))
    sc = normal_scores(long).join(F.broadcast(moments), "metric")
    z = F.try_divide(F.col("value") - F.col("m"), F.col("s"))
    return sc.select(
        "metric", "subject_id", "value", F.col("rk").alias("rank"), "normal_score",
        F.try_divide(F.exp(-z * z / 2.0), F.col("s") * math.sqrt(2.0 * math.pi)).alias("density"),
    )


def _royston_coefficients(n: int, mm: float) -> tuple[float, float, float]:
    """(a_n, a_{n-1}, phi) of Royston's Shapiro-Wilk approximation, with the sum ``mm`` of squared normal scores.

    a_{n-1} is 0 for n <= 5.
    """
    m = [dist.norm_ppf((i - 0.375) / (n + 0.25)) for i in (n - 1, n)]
    u = 1.0 / math.sqrt(n)
    an = -2.706056 * u**5 + 4.434685 * u**4 - 2.071190 * u**3 - 0.147981 * u**2 + 0.221157 * u + m[-1] / math.sqrt(mm)
    if n > 5:
        an1 = -3.582633 * u**5 + 5.682633 * u**4 - 1.752461 * u**3 - 0.293762 * u**2 + 0.042981 * u + m[-2] / math.sqrt(mm)
        phi = (mm - 2 * m[-1] ** 2 - 2 * m[-2] ** 2) / (1 - 2 * an**2 - 2 * an1**2)
    else:
        an1 = 0.0
        phi = (mm - 2 * m[-1] ** 2) / (1 - 2 * an**2)
    return an, an1, phi


def normality_tests(table: DataFrame, metric: str = "mean_glucose", alpha: float = 0.05) -> DataFrame:
    """Shapiro-Wilk W with Royston's p-value, plus Kolmogorov-Smirnov D and Cramer-von Mises W^2, of one metric.

    Scores and sums run on Spark over ranked values; the per-n coefficients and
    the p-value (constant size) are finished on the driver.
    """
    long = long_format(table, [metric])
    sc = normal_scores(long)
    score = F.col("normal_score")
    stats = sc.agg(
        F.count(F.lit(1)).alias("n"), F.avg("value").alias("mean"), F.stddev_samp("value").alias("sd"),
        F.sum(score * score).alias("mm"),
    ).first()
    spark = table.sparkSession
    n = int(stats["n"] or 0)
    if n < 3:
        return spark.createDataFrame(
            [("shapiro_wilk", metric, n, None, None, None)],
            "test string, metric string, n long, statistic double, p_value double, normal boolean",
        )
    an, an1, phi = _royston_coefficients(n, stats["mm"])
    rk, mscore = F.col("rk"), F.col("normal_score")
    a = (
        F.when(rk == n, an).when(rk == 1, -an)
        .when((rk == n - 1) & F.lit(n > 5), an1).when((rk == 2) & F.lit(n > 5), -an1)
        .otherwise(mscore / math.sqrt(phi))
    )
    z = F.try_divide(F.col("value") - F.lit(stats["mean"]), F.lit(stats["sd"]))
    cdf = dist.norm_cdf_col(z)
    sums = sc.agg(
        F.sum(a * F.col("value")).alias("ax"),
        F.sum((F.col("value") - F.lit(stats["mean"])) ** 2).alias("ss"),
        F.max(F.greatest(rk / n - cdf, cdf - (rk - 1) / n)).alias("ks"),
        (F.lit(1.0 / (12 * n)) + F.sum((cdf - (2 * rk - 1) / (2.0 * n)) ** 2)).alias("cvm"),
    ).first()
    w = (sums["ax"] ** 2) / sums["ss"] if sums["ss"] else None
    p = dist.shapiro_wilk_p(w, n) if w is not None else None
    rows = [
        ("shapiro_wilk", metric, n, w, p, None if p is None else p > alpha),
        ("kolmogorov_smirnov", metric, n, sums["ks"], None, None),
        ("cramer_von_mises", metric, n, sums["cvm"], None, None),
    ]
    return spark.createDataFrame(rows, "test string, metric string, n long, statistic double, p_value double, normal boolean")


def goal_ttest(report: DataFrame) -> DataFrame:
    """Two-sample t statistics (pooled and Satterthwaite) and folded F between TIR-goal groups."""
    variables = ["time_below_70_pct", "cv_pct", "n_hypo_events"]
    long = long_format(report, variables, ["tir_goal"])
    g1, g0 = F.col("tir_goal") == 1, F.col("tir_goal") == 0
    v = F.col("value")
    s = long.groupBy(F.col("metric").alias("variable")).agg(
        count_if(g1).alias("n1"), count_if(g0).alias("n0"),
        F.avg(F.when(g1, v)).alias("mean1"), F.avg(F.when(g0, v)).alias("mean0"),
        F.var_samp(F.when(g1, v)).alias("var1"), F.var_samp(F.when(g0, v)).alias("var0"),
    )
    n1, n0 = F.col("n1").cast("double"), F.col("n0").cast("double")
    m1, m0, v1, v0 = F.col("mean1"), F.col("mean0"), F.col("var1"), F.col("var0")
    sp2 = F.try_divide((n1 - 1) * v1 + (n0 - 1) * v0, n1 + n0 - 2)
    share1, share0 = F.try_divide(v1, n1), F.try_divide(v0, n0)
    se_p = F.sqrt(sp2 * (F.try_divide(F.lit(1.0), n1) + F.try_divide(F.lit(1.0), n0)))
    se_w2 = share1 + share0
    welch_df = F.try_divide(
        se_w2 * se_w2, F.try_divide(share1 * share1, n1 - 1) + F.try_divide(share0 * share0, n0 - 1)
    )
    return s.select(
        "variable", "n1", "n0", "mean1", "mean0", "var1", "var0",
        F.try_divide(m1 - m0, se_p).alias("pooled_t"),
        F.when(n1 + n0 - 2 > 0, n1 + n0 - 2).alias("pooled_df"),
        F.try_divide(m1 - m0, F.sqrt(se_w2)).alias("welch_t"),
        welch_df.alias("welch_df"),
        F.try_divide(F.greatest(v1, v0), F.least(v1, v0)).alias("folded_f"),
    )


def _pairs(metrics: list[str]) -> list[tuple[int, str, int, str]]:
    return [(i, a, j, b) for i, a in enumerate(metrics) for j, b in enumerate(metrics) if i < j]


def pearson_matrix(report: DataFrame, metrics: list[str] = CORRELATION_METRICS) -> DataFrame:
    """Pearson r for every metric pair (a before b), over subjects with both values."""
    aggs = []
    for _, a, _, b in _pairs(metrics):
        both = F.col(a).isNotNull() & F.col(b).isNotNull()
        xa, xb = F.when(both, F.col(a).cast("double")), F.when(both, F.col(b).cast("double"))
        aggs += [
            count_if(both).alias(f"n|{a}|{b}"),
            F.covar_samp(xa, xb).alias(f"c|{a}|{b}"),
            F.stddev_samp(xa).alias(f"sa|{a}|{b}"),
            F.stddev_samp(xb).alias(f"sb|{a}|{b}"),
        ]
    one = report.agg(*aggs)
    rows = []
    for _, a, _, b in _pairs(metrics):
        n = F.col(f"`n|{a}|{b}`")
        sa, sb = F.col(f"`sa|{a}|{b}`"), F.col(f"`sb|{a}|{b}`")
        r = F.when((n >= 2) & (sa > 0) & (sb > 0), F.col(f"`c|{a}|{b}`") / (sa * sb))
        rows.append(F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"), n.alias("n"), r.alias("r")))
    return one.select(F.inline(F.array(*rows)))


def spearman_matrix(report: DataFrame, metrics: list[str] = CORRELATION_METRICS) -> DataFrame:
    """Pearson r of mid-ranks for every pair, ranking among subjects with both values non-null."""
    pair_rows = F.array(
        *[
            F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"), F.col(a).cast("double").alias("xa"),
                     F.col(b).cast("double").alias("xb"))
            for _, a, _, b in _pairs(metrics)
        ]
    )
    long = report.select("subject_id", F.inline(pair_rows)).where(F.col("xa").isNotNull() & F.col("xb").isNotNull())

    def midranks(side: str) -> DataFrame:
        counts = long.groupBy("a", "b", F.col(side).alias("v")).agg(F.count(F.lit(1)).alias("c"))
        w = Window.partitionBy("a", "b").orderBy("v").rowsBetween(Window.unboundedPreceding, -1)
        return counts.select(
            "a", "b", F.col("v").alias(side),
            (F.coalesce(F.sum("c").over(w), F.lit(0)) + (F.col("c") + 1) / 2.0).alias(f"r_{side}"),
        )

    ranked = long.join(midranks("xa"), ["a", "b", "xa"]).join(midranks("xb"), ["a", "b", "xb"])
    s = ranked.groupBy("a", "b").agg(
        F.count(F.lit(1)).alias("n"), F.covar_samp("r_xa", "r_xb").alias("c"),
        F.stddev_samp("r_xa").alias("sa"), F.stddev_samp("r_xb").alias("sb"),
    )
    all_pairs = report.sparkSession.createDataFrame([(a, b) for _, a, _, b in _pairs(metrics)], "a string, b string")
    j = all_pairs.join(s, ["a", "b"], "left")
    r = F.when((F.col("n") >= 2) & (F.col("sa") > 0) & (F.col("sb") > 0), F.col("c") / (F.col("sa") * F.col("sb")))
    return j.select("a", "b", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"), r.alias("r"))


def top_correlations(pearson: DataFrame, metrics: list[str] = CORRELATION_METRICS, k: int = 5) -> DataFrame:
    """The k pairs with the largest |r| (ties by metric order of a, then b)."""
    pos = F.create_map(*[x for i, m in enumerate(metrics) for x in (F.lit(m), F.lit(i))])
    ranked = number_rows(
        pearson.where(F.col("r").isNotNull()),
        [],
        [F.abs(F.col("r")).desc(), F.element_at(pos, F.col("a")), F.element_at(pos, F.col("b"))],
        "rank",
    )
    return ranked.where(F.col("rank") <= k).select(F.col("rank").cast("int"), "a", "b", "r")


# ---------------------------------------------------------------------------
# Regression.
# ---------------------------------------------------------------------------


def _ols(report: DataFrame, y: str, x1: str, x2: str):
    """Sums for OLS of y on (1, x1, x2) over complete rows, and the fitted constants."""
    ok = F.col(y).isNotNull() & F.col(x1).isNotNull() & F.col(x2).isNotNull()
    d = report.where(ok).select("subject_id", F.col(y).cast("double").alias("y"),
                                F.col(x1).cast("double").alias("x1"), F.col(x2).cast("double").alias("x2"))
    cols = {"1": F.lit(1.0), "x1": F.col("x1"), "x2": F.col("x2")}
    names = list(cols)
    aggs = [F.sum(cols[a] * cols[b]).alias(f"{a}_{b}") for i, a in enumerate(names) for b in names[i:]]
    aggs += [F.sum(cols[a] * F.col("y")).alias(f"{a}_y") for a in names] + [F.sum(F.col("y") ** 2).alias("y_y")]
    s = d.agg(*aggs).first()
    n = int(s["1_1"] or 0)
    if n <= 3:
        return d, None
    xtx = [[s[f"{min(a, b, key=names.index)}_{max(a, b, key=names.index)}"] for b in names] for a in names]
    xty = [s[f"{a}_y"] for a in names]
    inv = _inv3(xtx)
    if inv is None:
        return d, None
    beta = [sum(inv[i][j] * xty[j] for j in range(3)) for i in range(3)]
    sse = s["y_y"] - sum(beta[i] * xty[i] for i in range(3))
    sst = s["y_y"] - s["1_y"] ** 2 / n
    s2 = sse / (n - 3)
    # Correlation of the two predictors gives both variance inflation factors.
    sx1 = s["x1_x1"] - s["1_x1"] ** 2 / n
    sx2 = s["x2_x2"] - s["1_x2"] ** 2 / n
    sx12 = s["x1_x2"] - s["1_x1"] * s["1_x2"] / n
    r12 = sx12 / math.sqrt(sx1 * sx2) if sx1 > 0 and sx2 > 0 else None
    vif = None if r12 is None or abs(r12) >= 1 else 1.0 / (1.0 - r12 * r12)
    return d, {"n": n, "beta": beta, "inv": inv, "s2": s2, "sse": sse, "sst": sst, "vif": vif}


def _inv3(m):
    a, b, c = m[0]
    d, e, f = m[1]
    g, h, i = m[2]
    det = a * (e * i - f * h) - b * (d * i - f * g) + c * (d * h - e * g)
    if abs(det) < 1e-12:
        return None
    return [
        [(e * i - f * h) / det, (c * h - b * i) / det, (b * f - c * e) / det],
        [(f * g - d * i) / det, (a * i - c * g) / det, (c * d - a * f) / det],
        [(d * h - e * g) / det, (b * g - a * h) / det, (a * e - b * d) / det],
    ]


def tir_regression(report: DataFrame, y: str = "time_in_range_pct", x1: str = "mean_glucose", x2: str = "cv_pct") -> DataFrame:
    """OLS of TIR on mean glucose and CV: estimates, standard errors, t, VIF, 95% limits, R^2, F, n."""
    spark = report.sparkSession
    _, fit = _ols(report, y, x1, x2)
    schema = ("term string, estimate double, std_error double, t_value double, vif double, lower95 double, "
              "upper95 double, r_squared double, f_value double, n long")
    if fit is None:
        return spark.createDataFrame([], schema)
    n, beta, inv, s2 = fit["n"], fit["beta"], fit["inv"], fit["s2"]
    tq = dist.t_ppf(0.975, n - 3)
    r2 = 1.0 - fit["sse"] / fit["sst"] if fit["sst"] > 0 else None
    f_value = ((fit["sst"] - fit["sse"]) / 2.0) / s2 if s2 > 0 else None
    rows = []
    for i, term in enumerate(["intercept", x1, x2]):
        se = math.sqrt(s2 * inv[i][i]) if s2 * inv[i][i] >= 0 else None
        t = beta[i] / se if se else None
        vif = 0.0 if i == 0 else fit["vif"]
        rows.append((term, beta[i], se, t, vif, beta[i] - tq * se if se is not None else None,
                     beta[i] + tq * se if se is not None else None, r2, f_value, n))
    return spark.createDataFrame(rows, schema)


def tir_residuals(report: DataFrame, y: str = "time_in_range_pct", x1: str = "mean_glucose", x2: str = "cv_pct") -> DataFrame:
    """Per subject in the fit: prediction, residual, leverage, studentised residual and Cook's distance."""
    d, fit = _ols(report, y, x1, x2)
    if fit is None:
        return report.sparkSession.createDataFrame(
            [], "subject_id long, pred_tir double, resid double, leverage double, student double, cooks_d double"
        )
    b, inv, s2 = fit["beta"], fit["inv"], fit["s2"]
    x = [F.lit(1.0), F.col("x1"), F.col("x2")]
    pred = b[0] + b[1] * F.col("x1") + b[2] * F.col("x2")
    h = sum((x[i] * x[j] * inv[i][j] for i in range(3) for j in range(3)), F.lit(0.0))
    resid = F.col("y") - pred
    return d.select(
        "subject_id", pred.alias("pred_tir"), resid.alias("resid"), h.alias("leverage"),
        F.try_divide(resid, F.sqrt(F.greatest(F.lit(0.0), s2 * (1 - h)))).alias("student"),
        F.try_divide(resid * resid * h, 3 * s2 * (1 - h) ** 2).alias("cooks_d"),
    )


def high_risk_logit(report: DataFrame, reg: float = 1e-3) -> DataFrame:
    """Logistic regression of high risk on TBR, CV and episodes: estimates, odds ratios (per 1, 1 and 5 units).

    A small ridge penalty keeps the fit finite under separation (the tier is a
    threshold rule on two of the predictors).  Rows also carry the classification
    table at 0.5; a cohort with one class gives null estimates.
    """
    spark = report.sparkSession
    xs = ["time_below_70_pct", "cv_pct", "n_hypo_events"]
    units = {"time_below_70_pct": 1.0, "cv_pct": 1.0, "n_hypo_events": 5.0}
    ok = F.lit(True)
    for c in xs + ["high_risk"]:
        ok = ok & F.col(c).isNotNull()
    d = materialize(report.where(ok).select(
        F.col("high_risk").cast("double").alias("label"),
        array_to_vector(F.array(*[F.col(c).cast("double") for c in xs])).alias("features"),
    ))
    schema = ("term string, estimate double, odds_ratio double, unit double, unit_odds_ratio double, n long, "
              "n_events long, tn long, fp long, fn long, tp long, note string")
    counts = d.agg(F.count(F.lit(1)).alias("n"), F.sum("label").alias("e")).first()
    n, events = int(counts["n"] or 0), int(counts["e"] or 0)
    if n == 0 or events in (0, n):
        note = "single class: no model"
        rows = [(t, None, None, units.get(t), None, n, events, None, None, None, None, note) for t in ["intercept", *xs]]
        return spark.createDataFrame(rows, schema)
    model = LogisticRegression(regParam=reg, elasticNetParam=0.0, maxIter=1000, standardization=True).fit(d)
    pred = model.transform(d).select("label", (vector_to_array("probability")[1] >= 0.5).alias("p")).agg(
        count_if((F.col("label") == 0) & ~F.col("p")).alias("tn"), count_if((F.col("label") == 0) & F.col("p")).alias("fp"),
        count_if((F.col("label") == 1) & ~F.col("p")).alias("fn"), count_if((F.col("label") == 1) & F.col("p")).alias("tp"),
    ).first()
    coefs = [model.intercept] + list(model.coefficients.toArray())
    rows = []
    for term, c in zip(["intercept", *xs], coefs):
        u = units.get(term)
        rows.append((term, float(c), math.exp(c), u, math.exp(c * u) if u else None, n, events,
                     pred["tn"], pred["fp"], pred["fn"], pred["tp"], f"ridge {reg}"))
    return spark.createDataFrame(rows, schema)


def high_risk_scores(report: DataFrame, reg: float = 1e-3) -> DataFrame:
    """Each subject's fitted probability of high risk, and the ROC point of that threshold.

    The model is that of :func:`high_risk_logit`. Subjects with a null predictor, and all subjects of a cohort with one
    class, have nulls.
    """
    xs = ["time_below_70_pct", "cv_pct", "n_hypo_events"]
    features = array_to_vector(F.array(*[F.col(c).cast("double") for c in xs]))
    fitted = materialize(
        report.dropna(subset=["high_risk", *xs]).select("subject_id", F.col("high_risk").cast("double").alias("label"), features.alias("features"))
    )
    keys = report.select("subject_id", F.col("high_risk").cast("int").alias("high_risk"))
    if fitted.select("label").distinct().count() < 2:
        empty = {c: F.lit(None).cast(t) for c, t in (("pred_prob", "double"), ("predicted", "int"), ("fpr", "double"), ("tpr", "double"))}
        return keys.withColumns(empty)
    model = LogisticRegression(regParam=reg, elasticNetParam=0.0, maxIter=1000, standardization=True).fit(fitted)
    scored = materialize(
        model.transform(fitted).select("subject_id", "label", vector_to_array("probability")[1].alias("score"), F.lit("all").alias("model"))
    )
    roc = evaluation.roc_curve(scored).where("threshold is not null").select(F.col("threshold").alias("score"), "fpr", "tpr")
    points = scored.join(roc, "score").select("subject_id", F.col("score").alias("pred_prob"), "fpr", "tpr")
    return keys.join(points, "subject_id", "left").select(
        "subject_id", "high_risk", "pred_prob", (F.col("pred_prob") >= 0.5).cast("int").alias("predicted"), "fpr", "tpr"
    )


# ---------------------------------------------------------------------------
# Outliers and box statistics.
# ---------------------------------------------------------------------------

OUTLIER_METRICS = ["time_in_range_pct", "time_below_70_pct", "cv_pct", "n_hypo_events"]


def zscore_outliers(report: DataFrame, metrics: list[str] = OUTLIER_METRICS, limit: float = 2.0) -> DataFrame:
    """Subjects whose largest |z| (population SD) across the metrics exceeds ``limit``, ranked."""
    mom = report.agg(*[x for m in metrics for x in (F.avg(m).alias(f"m_{m}"), F.stddev_pop(m).alias(f"s_{m}"))])
    j = report.crossJoin(F.broadcast(mom))
    zs = [F.when(F.col(f"s_{m}") > 0, F.abs((F.col(m) - F.col(f"m_{m}")) / F.col(f"s_{m}"))) for m in metrics]
    scored = j.select("subject_id", F.greatest(*zs).alias("max_abs_z")).where(F.col("max_abs_z") > limit)
    ranked = number_rows(scored, [], [F.col("max_abs_z").desc(), F.col("subject_id")], "rank")
    return ranked.select("subject_id", "max_abs_z", F.col("rank").cast("int"))


def iqr_outliers(report: DataFrame, metrics: list[str] = OUTLIER_METRICS) -> DataFrame:
    """Subject and metric pairs outside the interquartile fences (interpolated quartiles)."""
    long = long_format(report, metrics)
    qs = interpolated_quantiles(long, ["metric"], {"q1": 0.25, "q3": 0.75})
    iqr = F.col("q3") - F.col("q1")
    return (
        long.join(F.broadcast(qs), "metric")
        .where((F.col("value") < F.col("q1") - 1.5 * iqr) | (F.col("value") > F.col("q3") + 1.5 * iqr))
        .select("subject_id", "metric", "value", "q1", "q3")
    )


def tier_box(report: DataFrame) -> DataFrame:
    """Box statistics (SAS quartiles, 1.5 IQR whiskers) of TIR and TBR within each risk tier."""
    long = long_format(report, ["time_in_range_pct", "time_below_70_pct"], ["risk_tier"])
    by = ["risk_tier", "metric"]
    base = long.groupBy(*by).agg(F.count(F.lit(1)).alias("n"), F.avg("value").alias("mean"))
    qs = sas_quantiles(long, by, {"q1": 0.25, "median": 0.5, "q3": 0.75})
    fences = base.join(qs, by)
    iqr = F.col("q3") - F.col("q1")
    v = F.col("value")
    w = long.join(F.broadcast(fences.select(*by, (F.col("q1") - 1.5 * iqr).alias("lo"), (F.col("q3") + 1.5 * iqr).alias("hi"))), by)
    whisk = w.groupBy(*by).agg(
        F.min(F.when(v >= F.col("lo"), v)).alias("whisker_low"), F.max(F.when(v <= F.col("hi"), v)).alias("whisker_high")
    )
    return fences.join(whisk, by).select(*by, "n", "mean", "q1", "median", "q3", "whisker_low", "whisker_high")


# ---------------------------------------------------------------------------
# DuckDB reference statements (over the export tables, through the report table g).
# ---------------------------------------------------------------------------


def _sas_sql(p: float, name: str) -> str:
    j = f"floor(n * {p!r})"
    f = f"(n * {p!r} - {j})"
    lo = f"CASE WHEN {f} > 0 THEN {j} + 1 ELSE greatest({j}, 1) END"
    hi = f"CASE WHEN {f} > 0 THEN {j} + 1 ELSE least({j} + 1, n) END"
    return f"avg(value) FILTER (WHERE rk = {lo} OR rk = {hi}) AS {name}"


def _long_sql(metrics: list[str], keys: str = "", source: str = "g") -> str:
    cols = ", ".join(f"CAST({m} AS DOUBLE) AS {m}" for m in metrics)
    k = f"{keys}, " if keys else ""
    by = f"{keys}, metric" if keys else "metric"
    return f""", l AS (UNPIVOT (SELECT {k}subject_id, {cols} FROM {source}) ON {", ".join(metrics)} INTO NAME metric VALUE value),
rk AS (SELECT *, row_number() OVER (PARTITION BY {by} ORDER BY value, subject_id) AS rk,
              count(*) OVER (PARTITION BY {by}) AS n FROM l)
"""


def _report_sql(body: str) -> str:
    from cgmspark.operators.risk import over_patients

    return over_patients(body)


COHORT_MEANS_SQL = _report_sql(
    _long_sql(COHORT_METRICS)
    + f"""SELECT metric, count(*) AS n, avg(value) AS mean, stddev_samp(value) AS sd, {_sas_sql(0.5, 'median')},
       min(value) AS min, max(value) AS max, {_sas_sql(0.25, 'q1')}, {_sas_sql(0.75, 'q3')}
FROM rk GROUP BY metric"""
)

MEANS_BY_TIER_SQL = _report_sql(
    _long_sql(["time_in_range_pct", "time_below_70_pct", "cv_pct", "n_hypo_events"], "risk_tier")
    + f"""SELECT risk_tier, metric, count(*) AS n, avg(value) AS mean, stddev_samp(value) AS sd, {_sas_sql(0.5, 'median')}
FROM rk GROUP BY risk_tier, metric"""
)

TIER_BOX_SQL = _report_sql(
    _long_sql(["time_in_range_pct", "time_below_70_pct"], "risk_tier")
    + f""", b AS (SELECT risk_tier, metric, count(*) AS n, avg(value) AS mean, {_sas_sql(0.25, 'q1')},
       {_sas_sql(0.5, 'median')}, {_sas_sql(0.75, 'q3')} FROM rk GROUP BY risk_tier, metric)
SELECT b.risk_tier, b.metric, b.n, b.mean, b.q1, b.median, b.q3,
       min(value) FILTER (WHERE value >= q1 - 1.5 * (q3 - q1)) AS whisker_low,
       max(value) FILTER (WHERE value <= q3 + 1.5 * (q3 - q1)) AS whisker_high
FROM rk JOIN b USING (risk_tier, metric) GROUP BY ALL"""
)

GOAL_FREQUENCIES_SQL = _report_sql(
    """, l AS (UNPIVOT (SELECT CAST(tir_goal AS VARCHAR) AS tir_goal, CAST(hypo_goal AS VARCHAR) AS hypo_goal,
                            CAST(cv_goal AS VARCHAR) AS cv_goal, CAST(fully_controlled AS VARCHAR) AS fully_controlled,
                            risk_tier FROM g)
             ON tir_goal, hypo_goal, cv_goal, fully_controlled, risk_tier INTO NAME variable VALUE level),
f AS (SELECT variable, level, count(*) AS frequency FROM l GROUP BY ALL)
SELECT variable, level, frequency, 100.0 * frequency / sum(frequency) OVER (PARTITION BY variable) AS percent,
       sum(frequency) OVER (PARTITION BY variable ORDER BY level ROWS UNBOUNDED PRECEDING) AS cum_frequency,
       100.0 * sum(frequency) OVER (PARTITION BY variable ORDER BY level ROWS UNBOUNDED PRECEDING)
             / sum(frequency) OVER (PARTITION BY variable) AS cum_percent
FROM f"""
)

GOAL_TTEST_SQL = _report_sql(
    _long_sql(["time_below_70_pct", "cv_pct", "n_hypo_events"], "tir_goal")
    + """, tt AS (SELECT metric AS variable, count(*) FILTER (WHERE tir_goal = 1) AS n1, count(*) FILTER (WHERE tir_goal = 0) AS n0,
       avg(value) FILTER (WHERE tir_goal = 1) AS mean1, avg(value) FILTER (WHERE tir_goal = 0) AS mean0,
       var_samp(value) FILTER (WHERE tir_goal = 1) AS var1, var_samp(value) FILTER (WHERE tir_goal = 0) AS var0
FROM l GROUP BY metric)
SELECT variable, n1, n0, mean1, mean0, var1, var0,
       (mean1 - mean0) / nullif(sqrt(((n1 - 1) * var1 + (n0 - 1) * var0) / (n1 + n0 - 2) * (1.0 / n1 + 1.0 / n0)), 0) AS pooled_t,
       CASE WHEN n1 + n0 - 2 > 0 THEN (n1 + n0 - 2)::DOUBLE END AS pooled_df,
       (mean1 - mean0) / nullif(sqrt(var1 / n1 + var0 / n0), 0) AS welch_t,
       (var1 / n1 + var0 / n0) ^ 2 / ((var1 / n1) ^ 2 / (n1 - 1) + (var0 / n0) ^ 2 / (n0 - 1)) AS welch_df,
       greatest(var1, var0) / nullif(least(var1, var0), 0) AS folded_f
FROM tt"""
)

PEARSON_MATRIX_SQL = _report_sql(
    " UNION ALL ".join(
        f"""SELECT '{a}' AS a, '{b}' AS b, count(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) AS n,
  CASE WHEN count(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) >= 2
        AND stddev_samp(CASE WHEN {b} IS NOT NULL THEN {a} END) > 0 AND stddev_samp(CASE WHEN {a} IS NOT NULL THEN {b} END) > 0
       THEN covar_samp({a}, {b}) / (stddev_samp(CASE WHEN {b} IS NOT NULL THEN {a} END) * stddev_samp(CASE WHEN {a} IS NOT NULL THEN {b} END)) END AS r
FROM g"""
        for _, a, _, b in _pairs(CORRELATION_METRICS)
    )
)

TOP_CORRELATIONS_SQL = (
    PEARSON_MATRIX_SQL.replace("\nSELECT '", "\n, pm AS (SELECT '", 1)
    + """)
SELECT CAST(rank AS INTEGER) AS rank, a, b, r FROM (
  SELECT *, row_number() OVER (ORDER BY abs(r) DESC, """
    + "CASE a " + " ".join(f"WHEN '{m}' THEN {i}" for i, m in enumerate(CORRELATION_METRICS)) + " END, "
    + "CASE b " + " ".join(f"WHEN '{m}' THEN {i}" for i, m in enumerate(CORRELATION_METRICS)) + " END"
    + """) AS rank FROM pm WHERE r IS NOT NULL) WHERE rank <= 5"""
)

ZSCORE_OUTLIERS_SQL = _report_sql(
    """, m AS (SELECT """
    + ", ".join(f"avg({c}) AS m_{c}, stddev_pop({c}) AS s_{c}" for c in OUTLIER_METRICS)
    + """ FROM g), z AS (SELECT subject_id, greatest("""
    + ", ".join(f"CASE WHEN s_{c} > 0 THEN abs(({c} - m_{c}) / s_{c}) END" for c in OUTLIER_METRICS)
    + """) AS max_abs_z FROM g, m)
SELECT subject_id, max_abs_z, CAST(row_number() OVER (ORDER BY max_abs_z DESC, subject_id) AS INTEGER) AS rank
FROM z WHERE max_abs_z > 2"""
)

IQR_OUTLIERS_SQL = _report_sql(
    _long_sql(OUTLIER_METRICS)
    + """, q AS (SELECT metric, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3 FROM l GROUP BY metric)
SELECT subject_id, metric, value, q1, q3 FROM l JOIN q USING (metric)
WHERE value < q1 - 1.5 * (q3 - q1) OR value > q3 + 1.5 * (q3 - q1)"""
)


def _describe_sql() -> str:
    from cgmspark.operators import metrics as _m
    from cgmspark.operators.ingest import as_cte

    base = as_cte(_m.EDA_SUMMARY_SQL, "e")
    return base + _long_sql(EDA_METRICS, source="e").lstrip() + """SELECT metric, count(*) AS count,
       round_even(avg(value) * 100, 0) / 100 AS mean, round_even(stddev_samp(value) * 100, 0) / 100 AS std,
       round_even(min(value) * 100, 0) / 100 AS min, round_even(quantile_cont(value, 0.25) * 100, 0) / 100 AS q25,
       round_even(quantile_cont(value, 0.5) * 100, 0) / 100 AS q50, round_even(quantile_cont(value, 0.75) * 100, 0) / 100 AS q75,
       round_even(max(value) * 100, 0) / 100 AS max
FROM l GROUP BY metric"""


DESCRIBE_METRICS_SQL = _describe_sql()
