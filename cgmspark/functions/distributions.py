"""Normal and Student-t distribution helpers.

Column versions (for per-row scores inside Spark) and scalar versions (for
finishing constant-size test statistics on the driver).  The inverse normal is
Acklam's rational approximation (relative error below 1.2e-9); the normal CDF
uses ``math.erf``; the t distribution uses the regularised incomplete beta
function evaluated by its continued fraction.
"""

from __future__ import annotations

import math

import pandas as pd

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

# Coefficients of Acklam's rational approximation to the inverse normal CDF.
_A = (-3.969683028665376e01, 2.209460984245205e02, -2.759285104469687e02, 1.383577518672690e02,
      -3.066479806614716e01, 2.506628277459239e00)
_B = (-5.447609879822406e01, 1.615858368580409e02, -1.556989798598866e02, 6.680131188771972e01,
      -1.328068155288572e01)
_C = (-7.784894002430293e-03, -3.223964580411365e-01, -2.400758277161838e00, -2.549732539343734e00,
      4.374664141464968e00, 2.938163982698783e00)
_D = (7.784695709041462e-03, 3.224671290700398e-01, 2.445134137142996e00, 3.754408661907416e00)
_P_LOW = 0.02425


def _poly(x, coefs):
    acc = coefs[0]
    for c in coefs[1:]:
        acc = acc * x + c
    return acc


def norm_ppf_col(p: Column) -> Column:
    """Standard normal quantile of a probability column (0 < p < 1)."""
    q_low = F.sqrt(-2.0 * F.log(p))
    low = _poly(q_low, _C) / (_poly(q_low, _D) * q_low + 1.0)
    q = p - 0.5
    r = q * q
    mid = _poly(r, _A) * q / (_poly(r, _B) * r + 1.0)
    q_high = F.sqrt(-2.0 * F.log(1.0 - p))
    high = -_poly(q_high, _C) / (_poly(q_high, _D) * q_high + 1.0)
    return F.when(p < _P_LOW, low).when(p > 1.0 - _P_LOW, high).otherwise(mid)


def norm_ppf(p: float) -> float:
    """Standard normal quantile (scalar)."""
    if p < _P_LOW:
        q = math.sqrt(-2.0 * math.log(p))
        return _poly(q, _C) / (_poly(q, _D) * q + 1.0)
    if p > 1.0 - _P_LOW:
        q = math.sqrt(-2.0 * math.log(1.0 - p))
        return -_poly(q, _C) / (_poly(q, _D) * q + 1.0)
    q = p - 0.5
    r = q * q
    return _poly(r, _A) * q / (_poly(r, _B) * r + 1.0)


def norm_cdf(x: float) -> float:
    return 0.5 * (1.0 + math.erf(x / math.sqrt(2.0)))


def norm_cdf_col(x: Column) -> Column:
    """Standard normal CDF of a column (Abramowitz and Stegun 26.2.17, absolute error below 7.5e-8)."""
    z = F.abs(x)
    t = 1.0 / (1.0 + 0.2316419 * z)
    poly = t * (0.319381530 + t * (-0.356563782 + t * (1.781477937 + t * (-1.821255978 + t * 1.330274429))))
    upper = F.exp(-z * z / 2.0) / math.sqrt(2.0 * math.pi) * poly
    return F.when(x >= 0, 1.0 - upper).otherwise(upper)


def _log_norm_cdf(z: float) -> float:
    if z != z:
        return z
    if z > -37:
        return math.log(0.5 * math.erfc(-z / math.sqrt(2.0)))
    return -z * z / 2.0 - math.log(-z) - 0.5 * math.log(2.0 * math.pi) + math.log1p(-1.0 / (z * z))


@F.pandas_udf(DoubleType())
def log_norm_cdf(z: pd.Series) -> pd.Series:
    """Logarithm of the standard normal CDF, finite and accurate far into the lower tail; null stays null."""
    return z.astype("float64").map(_log_norm_cdf)


def _betacf(a: float, b: float, x: float) -> float:
    """Continued fraction for the incomplete beta function (modified Lentz)."""
    tiny = 1e-300
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c, d = 1.0, 1.0 - qab * x / qap
    d = 1.0 / (d if abs(d) > tiny else tiny)
    h = d
    for m in range(1, 500):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c
        c = c if abs(c) > tiny else tiny
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c
        c = c if abs(c) > tiny else tiny
        step = d * c
        h *= step
        if abs(step - 1.0) < 1e-15:
            break
    return h


def betainc(a: float, b: float, x: float) -> float:
    """Regularised incomplete beta I_x(a, b)."""
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    lbt = math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b) + a * math.log(x) + b * math.log(1.0 - x)
    if x < (a + 1.0) / (a + b + 2.0):
        return math.exp(lbt) * _betacf(a, b, x) / a
    return 1.0 - math.exp(lbt) * _betacf(b, a, 1.0 - x) / b


def t_cdf(t: float, df: float) -> float:
    x = df / (df + t * t)
    tail = 0.5 * betainc(df / 2.0, 0.5, x)
    return 1.0 - tail if t >= 0 else tail


def t_ppf(p: float, df: float) -> float:
    """Student-t quantile by bisection on the CDF."""
    lo, hi = -1e3, 1e3
    for _ in range(200):
        mid = (lo + hi) / 2.0
        if t_cdf(mid, df) < p:
            lo = mid
        else:
            hi = mid
    return (lo + hi) / 2.0


def f_sf(f: float, d1: float, d2: float) -> float:
    """Upper tail of the F distribution."""
    if f <= 0:
        return 1.0
    return betainc(d2 / 2.0, d1 / 2.0, d2 / (d2 + d1 * f))


def shapiro_wilk_p(w: float, n: int) -> float | None:
    """Royston's normalising transformation of Shapiro-Wilk W to a p-value (4 <= n <= 5000)."""
    if n < 4 or w is None or w >= 1.0:
        return None if n < 4 or w is None else 1.0
    if n <= 11:
        gamma = 0.459 * n - 2.273
        mu = 0.5440 - 0.39978 * n + 0.025054 * n**2 - 0.0006714 * n**3
        sigma = math.exp(1.3822 - 0.77857 * n + 0.062767 * n**2 - 0.0020322 * n**3)
        arg = gamma - math.log(1.0 - w)
        if arg <= 0:
            return 0.0
        z = (-math.log(arg) - mu) / sigma
    else:
        ln = math.log(n)
        mu = 0.0038915 * ln**3 - 0.083751 * ln**2 - 0.31082 * ln - 1.5861
        sigma = math.exp(0.0030302 * ln**2 - 0.082676 * ln - 0.4803)
        z = (math.log(1.0 - w) - mu) / sigma
    return 1.0 - norm_cdf(z)
