"""Probability laws as vectorized Column functions.

Spark SQL has neither ``erf`` nor the Student t law, so these run as
Arrow-batched pandas UDFs.  Callers apply the t functions to *aggregated*
rows (one per group), where the per-value numerical work is negligible; the
normal CDF is cheap enough to apply to every row of a table.
"""

from __future__ import annotations

import functools
import math

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _betacf(a: float, b: float, x: float) -> float:
    """Continued fraction of the incomplete beta function (modified Lentz)."""
    tiny = 1e-300
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c, d = 1.0, 1.0 - qab * x / qap
    d = 1.0 / (d if abs(d) > tiny else tiny)
    h = d
    for m in range(1, 100000):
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
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < 1e-15:
            break
    return h


def betainc(a: float, b: float, x: float) -> float:
    """Regularized incomplete beta function I_x(a, b)."""
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    ln_front = (math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b)
                + a * math.log(x) + b * math.log1p(-x))
    if x < (a + 1.0) / (a + b + 2.0):
        return math.exp(ln_front) * _betacf(a, b, x) / a
    return 1.0 - math.exp(ln_front) * _betacf(b, a, 1.0 - x) / b


def t_two_sided_p(t: float, df: float) -> float:
    """P(|T| >= |t|) for Student's t with ``df`` degrees of freedom."""
    if t is None or df is None or not math.isfinite(t) or df <= 0:
        return float("nan")
    return betainc(df / 2.0, 0.5, df / (df + t * t))


def t_cdf(t: float, df: float) -> float:
    half = 0.5 * t_two_sided_p(t, df)
    return 1.0 - half if t >= 0 else half


def t_quantile(q: float, df: float) -> float:
    """Inverse CDF of Student's t, by bisection on :func:`t_cdf`."""
    if df is None or df <= 0 or not 0.0 < q < 1.0:
        return float("nan")
    if q == 0.5:
        return 0.0
    lo, hi = (0.0, 1.0) if q > 0.5 else (-1.0, 0.0)
    while (t_cdf(hi, df) < q) if q > 0.5 else (t_cdf(lo, df) > q):
        lo, hi = (hi, hi * 2.0) if q > 0.5 else (lo * 2.0, lo)
    for _ in range(200):
        mid = 0.5 * (lo + hi)
        if t_cdf(mid, df) < q:
            lo = mid
        else:
            hi = mid
        if hi - lo <= 1e-14 * max(1.0, abs(mid)):
            break
    return 0.5 * (lo + hi)


def gamma_share(a: float, x: float) -> float:
    """Regularized lower incomplete gamma function P(a, x), for a > 0 and x >= 0."""
    if x <= 0.0:
        return 0.0
    front = math.exp(a * math.log(x) - x - math.lgamma(a))
    if front == 0.0:  # far out on one side or the other
        return 1.0 if x > a else 0.0
    if x < a + 1.0:
        term = total = 1.0 / a
        n = a
        while term > total * 1e-17:
            n += 1.0
            term *= x / n
            total += term
        return min(1.0, front * total)
    b = x + 1.0 - a
    c, d = 1e300, 1.0 / b
    h = d
    for i in range(1, 10_000_000):
        an = -i * (i - a)
        b += 2.0
        d = 1.0 / (an * d + b)
        c = b + an / c
        h *= d * c
        if abs(d * c - 1.0) < 1e-16:
            break
    return max(0.0, 1.0 - front * h)


@functools.lru_cache(maxsize=10_000)
def poisson_point_and_tail(k: float, lam: float) -> tuple[float, float]:
    """P(X = k) and P(X >= k) for X ~ Poisson(lam), at a cost that doesn't grow with k."""
    if lam <= 0.0:
        return float(k == 0), float(k == 0)
    return math.exp(k * math.log(lam) - lam - math.lgamma(k + 1.0)), gamma_share(k, lam) if k > 0 else 1.0


def _map2(fn, a: pd.Series, b: pd.Series) -> pd.Series:
    out = [fn(float(x), float(y)) if pd.notna(x) and pd.notna(y) else None
           for x, y in zip(a, b)]
    return pd.Series(out, dtype="float64")


@F.pandas_udf(T.DoubleType())
def _t_p_udf(t: pd.Series, df: pd.Series) -> pd.Series:
    return _map2(t_two_sided_p, t, df)


@F.pandas_udf(T.DoubleType())
def _t_q_udf(q: pd.Series, df: pd.Series) -> pd.Series:
    return _map2(t_quantile, q, df)


@F.pandas_udf(T.DoubleType())
def _std_normal_cdf_udf(z: pd.Series) -> pd.Series:
    erf = np.frompyfunc(math.erf, 1, 1)
    arr = z.to_numpy(dtype="float64", na_value=np.nan)
    out = 0.5 * (1.0 + erf(arr / math.sqrt(2.0)).astype("float64"))
    return pd.Series(out)


@F.pandas_udf(T.StructType([T.StructField("point", T.DoubleType()), T.StructField("tail", T.DoubleType())]))
def _poisson_udf(k: pd.Series, lam: pd.Series) -> pd.DataFrame:
    rows = [poisson_point_and_tail(float(a), float(b)) if pd.notna(a) and pd.notna(b) and a >= 0 else (None, None)
            for a, b in zip(k, lam)]
    return pd.DataFrame(rows, columns=["point", "tail"], dtype="float64")


def poisson(k: Column, lam: Column) -> Column:
    """Struct of ``point`` = P(X = k) and ``tail`` = P(X >= k) for X ~ Poisson(lam)."""
    return _poisson_udf(k.cast("double"), lam.cast("double"))


def student_t_p_two_sided(t: Column, df: Column) -> Column:
    """Two-sided p-value of a t statistic; NULL where either input is NULL."""
    return _t_p_udf(t.cast("double"), df.cast("double"))


def student_t_quantile(q: float, df: Column) -> Column:
    """The ``q`` quantile of Student's t with ``df`` degrees of freedom."""
    return _t_q_udf(F.lit(float(q)), df.cast("double"))


def normal_cdf(x: Column, mean: Column, sd: Column) -> Column:
    """P(X <= x) for X ~ Normal(mean, sd)."""
    return _std_normal_cdf_udf(((x - mean) / sd).cast("double"))


# Two-sided 90% normal quantile, z = Phi^-1(0.95), as printed by
# statistics.NormalDist().inv_cdf(0.95).
Z_90 = 1.6448536269514722
