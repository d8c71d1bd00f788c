"""Probability distributions as Spark column expressions.

Spark SQL has no ``erf`` or distribution functions, so the normal law is
written out from published rational approximations and stays inside
whole-stage code generation.  Student t and F tails need the regularized
incomplete beta function; that is a small vectorized pandas helper applied
to the handful of result rows that carry a test statistic.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType

SQRT_2PI = math.sqrt(2.0 * math.pi)

# Hart's double-precision rational approximation of the normal tail
# (as tabulated by West, 2005): numerator and denominator coefficients,
# highest power first.
_HART_NUM = [3.52624965998911e-02, 0.700383064443688, 6.37396220353165,
             33.912866078383, 112.079291497871, 221.213596169931,
             220.206867912376]
_HART_DEN = [8.83883476483184e-02, 1.75566716318264, 16.064177579207,
             86.7807322029461, 296.564248779674, 637.333633378831,
             793.826512519948, 440.413735824752]


def _horner(coefs: list[float], x: Column) -> Column:
    acc = F.lit(coefs[0])
    for c in coefs[1:]:
        acc = acc * x + F.lit(c)
    return acc


def _tail_of_abs(ax: Column) -> Column:
    """P(Z > a) for a >= 0; ``ax`` should be a plain column reference."""
    expo = F.exp(-ax * ax / 2.0)
    near = expo * _horner(_HART_NUM, ax) / _horner(_HART_DEN, ax)
    # continued fraction x + 1/(x + 2/(x + 3/(x + ...))) for the far tail
    cont = ax
    for k in range(24, 0, -1):
        cont = ax + F.lit(float(k)) / cont
    far = expo / cont / SQRT_2PI
    return F.when(ax > 37.0, F.lit(0.0)).when(ax < 7.07106781186547, near).otherwise(far)


def normal_upper_tail(x: Column) -> Column:
    """P(Z > x) for a standard normal Z (relative error about 1e-14).  Pass a column reference, not a large expression:
    the argument is referenced many times."""
    tail = _tail_of_abs(F.abs(x))
    return F.when(x >= 0, tail).otherwise(1.0 - tail)


def normal_cdf(x: Column) -> Column:
    """Standard normal distribution function Phi(x)."""
    tail = _tail_of_abs(F.abs(x))
    return F.when(x >= 0, 1.0 - tail).otherwise(tail)


def normal_two_sided_p(z: Column) -> Column:
    """2 * P(Z > |z|), computed from the tail so it never exceeds 1."""
    return F.least(F.lit(1.0), 2.0 * _tail_of_abs(F.abs(z)))


def normal_pdf(x: Column) -> Column:
    return F.exp(-x * x / 2.0) / SQRT_2PI


# Acklam's rational approximation of the normal quantile (relative error
# below 1.15e-9 over the whole range).
_ACK_A = [-3.969683028665376e+01, 2.209460984245205e+02, -2.759285104469687e+02,
          1.383577518672690e+02, -3.066479806614716e+01, 2.506628277459239e+00]
_ACK_B = [-5.447609879822406e+01, 1.615858368580409e+02, -1.556989798598866e+02,
          6.680131188771972e+01, -1.328068155288572e+01]
_ACK_C = [-7.784894002430293e-03, -3.223964580411365e-01, -2.400758277161838e+00,
          -2.549732539343734e+00, 4.374664141464968e+00, 2.938163982698783e+00]
_ACK_D = [7.784695709041462e-03, 3.224671290700398e-01, 2.445134137142996e+00,
          3.754408661907416e+00]
_P_LOW = 0.02425


def normal_quantile(p: Column) -> Column:
    """Inverse of Phi for 0 < p < 1; NULL outside that range."""
    q_mid = p - 0.5
    r_mid = q_mid * q_mid
    mid = _horner(_ACK_A, r_mid) * q_mid / (_horner(_ACK_B, r_mid) * r_mid + 1.0)
    q_lo = F.sqrt(-2.0 * F.log(p))
    lo = _horner(_ACK_C, q_lo) / (_horner(_ACK_D, q_lo) * q_lo + 1.0)
    q_hi = F.sqrt(-2.0 * F.log(1.0 - p))
    hi = -_horner(_ACK_C, q_hi) / (_horner(_ACK_D, q_hi) * q_hi + 1.0)
    x0 = F.when(p < _P_LOW, lo).when(p > 1.0 - _P_LOW, hi).otherwise(mid)
    return F.when((p > 0.0) & (p < 1.0), x0)


def _betacf(a: np.ndarray, b: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Continued fraction of the incomplete beta (modified Lentz)."""
    tiny = 1e-300
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c = np.ones_like(x)
    d = 1.0 - qab * x / qap
    d = np.where(np.abs(d) < tiny, tiny, d)
    d = 1.0 / d
    h = d.copy()
    for m in range(1, 400):
        m2 = 2.0 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = np.where(np.abs(d) < tiny, tiny, d)
        c = 1.0 + aa / c
        c = np.where(np.abs(c) < tiny, tiny, c)
        d = 1.0 / d
        h = h * d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = np.where(np.abs(d) < tiny, tiny, d)
        c = 1.0 + aa / c
        c = np.where(np.abs(c) < tiny, tiny, c)
        d = 1.0 / d
        delta = d * c
        h = h * delta
        if np.all(np.abs(delta - 1.0) < 1e-15):
            break
    return h


def regularized_beta(a: np.ndarray, b: np.ndarray, x: np.ndarray) -> np.ndarray:
    """I_x(a, b) for arrays of equal length; NaN where inputs are invalid."""
    a, b, x = (np.asarray(v, dtype=float) for v in (a, b, x))
    out = np.full(x.shape, np.nan)
    ok = (a > 0) & (b > 0) & (x >= 0) & (x <= 1)
    out[ok & (x == 0)] = 0.0
    out[ok & (x == 1)] = 1.0
    inner = ok & (x > 0) & (x < 1)
    if inner.any():
        aa, bb, xx = a[inner], b[inner], x[inner]
        lg = np.vectorize(math.lgamma)
        front = np.exp(lg(aa + bb) - lg(aa) - lg(bb) + aa * np.log(xx) + bb * np.log1p(-xx))
        direct = (xx < (aa + 1.0) / (aa + bb + 2.0))
        res = np.empty(xx.shape)
        if direct.any():
            res[direct] = front[direct] * _betacf(aa[direct], bb[direct], xx[direct]) / aa[direct]
        flip = ~direct
        if flip.any():
            res[flip] = 1.0 - front[flip] * _betacf(bb[flip], aa[flip], 1.0 - xx[flip]) / bb[flip]
        out[inner] = res
    return out


def t_two_sided_p_values(t: np.ndarray, df: np.ndarray) -> np.ndarray:
    t, df = np.asarray(t, dtype=float), np.asarray(df, dtype=float)
    return regularized_beta(df / 2.0, np.full(t.shape, 0.5), df / (df + t * t))


def f_upper_tail_values(f: np.ndarray, d1: np.ndarray, d2: np.ndarray) -> np.ndarray:
    f, d1, d2 = (np.asarray(v, dtype=float) for v in (f, d1, d2))
    return regularized_beta(d2 / 2.0, d1 / 2.0, d2 / (d2 + d1 * f))


@pandas_udf(DoubleType())
def _t_two_sided(t: pd.Series, df: pd.Series) -> pd.Series:
    out = t_two_sided_p_values(t.to_numpy(dtype=float, na_value=np.nan),
                               df.to_numpy(dtype=float, na_value=np.nan))
    return pd.Series(out).where(~np.isnan(out), None)


@pandas_udf(DoubleType())
def _f_upper(f: pd.Series, d1: pd.Series, d2: pd.Series) -> pd.Series:
    out = f_upper_tail_values(f.to_numpy(dtype=float, na_value=np.nan),
                              d1.to_numpy(dtype=float, na_value=np.nan),
                              d2.to_numpy(dtype=float, na_value=np.nan))
    return pd.Series(out).where(~np.isnan(out), None)


def t_two_sided_p(t: Column, df: Column) -> Column:
    """Two-sided Student t tail probability 2 * P(T_df > |t|)."""
    return _t_two_sided(t.cast("double"), df.cast("double"))


def f_upper_tail(f: Column, d1: Column, d2: Column) -> Column:
    """Upper tail P(F_{d1,d2} > f)."""
    return _f_upper(f.cast("double"), d1.cast("double"), d2.cast("double"))


def t_quantile_values(p: float, df: float) -> float:
    """Quantile of Student t by bisection on the tail (for interval widths)."""
    if df <= 0 or not 0 < p < 1:
        return float("nan")
    target = 2.0 * min(p, 1.0 - p)
    lo, hi = 0.0, 1.0
    while t_two_sided_p_values(np.array([hi]), np.array([df]))[0] > target:
        hi *= 2.0
    for _ in range(200):
        mid = (lo + hi) / 2.0
        if t_two_sided_p_values(np.array([mid]), np.array([df]))[0] > target:
            lo = mid
        else:
            hi = mid
    q = (lo + hi) / 2.0
    return q if p > 0.5 else -q


def normal_upper_tail_sql(ax: str) -> str:
    """The same P(Z > a) approximation as SQL text, for ``ax`` = a column >= 0.

    Lets a SQL engine without ``erf`` state the exact figures these
    expressions compute.
    """
    def horner(coefs):
        acc = repr(coefs[0])
        for c in coefs[1:]:
            acc = f"({acc}) * {ax} + {c!r}"
        return acc
    cont = ax
    for k in range(24, 0, -1):
        cont = f"({ax} + {float(k)!r} / ({cont}))"
    near = f"exp(-{ax} * {ax} / 2.0) * ({horner(_HART_NUM)}) / ({horner(_HART_DEN)})"
    far = f"exp(-{ax} * {ax} / 2.0) / {cont} / {SQRT_2PI!r}"
    return f"(CASE WHEN {ax} > 37.0 THEN 0.0 WHEN {ax} < 7.07106781186547 THEN {near} ELSE {far} END)"
