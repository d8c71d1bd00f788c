"""Mortgage amortization, depreciation, sale proceeds and internal rate of return."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def balance_after(loan: Column, rate: Column, pmt: Column, k: Column) -> Column:
    """Outstanding balance after ``k`` level payments, never below zero."""
    growth = F.pow(1.0 + rate, k)
    bal = F.when(rate == 0, loan + pmt * k).otherwise(loan * growth + pmt * (growth - 1.0) / rate)
    return F.greatest(F.lit(0.0), bal)


def level_payment(loan: Column, rate: Column, months: int) -> Column:
    """Monthly payment (negative, as an outflow) of a fully amortizing loan."""
    return F.when(rate == 0, -loan / months).otherwise(
        -loan * rate / (1.0 - F.pow(1.0 + rate, -months)))


def single_rates(flows: np.ndarray, lo: float, hi: float) -> np.ndarray:
    """Rate of every prefix of a series whose flows change sign at most once; NaN where there is none.

    Such a prefix has one positive discount factor at which it is worth 0, so
    halving the range between the bounds finds it, for all prefixes together.
    """
    last, power = np.arange(len(flows))[:, None], np.arange(len(flows))
    kept = np.where(power <= last, flows, 0.0)
    start = flows[np.argmax(flows != 0)]

    def still_first(y: np.ndarray) -> np.ndarray:
        """Whether the worth still has the sign of the first flow; large factors are scaled to stay finite."""
        y = y[:, None]
        shift = np.where(y > 1, last, 0)
        return (kept * np.power(y, np.where(power <= last, power - shift, 0))).sum(axis=1) * start > 0

    low, high = np.full(len(flows), 1 / (1 + hi)), np.full(len(flows), 1 / (1 + lo))
    inside = still_first(low) & ~still_first(high)
    for _ in range(70):
        middle = (low + high) / 2
        first = still_first(middle)
        low, high = np.where(first, middle, low), np.where(first, high, middle)
    return np.where(inside, 2 / (low + high) - 1, np.nan)


def irr_of_prefixes(flows: np.ndarray, lo: float = -0.99, hi: float = 10.0) -> list[float | None]:
    """IRR of every prefix f_0..f_k (k >= 1) of a cash-flow vector; None when it has none between the bounds.

    Of several rates, the one closest to 0 is returned.  Only prefixes whose
    flows change sign more than once can have several.
    """
    flows = np.asarray(flows, dtype=float)
    finite = len(flows) if np.isfinite(flows).all() else int(np.argmin(np.isfinite(flows)))
    used = np.flatnonzero(flows[:finite])
    turns = used[1:][np.diff(np.sign(flows[used])) != 0]
    simple = int(turns[1]) if len(turns) > 1 else finite
    rates = single_rates(flows[:simple], lo, hi) if len(turns) else np.full(simple, np.nan)
    out = [None if np.isnan(x) else float(x) for x in rates[1:]]
    out += [nearest_rate(flows[:k + 1], lo, hi) for k in range(max(simple, 1), finite)]
    return out + [None] * (len(flows) - 1 - len(out))


def nearest_rate(flows: np.ndarray, lo: float, hi: float) -> float | None:
    """The rate closest to 0 at which the worth of the flows changes sign.

    The worth is a polynomial in y = 1/(1+x); its real roots are the candidates.
    """

    def npv(x):
        return float(np.sum(flows / np.power(1.0 + x, periods)))

    periods = np.arange(len(flows))
    roots = np.roots(np.trim_zeros(flows, "b")[::-1])  # highest power of y first
    real = roots.real[np.abs(roots.imag) <= 1e-7 * np.maximum(1.0, np.abs(roots.real))]
    best = None
    for x in 1.0 / real[(real > 1.0 / (1.0 + hi)) & (real < 1.0 / (1.0 + lo))] - 1.0:
        for _ in range(50):  # Newton steps
            slope = np.sum(-periods * flows / np.power(1.0 + x, periods + 1))
            step = npv(x) / slope if slope else 0.0
            if not lo < x - step < hi:
                break
            x -= step
            if abs(step) < 1e-15 * max(1.0, abs(x)):
                break
        eps = 1e-9 * max(1.0, abs(x))
        crosses = npv(max(lo + 1e-12, x - eps)) * npv(min(hi - 1e-12, x + eps)) <= 0
        if crosses and (best is None or abs(x) < abs(best)):
            best = float(x)
    return best


def running_irr(flows: DataFrame, key: str, period: str, flow: str, initial: str,
                carry: list[str] | None = None) -> DataFrame:
    """Per key: IRR of the initial outlay and the flows up to each period.

    Each key's flow series is bounded by the length of the panel, so the
    per-group pandas step only ever holds one series.
    """
    def per_key(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(period)
        series = np.concatenate([[pdf[initial].iloc[0]], pdf[flow].to_numpy(dtype=float)])
        rates = irr_of_prefixes(series)
        out = {key: pdf[key].to_numpy(), period: pdf[period].to_numpy()}
        out.update({c: pdf[c].to_numpy() for c in extra})
        out["cf_irr"] = rates
        return pd.DataFrame(out)

    extra = list(carry or [])
    types = {f.name: f.dataType.simpleString() for f in flows.schema.fields}
    schema = ", ".join([f"{key} bigint", f"{period} int"] + [f"{c} {types[c]}" for c in extra]
                       + ["cf_irr double"])
    return flows.select(key, period, *extra, flow, initial).groupBy(key).applyInPandas(per_key, schema)
