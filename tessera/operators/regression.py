"""Ordinary least squares from distributed sufficient statistics.

One aggregation pass collects n, X'X and X'y (a (k+1)^2 table however many
rows there are); the normal equations are solved on the driver; a second
pass with the coefficients as literals measures residual and total sums of
squares, which is better conditioned than expanding y'y - b'X'y.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.distributions import t_quantile_values, t_two_sided_p_values, f_upper_tail_values


@dataclass
class OlsFit:
    terms: list[str]
    coef: np.ndarray
    xtx_inv: np.ndarray
    n: int
    rss: float
    tss: float
    ess: float

    @property
    def k(self) -> int:
        return len(self.terms) - 1

    @property
    def dof(self) -> int:
        return self.n - self.k - 1

    @property
    def mse(self) -> float:
        return self.rss / self.dof

    def fitted(self, xs: list[str]) -> Column:
        expr = F.lit(float(self.coef[0]))
        for b, x in zip(self.coef[1:], xs):
            expr = expr + F.lit(float(b)) * F.col(x)
        return expr

    def leverage(self, xs: list[str]) -> Column:
        cols = [F.lit(1.0)] + [F.col(x).cast("double") for x in xs]
        expr = F.lit(0.0)
        for i, ci in enumerate(cols):
            for j, cj in enumerate(cols):
                expr = expr + F.lit(float(self.xtx_inv[i, j])) * ci * cj
        return expr


def complete_rows(df: DataFrame, y: str, xs: list[str]) -> DataFrame:
    cond = F.col(y).isNotNull()
    for x in xs:
        cond = cond & F.col(x).isNotNull()
    return df.where(cond)


def gram(df: DataFrame, y: str, xs: list[str]) -> tuple[int, np.ndarray, np.ndarray]:
    """n, X'X and X'y with an intercept column, from one aggregation."""
    cols = [F.lit(1.0)] + [F.col(x).cast("double") for x in xs]
    yy = F.col(y).cast("double")
    p = len(cols)
    aggs = [F.count(F.lit(1)).alias("n")]
    for i in range(p):
        for j in range(i, p):
            aggs.append(F.sum(cols[i] * cols[j]).alias(f"a{i}_{j}"))
        aggs.append(F.sum(cols[i] * yy).alias(f"b{i}"))
    row = df.agg(*aggs).first()
    xtx = np.zeros((p, p))
    for i in range(p):
        for j in range(i, p):
            xtx[i, j] = xtx[j, i] = row[f"a{i}_{j}"] or 0.0
    xty = np.array([row[f"b{i}"] or 0.0 for i in range(p)])
    return int(row["n"]), xtx, xty


def ols(df: DataFrame, y: str, xs: list[str], extra: list[list[str]] | None = None) -> list[OlsFit]:
    """Fit y on xs (and on each predictor subset in ``extra``) over complete rows.

    All fits share the two passes: the subsets reuse sub-blocks of X'X.
    """
    rows = complete_rows(df, y, xs)
    n, xtx, xty = gram(rows, y, xs)
    models = [xs] + list(extra or [])
    coefs, invs = [], []
    for m in models:
        idx = [0] + [1 + xs.index(x) for x in m]
        sub = xtx[np.ix_(idx, idx)]
        # the pseudo-inverse also fits predictors that don't vary or depend on each other
        inv = np.linalg.pinv(sub, rcond=1e-13, hermitian=True)
        coefs.append(inv @ xty[idx])
        invs.append(inv)
    ybar = xty[0] / n if n else float("nan")
    aggs = [F.sum((F.col(y) - F.lit(ybar)) ** 2).alias("tss")]
    for i, m in enumerate(models):
        fit = OlsFit(["intercept", *m], coefs[i], invs[i], n, 0.0, 0.0, 0.0).fitted(m)
        aggs.append(F.sum((F.col(y) - fit) ** 2).alias(f"rss{i}"))
        aggs.append(F.sum((fit - F.lit(ybar)) ** 2).alias(f"ess{i}"))
    sums = rows.agg(*aggs).first()
    return [OlsFit(["intercept", *m], coefs[i], invs[i], n, float(sums[f"rss{i}"] or 0.0),
                   float(sums["tss"] or 0.0), float(sums[f"ess{i}"] or 0.0)) for i, m in enumerate(models)]


def coefficient_table(fit: OlsFit, level: float = 0.95) -> list[tuple]:
    """term, coef, se, t, two-sided p, confidence interval, and fit statistics."""
    se = np.sqrt(np.diag(fit.xtx_inv) * fit.mse)
    t = fit.coef / se
    p = t_two_sided_p_values(t, np.full(t.shape, float(fit.dof)))
    q = t_quantile_values(0.5 + level / 2.0, float(fit.dof))
    r2 = fit.ess / fit.tss
    adj = 1.0 - (1.0 - r2) * (fit.n - 1) / fit.dof
    f_stat = (fit.ess / fit.k) / fit.mse
    return [(term, float(b), float(s), float(tt), float(pp), float(b - q * s), float(b + q * s),
             fit.n, float(r2), float(adj), float(f_stat))
            for term, b, s, tt, pp in zip(fit.terms, fit.coef, se, t, p)]


def fit_statistics(fit: OlsFit) -> tuple:
    """n, k, rss, ess, mse, msr, F, R2, adjusted R2 and AIC; None where one would divide by 0 or take its logarithm."""
    def ratio(a: float | None, b: float | None) -> float | None:
        return None if a is None or not b else a / b

    mse, msr = ratio(fit.rss, fit.dof), ratio(fit.ess, fit.k)
    r2 = ratio(fit.ess, fit.ess + fit.rss)
    unexplained = None if r2 is None else ratio((1 - r2) * (fit.n - 1), fit.dof)
    aic = fit.n * np.log(2 * np.pi * fit.rss / fit.n) + fit.n + 2 * (fit.k + 1) if fit.n and fit.rss > 0 else None
    return (fit.n, fit.k, fit.rss, fit.ess, mse, msr, ratio(msr, mse), r2,
            None if unexplained is None else 1 - unexplained, None if aic is None else float(aic))


def nested_f(reduced: OlsFit, full: OlsFit) -> tuple[float, float]:
    """F statistic and upper-tail p of the extra predictors of ``full``."""
    d1 = full.k - reduced.k
    f = ((reduced.rss - full.rss) / d1) / (full.rss / full.dof)
    p = float(f_upper_tail_values(np.array([f]), np.array([float(d1)]), np.array([float(full.dof)]))[0])
    return float(f), p
