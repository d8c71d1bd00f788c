import math

import numpy as np
from statistics import NormalDist

from helpers import duck
from tessera.operators.regression import fit_statistics, ols
from tessera.plans import price_regression as PR


def _numpy_fit(data_dir):
    d = duck(data_dir, "SELECT l_extendedprice y, l_quantity a, l_discount b, l_tax c FROM lineitem "
                       "WHERE l_extendedprice IS NOT NULL AND l_quantity IS NOT NULL AND l_discount IS NOT NULL "
                       "AND l_tax IS NOT NULL")
    X = np.column_stack([np.ones(len(d)), d.a, d.b, d.c])
    y = d.y.to_numpy()
    beta, *_ = np.linalg.lstsq(X, y, rcond=None)
    resid = y - X @ beta
    return X, y, beta, resid


def test_ols_matches_brute_force(spark, sf01):
    X, y, beta, resid = _numpy_fit(sf01)
    got = PR.lineitem_ols(spark, sf01).toPandas().set_index("term")
    n, k = X.shape[0], 3
    mse = resid @ resid / (n - k - 1)
    se = np.sqrt(np.diag(np.linalg.inv(X.T @ X)) * mse)
    for i, term in enumerate(["intercept", "l_quantity", "l_discount", "l_tax"]):
        assert math.isclose(got.loc[term, "coef"], beta[i], rel_tol=1e-7, abs_tol=1e-6)
        assert math.isclose(got.loc[term, "se"], se[i], rel_tol=1e-7)
        assert got.loc[term, "ci_low"] < beta[i] < got.loc[term, "ci_high"]
    tss = ((y - y.mean()) ** 2).sum()
    assert math.isclose(got.r2.iloc[0], 1 - resid @ resid / tss, rel_tol=1e-7)
    assert got.n.iloc[0] == n


def test_residuals_and_influence(spark, sf01):
    X, y, beta, resid = _numpy_fit(sf01)
    r = PR.ols_residuals(spark, sf01).toPandas()
    assert len(r) == len(y)
    assert abs(r.resid.sum()) < 1e-6 * np.abs(y).sum()
    inf = PR.regression_influence(spark, sf01).toPandas()
    assert math.isclose(inf.leverage.sum(), 4.0, rel_tol=1e-6)
    h = np.einsum("ij,jk,ik->i", X, np.linalg.inv(X.T @ X), X)
    assert math.isclose(inf.leverage.max(), h.max(), rel_tol=1e-6)


def test_nested_f(spark, sf01):
    X, y, beta, resid = _numpy_fit(sf01)
    Xr = X[:, :2]
    br, *_ = np.linalg.lstsq(Xr, y, rcond=None)
    rss_r = ((y - Xr @ br) ** 2).sum()
    rss_f = resid @ resid
    got = PR.nested_f_test(spark, sf01).first()
    assert math.isclose(got.rss_reduced, rss_r, rel_tol=1e-7)
    f = ((rss_r - rss_f) / 2) / (rss_f / (len(y) - 4))
    assert math.isclose(got.f_stat, f, rel_tol=1e-6)
    assert 0 <= got.p_value <= 1


def test_qq_table(spark, sf01):
    X, y, beta, resid = _numpy_fit(sf01)
    std = resid / math.sqrt(resid @ resid / (len(y) - 4))
    got = PR.residual_qq_table(spark, sf01).toPandas().sort_values("i")
    assert len(got) == 99
    want = np.quantile(std, got.q.to_numpy())
    assert np.allclose(got.sample_quantile.to_numpy(), want, rtol=1e-6, atol=1e-9)
    assert math.isclose(got.normal_quantile.iloc[49], 0.0, abs_tol=1e-9)
    assert math.isclose(got.normal_quantile.iloc[0], NormalDist().inv_cdf(0.01), rel_tol=1e-8)


def test_ols_odd_rows(spark, odd_dir):
    X, y, beta, resid = _numpy_fit(odd_dir)
    got = PR.lineitem_ols(spark, odd_dir).toPandas().set_index("term")
    assert got.n.iloc[0] == len(y)
    for i, term in enumerate(["intercept", "l_quantity", "l_discount", "l_tax"]):
        assert math.isclose(got.loc[term, "coef"], beta[i], rel_tol=1e-7, abs_tol=1e-6)
    assert math.isclose(PR.regression_influence(spark, odd_dir).toPandas().leverage.sum(), 4.0, rel_tol=1e-6)


def test_model_comparison_matches_brute_force(spark, sf01):
    X, y, _, _ = _numpy_fit(sf01)
    inner = (y > 0) & (y < y.max())
    got = {r.model: r for r in PR.price_model_comparison(spark, sf01).collect()}
    for name, a, b in (("reduced", X[:, :2], y), ("full", X, y), ("trimmed", X[inner], y[inner])):
        beta, *_ = np.linalg.lstsq(a, b, rcond=None)
        n, k = len(b), a.shape[1] - 1
        rss, ess = ((b - a @ beta) ** 2).sum(), ((a @ beta - b.mean()) ** 2).sum()
        row = got[name]
        assert (row.n, row.k) == (n, k)
        want = {"rss": rss, "ess": ess, "mse": rss / (n - k - 1), "f_stat": ess / k / (rss / (n - k - 1)),
                "aic": n * math.log(2 * math.pi * rss / n) + n + 2 * (k + 1)}
        assert all(math.isclose(row[c], v, rel_tol=1e-6) for c, v in want.items())


def test_statistics_without_variation(spark):
    rows = spark.createDataFrame([(1.0, 2.0), (1.0, 2.0), (1.0, 2.0)], "x double, y double")
    n, k, rss, ess, mse, msr, f, r2, adjusted, aic = fit_statistics(ols(rows, "y", ["x"])[0])
    assert (n, k) == (3, 1) and rss < 1e-20 and ess < 1e-20
    assert fit_statistics(ols(rows.limit(0), "y", ["x"])[0])[5:] == (0.0, None, None, None, None)
