import math
from statistics import NormalDist

import numpy as np
from pyspark.sql import functions as F

from tessera.functions import distributions as D


def test_normal_cdf_and_quantile(spark):
    xs = [-40.0, -8.0, -3.3, -1.0, -0.1, 0.0, 0.5, 1.96, 4.0, 7.5, 9.0]
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    got = df.select("x", D.normal_cdf(F.col("x")).alias("c"),
                    D.normal_upper_tail(F.col("x")).alias("u")).collect()
    for r in got:
        rel = 1e-12
        want = 0.5 * math.erfc(-r.x / math.sqrt(2))
        assert math.isclose(r.c, want, rel_tol=rel, abs_tol=1e-300)
        assert math.isclose(r.u, 0.5 * math.erfc(r.x / math.sqrt(2)), rel_tol=rel, abs_tol=1e-300)
    ps = [1e-10, 0.001, 0.02, 0.025, 0.3, 0.5, 0.77, 0.975, 0.999999]
    qdf = spark.createDataFrame([(p,) for p in ps], "p double")
    for r in qdf.select("p", D.normal_quantile(F.col("p")).alias("q")).collect():
        assert math.isclose(r.q, NormalDist().inv_cdf(r.p), rel_tol=2e-9, abs_tol=1e-12)


def test_t_and_f_tails_closed_forms():
    t = np.array([0.0, 0.5, 1.0, 3.0, 10.0])
    # df = 1 is Cauchy, df = 2 has a closed form
    cauchy = 2 * (0.5 - np.arctan(t) / math.pi)
    assert np.allclose(D.t_two_sided_p_values(t, np.ones_like(t)), cauchy, atol=1e-12)
    two = 2 * (0.5 - t / (2 * np.sqrt(2 + t * t)))
    assert np.allclose(D.t_two_sided_p_values(t, np.full_like(t, 2.0)), two, atol=1e-12)
    big = D.t_two_sided_p_values(np.array([1.96]), np.array([1e7]))[0]
    assert abs(big - 0.0499957902) < 1e-6
    # F(2, d2) upper tail = (1 + 2f/d2)^(-d2/2)
    f = np.array([0.5, 1.0, 4.0])
    want = (1 + 2 * f / 7.0) ** (-3.5)
    assert np.allclose(D.f_upper_tail_values(f, np.full_like(f, 2.0), np.full_like(f, 7.0)), want, atol=1e-12)
    assert abs(D.t_quantile_values(0.975, 1e7) - 1.959964) < 1e-5
