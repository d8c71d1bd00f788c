import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from helpers import assert_same, duck
from tessera.operators.resampling import hypergeometric, resampled_sums
from tessera.plans import riders as R


@pytest.mark.parametrize("name", ["RIDER_RETENTION_BUILD", "CITY_PHONE_CROSSTAB", "RIDER_DESCRIBE",
                                  "RIDER_HISTOGRAMS", "RIDER_CORRELATIONS",
                                  "DISTANCE_REFERENCE_INTERVAL", "RATING_DENSITY"])
def test_rider_jobs_match_sql(spark, sf01, name):
    fn = getattr(R, name.lower())
    assert_same(fn(spark, sf01), sf01, getattr(R, name + "_SQL"))


@pytest.mark.parametrize("name", ["RIDER_RETENTION_BUILD", "CITY_PHONE_CROSSTAB", "RIDER_DESCRIBE",
                                  "RIDER_HISTOGRAMS", "RIDER_CORRELATIONS"])
def test_rider_jobs_odd_rows(spark, odd_dir, name):
    fn = getattr(R, name.lower())
    assert_same(fn(spark, odd_dir), odd_dir, getattr(R, name + "_SQL"))


def test_ecdf(spark, sf01):
    got = R.rider_ecdf(spark, sf01).toPandas().sort_values("value")
    x = duck(sf01, "SELECT trips_in_first_30_days AS v FROM riders")["v"].to_numpy(float)
    for row in got.itertuples():
        assert row.count == int((x == row.value).sum())
        assert math.isclose(row.cum_share, (x <= row.value).mean(), rel_tol=1e-12)
        z = (row.value - x.mean()) / x.std(ddof=1)
        assert math.isclose(row.normal_cdf, 0.5 * math.erfc(-z / math.sqrt(2)), rel_tol=1e-9)


def test_tests_against_numpy(spark, sf01):
    v = duck(sf01, "SELECT avg_rating_by_driver AS v, trim(phone) AS p FROM riders WHERE avg_rating_by_driver IS NOT NULL")
    x = v["v"].to_numpy(float)
    one = R.rating_one_sample_z(spark, sf01).first()
    z = (x.mean() - 4.8) / (x.std(ddof=1) / math.sqrt(len(x)))
    assert math.isclose(one.z, z, rel_tol=1e-9)
    assert math.isclose(one.p_value, math.erfc(abs(z) / math.sqrt(2)), rel_tol=1e-9, abs_tol=1e-300)
    a, b = v[v.p == "iPhone"]["v"].to_numpy(), v[v.p == "Android"]["v"].to_numpy()
    two = R.rating_two_sample_t(spark, sf01).first()
    se = math.sqrt(a.var(ddof=1) / len(a) + b.var(ddof=1) / len(b))
    assert two.n_a == len(a) and two.df == len(a) + len(b) - 2
    assert math.isclose(two.t, (a.mean() - b.mean()) / se, rel_tol=1e-9)
    assert 0 <= two.p_value <= 1


def test_proportion_and_permutation(spark, sf01):
    prop = R.retention_two_proportion_z(spark, sf01).first()
    assert prop.ci_low < prop.diff < prop.ci_high
    perm = R.retention_permutation_test(spark, sf01, reps=10_000, seed=3).first()
    again = R.retention_permutation_test(spark, sf01, reps=10_000, seed=3).first()
    assert perm.p_value == again.p_value
    assert math.isclose(perm.observed_diff, abs(prop.diff), rel_tol=1e-12)
    # the two-proportion z test and the permutation test agree roughly
    assert abs(perm.p_value - prop.p_value) < 0.1


def test_bootstrap_interval(spark, sf01):
    got = R.distance_bootstrap_ci(spark, sf01, reps=2000, seed=1).first()
    se = got.sd / math.sqrt(got.n)
    assert abs(got.low - (got.mean - 1.96 * se)) < 0.25 * se + 0.1 * se
    assert abs(got.high - (got.mean + 1.96 * se)) < 0.25 * se + 0.1 * se


def test_shapiro_wilk_properties(spark):
    rng = np.random.default_rng(0)
    rows = [("normal", float(v)) for v in rng.normal(size=300)]
    rows += [("skewed", float(v)) for v in rng.exponential(size=300)]
    rows += [("tiny", v) for v in (1.0, 2.0, 4.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: r for r in R.shapiro_wilk(df, "g", "v").collect()}
    assert 0.98 < got["normal"].statistic <= 1 and got["normal"].p_value > 0.01
    assert got["skewed"].statistic < 0.95 and got["skewed"].p_value < 1e-6
    # n = 3 has an exact law: W = 0.9642857 for 1, 2, 4
    assert math.isclose(got["tiny"].statistic, 27 / 28, rel_tol=1e-6)


def test_normality_job(spark, sf01):
    got = R.rating_normality_test(spark, sf01).collect()
    assert got and all(0 <= r.p_value <= 1 for r in got)


@pytest.mark.parametrize("name", ["RATING_ONE_SAMPLE_Z", "RIDER_ECDF", "RETENTION_TWO_PROPORTION_Z"])
def test_normal_based_jobs_match_sql(spark, sf01, name):
    assert_same(getattr(R, name.lower())(spark, sf01), sf01, getattr(R, name + "_SQL"), digits=9)


def test_jarque_bera_branch(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(size=6000)
    y = rng.exponential(size=6000)
    rows = [("big_normal", float(v)) for v in x] + [("big_skewed", float(v)) for v in y]
    rows += [("small", float(v)) for v in rng.normal(size=50)]
    got = {r.g: r for r in R.normality_by_group(spark.createDataFrame(rows, "g string, v double"), "g", "v").collect()}
    assert got["small"].test == "shapiro_wilk" and got["big_normal"].test == "jarque_bera"
    m = x - x.mean()
    s_, k_ = (m ** 3).mean() / (m ** 2).mean() ** 1.5, (m ** 4).mean() / (m ** 2).mean() ** 2
    jb = len(x) / 6 * (s_ ** 2 + (k_ - 3) ** 2 / 4)
    assert math.isclose(got["big_normal"].statistic, jb, rel_tol=1e-9)
    assert math.isclose(got["big_normal"].p_value, math.exp(-jb / 2), rel_tol=1e-9)
    assert not got["big_skewed"].normal


def test_distance_permutation_against_shuffles(spark, sf01):
    got = R.distance_permutation_test(spark, sf01).first()
    v = duck(sf01, "SELECT avg_dist AS x, black_user AS a FROM riders")
    x, a = v.x.to_numpy(float), v.a.to_numpy(bool)
    assert (got.n_a, got.n_b) == (a.sum(), (~a).sum())
    assert math.isclose(got.observed_diff, abs(x[a].mean() - x[~a].mean()), rel_tol=1e-9)
    rng = np.random.default_rng(4)
    shuffled = np.array([rng.permutation(x)[:a.sum()].sum() for _ in range(10_000)])
    gaps = abs(shuffled / a.sum() - (x.sum() - shuffled) / (~a).sum())
    assert abs(got.p_value - (gaps > got.observed_diff).mean()) < 0.03


def test_resampling_ignores_partitions(spark):
    rows = spark.createDataFrame([(float(i % 90),) for i in range(400)], "x double")
    for replace in (True, False):
        one, other = [{r.rep: r.total for r in resampled_sums(rows.repartition(n), "x", 100, 50, 3, replace).collect()}
                      for n in (1, 7)]
        assert one == other and len(one) == 50 and len(set(one.values())) > 10
    # drawing all rows without replacement leaves no choice
    assert {r.total for r in resampled_sums(rows, "x", 400, 5, 3, False).collect()} == {sum(i % 90 for i in range(400))}


def test_hypergeometric_of_billions():
    rng = np.random.default_rng(1)
    for good, bad, sample in ((3 * 10 ** 9, 10 ** 9, 10 ** 6), (2 * 10 ** 9, 5_000, 10 ** 9), (40, 10 ** 10, 9 * 10 ** 9)):
        got = hypergeometric(rng, good, bad, np.full(20_000, sample))
        total = good + bad
        mean = sample * good / total
        deviation = math.sqrt(mean * bad / total * (total - sample) / (total - 1))
        assert got.min() >= 0 and got.max() <= min(good, sample)
        assert abs(got.mean() - mean) < deviation / 20 and abs(got.std() / deviation - 1) < 0.05
