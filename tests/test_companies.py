import pytest

from helpers import assert_same, duck
from tessera.plans import companies as C

SQL_JOBS = ["FUNDING_BY_CATEGORY", "FUNDING_BOX_STATS", "COMPANY_LIFECYCLE_SPANS",
            "ACTIVE_INVESTOR_PROFILE", "INVESTOR_SCORES", "ROUND_SEQUENCE_WIDE", "ROUND_PROFILE",
            "COMPANY_FEATURES_BUILD"]


@pytest.mark.parametrize("name", SQL_JOBS)
def test_company_jobs_match_sql(spark, sf01, name):
    assert_same(getattr(C, name.lower())(spark, sf01), sf01, getattr(C, name + "_SQL"))


@pytest.mark.parametrize("name", SQL_JOBS)
def test_company_jobs_odd_rows(spark, odd_dir, name):
    assert_same(getattr(C, name.lower())(spark, odd_dir), odd_dir, getattr(C, name + "_SQL"))


@pytest.mark.parametrize("which", ["sf01", "odd_dir"])
def test_null_profile(spark, request, which):
    sf01 = request.getfixturevalue(which)
    got = C.company_null_profile(spark, sf01).toPandas()
    assert set(got.table_name) == set(C.COMPANY_TABLES)
    for t in C.COMPANY_TABLES:
        cols = duck(sf01, f"DESCRIBE {t}")["column_name"].tolist()
        sub = got[got.table_name == t]
        assert sub.column_name.tolist() == cols
        for c in cols:
            want = duck(sf01, f'SELECT COUNT(*) - COUNT("{c}") AS k FROM {t}')["k"][0]
            assert sub[sub.column_name == c].nulls.iloc[0] == want


def test_type_advice(spark, sf01):
    got = {r.column_name: r for r in C.company_type_advice(spark, sf01).collect()}
    assert got["funding_rounds"].suggested in ("tinyint", "smallint")
    assert got["funding_total_usd"].suggested == "float"
    assert got["founded_at"].suggested == "date"
    assert got["status"].suggested == "category"
    assert got["permalink"].suggested == "string" and got["permalink"].distinct_ratio == 1.0


def test_median_approx_rank_error(spark, sf01):
    got = C.funding_median_approx(spark, sf01).toPandas()
    vals = duck(sf01, "SELECT category_code, funding_total_usd AS f FROM companies WHERE category_code IS NOT NULL "
                      "AND funding_total_usd IS NOT NULL AND funding_total_usd <> 0")
    import math
    for row in got.itertuples():
        v = sorted(vals[vals.category_code == row.category_code].f)
        assert row.funded == len(v)
        for q, x in ((0.25, row.q25), (0.5, row.median), (0.75, row.q75)):
            want = math.ceil(q * len(v))
            ranks = [i + 1 for i, y in enumerate(v) if y == x]
            assert ranks and min(abs(r - want) for r in ranks) <= max(1, 0.001 * len(v))
