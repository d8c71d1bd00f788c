import math

import numpy as np
import pytest

from helpers import assert_same
from tessera.operators.cashflow import irr_of_prefixes
from tessera.plans import rental as RP

SQL_JOBS = ["COUNTY_TAX_SHEETS", "MORTGAGE_RATE_MONTH_END", "REGION_MONTH_SNAPSHOT",
            "RENTAL_PANEL_BUILD", "RENTAL_RETURNS_MODEL", "STATE_CASH_FLOW_SUMMARY", "VALUE_BAND_TREND"]


@pytest.mark.parametrize("name", SQL_JOBS)
def test_rental_jobs_match_sql(spark, sf01, name):
    assert_same(getattr(RP, name.lower())(spark, sf01), sf01, getattr(RP, name + "_SQL"))


@pytest.mark.parametrize("name", ["COUNTY_TAX_SHEETS", "RENTAL_PANEL_BUILD", "REGION_MONTH_SNAPSHOT"])
def test_rental_jobs_odd_rows(spark, odd_dir, name):
    assert_same(getattr(RP, name.lower())(spark, odd_dir), odd_dir, getattr(RP, name + "_SQL"))


def test_irr_prefixes():
    flows = np.array([-100.0, 10.0, 10.0, 110.0])
    got = irr_of_prefixes(flows)
    assert got[0] is None or got[0] < 0
    assert math.isclose(got[2], 0.1, rel_tol=1e-9)
    # two sign changes: -100, 230, -132 has roots 10% and 20%; the one nearer 0 wins
    assert math.isclose(irr_of_prefixes(np.array([-100.0, 230.0, -132.0]))[1], 0.1, rel_tol=1e-9)
    assert irr_of_prefixes(np.array([100.0, 10.0]))[0] is None
    assert irr_of_prefixes(np.array([0.0, 0.0])) == [None] and irr_of_prefixes(np.array([5.0])) == []
    assert irr_of_prefixes(np.array([-100.0, 110.0, np.nan, 5.0]))[1:] == [None, None]


def test_irr_is_the_nearest_change_of_sign():
    rng = np.random.default_rng(4)
    grid = np.geomspace(0.0101, 10.99, 40_001) - 1
    for turns in (1, 2, 3):
        for _ in range(20):
            flows = np.concatenate([[-100.0], *[rng.uniform(1, 30, 8) * (-1) ** i for i in range(turns)]])
            for k, x in enumerate(irr_of_prefixes(flows), 1):
                worth = (flows[:k + 1] / (1 + grid[:, None]) ** np.arange(k + 1)).sum(axis=1)
                cross = np.flatnonzero(np.sign(worth[1:]) != np.sign(worth[:-1]))
                if x is None:
                    assert not len(cross)
                else:
                    terms = flows[:k + 1] / (1 + x) ** np.arange(k + 1)
                    assert abs(terms.sum()) <= 1e-9 * np.abs(terms).sum()
                    assert not len(cross) or abs(x) <= np.abs(grid[cross]).min() + 1e-3


def test_running_irr_law(spark, sf01):
    bought = "2012-01-31"
    got = RP.rental_running_irr(spark, sf01, purchase_date=bought).toPandas()
    model = RP.returns_model(RP.rental_panel_build(spark, sf01), bought).toPandas()
    assert len(got) == len(model) and got.period.max() > 50
    assert got.cf_irr.notna().any()
    rates = got.set_index(["RegionID", "period"]).cf_irr
    for region, flows in model.sort_values("period").groupby("RegionID"):
        series = np.concatenate([[-0.2 * flows.P.iloc[0]], flows.net_cf])
        for n, x in enumerate(rates.loc[region].sort_index(), 1):
            if not np.isnan(x):
                terms = series[:n + 1] / (1 + x) ** np.arange(n + 1)
                assert abs(terms.sum()) <= 1e-9 * np.abs(terms).sum()


def test_amortization_schedule_properties(spark):
    # a made-up three-region panel, 360 monthly rows each, to check the loan schedule
    import datetime as dt
    from pyspark.sql import functions as F
    rows = []
    start = dt.date(2000, 1, 31)
    for rid in (1, 2):
        for k in range(361):
            d = (np.datetime64(start, "M") + k).astype("datetime64[D]") + 0
            rows.append((rid, dt.date.fromisoformat(str(np.datetime64(d, "D"))), 100000.0 * rid, 1000.0,
                         361, 361, 0.06, 0.01, 50.0, 1.0, 1.0, -50.0, 0.0, 100.0, "AA"))
    cols = ("RegionID date value rent value_count rent_count mort_rate county_avg monthly_insurance "
            "size_adj_pct time_adj_pct adj_mo_ins value_pct_chg price_to_rent State").split()
    panel = spark.createDataFrame(rows, cols)
    m = RP.returns_model(panel, str(rows[0][1]), full_months=361).toPandas()
    for rid, g in m.groupby("RegionID"):
        g = g.sort_values("period")
        loan = 0.8 * 100000.0 * rid
        assert math.isclose(-g.prin_pmt.sum(), loan, rel_tol=1e-6)
        assert g.mort_balance.iloc[-1] < 1e-6


def test_state_comparison_matches_sql(spark, sf01):
    assert_same(RP.state_cash_flow_comparison(spark, sf01), sf01, RP.STATE_CASH_FLOW_COMPARISON_SQL)


@pytest.mark.parametrize("name", ["MORTGAGE_RATE_MONTH_END", "RENTAL_RETURNS_MODEL", "STATE_CASH_FLOW_SUMMARY",
                                  "VALUE_BAND_TREND", "STATE_CASH_FLOW_COMPARISON"])
def test_rental_models_odd_rows(spark, odd_dir, name):
    assert_same(getattr(RP, name.lower())(spark, odd_dir), odd_dir, getattr(RP, name + "_SQL"))


def test_panel_key_is_unique_on_odd_rows(spark, odd_dir):
    panel = RP.rental_panel_build(spark, odd_dir)
    assert panel.count() == panel.select("RegionID", "date").distinct().count()


def test_insurance_gaps(spark, sf01, odd_dir):
    for d in (sf01, odd_dir):
        assert_same(RP.state_insurance_gaps(spark, d), d, RP.STATE_INSURANCE_GAPS_SQL)
