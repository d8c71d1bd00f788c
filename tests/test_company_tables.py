import pytest

from helpers import assert_same
from tessera.plans import company_tables as T
from tessera.plans.companies import investor_round_scores


@pytest.mark.parametrize("which", ["sf01", "odd_dir"])
@pytest.mark.parametrize("name", ["COMPANY_SUMMARY_BUILD", "COMPANY_IDENTITY_CONFLICTS"])
def test_company_tables_match_sql(spark, request, which, name):
    data = request.getfixturevalue(which)
    assert_same(getattr(T, name.lower())(spark, data), data, getattr(T, name + "_SQL"))


def test_summary_is_written_with_a_header(spark, sf001, tmp_path):
    T.write_company_summary(spark, sf001, f"{tmp_path}/out")
    written, built = spark.read.csv(f"{tmp_path}/out", header=True, multiLine=True), T.company_summary_build(spark, sf001)
    assert written.columns == built.columns and written.count() == built.count()


def test_equal_totals_of_investors_share_a_rank(spark):
    # 0.1 + 0.2 million and 0.3 million differ once amounts are divided before they are added up
    day = "2014-01-0"
    rows = [("a", "x", day + "1", 100_000.0), ("b", "x", day + "2", 200_000.0), ("c", "y", day + "2", 300_000.0),
            ("d", "z", day + "3", None), ("d", "w", day + "3", None)]
    table = spark.createDataFrame(rows, "company_name string, investor_name string, day string, raised_amount_usd double")
    scores = {r.company_name: (r.invscore, r.invct) for r in investor_round_scores(
        table.selectExpr("company_name", "investor_name", "CAST(day AS DATE) AS funded_at", "raised_amount_usd")).collect()}
    assert scores["b"] == scores["c"] == (0.833, 1) and scores["d"] == (None, 2)
