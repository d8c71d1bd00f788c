import pytest
from pyspark.sql import functions as F

from helpers import assert_same
from tessera.operators.profile import histogram
from tessera.plans import audits, readmissions, rental
from tessera.plans.riders import retention_table
from tessera.sources.payloads import parse_series_payload
from tessera.streaming import logins as streams


@pytest.mark.parametrize("job", ["login_audit", "signup_cohort_retention", "funding_reconciliation"])
def test_audit_matches_sql(spark, sf01, job):
    assert_same(getattr(audits, job)(spark, sf01), sf01, getattr(audits, f"{job.upper()}_SQL"))


def test_size_comparison_matches_sql(spark, sf01):
    found = readmissions.readmission_size_comparison(spark, sf01)
    assert_same(found.select("measure_name", "n_small", "n_large", "mean_small", "mean_large"), sf01,
                readmissions.READMISSION_SIZE_COMPARISON_SQL)
    assert all(r.p_value is None or 0 <= r.p_value <= 1 for r in found.collect())


def test_investor_pairs_by_hand(spark, tmp_path):
    # made-up investors: a and b share two rounds of one company, c joins the second
    rows = [("x", "seed", "2012-01-01", n) for n in "aba"] + [("x", "angel", "2013-01-01", n) for n in "abc"] \
        + [("y", "seed", "2014-01-01", "a"), ("y", "seed", None, "c")]
    spark.createDataFrame(rows, "company_permalink string, funding_round_type string, funded_at string, investor_name string") \
        .withColumn("funded_at", F.to_date("funded_at")).write.parquet(f"{tmp_path}/investments.parquet")
    found = {(r.investor_a, r.investor_b): (r.shared_rounds, r.shared_companies, r.overlap)
             for r in audits.investor_pairs(spark, str(tmp_path)).collect()}
    assert found == {("a", "b"): (2, 1, pytest.approx(2 / 3)), ("a", "c"): (1, 1, pytest.approx(1 / 3)),
                     ("b", "c"): (1, 1, pytest.approx(1 / 2))}


def test_values_on_an_edge_fall_in_the_bin_that_starts_there(spark):
    values = [1.0, 5.0] + [1.0 + i * 4.0 / 10 for i in range(1, 10)]
    rows = histogram(spark.createDataFrame([("r", v) for v in values], "column_name string, value double")).collect()
    for r in rows:
        assert r["count"] == sum(r.lower <= v and (v < r.upper or r.bin == 10) for v in values)


def test_one_rating_column_without_values_leaves_the_other_filled(spark, sf01):
    riders = spark.read.parquet(f"{sf01}/riders.parquet").withColumn("avg_rating_of_driver", F.lit(None).cast("double"))
    table = retention_table(riders)
    assert table.where("avg_rating_by_driver IS NULL").count() == 0
    assert table.where("avg_rating_of_driver IS NOT NULL").count() == 0


def test_short_rows_and_bad_dates_become_null(spark):
    # made-up responses
    text = '{"dataset_data": {"column_names": [], "data": [["2014-01-02", "1", "2"], ["no date", "1", "2", "3", "4", "", "5"]]}}'
    rows = parse_series_payload(spark.createDataFrame([(text,)], "payload string")).collect()
    assert [(str(r.date), r.open, r.volume) for r in rows] == [("2014-01-02", 1.0, None), ("None", 1.0, 5.0)]


def test_months_with_only_a_ratio_are_kept(spark, sf01):
    inputs = list(rental.read_panel_inputs(spark, sf01))
    region = rental.build_panel(*inputs).groupBy("RegionID").count().orderBy("count", "RegionID").first().RegionID
    own = inputs[0].where(F.col("RegionID") == region)
    before = {r.date for r in rental.build_panel(own, *inputs[1:]).collect()}
    ratio = F.col("metric") == rental.PTR
    only_ratio = own.where(~ratio).withColumn("m2018_03", F.lit(None).cast("double")).unionByName(
        own.where(~ratio).limit(1).withColumn("metric", F.lit(rental.PTR)).withColumn("m2018_03", F.lit(12.0)))
    after = {r.date for r in rental.build_panel(only_ratio, *inputs[1:]).collect()}
    assert {d for d in before if (d.year, d.month) == (2018, 3)} <= after


def test_login_stream_reads_a_folder_of_parts(spark, sf01, tmp_path):
    logins = spark.read.parquet(f"{sf01}/logins.parquet")
    logins.repartition(4).write.parquet(f"{tmp_path}/logins.parquet")
    counts = streams.login_counts_stream(spark, str(tmp_path))
    assert counts.agg(F.sum("login_ct")).first()[0] == logins.count()
