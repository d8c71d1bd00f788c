import datetime as dt

from pyspark.sql import functions as F

from helpers import assert_same
from tessera.plans import engagement as eng
from tessera.operators.events import adoption_days, login_days
from tessera.sources.schemas import LOGINS


def test_adoption_rule_examples(spark):
    base = dt.datetime(2014, 1, 1, 9, 0)
    rows = []
    for user, days in [(1, [1, 2, 3]), (2, [1, 3, 5, 8]), (3, [1, 3, 5, 9]), (4, [1, 1, 1, 2, 2, 3, 4])]:
        for d in days:
            rows.append((user, base + dt.timedelta(days=d - 1), 1))
    logins = spark.createDataFrame(rows, LOGINS)
    got = {r.user_id: r.adopted_on for r in adoption_days(login_days(logins)).collect()}
    assert 1 not in got and 3 not in got
    assert got[2] == dt.date(2014, 1, 8)
    assert got[4] == dt.date(2014, 1, 4)


def test_user_adoption_matches_sql(spark, sf01):
    assert_same(eng.user_adoption(spark, sf01), sf01, eng.USER_ADOPTION_SQL)


def test_user_adoption_odd_rows(spark, odd_dir):
    assert_same(eng.user_adoption(spark, odd_dir), odd_dir, eng.USER_ADOPTION_SQL)


def test_activity_features_match_sql(spark, sf01):
    assert_same(eng.user_activity_features(spark, sf01), sf01, eng.USER_ACTIVITY_FEATURES_SQL)


def test_creation_source_adoption(spark, sf01):
    assert_same(eng.creation_source_adoption(spark, sf01), sf01, eng.CREATION_SOURCE_ADOPTION_SQL)


def test_latest_signups(spark, odd_dir):
    assert_same(eng.latest_signups(spark, odd_dir), odd_dir, eng.LATEST_SIGNUPS_SQL)


def test_login_counts_15min(spark, sf01):
    assert_same(eng.login_counts_15min(spark, sf01), sf01, eng.LOGIN_COUNTS_15MIN_SQL)


def test_login_counts_interval_edges(spark):
    t0 = dt.datetime(2014, 1, 1, 0, 0)
    logins = spark.createDataFrame(
        [(1, t0, 1), (1, t0 + dt.timedelta(minutes=14, seconds=59), 1),
         (2, t0 + dt.timedelta(minutes=30), 1)], LOGINS)
    got = {r.interval_start: r.login_ct for r in eng.interval_counts(logins).collect()}
    assert got == {t0: 2, t0 + dt.timedelta(minutes=30): 1}


def test_login_time_of_day(spark, sf01):
    df = eng.login_time_of_day(spark, sf01)
    assert df.count() == 96
    assert_same(df, sf01, eng.LOGIN_TIME_OF_DAY_SQL)


def test_facility_id_reports(spark, sf01, odd_dir):
    from tessera.plans import facility_reports as FR
    for d in (sf01, odd_dir):
        assert_same(FR.facilities_by_id(spark, d), d, FR.FACILITIES_BY_ID_SQL)
        assert_same(FR.facility_users(spark, d), d, FR.FACILITY_USERS_SQL)


def test_engagement_odd_rows(spark, odd_dir):
    for fn, sql in ((eng.user_activity_features, eng.USER_ACTIVITY_FEATURES_SQL),
                    (eng.creation_source_adoption, eng.CREATION_SOURCE_ADOPTION_SQL),
                    (eng.login_counts_15min, eng.LOGIN_COUNTS_15MIN_SQL),
                    (eng.login_time_of_day, eng.LOGIN_TIME_OF_DAY_SQL)):
        assert_same(fn(spark, odd_dir), odd_dir, sql)
