import datetime as dt

from helpers import assert_same
from tessera.plans import price_series as PS


def test_summary_matches_sql(spark, sf01, odd_dir):
    for d in (sf01, odd_dir):
        assert_same(PS.price_series_summary(spark, d), d, PS.PRICE_SERIES_SUMMARY_SQL)


def test_moving_averages_match_sql(spark, sf01, odd_dir):
    for d in (sf01, odd_dir):
        assert_same(PS.price_moving_average(spark, d), d, PS.PRICE_MOVING_AVERAGE_SQL)


def test_gaps_are_filled_both_ways(spark):
    day = lambda n: dt.date(2024, 1, n)
    bars = spark.createDataFrame([("x", day(2), 4.0), ("x", day(4), 6.0), ("y", day(1), 0.0), ("y", day(5), 1.0)],
                                 "event_type string, day date, close double")
    rows = PS.moving_averages(bars, spans=(2,)).where("event_type = 'x'").orderBy("day").collect()
    assert [r.filled for r in rows] == [4.0, 4.0, 4.0, 6.0, 6.0]
    assert [r.change for r in rows] == [None, 0.0, 0.0, 0.5, 0.0]
    assert [r.avg_2 for r in rows] == [None, 4.0, 4.0, 5.0, 6.0]
    assert PS.moving_averages(bars.limit(0)).count() == 0


def test_open_close_ties(spark):
    t = dt.datetime(2024, 1, 1, 9)
    rows = [(1, t, "x", 5.0), (2, t, "x", 7.0), (3, t + dt.timedelta(hours=1), "x", 1.0),
            (4, t + dt.timedelta(hours=1), "x", 2.0)]
    df = spark.createDataFrame(rows, "event_id long, ts timestamp_ntz, event_type string, value double")
    bar = PS.daily_bars(df).first()
    assert (bar.open, bar.close, bar.high, bar.low, bar.volume) == (5.0, 2.0, 7.0, 1.0, 4)
    s = PS.bar_summary(PS.daily_bars(df)).first()
    assert s.max_abs_change is None and s.median_volume == 4.0
