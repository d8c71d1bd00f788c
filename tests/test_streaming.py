import os
import tempfile

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from helpers import rows
from tessera.plans import engagement as eng
from tessera.sources.schemas import LOGINS
from tessera.streaming import logins as S


def _split_source(sf01):
    """Two login files in a fresh folder: the first half now, the second later."""
    src = tempfile.mkdtemp(prefix="run-src-")
    table = pq.read_table(os.path.join(sf01, "logins.parquet"))
    half = table.num_rows // 2
    pq.write_table(table.slice(0, half), os.path.join(src, "logins-1.parquet"))
    return src, table.slice(half)


def test_counts_stream_equals_batch_and_restarts(spark, sf01):
    src, rest = _split_source(sf01)
    work = tempfile.mkdtemp(prefix="run-")
    S.run_login_counts(spark, src, f"{work}/out", f"{work}/ck", file_glob="logins-*.parquet")
    pq.write_table(rest, os.path.join(src, "logins-2.parquet"))
    got = S.run_login_counts(spark, src, f"{work}/out", f"{work}/ck", file_glob="logins-*.parquet", complete=True)
    batch = eng.interval_counts(spark.read.schema(LOGINS).parquet(os.path.join(sf01, "logins.parquet")))
    assert rows(got.toPandas(), 6) == rows(batch.select("interval_start", "login_ct").toPandas(), 6)


def test_daily_logins_stream(spark, sf01):
    work = tempfile.mkdtemp(prefix="run-")
    got = S.run_daily_logins(spark, f"{sf01}/logins.parquet", f"{work}/out", f"{work}/ck", complete=True)
    lg = spark.read.schema(LOGINS).parquet(os.path.join(sf01, "logins.parquet"))
    want = lg.groupBy("user_id", F.to_date("time_stamp").alias("day")).agg(
        F.count(F.lit(1)).alias("logins"), F.min("time_stamp").alias("first_login"),
        F.max("time_stamp").alias("last_login"))
    assert rows(got.toPandas(), 6) == rows(want.toPandas(), 6)


def test_ingest_distinct_and_restart(spark, sf01):
    src, rest = _split_source(sf01)
    work = tempfile.mkdtemp(prefix="run-")
    S.run_login_ingest(spark, src, f"{work}/t", f"{work}/ck", file_glob="logins-*.parquet")
    pq.write_table(rest, os.path.join(src, "logins-2.parquet"))
    got = S.run_login_ingest(spark, src, f"{work}/t", f"{work}/ck", file_glob="logins-*.parquet")
    lg = spark.read.schema(LOGINS).parquet(os.path.join(sf01, "logins.parquet")).distinct()
    assert got.count() == lg.count()
    assert got.select("user_id", "time_stamp").distinct().count() == lg.count()


def test_adoption_flags_stream_equals_batch(spark, sf01):
    src, rest = _split_source(sf01)
    work = tempfile.mkdtemp(prefix="run-")
    users = eng.read_users(spark, sf01)
    S.run_adoption_flags(spark, src, users, f"{work}/out", f"{work}/ck", file_glob="logins-*.parquet")
    pq.write_table(rest, os.path.join(src, "logins-2.parquet"))
    got = S.run_adoption_flags(spark, src, users, f"{work}/out", f"{work}/ck", file_glob="logins-*.parquet")
    want = eng.adoption_flags(users, eng.read_logins(spark, sf01))
    assert rows(got.toPandas(), 6) == rows(want.toPandas(), 6)


def test_closed_intervals_append_only(spark, sf01):
    src, rest = _split_source(sf01)
    work = tempfile.mkdtemp(prefix="run-")
    first = S.run_login_counts(spark, src, f"{work}/out", f"{work}/ck", file_glob="logins-*.parquet")
    before = {r.interval_start: r.login_ct for r in first.collect()}
    pq.write_table(rest, os.path.join(src, "logins-2.parquet"))
    second = S.run_login_counts(spark, src, f"{work}/out", f"{work}/ck", file_glob="logins-*.parquet")
    after = second.toPandas()
    # rows are only appended: no interval is written twice
    assert after.interval_start.is_unique
    batch = {r.interval_start: r.login_ct for r in eng.interval_counts(
        spark.read.schema(LOGINS).parquet(os.path.join(sf01, "logins.parquet"))).collect()}
    for r in after.itertuples():
        assert batch[r.interval_start.to_pydatetime()] == r.login_ct
    assert len(batch) > len(after) >= len(before) > 0


def test_streams_on_odd_rows(spark, odd_dir):
    from helpers import assert_same
    for fn, sql in ((S.login_counts_stream, S.LOGIN_COUNTS_STREAM_SQL),
                    (S.daily_logins_stream, S.DAILY_LOGINS_STREAM_SQL),
                    (S.login_stream_ingest, S.LOGIN_STREAM_INGEST_SQL),
                    (S.stream_adoption_flags, S.STREAM_ADOPTION_FLAGS_SQL)):
        assert_same(fn(spark, odd_dir), odd_dir, sql)


def test_busy_accounts_send_each_day_once_per_task():
    import pandas as pd
    batch = pd.DataFrame({"user_id": [7] * 99 + [8], "day_num": [1, 2, 3] * 33 + [1]})
    got = pd.concat(S._days_once(iter([batch] * 5)))
    assert sorted(got.itertuples(index=False, name=None)) == [(7, 1), (7, 2), (7, 3), (8, 1)]
