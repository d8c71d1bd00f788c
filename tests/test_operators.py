
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.operators import frames as FR
from tessera.operators import windows as W
from tessera.operators.quantiles import exact_quantiles, running_total
from tessera.operators.ranking import average_rank_pct, dense_codes
from tessera.sources import files


@pytest.fixture()
def series(spark):
    rows = [("a", 1, None), ("a", 2, 2.0), ("a", 3, None), ("a", 4, 4.0), ("b", 1, 10.0), ("b", 2, None)]
    return spark.createDataFrame(rows, "g string, t int, x double")


def _col(df, name, order=("g", "t")):
    return [r[name] for r in df.orderBy(*order).collect()]


def test_fills(series):
    assert _col(W.ffill(series, ["g"], ["t"], ["x"]), "x") == [None, 2.0, 2.0, 4.0, 10.0, 10.0]
    assert _col(W.fill_both(series, ["g"], ["t"], ["x"]), "x") == [2.0, 2.0, 2.0, 4.0, 10.0, 10.0]


def test_running_sums(series):
    assert _col(W.cumsum(series, ["g"], ["t"], "x", "c"), "c") == [None, 2.0, None, 6.0, 10.0, None]
    assert _col(W.rolling_sum(series, ["g"], ["t"], "x", 2, "r", min_periods=1), "r") == [None, 2.0, 2.0, 4.0, 10.0, 10.0]
    assert _col(W.rolling_sum(series, ["g"], ["t"], "x", 2, "r"), "r") == [None, None, None, None, None, None]


def test_pct_change_and_relative(series):
    got = _col(W.pct_change(series, ["g"], ["t"], "x", "p", fill_gaps=True), "p")
    assert got == [None, None, 0.0, 1.0, None, 0.0]
    rel = _col(W.relative_to(series, ["g"], ["t"], "x", "r", anchor="mean"), "r")
    assert rel[1] == 2.0 / 3.0 and rel[4] == 1.0


def test_cut_clip_codes(spark):
    df = spark.createDataFrame([(0.0,), (50.0,), (100.0,), (150.0,), (None,)], "v double")
    got = [r.b for r in df.select(FR.cut("v", [0, 100, 200], ["low", "high"]).alias("b")).collect()]
    assert got == [None, "low", "low", "high", None]
    got = [r.c for r in df.select(FR.clip("v", 10, 120).alias("c")).collect()]
    assert got == [10.0, 50.0, 100.0, 120.0, None]
    s = spark.createDataFrame([("b",), ("a",), (None,), ("b",)], "s string")
    assert sorted((r.s, r.code) for r in dense_codes(s, "s", "code").collect() if r.s) == [("a", 0), ("b", 1), ("b", 1)]


def test_ranks_and_quantiles_against_python(spark):
    import numpy as np
    vals = [3.0, 1.0, 2.0, 2.0, None, 5.0, 2.0]
    df = spark.createDataFrame([(v,) for v in vals], "v double").repartition(3)
    ranks = {r.v: r.p for r in average_rank_pct(df, "v", "p").collect() if r.v is not None}
    assert ranks[2.0] == 3.0 / 6 and ranks[1.0] == 1 / 6 and ranks[5.0] == 1.0
    q = exact_quantiles(df, [], "v", {"a": 0.1, "b": 0.5, "c": 0.9}).first()
    x = np.array([v for v in vals if v is not None])
    assert q.n == 6 and np.allclose([q.a, q.b, q.c], np.quantile(x, [0.1, 0.5, 0.9]))
    rt = running_total(spark.createDataFrame([(i, 1) for i in range(50)], "k int, c int"), "k", "c", "cum")
    assert sorted((r.k, r.cum) for r in rt.collect()) == [(i, i + 1) for i in range(50)]


def test_frames_helpers(spark):
    df = spark.createDataFrame([("x", 1, "-1"), ("y", 2, "7"), ("x", 3, None)], "k string, v int, s string")
    assert [r.s for r in df.select(FR.sentinel_to_null("s", ["-1"], "int").alias("s")).orderBy("v").collect()] == [None, 7, None]
    vc = {r.k: (r["count"], r.share) for r in FR.value_counts(df, "k").collect()}
    assert vc["x"] == (2, 2 / 3)
    assert FR.count_distinct_with_null(df, ["s"]).first().s == 3
    kept = FR.group_filter(df, ["k"], F.avg("v") > 1.5)
    assert sorted(r.v for r in kept.collect()) == [1, 2, 3]
    assert [r.v for r in FR.rows_at_max(df, "v").collect()] == [3]
    other = spark.createDataFrame([("x",)], "k string")
    assert sorted((r.v, r.f) for r in FR.membership_flag(df, other, "k", "f").collect()) == [(1, 1), (2, 0), (3, 1)]
    sums = spark.createDataFrame([(1, 2.5), (None, 2.0), (None, None)], "a int, b double").select(FR.row_sum(["a", "b"]))
    assert [r[0] for r in sums.collect()] == [3.5, 2.0, 0.0]
    sample = FR.sample_rows(spark.range(100), 250, seed=3)
    assert sample.count() == 250


def test_csv_folder_and_tagged_parts(spark, tmp_path):
    # made-up sheet exports with a title row and a footnote
    (tmp_path / "AL.csv").write_text("name,value\nTitle row,\n,\nAutauga,1.5\nBaldwin,2\nSource: made up,\n")
    (tmp_path / "AK.csv").write_text("name,value\nAleutians,3\n")
    schema = T.StructType([T.StructField("name", T.StringType()), T.StructField("value", T.DoubleType())])
    got = files.read_tagged_parts(spark, str(tmp_path / "*.csv"), schema, key="value", tag="State")
    assert sorted((r.State, r.name) for r in got.collect()) == [("AK", "Aleutians"), ("AL", "Autauga"), ("AL", "Baldwin")]
    out = tmp_path / "out"
    files.write_csv(got, str(out))
    back = files.read_csv(spark, str(out), T.StructType(schema.fields + [T.StructField("State", T.StringType())]))
    assert back.count() == 3


def test_ordered_work_matches_python(spark):
    import numpy as np
    rng = np.random.default_rng(5)
    # one hot group with a third of the rows and a heavily tied value
    g = ["hot"] * 120 + list(rng.choice(["a", "b", "c"], 240))
    v = [3.0] * 40 + list(rng.normal(size=320).round(2))
    df = spark.createDataFrame([(a, float(b)) for a, b in zip(g, v)], "g string, v double").repartition(5)
    got = exact_quantiles(df, ["g"], "v", {"q1": 0.25, "m": 0.5, "q9": 0.9}).toPandas().set_index("g")
    for key in set(g):
        x = np.array([b for a, b in zip(g, v) if a == key])
        assert got.loc[key, "n"] == len(x)
        assert np.allclose([got.loc[key, c] for c in ("q1", "m", "q9")], np.quantile(x, [0.25, 0.5, 0.9]))
    odd = spark.createDataFrame([(None, 1.0), (None, 4.0), ("a", 2.0), ("b", None)], "g string, v double")
    assert sorted(exact_quantiles(odd, ["g"], "v", {"m": 0.5}).collect(), key=str) == [("a", 1, 2.0), (None, 2, 2.5)]
    assert exact_quantiles(odd.where("v > 9"), [], "v", {"m": 0.5}).first().m is None
    codes = dense_codes(spark.createDataFrame([(f"t{i % 37:03d}",) for i in range(300)], "s string"), "s", "c")
    assert sorted({(r.s, r.c) for r in codes.collect()}) == [(f"t{i:03d}", i) for i in range(37)]
    ranks = average_rank_pct(df, "v", "p").toPandas()
    order = np.sort(np.array(v))
    for val, p in zip(ranks.v[:20], ranks.p[:20]):
        pos = np.nonzero(order == val)[0] + 1
        assert abs(p - pos.mean() / len(order)) < 1e-12
    rt = running_total(spark.createDataFrame([(i, i % 3) for i in range(100)], "k int, c int"), "k", "c", "cum")
    want = np.cumsum([i % 3 for i in range(100)])
    assert sorted((r.k, r.cum) for r in rt.collect()) == [(i, int(want[i])) for i in range(100)]


def test_slice_text_rules_standardize(spark):
    import numpy as np
    df = spark.range(60).repartition(4)
    got = sorted(r.id for r in FR.slice_sorted(df, "id", head=5, tail=7).collect())
    assert got == list(range(5, 53))
    t = spark.createDataFrame([("St. Mary city, Alabama",), (None,)], "s string")
    rules = [(r",.*$", "", True), ("St.", "Saint", False), ("city", "City", False)]
    assert [r.x for r in t.select(FR.normalize_text("s", rules).alias("x")).collect()] == ["Saint Mary City", None]
    z = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (6.0,)], "x double")
    vals = np.array([1.0, 2.0, 3.0, 6.0])
    for ddof in (0, 1):
        got = sorted(r.x for r in FR.standardize(z, ["x"], ddof).collect())
        assert np.allclose(got, (vals - vals.mean()) / vals.std(ddof=ddof))
