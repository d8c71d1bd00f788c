from pyspark.sql import types as T

from tessera.sources.payloads import parse_series_payload, read_json_columns


def test_parse_payload_positions_and_bad_values(spark):
    # made-up response rows for the test
    doc = '{"dataset_data": {"data": [["2017-01-02", "34.9", "35.9", "34.0", "35.0", null, "1000"], ' \
          '["2017-01-03", "n/a", "36.0", "35.1", "35.5", null, null]]}}'
    df = spark.createDataFrame([("X", doc)], "key string, payload string")
    got = parse_series_payload(df, keys=["key"]).orderBy("date").collect()
    assert got[0].open == 34.9 and got[0].volume == 1000.0 and str(got[0].date) == "2017-01-02"
    assert got[1].open is None and got[1].close == 35.5


def test_read_json_columns(spark, tmp_path):
    path = tmp_path / "cols.json"
    path.write_text('{"a": [1, 2, 3], "b": ["x", "y", null]}\n{"a": [4], "b": ["z"]}\n')
    cols = T.StructType([T.StructField("a", T.LongType()), T.StructField("b", T.StringType())])
    got = sorted((r.a, r.b) for r in read_json_columns(spark, str(path), cols).collect())
    assert got == [(1, "x"), (2, "y"), (3, None), (4, "z")]
