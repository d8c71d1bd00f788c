"""Readers for stored API payloads and column-oriented JSON files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SERIES_PAYLOAD = T.StructType([T.StructField("dataset_data", T.StructType([
    T.StructField("column_names", T.ArrayType(T.StringType())),
    T.StructField("data", T.ArrayType(T.ArrayType(T.StringType())))]))])

# positions inside one row of a stored market-data response
SERIES_POSITIONS = {"date": 0, "open": 1, "high": 2, "low": 3, "close": 4, "volume": 6}


def parse_series_payload(df: DataFrame, payload: str = "payload", keys: list[str] | None = None,
                         positions: dict[str, int] | None = None) -> DataFrame:
    """Stored responses (JSON text) to one typed row per positional data row.

    Values that do not parse become NULL rather than failing the job.
    """
    pos = positions or SERIES_POSITIONS
    keys = keys or []
    parsed = df.select(*keys, F.from_json(F.col(payload), SERIES_PAYLOAD).alias("_p"))
    rows = parsed.select(*keys, F.explode("_p.dataset_data.data").alias("_r"))
    cols = [F.get(F.col("_r"), F.lit(pos["date"])).try_cast("date").alias("date")]
    cols += [F.get(F.col("_r"), F.lit(pos[name])).try_cast("double").alias(name)
             for name in ("open", "high", "low", "close", "volume")]
    return rows.select(*keys, *cols)


def read_json_columns(spark: SparkSession, path: str, columns: T.StructType) -> DataFrame:
    """JSON objects holding one array per column to one row per array position.

    ``columns`` names each column and its element type.  Every object (one
    per line) is zipped position by position, so a large log stored as many
    objects is read in parallel.
    """
    schema = T.StructType([T.StructField(f.name, T.ArrayType(f.dataType)) for f in columns.fields])
    raw = spark.read.schema(schema).json(path)
    zipped = raw.select(F.explode(F.arrays_zip(*[F.col(f.name) for f in columns.fields])).alias("_z"))
    return zipped.select(*[F.col(f"_z.{f.name}").alias(f.name) for f in columns.fields])
