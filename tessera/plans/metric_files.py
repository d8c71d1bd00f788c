"""Merge monthly metric files: one wide file set per metric, each with its own months."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.files import file_sets, read_own_header

REGION = ["RegionName", "City", "State", "Metro", "CountyName", "SizeRank"]
#: The column that each file set's values get.
METRICS = {"neighborhood_value_sfr": "value", "neighborhood_rent_sfr": "rent",
           "neighborhood_price_to_rent": "price_to_rent"}


def _cells(wide: DataFrame, name: str) -> DataFrame:
    """A file set in long form; a region without values keeps one row without a month."""
    months = [c for c in wide.columns if len(c) == 7 and c[:4].isdigit() and c[4] == "-"]
    held = [F.struct(F.to_date(F.lit(c)).alias("month"), F.col(f"`{c}`").cast("double").alias("v")) for c in months]
    none = F.struct(F.lit(None).cast("date").alias("month"), F.lit(None).cast("double").alias("v"))
    cells = F.filter(F.array(*held, none), lambda x: x["v"].isNotNull() | x["month"].isNull())
    return wide.select(F.col("RegionID").cast("long").alias("RegionID"), F.struct(*REGION).alias("region"),
                       F.lit(name).alias("metric"), F.inline(cells))


def merge_metric_files(spark: SparkSession, folder: str) -> DataFrame:
    """One row per region and month with a value in any file set, one column per metric.

    A region is described as in the first file set, by name, that lists it.
    """
    sets = [_cells(read_own_header(spark, path), name) for name, path in file_sets(spark, folder).items()]
    cells = reduce(DataFrame.unionByName, sets).repartition("RegionID")
    regions = cells.groupBy("RegionID").agg(F.min_by("region", "metric").alias("region"))
    months = cells.where("month IS NOT NULL").groupBy("RegionID", "month").agg(*[
        F.max(F.when(F.col("metric") == name, F.col("v"))).alias(column) for name, column in METRICS.items()])
    metro = F.replace(F.translate("region.Metro", "/-", "__"), F.lit("."), F.lit(""))
    text = {"Metro": metro, "SizeRank": F.col("region.SizeRank").cast("int")}
    return months.join(regions, "RegionID").select(
        "RegionID", "month", *[text.get(c, F.col(f"region.{c}")).alias(c) for c in REGION], *METRICS.values())
