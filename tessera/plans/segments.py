"""Segmentation jobs: customers by brand responses, regions by returns."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.cluster import best_kmeans, silhouettes
from tessera.plans.rental import rental_panel_build, returns_model
from tessera.sources.tables import read_table


def response_matrix(pairs: DataFrame, entity: str, item: str) -> DataFrame:
    """Entity x item 0/1 matrix as a feature vector; repeats stay 1.

    Items are pivoted with an explicit value list (one column per distinct
    item); entities appear once they have at least one response.
    """
    distinct = pairs.select(entity, item).where(F.col(item).isNotNull()).distinct()
    items = sorted(r[0] for r in distinct.select(item).distinct().collect())
    wide = distinct.groupBy(entity).pivot(item, items).agg(F.lit(1.0)).fillna(0.0)
    cols = [c for c in wide.columns if c != entity]
    safe = {c: f"i{i}" for i, c in enumerate(cols)}
    wide = wide.select(entity, *[F.col(f"`{c}`").alias(safe[c]) for c in cols])
    return VectorAssembler(inputCols=list(safe.values()), outputCol="features").transform(wide) \
        .select(entity, "features")


def offer_response_clusters(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """k-means segments of customers by the brands they bought."""
    li = read_table(spark, data_dir, "lineitem").select("l_orderkey", "l_partkey")
    orders = read_table(spark, data_dir, "orders").select("o_orderkey", "o_custkey")
    part = read_table(spark, data_dir, "part").select("p_partkey", "p_brand")
    pairs = (li.join(orders, li.l_orderkey == orders.o_orderkey)
             .join(part, li.l_partkey == part.p_partkey)
             .select(F.col("o_custkey").alias("c_custkey"), "p_brand")
             .where(F.col("c_custkey").isNotNull()))
    matrix = response_matrix(pairs, "c_custkey", "p_brand").cache()
    model, _ = best_kmeans(matrix, k)
    return model.transform(matrix).select("c_custkey", F.col("prediction").cast("int").alias("cluster"))


REGION_FEATURES = ["value", "rent", "price_to_rent", "net_cf", "county_avg", "monthly_insurance"]


def rental_region_clusters(spark: SparkSession, data_dir: str, k: int = 4,
                           purchase_date: str = "2019-05-31") -> DataFrame:
    """k-means groups of complete regions on standardized return features."""
    model_rows = returns_model(rental_panel_build(spark, data_dir), purchase_date).where(F.col("period") == 1)
    rows = model_rows.select("RegionID", "State", *REGION_FEATURES).dropna(subset=REGION_FEATURES)
    stats = rows.agg(*[F.avg(c).alias(f"m_{c}") for c in REGION_FEATURES],
                     *[F.stddev_pop(c).alias(f"s_{c}") for c in REGION_FEATURES]).first()
    z = rows.select("RegionID", "State", *[
        ((F.col(c) - stats[f"m_{c}"]) / (stats[f"s_{c}"] or 1.0)).alias(c) for c in REGION_FEATURES])
    vec = VectorAssembler(inputCols=REGION_FEATURES, outputCol="features").transform(z).cache()
    k = min(k, vec.select("features").distinct().count())
    if k < 2:
        return vec.select("RegionID", "State", F.lit(0).alias("cluster"), F.lit(0.0).alias("silhouette_mean"))
    model, _ = best_kmeans(vec, k)
    labelled = model.transform(vec).withColumn("cluster", F.col("prediction").cast("int"))
    sil = silhouettes(labelled.select(F.col("RegionID").alias("id"), vector_to_array("features").alias("v"),
                                      "cluster"), ["cluster"])
    mean = sil.agg(F.avg("silhouette")).first()[0]
    return labelled.select("RegionID", "State", "cluster", F.lit(mean).cast("double").alias("silhouette_mean"))
