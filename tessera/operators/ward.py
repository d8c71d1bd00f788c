"""Ward's agglomerative clustering: merge the clusters whose union adds least variance, from single vectors up.

Every round finds each cluster's nearest other one and merges the pairs that are
nearest to each other.  For Ward's distance this gives the same tree as merging
one pair at a time, but takes about log(n) rounds.

The tree grows from summaries (number of rows and mean).  Up to ``most``
different vectors are a summary each, and the tree is exact.  Of more, a sample
of ``most`` serves as centres, and every row is counted in the summary of its
nearest centre.  So the distances of a round stay bounded, whatever the number
of rows, and all rows take part.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.cluster import distances
from tessera.session import reliable_checkpoint

#: Clusters whose distances to all others one task works out at a time.
BLOCK = 256


def centres_of(points: DataFrame, most: int) -> np.ndarray:
    """All different vectors of ``v``, or ``most`` of them, chosen by a hash."""
    different = points.select("v").distinct().orderBy(F.xxhash64("v"), "v").limit(most)
    return np.array([r.v for r in different.collect()])


def with_summary(points: DataFrame, centres: np.ndarray) -> DataFrame:
    """Add ``summary``, the number of the nearest centre."""

    def nearest(vectors: pd.Series) -> pd.Series:
        return pd.Series(distances(np.stack(vectors.to_numpy()), centres).argmin(axis=1))

    return points.withColumn("summary", F.pandas_udf(nearest, "int")("v"))


def nearest_clusters(spark: SparkSession, sizes: np.ndarray, means: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every cluster's nearest other one by Ward's distance, and that distance; ties go to the first pair."""
    shared = spark.sparkContext.broadcast((sizes, means))
    n = len(sizes)

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sizes, means = shared.value
        for batch in batches:
            for start in range(0, len(batch), BLOCK):
                own = batch["id"].to_numpy()[start:start + BLOCK]
                weight = 2 * sizes[own][:, None] * sizes / (sizes[own][:, None] + sizes)
                apart = np.sqrt(weight) * distances(means[own], means)
                apart[np.arange(len(own)), own] = np.inf
                yield pd.DataFrame({"id": own, "other": apart.argmin(axis=1), "height": apart.min(axis=1)})

    parts = min(-(-n // BLOCK), spark.sparkContext.defaultParallelism)
    found = spark.range(0, n, 1, parts).mapInPandas(search, "id long, other long, height double").toPandas()
    shared.unpersist()
    found = found.sort_values("id")
    return found.other.to_numpy(), found.height.to_numpy()


def merge_tree(spark: SparkSession, names: np.ndarray, sizes: np.ndarray, means: np.ndarray) -> pd.DataFrame:
    """The merges of all clusters, lowest first: ``left``, ``right``, ``height`` and the ``rows`` of the union.

    A cluster has the smallest of its ``names``, which ascend.
    """
    sizes, means = np.array(sizes, float), np.array(means, float)
    merges = []
    while len(names) > 1:
        other, height = nearest_clusters(spark, sizes, means)
        pairs = np.flatnonzero((other[other] == np.arange(len(names))) & (np.arange(len(names)) < other))
        if not len(pairs):  # equal distances in a ring: the lowest one is as good as any
            pairs = np.array([height.argmin()])
        a, b = np.minimum(pairs, other[pairs]), np.maximum(pairs, other[pairs])
        means[a] = (means[a] * sizes[a][:, None] + means[b] * sizes[b][:, None]) / (sizes[a] + sizes[b])[:, None]
        sizes[a] += sizes[b]
        merges += zip(names[a].tolist(), names[b].tolist(), height[pairs].tolist(), sizes[a].astype(int).tolist())
        left = np.setdiff1d(np.arange(len(names)), b)
        names, sizes, means = names[left], sizes[left], means[left]
    return pd.DataFrame(merges, columns=["left", "right", "height", "rows"]).sort_values(
        ["height", "rows", "left"], ignore_index=True)


def cut(merges: pd.DataFrame, k: int) -> dict[int, int]:
    """The cluster, from 0 on, of every name after all but the last ``k - 1`` merges."""
    root = {int(name): int(name) for name in merges[["left", "right"]].to_numpy().ravel()}
    for left, right in merges[["left", "right"]].to_numpy()[:max(0, len(root) - k)].tolist():
        root[right] = left
    for name in sorted(root):  # a merge keeps the smaller name, so the root of what a name joined is known by now
        root[name] = root[root[name]]
    number = {name: i for i, name in enumerate(sorted(set(root.values())))}
    return {name: number[of] for name, of in root.items()}


def ward(points: DataFrame, most: int = 2_048) -> tuple[DataFrame, pd.DataFrame]:
    """The rows of ``points`` (``id`` and ``v``) with ``summary``, and the merges of the summaries.

    A summary is named by the smallest id in it.  Without two different vectors there are no merges.
    """
    centres = centres_of(points, most)
    if not len(centres):
        return points.withColumn("summary", F.col("id")), merge_tree(points.sparkSession, [], [], np.empty((0, 1)))
    rows = reliable_checkpoint(with_summary(points, centres))
    means = [F.avg(F.col("v")[i]) for i in range(centres.shape[1])]
    found = rows.groupBy("summary").agg(F.min("id").alias("name"), F.count("*").alias("rows"), F.array(*means).alias("mean"))
    found = reliable_checkpoint(found)
    named = rows.join(F.broadcast(found.select("summary", "name")), "summary").select(
        *points.columns, F.col("name").alias("summary"))
    summaries = found.orderBy("name").collect()  # at most one row for each centre
    return named, merge_tree(points.sparkSession, np.array([r.name for r in summaries]), [r.rows for r in summaries],
                             [r["mean"] for r in summaries])
