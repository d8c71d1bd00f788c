"""Spectral clusters: leading eigenvectors of a graph's normalized affinities, by repeated distributed products.

The vectors are columns of a table with one row per node.  A product with the
affinities is a join with the edges and a sum per node.  Between two products
the columns follow the Chebyshev recurrence, which damps all eigenvalues below a
limit and lets the largest grow, so a few dozen products tell apart eigenvalues
that plain power iteration would need thousands for.  Some columns more than
asked for take up the eigenvalues just behind; the last of them is the next
limit.  Their inner products, a small matrix, turn the columns into eigenvectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.cluster import best_kmeans
from tessera.session import reliable_checkpoint


def normalized(edges: DataFrame) -> DataFrame:
    """``node``, ``other`` and ``weight`` in both directions, each weight over the root of both nodes' sums.

    ``edges`` has ``src``, ``dst`` and ``weight``; of repeated edges, in either direction, the heaviest counts.
    Every node also has an edge to itself with weight 0, which carries its own values through a product.
    """
    once = edges.where("src != dst AND weight > 0").groupBy(
        F.least("src", "dst").alias("node"), F.greatest("src", "dst").alias("other")).agg(F.max("weight").alias("weight"))
    both = reliable_checkpoint(once.unionByName(once.select(
        F.col("other").alias("node"), F.col("node").alias("other"), "weight")))
    degree = both.groupBy("node").agg(F.sum("weight").alias("degree"))
    scaled = both.join(degree, "node").join(
        degree.select(F.col("node").alias("other"), F.col("degree").alias("far")), "other").select(
        "node", "other", (F.col("weight") / F.sqrt(F.col("degree") * F.col("far"))).alias("weight"))
    return reliable_checkpoint(scaled.unionByName(degree.select("node", F.col("node").alias("other"), F.lit(0.0).alias("weight"))))


def _product(edges: DataFrame, state: DataFrame, size: int) -> DataFrame:
    """Add ``product``, every node's sum of its neighbours' ``x`` by weight; the node keeps its own columns.

    Each of the ``size`` values is a plain sum, so what a node's neighbours send
    it is little more than the values themselves.
    """
    own = [c for c in state.columns if c != "node"]
    summed = {("product", i): F.col("x")[i] * F.col("weight") for i in range(size)} | {
        (c, i): F.when(F.col("node") == F.col("other"), F.col(c)[i]) for c in own for i in range(size)}
    sums = edges.join(state.withColumnRenamed("node", "other"), "other").groupBy("node").agg(
        *[F.sum(value).alias(f"{c}_{i}") for (c, i), value in summed.items()])
    return sums.select("node", *[F.array(*[f"{c}_{i}" for i in range(size)]).alias(c) for c in ("product", *own)])


def _gram(state: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Inner products of the columns of ``x`` with each other and with those of ``product``."""

    def part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                x, y = (batch.column(i).flatten().to_numpy().reshape(len(batch), -1) for i in (0, 1))
                yield pa.RecordBatch.from_arrays([pa.array([np.concatenate([x.T @ x, x.T @ y]).ravel()])], names=["sums"])

    parts = state.select("x", "product").mapInArrow(part, "sums array<double>")
    sums = parts.agg(Summarizer.metrics("sum").summary(array_to_vector("sums"))["sum"]).first()[0].toArray()
    size = int(np.sqrt(len(sums) // 2))
    return sums.reshape(2, size, size)


def leading_vectors(edges: DataFrame, k: int, turns: int = 3, degree: int = 8,
                    spare: int = 4) -> tuple[DataFrame, np.ndarray]:
    """``node`` and ``x``, its values in the vectors of the ``k`` largest eigenvalues, and these.

    ``edges`` are as from :func:`normalized`.
    """
    start = F.transform(F.sequence(F.lit(1), F.lit(k + spare)), lambda i: F.xxhash64("node", i) / F.lit(2.0 ** 63))
    state = reliable_checkpoint(edges.where("node = other").select("node", start.alias("x")))
    values, limit, size = np.zeros(k), 0.5, k + spare
    for _ in range(turns):
        # The eigenvalues from -1 to the limit are mapped to those from -1 to 1.
        scale, shift = 2 / (1 + limit), (1 - limit) / (1 + limit)
        mapped = F.zip_with("product", "x", lambda p, x: F.lit(scale) * p + F.lit(shift) * x)
        state = _product(edges, state, size).select("node", mapped.alias("x"), F.col("x").alias("before"))
        for _ in range(degree - 1):
            state = _product(edges, state, size).select(
                "node", F.zip_with(mapped, "before", lambda new, old: 2 * new - old).alias("x"), F.col("x").alias("before"))
        state = reliable_checkpoint(_product(edges, reliable_checkpoint(state.select("node", "x")), size))
        gram, image = _gram(state)
        length = np.sqrt(np.maximum(gram.diagonal(), 1e-300))
        sizes, axes = np.linalg.eigh(gram / length[:, None] / length)
        kept = sizes > 1e-10
        basis = axes[:, kept] / np.sqrt(sizes[kept]) / length[:, None]
        values, inside = np.linalg.eigh(basis.T @ (image + image.T) / 2 @ basis)
        mix, values = (basis @ inside)[:, ::-1], values[::-1]
        size = len(values)
        limit = min(max(values[-1], 0.0), 0.999)
        turned = F.pandas_udf(_times(mix), "array<double>")
        state = state.select("node", turned("x").alias("x"))
    return reliable_checkpoint(state.select("node", F.slice("x", 1, k).alias("x"))), values[:k]


def _times(matrix: np.ndarray):
    def product(rows: pd.Series) -> pd.Series:
        return pd.Series(list(np.stack(rows.to_numpy()) @ matrix))

    return product


def spectral_groups(edges: DataFrame, k: int) -> DataFrame:
    """``node`` and ``cluster``: k-means on the leading vectors, each node's values scaled to length one."""
    vectors, _ = leading_vectors(normalized(edges), k)
    length = F.sqrt(F.aggregate("x", F.lit(0.0), lambda total, x: total + x * x))
    points = reliable_checkpoint(vectors.select("node", F.transform("x", lambda x: F.coalesce(
        F.try_divide(x, length), F.lit(0.0))).alias("v")))
    points = points.withColumn("features", array_to_vector("v"))
    model, _ = best_kmeans(points, k, seeds=(1, 2, 3, 4))
    return model.transform(points).select("node", F.col("prediction").cast("int").alias("cluster"))
