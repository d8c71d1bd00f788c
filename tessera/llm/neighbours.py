"""Nearest neighbours by inner product, found with one-bit codes of randomly rotated vectors.

A rotated unit vector is reduced to the signs of its components, one bit each,
and one correction scalar.  With them and a finely rounded query, the inner
product is estimated from counts of common bits, with a known error bound.
Every vector that could be among the nearest by that bound is compared again
in double precision.

Vectors and queries meet in blocks of bounded size, and only the best of each
block are merged.  Vectors that are null, zero, hold a null or non-finite
component or have another length than most take no part; neither do rows
without an id.  Of rows that share an id, the one with the smallest vector
counts.  A query's own id is never among its neighbours.  Ties go to the
smaller id.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.session import reliable_checkpoint
from tessera.sources.tables import read_table

#: Vectors and queries that meet in one task.
BLOCK = 4_096
#: Bits of a query's components, and the width of the error bound in deviations.
QUERY_BITS, DEVIATIONS = 8, 3.0
SCHEMA = "query_id long, vec_id long, score double"


def rotation(size: int, seed: int = 3) -> np.ndarray:
    """A random orthogonal matrix."""
    q, r = np.linalg.qr(np.random.default_rng(seed).standard_normal((size, size)))
    return q * np.sign(np.diag(r))


def encode(vectors: np.ndarray, turn: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Packed signs of the rotated unit vectors, and how well the signs point in their direction."""
    turned = vectors / np.linalg.norm(vectors, axis=1, keepdims=True) @ turn[:vectors.shape[1]]
    bits = np.packbits(turned > 0, axis=1, bitorder="little").view(np.uint64)
    return bits, np.abs(turned).sum(axis=1) / np.sqrt(turned.shape[1])


def estimate(query: np.ndarray, codes: np.ndarray, fit: np.ndarray, turn: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Estimated cosine of every coded vector to the query, and the bound of its error."""
    size = turn.shape[1]
    turned = query / np.linalg.norm(query) @ turn[:len(query)]
    low, step = turned.min(), max(np.ptp(turned), 1e-12) / (2 ** QUERY_BITS - 1)
    levels = np.rint((turned - low) / step).astype(np.uint8)
    planes = np.packbits(levels[None] >> np.arange(QUERY_BITS, dtype=np.uint8)[:, None] & 1, axis=1,
                         bitorder="little").view(np.uint64)
    common = np.zeros(len(codes))
    for bit, plane in enumerate(planes):
        common += np.bitwise_count(codes & plane).sum(axis=1, dtype=np.int64) * float(1 << bit)
    ones = np.bitwise_count(codes).sum(axis=1, dtype=np.int64)
    signed = 2 * (common * step + ones * low) - (levels.sum(dtype=np.int64) * step + size * low)
    error = DEVIATIONS * np.sqrt(np.maximum(1 - fit ** 2, 0) / (size - 1)) + step
    return signed / np.sqrt(size) / fit, error / fit


def nearest_in_block(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray,
                     k: int) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Per query: its id repeated, the ids of its ``k`` nearest vectors, and their inner products."""
    turn = rotation(-(-vectors.shape[1] // 64) * 64)
    codes, fit = encode(vectors, turn)
    length = np.linalg.norm(vectors, axis=1)
    found = []
    for own, query in zip(query_ids, queries):
        cosine, error = estimate(query, codes, fit, turn)
        others = ids != own
        lower = np.where(others, length * (cosine - error), -np.inf)
        least = np.partition(lower, -k)[-k] if len(ids) > k else -np.inf
        at = np.flatnonzero((length * (cosine + error) >= least) & others)
        score = (vectors[at] * query).sum(axis=1)
        best = np.lexsort((ids[at], -score))[:k]
        found.append((np.full(len(best), own), ids[at][best], score[best]))
    return found


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks()
    return flat.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(flat), -1)


def usable(vector: Column) -> Column:
    """No null or non-finite component, and not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """The ``k`` nearest other vectors of each query: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    ``vectors`` has ``vec_id`` and ``embedding``; ``is_query`` picks the queries among them.
    """
    rows = vectors.where(F.col("vec_id").isNotNull() & usable(F.col("embedding"))).select(
        "vec_id", F.col("embedding").cast("array<double>").alias("embedding"),
        F.coalesce(is_query, F.lit(False)).alias("asks")).groupBy("vec_id").agg(
        F.min("embedding").alias("embedding"), F.max("asks").alias("asks"))
    sizes = rows.groupBy(F.size("embedding").alias("size")).agg(
        F.count("*").alias("n"), F.count_if("asks").alias("asking")).orderBy(F.desc("n"), "size").first()
    size, n, asking = sizes or (0, 0, 0)
    rows = rows.where(F.size("embedding") == size)
    parts, query_parts = max(1, -(-n // BLOCK)), max(1, -(-asking // BLOCK))
    block = lambda count: F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    stored = rows.select("vec_id", "embedding", block(parts).alias("part"), every(query_parts).alias("query_part"))
    asked = rows.where("asks").select("vec_id", "embedding", every(parts).alias("part"),
                                      block(query_parts).alias("query_part"))

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        found = []
        if len(left) and len(right):
            found = nearest_in_block(left["vec_id"].to_numpy(), _matrix(left["embedding"]),
                                     right["vec_id"].to_numpy(), _matrix(right["embedding"]), k)
        columns = [np.concatenate(x) for x in zip(*found)] if found else [[], [], []]
        kinds = [pa.int64(), pa.int64(), pa.float64()]
        return pa.table([pa.array(x, t) for x, t in zip(columns, kinds)], names=["query_id", "vec_id", "score"])

    key = ["part", "query_part"]
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (stored.groupBy(*key).cogroup(asked.groupBy(*key)).applyInArrow(search, SCHEMA)
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    return nearest_vectors(read_table(spark, data_dir, "embeddings").select("vec_id", "embedding"),
                           F.col("vec_id") % 20 == 0)
