"""Bootstrap and permutation draws over the distinct values of a column.

Rows with equal values can't be told apart, so a replicate needs one draw per
distinct value, not one per row: the number of its rows that are taken.  The
values are dealt over parts by their hash.  How many draws of each replicate
fall on each part is settled first; the parts then share them out among their
values side by side.  Nothing depends on how the rows were stored, so the same
seed gives the same replicates on any cluster.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import reliable_checkpoint

#: NumPy draws exactly below this many rows.
EXACT_ROWS = 10 ** 9


def hypergeometric(rng: np.random.Generator, good: int, bad: int, sample: np.ndarray) -> np.ndarray:
    """How many of ``sample`` rows drawn without replacement are good.

    From a billion rows on, the count follows the normal law, or the binomial
    where few are expected, closer than any number of replicates could show.
    """
    if max(good, bad) < EXACT_ROWS:
        return rng.hypergeometric(good, bad, sample)
    total, fewer = good + bad, min(good, bad)
    drawn = np.minimum(sample, total - sample)
    low, high = np.minimum(fewer, drawn), np.maximum(fewer, drawn)
    mean = low * (high / total)
    spread = np.sqrt(mean * (1 - fewer / total) * (1 - drawn / total))
    found = np.where(mean > 10_000, np.clip(np.rint(rng.normal(mean, spread)), 0, low).astype(np.int64),
                     rng.binomial(low, high / total))
    found = np.where(drawn == sample, found, fewer - found)
    return found if fewer == good else sample - found


def _shares(rng: np.random.Generator, sizes: list[int], left: np.ndarray, replace: bool) -> Iterator[np.ndarray]:
    """Deal the ``left`` draws of every replicate over groups of the given sizes."""
    rest = sum(sizes)
    for size in sizes:
        taken = rng.binomial(left, size / rest) if replace else hypergeometric(rng, size, rest - size, left)
        yield taken
        left, rest = left - taken, rest - size


def resampled_sums(df: DataFrame, col: str, rows: int, reps: int, seed: int, replace: bool) -> DataFrame:
    """``rep`` and ``total``, the sum of ``col`` over ``rows`` rows drawn at random, NULLs left out."""
    value = F.col(col).cast("double")
    counts = reliable_checkpoint(df.where(value.isNotNull()).groupBy(value.alias("value")).agg(F.count("*").alias("n")))
    parts = max(1, math.isqrt(counts.count()) // 4)
    counts = counts.withColumn("part", F.pmod(F.xxhash64("value"), F.lit(parts)).cast("int"))
    sizes = sorted(tuple(r) for r in counts.groupBy("part").agg(F.sum("n")).collect())
    shares = _shares(np.random.default_rng(seed), [n for _, n in sizes], np.full(reps, rows), replace)
    drawn = df.sparkSession.createDataFrame([(part, taken.tolist()) for (part, _), taken in zip(sizes, shares)],
                                            "part int, taken array<long>")

    def draw(values: pd.DataFrame, taken: pd.DataFrame) -> pd.DataFrame:
        values = values.sort_values("value")
        rng = np.random.default_rng([seed, int(values.part.iloc[0])])
        total = np.zeros(reps)
        for x, count in zip(values.value, _shares(rng, values.n.tolist(), np.array(taken.taken.iloc[0]), replace)):
            total += x * count
        return pd.DataFrame({"rep": np.arange(reps), "total": total})

    sums = counts.groupBy("part").cogroup(drawn.groupBy("part")).applyInPandas(draw, "rep long, total double")
    return sums.groupBy("rep").agg(F.sum("total").alias("total"))
