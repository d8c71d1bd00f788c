"""Column profiles: long form, describe, histograms, correlations."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.quantiles import exact_quantiles


def to_long(df: DataFrame, cols: list[str], name: str = "column_name",
            value: str = "value") -> DataFrame:
    """Stack numeric columns into (name, value) rows as doubles."""
    cast = df.select(*[F.col(c).cast("double").alias(c) for c in cols])
    return cast.unpivot([], cols, name, value)


def describe(df: DataFrame, cols: list[str]) -> DataFrame:
    """count, mean, std (n-1), min, exact quartiles, max of each column."""
    long = to_long(df, cols).where(F.col("value").isNotNull())
    moments = long.groupBy("column_name").agg(
        F.count("value").alias("count"), F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"), F.min("value").alias("min"),
        F.max("value").alias("max"))
    quarts = exact_quantiles(long, ["column_name"], "value",
                             {"q25": 0.25, "q50": 0.5, "q75": 0.75}).drop("n")
    return moments.join(quarts, "column_name", "left").select(
        "column_name", "count", "mean", "std", "min", "q25", "q50", "q75", "max")


def bin_edge(i: Column, low: Column, high: Column, bins: Column) -> Column:
    """Lower edge of the ``i``-th of ``bins`` equal-width bins, counted from 0."""
    return low + i * (high - low) / bins


def bin_index(value: Column, low: Column, high: Column, bins: Column) -> Column:
    """The bin, from 0, whose printed edges hold the value: [lower, upper), the last one with ``high``.

    Division can round a value on an edge into the bin beside it, so the
    result is compared with the edges themselves.
    """
    guess = F.floor((value - low) / ((high - low) / bins)).cast("int")
    near = (guess + (value >= bin_edge(guess + 1, low, high, bins)).cast("int")
            - (value < bin_edge(guess, low, high, bins)).cast("int"))
    return F.when(high > low, F.greatest(F.lit(0), F.least(near, bins.cast("int") - 1))).otherwise(0)


def histogram(long: DataFrame, bins: int = 10, group: str = "column_name",
              value: str = "value") -> DataFrame:
    """Equal-width bins between each group's min and max, empty bins listed.

    Bins are [lower, upper) except the last, which also holds the maximum;
    when min = max a single bin holds every value.
    """
    vals = long.where(F.col(value).isNotNull())
    spans = vals.groupBy(group).agg(F.min(value).alias("_lo"), F.max(value).alias("_hi"),
                                    F.count(F.lit(1)).alias("_total"))
    spans = spans.withColumn("_bins", F.when(F.col("_hi") > F.col("_lo"), F.lit(bins))
                             .otherwise(F.lit(1)))
    idx = bin_index(F.col(value), F.col("_lo"), F.col("_hi"), F.col("_bins"))
    counts = (vals.join(F.broadcast(spans), group)
              .groupBy(group, idx.alias("_idx")).agg(F.count(F.lit(1)).alias("count")))
    grid = spans.select(group, "_lo", "_hi", "_bins", "_total",
                        F.explode(F.sequence(F.lit(0), F.col("_bins") - 1)).alias("_idx"))
    lower = bin_edge(F.col("_idx"), F.col("_lo"), F.col("_hi"), F.col("_bins"))
    upper = F.when(F.col("_idx") == F.col("_bins") - 1, F.col("_hi")) \
        .otherwise(bin_edge(F.col("_idx") + 1, F.col("_lo"), F.col("_hi"), F.col("_bins")))
    cnt = F.coalesce(F.col("count"), F.lit(0)).cast("long")
    return (grid.join(counts, [group, "_idx"], "left")
            .select(group, (F.col("_idx") + 1).cast("int").alias("bin"),
                    lower.alias("lower"), upper.alias("upper"),
                    ((lower + upper) / 2).alias("center"), cnt.alias("count"),
                    (100.0 * cnt / F.col("_total")).alias("pct")))


def pairwise_correlations(df: DataFrame, cols: list[str]) -> DataFrame:
    """Pearson r of every column pair x < y over rows where both are present.

    All pairs are computed in a single aggregation pass.
    """
    pairs = list(combinations(sorted(cols), 2))
    aggs = []
    for i, (x, y) in enumerate(pairs):
        both = F.col(x).isNotNull() & F.col(y).isNotNull()
        xs, ys = F.when(both, F.col(x).cast("double")), F.when(both, F.col(y).cast("double"))
        aggs += [F.count_if(both).alias(f"n{i}"), F.corr(xs, ys).alias(f"r{i}"),
                 F.var_pop(xs).alias(f"vx{i}"), F.var_pop(ys).alias(f"vy{i}")]
    row = df.agg(*aggs)
    structs = []
    for i, (x, y) in enumerate(pairs):
        r = F.when((F.col(f"n{i}") >= 2) & (F.col(f"vx{i}") > 0) & (F.col(f"vy{i}") > 0),
                   F.col(f"r{i}"))
        structs.append(F.struct(F.lit(x).alias("x"), F.lit(y).alias("y"),
                                F.col(f"n{i}").cast("long").alias("n"), r.alias("r")))
    return row.select(F.explode(F.array(*structs)).alias("p")).select("p.*")
