"""Exact quantiles and running totals without one-task sorts.

Spark's ``percentile`` keeps every distinct value of a group in one
aggregation buffer.  Here values are counted per distinct value, dealt over
the tasks by ranges of (group, value), positioned with the counts of the
ranges before them, and the order statistics are picked out by an equi-join
on (group, range).  A group that holds most of the rows is therefore spread
over many tasks.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.buckets import in_key_ranges
from tessera.operators.ranking import _ordered, bucket_offsets

_BEFORE = (Window.unboundedPreceding, -1)


def exact_quantiles(df: DataFrame, groups: list[str], value: str,
                    probs: dict[str, float]) -> DataFrame:
    """Per group: ``n`` and one column per named probability.

    A quantile at probability p interpolates linearly between the order
    statistics at positions floor(p(n-1)) and ceil(p(n-1)), counted from 0
    (the usual "linear" definition).  NULL values are ignored.
    """
    names = list(probs)
    if groups and groups != ["_group"]:
        # fields of a struct compare equal when both are NULL, so NULL groups meet in the joins
        held = df.select(F.struct(*groups).alias("_group"), value)
        return exact_quantiles(held, ["_group"], value, probs).select("_group.*", "n", *names)
    counts = (df.where(F.col(value).isNotNull()).groupBy(*groups, value)
              .agg(F.count(F.lit(1)).alias("_c")))
    counts = in_key_ranges(counts, [*groups, value])
    w_local = Window.partitionBy("_bkt", *groups).orderBy(value).rowsBetween(*_BEFORE)
    counts = counts.withColumn("_before", F.coalesce(F.sum("_c").over(w_local), F.lit(0)))
    per = bucket_offsets(counts, "_c", groups)
    placed = (counts.join(per.select("_bkt", *groups, "_offset"), ["_bkt", *groups])
              .select(*groups, value, "_bkt", (F.col("_offset") + F.col("_before")).alias("_start"),
                      (F.col("_offset") + F.col("_before") + F.col("_c") - 1).alias("_end")))
    if groups:
        totals = per.groupBy(*groups).agg(F.sum("_n").alias("n"))
        wanted = F.array(*[F.struct(F.lit(n).alias("name"), F.lit(float(p)).alias("p"))
                           for n, p in probs.items()])
        t = (totals.select(*groups, "n", F.explode(wanted).alias("_q"))
             .select(*groups, "n", F.col("_q.name").alias("_name"),
                     (F.col("_q.p") * (F.col("n") - 1)).alias("_pos")))
        t = t.select(*groups, "n", "_name", (F.col("_pos") - F.floor("_pos")).alias("_frac"),
                     F.explode(F.array(F.floor("_pos").cast("long"), F.ceil("_pos").cast("long"))).alias("_k"))
        ranges = per.select(*groups, "_bkt", F.col("_offset").alias("_lo"),
                            (F.col("_offset") + F.col("_n") - 1).alias("_hi"))
        located = t.join(ranges, groups).where((F.col("_k") >= F.col("_lo")) & (F.col("_k") <= F.col("_hi"))) \
            .select(*groups, "n", "_bkt", "_name", "_frac", "_k")
    else:
        # one row per bucket: find the bucket of every wanted position on the driver
        rows = sorted((r["_bkt"], r["_offset"], r["_n"]) for r in per.collect())
        n = sum(r[2] for r in rows)
        wanted = []
        for name, p in probs.items() if n else ():
            pos = p * (n - 1)
            for k in {math.floor(pos), math.ceil(pos)}:
                b = next(b for b, off, cnt in rows if off <= k <= off + cnt - 1)
                wanted.append((name, pos - math.floor(pos), int(k), int(b), int(n)))
        located = df.sparkSession.createDataFrame(
            wanted, "_name string, _frac double, _k long, _bkt int, n long")
    picked = (placed.join(located if groups else F.broadcast(located), [*groups, "_bkt"])
              .where((F.col("_k") >= F.col("_start")) & (F.col("_k") <= F.col("_end")))
              .groupBy(*groups, "_name")
              .agg(F.min(F.col(value)).cast("double").alias("_vlo"),
                   F.max(F.col(value)).cast("double").alias("_vhi"),
                   F.max("_frac").alias("_frac"), F.max("n").alias("n")))
    picked = picked.withColumn("_q", F.col("_vlo") + F.col("_frac") * (F.col("_vhi") - F.col("_vlo")))
    return picked.groupBy(*groups).agg(
        F.max("n").alias("n"), *[F.max(F.when(F.col("_name") == name, F.col("_q"))).alias(name)
                                 for name in names]).select(*groups, "n", *names)


def running_total(df: DataFrame, order: str, amount: str, out: str) -> DataFrame:
    """Inclusive running sum of ``amount`` over rows sorted by ``order``.

    ``order`` must be unique per row (aggregate first).
    """
    return _ordered(df, order, amount, out, inclusive=True)
