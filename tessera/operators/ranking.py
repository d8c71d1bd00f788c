"""Global ranks computed without funnelling a large table into one task.

A window with no ``partitionBy`` sorts its whole input in a single task.
These helpers deal the rows over the tasks by ranges of their key (see
:mod:`tessera.operators.buckets`), rank inside each range and add the counts
of all earlier ranges.  Equal keys always fall in the same range, so ties stay
together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.buckets import in_key_ranges


def bucket_offsets(bucketed: DataFrame, count_col: str, keys: list[str] | None = None) -> DataFrame:
    """Per (keys, bucket): ``_n`` and the sum ``_offset`` over earlier buckets.

    The result has one row per bucket (and key), so the window over it is
    small whatever the input size.
    """
    keys = keys or []
    per = bucketed.groupBy(*keys, "_bkt").agg(F.sum(count_col).alias("_n"))
    w = (Window.partitionBy(*keys) if keys else Window.partitionBy()).orderBy("_bkt") \
        .rowsBetween(Window.unboundedPreceding, -1)
    return per.withColumn("_offset", F.coalesce(F.sum("_n").over(w), F.lit(0)).cast("long"))


def _ordered(df: DataFrame, order: str | list[Column], count_col: str, local_col: str, inclusive: bool) -> DataFrame:
    """Add the running sum of ``count_col`` in ``order``.

    ``local_col`` is the sum over rows before (or up to, when ``inclusive``)
    the row in the global order.
    """
    keys = [order] if isinstance(order, str) else order
    bucketed = in_key_ranges(df, keys)
    w = Window.partitionBy("_bkt").orderBy(*keys).rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
    bucketed = bucketed.withColumn("_local", F.coalesce(F.sum(count_col).over(w), F.lit(0)))
    offsets = bucket_offsets(bucketed, count_col).select("_bkt", "_offset")
    return (bucketed.join(F.broadcast(offsets), "_bkt")
            .withColumn(local_col, F.col("_offset") + F.col("_local"))
            .drop("_bkt", "_offset", "_local"))


def positions(df: DataFrame, order: list[Column], out: str) -> DataFrame:
    """Add each row's place, from 1, in an order that leaves no ties."""
    return (_ordered(df.withColumn("_one", F.lit(1)), order, "_one", out, inclusive=True)
            .withColumn(out, F.col(out).cast("long")).drop("_one"))


def dense_codes(df: DataFrame, col: str, out: str, null_code: int = -1) -> DataFrame:
    """0-based position of ``col`` among its sorted distinct non-NULL values.

    NULL gets ``null_code``.  Only the distinct values are ranked; the codes
    are joined back to every row.
    """
    values = df.select(col).where(F.col(col).isNotNull()).distinct().withColumn("_one", F.lit(1))
    codes = _ordered(values, col, "_one", "_before", inclusive=False).select(
        col, F.col("_before").cast("int").alias(out))
    return (df.join(codes, on=col, how="left")
            .withColumn(out, F.coalesce(F.col(out), F.lit(null_code)).cast("int")))


def average_rank_pct(df: DataFrame, col: str, out: str) -> DataFrame:
    """Percentile rank: average 1-based rank of ``col`` divided by the count.

    Ties share the mean of their positions; NULL values get NULL and are not
    counted.  Distinct values are counted first so heavy ties cost nothing.
    """
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("_ties"))
    placed = _ordered(counts, col, "_ties", "_before", inclusive=False)
    total = df.where(F.col(col).isNotNull()).count()
    ranks = placed.select(col, ((F.col("_before") + (F.col("_ties") + 1) / 2.0)
                                / F.lit(float(max(total, 1)))).alias(out))
    # Rows without a value match nothing; a second key keeps them from meeting in one task.
    spread = F.when(F.col(col).isNull(), F.monotonically_increasing_id() % 1_000).otherwise(F.lit(0).cast("long"))
    return df.withColumn("_spread", spread).join(
        ranks.withColumn("_spread", F.lit(0).cast("long")), on=[col, "_spread"], how="left").drop("_spread")
