"""Ordered per-group transforms with explicit order and NULL rules.

Every function takes the partition keys and an order; windows are always
partitioned, so work spreads over the groups.  Give an order with a unique
tie-break when the result must be deterministic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _w(keys: list[str], order: list[str | Column]):
    return Window.partitionBy(*keys).orderBy(*order)


def ffill(df: DataFrame, keys: list[str], order: list[str | Column], cols: list[str]) -> DataFrame:
    """Carry the last non-NULL value of each column forward within the group."""
    w = _w(keys, order).rowsBetween(Window.unboundedPreceding, 0)
    return df.withColumns({c: F.last(c, ignorenulls=True).over(w) for c in cols})


def fill_both(df: DataFrame, keys: list[str], order: list[str | Column], cols: list[str]) -> DataFrame:
    """Forward fill, then fill leading NULLs backward from the first value."""
    fwd = _w(keys, order).rowsBetween(Window.unboundedPreceding, 0)
    back = _w(keys, order).rowsBetween(0, Window.unboundedFollowing)
    return df.withColumns({c: F.coalesce(F.last(c, ignorenulls=True).over(fwd),
                                         F.first(c, ignorenulls=True).over(back)) for c in cols})


def cumsum(df: DataFrame, keys: list[str], order: list[str | Column], col: str, out: str) -> DataFrame:
    """Running sum; a NULL row stays NULL while the sum carries on past it."""
    w = _w(keys, order).rowsBetween(Window.unboundedPreceding, 0)
    return df.withColumn(out, F.when(F.col(col).isNotNull(), F.sum(col).over(w)))


def rolling_sum(df: DataFrame, keys: list[str], order: list[str | Column], col: str, n: int,
                out: str, min_periods: int | None = None) -> DataFrame:
    """Sum of the trailing ``n`` rows; NULL with fewer than ``min_periods`` values."""
    w = _w(keys, order).rowsBetween(-(n - 1), 0)
    need = n if min_periods is None else min_periods
    return df.withColumn(out, F.when(F.count(col).over(w) >= need, F.sum(col).over(w)))


def lag_diff(df: DataFrame, keys: list[str], order: list[str | Column], col: str, out: str,
             days: bool = False) -> DataFrame:
    """Difference from the previous row (in days for dates when ``days``)."""
    prev = F.lag(col).over(_w(keys, order))
    return df.withColumn(out, F.datediff(F.col(col), prev) if days else F.col(col) - prev)


def pct_change(df: DataFrame, keys: list[str], order: list[str | Column], col: str, out: str,
               fill_gaps: bool = False) -> DataFrame:
    """x / previous x - 1; with ``fill_gaps`` NULLs are forward-filled first."""
    base = F.col(col)
    if fill_gaps:
        base = F.last(col, ignorenulls=True).over(_w(keys, order).rowsBetween(Window.unboundedPreceding, 0))
        df = df.withColumn("_filled", base)
        prev = F.lag("_filled").over(_w(keys, order))
        return df.withColumn(out, F.try_divide(F.col("_filled"), prev) - 1).drop("_filled")
    return df.withColumn(out, F.try_divide(base, F.lag(col).over(_w(keys, order))) - 1)


def relative_to(df: DataFrame, keys: list[str], order: list[str | Column], col: str, out: str,
                anchor: str = "mean") -> DataFrame:
    """Ratio to the group's mean, last or first value."""
    whole = _w(keys, order).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    ref = {"mean": F.avg(col).over(Window.partitionBy(*keys)),
           "last": F.last(col).over(whole), "first": F.first(col).over(whole)}[anchor]
    return df.withColumn(out, F.try_divide(F.col(col), ref))


def group_transform(df: DataFrame, keys: list[str], col: str, how: str, out: str) -> DataFrame:
    """Group count or mean on every row."""
    w = Window.partitionBy(*keys)
    return df.withColumn(out, F.count(col).over(w) if how == "count" else F.avg(col).over(w))


def row_counter(df: DataFrame, keys: list[str], order: list[str | Column], out: str,
                dense: bool = False) -> DataFrame:
    """1-based position in the group; with ``dense`` equal order values share it."""
    w = _w(keys, order)
    return df.withColumn(out, (F.dense_rank() if dense else F.row_number()).over(w))
