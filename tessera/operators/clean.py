"""Cleaning helpers: deduplication, null-safe outer joins, null profiles."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """Keep one row per key: the first under ``order`` (give a full tie-break)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def null_safe_full_join(left: DataFrame, right: DataFrame, pairs: list[tuple[str, str]],
                        names: list[str]) -> DataFrame:
    """Full outer join where NULL keys match NULL keys; keys are merged.

    ``pairs`` lists (left column, right column); ``names`` the merged names.
    """
    cond = reduce(lambda a, b: a & b,
                  [left[lc].eqNullSafe(right[rc]) for lc, rc in pairs])
    joined = left.join(right, cond, "full")
    merged = [F.coalesce(left[lc], right[rc]).alias(n) for (lc, rc), n in zip(pairs, names)]
    rest_l = [left[c] for c in left.columns if c not in {p[0] for p in pairs}]
    rest_r = [right[c] for c in right.columns if c not in {p[1] for p in pairs}]
    return joined.select(*merged, *rest_l, *rest_r)


def null_profile(df: DataFrame, table: str) -> DataFrame:
    """Type, row count and NULL count of every column, in one pass."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    aggs += [F.count_if(F.col(f"`{c}`").isNull()).alias(f"_n{i}") for i, c in enumerate(df.columns)]
    row = df.agg(*aggs)
    structs = [F.struct(F.lit(c).alias("column_name"),
                        F.lit(df.schema[c].dataType.simpleString()).alias("data_type"),
                        F.col(f"_n{i}").alias("nulls"))
               for i, c in enumerate(df.columns)]
    return row.select(F.lit(table).alias("table_name"), F.col("_rows").alias("rows"),
                      F.explode(F.array(*structs)).alias("s")) \
        .select("table_name", "s.column_name", "s.data_type", "rows",
                F.col("s.nulls").cast("long").alias("nulls"),
                (F.col("s.nulls") / F.col("rows")).alias("null_share"))
