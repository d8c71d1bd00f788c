"""Row and column clean-up, grouping and joining helpers with explicit NULL rules."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.quantiles import exact_quantiles


def sentinel_to_null(col: str, sentinels: list, cast: str | None = None) -> Column:
    """NULL where the value is one of ``sentinels``, then an optional safe cast."""
    c = F.when(~F.col(col).isin(sentinels) | F.col(col).isNull(), F.col(col))
    return c.try_cast(cast) if cast else c


def clip(col: str, lo: float | None = None, hi: float | None = None) -> Column:
    """Bound a value into [lo, hi]; NULL stays NULL."""
    c = F.col(col)
    if lo is not None:
        c = F.when(c < lo, F.lit(lo)).otherwise(c)
    if hi is not None:
        c = F.when(c > hi, F.lit(hi)).otherwise(c)
    return c


def cut(col: str, edges: list[float], labels: list[str] | None = None) -> Column:
    """Right-closed bins (e_i, e_i+1]; a value at or below the first edge is NULL."""
    labels = labels or [str(e) for e in edges[1:]]
    out = None
    for lo, hi, lab in zip(edges[:-1], edges[1:], labels):
        cond = (F.col(col) > lo) & (F.col(col) <= hi)
        out = F.when(cond, lab) if out is None else out.when(cond, lab)
    return out


def indicator_columns(df: DataFrame, col: str, patterns: dict[str, str]) -> DataFrame:
    """One 0/1 column per regular expression (NULL text gives 0)."""
    return df.withColumns({name: F.coalesce(F.col(col).rlike(p), F.lit(False)).cast("int")
                           for name, p in patterns.items()})


def row_sum(cols: list[str]) -> Column:
    """Horizontal sum skipping NULLs (0 when all are NULL)."""
    return reduce(lambda a, b: a + b, [F.coalesce(F.col(c), F.lit(0)) for c in cols])


def impute(df: DataFrame, cols: list[str], strategy: str = "mean") -> DataFrame:
    """Fill NULLs with the column mean or exact median over all rows."""
    if strategy == "mean":
        stats = df.agg(*[F.avg(c).alias(c) for c in cols]).first().asDict()
    else:
        stats = {}
        for c in cols:
            stats[c] = exact_quantiles(df, [], c, {"m": 0.5}).first()["m"]
    return df.fillna({c: v for c, v in stats.items() if v is not None})


def sample_rows(df: DataFrame, n: int, seed: int, replace: bool = True, key: str | None = None) -> DataFrame:
    """Exactly ``n`` rows drawn by hashed scores (with replacement by default).

    Without replacement the n smallest hash scores win (a take-ordered of n
    rows).  With replacement each of the n draws picks a row index; rows
    are numbered with range-partition offsets so no task sorts everything.
    """
    from tessera.operators.quantiles import running_total
    ident = F.col(key) if key else F.monotonically_increasing_id()
    scored = df.withColumn("_score", F.xxhash64(F.lit(seed), ident))
    if not replace:
        return scored.orderBy("_score").limit(n).drop("_score")
    numbered = running_total(scored.withColumn("_one", F.lit(1)), "_score", "_one", "_idx")
    total = df.count()
    draws = df.sparkSession.range(n).select(
        (F.pmod(F.xxhash64(F.lit(seed + 1), F.col("id")), F.lit(total)) + 1).alias("_idx"))
    return draws.join(numbered, "_idx").drop("_idx", "_score", "_one")


def value_counts(df: DataFrame, col: str, entity: str | None = None) -> DataFrame:
    """Frequency and share per value; with ``entity`` the share is of distinct entities."""
    if entity:
        counts = df.groupBy(col).agg(F.count_distinct(entity).alias("count"))
        total = df.select(entity).distinct().count()
    else:
        counts = df.groupBy(col).agg(F.count(F.lit(1)).alias("count"))
        total = df.count()
    return counts.withColumn("share", F.col("count") / F.lit(float(max(total, 1))))


def count_distinct_with_null(df: DataFrame, cols: list[str]) -> DataFrame:
    """Distinct count per column with NULL counted as one more value."""
    return df.agg(*[(F.count_distinct(c) + F.max(F.col(c).isNull().cast("int"))).alias(c) for c in cols])


def group_filter(df: DataFrame, keys: list[str], keep: Column) -> DataFrame:
    """All rows of the groups whose aggregate predicate ``keep`` holds."""
    passing = df.groupBy(*keys).agg(keep.alias("_keep")).where("_keep").select(*keys)
    return df.join(passing, keys, "left_semi")


def rows_at_max(df: DataFrame, col: str) -> DataFrame:
    """Rows at the column's maximum, ties included."""
    top = df.agg(F.max(col).alias(col))
    return df.join(F.broadcast(top), col)


def membership_flag(df: DataFrame, other: DataFrame, key: str, out: str) -> DataFrame:
    """0/1 column: does the row's key occur in ``other``?"""
    keys = other.select(F.col(key).alias("_k")).distinct().withColumn("_in", F.lit(1))
    return df.join(keys, df[key] == keys["_k"], "left").withColumn(
        out, F.coalesce("_in", F.lit(0))).drop("_k", "_in")


def merge_all(frames: list[DataFrame], on: list[str]) -> DataFrame:
    """N-way full outer join on shared keys (keys merged)."""
    return reduce(lambda a, b: a.join(b, on, "full"), frames)


def pivot_table(df: DataFrame, index: list[str], col: str, value: str, values: list | None = None,
                agg: str = "avg", fill=None) -> DataFrame:
    """Long to wide: one column per ``col`` value holding agg(value)."""
    fn = {"avg": F.avg, "sum": F.sum, "max": F.max, "min": F.min, "count": F.count}[agg]
    wide = df.groupBy(*index).pivot(col, values).agg(fn(value))
    return wide.fillna(fill) if fill is not None else wide


def group_pairs(stats: DataFrame, key: str) -> DataFrame:
    """All unordered pairs of group summary rows (a.key < b.key).

    Meant for one-row-per-group summaries of a bounded number of groups;
    one side is broadcast for the pair join.
    """
    a = stats.select(*[F.col(c).alias(f"{c}_a") for c in stats.columns])
    b = stats.select(*[F.col(c).alias(f"{c}_b") for c in stats.columns])
    return a.join(F.broadcast(b), F.col(f"{key}_a") < F.col(f"{key}_b"))


def slice_sorted(df: DataFrame, order: str, head: int = 0, tail: int = 0) -> DataFrame:
    """Drop the first ``head`` and last ``tail`` rows in ``order`` (unique keys).

    Global positions come from bucketed running counts, so no task sorts
    the whole table.
    """
    from tessera.operators.ranking import _ordered
    numbered = _ordered(df.withColumn("_one", F.lit(1)), order, "_one", "_pos", inclusive=True)
    total = df.count()
    return numbered.where((F.col("_pos") > head) & (F.col("_pos") <= total - tail)).drop("_one", "_pos")


def normalize_text(col: str, rules: list[tuple[str, str, bool]]) -> Column:
    """Apply ordered replacements; each rule is (pattern, replacement, is_regex).

    Literal rules replace every exact occurrence, regex rules every match.
    """
    out = F.col(col)
    for pattern, repl, is_regex in rules:
        out = F.regexp_replace(out, pattern, repl) if is_regex else F.replace(out, F.lit(pattern), F.lit(repl))
    return out


def standardize(df: DataFrame, cols: list[str], ddof: int = 0, stats_from: DataFrame | None = None) -> DataFrame:
    """z-scores with population (ddof 0) or sample (ddof 1) deviation.

    ``stats_from`` supplies the rows the means and deviations come from
    (e.g. training rows only); by default ``df`` itself.
    """
    src = stats_from if stats_from is not None else df
    sd = F.stddev_pop if ddof == 0 else F.stddev_samp
    stats = src.agg(*[F.avg(c).alias(f"m_{c}") for c in cols], *[sd(c).alias(f"s_{c}") for c in cols]).first()
    return df.withColumns({c: (F.col(c) - F.lit(stats[f"m_{c}"])) / F.lit(stats[f"s_{c}"] or 1.0) for c in cols})
