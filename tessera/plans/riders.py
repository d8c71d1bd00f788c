"""Rider retention jobs: cleaning, profiles and hypothesis tests.

The ``riders`` table holds one row per rider who signed up in one month,
with first-month usage and the date of the last trip.  A rider is *active*
when the last trip falls in the final 30 days of the observed period.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.distributions import (normal_cdf, normal_quantile,
                                             normal_two_sided_p, normal_upper_tail,
                                             normal_upper_tail_sql, t_two_sided_p)
from tessera.operators.profile import describe, histogram, pairwise_correlations, to_long
from tessera.operators.quantiles import exact_quantiles, running_total
from tessera.operators.resampling import hypergeometric, resampled_sums
from tessera.sources.schemas import RIDERS
from tessera.sources.tables import read_table

NUMERIC = ["avg_dist", "avg_rating_by_driver", "avg_rating_of_driver", "surge_pct",
           "avg_surge", "trips_in_first_30_days", "weekday_pct"]

# the three service cities and the indicator column each one gets
CITY_COLUMNS = {"Port Halden": "city_port_halden", "Mirevale": "city_mirevale",
                "Ostrow Falls": "city_ostrow_falls"}


def read_riders(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "riders", RIDERS)


def retention_table(riders: DataFrame, window_days: int = 30,
                    cities: dict[str, str] | None = None) -> DataFrame:
    """Impute ratings, drop riders without a phone, add label and indicators."""
    cities = cities or CITY_COLUMNS
    stats = riders.agg(F.avg("avg_rating_of_driver").alias("of"),
                       F.avg("avg_rating_by_driver").alias("by"),
                       F.max("last_trip_date").alias("last")).first()
    cutoff = F.date_sub(F.lit(stats["last"]), window_days) if stats["last"] else F.lit(None)
    means = {"avg_rating_of_driver": stats["of"], "avg_rating_by_driver": stats["by"]}
    known = {name: mean for name, mean in means.items() if mean is not None}
    df = riders.fillna(known) if known else riders
    df = df.where(F.col("phone").isNotNull())
    out = [
        "city", "phone", "signup_date", "last_trip_date", "avg_dist", "avg_rating_by_driver",
        "avg_rating_of_driver", "surge_pct", "avg_surge", "trips_in_first_30_days",
        F.col("black_user").cast("int").alias("black"), "weekday_pct",
        F.when(F.col("last_trip_date") >= cutoff, 1).otherwise(0).cast("int").alias("active"),
        F.datediff("last_trip_date", "signup_date").cast("int").alias("days_as_customer"),
    ]
    out += [(F.col("city") == name).cast("int").alias(col) for name, col in cities.items()]
    out += [F.col("phone").contains("iPhone").cast("int").alias("iphone"),
            F.col("phone").contains("Android").cast("int").alias("android")]
    return df.select(*out)


def rider_retention_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned, labelled rider table ready for modelling."""
    return retention_table(read_riders(spark, data_dir))


def write_retention_table(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Build the cleaned rider table and write it as CSV files with a header."""
    rider_retention_build(spark, data_dir).write.mode("overwrite").option("header", True).csv(out_dir)


RIDER_RETENTION_BUILD_SQL = """
WITH m AS (SELECT AVG(avg_rating_of_driver) AS of_, AVG(avg_rating_by_driver) AS by_,
                  MAX(last_trip_date) AS last FROM riders)
SELECT city, phone, signup_date, last_trip_date, avg_dist,
       COALESCE(avg_rating_by_driver, m.by_) AS avg_rating_by_driver,
       COALESCE(avg_rating_of_driver, m.of_) AS avg_rating_of_driver,
       surge_pct, avg_surge, trips_in_first_30_days, CAST(black_user AS INTEGER) AS black, weekday_pct,
       CAST(CASE WHEN last_trip_date >= m.last - INTERVAL 30 DAY THEN 1 ELSE 0 END AS INTEGER) AS active,
       CAST(last_trip_date - signup_date AS INTEGER) AS days_as_customer,
       CAST(city = 'Port Halden' AS INTEGER) AS city_port_halden,
       CAST(city = 'Mirevale' AS INTEGER) AS city_mirevale,
       CAST(city = 'Ostrow Falls' AS INTEGER) AS city_ostrow_falls,
       CAST(contains(phone, 'iPhone') AS INTEGER) AS iphone,
       CAST(contains(phone, 'Android') AS INTEGER) AS android
FROM riders, m WHERE phone IS NOT NULL
"""


def city_phone_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Riders per (city, phone) with zero cells, and each cell's share of all."""
    df = read_riders(spark, data_dir).where(F.col("phone").isNotNull()) \
        .select("city", F.trim("phone").alias("phone"))
    total = df.count()
    wide = df.groupBy("city").pivot("phone").count().fillna(0)
    phones = [c for c in wide.columns if c != "city"]
    long = wide.unpivot(["city"], phones, "phone", "riders")
    return long.select("city", "phone", F.col("riders").cast("long").alias("riders"),
                       (F.col("riders") / F.lit(float(max(total, 1)))).alias("share"))


CITY_PHONE_CROSSTAB_SQL = """
WITH r AS (SELECT city, trim(phone) AS phone FROM riders WHERE phone IS NOT NULL),
c AS (SELECT DISTINCT city FROM r), p AS (SELECT DISTINCT phone FROM r),
n AS (SELECT city, phone, COUNT(*) AS k FROM r GROUP BY ALL)
SELECT c.city, p.phone, CAST(COALESCE(n.k, 0) AS BIGINT) AS riders,
       COALESCE(n.k, 0) / (SELECT COUNT(*) FROM r)::DOUBLE AS share
FROM c CROSS JOIN p LEFT JOIN n ON n.city = c.city AND n.phone = p.phone
"""


def rider_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """count, mean, std, min, exact quartiles and max of each numeric column."""
    return describe(read_riders(spark, data_dir), NUMERIC)


def _long_sql(cols: list[str]) -> str:
    return " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, CAST({c} AS DOUBLE) AS value FROM riders WHERE {c} IS NOT NULL"
        for c in cols)


RIDER_DESCRIBE_SQL = f"""
WITH l AS ({_long_sql(NUMERIC)})
SELECT column_name, COUNT(*) AS count, AVG(value) AS mean, STDDEV_SAMP(value) AS std,
       MIN(value) AS min, quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS q50,
       quantile_cont(value, 0.75) AS q75, MAX(value) AS max
FROM l GROUP BY column_name
"""


def rider_histograms(spark: SparkSession, data_dir: str, bins: int = 10) -> DataFrame:
    """Equal-width histogram of each numeric rider column."""
    return histogram(to_long(read_riders(spark, data_dir), NUMERIC), bins)


RIDER_HISTOGRAMS_SQL = f"""
WITH l AS ({_long_sql(NUMERIC)}),
s AS (SELECT column_name, MIN(value) AS lo, MAX(value) AS hi, COUNT(*) AS total,
             CASE WHEN MAX(value) > MIN(value) THEN 10 ELSE 1 END AS nb FROM l GROUP BY 1),
b AS (SELECT s.*, UNNEST(range(nb)) AS idx FROM s),
c AS (SELECT b.column_name, b.idx, COUNT(*) AS k FROM l JOIN b ON b.column_name = l.column_name
      AND l.value >= b.lo + b.idx * (b.hi - b.lo) / b.nb
      AND (b.idx = b.nb - 1 OR l.value < b.lo + (b.idx + 1) * (b.hi - b.lo) / b.nb) GROUP BY ALL)
SELECT b.column_name, CAST(b.idx + 1 AS INTEGER) AS bin,
       b.lo + b.idx * (b.hi - b.lo) / b.nb AS lower,
       CASE WHEN b.idx = b.nb - 1 THEN b.hi ELSE b.lo + (b.idx + 1) * (b.hi - b.lo) / b.nb END AS upper,
       (b.lo + b.idx * (b.hi - b.lo) / b.nb
        + CASE WHEN b.idx = b.nb - 1 THEN b.hi ELSE b.lo + (b.idx + 1) * (b.hi - b.lo) / b.nb END) / 2 AS center,
       CAST(COALESCE(c.k, 0) AS BIGINT) AS count, 100.0 * COALESCE(c.k, 0) / b.total AS pct
FROM b LEFT JOIN c ON c.column_name = b.column_name AND c.idx = b.idx
"""


def rider_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairwise-complete Pearson correlations of the numeric rider columns."""
    return pairwise_correlations(read_riders(spark, data_dir), NUMERIC)


def _corr_sql() -> str:
    from itertools import combinations
    parts = []
    for x, y in combinations(sorted(NUMERIC), 2):
        parts.append(
            f"SELECT '{x}' AS x, '{y}' AS y, COUNT(*) AS n, "
            f"CASE WHEN COUNT(*) >= 2 AND VAR_POP({x}) > 0 AND VAR_POP({y}) > 0 "
            f"THEN CORR({x}, {y}) END AS r FROM riders WHERE {x} IS NOT NULL AND {y} IS NOT NULL")
    return " UNION ALL ".join(parts)


RIDER_CORRELATIONS_SQL = _corr_sql()


def rider_ecdf(spark: SparkSession, data_dir: str, col: str = "trips_in_first_30_days") -> DataFrame:
    """Cumulative share of each distinct value beside a fitted normal CDF."""
    riders = read_riders(spark, data_dir)
    stats = riders.agg(F.count(F.lit(1)).alias("n"), F.avg(col).alias("mu"),
                       F.stddev_samp(col).alias("sd")).first()
    counts = riders.groupBy(F.col(col).alias("value")).agg(F.count(F.lit(1)).alias("count"))
    cum = running_total(counts.where(F.col("value").isNotNull()), "value", "count", "_cum")
    z = (F.col("value") - F.lit(stats["mu"])) / F.lit(stats["sd"]) if stats["sd"] else F.lit(None)
    return (cum.withColumn("_z", z.cast("double"))
            .select(F.col("value").cast("int").alias("value"), "count",
                    (F.col("_cum") / F.lit(float(stats["n"]))).alias("cum_share"),
                    normal_cdf(F.col("_z")).alias("normal_cdf")))


def rating_one_sample_z(spark: SparkSession, data_dir: str, mu: float = 4.8,
                        alpha: float = 0.05) -> DataFrame:
    """z test of the mean rating riders receive against ``mu``."""
    r = read_riders(spark, data_dir).where(F.col("avg_rating_by_driver").isNotNull())
    s = r.agg(F.count(F.lit(1)).alias("n"), F.avg("avg_rating_by_driver").alias("mean"),
              F.stddev_samp("avg_rating_by_driver").alias("sd"))
    s = s.withColumn("z", (F.col("mean") - F.lit(mu)) / (F.col("sd") / F.sqrt("n")))
    s = s.withColumn("p_value", normal_two_sided_p(F.col("z")))
    return s.select("n", "mean", "sd", "z", "p_value", (F.col("p_value") < alpha).alias("reject"))


RATING_ONE_SAMPLE_Z_SQL = f"""
WITH s AS (SELECT COUNT(*) AS n, AVG(avg_rating_by_driver) AS mean, STDDEV_SAMP(avg_rating_by_driver) AS sd
           FROM riders WHERE avg_rating_by_driver IS NOT NULL),
z AS (SELECT *, (mean - 4.8) / (sd / SQRT(n)) AS z FROM s),
a AS (SELECT *, ABS(z) AS ax FROM z),
p AS (SELECT *, LEAST(1.0, 2.0 * {normal_upper_tail_sql("ax")}) AS p_value FROM a)
SELECT n, mean, sd, z, p_value, p_value < 0.05 AS reject FROM p
"""

RIDER_ECDF_SQL = f"""
WITH s AS (SELECT COUNT(*) AS n, AVG(trips_in_first_30_days) AS mu, STDDEV_SAMP(trips_in_first_30_days) AS sd
           FROM riders),
c AS (SELECT trips_in_first_30_days AS value, COUNT(*) AS count FROM riders GROUP BY 1),
r AS (SELECT c.*, SUM(count) OVER (ORDER BY value) AS cum, (value - s.mu) / s.sd AS z, s.n FROM c, s),
a AS (SELECT *, ABS(z) AS ax FROM r)
SELECT CAST(value AS INTEGER) AS value, count, cum / n AS cum_share,
       CASE WHEN z >= 0 THEN 1.0 - {normal_upper_tail_sql("ax")} ELSE {normal_upper_tail_sql("ax")} END AS normal_cdf
FROM a
"""


def distance_reference_interval(spark: SparkSession, data_dir: str, z: float = 1.96) -> DataFrame:
    """mean +- z sd of trip distance and how many riders fall outside it."""
    r = read_riders(spark, data_dir).where(F.col("avg_dist").isNotNull())
    s = r.agg(F.count(F.lit(1)).alias("n"), F.avg("avg_dist").alias("mean"),
              F.stddev_samp("avg_dist").alias("sd")).first()
    if s["n"] == 0:
        return spark.createDataFrame([], "n bigint, mean double, sd double, low double, high double, outside bigint")
    low, high = s["mean"] - z * (s["sd"] or 0.0), s["mean"] + z * (s["sd"] or 0.0)
    outside = r.agg(F.count_if((F.col("avg_dist") < low) | (F.col("avg_dist") > high)).alias("outside"))
    return outside.select(F.lit(s["n"]).cast("long").alias("n"), F.lit(s["mean"]).alias("mean"),
                          F.lit(s["sd"]).cast("double").alias("sd"), F.lit(low).alias("low"),
                          F.lit(high).alias("high"), F.col("outside").cast("long"))


DISTANCE_REFERENCE_INTERVAL_SQL = """
WITH s AS (SELECT COUNT(*) AS n, AVG(avg_dist) AS mean, STDDEV_SAMP(avg_dist) AS sd FROM riders)
SELECT n, mean, sd, mean - 1.96 * sd AS low, mean + 1.96 * sd AS high,
       (SELECT COUNT(*) FROM riders WHERE avg_dist < mean - 1.96 * sd OR avg_dist > mean + 1.96 * sd) AS outside
FROM s
"""


def rating_two_sample_t(spark: SparkSession, data_dir: str, a: str = "iPhone",
                        b: str = "Android") -> DataFrame:
    """Unpooled two-sample t test of ratings received, group ``a`` vs ``b``."""
    r = read_riders(spark, data_dir).where(F.col("avg_rating_by_driver").isNotNull()) \
        .withColumn("g", F.trim("phone"))
    v = F.col("avg_rating_by_driver")
    ina, inb = F.col("g") == a, F.col("g") == b
    s = r.where(ina | inb).agg(
        F.count_if(ina).alias("n_a"), F.count_if(inb).alias("n_b"),
        F.avg(F.when(ina, v)).alias("mean_a"), F.avg(F.when(inb, v)).alias("mean_b"),
        F.var_samp(F.when(ina, v)).alias("va"), F.var_samp(F.when(inb, v)).alias("vb"))
    s = s.withColumn("se", F.sqrt(F.col("va") / F.col("n_a") + F.col("vb") / F.col("n_b")))
    s = s.withColumn("t", (F.col("mean_a") - F.col("mean_b")) / F.col("se")) \
        .withColumn("df", (F.col("n_a") + F.col("n_b") - 2).cast("long"))
    return s.select(F.col("n_a").cast("long"), F.col("n_b").cast("long"), "mean_a", "mean_b",
                    "se", "t", "df", t_two_sided_p(F.col("t"), F.col("df")).alias("p_value"))


def retention_two_proportion_z(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retention-rate gap between premium-service riders and the rest."""
    df = rider_retention_build(spark, data_dir)
    isa, isb = F.col("black") == 1, F.col("black") == 0
    s = df.agg(F.count_if(isa).alias("n_a"), F.count_if(isb).alias("n_b"),
               F.avg(F.when(isa, F.col("active"))).alias("rate_a"),
               F.avg(F.when(isb, F.col("active"))).alias("rate_b"))
    s = s.withColumn("diff", F.col("rate_a") - F.col("rate_b")).withColumn(
        "se", F.sqrt(F.col("rate_a") * (1 - F.col("rate_a")) / F.col("n_a")
                     + F.col("rate_b") * (1 - F.col("rate_b")) / F.col("n_b")))
    s = s.withColumn("z", F.col("diff") / F.col("se"))
    s = s.withColumn("p_value", normal_two_sided_p(F.col("z"))) \
        .withColumn("margin", 1.96 * F.col("se"))
    return s.select(F.col("n_a").cast("long"), F.col("n_b").cast("long"), "rate_a", "rate_b",
                    "diff", "se", "z", "p_value", "margin",
                    (F.col("diff") - F.col("margin")).alias("ci_low"),
                    (F.col("diff") + F.col("margin")).alias("ci_high"))


RETENTION_TWO_PROPORTION_Z_SQL = f"""
WITH b AS ({RIDER_RETENTION_BUILD_SQL}),
s AS (SELECT COUNT(*) FILTER (WHERE black = 1) AS n_a, COUNT(*) FILTER (WHERE black = 0) AS n_b,
             AVG(CASE WHEN black = 1 THEN active END) AS rate_a, AVG(CASE WHEN black = 0 THEN active END) AS rate_b
      FROM b),
d AS (SELECT *, rate_a - rate_b AS diff,
             SQRT(rate_a * (1 - rate_a) / n_a + rate_b * (1 - rate_b) / n_b) AS se FROM s),
z AS (SELECT *, diff / se AS z, ABS(diff / se) AS ax FROM d)
SELECT n_a, n_b, rate_a, rate_b, diff, se, z, LEAST(1.0, 2.0 * {normal_upper_tail_sql("ax")}) AS p_value,
       1.96 * se AS margin, diff - 1.96 * se AS ci_low, diff + 1.96 * se AS ci_high
FROM z
"""


def distance_bootstrap_ci(spark: SparkSession, data_dir: str, reps: int = 10_000,
                          seed: int = 7) -> DataFrame:
    """95% percentile bootstrap interval for the mean trip distance."""
    riders = read_riders(spark, data_dir)
    s = riders.agg(F.count("avg_dist").alias("n"), F.avg("avg_dist").alias("mean"),
                   F.stddev_samp("avg_dist").alias("sd"))
    stats = s.first()
    schema = "n bigint, mean double, sd double, low double, high double"
    if not stats["n"]:
        return spark.createDataFrame([(0, None, None, None, None)], schema)
    means = resampled_sums(riders, "avg_dist", stats["n"], reps, seed, replace=True).select(
        (F.col("total") / stats["n"]).alias("mean"))
    q = exact_quantiles(means, [], "mean", {"low": 0.025, "high": 0.975}).first()
    return spark.createDataFrame([(*stats, q["low"], q["high"])], schema)


def distance_permutation_test(spark: SparkSession, data_dir: str, reps: int = 10_000,
                              seed: int = 7) -> DataFrame:
    """Permutation test of the difference in mean trip distance between premium riders and others.

    A replicate's shuffled labels are settled by which rows get label a, so
    each one draws as many rows as group a has, without replacement.
    """
    riders = read_riders(spark, data_dir).where("black_user IS NOT NULL AND avg_dist IS NOT NULL")
    a = F.col("black_user")
    s = riders.agg(F.count_if(a).alias("n_a"), F.count_if(~a).alias("n_b"),
                   F.avg(F.when(a, F.col("avg_dist"))).alias("mean_a"),
                   F.avg(F.when(~a, F.col("avg_dist"))).alias("mean_b"), F.sum("avg_dist").alias("total")).first()
    diff = p_value = None
    if s.n_a and s.n_b:
        diff = abs(s.mean_a - s.mean_b)
        mean_a, mean_b = F.col("total") / s.n_a, (F.lit(s.total) - F.col("total")) / s.n_b
        # sums of the same values in another order differ in their last digits
        larger = F.abs(mean_a - mean_b) > diff + 1e-9 * (abs(s.mean_a) + abs(s.mean_b))
        p_value = resampled_sums(riders, "avg_dist", s.n_a, reps, seed, replace=False).agg(
            F.count_if(larger) / reps).first()[0]
    return spark.createDataFrame(
        [(s.n_a, s.n_b, s.mean_a, s.mean_b, diff, reps, p_value)],
        "n_a bigint, n_b bigint, mean_a double, mean_b double, observed_diff double, reps int, p_value double")


def retention_permutation_test(spark: SparkSession, data_dir: str, reps: int = 10_000,
                               seed: int = 7) -> DataFrame:
    """Permutation test of the retention gap between premium riders and others.

    With a 0/1 outcome, shuffling the group labels only changes how many
    active riders land in group a, and that count follows the
    hypergeometric law.  Each replicate therefore draws that count directly,
    which is exactly a label shuffle without touching the rows again.
    """
    df = rider_retention_build(spark, data_dir)
    s = df.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("black") == 1).alias("na"),
               F.sum("active").alias("k"),
               F.sum(F.when(F.col("black") == 1, F.col("active"))).alias("ka")).first()
    n, na, k, ka = int(s["n"]), int(s["na"]), int(s["k"] or 0), int(s["ka"] or 0)
    nb = n - na
    if na == 0 or nb == 0:
        return spark.createDataFrame([(n, None, reps, None)],
                                     "n bigint, observed_diff double, reps int, p_value double")

    def gap(active_a):
        return np.abs(active_a / na - (k - active_a) / nb)

    observed = float(gap(np.array([ka], dtype=float))[0])
    draws = hypergeometric(np.random.default_rng(seed), k, n - k, np.full(reps, na)).astype(float)
    p = float(np.mean(gap(draws) > observed))
    return spark.createDataFrame([(n, observed, reps, p)],
                                 "n bigint, observed_diff double, reps int, p_value double")


def rating_density(spark: SparkSession, data_dir: str, points: int = 100) -> DataFrame:
    """Gaussian kernel density of ratings received, per phone type.

    Ratings are counted per distinct value first; each distinct value then
    meets the group's fixed grid of ``points`` positions, so the work is
    distinct values x grid points, independent of the row count.
    """
    r = read_riders(spark, data_dir).where(
        F.col("avg_rating_by_driver").isNotNull() & F.col("phone").isNotNull()) \
        .select(F.trim("phone").alias("phone"), F.col("avg_rating_by_driver").alias("r"))
    g = r.groupBy("phone").agg(F.count(F.lit(1)).alias("n"), F.stddev_samp("r").alias("s"),
                               F.min("r").alias("lo"), F.max("r").alias("hi"))
    g = g.where((F.col("n") >= 2) & (F.col("s") > 0)) \
        .withColumn("h", F.col("s") * F.pow(F.col("n"), -0.2))
    grid = g.select("phone", "n", "h", F.explode(F.sequence(F.lit(1), F.lit(points))).alias("point"),
                    "lo", "hi")
    grid = grid.withColumn("x", F.col("lo") + (F.col("point") - 1) * (F.col("hi") - F.col("lo"))
                           / F.lit(points - 1))
    vals = r.groupBy("phone", "r").agg(F.count(F.lit(1)).alias("c"))
    u = (F.col("x") - F.col("r")) / F.col("h")
    dens = (grid.join(vals, "phone")
            .groupBy("phone", "point", "x", "n", "h")
            .agg(F.sum(F.col("c") * F.exp(-u * u / 2.0)).alias("_k")))
    return dens.select("phone", F.col("point").cast("int"), "x",
                       (F.col("_k") / (F.col("n") * F.col("h") * math.sqrt(2 * math.pi))).alias("density"))


RATING_DENSITY_SQL = """
WITH r AS (SELECT trim(phone) AS phone, avg_rating_by_driver AS r FROM riders
           WHERE avg_rating_by_driver IS NOT NULL AND phone IS NOT NULL),
g AS (SELECT phone, COUNT(*) AS n, STDDEV_SAMP(r) AS s, MIN(r) AS lo, MAX(r) AS hi FROM r GROUP BY 1),
g2 AS (SELECT *, s * POW(n, -0.2) AS h FROM g WHERE n >= 2 AND s > 0),
p AS (SELECT g2.*, UNNEST(range(1, 101)) AS point FROM g2),
x AS (SELECT *, lo + (point - 1) * (hi - lo) / 99.0 AS x FROM p)
SELECT x.phone, CAST(x.point AS INTEGER) AS point, x.x,
       SUM(EXP(-POW((x.x - r.r) / x.h, 2) / 2)) / (x.n * x.h * SQRT(2 * PI())) AS density
FROM x JOIN r ON r.phone = x.phone GROUP BY x.phone, x.point, x.x, x.n, x.h
"""

# Royston (1995) approximation of Shapiro-Wilk, algorithm AS R94: polynomial
# coefficients (lowest power first) for the two extreme weights and for the
# mean and log-deviation of the normalising transform.
SW_C1 = [0.0, 0.221157, -0.147981, -2.071190, 4.434685, -2.706056]
SW_C2 = [0.0, 0.042981, -0.293762, -1.752461, 5.682633, -3.582633]
SW_C3 = [0.5440, -0.39978, 0.025054, -6.714e-4]
SW_C4 = [1.3822, -0.77857, 0.062767, -0.0020322]
SW_C5 = [-1.5861, -0.31082, -0.083751, 0.0038915]
SW_C6 = [-0.4803, -0.082676, 0.0030302]
SW_G = [-2.273, 0.459]


def _poly(coefs: list[float], x):
    acc = F.lit(coefs[-1])
    for c in reversed(coefs[:-1]):
        acc = acc * x + F.lit(c)
    return acc


def shapiro_wilk(df: DataFrame, group: str, value: str) -> DataFrame:
    """W and p-value per group (n >= 3) by Royston's approximation.

    Values are ranked inside each group by a window; the caller keeps the
    groups this is applied to bounded (the approximation is valid up to
    5000 values).
    """
    w = Window.partitionBy(group).orderBy(value)
    n_w = Window.partitionBy(group)
    ranked = (df.select(group, value)
              .withColumn("_i", F.row_number().over(w))
              .withColumn("_n", F.count(F.lit(1)).over(n_w)))
    ranked = ranked.withColumn("_p", (F.col("_i") - 0.375) / (F.col("_n") + 0.25)) \
        .withColumn("_m", normal_quantile(F.col("_p")))
    g = ranked.groupBy(group).agg(
        F.first("_n").alias("n"), F.sum(F.col("_m") * F.col("_m")).alias("summ2"),
        F.max(F.when(F.col("_i") == F.col("_n"), F.col("_m"))).alias("m_n"),
        F.max(F.when(F.col("_i") == F.col("_n") - 1, F.col("_m"))).alias("m_n1"),
        F.avg(value).alias("mean"))
    u = 1.0 / F.sqrt(F.col("n"))
    a_n = _poly(SW_C1, u) + F.col("m_n") / F.sqrt("summ2")
    a_n1 = _poly(SW_C2, u) + F.col("m_n1") / F.sqrt("summ2")
    g = g.withColumn("a_n", a_n).withColumn("a_n1", a_n1)
    fac_big = F.sqrt((F.col("summ2") - 2 * F.col("m_n") ** 2 - 2 * F.col("m_n1") ** 2)
                     / (1 - 2 * F.col("a_n") ** 2 - 2 * F.col("a_n1") ** 2))
    fac_small = F.sqrt((F.col("summ2") - 2 * F.col("m_n") ** 2) / (1 - 2 * F.col("a_n") ** 2))
    g = g.withColumn("fac", F.when(F.col("n") > 5, fac_big).otherwise(fac_small))
    # coefficient of each order statistic, antisymmetric around the middle
    j = F.col("n") + 1 - F.col("_i")  # mirrored rank
    hi_i = F.greatest(F.col("_i"), j)
    base = F.when(F.col("n") == 3, F.lit(math.sqrt(0.5))) \
        .when(hi_i == F.col("n"), F.col("a_n")) \
        .when((hi_i == F.col("n") - 1) & (F.col("n") > 5), F.col("a_n1")) \
        .otherwise(F.abs(F.col("_m")) / F.col("fac"))
    sign = F.when(F.col("_i") > j, 1.0).when(F.col("_i") < j, -1.0).otherwise(0.0)
    coef = ranked.join(g.select(group, "n", "a_n", "a_n1", "fac", "mean"), group)
    ws = coef.groupBy(group).agg(
        F.sum(sign * base * F.col(value)).alias("num"),
        F.sum((F.col(value) - F.col("mean")) ** 2).alias("ss"))
    res = g.join(ws, group).withColumn(
        "W", F.when(F.col("ss") > 0, F.least(F.lit(1.0), F.col("num") ** 2 / F.col("ss"))))
    nn = F.col("n").cast("double")
    ln_n = F.log(nn)
    m_small, s_small = _poly(SW_C3, nn), F.exp(_poly(SW_C4, nn))
    y_small = -F.log(_poly(SW_G, nn) - F.log(1 - F.col("W")))
    m_big, s_big = _poly(SW_C5, ln_n), F.exp(_poly(SW_C6, ln_n))
    y_big = F.log(1 - F.col("W"))
    z = F.when(F.col("n") <= 11, (y_small - m_small) / s_small).otherwise((y_big - m_big) / s_big)
    res = res.withColumn("_z", z)
    p3 = F.greatest(F.lit(0.0), 6.0 / math.pi * (F.asin(F.sqrt("W")) - math.asin(math.sqrt(0.75))))
    p = F.when(F.col("W").isNull(), None).when(F.col("W") >= 1.0, F.lit(1.0)) \
        .when(F.col("n") == 3, p3).otherwise(normal_upper_tail(F.col("_z")))
    return res.select(group, F.col("n").cast("long").alias("n"),
                      F.col("W").alias("statistic"), p.alias("p_value"))


def normality_by_group(df: DataFrame, group: str, value: str, max_sw: int = 5000,
                       alpha: float = 0.05) -> DataFrame:
    """Shapiro-Wilk per group up to ``max_sw`` values, Jarque-Bera above.

    Only groups small enough for Shapiro-Wilk are ranked; large groups need
    just their moments, one aggregation pass.
    """
    v = df.where(F.col(value).isNotNull()).select(group, F.col(value).alias("v"))
    sizes = v.groupBy(group).agg(
        F.count(F.lit(1)).alias("n"), F.skewness("v").alias("S"), F.kurtosis("v").alias("Kx"))
    sizes = sizes.where(F.col("n") >= 3)
    small = v.join(sizes.where(F.col("n") <= max_sw).select(group), group)
    sw = shapiro_wilk(small, group, "v").withColumn("test", F.lit("shapiro_wilk"))
    jb_stat = F.col("n") / 6.0 * (F.col("S") ** 2 + F.col("Kx") ** 2 / 4.0)
    jb = sizes.where(F.col("n") > max_sw).select(
        group, "n", F.lit("jarque_bera").alias("test"), jb_stat.alias("statistic"),
        F.exp(-jb_stat / 2.0).alias("p_value"))
    out = sw.select(group, "n", "test", "statistic", "p_value").unionByName(jb)
    return out.withColumn("normal", F.coalesce(F.col("p_value") >= alpha, F.lit(False)))


def rating_normality_test(spark: SparkSession, data_dir: str, max_sw: int = 5000,
                          alpha: float = 0.05) -> DataFrame:
    """Normality of drivers' ratings of riders per city."""
    return normality_by_group(read_riders(spark, data_dir), "city", "avg_rating_by_driver", max_sw, alpha)
