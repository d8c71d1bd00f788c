"""Start-up company jobs: profiles, funding statistics and model features.

Inputs are four tables: ``companies`` (one profile per company),
``acquisitions``, ``funding_rounds`` and ``investments`` (one row per
investor in a round).  Company names are compared exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators.clean import first_per_key, null_profile, null_safe_full_join
from tessera.operators.quantiles import exact_quantiles
from tessera.operators.ranking import average_rank_pct, dense_codes
from tessera.sources.tables import read_table

COMPANY_TABLES = ["companies", "acquisitions", "funding_rounds", "investments"]
MAX_ROUNDS = 14


def read_company_inputs(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Route each input file to its role by its name."""
    return {name: read_table(spark, data_dir, name) for name in COMPANY_TABLES}


def company_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type, rows and NULL count of every column of the four company files."""
    frames = [null_profile(df, name) for name, df in read_company_inputs(spark, data_dir).items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _fits(lo, hi, a: int, b: int):
    return lo.isNull() | ((lo >= a) & (hi <= b))


def company_type_advice(spark: SparkSession, data_dir: str, category_ratio: float = 0.5) -> DataFrame:
    """Narrowest storage type per company column; low-cardinality text as category."""
    df = read_table(spark, data_dir, "companies")
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(fields):
        t = f.dataType.simpleString()
        if t in ("tinyint", "smallint", "int", "bigint"):
            aggs += [F.min(f.name).cast("long").alias(f"_lo{i}"), F.max(f.name).cast("long").alias(f"_hi{i}")]
        elif t == "string":
            aggs += [F.count_distinct(f.name).alias(f"_d{i}"),
                     F.max(F.col(f.name).isNull().cast("int")).alias(f"_z{i}")]
    row = df.agg(*aggs)
    structs = []
    for i, f in enumerate(fields):
        t = f.dataType.simpleString()
        ratio = F.lit(None).cast("double")
        if t in ("tinyint", "smallint", "int", "bigint"):
            lo, hi = F.col(f"_lo{i}"), F.col(f"_hi{i}")
            sug = F.when(_fits(lo, hi, -128, 127), "tinyint") \
                .when(_fits(lo, hi, -32768, 32767), "smallint") \
                .when(_fits(lo, hi, -2147483648, 2147483647), "int").otherwise("bigint")
        elif t in ("double", "float"):
            sug = F.lit("float")
        elif t == "string":
            ratio = (F.col(f"_d{i}") + F.coalesce(F.col(f"_z{i}"), F.lit(0))) / F.col("_rows")
            sug = F.when(ratio < category_ratio, "category").otherwise("string")
        else:
            sug = F.lit(t)
        structs.append(F.struct(F.lit(f.name).alias("column_name"), F.lit(t).alias("data_type"),
                                sug.alias("suggested"), ratio.alias("distinct_ratio")))
    return row.select(F.explode(F.array(*structs)).alias("s")).select("s.*")


def _funding(df: DataFrame) -> DataFrame:
    return df.where(F.col("category_code").isNotNull()).select(
        "category_code", F.when(F.col("funding_total_usd") != 0, F.col("funding_total_usd")).alias("f"))


def funding_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Companies, funded count, mean and exact median funding per category."""
    df = _funding(read_table(spark, data_dir, "companies"))
    total = df.count()
    stats = df.groupBy("category_code").agg(
        F.count(F.lit(1)).alias("companies"), F.count("f").alias("funded"),
        F.avg("f").alias("mean_funding"))
    med = exact_quantiles(df, ["category_code"], "f", {"median_funding": 0.5}).drop("n")
    return stats.join(med, "category_code", "left").select(
        "category_code", "companies", "funded", "mean_funding", "median_funding",
        (F.col("companies") / F.lit(float(max(total, 1)))).alias("share"))


FUNDING_BY_CATEGORY_SQL = """
WITH c AS (SELECT category_code, CASE WHEN funding_total_usd <> 0 THEN funding_total_usd END AS f
           FROM companies WHERE category_code IS NOT NULL)
SELECT category_code, COUNT(*) AS companies, COUNT(f) AS funded, AVG(f) AS mean_funding,
       quantile_cont(f, 0.5) AS median_funding, COUNT(*) / (SELECT COUNT(*) FROM c)::DOUBLE AS share
FROM c GROUP BY category_code
"""


def funding_median_approx(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles of funding per category with bounded memory.

    ``percentile_approx`` keeps a fixed-size summary per group (rank error
    at most 1/accuracy of the group), the choice for very large tables.
    """
    df = _funding(read_table(spark, data_dir, "companies")).where(F.col("f").isNotNull())
    q = F.percentile_approx("f", [0.25, 0.5, 0.75], accuracy)
    return df.groupBy("category_code").agg(F.count("f").alias("funded"), q.alias("_q")).select(
        "category_code", "funded", F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("median"),
        F.col("_q")[2].alias("q75"))


def funding_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles, 1.5 IQR whiskers and outlier counts of funding per status."""
    df = read_table(spark, data_dir, "companies").where(
        F.col("status").isNotNull() & F.col("funding_total_usd").isNotNull()
        & (F.col("funding_total_usd") != 0)).select("status", F.col("funding_total_usd").alias("v"))
    q = exact_quantiles(df, ["status"], "v", {"q1": 0.25, "median": 0.5, "q3": 0.75}) \
        .withColumn("iqr", F.col("q3") - F.col("q1"))
    fences = q.select("status", (F.col("q1") - 1.5 * F.col("iqr")).alias("_lf"),
                      (F.col("q3") + 1.5 * F.col("iqr")).alias("_hf"))
    whisk = df.join(fences, "status").groupBy("status").agg(
        F.min(F.when(F.col("v") >= F.col("_lf"), F.col("v"))).alias("whisker_low"),
        F.max(F.when(F.col("v") <= F.col("_hf"), F.col("v"))).alias("whisker_high"))
    out = q.join(whisk, "status")
    outl = df.join(out.select("status", "whisker_low", "whisker_high"), "status").groupBy("status").agg(
        F.count_if((F.col("v") < F.col("whisker_low")) | (F.col("v") > F.col("whisker_high"))).alias("outliers"))
    return out.join(outl, "status").select(
        "status", "n", "q1", "median", "q3", "iqr", "whisker_low", "whisker_high",
        F.col("outliers").cast("long"))


FUNDING_BOX_STATS_SQL = """
WITH c AS (SELECT status, funding_total_usd AS v FROM companies
           WHERE status IS NOT NULL AND funding_total_usd IS NOT NULL AND funding_total_usd <> 0),
q AS (SELECT status, COUNT(*) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
             quantile_cont(v, 0.75) AS q3 FROM c GROUP BY 1),
w AS (SELECT q.*, q3 - q1 AS iqr,
             (SELECT MIN(v) FROM c WHERE c.status = q.status AND v >= q1 - 1.5 * (q3 - q1)) AS whisker_low,
             (SELECT MAX(v) FROM c WHERE c.status = q.status AND v <= q3 + 1.5 * (q3 - q1)) AS whisker_high
      FROM q)
SELECT status, n, q1, median, q3, iqr, whisker_low, whisker_high,
       (SELECT COUNT(*) FROM c WHERE c.status = w.status AND (v < whisker_low OR v > whisker_high)) AS outliers
FROM w
"""


def _days(end: str, start: str):
    return F.datediff(end, start).cast("int")


def lifecycle_spans(companies: DataFrame, acquisitions: DataFrame) -> DataFrame:
    acq = (acquisitions.where(F.col("acquired_at").isNotNull())
           .groupBy("company_name").agg(F.min("acquired_at").alias("acquired_at")))
    c = companies.where(F.col("name").isNotNull())
    df = c.join(acq, c.name == acq.company_name, "left")
    return df.select(
        "permalink", F.col("name").alias("company_name"), "acquired_at",
        _days("last_funding_at", "first_funding_at").alias("first_to_last_fund_days"),
        _days("acquired_at", "last_funding_at").alias("last_to_acq_days"),
        _days("acquired_at", "founded_at").alias("found_to_acq_days"),
        _days("acquired_at", "first_funding_at").alias("first_fund_to_acq_days"),
        _days("first_funding_at", "founded_at").alias("found_to_fund_days"))


def company_lifecycle_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-day spans between founding, funding and acquisition dates."""
    t = read_company_inputs(spark, data_dir)
    return lifecycle_spans(t["companies"], t["acquisitions"])


COMPANY_LIFECYCLE_SPANS_SQL = """
WITH a AS (SELECT company_name, MIN(acquired_at) AS acquired_at FROM acquisitions
           WHERE acquired_at IS NOT NULL GROUP BY 1)
SELECT permalink, name AS company_name, a.acquired_at,
       CAST(last_funding_at - first_funding_at AS INTEGER) AS first_to_last_fund_days,
       CAST(a.acquired_at - last_funding_at AS INTEGER) AS last_to_acq_days,
       CAST(a.acquired_at - founded_at AS INTEGER) AS found_to_acq_days,
       CAST(a.acquired_at - first_funding_at AS INTEGER) AS first_fund_to_acq_days,
       CAST(first_funding_at - founded_at AS INTEGER) AS found_to_fund_days
FROM companies c LEFT JOIN a ON a.company_name = c.name WHERE c.name IS NOT NULL
"""


def active_investor_profile(spark: SparkSession, data_dir: str, min_rows: int = 100) -> DataFrame:
    """Investors with more than ``min_rows`` investments and their round sizes."""
    inv = read_table(spark, data_dir, "investments").distinct().where(F.col("investor_name").isNotNull())
    return inv.groupBy("investor_name").agg(
        F.count(F.lit(1)).alias("investments"), F.count_distinct("company_name").alias("companies"),
        (F.avg("raised_amount_usd") / 1e6).alias("mean_raised_musd"),
        F.min("funded_at").alias("first_funded"), F.max("funded_at").alias("last_funded"),
    ).where(F.col("investments") > min_rows)


ACTIVE_INVESTOR_PROFILE_SQL = """
WITH i AS (SELECT DISTINCT * FROM investments)
SELECT investor_name, COUNT(*) AS investments, COUNT(DISTINCT company_name) AS companies,
       AVG(raised_amount_usd) / 1000000 AS mean_raised_musd, MIN(funded_at) AS first_funded,
       MAX(funded_at) AS last_funded
FROM i WHERE investor_name IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 100
"""


def investor_round_scores(investments: DataFrame) -> DataFrame:
    """Mean investor standing and investor count per company round.

    The running amount per investor is computed on (investor, date) totals,
    so an investor with a huge share of rows is a window over its distinct
    dates only; the rows then pick up their date's running amount by join.
    Amounts are added up as given, so that equal totals share a rank.
    """
    inv = (investments.distinct()
           .where(F.col("company_name").isNotNull() & F.col("funded_at").isNotNull())
           .withColumnRenamed("raised_amount_usd", "amount"))
    per_day = inv.groupBy("investor_name", "funded_at").agg(F.sum("amount").alias("_day_amt"))
    w = Window.partitionBy("investor_name").orderBy("funded_at").rowsBetween(Window.unboundedPreceding, 0)
    per_day = per_day.withColumn("_cum", F.sum("_day_amt").over(w)).drop("_day_amt")
    inv = inv.join(per_day, ["investor_name", "funded_at"], "left") \
        .withColumn("cum_amt", F.when(F.col("amount").isNotNull(), F.col("_cum")))
    inv = average_rank_pct(inv, "cum_amt", "pct")
    rounds = inv.select("company_name", "funded_at").distinct()
    rounds = rounds.withColumn("round", F.dense_rank().over(
        Window.partitionBy("company_name").orderBy("funded_at")).cast("int"))
    return (inv.join(rounds, ["company_name", "funded_at"])
            .groupBy("company_name", "round")
            .agg(F.bround(F.avg("pct"), 3).alias("invscore"), F.count(F.lit(1)).alias("invct")))


def investor_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Investor standing score and investor count per company funding round."""
    return investor_round_scores(read_table(spark, data_dir, "investments"))


INVESTOR_SCORES_SQL = """
WITH i AS (SELECT DISTINCT * FROM investments),
j AS (SELECT *, raised_amount_usd AS amount FROM i
      WHERE company_name IS NOT NULL AND funded_at IS NOT NULL),
c AS (SELECT *, CASE WHEN amount IS NOT NULL THEN SUM(amount) OVER (PARTITION BY investor_name ORDER BY funded_at
             RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) END AS cum_amt FROM j),
r AS (SELECT *, CASE WHEN cum_amt IS NOT NULL THEN
             (RANK() OVER (ORDER BY cum_amt) + (COUNT(*) OVER (PARTITION BY cum_amt) - 1) / 2.0)
             / (SELECT COUNT(cum_amt) FROM c) END AS pct
      FROM c),
rr AS (SELECT *, DENSE_RANK() OVER (PARTITION BY company_name ORDER BY funded_at) AS round FROM r)
SELECT company_name, CAST(round AS INTEGER) AS round, round_even(AVG(pct), 3) AS invscore, COUNT(*) AS invct
FROM rr GROUP BY company_name, round
"""


def round_sequence_long(rounds: DataFrame, max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """Numbered rounds per company: (company_name, n, rdamt, rddt, rddt_diff)."""
    r = (rounds.distinct()
         .where(F.col("company_name").isNotNull() & F.col("funded_at").isNotNull()))
    w = Window.partitionBy("company_name").orderBy("funded_at", "round_id")
    r = r.withColumn("n", F.row_number().over(w)).withColumn(
        "rddt_diff", F.datediff("funded_at", F.lag("funded_at").over(w)).cast("int"))
    return r.where(F.col("n") <= max_rounds).select(
        "company_name", F.col("n").cast("int").alias("n"),
        (F.col("raised_amount_usd") / 1e6).alias("rdamt"), F.col("funded_at").alias("rddt"), "rddt_diff")


def spread_rounds(long: DataFrame, max_rounds: int = MAX_ROUNDS) -> DataFrame:
    ns = list(range(1, max_rounds + 1))
    wide = long.groupBy("company_name").pivot("n", ns).agg(
        F.first("rdamt").alias("rdamt"), F.first("rddt").alias("rddt"),
        F.first("rddt_diff").alias("rddt_diff"))
    cols = [F.col(f"{n}_{kind}").alias(f"{kind}_{n}") for kind in ("rdamt", "rddt", "rddt_diff")
            for n in ns]
    return wide.select("company_name", *cols)


def round_sequence_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fourteen numbered amount, date and gap columns per company."""
    return spread_rounds(round_sequence_long(read_table(spark, data_dir, "funding_rounds")))


def _wide_sql() -> str:
    cols = []
    for kind, src in (("rdamt", "rdamt"), ("rddt", "funded_at"), ("rddt_diff", "diff")):
        for n in range(1, 15):
            cols.append(f"MAX(CASE WHEN n = {n} THEN {src} END) AS {kind}_{n}")
    return f"""
WITH r AS (SELECT DISTINCT * FROM funding_rounds WHERE company_name IS NOT NULL AND funded_at IS NOT NULL),
s AS (SELECT company_name, funded_at, raised_amount_usd / 1000000 AS rdamt,
             ROW_NUMBER() OVER (PARTITION BY company_name ORDER BY funded_at, round_id) AS n,
             CAST(funded_at - LAG(funded_at) OVER (PARTITION BY company_name ORDER BY funded_at, round_id)
                  AS INTEGER) AS diff
      FROM r)
SELECT company_name, {', '.join(cols)} FROM s WHERE n <= 14 GROUP BY company_name
"""


ROUND_SEQUENCE_WIDE_SQL = _wide_sql()


def round_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per round number: companies, mean amount and median gap (zeros missing)."""
    long = round_sequence_long(read_table(spark, data_dir, "funding_rounds"))
    amt = F.when(F.col("rdamt") != 0, F.col("rdamt"))
    gap = F.when(F.col("rddt_diff") != 0, F.col("rddt_diff"))
    stats = long.groupBy(F.col("n").alias("round")).agg(
        F.count(F.lit(1)).alias("companies"), F.count(amt).alias("amount_n"),
        F.avg(amt).alias("mean_amount"), F.count(gap).alias("gap_n"))
    med = exact_quantiles(long.select(F.col("n").alias("round"), gap.alias("g")), ["round"], "g",
                          {"median_gap_days": 0.5}).drop("n")
    return stats.join(med, "round", "left").select(
        F.col("round").cast("int"), "companies", "amount_n", "mean_amount", "gap_n", "median_gap_days")


ROUND_PROFILE_SQL = """
WITH r AS (SELECT DISTINCT * FROM funding_rounds WHERE company_name IS NOT NULL AND funded_at IS NOT NULL),
s AS (SELECT raised_amount_usd / 1000000 AS rdamt,
             ROW_NUMBER() OVER (PARTITION BY company_name ORDER BY funded_at, round_id) AS n,
             funded_at - LAG(funded_at) OVER (PARTITION BY company_name ORDER BY funded_at, round_id) AS diff
      FROM r)
SELECT CAST(n AS INTEGER) AS round, COUNT(*) AS companies,
       COUNT(CASE WHEN rdamt <> 0 THEN rdamt END) AS amount_n, AVG(CASE WHEN rdamt <> 0 THEN rdamt END) AS mean_amount,
       COUNT(CASE WHEN diff <> 0 THEN diff END) AS gap_n,
       CAST(quantile_cont(CASE WHEN diff <> 0 THEN diff END, 0.5) AS DOUBLE) AS median_gap_days
FROM s WHERE n <= 14 GROUP BY n
"""

IDENTITY = [("permalink", "company_permalink"), ("name", "company_name"),
            ("category_code", "company_category_code"), ("country_code", "company_country_code"),
            ("state_code", "company_state_code"), ("region", "company_region"),
            ("city", "company_city"), ("status", "status")]


def merged_companies(companies: DataFrame, acquisitions: DataFrame) -> DataFrame:
    """Profiles and acquisitions that agree in all shared columns as one row, and one row per company name."""
    c = companies.where(F.col("name").isNotNull()).select(
        *[p[0] for p in IDENTITY], "funding_rounds", "founded_at", "first_funding_at", "last_funding_at")
    a = acquisitions.where(F.col("company_name").isNotNull()).select(
        *[p[1] for p in IDENTITY[:-1]], F.lit("acquired").alias("status"), "acquired_at")
    merged = null_safe_full_join(c, a, IDENTITY, [p[0] for p in IDENTITY])
    return first_per_key(merged, ["name"], [
        F.col("permalink").asc_nulls_last(), F.col("acquired_at").asc_nulls_last(),
        F.col("status").asc_nulls_last(), F.col("category_code").asc_nulls_last(),
        F.col("region").asc_nulls_last(), F.col("city").asc_nulls_last(),
        F.col("funding_rounds").asc_nulls_last(), F.col("founded_at").asc_nulls_last(),
        F.col("first_funding_at").asc_nulls_last(), F.col("last_funding_at").asc_nulls_last()])


def company_features(companies: DataFrame, acquisitions: DataFrame, rounds: DataFrame,
                     max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """One feature row per company name for status modelling."""
    merged = merged_companies(companies, acquisitions)
    r = rounds.distinct().where(F.col("company_name").isNotNull())
    w = Window.partitionBy("company_name").orderBy(F.col("funded_at").asc_nulls_last(), "round_id")
    totals = (r.withColumn("_n", F.row_number().over(w)).where(F.col("_n") <= max_rounds)
              .groupBy("company_name").agg((F.sum("raised_amount_usd") / 1e6).alias("_total")))
    df = merged.join(totals, merged.name == totals.company_name, "left").drop("company_name")
    df = df.withColumn("funding_rounds", F.coalesce("funding_rounds", F.lit(0)).cast("int")) \
        .withColumn("funding_total_usd", F.coalesce("_total", F.lit(0.0)))
    span = F.datediff("first_funding_at", "founded_at")
    med = exact_quantiles(df.select(span.alias("s")), [], "s", {"m": 0.5}).first()["m"]
    df = df.withColumn("found_to_fund_days", F.when(F.col("funding_rounds") == 0, F.lit(0.0))
                       .otherwise(F.coalesce(span.cast("double"), F.lit(med).cast("double"))))
    df = df.where(~((F.col("funding_rounds") >= 1) & (F.col("funding_total_usd") == 0)))
    df = dense_codes(df, "category_code", "category_code_n")
    df = dense_codes(df, "region", "region_code")
    return df.select(
        F.col("name").alias("company_name"), "permalink", "status", "funding_rounds", "funding_total_usd",
        F.datediff("last_funding_at", "first_funding_at").cast("int").alias("first_to_last_fund_days"),
        F.datediff("acquired_at", "last_funding_at").cast("int").alias("last_to_acq_days"),
        "found_to_fund_days", F.col("category_code_n").alias("category_code"), "region_code")


def company_features_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merged company profile, acquisition and funding features, one row per name."""
    t = read_company_inputs(spark, data_dir)
    return company_features(t["companies"], t["acquisitions"], t["funding_rounds"])


def write_company_features(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Build the company feature table and write it as CSV with a header."""
    company_features_build(spark, data_dir).write.mode("overwrite").option("header", True).csv(out_dir)


COMPANY_FEATURES_BUILD_SQL = """
WITH c AS (SELECT permalink, name, category_code, country_code, state_code, region, city, status,
                  funding_rounds, founded_at, first_funding_at, last_funding_at FROM companies WHERE name IS NOT NULL),
a AS (SELECT company_permalink, company_name, company_category_code, company_country_code, company_state_code,
             company_region, company_city, 'acquired' AS status, acquired_at FROM acquisitions WHERE company_name IS NOT NULL),
m AS (SELECT COALESCE(c.permalink, a.company_permalink) AS permalink, COALESCE(c.name, a.company_name) AS name,
             COALESCE(c.category_code, a.company_category_code) AS category_code,
             COALESCE(c.region, a.company_region) AS region, COALESCE(c.city, a.company_city) AS city,
             COALESCE(c.status, a.status) AS status, c.funding_rounds, c.founded_at, c.first_funding_at,
             c.last_funding_at, a.acquired_at
      FROM c FULL OUTER JOIN a ON c.permalink IS NOT DISTINCT FROM a.company_permalink
        AND c.name IS NOT DISTINCT FROM a.company_name AND c.category_code IS NOT DISTINCT FROM a.company_category_code
        AND c.country_code IS NOT DISTINCT FROM a.company_country_code AND c.state_code IS NOT DISTINCT FROM a.company_state_code
        AND c.region IS NOT DISTINCT FROM a.company_region AND c.city IS NOT DISTINCT FROM a.company_city
        AND c.status IS NOT DISTINCT FROM a.status),
d AS (SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY name ORDER BY permalink NULLS LAST,
        acquired_at NULLS LAST, status NULLS LAST, category_code NULLS LAST, region NULLS LAST, city NULLS LAST,
        funding_rounds NULLS LAST, founded_at NULLS LAST, first_funding_at NULLS LAST, last_funding_at NULLS LAST) AS rn
      FROM m) WHERE rn = 1),
r AS (SELECT DISTINCT * FROM funding_rounds WHERE company_name IS NOT NULL),
t AS (SELECT company_name, SUM(raised_amount_usd) / 1000000 AS total FROM
        (SELECT *, ROW_NUMBER() OVER (PARTITION BY company_name ORDER BY funded_at NULLS LAST, round_id) AS n FROM r)
      WHERE n <= 14 GROUP BY 1),
e AS (SELECT d.*, CAST(COALESCE(d.funding_rounds, 0) AS INTEGER) AS fr, COALESCE(t.total, 0.0) AS ftot
      FROM d LEFT JOIN t ON t.company_name = d.name),
med AS (SELECT quantile_cont(first_funding_at - founded_at, 0.5) AS m FROM e),
f AS (SELECT e.*, CASE WHEN fr = 0 THEN 0.0 ELSE COALESCE(CAST(first_funding_at - founded_at AS DOUBLE), med.m) END AS fff
      FROM e, med WHERE NOT (fr >= 1 AND ftot = 0)),
cc AS (SELECT category_code, CAST(ROW_NUMBER() OVER (ORDER BY category_code) - 1 AS INTEGER) AS code
       FROM (SELECT DISTINCT category_code FROM f WHERE category_code IS NOT NULL)),
rc AS (SELECT region, CAST(ROW_NUMBER() OVER (ORDER BY region) - 1 AS INTEGER) AS code
       FROM (SELECT DISTINCT region FROM f WHERE region IS NOT NULL))
SELECT f.name AS company_name, f.permalink, f.status, f.fr AS funding_rounds, f.ftot AS funding_total_usd,
       CAST(last_funding_at - first_funding_at AS INTEGER) AS first_to_last_fund_days,
       CAST(acquired_at - last_funding_at AS INTEGER) AS last_to_acq_days, f.fff AS found_to_fund_days,
       COALESCE(cc.code, -1) AS category_code, COALESCE(rc.code, -1) AS region_code
FROM f LEFT JOIN cc ON cc.category_code = f.category_code LEFT JOIN rc ON rc.region = f.region
"""

