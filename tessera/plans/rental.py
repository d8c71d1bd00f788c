"""Rental-property panel jobs: build the monthly panel, model returns, compare.

Inputs: ``region_months`` (wide monthly metric rows per region, one row per
region and metric file), ``mortgage_rates`` (daily readings),
``county_taxes`` (per-state county tax sheets stacked) and
``state_insurance`` (monthly premium per state).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.dates import business_month_end, month_column_date
from tessera.functions.distributions import normal_two_sided_p, normal_upper_tail_sql
from tessera.operators.cashflow import balance_after, level_payment, running_irr
from tessera.operators.profile import bin_index
from tessera.sources.tables import read_table

VALUE, RENT, PTR = "neighborhood_value_sfr", "neighborhood_rent_sfr", "neighborhood_price_to_rent"
ATTRS = ["RegionName", "City", "State", "Metro", "CountyName", "SizeRank"]


def month_columns(df: DataFrame, first: str | None = None) -> list[str]:
    """The ``mYYYY_MM`` columns, optionally from month ``first`` (YYYY-MM) on."""
    cols = [c for c in df.columns if len(c) == 8 and c.startswith("m") and c[5] == "_"]
    if first:
        key = "m" + first.replace("-", "_")
        cols = [c for c in cols if c >= key]
    return cols


def _month_of(col: str) -> dt.date:
    return dt.date(int(col[1:5]), int(col[6:8]), 1)


def metric_long(region_months: DataFrame, first_month: str | None = None) -> DataFrame:
    """One row per (region, metric, month) with a value.

    The month of each column is known when the plan is built, so every
    cell is emitted with a literal date: no per-row parsing.  Exact copies
    of a region's metric row give identical cells; callers aggregate them.
    """
    cols = month_columns(region_months, first_month)
    months = F.array(*[F.lit(_month_of(c)) for c in cols])
    long = region_months.select("RegionID", *ATTRS, "metric",
                                F.posexplode(F.array(*[F.col(c) for c in cols])).alias("_i", "v"))
    return long.where(F.col("v").isNotNull()).select(
        "RegionID", *ATTRS, "metric", months[F.col("_i")].alias("month"), "v")


def clean_county_taxes(taxes: DataFrame) -> DataFrame:
    """Stacked tax sheets without preamble rows, names in the panel spelling."""
    name = F.trim(F.split(F.col("CountyName"), ",").getItem(0))
    name = F.replace(F.replace(name, F.lit("St."), F.lit("Saint")), F.lit("city"), F.lit("City"))
    return taxes.where(F.col("CountyName").isNotNull()).select(
        "State", "county_fip", name.alias("CountyName"), "avg_home_val", "avg_re_tax",
        (F.col("county_avg") / 1000.0).alias("tax_rate"))


def county_tax_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean county tax table with names conformed to the panel."""
    return clean_county_taxes(read_table(spark, data_dir, "county_taxes"))


COUNTY_TAX_SHEETS_SQL = """
SELECT State, county_fip,
       replace(replace(trim(split_part(CountyName, ',', 1)), 'St.', 'Saint'), 'city', 'City') AS CountyName,
       avg_home_val, avg_re_tax, county_avg / 1000 AS tax_rate
FROM county_taxes WHERE CountyName IS NOT NULL
"""


def daily_rates(rates: DataFrame) -> DataFrame:
    """Mean of the non-NULL readings per day as a fraction, and their count."""
    return rates.groupBy("Date").agg(
        (F.avg("MortgageRateConventionalFixed") / 100.0).alias("rate"),
        F.count("MortgageRateConventionalFixed").alias("readings"))


def mortgage_rate_month_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate on each business month end, carried forward from earlier days.

    The daily table is bounded by the calendar (one row per day), so the
    carry-forward runs as one ordered window over it.
    """
    rates = read_table(spark, data_dir, "mortgage_rates")
    daily = daily_rates(rates)
    span = rates.agg(F.trunc(F.min("Date"), "month").alias("lo"),
                     F.trunc(F.max("Date"), "month").alias("hi"))
    months = span.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("m"))
    ends = months.select(business_month_end(F.col("m")).alias("month_end"))
    known = daily.where(F.col("rate").isNotNull()).select(F.col("Date").alias("d"), "rate")
    events = ends.select(F.col("month_end").alias("d"), F.lit(None).cast("double").alias("rate"),
                         F.lit(1).alias("_end")) \
        .unionByName(known.withColumn("_end", F.lit(0)))
    w = Window.orderBy("d", "_end").rowsBetween(Window.unboundedPreceding, 0)
    carried = events.withColumn("_rate", F.last("rate", ignorenulls=True).over(w)) \
        .where(F.col("_end") == 1).select(F.col("d").alias("month_end"), "_rate")
    return (carried.join(daily.select(F.col("Date").alias("month_end"), "readings"), "month_end", "left")
            .select("month_end", F.col("_rate").alias("rate"),
                    F.coalesce("readings", F.lit(0)).cast("long").alias("readings")))


MORTGAGE_RATE_MONTH_END_SQL = """
WITH d AS (SELECT "Date" AS d, AVG(MortgageRateConventionalFixed) / 100 AS rate,
                  COUNT(MortgageRateConventionalFixed) AS readings FROM mortgage_rates GROUP BY 1),
m AS (SELECT UNNEST(generate_series(date_trunc('month', MIN("Date")), date_trunc('month', MAX("Date")),
                                    INTERVAL 1 MONTH)) AS m FROM mortgage_rates),
e AS (SELECT CAST(CASE dayofweek(last_day(m)) WHEN 6 THEN last_day(m) - 1 WHEN 0 THEN last_day(m) - 2
                  ELSE last_day(m) END AS DATE) AS month_end FROM m)
SELECT e.month_end,
       (SELECT rate FROM d WHERE d.d <= e.month_end AND rate IS NOT NULL ORDER BY d.d DESC LIMIT 1) AS rate,
       CAST(COALESCE((SELECT readings FROM d WHERE d.d = e.month_end), 0) AS BIGINT) AS readings
FROM e
"""


def region_month_snapshot(spark: SparkSession, data_dir: str, month: str = "2019-05") -> DataFrame:
    """Every metric's value for one month, one row per region."""
    rm = read_table(spark, data_dir, "region_months")
    col = F.col("m" + month.replace("-", "_"))
    return rm.groupBy("RegionID").agg(
        F.max("RegionName").alias("RegionName"), F.max("State").alias("State"),
        F.max("CountyName").alias("CountyName"), F.max("SizeRank").alias("SizeRank"),
        *[F.max(F.when(F.col("metric") == m, col)).alias(name)
          for m, name in ((VALUE, "home_value"), (RENT, "rent"), (PTR, "price_to_rent"))])


REGION_MONTH_SNAPSHOT_SQL = f"""
SELECT RegionID, MAX(RegionName) AS RegionName, MAX(State) AS State, MAX(CountyName) AS CountyName,
       MAX(SizeRank) AS SizeRank,
       MAX(CASE WHEN metric = '{VALUE}' THEN m2019_05 END) AS home_value,
       MAX(CASE WHEN metric = '{RENT}' THEN m2019_05 END) AS rent,
       MAX(CASE WHEN metric = '{PTR}' THEN m2019_05 END) AS price_to_rent
FROM region_months GROUP BY RegionID
"""


def taxed_months(region_months: DataFrame, rates: DataFrame, taxes: DataFrame,
                 first_month: str = "2011-10") -> DataFrame:
    """Monthly row per region: value, rent, mortgage rate and county tax.

    The long cells are hash-partitioned by region once; every later step
    (month aggregation, fills, counts, lags) works inside that partitioning.
    Rates, tax sheets, insurance and the per-(state, date) mean value are
    bounded tables (days, counties, states x dates) joined as broadcasts, so
    the region partitioning is never shuffled again.
    """
    long = metric_long(region_months, first_month) \
        .repartition("RegionID")
    panel = long.groupBy("RegionID", "month").agg(
        F.max("RegionName").alias("RegionName"), F.max("State").alias("State"),
        F.max("CountyName").alias("CountyName"),
        F.max(F.when(F.col("metric") == VALUE, F.col("v"))).alias("value"),
        F.max(F.when(F.col("metric") == RENT, F.col("v"))).alias("rent"))
    by_region = Window.partitionBy("RegionID").orderBy("month")
    carry = by_region.rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy("RegionID")
    panel = (panel.withColumn("value", F.last("value", ignorenulls=True).over(carry))
             .withColumn("rent", F.last("rent", ignorenulls=True).over(carry))
             .withColumn("RegionName", F.max("RegionName").over(whole))
             .withColumn("value_count", F.count("value").over(whole).cast("int"))
             .withColumn("rent_count", F.count("rent").over(whole).cast("int")))
    panel = panel.where((F.col("value_count") > 0) & (F.col("rent_count") > 0)
                        & F.col("value").isNotNull() & F.col("rent").isNotNull()
                        & F.col("RegionName").isNotNull())
    panel = panel.withColumn("date", business_month_end(F.col("month")))
    day_rates = daily_rates(rates).where(F.col("rate").isNotNull()) \
        .select(F.col("Date").alias("date"), F.col("rate").alias("mort_rate"))
    # one row per county: repeated sheet rows must not repeat panel rows
    tax = clean_county_taxes(taxes).groupBy("State", "CountyName").agg(F.avg("tax_rate").alias("county_avg"))
    return panel.join(F.broadcast(day_rates), "date").join(F.broadcast(tax), ["State", "CountyName"])


def build_panel(region_months: DataFrame, rates: DataFrame, taxes: DataFrame,
                insurance: DataFrame, first_month: str = "2011-10") -> DataFrame:
    """Monthly panel row per region: value, rent, rate, tax and insurance."""
    ins = insurance.select("State", "monthly_insurance")
    panel = taxed_months(region_months, rates, taxes, first_month).join(F.broadcast(ins), "State")
    state_means = panel.groupBy("State", "date").agg(F.avg("value").alias("_state_mean"))
    panel = panel.join(F.broadcast(state_means), ["State", "date"])
    region_dates = Window.partitionBy("RegionID").orderBy("date")
    last_value = F.last("value").over(region_dates.rowsBetween(Window.unboundedPreceding,
                                                                Window.unboundedFollowing))
    panel = (panel.withColumn("size_adj_pct", F.col("value") / F.col("_state_mean"))
             .withColumn("time_adj_pct", F.col("value") / last_value)
             .withColumn("adj_mo_ins", -F.col("monthly_insurance") * F.col("size_adj_pct")
                         * F.col("time_adj_pct"))
             .withColumn("value_pct_chg", F.col("value") / F.lag("value").over(region_dates) - 1.0)
             .withColumn("price_to_rent", F.col("value") / F.col("rent")))
    return panel.select(
        "RegionID", "date", "RegionName", "State", "CountyName", "value", "rent", "value_count",
        "rent_count", "mort_rate", "county_avg", "monthly_insurance", "size_adj_pct", "time_adj_pct",
        "adj_mo_ins", "value_pct_chg", "price_to_rent")


def read_panel_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, ...]:
    return tuple(read_table(spark, data_dir, n) for n in
                 ("region_months", "mortgage_rates", "county_taxes", "state_insurance"))


def rental_panel_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly rental panel, one row per region and business month end."""
    return build_panel(*read_panel_inputs(spark, data_dir))


def insurance_gaps(months: DataFrame, insurance: DataFrame) -> DataFrame:
    """Regions in states without a premium: the panel loses those whose state isn't listed at all."""
    listed = insurance.select("State", "monthly_insurance", F.lit(True).alias("listed"))
    missing = months.join(F.broadcast(listed), "State", "left").where("monthly_insurance IS NULL")
    regions = missing.groupBy("RegionID").agg(
        F.max("State").alias("State"), F.max("RegionName").alias("RegionName"), F.count("*").alias("months"),
        F.max("listed").isNull().alias("dropped"))
    return regions.select("State", F.when(F.col("dropped"), "no_row").otherwise("no_premium").alias("reason"),
                          "RegionID", "RegionName", "months", "dropped")


def state_insurance_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """States of the panel without an insurance premium, and the regions they drop."""
    region_months, rates, taxes, insurance = read_panel_inputs(spark, data_dir)
    return insurance_gaps(taxed_months(region_months, rates, taxes), insurance)


def write_panel(df: DataFrame, out_dir: str) -> None:
    """Write a panel stage as CSV files with a header."""
    df.write.mode("overwrite").option("header", True).csv(out_dir)


def _long_sql() -> str:
    months = []
    y, m = 2011, 10
    while (y, m) <= (2019, 5):
        months.append(f"m{y}_{m:02d}")
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    cols = ", ".join(months)
    return f"""
SELECT RegionID, RegionName, State, CountyName, metric,
       CAST(strptime(replace(substr(col, 2), '_', '-') || '-01', '%Y-%m-%d') AS DATE) AS month, v
FROM (SELECT DISTINCT * FROM region_months)
UNPIVOT (v FOR col IN ({cols}))
"""


TAXED_MONTHS_SQL = f"""
l AS ({_long_sql()}),
p AS (SELECT RegionID, month, MAX(RegionName) AS RegionName, MAX(State) AS State, MAX(CountyName) AS CountyName,
             MAX(CASE WHEN metric = '{VALUE}' THEN v END) AS value, MAX(CASE WHEN metric = '{RENT}' THEN v END) AS rent
      FROM l GROUP BY 1, 2),
f AS (SELECT RegionID, month, State, CountyName, MAX(RegionName) OVER (PARTITION BY RegionID) AS RegionName,
             LAST_VALUE(value IGNORE NULLS) OVER (PARTITION BY RegionID ORDER BY month
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS value,
             LAST_VALUE(rent IGNORE NULLS) OVER (PARTITION BY RegionID ORDER BY month
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS rent
      FROM p),
c AS (SELECT *, CAST(COUNT(value) OVER (PARTITION BY RegionID) AS INTEGER) AS value_count,
             CAST(COUNT(rent) OVER (PARTITION BY RegionID) AS INTEGER) AS rent_count FROM f),
k AS (SELECT *, CAST(CASE dayofweek(last_day(month)) WHEN 6 THEN last_day(month) - 1
                  WHEN 0 THEN last_day(month) - 2 ELSE last_day(month) END AS DATE) AS date
      FROM c WHERE value_count > 0 AND rent_count > 0 AND value IS NOT NULL AND rent IS NOT NULL
        AND RegionName IS NOT NULL),
r AS (SELECT "Date" AS date, AVG(MortgageRateConventionalFixed) / 100 AS mort_rate FROM mortgage_rates
      GROUP BY 1 HAVING COUNT(MortgageRateConventionalFixed) > 0),
t AS (SELECT State, replace(replace(trim(split_part(CountyName, ',', 1)), 'St.', 'Saint'), 'city', 'City') AS CountyName,
             AVG(county_avg / 1000) AS county_avg FROM county_taxes WHERE CountyName IS NOT NULL GROUP BY 1, 2),
x AS (SELECT k.*, r.mort_rate, t.county_avg FROM k JOIN r USING (date)
      JOIN t ON t.State = k.State AND t.CountyName = k.CountyName)
"""

STATE_INSURANCE_GAPS_SQL = f"""
WITH {TAXED_MONTHS_SQL}
SELECT x.State, CASE WHEN i.State IS NULL THEN 'no_row' ELSE 'no_premium' END AS reason, RegionID, RegionName,
       COUNT(*) AS months, i.State IS NULL AS dropped
FROM x LEFT JOIN state_insurance i ON i.State = x.State WHERE i.monthly_insurance IS NULL GROUP BY ALL
"""

RENTAL_PANEL_BUILD_SQL = f"""
WITH {TAXED_MONTHS_SQL},
j AS (SELECT x.*, i.monthly_insurance FROM x JOIN state_insurance i ON i.State = x.State),
a AS (SELECT *, value / AVG(value) OVER (PARTITION BY State, date) AS size_adj_pct,
             value / LAST_VALUE(value) OVER (PARTITION BY RegionID ORDER BY date
                 ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS time_adj_pct,
             value / LAG(value) OVER (PARTITION BY RegionID ORDER BY date) - 1 AS value_pct_chg
      FROM j)
SELECT RegionID, date, RegionName, State, CountyName, value, rent, value_count, rent_count, mort_rate,
       county_avg, monthly_insurance, size_adj_pct, time_adj_pct,
       -monthly_insurance * size_adj_pct * time_adj_pct AS adj_mo_ins, value_pct_chg, value / rent AS price_to_rent
FROM a
"""


def returns_model(panel: DataFrame, purchase_date: str = "2019-05-31", full_months: int = 92,
                  down: float = 0.2, years: int = 30, deprec_months: int = 330,
                  vacancy: float = 1.0 / 12.0, mgmt: float = 0.08, upkeep: float = 250.0,
                  sale_cost: float = 0.06, tax_share: float = 0.25) -> DataFrame:
    """Amortize a purchase on each complete region and derive monthly returns.

    Everything is a closed-form column expression of the period number, so
    the loan schedule needs no recursion: one window per region anchors the
    purchase price and rate on the purchase row.
    """
    pdate = dt.date.fromisoformat(purchase_date)
    held = panel.where((F.col("value_count") == full_months) & (F.col("rent_count") == full_months)
                       & (F.col("date") >= F.lit(pdate)))
    w = Window.partitionBy("RegionID").orderBy("date")
    first = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    df = (held.withColumn("period", F.row_number().over(w).cast("int"))
          .withColumn("_first_date", F.first("date").over(first))
          .withColumn("P", F.first("value").over(first))
          .withColumn("r", F.first("mort_rate").over(first) / 12.0)
          .where(F.col("_first_date") == F.lit(pdate)))
    loan = (1.0 - down) * F.col("P")
    n = years * 12
    df = df.withColumn("_L", loan).withColumn("_pmt", level_payment(F.col("_L"), F.col("r"), n))
    bal = balance_after(F.col("_L"), F.col("r"), F.col("_pmt"), F.col("period"))
    prev = balance_after(F.col("_L"), F.col("r"), F.col("_pmt"), F.col("period") - 1)
    df = df.withColumn("mort_balance", bal).withColumn("_prev_bal", prev)
    paid_off = F.col("period") > n
    df = df.withColumn("int_pmt", F.when(paid_off, 0.0).otherwise(-F.col("r") * F.col("_prev_bal")))
    df = df.withColumn("prin_pmt", F.when(paid_off, 0.0).otherwise(F.col("_pmt") - F.col("int_pmt")))
    df = df.withColumn("cum_deprec", F.greatest(-F.col("P"), -F.col("P") * F.col("period") / deprec_months))
    df = df.withColumn("book_value", F.col("P") + F.col("cum_deprec"))
    gross_rent = (1.0 - vacancy) * F.col("rent")
    df = df.withColumn("net_cf", gross_rent + F.col("int_pmt") + F.col("adj_mo_ins") - mgmt * gross_rent
                       - upkeep * F.col("size_adj_pct") - (1.0 - down) * F.col("value") * F.col("county_avg") / 12.0)
    gross = (1.0 - sale_cost) * F.col("value")
    gain = gross - F.col("book_value")
    recap = F.when(gain > 0, tax_share * F.col("cum_deprec")).otherwise(0.0)
    df = df.withColumn("after_tax_proceeds", gross - F.col("mort_balance") - tax_share * (gain + recap))
    df = df.withColumn("cfs_plus_sale", F.col("after_tax_proceeds") + F.col("net_cf"))
    return df.select("RegionID", "date", "period", "prin_pmt", "int_pmt", "mort_balance", "cum_deprec",
                     "book_value", "net_cf", "after_tax_proceeds", "cfs_plus_sale", "State", "P",
                     "value", "rent", "price_to_rent", "county_avg", "monthly_insurance")


RETURN_COLUMNS = ["RegionID", "date", "period", "prin_pmt", "int_pmt", "mort_balance", "cum_deprec",
                  "book_value", "net_cf", "after_tax_proceeds", "cfs_plus_sale"]


def rental_returns_model(spark: SparkSession, data_dir: str, purchase_date: str = "2019-05-31") -> DataFrame:
    """Loan schedule, depreciation, net cash flow and sale proceeds per region-month."""
    panel = rental_panel_build(spark, data_dir)
    return returns_model(panel, purchase_date).select(*RETURN_COLUMNS)


def rental_shortlist(spark: SparkSession, data_dir: str, max_value: float = 500_000.0, skip: int = 0,
                     take: int = 10) -> DataFrame:
    """Per state, the affordable regions with the highest cash flow in the first month."""
    panel = rental_panel_build(spark, data_dir)
    rows = returns_model(panel).where(
        (F.col("period") == 1) & F.col("net_cf").isNotNull() & (F.col("value") <= max_value)).join(
        panel.select("RegionID", "date", "RegionName"), ["RegionID", "date"])
    best = Window.partitionBy("State").orderBy(F.desc("net_cf"), "RegionID")
    return (rows.withColumn("rank", F.row_number().over(best)).where(F.col("rank").between(skip + 1, skip + take))
            .select("State", "rank", "RegionID", "RegionName", "value", "rent", "net_cf"))


def rental_running_irr(spark: SparkSession, data_dir: str, sale_month: int = 0,
                       purchase_date: str = "2019-05-31") -> DataFrame:
    """Monthly IRR for every holding length; a sale month ends the series."""
    model = returns_model(rental_panel_build(spark, data_dir), purchase_date)
    flows = model.withColumn("_f0", -0.2 * F.col("P"))
    if sale_month > 0:
        last = F.max("period").over(Window.partitionBy("RegionID"))
        flows = flows.withColumn("_last", last).where(
            (F.col("_last") >= sale_month) & (F.col("period") <= sale_month)) \
            .withColumn("_flow", F.when(F.col("period") == sale_month, F.col("cfs_plus_sale"))
                        .otherwise(F.col("net_cf")))
    else:
        flows = flows.withColumn("_flow", F.col("net_cf"))
    irr = running_irr(flows, "RegionID", "period", "_flow", "_f0", carry=["date"])
    return irr.select("RegionID", "date", "period", "cf_irr")


def state_cash_flow_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, spread and count of monthly net cash flow per state, ranked."""
    model = returns_model(rental_panel_build(spark, data_dir))
    s = model.where(F.col("net_cf").isNotNull()).groupBy("State").agg(
        F.count_distinct("RegionID").alias("regions"), F.count(F.lit(1)).alias("months"),
        F.avg("net_cf").alias("mean_net_cf"), F.stddev_samp("net_cf").alias("sd_net_cf"),
        F.min("net_cf").alias("min_net_cf"), F.max("net_cf").alias("max_net_cf"))
    # one row per state: a bounded table, ranked in one window
    return s.withColumn("rank", F.rank().over(Window.orderBy(F.desc("mean_net_cf"))).cast("int"))


def state_cash_flow_comparison(spark: SparkSession, data_dir: str, alpha: float = 0.01) -> DataFrame:
    """z test of mean net cash flow for every pair of states."""
    model = returns_model(rental_panel_build(spark, data_dir))
    s = model.where(F.col("net_cf").isNotNull()).groupBy("State").agg(
        F.count(F.lit(1)).alias("n"), F.avg("net_cf").alias("m"), F.var_samp("net_cf").alias("v")) \
        .where(F.col("n") >= 2)
    # one summary row per state; State is a 2-letter code, so this side holds
    # at most 26^2 rows and is safe to broadcast for the pair join
    a, b = s.alias("a"), F.broadcast(s.alias("b"))
    pairs = a.join(b, F.col("a.State") < F.col("b.State")).select(
        F.col("a.State").alias("state_a"), F.col("b.State").alias("state_b"),
        F.col("a.m").alias("mean_a"), F.col("b.m").alias("mean_b"),
        F.col("a.v").alias("va"), F.col("a.n").alias("na"), F.col("b.v").alias("vb"), F.col("b.n").alias("nb"))
    se = F.sqrt(F.col("va") / F.col("na") + F.col("vb") / F.col("nb"))
    pairs = pairs.withColumn("z", F.when(se > 0, (F.col("mean_a") - F.col("mean_b")) / se))
    pairs = pairs.withColumn("p_value", F.when(F.col("z").isNotNull(), normal_two_sided_p(F.col("z"))))
    pairs = pairs.withColumn("reject", F.coalesce(F.col("p_value") < alpha, F.lit(False)))
    # at most 26^2 states, so the pair table is bounded and one window gives the share
    share = F.avg(F.col("reject").cast("double")).over(Window.partitionBy())
    return pairs.select("state_a", "state_b", "mean_a", "mean_b", "z", "p_value", "reject",
                        share.alias("share_rejected"))


BAND_EDGES = [0, 100000, 200000, 300000, 500000, 1000000]


def value_band_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean price-to-rent per home-value band and date, with monthly changes."""
    panel = rental_panel_build(spark, data_dir)
    band = None
    for lo, hi in zip(BAND_EDGES, BAND_EDGES[1:] + [None]):
        cond = F.col("value") > lo if hi is None else (F.col("value") > lo) & (F.col("value") <= hi)
        label = "inf" if hi is None else str(hi)
        band = F.when(cond, label) if band is None else band.when(cond, label)
    s = panel.withColumn("band", band).where(F.col("band").isNotNull()).groupBy("band", "date").agg(
        F.count(F.lit(1)).alias("rows"), F.avg("price_to_rent").alias("mean_ptr"))
    w = Window.partitionBy("band").orderBy("date")
    s = s.withColumn("pct_chg", F.col("mean_ptr") / F.lag("mean_ptr").over(w) - 1.0)
    s = s.withColumn("cum_pct_chg", F.when(F.row_number().over(w) > 1, F.sum("pct_chg").over(
        w.rowsBetween(Window.unboundedPreceding, 0))))
    return s.select("band", "date", "rows", "mean_ptr", "pct_chg", "cum_pct_chg")


PANEL_MEASURES = ["value", "rent", "price_to_rent", "mort_rate", "county_avg", "adj_mo_ins"]


def pair_bins(df: DataFrame, measures: list[str], bins: int = 10) -> DataFrame:
    """2-D equal-width bin counts for every measure pair x < y (by name)."""
    from itertools import combinations
    pairs = list(combinations(sorted(measures), 2))
    structs = [F.struct(F.lit(x).alias("x"), F.lit(y).alias("y"),
                        F.col(x).cast("double").alias("xv"), F.col(y).cast("double").alias("yv"))
               for x, y in pairs]
    long = df.select(F.explode(F.array(*structs)).alias("p")).select("p.*") \
        .where(F.col("xv").isNotNull() & F.col("yv").isNotNull())
    rng = long.groupBy("x", "y").agg(F.min("xv").alias("xlo"), F.max("xv").alias("xhi"),
                                     F.min("yv").alias("ylo"), F.max("yv").alias("yhi"))

    def bin_of(v, lo, hi):
        return bin_index(F.col(v), F.col(lo), F.col(hi), F.lit(bins)) + 1

    return (long.join(F.broadcast(rng), ["x", "y"])
            .groupBy("x", "y", bin_of("xv", "xlo", "xhi").alias("x_bin"),
                     bin_of("yv", "ylo", "yhi").alias("y_bin"))
            .agg(F.count(F.lit(1)).alias("rows")))


def panel_pair_bins(spark: SparkSession, data_dir: str, bins: int = 10) -> DataFrame:
    """Scatter-matrix bin counts for every pair of panel measures."""
    return pair_bins(rental_panel_build(spark, data_dir), PANEL_MEASURES, bins)


def _returns_sql() -> str:
    return f"""
WITH panel AS ({RENTAL_PANEL_BUILD_SQL}),
b AS (SELECT RegionID, value AS P, mort_rate / 12 AS r FROM panel
      WHERE value_count = 92 AND rent_count = 92 AND date = DATE '2019-05-31'),
x AS (SELECT p.*, b.P, b.r, 0.8 * b.P AS L,
             -0.8 * b.P * b.r / (1 - POW(1 + b.r, -360)) AS pmt,
             ROW_NUMBER() OVER (PARTITION BY p.RegionID ORDER BY p.date) AS k
      FROM panel p JOIN b USING (RegionID)
      WHERE p.value_count = 92 AND p.rent_count = 92 AND p.date >= DATE '2019-05-31'),
y AS (SELECT *, GREATEST(0, L * POW(1 + r, k) + pmt * (POW(1 + r, k) - 1) / r) AS bal,
             GREATEST(0, L * POW(1 + r, k - 1) + pmt * (POW(1 + r, k - 1) - 1) / r) AS prev,
             GREATEST(-P, -P * k / 330) AS cum_deprec FROM x),
z AS (SELECT *, CASE WHEN k > 360 THEN 0 ELSE -r * prev END AS int_pmt, 11 * rent / 12 AS gr FROM y),
n AS (SELECT *, gr + int_pmt + adj_mo_ins - 0.08 * gr - 250 * size_adj_pct - 0.8 * value * county_avg / 12 AS net_cf,
             0.94 * value - (P + cum_deprec) AS gain FROM z)
SELECT RegionID, date, CAST(k AS INTEGER) AS period, CASE WHEN k > 360 THEN 0 ELSE pmt - int_pmt END AS prin_pmt,
       int_pmt, bal AS mort_balance, cum_deprec, P + cum_deprec AS book_value, net_cf,
       0.94 * value - bal - 0.25 * (gain + CASE WHEN gain > 0 THEN 0.25 * cum_deprec ELSE 0 END) AS after_tax_proceeds,
       0.94 * value - bal - 0.25 * (gain + CASE WHEN gain > 0 THEN 0.25 * cum_deprec ELSE 0 END) + net_cf AS cfs_plus_sale
FROM n
"""


RENTAL_RETURNS_MODEL_SQL = _returns_sql()

STATE_CASH_FLOW_SUMMARY_SQL = f"""
WITH m AS ({RENTAL_RETURNS_MODEL_SQL}), s AS (SELECT State, RegionID, net_cf FROM m JOIN
     (SELECT DISTINCT RegionID, State FROM ({RENTAL_PANEL_BUILD_SQL})) USING (RegionID) WHERE net_cf IS NOT NULL),
g AS (SELECT State, COUNT(DISTINCT RegionID) AS regions, COUNT(*) AS months, AVG(net_cf) AS mean_net_cf,
             STDDEV_SAMP(net_cf) AS sd_net_cf, MIN(net_cf) AS min_net_cf, MAX(net_cf) AS max_net_cf FROM s GROUP BY 1)
SELECT *, CAST(RANK() OVER (ORDER BY mean_net_cf DESC) AS INTEGER) AS rank FROM g
"""

VALUE_BAND_TREND_SQL = f"""
WITH p AS ({RENTAL_PANEL_BUILD_SQL}),
b AS (SELECT CASE WHEN value > 0 AND value <= 100000 THEN '100000' WHEN value > 100000 AND value <= 200000 THEN '200000'
                  WHEN value > 200000 AND value <= 300000 THEN '300000' WHEN value > 300000 AND value <= 500000 THEN '500000'
                  WHEN value > 500000 AND value <= 1000000 THEN '1000000' WHEN value > 1000000 THEN 'inf' END AS band,
             date, price_to_rent FROM p),
g AS (SELECT band, date, COUNT(*) AS rows, AVG(price_to_rent) AS mean_ptr FROM b WHERE band IS NOT NULL GROUP BY 1, 2),
c AS (SELECT *, mean_ptr / LAG(mean_ptr) OVER (PARTITION BY band ORDER BY date) - 1 AS pct_chg,
             ROW_NUMBER() OVER (PARTITION BY band ORDER BY date) AS rn FROM g)
SELECT band, date, rows, mean_ptr, pct_chg,
       CASE WHEN rn > 1 THEN SUM(pct_chg) OVER (PARTITION BY band ORDER BY date
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) END AS cum_pct_chg
FROM c
"""

STATE_CASH_FLOW_COMPARISON_SQL = f"""
WITH m AS ({RENTAL_RETURNS_MODEL_SQL}), st AS (SELECT DISTINCT RegionID, State FROM ({RENTAL_PANEL_BUILD_SQL})),
s AS (SELECT State, COUNT(*) AS n, AVG(net_cf) AS m, VAR_SAMP(net_cf) AS v FROM m JOIN st USING (RegionID)
      WHERE net_cf IS NOT NULL GROUP BY 1 HAVING COUNT(*) >= 2),
p AS (SELECT a.State AS state_a, b.State AS state_b, a.m AS mean_a, b.m AS mean_b,
             CASE WHEN SQRT(a.v / a.n + b.v / b.n) > 0 THEN (a.m - b.m) / SQRT(a.v / a.n + b.v / b.n) END AS z
      FROM s a JOIN s b ON a.State < b.State),
q AS (SELECT *, ABS(z) AS ax FROM p),
r AS (SELECT state_a, state_b, mean_a, mean_b, z,
             CASE WHEN z IS NOT NULL THEN LEAST(1.0, 2.0 * {normal_upper_tail_sql("ax")}) END AS p_value FROM q)
SELECT *, COALESCE(p_value < 0.01, FALSE) AS reject,
       AVG(CAST(COALESCE(p_value < 0.01, FALSE) AS DOUBLE)) OVER () AS share_rejected
FROM r
"""
