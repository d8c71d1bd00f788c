"""Line-price regression jobs on ``lineitem``.

Extended price is regressed on quantity, discount and tax.  The fit comes
from one distributed pass over the rows; per-row outputs (fitted values,
residuals, leverage) are column expressions with the fitted coefficients
as literals, so they stream through the scan without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.distributions import normal_quantile
from tessera.operators.quantiles import exact_quantiles
from tessera.operators.regression import coefficient_table, complete_rows, fit_statistics, nested_f, ols
from tessera.sources.tables import read_table, spread

Y = "l_extendedprice"
XS = ["l_quantity", "l_discount", "l_tax"]


def _rows(spark: SparkSession, data_dir: str) -> DataFrame:
    li = read_table(spark, data_dir, "lineitem").select("l_orderkey", "l_linenumber", Y, *XS)
    return spread(complete_rows(li, Y, XS))


def lineitem_ols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients, standard errors, t tests, intervals and fit statistics."""
    fit = ols(_rows(spark, data_dir), Y, XS)[0]
    schema = ("term string, coef double, se double, t double, p_value double, ci_low double, "
              "ci_high double, n bigint, r2 double, adj_r2 double, f_stat double")
    return spark.createDataFrame(coefficient_table(fit), schema)


def _residual_frame(spark: SparkSession, data_dir: str) -> tuple[DataFrame, object]:
    rows = _rows(spark, data_dir)
    fit = ols(rows, Y, XS)[0]
    scored = rows.withColumn("fitted", fit.fitted(XS)).withColumn("resid", F.col(Y) - F.col("fitted"))
    return scored, fit


def ols_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fitted value, residual and standardized residual of every row."""
    scored, fit = _residual_frame(spark, data_dir)
    return scored.select("l_orderkey", "l_linenumber", Y, "fitted", "resid",
                         (F.col("resid") / F.lit(fit.mse ** 0.5)).alias("std_resid"))


def nested_f_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Do discount and tax add to quantity? F test of the nested models."""
    full, reduced = ols(_rows(spark, data_dir), Y, XS, extra=[["l_quantity"]])
    f, p = nested_f(reduced, full)
    return spark.createDataFrame([(full.n, reduced.rss, full.rss, f, p)],
                                 "n bigint, rss_reduced double, rss_full double, f_stat double, p_value double")


def price_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit statistics and AIC of the price on quantity alone, on all predictors, and without the extreme prices."""
    rows = _rows(spark, data_dir)
    full, reduced = ols(rows, Y, XS, extra=[["l_quantity"]])
    highest = rows.agg(F.max(Y)).first()[0]
    trimmed = ols(rows.where((F.col(Y) > 0) & (F.col(Y) < F.lit(highest))), Y, XS)[0]
    fits = {"reduced": reduced, "full": full, "trimmed": trimmed}
    return spark.createDataFrame(
        [(name, *fit_statistics(fit)) for name, fit in fits.items()],
        "model string, n bigint, k int, rss double, ess double, mse double, msr double, f_stat double, r2 double, "
        "adj_r2 double, aic double")


def regression_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leverage, internally studentized residual and Cook's distance per row."""
    scored, fit = _residual_frame(spark, data_dir)
    p = fit.k + 1
    scored = scored.withColumn("leverage", fit.leverage(XS))
    stud = F.col("resid") / F.sqrt(F.lit(fit.mse) * (1.0 - F.col("leverage")))
    scored = scored.withColumn("student_resid", stud)
    cooks = F.col("student_resid") ** 2 * F.col("leverage") / (p * (1.0 - F.col("leverage")))
    return scored.select("l_orderkey", "l_linenumber", "leverage", "student_resid", cooks.alias("cooks_d"))


def residual_qq_table(spark: SparkSession, data_dir: str, points: int = 99) -> DataFrame:
    """Standardized-residual quantiles beside standard normal quantiles."""
    resid = ols_residuals(spark, data_dir)
    probs = {f"q{i}": i / (points + 1) for i in range(1, points + 1)}
    wide = exact_quantiles(resid, [], "std_resid", probs)
    long = wide.select(F.explode(F.array(*[
        F.struct(F.lit(i).alias("i"), F.lit(i / (points + 1)).alias("q"), F.col(f"q{i}").alias("s"))
        for i in range(1, points + 1)])).alias("r")).select("r.*")
    return long.select(F.col("i").cast("int"), "q", F.col("s").alias("sample_quantile"),
                       normal_quantile(F.col("q")).alias("normal_quantile"))
