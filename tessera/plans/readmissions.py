"""Hospital readmissions: are there more than expected, by hospital size and by medical measure?"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.distributions import normal_two_sided_p
from tessera.sources.sheets import read_sheets
from tessera.sources.tables import read_table

RATIO = "excess_readmission_ratio"
#: Header of the sheets that states export.
SHEET = ["provider_number", "hospital_name", "measure_name", "number_of_discharges", RATIO]


def import_readmission_sheets(spark: SparkSession, folder: str) -> DataFrame:
    """One row per hospital and measure of all sheets in ``folder``; a sheet is named after its state.

    Discharges that aren't a whole number are NULL.
    """
    rows = read_sheets(spark, folder, SHEET, tag="state").where(F.col("provider_number").rlike("^[0-9]+$"))
    return rows.select(
        "state", F.col("provider_number").cast("long"), "hospital_name", "measure_name",
        F.when(F.col("number_of_discharges").rlike("^[0-9]+$"), F.col("number_of_discharges").try_cast("long"))
        .alias("discharges"), F.col(RATIO).cast("double").alias(RATIO)).distinct()


def known_readmissions(rows: DataFrame) -> DataFrame:
    """One row per hospital and measure with a discharge count and a ratio."""
    return (rows.where(F.col("number_of_discharges").rlike("^[0-9]+$") & F.col(RATIO).isNotNull())
            .dropDuplicates(["provider_number", "measure_name"])
            .select("measure_name", F.col("number_of_discharges").cast("long").alias("discharges"), RATIO))


def z_test(difference: Column, variance: Column, level: float = 0.01) -> list[Column]:
    """``z``, two-sided ``p_value`` and ``reject``; NULL, NULL and false without a variance."""
    z = difference / F.when(variance > 0, F.sqrt(variance))
    p = normal_two_sided_p(z)
    p = F.when(z.isNotNull(), p)
    return [z.alias("z"), p.alias("p_value"), F.coalesce(p < level, F.lit(False)).alias("reject")]


def readmission_size_comparison(spark: SparkSession, data_dir: str, small: int = 100, large: int = 1000) -> DataFrame:
    """Excess readmissions of small and large hospitals, per measure and for all."""
    rows = known_readmissions(read_table(spark, data_dir, "readmissions"))
    rows = rows.select(F.explode(F.array("measure_name", F.lit("all"))).alias("measure_name"), "discharges", RATIO)
    groups = {"small": F.col("discharges") < small, "large": F.col("discharges") > large}
    stats = rows.groupBy("measure_name").agg(*[x for name, belongs in groups.items() for x in (
        F.count_if(belongs).alias(f"n_{name}"), F.avg(F.when(belongs, F.col(RATIO))).alias(f"mean_{name}"),
        F.avg(F.when(belongs, (F.col(RATIO) > 1).cast("double"))).alias(f"above_{name}"),
        F.var_samp(F.when(belongs, F.col(RATIO))).alias(f"var_{name}"))])
    enough = (F.col("n_small") > 1) & (F.col("n_large") > 1)
    variance = F.when(enough, F.col("var_small") / F.col("n_small") + F.col("var_large") / F.col("n_large"))
    return stats.select("measure_name", "n_small", "n_large", "mean_small", "mean_large", "above_small", "above_large",
                        *z_test(F.col("mean_small") - F.col("mean_large"), variance))


READMISSION_SIZE_COMPARISON_SQL = """
WITH k AS (SELECT provider_number, measure_name, ANY_VALUE(CAST(number_of_discharges AS BIGINT)) AS d,
                  ANY_VALUE(excess_readmission_ratio) AS r
           FROM readmissions WHERE regexp_full_match(number_of_discharges, '[0-9]+')
             AND excess_readmission_ratio IS NOT NULL GROUP BY 1, 2),
a AS (SELECT measure_name, d, r FROM k UNION ALL SELECT 'all', d, r FROM k)
SELECT measure_name, COUNT(*) FILTER (d < 100) AS n_small, COUNT(*) FILTER (d > 1000) AS n_large,
       AVG(r) FILTER (d < 100) AS mean_small, AVG(r) FILTER (d > 1000) AS mean_large FROM a GROUP BY 1
"""


def readmission_measure_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Differences in mean excess readmissions between all pairs of measures."""
    stats = (known_readmissions(read_table(spark, data_dir, "readmissions")).groupBy("measure_name")
             .agg(F.count("*").alias("n"), F.avg(RATIO).alias("mean"), F.var_samp(RATIO).alias("var")).where("n > 1"))
    a, b = (stats.select(*[F.col(c).alias(f"{c}_{side}") for c in stats.columns]) for side in "ab")
    pairs = a.join(b, F.col("measure_name_a") < F.col("measure_name_b"))
    difference = F.col("mean_a") - F.col("mean_b")
    return pairs.select(
        F.col("measure_name_a").alias("measure_a"), F.col("measure_name_b").alias("measure_b"), "n_a", "n_b",
        difference.alias("mean_diff"),
        *z_test(difference, F.col("var_a") / F.col("n_a") + F.col("var_b") / F.col("n_b")))
