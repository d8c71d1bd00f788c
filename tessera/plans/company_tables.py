"""The company tables side by side: the wide summary for modelling, and where the tables contradict each other."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators.frames import row_sum
from tessera.plans.companies import (COMPANY_FEATURES_BUILD_SQL, INVESTOR_SCORES_SQL, MAX_ROUNDS, ROUND_SEQUENCE_WIDE_SQL,
                                     investor_round_scores, merged_companies, read_company_inputs, round_sequence_long,
                                     spread_rounds)
from tessera.sources.files import write_csv

ROUNDS = range(1, MAX_ROUNDS + 1)


def company_summary_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per company: profile, fourteen funding rounds, and the investors' standing in each.

    A company with funding rounds but without any known amount is left out.
    """
    t = read_company_inputs(spark, data_dir)
    profile = merged_companies(t["companies"], t["acquisitions"]).select(
        F.col("name").alias("company_name"), "permalink", "status", "funding_rounds")
    amounts = spread_rounds(round_sequence_long(t["funding_rounds"]))
    standing = investor_round_scores(t["investments"]).groupBy("company_name").pivot("round", list(ROUNDS)).agg(
        F.first("invscore").alias("invscore"), F.first("invct").alias("invct"))
    standing = standing.select("company_name", *[F.col(f"{n}_{kind}").alias(f"{kind}_{n}")
                                                 for kind in ("invscore", "invct") for n in ROUNDS])
    wide = reduce(lambda a, b: a.join(b, "company_name", "full"), [profile, amounts, standing])
    total = row_sum([f"rdamt_{n}" for n in ROUNDS])
    return wide.select(
        "company_name", "permalink", "status", F.coalesce("funding_rounds", F.lit(0)).cast("int").alias("funding_rounds"),
        total.cast("double").alias("funding_total"), *[f"rdamt_{n}" for n in ROUNDS],
        *[f"rddt_diff_{n}" for n in ROUNDS[1:]], *[f"invscore_{n}" for n in ROUNDS],
        *[f"invct_{n}" for n in ROUNDS]).where("funding_rounds < 1 OR funding_total != 0")


def write_company_summary(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Build the summary and write it as CSV with a header."""
    write_csv(company_summary_build(spark, data_dir), out_dir)


def _summary_sql() -> str:
    merged = COMPANY_FEATURES_BUILD_SQL[:COMPANY_FEATURES_BUILD_SQL.index("r AS (")].rstrip().rstrip(",")
    standing = ", ".join(f"MAX({kind}) FILTER (round = {n}) AS {kind}_{n}" for kind in ("invscore", "invct") for n in ROUNDS)
    columns = [f"{kind}_{n}" for kind in ("rdamt", "rddt_diff", "invscore", "invct")
               for n in ROUNDS if (kind, n) != ("rddt_diff", 1)]
    total = " + ".join(f"COALESCE(rdamt_{n}, 0)" for n in ROUNDS)
    return f"""{merged},
w AS ({ROUND_SEQUENCE_WIDE_SQL}),
v AS (SELECT company_name, {standing} FROM ({INVESTOR_SCORES_SQL}) GROUP BY 1),
p AS (SELECT name AS company_name, permalink, status, funding_rounds FROM d),
j AS (SELECT * FROM p FULL JOIN w USING (company_name) FULL JOIN v USING (company_name))
SELECT company_name, permalink, status, CAST(COALESCE(funding_rounds, 0) AS INTEGER) AS funding_rounds,
       CAST({total} AS DOUBLE) AS funding_total, {", ".join(columns)}
FROM j WHERE COALESCE(funding_rounds, 0) < 1 OR {total} <> 0
"""


COMPANY_SUMMARY_BUILD_SQL = _summary_sql()

#: Per table, the column of each field that it tells about a company.
TOLD = {
    "companies": {f: f for f in ("name", "category_code", "country_code", "state_code", "region", "city", "status")},
    "acquisitions": {f: f"company_{f}" for f in ("name", "category_code", "country_code", "state_code", "region", "city")},
    "funding_rounds": {"name": "company_name"},
    "investments": {"name": "company_name"},
}
FLAGS = {"companies": "in_companies", "acquisitions": "in_acquisitions", "funding_rounds": "in_rounds",
         "investments": "in_investments"}


def company_identity_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every value of a field in which the tables disagree about a company, and the tables that hold it."""
    told = []
    for name, table in read_company_inputs(spark, data_dir).items():
        values = [F.struct(F.lit(field).alias("field"), F.col(column).alias("value"))
                  for field, column in TOLD[name].items()]
        if name == "acquisitions":
            values.append(F.struct(F.lit("status").alias("field"), F.lit("acquired").alias("value")))
        key = "permalink" if name == "companies" else "company_permalink"
        told.append(table.select(F.col(key).alias("permalink"), F.inline(F.array(*values)), F.lit(name).alias("of")))
    values = reduce(DataFrame.unionByName, told).where("permalink IS NOT NULL AND value IS NOT NULL").groupBy(
        "permalink", "field", "value").agg(*[F.bool_or(F.col("of") == name).alias(flag) for name, flag in FLAGS.items()])
    # By now a company has one row for each different value, however many rows the tables hold.
    different = F.count("*").over(Window.partitionBy("permalink", "field"))
    return values.withColumn("different", different).where("different > 1").drop("different")


def _conflicts_sql() -> str:
    told = []
    for name, fields in TOLD.items():
        key = "permalink" if name == "companies" else "company_permalink"
        told += [f"SELECT {key} AS permalink, '{field}' AS field, {column} AS value, '{name}' AS source FROM {name}"
                 for field, column in fields.items()]
    told.append("SELECT company_permalink, 'status', 'acquired', 'acquisitions' FROM acquisitions")
    flags = ", ".join(f"BOOL_OR(source = '{name}') AS {flag}" for name, flag in FLAGS.items())
    return f"""
WITH t AS ({" UNION ALL ".join(told)})
SELECT permalink, field, value, {flags} FROM t WHERE value IS NOT NULL GROUP BY permalink, field, value
QUALIFY COUNT(*) OVER (PARTITION BY permalink, field) > 1
"""


COMPANY_IDENTITY_CONFLICTS_SQL = _conflicts_sql()
