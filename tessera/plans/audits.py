"""Checks of one table against another: logins against accounts, stated against recorded funding."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import shared_dir
from tessera.sources.tables import read_table

OUTCOMES = ["unknown_account", "before_creation", "repeat", "accepted"]


def judged_logins(logins: DataFrame, users: DataFrame) -> DataFrame:
    """Every login with its ``outcome``; of equal rows the first is accepted and the others are repeats.

    Equal rows are counted before the accounts are joined, so a busy account
    costs no more than its different logins.
    """
    accounts = users.select(F.col("object_id").alias("user_id"), "creation_time")
    equal = logins.groupBy(*logins.columns).agg(F.count("*").alias("n")).join(accounts, "user_id", "left")
    outcome = (F.when(F.col("creation_time").isNull(), OUTCOMES[0])
               .when(F.col("time_stamp") < F.col("creation_time"), OUTCOMES[1]))
    copies = F.posexplode(F.array_repeat(F.lit(0), F.col("n").cast("int"))).alias("copy", "_")
    return equal.select(*logins.columns, outcome.alias("fault"), copies).select(
        *logins.columns, F.coalesce("fault", F.when(F.col("copy") > 0, OUTCOMES[2]).otherwise(OUTCOMES[3])).alias("outcome"))


def write_audit(judged: DataFrame, accepted_dir: str, rejected_dir: str) -> None:
    """The accepted logins as one table, the others with their outcome as a second one."""
    judged.where(F.col("outcome") == OUTCOMES[3]).drop("outcome").write.parquet(accepted_dir)
    judged.where(F.col("outcome") != OUTCOMES[3]).write.parquet(rejected_dir)


def login_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logins, accounts and first and last time per outcome of the audit."""
    out = shared_dir(spark, "login-audit")
    write_audit(judged_logins(read_table(spark, data_dir, "logins"), read_table(spark, data_dir, "app_users")),
                f"{out}/accepted", f"{out}/rejected")
    written = spark.read.parquet(f"{out}/accepted").withColumn("outcome", F.lit(OUTCOMES[3])).unionByName(
        spark.read.parquet(f"{out}/rejected"))
    found = written.groupBy("outcome").agg(
        F.count("*").alias("logins"), F.countDistinct("user_id").alias("users"),
        F.min("time_stamp").alias("first_login"), F.max("time_stamp").alias("last_login"))
    return (spark.createDataFrame([(x,) for x in OUTCOMES], "outcome string").join(found, "outcome", "left")
            .fillna(0, ["logins", "users"]))


LOGIN_AUDIT_SQL = """
WITH j AS (SELECT l.*, u.creation_time, ROW_NUMBER() OVER (PARTITION BY l.user_id, l.time_stamp, l.visited) AS copy
           FROM logins l LEFT JOIN app_users u ON u.object_id = l.user_id),
o AS (SELECT *, CASE WHEN creation_time IS NULL THEN 'unknown_account' WHEN time_stamp < creation_time
                     THEN 'before_creation' WHEN copy > 1 THEN 'repeat' ELSE 'accepted' END AS outcome FROM j)
SELECT x.outcome, COUNT(o.outcome) AS logins, COUNT(DISTINCT user_id) AS users, MIN(time_stamp) AS first_login,
       MAX(time_stamp) AS last_login
FROM (VALUES ('unknown_account'), ('before_creation'), ('repeat'), ('accepted')) x(outcome)
LEFT JOIN o USING (outcome) GROUP BY 1
"""


def signup_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each month's new accounts that log in again, for every month since."""
    users = read_table(spark, data_dir, "app_users").select(
        F.col("object_id").alias("user_id"), "creation_time",
        F.trunc(F.to_date("creation_time"), "month").alias("cohort"))
    logins = read_table(spark, data_dir, "logins")
    # one row per account and month, so that a busy account isn't joined login by login
    months = logins.groupBy("user_id", F.trunc(F.to_date("time_stamp"), "month").alias("month")).agg(
        F.max("time_stamp").alias("latest"))
    month_no = F.months_between("month", "cohort").cast("int")
    active = (months.join(users, "user_id").where("latest >= creation_time")
              .groupBy("cohort", month_no.alias("month_no")).agg(F.count("*").alias("active")))
    last = logins.agg(F.trunc(F.to_date(F.max("time_stamp")), "month")).first()[0]
    cohorts = users.groupBy("cohort").agg(F.count("*").alias("accounts")).where(F.col("cohort") <= F.lit(last))
    grid = cohorts.withColumn("month_no", F.explode(F.sequence(
        F.lit(0), F.months_between(F.lit(last), "cohort").cast("int"))))
    return (grid.join(active, ["cohort", "month_no"], "left").fillna(0, ["active"])
            .select("cohort", "month_no", "accounts", "active", (F.col("active") / F.col("accounts")).alias("rate")))


SIGNUP_COHORT_RETENTION_SQL = """
WITH u AS (SELECT object_id, creation_time, CAST(date_trunc('month', creation_time) AS DATE) AS cohort FROM app_users),
m AS (SELECT CAST(date_trunc('month', MAX(time_stamp)) AS DATE) AS last FROM logins),
c AS (SELECT cohort, COUNT(*) AS accounts FROM u GROUP BY 1),
g AS (SELECT cohort, accounts, CAST(UNNEST(range(date_diff('month', cohort, last) + 1)) AS INTEGER) AS month_no
      FROM c, m WHERE cohort <= last),
a AS (SELECT cohort, date_diff('month', cohort, time_stamp) AS month_no, COUNT(DISTINCT object_id) AS active
      FROM u JOIN logins ON user_id = object_id AND time_stamp >= creation_time GROUP BY 1, 2)
SELECT g.cohort, g.month_no, g.accounts, COALESCE(active, 0) AS active, COALESCE(active, 0) / accounts AS rate
FROM g LEFT JOIN a ON a.cohort = g.cohort AND a.month_no = g.month_no
"""


def funding_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each company's stated rounds and funding beside those recorded."""
    stated = read_table(spark, data_dir, "companies").select(
        "permalink", F.col("funding_rounds").alias("stated_rounds"), F.col("funding_total_usd").alias("stated_usd"),
        F.lit(True).alias("listed"))
    found = (read_table(spark, data_dir, "funding_rounds").dropDuplicates(["round_id"])
             .groupBy(F.col("company_permalink").alias("permalink"))
             .agg(F.count("*").alias("found"), F.sum("raised_amount_usd").alias("found_usd")))
    rounds = F.coalesce("found", F.lit(0))
    return stated.join(found, "permalink", "full").select(
        "permalink", F.coalesce("listed", F.lit(False)).alias("in_companies"), "stated_rounds",
        rounds.alias("found_rounds"), (rounds - F.col("stated_rounds")).alias("rounds_diff"),
        "stated_usd", "found_usd", (F.col("found_usd") - F.col("stated_usd")).alias("usd_diff"))


FUNDING_RECONCILIATION_SQL = """
WITH f AS (SELECT company_permalink AS permalink, COUNT(*) AS n, SUM(usd) AS usd
           FROM (SELECT round_id, ANY_VALUE(company_permalink) AS company_permalink, MAX(raised_amount_usd) AS usd
                 FROM funding_rounds GROUP BY 1) GROUP BY 1)
SELECT permalink, c.permalink IS NOT NULL AS in_companies, funding_rounds AS stated_rounds,
       COALESCE(n, 0) AS found_rounds, COALESCE(n, 0) - funding_rounds AS rounds_diff, funding_total_usd AS stated_usd,
       usd AS found_usd, usd - funding_total_usd AS usd_diff
FROM companies c FULL JOIN f USING (permalink)
"""


def investor_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of investors with a round in common, their shared rounds and companies."""
    key = ["company_permalink", "funding_round_type", "funded_at"]
    parts = (read_table(spark, data_dir, "investments").where("funded_at IS NOT NULL")
             .select(*key, "investor_name").distinct())
    rounds = parts.groupBy("investor_name").agg(F.count("*").alias("rounds"))
    a, b = parts.withColumnRenamed("investor_name", "investor_a"), parts.withColumnRenamed("investor_name", "investor_b")
    pairs = (a.join(b, key).where("investor_a < investor_b").groupBy("investor_a", "investor_b").agg(
        F.count("*").alias("shared_rounds"), F.countDistinct("company_permalink").alias("shared_companies"),
        F.min("funded_at").alias("first_shared"), F.max("funded_at").alias("last_shared")))
    for side in "ab":
        pairs = pairs.join(rounds.select(F.col("investor_name").alias(f"investor_{side}"),
                                         F.col("rounds").alias(f"rounds_{side}")), f"investor_{side}")
    either = F.col("rounds_a") + F.col("rounds_b") - F.col("shared_rounds")
    return pairs.select("investor_a", "investor_b", "shared_rounds", "shared_companies",
                        (F.col("shared_rounds") / either).alias("overlap"), "first_shared", "last_shared")
