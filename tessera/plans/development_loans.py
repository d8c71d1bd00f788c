"""Development-loan project documents: nested-array flattening and rankings.

``loan_projects`` holds one nested document per project (copies share the
project id).  Theme entries carry a code and a name that is sometimes
blank; the name is restored from the other entries with the same code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.sources.tables import read_table


def _projects(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "loan_projects").dropDuplicates(["id"])


def theme_entries(projects: DataFrame) -> DataFrame:
    """One row per (project, theme entry) with parent fields kept."""
    return projects.select("id", "countrycode", F.explode("mjtheme_namecode").alias("t")).select(
        "id", "countrycode", F.col("t.code").alias("code"), F.nullif(F.col("t.name"), F.lit("")).alias("name"))


def code_names(entries: DataFrame) -> DataFrame:
    """The name used most often for each code among non-blank entries (ties: smallest)."""
    counts = entries.where(F.col("name").isNotNull()).groupBy("code", "name").agg(F.count(F.lit(1)).alias("n"))
    return counts.groupBy("code").agg(F.min_by("name", F.struct(-F.col("n"), F.col("name"))).alias("code_name"))


def project_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Theme entries of every project with blank names filled from their code."""
    entries = theme_entries(_projects(spark, data_dir))
    return entries.join(code_names(entries), "code", "left").select(
        "id", "code", F.coalesce("name", "code_name").alias("name"))


PROJECT_THEMES_SQL = """
WITH p AS (SELECT * FROM loan_projects QUALIFY ROW_NUMBER() OVER (PARTITION BY id ORDER BY id) = 1),
e AS (SELECT id, t.code AS code, NULLIF(t.name, '') AS name FROM (SELECT id, UNNEST(mjtheme_namecode) AS t FROM p)),
c AS (SELECT code, name, COUNT(*) AS n FROM e WHERE name IS NOT NULL GROUP BY 1, 2),
b AS (SELECT code, arg_min(name, (-n, name)) AS code_name FROM c GROUP BY 1)
SELECT e.id, e.code, COALESCE(e.name, b.code_name) AS name FROM e LEFT JOIN b USING (code)
"""


def project_theme_top10(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k theme codes on the most project entries, with their names."""
    themes = project_themes(spark, data_dir)
    counts = themes.groupBy("code").agg(F.count(F.lit(1)).alias("entries"), F.max("name").alias("name"))
    # one row per theme code: a small table, ranked by one window
    ranked = counts.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("entries"), "code")).cast("int"))
    return ranked.where(F.col("rank") <= k).select("rank", "code", "name", "entries")


def project_country_top10(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k countries with the most distinct projects (ties by country code)."""
    p = _projects(spark, data_dir)
    names = p.groupBy("countrycode", "countryname").agg(F.count(F.lit(1)).alias("n")) \
        .groupBy("countrycode").agg(F.min_by("countryname", F.struct(-F.col("n"), F.col("countryname"))).alias("countryname"))
    counts = p.groupBy("countrycode").agg(F.count(F.lit(1)).alias("projects"))
    top = counts.orderBy(F.desc("projects"), "countrycode").limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("projects"), "countrycode")).cast("int"))
    return ranked.join(names, "countrycode").select("rank", "countrycode", "countryname", "projects")


PROJECT_COUNTRY_TOP10_SQL = """
WITH p AS (SELECT * FROM loan_projects QUALIFY ROW_NUMBER() OVER (PARTITION BY id ORDER BY id) = 1),
n AS (SELECT countrycode, arg_min(countryname, (-n, countryname)) AS countryname FROM
      (SELECT countrycode, countryname, COUNT(*) AS n FROM p GROUP BY 1, 2) GROUP BY 1),
c AS (SELECT countrycode, COUNT(*) AS projects FROM p GROUP BY 1)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY projects DESC, countrycode) AS INTEGER) AS rank, c.countrycode,
       n.countryname, c.projects
FROM c JOIN n USING (countrycode) ORDER BY projects DESC, countrycode LIMIT 10
"""

PROJECT_THEME_TOP10_SQL = f"""
WITH t AS ({PROJECT_THEMES_SQL}),
c AS (SELECT code, COUNT(*) AS entries, MAX(name) AS name FROM t GROUP BY 1)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY entries DESC, code) AS INTEGER) AS rank, code, name, entries
FROM c ORDER BY entries DESC, code LIMIT 10
"""
