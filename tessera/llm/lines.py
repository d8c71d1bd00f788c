"""Remove lines that many sites repeat: navigation, notices, licences and copied passages.

One HyperLogLog sketch of the sites is kept per line and merged while lines
are grouped.  Where a sketch's estimate is too close to the limit to decide,
the sites of that line are counted exactly.  A line found on enough sites
stays in the document with the smallest id and goes from all others, so no
text is lost.

How many sites are enough depends on the line.  A long one is hardly written
twice by chance, so a few sites show that it was copied.  A short one can be
ordinary text and has to be on more of them, but never on more than most.  One
of few words, such as a menu entry, has to be on most sites.

Null texts and blank lines are left as they are, null sites aren't counted,
and documents without an id keep their text.  Lines are compared without the
blanks around them; those of few words and without a letter, such as brackets
and rules, always stay.
"""

from __future__ import annotations

import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.session import reliable_checkpoint
from tessera.sources.tables import read_table

#: Base-2 logarithm of a sketch's registers.
PRECISION = 12
SEED = 42
#: Characters from which on a line with a letter is long.
LONG = 20
#: Most widespread lines that are sent to every task; more are joined by a shuffle.
BROADCAST_LINES = 500_000


def document_lines(docs: DataFrame, least_sites: int, short_sites: int, least_words: int) -> DataFrame:
    """``line`` (a hash), ``site``, ``doc_id`` and ``least``, the sites it takes, of every line that can be removed."""
    most = max(least_sites, docs.where("source IS NOT NULL").select("source").distinct().count() // 2 + 1)
    line = F.trim(F.col("line"))
    letter, worded = line.rlike(r"\p{L}"), F.size(F.split(line, " +")) >= least_words
    least = (F.when((F.length(line) >= LONG) & letter, least_sites)
             .when(worded, max(least_sites, min(short_sites, most))).otherwise(most))
    return (docs.select("doc_id", F.col("source").alias("site"), F.explode(F.split("text", "\n", -1)).alias("line"))
            .where(letter | worded)
            .select("doc_id", "site", F.xxhash64(line).alias("line"), least.alias("least")))


def _if_few(lines: DataFrame) -> DataFrame:
    """Send a stored table of lines to every task if it is short; Spark joins a longer one by a shuffle."""
    return F.broadcast(lines) if lines.count() <= BROADCAST_LINES else lines


def widespread_lines(lines: DataFrame) -> DataFrame:
    """``line`` and ``home`` (its smallest document id) of the lines on at least ``least`` sites."""
    slack = 3 * 1.04 / 2 ** (PRECISION / 2)
    sites = F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(PRECISION)))
    rough = reliable_checkpoint(
        lines.groupBy("line").agg(sites.alias("sites"), F.min("doc_id").alias("home"), F.min("least").alias("least"))
        .where(F.col("sites") >= F.floor(F.col("least") * (1 - slack))))
    unsure = F.col("sites") <= F.ceil(F.col("least") * (1 + slack))
    exact = (lines.join(_if_few(rough.where(unsure).select("line")), "line", "left_semi")
             .select("line", "site", "least").distinct().groupBy("line")
             .agg(F.count("site").alias("exact"), F.min("least").alias("least"))
             .where(F.col("exact") >= F.col("least")))
    return rough.where(~unsure).select("line", "home").unionByName(
        rough.join(exact, "line", "left_semi").select("line", "home"))


@F.pandas_udf(T.StringType())
def without_lines(texts: pd.Series, removed: pd.Series) -> pd.Series:
    """Each text without the lines whose hashes are listed; NULL lists change nothing."""

    def strip(text, hashes):
        if text is None or hashes is None:
            return text
        gone = {h % 2 ** 64 for h in hashes.tolist()}
        return "\n".join(x for x in text.split("\n")
                         if xxhash.xxh64_intdigest(x.strip(" ").encode(), SEED) not in gone)

    return pd.Series([strip(*x) for x in zip(texts, removed)], dtype=object)


def remove_repeated_lines(docs: DataFrame, least_sites: int = 3, short_sites: int = 10,
                          least_words: int = 3) -> DataFrame:
    """``doc`` (the row as it came), ``text`` without widespread lines, and ``removed``, how many of them it had.

    Long lines go from ``least_sites`` sites on, short ones from ``short_sites`` or most of the sites, if that is less,
    and short ones with fewer than ``least_words`` words if they are on most sites.
    """
    lines = document_lines(docs, least_sites, short_sites, least_words)
    widespread = _if_few(reliable_checkpoint(widespread_lines(lines)))
    gone = (lines.join(widespread, "line").where(F.col("doc_id") != F.col("home"))
            .groupBy(F.col("doc_id").alias("of")).agg(F.collect_set("line").alias("lines")))
    return (docs.select(F.struct("*").alias("doc")).join(gone, F.col("doc.doc_id") == F.col("of"), "left")
            .select("doc", without_lines("doc.text", "lines").alias("text"),
                    F.coalesce(F.size("lines"), F.lit(0)).alias("removed")))


def cross_site_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text after the removal, its number of different lines removed, and whether any are left."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    return remove_repeated_lines(docs).select("doc.doc_id", "text", "removed")
