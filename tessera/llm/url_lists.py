"""Judge web captures by the lists that were in force when they were fetched.

List entries are dated: a pattern is added on one day and may be removed on
another.  They become validity intervals, and each capture is joined with the
intervals of its host, parent domains and path prefixes that cover its time.

Repeated entries count once; of an addition and a removal on the same time the
removal wins.  Entries without a pattern or time say nothing.  Captures
without an address or time match none, and repeated captures are all judged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import reliable_checkpoint


def validity_intervals(entries: DataFrame) -> DataFrame:
    """``pattern``, ``valid_from`` and ``valid_to`` (exclusive, NULL: still valid).

    ``entries`` has ``pattern``, ``changed_at`` and ``added`` (false: removed).
    Entries that change nothing are joined with the interval before them.
    """
    changes = (entries.where("pattern IS NOT NULL AND changed_at IS NOT NULL AND added IS NOT NULL")
               .groupBy(F.lower("pattern").alias("pattern"), "changed_at").agg(F.min("added").alias("added")))
    by_time = Window.partitionBy("pattern").orderBy("changed_at")
    turns = changes.withColumn("before", F.lag("added", 1, False).over(by_time)).where("added != before")
    return (turns.withColumn("valid_to", F.lead("changed_at").over(by_time)).where("added")
            .select("pattern", F.col("changed_at").alias("valid_from"), "valid_to"))


def url_patterns(url: Column) -> Column:
    """The host, its parent domains and every path prefix of an address, without scheme, port and query."""
    bare = F.regexp_replace(F.lower(F.trim(url)), r"^[a-z][a-z0-9+.-]*://|[?#].*$", "")
    host = F.regexp_replace(F.regexp_replace(F.split(bare, "/")[0], "^.*@", ""), r":\d*$", "")
    labels = F.split(host, r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.greatest(F.size(labels) - 1, F.lit(1))),
                          lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    steps = F.filter(F.slice(F.split(bare, "/"), 2, 1_000_000), lambda x: x != "")
    paths = F.transform(F.sequence(F.lit(0), F.size(steps)), lambda n: F.array_join(
        F.concat(F.array(host), F.slice(steps, 1, n)), "/"))
    return F.array_distinct(F.concat(domains, paths))


def judge_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """``capture`` (the row as it came), ``blocked``, and ``patterns``, the entries in force that match it.

    ``captures`` has ``url`` and ``fetched_at``.  Equal addresses fetched at the
    same time are judged once.
    """
    asked = captures.select("url", "fetched_at").where("url IS NOT NULL AND fetched_at IS NOT NULL").distinct()
    keys = asked.select("url", "fetched_at", F.explode(url_patterns(F.col("url"))).alias("key"))
    lists = reliable_checkpoint(validity_intervals(entries))
    active = (F.col("key") == F.col("pattern")) & (F.col("fetched_at") >= F.col("valid_from")) & (
        F.col("valid_to").isNull() | (F.col("fetched_at") < F.col("valid_to")))
    hits = (keys.join(lists, active).groupBy(F.col("url").alias("hit_url"), F.col("fetched_at").alias("hit_at"))
            .agg(F.sort_array(F.collect_set("pattern")).alias("patterns")))
    rows = captures.select(F.struct("*").alias("capture"))
    same = (F.col("capture.url") == F.col("hit_url")) & (F.col("capture.fetched_at") == F.col("hit_at"))
    return rows.join(hits, same, "left").select(
        "capture", F.col("patterns").isNotNull().alias("blocked"),
        F.coalesce("patterns", F.array().cast("array<string>")).alias("patterns"))
