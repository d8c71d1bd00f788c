"""Connected components of a graph held in a table.

Links are rewired towards the smallest node in reach, first from each node to
its larger neighbours, then to its smaller ones, until every component is a
star.  The number of turns grows with the logarithm of the graph's size, and
each turn is written to the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import reliable_checkpoint


def _with_least(pairs: DataFrame) -> DataFrame:
    """Add ``least``, each node's smallest neighbour."""
    return pairs.join(pairs.groupBy("node").agg(F.min("other").alias("least")), "node")


def _rewired(links: DataFrame) -> DataFrame:
    both = _with_least(links.unionByName(links.select(F.col("other").alias("node"), F.col("node").alias("other"))))
    large = both.where("other > node").select(
        F.col("other").alias("node"), F.least("node", "least").alias("other")).distinct()
    small = _with_least(large)
    return (small.where("other != least").select(F.col("other").alias("node"), F.col("least").alias("other"))
            .unionByName(small.select("node", F.col("least").alias("other"))).distinct())


def smallest_reachable(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it reaches, for all but the smallest nodes themselves.

    ``links`` has the columns ``node`` and ``other`` in any direction; links
    with a NULL or to the node itself say nothing.
    """
    links = reliable_checkpoint(
        links.where("node != other").select(F.greatest("node", "other").alias("node"),
                                            F.least("node", "other").alias("other")).distinct())
    state = None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(20,0)"))).first()
        if now == state:
            return links.withColumnRenamed("other", "component")
        state, links = now, reliable_checkpoint(_rewired(links))
