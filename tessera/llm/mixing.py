"""Mix the sources of a corpus to target weights by repeating documents.

Every source gets a target number of words.  Its repetition rate is that
target over its own words: each document is taken ``floor(rate)`` times, and
once more with a probability equal to the rate's fraction.  The extra copy is
decided by a hash of the document, so reruns take the same copies.  Of several
seeds for that hash, each source uses the one whose copies come nearest to its
target.

Rows of any kind are accepted: a null text has no words, a null source is a
source of its own (last in order), and repeated rows are decided alike.
Documents of a source without words keep one copy.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.session import reliable_checkpoint
from tessera.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
#: Most rows of the per-source table that are sent to every task; a longer one is joined by a shuffle.
BROADCAST_SOURCES = 100_000
#: Seeds tried for every source.
SEEDS = 16


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def document_sizes(docs: DataFrame) -> DataFrame:
    """``source``, ``size`` in words and ``draw``, a hash that tells documents apart, of every row."""
    return docs.select("source", word_count(F.col("text")).alias("size"), F.xxhash64("doc_id", "text").alias("draw"))


def cyclic_weights(sizes: DataFrame, weights: Sequence[float] = (5, 2, 1)) -> DataFrame:
    """Add ``weight``: the given weights in turn, over the sources in code point order, NULL last.

    The sources are ordered by range over many tasks; each task numbers its
    own, and the counts of the tasks before it are added.
    """
    order = F.col("source").asc_nulls_last()
    dealt = reliable_checkpoint(sizes.repartitionByRange(order).withColumn("part", F.spark_partition_id()))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    counts = dealt.groupBy("part").agg(F.count("*").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    position = F.row_number().over(Window.partitionBy("part").orderBy(order)) - 1 + F.col("earlier")
    turn = F.array(*[F.lit(float(w)) for w in weights])
    return dealt.join(counts, "part").select(
        "source", "source_size", F.get(turn, (position % len(weights)).cast("int")).alias("weight"))


def target_sizes(sources: DataFrame, most: float = 3.0) -> DataFrame:
    """Add ``target``: each source's part of all words by ``weight``, at most ``most`` times its size.

    What a source can't take is shared again by weight among the others, until
    no target is above its limit.  Each turn is one aggregate over the sources.
    """
    limit = F.col("source_size") * F.lit(float(most))
    level, full = 0.0, -1
    while True:
        above = F.col("weight") * F.lit(level) > limit
        now = sources.agg(F.sum("source_size").alias("words"), F.count_if(above).alias("full"),
                          F.sum(F.when(above, limit).otherwise(0.0)).alias("held"),
                          F.sum(F.when(above, 0.0).otherwise(F.col("weight"))).alias("free")).first()
        if now.full == full or not now.free:
            return sources.withColumn("target", F.least(F.col("weight") * F.lit(level), limit))
        level, full = (now.words - now.held) / now.free, now.full


def copies(draw: Column, seed: Column, rate: Column) -> Column:
    """``floor(rate)``, and one more if the hash of the document falls below the fraction."""
    chance = F.shiftrightunsigned(F.xxhash64(draw, seed), 11) / F.lit(2.0 ** 53)
    return F.floor(rate) + (chance < rate - F.floor(rate)).cast("long")


def repetition_rates(sized: DataFrame, sources: DataFrame) -> DataFrame:
    """Add to ``sources`` their ``rate``, and the ``seed`` whose copies come nearest to the target."""
    rates = reliable_checkpoint(sources.withColumn("rate", F.when(
        F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(1.0)))
    each = sized.select(F.col("source").alias("from"), "size", "draw").join(
        _small(rates), F.col("from").eqNullSafe(F.col("source")))
    taken = [F.sum(F.col("size") * copies(F.col("draw"), F.lit(k), F.col("rate"))).alias(f"taken_{k}")
             for k in range(SEEDS)]
    miss = [F.struct(F.abs(F.col(f"taken_{k}") - F.col("target")).alias("miss"), F.lit(k).alias("seed"))
            for k in range(SEEDS)]
    return (each.groupBy("source", "source_size", "target", "rate").agg(*taken)
            .select("source", "source_size", "target", "rate", F.array_min(F.array(*miss))["seed"].alias("seed")))


def _small(sources: DataFrame) -> DataFrame:
    """Send the sources to every task if they are few."""
    return F.broadcast(sources) if sources.count() <= BROADCAST_SOURCES else sources


def mix_sources(docs: DataFrame, rates: DataFrame) -> DataFrame:
    """How often the mix takes each document, by the rates of :func:`repetition_rates`.

    The result has ``doc`` (the row as it came), ``size``, ``source_size``,
    ``target`` and ``copies``.
    """
    rows = docs.select(F.struct("*").alias("doc"), F.col("source").alias("from"),
                       word_count(F.col("text")).alias("size"), F.xxhash64("doc_id", "text").alias("draw"))
    return rows.join(_small(reliable_checkpoint(rates)), F.col("from").eqNullSafe(F.col("source"))).select(
        "doc", "size", "source_size", "target", copies(F.col("draw"), F.col("seed"), F.col("rate")).alias("copies"))


def emit_copies(mixed: DataFrame) -> DataFrame:
    """The mixed corpus: every document as often as the mix takes it, in its own columns."""
    return (mixed.where("copies > 0").withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies"))))
            .select("doc.*"))


def weighted_mix(docs: DataFrame) -> DataFrame:
    """Mix with weights 5, 2, 1 in turn, no source above three times its size."""
    sized = reliable_checkpoint(document_sizes(docs))
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    return mix_sources(docs, repetition_rates(sized, target_sizes(cyclic_weights(sizes))))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the mix takes of every document, beside its source's size and target."""
    return weighted_mix(read_table(spark, data_dir, "documents")).select(
        "doc.doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies")
