"""Prepare a corpus for training: pick languages, drop repeated text, mix the sources and pack sequences."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.language import predict_languages
from tessera.llm.lines import remove_repeated_lines
from tessera.llm.mixing import emit_copies, weighted_mix
from tessera.llm.packing import pack_documents, ranks_path
from tessera.llm.simhash import keep_one_of_each
from tessera.session import shared_dir
from tessera.sources.tables import read_table


#: Bytes of text that a Python worker receives at once.  Without a limit, long texts decide how much memory it needs.
BATCH = 4_000_000


def _bounded_batches(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH))


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language can be told."""
    _bounded_batches(spark)
    return predict_languages(docs).where("NOT found.rejected").select("doc.*")


def without_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that many sites repeat, their length counted anew."""
    _bounded_batches(spark)
    new = {"text": F.col("text"), "n_chars": F.when(F.col("removed") > 0, F.length("text")).otherwise(F.col("doc.n_chars"))}
    return remove_repeated_lines(docs).select(*[new.get(c, F.col(f"doc.`{c}`")).alias(c) for c in docs.columns])


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group of near copies."""
    _bounded_batches(spark)
    return keep_one_of_each(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the target weights of their sources ask for."""
    return emit_copies(weighted_mix(docs))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token sequences of equal length."""
    _bounded_batches(spark)
    return pack_documents(docs, ranks_path())


STAGES = [
    ("language", known_languages),
    ("repeated lines", without_repeated_lines),
    ("near copies", without_near_copies),
    ("source mix", mixed_sources),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each one's result is written to the shared folder and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        path = shared_dir(spark, "corpus")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
