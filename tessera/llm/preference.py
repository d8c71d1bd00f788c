"""Score the quality of documents by learning which of two is the better one.

A Bradley-Terry model: the chance that one document is preferred over another
is the logistic function of the difference of their scores, and a score is a
weighted sum of features of the text.  The weights are learned from pairs of
labelled documents, a good and a bad one each.  All labelled documents are
dealt into small groups, and every good document of a group is compared with
every bad one.  The score at the quantile that equals the share of bad
documents, of all labelled ones, becomes the threshold.

Every text has a score, null and empty ones too.  Without documents of both
labels to learn from, all documents get the same score, at the threshold.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.operators.quantiles import exact_quantiles
from tessera.session import reliable_checkpoint
from tessera.sources.tables import read_table, spread

MARKS = re.compile(r"[^\w\s.,;:'’-]+")
UPPER = re.compile(r"[^\W\d_a-zß-öø-ÿ]{2,}")
#: Documents of the more frequent label in a group, and of the other one, at least.
GROUP, PAIRS = 250, 20


def features(text: str | None) -> list[float]:
    """Length, and shares of a text's words that are marked, shouted, repeated or odd."""
    text = text or ""
    words = text.split()
    n = max(1, len(words))
    lines = [x for x in text.split("\n") if x]
    counts = Counter(words)
    shares = [
        len(MARKS.findall(text)) / n,
        sum(map(len, UPPER.findall(text))) / max(1, len(text)),
        sum(a == b for a, b in zip(words, words[1:])) / n,
        1 - len(set(lines)) / max(1, len(lines)),
        1 - len(counts) / n,
        max(counts.values(), default=0) / n,
        text.count("|") / n,
    ]
    return [1 / (1 + len(words)), np.log1p(len(words)), len(text) / n / 10, len(lines) / n,
            *shares, *np.sqrt(shares).tolist(), *[float(x > 0.02) for x in shares[:4]]]


@dataclass(frozen=True)
class Preference:
    """Weights of the scaled features, and the score at which a document counts as good."""

    centre: np.ndarray
    weights: np.ndarray
    threshold: float

    def chance(self, rows: np.ndarray, at_threshold: float) -> np.ndarray:
        """Scores from 0 to 1, in the order of the model's; the threshold's is ``at_threshold``."""
        score = (rows - self.centre) @ self.weights - self.threshold
        return 1 / (1 + np.exp(-np.clip(score + np.log(at_threshold / (1 - at_threshold)), -30, 30)))


@F.pandas_udf(T.ArrayType(T.DoubleType()))
def text_features(texts: pd.Series) -> pd.Series:
    return pd.Series([features(t) for t in texts])


def groups_of_both(rows: DataFrame, good: int, bad: int) -> DataFrame:
    """``better`` and ``worse``, the features of each group's good and bad documents.

    Every document is in a group.  Those of a rare label are in several, so
    that each group has about ``PAIRS`` of them.
    """
    groups = max(good, bad) // GROUP + 1
    several = min(groups, PAIRS * groups // min(good, bad) + 1)
    turns = F.when(F.col("good") == F.lit(good <= bad), several).otherwise(1)
    first = F.pmod(F.xxhash64("doc_id", "x"), F.lit(groups))
    dealt = rows.withColumn("turn", F.explode(F.sequence(F.lit(0), turns - 1))).withColumn(
        "group", (first + F.col("turn")) % groups)
    return dealt.groupBy("group").agg(F.collect_list(F.when(F.col("good"), F.col("x"))).alias("better"),
                                      F.collect_list(F.when(~F.col("good"), F.col("x"))).alias("worse"))


def _slopes(weights: np.ndarray, scale: np.ndarray):
    """For some groups: the number of pairs, and the first and second derivatives of their logistic loss."""

    def part(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        size = len(weights)
        for batch in batches:
            total = np.zeros(1 + size + size * size)
            for better, worse in zip(batch.better, batch.worse):
                if len(better) and len(worse):
                    pairs = ((np.stack(better)[:, None] - np.stack(worse)) / scale).reshape(-1, size)
                    wrong = 1 / (1 + np.exp(np.clip(pairs @ weights, -30, 30)))
                    bend = (pairs * (wrong * (1 - wrong))[:, None]).T @ pairs
                    total += np.concatenate([[len(pairs)], pairs.T @ wrong, bend.ravel()])
            yield pd.DataFrame({"sums": [total]})

    return part


def learn_preference(docs: DataFrame, labels: DataFrame, penalty: float = 1e-3) -> Preference:
    """Learn from all labelled documents, by Newton's method on the logistic loss of feature differences."""
    known = labels.where("quality IS NOT NULL").groupBy("doc_id").agg((F.min("quality") == 1).alias("good"))
    # The features are much smaller than the texts, so they are what the join moves, however many labels there are.
    rows = reliable_checkpoint(spread(docs.select("doc_id", "text")).select(
        "doc_id", text_features("text").alias("x")).join(known.hint("merge"), "doc_id"))
    n, good = rows.agg(F.count("*"), F.count_if("good")).first()
    if not 0 < good < n:
        size = len(features(""))
        return Preference(np.zeros(size), np.zeros(size), 0.0)
    vector = array_to_vector("x")
    mean, variance = rows.agg(Summarizer.mean(vector), Summarizer.variance(vector)).first()
    centre, scale = mean.toArray(), np.sqrt(variance.toArray()) + 1e-9
    groups = reliable_checkpoint(groups_of_both(rows, good, n - good))
    weights = np.zeros(len(centre))
    for _ in range(25):
        parts = groups.mapInPandas(_slopes(weights, scale), "sums array<double>")
        sums = parts.agg(Summarizer.sum(array_to_vector("sums"))).first()[0].toArray()
        slope = sums[1:len(weights) + 1] / sums[0] - penalty * weights
        bend = sums[len(weights) + 1:].reshape(len(weights), -1) / sums[0] + penalty * np.eye(len(weights))
        step = np.linalg.solve(bend, slope)
        weights = weights + step
        if abs(step).max() < 1e-6:
            break
    model = Preference(centre, weights / scale, 0.0)

    @F.pandas_udf("double")
    def score(x: pd.Series) -> pd.Series:
        return pd.Series((np.stack(x) - model.centre) @ model.weights if len(x) else [], dtype=float)

    cut = exact_quantiles(reliable_checkpoint(rows.select(score("x").alias("s"))), [], "s", {"at": 1 - good / n}).first()["at"]
    return replace(model, threshold=cut)


def quality_score(model: Preference, at_threshold: float = 0.3):
    """A column function: text to its score from 0 to 1."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.chance(np.array([features(t) for t in texts]), at_threshold) if len(texts) else [],
                         dtype=float)

    return score


def training_row(doc_id: Column) -> Column:
    """Four fifths of the documents, by their id, whose labels are learned."""
    return F.crc32(doc_id.cast("string")) % 5 != 0


def quality_preferences(spark: SparkSession, data_dir: str, threshold: float = 0.3) -> DataFrame:
    """Quality score of every document and whether it reaches the threshold."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").where(training_row(F.col("doc_id")))
    score = quality_score(learn_preference(docs, labels), threshold)
    return (spread(docs).select("doc_id", F.coalesce(~training_row(F.col("doc_id")), F.lit(False)).alias("held_out"),
                                score("text").alias("score"))
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))
